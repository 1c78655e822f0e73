"""Near-duplicate vectors in crowded tables, on rows made up for these tests."""

import math

import numpy as np

from vigil.llm import vectors


def test_pairs_at_the_threshold_are_found_in_a_crowd(spark):
    rng = np.random.default_rng(1)
    n, pairs = 16000, 1000
    x = rng.normal(size=(n, 64)) / 8
    x[:, 0] += 1.5  # all lean to one side, yet hardly any two are linked
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=(pairs, 64))
    aside -= (aside * x[:pairs]).sum(1, keepdims=True) * x[:pairs]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    x = np.concatenate((x, 0.901 * x[:pairs] + math.sqrt(1 - 0.901 ** 2) * aside))
    links = np.concatenate([(x[low:low + 1000] @ x.T >= 0.9).sum(1) - 1 for low in range(0, len(x), 1000)])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in vectors.near_vectors(table).collect()}
    assert found == dict(enumerate(links.tolist()))


def test_a_pair_is_found_equally_surely_at_every_size():
    same = 1 - math.acos(0.9) / math.pi
    for n in (0, 1, 5000, 10**6, 10**9):
        signs, passes = vectors.hashing(n, 0.9)
        assert (1 - same ** signs) ** passes <= 1e-4 and n <= 2048 * 2 ** signs
    assert vectors.hashing(10**6, 1.0)[1] == 1 and vectors.hashing(10**6, -1.0) == (0, 1)


def test_full_buckets_lose_no_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    monkeypatch.setattr(vectors, "hashing", lambda n, least: (0, 1))
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 16))
    x[:90] = x[0] + 0.15 * rng.normal(size=(90, 16))
    x[150:] = x[100:150] + 0.1 * rng.normal(size=(50, 16))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    lowest = np.arange(200)
    for _ in range(200):
        lowest = np.where(linked, lowest, 200).min(axis=1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(table).collect()}
    assert found == {i: (int(linked[i].sum()) - 1, int(lowest[i])) for i in range(200)}
