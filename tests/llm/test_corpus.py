"""Corpus operators against plain versions, on small rows made up for these tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm import bpe, chat, groups, licenses, minhash, mixing, repeats, topk, toxicity, vectors

DOCS = "doc_id long, text string, source string, mix int"


def _words(seed, n):
    return [f"w{random.Random(seed * 1000 + i).randrange(10**6)}" for i in range(n)]


def test_near_duplicates_group_copies_and_leave_others(spark):
    base = _words(1, 200)
    rows = [(1, " ".join(base), "a", 0), (2, " ".join(base[:-4] + ["x"] * 4), "a", 0), (3, " ".join(_words(2, 200)), None, 0),
            (4, None, None, 0), (5, "", "b", 0), (6, " ".join(base).upper(), "b", 0)]
    found = {r["doc_id"]: r for r in minhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 1}
    assert found[4]["n_shingles"] == 0 and found[1]["n_shingles"] == 197


def test_repeats_are_cut_as_by_comparing_every_window(spark):
    shared = _words(3, 40)
    texts = {1: _words(4, 10) + shared + _words(5, 5), 2: shared + _words(6, 50), 3: _words(7, 60), 4: shared[:34], 5: []}
    rows = [(i, " ".join(t) or None, "a", 0) for i, t in texts.items()]
    places = {}
    for i, t in texts.items():
        for at in range(len(t) - 34):
            places.setdefault(tuple(t[at:at + 35]), []).append((i, at))
    gone = {(i, at + k) for same in places.values() if len(same) > 1 for i, at in same for k in range(35)}
    for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect():
        assert r["kept_text"].split() == [w for k, w in enumerate(texts[r["doc_id"]]) if (r["doc_id"], k) not in gone]


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["", "Hello, it's 2024!", "ΟΔΟΣ İ é é", "<|endoftext|>x", "a\x1cb\x85c", "日本語 👩‍👧", "ab" * 5000, None]
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], DOCS)
    encoded = bpe.encode_documents(docs, path)
    decoded = encoded.withColumn("back", bpe.Codec(spark, path).decode(F.col("token_ids"))).collect()
    for r in decoded:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids
        assert r["back"] == library.decode(ids, skip_special_tokens=False)


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 50 + 1)), [None, "a", "b", "c"][i % 4], 9) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).select("source", "mix.*")
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) < 0.02 * r["target"] + 50 and r["most"] <= 3


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 890), ("c", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 30 and found["c"] == 0
    assert found["b"] == pytest.approx(970 * 2 / 7) and found[None] == pytest.approx(970 * 5 / 7)


def test_vector_links_and_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16))
    x[100:200] = x[0] + 0.15 * rng.normal(size=(100, 16))
    x[200:210] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert {r["vec_id"]: r["n_links"] for r in vectors.near_vectors(table).collect()} == dict(enumerate(links.tolist())) | {300: 0, 301: 0, 302: 0}
    whole = np.column_stack((np.floor(256 * x).T, np.zeros(16))).T
    ids = np.array([*range(300), 301])
    for query in (0, 50):
        score = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:5]
        found = topk.top_products(table, F.col("vec_id") % 50 == 0).where(F.col("query_id") == query).orderBy("rank").collect()
        assert [(r["vec_id"], r["score"]) for r in found] == [(ids[i], score[i]) for i in best]


def test_licence_survives_respelling_and_copyright_lines(spark):
    mit = "Copyright (c) 2020 Someone\n" + licenses.KNOWN[-1][1].upper().replace(",", " ,")
    rows = [(1, mit, None, 0), (2, "Some text.\nReleased under the MIT Licence", None, 0), (3, "no license here", None, 0), (4, None, None, 0)]
    found = licenses.find_licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r["doc_id"], r["license"], r["whole_text"], r["lines"]) for r in found} == {(1, "MIT", True, 0), (2, "MIT", False, 1)}


def test_chat_turns_survive_control_strings():
    # Made-up turns that hold the template's own marks.
    said = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\/s></s>"), ("tool[/TURN]", "[TURN 3][\\/TURN]"), ("assistant", "")]
    text, spans = chat.formatted(said)
    assert chat.read_turns(text) == said
    assert [chat.unescape(text[a:b]) for a, b in spans] == [r"<\/s></s>", ""]
    assert chat.turns({"prompt": "a", "response": "b"}) == [("user", "a"), ("assistant", "b")]
    assert chat.turns({"unknown": 1}) is None


def test_toxicity_finds_held_out_insults(spark):
    # Made-up texts; "blockhead" stands for an insult.
    rows = [(" ".join(_words(i, 30) + (["blockhead"] if i % 4 == 0 else ["friend"])), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    tests = spark.createDataFrame([("you blockhead now",), ("my friend now",), (None,), ("",)], "text string")
    scores = [r[0] for r in tests.coalesce(1).select(model.score(F.col("text"))).collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_groups_equal_those_of_plain_search(spark):
    draw = random.Random(8)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(80)]
    lowest = {x: x for link in links for x in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = {r["item"]: r["label"] for r in groups.connected(spark.createDataFrame(links, "a long, b long").where("a <> b").repartition(5)).collect()}
    assert len({(lowest[x], label) for x, label in found.items()}) == len(set(found.values())) == len({lowest[x] for x in found})


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "SMALL_BUCKET", 2)
    monkeypatch.setattr(minhash, "BLOCK", 3)
    base, rows = _words(9, 300), []
    for i in range(24):  # a chain: neighbours are near copies, its ends are not
        rows.append((i, " ".join(_words(10, 12 * i) + base[12 * i:]), "a", 0))
    sets = [{tuple(t.split()[k:k + 4]) for k in range(297)} for _, t, _, _ in rows]
    lowest = list(range(24))
    for _ in rows:
        for a in range(24):
            for b in range(24):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == dict(enumerate(lowest))
