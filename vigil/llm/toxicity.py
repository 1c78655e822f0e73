"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its n-grams of lower-cased bytes. Each n-gram counts with
the log ratio of how often toxic and clean training texts hold it, and a
logistic regression over these scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.groups import saved
from vigil.llm.samples import distinct_texts, labelled_texts
from vigil.llm.words import LOWER, batches

SIZES = (5, 7, 8)
BITS = 20
FEATURES = 2048


def _grams(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the feature number at every byte, and whether the n-gram lies in one text."""
    data = LOWER[data].astype(np.uint64)
    for size in SIZES:
        n = max(0, len(data) - size + 1)
        code = np.full(n, size, np.uint64)
        for i in range(size):
            code = (code << np.uint64(8)) | data[i:i + n]
        inside = np.ones(n + size, bool)
        for back in range(1, size):
            across = bounds[1:-1] - back
            inside[across[across >= 0]] = False
        yield (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS), inside[:n]


def feature_sets(texts: pa.Array, chosen: np.ndarray | None = None) -> Iterator[list[np.ndarray]]:
    """Distinct features of each text, for ranges of texts; only the chosen ones if given."""
    for _, _, data, bounds in batches(texts):
        found = []
        for codes, inside in _grams(data, bounds):
            at = np.flatnonzero(inside if chosen is None else inside & chosen[codes])
            doc = np.searchsorted(bounds, at, "right") - 1
            found.append((doc.astype(np.uint64) << np.uint64(BITS)) | codes[at])
        both = np.unique(np.concatenate(found))
        cuts = np.searchsorted(both, np.arange(1, len(bounds) - 1, dtype=np.uint64) << np.uint64(BITS))
        yield np.split((both & np.uint64((1 << BITS) - 1)).astype(np.int32), cuts)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def text_features(texts: pa.Array) -> pa.Array:
    return pa.array((x for sets in feature_sets(texts) for x in sets), pa.list_(pa.int32()))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 250) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression, by accelerated gradient steps."""
    x = np.column_stack((x, np.ones(len(x), np.float32)))
    ridge = np.full(x.shape[1], penalty, np.float32)
    ridge[-1] = 0
    v = np.random.default_rng(5).normal(size=x.shape[1]).astype(np.float32)
    for _ in range(20):  # the largest curvature sets the step length
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    rate = 1 / (0.3 * np.linalg.norm(x.T @ (x @ v)) / len(x) + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(x) + ridge * ahead
        new = ahead - rate * slope
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], float(w[-1])


class ToxicityModel:
    """Weights of the chosen n-gram features; ``score`` gives the column of scores."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, intercept: float):
        self.features, self.weights, self.intercept = features, weights, intercept

    def score(self, text: Column) -> Column:
        """Score from 0 to 1 of each whole text, higher if toxic is likelier.

        Null and empty texts have no features and get the score of the intercept.
        """
        features, weights, intercept = self.features, self.weights, self.intercept

        @F.arrow_udf(T.DoubleType())
        def score(texts: pa.Array) -> pa.Array:
            chosen = np.zeros(1 << BITS, bool)
            chosen[features] = True
            table = np.zeros(1 << BITS)
            table[features] = weights
            sums = [table[x].sum() for sets in feature_sets(texts, chosen) for x in sets]
            return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + intercept, -500, 500))), pa.float64())

        return score(text)


def fit_toxicity(rows: DataFrame, text_col: str = "text", label_col: str = "toxic", *, most_rows: int = 6000, penalty: float = 1e-4) -> ToxicityModel:
    """Fit on labelled rows (label 0 or 1), on at most ``most_rows`` of them, chosen by a hash of their texts.

    Copies with one label count once, so that they cannot fill the sample. Rows
    with a null label are left out, null texts count as empty. Without
    rows of both labels every text scores the share of label 1 (0 without any
    row). The driver gets the 2,048 most telling features and which of them
    each training row holds, so its memory is bounded.
    """
    source = rows.where(F.col(label_col).isNotNull()).select(F.col(label_col).cast("int").alias("y"), F.col(text_col).alias("text"))
    sample = distinct_texts(source, most_rows)
    sample = saved(sample.repartition(16, F.xxhash64("text")).select("y", text_features("text").alias("features")), "toxicity-sample")
    sizes = {r["y"]: r["n"] for r in sample.groupBy("y").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 500.0 if toxic else -500.0)
    counts = (sample.select("y", F.explode("features").alias("f")).groupBy("f")
              .agg(F.sum("y").alias("toxic"), F.count("*").alias("n")).where("n > 2"))
    p, q = F.col("toxic") / toxic, (F.col("n") - F.col("toxic")) / clean
    best = counts.orderBy(F.desc((p - q) * (p - q) / (p + q)), "f").limit(FEATURES).toPandas().sort_values("f")
    features = best["f"].to_numpy(np.int64)
    ratio = np.log((best["toxic"] + 1) / (toxic + 2)) - np.log((best["n"] - best["toxic"] + 1) / (clean + 2))
    ratio = ratio.to_numpy(np.float32)

    wanted = F.from_json(F.lit(str(features.tolist())), "array<int>")
    held = sample.select("y", F.array_intersect("features", wanted).alias("f")).toPandas()
    x = np.zeros((len(held), len(features)), np.float32)
    for row, own in enumerate(held["f"]):
        at = np.searchsorted(features, own)
        x[row, at] = ratio[at]
    weights, intercept = _logistic(x, held["y"].to_numpy(np.float32), penalty)
    return ToxicityModel(features, weights * ratio, intercept)


def held_out_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document by a model that never saw a third of the labels.

    Rows whose CRC-32 of the id leaves 1 when divided by 3 are held out, so
    their labels measure the scores.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(labelled_texts(docs, labels.where(~held_out), "toxic"))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
