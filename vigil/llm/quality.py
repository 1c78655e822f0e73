"""Quality grades by ordinal regression on hashed text.

All grades share one set of feature weights; ordered thresholds cut the score
into grades (cumulative link model). A text's features are its hashed n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.groups import saved
from vigil.llm.samples import distinct_texts, labelled_texts
from vigil.llm.toxicity import BITS, feature_sets, text_features

FEATURES = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _ordinal(x: np.ndarray, level: np.ndarray, levels: int, penalty: float, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of the levels 0 to ``levels`` - 1."""
    above = np.array([(level > k).mean() for k in range(levels - 1)])
    cuts = np.log((1 - above) / above)
    w = np.zeros(x.shape[1])
    speed, rate = np.zeros(x.shape[1] + levels - 1), 4 / max(1.0, float((x * x).sum(axis=1).mean()))
    for _ in range(steps):
        score = x @ w
        # P(level) = S(cuts[level] - score) - S(cuts[level - 1] - score), with S = 0 and 1 beyond the ends
        ends = np.concatenate(([-np.inf], cuts, [np.inf]))
        high, low = _sigmoid(ends[level + 1] - score), _sigmoid(ends[level] - score)
        share = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / share, low * (1 - low) / share
        slope = np.concatenate((x.T @ (down - up) / len(x) - penalty * w,
                                [(up[level == k].sum() - down[level == k + 1].sum()) / len(x) for k in range(levels - 1)]))
        speed = 0.9 * speed + rate * slope
        w, cuts = w + speed[:x.shape[1]], np.maximum.accumulate(cuts + speed[x.shape[1]:])
    return w, cuts


class QualityModel:
    """Shared weights and ordered thresholds of the known grades."""

    def __init__(self, grades: np.ndarray, features: np.ndarray, weights: np.ndarray, cuts: np.ndarray):
        self.grades, self.features, self.weights, self.cuts = grades, features, weights, cuts

    def grade(self, text: Column) -> Column:
        """Struct of expected_grade and tail_probability, the chance of the highest grade; null texts count as empty."""
        grades, features, weights, cuts = self.grades, self.features, self.weights, self.cuts

        @F.arrow_udf(T.StructType().add("expected_grade", "double").add("tail_probability", "double"))
        def grade(texts: pa.Array) -> pa.Array:
            chosen, table = np.zeros(1 << BITS, bool), np.zeros(1 << BITS)
            chosen[features], table[features] = True, weights
            score = np.array([table[x].sum() / np.sqrt(len(x) + 1) for sets in feature_sets(texts, chosen) for x in sets], float)
            above = _sigmoid(score[:, None] - cuts)
            expected = grades[0] + above @ np.diff(grades)
            tail = above[:, -1] if len(cuts) else np.ones(len(score))
            return pa.StructArray.from_arrays([pa.array(expected, pa.float64()), pa.array(tail, pa.float64())], ["expected_grade", "tail_probability"])

        return grade(text)


def fit_quality(rows: DataFrame, text_col: str = "text", grade_col: str = "quality", *, most_rows: int = 6000, penalty: float = 1e-4) -> QualityModel:
    """Fit on graded rows (any whole numbers), at most ``most_rows`` of them, chosen by a hash of their texts.

    Copies with one grade count once, so that they cannot fill the sample. Rows
    with a null grade are left out and null texts count as empty. With
    one grade only, every text gets it; without any, the grade is 0. The
    driver gets the 2,048 features most correlated with the grade.
    """
    source = rows.where(F.col(grade_col).isNotNull()).select(F.col(grade_col).cast("double").alias("y"), F.col(text_col).alias("text"))
    sample = distinct_texts(source, most_rows).repartition(16, F.xxhash64("text"))
    sample = saved(sample.select("y", text_features("text").alias("features")), "quality-sample")
    n, mean = sample.agg(F.count("*"), F.avg("y")).first()
    counts = sample.select("y", F.explode("features").alias("f")).groupBy("f").agg(F.count("*").alias("n"), F.sum(F.col("y") - F.lit(mean or 0.0)).alias("lean"))
    best = counts.where((F.col("n") > 2) & (F.col("n") < n)).orderBy(F.desc(F.col("lean") * F.col("lean") / (F.col("n") * (n - F.col("n")))), "f").limit(FEATURES)
    features = np.sort(best.toPandas()["f"].to_numpy(np.int64))
    held = sample.select("y", F.array_intersect("features", F.from_json(F.lit(str(features.tolist())), "array<int>")).alias("f")).toPandas()
    grades, level = np.unique(held["y"].to_numpy(float), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades if len(grades) else np.zeros(1), features[:0], np.zeros(0), np.zeros(0))
    x = np.zeros((len(held), len(features)))
    for row, own in enumerate(held["f"]):
        x[row, np.searchsorted(features, own)] = 1 / np.sqrt(len(own) + 1)
    return QualityModel(grades, features, *_ordinal(x, level, len(grades), penalty))


def held_out_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Expected grade of every document and whether to keep it, by a model that never saw a third of the ratings."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_quality(labelled_texts(docs, labels.where(~held_out), "quality"))
    return (docs.select("doc_id", held_out.alias("held_out"), model.grade(F.col("text")).alias("grade"))
            .select("doc_id", "held_out", "grade.*").withColumn("kept", F.col("tail_probability") >= 0.5))
