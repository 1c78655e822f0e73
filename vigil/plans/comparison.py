"""Whether one deployed model is really better than another: metrics on shared lines, with bootstrap bounds.

Whole recordings are drawn with replacement, as their lines resemble each other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.parsing import null_ratio, ratio
from vigil.plans.scores import LINE, Scored
from vigil.session import scratch_path

PAIR = ["model_a", "model_b"]
CHUNK_ROWS = 1024


@lru_cache(maxsize=4096)
def times_drawn(place: int, n: int, resamples: int, seed: int) -> np.ndarray:
    """How often recording ``place`` of ``n`` is drawn in each resample of n draws; the first entry is 1, for the data as they are.

    The draws are split between the halves of the recordings, then between
    their halves, and so on. Each split has its own seed, so all tasks agree on
    the same resamples without sharing them.
    """
    low, high, count = 0, n, np.full(resamples, n)
    while high - low > 1:
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).binomial(count, (middle - low) / (high - low))
        low, high, count = (low, middle, left) if place < middle else (middle, high, count - left)
    return np.concatenate(([1.0], count))


def _wins(place: np.ndarray, pos: np.ndarray, neg: np.ndarray, n: int, resamples: int, seed: int) -> np.ndarray:
    """Per resample, the pairs in which a positive row comes before a negative one."""
    before, wins = np.zeros(resamples + 1), np.zeros(resamples + 1)
    for at in range(0, len(place), CHUNK_ROWS):
        part = slice(at, at + CHUNK_ROWS)
        drawn = np.stack([times_drawn(int(p), n, resamples, seed) for p in place[part]])
        seen = before + np.cumsum(drawn * pos[part, None], axis=0)
        wins += np.einsum("ij,ij->j", drawn * neg[part, None], seen)
        before = seen[-1]
    return wins


def _resampled_counts(threshold: float, resamples: int, seed: int):
    def counts(rows: pd.DataFrame) -> pd.DataFrame:
        n = int(rows["n_recordings"].iloc[0])
        # Tied pairs count half: the mean of positives first and negatives first.
        wins = sum(_wins(*(ordered[c].to_numpy() for c in ("place", "pos", "neg")), n, resamples, seed) for ordered in (
            rows.sort_values(["score", "y"], ascending=[False, first]) for first in (False, True))) / 2
        rows = rows.assign(tp=rows["pos"] * (rows["score"] >= threshold), fp=rows["neg"] * (rows["score"] >= threshold))
        sums = np.zeros((4, resamples + 1))
        for place, own in rows.groupby("place")[["pos", "neg", "tp", "fp"]].sum().iterrows():
            sums += own.to_numpy(dtype=float)[:, None] * times_drawn(int(place), n, resamples, seed)
        head = {c: rows[c].iloc[0] for c in (*PAIR, "side", "stretch")}
        return pd.DataFrame({**head, "resample": np.arange(resamples + 1), "wins": wins, **dict(zip(("pos", "neg", "tp", "fp"), sums))})
    return counts


def compare_models(paired: DataFrame, threshold: float = 0.5, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """ROC AUC, precision and recall of two models and bounds of their difference.

    ``paired`` holds model_a, model_b, recording_id, y, score_a and score_b.
    ``lo`` and ``hi`` bound the middle 95 % of the difference over resamples.
    Scores are sorted into stretches of similar size; each gives its sums for
    all resamples, and running sums put the stretches together.
    """
    spark = paired.sparkSession
    number = F.row_number().over(Window.partitionBy(*PAIR).orderBy("recording_id")) - 1
    places = (paired.select(*PAIR, "recording_id").distinct().withColumn("place", number)
              .withColumn("n_recordings", F.count("*").over(Window.partitionBy(*PAIR))))
    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"]))
    counts = (paired.select(*PAIR, "recording_id", "y", sides.alias("s")).groupBy(*PAIR, "recording_id", "y", "s.side", "s.score")
              .agg(F.count("*").alias("n")).join(places, [*PAIR, "recording_id"]))
    path = scratch_path(spark, "sorted-pairs")
    (counts.select(*PAIR, "side", "score", "y", "place", "n_recordings", (F.col("n") * F.col("y")).alias("pos"), (F.col("n") * (1 - F.col("y"))).alias("neg"))
     .repartitionByRange(*PAIR, "side", "score").withColumn("stretch", F.spark_partition_id()).write.parquet(path))
    sums = spark.read.parquet(path).groupBy(*PAIR, "side", "stretch").applyInPandas(
        _resampled_counts(threshold, resamples, seed),
        "model_a string, model_b string, side string, stretch int, resample int, wins double, pos double, neg double, tp double, fp double")
    higher = Window.partitionBy(*PAIR, "side", "resample").orderBy(F.col("stretch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = (sums.withColumn("wins", F.col("wins") + F.col("neg") * F.coalesce(F.sum("pos").over(higher), F.lit(0.0)))
             .groupBy(*PAIR, "side", "resample").agg(*[F.sum(c).alias(c) for c in ("wins", "pos", "neg", "tp", "fp")]))
    metrics = {"roc_auc": null_ratio(F.col("wins"), F.col("pos") * F.col("neg")), "precision": ratio(F.col("tp"), F.col("tp") + F.col("fp")),
               "recall": ratio(F.col("tp"), F.col("pos"))}
    long = whole.select(*PAIR, "side", "resample", F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in metrics.items()])).alias("m"))
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("m.value")))
    both = (long.groupBy(*PAIR, "m.metric", "resample").agg(of("a").alias("value_a"), of("b").alias("value_b"))
            .withColumn("difference", F.col("value_a") - F.col("value_b")))
    known = F.col("resample") == 0
    bound = lambda share: F.expr(f"percentile_disc({share}) within group (order by if(resample > 0, difference, null))")
    found = both.groupBy(*PAIR, "metric").agg(*[F.max(F.when(known, F.col(c))).alias(c) for c in ("value_a", "value_b", "difference")],
                                              bound(0.025).alias("lo"), bound(0.975).alias("hi"))
    return found.join(places.groupBy(*PAIR).agg(F.count("*").alias("n_recordings")), PAIR).select(
        *PAIR, "metric", "n_recordings", "value_a", "value_b", "difference", "lo", "hi")


def model_difference(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Each two deployed models compared on the lines that both scored."""
    rows = Scored(spark, data_dir).rows()
    first = rows.select(*LINE, "y", F.col("model").alias("model_a"), F.col("score").alias("score_a"))
    second = rows.select(*LINE, F.col("model").alias("model_b"), F.col("score").alias("score_b"))
    return compare_models(first.join(second, LINE).where(F.col("model_a") < F.col("model_b")), threshold)
