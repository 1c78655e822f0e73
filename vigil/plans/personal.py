"""Alert thresholds that adapt to a recording while it is monitored, against one common threshold."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.operators import curves as cv
from vigil.plans.scores import Scored, fold_report
from vigil.plans.store import materialized

SERIES = ["model", "recording_id"]
# Blocks whose thresholds one task finds; it starts from the summed score counts of all earlier lines.
SPAN_BLOCKS = 64


def _thresholds(target_recall: float):
    def find(counts: pd.DataFrame) -> pd.DataFrame:
        """Thresholds of one span's blocks, from counts per score and the block from which they are known."""
        scores = np.sort(counts["score"].unique())[::-1]
        pos, neg = np.zeros(len(scores)), np.zeros(len(scores))
        first, end = (int(counts[c].iloc[0]) for c in ("span_from", "span_to"))
        known = dict(list(counts.groupby("place")))
        found = []
        for place in range(first, end):
            if place in known:
                at = np.searchsorted(-scores, -known[place]["score"].to_numpy())
                np.add.at(pos, at, known[place]["pos"].to_numpy())
                np.add.at(neg, at, known[place]["neg"].to_numpy())
                tp, fp = np.cumsum(pos), np.cumsum(neg)
            if tp[-1] and fp[-1]:
                # A score that no line had yet repeats the counts of the one above it, so the first of equals is a real one.
                enough = tp / tp[-1] >= target_recall
                precision = np.where(enough, tp / np.maximum(tp + fp, 1), -1.0)
                best = np.argmax(np.where(precision == precision.max(), tp, -1.0))
                found.append((place, float(scores[best]) if enough.any() else 0.5))
        return pd.DataFrame({**{c: counts[c].iloc[0] for c in SERIES}, "place": [p for p, _ in found], "personal": [t for _, t in found]})
    return find


def compare_thresholds(rows: DataFrame, target_recall: float = 0.80, block_ms: float = 600_000.0, delay_ms: float = 300_000.0,
                       span_blocks: int = SPAN_BLOCKS) -> DataFrame:
    """Alerts of a common and a personal threshold, per model and recording.

    ``rows`` holds model, recording_id, t_ms, y, score and the common
    ``threshold``. A block of time uses the threshold that suits the recording's
    own lines up to ``delay_ms`` before it begins, or the common one while these
    lack a label. Lines are counted per block and score first; a task holds the
    distinct scores of one recording and model.
    """
    rows = (rows.withColumn("block", F.floor(F.col("t_ms") / block_ms)).withColumn("known", F.ceil((F.col("t_ms") + delay_ms) / block_ms))
            .groupBy(*SERIES, "threshold", "block", "known", "score").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg")))
    # Blocks that hold lines are numbered in order; a line is known from the first such block at or after ``known``.
    ordered = Window.partitionBy(*SERIES).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = (rows.select(*SERIES, "block", F.lit(1).alias("held")).union(rows.select(*SERIES, "known", F.lit(0)))
              .groupBy(*SERIES, "block").agg(F.max("held").alias("held"))
              .withColumn("place", F.coalesce(F.sum("held").over(ordered), F.lit(0)))
              .withColumn("n_places", F.sum("held").over(Window.partitionBy(*SERIES))))
    later = places.select(*SERIES, F.col("block").alias("known"), "place", "n_places").where(F.col("place") < F.col("n_places"))
    counts = rows.join(later, [*SERIES, "known"]).groupBy(*SERIES, "place", "n_places", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    spans = F.expr(f"explode(sequence(place div {span_blocks}, (n_places - 1) div {span_blocks}))")
    begin = F.col("span") * span_blocks
    history = (counts.withColumn("span", spans).groupBy(*SERIES, "span", F.greatest("place", begin).alias("place"), "n_places", "score")
               .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    # The first counts of a recording may begin inside a span.
    start = F.min("place").over(Window.partitionBy(*SERIES, "span"))
    history = history.withColumn("span_from", start).withColumn("span_to", F.least(begin + span_blocks, F.col("n_places")))
    found = history.groupBy(*SERIES, "span").applyInPandas(_thresholds(target_recall), "model string, recording_id long, place long, personal double")
    own = places.where(F.col("held") == 1).join(found, [*SERIES, "place"]).select(*SERIES, "block", "personal")
    methods = F.explode(F.array(
        F.struct(F.lit("common").alias("method"), F.col("threshold").alias("used"), F.lit(False).alias("own")),
        F.struct(F.lit("personal").alias("method"), F.coalesce("personal", "threshold").alias("used"), F.col("personal").isNotNull().alias("own"))))
    judged = rows.join(own, [*SERIES, "block"], "left").select(*SERIES, "score", "pos", "neg", methods.alias("m")).select("*", "m.*")
    total = lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0))
    alert = F.col("score") >= F.col("used")
    result = judged.groupBy(*SERIES, "method").agg(
        (total("pos", F.col("own")) + total("neg", F.col("own"))).alias("n_personal"), total("neg", ~alert).alias("TN"), total("neg", alert).alias("FP"),
        total("pos", ~alert).alias("FN"), total("pos", alert).alias("TP"))
    return cv.with_rates(result).select(*SERIES, "method", F.col("n_personal").cast("long"), "TN", "FP", "FN", "TP", "precision", "recall", "f1")


def personal_thresholds(spark: SparkSession, data_dir: str, set_name: str = "cohort_all", target_recall: float = 0.80) -> DataFrame:
    """Personal against common thresholds on the logged scores of held-out folds; a fold's common one is tuned on the others."""
    scored = Scored(spark, data_dir)
    common = (fold_report(scored, set_name, [target_recall]).where(F.col("status") == "ok")
              .select("model", F.col("test_fold").alias("fold"), "threshold"))
    members = scored.tables.study_sets.where(F.col("set_name") == set_name).select("recording_id", "fold").distinct()

    def judged() -> DataFrame:
        rows = scored.rows().drop("fold").join(F.broadcast(members), "recording_id").join(F.broadcast(common), ["model", "fold"])
        return rows.select(*SERIES, "t_ms", "y", "score", "threshold")

    return compare_thresholds(materialized(spark, ("judged_rows", data_dir, set_name, target_recall), judged), target_recall)
