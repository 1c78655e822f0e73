"""Jobs that watch deployed models: drift of their scores, early warnings missed, alarm load of wards, calibration."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.parsing import null_ratio
from vigil.operators.sequence import with_previous, with_running_sum
from vigil.plans.profile import mask_implausible
from vigil.plans.scores import Scored, alarm_burden, merge_scores
from vigil.session import scratch_path
from vigil.sources import ingest
from vigil.sources.tables import Tables

KEY = ["recording_id"]


def _largest_gaps(scores: pd.DataFrame, weeks: pd.DataFrame) -> pd.DataFrame:
    """Per week, the largest gap that its scores of one stretch show between the two cumulative shares.

    The gap can only be largest at one of the week's scores or just below one.
    """
    found = []
    scores = scores.sort_values("score")
    week, score, n = (scores[c].to_numpy() for c in ("week", "score", "n"))
    for row in weeks[weeks["n_earlier"] > 0].itertuples():
        own, earlier = week == row.week, week < row.week
        if own.any():
            values, count = score[own], np.cumsum(np.concatenate(([0], n[own])))
            others, total = score[earlier], np.cumsum(np.concatenate(([0], n[earlier])))
            gaps = [np.abs((row.lower + count[ends]) / row.n_scores - (row.lower_earlier + total[np.searchsorted(others, values, side)]) / row.n_earlier)
                    for ends, side in ((slice(1, None), "right"), (slice(None, -1), "left"))]
            found.append((row.model, row.week, float(np.max(gaps))))
    return pd.DataFrame(found, columns=["model", "week", "gap"])


def weekly_drift(scores: DataFrame) -> DataFrame:
    """How far each week's scores (model, week, score) depart from all earlier ones of the model.

    Columns: model, week, n_scores, mean_score and drift, the largest difference
    between the two cumulative distributions (null in a model's first week).
    Scores are sorted into stretches of similar size. Within a stretch both
    distributions are exact, as small tables tell what lies below it, so no
    score is copied per week and no model is one task.
    """
    counts = scores.groupBy("model", "week", "score").agg(F.count("*").alias("n"))
    path = scratch_path(scores.sparkSession, "sorted-scores")
    counts.repartitionByRange("model", "score").withColumn("stretch", F.spark_partition_id()).write.parquet(path)
    counts = scores.sparkSession.read.parquet(path)
    totals = counts.groupBy("model", "week").agg(F.sum("n").alias("n_scores"), (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"))
    earlier = Window.partitionBy("model").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("n_earlier", F.coalesce(F.sum("n_scores").over(earlier), F.lit(0)))
    held = counts.groupBy("model", "stretch", "week").agg(F.sum("n").alias("n"))
    below = Window.partitionBy("model", "week").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("model", "stretch").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    grid = (held.select("model", "stretch").distinct().join(totals, "model").join(held, ["model", "stretch", "week"], "left")
            .withColumn("lower", F.coalesce(F.sum("n").over(below), F.lit(0)))
            .withColumn("lower_earlier", F.coalesce(F.sum("lower").over(before), F.lit(0)))
            .select("model", "stretch", "week", "n_scores", "n_earlier", "lower", "lower_earlier"))
    grid = grid.toDF(*grid.columns)  # columns of its own, apart from those of the counts
    kind = scores.schema["week"].dataType.simpleString()
    gaps = counts.groupBy("model", "stretch").cogroup(grid.groupBy("model", "stretch")).applyInPandas(_largest_gaps, f"model string, week {kind}, gap double")
    return (totals.join(gaps.groupBy("model", "week").agg(F.max("gap").alias("drift")), ["model", "week"], "left")
            .select("model", "week", "n_scores", "mean_score", "drift"))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly drift of the logged scores, each log entry counted once."""
    log = Tables(spark, data_dir).score_log.where(F.col("score").isNotNull() & ~F.isnan("score"))
    once = log.groupBy("log_id").agg(F.first(F.struct("model", "scored_at", "score")).alias("x"))
    return weekly_drift(once.select("x.model", F.date_trunc("week", "x.scored_at").cast("date").alias("week"), "x.score"))


def episodes(samples: DataFrame, below: float = 98.0, gap_ms: float = 300_000.0) -> DataFrame:
    """Stretches of low SpO2 (recording_id, t_ms, spo2 in) whose low lines follow each other within ``gap_ms``.

    Columns: recording_id, episode (from 1 in time order), onset_ms, duration_s, min_spo2.
    """
    low = samples.where(F.col("spo2") < below).groupBy("recording_id", "t_ms").agg(F.min("spo2").alias("spo2"))
    low = with_previous(low, KEY, "t_ms", "_before")
    begins = (F.col("_before").isNull() | (F.col("t_ms") - F.col("_before") > gap_ms)).cast("long")
    numbered = with_running_sum(low.withColumn("_begins", begins), KEY, ["t_ms"], "_begins", "episode")
    return (numbered.groupBy("recording_id", F.col("episode").cast("int").alias("episode"))
            .agg(F.min("t_ms").alias("onset_ms"), ((F.max("t_ms") - F.min("t_ms")) / 1000.0).alias("duration_s"), F.min("spo2").alias("min_spo2")))


def desaturation_lead_time(spark: SparkSession, data_dir: str, threshold: float = 0.5, window_ms: float = 300_000.0) -> DataFrame:
    """For each desaturation episode and model: scores and alerts in the window before it, and the earliest alert's lead."""
    t = Tables(spark, data_dir)
    samples = ingest.clean_stream_samples(t.trend_samples, keep_arrival=False)
    current = merge_scores(t.score_log).where(F.col("score").isNotNull())
    scored = current.join(samples, ["recording_id", "line_no"]).select("recording_id", "model", "t_ms", "score")
    found = episodes(mask_implausible(samples)).join(scored.select("recording_id", "model").distinct(), "recording_id")
    # A window touches two of the time buckets that are as long as it, so lines meet few episodes besides their own.
    bucket = F.floor(F.col("t_ms") / window_ms)
    last = F.floor(F.col("onset_ms") / window_ms)
    near = found.select("recording_id", "model", "episode", "onset_ms", F.explode(F.array(last - 1, last)).alias("bucket"))
    ahead = (near.join(scored.withColumn("bucket", bucket), ["recording_id", "model", "bucket"])
             .where((F.col("t_ms") >= F.col("onset_ms") - window_ms) & (F.col("t_ms") < F.col("onset_ms"))))
    alert = F.col("score") >= threshold
    seen = ahead.groupBy("recording_id", "model", "episode").agg(
        F.count("*").alias("n_scored"), F.count_if(alert).alias("n_alerts"), F.max(F.when(alert, (F.col("onset_ms") - F.col("t_ms")) / 1000.0)).alias("lead_s"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (found.join(seen, ["recording_id", "model", "episode"], "left")
            .select("recording_id", "model", "episode", "onset_ms", "duration_s", "min_spo2", count("n_scored"), count("n_alerts"), "lead_s"))


def alarm_burden_by_ward(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Alarm onsets per monitored hour of each ward and model; recordings without a ward are a group of their own."""
    wards = Tables(spark, data_dir).recordings.select("recording_id", "ward")
    return (alarm_burden(spark, data_dir, threshold).join(wards, "recording_id", "left").groupBy("ward", "model")
            .agg(F.count("*").alias("n_recordings"), F.sum("n_onsets").alias("n_onsets"), F.sum("hours").alias("hours"))
            .withColumn("onsets_per_hour", null_ratio(F.col("n_onsets"), F.col("hours"))))


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean score beside the observed event rate in equal score bins of each model, empty bins included."""
    rows = Scored(spark, data_dir).rows()
    edges = F.array(*[F.lit(b / bins) for b in range(1, bins)])
    number = (F.size(F.filter(edges, lambda edge: edge <= F.col("score"))) + 1).alias("bin")
    held = rows.groupBy("model", number).agg(F.count("*").alias("n_rows"), F.sum("y").alias("n_events"), F.avg("score").alias("mean_score"))
    every = held.select("model").distinct().withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (every.join(held, ["model", "bin"], "left")
            .select("model", "bin", ((F.col("bin") - 1) / bins).alias("bin_lo"), (F.col("bin") / bins).alias("bin_hi"), zero("n_rows"), zero("n_events"),
                    "mean_score", null_ratio(F.col("n_events"), F.col("n_rows")).alias("event_rate")))
