"""Streaming jobs: ingest trend lines and keep features, labels, warnings and voted alerts current.

Each job runs a restartable Structured Streaming query over the raw table(s)
until everything available has been processed and returns the maintained
table. ``root`` names the folder holding the job's tables and checkpoint;
re-running with the same ``root`` resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import DEFAULT, FULL13, TaskParams
from vigil.functions.parsing import parse_number
from vigil.operators.alerts import time_at_level, vote_filter, with_changes
from vigil.operators.features import complete_rows, series_frames
from vigil.operators.models import load_or_fit
from vigil.operators.resample import adaptive_resample
from vigil.operators.sequence import together
from vigil.plans.dataset import Dataset
from vigil.plans.models import set_members, two_class
from vigil.plans.scores import merge_scores
from vigil.sources.tables import Tables
from vigil.streaming.maintain import RecordingStream, read_stream

KEY = "recording_id bigint, line_no bigint"
SAMPLES = f"{KEY}, t_ms double, hr double, spo2 double"
FEATURES = ", ".join(f"{c} double" for c in FULL13)
FRAMES = f"{KEY}, t_ms double, spo2 double, {FEATURES}, future_min double, y int"
SCORES = f"{KEY}, model string, model_version string, score double, scored_at timestamp, log_id bigint"
VOTES = f"{KEY}, model string, t_ms double, score double, alert int, vote_alert int"
CHANGES = "recording_id bigint, model string, line_no bigint, t_ms double, change string"


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _parsed(lines: DataFrame) -> DataFrame:
    return lines.select("recording_id", "line_no", *[parse_number(F.col(c)).alias(name) for c, name in (("rel_ms", "t_ms"), ("hr", "hr"), ("spo2", "spo2"))])


def _once(lines: DataFrame) -> DataFrame:
    """Each stored line once; repeated deliveries are exact copies."""
    others = [c for c in lines.columns if c not in ("recording_id", "line_no")]
    return together(lines, "recording_id", "line_no").groupBy("recording_id", "line_no").agg(*[F.first(c).alias(c) for c in others])


def ingest_trend_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream trend lines into a clean sample table keyed by (recording_id, line_no).

    Lines without a usable time go to a quarantine table with their raw fields
    and a reason. The stream keeps no state of its own, so a line counts however
    late it arrives; repeated deliveries are dropped where the table is read.
    """
    job = RecordingStream(spark, root, "ingest", {
        "samples": f"{SAMPLES}, arrived_at timestamp",
        "quarantine": f"{KEY}, rel_ms string, hr string, spo2 string, arrived_at timestamp, reason string"})

    def on_batch(batch: DataFrame) -> DataFrame:
        time = parse_number(F.col("rel_ms"))
        job.store("samples", batch.where(time.isNotNull()).select("recording_id", "line_no", time.alias("t_ms"), parse_number(F.col("hr")).alias("hr"),
                                                                  parse_number(F.col("spo2")).alias("spo2"), "arrived_at"))
        job.store("quarantine", batch.where(time.isNull()).select(
            "recording_id", "line_no", "rel_ms", "hr", "spo2", "arrived_at", F.lit("no_time").alias("reason")))
        return batch.select("recording_id").distinct()

    job.run(read_stream(spark, data_dir, "trend_samples"), on_batch)
    return _once(job.read("samples").drop("batch"))


def _maintained(job: RecordingStream, data_dir: str, table: str, result: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep ``table`` equal to ``result`` of all clean stream samples, recomputing the recordings that a batch touches."""
    def on_batch(batch: DataFrame) -> DataFrame:
        job.store("lines", _parsed(batch))
        new = job.read("lines").where(F.col("batch") == job.attempt[0]).select("recording_id").distinct()
        samples = _once(job.read("lines", new).drop("batch")).where(F.col("t_ms").isNotNull())
        job.store(table, result(samples).select(*_names(job.tables[table])))
        return new

    job.run(read_stream(job.spark, data_dir, "trend_samples"), on_batch)
    return job.current(table)


def stream_rolling_features(spark: SparkSession, data_dir: str, root: str | None = None, params: TaskParams = DEFAULT) -> DataFrame:
    """Trailing features of the streamed recordings, kept current as lines arrive."""
    job = RecordingStream(spark, root, "features", {"lines": SAMPLES, "features": f"{KEY}, t_ms double, {FEATURES}"})
    return _maintained(job, data_dir, "features", lambda samples: series_frames(adaptive_resample(samples, params), params, labels=False))


def stream_event_labels(spark: SparkSession, data_dir: str, root: str | None = None, params: TaskParams = DEFAULT) -> DataFrame:
    """Look-ahead labels of the streamed recordings, revised when late lines land."""
    job = RecordingStream(spark, root, "labels", {"lines": SAMPLES, "labels": f"{KEY}, t_ms double, spo2 double, future_min double, y int"})
    return _maintained(job, data_dir, "labels", lambda samples: series_frames(adaptive_resample(samples, params), params, features=False))


def live_early_warning(spark: SparkSession, data_dir: str, root: str | None = None, set_name: str = "pilot",
                       target_recall: float = 0.80, params: TaskParams = DEFAULT) -> DataFrame:
    """Warnings on every streamed recording outside a study set, by one model fitted on the set.

    The model is saved with its scaling and threshold below ``root``; later runs
    load it and fit nothing. Without rows of both labels there are no warnings.
    """
    job = RecordingStream(spark, root, "warnings", {
        "lines": SAMPLES, "warnings": f"{KEY}, t_ms double, spo2 double, score double, threshold double, alert int"})
    members = set_members(spark, data_dir, set_name).select("recording_id").distinct()

    def training() -> DataFrame:
        rows = Dataset(spark, data_dir, params, set_name=set_name).model_rows()
        return rows.join(F.broadcast(two_class(rows)), "recording_id", "left_semi")

    model = load_or_fit(spark, f"{job.root}/model", "gbt", training, FULL13, target_recall)

    def warnings(samples: DataFrame) -> DataFrame:
        rows = complete_rows(series_frames(adaptive_resample(samples.join(F.broadcast(members), "recording_id", "left_anti"), params), params, labels=False))
        return model.score(rows).withColumn("threshold", F.lit(model.threshold)).withColumn("alert", (F.col("score") >= model.threshold).cast("int"))

    if model is None:
        return spark.createDataFrame([], job.tables["warnings"])
    return _maintained(job, data_dir, "warnings", warnings)


def _voted(spark: SparkSession, data_dir: str, root: str | None, threshold: float, k: int, n: int) -> RecordingStream:
    """Keep voted alerts, and the feed of their changes, current from streamed lines and scores."""
    job = RecordingStream(spark, root, "votes", {"lines": SAMPLES, "scores": SCORES, "votes": VOTES, "changes": CHANGES, "feed": f"{CHANGES}, withdrawn boolean"})
    lines, scores = read_stream(spark, data_dir, "trend_samples"), read_stream(spark, data_dir, "score_log")
    lines = lines.select(F.struct("recording_id", "line_no", "rel_ms", "hr", "spo2").alias("line"))
    both = lines.unionByName(scores.select(F.struct(*_names(SCORES)).alias("entry")), allowMissingColumns=True)

    def on_batch(batch: DataFrame) -> DataFrame:
        job.store("lines", _parsed(batch.where("line is not null").select("line.*")))
        job.store("scores", batch.where("entry is not null").select("entry.*"))
        new = (job.read("lines").select("recording_id", "batch").union(job.read("scores").select("recording_id", "batch"))
               .where(F.col("batch") == job.attempt[0]).select("recording_id").distinct())
        samples = _once(job.read("lines", new).drop("batch")).where(F.col("t_ms").isNotNull()).select("recording_id", "line_no", "t_ms")
        current = merge_scores(job.read("scores", new).drop("batch")).where(F.col("score").isNotNull())
        rows = current.join(samples, ["recording_id", "line_no"]).withColumn("alert", (F.col("score") >= threshold).cast("int"))
        job.store("votes", vote_filter(rows, ["recording_id", "model"], [(k, n)]).select(*_names(VOTES)))

        votes = job.read("votes", new).where(F.col("batch") == job.attempt[0]).drop("batch")
        job.store("changes", with_changes(votes, ["recording_id", "model"], "vote_alert").select(*_names(CHANGES)))
        now = job.read("changes", new).where(F.col("batch") == job.attempt[0]).drop("batch")
        before = job.current("changes", new, earlier=True)
        job.store("feed", now.exceptAll(before).withColumn("withdrawn", F.lit(False)).union(before.exceptAll(now).withColumn("withdrawn", F.lit(True))))
        return new

    job.run(both, on_batch)
    return job


def stream_vote_alerts(spark: SparkSession, data_dir: str, root: str | None = None, threshold: float = 0.5,
                       k: int = 5, n: int = 7) -> DataFrame:
    """k-of-n voted alerts from streamed scores over streamed lines, ordered by line time."""
    return _voted(spark, data_dir, root, threshold, k, n).current("votes")


def alert_change_feed(spark: SparkSession, data_dir: str, root: str | None = None, threshold: float = 0.5,
                      k: int = 5, n: int = 7) -> DataFrame:
    """The moments at which a voted alert is raised or cleared.

    The table ``feed`` below ``root`` holds each change once, in the batch that
    showed it, and once more as withdrawn if later input disproves it. What is
    returned are the changes that still hold.
    """
    return _voted(spark, data_dir, root, threshold, k, n).current("changes")


def alarm_spans(changes: DataFrame, votes: DataFrame) -> DataFrame:
    """Alarms as steps: +1 where one is raised, -1 where it is cleared or, if it never is, at the last scored row.

    Columns: recording_id, model, t_ms, step.
    """
    key = ["recording_id", "model"]
    steps = changes.select(*key, "t_ms", F.when(F.col("change") == "raised", 1).otherwise(-1).alias("step"))
    still_on = steps.groupBy(*key).agg(F.sum("step").alias("on")).where(F.col("on") > 0).select(*key)
    ends = votes.groupBy(*key).agg(F.max("t_ms").alias("t_ms")).join(still_on, key, "left_semi")
    return steps.union(ends.select(*key, "t_ms", F.lit(-1)))


def simultaneous_alarms(spark: SparkSession, data_dir: str, root: str | None = None, threshold: float = 0.5,
                        k: int = 5, n: int = 7) -> DataFrame:
    """Hours during which exactly ``n_at_once`` recordings of a ward are in alarm, per model.

    Recordings without a catalogued start are left out; those without a ward are a group of their own.
    """
    job = _voted(spark, data_dir, root, threshold, k, n)
    placed = Tables(spark, data_dir).recordings.where(F.col("started_at").isNotNull()).select(
        "recording_id", F.coalesce(F.concat(F.lit("="), "ward"), F.lit("")).alias("place"), (F.unix_micros("started_at") / 1000.0).alias("start"))
    events = alarm_spans(job.current("changes"), job.current("votes")).join(placed, "recording_id").withColumn("at", F.col("start") + F.col("t_ms"))
    return time_at_level(events, ["place", "model"], "at", "step").select(
        F.when(F.col("place") != "", F.substring("place", 2, 2**31 - 1)).alias("ward"), "model",
        F.col("level").alias("n_at_once"), (F.col("ms") / 3_600_000.0).alias("hours"))
