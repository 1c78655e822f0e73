"""Jobs that judge whole recordings: how usable they are, and when they began."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.parsing import null_ratio, parse_number, strip_space
from vigil.operators.cadence import positive_steps, recording_cadence
from vigil.operators.median import exact_median
from vigil.plans.dataset import Dataset
from vigil.plans.profile import missing_ratio, with_lateness
from vigil.plans.store import materialized
from vigil.sources import ingest
from vigil.sources.tables import Tables

KEY = ["recording_id"]

# Both ways in which monitors write their clock, as a shape and a format.
CLOCK_FORMATS = (
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "dd/MM/yyyy HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
)
# Milliseconds since 1970 at which the year 1 begins and the year 9999 ends.
FIRST_MS, END_MS = -62_135_596_800_000.0, 253_402_300_800_000.0


def unsteady_shares(samples: DataFrame) -> DataFrame:
    """Per recording: n_rows, dt_ms, and the share of its time steps that are far from dt_ms.

    Steps below half or above one and a half times the usual one count,
    repeated times (steps of zero) among them.
    """
    cadence = recording_cadence(samples)
    dt = F.col("dt_ms")
    steady = (positive_steps(samples).join(F.broadcast(cadence.select("recording_id", "dt_ms")), KEY)
              .groupBy("recording_id").agg(F.count_if(F.col("step").between(0.5 * dt, 1.5 * dt)).alias("n_steady")))
    n_steps = F.col("n_rows") - 1
    return cadence.join(steady, KEY, "left").select(
        "recording_id", "n_rows", "dt_ms", F.when(dt.isNotNull(), null_ratio(n_steps - F.col("n_steady"), n_steps)).alias("unsteady_share"))


def recording_quality_grade(spark: SparkSession, data_dir: str, good: float = 0.02, fair: float = 0.05, min_rows: int = 10) -> DataFrame:
    """Grade each recording by its shares of missing values, repeated and late lines, and unsteady steps.

    ``good`` and ``fair`` are the largest shares that these grades allow.
    Recordings with too few timed lines, or without a cadence, are unusable.
    """
    t = Tables(spark, data_dir)
    files = t.export_lines.select(ingest.recording_id_of_file(F.col("file_path")).alias("recording_id"))
    every = (t.recordings.select(*KEY).union(t.trend_samples.select(*KEY)).union(files)
             .where(F.col("recording_id").isNotNull()).distinct())
    missing = missing_ratio(spark, data_dir).groupBy(*KEY).agg(F.max("missing_ratio").alias("missing_share"))
    lines = t.trend_samples.groupBy("recording_id", "line_no").agg(F.count("*").alias("n"))
    repeated = lines.groupBy(*KEY).agg(null_ratio(F.sum(F.col("n") - 1), F.sum("n")).alias("repeated_share"))
    late = with_lateness(t).groupBy(*KEY).agg(null_ratio(F.count_if(F.col("lateness_s") > 3600), F.count("*")).alias("late_share"))
    d = every
    for part in (missing, repeated, late, unsteady_shares(Dataset(spark, data_dir).clean_samples())):
        d = d.join(part, KEY, "left")
    shares = ["missing_share", "repeated_share", "late_share", "unsteady_share"]
    worst = F.greatest(*shares)  # passes over nulls
    grade = (F.when(F.col("dt_ms").isNull() | (F.col("n_rows") < min_rows), "unusable")
             .when(F.coalesce(worst, F.lit(0.0)) <= good, "good").when(worst <= fair, "fair").otherwise("poor"))
    return d.select("recording_id", *shares, grade.alias("grade"))


def read_clock(text: Column) -> Column:
    """The time that a monitor's clock shows; null if it isn't an existing date and time."""
    text = strip_space(text)
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(form))) for shape, form in CLOCK_FORMATS])


def clock_lines(t: Tables) -> DataFrame:
    """Timed lines of both sources with the clock's text: recording_id, t_ms, clock."""
    streamed = (t.trend_samples.groupBy("recording_id", "line_no").agg(F.first(F.struct("rel_ms", "clock")).alias("x"))
                .select("recording_id", parse_number(F.col("x.rel_ms")).alias("t_ms"), "x.clock"))
    exported = ingest.export_columns(t.export_lines, {"t_ms": ingest.TIME_COLUMN, "clock": "Clock"})
    exported = exported.select("recording_id", parse_number(F.col("t_ms")).alias("t_ms"), "clock")
    return streamed.union(exported).where(F.col("recording_id").isNotNull() & F.col("t_ms").isNotNull())


def recover_start_times(spark: SparkSession, data_dir: str, tolerance_s: float = 1.0) -> DataFrame:
    """When each recording began: as catalogued or, failing that, by the monitor's own clock.

    Each line with a readable clock implies a start, and their median is the
    clock's. ``status`` tells whether both are known and agree.
    """
    t = Tables(spark, data_dir)
    lines = materialized(spark, ("clock_lines", data_dir), lambda: clock_lines(t))
    start = F.unix_millis(read_clock(F.col("clock"))).cast("double") - F.floor("t_ms").cast("double")
    starts = lines.select("recording_id", start.alias("start")).where((F.col("start") >= FIRST_MS) & (F.col("start") < END_MS))
    found = starts.groupBy(*KEY).agg(F.count("*").alias("n_clocks")).join(exact_median(starts, KEY, "start", "median"), KEY)
    catalogued = t.recordings.select("recording_id", "started_at")
    d = (catalogued.select(*KEY).union(lines.select(*KEY)).distinct().join(catalogued, KEY, "left").join(found, KEY, "left")
         .withColumn("clock_start", F.timestamp_micros((F.col("median") * 1000).cast("long"))))
    apart = F.abs(F.unix_micros("started_at") - F.unix_micros("clock_start"))
    status = (F.when(F.col("started_at").isNull(), F.when(F.col("clock_start").isNull(), "unknown").otherwise("recovered"))
              .when(F.col("clock_start").isNull(), "unchecked").when(apart > tolerance_s * 1e6, "conflict").otherwise("ok"))
    return d.select("recording_id", F.coalesce("started_at", "clock_start").alias("started_at"), "clock_start",
                    F.coalesce("n_clocks", F.lit(0)).cast("long").alias("n_clocks"), status.alias("status"))
