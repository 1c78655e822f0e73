"""Data-quality and preparation jobs: what arrived, what is usable, how it is sampled.

Every function takes ``(spark, data_dir, ...)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.config import DEFAULT, FEATURE_SETS, FULL13, TaskParams
from vigil.functions.parsing import null_ratio, strip_space
from vigil.operators import cadence as cad
from vigil.operators.features import complete_rows, series_frames
from vigil.operators.median import exact_median
from vigil.operators.resample import adaptive_resample, resample
from vigil.operators.sequence import with_halo_blocks, with_positions
from vigil.plans.dataset import Dataset
from vigil.plans.store import materialized
from vigil.sources import ingest
from vigil.sources.tables import Tables

KEY = ["recording_id"]


def _study_recordings(tables: Tables, set_name: str) -> DataFrame:
    """Distinct (recording_id, fold) of one study set (repeated rows count once)."""
    return tables.study_sets.filter(F.col("set_name") == F.lit(set_name)).select("recording_id", "fold").distinct()


# ------------------------------------------------------------------ ingestion

def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean samples parsed from the CSV exports, columns found by header name."""
    return ingest.clean_export_samples(Tables(spark, data_dir).export_lines)


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean samples of both sources."""
    return Dataset(spark, data_dir).clean_samples()


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording and reason, how many raw lines ingestion set aside or repaired."""
    t = Tables(spark, data_dir)
    inv = ingest.line_inventory(t.trend_samples, t.export_lines)
    complete = F.col("has_required")
    reasons = F.array_compact(F.array(
        F.when(F.col("n_copies") > 1, F.struct(F.lit("repeated_delivery").alias("reason"),
                                               (F.col("n_copies") - 1).alias("n"))),
        F.when(complete & F.col("t_ms").isNull(), F.struct(F.lit("no_time").alias("reason"), F.lit(1).cast("long").alias("n"))),
        F.when(complete & F.col("over_long"), F.struct(F.lit("extra_fields").alias("reason"), F.lit(1).cast("long").alias("n"))),
        F.when(complete & F.col("blank"), F.struct(F.lit("empty_line").alias("reason"), F.lit(1).cast("long").alias("n"))),
        F.when(~complete, F.struct(F.lit("missing_column").alias("reason"), F.lit(1).cast("long").alias("n"))),
    ))
    return (inv.select("recording_id", "source", F.explode(reasons).alias("r"))
            .groupBy("recording_id", F.col("r.reason").alias("reason"), "source")
            .agg(F.sum("r.n").cast("long").alias("n_lines"))
            .filter(F.col("n_lines") > 0)
            .select("recording_id", "reason", "source", "n_lines"))


def bad_line_policies(spark: SparkSession, data_dir: str, policy: str = "skip",
                      report_path: str | None = None) -> DataFrame:
    """Clean samples of both sources under a policy for over-long lines.

    ``skip`` drops them; ``warn`` drops them and, when ``report_path`` is given,
    writes one report row per dropped line (source, recording, file, line
    number) there; ``error`` makes the job fail when it meets one. Short lines
    are never dropped. Columns: recording_id, line_no, source, t_ms, hr, spo2.
    """
    if policy not in ("error", "warn", "skip"):
        raise ValueError("policy must be 'error', 'warn' or 'skip'")
    t = Tables(spark, data_dir)
    stream = ingest.stream_lines(t.trend_samples).select(
        "recording_id", "line_no", F.lit("stream").alias("source"), F.lit(None).cast("string").alias("file_path"),
        "t_ms", "hr", "spo2", (F.col("n_extra") > 0).alias("over_long"))
    files = ingest.export_data_lines(t.export_lines).filter(F.col("has_required") & ~F.col("blank")).select(
        "recording_id", "line_no", F.lit("file").alias("source"), "file_path", "t_ms", "hr", "spo2", "over_long")
    lines = stream.unionByName(files).filter(F.col("t_ms").isNotNull())
    if policy == "error":
        lines = lines.withColumn("over_long", F.when(
            F.col("over_long"),
            F.raise_error(F.concat(F.lit("over-long line: recording "), F.col("recording_id").cast("string"),
                                   F.lit(" line "), F.col("line_no").cast("string")))).otherwise(F.lit(False)))
    elif policy == "warn" and report_path is not None:
        (lines.filter(F.col("over_long"))
         .select("source", "recording_id", "file_path", "line_no")
         .write.mode("overwrite").json(report_path))
    return lines.filter(~F.col("over_long")).select("recording_id", "line_no", "source", "t_ms", "hr", "spo2")


def bad_line_policy_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_line_policies(spark, data_dir, "skip")


# ------------------------------------------------------------------ profiling

def _profiled_lines(stream: DataFrame, exports: DataFrame) -> DataFrame:
    """Distinct stream lines and non-blank data lines of complete export files."""
    return ingest.line_inventory(stream, exports).filter(F.col("has_required") & ~F.col("blank"))


def missing_ratio(spark: SparkSession, data_dir: str, set_name: str | None = None) -> DataFrame:
    """Share of missing time, HR and SpO2 values per recording (of a study set), before any row is dropped."""
    lines = _profiled_lines(*Dataset(spark, data_dir, set_name=set_name).raw_lines())
    per = lines.groupBy("recording_id").agg(
        F.avg(F.col("t_ms").isNull().cast("double")).alias("RelativeTimeMilliseconds"),
        F.avg(F.col("hr").isNull().cast("double")).alias("HR"),
        F.avg(F.col("spo2").isNull().cast("double")).alias("SpO2"))
    return per.select("recording_id", F.expr(
        "stack(3, 'RelativeTimeMilliseconds', RelativeTimeMilliseconds, 'HR', HR, 'SpO2', SpO2)"
        " as (column_name, missing_ratio)"))


def recording_diagnostics(spark: SparkSession, data_dir: str, set_name: str = "cohort_all") -> DataFrame:
    """Per requested recording: line counts, usable values, cadence, first failing step."""
    t = Tables(spark, data_dir)
    requested = _study_recordings(t, set_name).select("recording_id").distinct()

    def read() -> DataFrame:
        return ingest.line_inventory(t.trend_samples, t.export_lines).filter(~F.col("blank")).select(
            "recording_id", "t_ms", "hr", "spo2", "has_required")

    inv = materialized(spark, ("line_values", data_dir), read)  # lines are read once, for counts and cadence
    counts = inv.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_total"), F.count("t_ms").alias("n_time_ok"),
        F.count("hr").alias("n_hr_ok"), F.count("spo2").alias("n_sp_ok"),
        F.bool_or(~F.col("has_required")).alias("lacks_column"))
    dt = cad.recording_cadence(inv.filter(F.col("has_required") & F.col("t_ms").isNotNull())).select("recording_id", "dt_ms")
    d = requested.join(counts, KEY, "left").join(dt, KEY, "left")
    read_fail = F.coalesce(F.col("n_total"), F.lit(0)).eqNullSafe(0) | F.coalesce(F.col("lacks_column"), F.lit(False))
    step = (F.when(read_fail, F.lit("read_csv"))
            .when(F.col("n_time_ok") < 10, F.lit("time_clean"))
            .when(F.col("dt_ms").isNull() | (F.col("dt_ms") <= 0), F.lit("dt_ms"))
            .otherwise(F.lit("ok_read")))
    zero = F.lit(0).cast("long")
    return d.select(
        "recording_id", step.alias("step"),
        *[F.when(read_fail, zero).otherwise(F.col(c)).cast("long").alias(c)
          for c in ("n_total", "n_time_ok", "n_hr_ok", "n_sp_ok")],
        F.when(read_fail | (F.col("n_time_ok") < 10), F.lit(None)).otherwise(F.col("dt_ms")).cast("double").alias("dt_ms"))


def with_lateness(t: Tables) -> DataFrame:
    """Timed stream lines of recordings with a known start, with ``lateness_s``: arrival after the line's own wall-clock time."""
    rec = t.recordings.filter(F.col("started_at").isNotNull()).select("recording_id", "started_at")
    late = ((F.unix_micros("arrived_at") - F.unix_micros("started_at")).cast("double") / 1e6
            - F.col("t_ms") / 1000.0)
    return ingest.clean_stream_samples(t.trend_samples).join(rec, KEY).withColumn("lateness_s", late)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late streamed lines land relative to their own wall-clock time, per recording."""
    lines = with_lateness(Tables(spark, data_dir))
    counts = lines.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("lateness_s") > 600).alias("n_late_10m"),
        F.count_if(F.col("lateness_s") > 3600).alias("n_late_1h"),
        F.max("lateness_s").alias("max_lateness_s"))
    return counts.join(exact_median(lines, KEY, "lateness_s", "median_lateness_s"), KEY, "left")


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue with delivered lines and study requests."""
    t = Tables(spark, data_dir)
    cat = t.recordings.select("recording_id", "source")
    stream = t.trend_samples.select("recording_id", "line_no").distinct().groupBy("recording_id") \
        .agg(F.count(F.lit(1)).alias("n_stream_lines"))
    data = t.export_lines.filter((F.col("line_no") > 0) & (strip_space(ingest.strip_line_end(F.col("line"))) != ""))
    files = data.select(ingest.recording_id_of_file(F.col("file_path")).alias("recording_id")) \
        .groupBy("recording_id").agg(F.count(F.lit(1)).alias("n_file_lines"))
    file_ids = t.export_lines.select(ingest.recording_id_of_file(F.col("file_path")).alias("recording_id"))
    study = t.study_sets.select("recording_id").distinct().withColumn("in_study", F.lit(True))
    ids = (cat.select("recording_id").unionByName(t.trend_samples.select("recording_id"))
           .unionByName(t.study_sets.select("recording_id")).unionByName(file_ids)
           .filter(F.col("recording_id").isNotNull()).distinct())
    d = (ids.join(cat.withColumn("in_catalog", F.lit(True)), KEY, "left")
         .join(study, KEY, "left").join(stream, KEY, "left").join(files, KEY, "left"))
    ns = F.coalesce("n_stream_lines", F.lit(0)).cast("long")
    nf = F.coalesce("n_file_lines", F.lit(0)).cast("long")
    in_cat = F.coalesce("in_catalog", F.lit(False))
    issue = (F.when(~in_cat & ((ns > 0) | (nf > 0)), F.lit("not_in_catalog"))
             .when((ns == 0) & (nf == 0), F.lit("not_delivered"))
             .when(((F.col("source") == "stream") & (ns == 0)) | ((F.col("source") == "file") & (nf == 0)),
                   F.lit("source_mismatch"))
             .otherwise(F.lit("ok")))
    return d.select("recording_id", in_cat.alias("in_catalog"), F.coalesce("in_study", F.lit(False)).alias("in_study"),
                    ns.alias("n_stream_lines"), nf.alias("n_file_lines"), issue.alias("issue"))


def min_length_gate(spark: SparkSession, data_dir: str, min_rows: int = 200) -> DataFrame:
    """Recordings with at least ``min_rows`` timed rows before resampling pass."""
    n = Dataset(spark, data_dir).clean_samples().groupBy("recording_id").agg(F.count(F.lit(1)).alias("n_timed"))
    return n.select("recording_id", F.col("n_timed").cast("long"), (F.col("n_timed") >= min_rows).alias("passes"))


def plausibility_mask(spark: SparkSession, data_dir: str, spo2_bounds=(50.0, 100.0),
                      hr_bounds=(20.0, 220.0)) -> DataFrame:
    """Blank implausible vitals in the clean samples, keeping every row."""
    return mask_implausible(Dataset(spark, data_dir).clean_samples(), spo2_bounds, hr_bounds)


def mask_implausible(samples: DataFrame, spo2_bounds=(50.0, 100.0), hr_bounds=(20.0, 220.0)) -> DataFrame:
    return samples.select(
        "recording_id", "line_no", "t_ms",
        F.when(F.col("hr").between(*hr_bounds), F.col("hr")).alias("hr"),
        F.when(F.col("spo2").between(*spo2_bounds), F.col("spo2")).alias("spo2"))


def trend_smoothing(spark: SparkSession, data_dir: str, rows: int = 60) -> DataFrame:
    """Minutes since start, raw vitals and their trailing ``rows``-row means."""
    s = with_positions(Dataset(spark, data_dir).clean_samples(), KEY, ("t_ms", "line_no"), "_rn")
    s = with_halo_blocks(s, "_rn", F.lit(rows - 1), F.lit(0))
    frame = Window.partitionBy("recording_id", "_rblk").orderBy("_rn").rowsBetween(-(rows - 1), 0)
    return (s.select("recording_id", "line_no", (F.col("t_ms") / 60000.0).alias("t_min"), "hr", "spo2",
                     F.avg("hr").over(frame).alias("hr_smooth"), F.avg("spo2").over(frame).alias("spo2_smooth"),
                     "_home")
            .filter("_home").drop("_home"))


def signal_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of plausible HR and SpO2 per recording, all bins present."""
    masked = mask_implausible(Dataset(spark, data_dir).clean_samples())
    long = masked.select("recording_id", F.expr("stack(2, 'HR', hr, 'SpO2', spo2) as (signal, x)")) \
        .filter(F.col("x").isNotNull())
    bounds = long.groupBy("recording_id", "signal").agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    bounds = bounds.select(
        "recording_id", "signal",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    nb = float(bins)

    def edge(b):
        return F.col("lo") + b * (F.col("hi") - F.col("lo")) / nb

    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * nb) + 1, F.lit(1)),
                    F.lit(bins)).cast("int")
    # Settle values that rounding put next to an edge by comparing with the edges themselves.
    fixed = (F.when((F.col("_g") > 1) & (F.col("x") < edge(F.col("_g") - 1)), F.col("_g") - 1)
             .when((F.col("_g") < bins) & (F.col("x") >= edge(F.col("_g"))), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = (long.join(bounds, ["recording_id", "signal"]).withColumn("_g", guess)
              .groupBy("recording_id", "signal", fixed.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (grid.join(counts, ["recording_id", "signal", "bin"], "left")
            .select("recording_id", "signal", F.col("bin").cast("int"),
                    edge(F.col("bin") - 1).alias("bin_lo"), edge(F.col("bin")).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def approx_signal_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based 5th, 50th and 95th percentiles of HR and SpO2 per recording."""
    s = Dataset(spark, data_dir).clean_samples()
    long = s.select("recording_id", F.expr("stack(2, 'HR', hr, 'SpO2', spo2) as (signal, x)")) \
        .filter(F.col("x").isNotNull())
    q = long.groupBy("recording_id", "signal").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("x", [0.05, 0.5, 0.95], accuracy).alias("q"))
    return q.select("recording_id", "signal", F.col("n").cast("long"),
                    F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


# ------------------------------------------------------------------ cadence and resampling

def recording_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of strictly positive time steps per recording."""
    return cad.recording_cadence(Dataset(spark, data_dir).clean_samples())


def cadence_all_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of all time steps per recording, zero steps included."""
    return cad.cadence_all_deltas(Dataset(spark, data_dir).clean_samples())


def approx_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based cadence per recording."""
    return cad.approx_cadence(Dataset(spark, data_dir).clean_samples())


def resample_first_time(spark: SparkSession, data_dir: str, bin_ms: float = 1000.0) -> DataFrame:
    """Fixed bins keeping each bin's first time and mean vitals."""
    return resample(Dataset(spark, data_dir).clean_samples(), bin_ms, "first")


def resample_mean_time(spark: SparkSession, data_dir: str, bin_ms: float = 1000.0) -> DataFrame:
    """Fixed bins keeping each bin's mean time and mean vitals."""
    return resample(Dataset(spark, data_dir).clean_samples(), bin_ms, "mean")


def prepared_series(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT) -> DataFrame:
    """The prepared series: usable cadence, dense recordings resampled."""
    return adaptive_resample(Dataset(spark, data_dir, params).clean_samples(), params)


# ------------------------------------------------------------------ features and labels

def rolling_features(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT) -> DataFrame:
    """The thirteen trailing-window features for every prepared row."""
    prep = Dataset(spark, data_dir, params).prepared()
    return series_frames(prep, params, labels=False).select("recording_id", "line_no", "t_ms", *FULL13)


def lookahead_labels(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT) -> DataFrame:
    """Look-ahead minimum of SpO2 and the event label for every prepared row."""
    prep = Dataset(spark, data_dir, params).prepared()
    return series_frames(prep, params, features=False).select("recording_id", "line_no", "t_ms", "spo2",
                                                              "future_min", "y")


def supervised_rows(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT) -> DataFrame:
    """Model rows: prepared rows complete in all thirteen features, with the label."""
    return Dataset(spark, data_dir, params).model_rows()


def feature_set_rows(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT) -> DataFrame:
    """Rows complete for each named feature set, with that set's feature values."""
    frames = Dataset(spark, data_dir, params).frames()
    parts = []
    for name, cols in FEATURE_SETS.items():
        parts.append(complete_rows(frames, cols).select(
            F.lit(name).alias("feature_set"), "recording_id", "line_no",
            F.array(*[F.col(c) for c in cols]).alias("features"), "y"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _per_recording_model_counts(ds: Dataset) -> DataFrame:
    prep = ds.prepared().groupBy("recording_id").agg(
        F.first("dt_ms").alias("dt_ms"), F.count(F.lit(1)).alias("n_prepared"))
    rows = ds.model_rows().groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_model_rows"), F.avg("y").alias("event_rate"),
        F.count_distinct("y").alias("n_labels"))
    return prep.join(rows, KEY, "left")


def usable_event_share(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT) -> DataFrame:
    """Per prepared recording: usable model rows and the share that precede or hold an event."""
    d = _per_recording_model_counts(Dataset(spark, data_dir, params))
    return d.select("recording_id", "dt_ms", F.col("n_prepared").cast("long"),
                    F.coalesce("n_model_rows", F.lit(0)).cast("long").alias("n_model_rows"),
                    F.col("event_rate").cast("double"))


def single_class_recordings(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT) -> DataFrame:
    """Recordings whose model rows carry fewer than two label values."""
    d = _per_recording_model_counts(Dataset(spark, data_dir, params))
    n_labels = F.coalesce("n_labels", F.lit(0)).cast("int")
    return d.select("recording_id", F.coalesce("n_model_rows", F.lit(0)).cast("long").alias("n_model_rows"),
                    n_labels.alias("n_labels"), (n_labels < 2).alias("single_class"))


def class_balance(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT) -> DataFrame:
    """Count and share of model rows per label value; both labels always present."""
    rows = Dataset(spark, data_dir, params).model_rows()
    agg = rows.agg(F.count_if(F.col("y") == 0).alias("n0"), F.count_if(F.col("y") == 1).alias("n1"))
    total = F.col("n0") + F.col("n1")
    return agg.select(F.explode(F.array(
        F.struct(F.lit(0).alias("y"), F.col("n0").alias("n_rows"), null_ratio(F.col("n0"), total).alias("share")),
        F.struct(F.lit(1).alias("y"), F.col("n1").alias("n_rows"), null_ratio(F.col("n1"), total).alias("share")),
    )).alias("r")).select(F.col("r.y").cast("int").alias("y"), F.col("r.n_rows").cast("long").alias("n_rows"),
                          F.col("r.share").alias("share"))


def chronological_split(spark: SparkSession, data_dir: str, train_share: float = 0.8,
                        params: TaskParams = DEFAULT) -> DataFrame:
    """First ``train_share`` of each recording's model rows in time train, the rest test."""
    return split_in_time(Dataset(spark, data_dir, params).model_rows(), train_share) \
        .select("recording_id", "line_no", "split")


def split_in_time(rows: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Add ``split`` ('train'/'test') by position in time within each recording."""
    pos = with_positions(rows, KEY, ("t_ms", "line_no"), "_rn", total="_n")
    cut = F.floor(F.col("_n") * F.lit(train_share))
    return pos.withColumn("split", F.when(F.col("_rn") <= cut, F.lit("train")).otherwise(F.lit("test"))) \
        .drop("_rn", "_n")


def fold_membership(spark: SparkSession, data_dir: str, set_name: str = "cohort_all",
                    params: TaskParams = DEFAULT) -> DataFrame:
    """Per fold of a study set: its test recordings and the usable training recordings."""
    ds = Dataset(spark, data_dir, params)
    members = _study_recordings(ds.tables, set_name)
    return expand_folds(members, two_class_recordings(ds))


def two_class_recordings(ds: Dataset) -> DataFrame:
    """Recordings whose model rows hold both label values."""
    return ds.model_rows().groupBy("recording_id").agg(F.count_distinct("y").alias("_k")) \
        .filter(F.col("_k") >= 2).select("recording_id")


def expand_folds(members: DataFrame, eligible: DataFrame | None) -> DataFrame:
    """(fold, recording_id, role) rows from distinct (recording_id, fold) members.

    Each fold lists its own recordings as test and the other folds' recordings
    (restricted to ``eligible`` when given) as train.
    """
    folds = members.select(F.col("fold").alias("k")).distinct()
    test = members.select(F.col("fold"), "recording_id", F.lit("test").alias("role"))
    pool = members if eligible is None else members.join(eligible, KEY, "left_semi")
    train = (folds.join(pool, F.col("k") != F.col("fold"))
             .select(F.col("k").alias("fold"), "recording_id", F.lit("train").alias("role")))
    return test.unionByName(train).select(F.col("fold").cast("int"), "recording_id", "role")
