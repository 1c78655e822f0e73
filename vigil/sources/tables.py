"""Declared schemas of the input tables and a reader that infers nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORDINGS = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("case_label", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("monitor_model", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("nominal_ms", T.LongType()),
    T.StructField("notes", T.StringType()),
])

TREND_SAMPLES = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("rel_ms", T.StringType()),
    T.StructField("clock", T.StringType()),
    T.StructField("hr", T.StringType()),
    T.StructField("spo2", T.StringType()),
    T.StructField("resp", T.StringType()),
    T.StructField("etco2", T.StringType()),
    T.StructField("extra", T.ArrayType(T.StringType())),
    T.StructField("arrived_at", T.TimestampType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORE_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("recording_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

STUDY_SETS = T.StructType([
    T.StructField("set_name", T.StringType()),
    T.StructField("recording_id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
])

ALERT_POLICIES = T.StructType([
    T.StructField("policy_id", T.LongType()),
    T.StructField("policy_name", T.StringType()),
    T.StructField("target_recall", T.DoubleType()),
    T.StructField("votes_needed", T.IntegerType()),
    T.StructField("votes_window", T.IntegerType()),
    T.StructField("cost_missed", T.DoubleType()),
    T.StructField("cost_false", T.DoubleType()),
])

SCHEMAS = {
    "recordings": RECORDINGS,
    "trend_samples": TREND_SAMPLES,
    "export_lines": EXPORT_LINES,
    "score_log": SCORE_LOG,
    "study_sets": STUDY_SETS,
    "alert_policies": ALERT_POLICIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
