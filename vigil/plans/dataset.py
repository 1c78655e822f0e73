"""The supervised data set: clean samples -> prepared series -> features + labels.

Each step is a lazy DataFrame; nothing is collected. ``Dataset`` memoises the
steps of one data folder. The clean samples, the prepared series and the
frames are written once per session as tables (``vigil.plans.store``), so the
many jobs built on them start from a short plan over Parquet.

Jobs about one study set build the steps for its recordings only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import DEFAULT, FEATURE_SETS, FULL13, TaskParams
from vigil.operators.features import complete_rows, series_frames
from vigil.operators.resample import adaptive_resample
from vigil.plans.store import materialized
from vigil.sources import ingest
from vigil.sources.tables import Tables

MODEL_ROW_COLUMNS = ["recording_id", "line_no", "t_ms", "hr", "spo2", "dt_ms", *FULL13, "y"]


class Dataset:
    """Lazily built, memoised steps of the supervised data set of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT,
                 materialize: bool = True, set_name: str | None = None):
        self.spark = spark
        self.materialize = materialize
        self.data_dir = data_dir
        self.params = params
        self.set_name = set_name
        self.tables = Tables(spark, data_dir)
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name: str, build, keep: bool = False) -> DataFrame:
        """Memoise a step; ``keep`` steps are written once per session and read back."""
        if name not in self._memo:
            if keep and self.materialize:
                self._memo[name] = materialized(self.spark, (name, self.data_dir, self.params, self.set_name), build)
            else:
                self._memo[name] = build()
        return self._memo[name]

    def raw_lines(self) -> tuple[DataFrame, DataFrame]:
        """Stream lines and export lines, of the study set's recordings if one is named."""
        stream, exports = self.tables.trend_samples, self.tables.export_lines
        if self.set_name is None:
            return stream, exports
        members = F.broadcast(self.tables.study_sets.where(F.col("set_name") == self.set_name).select(F.col("recording_id").alias("_member")).distinct())
        return (stream.join(members, F.col("recording_id") == F.col("_member"), "left_semi"),
                exports.join(members, ingest.recording_id_of_file(F.col("file_path")) == F.col("_member"), "left_semi"))

    def clean_samples(self) -> DataFrame:
        return self._get("clean", lambda: ingest.clean_samples(*self.raw_lines()), keep=True)

    def clean_stream_samples(self) -> DataFrame:
        return self._get("clean_stream", lambda: ingest.clean_stream_samples(self.tables.trend_samples))

    def prepared(self) -> DataFrame:
        return self._get("prepared", lambda: adaptive_resample(self.clean_samples(), self.params), keep=True)

    def frames(self) -> DataFrame:
        """Prepared rows with all features, future_min and y (before dropping rows)."""
        return self._get("frames", lambda: series_frames(self.prepared(), self.params), keep=True)

    def model_rows(self) -> DataFrame:
        """Prepared rows complete in all thirteen features, with the label."""
        return self._get("model_rows", lambda: complete_rows(self.frames(), FULL13).select(*MODEL_ROW_COLUMNS))

    def labelled_rows(self) -> DataFrame:
        """The model rows without their features, for jobs that only need the labels: recording_id, line_no, t_ms, spo2, y."""
        return self._get("labelled", lambda: series_frames(
            self.prepared(), self.params, complete=True, columns=["recording_id", "line_no", "t_ms", "spo2", "y"]), keep=True)

    def feature_set_rows(self, name: str) -> DataFrame:
        """Rows complete for one named feature set: recording_id, line_no, t_ms, spo2, features, y."""
        cols = FEATURE_SETS[name]
        return complete_rows(self.frames(), cols).select(
            "recording_id", "line_no", "t_ms", "spo2", F.array(*[F.col(c) for c in cols]).alias("features"), "y")


def model_rows(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT) -> DataFrame:
    return Dataset(spark, data_dir, params).model_rows()


def write_model_rows(spark: SparkSession, data_dir: str, path: str, params: TaskParams = DEFAULT) -> DataFrame:
    """Write the model rows as a Parquet table for training jobs to share; return it re-read.

    Rows are range-partitioned by (recording, time), so a long recording spreads
    over several files while per-recording readers can still skip files.
    """
    rows = model_rows(spark, data_dir, params)
    rows.repartitionByRange("recording_id", "t_ms", "line_no").sortWithinPartitions("recording_id", "t_ms", "line_no") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
