"""Keep per-recording tables current as raw lines stream in.

A Structured Streaming query reads the raw table(s) and hands every micro-batch
to ``foreachBatch``. A batch stores its raw rows, computes the results of the
recordings it touched from all their stored rows, and stores these too. The
newest batch of a recording holds its result, so late lines revise it and a
result that no longer holds is gone, without any file being changed.

Every attempt at a batch writes folders of its own and counts once its list of
touched recordings is complete. A restart after a stop thus neither loses nor
repeats rows. Tables are split into buckets of recordings, and a batch reads
only the buckets that it touched. Lists of recordings are broadcast to the
stored rows, so that a long recording is never gathered in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import scratch_path
from vigil.sources.tables import SCHEMAS, table_path

BUCKETS = 64


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table of the data folder as a stream, with its declared schema.

    A table stored as a folder of Parquet files is watched as that folder; a
    table stored as a single file is watched through its parent folder with a
    file-name filter, since file streams watch folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


class RecordingStream:
    """Tables below ``root`` that one streaming query maintains; ``tables`` gives their columns, recording_id first."""

    def __init__(self, spark: SparkSession, root: str | None, name: str, tables: dict[str, str]):
        self.spark = spark
        self.root = (root or scratch_path(spark, f"stream-{name}")).rstrip("/")
        self.tables = {**tables, "touched": "recording_id bigint"}
        self.attempt: tuple[int, str] | None = None

    def _attempts(self) -> dict[int, str]:
        """The folder name of every batch that counts: complete ones before the current one, and the current one."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/touched/attempt=*/_SUCCESS")
        done = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        names = sorted(status.getPath().getParent().getName().removeprefix("attempt=") for status in done or [])
        found = {int(name.split("-")[0]): name for name in names}
        if self.attempt:
            found = {batch: name for batch, name in found.items() if batch < self.attempt[0]} | dict([self.attempt])
        return found

    def store(self, table: str, rows: DataFrame) -> None:
        """Add rows to a table as part of the current batch."""
        batch, name = self.attempt
        (rows.withColumn("batch", F.lit(batch).cast("long")).withColumn("bucket", F.pmod(F.xxhash64("recording_id"), F.lit(BUCKETS)).cast("int"))
         .write.partitionBy("bucket").parquet(f"{self.root}/{table}/attempt={name}"))

    def read(self, table: str, recordings: DataFrame | None = None) -> DataFrame:
        """Stored rows with the number of their batch, of all recordings or of those given."""
        schema = f"{self.tables[table]}, batch bigint, attempt string, bucket int"
        paths = [f"{self.root}/{table}/attempt={name}" for name in self._attempts().values()]
        paths = [path for path in paths if _is_dir(self.spark, path)]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        if recordings is not None:
            buckets = recordings.select(F.pmod(F.xxhash64("recording_id"), F.lit(BUCKETS)).cast("int").alias("bucket")).distinct().collect()
            rows = rows.where(F.col("bucket").isin([r["bucket"] for r in buckets])).join(F.broadcast(recordings), "recording_id", "left_semi")
        return rows.drop("attempt", "bucket")

    def current(self, table: str, recordings: DataFrame | None = None, earlier: bool = False) -> DataFrame:
        """Results as the newest batch of each recording left them; ``earlier`` leaves out the current batch."""
        rows, touched = self.read(table, recordings), self.read("touched", recordings)
        if earlier:
            rows, touched = (x.where(F.col("batch") < self.attempt[0]) for x in (rows, touched))
        newest = touched.groupBy("recording_id").agg(F.max("batch").alias("batch"))
        return rows.join(F.broadcast(newest), ["recording_id", "batch"], "left_semi").drop("batch")

    def run(self, stream: DataFrame, on_batch: Callable[[DataFrame], DataFrame]) -> None:
        """Process everything available now, then stop (restartable from the checkpoint).

        ``on_batch`` stores what a batch gives and returns the recordings it touched.
        """
        def step(batch: DataFrame, number: int) -> None:
            self.attempt = (number, f"{number:09d}-{uuid.uuid4().hex[:12]}")
            self.store("touched", on_batch(batch))

        query = (stream.writeStream.foreachBatch(step)
                 .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        self.attempt = None
