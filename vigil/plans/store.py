"""Materialised intermediate tables shared by the jobs of one session.

Steps that many jobs build on (clean samples, prepared series, frames, scored
rows) are written once as Parquet below the session's checkpoint folder and
read back. This cuts long lineages, survives the loss of executors (the
table lives on shared storage, not in executor memory), lets later readers
prune columns and push filters into the scan, and gives the optimiser real
size statistics for its join choices.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from vigil.session import scratch_path
from vigil.sources.tables import SCHEMAS, table_path

_LOCK = threading.Lock()
_TABLES: dict[tuple, str] = {}


def input_state(spark: SparkSession, data_dir: str) -> int:
    """A number that changes when a file of the input tables is added, removed or written anew."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for name in SCHEMAS:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        listed = fs.listFiles(path, True) if fs.exists(path) else None
        while listed is not None and listed.hasNext():
            file = listed.next()
            files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hash(tuple(sorted(files)))


def materialized(spark: SparkSession, key: tuple, build, sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Return the table for ``key`` (its name, the data folder, then parameters), writing ``build()`` on first use.

    A table lasts for the session, or until a file of the data folder changes.
    """
    k = (spark.sparkContext.applicationId, *key, input_state(spark, key[1]))
    with _LOCK:
        path = _TABLES.get(k)
    if path is None:
        path = scratch_path(spark, str(key[0]))
        df = build()
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        df.write.mode("overwrite").parquet(path)
        with _LOCK:
            _TABLES[k] = path
    return spark.read.parquet(path)


def forget(spark: SparkSession) -> None:
    """Stop reusing this session's tables (their files stay under the checkpoint folder)."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        for k in [k for k in _TABLES if k[0] == app]:
            del _TABLES[k]
