"""Session helpers: building a session and finding shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every vigil session wants: adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, size-checked
# broadcast of small join sides) and UTC so that wall-clock timestamps are
# never shifted.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vigil", conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings (for command-line use)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep tables between steps write below this folder,
    which on a cluster is shared storage every executor can reach. A
    local-mode session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, since a machine-local folder
    would not be visible to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage every executor can reach")
        path = tempfile.mkdtemp(prefix="vigil-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/vigil-{name}-{uuid.uuid4().hex[:12]}"
