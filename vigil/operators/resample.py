"""Fixed-width time bins and the adaptive resampling of dense recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT, TaskParams
from vigil.operators.cadence import recording_cadence

KEY = ["recording_id"]


def time_bin(t: F.Column, bin_ms: float) -> F.Column:
    """Bin start, rounding toward negative infinity."""
    return F.floor(t / F.lit(float(bin_ms))).cast("double") * F.lit(float(bin_ms))


def resample(samples: DataFrame, bin_ms: float = 1000.0, time: str = "first") -> DataFrame:
    """One row per recording and non-empty bin.

    ``time='first'`` keeps the bin's smallest time and the smallest line number
    at that time; ``time='mean'`` keeps the mean time and the smallest line
    number of the bin. hr and spo2 are null-skipping means; n_rows counts rows.
    Columns: recording_id, t_bin, t_ms, line_no, hr, spo2, n_rows.
    """
    if time not in ("first", "mean"):
        raise ValueError("time must be 'first' or 'mean'")
    first = F.min(F.struct("t_ms", "line_no"))
    aggs = [
        (first["t_ms"] if time == "first" else F.avg("t_ms")).alias("t_ms"),
        (first["line_no"] if time == "first" else F.min("line_no")).alias("line_no"),
        F.avg("hr").alias("hr"), F.avg("spo2").alias("spo2"),
        F.count(F.lit(1)).alias("n_rows"),
    ]
    return (samples.withColumn("t_bin", time_bin(F.col("t_ms"), bin_ms))
            .groupBy("recording_id", "t_bin").agg(*aggs)
            .select("recording_id", "t_bin", F.col("t_ms").cast("double").alias("t_ms"),
                    F.col("line_no").cast("long").alias("line_no"), "hr", "spo2", "n_rows"))


def adaptive_resample(samples: DataFrame, params: TaskParams = DEFAULT, time: str = "first") -> DataFrame:
    """The prepared series.

    Recordings without a positive cadence are dropped; those whose cadence is
    strictly below ``params.resample_below_ms`` are replaced by their bins
    (``resample``) and their cadence re-estimated on the bins, dropping them if
    that fails. Columns: recording_id, line_no, t_ms, hr, spo2, dt_ms, resampled.

    A cadence is one number per recording, so it goes to the rows: samples stay
    where they are, and a long recording is not brought together.
    """
    cad = recording_cadence(samples).filter(F.col("dt_ms") > 0).select(
        "recording_id", "dt_ms", (F.col("dt_ms") < F.lit(params.resample_below_ms)).alias("dense"))
    tagged = samples.join(F.broadcast(cad), KEY)
    sparse = tagged.filter(~F.col("dense")).select(
        "recording_id", "line_no", "t_ms", "hr", "spo2", "dt_ms", F.lit(False).alias("resampled"))
    dense_rows = tagged.filter(F.col("dense")).select("recording_id", "line_no", "t_ms", "hr", "spo2")
    binned = resample(dense_rows, params.resample_bin_ms, time).select(
        "recording_id", "line_no", "t_ms", "hr", "spo2")
    recad = recording_cadence(binned).filter(F.col("dt_ms") > 0).select("recording_id", "dt_ms")
    dense = binned.join(F.broadcast(recad), KEY).select(
        "recording_id", "line_no", "t_ms", "hr", "spo2", "dt_ms", F.lit(True).alias("resampled"))
    return sparse.unionByName(dense)
