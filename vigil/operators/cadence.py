"""Sampling-interval estimates per recording.

With rows ordered by time then line number, a strictly positive step occurs
exactly between consecutive *distinct* times, and every repeated time adds one
zero step. So the positive steps are the gaps of the distinct-time table,
which stays small even for a recording that writes the same time on every
line; the zero steps need only their count.

Steps within a time block come from a window over its distinct times, steps
from one block to the next from the blocks' ends. Medians are taken over the
different steps and how often each occurs, which are few where a monitor
samples regularly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.sequence import DEFAULT_TIME_BLOCK_MS, time_block, together

KEY = ["recording_id"]


def positive_steps(samples: DataFrame, keys: Sequence[str] = KEY, t: str = "t_ms",
                   block_ms: float = DEFAULT_TIME_BLOCK_MS) -> DataFrame:
    """One row per strictly positive step: keys, ``step``."""
    keys = list(keys)
    blocked = samples.select(*keys, t, time_block(t, block_ms).alias("_blk"))
    before = F.lag(t).over(Window.partitionBy(*keys, "_blk").orderBy(t))
    within = together(blocked, *keys, "_blk").distinct().select(*keys, (F.col(t) - before).alias("step"))
    ends = blocked.groupBy(*keys, "_blk").agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    last = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_blk"))
    between = ends.select(*keys, (F.col("_first") - last).alias("step"))
    return within.unionByName(between).filter(F.col("step").isNotNull())


def step_counts(samples: DataFrame, keys: Sequence[str] = KEY, t: str = "t_ms") -> DataFrame:
    """How often each strictly positive step occurs: keys, ``step``, ``freq``."""
    return positive_steps(samples, keys, t).groupBy(*keys, "step").agg(F.count(F.lit(1)).alias("freq"))


def recording_cadence(samples: DataFrame, keys: Sequence[str] = KEY, t: str = "t_ms") -> DataFrame:
    """Exact interpolated median of strictly positive steps per series.

    Columns: keys, n_rows, n_steps, dt_ms (null without positive steps).
    """
    keys = list(keys)
    rows = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    steps = step_counts(samples, keys, t).groupBy(*keys).agg(
        F.sum("freq").alias("n_steps"), F.percentile(F.col("step"), 0.5, F.col("freq")).alias("dt_ms"))
    return (rows.join(steps, keys, "left")
            .select(*keys, "n_rows", F.coalesce("n_steps", F.lit(0)).cast("long").alias("n_steps"),
                    F.col("dt_ms").cast("double").alias("dt_ms")))


def cadence_all_deltas(samples: DataFrame, keys: Sequence[str] = KEY, t: str = "t_ms") -> DataFrame:
    """Exact median of all steps, zero steps included, per series.

    Columns: keys, n_steps (rows minus one), dt_all_ms (null for one row).
    The zero steps enter as one weighted value, so nothing is expanded.
    """
    keys = list(keys)
    positive = step_counts(samples, keys, t)
    rows = samples.groupBy(*keys).agg((F.count(F.lit(1)) - 1).alias("n_steps"))
    zeros = (rows.join(positive.groupBy(*keys).agg(F.sum("freq").alias("_positive")), keys, "left")
             .select(*keys, F.lit(0.0).alias("step"), (F.col("n_steps") - F.coalesce("_positive", F.lit(0))).alias("freq")))
    med = zeros.filter(F.col("freq") > 0).unionByName(positive).groupBy(*keys).agg(
        F.percentile(F.col("step"), 0.5, F.col("freq")).alias("dt_all_ms"))
    return (rows.join(med, keys, "left")
            .select(*keys, F.col("n_steps").cast("long"), F.col("dt_all_ms").cast("double").alias("dt_all_ms")))


def approx_cadence(samples: DataFrame, keys: Sequence[str] = KEY, t: str = "t_ms",
                   accuracy: int = 10_000) -> DataFrame:
    """Cheap cadence: a bounded-memory quantile sketch of the positive steps.

    Columns: keys, n_steps (exact), dt_approx_ms (rank error about n / accuracy).
    """
    keys = list(keys)
    rows = samples.select(*keys).distinct()
    steps = positive_steps(samples, keys, t).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.percentile_approx("step", 0.5, accuracy).alias("dt_approx_ms"))
    return (rows.join(steps, keys, "left")
            .select(*keys, F.coalesce("n_steps", F.lit(0)).cast("long").alias("n_steps"),
                    F.col("dt_approx_ms").cast("double").alias("dt_approx_ms")))
