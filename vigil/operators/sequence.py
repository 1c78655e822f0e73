"""Ordered-series primitives that stay exact and balanced when one series is huge.

A recording is ordered by ``t_ms`` then ``line_no``. Windowing a whole recording
in one partition would put an arbitrarily long recording into one task, so the
primitives here split each series into bounded blocks:

* ``with_previous`` attaches the preceding value of a sorted key. Rows are
  windowed per (series, time block); the first row of a block takes the last
  value of the previous non-empty block from a small per-block table.
* ``with_positions`` numbers rows 1, 2, ... within a series the same way: a
  local row number per time block plus the running count of earlier blocks.
* ``with_halo_blocks`` cuts numbered rows into blocks of consecutive
  positions and copies the few rows a frame needs from the neighbouring
  blocks (``back`` rows behind, ``ahead`` rows ahead), so that every
  trailing or look-ahead frame is complete inside one block.
* ``frame_key`` turns a per-series frame size ``n`` into an order key on which
  one constant RANGE frame selects exactly ``n`` rows, whatever ``n`` is per
  series: with ``key = rn * K div n`` rows ``n`` apart differ by exactly ``K``
  and rows closer together by less.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the time blocks used to number rows and find predecessors (1 hour).
DEFAULT_TIME_BLOCK_MS = 3_600_000.0
# Rows per block for windowed frames (a block also carries its halo rows).
DEFAULT_BLOCK_ROWS = 8192
# Scale of frame keys; frame sizes must not exceed it.
FRAME_SCALE = 1 << 20


def together(df: DataFrame, *keys: str | Column) -> DataFrame:
    """The same rows, those with equal keys in one task, spread over ``spark.sql.shuffle.partitions`` tasks.

    For groups of one or a few rows each. Grouping them where they are read
    makes nothing smaller, but holds every group of a large file range in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def time_block(t: str, block_ms: float) -> Column:
    return F.floor(F.col(t) / F.lit(float(block_ms)))


def with_previous(df: DataFrame, keys: Sequence[str], t: str, out: str,
                  block_ms: float = DEFAULT_TIME_BLOCK_MS) -> DataFrame:
    """Attach ``out``: the previous value of ``t`` within ``keys`` in ascending order.

    ``t`` must be unique within ``keys`` (e.g. distinct times) and non-null.
    """
    keys = list(keys)
    d = df.withColumn("_blk", time_block(t, block_ms))
    local = Window.partitionBy(*keys, "_blk").orderBy(t)
    d = d.withColumn("_prev_local", F.lag(t).over(local))
    block_last = df.groupBy(*keys, time_block(t, block_ms).alias("_blk")).agg(F.max(t).alias("_blk_last"))
    per_series = Window.partitionBy(*keys).orderBy("_blk")
    block_last = block_last.select(*keys, "_blk", F.lag("_blk_last").over(per_series).alias("_prev_blk"))
    return (d.join(block_last, [*keys, "_blk"])
            .withColumn(out, F.coalesce("_prev_local", "_prev_blk"))
            .drop("_blk", "_prev_local", "_prev_blk"))


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("t_ms", "line_no"),
                   out: str = "rn", block_ms: float = DEFAULT_TIME_BLOCK_MS, total: str | None = None) -> DataFrame:
    """Attach ``out``: the 1-based position of each row within ``keys`` in ``order``.

    The first order column must be a non-null number (a time); the order must
    be total within a series. ``total`` names a column for the series' row count.
    """
    keys = list(keys)
    order = list(order)
    d = df.withColumn("_blk", time_block(order[0], block_ms))
    # Counted before the rows are dealt out, so this moves one row per block and task.
    sizes = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_size"))
    local = Window.partitionBy(*keys, "_blk").orderBy(*order)
    d = d.withColumn("_local", F.row_number().over(local))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_blk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                           *([F.sum("_size").over(Window.partitionBy(*keys)).alias(total)] if total else []))
    return (d.join(offsets, [*keys, "_blk"])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_blk", "_local", "_offset"))


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                     block_ms: float = DEFAULT_TIME_BLOCK_MS) -> DataFrame:
    """Attach ``out``: the sum of the whole numbers ``value`` from the first row of a series to each row.

    ``order`` is as in ``with_positions``, and blocks are put together the same way.
    """
    d = df.withColumn("_blk", time_block(order[0], block_ms))
    local = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = d.groupBy(*keys, "_blk").agg(F.sum(value).alias("_size")).select(
        *keys, "_blk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (d.withColumn("_local", F.sum(value).over(local)).join(offsets, [*keys, "_blk"])
            .withColumn(out, F.col("_offset") + F.col("_local")).drop("_blk", "_local", "_offset"))


def with_halo_blocks(df: DataFrame, rn: str, back: Column, ahead: Column,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Assign each numbered row to a block and copy halo rows to neighbours.

    Adds ``_rblk`` (block number) and ``_home`` (true for the block's own rows,
    false for halo copies). Within ``(series, _rblk)`` every row with ``_home``
    sees its ``back`` predecessors and ``ahead`` successors. ``back`` and
    ``ahead`` are per-row (per-series) row counts.
    """
    size = F.greatest(F.lit(block_rows).cast("long"), back.cast("long"), ahead.cast("long"))
    idx = F.col(rn) - 1
    blk = F.floor(idx / size)
    pos = idx - blk * size
    # The blocks that hold a row follow one another, so they are counted out instead of listed one by one.
    first = blk - F.coalesce((pos < ahead) & (blk > 0), F.lit(False)).cast("long")
    last = blk + F.coalesce(pos >= size - back, F.lit(False)).cast("long")
    return df.withColumn("_rblk", F.explode(F.sequence(first, last))).withColumn("_home", F.col("_rblk") == blk)


def frame_key(rn: str, n: str) -> Column:
    """Order key on which RANGE frames of width FRAME_SCALE select ``n`` rows.

    ``n`` names a positive integer column (constant within a series) that must
    not exceed FRAME_SCALE; a larger value fails the job instead of giving a
    wrong frame.
    """
    checked = F.when(F.col(n) > F.lit(FRAME_SCALE), F.raise_error(F.lit("frame size exceeds FRAME_SCALE")))
    return F.coalesce(checked.cast("long"), F.expr(f"(`{rn}` * {FRAME_SCALE}) div `{n}`"))


def trailing(window: Window) -> Window:
    """The last n rows, on a window ordered by ``frame_key(rn, n)``."""
    return window.rangeBetween(-(FRAME_SCALE - 1), 0)


def ahead(window: Window) -> Window:
    """This row and the next n-1, on a window ordered by ``frame_key(rn, n)``."""
    return window.rangeBetween(0, FRAME_SCALE - 1)


def lagged(window: Window) -> Window:
    """Exactly the row n before, on a window ordered by ``frame_key(rn, n)``."""
    return window.rangeBetween(-FRAME_SCALE, -FRAME_SCALE)
