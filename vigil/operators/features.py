"""Trailing-window features and look-ahead event labels on the prepared series.

Frames count rows, not time: per recording ``w = max(3, floor(window / dt))``
rows for the long statistics, ``short_w = max(3, floor(w / 3))`` for the short
ones and ``h = max(1, floor(horizon / dt))`` rows for the label. Rows are
ordered by ``t_ms`` then ``line_no``. A statistic is null unless its whole frame
exists and holds no null; nulls never shorten a frame.

Each recording is cut into blocks of consecutive rows that carry copies of the
rows their frames reach into (``vigil.operators.sequence``), so a recording of
any length spreads over many tasks. Within a block, frames cost the same
whatever their size (``vigil.operators.frames``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT, FULL13, TaskParams
from vigil.operators import frames
from vigil.operators.sequence import DEFAULT_BLOCK_ROWS, DEFAULT_TIME_BLOCK_MS, with_halo_blocks, with_positions

def frame_sizes(params: TaskParams = DEFAULT, bounded: bool = True) -> dict[str, Column]:
    """Per-row frame sizes from ``dt_ms``: ``_w``, ``_sw`` and ``_h``.

    ``bounded=False`` drops the lower bounds of ``w`` and ``h`` (one row at
    least is kept so that frames stay defined); ``short_w`` keeps its bound.
    """
    w = F.floor(F.lit(params.window_ms) / F.col("dt_ms")).cast("long")
    h = F.floor(F.lit(params.horizon_ms) / F.col("dt_ms")).cast("long")
    if bounded:
        w = F.greatest(F.lit(params.min_window_rows).cast("long"), w)
        h = F.greatest(F.lit(params.min_horizon_rows).cast("long"), h)
    else:
        w = F.greatest(F.lit(1).cast("long"), w)
        h = F.greatest(F.lit(1).cast("long"), h)
    return {"_w": w, "_h": h}


def _slope(x: np.ndarray, t: np.ndarray, n: int) -> np.ndarray:
    """(x_i - x_(i-n)) / (t_i - t_(i-n)); infinite for equal times, missing for 0/0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return (x - frames.lagged(x, n)) / (t - frames.lagged(t, n) + 0.0)


def _block_columns(table: pa.Table, params: TaskParams, features: bool, labels: bool, min_periods_short: int | None) -> dict[str, np.ndarray]:
    """Feature and label columns of one block's ordered rows; missing values are NaN."""
    hr, spo2, t = (table[c].to_numpy() for c in ("hr", "spo2", "t_ms"))
    w, short, h = (min(table[c][0].as_py(), len(t) + 1) for c in ("_w", "_sw", "_h"))
    found = {}
    if features:
        for x, name in ((hr, "HR"), (spo2, "SpO2")):
            whole = frames.counts(x, w) == w
            low, high = frames.minima(x, w), -frames.minima(-x, w)
            mean, deviation = frames.means_and_deviations(x, w)
            level = low == high  # then rounding must not show
            for column, value in (("mean", np.where(level, low, mean)), ("std", np.where(level, 0.0, deviation)), ("min", low), ("max", high)):
                found[f"{name}_{column}"] = np.where(whole, value, np.nan)
            found[f"{name}_slope"] = _slope(x, t, w)
        found["SpO2_diff_5"] = spo2 - frames.lagged(spo2, 5)
        enough = frames.counts(spo2, short) >= (short if min_periods_short is None else max(1, min_periods_short))
        found["SpO2_min_short"] = np.where(enough, frames.minima(spo2, short), np.nan)
        found["SpO2_slope_short"] = _slope(spo2, t, short)
    if labels:
        ahead = frames.minima_ahead(spo2, h)
        found["future_min"] = np.where(np.isinf(ahead), np.nan, ahead)
        found["y"] = (ahead < params.spo2_threshold).astype(np.int32)
    return found


def series_frames(prepared: DataFrame, params: TaskParams = DEFAULT, features: bool = True,
                  labels: bool = True, bounded: bool = True, min_periods_short: int | None = None,
                  block_rows: int = DEFAULT_BLOCK_ROWS, time_block_ms: float = DEFAULT_TIME_BLOCK_MS,
                  complete: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the thirteen features and/or ``future_min`` and ``y`` to prepared rows.

    ``prepared`` needs recording_id, line_no, t_ms, hr, spo2 and dt_ms; its other
    columns are kept. ``min_periods_short`` lets the short minimum accept
    partial frames with at least that many values (default: the full frame).
    ``block_rows`` and ``time_block_ms`` size the blocks a recording is cut
    into; they change how work is spread, never the result.

    ``complete`` keeps only the rows whose features are all there, and
    ``columns`` names the columns to return. Both apply within the blocks, so
    that features which only decide about a row are never passed on.
    """
    sizes = frame_sizes(params, bounded)
    cols = (FULL13 if features else []) + (["future_min", "y"] if labels else [])
    wanted = [*(c for c in prepared.columns if c not in cols), *cols] if columns is None else list(columns)
    keep = [field for field in prepared.schema.fields if field.name in wanted and field.name not in cols]
    new = [c for c in cols if c in wanted]
    d = with_positions(prepared, ["recording_id"], ("t_ms", "line_no"), "_rn", time_block_ms, total="_rows")
    # A frame longer than its recording acts like one that is longer by one row.
    limit = F.col("_rows") + 1
    d = d.withColumn("_w", F.least(sizes["_w"], limit)).withColumn("_h", F.least(sizes["_h"], limit))
    d = d.withColumn("_sw", F.greatest(F.lit(params.min_window_rows).cast("long"), F.floor(F.least(sizes["_w"], 3 * limit) / 3).cast("long")))
    back = F.greatest(F.col("_w"), F.least("_sw", limit), F.lit(5)) if features else F.lit(0)
    d = with_halo_blocks(d, "_rn", back, (F.col("_h") - 1) if labels else F.lit(0), block_rows)

    def block(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("_rn")
        found = _block_columns(table, params, features, labels, min_periods_short)
        kept = table["_home"].to_numpy()
        if complete:
            kept = kept & ~np.any([np.isnan(found[c]) for c in FULL13], axis=0)
        return pa.Table.from_arrays([*table.select([f.name for f in keep]).filter(pa.array(kept)).columns,
                                     *(pa.array(found[c][kept], from_pandas=True) for c in new)], [*(f.name for f in keep), *new])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in keep] + [f"`{c}` {'int' if c == 'y' else 'double'}" for c in new])
    needed = dict.fromkeys(["recording_id", "_rblk", "_rn", "_home", "t_ms", "hr", "spo2", "_w", "_sw", "_h", *(f.name for f in keep)])
    return d.select(*needed).groupBy("recording_id", "_rblk").applyInArrow(block, schema)


def complete_rows(frames: DataFrame, feature_cols: list[str] = FULL13) -> DataFrame:
    """Rows whose chosen features are all non-null (infinite slopes are kept)."""
    cond = F.lit(True)
    for c in feature_cols:
        cond = cond & F.col(c).isNotNull()
    return frames.filter(cond)
