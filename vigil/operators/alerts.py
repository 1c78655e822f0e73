"""Alert rules over ordered scored rows: k-of-n votes, onsets and two-stage gates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.sequence import frame_key, trailing, with_halo_blocks, with_positions, with_previous, with_running_sum


def vote_filter(rows: DataFrame, series: Sequence[str], settings: Sequence[tuple[int, int]],
                alert: str = "alert") -> DataFrame:
    """One row per input row and (k, n) setting with ``vote_alert``.

    ``vote_alert`` is 1 when the row and the n-1 rows before it in its series
    (ordered by t_ms, line_no) all exist and at least k of them alert. Series
    are cut into blocks with n-1 halo rows, so long series spread over tasks.
    """
    series = list(series)
    max_n = max(n for _, n in settings)
    d = with_positions(rows, series, ("t_ms", "line_no"), "_rn")
    d = with_halo_blocks(d, "_rn", F.lit(max_n - 1), F.lit(0))
    part = Window.partitionBy(*series, "_rblk").orderBy("_rn")
    outs = []
    for k, n in settings:
        frame = part.rowsBetween(-(n - 1), 0)
        full = F.count(F.lit(1)).over(frame) == n
        votes = F.sum(F.col(alert)).over(frame)
        outs.append(F.struct(F.lit(k).alias("k"), F.lit(n).alias("n"),
                             (full & (votes >= k)).cast("int").alias("vote_alert")))
    keep = [c for c in rows.columns]
    return (d.select(*keep, "_home", F.array(*outs).alias("_vs")).filter("_home")
            .select(*keep, F.explode("_vs").alias("_v"))
            .select(*keep, F.col("_v.k").alias("k"), F.col("_v.n").alias("n"),
                    F.col("_v.vote_alert").alias("vote_alert")))


def vote_filter_by_column(rows: DataFrame, series: Sequence[str], k: str, n: str, alert: str = "alert") -> DataFrame:
    """k-of-n vote where ``k`` and ``n`` are columns, constant within each series.

    Frames of per-series size use the scaled order key of
    ``vigil.operators.sequence.frame_key``.
    """
    series = list(series)
    d = with_positions(rows, series, ("t_ms", "line_no"), "_rn")
    d = with_halo_blocks(d, "_rn", F.col(n) - 1, F.lit(0))
    d = d.withColumn("_kn", frame_key("_rn", n))
    frame = trailing(Window.partitionBy(*series, "_rblk").orderBy("_kn"))
    full = F.count(F.lit(1)).over(frame) == F.col(n)
    votes = F.sum(F.col(alert)).over(frame)
    return (d.withColumn("vote_alert", (full & (votes >= F.col(k))).cast("int"))
            .filter("_home").drop("_rn", "_rblk", "_home", "_kn"))


def with_onsets(rows: DataFrame, series: Sequence[str], alert: str = "alert") -> DataFrame:
    """Add ``onset``: 1 for an alert row that is first in its series or follows a non-alert row."""
    series = list(series)
    d = with_positions(rows, series, ("t_ms", "line_no"), "_rn")
    d = with_halo_blocks(d, "_rn", F.lit(1), F.lit(0))
    prev = F.lag(alert).over(Window.partitionBy(*series, "_rblk").orderBy("_rn"))
    onset = (F.col(alert) == 1) & (prev.isNull() | (prev == 0))
    return d.withColumn("onset", onset.cast("int")).filter("_home").drop("_rn", "_rblk", "_home")


def with_changes(rows: DataFrame, series: Sequence[str], alert: str) -> DataFrame:
    """Rows whose ``alert`` differs from the row before (0 before the first), with ``change``: raised or cleared."""
    series = list(series)
    d = with_halo_blocks(with_positions(rows, series, ("t_ms", "line_no"), "_rn"), "_rn", F.lit(1), F.lit(0))
    before = F.coalesce(F.lag(alert).over(Window.partitionBy(*series, "_rblk").orderBy("_rn")), F.lit(0))
    return (d.withColumn("_before", before).where(F.col("_home") & (F.col(alert) != F.col("_before")))
            .withColumn("change", F.when(F.col(alert) == 1, "raised").otherwise("cleared")).drop("_rn", "_rblk", "_home", "_before"))


def time_at_level(events: DataFrame, groups: Sequence[str], t: str, step: str) -> DataFrame:
    """Groups, ``level`` and ``ms``: how long the running sum of ``step`` over time ``t`` stayed at each level above 0.

    Events at one moment count together. No level lasts past a group's last event. Group columns must not be null.
    """
    groups = list(groups)
    net = events.groupBy(*groups, t).agg(F.sum(step).alias("_step"))
    d = with_previous(with_running_sum(net, groups, [t], "_step", "_level"), groups, t, "_since")
    return (d.withColumn("level", (F.col("_level") - F.col("_step")).cast("int")).where(F.col("level") > 0)
            .groupBy(*groups, "level").agg(F.sum(F.col(t) - F.col("_since")).alias("ms")).where(F.col("ms") > 0))


def with_time_index(rows: DataFrame, series: Sequence[str], out: str = "time_index") -> DataFrame:
    """Zero-based position within each series ordered by t_ms, then line_no."""
    return with_positions(rows, series, ("t_ms", "line_no"), "_rn").withColumn(out, F.col("_rn") - 1).drop("_rn")
