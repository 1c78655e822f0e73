"""Score curves, threshold selection and classification metrics.

Scored rows carry group keys ``G`` (model, fold, ...), a label ``y`` (0/1) and a
``score``. Every curve is built from one aggregation to (G, score) with
positive and negative counts, followed by running sums over scores in
descending order. The running sums are split by score band: a window per
(G, band) plus the totals of higher bands from a small per-band table, so
no group is ever funnelled through one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.parsing import null_ratio, ratio

# Score bands used to split running sums over scores (scores lie in [0, 1]).
BAND_WIDTH = 1.0 / 4096


def score_counts(rows: DataFrame, keys: Sequence[str], score: str = "score", y: str = "y") -> DataFrame:
    """(G, score) -> pos, neg. Rows with a null score are ignored."""
    return (rows.filter(F.col(score).isNotNull())
            .groupBy(*keys, F.col(score).alias("score"))
            .agg(F.sum(F.col(y)).cast("long").alias("pos"),
                 (F.count(F.lit(1)) - F.sum(F.col(y))).cast("long").alias("neg")))


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", per_group: bool = False) -> DataFrame:
    """Join on group keys; rows whose key is null form a group like any other.

    With ``per_group`` the right side has one row per group and goes to the
    left rows, so that a large group is never brought together.
    """
    other = right.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    other = F.broadcast(other) if per_group else other
    return left.join(other, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], how).drop(*[f"_of_{k}" for k in keys])


def running_from_top(counts: DataFrame, keys: Sequence[str], cols: Sequence[str] = ("pos", "neg"),
                     order: str = "score", band_width: float = BAND_WIDTH) -> DataFrame:
    """Add ``cum_<c>``: sums of ``c`` over rows of the group with ``order`` >= this row's.

    ``order`` must be unique within a group.
    """
    keys = list(keys)
    d = counts.withColumn("_band", F.floor(-F.col(order) / F.lit(band_width)))
    local = Window.partitionBy(*keys, "_band").orderBy(F.col(order).desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        d = d.withColumn(f"_loc_{c}", F.sum(c).over(local))
    band_tot = d.groupBy(*keys, "_band").agg(*[F.sum(c).alias(f"_bt_{c}") for c in cols])
    above = Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    band_tot = band_tot.select(*keys, "_band", *[
        F.coalesce(F.sum(f"_bt_{c}").over(above), F.lit(0)).alias(f"_off_{c}") for c in cols])
    d = join_groups(d, band_tot, [*keys, "_band"])
    for c in cols:
        d = d.withColumn(f"cum_{c}", (F.col(f"_off_{c}") + F.col(f"_loc_{c}")).cast("long"))
    return d.drop("_band", *[f"_loc_{c}" for c in cols], *[f"_off_{c}" for c in cols])


def group_totals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("pos").cast("long").alias("P"), F.sum("neg").cast("long").alias("N"))


def curve_table(rows: DataFrame, keys: Sequence[str], score: str = "score", y: str = "y",
                positives: DataFrame | None = None) -> DataFrame:
    """Exact precision-recall table: one row per (G, distinct score).

    Columns: G, threshold, pos, neg, tp, fp, P, N, rank_from_top (1 for the
    highest threshold), precision, recall, f1, auc_part.
    ``positives`` optionally supplies the recall denominator ``P`` per G
    (e.g. all positives when the rows are pre-filtered by a gate).
    """
    keys = list(keys)
    counts = score_counts(rows, keys, score, y)
    return curve_from_counts(counts, keys, positives)


def curve_from_counts(counts: DataFrame, keys: Sequence[str], positives: DataFrame | None = None) -> DataFrame:
    keys = list(keys)
    tot = group_totals(counts, keys)
    if positives is not None:
        tot = join_groups(tot.drop("P"), positives.select(*keys, "P"), keys, "left", per_group=True)
    c = join_groups(running_from_top(counts.withColumn("one", F.lit(1).cast("long")), keys, ("pos", "neg", "one")), tot, keys, per_group=True)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn = F.col("P") - tp
    return c.select(
        *keys, F.col("score").alias("threshold"), "pos", "neg", tp.alias("tp"), fp.alias("fp"), "P", "N",
        F.col("cum_one").alias("rank_from_top"),
        null_ratio(tp, tp + fp).alias("precision"),
        null_ratio(tp, F.col("P")).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        # Pairs with this negative score: positives above count 1, tied ones 1/2.
        (F.col("neg").cast("double") * ((tp - F.col("pos")).cast("double") + F.col("pos") / 2.0)).alias("auc_part"),
    )


def roc_auc(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact pairwise ROC AUC per G from a curve table (ties count one half)."""
    return curve.groupBy(*keys).agg(
        F.first("P").alias("n_pos"), F.first("N").alias("n_neg"), F.sum("auc_part").alias("_num")) \
        .select(*keys, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                       F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
                .alias("roc_auc"))


def pick_for_recall(curve: DataFrame, keys: Sequence[str], target: Column, fallback: float | None = 0.5) -> DataFrame:
    """Per G: the curve row with recall >= target, best precision, then best recall.

    Returns G, threshold, precision, recall, fallback. Without a qualifying
    row the threshold is ``fallback`` (precision and recall null); with
    ``fallback=None`` such groups give no row. ``target`` may be a column of
    the curve (e.g. one target per row after a cross product).
    """
    keys = list(keys)
    ok = F.col("recall") >= target
    best = F.max_by(F.struct("threshold", "precision", "recall"),
                    F.when(ok, F.struct("precision", "recall")))
    agg = curve.groupBy(*keys).agg(best.alias("b"), F.bool_or(ok).alias("_any"))
    hit = F.coalesce(F.col("_any"), F.lit(False))
    if fallback is None:
        agg = agg.filter(hit)
    return agg.select(
        *keys,
        F.when(hit, F.col("b.threshold")).otherwise(F.lit(fallback)).cast("double").alias("threshold"),
        F.when(hit, F.col("b.precision")).alias("precision"),
        F.when(hit, F.col("b.recall")).alias("recall"),
        (~hit).alias("fallback"))


def confusion(rows: DataFrame, keys: Sequence[str], alert: Column, y: str = "y") -> DataFrame:
    """TN, FP, FN, TP and positive-class precision, recall, F1 per G (0 when undefined)."""
    a = alert.cast("int") == 1
    pos = F.col(y) == 1
    agg = rows.groupBy(*keys).agg(
        F.count_if(~a & ~pos).alias("TN"), F.count_if(a & ~pos).alias("FP"),
        F.count_if(~a & pos).alias("FN"), F.count_if(a & pos).alias("TP"))
    return with_rates(agg)


def with_rates(counts: DataFrame) -> DataFrame:
    tp, fp, fn = F.col("TP"), F.col("FP"), F.col("FN")
    return (counts.withColumn("TN", F.col("TN").cast("long")).withColumn("FP", fp.cast("long"))
            .withColumn("FN", fn.cast("long")).withColumn("TP", tp.cast("long"))
            .withColumn("precision", ratio(tp, tp + fp))
            .withColumn("recall", ratio(tp, tp + fn))
            .withColumn("f1", ratio(2 * tp, 2 * tp + fp + fn)))


def grid_counts(rows: DataFrame, keys: Sequence[str], steps: int, first: int, last: int) -> DataFrame:
    """Counts at thresholds j / steps for j = first..last, from one pass over the rows.

    Each row falls in the cell of the largest grid threshold not above its
    score; running sums over cells from the top give TP and FP at every
    threshold. Columns: G, threshold, tp, fp, P, N (all thresholds present).
    """
    keys = list(keys)
    s = F.col("score")
    g0 = F.floor(s * F.lit(float(steps))).cast("long")
    cell = (F.when(g0.cast("double") / steps > s, g0 - 1)
            .when((g0 + 1).cast("double") / steps <= s, g0 + 1).otherwise(g0))
    cell = F.least(F.greatest(cell, F.lit(first - 1)), F.lit(last))
    counts = (rows.filter(s.isNotNull()).groupBy(*keys, cell.alias("cell"))
              .agg(F.sum("y").cast("long").alias("pos"), (F.count(F.lit(1)) - F.sum("y")).cast("long").alias("neg")))
    tot = group_totals(counts, keys)
    grid = tot.select(*keys, "P", "N", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("cell"))
    cells = grid.join(counts, [*keys, "cell"], "left").fillna(0, ["pos", "neg"])
    top = Window.partitionBy(*keys).orderBy(F.col("cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return cells.select(*keys, (F.col("cell").cast("double") / steps).alias("threshold"),
                        F.sum("pos").over(top).cast("long").alias("tp"),
                        F.sum("neg").over(top).cast("long").alias("fp"), "P", "N")
