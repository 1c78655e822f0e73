"""Jobs over the risk scores logged by deployed models.

The score log is merged into current scores, attached to labelled model rows
(the scored rows), and evaluated: curves, thresholds, confusion, AUC, vote
filters, cascades and held-out-fold reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.config import CONFIRM_MODEL, DEFAULT, GATE_MODEL, TaskParams
from vigil.functions.parsing import finite_or_null, null_ratio, ratio
from vigil.operators import curves as cv
from vigil.operators.alerts import vote_filter, vote_filter_by_column, with_onsets, with_time_index
from vigil.operators.sequence import together
from vigil.plans.dataset import Dataset
from vigil.plans.store import materialized
from vigil.sources import ingest
from vigil.sources.tables import Tables

LINE = ["recording_id", "line_no"]


# ------------------------------------------------------------------ merging

def merge_scores(score_log: DataFrame) -> DataFrame:
    """Current score per (recording_id, line_no, model): latest scored_at, then largest log_id.

    Entries meet by line, in one aggregation; exact repeats change nothing, and the
    result does not depend on the order entries arrive in. NaN scores become
    null; a null score still replaces an earlier one.
    """
    latest = F.max(F.struct("scored_at", "log_id", "model_version", "score"))
    return (together(score_log, "recording_id", "line_no").groupBy("recording_id", "line_no", "model").agg(latest.alias("e"))
            .select("recording_id", "line_no", "model", F.col("e.model_version").alias("model_version"),
                    finite_or_null(F.col("e.score")).alias("score"), F.col("e.scored_at").alias("scored_at"),
                    F.col("e.log_id").alias("log_id")))


def score_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-score table of the score log."""
    return merge_scores(Tables(spark, data_dir).score_log)


class Scored:
    """Memoised scored-row tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT):
        self.ds = Dataset(spark, data_dir, params)
        self.tables = self.ds.tables
        self._memo: dict[str, DataFrame] = {}

    def current(self) -> DataFrame:
        if "current" not in self._memo:
            self._memo["current"] = merge_scores(self.tables.score_log)
        return self._memo["current"]

    def rows(self) -> DataFrame:
        """Scored rows: recording_id, line_no, model, t_ms, y, score, fold (cohort_all)."""
        if "rows" not in self._memo:
            cur = self.current().filter(F.col("score").isNotNull()).select(*LINE, "model", "score")
            mr = self.ds.labelled_rows()
            folds = (self.tables.study_sets.filter(F.col("set_name") == "cohort_all")
                     .select("recording_id", "fold").distinct()
                     .groupBy("recording_id").agg(F.min("fold").alias("fold")))
            def rows() -> DataFrame:
                return (cur.join(mr, LINE).join(F.broadcast(folds), "recording_id", "left")
                        .select(*LINE, "model", "t_ms", "spo2", "y", "score", "fold"))
            self._memo["rows"] = (materialized(self.ds.spark, ("scored_rows", self.ds.data_dir, self.ds.params), rows)
                                  if self.ds.materialize else rows())
        return self._memo["rows"]

    def paired(self) -> DataFrame:
        """Lines scored by both deployed models: p1 (gate model), p2 (confirm model), y."""
        if "paired" not in self._memo:
            r = self.rows()
            a = r.filter(F.col("model") == GATE_MODEL).select(*LINE, "t_ms", "y", F.col("score").alias("p1"))
            b = r.filter(F.col("model") == CONFIRM_MODEL).select(*LINE, F.col("score").alias("p2"))
            self._memo["paired"] = a.join(b, LINE)
        return self._memo["paired"]


def logged_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scores attached to the model rows they scored, with the recording's fold."""
    return Scored(spark, data_dir).rows().select(*LINE, "model", "t_ms", "y", "score", "fold")


# ------------------------------------------------------------------ curves and thresholds

def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall curve per model, one point per distinct score."""
    c = cv.curve_table(Scored(spark, data_dir).rows(), ["model"])
    return c.select("model", "threshold", "tp", "fp", "precision", "recall")


def threshold_for_recall(spark: SparkSession, data_dir: str, target_recall: float = 0.80) -> DataFrame:
    """Per model, the best-precision threshold reaching the target recall (0.5 fallback)."""
    c = cv.curve_table(Scored(spark, data_dir).rows(), ["model"])
    p = cv.pick_for_recall(c, ["model"], F.lit(target_recall))
    return p.select("model", F.lit(float(target_recall)).alias("target_recall"), "threshold", "precision",
                    "recall", "fallback")


def operating_points(spark: SparkSession, data_dir: str, targets: Sequence[float] = (0.80, 0.85, 0.90)) -> DataFrame:
    """Per model and target recall: the chosen threshold, or no row when unreachable."""
    c = cv.curve_table(Scored(spark, data_dir).rows(), ["model"])
    c = c.withColumn("target_recall", F.explode(F.array(*[F.lit(float(t)) for t in targets])))
    p = cv.pick_for_recall(c, ["model", "target_recall"], F.col("target_recall"), fallback=None)
    return p.select("model", "target_recall", "threshold", "precision", "recall")


def lowest_threshold_for_recall(spark: SparkSession, data_dir: str, target_recall: float = 0.80) -> DataFrame:
    """Per model, the smallest curve threshold whose recall meets the target."""
    c = cv.curve_table(Scored(spark, data_dir).rows(), ["model"])
    return c.groupBy("model").agg(F.min(F.when(F.col("recall") >= target_recall, F.col("threshold"))).alias("threshold"))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the curve threshold with the highest F1 (ties to the lowest threshold)."""
    c = cv.curve_table(Scored(spark, data_dir).rows(), ["model"])
    b = c.groupBy("model").agg(F.max_by(F.struct("threshold", "f1", "precision", "recall"),
                                        F.struct("f1", (-F.col("threshold")).alias("neg_t"))).alias("b"))
    return b.select("model", "b.threshold", "b.f1", "b.precision", "b.recall")


def curve_extremes(spark: SparkSession, data_dir: str, target_recall: float = 0.80, n: int = 10) -> DataFrame:
    """Lowest- and highest-threshold curve rows and the n lowest thresholds meeting the target."""
    c = cv.curve_table(Scored(spark, data_dir).rows(), ["model"])
    ends = c.groupBy("model").agg(F.min("threshold").alias("_lo"), F.max("threshold").alias("_hi"))
    ranked = c.filter(F.col("recall") >= target_recall).withColumn(
        "_r", F.row_number().over(Window.partitionBy("model").orderBy("threshold")))
    low_n = ranked.filter(F.col("_r") <= n).select("model", "threshold")
    edge = (c.join(F.broadcast(ends), "model")
            .filter((F.col("threshold") == F.col("_lo")) | (F.col("threshold") == F.col("_hi")))
            .select("model", "threshold"))
    keep = low_n.unionByName(edge).distinct()
    return c.join(keep, ["model", "threshold"], "left_semi").select("model", "threshold", "precision", "recall")


def threshold_grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion and rates per model at thresholds 0.05, 0.10, ..., 0.95."""
    g = cv.grid_counts(Scored(spark, data_dir).rows(), ["model"], 20, 1, 19)
    return _grid_rates(g)


def _grid_rates(g: DataFrame) -> DataFrame:
    d = g.select("model", "threshold", F.col("tp").alias("TP"), F.col("fp").alias("FP"),
                 (F.col("P") - F.col("tp")).alias("FN"), (F.col("N") - F.col("fp")).alias("TN"))
    d = cv.with_rates(d)
    return d.select("model", "threshold", "TP", "FP", "FN", "TN", "precision", "recall", "f1")


def grid_top_k(spark: SparkSession, data_dir: str, min_recall: float = 0.70, k: int = 10) -> DataFrame:
    """The k best grid thresholds per model keeping recall >= min_recall."""
    g = _grid_rates(cv.grid_counts(Scored(spark, data_dir).rows(), ["model"], 20, 1, 19))
    w = Window.partitionBy("model").orderBy(F.col("precision").desc(), F.col("f1").desc(), F.col("threshold").asc())
    return (g.filter(F.col("recall") >= min_recall).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("model", F.col("rank").cast("int"), "threshold", "precision", "recall", "f1"))


def binned_pr_curve(spark: SparkSession, data_dir: str, steps: int = 1000) -> DataFrame:
    """Precision-recall per model at thresholds j / steps, j = 0..steps (bounded size)."""
    g = cv.grid_counts(Scored(spark, data_dir).rows(), ["model"], steps, 0, steps)
    return g.select("model", "threshold", "tp", "fp", null_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    null_ratio(F.col("tp"), F.col("P")).alias("recall"))


# ------------------------------------------------------------------ metrics

def confusion_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and positive-class rates per model at score >= threshold."""
    r = Scored(spark, data_dir).rows()
    c = cv.confusion(r, ["model"], F.col("score") >= threshold)
    return c.select("model", F.lit(float(threshold)).alias("threshold"), "TN", "FP", "FN", "TP",
                    "precision", "recall", "f1")


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support per model, with accuracy and averages."""
    r = Scored(spark, data_dir).rows()
    c = cv.confusion(r, ["model"], F.col("score") >= threshold)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("TN", "FP", "FN", "TP"))
    n = tn + fp + fn + tp
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1_1, f1_0 = ratio(2 * p1 * r1, p1 + r1), ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp

    def row(label, p, rc, f, sup):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), rc.alias("recall"), f.alias("f1"),
                        sup.cast("long").alias("support"))
    rows = F.array(
        row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", ratio(p0 * s0 + p1 * s1, n), ratio(r0 * s0 + r1 * s1, n),
            ratio(f1_0 * s0 + f1_1 * s1, n), n))
    return c.select("model", F.inline(rows))


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pairwise ROC AUC per model and recording, ties counting half."""
    c = cv.curve_table(Scored(spark, data_dir).rows(), ["model", "recording_id"])
    return cv.roc_auc(c, ["model", "recording_id"]).select("model", "recording_id", "n_pos", "n_neg", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str, bins: int = 100_000) -> DataFrame:
    """ROC AUC per model from scores rounded down to 1/bins: a table of bounded size.

    Pairs whose scores share a bin count as ties; with scores in [0, 1] given
    to four decimals (or any grid coarser than 1/bins) the result is exact.
    """
    r = Scored(spark, data_dir).rows().withColumn("score", F.floor(F.col("score") * bins) / float(bins))
    c = cv.curve_table(r, ["model"])
    return cv.roc_auc(c, ["model"]).select("model", "n_pos", "n_neg", "roc_auc")


def logged_model_evaluation(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per model and ward: AUC and confusion at the default threshold."""
    s = Scored(spark, data_dir)
    wards = s.tables.recordings.select("recording_id", "ward")
    r = s.rows().join(F.broadcast(wards), "recording_id", "left")
    keys = ["model", "ward"]
    auc = cv.roc_auc(cv.curve_table(r, keys), keys)
    conf = cv.confusion(r, keys, F.col("score") >= threshold)
    return (auc.join(conf, [auc[k].eqNullSafe(conf[k]) for k in keys])
            .select(auc["model"], auc["ward"], (F.col("n_pos") + F.col("n_neg")).alias("n_rows"),
                    "n_pos", "roc_auc", "TN", "FP", "FN", "TP", "precision", "recall", "f1"))


# ------------------------------------------------------------------ alerts

def vote_filter_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                       settings: Sequence[tuple[int, int]] = ((5, 7), (6, 7), (7, 10))) -> DataFrame:
    """k-of-n vote-filtered alerts per model and recording over consecutive scored rows."""
    r = Scored(spark, data_dir).rows().withColumn("alert", (F.col("score") >= threshold).cast("int"))
    v = vote_filter(r.select(*LINE, "model", "t_ms", "alert"), ["model", "recording_id"], settings)
    return v.select(*LINE, "model", F.col("k").cast("int"), F.col("n").cast("int"), "alert", "vote_alert")


def two_stage_alerts(spark: SparkSession, data_dir: str, t1: float = 0.5, t2: float = 0.5) -> DataFrame:
    """Alert only where both deployed models reach their thresholds."""
    p = Scored(spark, data_dir).paired()
    a1 = F.col("p1") >= t1
    return p.select(*LINE, "p1", "p2", "y", a1.cast("int").alias("alert1"),
                    (a1 & (F.col("p2") >= t2)).cast("int").alias("alert"))


def alert_churn(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Alerts added and removed from the gate model's run to the confirm model's, per recording."""
    p = Scored(spark, data_dir).paired()
    before, after, pos = F.col("p1") >= threshold, F.col("p2") >= threshold, F.col("y") == 1
    return churn_counts(p, ["recording_id"], before, after, pos)


def churn_counts(rows: DataFrame, keys: Sequence[str], before: Column, after: Column, pos: Column) -> DataFrame:
    added, removed = ~before & after, before & ~after
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(added).alias("added"), F.count_if(removed).alias("removed"),
        F.count_if(added & pos).alias("recovered"), F.count_if(removed & pos).alias("lost"))


def event_alert_points(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Points where the label or a model's alert is on, with position and SpO2."""
    s = Scored(spark, data_dir)
    idx = with_time_index(s.ds.labelled_rows().select(*LINE, "t_ms"), ["recording_id"]).select(*LINE, "time_index")
    r = s.rows().withColumn("alert", (F.col("score") >= threshold).cast("int"))
    return (r.filter((F.col("y") == 1) | (F.col("alert") == 1)).join(idx, LINE)
            .select("model", *LINE, "time_index", "spo2", "y", "alert"))


def alarm_burden(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Alert rows, alert onsets and onsets per monitored hour per recording and model."""
    t = Tables(spark, data_dir)
    stream = ingest.clean_stream_samples(t.trend_samples, keep_arrival=False)
    cur = merge_scores(t.score_log).filter(F.col("score").isNotNull()).select(*LINE, "model", "score")
    rows = cur.join(stream.select(*LINE, "t_ms"), LINE).withColumn("alert", (F.col("score") >= threshold).cast("int"))
    on = with_onsets(rows, ["recording_id", "model"])
    per = on.groupBy("recording_id", "model").agg(
        F.count(F.lit(1)).alias("n_scored"), F.sum("alert").alias("n_alert_rows"), F.sum("onset").alias("n_onsets"))
    span = stream.groupBy("recording_id").agg(((F.max("t_ms") - F.min("t_ms")) / 3_600_000.0).alias("hours"))
    return per.join(span, "recording_id").select(
        "recording_id", "model", F.col("n_scored").cast("long"), F.col("n_alert_rows").cast("long"),
        F.col("n_onsets").cast("long"), "hours", null_ratio(F.col("n_onsets"), F.col("hours")).alias("onsets_per_hour"))


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How completely each model scored each recording's model rows."""
    s = Scored(spark, data_dir)
    log = s.tables.score_log
    per_line = log.groupBy("model", *LINE).agg(F.count_distinct("log_id").alias("_ids"))
    entries = per_line.groupBy("model", "recording_id").agg(
        F.sum("_ids").alias("n_entries"), F.count_if(F.col("_ids") > 1).alias("n_rescored"))
    nulls = s.current().groupBy("model", "recording_id").agg(F.count_if(F.col("score").isNull()).alias("n_null_current"))
    mrows = s.ds.labelled_rows().groupBy("recording_id").agg(F.count(F.lit(1)).alias("n_model_rows"))
    scored = s.rows().groupBy("model", "recording_id").agg(F.count(F.lit(1)).alias("n_scored"))
    d = (entries.join(nulls, ["model", "recording_id"], "left").join(mrows, "recording_id", "left")
         .join(scored, ["model", "recording_id"], "left"))
    nm = F.coalesce("n_model_rows", F.lit(0)).cast("long")
    ns = F.coalesce("n_scored", F.lit(0)).cast("long")
    return d.select("model", "recording_id", F.col("n_entries").cast("long"), F.col("n_rescored").cast("long"),
                    F.coalesce("n_null_current", F.lit(0)).cast("long").alias("n_null_current"),
                    nm.alias("n_model_rows"), ns.alias("n_scored"), null_ratio(ns, nm).alias("coverage"))


# ------------------------------------------------------------------ cascades

def stage2_pick(paired: DataFrame, keys: Sequence[str], t1: DataFrame, target: float,
                strided: bool = False, max_checks: int = 50) -> DataFrame:
    """Second-stage threshold of a gated cascade, per G.

    ``paired`` holds G, p1, p2 and y; ``t1`` holds G and t1. Candidates are the
    distinct p2 of rows with p1 >= t1. A candidate's recall counts its true
    alerts over *all* positive rows of G; among candidates reaching
    ``target``, the best precision wins, ties going to the lowest threshold.
    With ``strided`` only candidates at ascending positions 0, s, 2s, ... are
    checked (s = max(1, m // max_checks)). Without a qualifying candidate t2
    is 0.5 and fallback is true. Columns: G, t1, t2, precision, recall, fallback.
    """
    keys = list(keys)
    with_t1 = paired.join(F.broadcast(t1), keys)  # one row per group, which may be all rows
    positives = paired.groupBy(*keys).agg(F.sum("y").cast("long").alias("P"))
    gated = with_t1.filter(F.col("p1") >= F.col("t1")).select(*keys, F.col("p2").alias("score"), "y")
    c = cv.curve_table(gated, keys, positives=positives)
    if strided:
        m = c.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
        step = F.greatest(F.lit(1), F.floor(F.col("_m") / max_checks))
        c = c.join(F.broadcast(m), keys).filter(((F.col("_m") - F.col("rank_from_top")) % step) == 0)
    ok = F.col("recall") >= target
    best = c.groupBy(*keys).agg(F.max_by(F.struct("threshold", "precision", "recall"),
                                         F.when(ok, F.struct("precision", (-F.col("threshold")).alias("nt"))))
                                .alias("b"))
    hit = F.col("b.threshold").isNotNull()
    return (t1.join(best, keys, "left")
            .select(*keys, "t1", F.when(hit, F.col("b.threshold")).otherwise(F.lit(0.5)).alias("t2"),
                    F.when(hit, F.col("b.precision")).alias("precision"),
                    F.when(hit, F.col("b.recall")).alias("recall"), (~hit).alias("fallback")))


def _gate_threshold(paired: DataFrame, keys: Sequence[str], target: float, score: str = "p1",
                    out: str = "t1") -> DataFrame:
    c = cv.curve_table(paired.select(*keys, F.col(score).alias("score"), "y"), keys)
    return cv.pick_for_recall(c, keys, F.lit(target)).select(*keys, F.col("threshold").alias(out))


def _single_group(paired: DataFrame) -> DataFrame:
    return paired.withColumn("_g", F.lit(0))


def stage2_threshold(spark: SparkSession, data_dir: str, target_final_recall: float = 0.75,
                     t1: float | None = None, gate_recall: float = 0.80, strided: bool = False) -> DataFrame:
    """Second-stage threshold for the deployed cascade (gate model, then confirm model)."""
    p = _single_group(Scored(spark, data_dir).paired())
    if t1 is None:
        t1_df = _gate_threshold(p, ["_g"], gate_recall)
    else:
        t1_df = spark.range(1).select(F.lit(0).alias("_g"), F.lit(float(t1)).alias("t1"))
    return stage2_pick(p, ["_g"], t1_df, target_final_recall, strided).drop("_g")


def stage2_threshold_strided(spark: SparkSession, data_dir: str, target_final_recall: float = 0.75) -> DataFrame:
    """Second-stage threshold checking an evenly strided subset of about fifty candidates."""
    return stage2_threshold(spark, data_dir, target_final_recall, strided=True)


def logged_cascade_evaluation(spark: SparkSession, data_dir: str, gate_recall: float = 0.80,
                              final_recall: float = 0.75) -> DataFrame:
    """The deployed models as a gated cascade against each alone, on paired lines."""
    p = _single_group(Scored(spark, data_dir).paired())
    t1 = _gate_threshold(p, ["_g"], gate_recall, "p1", "t1")
    t2 = stage2_pick(p, ["_g"], t1, final_recall).select("_g", "t2")
    ts2 = _gate_threshold(p, ["_g"], gate_recall, "p2", "ts2")
    d = p.join(F.broadcast(t1), "_g").join(F.broadcast(t2), "_g").join(F.broadcast(ts2), "_g")
    variants = F.array(
        F.struct(F.lit("s1").alias("variant"), F.col("t1").alias("threshold1"),
                 F.lit(None).cast("double").alias("threshold2"), (F.col("p1") >= F.col("t1")).alias("alert")),
        F.struct(F.lit("s2").alias("variant"), F.lit(None).cast("double").alias("threshold1"),
                 F.col("ts2").alias("threshold2"), (F.col("p2") >= F.col("ts2")).alias("alert")),
        F.struct(F.lit("two").alias("variant"), F.col("t1").alias("threshold1"), F.col("t2").alias("threshold2"),
                 ((F.col("p1") >= F.col("t1")) & (F.col("p2") >= F.col("t2"))).alias("alert")))
    long = d.select("_g", "y", F.explode(variants).alias("v")).select(
        "_g", "y", "v.variant", "v.threshold1", "v.threshold2", "v.alert")
    conf = cv.confusion(long, ["_g", "variant", "threshold1", "threshold2"], F.col("alert"))
    auc = cv.roc_auc(cv.curve_table(p.select("_g", F.col("p1").alias("score"), "y"), ["_g"]), ["_g"]) \
        .select("_g", F.lit("s1").alias("variant"), "roc_auc")
    return (conf.join(auc, ["_g", "variant"], "left")
            .select("variant", "threshold1", "threshold2", "TN", "FP", "FN", "TP", "precision", "recall", "f1",
                    "roc_auc"))


# ------------------------------------------------------------------ held-out folds on logged scores

def _fold_members(tables: Tables, set_name: str) -> DataFrame:
    return (tables.study_sets.filter(F.col("set_name") == F.lit(set_name))
            .select("recording_id", "fold").distinct())


def fold_report(scored: Scored, set_name: str, targets: Sequence[float]) -> DataFrame:
    """Held-out-fold report per model, fold and target recall on logged scores.

    For fold k the training curve counts are the pool totals minus fold k's
    own counts, so rows are aggregated once, into a table that all steps read,
    and never copied per fold.
    Columns: model, test_fold, target_recall, status, threshold, roc_auc,
    precision, recall, f1, TN, FP, FN, TP.
    """
    members = _fold_members(scored.tables, set_name)
    folds = sorted(r["fold"] for r in members.select("fold").distinct().collect())
    fold_list = F.array(*[F.lit(int(k)) for k in folds]) if folds else F.array().cast("array<int>")
    target_list = F.array(*[F.lit(float(t)) for t in targets])

    def counted() -> DataFrame:
        rows = scored.rows().drop("fold").join(F.broadcast(members), "recording_id").withColumnRenamed("fold", "test_fold")
        return cv.score_counts(rows, ["model", "test_fold", "recording_id"])

    ds = scored.ds
    counts = materialized(ds.spark, ("fold_counts", ds.data_dir, ds.params, set_name), counted) if ds.materialize else counted()
    sums = [F.sum(c).alias(c) for c in ("pos", "neg")]
    two_class = counts.groupBy("model", "recording_id").agg(*sums).filter((F.col("pos") > 0) & (F.col("neg") > 0))
    pool = counts.join(F.broadcast(two_class), ["model", "recording_id"], "left_semi")
    fold_counts = pool.groupBy("model", "test_fold", "score").agg(*sums)
    totals = pool.groupBy("model", "score").agg(*sums)
    keys = ["model", "test_fold"]
    train_counts = (totals.withColumn("test_fold", F.explode(fold_list))
                    .join(fold_counts.withColumnRenamed("pos", "_fp").withColumnRenamed("neg", "_fn"),
                          [*keys, "score"], "left")
                    .select(*keys, "score", (F.col("pos") - F.coalesce("_fp", F.lit(0))).alias("pos"),
                            (F.col("neg") - F.coalesce("_fn", F.lit(0))).alias("neg"))
                    .filter((F.col("pos") + F.col("neg")) > 0))
    train_curve = cv.curve_from_counts(train_counts, keys)
    train_stats = train_curve.groupBy(*keys).agg(F.first("P").alias("train_P"), F.first("N").alias("train_N"))
    picks = cv.pick_for_recall(train_curve.withColumn("target_recall", F.explode(target_list)),
                               [*keys, "target_recall"], F.col("target_recall"))
    test_counts = counts.groupBy(*keys, "score").agg(*sums)
    test_auc = cv.roc_auc(cv.curve_from_counts(test_counts, keys), keys)
    at_thr = (test_counts.join(F.broadcast(picks.select(*keys, "target_recall", "threshold")), keys)
              .groupBy(*keys, "target_recall")
              .agg(F.sum(F.when(F.col("score") >= F.col("threshold"), F.col("pos")).otherwise(0)).alias("TP"),
                   F.sum(F.when(F.col("score") >= F.col("threshold"), F.col("neg")).otherwise(0)).alias("FP"),
                   F.sum(F.when(F.col("score") < F.col("threshold"), F.col("pos")).otherwise(0)).alias("FN"),
                   F.sum(F.when(F.col("score") < F.col("threshold"), F.col("neg")).otherwise(0)).alias("TN")))
    prepared = scored.ds.prepared().select("recording_id").distinct()
    built = (members.join(prepared, "recording_id", "left_semi").select(F.col("fold").alias("test_fold"))
             .distinct().withColumn("_built", F.lit(True)))
    grid = (scored.rows().select("model").distinct()
            .withColumn("test_fold", F.explode(fold_list)).withColumn("target_recall", F.explode(target_list)))
    d = (grid.join(built, "test_fold", "left").join(test_auc, keys, "left").join(train_stats, keys, "left")
         .join(picks.select(*keys, "target_recall", "threshold"), [*keys, "target_recall"], "left")
         .join(at_thr, [*keys, "target_recall"], "left"))
    status = (F.when(F.col("_built").isNull(), F.lit("build_failed"))
              .when(~(F.coalesce(F.col("n_pos"), F.lit(0)) > 0) | ~(F.coalesce(F.col("n_neg"), F.lit(0)) > 0),
                    F.lit("one_class_test"))
              .when(F.coalesce(F.col("train_P") + F.col("train_N"), F.lit(0)) == 0, F.lit("no_train"))
              .when((F.col("train_P") == 0) | (F.col("train_N") == 0), F.lit("one_class_train"))
              .otherwise(F.lit("ok")))
    d = d.withColumn("status", status)
    ok = F.col("status") == "ok"
    d = cv.with_rates(d.fillna(0, ["TP", "FP", "FN", "TN"]))
    return d.select(
        "model", F.col("test_fold").cast("int"), "target_recall", "status",
        *[F.when(ok, F.col(c)).alias(c) for c in ("threshold", "roc_auc", "precision", "recall", "f1")],
        *[F.when(ok, F.col(c)).cast("long").alias(c) for c in ("TN", "FP", "FN", "TP")])


def policy_targets(tables: Tables) -> list[float]:
    """Distinct target recalls of the alert policies (a fixed-size settings table)."""
    return sorted(r["target_recall"] for r in tables.alert_policies.select("target_recall").distinct().collect())


def fold_threshold_report(spark: SparkSession, data_dir: str, set_name: str = "cohort_all",
                          target_recall: float = 0.80, out_path: str | None = None) -> DataFrame:
    """Per model and held-out fold: threshold tuned on the other folds, measured on this one.

    With ``out_path`` the report is also written there as JSON lines with
    explicit nulls, replacing the previous run.
    """
    r = fold_report(Scored(spark, data_dir), set_name, [target_recall])
    r = r.select("model", "test_fold", "status", "target_recall", "threshold", "roc_auc", "precision", "recall",
                 "f1", "TN", "FP", "FN", "TP")
    if out_path is not None:
        r.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(out_path)
    return r


def summarise_folds(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unweighted means over ok folds and the counts of ok and all folds, per G."""
    ok = F.col("status") == "ok"
    return report.groupBy(*keys).agg(
        *[F.avg(F.when(ok, F.col(c))).alias(c) for c in ("roc_auc", "precision", "recall", "f1", "FP", "FN")],
        F.count_if(ok).cast("long").alias("n_ok"), F.count(F.lit(1)).cast("long").alias("n_total"))


def macro_summary(spark: SparkSession, data_dir: str, set_name: str = "cohort_all",
                  target_recall: float = 0.80, out_path: str | None = None) -> DataFrame:
    """Per model: means over ok folds of the fold report, with n_ok and n_total."""
    rep = fold_report(Scored(spark, data_dir), set_name, [target_recall])
    s = summarise_folds(rep, ["model", "target_recall"]).select(
        "model", "roc_auc", "precision", "recall", "f1", "FP", "FN", "n_ok", "n_total", "target_recall")
    if out_path is not None:
        s.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(out_path)
    return s


def summary_per_target(spark: SparkSession, data_dir: str, set_name: str = "cohort_all") -> DataFrame:
    """Macro summary of the held-out-fold report for each target recall of the alert policies."""
    s = Scored(spark, data_dir)
    rep = fold_report(s, set_name, policy_targets(s.tables))
    return summarise_folds(rep, ["model", "target_recall"]).select(
        "model", "target_recall", "roc_auc", "precision", "recall", "f1", "FP", "FN", "n_ok", "n_total")


def cost_ranking(spark: SparkSession, data_dir: str, fn_weight: float = 5.0, fp_weight: float = 1.0) -> DataFrame:
    """Rank each model's recall targets by the weighted cost of mean misses and false alarms."""
    s = summary_per_target(spark, data_dir)
    cost = F.lit(fn_weight) * F.col("FN") + F.lit(fp_weight) * F.col("FP")
    w = Window.partitionBy("model").orderBy(F.col("cost").asc_nulls_last(), F.col("target_recall").asc())
    return (s.withColumn("cost", cost).withColumn("rank", F.row_number().over(w).cast("int"))
            .select("model", "target_recall", "FN", "FP", "cost", "rank"))


def logged_model_leaderboard(spark: SparkSession, data_dir: str, set_name: str = "cohort_all",
                             target_recall: float = 0.80) -> DataFrame:
    """Models ranked by mean held-out-fold ROC AUC."""
    rep = fold_report(Scored(spark, data_dir), set_name, [target_recall])
    s = summarise_folds(rep, ["model"])
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model").asc())
    return s.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "model", "rank", "roc_auc", "precision", "recall", "f1", "n_ok")


def policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert policy on each model's logged scores: threshold, vote filter, confusion, cost."""
    s = Scored(spark, data_dir)
    # alert_policies is a fixed-size settings table (a handful of rows), read as a list of settings.
    policies = [r.asDict() for r in s.tables.alert_policies.collect()]
    settings = F.array(*[F.struct(F.lit(int(p["policy_id"])).alias("policy_id"),
                                  F.lit(float(p["target_recall"])).alias("target_recall"),
                                  F.lit(int(p["votes_needed"])).alias("votes_needed"),
                                  F.lit(int(p["votes_window"])).alias("votes_window"),
                                  F.lit(float(p["cost_missed"])).alias("cost_missed"),
                                  F.lit(float(p["cost_false"])).alias("cost_false")) for p in policies])
    rows = s.rows().select(*LINE, "model", "t_ms", "y", "score")
    curve = cv.curve_table(rows, ["model"]).withColumn("p", F.explode(settings)).select("*", "p.*").drop("p")
    picks = cv.pick_for_recall(curve, ["model", "policy_id"], F.col("target_recall"))
    d = (rows.withColumn("p", F.explode(settings)).select("*", "p.*").drop("p")
         .join(F.broadcast(picks.select("model", "policy_id", "threshold")), ["model", "policy_id"])
         .withColumn("alert", (F.col("score") >= F.col("threshold")).cast("int")))
    v = vote_filter_by_column(d, ["policy_id", "model", "recording_id"], "votes_needed", "votes_window")
    conf = cv.confusion(v, ["model", "policy_id", "threshold", "cost_missed", "cost_false"], F.col("vote_alert"))
    return conf.select("model", F.col("policy_id").cast("long"), "threshold", "TN", "FP", "FN", "TP", "precision",
                       "recall", "f1", (F.col("cost_missed") * F.col("FN") + F.col("cost_false") * F.col("FP"))
                       .alias("cost"))
