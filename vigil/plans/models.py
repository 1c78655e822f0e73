"""Held-out evaluations of fitted models: fits per fold, tuned thresholds, cascades.

A study set assigns recordings to folds. For fold k the model is fitted on the
model rows of the other folds' recordings and scores both its training rows
and the fold's test rows; thresholds are tuned on training scores only, so a
fold's test rows never influence its model or threshold.

Fits run one Spark ML job per fold; folds run concurrently from a small
thread pool. Fitted models are saved below the checkpoint folder and the
scores of each (data, set, model, features, pool) combination are written
once per session, so later evaluations reuse both.

Tables with one row per recording or fold (members, thresholds, statuses) are
broadcast to the rows. Left to size estimates, such a join would gather the
rows of each fold in one task, or broadcast the rows themselves.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.config import DEFAULT, FEATURE_SETS, FULL13, TaskParams
from vigil.operators import curves as cv
from vigil.operators.alerts import vote_filter, with_time_index
from vigil.operators.features import complete_rows, series_frames
from vigil.operators.models import FittedModel, fit
from vigil.operators.resample import adaptive_resample
from vigil.plans.dataset import Dataset
from vigil.plans.profile import missing_ratio, split_in_time
from vigil.plans.scores import churn_counts, stage2_pick
from vigil.plans.store import input_state, materialized
from vigil.session import scratch_path

LINE = ["recording_id", "line_no"]
FOLD_THREADS = 4

_MODELS: dict[tuple, FittedModel | None] = {}
_MODELS_LOCK = threading.Lock()


# ------------------------------------------------------------------ data variants

def variant_rows(spark: SparkSession, data_dir: str, features: Sequence[str] = FULL13, bounded: bool = True,
                 resample_time: str = "first", drop_null_signals: bool = False,
                 params: TaskParams = DEFAULT, set_name: str | None = None) -> DataFrame:
    """Rows complete for ``features`` under a data-building variant, of a study set's recordings if one is named.

    ``bounded=False`` drops the lower bounds of the window and horizon sizes;
    ``resample_time='mean'`` bins dense recordings with mean times;
    ``drop_null_signals`` also drops rows with a null hr or spo2.
    Columns: recording_id, line_no, t_ms, spo2, hr, the features, y.
    """
    features = list(features)
    if bounded and resample_time == "first":
        frames = Dataset(spark, data_dir, params, set_name=set_name).frames()
    else:
        def build() -> DataFrame:
            ds = Dataset(spark, data_dir, params, set_name=set_name)
            prep = adaptive_resample(ds.clean_samples(), params, resample_time)
            return series_frames(prep, params, bounded=bounded)
        frames = materialized(spark, ("frames_variant", data_dir, params, bounded, resample_time, set_name), build)
    rows = complete_rows(frames, features)
    if drop_null_signals:
        rows = rows.filter(F.col("hr").isNotNull() & F.col("spo2").isNotNull())
    return rows.select(*LINE, "t_ms", "spo2", "hr", *features, "y")


def set_members(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Distinct (recording_id, fold) of a study set."""
    return (Dataset(spark, data_dir).tables.study_sets.filter(F.col("set_name") == F.lit(set_name))
            .select("recording_id", "fold").distinct())


def two_class(rows: DataFrame) -> DataFrame:
    """Recordings whose rows hold both labels."""
    return (rows.groupBy("recording_id").agg(F.count_distinct("y").alias("_k"))
            .filter(F.col("_k") >= 2).select("recording_id"))


def fold_ids(members: DataFrame) -> list[int]:
    """The fold numbers of a study set (a short list, needed to launch one fit per fold)."""
    return sorted(r["fold"] for r in members.select("fold").distinct().collect())


# ------------------------------------------------------------------ fitting and scoring

def _fit_cached(key: tuple, spark: SparkSession, kind: str, train: DataFrame, features: list[str], **setting: int) -> FittedModel | None:
    with _MODELS_LOCK:
        if key in _MODELS:
            return _MODELS[key]
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("y").alias("k")).first()
    model = None
    if stats["n"] and stats["k"] >= 2:
        model = fit(kind, train, features, **setting)
        model.save(spark, scratch_path(spark, f"model-{kind}"))
    with _MODELS_LOCK:
        _MODELS[key] = model
    return model


def fold_model(spark: SparkSession, data_dir: str, rows: DataFrame, members: DataFrame, kind: str, features: Sequence[str],
               drop_single_class: bool, cache_key: tuple, k: int, **setting: int) -> tuple[FittedModel | None, DataFrame, DataFrame]:
    """Fold k's model (None unless its training rows hold both labels), training rows and test rows."""
    pool = materialized(spark, ("training_pool", data_dir, drop_single_class, *cache_key),
                        lambda: two_class(rows) if drop_single_class else rows.select("recording_id").distinct())
    test_ids = members.filter(F.col("fold") == k).select("recording_id")
    train_ids = members.filter(F.col("fold") != k).select("recording_id").join(F.broadcast(pool), "recording_id", "left_semi")
    train = rows.join(F.broadcast(train_ids), "recording_id", "left_semi")
    test = rows.join(F.broadcast(test_ids), "recording_id", "left_semi")
    key = (spark.sparkContext.applicationId, data_dir, input_state(spark, data_dir), kind, tuple(features), drop_single_class, *cache_key,
           *sorted(setting.items()), k)
    return _fit_cached(key, spark, kind, train, list(features), **setting), train, test


def fold_scores(spark: SparkSession, data_dir: str, rows: DataFrame, members: DataFrame, kind: str,
                features: Sequence[str], drop_single_class: bool, cache_key: tuple,
                only_folds: Sequence[int] | None = None) -> DataFrame:
    """Scores of every fold's training and test rows by that fold's model.

    Columns: fold, recording_id, line_no, split ('train'/'test'), t_ms, spo2, y, score.
    Folds whose training rows hold one label value (or none) give no rows.
    """
    features = list(features)

    def build() -> DataFrame:
        folds = fold_ids(members) if only_folds is None else list(only_folds)

        def one(k: int) -> DataFrame | None:
            model, train, test = fold_model(spark, data_dir, rows, members, kind, features, drop_single_class, cache_key, k)
            if model is None:
                return None
            both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
            return model.score(both).select(F.lit(k).cast("int").alias("fold"), *LINE, "split", "t_ms", "spo2",
                                            "y", "score")

        with ThreadPoolExecutor(max_workers=FOLD_THREADS) as ex:
            parts = [p for p in ex.map(one, folds) if p is not None]
        if not parts:
            return spark.createDataFrame([], "fold int, recording_id bigint, line_no bigint, split string, "
                                             "t_ms double, spo2 double, y int, score double")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return materialized(spark, ("fold_scores", data_dir, kind, tuple(features), drop_single_class, *cache_key),
                        build)


def fold_status(rows: DataFrame, members: DataFrame, prepared_ids: DataFrame, drop_single_class: bool) -> DataFrame:
    """Status of each fold: build_failed, one_class_test, no_train, one_class_train or ok.

    Training counts of fold k are the totals of the pool minus fold k's share,
    so no rows are copied per fold; the per-fold table has one row per fold.
    Columns: fold, status, n_test, test_pos.
    """
    per_rec = rows.groupBy("recording_id").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"),
                                                F.count_distinct("y").alias("k"))
    m = members.join(per_rec, "recording_id", "left").fillna(0, ["n", "pos", "k"])
    in_pool = (F.col("k") >= 2) if drop_single_class else F.lit(True)
    m = m.withColumn("pn", F.when(in_pool, F.col("n")).otherwise(0)).withColumn(
        "pp", F.when(in_pool, F.col("pos")).otherwise(0))
    built = members.join(prepared_ids, "recording_id", "left_semi").select("fold").distinct() \
        .withColumn("built", F.lit(True))
    per_fold = m.groupBy("fold").agg(F.sum("n").alias("n_test"), F.sum("pos").alias("test_pos"),
                                     F.sum("pn").alias("fold_pn"), F.sum("pp").alias("fold_pp"))
    whole = Window.partitionBy()
    d = per_fold.join(built, "fold", "left")
    tn = F.sum("fold_pn").over(whole) - F.col("fold_pn")
    tp = F.sum("fold_pp").over(whole) - F.col("fold_pp")
    status = (F.when(F.col("built").isNull(), F.lit("build_failed"))
              .when((F.col("test_pos") == 0) | (F.col("test_pos") == F.col("n_test")), F.lit("one_class_test"))
              .when(tn == 0, F.lit("no_train"))
              .when((tp == 0) | (tp == tn), F.lit("one_class_train"))
              .otherwise(F.lit("ok")))
    return d.select(F.col("fold").cast("int"), status.alias("status"), F.col("n_test").cast("long"),
                    F.col("test_pos").cast("long"))


def tuned_thresholds(scores: DataFrame, keys: Sequence[str], targets: Sequence[float] | None = None,
                     target: float | None = None, score: str = "score") -> DataFrame:
    """Per G (and target): threshold by the recall rule on the training rows' scores."""
    keys = list(keys)
    train = scores.filter(F.col("split") == "train").select(*keys, F.col(score).alias("score"), "y")
    curve = cv.curve_table(train, keys)
    if targets is not None:
        listed = F.explode(F.array(*[F.lit(float(t)) for t in targets]))
        return cv.pick_for_recall(curve.withColumn("target_recall", listed), [*keys, "target_recall"],
                                  F.col("target_recall")) \
            .select(*keys, "target_recall", "threshold")
    return cv.pick_for_recall(curve, keys, F.lit(target)).select(*keys, "threshold")


def test_auc(scores: DataFrame, keys: Sequence[str], score: str = "score") -> DataFrame:
    test = scores.filter(F.col("split") == "test").select(*keys, F.col(score).alias("score"), "y")
    return cv.roc_auc(cv.curve_table(test, keys), keys).select(*keys, "roc_auc")


def set_rows(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Model rows of a study set's recordings."""
    return Dataset(spark, data_dir, set_name=set_name).model_rows()


def ok_folds(spark, data_dir, rows, members, drop_single_class, set_name: str | None = None) -> DataFrame:
    prepared_ids = Dataset(spark, data_dir, set_name=set_name).prepared().select("recording_id").distinct()
    return fold_status(rows, members, prepared_ids, drop_single_class)


def _single_row_frame(spark: SparkSession, values: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(float(v),) for v in values], "target_recall double")


# ------------------------------------------------------------------ score tables

def _scores_job(spark: SparkSession, data_dir: str, kind: str, set_name: str) -> DataFrame:
    rows = set_rows(spark, data_dir, set_name)
    members = set_members(spark, data_dir, set_name)
    s = fold_scores(spark, data_dir, rows, members, kind, FULL13, True, (set_name, "full13", "drop"))
    return s.select("fold", *LINE, "split", "y", "score")


def gbt_scores(spark: SparkSession, data_dir: str, set_name: str = "pilot") -> DataFrame:
    """Boosted-tree scores of every fold's training and test model rows."""
    return _scores_job(spark, data_dir, "gbt", set_name)


def logistic_scores(spark: SparkSession, data_dir: str, set_name: str = "pilot") -> DataFrame:
    """Balanced, standardised logistic-regression scores per held-out fold."""
    return _scores_job(spark, data_dir, "logistic", set_name)


def forest_scores(spark: SparkSession, data_dir: str, set_name: str = "pilot") -> DataFrame:
    """Balanced random-forest scores per held-out fold."""
    return _scores_job(spark, data_dir, "forest", set_name)


# ------------------------------------------------------------------ evaluations

REPORT_METRICS = ("threshold", "roc_auc", "precision", "recall", "f1")


def evaluate_folds(scores: DataFrame, status: DataFrame, target: float) -> DataFrame:
    """Per fold: status, tuned threshold and test metrics (metrics null unless ok)."""
    thr = tuned_thresholds(scores, ["fold"], target=target)
    test = scores.filter(F.col("split") == "test").join(F.broadcast(thr), "fold")
    conf = cv.confusion(test, ["fold"], F.col("score") >= F.col("threshold"))
    auc = test_auc(scores, ["fold"])
    d = status.join(thr, "fold", "left").join(auc, "fold", "left").join(conf, "fold", "left")
    ok = F.col("status") == "ok"
    return d.select(
        F.col("fold").alias("test_fold"), "status", F.lit(float(target)).alias("target_recall"),
        *[F.when(ok, F.col(c)).alias(c) for c in REPORT_METRICS],
        *[F.when(ok, F.col(c)).cast("long").alias(c) for c in ("TN", "FP", "FN", "TP")])


def loco_evaluation(spark: SparkSession, data_dir: str, set_name: str = "pilot", target_recall: float = 0.80,
                    out_dir: str | None = None) -> DataFrame:
    """Leave-one-group-out evaluation of the boosted trees with a recall-tuned threshold.

    With ``out_dir`` the fold report is written as JSON lines (explicit nulls,
    integer counts) to ``out_dir/fold_report`` and the summary object to
    ``out_dir/summary``, replacing earlier runs.
    """
    rows = set_rows(spark, data_dir, set_name)
    members = set_members(spark, data_dir, set_name)
    scores = fold_scores(spark, data_dir, rows, members, "gbt", FULL13, True, (set_name, "full13", "drop"))
    status = ok_folds(spark, data_dir, rows, members, True, set_name)
    report = evaluate_folds(scores, status, target_recall)
    if out_dir is not None:
        report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out_dir}/fold_report")
        ok = F.col("status") == "ok"
        summary = report.agg(*[F.avg(F.when(ok, F.col(c))).alias(c)
                               for c in ("roc_auc", "precision", "recall", "f1", "FP", "FN")],
                             F.count_if(ok).cast("long").alias("n_ok"), F.count(F.lit(1)).cast("long").alias("n_total"),
                             F.lit(float(target_recall)).alias("target_recall"))
        summary.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out_dir}/summary")
    return report


def _pick_recording(rows: DataFrame, members: DataFrame) -> int | None:
    """The set's recording with the most model rows (smallest id on ties)."""
    r = (rows.join(F.broadcast(members), "recording_id", "left_semi").groupBy("recording_id").count()
         .orderBy(F.col("count").desc(), F.col("recording_id")).select("recording_id").limit(1).collect())
    return int(r[0]["recording_id"]) if r else None


def alert_timeline(spark: SparkSession, data_dir: str, set_name: str = "pilot", recording_id: int | None = None,
                   target_recall: float = 0.80, out_path: str | None = None) -> DataFrame:
    """Row-by-row alert timeline of one held-out recording.

    The boosted trees are fitted on the set's other two-class recordings and
    the threshold tuned on their scores. Without ``recording_id`` the set's
    recording with the most model rows is used. With ``out_path`` the
    timeline is also written there as a Parquet table.
    """
    rows = set_rows(spark, data_dir, set_name)
    members = set_members(spark, data_dir, set_name)
    r = recording_id if recording_id is not None else _pick_recording(rows, members)
    one = members.select("recording_id").distinct().withColumn(
        "fold", F.when(F.col("recording_id") == F.lit(r), F.lit(1)).otherwise(F.lit(0)))
    scores = fold_scores(spark, data_dir, rows, one, "gbt", FULL13, True, (set_name, "timeline", r), only_folds=[1])
    scores = scores.filter(F.col("fold") == 1)
    thr = tuned_thresholds(scores, ["fold"], target=target_recall)
    test = scores.filter((F.col("split") == "test") & (F.col("recording_id") == F.lit(r))).join(F.broadcast(thr), "fold")
    out = with_time_index(test, ["recording_id"]).select(
        *LINE, "time_index", "spo2", F.lit(98.0).alias("event_level"), "y", "score", "threshold",
        (F.col("score") >= F.col("threshold")).cast("int").alias("alert"))
    if out_path is not None:
        out.write.mode("overwrite").parquet(out_path)
    return out


def within_recording_holdout(spark: SparkSession, data_dir: str, set_name: str = "pilot",
                             target_recall: float = 0.90) -> DataFrame:
    """Per recording: logistic model on its first 80% in time, tested on the rest."""
    ds = Dataset(spark, data_dir, set_name=set_name)
    rows = ds.model_rows()
    members = set_members(spark, data_dir, set_name).select("recording_id").distinct()
    split = materialized(spark, ("time_split", data_dir, set_name),
                         lambda: split_in_time(rows.join(F.broadcast(members), "recording_id", "left_semi")))
    # Each recording is its own fold: train on its early rows, test on its late rows.
    per = split.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("rows_model"), F.avg("y").alias("class1_ratio"),
        F.count_distinct(F.when(F.col("split") == "train", F.col("y"))).alias("k_train"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("y"))).alias("k_test"))
    prepared_ids = ds.prepared().select("recording_id").distinct().withColumn("built", F.lit(True))
    miss = missing_ratio(spark, data_dir, set_name).groupBy("recording_id").pivot("column_name", ["HR", "SpO2"]) \
        .agg(F.first("missing_ratio")).select("recording_id", F.col("HR").alias("missing_HR"),
                                              F.col("SpO2").alias("missing_SpO2"))
    status = (F.when(F.col("built").isNull(), F.lit("build_failed"))
              .when(F.coalesce(F.col("k_train"), F.lit(0)) < 2, F.lit("one_class_train"))
              .when(F.coalesce(F.col("k_test"), F.lit(0)) < 2, F.lit("one_class_test"))
              .otherwise(F.lit("ok")))
    base = (members.join(prepared_ids, "recording_id", "left").join(per, "recording_id", "left")
            .join(miss, "recording_id", "left").withColumn("status", status))
    ok_ids = [r["recording_id"] for r in base.filter(F.col("status") == "ok").select("recording_id").collect()]

    def one(rid: int) -> DataFrame | None:
        part = split.filter(F.col("recording_id") == rid)
        model = _fit_cached((spark.sparkContext.applicationId, data_dir, "logistic", "within", set_name, rid), spark,
                            "logistic",
                            part.filter(F.col("split") == "train"), FULL13)
        return None if model is None else model.score(part).select("recording_id", "split", "y", "score")

    with ThreadPoolExecutor(max_workers=FOLD_THREADS) as ex:
        parts = [p for p in ex.map(one, ok_ids) if p is not None]
    metric_cols = ["roc_auc", "threshold", "base_precision", "base_recall", "base_f1",
                   "tuned_precision", "tuned_recall", "tuned_f1"]
    if parts:
        sc = parts[0]
        for p in parts[1:]:
            sc = sc.unionByName(p)
        sc = materialized(spark, ("within_scores", data_dir, set_name, target_recall), lambda: sc)
        thr = tuned_thresholds(sc, ["recording_id"], target=target_recall)
        test = sc.filter(F.col("split") == "test").join(F.broadcast(thr), "recording_id")
        b = cv.confusion(test, ["recording_id"], F.col("score") >= 0.5).select(
            "recording_id", *[F.col(c).alias(f"base_{c}") for c in ("precision", "recall", "f1")])
        t = cv.confusion(test, ["recording_id"], F.col("score") >= F.col("threshold")).select(
            "recording_id", *[F.col(c).alias(f"tuned_{c}") for c in ("precision", "recall", "f1")])
        auc = test_auc(sc, ["recording_id"])
        metrics = thr.join(auc, "recording_id", "left").join(b, "recording_id", "left").join(t, "recording_id", "left")
        base = base.join(metrics, "recording_id", "left")
    else:
        for c in metric_cols:
            base = base.withColumn(c, F.lit(None).cast("double"))
    ok = F.col("status") == "ok"
    return base.select("recording_id", "status", F.coalesce("rows_model", F.lit(0)).cast("long").alias("rows_model"),
                       F.col("class1_ratio").cast("double"), "missing_HR", "missing_SpO2",
                       *[F.when(ok, F.col(c)).cast("double").alias(c) for c in metric_cols])


def _variant_report(scores: DataFrame, status: DataFrame, variants: DataFrame) -> DataFrame:
    """Confusion per (fold, variant) on test rows; ``variants`` holds fold, variant, threshold."""
    ok = status.filter(F.col("status") == "ok").select("fold", "n_test", "test_pos")
    test = scores.filter(F.col("split") == "test").join(F.broadcast(variants), "fold")
    conf = cv.confusion(test, ["fold", "variant", "threshold"], F.col("score") >= F.col("threshold"))
    return conf.join(ok, "fold")


def default_vs_tuned(spark: SparkSession, data_dir: str, set_name: str = "pilot", target_recall: float = 0.90,
                     vote_settings: Sequence[tuple[int, int]] = ()) -> DataFrame:
    """Default 0.5 threshold against a training-tuned one, per ok held-out fold (logistic model)."""
    rows = set_rows(spark, data_dir, set_name)
    members = set_members(spark, data_dir, set_name)
    scores = fold_scores(spark, data_dir, rows, members, "logistic", FULL13, False, (set_name, "full13", "keep"))
    status = ok_folds(spark, data_dir, rows, members, False, set_name)
    ok = status.filter(F.col("status") == "ok").select("fold", "n_test", "test_pos")
    thr = tuned_thresholds(scores, ["fold"], target=target_recall)
    test = scores.filter(F.col("split") == "test").join(F.broadcast(thr), "fold").join(F.broadcast(ok), "fold")
    long = test.select("fold", *LINE, "t_ms", "y", "n_test", "test_pos", F.explode(F.array(
        F.struct(F.lit("base").alias("variant"), F.lit(0.5).alias("threshold"),
                 (F.col("score") >= 0.5).cast("int").alias("alert")),
        F.struct(F.lit("tuned").alias("variant"), F.col("threshold").alias("threshold"),
                 (F.col("score") >= F.col("threshold")).cast("int").alias("alert")))).alias("v")) \
        .select("fold", *LINE, "t_ms", "y", "n_test", "test_pos", "v.*")
    if vote_settings:
        tuned = long.filter(F.col("variant") == "tuned")
        voted = vote_filter(tuned, ["fold", "recording_id"], vote_settings).select(
            "fold", *LINE, "t_ms", "y", "n_test", "test_pos",
            F.concat(F.lit("vote_"), F.col("k").cast("string"), F.lit("_"), F.col("n").cast("string")).alias("variant"),
            "threshold", F.col("vote_alert").alias("alert"))
        long = long.unionByName(voted)
    conf = cv.confusion(long, ["fold", "variant", "threshold", "n_test", "test_pos"], F.col("alert"))
    auc = test_auc(scores, ["fold"])
    return conf.join(auc, "fold", "left").select(
        F.col("fold").alias("test_fold"), "variant", "threshold", "roc_auc", "TN", "FP", "FN", "TP",
        "precision", "recall", "f1", "n_test", (F.col("test_pos") / F.col("n_test")).alias("event_rate"))


def vote_filter_evaluation(spark: SparkSession, data_dir: str, set_name: str = "pilot",
                           target_recall: float = 0.90) -> DataFrame:
    """Vote-filtered tuned alerts against the default and tuned thresholds, per ok fold."""
    return default_vs_tuned(spark, data_dir, set_name, target_recall, ((5, 7), (6, 7), (7, 10)))


def model_comparison(spark: SparkSession, data_dir: str, set_name: str = "pilot",
                     targets: Sequence[float] = (0.90, 0.80)) -> DataFrame:
    """Logistic regression, random forest and boosted trees on identical held-out folds."""
    rows = set_rows(spark, data_dir, set_name)
    members = set_members(spark, data_dir, set_name)
    status = ok_folds(spark, data_dir, rows, members, False, set_name)
    ok = status.filter(F.col("status") == "ok").select("fold")
    parts = []
    for kind in ("logistic", "forest", "gbt"):
        s = fold_scores(spark, data_dir, rows, members, kind, FULL13, False, (set_name, "full13", "keep")) \
            .join(F.broadcast(ok), "fold", "left_semi")
        thr = tuned_thresholds(s, ["fold"], targets=targets)
        test = s.filter(F.col("split") == "test").join(F.broadcast(thr), "fold")
        conf = cv.confusion(test, ["fold", "target_recall", "threshold"], F.col("score") >= F.col("threshold"))
        parts.append(conf.join(test_auc(s, ["fold"]), "fold", "left").withColumn("model", F.lit(kind)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("target_recall", F.col("fold").alias("test_fold"), "model", "threshold", "roc_auc",
                      "precision", "recall", "f1", "FP", "FN")


def model_leaderboard(comparison: DataFrame) -> DataFrame:
    """Mean metrics per target and model over folds, by mean ROC AUC descending."""
    return (comparison.groupBy("target_recall", "model")
            .agg(*[F.avg(c).alias(c) for c in ("roc_auc", "precision", "recall", "f1", "FP", "FN")])
            .orderBy("target_recall", F.col("roc_auc").desc_nulls_last()))


def gated_cascade_evaluation(spark: SparkSession, data_dir: str, set_name: str = "pilot", gate_recall: float = 0.80,
                             final_recall: float = 0.75, strided: bool = False) -> DataFrame:
    """Boosted trees gate, logistic regression confirms; three variants per ok fold."""
    rows = set_rows(spark, data_dir, set_name)
    members = set_members(spark, data_dir, set_name)
    status = ok_folds(spark, data_dir, rows, members, False, set_name)
    ok = status.filter(F.col("status") == "ok").select("fold")
    s1 = fold_scores(spark, data_dir, rows, members, "gbt", FULL13, False, (set_name, "full13", "keep"))
    s2 = fold_scores(spark, data_dir, rows, members, "logistic", FULL13, False, (set_name, "full13", "keep"))
    both = (s1.select("fold", *LINE, "split", "y", F.col("score").alias("p1"))
            .join(s2.select("fold", *LINE, "split", F.col("score").alias("p2")), ["fold", *LINE, "split"])
            .join(F.broadcast(ok), "fold", "left_semi"))
    return _cascade_variants(both, gate_recall, final_recall, strided, stage2_rule=True)


def _cascade_variants(both: DataFrame, gate_recall: float, final_recall: float, strided: bool,
                      stage2_rule: bool) -> DataFrame:
    train = both.filter(F.col("split") == "train")
    t1 = tuned_thresholds(train.select("fold", "split", "y", F.col("p1").alias("score")), ["fold"], target=gate_recall) \
        .withColumnRenamed("threshold", "t1")
    if stage2_rule:
        t2 = stage2_pick(train.select("fold", "p1", "p2", "y"), ["fold"], t1, final_recall, strided).select("fold", "t2")
        ts2 = tuned_thresholds(train.select("fold", "split", "y", F.col("p2").alias("score")), ["fold"],
                               target=gate_recall).withColumnRenamed("threshold", "ts2")
    else:
        t2 = tuned_thresholds(train.select("fold", "split", "y", F.col("p2").alias("score")), ["fold"],
                              target=final_recall).withColumnRenamed("threshold", "t2")
        ts2 = t2.withColumnRenamed("t2", "ts2")
    test = both.filter(F.col("split") == "test").join(F.broadcast(t1), "fold").join(F.broadcast(t2), "fold").join(F.broadcast(ts2), "fold")
    a1 = F.col("p1") >= F.col("t1")
    variants = F.array(
        F.struct(F.lit("s1").alias("variant"), F.col("t1").alias("threshold1"),
                 F.lit(None).cast("double").alias("threshold2"), a1.alias("alert")),
        F.struct(F.lit("s2").alias("variant"), F.lit(None).cast("double").alias("threshold1"),
                 F.col("ts2").alias("threshold2"), (F.col("p2") >= F.col("ts2")).alias("alert")),
        F.struct(F.lit("two").alias("variant"), F.col("t1").alias("threshold1"), F.col("t2").alias("threshold2"),
                 (a1 & (F.col("p2") >= F.col("t2"))).alias("alert")))
    long = test.select("fold", "y", F.explode(variants).alias("v")).select("fold", "y", "v.*")
    conf = cv.confusion(long, ["fold", "variant", "threshold1", "threshold2"], F.col("alert"))
    auc = cv.roc_auc(cv.curve_table(test.select("fold", F.col("p1").alias("score"), "y"), ["fold"]), ["fold"]) \
        .select("fold", F.lit("s1").alias("variant"), "roc_auc")
    return conf.join(auc, ["fold", "variant"], "left").select(
        F.col("fold").alias("test_fold"), "variant", "threshold1", "threshold2", "roc_auc", "TN", "FP", "FN", "TP",
        "precision", "recall", "f1")


def independent_cascade_evaluation(spark: SparkSession, data_dir: str, set_name: str = "pilot",
                                   recall1: float = 0.80, recall2: float = 0.75) -> DataFrame:
    """Cascade with independently tuned stages on a four-feature, mean-time-binned data set."""
    feats = FEATURE_SETS["basic4"]
    rows = variant_rows(spark, data_dir, feats, bounded=False, resample_time="mean", drop_null_signals=True, set_name=set_name)
    members = set_members(spark, data_dir, set_name)
    key = (set_name, "basic4-mean-unbounded", "keep")
    s1 = fold_scores(spark, data_dir, rows, members, "gbt", feats, False, key)
    s2 = fold_scores(spark, data_dir, rows, members, "logistic", feats, False, key)
    both = (s1.select("fold", *LINE, "split", "y", F.col("score").alias("p1"))
            .join(s2.select("fold", *LINE, "split", F.col("score").alias("p2")), ["fold", *LINE, "split"]))
    two_label = (both.groupBy("fold", "split").agg(F.count_distinct("y").alias("k"))
                 .groupBy("fold").agg(F.min("k").alias("k"), F.count(F.lit(1)).alias("parts"))
                 .filter((F.col("k") >= 2) & (F.col("parts") == 2)).select("fold"))
    out = _cascade_variants(both.join(F.broadcast(two_label), "fold", "left_semi"), recall1, recall2, False, stage2_rule=False)
    return out.select("test_fold", "variant", "precision", "recall", "f1", "FP", "FN")


def recall_target_sweep(spark: SparkSession, data_dir: str, set_name: str = "pilot",
                        targets: Sequence[float] = (0.65, 0.70, 0.75, 0.80), fn_weight: float = 5.0,
                        fp_weight: float = 1.0, feature_set: str = "full13", per_fold_path: str | None = None) -> DataFrame:
    """One boosted-tree fit per fold evaluated at several recall targets, ranked by cost."""
    feats = FEATURE_SETS[feature_set]
    rows = (set_rows(spark, data_dir, set_name) if feature_set == "full13"
            else variant_rows(spark, data_dir, feats, set_name=set_name))
    members = set_members(spark, data_dir, set_name)
    status = ok_folds(spark, data_dir, rows, members, False, set_name)
    ok = status.filter(F.col("status") == "ok").select("fold")
    s = fold_scores(spark, data_dir, rows, members, "gbt", feats, False, (set_name, feature_set, "keep")) \
        .join(F.broadcast(ok), "fold", "left_semi")
    thr = tuned_thresholds(s, ["fold"], targets=targets)
    test = s.filter(F.col("split") == "test").join(F.broadcast(thr), "fold")
    conf = cv.confusion(test, ["fold", "target_recall", "threshold"], F.col("score") >= F.col("threshold"))
    per_fold = conf.join(test_auc(s, ["fold"]), "fold", "left")
    if per_fold_path is not None:
        per_fold.write.mode("overwrite").parquet(per_fold_path)
    summ = per_fold.groupBy("target_recall").agg(
        *[F.avg(c).alias(c) for c in ("roc_auc", "precision", "recall", "f1", "FP", "FN")],
        F.count(F.lit(1)).cast("long").alias("n_ok"))
    grid = _single_row_frame(spark, targets)
    summ = grid.join(summ, "target_recall", "left").fillna(0, ["n_ok"])
    cost = F.lit(fn_weight) * F.col("FN") + F.lit(fp_weight) * F.col("FP")
    w = Window.orderBy(F.col("cost").asc_nulls_last(), F.col("target_recall").asc())
    return summ.withColumn("cost", cost).withColumn("rank", F.row_number().over(w).cast("int")).select(
        "target_recall", "roc_auc", "precision", "recall", "f1", "FP", "FN", F.col("n_ok").cast("long"), "cost", "rank")


def _ablation_runs(spark: SparkSession, data_dir: str, set_name: str, recording_id: int | None,
                   target_recall: float) -> tuple[dict[str, DataFrame], int | None]:
    """Test-row alerts of recording r under basic4 and fast7 (unbounded frame sizes)."""
    members = set_members(spark, data_dir, set_name)
    runs = {}
    r = recording_id
    if r is None:
        r = _pick_recording(set_rows(spark, data_dir, set_name), members)
    one = members.select("recording_id").distinct().withColumn(
        "fold", F.when(F.col("recording_id") == F.lit(r), F.lit(1)).otherwise(F.lit(0)))
    for name in ("basic4", "fast7"):
        feats = FEATURE_SETS[name]
        rows = variant_rows(spark, data_dir, feats, bounded=False, set_name=set_name)
        s = fold_scores(spark, data_dir, rows, one, "gbt", feats, False, (set_name, f"{name}-unbounded", "one", r),
                        only_folds=[1])
        s = s.filter(F.col("fold") == 1)
        good = (s.groupBy("fold", "split").agg(F.count_distinct("y").alias("k"))
                .groupBy("fold").agg(F.min("k").alias("k"), F.count(F.lit(1)).alias("parts"))
                .filter((F.col("k") >= 2) & (F.col("parts") == 2)).select("fold"))
        thr = tuned_thresholds(s, ["fold"], target=target_recall)
        test = (s.filter((F.col("split") == "test") & (F.col("recording_id") == F.lit(r)))
                .join(F.broadcast(good), "fold", "left_semi").join(F.broadcast(thr), "fold")
                .withColumn("alert", (F.col("score") >= F.col("threshold")).cast("int")))
        runs[name] = test.select(*LINE, "t_ms", "spo2", "y", "score", "threshold", "alert")
    return runs, r


def feature_set_ablation(spark: SparkSession, data_dir: str, set_name: str = "pilot", recording_id: int | None = None,
                         target_recall: float = 0.80) -> DataFrame:
    """Basic four features against seven fast-drop features for one held-out recording."""
    runs, _ = _ablation_runs(spark, data_dir, set_name, recording_id, target_recall)
    b, f = runs["basic4"], runs["fast7"]
    paired = b.select(*LINE, "y", F.col("alert").alias("a0")).join(f.select(*LINE, F.col("alert").alias("a1")), LINE)
    churn = churn_counts(paired.withColumn("_g", F.lit(0)), ["_g"], F.col("a0") == 1, F.col("a1") == 1,
                         F.col("y") == 1).drop("n_rows")
    parts = []
    for name, run in runs.items():
        conf = cv.confusion(run.withColumn("_g", F.lit(0)), ["_g", "threshold"], F.col("alert"))
        parts.append(conf.withColumn("feature_set", F.lit(name)))
    both = parts[0].unionByName(parts[1])
    return both.join(churn, "_g").select("feature_set", "threshold", "TN", "FP", "FN", "TP", "precision", "recall",
                                         "f1", "added", "removed", "recovered", "lost")


def before_after_timeline(spark: SparkSession, data_dir: str, set_name: str = "pilot",
                          recording_id: int | None = None, target_recall: float = 0.80) -> DataFrame:
    """Both feature-set runs side by side, row by row, matched by line."""
    runs, _ = _ablation_runs(spark, data_dir, set_name, recording_id, target_recall)
    b = runs["basic4"].select(*LINE, "t_ms", "spo2", "y", F.col("score").alias("score_base"),
                              F.col("threshold").alias("threshold_base"), F.col("alert").alias("alert_base"))
    f = runs["fast7"].select(*LINE, F.col("score").alias("score_fast"), F.col("threshold").alias("threshold_fast"),
                             F.col("alert").alias("alert_fast"))
    d = with_time_index(b.join(f, LINE), ["recording_id"])
    return d.select(*LINE, "time_index", "spo2", "y", "score_base", "threshold_base", "alert_base",
                    "score_fast", "threshold_fast", "alert_fast")


