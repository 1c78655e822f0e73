"""Curves, thresholds, AUC, cascades and votes on a small hand-checked score table."""

import itertools

import pytest
from pyspark.sql import functions as F

from vigil.operators import curves as cv
from vigil.operators.alerts import vote_filter
from vigil.plans.scores import churn_counts, stage2_pick

ROWS = [(0.9, 1, 0.8), (0.8, 1, 0.6), (0.7, 0, 0.2), (0.6, 1, 0.7), (0.6, 0, 0.3), (0.4, 1, 0.5), (0.3, 0, 0.9),
        (0.1, 0, 0.1)]


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame([(0, p1, y, p2) for p1, y, p2 in ROWS], "g int, score double, y int, p2 double")


def test_curve_counts(scores):
    c = {r["threshold"]: (r["tp"], r["fp"]) for r in cv.curve_table(scores, ["g"]).collect()}
    assert c == {0.1: (4, 4), 0.3: (4, 3), 0.4: (4, 2), 0.6: (3, 2), 0.7: (2, 1), 0.8: (2, 0), 0.9: (1, 0)}


def test_auc_matches_pair_count(scores):
    auc = cv.roc_auc(cv.curve_table(scores, ["g"]), ["g"]).first()["roc_auc"]
    pos = [s for s, y, _ in ROWS if y == 1]
    neg = [s for s, y, _ in ROWS if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert auc == pytest.approx(pairs / (len(pos) * len(neg))) == pytest.approx(0.78125)


@pytest.mark.parametrize("target,threshold,fallback", [(0.80, 0.4, False), (0.25, 0.8, False), (1.1, 0.5, True)])
def test_threshold_for_recall(scores, target, threshold, fallback):
    r = cv.pick_for_recall(cv.curve_table(scores, ["g"]), ["g"], F.lit(target)).first()
    assert r["threshold"] == threshold and r["fallback"] == fallback


def test_lowest_and_best_f1(scores):
    c = cv.curve_table(scores, ["g"])
    assert c.filter("recall >= 0.8").agg(F.min("threshold")).first()[0] == 0.1
    best = c.groupBy("g").agg(F.max_by("threshold", F.struct("f1", (-F.col("threshold")).alias("n")))).first()[1]
    assert best == 0.4


def test_stage2_threshold_ties_go_low(spark, scores):
    paired = scores.select("g", F.col("score").alias("p1"), "p2", "y")
    t1 = spark.createDataFrame([(0, 0.4)], "g int, t1 double")
    r = stage2_pick(paired, ["g"], t1, 0.75).first()
    assert r["t2"] == 0.5 and not r["fallback"]
    assert stage2_pick(paired, ["g"], t1, 0.75, strided=True).first()["t2"] == 0.5


def test_grid_counts_against_brute_force(scores):
    g = {r["threshold"]: (r["tp"], r["fp"]) for r in cv.grid_counts(scores, ["g"], 20, 1, 19).collect()}
    for i in range(1, 20):
        t = i / 20
        tp = sum(1 for s, y, _ in ROWS if s >= t and y == 1)
        fp = sum(1 for s, y, _ in ROWS if s >= t and y == 0)
        assert g[t] == (tp, fp), t


def test_vote_filter_two_of_three(spark):
    alerts = [1, 1, 0, 1, 0, 0, 1, 1]
    df = spark.createDataFrame([(1, i + 1, float(i), a) for i, a in enumerate(alerts)],
                               "recording_id bigint, line_no bigint, t_ms double, alert int")
    got = [r["vote_alert"] for r in vote_filter(df, ["recording_id"], [(2, 3)]).orderBy("line_no").collect()]
    assert got == [0, 0, 1, 1, 0, 0, 0, 1]


def test_churn_counts(spark):
    y, before, after = [1, 1, 0, 0, 1], [0, 1, 0, 1, 1], [1, 0, 1, 1, 1]
    df = spark.createDataFrame([(0, a, b, c) for a, b, c in zip(y, before, after)], "g int, y int, b int, a int")
    r = churn_counts(df, ["g"], F.col("b") == 1, F.col("a") == 1, F.col("y") == 1).first()
    assert (r["added"], r["removed"], r["recovered"], r["lost"]) == (2, 1, 1, 1)


def test_null_group_is_a_group(spark):
    rows = spark.createDataFrame([(ward, s / 4, s % 2) for ward in ("a", None) for s in range(4)], "ward string, score double, y int")
    found = {r["ward"]: r for r in cv.roc_auc(cv.curve_table(rows, ["ward"]), ["ward"]).collect()}
    assert set(found) == {"a", None}
    assert found[None]["n_pos"] == 2 and found[None]["roc_auc"] == found["a"]["roc_auc"] == 0.75


def test_thresholds_and_totals_go_to_the_rows(scores):
    hints = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast")
    assert hints(cv.curve_table(scores, ["g"])) == 1
    first = cv.pick_for_recall(cv.curve_table(scores, ["g"]), ["g"], F.lit(0.75)).select("g", F.col("threshold").alias("t1"))
    picked = stage2_pick(scores.withColumnRenamed("score", "p1"), ["g"], first, 0.5)
    assert hints(picked) > 2 * hints(first)  # the first stage's threshold is used twice, besides being sent to the rows
    assert picked.count() == 1
