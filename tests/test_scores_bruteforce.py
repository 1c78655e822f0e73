"""Logged-score jobs against straightforward pandas versions on the scored rows of real tables."""

import numpy as np
import pandas as pd
import pytest

from vigil.plans import scores


@pytest.fixture(scope="module")
def scored(spark, sf_small):
    return scores.logged_scored_rows(spark, sf_small).toPandas()


def test_pr_curve(spark, sf_small, scored):
    got = scores.pr_curve(spark, sf_small).toPandas().set_index(["model", "threshold"]).sort_index()
    rows = []
    for model, g in scored.groupby("model"):
        p = int(g["y"].sum())
        for t in sorted(g["score"].unique()):
            sel = g[g["score"] >= t]
            tp, fp = int(sel["y"].sum()), int((sel["y"] == 0).sum())
            rows.append((model, t, tp, fp, tp / (tp + fp), tp / p if p else np.nan))
    want = pd.DataFrame(rows, columns=["model", "threshold", "tp", "fp", "precision", "recall"]) \
        .set_index(["model", "threshold"]).sort_index()
    assert list(got.index) == list(want.index)
    assert (got["tp"].values == want["tp"].values).all() and (got["fp"].values == want["fp"].values).all()
    assert np.allclose(got["precision"], want["precision"]) and np.allclose(got["recall"], want["recall"])


def test_roc_auc_per_recording(spark, sf_small, scored):
    got = scores.roc_auc_exact(spark, sf_small).toPandas().set_index(["model", "recording_id"])
    for (model, rid), g in scored.groupby(["model", "recording_id"]):
        pos, neg = g[g["y"] == 1]["score"].values, g[g["y"] == 0]["score"].values
        row = got.loc[(model, rid)]
        assert (row["n_pos"], row["n_neg"]) == (len(pos), len(neg))
        if len(pos) and len(neg):
            wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
            assert row["roc_auc"] == pytest.approx(wins / (len(pos) * len(neg)))
        else:
            assert pd.isna(row["roc_auc"])


def test_vote_filter_alerts(spark, sf_small, scored):
    got = scores.vote_filter_alerts(spark, sf_small).toPandas().set_index(
        ["model", "recording_id", "line_no", "k", "n"]).sort_index()
    rows = []
    for (model, rid), g in scored.groupby(["model", "recording_id"]):
        g = g.sort_values(["t_ms", "line_no"])
        a = (g["score"] >= 0.5).astype(int).values
        for k, n in ((5, 7), (6, 7), (7, 10)):
            for i, line in enumerate(g["line_no"].values):
                v = int(i >= n - 1 and a[i - n + 1:i + 1].sum() >= k)
                rows.append((model, rid, line, k, n, v))
    want = pd.DataFrame(rows, columns=["model", "recording_id", "line_no", "k", "n", "vote_alert"]) \
        .set_index(["model", "recording_id", "line_no", "k", "n"]).sort_index()
    assert list(got.index) == list(want.index)
    assert (got["vote_alert"].values == want["vote_alert"].values).all()


def _pick(train: pd.DataFrame, target: float) -> float:
    p = int(train["y"].sum())
    best = None
    for t in sorted(train["score"].unique()):
        sel = train[train["score"] >= t]
        tp, fp = int(sel["y"].sum()), int((sel["y"] == 0).sum())
        prec, rec = tp / (tp + fp), (tp / p if p else np.nan)
        if p and rec >= target and (best is None or (prec, rec) > best[:2]):
            best = (prec, rec, t)
    return 0.5 if best is None else best[2]


def test_fold_threshold_report(spark, sf_small, scored):
    import duckdb
    members = duckdb.connect().execute(
        f"select distinct recording_id, fold from '{sf_small}/study_sets.parquet' where set_name = 'cohort_all'"
    ).fetchdf()
    got = scores.fold_threshold_report(spark, sf_small).toPandas().set_index(["model", "test_fold"])
    rows = scored.drop(columns=["fold"]).merge(members, on="recording_id")
    for model, g in rows.groupby("model"):
        two = g.groupby("recording_id")["y"].nunique()
        pool = g[g["recording_id"].isin(two[two >= 2].index)]
        for k in sorted(members["fold"].unique()):
            row = got.loc[(model, k)]
            test, train = g[g["fold"] == k], pool[pool["fold"] != k]
            if row["status"] != "ok":
                continue
            assert test["y"].nunique() == 2 and train["y"].nunique() == 2
            thr = _pick(train, 0.8)
            assert row["threshold"] == pytest.approx(thr)
            a = test["score"] >= thr
            assert row["TP"] == int((a & (test["y"] == 1)).sum()) and row["FP"] == int((a & (test["y"] == 0)).sum())
