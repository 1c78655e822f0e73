"""Differences between models, on rows made up for these tests."""

import numpy as np
import pytest

from vigil.plans import comparison

SCHEMA = "model_a string, model_b string, recording_id long, y int, score_a double, score_b double"


def _metrics(y, score):
    pos, neg = score[y == 1], score[y == 0]
    alert = score >= 0.5
    auc = ((pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2) if len(pos) and len(neg) else np.nan
    return {"roc_auc": auc, "precision": y[alert].mean() if alert.any() else 0.0, "recall": alert[y == 1].mean() if len(pos) else 0.0}


def test_differences_and_bounds_equal_plain_resampling(spark):
    rng = np.random.default_rng(8)
    rows = []
    for recording in range(12):
        for _ in range(int(rng.integers(5, 60))):
            y = int(rng.random() < 0.3)
            rows.append(("p", "q", recording, y, float(np.round(np.clip(rng.normal(0.3 + 0.3 * y, 0.2), 0, 1), 2)), float(np.round(rng.random(), 1))))
    found = {r["metric"]: r for r in comparison.compare_models(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    recording, y, a, b = (np.array([r[i] for r in rows]) for i in (2, 3, 4, 5))
    own = [np.flatnonzero(recording == r) for r in range(12)]
    resampled = {m: [] for m in found}
    for _ in range(4000):
        drawn = np.concatenate([own[r] for r in rng.integers(0, 12, 12)])
        for m, value in _metrics(y[drawn], a[drawn]).items():
            resampled[m].append(value - _metrics(y[drawn], b[drawn])[m])
    assert set(found) == {"roc_auc", "precision", "recall"}
    for m, r in found.items():
        assert r["n_recordings"] == 12 and r["value_a"] == pytest.approx(_metrics(y, a)[m]) and r["value_b"] == pytest.approx(_metrics(y, b)[m])
        assert 0.01 <= np.mean(np.array(resampled[m]) <= r["lo"]) and np.mean(np.array(resampled[m]) < r["lo"]) <= 0.04
        assert 0.01 <= np.mean(np.array(resampled[m]) >= r["hi"]) and np.mean(np.array(resampled[m]) > r["hi"]) <= 0.04


def test_one_recording_and_one_label(spark):
    rows = [("p", "q", 1, 1, 0.9, 0.2), ("p", "q", 1, 1, 0.4, 0.1)]
    found = {r["metric"]: tuple(r)[3:] for r in comparison.compare_models(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"roc_auc": (1, None, None, None, None, None), "precision": (1, 1.0, 0.0, 1.0, 1.0, 1.0), "recall": (1, 0.5, 0.0, 0.5, 0.5, 0.5)}


def test_every_resample_draws_as_many_recordings_as_there_are():
    drawn = sum(comparison.times_drawn(place, 37, 50, 1) for place in range(37))
    assert (drawn == 37).all()
