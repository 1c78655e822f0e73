"""Personal thresholds against a plain search over every block, on rows made up for this test."""

import numpy as np
import pytest

from vigil.plans.personal import compare_thresholds

BLOCK, DELAY = 600_000.0, 300_000.0


def _best(y, score, target):
    found = []
    for t in np.unique(score):
        tp, fp = ((score >= t) & (y == 1)).sum(), ((score >= t) & (y == 0)).sum()
        if tp / y.sum() >= target:
            found.append((tp / (tp + fp), tp / y.sum(), t))
    return max(found)[2]


@pytest.mark.parametrize("span_blocks", [2, 64])
def test_alerts_equal_a_search_per_block(spark, span_blocks):
    rng = np.random.default_rng(12)
    rows = []
    for model, recording, n, hours in (("a", 1, 700, 4), ("b", 1, 300, 2), ("a", 2, 40, 30), ("a", 3, 1, 1), ("a", 4, 60, 1)):
        times = np.append(np.round(rng.random(n - 1) * hours * 60) * 60_000 - 120_000, 1e12)  # one line is far off, many share a time
        for t in times:
            y = 0 if recording == 4 else int(rng.random() < 0.3)
            rows.append((model, recording, float(t), y, float(np.round(np.clip(rng.normal(0.4 + 0.2 * y, 0.2), 0, 1), 2)), 0.45))
    frame = spark.createDataFrame(rows, "model string, recording_id long, t_ms double, y int, score double, threshold double")
    found = {tuple(r)[:3]: tuple(r)[3:8] for r in compare_thresholds(frame, 0.8, span_blocks=span_blocks).collect()}
    assert len(found) == 10
    for model, recording in {r[:2] for r in rows}:
        t, y, score = (np.array([r[i] for r in rows if r[:2] == (model, recording)]) for i in (2, 3, 4))
        used, own = np.full(len(t), 0.45), np.zeros(len(t), bool)
        for i, block in enumerate(np.floor(t / BLOCK)):
            past = t <= block * BLOCK - DELAY
            if len(set(y[past])) == 2:
                used[i], own[i] = _best(y[past], score[past], 0.8), True
        for method, limit, n in (("common", 0.45, 0), ("personal", used, own.sum())):
            alert = score >= limit
            assert found[model, recording, method] == (n, *[int((alert == a)[y == label].sum()) for a, label in ((False, 0), (True, 0), (False, 1), (True, 1))])
