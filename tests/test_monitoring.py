"""Jobs that watch deployed models, on tables made up for these tests."""

import datetime

import numpy as np
import pytest

from vigil.plans import monitoring
from vigil.sources.tables import SCORE_LOG, TREND_SAMPLES


def test_drift_equals_a_search_over_all_values(spark):
    rng = np.random.default_rng(6)
    rows = [(m, w, float(np.round(rng.beta(1 + w, 3), 2))) for m in ("a", "b") for w in range(m == "b", 6) for _ in range(int(rng.integers(1, 90)))]
    found = {(r["model"], r["week"]): r for r in monitoring.weekly_drift(spark.createDataFrame(rows, "model string, week int, score double")).collect()}
    assert len(found) == 11
    for (model, week), r in found.items():
        own = np.array([s for m, w, s in rows if (m, w) == (model, week)])
        earlier = np.array([s for m, w, s in rows if m == model and w < week])
        gaps = [abs((own <= x).mean() - (earlier <= x).mean()) for x in np.concatenate((own, earlier))] if len(earlier) else None
        assert r["n_scores"] == len(own) and r["mean_score"] == pytest.approx(own.mean())
        assert r["drift"] == (pytest.approx(max(gaps)) if gaps else None)


def test_lead_times_of_a_table_worked_out_by_hand(spark, tmp_path):
    minute = 60_000
    # Minute of each line and its SpO2: two episodes, from minute 10 to 14 and at minute 20. A value of 10 is implausible.
    spo2 = {0: 99, 4: 99, 6: 99, 8: 10, 10: 97, 14: 90, 15: 99, 17: 98, 20: 96, 21: 99}
    lines = [(1, i + 1, None, str(m * minute), None, "60", str(v), None, None, None, None) for i, (m, v) in enumerate(spo2.items())]
    lines.append((2, 1, None, "0", None, "60", "90", None, None, None, None))  # never scored
    when = datetime.datetime(2024, 1, 1)
    score = {4: 0.9, 6: 0.6, 8: 0.7, 10: 0.9, 15: 0.1, 17: 0.2}
    log = [(i, 1, list(spo2).index(m) + 1, "m", "v", s, when) for i, (m, s) in enumerate(score.items())]
    spark.createDataFrame(lines, TREND_SAMPLES).write.parquet(str(tmp_path / "trend_samples.parquet"))
    spark.createDataFrame(log, SCORE_LOG).write.parquet(str(tmp_path / "score_log.parquet"))
    found = sorted(map(tuple, monitoring.desaturation_lead_time(spark, str(tmp_path)).collect()))
    assert found == [(1, "m", 1, 10.0 * minute, 240.0, 90.0, 2, 2, 240.0), (1, "m", 2, 20.0 * minute, 0.0, 96.0, 2, 0, None)]


def test_bins_and_wards_add_up(spark, sf_small):
    bins = monitoring.calibration_bins(spark, sf_small).toPandas()
    rows = monitoring.Scored(spark, sf_small).rows().toPandas()
    assert (bins.groupby("model").size() == 10).all() and bins["n_events"].sum() == rows["y"].sum()
    for r in bins.itertuples():
        own = rows[(rows["model"] == r.model) & (rows["score"] >= r.bin_lo) & ((rows["score"] < r.bin_hi) | (r.bin == 10))]
        assert r.n_rows == len(own) and (not len(own) or r.mean_score == pytest.approx(own["score"].mean()))
    wards = monitoring.alarm_burden_by_ward(spark, sf_small).toPandas()
    each = monitoring.alarm_burden(spark, sf_small).toPandas()
    assert wards.groupby("model")[["n_onsets", "n_recordings"]].sum().values.tolist() == [
        [g["n_onsets"].sum(), len(g)] for _, g in each.groupby("model")]
