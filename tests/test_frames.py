"""Moving statistics against slices of every frame, on values made up for these tests."""

import math

import numpy as np
import pytest

from vigil.config import TaskParams
from vigil.operators import frames
from vigil.operators.features import series_frames

ROWS = "recording_id bigint, line_no bigint, t_ms double, hr double, spo2 double, dt_ms double"


@pytest.mark.parametrize("n", [1, 2, 3, 7, 60, 100, 101])
def test_frames_equal_their_slices(n):
    rng = np.random.default_rng(n)
    x = np.round(rng.normal(97, 2, 100), 1)
    x[rng.random(100) < 0.05] = np.nan
    slices = [x[max(0, i - n + 1):i + 1] for i in range(100)]
    lowest = lambda part: np.nanmin(part) if (~np.isnan(part)).any() else np.inf
    assert frames.counts(x, n).tolist() == [(~np.isnan(part)).sum() for part in slices]
    assert frames.minima(x, n).tolist() == [lowest(part) for part in slices]
    assert frames.minima_ahead(x, n).tolist() == [lowest(x[i:i + n]) for i in range(100)]
    mean, deviation = frames.means_and_deviations(x, n)
    for i in np.flatnonzero(frames.counts(x, n) == n):
        assert mean[i] == pytest.approx(slices[i].mean())
        assert n == 1 or deviation[i] == pytest.approx(slices[i].std(ddof=1), abs=1e-9)


def test_a_huge_value_spoils_only_the_frames_that_hold_it(spark):
    rows = [(1, i + 1, 1000.0 * i, 1e18 if i == 40 else 60.0 + i % 3, 99.0, 1000.0) for i in range(200)]
    found = {r["line_no"] - 1: r for r in series_frames(spark.createDataFrame(rows, ROWS), TaskParams(window_ms=30_000.0)).collect()}
    for i in range(29, 200):
        if i - 29 <= 40 <= i:
            assert found[i]["HR_max"] == 1e18
        else:
            assert found[i]["HR_mean"] == pytest.approx(61.0) and found[i]["HR_std"] == pytest.approx(math.sqrt(20 / 29))
        assert (found[i]["SpO2_mean"], found[i]["SpO2_std"]) == (99.0, 0.0)


def test_a_tiny_cadence_gives_frames_longer_than_the_recording(spark):
    rows = [(1, i + 1, 0.0002 * i, 60.0, 97.0 if i == 30 else 99.0, 0.0002) for i in range(40)]
    rows += [(2, i + 1, 1000.0 * i, 60.0, 99.0, 1000.0) for i in range(80)]
    found = series_frames(spark.createDataFrame(rows, ROWS)).collect()
    assert len(found) == 120
    for r in found:
        if r["recording_id"] == 1:
            assert r["HR_mean"] is None and r["SpO2_min_short"] is None and r["y"] == int(r["line_no"] <= 31)
        else:
            assert (r["HR_mean"] is None) == (r["line_no"] < 60) and r["y"] == 0


def test_a_short_minimum_may_take_partial_frames(spark):
    rows = [(1, i + 1, 1000.0 * i, 60.0, [98.0, None, 95.0, 97.0, None, None, None, None][i], 1000.0) for i in range(8)]
    found = series_frames(spark.createDataFrame(rows, ROWS), TaskParams(window_ms=9000.0), min_periods_short=2).collect()
    assert [r["SpO2_min_short"] for r in sorted(found, key=lambda r: r["line_no"])] == [None, None, 95.0, 95.0, 95.0, None, None, None]
