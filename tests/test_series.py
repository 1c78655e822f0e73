"""Cadence, resampling, features and labels on small hand-checked tables."""

import math
import re

import pytest
from pyspark.sql import functions as F

from vigil.config import TaskParams
from vigil.operators.cadence import cadence_all_deltas, positive_steps, recording_cadence, step_counts
from vigil.operators.features import complete_rows, series_frames
from vigil.operators.resample import adaptive_resample, resample
from vigil.operators.sequence import with_positions

SCHEMA = "recording_id bigint, line_no bigint, t_ms double, hr double, spo2 double"


def _samples(spark, rid, times, values=None):
    values = values or [99.0] * len(times)
    return spark.createDataFrame([(rid, i + 1, float(t), 60.0, v) for i, (t, v) in enumerate(zip(times, values))],
                                 SCHEMA)


def test_cadence_positive_and_all_steps(spark):
    df = _samples(spark, 1, [0, 0, 0, 0, 1000, 3000]).unionByName(_samples(spark, 2, [5, 5, 5])) \
        .unionByName(_samples(spark, 3, [7]))
    pos = {r["recording_id"]: (r["n_rows"], r["n_steps"], r["dt_ms"]) for r in recording_cadence(df).collect()}
    assert pos == {1: (6, 2, 1500.0), 2: (3, 0, None), 3: (1, 0, None)}
    allsteps = {r["recording_id"]: (r["n_steps"], r["dt_all_ms"]) for r in cadence_all_deltas(df).collect()}
    assert allsteps == {1: (5, 0.0), 2: (2, 0.0), 3: (0, None)}


def test_resample_first_and_mean_time(spark):
    df = _samples(spark, 1, [100, 350, 600, 850, 1100, 3100], [1.0, 2.0, None, 3.0, 4.0, 5.0])
    first = sorted((r["t_ms"], r["spo2"]) for r in resample(df, 1000.0, "first").collect())
    assert first == [(100.0, 2.0), (1100.0, 4.0), (3100.0, 5.0)]
    mean = sorted(r["t_ms"] for r in resample(df, 1000.0, "mean").collect())
    assert mean[0] == 475.0
    prep = adaptive_resample(df).collect()
    assert {r["dt_ms"] for r in prep} == {1500.0} and all(r["resampled"] for r in prep)


def test_dense_cadence_exactly_500_is_not_resampled(spark):
    prep = adaptive_resample(_samples(spark, 1, [0, 500, 1000])).collect()
    assert len(prep) == 3 and not any(r["resampled"] for r in prep)


SPO2 = [100, 99, 98, 99, 100, 97, 99, None, 99, 100]
EXPECTED = {  # i: (mean, std, min, max, slope*3000, diff_5, future_min, y)
    2: (99, 1, 98, 100, None, None, 98, 0),
    3: (98.6667, 0.5774, 98, 99, -1, None, 97, 1),
    4: (99, 1, 98, 100, 1, None, 97, 1),
    5: (98.6667, 1.5275, 97, 100, -1, -3, 97, 1),
    6: (98.6667, 1.5275, 97, 100, 0, 0, 99, 0),
    7: (None, None, None, None, None, None, 99, 0),
    8: (None, None, None, None, 2, 0, 99, 0),
    9: (None, None, None, None, 1, 0, 100, 0),
}


@pytest.mark.parametrize("block_rows", [50_000, 4])
def test_features_and_labels_by_hand(spark, block_rows):
    params = TaskParams(window_ms=3000.0, horizon_ms=3000.0)
    rows = [(1, i + 1, 1000.0 * i, 60.0 + 2 * i, None if v is None else float(v), 1000.0) for i, v in enumerate(SPO2)]
    # A second series with another cadence shares the table and must not interfere.
    rows += [(2, i + 1, 500.0 * i, 70.0, 95.0, 500.0) for i in range(12)]
    prep = spark.createDataFrame(rows, SCHEMA + ", dt_ms double")
    got = {r["line_no"] - 1: r for r in series_frames(prep, params, block_rows=block_rows, time_block_ms=2500.0)
           .filter("recording_id = 1").collect()}
    for i, (mean, std, mn, mx, slope, d5, fmin, y) in EXPECTED.items():
        r = got[i]
        for val, col in ((mean, "SpO2_mean"), (std, "SpO2_std"), (mn, "SpO2_min"), (mx, "SpO2_max"),
                         (d5, "SpO2_diff_5"), (fmin, "future_min")):
            assert (r[col] is None) if val is None else math.isclose(r[col], val, abs_tol=1e-4), (i, col)
        assert (r["SpO2_slope"] is None) if slope is None else math.isclose(r["SpO2_slope"] * 3000, slope), i
        assert r["y"] == y
    kept = sorted(r["line_no"] - 1 for r in complete_rows(series_frames(prep, params)).filter("recording_id = 1")
                  .collect())
    assert kept == [5, 6]
    other = series_frames(prep, params).filter("recording_id = 2").agg(F.max("y")).first()[0]
    assert other == 1  # 95 is below 98 in every look-ahead of series 2


def test_equal_times_give_infinite_or_null_slopes(spark):
    params = TaskParams(window_ms=3000.0)
    rows = [(1, 1, 0.0, 60.0, 97.0, 1000.0), (1, 2, 1000.0, 60.0, 98.0, 1000.0), (1, 3, 2000.0, 60.0, 98.0, 1000.0),
            (1, 4, 0.0, 60.0, 99.0, 1000.0), (1, 5, 3000.0, 60.0, 98.0, 1000.0)]
    prep = spark.createDataFrame(rows, SCHEMA + ", dt_ms double")
    got = {r["line_no"]: r["SpO2_slope"] for r in series_frames(prep, params, labels=False).collect()}
    # Order by (t_ms, line_no): lines 1, 4, 2, 3, 5; line 3 lags line 1 (t 2000 vs 0) ...
    assert got[3] == pytest.approx((98 - 97) / 2000.0)
    assert got[5] == pytest.approx((98 - 99) / 3000.0)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_blocks_are_counted_without_numbering_rows_again(spark):
    df = spark.range(10).select(F.lit(1).alias("recording_id"), (F.col("id") * 1e6).alias("t_ms"), F.col("id").alias("line_no"))
    numbered = with_positions(df, ["recording_id"])
    assert _plan(numbered).count("row_number()") == 1
    assert [r["rn"] for r in numbered.orderBy("t_ms").collect()] == list(range(1, 11))


def test_steps_gather_distinct_times_once(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 0.0), (1, 4e6), (1, 9e6)], "recording_id long, t_ms double")
    steps = positive_steps(df)
    assert _plan(steps).count("Aggregate") == 2  # distinct times, and the last time of each block
    assert sorted(r["step"] for r in steps.collect()) == [4e6, 5e6]


def test_cadences_go_to_the_samples(spark):
    df = spark.createDataFrame([(1, n, 1000.0 * n, 80.0, 97.0) for n in range(5)], "recording_id long, line_no long, t_ms double, hr double, spo2 double")
    prepared = adaptive_resample(df)
    joins = re.findall(r"^[: ]  \+- Join Inner(.*)", _plan(prepared), re.MULTILINE)  # of sparse and of dense recordings
    assert len(joins) == 2 and all("strategy=broadcast" in join for join in joins)
    assert {r["dt_ms"] for r in prepared.collect()} == {1000.0}


def test_steps_are_counted_across_time_blocks(spark):
    hour = 3_600_000.0
    df = _samples(spark, 1, [0, 0, 1000, 2000, hour + 1000, hour + 2000, 3 * hour])
    assert {r["step"]: r["freq"] for r in step_counts(df).collect()} == {1000.0: 3, hour - 1000: 1, 2 * hour - 2000: 1}
    assert recording_cadence(df).first()["dt_ms"] == 1000.0
