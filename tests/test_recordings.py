"""Medians, starts, grades and overlapping alarms, on tables made up for these tests."""

import datetime

import numpy as np
import pytest

from vigil.operators.alerts import time_at_level
from vigil.plans import recordings
from vigil.sources.tables import EXPORT_LINES, RECORDINGS, TREND_SAMPLES, read_table
from vigil.streaming.jobs import alarm_spans, alert_change_feed, simultaneous_alarms, stream_vote_alerts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Six recordings: 1 agrees with its clock, 2 lacks a start, 3 disagrees, 4 has unreadable clocks, 5 no lines, 6 is a file."""
    path = str(tmp_path_factory.mktemp("recordings"))
    start = datetime.datetime(2026, 3, 1, 10, 0, 0)
    known = {1: start, 2: None, 3: start + datetime.timedelta(seconds=2), 4: start, 5: None, 6: None}
    catalogue = [(r, str(r), "stream", None, "a", None, at, None, None) for r, at in known.items()]
    lines = []
    for r in (1, 2, 3, 4):
        for i in range(20):
            clock = (start + datetime.timedelta(seconds=i)).strftime(" %d/%m/%Y %H:%M:%S " if i % 2 else "%Y-%m-%d %H:%M:%S")
            clock = "31/02/2026 10:00:00" if r == 4 else clock
            lines.append((r, i + 1, None, str(i * 1000 + (0.5 if i else 0)), clock, None if r == 2 and i == 0 else "60", "99", None, None, None,
                          start + datetime.timedelta(hours=2 if r == 3 and i < 2 else 0, seconds=i)))
    lines += lines[:2]  # recording 1 delivers two lines twice
    export = ['﻿RelativeTimeMilliseconds,Clock,HR,SpO2', '0,"2026-03-01 10:00:00",60,99\r', '1000,"2026-03-01 10:00:02",60,99', "2000,,60,99", "x,2026-03-01 10:00:00,1,1"]
    spark.createDataFrame(catalogue, RECORDINGS).write.parquet(f"{path}/recordings.parquet")
    spark.createDataFrame(lines, TREND_SAMPLES).write.parquet(f"{path}/trend_samples.parquet")
    spark.createDataFrame([("x/trend_6.csv", i, line) for i, line in enumerate(export)], EXPORT_LINES).write.parquet(f"{path}/export_lines.parquet")
    return path


def test_starts_come_from_the_catalogue_or_the_clock(spark, folder):
    start = datetime.datetime(2026, 3, 1, 10, 0, 0)
    found = {r["recording_id"]: tuple(r)[1:] for r in recordings.recover_start_times(spark, folder).collect()}
    assert found == {
        1: (start, start, 20, "ok"), 2: (start, start, 20, "recovered"), 3: (start + datetime.timedelta(seconds=2), start, 20, "conflict"),
        4: (start, None, 0, "unchecked"), 5: (None, None, 0, "unknown"),
        6: (start + datetime.timedelta(milliseconds=500), start + datetime.timedelta(milliseconds=500), 2, "recovered")}


def test_grades_follow_the_worst_share(spark, folder):
    found = {r["recording_id"]: tuple(r)[1:] for r in recordings.recording_quality_grade(spark, folder).collect()}
    assert found == {1: (0.0, pytest.approx(2 / 22), 0.0, 0.0, "poor"), 2: (0.05, 0.0, None, 0.0, "fair"), 3: (0.0, 0.0, 0.1, 0.0, "poor"),
                     4: (0.0, 0.0, 0.0, 0.0, "good"), 5: (None, None, None, None, "unusable"), 6: (0.25, None, None, 0.0, "unusable")}


def test_overlapping_alarms_add_up(spark):
    changes = spark.createDataFrame([(1, "m", 0.0, "raised"), (1, "m", 10.0, "cleared"), (2, "m", 4.0, "raised"), (3, "m", 10.0, "raised"), (3, "m", 12.0, "cleared")],
                                    "recording_id long, model string, t_ms double, change string")
    votes = spark.createDataFrame([(1, "m", 50.0), (2, "m", 11.0), (3, "m", 60.0)], "recording_id long, model string, t_ms double")
    # In alarm: recording 1 from 0 to 10, 2 from 4 to 11 (never cleared), 3 from 10 to 12.
    spans = alarm_spans(changes, votes)
    assert sorted(map(tuple, time_at_level(spans, ["model"], "t_ms", "step").collect())) == [("m", 1, 5.0), ("m", 2, 7.0)]


def test_alarm_hours_of_wards_add_up_to_all_alarms(spark, sf_small, tmp_path):
    root = str(tmp_path)
    found = simultaneous_alarms(spark, sf_small, root).toPandas()
    changes, votes = alert_change_feed(spark, sf_small, root).toPandas(), stream_vote_alerts(spark, sf_small, root).toPandas()
    started = set(read_table(spark, sf_small, "recordings").where("started_at is not null").toPandas()["recording_id"])
    length = dict.fromkeys(found["model"], 0.0)
    for (recording, model), own in changes.groupby(["recording_id", "model"]):
        times = sorted(own["t_ms"]) + [votes[(votes["recording_id"] == recording) & (votes["model"] == model)]["t_ms"].max()] * (len(own) % 2)
        length[model] += sum(np.diff(times)[::2]) / 3_600_000 if recording in started else 0
    assert length and not found.duplicated(["ward", "model", "n_at_once"]).any()
    for model, own in found.groupby("model"):
        assert (own["n_at_once"] * own["hours"]).sum() == pytest.approx(length[model], rel=1e-6)
