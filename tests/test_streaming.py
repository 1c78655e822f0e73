"""Streaming jobs fed file by file, with late and repeated lines, against results of all lines at once."""

import datetime
import os
import random
import time

from pyspark.sql import functions as F

from vigil.config import FULL13
from vigil.operators import models
from vigil.operators.features import series_frames
from vigil.operators.resample import adaptive_resample
from vigil.sources.ingest import clean_stream_samples
from vigil.sources.tables import EXPORT_LINES, SCORE_LOG, STUDY_SETS, TREND_SAMPLES
from vigil.streaming import jobs
from vigil.streaming.maintain import RecordingStream

NOW = datetime.datetime(2024, 1, 1)


def _line(recording, i, spo2, hr=60):
    return (recording, i + 1, None, str(1000 * i), None, str(hr), str(spo2), None, None, None, NOW)


def _add(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder / f"{name}.parquet"))


def test_late_files_lose_no_lines(spark, sf_small, tmp_path):
    lines = spark.read.parquet(os.path.join(sf_small, "trend_samples.parquet")).where("rel_ms = '1000'").limit(40)
    path, root = str(tmp_path / "trend_samples.parquet"), str(tmp_path / "state")
    lines = spark.createDataFrame(lines.collect(), lines.schema)
    lines.coalesce(1).write.parquet(path)
    n = jobs.ingest_trend_stream(spark, str(tmp_path), root).count()
    time.sleep(1)  # the second file is newer, its lines are older
    late = lines.withColumn("line_no", F.col("line_no") + 10**6).withColumn("arrived_at", F.expr("arrived_at - interval 9 days"))
    late.union(lines).coalesce(1).write.mode("append").parquet(path)
    assert n > 0 and jobs.ingest_trend_stream(spark, str(tmp_path), root).count() == 2 * n


def test_features_follow_late_lines_and_restarts(spark, tmp_path):
    draw = random.Random(5)
    lines = [_line(r, i, 90 + draw.randrange(10), 60 + draw.randrange(20)) for r in (1, 5_000_000_000) for i in range(90)]
    draw.shuffle(lines)
    root = str(tmp_path / "state")
    for part in (lines[:100], lines[90:150] + lines[:5], lines[150:]):
        _add(spark, tmp_path, "trend_samples", part, TREND_SAMPLES)
        found = jobs.stream_rolling_features(spark, str(tmp_path), root)
    again = jobs.stream_rolling_features(spark, str(tmp_path), root)
    samples = clean_stream_samples(spark.createDataFrame(lines, TREND_SAMPLES), keep_arrival=False)
    expected = series_frames(adaptive_resample(samples), labels=False).select(found.columns)
    for result in (found, again):
        assert result.count() == 180 and result.exceptAll(expected).count() == 0
    assert found.schema["recording_id"].dataType.simpleString() == "bigint"


def test_alert_changes_are_withdrawn_when_disproved(spark, tmp_path):
    root = str(tmp_path / "state")
    feed = lambda: {tuple(r) for r in jobs.alert_change_feed(spark, str(tmp_path), root, k=1, n=1).select("line_no", "change").collect()}
    scores = lambda first, values, when: _add(spark, tmp_path, "score_log", [(first + i, 1, line, "m", "v", s, when) for i, (line, s) in enumerate(values.items())], SCORE_LOG)
    _add(spark, tmp_path, "score_log", [], SCORE_LOG)
    _add(spark, tmp_path, "trend_samples", [_line(1, i, 99) for i in (0, 1, 2, 4, 5)], TREND_SAMPLES)
    assert feed() == set()  # lines, but no scores yet
    scores(0, {1: 0.1, 2: 0.9, 3: 0.9, 4: 0.2, 5: 0.9, 6: 0.1}, NOW)
    assert feed() == {(2, "raised"), (5, "raised"), (6, "cleared")} - {(5, "raised")}  # line 4 is late, so its score doesn't count yet
    _add(spark, tmp_path, "trend_samples", [_line(1, 3, 99), _line(1, 0, 99)], TREND_SAMPLES)
    assert feed() == {(2, "raised"), (4, "cleared"), (5, "raised"), (6, "cleared")}
    scores(10, {2: 0.0, 3: None, 5: 0.3}, NOW + datetime.timedelta(hours=1))
    assert feed() == set() and feed() == set()
    job = RecordingStream(spark, root, "votes", {"feed": f"{jobs.CHANGES}, withdrawn boolean"})
    told = sorted((r["line_no"], r["change"], r["withdrawn"]) for r in job.read("feed").collect())
    assert told == [(n, c, w) for n, c in ((2, "raised"), (4, "cleared"), (5, "raised"), (6, "cleared")) for w in (False, True)]


def test_warnings_come_from_one_saved_model(spark, tmp_path, monkeypatch):
    # Heart rate rises before each made-up desaturation.
    def recording(r):
        return [_line(r, i, 94 if i % 600 >= 580 else 99, 110 + i % 7 if 250 <= i % 600 else 60 + i % 7) for i in range(1200)]
    _add(spark, tmp_path, "trend_samples", recording(1) + recording(2) + recording(3)[:700], TREND_SAMPLES)
    _add(spark, tmp_path, "export_lines", [], EXPORT_LINES)
    _add(spark, tmp_path, "study_sets", [("pilot", 1, 0), ("pilot", 2, 1)], STUDY_SETS)
    root = str(tmp_path / "state")
    first = jobs.live_early_warning(spark, str(tmp_path), root).toPandas()
    assert set(first["recording_id"]) == {3} and len(first) == 640
    monkeypatch.setattr(models, "fit", None)  # a second run must not fit
    _add(spark, tmp_path, "trend_samples", recording(3)[650:], TREND_SAMPLES)
    second = jobs.live_early_warning(spark, str(tmp_path), root).toPandas()
    assert len(second) == 1140 and set(second["threshold"]) == set(first["threshold"]) and set(second["alert"]) == {0, 1}
    both = first.merge(second, on="line_no")
    assert (both["score_x"] == both["score_y"]).all()
    model = models.FittedModel.load(spark, os.path.join(root, "model", os.listdir(os.path.join(root, "model"))[0]))
    assert model.features == FULL13 and model.threshold == second["threshold"][0]


def test_lists_of_recordings_go_to_the_stored_rows(spark, tmp_path):
    job = RecordingStream(spark, str(tmp_path / "state"), "made-up", {"lines": "recording_id bigint, line_no bigint"})
    job.attempt = (0, "000000000-first")
    lines = spark.range(6).select((F.col("id") % 3).alias("recording_id"), F.col("id").alias("line_no"))
    job.store("lines", lines)
    job.store("touched", lines.select("recording_id").distinct())
    found = job.current("lines", lines.where("recording_id = 1").select("recording_id").distinct())
    assert found._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") == 3
    assert sorted(r["line_no"] for r in found.collect()) == [1, 4]
