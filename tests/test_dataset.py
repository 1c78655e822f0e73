from pyspark.sql import functions as F

from vigil.operators.features import complete_rows, series_frames
from vigil.config import FULL13
from vigil.operators.models import fit
from vigil.plans.dataset import Dataset
from vigil.plans.models import fold_model


def _rows(df):
    return sorted(map(str, df.collect()))


def test_study_set_rows_are_those_of_all_recordings(spark, sf_small):
    whole, pilot = Dataset(spark, sf_small), Dataset(spark, sf_small, set_name="pilot")
    members = whole.tables.study_sets.where(F.col("set_name") == "pilot").select("recording_id").distinct()
    assert pilot.clean_samples().join(members, "recording_id", "left_anti").isEmpty()
    assert _rows(pilot.model_rows()) == _rows(whole.model_rows().join(members, "recording_id", "left_semi"))


def test_labelled_rows_are_the_model_rows(spark, sf_small):
    data = Dataset(spark, sf_small, set_name="pilot")
    assert _rows(data.labelled_rows()) == _rows(data.model_rows().select("recording_id", "line_no", "t_ms", "spo2", "y"))


def test_forest_keeps_the_node_of_each_row(spark):
    rows = spark.range(40).select(*[(F.col("id") % (n + 2)).cast("double").alias(c) for n, c in enumerate(FULL13)], (F.col("id") % 2).cast("int").alias("y"))
    model = fit("forest", rows.coalesce(1), FULL13)
    assert model.pipeline.stages[-1].getCacheNodeIds()
    assert model.score(rows).where(F.col("score").between(0, 1)).count() == 40


def test_lists_of_recordings_go_to_the_model_rows(spark, tmp_path):
    number = F.col("id")
    rows = spark.range(40).select((number % 4).alias("recording_id"), number.alias("line_no"), (number % 7).cast("double").alias("HR_mean"),
                                  (F.floor(number / 4) % 2).cast("int").alias("y"))
    members = spark.range(4).select(number.alias("recording_id"), (number % 2).alias("fold"))
    model, train, test = fold_model(spark, str(tmp_path), rows, members, "logistic", ["HR_mean"], True, ("made up",), 0)
    assert model is not None
    for part, recordings in ((train, {1, 3}), (test, {0, 2})):
        assert "strategy=broadcast" in part._jdf.queryExecution().optimizedPlan().toString()
        assert {r["recording_id"] for r in part.collect()} == recordings


def test_labels_without_features_are_those_of_complete_rows(spark):
    rows = [(1, i, i * 1000.0, 80.0 + i % 7, None if i == 150 else 97.0 + i % 3, 1000.0) for i in range(300)]
    prepared = spark.createDataFrame(rows, "recording_id long, line_no long, t_ms double, hr double, spo2 double, dt_ms double")
    columns = ["recording_id", "line_no", "spo2", "y"]
    labels = series_frames(prepared, complete=True, columns=columns, block_rows=64)
    expected = complete_rows(series_frames(prepared)).select(*columns).collect()
    assert labels.columns == columns and 0 < len(expected) < 240
    assert sorted(labels.collect()) == sorted(expected)
