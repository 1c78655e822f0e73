"""Retraining, tuning and feature importance, on rows made up for these tests."""

import datetime

import numpy as np
import pytest

from vigil.operators.models import FittedModel, fit

DAY = 86_400_000.0


def test_first_trees_equal_a_shorter_fit_and_can_be_saved(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), int(a + b + rng.normal(0, 0.5) > 1)) for a, b in rng.random((300, 2))]
    train = spark.createDataFrame(rows, "a double, b double, y int").coalesce(1)
    short = fit("gbt", train, ["a", "b"], max_depth=2, n_trees=4)
    first = fit("gbt", train, ["a", "b"], max_depth=2, n_trees=8).with_first_trees(4)
    assert first.setting == {"max_depth": 2, "n_trees": 4}
    first.save(spark, str(tmp_path / "model"))
    loaded = FittedModel.load(spark, str(tmp_path / "model"))
    expected = [r["score"] for r in short.score(train).collect()]
    for model in (first, loaded):
        assert [r["score"] for r in model.score(train).collect()] == pytest.approx(expected)
