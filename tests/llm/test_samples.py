"""Training samples of text models, on rows made up for these tests."""

import pytest

from vigil.llm import quality, toxicity


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity, quality.fit_quality])
def test_copies_do_not_crowd_out_other_texts(spark, fit):
    rows = [(f"number {i} is {'a blockhead' if i % 2 else 'my friend'}", i % 2, i % 2) for i in range(40)]
    once, often = (fit(spark.createDataFrame(rows * n, "text string, toxic int, quality int"), most_rows=40) for n in (1, 50))
    assert len(once.features) and once.features.tolist() == often.features.tolist()
    assert often.weights.tolist() == pytest.approx(once.weights.tolist(), abs=1e-3)
