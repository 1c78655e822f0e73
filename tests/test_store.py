"""Tables kept for a session, on lines made up for this test."""

from vigil.plans.profile import recording_cadence
from vigil.sources.tables import EXPORT_LINES, TREND_SAMPLES


def test_new_files_are_seen(spark, tmp_path):
    spark.createDataFrame([], EXPORT_LINES).write.parquet(str(tmp_path / "export_lines.parquet"))
    for recording in (1, 2):
        lines = [(recording, i, None, str(1000 * i), None, "60", "99", None, None, None, None) for i in range(3)]
        spark.createDataFrame(lines, TREND_SAMPLES).coalesce(1).write.mode("append").parquet(str(tmp_path / "trend_samples.parquet"))
        assert recording_cadence(spark, str(tmp_path)).count() == recording
