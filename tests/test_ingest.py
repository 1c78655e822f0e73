import datetime

from vigil.operators.cadence import positive_steps
from vigil.sources import ingest
from vigil.sources.tables import EXPORT_LINES, TREND_SAMPLES


def _export(spark, rows):
    return spark.createDataFrame(rows, EXPORT_LINES)


def test_export_parsing_by_header_name(spark):
    # A made-up export with a byte-order mark, CRLF endings, junk, short and over-long lines.
    path = "site/rec7/trend_7.csv"
    rows = [(path, 0, "﻿Time,Clock,RelativeTimeMilliseconds,SpO2,HR\r"),
            (path, 1, 'a,"2026-01-01 00:00:00",0,99,60\r'),
            (path, 2, 'a,"c",2000,98,62,extra\r'),
            (path, 3, 'a,"c",1000,97,n/a'),
            (path, 4, 'a,"c",,99,61'),
            (path, 5, 'a,"c",3000'),
            (path, 6, '   \r'),
            ("x/trend_8.csv", 0, "Time,RelativeTimeMilliseconds,HR,SPO2%"),
            ("x/trend_8.csv", 1, "a,0,60,99")]
    got = sorted(tuple(r) for r in ingest.clean_export_samples(_export(spark, rows)).collect())
    assert got == [(7, 1, 0.0, 60.0, 99.0), (7, 2, 2000.0, 62.0, 98.0), (7, 3, 1000.0, None, 97.0),
                   (7, 5, 3000.0, None, None)]
    status = {r["recording_id"]: r["status"] for r in ingest.export_file_status(_export(spark, rows)).collect()}
    assert status == {7: "ok", 8: "missing_column"}


def test_stream_lines_deduplicate_and_flag_extras(spark):
    # Made-up stream lines: one delivered twice, one with extra fields, one without a time.
    ts = datetime.datetime(2026, 1, 1)
    rows = [(1, 1, "t", "0", "c", "60", "99", None, None, None, ts),
            (1, 1, "t", "0", "c", "60", "99", None, None, None, ts),
            (1, 2, "t", "1000", "c", "61", "98", None, None, ["x", "y"], ts),
            (1, 3, "t", "--", "c", "61", "98", None, None, None, ts)]
    df = spark.createDataFrame(rows, TREND_SAMPLES)
    lines = {r["line_no"]: r for r in ingest.stream_lines(df).collect()}
    assert lines[1]["n_copies"] == 2 and lines[2]["n_extra"] == 2 and lines[3]["t_ms"] is None
    clean = ingest.clean_stream_samples(df, keep_arrival=False).collect()
    assert sorted(r["line_no"] for r in clean) == [1, 2]


def test_a_line_is_split_once(spark):
    lines = spark.createDataFrame([("a/trend_1.csv", 0, "RelativeTimeMilliseconds,HR,SpO2"), ("a/trend_1.csv", 1, "1000,80,97")],
                                  "file_path string, line_no long, line string")
    samples = ingest.clean_export_samples(lines)
    plan = samples._jdf.queryExecution().optimizedPlan().toString()
    headers = plan.count("transform(regexp_extract_all(")
    assert plan.count("regexp_extract_all(") - headers == 1
    assert [tuple(r) for r in samples.collect()] == [(1, 1, 1000.0, 80.0, 97.0)]


def test_only_headers_are_searched_for_column_names(spark, capsys):
    lines = spark.createDataFrame([("trend_1.csv", 0, "HR,SpO2,RelativeTimeMilliseconds"), ("trend_1.csv", 1, "80,97,0")], "file_path string, line_no long, line string")
    samples = ingest.clean_export_samples(lines)
    samples.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line and "regexp_extract_all" in line]
    assert samples.count() == 1 and not filters


def test_lines_are_not_grouped_before_they_meet(spark, capsys):
    lines = spark.createDataFrame([], TREND_SAMPLES)
    for grouped in (ingest.stream_lines(lines), positive_steps(ingest.clean_stream_samples(lines)).where("step > 1")):
        grouped.explain()
        plan = capsys.readouterr().out
        assert "Exchange" in plan and "HashAggregate" not in plan[plan.rindex("Exchange"):]
