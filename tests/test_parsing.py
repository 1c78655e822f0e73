from pyspark.sql import functions as F

from vigil.functions.parsing import csv_fields, parse_number, unquote


def test_parse_number_accepts_only_plain_decimals(spark):
    cases = [("97", 97.0), ("97.0", 97.0), (" 97 ", 97.0), ("\t98\r", 98.0), ("-1", -1.0), ("+2.5e1", 25.0),
             ("97.", 97.0), (".5", 0.5), ("", None), ("--", None), ("n/a", None), ("NaN", None), ("inf", None),
             ("1e999", None), ("?", None), ("-", None), ("null", None), ("1,000", None),
             ("９７", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r["x"] for r in df.select(parse_number(F.col("s")).alias("x")).collect()]
    assert got == [v for _, v in cases]


def test_csv_fields_respect_quotes_and_empty_fields(spark):
    lines = ['a,"b,c",d', "a,,b", "a,", "", '"x"', ",1000,c"]
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r["f"] for r in df.select(F.transform(csv_fields(F.col("l")), unquote).alias("f")).collect()]
    assert got == [["a", "b,c", "d"], ["a", "", "b"], ["a", ""], [""], ["x"], ["", "1000", "c"]]
