"""Fields of raw CSV lines and values handed to caller functions. The lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tablesmith.functions.udfs import apply_rows, apply_values
from tablesmith.sources.extract_lines import parse_extract_lines, split_fields


@pytest.mark.parametrize("line, fields", [
    ('1,ab "c,d" e,f', ["1", "ab c,d e", "f"]),
    ('1,"a"b,c', ["1", "ab", "c"]),
    ('"x ""y""",,z', ['x "y"', "", "z"]),
    ('a,"open, to the end', ["a", "open, to the end"]),
    ('a,"' + "q" * 100_000 + '",b', ["a", "q" * 100_000, "b"]),
])
def test_fields_split_outside_quotes(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields(F.col("line")).alias("f")).first()["f"] == fields


def test_odd_numbers_and_blank_lines(spark):
    lines = [("f", 1, "a,n"), ("f", 2, "x,1.5"), ("f", 3, "x,50000d"), ("f", 4, "\t"), ("f", 5, "x,0x1p3")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed, bad = parse_extract_lines(df, [("a", StringType()), ("n", DoubleType())])
    assert [r["n"] for r in parsed.collect()] == [1.5]
    assert sorted(r["line_no"] for r in bad.collect()) == [3, 5]


def test_functions_get_values_as_they_are(spark):
    df = spark.createDataFrame([(2**53 + 1, [1, 2]), (None, None)], "n long, a array<int>").coalesce(1)
    got = df.select(apply_values("n", str, "string"), apply_values("a", str, "string"), apply_rows(df, lambda r: str(r["n"]), "string")).collect()
    assert [tuple(r) for r in got] == [("9007199254740993", "[1, 2]", "9007199254740993"), ("None", "None", "None")]
