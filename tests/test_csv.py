"""CSV sink, scan and reload keep text exactly and bind columns by header name."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablesmith.sources.csv import csv_scan, csv_sink, reload_csv

SCHEMA = StructType([StructField("id", LongType()), StructField("text", StringType())])


def test_round_trip_keeps_text(spark, tmp_path):
    # Made-up rows for the test: commas, quotes, outer spaces, non-ASCII text, empty, null, newline.
    rows = [(1, "a,b"), (2, 'say "hi"'), (3, "  outer  "), (4, "ñandú 東京"), (5, ""), (6, None), (7, "line\nbreak")]
    path = str(tmp_path / "t")
    csv_sink(spark.createDataFrame(rows, SCHEMA), path)
    back = reload_csv(spark, path, SCHEMA, multi_line=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_reload_rejects_other_header(spark, tmp_path):
    path = str(tmp_path / "t")
    csv_sink(spark.createDataFrame([(1, "x")], SCHEMA), path)
    other = StructType([StructField("ID", LongType()), StructField("text", StringType())])
    with pytest.raises(ValueError):
        reload_csv(spark, path, other)


def test_scan_binds_by_header_name_and_nulls_tokens(spark, tmp_path):
    path = tmp_path / "in.csv"
    # A made-up input file with a reordered header, an extra column and missing-value tokens.
    path.write_text("text,extra,id\nhello,z,1\nNA,z,2\n,z,3\n")
    rows = sorted(tuple(r) for r in csv_scan(spark, str(path), SCHEMA).collect())
    assert rows == [(1, "hello"), (2, None), (3, None)]
    missing = StructType([StructField("nope", LongType())])
    with pytest.raises(ValueError):
        csv_scan(spark, str(path), missing)
