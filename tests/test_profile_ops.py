"""Previews, counts, types and the remaining column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablesmith.functions.columns import conditional_value, date_offset, date_span
from tablesmith.operators.profile import column_types, head_rows, profile_columns, row_count


def test_head_rows_follow_order(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(50)], "id bigint, v bigint")
    got = [tuple(r) for r in head_rows(df, ["v", "id"], 5).collect()]
    assert got == sorted(((i, (i * 37) % 11) for i in range(50)), key=lambda r: (r[1], r[0]))[:5]


def test_row_count_and_types(spark):
    df = spark.createDataFrame([(1, "a", True), (2, None, None)], "a bigint, b string, c boolean")
    assert row_count(df).first()[0] == 2
    assert [tuple(r) for r in column_types(df).collect()] == [(1, "a", "bigint"), (2, "b", "string"), (3, "c", "boolean")]


def test_profile_counts_nulls_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "a bigint, b string")
    prof = {r["column_name"]: r for r in profile_columns(df, "t", distinct=True).collect()}
    assert prof["b"]["null_count"] == 2 and prof["b"]["distinct_count"] == 0
    assert prof["a"]["distinct_count"] == 2
    empty = profile_columns(df.limit(0), "t").collect()
    assert all(r["row_count"] == 0 and r["non_null_count"] == 0 for r in empty)


def test_date_span_offset_and_condition(spark):
    df = spark.createDataFrame([(dt.date(2015, 1, 1), dt.date(2015, 4, 1), 3, 0)], "s date, e date, n bigint, x bigint")
    r = df.select(date_span("s", "e").alias("a"), date_span("s", "e", inclusive=True).alias("b"),
                  date_offset("s", "n").alias("c"), conditional_value(F.col("x") == 0, "zero", "other").alias("d")).first()
    assert (r["a"], r["b"], r["c"], r["d"]) == (90, 91, dt.date(2015, 1, 4), "zero")
