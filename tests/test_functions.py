"""Edge inputs of the column building blocks."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tablesmith.functions.columns import canonical_channel, cast_flag, classify_prefix, format_code, parse_date, parse_date_strict
from tablesmith.functions.draws import draw, random_date
from tablesmith.plans.marketing_schema import COMPLAINT_LABELS


def test_complaint_prefix_only_zero_gets_n(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, -1), (5, None)], "id bigint, Complain bigint")
    got = dict(df.select("id", F.when(F.col("Complain") == 0, "N").otherwise("X").alias("p")).collect())
    assert got == {1: "N", 2: "X", 3: "X", 4: "X", 5: "X"}


def test_format_code_keeps_all_digits(spark):
    df = spark.createDataFrame([(1,), (9999,), (10000,), (None,)], "n bigint")
    got = [r[0] for r in df.select(format_code("N", "n")).collect()]
    assert got == ["N0001", "N9999", "N10000", None]


def test_classify_prefix_is_case_sensitive(spark):
    codes = ["N0001", "A0002", "P0003", "S0004", "X1", "a1", "", None]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(classify_prefix("code", COMPLAINT_LABELS, "Other")).collect()]
    assert got == ["No Complain", "Employee Attitude", "Payment Problem", "Shipping Issue", "Other", "Other", "Other", "Other"]


def test_parse_date_formats_and_junk(spark):
    # Made-up enrolment texts, including junk and an impossible date.
    texts = ["2014-06-16", "6/16/14", " 2014-06-16 ", None, "junk", "2014-02-30", "12/31/99"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert got == [dt.date(2014, 6, 16), dt.date(2014, 6, 16), dt.date(2014, 6, 16), None, None, None, dt.date(2099, 12, 31)]
    with pytest.raises(Exception):
        df.where(F.col("t") == "junk").select(parse_date_strict("t")).collect()


def test_cast_flag_zero_false_everything_else_true(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (-1.0,), (math.nan,), (None,)], "flag double")
    assert [r[0] for r in df.select(cast_flag("flag")).collect()] == [False, True, True, True, True, True]
    assert [r[0] for r in df.select(cast_flag("flag", null_as=None)).collect()][-1] is None


def test_draw_matches_published_value(spark):
    df = spark.createDataFrame([(100,)], "k bigint")
    assert df.select(draw("k", "Purchase_ID", 42)).first()[0] == 855520111504074216


def test_random_date_ranges(spark):
    df = spark.range(200).withColumnRenamed("id", "k")
    with pytest.raises(ValueError):
        random_date("k", "x", "2015-01-01", "2015-01-01", inclusive=False)
    one = df.select(random_date("k", "x", "2015-01-01", "2015-01-01", inclusive=True).alias("d")).distinct().collect()
    assert [r[0] for r in one] == [dt.date(2015, 1, 1)]
    span = df.select(random_date("k", "x", "2015-01-01", "2015-01-04", inclusive=False).alias("d")).distinct().collect()
    assert sorted(r[0] for r in span) == [dt.date(2015, 1, 1), dt.date(2015, 1, 2), dt.date(2015, 1, 3)]


def test_canonical_channel(spark):
    vals = ["Website", " website ", "LANDING PAGE", "Facebook  ", "email", "a", None, ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(canonical_channel("v")).collect()]
    assert got == ["Website", "Website", "Landing Page", "Facebook", "Email", "unknown", "unknown", "unknown"]
