"""Invariants of the enriched extract: keys, codes, domains, reproducibility and column checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablesmith.plans import marketing
from tablesmith.plans.marketing_schema import PERMUTATION_KEYS, RAW_COLUMNS, WIDE_COLUMNS
from tablesmith.sources.tables import table_path


def _wide(spark, folder, seed=42, parts=None):
    raw = marketing.read_extract(spark, table_path(folder, "marketing_raw"))
    if parts:
        raw = raw.repartition(parts)
    return marketing.enrich(raw, seed).select(*WIDE_COLUMNS)


def test_codes_keys_and_domains(spark, sf01):
    w = _wide(spark, sf01).cache()
    n = w.count()
    for k in PERMUTATION_KEYS:
        assert sorted(r[0] for r in w.select(k).collect()) == list(range(1, n + 1))
    perms = [tuple(r) for r in w.select(*PERMUTATION_KEYS).collect()]
    for i in range(5):
        for j in range(i + 1, 5):
            assert [p[i] for p in perms] != [p[j] for p in perms]
    codes = w.select("Complain_Code", "Complain_Times").collect()
    assert len({c for c, _ in codes}) == n
    assert all(c.startswith("N") == (t == 0) for c, t in codes)
    assert sorted(int(c[1:]) for c, _ in codes) == list(range(1, n + 1))
    bad = w.where((F.col("Date_Click") >= F.col("Date_Response"))
                  | (F.datediff("Date_Response", "Date_Click") > 106)).count()
    assert bad == 0
    w.unpersist()


def test_full_domains_at_larger_scale(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    w = _wide(spark, folder)
    got = w.agg(F.count_distinct("Date_Response"), F.count_distinct("Date_Click"), F.count_distinct("Channel_Type"),
                F.min("Date_Response"), F.max("Date_Response"), F.min("Date_Click"), F.max("Date_Click")).first()
    assert tuple(got[:3]) == (90, 17, 4)
    assert (str(got[3]), str(got[4]), str(got[5]), str(got[6])) == ("2015-01-01", "2015-03-31", "2014-12-15", "2014-12-31")


def test_same_seed_same_rows_under_any_partitioning(spark, sf001):
    a = sorted(tuple(r) for r in _wide(spark, sf001).collect())
    b = sorted(tuple(r) for r in _wide(spark, sf001, parts=5).collect())
    c = sorted(tuple(r) for r in _wide(spark, sf001, seed=7).collect())
    assert a == b
    assert a != c


def test_missing_column_fails_and_extra_column_is_dropped(spark, sf001):
    raw = marketing.read_extract(spark, table_path(sf001, "marketing_raw"))
    with pytest.raises(ValueError):
        marketing.enrich(raw.drop("Recency"))
    wide = marketing.enrich(raw.withColumn("extra", F.lit(1))).select(*WIDE_COLUMNS)
    assert wide.columns == WIDE_COLUMNS
    assert len(RAW_COLUMNS) == 28 and len(WIDE_COLUMNS) == 38


def test_declared_read_rejects_missing_columns(spark, sf001, tmp_path):
    path = str(tmp_path / "short.parquet")
    spark.read.parquet(table_path(sf001, "marketing_raw")).drop("Complain").write.parquet(path)
    with pytest.raises(ValueError):
        marketing.read_extract(spark, path)


def test_export_round_trip_keeps_odd_text(spark, sf001, tmp_path):
    raw = marketing.read_extract(spark, table_path(sf001, "marketing_raw"))
    # Made-up odd text for the test: a line break, quotes, a comma, outer spaces and an empty string.
    odd_text = F.when(F.col("_ordinal") == 1, F.lit('line\nbreak "q", x')).when(F.col("_ordinal") == 2, F.lit("  pad  ")) \
        .when(F.col("_ordinal") == 3, F.lit("")).otherwise(F.col("Education"))
    raw = raw.withColumn("Education", odd_text)
    out = str(tmp_path / "wh")
    marketing.export_tables(spark, raw, out)
    back = marketing.reload_tables(spark, out)
    expected = sorted(tuple(r) for r in marketing.enrich(raw).select(*WIDE_COLUMNS).collect())
    assert sorted(tuple(r) for r in back["Marketing_Dataset_Full"].collect()) == expected
