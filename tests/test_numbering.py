"""Gap-free numbering and permutations: exactly 1..N, independent of partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.operators.numbering import dense_keys, file_ordinal, global_row_number, permutation_keys, permuted


@pytest.mark.parametrize("n", [0, 1, 2, 3, 2240, 4095, 4096, 10001])
@pytest.mark.parametrize("first", [1, 501])
def test_permutation_is_exactly_the_ordinals(spark, n, first):
    df = spark.range(first, first + n).withColumnRenamed("id", "k")
    rows = permutation_keys(df, "k", ["Purchase_ID", "Response_ID"]).collect()
    for key in ["Purchase_ID", "Response_ID"]:
        assert sorted(r[key] for r in rows) == list(range(first, first + n))
    if n > 10:
        assert [r["Purchase_ID"] for r in rows] != [r["Response_ID"] for r in rows]


def test_permutation_needs_no_exchange_and_ignores_partitioning(spark):
    df = spark.range(1, 3001).withColumnRenamed("id", "k")
    salts = ["Purchase_ID", "Consumption_ID", "Response_ID", "Deal_Storage_ID", "Survey_Approach_ID"]
    out = permutation_keys(df, "k", salts)
    assert "Exchange" not in out._jdf.queryExecution().toString()
    runs = [sorted(tuple(r) for r in permutation_keys(df.repartition(p), "k", salts).collect()) for p in (1, 7)]
    assert runs[0] == runs[1] == sorted(tuple(r) for r in out.collect())


def test_permutations_look_random(spark):
    # Just below a power of two the fewest numbers are mixed in each round.
    n, seeds = 4095, range(60)
    df = spark.range(1, n + 1).select(*[permuted("id", 1, n, "a", s).alias(f"a{s}") for s in seeds], permuted("id", 1, n, "b", 0).alias("b"))
    places = np.array(df.collect()).T
    lines = np.arange(n)
    # Correlations of random permutations have a standard deviation of 1 / sqrt(n - 1).
    order = [np.corrcoef(p, lines)[0, 1] * np.sqrt(n - 1) for p in places]
    neighbours = [np.corrcoef(p[1:], p[:-1])[0, 1] * np.sqrt(n - 1) for p in places]
    pairs = [np.corrcoef(a, b)[0, 1] * np.sqrt(n - 1) for a, b in zip(places, places[1:])]
    for found in (order, neighbours, pairs):
        assert np.std(found) < 1.4 and np.abs(found).max() < 5
    assert 0.5 < np.mean([(p == lines + 1).sum() for p in places]) < 1.6  # one fixed point on average


def test_global_row_number_orders_and_has_no_gaps(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5003).alias("v")).repartition(6)
    rows = global_row_number(df, [F.col("v").asc()], "rn").collect()
    assert sorted(r["rn"] for r in rows) == list(range(1, 5001))
    assert [r["v"] for r in sorted(rows, key=lambda r: r["rn"])] == sorted(r["v"] for r in rows)


def test_dense_keys_skip_repeats_and_nulls(spark):
    df = spark.createDataFrame([(30,), (10,), (30,), (None,), (20,)], "User_ID bigint")
    got = sorted(tuple(r) for r in dense_keys(df, "User_ID", "customer_key").collect())
    assert got == [(10, 1), (20, 2), (30, 3)]


def test_file_ordinal_follows_files_then_rows(spark, tmp_path):
    base = str(tmp_path / "t")
    spark.createDataFrame([(i,) for i in range(5)], "v int").coalesce(1).write.parquet(base + "/a")
    spark.createDataFrame([(i,) for i in range(5, 9)], "v int").coalesce(1).write.parquet(base + "/b")
    df = spark.read.parquet(base + "/a", base + "/b")
    rows = file_ordinal(df, "ord").select("v", "ord").collect()
    assert sorted((r["ord"], r["v"]) for r in rows) == [(i + 1, i) for i in range(9)]


def test_file_ordinal_single_file(spark, tmp_path):
    base = str(tmp_path / "one")
    spark.createDataFrame([(i,) for i in range(7)], "v int").coalesce(1).write.parquet(base)
    rows = file_ordinal(spark.read.parquet(base), "ord").collect()
    assert sorted((r["ord"], r["v"]) for r in rows) == [(i + 1, i) for i in range(7)]


def test_dense_keys_ignore_partitioning(spark):
    # Made-up sparse ids with repeats and a null.
    ids = [(i * 37 % 1009,) for i in range(3000)] + [(None,)]
    df = spark.createDataFrame(ids, "User_ID bigint")
    runs = [sorted(tuple(r) for r in dense_keys(df.repartition(p), "User_ID", "k").collect()) for p in (1, 4, 9)]
    assert runs[0] == runs[1] == runs[2]
    assert [k for _, k in runs[0]] == list(range(1, len(runs[0]) + 1))
