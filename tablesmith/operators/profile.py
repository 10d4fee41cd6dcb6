"""Previews and column profiles returned as DataFrames (one aggregate pass per table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def head_rows(df: DataFrame, order: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order``; a bare limit would promise no order.

    Planned as a per-partition top-n merged once (``TakeOrderedAndProject``), so no full sort.
    """
    return df.orderBy(*order).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def column_types(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and Spark simple type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def profile_columns(df: DataFrame, table_name: str, distinct: bool = False) -> DataFrame:
    """Row count and per-column non-null counts (and optionally exact distinct counts) in one pass.

    Output: table_name, position, column_name, data_type, non_null_count, row_count
    (+ null_count, distinct_count when ``distinct``).
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)]
    if distinct:
        aggs += [F.count_distinct(F.col(f"`{f.name}`")).alias(f"_nd{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        parts = [
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null_count"),
        ]
        if distinct:
            parts.append(F.col(f"_nd{i}").alias("distinct_count"))
        entries.append(F.struct(*parts))
    out = one.select(F.col("_rows").alias("row_count"), F.explode(F.array(*entries)).alias("e"))
    cols = [
        F.lit(table_name).alias("table_name"),
        F.col("e.position").cast("int").alias("position"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.data_type").alias("data_type"),
    ]
    if distinct:
        cols += [
            F.col("row_count").cast("long").alias("row_count"),
            (F.col("row_count") - F.col("e.non_null_count")).cast("long").alias("null_count"),
            F.col("e.distinct_count").cast("long").alias("distinct_count"),
        ]
    else:
        cols += [
            F.col("e.non_null_count").cast("long").alias("non_null_count"),
            F.col("row_count").cast("long").alias("row_count"),
        ]
    return out.select(*cols)
