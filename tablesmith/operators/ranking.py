"""Ranks, exact percentiles and top-k per group that stay parallel when one group is huge.

A window partitioned by the group key sends a whole group through one task; with one customer,
country or campaign holding a third of the rows that task becomes the job. These operators rank
inside a global range-partitioned sort instead (which splits a large group across tasks), or
pre-select in salted sub-groups before the final per-group step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.operators.joins import broadcast_if_bounded
from tablesmith.operators.numbering import global_row_number

# Most rows of one group that a join sends to the same task.
PIECE_ROWS = 500_000


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` (at least one) treating null keys as equal; keeps one copy of the key columns."""
    if not cols:
        raise ValueError("null_safe_join needs at least one key column")
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def group_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Add ``_pos`` (1-based position inside the group by ``order``) and ``_gsize`` (group size).

    Numbering runs over a global sort on (group, order), so a large group is spread over many
    range partitions. Group starts and sizes are looked up per piece of a group, so that where the lookup
    table is too large to broadcast, a join still deals a large group out to many tasks.
    """
    numbered = global_row_number(df, [*[F.col(c).asc_nulls_first() for c in group_cols], *order], "_grn")
    if not group_cols:
        return numbered.withColumnRenamed("_grn", "_pos").withColumn("_gsize", F.lit(numbered.count()))
    numbered = numbered.withColumn("_piece", F.floor(F.col("_grn") / PIECE_ROWS))
    pieces = numbered.groupBy(*group_cols, "_piece").agg(F.min("_grn").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*group_cols)
    stats = pieces.select(*group_cols, "_piece", F.min("_first").over(group).alias("_gstart"), F.sum("_n").over(group).alias("_gsize"))
    stats = broadcast_if_bounded(stats, stats.count())
    out = null_safe_join(numbered, stats, [*group_cols, "_piece"])
    return out.withColumn("_pos", F.col("_grn") - F.col("_gstart") + 1).drop("_grn", "_gstart", "_piece")


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    count_name: str = "n",
    max_name: str | None = None,
) -> DataFrame:
    """Per group, for each ``name: P`` the smallest value v with at least P% of values <= v.

    That value sits at 1-based ascending position ceil(P * n / 100), computed in integers. Null
    values are ignored. One row per group with at least one value.
    """
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, value)
    pos = group_positions(vals, group_cols, [F.col(value).asc()])
    aggs = [F.first("_gsize").alias(count_name)]
    for name, pct in percents.items():
        target = F.floor((F.col("_gsize") * F.lit(int(pct)) + F.lit(99)) / F.lit(100))
        aggs.append(F.max(F.when(F.col("_pos") == target, F.col(value))).alias(name))
    if max_name:
        aggs.append(F.max(value).alias(max_name))
    return pos.groupBy(*group_cols).agg(*aggs)


def exact_medians(df: DataFrame, group_cols: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group the median of non-null values (mean of the two middle values for an even count)."""
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, value)
    pos = group_positions(vals, group_cols, [F.col(value).asc()])
    lo = F.floor((F.col("_gsize") + 1) / 2)
    hi = F.ceil((F.col("_gsize") + 1) / 2)
    mid = pos.where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return mid.groupBy(*group_cols).agg(F.avg(value).alias(name))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_by: Sequence[str] | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), numbered 1..k.

    Each group is first cut to its top k inside ``salt_buckets`` hash sub-groups (so a huge group is
    ranked by many tasks), then the at most ``k * salt_buckets`` survivors are ranked per group.
    The result is exact: every global top-k row is in the top k of its sub-group.
    """
    salt_cols = list(salt_by) if salt_by else [c for c in df.columns if c not in group_cols]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    stage1 = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return stage1.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k)


def tile_of_position(pos: Column, n: Column, tiles: int) -> Column:
    """0-based tile of 1-based ``pos`` among ``n`` rows split into ``tiles`` consecutive groups whose
    sizes differ by at most one, earlier groups larger (the layout of SQL ``ntile``)."""
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1))).otherwise(r + F.floor((pos - 1 - big) / q)).cast("int")
