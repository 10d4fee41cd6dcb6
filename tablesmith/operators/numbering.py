"""Gap-free numbering 1..N at any scale.

``row_number()`` without ``partitionBy`` sends every row through one task, and
``monotonically_increasing_id()`` leaves gaps. Every function here numbers in two levels instead:
rows are split into ordered pieces (input files, range partitions or hash buckets), a small table
of per-piece counts is turned into running offsets, and each row adds its offset to its position
inside the piece. Only the per-piece count table (bounded by the number of pieces) passes through
a single task, and it is broadcast under that bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.draws import DEFAULT_SEED
from tablesmith.operators.joins import broadcast_if_bounded
from tablesmith.session import materialize

# Lower 33 bits of monotonically_increasing_id() are the record number inside the partition,
# the upper bits the partition index (documented layout of the function).
_RECORD_BITS = 33


def _running_offsets(counts: DataFrame, piece_cols: Sequence[str], n_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    w = Window.orderBy(*piece_cols) if not group_cols else Window.partitionBy(*group_cols).orderBy(*piece_cols)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_offset", F.sum(n_col).over(w) - F.col(n_col)).drop(n_col)


def file_ordinal(df: DataFrame, name: str = "_ordinal") -> DataFrame:
    """Number the rows of a file-source DataFrame 1..N in stored order: files by name, rows by position.

    ``df`` must come straight from a file scan (it reads the hidden ``_metadata`` column). No shuffle
    of the data: per-file row counts become file offsets, broadcast under the input-file count.
    """
    n_files = len(df.inputFiles())
    if n_files <= 1:
        return df.withColumn(name, F.col("_metadata.row_index") + 1)
    located = df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))
    counts = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _running_offsets(counts, ["_file"], "_n")
    out = located.join(broadcast_if_bounded(offsets, n_files), "_file")
    return out.withColumn(name, F.col("_offset") + F.col("_row") + 1).drop("_file", "_row", "_offset")


def line_ordinal(df: DataFrame, file: str, line: str, name: str = "_ordinal") -> DataFrame:
    """Number rows 1..N by file name and line, where lines count up by one within a file from any start."""
    files = df.groupBy(file).agg(F.count(F.lit(1)).alias("_n"), F.min(line).alias("_first"))
    offsets = _running_offsets(files, [file], "_n")
    out = df.join(broadcast_if_bounded(offsets, files.count()), file)
    return out.withColumn(name, F.col("_offset") + F.col(line) - F.col("_first") + 1).drop(file, line, "_offset", "_first")


def global_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "_rn") -> DataFrame:
    """Number rows 1..N by ``order`` (which should be a total order) without a single-task window.

    A global sort range-partitions the rows; the sorted result is checkpointed so its partitions and
    row order stay fixed, then each row adds its partition's running offset to its position inside
    the partition. One shuffle (the sort) plus a broadcast of one row per partition.
    """
    sorted_cp = materialize(df.orderBy(*order))
    n_parts = sorted_cp.rdd.getNumPartitions()
    mid = F.monotonically_increasing_id()
    located = sorted_cp.withColumn("_mid", mid)
    located = located.withColumn("_part", F.shiftright("_mid", _RECORD_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _running_offsets(counts, ["_part"], "_n")
    out = located.join(broadcast_if_bounded(offsets, n_parts), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_mid", "_part", "_pos", "_offset")


def dense_keys(df: DataFrame, key: str, name: str) -> DataFrame:
    """One row per distinct non-null ``key`` with ``name`` = its 1-based rank in ascending key order."""
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct()
    return global_row_number(distinct, [F.col(key).asc()], name)


# Rounds of mixing; tests show no trace of the input's order from 16 rounds on, at any number of rows.
PERMUTATION_ROUNDS = 24
# Numbers up to 2**40 times a factor below 2**22 stay within a bigint.
MAX_PERMUTED = 1 << 40


def permutation_rounds(salt: str, seed: int = DEFAULT_SEED) -> list[tuple[int, int, int]]:
    """What each round of a permutation turns, multiplies and adds; see :func:`permuted`."""
    digests = [hashlib.md5(f"{seed}|{salt}|{r}".encode()).digest() for r in range(PERMUTATION_ROUNDS)]
    number = int.from_bytes
    return [(number(d[:5], "big"), number(d[5:8], "big") % (1 << 22) | 1, number(d[8:13], "big")) for d in digests]


def permuted(ordinal: Column | str, first: int, last: int, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """The place of ``ordinal`` in a random permutation of ``first..last``, as a plain expression.

    Every round turns the numbers by some steps in a circle, then shuffles those below the largest power
    of two that fits: times an odd factor, plus a constant, upper bits folded into the lower ones. Each step
    maps the range onto itself, so no two rows meet and no row needs to know another: there is no sort and
    no shuffle. ``salt`` names the generated column; different salts permute independently.
    """
    n = last - first + 1
    if n > MAX_PERMUTED:
        raise ValueError(f"can't permute more than {MAX_PERMUTED} numbers")
    bits = max(1, n).bit_length() - 1
    below, half = 1 << bits, (bits + 1) // 2
    rounds = F.array(*[F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip(("turn", "times", "plus"), r, strict=True)])
                       for r in permutation_rounds(salt, seed)])

    def step(x: Column, r: Column) -> Column:
        turned = (x + r["turn"]) % F.lit(max(1, n))
        mixed = (turned * r["times"] + r["plus"]).bitwiseAND(F.lit(below - 1).cast("long"))
        return F.when(turned < below, mixed.bitwiseXOR(F.shiftright(mixed, half))).otherwise(turned)

    start = (F.col(ordinal) if isinstance(ordinal, str) else ordinal).cast("long") - first
    return F.aggregate(rounds, start, step) + first


def permutation_keys(df: DataFrame, ordinal: str, salts: Sequence[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """Add one column per salt holding an independent random permutation of the ordinals.

    ``ordinal`` must number the rows without gaps or repeats, from any start. Its range is looked up first;
    the columns themselves are expressions, so they need no exchange and don't depend on partitioning.
    """
    if not salts:
        return df
    first, last = df.agg(F.min(ordinal), F.max(ordinal)).first()
    return df.withColumns({s: permuted(ordinal, first or 1, last or 0, s, seed) for s in salts})
