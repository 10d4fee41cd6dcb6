"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered 0..N-1 over the whole table and a keyed permutation of that range decides the
new position of each row. The permutation is a Feistel network, so it can be evaluated (and
inverted) for a single row without looking at any other: shard and slot of row ``r`` are simple
arithmetic on ``permute(r, N)``, and the row stored at a shard and slot is found with ``invert``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.numbering import global_row_number
from tablesmith.sources.tables import read_table

DEFAULT_KEY = 20_240_501
DEFAULT_SHARDS = 24
_ROUNDS = 6


def _half_bits(n: int) -> int:
    """Half the width of the smallest even-width range that holds ``n`` values."""
    return max(1, -(-(max(n, 2) - 1).bit_length() // 2))


def _mix(half: np.ndarray, key: int, turn: int, bits: int) -> np.ndarray:
    x = half + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) & np.uint64((1 << bits) - 1)


def _feistel(x: np.ndarray, bits: int, key: int, backwards: bool) -> np.ndarray:
    left, right = x >> np.uint64(bits), x & np.uint64((1 << bits) - 1)
    for turn in reversed(range(_ROUNDS)) if backwards else range(_ROUNDS):
        if backwards:
            left, right = right ^ _mix(left, key, turn, bits), left
        else:
            left, right = right, left ^ _mix(right, key, turn, bits)
    return (left << np.uint64(bits)) | right


def _walk(values: np.ndarray, n: int, key: int, backwards: bool) -> np.ndarray:
    """Apply the network again to every value that falls outside 0..n-1 (cycle walking)."""
    bits = _half_bits(n)
    out = _feistel(np.asarray(values, dtype=np.uint64), bits, key, backwards)
    outside = np.flatnonzero(out >= n)
    while outside.size:
        out[outside] = _feistel(out[outside], bits, key, backwards)
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def permute(rows: np.ndarray, n: int, key: int = DEFAULT_KEY) -> np.ndarray:
    """New positions of ``rows`` (numbers in 0..n-1) under the keyed permutation of 0..n-1."""
    return _walk(rows, n, key, backwards=False)


def invert(positions: np.ndarray, n: int, key: int = DEFAULT_KEY) -> np.ndarray:
    """The rows that ``permute`` sends to ``positions``."""
    return _walk(positions, n, key, backwards=True)


def assign_shards(df: DataFrame, order: list[str | Column], n_shards: int, key: int = DEFAULT_KEY) -> DataFrame:
    """Add ``row_no`` (0-based rank by ``order``), ``shard`` and ``slot`` (gap-free from 0) to every row.

    Row counts of shards differ by at most one. The result depends only on the rows and ``key``, not
    on partitioning; rows equal in all of ``order`` are interchangeable, so ``order`` should cover
    every column that must be reproducible. Nulls sort first. An empty table gives an empty result.
    ``df`` should hold only narrow columns: it is sorted once across the cluster.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    numbered = global_row_number(df, order, "row_no").withColumn("row_no", F.col("row_no") - 1)
    n = numbered.count()

    @F.pandas_udf("long")
    def position(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), n, key))

    placed = numbered.withColumn("_position", position("row_no"))
    return (
        placed.withColumn("shard", (F.col("_position") % n_shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_position") / n_shards).cast("long"))
        .drop("_position")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shuffled shards of equal row counts, with size and text checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(narrow, ["doc_id", "text_crc32", "size"], DEFAULT_SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_no",
    )
