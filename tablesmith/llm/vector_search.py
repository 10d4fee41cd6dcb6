"""Nearest neighbours by cosine over randomly rotated one-bit codes.

Each vector is normalised, rotated by a shared random rotation and stored as the signs of its
coordinates (one bit each) plus one correction scalar: the inner product of the vector with its own
code. From these the cosine with a query is estimated together with an error bound; only vectors
whose upper bound reaches the k-th best lower bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.common import block_count, record_batch
from tablesmith.sources.tables import read_table

# Width of the error bound in standard deviations of the estimate.
DEFAULT_BOUND = 3.0
_QUERIES_AT_ONCE = 128


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random rotation that is the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated unit vectors, and each vector's inner product with its code."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rotated = unit @ turn
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1])


def bounds(codes: np.ndarray, scalars: np.ndarray, queries: np.ndarray, turn: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (queries x vectors) and the error bound of each vector."""
    dim = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    estimate = (unit @ turn).astype(np.float32) @ signs.T / (np.sqrt(dim) * scalars).astype(np.float32)
    error = width * np.sqrt(np.maximum(0, 1 - scalars**2)) / (scalars * np.sqrt(max(1, dim - 1)))
    return estimate, error.astype(np.float32)


def _search_block(query_ids, queries, ids, vectors, codes, scalars, turn, k, width):
    """The k nearest of a block for each query, as (query id, id, cosine) arrays."""
    found = []
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        part = queries[at : at + _QUERIES_AT_ONCE]
        estimate, error = bounds(codes, scalars, part, turn, width)
        # One more than k, as the query itself may be among the vectors.
        keep = min(k + 1, len(ids))
        threshold = np.partition(estimate - error, len(ids) - keep, axis=1)[:, len(ids) - keep]
        for j, query in enumerate(part):
            near = np.flatnonzero(estimate[j] + error >= threshold[j])
            near = near[ids[near] != query_ids[at + j]]
            score = (vectors[near] * query).sum(axis=1) / (norms[near] * np.sqrt((query * query).sum()))
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), query_ids[at + j]), ids[near][best], score[best]))
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]


def nearest_neighbours(
    df: DataFrame,
    is_query: Column,
    k: int,
    id_column: str = "vec_id",
    vector: str = "embedding",
    dim: int | None = None,
    rows_per_block: int = 32_768,
    queries_per_block: int = 2_048,
    width: float = DEFAULT_BOUND,
    seed: int = 7,
) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest cosine.

    Returns ``query_id, rank`` (from 1), the neighbour's id and ``score`` (double-precision cosine of
    the original vectors); ties go to the smaller id. Rows without an id, null or zero vectors, vectors
    holding nulls or non-finite values, and vectors whose length is not ``dim`` (default: the most
    common length) take no part. Of rows that share an id, the one with the smallest vector (compared
    by components) counts.

    Vectors are packed into blocks of bounded size; every query block meets every vector block, and
    each meeting returns at most k rows per query.
    """
    spark = df.sparkSession
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = df.where(F.col(id_column).isNotNull() & F.col(vector).isNotNull() & finite & F.exists(F.col(vector), lambda x: x != 0))
    rows = usable.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    sizes = rows.groupBy(F.size("v").alias("dim")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("q").cast("long")).alias("n_q"))
    size = sizes.where(F.col("dim") == dim).first() if dim else sizes.orderBy(F.desc("n"), "dim").first()
    out_type = "query_id long, id long, score double"
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double").withColumnRenamed("vec_id", id_column)
    dim = size["dim"]
    n_blocks, q_blocks = block_count(size["n"], rows_per_block), block_count(size["n_q"], queries_per_block)
    rows = rows.where(F.size("v") == dim)
    packed_schema = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("codes", pa.binary()), ("scalars", pa.binary())])

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, vectors = table.column("id").to_numpy(), table.column("v").combine_chunks().flatten().to_numpy().reshape(-1, dim)
        order = np.lexsort((*vectors.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        order = order[np.unique(ids[order], return_index=True)[1]]
        ids, vectors = ids[order], vectors[order]
        codes, scalars = encode(vectors, rotation(dim, seed))
        return pa.Table.from_batches([record_batch(packed_schema, [[table.column("block")[0].as_py()], *([x.tobytes()] for x in (ids, vectors, codes, scalars))])])

    def packed(part: DataFrame, n: int, name: str) -> DataFrame:
        blocks = part.select(F.pmod(F.xxhash64("id"), F.lit(n)).alias("block"), "id", "v").groupBy("block")
        out = blocks.applyInArrow(pack, "block long, ids binary, vectors binary, codes binary, scalars binary")
        return out.select([F.col(c).alias(f"{name}_{c}") for c in out.columns])

    queries = packed(rows.where("q"), q_blocks, "q").select("q_block", "q_ids", "q_vectors", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("v_block"))
    meetings = queries.join(packed(rows, n_blocks, "v"), "v_block").drop("q_block")
    found_schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dim, seed)
        for batch in batches:
            for x in batch.to_pylist():
                ids, scalars = np.frombuffer(x["v_ids"], np.int64), np.frombuffer(x["v_scalars"])
                vectors, queries = (np.frombuffer(x[c]).reshape(-1, dim) for c in ("v_vectors", "q_vectors"))
                codes = np.frombuffer(x["v_codes"], np.uint8).reshape(len(ids), -1)
                yield record_batch(found_schema, _search_block(np.frombuffer(x["q_ids"], np.int64), queries, ids, vectors, codes, scalars, turn, k, width))

    found = meetings.mapInArrow(search, out_type)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every embedding whose id is divisible by 50, among all embeddings."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
