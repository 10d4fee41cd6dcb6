"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document's set holds its distinct five-word shingles. Its signature keeps a 32-bit minimum for each of
24 hash functions; two signatures differ in a slot about as often as the sets differ. The slots are split
into chunks. If two signatures differ in few of them, some chunk differs in at most one slot, so every
chunk is indexed under each way of leaving one slot out: all pairs within the distance share a key.
Links are confirmed on the full sets.

Keys may be shared by very many documents, so pairs are not listed for a key. First all documents of
a key are compared with the least one. Where the confirmed links leave several groups in a key, each
document outside the largest is compared with the most similar one of another group. Only then are all
pairs compared that still lie in different groups and may be similar enough. Similarity within a
key is bounded from above by sets of 16-bit hashes, so no link is lost there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import chunks_by_bytes, lower_words, record_batch, utf8
from tablesmith.llm.components import connected_components
from tablesmith.operators.joins import join_lookup
from tablesmith.session import stage_table
from tablesmith.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Eight chunks of three slots: signatures that differ in up to 15 of these 24 share a key.
CHUNKS, CHUNK_SLOTS = 8, 3
# Members of a key that are compared with each other in one task at most.
_COMPARED_AT_ONCE = 2_000
_BYTES_AT_ONCE = 4_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles of ``size`` lower-case words.

    A text with fewer words has its whole word sequence as one shingle; without words it has none.
    """
    words = [lower_words(t) for t in texts]
    flat = np.array([w for ws in words for w in ws], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    rolled = hashes.copy()
    for shift in range(1, size):
        rolled[: len(rolled) - shift] = rolled[: len(rolled) - shift] * _MULTIPLIER + hashes[shift:]
    rolled = _scramble(rolled)
    sets, at = [], 0
    for ws in words:
        n = len(ws)
        if n >= size:
            sets.append(np.unique(rolled[at : at + n - size + 1]))
        elif n:
            whole = np.uint64(n)
            with np.errstate(over="ignore"):
                for h in hashes[at : at + n]:
                    whole = whole * _MULTIPLIER + h
            sets.append(_scramble(np.array([whole])))
        else:
            sets.append(np.empty(0, np.uint64))
        at += n
    return sets


def signatures(sets: list[np.ndarray], slots: int = CHUNKS * CHUNK_SLOTS, seed: int = 1) -> np.ndarray:
    """One row of ``slots`` 32-bit minima for each set; none of the sets may be empty."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.random.default_rng(seed).integers(0, 2**64, (slots, 2), dtype=np.uint64)
    out = np.empty((len(sets), slots), np.uint32)
    for i, (mask, factor) in enumerate(keys):
        out[:, i] = np.minimum.reduceat((flat ^ mask) * (factor | np.uint64(1)), starts) >> np.uint64(32)
    return out


def index_keys(signature: np.ndarray) -> np.ndarray:
    """Keys of each signature: per chunk, its slots with one left out."""
    keys = []
    for chunk in range(CHUNKS):
        slots = signature[:, chunk * CHUNK_SLOTS : (chunk + 1) * CHUNK_SLOTS].astype(np.uint64)
        for left_out in range(CHUNK_SLOTS):
            key = np.full(len(signature), chunk * CHUNK_SLOTS + left_out + 1, np.uint64)
            for slot in range(CHUNK_SLOTS):
                if slot != left_out:
                    key = _scramble(key * _MULTIPLIER + slots[:, slot])
            keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.intersect1d(a, b, assume_unique=True).size
    return 100 * both >= percent * (len(a) + len(b) - both)


def _describe(rows: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest`` of the set, and ``signature`` (null for empty sets)."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column("text"))
            for a, b in chunks_by_bytes(texts, _BYTES_AT_ONCE):
                sets = shingle_sets(texts[a:b])
                full = [i for i, s in enumerate(sets) if len(s)]
                found: list = [None] * len(sets)
                if full:
                    for i, row in zip(full, signatures([sets[i] for i in full]), strict=True):
                        found[i] = row.tobytes()
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield record_batch(schema, [batch.column("doc_id").slice(a, b - a), [len(s) for s in sets], digests, found])

    return rows.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, signature binary")


def _keys(signed: DataFrame) -> DataFrame:
    schema = pa.schema([("key", pa.int64()), ("doc", pa.int64())])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = index_keys(np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(batch.num_rows, -1))
                yield record_batch(schema, [keys.ravel(), np.repeat(batch.column("doc").to_numpy(), keys.shape[1])])

    return signed.mapInArrow(spell, "key long, doc long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left, right = (sets.select(F.col("doc").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("a_set", "b_set"))
            keep = pa.array([similar(x, y, percent) for x, y in zip(a, b, strict=True)], pa.bool_())
            yield record_batch(schema, [batch.column(c).filter(keep) for c in "ab"])

    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set").mapInArrow(confirm, "a long, b long")


def _bounds(one: np.ndarray, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Upper bounds of the similarity of one set with others, all given by 16-bit hashes."""
    held = np.zeros(1 << 16, np.uint8)
    held[one] = 1
    both = np.minimum(np.minimum(np.add.reduceat(held[flat], starts, dtype=np.int64), len(one)), sizes)
    return both / (len(one) + sizes - both)


def _across_groups(members: DataFrame, nearest: bool, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups within a (key, part) that may be similar enough: all of them, or
    for each document outside the largest group only the ``nearest``.

    ``members`` has key, part, side, doc, component and low (16-bit hashes of the set); in a part with two
    sides only pairs across the sides count, as every side also meets itself.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def pairs(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        docs, components, sides = (np.array([r[i] for r in rows]) for i in (1, 2, 3))
        sets = [np.frombuffer(r[4], np.uint16) for r in rows]
        sizes, flat = np.array([len(x) for x in sets]), np.concatenate(sets)
        starts, one_side = np.cumsum(sizes) - sizes, sides.min() == sides.max()
        groups, counts = np.unique(components, return_counts=True)
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i in np.flatnonzero(components != groups[counts.argmax()]):
            bound = _bounds(sets[i], flat, starts, sizes)
            bound[components == components[i]] = 0
            if not one_side:
                bound[sides == sides[i]] = 0
            other = np.flatnonzero(bound >= percent / 100 - 1e-9)
            if nearest and len(other):
                other = other[[bound[other].argmax()]]
            a.append(np.maximum(docs[other], docs[i]))
            b.append(np.minimum(docs[other], docs[i]))
        return np.concatenate(a), np.concatenate(b)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and group[0][0] != row[0]:
                    found.append(pairs(group))
                    group = []
                group.append(row)
            if found:
                yield record_batch(schema, [np.concatenate(x) for x in zip(*found, strict=True)])
        if group:
            yield record_batch(schema, list(pairs(group)))

    dealt = members.select(F.struct("key", "part").alias("at"), "doc", "component", "side", "low").select(F.xxhash64("at").alias("at"), "doc", "component", "side", "low")
    return dealt.repartition("at").sortWithinPartitions("at").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked when their shingle sets share at least ``percent`` of their union;
    ``component_id`` is the least id reachable over links, and the document with that id is kept.
    Null, empty and blank texts have no shingles and are linked with nothing. Ids must be unique;
    rows with a null id are returned without a component and kept. Other columns are ignored.
    """
    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = stage_table(_describe(rows), "signatures")
    # Documents with equal sets are one node.
    copies = described.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc"), F.min("signature").alias("signature"))
    nodes = stage_table(copies, "distinct-sets")
    keys = _keys(nodes.select("doc", "signature"))
    shared = keys.groupBy("key").agg(F.min("doc").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stage_table(keys.join(shared, "key"), "shared-keys")

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc", pa.int64()), ("shingles", pa.binary()), ("low", pa.binary())])
        for batch in batches:
            texts = utf8(batch.column("text"))
            for a, b in chunks_by_bytes(texts, _BYTES_AT_ONCE):
                found = shingle_sets(texts[a:b])
                yield record_batch(schema, [batch.column("doc_id").slice(a, b - a), [s.tobytes() for s in found], [s.astype(np.uint16).tobytes() for s in found]])

    involved = members.select(F.col("doc").alias("doc_id")).distinct()
    sets = stage_table(join_lookup(rows, involved, "doc_id", "inner").select("doc_id", "text").mapInArrow(spelled, "doc long, shingles binary, low binary"), "shingle-sets")

    to_least = members.where("doc != least").select(F.col("doc").alias("a"), F.col("least").alias("b")).distinct()
    links = stage_table(_confirmed(to_least, sets, percent), "links")
    for nearest in (True, False):
        groups = connected_components(links).withColumnRenamed("node", "doc")
        grouped = members.select("key", "doc", "n").join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        split = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
        open_keys = grouped.join(split, "key").join(sets.select("doc", "low"), "doc")
        # Keys with many members are compared side by side in parts of bounded size.
        n_sides = F.ceil(F.col("n") / _COMPARED_AT_ONCE).cast("int")
        sided = open_keys.withColumn("side", F.pmod(F.xxhash64("doc"), n_sides).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), n_sides - 1)))
        parts = sided.withColumn("part", F.least("side", "other") * 1_000_000 + F.greatest("side", "other"))
        links = links.unionAll(stage_table(_confirmed(_across_groups(parts, nearest, percent), sets, percent), "links"))

    found = connected_components(links).select(F.col("node").alias("doc"), "component")
    final = nodes.select("digest", "doc").join(found, "doc", "left").select("digest", F.coalesce("component", "doc").alias("component"))
    out = described.select("doc_id", "n_shingles", "digest").join(final, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and which one of each group stays."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
