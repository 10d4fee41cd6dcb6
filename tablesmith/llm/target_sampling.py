"""Importance resampling: draws the documents that look most like a target collection.

Every run of one to three words is hashed into a fixed number of buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus, and a document's weight is
the sum of its gains. Adding Gumbel noise to the weights and keeping the highest scores draws documents
without replacement in proportion to their weights' exponentials.

The cut between drawn and undrawn documents is found by a distributed quickselect: each step counts
how many scores lie between a few random pivots, and goes on between the two that enclose the wanted
one. Only the drawn documents are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import record_batch, utf8
from tablesmith.operators.numbering import global_row_number
from tablesmith.session import stage_table
from tablesmith.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
# Pivots of one quickselect step; each step divides what is left by about this number.
PIVOTS = 16
_SLICE_BYTES = 1_000_000
_LAST = (1 << 63) - 1
# Letters in lower case; every other ASCII character except digits separates words.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def run_buckets(text: bytes, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> Iterator[tuple[int, np.ndarray]]:
    """For each slice of a text: its number of words, and the buckets of all word runs that end in it.

    A run's bucket is the CRC-32 of its words joined by one space. Slices bound the memory that a long
    text needs; runs across their borders are kept.
    """
    text = text.translate(_WORD_BYTES)
    start, before = 0, []
    while start < len(text):
        end = text.find(b" ", start + _SLICE_BYTES)
        end = len(text) if end < 0 else end
        words = before + text[start:end].split()
        spaced = [b" " + w for w in words]
        sums = list(map(crc32, words))
        found = [sums[len(before) :]]
        for n in range(1, longest):
            sums = list(map(crc32, spaced[n:], sums))
            found.append(sums[max(0, len(before) - n) :])
        yield len(found[0]), np.fromiter((x for part in found for x in part), np.int64, sum(map(len, found))) % buckets
        start, before = end, words[max(0, len(words) - longest + 1) :]


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    schema = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for t in utf8(batch.column(0)):
                for _, found in run_buckets(t, buckets):
                    total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield record_batch(schema, [seen, total[seen]])

    rows = texts.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for r in rows:
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket frequencies, target over corpus, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(df: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of words, number of word runs and weight of every text."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for t in utf8(batch.column("text")):
                words = features = weight = 0
                for n, found in run_buckets(t, len(gains)):
                    words, features, weight = words + n, features + len(found), weight + int(gains[found].sum())
                sums.append((words, features, weight))
            columns = zip(*sums, strict=True) if sums else [[]] * 3
            yield record_batch(schema, [batch.column("doc_id"), *map(list, columns)])

    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def _beyond(pivot: tuple[int, int], or_equal: bool = False) -> Column:
    """Whether a row comes after ``pivot`` by falling score and rising id (null ids last)."""
    score, doc = F.col("score"), F.coalesce("doc_id", F.lit(_LAST))
    later = doc >= pivot[1] if or_equal else doc > pivot[1]
    return (score < pivot[0]) | ((score == pivot[0]) & later)


def select_kth(rows: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The (score, id) of the k-th row by falling score and rising id, without sorting the rows.

    ``rows`` is read once for new pivots and once for their counts in each step, so it should be a
    stored table. ``k`` must lie between 1 and the number of rows.
    """
    step = 0
    while True:
        drawn = rows.orderBy(F.xxhash64("doc_id", "score", F.lit(step)), "doc_id").limit(pivots)
        keys = {(r["score"], _LAST if r["doc_id"] is None else r["doc_id"]) for r in drawn.select("score", "doc_id").collect()}
        keys = sorted(keys, key=lambda x: (-x[0], x[1]))
        # Even numbers are the gaps between pivots, odd ones the pivots themselves.
        place = sum((_beyond(p, or_equal).cast("int") for p in keys for or_equal in (True, False)), F.lit(0))
        counts = dict(rows.groupBy(place.alias("place")).count().collect())
        for at in range(2 * len(keys) + 1):
            if k <= counts.get(at, 0):
                break
            k -= counts.get(at, 0)
        if at % 2:
            return keys[at // 2]
        if at:
            rows = rows.where(_beyond(keys[at // 2 - 1]))
        if at < 2 * len(keys):
            rows = rows.where(~_beyond(keys[at // 2], or_equal=True))
        step += 1


def draw_towards(
    df: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, favouring texts like ``target``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_features`` (word runs), ``weight``,
    ``score`` (weight plus noise that only the seed and the id decide) and ``rank``: 1, 2, 3... by
    falling score for drawn rows, ties to the smaller id, and null for all others. The drawn share is
    rounded down.

    Null and empty texts have weight 0 and are never drawn. Rows with a null id share one noise value
    and come last among equals. Repeated rows count and are drawn one by one. An empty table gives no
    rows; with an empty target all buckets count as equally frequent there. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(df, text, buckets), bucket_counts(target, target_text, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.log(-F.log(uniform)) * -1000.0)
    scored = stage_table(weigh(df, gains, doc_id, text).withColumn("score", F.col("weight") + noise), "weighed")
    able = F.col("n_words") >= least_words
    k = scored.where(able).count() * percent // 100
    undrawn = F.lit(None).cast("long")
    if not k:
        return scored.withColumn("rank", undrawn)
    past = _beyond(select_kth(scored.where(able), k))
    ranked = global_row_number(scored.where(able & ~past), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    # Equal rows at the cut are interchangeable; those beyond the wanted number stay undrawn.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
    return ranked.unionByName(scored.where(~able | past).withColumn("rank", undrawn))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their likeness to the benchmark texts, and the rank of the drawn 5%."""
    return draw_towards(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
