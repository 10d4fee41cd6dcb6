"""Documents that hold benchmark passages, also when these are reworded in part.

Documents are cut into short passages with TF-IDF weights over hashed words. A distributed randomised
SVD of their passages gives a latent space; what it leaves of a passage is kept as a random projection,
so that rare words, which few dimensions cannot tell apart, count as well. Passages near a benchmark
item in this space are candidates. A candidate counts when a large part of the item's words appears
in order (longest common subsequence) and so does part of its end, where the answer stands.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import chunks_by_bytes, record_batch, utf8
from tablesmith.sources.tables import read_table

# Words of half a passage: passages of twice this length start at every half.
HALF = 16
DIMENSIONS, LATENT, REST = 8192, 32, 160
LEAST_COSINE = 0.33
# Share of an item's words found in order, and of those in its last fifth.
LEAST_COMMON, LEAST_ANSWER = 0.6, 0.3
# Benchmark items that are searched for in one pass over the documents.
ITEMS_AT_ONCE = 5_000
_BYTES_AT_ONCE = 250_000
_SLICES = 8
_CLEAN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case with punctuation taken as space."""
    return text.decode("utf-8", "replace").lower().encode().translate(_CLEAN).split()


def _halves(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of each half passage, filled up with ``DIMENSIONS``, and the text it belongs to."""
    hashed = pd.util.hash_array(np.array([w for ws in words for w in ws], dtype=object), categorize=False) % np.uint64(DIMENSIONS)
    counts = np.array([len(ws) for ws in words])
    n_halves = -(-counts // HALF)
    owner = np.repeat(np.arange(len(words)), n_halves)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(n_halves) - n_halves, n_halves)
    places = within[:, None] * HALF + np.arange(HALF)
    at = np.minimum(np.repeat(np.cumsum(counts) - counts, n_halves)[:, None] + places, len(hashed) - 1)
    return np.where(places < np.repeat(counts, n_halves)[:, None], hashed.astype(np.int64)[at], DIMENSIONS), owner


def _sums(vectors: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """The sum of the words' vectors for each half passage; the last vector is that of no word."""
    total = vectors[halves[:, 0]]
    for i in range(1, HALF):
        total += vectors[halves[:, i]]
    return total


def _with_no_word(vectors: np.ndarray) -> np.ndarray:
    return np.vstack([vectors, np.zeros_like(vectors[:1])])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    for batch in batches:
        ids, texts = batch.column("doc_id").to_pylist(), utf8(batch.column("text"))
        for a, b in chunks_by_bytes(texts, _BYTES_AT_ONCE):
            words = [plain_words(t) for t in texts[a:b]]
            if any(words):
                yield ids[a:b], words


def _total(rows: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, list[list[bytes]]], None]) -> np.ndarray:
    """The sum over all documents of what ``add`` puts into an array of fixed ``shape``.

    Every task sends one array in slices; these are added in two steps, so that no task gets all of them.
    """
    kind, schema = "part int, slice int, data binary", pa.schema([("part", pa.int32()), ("slice", pa.int32()), ("data", pa.binary())])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for _, words in _pieces(batches):
            add(total, words)
        if total.any():
            slices = [part.tobytes() for part in np.array_split(total.astype(np.float32).ravel(), _SLICES)]
            yield record_batch(schema, [[TaskContext.get().partitionId() % 32] * _SLICES, range(_SLICES), slices])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(data.as_buffer(), np.float32).astype(float) for data in table.column("data"))
        return pa.Table.from_batches([record_batch(schema, [[0], [table.column("slice")[0].as_py()], [total.astype(np.float32).tobytes()]])])

    sums = rows.mapInArrow(local, kind).groupBy("part", "slice").applyInArrow(merge, kind)
    whole = sorted(sums.groupBy("slice").applyInArrow(merge, kind).collect(), key=lambda r: r["slice"])
    return np.frombuffer(b"".join(r["data"] for r in whole), np.float32).astype(float).reshape(shape) if whole else np.zeros(shape)


def latent_space(rows: DataFrame, seed: int = 3) -> np.ndarray:
    """Projection of hashed words (one row each, the last for no word): latent dimensions of passages, then the rest.

    Both the words' weights, by their frequency, and the latent dimensions are fitted on all documents.
    """

    def count(total: np.ndarray, words: list[list[bytes]]) -> None:
        halves = np.sort(_halves(words)[0], axis=1)
        first = np.diff(halves, axis=1, prepend=-1) > 0
        total[:-1] += np.bincount(halves[first], minlength=DIMENSIONS + 1)[:-1]
        total[-1] += len(halves)

    frequency = _total(rows, (DIMENSIONS + 1,), count)
    weight = np.log((frequency[-1] + 1) / (frequency[:-1] + 1)) + 0.01
    random = np.random.default_rng(seed)
    probe = _with_no_word((random.standard_normal((DIMENSIONS, LATENT)) * weight[:, None]).astype(np.float32))

    def spread(total: np.ndarray, words: list[list[bytes]]) -> None:
        halves, _ = _halves(words)
        image = _sums(probe, halves)
        for k in range(LATENT):
            total[:, k] += np.bincount(halves.ravel(), np.repeat(image[:, k], HALF), DIMENSIONS + 1)[:-1]

    basis = np.linalg.qr(_total(rows, (DIMENSIONS, LATENT), spread) * weight[:, None])[0]
    rest = random.choice([-1.0, 1.0], (DIMENSIONS, REST)) / np.sqrt(REST)
    rest -= basis @ (basis.T @ rest)
    return _with_no_word((np.hstack([basis, rest]) * weight[:, None]).astype(np.float32))


def _passages(words: list[list[bytes]], space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of passages, the text each belongs to and its first word there."""
    places, owner = _halves(words)
    halves = _sums(space, places)
    first = np.arange(len(owner)) - np.searchsorted(owner, owner)
    vectors = halves.copy()
    joined = np.flatnonzero(owner[1:] == owner[:-1])
    vectors[joined] += halves[joined + 1]
    return vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True)), owner, first * HALF


def common_in_order(item: list[bytes], words: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[bytes, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full, row = (1 << len(item)) - 1, (1 << len(item)) - 1
    for w in words:
        match = row & places.get(w, 0)
        if match:
            row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def find_benchmark_passages(df: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, item_id, cosine, common``: documents that hold a benchmark item, one row for each pair.

    ``common`` is the share of the item's words that the document has in order near the match. Null and
    empty texts and items match nothing; equal rows are reported once. Other columns are ignored.
    """
    rows = df.where(F.col(text).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    kind, schema = "doc_id long, item_id long, cosine double, common double", pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64())])
    groups = -(-items.count() // ITEMS_AT_ONCE)
    if not groups:
        return df.sparkSession.createDataFrame([], kind)
    space = latent_space(rows)

    def search(own: list[tuple[int, list[bytes]]]) -> DataFrame:
        vectors, item_of, _ = _passages([w for _, w in own], space)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, words in _pieces(batches):
                passages, owner, first = _passages(words, space)
                best: dict[tuple[int, int], tuple[float, float]] = {}
                cosines = passages @ vectors.T
                for p, v in np.argwhere(cosines >= LEAST_COSINE).tolist():
                    item_id, item = own[item_of[v]]
                    near = words[owner[p]][max(0, first[p] - len(item)) : first[p] + 2 * HALF + len(item)]
                    share = common_in_order(item, near) / len(item)
                    end = item[-max(2, len(item) // 5) :]
                    if share >= LEAST_COMMON and common_in_order(end, near) >= LEAST_ANSWER * len(end):
                        at = owner[p], item_id
                        best[at] = max(best.get(at, (0.0, 0.0)), (share, float(cosines[p, v])))
                if best:
                    yield record_batch(schema, [[ids[d] for d, _ in best], [i for _, i in best], [c for _, c in best.values()], [s for s, _ in best.values()]])

        return rows.mapInArrow(find, kind)

    found = None
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).orderBy("item_id", "text").collect()
        own = [(r["item_id"], w) for r in part if (w := plain_words(r["text"].encode()))]
        if own:
            found = search(own) if found is None else found.unionAll(search(own))
    if found is None:
        return df.sparkSession.createDataFrame([], kind)
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
