"""Removal of every byte covered by a long string that occurs more than once in a corpus.

The suffix array of a whole corpus fits no machine, so it is built in shards that hold all suffixes
which may match each other. The shard of a suffix is told by the least hash of the 64-byte strings in
its first 200 bytes: equal strings have the same. Neighbouring starts with the same least hash form a
segment. Segments whose least hash occurs once hold no repeated string, and segments with an exact copy
are repeated throughout; neither has to be sorted. The others are sorted by their suffixes, shard by
shard, and starts that share 200 bytes with a neighbour in the suffix array are repeated. A passage that
very many texts hold would fill a shard by itself, and equal strings cannot be parted by sorting them in
ranges. The strings around such a passage are counted by their content over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import record_batch, utf8
from tablesmith.llm.suffix_arrays import common_prefixes, prefix_hashes, suffix_array
from tablesmith.session import stage_table
from tablesmith.sources.tables import read_table

LENGTH = 200
# Bytes of the strings whose least hash tells the shard.
GRAM = 64
# Different segments with one least hash that are still sorted; strings of more are counted.
COMMON = 5_000
_SEGMENTS_PER_SHARD = 8_000
_STRINGS_AT_ONCE = 200_000
_BASE = 0x9E3779B97F4A7C15
_POSITION = np.uint64((1 << 20) - 1)


def segments(text: np.ndarray, gram: int, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Least hash, first start, number of starts and of places with that hash, for each segment."""
    if len(text) < length:
        return np.empty(0, np.int64), *(np.empty(0, np.int32),) * 3
    h = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    width = 1
    while width < gram:
        h = h[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + h[width:]
        width *= 2
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    least = (h & ~_POSITION) | (np.arange(len(h), dtype=np.uint64) & _POSITION)
    window, width = length - gram + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[: width - window], least[window - width :])
    hashes = (least >> np.uint64(20)).astype(np.int64)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    places = np.add.reduceat(np.append(True, least[1:] != least[:-1]).astype(np.int32), first)
    return hashes[first], first.astype(np.int32), np.diff(np.append(first, len(hashes))).astype(np.int32), places


def repeated_starts(parts: list[bytes], starts: list[int], copies: list[int], length: int = LENGTH) -> list[np.ndarray]:
    """For each part, which of its first ``starts`` strings of ``length`` bytes occur again among all parts.

    A part that stands for several copies is repeated throughout.
    """
    arrays = [np.append(np.frombuffer(p, np.uint8).astype(np.int16) + 1, 0) for p in parts]
    text, sizes = np.concatenate(arrays), np.array([len(a) for a in arrays])
    begin = np.cumsum(sizes) - sizes
    valid = np.zeros(len(text), bool)
    for b, n in zip(begin, starts, strict=True):
        valid[b : b + n] = True
    order = suffix_array(text, length)
    order = order[valid[order]]
    again = common_prefixes(text, order, length) >= length
    found = np.zeros(len(text), bool)
    found[order[again]] = True
    found[order[:-1][again[1:]]] = True
    return [np.ones(n, bool) if c > 1 else found[b : b + n] for b, n, c in zip(begin, starts, copies, strict=True)]


def repeated_spans(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc, first, end``: spans of bytes covered by repeated strings; spans may overlap.

    ``rows`` has doc (unique, not null) and text (not null).
    """
    schema = pa.schema([("hash", pa.int64()), ("content", pa.int64()), ("doc", pa.int64()), ("first", pa.int32()), ("n", pa.int32()), ("places", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text in zip(batch.column("doc").to_pylist(), utf8(batch.column("text")), strict=True):
                array = np.frombuffer(text, np.uint8)
                hashes, first, n, places = segments(array, GRAM, length)
                if len(first):
                    at = first.astype(np.int64)
                    found.append((hashes, _contents(array, at, at + n + length - 1), np.full(len(first), doc), first, n, places))
            if found:
                yield record_batch(schema, [np.concatenate(x) for x in zip(*found, strict=True)])

    cuts = stage_table(rows.mapInArrow(cut, "hash long, content long, doc long, first int, n int, places int"), "segments")
    shared = cuts.groupBy("hash").agg(F.sum("places").alias("total")).where("total > 1")
    kinds = stage_table(cuts.join(shared, "hash").groupBy("hash", "content", "n", "total").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "first")).alias("at"), F.max("places").alias("places")), "repeated-segments")
    copied = cuts.join(kinds.where("copies > 1").select("hash", "content", "n"), ["hash", "content", "n"], "left_semi")
    whole = copied.select("doc", "first", (F.col("first") + F.col("n") + F.lit(length - 1)).alias("end"))
    # Only hashes with different segments, or with several places in one, need sorting.
    open_hashes = kinds.groupBy("hash").agg(F.count(F.lit(1)).alias("kinds"), F.max("places").alias("most")).where("kinds > 1 or most > 1")
    work = kinds.join(open_hashes, "hash").select("hash", "n", "copies", "at.doc", "at.first", (F.col("kinds") > COMMON).alias("common"))
    n_shards = max(1, work.where("not common").count() // _SEGMENTS_PER_SHARD)
    wanted = work.groupBy("doc").agg(F.collect_list(F.struct("hash", "first", "n", "copies", "common")).alias("wanted"), F.max("common").alias("any_common"))
    texts = rows.join(wanted, "doc")
    piece = pa.schema([("shard", pa.int64()), ("doc", pa.int64()), ("first", pa.int32()), ("n", pa.int32()), ("copies", pa.int64()), ("bytes", pa.binary())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, text, wanted in zip(batch.column("doc").to_pylist(), utf8(batch.column("text")), batch.column("wanted").to_pylist(), strict=True):
                for w in wanted:
                    if not w["common"]:
                        out.append((w["hash"] % n_shards, doc, w["first"], w["n"], w["copies"], text[w["first"] : w["first"] + w["n"] + length - 1]))
            if out:
                yield record_batch(piece, zip(*out, strict=True))

    pieces = texts.mapInArrow(fetch, "shard long, doc long, first int, n int, copies long, bytes binary")
    span = pa.schema([("doc", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])

    def sort(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in ("bytes", "n", "copies")]
        found: list[tuple] = []
        for doc, first, copies, again in zip(table.column("doc").to_pylist(), table.column("first").to_pylist(), columns[2], repeated_starts(*columns, length), strict=True):
            if copies == 1 and again.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], again.astype(np.int8), [0]])))
                found += [(doc, first + int(a), first + int(b) + length - 1) for a, b in edges.reshape(-1, 2)]
        return pa.Table.from_batches([record_batch(span, zip(*found, strict=True) if found else [[], [], []])])

    string = pa.schema([("hash", pa.int64()), ("content", pa.int64()), ("doc", pa.int64()), ("first", pa.int32()), ("copies", pa.int64())])

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0
        for batch in batches:
            for doc, text, wanted in zip(batch.column("doc").to_pylist(), utf8(batch.column("text")), batch.column("wanted").to_pylist(), strict=True):
                common = [w for w in wanted if w["common"]]
                n = [w["n"] for w in common]
                at = np.concatenate([np.arange(w["first"], w["first"] + w["n"]) for w in common])
                content = _contents(np.frombuffer(text, np.uint8), at, at + length)
                out.append((np.repeat([w["hash"] for w in common], n), content, np.full(len(at), doc), at, np.repeat([w["copies"] for w in common], n)))
                size += len(at)
                if size >= _STRINGS_AT_ONCE:
                    yield record_batch(string, [np.concatenate(x) for x in zip(*out, strict=True)])
                    out, size = [], 0
        if out:
            yield record_batch(string, [np.concatenate(x) for x in zip(*out, strict=True)])

    strings = texts.where("any_common").mapInArrow(spell_out, "hash long, content long, doc long, first int, copies long")
    repeated = strings.groupBy("hash", "content").agg(F.sum("copies").alias("total")).where("total > 1")
    counted = strings.where("copies = 1").join(repeated, ["hash", "content"], "left_semi").select("doc", "first", (F.col("first") + F.lit(length)).alias("end"))
    return whole.unionAll(pieces.groupBy("shard").applyInArrow(sort, "doc long, first int, end int")).unionAll(counted)


_INVERSES = np.ones(1, np.uint64)


def _inverse_powers(n: int) -> np.ndarray:
    """Inverses of the powers of the hash base, at least ``n`` of them."""
    global _INVERSES
    if len(_INVERSES) < n:
        steps = np.full(2 * n, np.uint64(pow(_BASE, -1, 1 << 64)))
        steps[0] = 1
        _INVERSES = np.cumprod(steps)
    return _INVERSES


def _contents(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of text[start:end] that can be compared across texts, so no power depends on this one's length."""
    running, _ = prefix_hashes(text)
    content = (running[end] - running[start]) * _inverse_powers(len(text))[start]
    return (content ^ (content >> np.uint64(31))).view(np.int64)


def remove_repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``doc_id, kept`` (remaining bytes), ``n_bytes, n_removed, n_spans`` for every row.

    Each byte goes that a string of ``length`` bytes covers which also starts elsewhere, in the same
    document or another, so no copy stays. Strings are judged on the input. Null texts count as empty.
    Ids must be unique; texts of rows with a null id are kept whole. Other columns are ignored.
    """
    rows = df.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeated_spans(rows.where("doc is not null"), length).groupBy("doc").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    schema = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, spans in zip(batch.column("doc").to_pylist(), utf8(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
                kept, at, n_spans = [], 0, 0
                for s in sorted(spans or (), key=lambda s: (s["first"], s["end"])):
                    if s["first"] > at or not n_spans:
                        kept.append(text[at : s["first"]])
                        n_spans += 1
                    at = max(at, s["end"])
                kept = b"".join([*kept, text[at:]])
                out.append((doc, kept, len(text), len(text) - len(kept), n_spans))
            if out:
                yield record_batch(schema, zip(*out, strict=True))

    return rows.join(spans, "doc", "left").mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated 200-byte strings leave of every document: sizes and a checksum of the kept bytes."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
