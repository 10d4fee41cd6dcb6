"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence fill whole sequences first. What is left of them, and every shorter
document, is packed online in bounded space: each partition keeps a fixed number of open windows,
places a piece where it leaves the least room, and emits the fullest window when none can take it.
The windows still open at the end of the partitions are merged: their pieces are laid one after
another and cut at sequence ends, and the last sequence is split into lengths that are powers of two.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import record_batch
from tablesmith.session import stage_table
from tablesmith.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Open windows of a partition, and partitions whose leftovers are merged together.
OPEN_WINDOWS = 256
MERGED_PARTITIONS = 16
_CACHED_CHUNKS = 400_000
# Chunks that the tokenizer gets as one text, and texts that it gets at once.
_JOINED_CHUNKS, _ENCODED_AT_ONCE = 100, 100
_BETWEEN = "\x7f"
# Punctuation between two words, or between a word and white space.
_PUNCTUATION = r"([\pL\pN])([.,;:!?&$%#*=+/()-]+)([\s\pL\pN]|$)"
_BYTES_AT_ONCE = 2_000_000
_PIECE = "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.list_(pa.int32())), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def default_tokenizer() -> str:
    """Path of the word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Column32:
    """Integers that are added in slices, in an array that doubles when it is full."""

    def __init__(self):
        self.room, self.size = np.empty(1024, np.int32), 0

    def add(self, more: np.ndarray) -> None:
        end = self.size + len(more)
        if end > len(self.room):
            self.room = np.concatenate([self.room[: self.size], np.empty(max(end, 2 * self.size) - self.size, np.int32)])
        self.room[self.size : end] = more
        self.size = end


@cache
def _encoder(path: str) -> ChunkEncoder:
    """One encoder for each Python worker, so that tasks share what it has learned."""
    return ChunkEncoder(path)


class ChunkEncoder:
    """Encodes texts by their words and punctuation marks, each distinct one once.

    Right for tokenizers that drop white space and never join it, or a word and the punctuation behind
    it, into one token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self._ids([_BETWEEN])[0]
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[n for token, n in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.marks_ends = bool(suffix)
        self.reset()

    def reset(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths, self.uses = Column32(), Column32(), Column32(), Column32()

    def forget(self) -> None:
        """Make room: keep the chunks that came again since they were learned, unless these are too many as well."""
        known, ids, starts, lengths, uses = self.known, self.ids.room, self.starts.room, self.lengths.room, self.uses.room[: self.uses.size]
        self.reset()
        kept = np.flatnonzero(uses > 1)
        if len(kept) > _CACHED_CHUNKS // 2:
            return
        again = (uses > 1).tolist()
        self.known = dict(zip((c for c, n in known.items() if again[n]), range(len(kept)), strict=True))
        sizes = lengths[kept].astype(np.int64)
        ends = np.cumsum(sizes)
        self.starts.add(ends - sizes)
        self.lengths.add(sizes)
        self.uses.add(np.ones(len(kept), np.int32))
        self.ids.add(ids[np.arange(sizes.sum()) + np.repeat(starts[kept] - ends + sizes, sizes)])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks. Many are joined to one text, as a call for each would take most of the time."""
        groups = [chunks[at : at + _JOINED_CHUNKS] for at in range(0, len(chunks), _JOINED_CHUNKS)]
        # Words of letters alone end where an id says so; other chunks need a separator.
        plain = [self.marks_ends and all(map(str.isalpha, g)) for g in groups]
        texts = [" ".join(g) if p else f" {_BETWEEN} ".join([*g, ""]) for g, p in zip(groups, plain, strict=True)]
        for at in range(0, len(groups), _ENCODED_AT_ONCE):
            part = slice(at, at + _ENCODED_AT_ONCE)
            for group, is_plain, ids in zip(groups[part], plain[part], self._ids(texts[part]), strict=True):
                joined = np.array(ids, np.int32)
                ends = np.flatnonzero(self.ends_word[joined] if is_plain else joined == self.between[0])
                if len(ends) == len(group) and (is_plain or len(self.between) == 1):
                    lengths = np.diff(ends, prepend=-1) - (not is_plain)
                    joined = joined if is_plain else np.delete(joined, ends)
                else:  # a chunk holds the separator itself, or several words
                    single = self._ids(group)
                    lengths = np.array([len(x) for x in single])
                    joined = np.fromiter(chain.from_iterable(single), np.int32, lengths.sum())
                self.starts.add(self.ids.size + np.cumsum(lengths) - lengths)
                self.lengths.add(lengths)
                self.ids.add(joined)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (none of them null), one after another, and the number of ids of each text."""
        if len(self.known) > _CACHED_CHUNKS:
            self.forget()
        spaced = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), _PUNCTUATION, r"\1 \2 \3")
        split = pc.split_pattern(spaced, " ")
        chunks = split.flatten().dictionary_encode()
        distinct, known = chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known
        new = sorted((c for c in distinct if c not in known), key=str.isalpha)
        known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
        self._learn(new)
        self.uses.add(np.zeros(len(new), np.int32))
        numbers = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
        self.uses.room[numbers] += 1
        which = numbers[chunks.indices.to_numpy()]
        lengths = self.lengths.room[which].astype(np.int64)
        ends = np.cumsum(lengths)
        ids = self.ids.room[np.arange(ends[-1]) + np.repeat(self.starts.room[which] - ends + lengths, lengths)]
        ends = np.concatenate([[0], ends])[np.cumsum(np.append(0, pc.list_value_length(split).to_numpy()))]
        # Arrow keeps freed memory for itself, in every Python worker, beside what earlier jobs left there.
        del spaced, split, chunks
        pa.default_memory_pool().release_unused()
        return ids, np.diff(ends)


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows of about ``most`` bytes each (one long row is a range of its own)."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
        yield start, end
        start = end


class Windows:
    """A bounded number of open windows, filled best-fit."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.free: list[tuple[int, int]] = []  # (room left, window), in order
        self.pieces: dict[int, list] = {}
        self.opened = 0

    def place(self, piece: tuple, size: int) -> Iterator[list]:
        """Put a piece into a window; yields the windows that this closes."""
        at = bisect_left(self.free, (size, -1))
        if at < len(self.free):
            room, window = self.free.pop(at)
        else:
            if len(self.free) >= self.most_open:
                yield self.pieces.pop(self.free.pop(0)[1])
            room, window = self.length, self.opened
            self.opened += 1
            self.pieces[window] = []
        self.pieces[window].append(piece)
        if room == size:
            yield self.pieces.pop(window)
        else:
            insort(self.free, (room - size, window))


def _rows(sequences: list[list[tuple]], first_id: int) -> pa.RecordBatch:
    """Output rows of finished sequences, each a list of (doc_id, start, ids, doc_tokens)."""
    columns: list[list] = [[] for _ in _SCHEMA]
    for n, pieces in enumerate(sequences, first_id):
        offset = 0
        for doc, start, ids, total in pieces:
            for column, x in zip(columns, (doc, start, len(ids), ids, zlib.crc32(ids.astype("<u4").tobytes()), total, n, offset), strict=True):
                column.append(x)
            offset += len(ids)
    return record_batch(_SCHEMA, columns)


def _power_of_two_lengths(n: int) -> list[int]:
    return [1 << bit for bit in reversed(range(n.bit_length())) if n >> bit & 1]


def merge_windows(pieces: list[tuple], length: int) -> list[list[tuple]]:
    """Lay pieces one after another into full sequences; the rest goes into power-of-two lengths."""
    total = sum(len(ids) for _, _, ids, _ in pieces)
    sizes = [length] * (total // length) + _power_of_two_lengths(total % length)
    sequences: list[list[tuple]] = [[] for _ in sizes]
    at, room = 0, sizes[0] if sizes else 0
    for doc, start, ids, doc_tokens in pieces:
        while len(ids):
            if not room:
                at, room = at + 1, sizes[at + 1]
            part, ids = ids[:room], ids[room:]
            sequences[at].append((doc, start, part, doc_tokens))
            start, room = start + len(part), room - len(part)
    return sequences


def pack_documents(
    df: DataFrame,
    tokenizer_path: str,
    doc_id: str | Column = "doc_id",
    text: str | Column = "text",
    length: int = SEQUENCE_LENGTH,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``length`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, the ``ids`` and their CRC-32, ``doc_tokens`` (all ids of the document), ``sequence_id``
    and the piece's ``offset`` there. Every document ends with id 1; a null or empty text is that id
    alone. Repeated rows and null ids are packed like any other; other columns are ignored; an empty
    table gives no rows. Sequence ids are unique but not gap-free.

    The pieces are written once to the shared checkpoint folder, as the merge reads part of them again.
    """
    rows = df.select((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = _encoder(tokenizer_path), Windows(length, open_windows)
        partition = TaskContext.get().partitionId()
        next_id = partition << 32
        for batch in batches:
            docs, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for a, b in _slices(pc.binary_length(texts).to_numpy(), _BYTES_AT_ONCE):
                ids, counts = encoder.encode(texts[a:b])
                done, ends = [], np.cumsum(counts)
                for doc, end, n in zip(docs[a:b], ends.tolist(), counts.tolist(), strict=True):
                    own = np.append(ids[end - n : end], np.int32(END_OF_DOCUMENT))
                    whole = len(own) // length * length
                    done += [[(doc, at, own[at : at + length], len(own))] for at in range(0, whole, length)]
                    if whole < len(own):
                        done += windows.place((doc, whole, own[whole:].copy(), len(own)), len(own) - whole)
                yield _rows(done, next_id)
                next_id += len(done)
        # Negative ids mark windows that were still open.
        yield _rows(list(windows.pieces.values()), -((partition + 1) << 32))

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).combine_chunks()
        ids = [x.values.to_numpy() for x in table.column("ids")]
        pieces = list(zip(table.column("doc_id").to_pylist(), table.column("start").to_pylist(), ids, table.column("doc_tokens").to_pylist(), strict=True))
        group = table.column("merged")[0].as_py()
        return pa.Table.from_batches([_rows(merge_windows(pieces, length), (1 << 62) + (group << 32))])

    packed = stage_table(rows.mapInArrow(pack, _PIECE), "packed")
    partition = -F.shiftright("sequence_id", 32) - 1
    leftover = packed.where(F.col("sequence_id") < 0).withColumn("merged", F.floor(partition / MERGED_PARTITIONS).cast("long"))
    return packed.where(F.col("sequence_id") >= 0).unionByName(leftover.groupBy("merged").applyInArrow(merge, _PIECE))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in packed sequences of at most 2048 ids, without the ids themselves."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer()).drop("ids")
