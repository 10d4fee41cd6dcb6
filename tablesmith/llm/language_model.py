"""A language model of the corpus by logistic context mixing, and the score of every text under it.

Every word is coded as a series of yes-or-no decisions, and each decision is predicted by several contexts
at once. The predictions are mixed in the logistic domain, with weights that depend on how much the closest
context has seen, and the mixed prediction is refined by how often such predictions came true.

The first decisions lead to the word's class (a part of its hash); the contexts are the class of the word before,
the kind of the text, and both. The next lead to the word within its class, or to "a new word"; the contexts are the
kind of the text and all texts. A text's most frequent word tells its kind (language, mostly), which costs
a fixed share of the text's probability. New words are spelled bit by bit, by contexts of several lengths.
Texts also repeat their own words, so the words read so far predict the next one too, to the degree that
has worked in that text.

Texts are handled in blocks of bounded size, as they lie in the table. A block numbers its words and asks each class for
their probabilities, so no task holds the vocabulary. Each distinct word is coded once, with the other words of its class.
The bytes of rare words are dealt out by the two bytes before them: what followed longer contexts is then complete in
one task, which spells the same places of the new words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import crc_remainder, lower_words, utf8
from tablesmith.session import stage_table
from tablesmith.sources.tables import read_table

HELD_OUT_OF = 10
ORDERS = (1, 2, 3, 4, 6)
BLOCK_BYTES = 32_000_000
# Spelling is learned from words that occur at most this often.
_RARE = 2
_PLACES_AT_ONCE, _TEXTS_AT_ONCE = 20_000, 500
_STEPS_AT_LEAST = 20  # of learning, however few words there are
# Bytes of rare words are dealt out to so many groups, each with its own weights.
_SPELLERS = 256
_RATE = 0.02
# Kinds of texts, told apart by their most frequent word.
KINDS = 16
# How much the words read so far count in a long text; each text weighs these shares by their success.
OWN_SHARES = (0.0, 0.05, 0.2, 0.5)
# Classes of words, by the first bits of their hash.
_CLASS_BITS = 8
_CLASSES = 1 << _CLASS_BITS
# Gates of the decisions (how often the closest context was seen, in powers of two), and steps of refinement.
_GATES, _STEPS = 24, 33
_END = b" "  # cannot be a word, so it stands for the end of a text


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes that are the same in every task."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False).view(np.int64) if words else np.empty(0, np.int64)


def text_kind(words: list[bytes]) -> int:
    """The kind of a text, told by its most frequent word."""
    counts = Counter(words)
    most = max(counts.values(), default=0)
    return zlib.crc32(max((w for w, n in counts.items() if n == most), default=b"")) % KINDS


def log(x: np.ndarray) -> np.ndarray:
    """Natural logarithm, minus infinity for 0."""
    with np.errstate(divide="ignore"):
        return np.log(x)


def word_classes(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - _CLASS_BITS)).astype(np.int64)


def mix_decisions(ones: np.ndarray, zeros: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probabilities of yes and no for many decisions.

    ``ones`` and ``zeros`` say how often each context (first axis) saw either answer. The answers that the first, closest
    context saw are what the weights are learned from, each with itself taken out of all counts.
    """
    def stretched(yes: np.ndarray, no: np.ndarray) -> np.ndarray:
        return np.log((yes + 0.4) / (no + 0.4))

    def gates(seen: np.ndarray) -> np.ndarray:
        return np.minimum(np.frexp(np.maximum(seen, 0))[1], _GATES - 1)

    def mixed(x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip((weights[gate].T * x).sum(axis=0), -20, 20)

    def steps(z: np.ndarray) -> np.ndarray:
        return np.rint((z + 20) * (_STEPS - 1) / 40).astype(np.int64)

    n, seen = len(ones), ones[0] + zeros[0]
    yes, no = np.flatnonzero(ones[0]), np.flatnonzero(zeros[0])
    x = np.concatenate([stretched(ones[:, yes] - 1, zeros[:, yes]), stretched(ones[:, no], zeros[:, no] - 1)], axis=1)
    answer = np.repeat([1.0, 0.0], [len(yes), len(no)])
    times = np.concatenate([ones[0, yes], zeros[0, no]])
    gate = gates(np.concatenate([seen[yes], seen[no]]) - 1)
    weights = np.full((_GATES, n), 1 / n)
    for _ in range(5):  # Newton's method, held near the even weights where little was seen
        p = 1 / (1 + np.exp(-mixed(x, gate)))
        slope = np.stack([np.bincount(gate, times * (answer - p) * x[i], _GATES) for i in range(n)], axis=1) - (weights - 1 / n)
        bend = np.array([[np.bincount(gate, times * p * (1 - p) * x[i] * x[j], _GATES) for j in range(n)] for i in range(n)])
        weights = np.clip(weights + np.linalg.solve(bend.transpose(2, 0, 1) + np.eye(n), slope[:, :, None])[:, :, 0], -1, 2)
    # What came of predictions like this one; a prediction stands for itself where few were made.
    z = mixed(x, gate)
    at, size = gate * _STEPS + steps(z), _GATES * _STEPS
    tried, true, said = (np.bincount(at, times * k, size) for k in (1.0, answer, 1 / (1 + np.exp(-z))))
    z, gate = mixed(stretched(ones, zeros), gates(seen)), gates(seen)
    p = 1 / (1 + np.exp(-z))
    at = gate * _STEPS + steps(z)
    odds = ((true + 1) / (said + 1))[at], ((tried - true + 1) / (tried - said + 1))[at]
    p = p * odds[0] / (p * odds[0] + (1 - p) * odds[1])
    return np.log(p), np.log1p(-p)


def code_leaves(counts: list[np.ndarray], used: int) -> np.ndarray:
    """Log probabilities of the leaves of a balanced tree of decisions.

    Each context has an array of counts whose last axis is the leaves, a power of two, of which the first ``used``
    stand for something; the first context has the full shape, which the others are broadcast to.
    """
    shape = counts[0].shape
    log_p, levels = np.zeros((*shape[:-1], 1)), shape[-1].bit_length() - 1
    sums = [[c.reshape(*c.shape[:-1], 2 << level, -1).sum(axis=-1) for c in counts] for level in range(levels)]
    if not levels:
        return log_p
    whole = [[np.broadcast_to(c, (*shape[:-1], c.shape[-1])) for c in level] for level in sums]
    ones, zeros = (np.stack([np.concatenate([level[i][..., side::2].ravel() for level in whole]) for i in range(len(counts))]).astype(float) for side in (1, 0))
    yes, no = mix_decisions(ones, zeros)
    at = 0
    for level in range(levels):
        part, form, width = slice(at, at + log_p.size), log_p.shape, shape[-1] >> level
        at = part.stop
        open_to_both = np.arange(1 << level) * width + width // 2 < used
        log_p = np.stack([log_p + no[part].reshape(form) * open_to_both, log_p + yes[part].reshape(form)], axis=-1).reshape(*shape[:-1], 2 << level)
    return log_p


def code_classes(followed: np.ndarray) -> np.ndarray:
    """Log probability of each class of words (last axis), by the kind of text and the class of the word before."""
    return code_leaves([followed, followed.sum(axis=0, keepdims=True), followed.sum(axis=1, keepdims=True)], _CLASSES)


def code_words(counts: np.ndarray) -> np.ndarray:
    """Log probability of each word of a class in each kind of text, from its counts there (kinds x words).

    Words without any count share the place of new words, which is as likely as words seen only once.
    """
    total = counts.sum(axis=0)
    # Words of like frequency stand together, and new ones behind the rarest.
    known = np.argsort(-total, kind="stable")[: np.count_nonzero(total)]
    leaves = np.zeros((len(counts), 1 << len(known).bit_length()))
    leaves[:, : len(known)] = counts[:, known]
    leaves[:, len(known)] = counts[:, total == 1].sum(axis=1)
    place = np.full(len(total), len(known))
    place[known] = np.arange(len(known))
    return code_leaves([leaves, leaves.sum(axis=0, keepdims=True)], len(known) + 1)[:, place]


def text_log10(tokens: np.ndarray, log_p: np.ndarray, before: np.ndarray | float = 0.0) -> float:
    """Log probability of a text: ``tokens`` numbers its words in order, ``log_p`` has each word's own.

    ``before`` adds to each token what the word before it tells.
    """
    at = np.arange(len(tokens))
    order = np.argsort(tokens, kind="stable")
    first = np.searchsorted(tokens[order], tokens[order])
    repeats = np.empty(len(tokens), np.int64)
    repeats[order] = at - first
    # Logarithms are added as such: a very long word's probability is no double.
    log_own, weight = log(repeats / np.maximum(1, at)), at / (at + 50)
    log_p = (log_p[tokens] + before) * np.log(10)
    totals = np.array([np.logaddexp(log(1 - share * weight) + log_p, log(share * weight) + log_own).sum() for share in OWN_SHARES]) / np.log(10)
    return float(totals.max() + np.log10((10.0 ** (totals - totals.max())).mean()))


def byte_places(words: list[bytes] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the spelled words (a space ends each) with the 6 before it, as one number, and the word it belongs to.

    Such numbers may also be given instead of words; each then stands for itself.
    """
    if isinstance(words, np.ndarray):
        return words, np.arange(len(words))
    flat = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.int64)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    places = flat.copy()
    for k in range(1, max(ORDERS) + 1):
        places[k:] |= np.where(place[k:] >= k, flat[:-k], 0) << (8 * k)
    return places, np.repeat(np.arange(len(words)), sizes)


def _keys(places: np.ndarray) -> Iterator[np.ndarray]:
    """For every order, a key of each place: the number of the order, the bytes before, and in the lowest 8 bits the byte."""
    for i, order in enumerate(ORDERS):
        yield places & ((1 << 8 * (order + 1)) - 1) | i << 56


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], *(np.add.reduceat(n[order], first) if len(first) else n[:0] for n in counts)


def count_successors(words: list[bytes] | np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of the spelled words (see ``_keys``) in order, and how often each occurs."""
    places, word = byte_places(words)
    found = [_summed(keys, counts[word].astype(np.int64)) for keys in _keys(places)]
    return np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found])


class Mixer:
    """Mixes the predictions of all contexts; weights are learned from training words as they pass."""

    def __init__(self, words: list[bytes] | np.ndarray, keys: np.ndarray, counts: np.ndarray):
        """``words`` will be spelled; ``keys`` and ``counts`` hold what followed the contexts of all words."""
        asked = np.unique(np.concatenate([*_keys(byte_places(words)[0])]))
        self.keys, counts = _summed(np.append(keys, asked), np.append(counts, np.zeros(len(asked), np.int64)))
        # How often the bytes that share the first 0 to 8 bits with a key's byte followed its context.
        self.shared = np.empty((len(self.keys), 9), np.float32)
        for depth in range(9):
            part = self.keys >> (8 - depth)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
            if len(first):
                self.shared[:, depth] = np.repeat(np.add.reduceat(counts, first), np.diff(np.append(first, len(part))))
        self.asked = asked
        self.counted = self._stretched(np.searchsorted(self.keys, asked), 0)
        self.weights = np.full((8 * (len(ORDERS) + 1), len(ORDERS)), 1.5 / len(ORDERS))

    def _stretched(self, at: np.ndarray, taken_out: int) -> np.ndarray:
        """Stretched predictions of each bit; ``taken_out`` is what the word itself has added to the counts."""
        shared = self.shared[at]
        same = shared[..., 1:]
        return np.log((np.maximum(0, same - taken_out) + np.float32(0.05)) / (shared[..., :-1] - same + np.float32(0.05)))

    def _mix(self, stretched: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predictions by order and bit, their gates, and the probabilities of the actual bits."""
        stretched = stretched.reshape(len(ORDERS), -1)
        gate = np.count_nonzero(stretched, axis=0) * 8 + np.tile(np.arange(8), stretched.shape[1] // 8)
        mixed = sum(self.weights[:, i].take(gate) * stretched[i] for i in range(len(ORDERS)))
        return stretched, gate, 1 / (1 + np.exp(-np.clip(mixed, -20, 20)))

    def learn(self, places: np.ndarray, times: np.ndarray) -> None:
        """Learn from places of training words, which must not predict themselves."""
        parts = min(len(places), max(_STEPS_AT_LEAST, -(-len(places) // _PLACES_AT_ONCE)))
        for i in range(parts):
            at = np.stack([np.searchsorted(self.keys, keys) for keys in _keys(places[i::parts])])
            stretched, gate, p = self._mix(self._stretched(at, 1))
            n = np.repeat(times[i::parts], 8)
            passed = np.maximum(1, np.bincount(gate, n, len(self.weights)))
            for k in range(len(ORDERS)):
                self.weights[:, k] += _RATE * np.bincount(gate, n * (1 - p) * stretched[k], len(self.weights)) / passed

    def log10(self, words: list[bytes] | np.ndarray) -> np.ndarray:
        """Log probability of each word's spelling."""
        places, word = byte_places(words)
        out = np.zeros(len(words))
        for a in range(0, len(places), _PLACES_AT_ONCE):
            part = slice(a, a + _PLACES_AT_ONCE)
            at = np.stack([np.searchsorted(self.asked, keys) for keys in _keys(places[part])])
            out += np.bincount(np.repeat(word[part], 8), np.log10(self._mix(self.counted[at])[2]), len(words))
        return out


def _packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of numbers as one binary value each."""
    ends = np.append(0, np.cumsum(sizes)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x or b"" for x in table.column(column).to_pylist()), kind)


def _rows(schema: pa.Schema, n: int, **columns: object) -> pa.RecordBatch:
    """``n`` rows; columns that are not given are null."""
    arrays = [columns.get(f.name) for f in schema]
    return pa.RecordBatch.from_arrays([pa.nulls(n, f.type) if c is None else c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(arrays, schema, strict=True)], schema=schema)


_BLOCKS = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("size", pa.int64()), ("kind", pa.int32()), ("tokens", pa.binary()),
    ("class", pa.int32()), ("words", pa.binary()), ("kinds", pa.binary()), ("times", pa.binary()), ("pairs", pa.binary()),
])


class Block:
    """Texts whose words are numbered together; a word has a number for each kind of text that holds it."""

    def __init__(self) -> None:
        self.size = 0
        self.docs: list[tuple] = []
        self.tokens: list[np.ndarray] = []
        self.numbers: dict[int, dict[bytes, int]] = {}

    def add(self, doc_id: int | None, held_out: bool, text: bytes) -> None:
        words = lower_words(text)
        kind = text_kind(words)
        number = self.numbers.setdefault(kind, {_END: 0})
        self.tokens.append(np.array([number.setdefault(w, len(number)) for w in (*words, _END)], np.int32))
        self.docs.append((doc_id, held_out, len(text), kind))
        self.size += len(text)

    def rows(self, block: int) -> Iterator[pa.RecordBatch]:
        """A row for each text, for each class of words, and for each kind of text (which classes follow each other there)."""
        words = [w for number in self.numbers.values() for w in number]
        kinds = np.repeat(np.array([*self.numbers], np.uint8), [len(number) for number in self.numbers.values()])
        start = dict(zip(self.numbers, np.cumsum([0, *map(len, self.numbers.values())]), strict=False))
        classes = word_classes(word_hashes(words))
        order = np.argsort(classes, kind="stable")  # numbers go up with the class, as the answers will
        place = np.empty(len(words), np.int32)
        place[order] = np.arange(len(words))
        classes, kinds = classes[order], kinds[order]
        doc_id, held_out, size, kind = zip(*self.docs, strict=True)
        tokens = [place[t + start[k]] for t, k in zip(self.tokens, kind, strict=True)]
        for a in range(0, len(tokens), _TEXTS_AT_ONCE):
            part = slice(a, a + _TEXTS_AT_ONCE)
            yield _rows(_BLOCKS, len(tokens[part]), block=[block] * len(tokens[part]), doc_id=doc_id[part], held_out=held_out[part], size=size[part], kind=kind[part],
                        tokens=_packed(np.concatenate(tokens[part]), np.array([len(t) for t in tokens[part]])))
        training = np.concatenate([np.empty(0, np.int32), *(t for t, held in zip(tokens, held_out, strict=True) if not held)])
        times = np.bincount(training, minlength=len(words)).astype(np.int32)
        sizes = np.bincount(classes, minlength=_CLASSES)
        ends = np.cumsum(sizes)
        spelled = [b"\n".join([words[i] for i in order[end - n : end]]) for n, end in zip(sizes, ends, strict=True)]
        yield _rows(_BLOCKS, _CLASSES, block=[block] * _CLASSES, words=spelled, kinds=_packed(kinds, sizes), times=_packed(times, sizes), **{"class": np.arange(_CLASSES)}).filter(pa.array(sizes > 0))
        # The end of one text stands before the next.
        own = classes[training]
        before = np.append(classes[place[0]], own)[:-1]
        pairs = np.bincount((kinds[training] * np.int64(_CLASSES) + before) * _CLASSES + own, minlength=KINDS * _CLASSES**2)
        seen = np.flatnonzero(pairs)
        sizes = np.bincount(seen // _CLASSES**2, minlength=KINDS)
        yield _rows(_BLOCKS, KINDS, block=[block] * KINDS, kind=np.arange(KINDS), pairs=_packed((seen % _CLASSES**2).astype(np.int32), sizes), times=_packed(pairs[seen].astype(np.int32), sizes)).filter(pa.array(sizes > 0))


def number_words(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of about ``block_bytes`` of text, with their words numbered (see ``Block``)."""
    made, block = TaskContext.get().partitionId() << 32, Block()
    for batch in batches:
        for a in range(0, len(batch), _TEXTS_AT_ONCE):
            part = batch.slice(a, _TEXTS_AT_ONCE)
            for row in zip(part.column("doc_id").to_pylist(), part.column("held_out").to_pylist(), utf8(part.column("text")), strict=True):
                block.add(*row)
                if block.size >= block_bytes:
                    yield from block.rows(made)
                    made, block = made + 1, Block()
    if block.docs:
        yield from block.rows(made)


def class_words(table: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of one class and their counts in training texts (kinds x words); then, for all that the
    blocks ask for, the number of the word and the kind."""
    asked = [w for words in table.column("words").to_pylist() for w in words.split(b"\n")]
    distinct = sorted(set(asked))
    number = {distinct[i]: n for n, i in enumerate(np.argsort(word_hashes(distinct), kind="stable"))}
    at = np.array([number[w] for w in asked], np.int64)
    kinds = _unpacked(table, "kinds", np.uint8)
    counts = np.bincount(kinds * np.int64(len(number)) + at, _unpacked(table, "times", np.int32), KINDS * len(number))
    return list(number), counts.reshape(KINDS, -1), at, kinds


_RARE_WORDS = pa.schema([
    ("class", pa.int32()), ("speller", pa.int32()), ("seen", pa.binary()), ("times", pa.binary()), ("once", pa.binary()), ("new", pa.binary()), ("word", pa.binary()),
    ("tokens", pa.int64()), ("words", pa.int64()),
])


def rare_words(table: pa.Table) -> pa.Table:
    """The places (see ``byte_places``) of one class's rare and new words for each speller, and a row of totals."""
    words, counts, _, _ = class_words(table)
    total = counts.sum(axis=0).astype(np.int64)
    rare, new = [i for i in np.flatnonzero((total > 0) & (total <= _RARE)) if words[i] != _END], np.flatnonzero(total == 0)

    def dealt(places: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
        speller = ((places >> 8 & 0xFFFF) * 40503 & 0xFFFF) * _SPELLERS >> 16
        order, sizes = np.argsort(speller, kind="stable"), np.bincount(speller, minlength=_SPELLERS)
        return [_packed(v[order], sizes) for v in (places, *values)]

    places, word = byte_places([words[i] for i in rare])
    places, times, once = _summed(places, total[rare][word], (total[rare][word] == 1).astype(np.int64))
    asked, word = byte_places([words[i] for i in new])
    columns = dict(zip(("seen", "times", "once", "new", "word"), dealt(places, times.astype(np.int32), once.astype(np.int32)) + dealt(asked, new[word].astype(np.int32)), strict=True))
    own = table.column("class")[0].as_py()
    # One byte before is no whole group's context, so its counts go to all.
    pairs, n = _summed(places & 0xFFFF, times)
    return pa.Table.from_batches([
        _rows(_RARE_WORDS, _SPELLERS, speller=np.arange(_SPELLERS), **columns, **{"class": [own] * _SPELLERS}),
        _rows(_RARE_WORDS, 1, tokens=[total.sum()], words=[np.count_nonzero(total)], seen=[pairs.tobytes()], times=[n.tobytes()]),
    ])


def _spark_columns(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.bool_(): "boolean", pa.binary(): "binary", pa.float64(): "double"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def score_texts(df: DataFrame, doc_id: str = "doc_id", text: str = "text", held_out_of: int = HELD_OUT_OF) -> DataFrame:
    """Score every row's whole text with a model of all rows outside the held-out fold.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score`` (smoothed word
    frequencies alone), ``score`` (log10 probability of the text) and ``bits_per_byte``. Words are lower-case
    and separated by ASCII white space; the end of a text is a token too. Null texts count as empty; repeated
    rows and null ids are scored like others; other columns are ignored. An empty table gives no rows.
    """
    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("held_out", crc_remainder("doc_id", held_out_of) == 0)
    block_bytes = BLOCK_BYTES
    found = stage_table(rows.mapInArrow(lambda batches: number_words(batches, block_bytes), _spark_columns(_BLOCKS)), "numbered-texts")
    texts = found.where("tokens is not null").select("block", "doc_id", "held_out", "size", "kind", "tokens")
    asked = found.where("class is not null").select("block", "class", "words", "kinds", "times")

    def add(table: pa.Table) -> pa.Table:
        times = np.bincount(_unpacked(table, "pairs", np.int32), _unpacked(table, "times", np.int32), _CLASSES**2)
        return pa.table({"kind": table.column("kind")[:1], "times": pa.array([times.tobytes()])})

    in_classes = np.zeros((KINDS, _CLASSES, _CLASSES))
    for row in found.where("pairs is not null").select("kind", "pairs", "times").groupBy("kind").applyInArrow(add, "kind int, times binary").collect():
        in_classes[row["kind"]] = np.frombuffer(row["times"]).reshape(_CLASSES, _CLASSES)
    class_log10 = (code_classes(in_classes) / np.log(10)).astype(np.float32)

    rare = stage_table(asked.groupBy("class").applyInArrow(rare_words, _spark_columns(_RARE_WORDS)), "rare-words")
    totals = rare.where("speller is null").select("tokens", "words", "seen", "times").toArrow()
    tokens, distinct = (sum(totals.column(c).to_pylist()) for c in ("tokens", "words"))
    after_one = _summed(_unpacked(totals, "seen", np.int64), _unpacked(totals, "times", np.int64))

    def spell(table: pa.Table) -> pa.Table:
        table = table.sort_by("class")  # weights depend on the order of what is learned
        new, seen = _unpacked(table, "new", np.int64), _unpacked(table, "seen", np.int64)
        log_p = np.empty(0)
        if len(new):
            keys, counts = count_successors(seen, _unpacked(table, "times", np.int32))
            longer = keys >> 56 > 0
            mixer = Mixer(new, np.append(after_one[0], keys[longer]), np.append(after_one[1], counts[longer]))
            mixer.learn(seen, _unpacked(table, "once", np.int32))
            log_p = mixer.log10(new)
        sizes = np.array([len(x) // 8 for x in table.column("new").to_pylist()])
        return pa.table({"class": table.column("class"), "speller": table.column("speller"), "word": table.column("word"), "log_p": _packed(log_p, sizes)}).filter(pa.array(sizes > 0))

    spelled = rare.where("speller is not null").groupBy("speller").applyInArrow(spell, "class int, speller int, word binary, log_p binary")

    def code(table: pa.Table, spelled: pa.Table) -> pa.Table:
        spelled = spelled.sort_by("speller")
        words, counts, at, kinds = class_words(table)
        total = counts.sum(axis=0).astype(np.int64)
        # The class is known by now, and each class has about the same share of all spellings.
        new = np.bincount(_unpacked(spelled, "word", np.int32), _unpacked(spelled, "log_p", np.float64), len(words)) + (total == 0) * np.log10(_CLASSES)
        log_p = code_words(counts)[kinds, at] / np.log(10) + new[at]
        sizes = np.array([len(x) for x in table.column("kinds").to_pylist()])
        return pa.table({"block": table.column("block"), "class": table.column("class"), "log_p": _packed(log_p.astype(np.float32), sizes), "n": _packed(total[at], sizes)})

    answers = asked.groupBy("class").cogroup(spelled.groupBy("class")).applyInArrow(code, "block long, class int, log_p binary, n binary")
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("class")
        log_p, n = _unpacked(answers, "log_p", np.float32), _unpacked(answers, "n", np.int64)
        classes = np.repeat(answers.column("class").to_numpy(), [len(x) // 8 for x in answers.column("n").to_pylist()])
        base = np.log10((n + 0.1) / (tokens + 0.1 * (distinct + 1)))
        docs = [np.frombuffer(t, np.int32) for t in texts.column("tokens").to_pylist()]
        scores = []
        for kind, d in zip(texts.column("kind").to_pylist(), docs, strict=True):
            own = classes[d]  # the end of a text stands before its first word
            scores.append(text_log10(d, log_p, class_log10[kind, np.roll(own, 1), own]) - float(np.log10(KINDS)))
        return pa.Table.from_batches([_rows(
            schema, len(docs), doc_id=texts.column("doc_id").combine_chunks(), held_out=texts.column("held_out").combine_chunks(), n_tokens=[len(d) for d in docs],
            n_known=[np.count_nonzero(n[d]) for d in docs], train_tokens=np.full(len(docs), tokens), base_score=[base[d].sum() for d in docs], score=scores,
            bits_per_byte=[-s * np.log2(10) / max(1, size) for s, size in zip(scores, texts.column("size").to_pylist(), strict=True)],
        )])

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, _spark_columns(schema))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from nine tenths of them."""
    return score_texts(read_table(spark, folder, "documents"))
