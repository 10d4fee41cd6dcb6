"""Importance resampling against a plain version, with nulls, ties, copies and long texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tablesmith.llm import target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent):
    source, wanted = (Counter(b for t in texts for b in runs(t)[1]) for texts in ([t for _, t in docs], target))
    big, small = sum(source.values()), sum(wanted.values())
    rows = []
    for doc, text in docs:
        n, found = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (big + 10_000) / ((source[b] + 1) * (small + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("percent", [0, 5, 37, 100])
def test_drawn_documents_equal_a_plain_version(spark, percent, monkeypatch):
    monkeypatch.setattr(target_sampling, "_SLICE_BYTES", 50)
    texts = [" ".join(f"w{(i * j) % 41}É-{j % 7}X" for j in range(i % 60)) for i in range(300)]
    docs = [*enumerate(texts), (300, None), (301, ""), (302, "a" * 30_000 + " B" * 50), (None, texts[59]), (7, texts[7]), *[(59, texts[59])] * 30]
    target = [texts[40], "w3É", None, ""]
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, score string").repartition(5)
    out = target_sampling.draw_towards(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in out.collect()) == expected(docs, target, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_sampling.draw_towards(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert [r["rank"] for r in target_sampling.draw_towards(one, none, percent=100).collect()] == [1]


def test_selection_of_every_rank(spark):
    keys = sorted(((i * 7 % 5, i % 11) for i in range(60)), key=lambda x: (-x[0], x[1]))
    rows = spark.createDataFrame(keys, "score long, doc_id long").repartition(3).cache()
    for k in (1, 2, 29, 59, 60):
        assert target_sampling.select_kth(rows, k, pivots=3) == keys[k - 1]
