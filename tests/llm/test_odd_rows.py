"""Odd tables: nulls, repeated rows, empty and very long texts, clashing column names, no rows at all.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablesmith.llm import decontamination, language_model, line_dedup, near_duplicates, packing, passage_dedup, sharding, target_sampling, toxicity

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
# Names that helper columns could have.
CLASHING = ["doc", "_doc", "first", "end", "n", "n_words", "word", "words", "hash", "content", "block", "held_out", "size", "id", "item_id", "part", "_part", "key",
            "keys", "counts", "line", "lines", "row", "rank0", "_cuts", "_kept", "_grn", "_pos", "_mid", "weight", "sketch"]


def _passage(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


ITEM = _passage(1, 40)
ROWS = [
    (1, _passage(2, 60)), (1, _passage(2, 60)), (2, None), (2, None), (3, ""), (4, " \n\t "), (None, _passage(3, 30)), (None, None),
    (5, _passage(4, 30_000)), (6, "x" * 150_000), (7, _passage(5, 20) + "\n" + ITEM + "\n" + _passage(6, 20)), (8, "\0 é   \U0001f600"),
]

OPERATORS = {
    "line_dedup": lambda docs, items: line_dedup.remove_repeated_lines(docs),
    "sharding": lambda docs, items: sharding.assign_shards(docs, ["doc_id", "text"], 3),
    "language_model": lambda docs, items: language_model.score_texts(docs),
    "packing": lambda docs, items: packing.pack_documents(docs, packing.default_tokenizer()),
    "toxicity": lambda docs, items: docs.select("doc_id", toxicity.scorer(toxicity.train(docs, docs.select("doc_id", F.lit(1).alias("toxic"))))("text").alias("score")),
    "passage_dedup": lambda docs, items: passage_dedup.remove_repeated_passages(docs),
    "near_duplicates": lambda docs, items: near_duplicates.near_duplicate_groups(docs),
    "decontamination": lambda docs, items: decontamination.find_benchmark_passages(docs, items),
    "target_sampling": lambda docs, items: target_sampling.draw_towards(docs, items),
}


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string")


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").select("*", *[F.lit("clash").alias(c) for c in CLASHING])


def _marked(names):
    return [pytest.param(n, marks=needs_tokenizers) if n == "packing" else n for n in names]


@pytest.mark.parametrize("name", _marked(OPERATORS))
def test_no_rows_give_no_rows(odd_docs, items, name):
    assert OPERATORS[name](odd_docs.limit(0), items).collect() == []


@pytest.mark.parametrize("name", _marked(OPERATORS))
def test_odd_rows_have_defined_results(odd_docs, items, name):
    rows = OPERATORS[name](odd_docs, items).collect()
    ids = Counter(r["doc_id"] for r in rows)
    if name == "decontamination":
        assert [(r["doc_id"], r["item_id"]) for r in rows] == [(7, 1)]
    elif name == "packing":  # every document has its end at least
        assert set(ids) == {i for i, _ in ROWS}
        assert sum(r["start"] == 0 for r in rows) == len(ROWS)
    else:
        assert ids == Counter(i for i, _ in ROWS)
    if name == "line_dedup":
        assert all(r["text"] == dict(ROWS[6:])[r["doc_id"]] for r in rows if (r["doc_id"] or 0) > 4)
    if name == "toxicity":
        assert all(0 <= r["score"] <= 1 for r in rows)
    if name == "near_duplicates":
        assert all(r["component_id"] == r["doc_id"] and r["kept"] for r in rows)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents of each sort that a stage drops or changes, among plain ones."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: _passage(100 + i, 80) for i in range(60)}
    texts |= {i: _passage(100 + i, 40) + " vile scum rot " + _passage(500 + i, 10) + " vile scum" for i in range(60, 90)}
    texts[90] = texts[3].replace(" ", "  ", 5) + " end"
    shared = "\n".join(_passage(900 + i, 15) for i in range(5))
    texts[91], texts[92] = _passage(191, 50) + "\n" + shared, shared + "\n" + _passage(192, 50)
    texts[93] = _passage(193, 30) + " " + ITEM + " " + _passage(194, 30)
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 90)) for i in texts if i % 3], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, texts


@pytest.mark.parametrize("stage, gone", [("toxicity", set(range(60, 90))), ("line dedup", set()), ("near duplicates", {90}), ("benchmark decontamination", {93})])
def test_a_stage_drops_what_it_should_and_nothing_else(spark, corpus, stage, gone):
    folder, docs, texts = corpus
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.columns == docs.columns
    found = {r["doc_id"]: r for r in out.collect()}
    assert set(texts) - set(found) == gone
    if stage == "line dedup":
        assert found[92]["text"].strip() == texts[92].rsplit("\n", 1)[1]
    assert all(r["n_chars"] == len(r["text"]) and (r["text"] == texts[i] or (stage, i) == ("line dedup", 92)) for i, r in found.items())


@needs_tokenizers
def test_packing_stage_and_whole_pipeline(spark, corpus):
    folder, docs, texts = corpus
    assert {r["doc_id"] for r in dict(corpus_pipeline.STAGES)["packing"](spark, docs, folder).collect()} == set(texts)
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == set(texts) - {*range(60, 91), 93}
