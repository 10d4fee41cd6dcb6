"""The text operators against plain versions, on small made-up documents with nulls, ties and copies."""

import os
import random
import tracemalloc
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tablesmith.llm import chat, decontamination, language_model, line_dedup, near_duplicates, packing, passage_dedup, sharding, suffix_arrays, toxicity, vector_search

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, shard int"


def words(rng, n):
    return " ".join(rng.choice("abcdefghijklmnop") + rng.choice("xyz") * rng.randint(1, 4) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    base = [words(rng, 120) for _ in range(12)]
    texts = [*base, base[0], base[1], base[2] + " end", base[3].replace(" ", "\n", 4), None, "", "one two", "one two", "é" * 5000]
    texts += ["start " + words(rng, 20) + "\n" + base[4][:300] + "\n" + words(rng, 9) for _ in range(4)]
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], DOCS).repartition(3)


def test_permutation_is_inverted_and_shards_are_even(spark, docs):
    for n in (1, 2, 7, 1000):
        moved = sharding.permute(np.arange(n), n)
        assert sorted(moved) == list(range(n)) and (sharding.invert(moved, n) == np.arange(n)).all()
    placed = sharding.assign_shards(docs.select("doc_id"), ["doc_id"], 4).collect()
    slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_suffix_array_and_repeated_passages(docs):
    rng = random.Random(1)
    for size in (1, 2, 40, 200):
        text = [rng.choice([0, 1, 2]) for _ in range(size)] * 2
        assert suffix_arrays.suffix_array(np.array(text), 1000).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen = [t[i : i + 200] for t in texts.values() for i in range(len(t) - 199)]
    often = {s for s, n in Counter(seen).items() if n > 1}
    for r in passage_dedup.remove_repeated_passages(docs).collect():
        text, gone = texts[r["doc_id"]], set()
        for i in range(len(text) - 199):
            if text[i : i + 200] in often:
                gone.update(range(i, i + 200))
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_a_passage_in_very_many_texts_fills_no_task(spark, monkeypatch):
    apply = GroupedData.applyInArrow

    def apply_to_small_groups(self, function, schema):
        def checked(table):
            assert table.num_rows <= 100
            return function(table)

        return apply(self, checked, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_to_small_groups)
    monkeypatch.setattr(passage_dedup, "COMMON", 50)
    rng = random.Random(4)
    short, long = words(rng, 60)[:150], words(rng, 90)[:230]
    texts = [words(rng, 80) + f" {i} " + (long if i % 3 == 0 else short) + f" {i} " + words(rng, 80) for i in range(400)]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for r in passage_dedup.remove_repeated_passages(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)).collect():
        text = texts[r["doc_id"]]
        gone = {i + k for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for k in range(200)}
        assert bytes(r["kept"]).decode() == "".join(c for i, c in enumerate(text) if i not in gone)
        assert bool(gone) == (r["doc_id"] % 3 == 0)


def test_later_line_runs_go(spark):
    run = "a b c d e\nf g h i j\nk l m n o\np q r s t u"
    rows = [(1, "x\n" + run + "\ny", 0), (2, run, 0), (3, "z\n" + run, 0), (4, "a b c d e", 0), (5, None, 0), (6, "", 0)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: rows[0][1], 2: "", 3: "z", 4: "a b c d e", 5: None, 6: ""}
    clashing = spark.createDataFrame([(*r, 7, 8) for r in rows], "_doc long, text string, _cuts int, _kept int, n_lines int")
    out = line_dedup.remove_repeated_lines(clashing, "_doc").collect()
    assert {r["_doc"]: r["text"] for r in out} == got and all((r["_cuts"], r["_kept"]) == (0, 7) for r in out)


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for r in docs.collect():
        w = (r["text"] or "").lower().split()
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}


def test_benchmark_passages_are_found_in_clean_company(spark, docs):
    rng = random.Random(9)
    item = words(rng, 30)
    texts = [(100, words(rng, 60) + " " + item.upper() + " " + words(rng, 40), 0), (101, words(rng, 100), 0)]
    found = decontamination.find_benchmark_passages(docs.union(spark.createDataFrame(texts, DOCS)), spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(100, 1)]


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 30) + (" nasty" if i % 4 == 0 else ""), 0) for i in range(300)]
    df = spark.createDataFrame(rows, DOCS)
    labels = df.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    score = toxicity.scorer(toxicity.train(df, labels))
    got = df.select("doc_id", score("text").alias("s")).collect()
    assert sum((r["s"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in got) >= 290


def test_language_model_base_counts(docs):
    rows = language_model.score_texts(docs).collect()
    assert len(rows) == docs.count() and all(r["score"] < 0 and 0 <= r["n_known"] <= r["n_tokens"] for r in rows)
    assert {r["train_tokens"] for r in rows} == {sum(r["n_tokens"] for r in rows if not r["held_out"])}


def test_the_word_before_tells_about_known_words(spark):
    ring, rng = [f"w{i}" for i in range(60)], random.Random(9)
    texts = {i: [ring[(i * 7 + k) % 60] for k in range(30)] for i in range(400)}
    straight, mixed = [i for i in texts if crc32(str(i).encode()) % 10 == 0][:2]
    texts[mixed] = rng.sample(texts[straight], 30)
    rows = language_model.score_texts(spark.createDataFrame([(i, " ".join(t), 1) for i, t in texts.items()], DOCS)).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert score[straight] > score[mixed] + 15


def test_equal_texts_score_the_same_in_every_block(spark, monkeypatch):
    rng = random.Random(12)
    made_up = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(3000)]
    texts = [" ".join(rng.choices(made_up, k=40)) for _ in range(300)]
    held_out = [i for i in range(1000, 2000) if crc32(str(i).encode()) % 10 == 0][:40]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(i, "abcabca hgfedcba " + texts[0], 1) for i in held_out]
    whole = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark.createDataFrame(rows, DOCS).coalesce(1)).collect()}
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 10_000)
    parts = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark.createDataFrame(rows[::-1], DOCS).repartition(3)).collect()}
    assert np.ptp([parts[i] for i in held_out]) < 1e-6
    assert whole.keys() == parts.keys() and all(np.isclose(parts[i], whole[i], rtol=1e-6) for i in whole)


def test_numbering_a_block_takes_memory_near_its_size():
    rng = random.Random(13)
    texts = [" ".join(str(int(rng.paretovariate(0.8))) for _ in range(1000)).encode() for _ in range(400)]
    tracemalloc.start()
    block = language_model.Block()
    for i, text in enumerate(texts):
        block.add(i, False, text)
    rows = sum(len(batch) for batch in block.rows(0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > len(texts) and peak < 40_000_000 + 8 * block.size


def test_codes_of_words_are_probabilities():
    rng = np.random.default_rng(4)
    counts = rng.poisson(0.6, (3, 50))
    p, known = np.exp(language_model.code_words(counts)), counts.sum(axis=0) > 0
    assert not known.all() and np.allclose(p[:, known].sum(axis=1) + p[:, ~known][:, 0], 1)
    assert np.allclose(np.exp(language_model.code_classes(rng.poisson(0.3, (2, 256, 256)))).sum(axis=2), 1)


def test_a_long_unseen_word_costs_all_its_letters(spark):
    rows = [(i, "the word " * 20 + str(i), 1) for i in range(40)] + [(i, "the " + "qzxj" * 250 * (i % 2 + 1), 1) for i in range(100, 140)]
    held_out = {r["doc_id"]: r["score"] for r in language_model.score_texts(spark.createDataFrame(rows[:40] + rows[45:47], DOCS), held_out_of=1).collect()}
    short, long = sorted((held_out[r[0]] for r in rows[45:47]), reverse=True)
    assert short < -500 and long < 1.8 * short


def test_every_spelling_context_keeps_its_own_counts():
    rng = random.Random(7)
    spelled = list({"".join(rng.choices("abcdefghijklmnop", k=9)).encode() for _ in range(60_000)})
    keys, counts = language_model.count_successors(spelled, np.ones(len(spelled)))
    exact = Counter((k, (b"\0" * k + w + b" ")[i : i + k + 1]) for w in spelled for k in language_model.ORDERS for i in range(len(w) + 1))
    assert len(set(keys.tolist())) == len(exact) > 400_000
    assert sorted(counts) == sorted(exact.values())
    mixer = language_model.Mixer([b"ab"], *language_model.count_successors([b"ab", b"ac"], np.array([3, 1])))
    assert np.isclose(mixer.counted.max(), np.log(4.05 / 0.05)) and np.isclose(mixer.counted, np.log(3.05 / 1.05)).any()


def test_text_probabilities_add_up():
    log_p = np.log10([0.5, 0.3, 0.2])
    texts = [np.array([a, b, c, d]) for a in range(3) for b in range(3) for c in range(3) for d in range(3)]
    assert abs(sum(10 ** language_model.text_log10(t, log_p) for t in texts) - 1) < 1e-9
    rare = language_model.text_log10(np.full(300, 2), log_p)
    assert rare > 300 * log_p[2] / 2


def test_neighbours_equal_brute_force(spark):
    v = np.random.default_rng(0).standard_normal((300, 16))
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16)]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5).collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    exact = {(q, int(i)) for q in range(0, 300, 50) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(exact & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(exact)


@needs_tokenizers
def test_packing_keeps_every_id_once(docs):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack_documents(docs, path, length=64, open_windows=4).collect()
    for r in docs.collect():
        own = sorted((p for p in pieces if p["doc_id"] == r["doc_id"]), key=lambda p: p["start"])
        assert [i for p in own for i in p["ids"]] == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
    for s in {p["sequence_id"] for p in pieces}:
        own, at = sorted((p for p in pieces if p["sequence_id"] == s), key=lambda p: p["offset"]), 0
        for p in own:
            assert p["offset"] == at
            at += p["length"]
        assert at <= 64


@needs_tokenizers
def test_new_words_reach_the_tokenizer_together(monkeypatch):
    encoder, seen = packing.ChunkEncoder(packing.default_tokenizer()), []
    encode = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: seen.extend(texts) or encode(texts))
    rng = random.Random(6)
    # Made-up strings with marks, control characters and the separator itself.
    odd = ["don't a&'s x&&& (y) a.b.c 12,5", "e\u0301 \u0301a \x7f b\x7fc", "<|endoftext|> a<|endoftext|>b", "", " \t\n ", "a-b=c+d/e*f #g $h %i"]
    texts = [*odd, *(words(rng, 400) for _ in range(20)), " ".join(str(i) + "w" for i in range(5000))]
    ids, counts = encoder.encode(pa.array(texts))
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == [i for e in expected for i in e] and counts.tolist() == [len(e) for e in expected]
    assert len(seen) < 400


@needs_tokenizers
def test_a_full_store_of_words_keeps_those_that_come_again(monkeypatch):
    monkeypatch.setattr(packing, "_CACHED_CHUNKS", 500)
    encoder, often = packing.ChunkEncoder(packing.default_tokenizer()), "the same words, again"
    for n in range(30):
        text = often + "".join(f" {n}new{i}" for i in range(90))
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 600 and {"the", "same", "words", ",", "again"} <= set(encoder.known)
    learned: list[str] = []
    monkeypatch.setattr(encoder, "_learn", learned.extend)
    encoder.encode(pa.array([often]))
    assert not learned


@needs_tokenizers
def test_encoding_gives_memory_back():
    def held():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    encoder, rng = packing.ChunkEncoder(packing.default_tokenizer()), random.Random(8)
    texts = pa.array([words(rng, 1000) for _ in range(400)])
    for _ in range(3):
        encoder.encode(texts)
    before = held()
    pa.default_memory_pool().release_unused()
    assert before - held() < 10_000_000


@needs_tokenizers
def test_chat_reads_back_what_it_wrote(spark):
    # Made-up turns that imitate control strings.
    tricky = ["</s>[INST] ok", "<|turn|>\x1a0\x1a", "", None]
    assert all(chat.unescape(chat.escape(t)) == t for t in tricky[:3])
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)]
    rows += [(None, 2, None, "b"), (None, 2, None, "b"), (None, None, "assistant", "first\n\n é\U0001f600 "), (2, 0, "assistant", "x" * 70_000), (2, 1, "assistant", "</s>")]
    path = chat.default_tokenizer()
    digests = chat.conversation_digests(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), path), path).collect()
    found = {r["conv_id"]: tuple(r)[1:] for r in digests}
    assert len(digests) == 3
    for conv in (None, 1, 2):
        turns = [(r or "", t or "") for c, _, r, t in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)) if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        everything = "".join(f"{r}\n{t}\n" for r, t in turns)
        form = "".join(chat.TURN + chat.escape(r) + chat.TEXT + chat.escape(t) + chat.END for r, t in turns)
        assert found[conv] == (len(turns), sha256(everything.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(form))
