"""Hash trees of texts against a plain version, and what they tell about edits."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tablesmith.llm import fingerprints


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(text):
    sections = []
    for line in (text or "").split("\n"):
        clauses = [sha(c) for c in re.split(r"(?<=[.,;:!?][ \t\n\x0b\f\r])", line)]
        node = sha("".join(clauses))
        if not sections or node[0] in "0123":
            sections.append([])
        sections[-1].append((node, "".join(c[:8] for c in clauses)))
    nodes = [sha(",".join(n for n, _ in s)) for s in sections]
    body = "/".join(n[:8] + "(" + ",".join(f"{p[:8]}={c}" for p, c in s) + ")" for n, s in zip(nodes, sections, strict=True))
    return sha("/".join(nodes))[:32] + ":" + body


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    lines = [" ".join(rng.choice(["ab", "cé,", "d.", "ef", "g!", "語"]) + str(rng.randint(0, 99)) * rng.randint(0, 1) for _ in range(30)) for _ in range(40)]
    return ["\n".join(lines), "\n".join([*lines[:10], "new line, here.", *lines[10:]]), lines[0], lines[1], lines[0] + " ", "", None, "\n", "\n\n", "a", "a. b", "a.  b", "x" * 50_000, "y. " * 20_000, lines[0]]


def test_fingerprints_equal_a_plain_version(spark, texts):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "i int, text string, fingerprint int")
    found = {r["i"]: r["f"] for r in df.select("i", fingerprints.fingerprint("text").alias("f")).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}
    roots = {}
    for i, t in enumerate(texts):
        roots.setdefault(found[i].split(":")[0], set()).add(t or "")
    assert all(len(same) == 1 for same in roots.values())


def test_likeness_and_changed_paragraphs(spark, texts):
    pairs = [(texts[0], texts[0]), (texts[0], texts[1]), (texts[2], texts[3]), ("a, b, c, d.", "a, b, x, y."), (texts[1], texts[0]), (None, ""), ("p\nq\nr", "p\nz\nr\ny")]
    df = spark.createDataFrame(pairs, "a string, b string").select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    rows = df.select(fingerprints.likeness("a", "b").alias("near"), fingerprints.changed_paragraphs("a", "b").alias("changed"), F.col("a") == F.col("b")).collect()
    near = [r["near"] for r in rows]
    assert near[0] == near[5] == 1 and near[3] == 0.5 and near[2] < 0.5 and 0.9 < near[1] == near[4] < 1
    clauses = fingerprints.clause_hashes("a")
    assert df.where(fingerprints.unpack_hashes(fingerprints.pack_hashes(clauses)) != clauses).count() == 0
    assert [r["changed"] for r in rows] == [[], [11], [1], [1], [], [], [2, 4]]


def test_an_edit_changes_only_its_own_branches(spark, texts):
    df = spark.createDataFrame([(texts[0], texts[1])], "a string, b string")
    a, b = df.select(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).first()
    old, new = (set(x.split(":")[1].split("/")) for x in (a, b))
    assert len(old) > 3 and len(old - new) == 1 and a.split(":")[0] != b.split(":")[0]
    assert spark.createDataFrame([], "text string").select(fingerprints.fingerprint("text")).count() == 0
