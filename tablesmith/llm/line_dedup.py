"""Removal of repeated line runs by a suffix array over line ids.

Every text is a sequence of line ids. The suffix array of all sequences is built by prefix doubling:
starts are ranked by their first line, then by their first 2, 4, 8 ... lines, each time from the pair
of ranks of the two halves. Starts that share their first n lines form one interval of the array.
Within an interval only the earliest copy (by document id, then line) stays; the runs of all later
ones are deleted.

Lines that occur once cannot be part of a repeated run, so they are set aside before the first
doubling, and the same is done with every longer run. Doubling stops as soon as runs are long enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.common import record_batch, utf8
from tablesmith.operators.numbering import global_row_number
from tablesmith.session import materialize, stage_table
from tablesmith.sources.tables import read_table

# Shorter runs, such as headings and greetings, may recur by chance and stay.
LEAST_WORDS = 20


def run_lengths(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line, how many lines from it on, and how many up to it, hold ``least`` words (0: too few)."""
    ends = np.cumsum(words)
    before = ends - words
    ahead = np.searchsorted(ends, before + least) - np.arange(len(words)) + 1
    ahead[before + least > ends[-1]] = 0
    behind = np.arange(len(words)) - np.searchsorted(before, ends - least, side="right") + 2
    behind[ends < least] = 0
    return ahead, behind


def _lines(rows: DataFrame, least: int) -> DataFrame:
    """``doc, line, id`` and the lengths of the shortest runs of enough words that start or end there."""
    schema = pa.schema([("doc", pa.int64()), ("line", pa.int32()), ("id", pa.binary()), ("ahead", pa.int32()), ("behind", pa.int32())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, numbers, ids, aheads, behinds = [], [], [], [], []
            for doc, text in zip(batch.column("doc").to_pylist(), utf8(batch.column("text")), strict=True):
                lines = text.split(b"\n")
                ahead, behind = run_lengths(np.array([len(x.split()) for x in lines]), least)
                docs.append(np.full(len(lines), doc))
                numbers.append(np.arange(len(lines), dtype=np.int32))
                ids += [hashlib.blake2b(x, digest_size=16).digest() for x in lines]
                aheads.append(ahead)
                behinds.append(behind)
            if docs:
                parts = [np.concatenate(x) for x in (docs, numbers, aheads, behinds)]
                yield record_batch(schema, [parts[0], parts[1], ids, parts[2].astype(np.int32), parts[3].astype(np.int32)])

    return rows.mapInArrow(split, "doc long, line int, id binary, ahead int, behind int")


def _ranked(starts: DataFrame, by: list[str], name: str) -> DataFrame:
    """Add the rank of ``by`` among its repeated values; starts that occur once get none."""
    repeated = starts.dropna(subset=by).groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*by)
    return starts.join(global_row_number(repeated, by, name), by, "left")


def repeated_runs(rows: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc, first, end``: runs of lines (end exclusive) of at least ``least_words`` words that also
    occur earlier, by document id and line. ``rows`` has doc (not null) and text."""
    lines = stage_table(_lines(rows, least_words).distinct(), "lines")
    starts = _ranked(lines, ["id"], "rank0").where("rank0 is not null").drop("id")
    starts = materialize(starts)
    longest = starts.agg(F.max(F.greatest("ahead", "behind"))).first()[0] or 0
    level = 0
    while 2 << level <= longest:
        half = Window.partitionBy("doc").orderBy("line").rangeBetween(1 << level, 1 << level)
        paired = starts.withColumn("_next", F.max(f"rank{level}").over(half))
        starts = materialize(_ranked(paired, [f"rank{level}", "_next"], f"rank{level + 1}").drop("_next"))
        level += 1
    ranks = starts.select("doc", "line", F.array(*[f"rank{k}" for k in range(level + 1)]).alias("ranks"))
    forward = starts.where("ahead > 0").select("doc", F.col("line").alias("first"), F.col("ahead").alias("n"))
    backward = starts.where("behind > 0").select("doc", (F.col("line") - F.col("behind") + 1).alias("first"), F.col("behind").alias("n"))
    # A run of n lines is told by the ranks of its first and last 2^k lines, which overlap or meet.
    runs = forward.unionAll(backward).distinct().withColumn("k", F.floor(F.log2("n") + 1e-9).cast("int"))
    runs = runs.withColumn("last", F.col("first") + F.col("n") - F.expr("shiftleft(1, k)"))
    rank = F.element_at("ranks", F.col("k") + 1)
    head = runs.join(ranks.withColumnRenamed("line", "first"), ["doc", "first"]).withColumn("head", rank).drop("ranks")
    told = head.join(ranks.withColumnRenamed("line", "last"), ["doc", "last"]).withColumn("tail", rank).drop("ranks")
    told = told.dropna(subset=["head", "tail"])
    earliest = told.groupBy("n", "head", "tail").agg(F.min(F.struct("doc", "first")).alias("kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    later = told.join(earliest, ["n", "head", "tail"]).where(F.struct("doc", "first") != F.col("kept"))
    # A copy that overlaps the kept one leaves the kept lines alone.
    kept_end = F.when(F.col("kept.doc") == F.col("doc"), F.col("kept.first") + F.col("n")).otherwise(0)
    return later.select("doc", F.greatest("first", kept_end).alias("first"), (F.col("first") + F.col("n")).alias("end")).where("first < end")


def remove_repeated_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``df`` with later copies of repeated line runs deleted from the text, plus
    ``n_lines`` and ``n_removed``.

    A line goes if it lies in a run of at least ``least_words`` words that also occurs earlier, in the
    same document or one with a smaller id; at least one copy of every line stays. Null texts stay null,
    with no lines; rows with a null id stay as they are. A document that consists of copies keeps an
    empty text. Ids should be unique: of equal rows all are treated alike, and rows that share an id but
    not the text lose the lines found for either. Columns named n_lines and n_removed are replaced.
    """
    rows = df.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    # Longer than every column's name, so that no name clashes.
    own = "_" * (1 + max(map(len, df.columns)))
    doc, cuts, kept = f"{own}doc", f"{own}cuts", f"{own}kept"
    found = repeated_runs(rows, least_words).groupBy(F.col("doc").alias(doc)).agg(F.collect_set(F.struct("first", "end")).alias(cuts))
    joined = df.drop("n_lines", "n_removed").join(found, F.col(doc_id) == F.col(doc), "left").drop(doc)
    lines = F.split(F.col(text), "\n", -1)
    cut = lambda at: F.exists(cuts, lambda x: (at >= x["first"]) & (at < x["end"]))
    out = joined.withColumn(kept, F.when(F.col(cuts).isNull(), lines).otherwise(F.filter(lines, lambda _, at: ~cut(at))))
    out = out.withColumn("n_lines", F.when(F.col(text).isNull(), 0).otherwise(F.coalesce(F.size(lines), F.lit(0))))
    out = out.withColumn("n_removed", F.when(F.col(text).isNull(), 0).otherwise(F.col("n_lines") - F.size(kept)))
    return out.withColumn(text, F.array_join(kept, "\n")).drop(kept, cuts)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with later copies of repeated line runs deleted."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
