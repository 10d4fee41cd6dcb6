"""Prepares a training corpus from landed documents.

Toxic documents go, then later copies of repeated line runs, near copies of documents and documents
with benchmark passages; what is left is tokenised and packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from tablesmith.session import stage_table
from tablesmith.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    models = toxicity.train(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.scorer(models)("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those with no other text go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and all others."""
    copies = near_duplicates.near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 2048 token ids."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), "corpus")
    return docs
