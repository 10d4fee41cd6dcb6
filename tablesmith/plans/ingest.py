"""From raw CSV extract files to warehouse tables, and caller-supplied per-row logic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.draws import DEFAULT_SEED
from tablesmith.functions.udfs import apply_rows, apply_values
from tablesmith.operators.numbering import global_row_number
from tablesmith.plans.marketing import ORDINAL, enrich, export_tables, read_extract, write_tables
from tablesmith.plans.marketing_schema import RAW_COLUMNS, RAW_FIELDS, WIDE_TABLE, table_schema
from tablesmith.session import output_path
from tablesmith.sources.csv import reload_csv
from tablesmith.sources.extract_lines import parse_extract_lines
from tablesmith.sources.tables import read_table, table_path
from tablesmith.sources.versioned import read_rows, replace_rows, versions


def ingest_extract_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse extract lines, write parsed rows and quarantined lines, return the parsed table."""
    parsed, quarantine = parse_extract_lines(lines, RAW_FIELDS)
    parsed_path = f"{out_dir.rstrip('/')}/extract_rows"
    parsed.write.mode("overwrite").parquet(parsed_path)
    quarantine.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/extract_quarantine")
    return spark.read.parquet(parsed_path).select("file_name", "line_no", *RAW_COLUMNS)


def csv_extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed 28-column customer rows from the raw extract lines, malformed lines quarantined."""
    return ingest_extract_lines(spark, read_table(spark, folder, "extract_lines"), output_path(spark, folder, "ingest"))


def extract_files_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw extract files, enrich the rows in file and line order and write all eight tables."""
    rows = ingest_extract_lines(spark, read_table(spark, folder, "extract_lines"), output_path(spark, folder, "ingest"))
    ordered = global_row_number(rows, [F.col("file_name"), F.col("line_no")], ORDINAL)
    return export_tables(spark, ordered.select(*RAW_COLUMNS, ORDINAL), output_path(spark, folder, "warehouse_from_files"))


# Extract files that a growing warehouse holds, each with the folder of the batch that brought it.
LOADED_FILES = "file_name string, batch string, n_rows long"


def start_warehouse(spark: SparkSession, raw: DataFrame, out_dir: str) -> None:
    """Export ``raw`` (28 columns plus ``_ordinal``) as the first batch of a warehouse that can grow."""
    n = export_tables(spark, raw, f"{out_dir}/start").first()["row_count"]
    replace_rows(spark.createDataFrame([(None, "start", n)], LOADED_FILES), f"{out_dir}/loaded_files", ["file_name"])


def append_extract_files(spark: SparkSession, lines: DataFrame, out_dir: str, seed: int = DEFAULT_SEED) -> int:
    """Add the extract files among ``lines`` that the warehouse doesn't hold yet; returns the rows added.

    New rows are numbered behind all earlier ones, and their generated keys are permutations of these new
    numbers, so nothing stored changes. A batch writes its part of all eight tables into a folder of its own.
    Listing the batch's files is the one step that makes it part of every table; a run that stops before
    it has added nothing, and the next one starts the batch again.
    """
    ledger = f"{out_dir}/loaded_files"
    loaded = read_rows(spark, ledger, LOADED_FILES)
    lines = lines.join(loaded.select("file_name"), "file_name", "left_anti")
    names = lines.groupBy("file_name").agg(F.lit(0).cast("long").alias("n_rows"))
    if names.isEmpty():
        return 0
    before = loaded.agg(F.sum("n_rows")).first()[0]
    batch = f"batch-{uuid.uuid4().hex}"
    rows = ingest_extract_lines(spark, lines, f"{out_dir}/{batch}")
    ordered = global_row_number(rows, [F.col("file_name"), F.col("line_no")], ORDINAL).withColumn(ORDINAL, F.col(ORDINAL) + before)
    enriched = enrich(ordered.select(*RAW_COLUMNS, ORDINAL), seed)
    write_tables(spark, enriched, f"{out_dir}/{batch}")
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows")).unionByName(names)
    counts = counts.groupBy("file_name").agg(F.sum("n_rows").alias("n_rows"))
    replace_rows(counts.select("file_name", F.lit(batch).alias("batch"), "n_rows"), ledger, ["file_name"])
    return rows.count()


def warehouse_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of the eight tables of a growing warehouse, with the rows of all its batches."""
    batches = read_rows(spark, f"{out_dir}/loaded_files", LOADED_FILES).select("batch").distinct().orderBy("batch").collect()
    return reload_csv(spark, [f"{out_dir}/{r[0]}/{name}" for r in batches], table_schema(name), multi_line=True)


def append_extract_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Add the landed extract files to the tables exported from the extract, and return the wide table."""
    out_dir = output_path(spark, folder, "growing_warehouse")
    if not versions(spark, f"{out_dir}/loaded_files"):
        start_warehouse(spark, read_extract(spark, table_path(folder, "marketing_raw")), out_dir)
    append_extract_files(spark, read_table(spark, folder, "extract_lines"), out_dir)
    return warehouse_table(spark, out_dir, WIDE_TABLE)


def _household_size(row: dict, base: int = 1) -> int:
    return base + (row["Kidhome"] or 0) + (row["Teenhome"] or 0)


def _education_label(value):
    return None if value is None else " ".join(value.split()).title()


def apply_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """Run two caller functions over the extract: one per row (household size from the children
    counts), one per value (a tidied education label)."""
    raw = read_table(spark, folder, "marketing_raw")
    return raw.select(
        "User_ID",
        apply_rows(raw, _household_size, "long", ["Kidhome", "Teenhome"], base=1).alias("household_size"),
        apply_values("Education", _education_label, "string").alias("education_label"),
    )
