"""Profiles of each day's newly landed rows, kept so that old rows are never read again.

A profile counts rows and nulls of every column, and keeps a sketch of its distinct values. All three can
be added up, so they are stored per file and ingest date, and figures over any deliveries come from the
stored rows alone. A later run reads only the files that it has no profile of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from tablesmith.session import output_path
from tablesmith.sources.tables import table_path
from tablesmith.sources.versioned import read_rows, replace_rows

LANDING_TABLES = ("purchase_events", "web_visits")

# 2**14 registers estimate distinct counts to 0.8% (standard error); small counts are exact or nearly so.
SKETCH_BITS = 14

FILE_PROFILES = "file string, ingest_date date, column_name string, n_rows long, n_nulls long, sketch binary"


def _file_version() -> Column:
    """Names a file together with its size and time of change: a file written anew counts as another one."""
    return F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))


def _sketched(field: StructField) -> Column:
    """A column as a value that sketches take and that differs exactly where the column does."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, IntegralType):
        return value.cast("long")
    if isinstance(field.dataType, StringType):
        return F.concat(F.lit("="), value)  # sketches pass over empty texts
    if field.dataType.typeName() in ("double", "float"):
        return (value + F.lit(0.0)).cast("string")  # both zeros are one value
    return value.cast("string")


def profile_new_files(spark: SparkSession, path: str, store: str) -> int:
    """Add the profiles of the files at ``path`` that ``store`` lacks; returns the number of files read.

    All of a run's profiles are committed in one step, so a run that stops earlier is simply repeated.
    """
    # Listing files in this format reads none of them.
    listed = spark.read.format("binaryFile").load(path).select(_file_version().alias("file"), F.col("_metadata.file_path").alias("path"))
    known = read_rows(spark, store, FILE_PROFILES).select("file").distinct()
    new = [r["path"] for r in listed.join(known, "file", "left_anti").select("path").collect()]
    if not new:
        return 0
    rows = spark.read.parquet(path)
    fields = rows.schema.fields
    day = F.to_date("ingest_ts").alias("ingest_date")
    rows = rows.where(F.col("_metadata.file_path").isin(new)).select(_file_version().alias("file"), day, *[_sketched(f).alias(f"_{i}") for i, f in enumerate(fields)])
    figures = rows.groupBy("file", "ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.struct((F.count(F.lit(1)) - F.count(f"_{i}")).alias("n_nulls"), F.hll_sketch_agg(f"_{i}", SKETCH_BITS).alias("sketch")).alias(f"c{i}") for i in range(len(fields))],
    )
    columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}.n_nulls"), F.col(f"c{i}.sketch")) for i, f in enumerate(fields)])
    replace_rows(figures.select("file", "ingest_date", "n_rows", F.inline(columns)).select("file", "ingest_date", "column_name", "n_rows", "n_nulls", "sketch"),
                 store, ["file", "ingest_date", "column_name"])
    return len(new)


def deliveries(spark: SparkSession, path: str, store: str) -> DataFrame:
    """One row per ingest date and column of the table at ``path``, from stored profiles only.

    Files that were removed or written anew since don't count any more. Rows without an ingest time
    form a delivery of their own, before all others.
    """
    present = spark.read.format("binaryFile").load(path).select(_file_version().alias("file"))
    stored = read_rows(spark, store, FILE_PROFILES).join(present, "file", "left_semi")
    daily = stored.groupBy("ingest_date", "column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_nulls").alias("n_nulls"), F.hll_union_agg("sketch").alias("sketch"))
    # One row per day in each of these windows.
    so_far = Window.partitionBy("column_name").orderBy(F.col("ingest_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "ingest_date", "column_name", "n_rows", "n_nulls",
        F.sum("n_rows").over(so_far).alias("n_rows_to_date"), F.sum("n_nulls").over(so_far).alias("n_nulls_to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("approx_distinct_to_date"),
    )


def daily_landing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's landed purchases and visits column by column, and everything landed up to that day."""
    out = None
    for name in LANDING_TABLES:
        path, store = table_path(folder, name), output_path(spark, folder, "landing_profiles", name)
        profile_new_files(spark, path, store)
        table = deliveries(spark, path, store).select(F.lit(name).alias("table_name"), "*")
        out = table if out is None else out.unionByName(table)
    return out
