"""Customer deletions carried into every table that holds customer ids."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.session import output_path, stage_table
from tablesmith.sources.tables import read_table
from tablesmith.sources.versioned import read_rows, replace_rows

TABLES = ("marketing_raw", "purchase_events", "web_visits", "campaign_contacts", "complaints", "profile_updates")
FEED = "profile_updates"
PUBLISHED = "table_name string, path string, n_rows long, n_erased long, n_customers long"

# Bits of one stored bitmap, bits kept per id, and the most bitmaps that are sent to every task (4 KB each).
_BITMAP_BITS = 32_768
_BITS_PER_ID = 16
_MOST_BITMAPS = 8_192


def deleted_customers(updates: DataFrame) -> DataFrame:
    """Customers whose last update, by time and then id, is a delete."""
    last = updates.groupBy("User_ID").agg(F.max_by("op", F.struct("changed_ts", "update_id")).alias("op"))
    return last.where(F.col("op") == "delete").select("User_ID")


def possible_matches(df: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Add ``_maybe``: false where ``User_ID`` is surely not among ``ids``, without a shuffle.

    Each id sets one bit at a hashed place of a few small bitmaps, which are broadcast: at most 32 MB for
    any number of ids. With very many ids more rows are marked that don't match.
    """
    n = min(_MOST_BITMAPS, max(1, -(-n_ids * _BITS_PER_ID // _BITMAP_BITS)))
    place = F.pmod(F.xxhash64("User_ID"), F.lit(n * _BITMAP_BITS))
    marked = ids.select(place.alias("place")).withColumn("_part", F.floor(F.col("place") / _BITMAP_BITS))
    bits = marked.groupBy("_part").agg(F.bitmap_construct_agg(F.col("place") % _BITMAP_BITS).alias("_bits"))
    placed = df.withColumn("_place", place).withColumn("_part", F.floor(F.col("_place") / _BITMAP_BITS))
    joined = placed.join(F.broadcast(bits), "_part", "left")
    byte = F.conv(F.hex(F.expr(f"substring(_bits, int(_place % {_BITMAP_BITS} div 8) + 1, 1)")), 16, 10).cast("int")
    found = joined.withColumn("_byte", byte).withColumn("_maybe", F.coalesce(F.expr("getbit(_byte, int(_place % 8)) = 1"), F.lit(False)))
    return found.select(*df.columns, "_maybe")


def erase_customers(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write ``tables`` without the customers deleted in the change feed, and publish all of them at once.

    Of the feed itself the deletes stay, so that later runs still know them. Rows that cannot belong to a
    deleted customer are copied without a shuffle; only the few others are compared exactly. Readers find
    the newest complete set through :func:`cleaned_table`. Returns one row per table with its rows before,
    the rows removed and their customers.
    """
    ids = stage_table(deleted_customers(tables[FEED]), "deleted-customers")
    n_ids, run = ids.count(), f"{out_dir}/run-{uuid.uuid4().hex}"
    report = []
    for name, df in tables.items():
        kept_mark: Column = F.col("op") == "delete" if name == FEED else F.lit(False)
        marked = possible_matches(df, ids, n_ids)
        suspects = marked.where(F.col("_maybe") & ~kept_mark).drop("_maybe")
        clean = marked.where(~F.col("_maybe") | kept_mark).drop("_maybe").unionByName(suspects.join(ids, "User_ID", "left_anti").select(df.columns))
        clean.write.parquet(f"{run}/{name}")
        erased = suspects.join(ids, "User_ID", "left_semi").agg(F.count(F.lit(1)), F.count_distinct("User_ID")).first()
        report.append((name, f"{run}/{name}", df.count(), *erased))
    replace_rows(spark.createDataFrame(report, PUBLISHED), f"{out_dir}/published", ["table_name"])
    return read_rows(spark, f"{out_dir}/published", PUBLISHED).drop("path")


def cleaned_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table as the last complete run of :func:`erase_customers` left it."""
    row = read_rows(spark, f"{out_dir}/published", PUBLISHED).where(F.col("table_name") == name).first()
    return spark.read.parquet(row["path"])


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Remove deleted customers from the extract and every activity table; the landed tables stay as they are."""
    return erase_customers(spark, {name: read_table(spark, folder, name) for name in TABLES}, output_path(spark, folder, "erased"))


ERASE_DELETED_CUSTOMERS_SQL = "WITH gone AS (SELECT User_ID FROM profile_updates GROUP BY User_ID HAVING arg_max(op, (changed_ts, update_id)) = 'delete')\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE {erased}) AS n_erased, count(DISTINCT User_ID) FILTER (WHERE {erased}) AS n_customers FROM {name}"
    for name in TABLES for erased in ["User_ID IN (FROM gone)" + (" AND op <> 'delete'" if name == FEED else "")])
