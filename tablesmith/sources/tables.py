"""Landed tables: one Parquet table per name inside a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LANDED_TABLES = (
    "marketing_raw",
    "extract_lines",
    "purchase_events",
    "web_visits",
    "campaign_contacts",
    "complaints",
    "profile_updates",
    "campaigns",
    "country_codes",
)

# Declared schemas of the tables that are also read as streams.
STREAM_SCHEMAS = {
    "purchase_events": "event_id long, User_ID long, event_type string, channel string, category string, quantity int, "
                       "amount double, is_deal boolean, event_ts timestamp_ntz, ingest_ts timestamp_ntz",
    "web_visits": "visit_id long, User_ID long, source_channel string, campaign_no int, landing_url string, duration_s int, "
                  "visit_ts timestamp_ntz, ingest_ts timestamp_ntz",
    "campaign_contacts": "contact_id long, User_ID long, campaign_no int, channel string, sent_ts timestamp_ntz, "
                         "responded_ts timestamp_ntz, accepted boolean",
    "profile_updates": "update_id long, User_ID long, op string, changed_ts timestamp_ntz, Income double, Marital_Status string, "
                       "Kidhome long, Teenhome long, Country string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table; column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def require_columns(available: Sequence[str], required: Sequence[str], what: str) -> None:
    """Fail when a required column is missing (names compared case-sensitively)."""
    present = set(available)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def read_declared(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    """Read Parquet with a declared schema, binding columns by name and failing on missing ones.

    A declared schema alone would silently fill a missing column with nulls, so the file's own
    column names (footer metadata only) are checked first.
    """
    require_columns(spark.read.parquet(path).columns, schema.fieldNames(), what)
    return spark.read.schema(schema).parquet(path)


def landed_since(spark: SparkSession, path: str, mark: int | None) -> tuple[DataFrame, int | None]:
    """Rows of the files that landed since ``mark``, and the mark of the newest file.

    A mark is a file's modification time in microseconds. Files as old as the mark come again, because
    others may have landed in the same moment; callers must be able to take a row twice.
    """
    rows = spark.read.parquet(path)
    landed = F.unix_micros("_metadata.file_modification_time")
    newest = rows.agg(F.max(landed)).first()[0]
    return (rows if mark is None else rows.where(landed >= mark)), mark if newest is None else newest
