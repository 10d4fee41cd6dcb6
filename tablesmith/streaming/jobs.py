"""Structured Streaming jobs over landed event feeds.

Every job reads a stream (any micro-batch size), keeps its progress and state in a checkpoint
folder, and writes its table so that a stop and restart neither loses nor repeats rows:

* append tables use the file sink, which commits each batch exactly once through its log;
* keyed tables (hourly sales, customer spend, campaign counts, sessions, customers) get each batch's rows
  as one committed version, written beside the rows they replace;
* the late-event diversion writes each batch into its own ``batch_id`` partition with dynamic
  partition overwrite, so a replay replaces that batch's files instead of adding to them.

Deduplication by id keeps every id in the state store because redeliveries may arrive arbitrarily
late; on large feeds use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablesmith.functions.columns import micros_between, seconds_between_floor
from tablesmith.plans import visits as visit_plans
from tablesmith.plans.profiles import merged_customers, update_summary
from tablesmith.session import stage_table
from tablesmith.sources.versioned import read_rows, replace_rows

LATE_AFTER_SECONDS = 3600

# Columns of the tables that the jobs write.
LATE_EVENTS = "event_id long, User_ID long, event_ts timestamp_ntz, ingest_ts timestamp_ntz, lag_seconds long, batch_id long"
HOURLY_SALES = "window_start timestamp_ntz, channel string, n_events long, net_amount double"
CUSTOMER_SPEND = "User_ID long, n_events long, net_amount double, last_event_ts timestamp_ntz"
CAMPAIGN_COUNTS = "campaign_no int, n_contacts long, n_responded long, n_accepted long"
SESSIONS = "User_ID long, session_start timestamp_ntz, session_end timestamp_ntz, n_visits long, first_channel string"
CUSTOMERS = "User_ID long, Income double, Marital_Status string, Kidhome long, Teenhome long, Country string, last_update_id long"


def read_stream(spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A Parquet folder as a stream with a declared schema, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false").parquet(path))


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _update(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], int]:
    return lambda batch, batch_id: replace_rows(batch, path, keys, restart=batch_id == 0)


def land_purchase_events(events: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new event_id once to the event table, all columns unchanged."""
    unique = events.dropDuplicates(["event_id"])
    return _start(unique.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint, available_now)


def hourly_sales(events: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Net sales per (event-time hour, channel); late events update their hour whenever they land."""
    unique = events.dropDuplicates(["event_id"])
    agg = unique.groupBy(F.window("event_ts", "1 hour"), "channel").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("amount").alias("net_amount"))
    out = agg.select(F.col("window.start").alias("window_start"), "channel", "n_events", "net_amount")
    return _start(out.writeStream.outputMode("update").foreachBatch(_update(table, ["window_start", "channel"])), checkpoint, available_now)


def divert_late_events(events: DataFrame, main_table: str, late_table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Write on-time events to the main table and events landing over an hour late to quarantine."""
    unique = events.dropDuplicates(["event_id"])
    late = micros_between("event_ts", "ingest_ts") > F.lit(LATE_AFTER_SECONDS * 1_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_late", late).withColumn("batch_id", F.lit(batch_id)).persist()
        opts = {"partitionOverwriteMode": "dynamic"}
        (tagged.where(~F.col("_late")).drop("_late").write.mode("overwrite").options(**opts)
         .partitionBy("batch_id").parquet(main_table))
        (tagged.where(F.col("_late")).select(
            "event_id", "User_ID", "event_ts", "ingest_ts",
            seconds_between_floor("event_ts", "ingest_ts").cast("long").alias("lag_seconds"), "batch_id")
         .write.mode("overwrite").options(**opts).partitionBy("batch_id").parquet(late_table))
        tagged.unpersist()

    return _start(unique.writeStream.foreachBatch(write), checkpoint, available_now)


def customer_spend_state(events: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running event count, net spend and latest event time per customer (redeliveries once)."""
    unique = events.dropDuplicates(["event_id"])
    agg = unique.groupBy("User_ID").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("amount").alias("net_amount"), F.max("event_ts").alias("last_event_ts"))
    return _start(agg.writeStream.outputMode("update").foreachBatch(_update(table, ["User_ID"])), checkpoint, available_now)


def visit_sessions(visits: DataFrame, table: str, seen_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Browsing sessions of identified visitors; late visits merge or extend sessions as they land.

    The visits seen so far are kept in ``seen_table``. A batch builds the sessions of its own visitors
    again, from all their visits, and leaves those of others alone.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        known = visit_plans.unique_visits(batch.where(F.col("User_ID").isNotNull())).select(
            "User_ID", "visit_id", "visit_ts", "source_channel").persist()
        replace_rows(known, seen_table, ["User_ID", "visit_id"], restart=batch_id == 0)
        seen = read_rows(known.sparkSession, seen_table, known.schema, only=known.select("User_ID").distinct())
        replace_rows(visit_plans.visit_sessions(seen), table, ["User_ID"], restart=batch_id == 0)
        known.unpersist()

    return _start(visits.writeStream.foreachBatch(write), checkpoint, available_now)


def campaign_response_counts(contacts: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running contacts, responses and acceptances per campaign."""
    agg = contacts.groupBy(F.col("campaign_no").cast("int").alias("campaign_no")).agg(
        F.count(F.lit(1)).alias("n_contacts"), F.count("responded_ts").alias("n_responded"),
        F.sum(F.when(F.col("accepted"), 1).otherwise(0)).cast("long").alias("n_accepted"))
    return _start(agg.writeStream.outputMode("update").foreachBatch(_update(table, ["campaign_no"])), checkpoint, available_now)


def profile_upserts(updates: DataFrame, base: DataFrame, table: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the customer table equal to the starting customers merged with every update seen so far.

    The stream maintains an order-aware summary per customer (latest event, latest delete, latest
    non-null value per attribute), so an update arriving after a later one never overwrites it.
    """
    summary = update_summary(updates)
    # The starting customers are computed once, not again for every micro-batch.
    base = stage_table(base, "starting-customers")

    def write(batch: DataFrame, batch_id: int) -> None:
        merged = merged_customers(base, batch, "right" if batch_id else "full_outer")
        replace_rows(merged, table, ["User_ID"], restart=batch_id == 0, live="present")

    return _start(summary.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)
