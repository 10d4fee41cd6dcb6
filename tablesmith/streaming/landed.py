"""The streaming jobs run over landed tables: each consumes all that has landed, then returns its table.

A run starts with a checkpoint and tables of its own in the shared scratch folder. To keep a job
running over new files, call it in :mod:`tablesmith.streaming.jobs` with lasting folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.plans.profiles import customer_attributes
from tablesmith.session import scratch_path
from tablesmith.sources.tables import STREAM_SCHEMAS, table_path
from tablesmith.sources.versioned import read_rows
from tablesmith.streaming import jobs


def landed_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table as a stream, be it one file or a folder of part files.

    A stream cannot name a single file, but a pattern that matches it.
    """
    return jobs.read_stream(spark, table_path(folder, name)[:-1] + "[t]", STREAM_SCHEMAS[name])


def stream_purchase_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The event table after landing every purchase event once."""
    run = scratch_path(spark, "purchase-ingest")
    jobs.land_purchase_events(landed_stream(spark, folder, "purchase_events"), f"{run}/events", f"{run}/progress").awaitTermination()
    return spark.read.schema(STREAM_SCHEMAS["purchase_events"]).parquet(f"{run}/events")


def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per hour and channel, late events included."""
    run = scratch_path(spark, "hourly-sales")
    jobs.hourly_sales(landed_stream(spark, folder, "purchase_events"), f"{run}/hourly", f"{run}/progress").awaitTermination()
    return read_rows(spark, f"{run}/hourly", jobs.HOURLY_SALES)


def stream_late_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase events that landed over an hour after they happened."""
    run = scratch_path(spark, "late-events")
    events = landed_stream(spark, folder, "purchase_events")
    jobs.divert_late_events(events, f"{run}/on_time", f"{run}/late", f"{run}/progress").awaitTermination()
    return spark.read.schema(jobs.LATE_EVENTS).parquet(f"{run}/late").drop("batch_id")


def stream_visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Browsing sessions of identified visitors."""
    run = scratch_path(spark, "visit-sessions")
    visits = landed_stream(spark, folder, "web_visits")
    jobs.visit_sessions(visits, f"{run}/sessions", f"{run}/seen", f"{run}/progress").awaitTermination()
    return read_rows(spark, f"{run}/sessions", jobs.SESSIONS)


def stream_campaign_response_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts, responses and acceptances per campaign."""
    run = scratch_path(spark, "campaign-counts")
    contacts = landed_stream(spark, folder, "campaign_contacts")
    jobs.campaign_response_counts(contacts, f"{run}/counts", f"{run}/progress").awaitTermination()
    return read_rows(spark, f"{run}/counts", jobs.CAMPAIGN_COUNTS)


def stream_customer_spend_state(spark: SparkSession, folder: str) -> DataFrame:
    """Events, net spend and latest event time per customer."""
    run = scratch_path(spark, "customer-spend")
    jobs.customer_spend_state(landed_stream(spark, folder, "purchase_events"), f"{run}/spend", f"{run}/progress").awaitTermination()
    return read_rows(spark, f"{run}/spend", jobs.CUSTOMER_SPEND)


def stream_profile_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after merging the whole change feed into it."""
    run = scratch_path(spark, "profile-upserts")
    updates = landed_stream(spark, folder, "profile_updates")
    jobs.profile_upserts(updates, customer_attributes(spark, folder), f"{run}/customers", f"{run}/progress").awaitTermination()
    return read_rows(spark, f"{run}/customers", jobs.CUSTOMERS)


# Reference SQL: after the whole table is consumed each stream equals a batch statement.

STREAM_HOURLY_SALES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, channel, count(*) AS n_events, sum(amount) AS net_amount
FROM (SELECT DISTINCT * FROM purchase_events) GROUP BY 1, 2
"""

STREAM_LATE_EVENT_QUARANTINE_SQL = """
SELECT event_id, User_ID, event_ts, ingest_ts, CAST(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT DISTINCT * FROM purchase_events) WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000
"""

STREAM_CAMPAIGN_RESPONSE_COUNTS_SQL = """
SELECT campaign_no, count(*) AS n_contacts, count(responded_ts) AS n_responded,
       CAST(sum(CASE WHEN accepted THEN 1 ELSE 0 END) AS BIGINT) AS n_accepted
FROM campaign_contacts GROUP BY campaign_no
"""

STREAM_CUSTOMER_SPEND_STATE_SQL = """
SELECT User_ID, count(*) AS n_events, sum(amount) AS net_amount, max(event_ts) AS last_event_ts
FROM (SELECT DISTINCT * FROM purchase_events) GROUP BY User_ID
"""
