"""Streaming jobs that are stopped, restarted and made to repeat a batch end equal to one batch run."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tablesmith.plans import profiles, sales, visits
from tablesmith.sources.tables import STREAM_SCHEMAS, read_table
from tablesmith.sources.versioned import read_rows
from tablesmith.streaming import jobs, landed

CASES = {
    "ingest": ("purchase_events", sales.DEDUPE_PURCHASE_EVENTS_SQL,
               lambda s, d, c, base: jobs.land_purchase_events(s, f"{d}/out", c),
               lambda spark, d: spark.read.schema(STREAM_SCHEMAS["purchase_events"]).parquet(f"{d}/out")),
    "hourly": ("purchase_events", landed.STREAM_HOURLY_SALES_SQL,
               lambda s, d, c, base: jobs.hourly_sales(s, f"{d}/out", c),
               lambda spark, d: read_rows(spark, f"{d}/out", jobs.HOURLY_SALES)),
    "late": ("purchase_events", landed.STREAM_LATE_EVENT_QUARANTINE_SQL,
             lambda s, d, c, base: jobs.divert_late_events(s, f"{d}/main", f"{d}/out", c),
             lambda spark, d: spark.read.schema(jobs.LATE_EVENTS).parquet(f"{d}/out").drop("batch_id")),
    "sessions": ("web_visits", visits.SESSIONIZE_WEB_VISITS_SQL,
                 lambda s, d, c, base: jobs.visit_sessions(s, f"{d}/out", f"{d}/seen", c),
                 lambda spark, d: read_rows(spark, f"{d}/out", jobs.SESSIONS)),
    "campaigns": ("campaign_contacts", landed.STREAM_CAMPAIGN_RESPONSE_COUNTS_SQL,
                  lambda s, d, c, base: jobs.campaign_response_counts(s, f"{d}/out", c),
                  lambda spark, d: read_rows(spark, f"{d}/out", jobs.CAMPAIGN_COUNTS)),
    "spend": ("purchase_events", landed.STREAM_CUSTOMER_SPEND_STATE_SQL,
              lambda s, d, c, base: jobs.customer_spend_state(s, f"{d}/out", c),
              lambda spark, d: read_rows(spark, f"{d}/out", jobs.CUSTOMER_SPEND)),
    "profiles": ("profile_updates", profiles.APPLY_PROFILE_UPDATES_SQL,
                 lambda s, d, c, base: jobs.profile_upserts(s, base, f"{d}/out", c),
                 lambda spark, d: read_rows(spark, f"{d}/out", jobs.CUSTOMERS)),
}


@pytest.mark.parametrize("name", CASES)
def test_restart_and_repeated_batch(spark, odd, tmp_path, name):
    table, sql, start, read = CASES[name]
    base = profiles.customer_attributes(spark, odd) if name == "profiles" else None
    rows = read_table(spark, odd, table)
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(rows.columns[0]), F.lit(3)))

    def land(part: int) -> None:
        parts.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(str(tmp_path / "source"))

    def run(progress: str) -> None:
        stream = jobs.read_stream(spark, str(tmp_path / "source"), STREAM_SCHEMAS[table])
        start(stream, str(tmp_path), str(tmp_path / progress), base).awaitTermination()

    land(2)
    run("progress")
    land(0)
    run("progress")
    # The last batch counts as not committed, as after a failure between its write and its commit.
    last = max(int(f) for f in os.listdir(tmp_path / "progress" / "commits") if f.isdigit())
    shutil.copytree(tmp_path / "progress", tmp_path / "resumed", ignore=lambda d, names: [
        n for n in names if d.endswith("commits") and n.strip(".").split(".")[0] == str(last)])
    land(1)
    run("resumed")
    assert_same_rows(read(spark, str(tmp_path)), sql, odd)


@pytest.mark.parametrize("query", [landed.stream_hourly_sales, landed.stream_visit_sessions])
def test_landed_tables_are_streamed_as_they_are(spark, sf001, query):
    sql = landed.STREAM_HOURLY_SALES_SQL if query is landed.stream_hourly_sales else visits.SESSIONIZE_WEB_VISITS_SQL
    assert_same_rows(query(spark, sf001), sql, sf001)

