"""Plan shapes that keep the jobs parallel at scale."""

from __future__ import annotations

import re

import pytest

from tablesmith.plans import campaigns, marketing, sales, visits
from tablesmith.plans.marketing_schema import WIDE_COLUMNS
from tablesmith.sources.tables import table_path

WINDOW = re.compile(r"Window \[.*\], \[([^\]]*)\], \[([^\]]*)\]")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_table_stays_in_the_jvm_and_never_funnels_rows(spark, sf01):
    raw = marketing.read_extract(spark, table_path(sf01, "marketing_raw"))
    plan = _plan(marketing.enrich(raw).select(*WIDE_COLUMNS))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [visits.sessionize_web_visits, campaigns.last_touch_attribution, sales.purchase_gap_stats])
def test_ordered_scans_window_per_customer_and_time_bucket(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    windows = WINDOW.findall(_plan(df))
    assert windows
    for partition, order in windows:
        keys = [k.split("#")[0].strip() for k in partition.split(",") if k.strip()]
        if keys == ["User_ID"]:
            # Carries across buckets: one row per (customer, bucket), ordered by bucket.
            assert order.strip().startswith("_bucket") or order.strip().startswith("_rbucket")
        elif "User_ID" in keys:
            assert "_bucket" in keys
