"""The visit known when a purchase landed, against a plain search over made-up, heavily delayed rows."""

from __future__ import annotations

import datetime as dt
import random

from tablesmith.plans import campaigns


def test_latest_landed_visit_equals_a_plain_search(spark):
    rng, start = random.Random(11), dt.datetime(2015, 1, 1)

    def moment(hours):
        return start + dt.timedelta(hours=rng.choice([rng.randint(0, hours), rng.random() * hours]))

    visits = [(rng.choice([1, 1, 1, 2]), i, at, at + dt.timedelta(hours=rng.choice([0, 0, rng.randint(0, 150)])), f"c{i}") for i, at in enumerate(moment(700) for _ in range(400))]
    bought = [(rng.choice([1, 1, 2, 3]), i, at, 1.0, at + dt.timedelta(hours=rng.choice([0, 0, rng.randint(0, 60)]))) for i, at in enumerate(moment(700) for _ in range(200))]
    bought += [(1, 200 + i, v[2], 1.0, v[3]) for i, v in enumerate(visits[:20])]
    purchases = spark.createDataFrame(bought, "User_ID long, event_id long, event_ts timestamp_ntz, amount double, ingest_ts timestamp_ntz")
    touches = spark.createDataFrame(visits, "User_ID long, visit_id long, visit_ts timestamp_ntz, ingest_ts timestamp_ntz, channel string")
    found = {r["event_id"]: r["first_touch"] for r in campaigns.touch_when_landed(purchases, touches).collect()}
    waits = 0
    for user, event, at, _, landed in bought:
        before = sorted((v[2], v[1], v[3]) for v in visits if v[0] == user and v[2] <= at)
        known = [v for v in before if v[2] <= landed]
        waits += known[-1:] != before[-1:]
        if known and known[-1][0] >= at - dt.timedelta(days=7):
            assert found[event]["visit_id"] == known[-1][1]
        else:
            assert found[event] is None or found[event]["visit_ts"] < at - dt.timedelta(days=7)
    assert waits > 20


def test_only_visits_near_purchases_are_searched(spark):
    visits = spark.sql("SELECT id % 2 AS User_ID, id AS visit_id, TIMESTAMP_NTZ'2015-01-01 12:00:00' + make_dt_interval(CAST(id AS INT)) AS visit_ts FROM range(60)")
    purchases = spark.sql("SELECT 0L AS User_ID, 1L AS event_id, TIMESTAMP_NTZ'2015-01-31 12:00:00' AS event_ts")
    assert sorted(r["visit_id"] for r in campaigns.touches_near(purchases, visits).collect()) == [24, 26, 28, 30]
