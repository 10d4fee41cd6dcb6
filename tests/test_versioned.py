"""Committed versions of keyed tables: crashes, repeats, merges and partial reads."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, normalized
from tablesmith.plans import profiles
from tablesmith.sources import versioned
from tablesmith.sources.tables import read_table

SCHEMA = "id long, v int"


def rows(spark, pairs):
    return spark.createDataFrame([(k, v, v is not None) for k, v in pairs], "id long, v int, here boolean")


def test_a_stop_before_the_switch_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    versioned.replace_rows(spark.range(1000).withColumn("v", F.lit(0)), path, ["id"])
    batch = rows(spark, [(1, 5), (2, None)])
    with monkeypatch.context() as m:
        m.setattr(versioned, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versioned.replace_rows(batch, path, ["id"], live="here")
    assert versioned.read_rows(spark, path, SCHEMA).agg(F.count("id"), F.sum("v")).first()[:] == (1000, 0)
    for _ in range(2):  # a repeated batch changes nothing
        versioned.replace_rows(batch, path, ["id"], live="here")
        assert versioned.read_rows(spark, path, SCHEMA).agg(F.count("id"), F.sum("v")).first()[:] == (999, 5)
    assert versioned.read_rows(spark, path, SCHEMA, version=0).count() == 1000


def test_many_small_changes_make_few_parts(spark, tmp_path):
    path, rng, expected = str(tmp_path / "table"), random.Random(4), {None: 1}
    versioned.replace_rows(spark.createDataFrame([(None, 1)], SCHEMA), path, ["id"])
    for _ in range(12):
        change = {rng.randrange(30): rng.choice([None, 1, 2, 3]) for _ in range(8)}
        versioned.replace_rows(rows(spark, change.items()), path, ["id"], live="here")
        expected.update(change)
    found = {r["id"]: r["v"] for r in versioned.read_rows(spark, path, SCHEMA).collect()}
    assert found == {k: v for k, v in expected.items() if v is not None}
    newest = versioned.versions(spark, path)[-1]
    assert len(versioned.manifest(spark, path, newest)["parts"]) <= 4 and versioned.unused_parts(spark, path)
    some = spark.createDataFrame([(3,), (5,), (None,)], "id long")
    assert {r["id"] for r in versioned.read_rows(spark, path, SCHEMA, only=some).collect()} == {3, 5, None} & found.keys()
    assert versioned.read_rows(spark, str(tmp_path / "none"), SCHEMA).count() == 0


def test_the_feed_in_parts_equals_one_run(spark, odd, tmp_path):
    updates, base = read_table(spark, odd, "profile_updates"), profiles.customer_attributes(spark, odd)
    parts = [updates.where(F.pmod("update_id", F.lit(3)) == n) for n in (2, 0, 0, 1)]
    customers, history = str(tmp_path / "customers"), str(tmp_path / "history")
    profiles.merge_updates(profiles.starting_updates(base), customers)
    profiles.update_history(base, updates.limit(0), base, history)
    seen = updates.limit(0)
    for part in parts:
        profiles.merge_updates(part, customers)
        seen = seen.unionByName(part).dropDuplicates(["update_id"])
        profiles.update_history(base, seen, part, history)
    assert_same_rows(profiles.stored_customers(spark, customers), profiles.APPLY_PROFILE_UPDATES_SQL, odd)
    whole = profiles.attribute_history(base, updates)
    assert normalized(versioned.read_rows(spark, history, profiles.HISTORY).collect()) == normalized(whole.collect())


def test_monthly_versions(spark, odd, tmp_path, monkeypatch):
    updates, base = read_table(spark, odd, "profile_updates"), profiles.customer_attributes(spark, odd)
    table, merge, calls = str(tmp_path / "customers"), profiles.merge_updates, []

    def stop_once(*args):
        calls.append(args)
        return 1 / 0 if len(calls) == 4 else merge(*args)

    monkeypatch.setattr(profiles, "merge_updates", stop_once)
    with pytest.raises(ZeroDivisionError):
        profiles.commit_months(base, updates, table)
    for _ in range(2):
        profiles.commit_months(base, updates, table)
    found = profiles.version_changes(spark, table).orderBy("version").collect()
    before = {}
    for r in found:
        until = updates.where(F.trunc("changed_ts", "month") <= F.lit(r["month"])) if r["month"] else updates.limit(0)
        now = {x["User_ID"]: x[1:6] for x in profiles.apply_updates(base, until).select("User_ID", *profiles.ATTRIBUTES).collect()}
        changed = sum(now[k] != before[k] for k in now.keys() & before.keys())
        assert r[2:] == (len(now), len(now.keys() - before.keys()), len(before.keys() - now.keys()), changed)
        before = now
    assert len(found) == updates.select(F.trunc("changed_ts", "month")).distinct().count() + 1
    assert_same_rows(profiles.stored_customers(spark, table), profiles.APPLY_PROFILE_UPDATES_SQL, odd)
