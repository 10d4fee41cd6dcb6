"""Lookup sides are broadcast only under their row limit."""

from __future__ import annotations

from tablesmith.operators.joins import broadcast_if_bounded, join_lookup


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_broadcast_only_under_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(join_lookup(big, small, "k", "inner", limit=100))
        assert "BroadcastHashJoin" not in _plan(join_lookup(big, small, "k", "inner", limit=5))
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_bounded(small, None), "k"))
        assert join_lookup(big, small, "k", "inner", limit=5).count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
