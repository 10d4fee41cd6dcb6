"""Percentiles, positions, top-k and ordered scans against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablesmith.operators import ranking
from tablesmith.operators.ordered import sessionize
from tablesmith.operators.ranking import exact_medians, exact_percentiles, tile_of_position, top_k_per_group


def _rows():
    # Made-up groups and values for the test, one group holding two thirds of the rows.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        rows.append((g, i, round(rnd.random() * 100, 3)))
    return rows


def test_exact_percentiles_and_median(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id bigint, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90}, max_name="mx").collect()}
    med = {r["g"]: r["median"] for r in exact_medians(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(r[2] for r in rows if r[0] == g)
        n = len(vals)
        assert got[g]["n"] == n
        assert got[g]["p50"] == vals[math.ceil(0.5 * n) - 1]
        assert got[g]["p90"] == vals[math.ceil(0.9 * n) - 1]
        assert got[g]["mx"] == vals[-1]
        m = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert abs(med[g] - m) < 1e-9


def test_positions_with_more_groups_than_can_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(ranking, "broadcast_if_bounded", lambda small, rows: small)
    monkeypatch.setattr(ranking, "PIECE_ROWS", 100)
    rows = [*_rows(), (None, 1, 2.0), (None, 2, 1.0)]
    out = ranking.group_positions(spark.createDataFrame(rows, "g string, id bigint, v double"), ["g"], [F.col("v"), F.col("id")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = {(r["g"], r["id"]): (r["_pos"], r["_gsize"]) for r in out.collect()}
        join = next(line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "SortMergeJoin" in line)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "_piece" in join
    for g in {r[0] for r in rows}:
        ordered = sorted((r[2], r[1]) for r in rows if r[0] == g)
        assert [found[g, i] for _, i in ordered] == [(n + 1, len(ordered)) for n in range(len(ordered))]


def test_top_k_per_group_is_exact(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, id bigint, v double")
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 5, salt_by=["id"], salt_buckets=16).collect()
    for g in {r[0] for r in rows}:
        exp = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        mine = sorted((r for r in got if r["g"] == g), key=lambda r: r["rank"])
        assert [r["id"] for r in mine] == [r[1] for r in exp]


def test_tiles_match_ntile(spark):
    for n in [1, 4, 5, 6, 17, 100]:
        df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
        w = Window.orderBy("pos")
        out = df.select(tile_of_position(F.col("pos"), F.lit(n), 5).alias("t"), (F.ntile(5).over(w) - 1).alias("e")).collect()
        assert all(r["t"] == r["e"] for r in out)


def test_sessionize_matches_brute_force(spark):
    import datetime as dt

    # Made-up visits: one visitor holds half of them, gaps straddle the 30-minute limit.
    rnd = random.Random(3)
    base = dt.datetime(2015, 1, 1)
    rows = []
    for i in range(2000):
        user = 1 if i % 2 else rnd.randint(2, 20)
        rows.append((user, i, base + dt.timedelta(minutes=rnd.choice([0, 10, 30, 31, 90, 600]) * rnd.randint(0, 300))))
    rows.append((5, 99999, base + dt.timedelta(minutes=30)))
    rows.append((5, 99998, base))
    df = spark.createDataFrame(rows, "u bigint, vid bigint, ts timestamp_ntz")
    got = {(r["u"], r["vid"]): r["session_start"] for r in sessionize(df, "u", "ts", "vid", 1800, bucket_seconds=3600).collect()}
    expected = {}
    for user in {r[0] for r in rows}:
        start = prev = None
        for u, vid, ts in sorted((r for r in rows if r[0] == user), key=lambda r: (r[2], r[1])):
            if prev is None or (ts - prev).total_seconds() > 1800:
                start = ts
            expected[(u, vid)] = start
            prev = ts
    assert got == expected


def test_positions_without_groups(spark):
    from tablesmith.operators.ranking import group_positions

    df = spark.createDataFrame([(v,) for v in [5, 3, 9, 1]], "v bigint")
    rows = sorted((r["v"], r["_pos"], r["_gsize"]) for r in group_positions(df, [], [F.col("v")]).collect())
    assert rows == [(1, 1, 4), (3, 2, 4), (5, 3, 4), (9, 4, 4)]


def test_stratified_sample_sizes_and_seeds(spark):
    from tablesmith.plans.customers import stratified_sample

    # Made-up strata: one holding most rows, one tiny, one with a size that rounds half up.
    rows = [("big", i) for i in range(1, 501)] + [("tiny", 1000 + i) for i in range(3)] + [("half", 2000 + i) for i in range(15)]
    df = spark.createDataFrame(rows, "stratum string, User_ID bigint")
    a = stratified_sample(df, "stratum", "User_ID", seed=42).collect()
    b = stratified_sample(df, "stratum", "User_ID", seed=42).collect()
    c = stratified_sample(df, "stratum", "User_ID", seed=7).collect()
    sizes = {s: sum(1 for r in a if r["stratum"] == s) for s in ("big", "tiny", "half")}
    assert sizes == {"big": 50, "tiny": 1, "half": 2}
    assert sorted(r["User_ID"] for r in a) == sorted(r["User_ID"] for r in b)
    assert sorted(r["User_ID"] for r in a) != sorted(r["User_ID"] for r in c)
    assert len({r["User_ID"] for r in a}) == len(a)
