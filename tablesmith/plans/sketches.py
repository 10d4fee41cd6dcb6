"""Approximate and frequency jobs over the full event history, and product-category association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.joins import join_lookup
from tablesmith.plans.sales import CATEGORIES, events
from tablesmith.session import materialize


def approx_daily_unique_customers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct buying customers per day (mergeable sketches, no per-day id sets)."""
    e = events(spark, folder)
    return e.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.approx_count_distinct("User_ID", rsd).alias("approx_customers"),
        F.count(F.lit(1)).alias("n_events"),
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantile summaries of purchase amounts per category (rank error 1/accuracy)."""
    e = events(spark, folder, "purchase").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = e.groupBy("category").agg(F.count(F.lit(1)).alias("n_amounts"), q.alias("_q"))
    return agg.select("category", "n_amounts", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def heavy_hitter_customers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Customers with at least ``share`` of all events (exact counts via map-side partial aggregation)."""
    e = events(spark, folder)
    # One row per customer, computed once: the total comes from it without a second pass over events.
    counts = materialize(e.groupBy("User_ID").agg(F.count(F.lit(1)).alias("approx_events")))
    total = counts.agg(F.sum("approx_events")).first()[0] or 0
    if total == 0:
        return counts.select("User_ID", "approx_events", F.lit(0.0).alias("share")).limit(0)
    threshold = share * total
    return counts.where(F.col("approx_events") >= F.lit(threshold)).select(
        "User_ID", "approx_events", (F.col("approx_events") / F.lit(float(total))).alias("share"))


def association_rules(baskets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """One-to-one rules X -> Y over baskets (basket key columns ``_b*``, item ``item``).

    Item pairs come from a self-join on the basket key; a basket holds at most a handful of
    distinct items, so each basket yields a bounded number of pairs.
    """
    items = materialize(baskets.select("_b_user", "_b_date", "item").distinct())
    n = items.select("_b_user", "_b_date").distinct().count()
    if n == 0:
        return baskets.sparkSession.createDataFrame(
            [], "antecedent string, consequent string, support double, confidence double, lift double")
    per_item = items.groupBy("item").agg(F.count(F.lit(1)).alias("_n_item"))
    a = items.select("_b_user", "_b_date", F.col("item").alias("antecedent"))
    c = items.select("_b_user", "_b_date", F.col("item").alias("consequent"))
    pairs = a.join(c, ["_b_user", "_b_date"]).where(F.col("antecedent") != F.col("consequent"))
    pair_counts = pairs.groupBy("antecedent", "consequent").agg(F.count(F.lit(1)).alias("_n_pair"))
    x = per_item.select(F.col("item").alias("antecedent"), F.col("_n_item").alias("_n_x"))
    y = per_item.select(F.col("item").alias("consequent"), F.col("_n_item").alias("_n_y"))
    rules = join_lookup(join_lookup(pair_counts, x, "antecedent", "inner"), y, "consequent", "inner")
    support = F.col("_n_pair") / F.lit(float(n))
    confidence = F.col("_n_pair") / F.col("_n_x")
    lift = confidence / (F.col("_n_y") / F.lit(float(n)))
    out = rules.select("antecedent", "consequent", support.alias("support"), confidence.alias("confidence"), lift.alias("lift"))
    return out.where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))


def category_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    e = events(spark, folder, "purchase").where(F.col("category").isin(*CATEGORIES))
    baskets = e.select(F.col("User_ID").alias("_b_user"), F.to_date("event_ts").alias("_b_date"), F.col("category").alias("item"))
    return association_rules(baskets)


CATEGORY_ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT User_ID, CAST(event_ts AS DATE) AS d, lower(trim(category)) AS item
           FROM (SELECT DISTINCT * FROM purchase_events)
           WHERE event_type = 'purchase' AND lower(trim(category)) IN ('wines', 'fruits', 'meat', 'fish', 'sweets', 'gold')),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT User_ID, d FROM b)),
i AS (SELECT item, count(*) AS c FROM b GROUP BY item),
p AS (SELECT x.item AS antecedent, y.item AS consequent, count(*) AS c
      FROM b x JOIN b y ON x.User_ID = y.User_ID AND x.d = y.d AND x.item <> y.item GROUP BY 1, 2)
SELECT p.antecedent, p.consequent, p.c / n.n AS support, p.c / ix.c AS confidence, (p.c / ix.c) / (iy.c / n.n) AS lift
FROM p, n, i ix, i iy
WHERE ix.item = p.antecedent AND iy.item = p.consequent AND p.c / n.n >= 0.01 AND p.c / ix.c >= 0.2
"""

APPROX_DAILY_UNIQUE_CUSTOMERS_EXACT_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, count(DISTINCT User_ID) AS exact_customers, count(DISTINCT event_id) AS n_events
FROM purchase_events GROUP BY 1
"""
