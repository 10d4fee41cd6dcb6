"""Complaint-ticket jobs: categories, resolution times, complaint rates, double submissions, terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.functions.columns import epoch_micros, hours_between, trim_upper
from tablesmith.functions.text import comparable_text, nfc_lower, terms
from tablesmith.operators.ranking import exact_percentiles
from tablesmith.plans.customers import customers
from tablesmith.sources.tables import read_table

# Agent hint letters and the complaint categories of the warehouse's complaint table.
HINT_LABELS = [("A", "Employee Attitude"), ("P", "Payment Problem"), ("S", "Shipping Issue")]

DUPLICATE_WINDOW_SECONDS = 10 * 60


def complaint_category(hint: Column) -> Column:
    """Category of an agent hint (trimmed, upper-cased); anything else or null is Other."""
    h = trim_upper(hint)
    expr = None
    for letter, label in HINT_LABELS:
        expr = F.when(h == letter, label) if expr is None else expr.when(h == letter, label)
    return expr.otherwise("Other")


_CATEGORY_SQL = """CASE upper(trim(category_hint)) WHEN 'A' THEN 'Employee Attitude' WHEN 'P' THEN 'Payment Problem'
  WHEN 'S' THEN 'Shipping Issue' ELSE 'Other' END"""


def complaint_categories(spark: SparkSession, folder: str) -> DataFrame:
    c = read_table(spark, folder, "complaints")
    return c.select("complaint_id", "User_ID", F.to_date("opened_ts").alias("opened_date"),
                    complaint_category(F.col("category_hint")).alias("complaint_category"))


COMPLAINT_CATEGORIES_SQL = f"""
SELECT complaint_id, User_ID, CAST(opened_ts AS DATE) AS opened_date, {_CATEGORY_SQL} AS complaint_category FROM complaints
"""


def complaint_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    c = read_table(spark, folder, "complaints").withColumn("complaint_category", complaint_category(F.col("category_hint")))
    invalid = F.col("resolved_ts") < F.col("opened_ts")
    counts = c.groupBy("complaint_category").agg(
        F.count(F.lit(1)).alias("n_complaints"),
        F.sum(F.col("resolved_ts").isNull().cast("long")).alias("n_open"),
        F.sum(F.coalesce(invalid, F.lit(False)).cast("long")).alias("n_invalid"),
    )
    valid = c.where(F.col("resolved_ts").isNotNull() & ~invalid).select(
        "complaint_category", hours_between("opened_ts", "resolved_ts").alias("hours"))
    pct = exact_percentiles(valid, ["complaint_category"], "hours", {"p50_hours": 50, "p90_hours": 90}, count_name="n_resolved")
    out = counts.join(pct, "complaint_category", "left").fillna(0, ["n_resolved"])
    return out.select("complaint_category", "n_complaints", "n_open", "n_invalid",
                      F.col("n_resolved").cast("long"), "p50_hours", "p90_hours")


COMPLAINT_RESOLUTION_TIMES_SQL = f"""
WITH c AS (SELECT *, {_CATEGORY_SQL} AS complaint_category FROM complaints),
k AS (SELECT complaint_category, count(*) AS n_complaints, CAST(sum(CASE WHEN resolved_ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_open,
             CAST(sum(CASE WHEN resolved_ts < opened_ts THEN 1 ELSE 0 END) AS BIGINT) AS n_invalid FROM c GROUP BY 1),
v AS (SELECT complaint_category, (epoch_us(resolved_ts) - epoch_us(opened_ts)) / 3600000000.0 AS h
      FROM c WHERE resolved_ts IS NOT NULL AND resolved_ts >= opened_ts),
r AS (SELECT *, row_number() OVER (PARTITION BY complaint_category ORDER BY h) AS _r,
             count(*) OVER (PARTITION BY complaint_category) AS _n FROM v),
p AS (SELECT complaint_category, count(*) AS n_resolved,
             max(CASE WHEN _r = CAST(floor((_n * 50 + 99) / 100) AS BIGINT) THEN h END) AS p50_hours,
             max(CASE WHEN _r = CAST(floor((_n * 90 + 99) / 100) AS BIGINT) THEN h END) AS p90_hours FROM r GROUP BY 1)
SELECT k.complaint_category, k.n_complaints, k.n_open, k.n_invalid, coalesce(p.n_resolved, 0) AS n_resolved,
       p.p50_hours, p.p90_hours
FROM k LEFT JOIN p USING (complaint_category)
"""


def complaint_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    cust = customers(spark, folder).select("User_ID", F.coalesce(trim_upper("Country"), F.lit("UNKNOWN")).alias("country"))
    tickets = read_table(spark, folder, "complaints").groupBy("User_ID").agg(F.count(F.lit(1)).alias("_t"))
    joined = cust.join(tickets, "User_ID", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count("_t").alias("n_complaining"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("n_tickets"),
    ).withColumn("complaint_rate", F.col("n_complaining") / F.col("n_customers"))


def _customers_cte() -> str:
    from tablesmith.plans.customers import DEDUPE_MARKETING_RAW_SQL

    return "WITH customers AS (" + DEDUPE_MARKETING_RAW_SQL + ")\n"


COMPLAINT_RATE_BY_COUNTRY_SQL = _customers_cte() + """
, t AS (SELECT User_ID, count(*) AS n FROM complaints GROUP BY 1)
SELECT coalesce(upper(trim(c.Country)), 'UNKNOWN') AS country, count(*) AS n_customers, count(t.n) AS n_complaining,
       CAST(coalesce(sum(t.n), 0) AS BIGINT) AS n_tickets, count(t.n) / count(*) AS complaint_rate
FROM customers c LEFT JOIN t USING (User_ID) GROUP BY 1
"""


def double_submissions(tickets: DataFrame, window_seconds: int = DUPLICATE_WINDOW_SECONDS,
                       bucket_seconds: int = 3600) -> DataFrame:
    """Pairs (complaint_id, duplicate_of): same customer and comparable text, opened at most
    ``window_seconds`` after the earliest such earlier ticket in (opened_ts, complaint_id) order.

    A sliding range window runs inside (customer, text, time bucket); tickets from the last
    ``window_seconds`` of a bucket are copied into the next bucket as look-back rows, so a burst
    of identical tickets is split by time instead of landing in one task.
    """
    window_us = window_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    t = tickets.where(F.col("_text").isNotNull()).select(
        "complaint_id", "User_ID", "opened_ts", "_text", epoch_micros("opened_ts").alias("_us"))
    t = t.withColumn("_bucket", F.floor(F.col("_us") / bucket_us).cast("long")).withColumn("_lookback", F.lit(False))
    carried = t.where(F.col("_us") >= (F.col("_bucket") + 1) * bucket_us - window_us).withColumn(
        "_bucket", F.col("_bucket") + 1).withColumn("_lookback", F.lit(True))
    rows = t.unionByName(carried)
    w = Window.partitionBy("User_ID", "_text", "_bucket").orderBy("_us").rangeBetween(-window_us, 0)
    earliest = F.min(F.struct("opened_ts", "complaint_id")).over(w)
    found = rows.withColumn("_first", earliest).where(~F.col("_lookback"))
    return found.where(F.col("_first.complaint_id") != F.col("complaint_id")).select(
        "complaint_id", F.col("_first.complaint_id").alias("duplicate_of"))


def duplicate_complaints(spark: SparkSession, folder: str) -> DataFrame:
    c = read_table(spark, folder, "complaints").withColumn("_text", comparable_text("reason_text"))
    return double_submissions(c)


def term_counts(tickets: DataFrame) -> DataFrame:
    """Occurrences and containing tickets of every term of NFC-normalised, lower-cased text."""
    t = tickets.select("complaint_id", F.explode(terms(nfc_lower("reason_text"))).alias("term"))
    per_ticket = t.groupBy("term", "complaint_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_ticket.groupBy("term").agg(
        F.sum("_n").cast("long").alias("n_occurrences"), F.count(F.lit(1)).alias("n_complaints"))


def complaint_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return term_counts(read_table(spark, folder, "complaints"))
