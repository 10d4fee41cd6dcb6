"""Purchase-event jobs: cleaning, the fact load, sales reports and customer value analytics.

Events are the purchase log with one row per ``event_id`` (redeliveries are identical rows) and a
trimmed, lower-cased category. Per-customer figures are aggregated before any join with customers,
so a customer holding a large share of all events is reduced on the map side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.functions.columns import (
    date_key,
    hours_between,
    micros_between,
    month_start,
    parse_date,
    seconds_between_floor,
    trim_lower,
    trim_upper,
)
from tablesmith.operators.joins import join_lookup
from tablesmith.operators.numbering import global_row_number
from tablesmith.operators.ordered import running_max, time_bucket
from tablesmith.operators.ranking import exact_medians, tile_of_position, top_k_per_group
from tablesmith.plans.customers import customers
from tablesmith.session import materialize, output_path
from tablesmith.sources.tables import read_table

# The six product categories of the spend columns, as they appear after normalisation.
CATEGORIES = ["wines", "fruits", "meat", "fish", "sweets", "gold"]

LATE_AFTER_SECONDS = 3600


def unique_events(raw: DataFrame) -> DataFrame:
    """One row per event_id; redelivered rows are identical, so any copy is the event."""
    return raw.dropDuplicates(["event_id"])


def events(spark: SparkSession, folder: str, event_type: str | None = None) -> DataFrame:
    """Unique events with the category trimmed and lower-cased, optionally of one event type.

    Redelivered rows are identical, so a type filter is applied before deduplication: it reaches
    the Parquet scan and shrinks the deduplication shuffle.
    """
    raw = read_table(spark, folder, "purchase_events")
    if event_type is not None:
        raw = raw.where(F.col("event_type") == event_type)
    return unique_events(raw).withColumn("category", trim_lower("category"))


_EVENTS_CTE = """WITH events AS (
  SELECT event_id, User_ID, event_type, channel, lower(trim(category)) AS category, quantity, amount,
         is_deal, event_ts, ingest_ts
  FROM (SELECT DISTINCT * FROM purchase_events))
"""


def _is(c: str, v: str):
    return (F.col(c) == F.lit(v)).cast("long")


def dedupe_purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the purchase log without redeliveries, one row per event_id, all columns unchanged."""
    out = unique_events(read_table(spark, folder, "purchase_events"))
    path = output_path(spark, folder, "clean", "purchase_events")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DEDUPE_PURCHASE_EVENTS_SQL = "SELECT DISTINCT * FROM purchase_events"


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first rows in landing order (ingest_ts, then event_id); repeated rows count separately."""
    raw = read_table(spark, folder, "purchase_events")
    return raw.orderBy("ingest_ts", "event_id").limit(n)


PREVIEW_ROWS_SQL = "SELECT * FROM purchase_events ORDER BY ingest_ts, event_id LIMIT 20"


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    e = events(spark, folder)
    purchase = F.col("event_type") == "purchase"
    aggs = [
        F.sum(F.when(purchase & (F.col("channel") == "web"), 1).otherwise(0)).cast("long").alias("num_web"),
        F.sum(F.when(purchase & (F.col("channel") == "catalog"), 1).otherwise(0)).cast("long").alias("num_catalog"),
        F.sum(F.when(purchase & (F.col("channel") == "store"), 1).otherwise(0)).cast("long").alias("num_store"),
        F.sum(F.when(purchase & F.coalesce(F.col("is_deal"), F.lit(False)), 1).otherwise(0)).cast("long").alias("num_deals"),
        F.sum(_is("event_type", "return")).cast("long").alias("num_returns"),
    ]
    for cat in CATEGORIES:
        aggs.append(F.coalesce(F.sum(F.when(F.col("category") == cat, F.col("amount"))), F.lit(0.0)).alias(f"mnt_{cat}"))
    return e.groupBy("User_ID").agg(*aggs)


CUSTOMER_PURCHASE_SUMMARY_SQL = _EVENTS_CTE + """
SELECT User_ID,
  CAST(sum(CASE WHEN event_type = 'purchase' AND channel = 'web' THEN 1 ELSE 0 END) AS BIGINT) AS num_web,
  CAST(sum(CASE WHEN event_type = 'purchase' AND channel = 'catalog' THEN 1 ELSE 0 END) AS BIGINT) AS num_catalog,
  CAST(sum(CASE WHEN event_type = 'purchase' AND channel = 'store' THEN 1 ELSE 0 END) AS BIGINT) AS num_store,
  CAST(sum(CASE WHEN event_type = 'purchase' AND is_deal THEN 1 ELSE 0 END) AS BIGINT) AS num_deals,
  CAST(sum(CASE WHEN event_type = 'return' THEN 1 ELSE 0 END) AS BIGINT) AS num_returns,
  coalesce(sum(CASE WHEN category = 'wines' THEN amount END), 0.0) AS mnt_wines,
  coalesce(sum(CASE WHEN category = 'fruits' THEN amount END), 0.0) AS mnt_fruits,
  coalesce(sum(CASE WHEN category = 'meat' THEN amount END), 0.0) AS mnt_meat,
  coalesce(sum(CASE WHEN category = 'fish' THEN amount END), 0.0) AS mnt_fish,
  coalesce(sum(CASE WHEN category = 'sweets' THEN amount END), 0.0) AS mnt_sweets,
  coalesce(sum(CASE WHEN category = 'gold' THEN amount END), 0.0) AS mnt_gold
FROM events GROUP BY User_ID
"""


def daily_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    e = events(spark, folder)
    gross = F.coalesce(F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))), F.lit(0.0))
    returned = F.coalesce(F.sum(F.when(F.col("event_type") == "return", F.col("amount"))), F.lit(0.0))
    return e.groupBy(F.to_date("event_ts").alias("sale_date"), "category").agg(
        F.sum(_is("event_type", "purchase")).alias("n_purchases"),
        F.sum(_is("event_type", "return")).alias("n_returns"),
        gross.alias("gross_amount"),
        returned.alias("returned_amount"),
    ).withColumn("net_amount", F.col("gross_amount") + F.col("returned_amount"))


DAILY_SALES_BY_CATEGORY_SQL = _EVENTS_CTE + """
SELECT CAST(event_ts AS DATE) AS sale_date, category,
  CAST(sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS n_purchases,
  CAST(sum(CASE WHEN event_type = 'return' THEN 1 ELSE 0 END) AS BIGINT) AS n_returns,
  coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount END), 0.0) AS gross_amount,
  coalesce(sum(CASE WHEN event_type = 'return' THEN amount END), 0.0) AS returned_amount,
  coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount END), 0.0)
    + coalesce(sum(CASE WHEN event_type = 'return' THEN amount END), 0.0) AS net_amount
FROM events GROUP BY 1, 2
"""


def monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Events are first reduced to one row per (customer, month), then joined to customer countries."""
    e = events(spark, folder)
    per_user_month = e.groupBy("User_ID", month_start("event_ts").alias("month")).agg(
        F.sum("amount").alias("_net"), F.count(F.lit(1)).alias("_n"))
    lookup = read_table(spark, folder, "country_codes").select(F.col("code").alias("_code"))
    cust = customers(spark, folder).select("User_ID", trim_upper("Country").alias("_raw_code"))
    cust = join_lookup(cust, lookup, F.col("_raw_code") == F.col("_code"), "left")
    cust = cust.select("User_ID", F.coalesce(F.col("_code"), F.lit("UNKNOWN")).alias("country"))
    joined = per_user_month.join(cust, "User_ID", "left").withColumn("country", F.coalesce("country", F.lit("UNKNOWN")))
    return joined.groupBy("month", "country").agg(
        F.coalesce(F.sum("_net"), F.lit(0.0)).alias("net_amount"),
        F.sum("_n").cast("long").alias("n_events"),
        F.count(F.lit(1)).alias("n_customers"),
    )


def _customers_cte() -> str:
    from tablesmith.plans.customers import DEDUPE_MARKETING_RAW_SQL

    return ", customers AS (" + DEDUPE_MARKETING_RAW_SQL + ")\n"


MONTHLY_REVENUE_BY_COUNTRY_SQL = _EVENTS_CTE + _customers_cte() + """
, cc AS (SELECT c.User_ID, coalesce(k.code, 'UNKNOWN') AS country
         FROM customers c LEFT JOIN country_codes k ON k.code = upper(trim(c.Country)))
SELECT CAST(date_trunc('month', e.event_ts) AS DATE) AS month, coalesce(cc.country, 'UNKNOWN') AS country,
       coalesce(sum(e.amount), 0.0) AS net_amount, count(*) AS n_events, count(DISTINCT e.User_ID) AS n_customers
FROM events e LEFT JOIN cc USING (User_ID) GROUP BY 1, 2
"""


def customer_net_spend(e: DataFrame) -> DataFrame:
    return e.groupBy("User_ID").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("net_amount"), F.count(F.lit(1)).alias("n_events"))


def top_customers_by_spend(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k customers with the highest net spend; the limit is planned as a per-task top-k merge."""
    top = customer_net_spend(events(spark, folder)).orderBy(F.desc("net_amount"), F.asc("User_ID")).limit(k)
    w = Window.orderBy(F.desc("net_amount"), F.asc("User_ID"))
    return top.select(F.row_number().over(w).cast("int").alias("spend_rank"), "User_ID", "net_amount", "n_events")


TOP_CUSTOMERS_BY_SPEND_SQL = _EVENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY net_amount DESC, User_ID) AS INTEGER) AS spend_rank, User_ID, net_amount, n_events
FROM (SELECT User_ID, coalesce(sum(amount), 0.0) AS net_amount, count(*) AS n_events FROM events GROUP BY User_ID)
ORDER BY net_amount DESC, User_ID LIMIT 100
"""


def spend_rank_within_country(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    spend = customer_net_spend(events(spark, folder))
    cust = customers(spark, folder).select("User_ID", trim_upper("Country").alias("country")).where(F.col("country").isNotNull())
    joined = spend.join(cust, "User_ID")
    ranked = top_k_per_group(joined, ["country"], [F.desc("net_amount"), F.asc("User_ID")], k,
                             rank_name="country_rank", salt_by=["User_ID"])
    return ranked.select("country", F.col("country_rank").cast("int"), "User_ID", "net_amount")


SPEND_RANK_WITHIN_COUNTRY_SQL = _EVENTS_CTE + _customers_cte() + """
, s AS (SELECT e.User_ID, upper(trim(c.Country)) AS country, coalesce(sum(e.amount), 0.0) AS net_amount
        FROM events e JOIN customers c USING (User_ID) WHERE c.Country IS NOT NULL GROUP BY 1, 2)
SELECT country, CAST(country_rank AS INTEGER) AS country_rank, User_ID, net_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY net_amount DESC, User_ID) AS country_rank FROM s)
WHERE country_rank <= 10
"""


def rfm_segments(spark: SparkSession, folder: str, as_of: str = "2015-07-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores of every customer with a purchase.

    Each measure is ranked by a global sort (no single-task window), then cut into five groups.
    """
    e = events(spark, folder)
    is_purchase = F.col("event_type") == "purchase"
    per_user = e.groupBy("User_ID").agg(
        F.max(F.when(is_purchase, F.col("event_ts"))).alias("_last"),
        F.sum(is_purchase.cast("long")).alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("monetary"),
    ).where(F.col("frequency") > 0)
    per_user = per_user.withColumn("recency_days", F.datediff(F.lit(as_of).cast("date"), F.to_date("_last")).cast("int"))
    per_user = materialize(per_user.drop("_last"))
    total = per_user.count()

    def scored(df: DataFrame, order, name: str) -> DataFrame:
        ranked = global_row_number(df, order, "_r")
        tile = tile_of_position(F.col("_r"), F.lit(total), 5)
        return ranked.withColumn(name, (F.lit(5) - tile).cast("int")).drop("_r")

    s = scored(per_user, [F.asc("recency_days"), F.asc("User_ID")], "r_score")
    s = scored(s, [F.desc("frequency"), F.asc("User_ID")], "f_score")
    s = scored(s, [F.desc("monetary"), F.asc("User_ID")], "m_score")
    seg = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    return s.select("User_ID", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", seg.alias("segment"))


RFM_SEGMENTS_SQL = _EVENTS_CTE + """
, u AS (SELECT User_ID, CAST(date_diff('day', CAST(max(CASE WHEN event_type = 'purchase' THEN event_ts END) AS DATE),
                                   DATE '2015-07-01') AS INTEGER) AS recency_days,
               CAST(sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS frequency,
               coalesce(sum(amount), 0.0) AS monetary
        FROM events GROUP BY User_ID HAVING CAST(sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) > 0),
s AS (SELECT *, CAST(6 - ntile(5) OVER (ORDER BY recency_days, User_ID) AS INTEGER) AS r_score,
             CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, User_ID) AS INTEGER) AS f_score,
             CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, User_ID) AS INTEGER) AS m_score FROM u)
SELECT User_ID, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s
"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    cust = customers(spark, folder).select("User_ID", F.trunc(parse_date("Date_Enroll"), "month").alias("cohort_month"))
    cust = cust.where(F.col("cohort_month").isNotNull())
    sizes = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    e = events(spark, folder, "purchase")
    active = e.select("User_ID", month_start("event_ts").alias("activity_month")).distinct()
    counts = active.join(cust, "User_ID").groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("n_active"))
    out = join_lookup(counts, sizes, "cohort_month", "inner")
    return out.select("cohort_month", "activity_month", "cohort_size", "n_active",
                      (F.col("n_active") / F.col("cohort_size")).alias("retention"))


_ENROLL_DATE_SQL = """coalesce(
    try_strptime(trim(Date_Enroll), '%Y-%m-%d'),
    CASE WHEN regexp_matches(trim(Date_Enroll), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$') THEN
      try_strptime(split_part(trim(Date_Enroll), '/', 1) || '/' || split_part(trim(Date_Enroll), '/', 2)
                   || '/20' || split_part(trim(Date_Enroll), '/', 3), '%m/%d/%Y') END)"""

COHORT_RETENTION_SQL = _EVENTS_CTE + _customers_cte() + f"""
, c AS (SELECT User_ID, CAST(date_trunc('month', {_ENROLL_DATE_SQL}) AS DATE) AS cohort_month FROM customers),
c2 AS (SELECT * FROM c WHERE cohort_month IS NOT NULL),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c2 GROUP BY 1),
a AS (SELECT DISTINCT User_ID, CAST(date_trunc('month', event_ts) AS DATE) AS activity_month FROM events
      WHERE event_type = 'purchase')
SELECT c2.cohort_month, a.activity_month, sz.cohort_size, count(*) AS n_active, count(*) / sz.cohort_size AS retention
FROM a JOIN c2 USING (User_ID) JOIN sz USING (cohort_month) GROUP BY 1, 2, 3
"""


def purchase_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between a customer's distinct purchase times: count, mean, median and longest, in hours.

    Previous times come from the bucketed ordered scan and the median from a global sort, so a
    customer with a huge history is spread over many tasks.
    """
    e = events(spark, folder, "purchase")
    times = e.select("User_ID", "event_ts").distinct().withColumn("_bucket", time_bucket("event_ts"))
    prev = running_max(times, ["User_ID"], "_bucket", [F.col("event_ts")], F.col("event_ts"), "_prev", inclusive=False)
    gaps = prev.withColumn("gap", hours_between("_prev", "event_ts"))
    stats = gaps.groupBy("User_ID").agg(
        F.count(F.lit(1)).alias("n_purchase_times"),
        F.avg("gap").alias("mean_gap_hours"),
        F.max("gap").alias("max_gap_hours"),
    ).where(F.col("n_purchase_times") >= 2)
    medians = exact_medians(gaps.where(F.col("gap").isNotNull()), ["User_ID"], "gap", "median_gap_hours")
    return stats.join(medians, "User_ID").select(
        "User_ID", "n_purchase_times", "mean_gap_hours", "median_gap_hours", "max_gap_hours")


PURCHASE_GAP_STATS_SQL = _EVENTS_CTE + """
, t AS (SELECT DISTINCT User_ID, event_ts FROM events WHERE event_type = 'purchase'),
g AS (SELECT User_ID, (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY User_ID ORDER BY event_ts))) / 3600000000.0 AS gap FROM t)
SELECT User_ID, count(*) AS n_purchase_times, avg(gap) AS mean_gap_hours, median(gap) AS median_gap_hours,
       max(gap) AS max_gap_hours
FROM g GROUP BY User_ID HAVING count(*) >= 2
"""


def returns_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    e = events(spark, folder)
    agg = e.groupBy("category").agg(
        F.sum(_is("event_type", "purchase")).alias("n_purchases"),
        F.sum(_is("event_type", "return")).alias("n_returns"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))), F.lit(0.0)).alias("_gross"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "return", F.col("amount"))), F.lit(0.0)).alias("_ret"),
    )
    return agg.select(
        "category", "n_purchases", "n_returns",
        F.when(F.col("n_purchases") > 0, F.col("n_returns") / F.col("n_purchases")).alias("return_rate"),
        F.when(F.col("_gross") != 0, -F.col("_ret") / F.col("_gross")).alias("returned_share"),
    )


RETURNS_RATE_BY_CATEGORY_SQL = _EVENTS_CTE + """
, a AS (SELECT category, CAST(sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS n_purchases,
               CAST(sum(CASE WHEN event_type = 'return' THEN 1 ELSE 0 END) AS BIGINT) AS n_returns,
               coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount END), 0.0) AS g,
               coalesce(sum(CASE WHEN event_type = 'return' THEN amount END), 0.0) AS r
        FROM events GROUP BY category)
SELECT category, n_purchases, n_returns,
       CASE WHEN n_purchases > 0 THEN n_returns / n_purchases END AS return_rate,
       CASE WHEN g <> 0 THEN -r / g END AS returned_share
FROM a
"""


def deal_share_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    e = events(spark, folder, "purchase")
    agg = e.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum(F.col("is_deal").cast("long")).alias("n_deal"),
        F.sum((~F.col("is_deal")).cast("long")).alias("n_no_deal"),
        F.sum(F.col("is_deal").isNull().cast("long")).alias("n_unknown"),
    ).fillna(0, ["n_deal", "n_no_deal"])
    known = F.col("n_deal") + F.col("n_no_deal")
    return agg.withColumn("deal_share", F.when(known > 0, F.col("n_deal") / known))


DEAL_SHARE_BY_CHANNEL_SQL = _EVENTS_CTE + """
SELECT channel, count(*) AS n_purchases, CAST(sum(CASE WHEN is_deal THEN 1 ELSE 0 END) AS BIGINT) AS n_deal,
       CAST(sum(CASE WHEN NOT is_deal THEN 1 ELSE 0 END) AS BIGINT) AS n_no_deal, CAST(sum(CASE WHEN is_deal IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unknown,
       CASE WHEN CAST(sum(CASE WHEN is_deal IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) > 0
            THEN CAST(sum(CASE WHEN is_deal THEN 1 ELSE 0 END) AS BIGINT) / CAST(sum(CASE WHEN is_deal IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) END AS deal_share
FROM events WHERE event_type = 'purchase' GROUP BY channel
"""


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: events, late events, redelivered copies and the worst lag in seconds."""
    raw = read_table(spark, folder, "purchase_events").select("event_id", "event_ts", "ingest_ts")
    copies = raw.groupBy("event_id", "event_ts", "ingest_ts").agg(F.count(F.lit(1)).alias("_copies"))
    lag = seconds_between_floor("event_ts", "ingest_ts")
    return copies.groupBy(F.to_date("ingest_ts").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum((lag > LATE_AFTER_SECONDS).cast("long")).alias("n_late"),
        F.sum(F.col("_copies") - 1).cast("long").alias("n_redelivered"),
        F.max(lag).cast("long").alias("max_lag_seconds"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH c AS (SELECT event_id, event_ts, ingest_ts, count(*) AS copies FROM purchase_events GROUP BY 1, 2, 3)
SELECT CAST(ingest_ts AS DATE) AS ingest_date, count(*) AS n_events,
       CAST(sum(CASE WHEN floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000) > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(sum(copies - 1) AS BIGINT) AS n_redelivered,
       CAST(max(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM c GROUP BY 1
"""


def fact_rows(e: DataFrame) -> DataFrame:
    """Cleaned purchase facts with a yyyymmdd date key, month and late flag."""
    late = micros_between("event_ts", "ingest_ts") > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    return e.select(
        "event_id", "User_ID", date_key("event_ts").alias("date_key"), month_start("event_ts").alias("event_month"),
        "event_type", "channel", "category", "quantity", "amount", "is_deal", late.alias("is_late"),
    )


def write_fact_months(facts: DataFrame, path: str) -> None:
    """Write facts partitioned by event_month, replacing only the months present in ``facts``.

    Dynamic partition overwrite leaves other months untouched, so reloading a month is idempotent.
    A range repartition on (event_month, event_id) keeps each month's rows in few contiguous tasks
    (few files per month) while still splitting a large month across many writers.
    """
    (facts.repartitionByRange("event_month", "event_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_month").parquet(path))


def purchase_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    path = output_path(spark, folder, "warehouse", "purchase_fact")
    write_fact_months(fact_rows(events(spark, folder)), path)
    facts = spark.read.parquet(path)
    return facts.select("event_id", "User_ID", "date_key", "event_month", "event_type", "channel", "category",
                        "quantity", "amount", "is_deal", "is_late")


PURCHASE_FACT_LOAD_SQL = _EVENTS_CTE + """
SELECT event_id, User_ID, CAST(strftime(event_ts, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(date_trunc('month', event_ts) AS DATE) AS event_month, event_type, channel, category, quantity, amount,
       is_deal, epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000 AS is_late
FROM events
"""


def hourly_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    e = events(spark, folder, "purchase")
    keyed = e.select(F.date_format("event_ts", "EEEE").alias("weekday"), F.hour("event_ts").cast("int").alias("hour"),
                     "User_ID", "amount")
    per_user = keyed.groupBy("weekday", "hour", "User_ID").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))
    return per_user.groupBy("weekday", "hour").agg(
        F.sum("_n").cast("long").alias("n_purchases"),
        F.coalesce(F.sum("_amt"), F.lit(0.0)).alias("amount"),
        F.count(F.lit(1)).alias("n_customers"),
    )


HOURLY_ACTIVITY_PROFILE_SQL = _EVENTS_CTE + """
SELECT dayname(event_ts) AS weekday, CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS n_purchases,
       coalesce(sum(amount), 0.0) AS amount, count(DISTINCT User_ID) AS n_customers
FROM events WHERE event_type = 'purchase' GROUP BY 1, 2
"""
