"""Web-visit jobs: campaign tracking parameters, monthly visit counts, sessions and anonymous traffic.

Visits are web_visits with one row per ``visit_id`` (repeats are identical rows). Channels are
matched case- and space-insensitively to the four site channels; anything else is ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.columns import canonical_channel, month_start
from tablesmith.operators.ordered import sessionize
from tablesmith.sources.tables import read_table

SESSION_GAP_SECONDS = 30 * 60


def unique_visits(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates(["visit_id"])


def visits(spark: SparkSession, folder: str) -> DataFrame:
    return unique_visits(read_table(spark, folder, "web_visits"))


_VISITS_CTE = "WITH visits AS (SELECT DISTINCT * FROM web_visits)\n"

CHANNEL_SQL = """CASE lower(trim(source_channel)) WHEN 'landing page' THEN 'Landing Page' WHEN 'website' THEN 'Website'
  WHEN 'email' THEN 'Email' WHEN 'facebook' THEN 'Facebook' ELSE 'unknown' END"""


# --- tracking parameters --------------------------------------------------------------------------

def url_path(url: Column) -> Column:
    """The path between host and query (or fragment) of an absolute URL."""
    return F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)


def url_query(url: Column) -> Column:
    return F.regexp_extract(url, r"\?([^#]*)", 1)


def query_param(query: Column, name: str) -> Column:
    """Raw value of the first ``name=`` parameter of a query string, null when absent (no decoding)."""
    pattern = rf"(^|&){name}=([^&]*)"
    return F.when(query.rlike(rf"(^|&){name}="), F.regexp_extract(query, pattern, 2))


def tracking_parameters(v: DataFrame) -> DataFrame:
    q = url_query(F.col("landing_url"))
    out = v.select(
        "visit_id",
        url_path(F.col("landing_url")).alias("path"),
        query_param(q, "utm_source").alias("utm_source"),
        query_param(q, "utm_campaign").alias("utm_campaign"),
        query_param(q, "sid").alias("sid"),
    )
    number = F.regexp_extract("utm_campaign", r"^cmp([0-9]+)$", 1)
    return out.withColumn("campaign_from_url", F.when(F.col("utm_campaign").rlike(r"^cmp[0-9]+$"), number.try_cast("int")))


def utm_parameter_extraction(spark: SparkSession, folder: str) -> DataFrame:
    return tracking_parameters(visits(spark, folder))


UTM_PARAMETER_EXTRACTION_SQL = _VISITS_CTE + """
, q AS (SELECT visit_id, landing_url, regexp_extract(landing_url, '\\?([^#]*)', 1) AS query FROM visits),
p AS (SELECT visit_id, regexp_extract(landing_url, '^[^:/?#]+://[^/?#]*([^?#]*)', 1) AS path,
        CASE WHEN regexp_matches(query, '(^|&)utm_source=') THEN regexp_extract(query, '(^|&)utm_source=([^&]*)', 2) END AS utm_source,
        CASE WHEN regexp_matches(query, '(^|&)utm_campaign=') THEN regexp_extract(query, '(^|&)utm_campaign=([^&]*)', 2) END AS utm_campaign,
        CASE WHEN regexp_matches(query, '(^|&)sid=') THEN regexp_extract(query, '(^|&)sid=([^&]*)', 2) END AS sid
      FROM q)
SELECT *, CASE WHEN regexp_full_match(utm_campaign, 'cmp[0-9]+') THEN TRY_CAST(substr(utm_campaign, 4) AS INTEGER) END
       AS campaign_from_url
FROM p
"""


# --- counts ---------------------------------------------------------------------------------------

def monthly_web_visits(spark: SparkSession, folder: str) -> DataFrame:
    v = visits(spark, folder).where(F.col("User_ID").isNotNull())
    return v.groupBy("User_ID", month_start("visit_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).cast("long").alias("total_duration_s"),
        F.count("campaign_no").alias("n_campaign_visits"),
    )


MONTHLY_WEB_VISITS_SQL = _VISITS_CTE + """
SELECT User_ID, CAST(date_trunc('month', visit_ts) AS DATE) AS month, count(*) AS n_visits,
       CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS total_duration_s, count(campaign_no) AS n_campaign_visits
FROM visits WHERE User_ID IS NOT NULL GROUP BY 1, 2
"""


def anonymous_visit_share(spark: SparkSession, folder: str) -> DataFrame:
    v = visits(spark, folder)
    return v.groupBy(F.to_date("visit_ts").alias("visit_date"), canonical_channel("source_channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.sum(F.col("User_ID").isNull().cast("long")).alias("n_anonymous"),
    ).withColumn("anonymous_share", F.col("n_anonymous") / F.col("n_visits"))


ANONYMOUS_VISIT_SHARE_SQL = _VISITS_CTE + f"""
SELECT CAST(visit_ts AS DATE) AS visit_date, {CHANNEL_SQL} AS channel, count(*) AS n_visits,
       CAST(sum(CASE WHEN User_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_anonymous,
       CAST(sum(CASE WHEN User_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT) / count(*) AS anonymous_share
FROM visits GROUP BY 1, 2
"""


# --- sessions -------------------------------------------------------------------------------------

def visit_sessions(v: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of identified visitors: a new session starts after more than ``gap_seconds`` idle.

    Session starts come from the bucketed ordered scan (no per-customer single-task window); the
    per-session figures are ordinary aggregates.
    """
    known = v.where(F.col("User_ID").isNotNull()).select(
        "User_ID", "visit_id", "visit_ts", canonical_channel("source_channel").alias("_channel"))
    tagged = sessionize(known, "User_ID", "visit_ts", "visit_id", gap_seconds)
    first = F.min(F.struct("visit_ts", "visit_id", "_channel"))
    return tagged.groupBy("User_ID", "session_start").agg(
        F.max("visit_ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_visits"),
        first.getField("_channel").alias("first_channel"),
    )


def sessionize_web_visits(spark: SparkSession, folder: str) -> DataFrame:
    return visit_sessions(visits(spark, folder))


SESSIONIZE_WEB_VISITS_SQL = _VISITS_CTE + f"""
, k AS (SELECT User_ID, visit_id, visit_ts, {CHANNEL_SQL} AS channel FROM visits WHERE User_ID IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(visit_ts) OVER w IS NULL
                      OR epoch_us(visit_ts) - epoch_us(lag(visit_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS is_start
      FROM k WINDOW w AS (PARTITION BY User_ID ORDER BY visit_ts, visit_id)),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY User_ID ORDER BY visit_ts, visit_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT User_ID, min(visit_ts) AS session_start, max(visit_ts) AS session_end, count(*) AS n_visits,
       arg_min(channel, (visit_ts, visit_id)) AS first_channel
FROM s GROUP BY User_ID, sid
"""
