"""The warehouse calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.columns import date_key
from tablesmith.operators.joins import join_lookup
from tablesmith.session import output_path
from tablesmith.sources.tables import read_table

# The activity period the warehouse covers.
ACTIVITY_START = "2014-07-01"
ACTIVITY_END = "2015-06-30"


def calendar(spark: SparkSession, campaigns: DataFrame, start: str = ACTIVITY_START, end: str = ACTIVITY_END) -> DataFrame:
    """One row per date in [start, end] with keys, parts, ISO week, weekday and the running campaign.

    Each campaign window is expanded to its dates and equi-joined on the date (a lookup broadcast
    after its size is checked); the lowest campaign number wins if windows overlap.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("calendar_date"))
    running = campaigns.select("campaign_no", F.explode(F.sequence("start_date", "end_date")).alias("calendar_date"))
    running = running.groupBy("calendar_date").agg(F.min("campaign_no").alias("campaign_no"))
    per_day = join_lookup(days, running, "calendar_date", "left")
    return per_day.select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.month("calendar_date").alias("month"),
        F.dayofmonth("calendar_date").alias("day_of_month"),
        F.weekofyear("calendar_date").alias("iso_week"),
        F.date_format("calendar_date", "EEEE").alias("weekday_name"),
        F.dayofweek("calendar_date").isin(1, 7).alias("is_weekend"),
        F.col("campaign_no").cast("int").alias("campaign_no"),
    )


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar dimension for the activity period, replacing old output."""
    out = calendar(spark, read_table(spark, folder, "campaigns"))
    path = output_path(spark, folder, "warehouse", "date_dimension")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DATE_DIMENSION_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2014-07-01', DATE '2015-06-30', INTERVAL 1 DAY)) AS DATE) AS calendar_date)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key, calendar_date,
       CAST(year(calendar_date) AS INTEGER) AS year, CAST(month(calendar_date) AS INTEGER) AS month,
       CAST(day(calendar_date) AS INTEGER) AS day_of_month, CAST(weekofyear(calendar_date) AS INTEGER) AS iso_week,
       dayname(calendar_date) AS weekday_name, dayofweek(calendar_date) IN (0, 6) AS is_weekend,
       (SELECT min(campaign_no) FROM campaigns c WHERE d.calendar_date BETWEEN c.start_date AND c.end_date) AS campaign_no
FROM d
"""
