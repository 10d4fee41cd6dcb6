"""Model-based customer jobs on Spark ML: response propensity, spending segments, income imputation
and a per-category revenue forecast.

Training and scoring run as distributed Spark ML pipelines over the deduplicated customers. The
forecast fits each category's daily revenue series, whose length is bounded by the number of days
in the history rather than by the number of events.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.functions.columns import parse_date, trim_lower
from tablesmith.plans.customers import customers
from tablesmith.plans.sales import CATEGORIES, customer_purchase_summary, events
from tablesmith.session import output_path

SPEND_COLUMNS = ["MntWines", "MntFruits", "MntMeats", "MntFishs", "MntSweets", "MntGolds"]
COUNT_COLUMNS = ["NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases", "NumWebVisitsMonth", "NumDealsPurchases"]
FLAGS = ["AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5"]


def signed_log(amount: Column) -> Column:
    """Logarithmic scale for amounts of either sign."""
    return F.signum(amount.cast("double")) * F.log1p(F.abs(amount.cast("double")))


def customer_features(c: DataFrame) -> DataFrame:
    """Numeric and categorical model inputs from extract attributes (nulls left for the imputer)."""
    enrolled = parse_date("Date_Enroll")
    out = c.select(
        "User_ID",
        F.when(F.col("Response") == 1, 1.0).otherwise(0.0).alias("label"),
        F.col("Year_Birth").cast("double").alias("year_birth"),
        signed_log(F.col("Income")).alias("income"),
        F.datediff(enrolled, F.lit("2012-01-01").cast("date")).cast("double").alias("enrolled_days"),
        F.col("Kidhome").cast("double").alias("kidhome"),
        F.col("Teenhome").cast("double").alias("teenhome"),
        F.col("Recency").cast("double").alias("recency"),
        F.coalesce(F.col("Complain"), F.lit(0)).cast("double").alias("complain"),
        *[signed_log(F.col(c)).alias(c.lower()) for c in SPEND_COLUMNS],
        *[F.col(c).cast("double").alias(c.lower()) for c in COUNT_COLUMNS],
        *[F.when(F.col(c) == 1, 1.0).otherwise(0.0).alias(c.lower()) for c in FLAGS],
        F.coalesce(F.nullif(trim_lower("Education"), F.lit("")), F.lit("unknown")).alias("education"),
        F.coalesce(F.nullif(trim_lower("Marital_Status"), F.lit("")), F.lit("unknown")).alias("marital_status"),
    )
    return out


NUMERIC_FEATURES = (["year_birth", "income", "enrolled_days", "kidhome", "teenhome", "recency", "complain"]
                    + [c.lower() for c in SPEND_COLUMNS] + [c.lower() for c in COUNT_COLUMNS] + [c.lower() for c in FLAGS])
IMPUTED = ["year_birth", "income", "enrolled_days"]


def propensity_pipeline() -> Pipeline:
    stages = [
        Imputer(inputCols=IMPUTED, outputCols=[f"{c}_f" for c in IMPUTED], strategy="median"),
        StringIndexer(inputCols=["education", "marital_status"], outputCols=["education_i", "marital_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["education_i", "marital_i"], outputCols=["education_v", "marital_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_f" if c in IMPUTED else c for c in NUMERIC_FEATURES] + ["education_v", "marital_v"],
                        outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=100),
    ]
    return Pipeline(stages=stages)


def held_out(col: str = "User_ID"):
    """Customers whose id is divisible by 5 are kept out of training."""
    return F.pmod(F.col(col), F.lit(5)) == 0


def response_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on customers not held out, save the model, score every customer and write the scores."""
    feats = customer_features(customers(spark, folder)).cache()
    model = propensity_pipeline().fit(feats.where(~held_out()))
    model.write().overwrite().save(output_path(spark, folder, "models", "response_propensity"))
    scored = model.transform(feats).select("User_ID", vector_to_array("probability")[1].alias("score"))
    path = output_path(spark, folder, "scores", "response_propensity")
    scored.write.mode("overwrite").parquet(path)
    feats.unpersist()
    return spark.read.parquet(path)


def kmeans_customer_segments(spark: SparkSession, folder: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Spending segments from per-customer purchase counts and category spend (scaled, k-means)."""
    c = customers(spark, folder).select("User_ID", "Recency")
    summary = customer_purchase_summary(spark, folder)
    counts = ["num_web", "num_catalog", "num_store", "num_deals", "num_returns"]
    spend = [f"mnt_{cat}" for cat in CATEGORIES]
    joined = c.join(summary, "User_ID", "left").fillna(0, counts).fillna(0.0, spend)
    feats = joined.select("User_ID", *[F.log1p(F.col(x).cast("double")).alias(x) for x in counts],
                          *[signed_log(F.col(x)).alias(x) for x in spend],
                          (F.col(spend[0]) + F.col(spend[1]) + F.col(spend[2]) + F.col(spend[3]) + F.col(spend[4])
                           + F.col(spend[5])).alias("total_spend"),
                          (F.col("num_web") + F.col("num_catalog") + F.col("num_store")).alias("n_purchases"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=counts + spend, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=20, tol=1e-4),
    ])
    model = pipeline.fit(feats)
    model.write().overwrite().save(output_path(spark, folder, "models", "customer_segments"))
    out = model.transform(feats).select("User_ID", F.col("segment").cast("int"), "n_purchases", "total_spend")
    path = output_path(spark, folder, "scores", "customer_segments")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def impute_incomes(c: DataFrame) -> DataFrame:
    """User_ID, Income (missing ones predicted) and income_imputed for customers in extract layout.

    A linear model of spend, purchase counts, household and demographics is fitted on the known
    incomes (on a logarithmic scale, so that outliers weigh little) and applied to the missing ones.
    """
    feats = customer_features(c).drop("label")
    inputs = [x for x in NUMERIC_FEATURES if x != "income"]
    imputed = [x for x in IMPUTED if x != "income"]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=imputed, outputCols=[f"{x}_f" for x in imputed], strategy="median"),
        StringIndexer(inputCols=["education", "marital_status"], outputCols=["education_i", "marital_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["education_i", "marital_i"], outputCols=["education_v", "marital_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{x}_f" if x in imputed else x for x in inputs] + ["education_v", "marital_v"],
                        outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="income", regParam=0.001),
    ])
    model = pipeline.fit(feats.where(F.col("income").isNotNull()))
    predicted = model.transform(feats.where(F.col("income").isNull())).select("User_ID", F.col("prediction").alias("_pred"))
    return c.select("User_ID", "Income").join(predicted, "User_ID", "left").select(
        "User_ID",
        F.coalesce(F.col("Income"), F.greatest(F.expm1("_pred"), F.lit(0.0))).alias("Income"),
        F.col("Income").isNull().alias("income_imputed"),
    )


def income_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing incomes of the deduplicated customers and write the result."""
    out = impute_incomes(customers(spark, folder))
    path = output_path(spark, folder, "scores", "income_imputed")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FORECAST_SCHEMA = "category string, forecast_date date, forecast_net_amount double"


# Months at the end of a series that decide which forecast it gets.
BACKTEST_MONTHS = 6


def _designs(day: pd.DatetimeIndex, start: pd.Timestamp) -> list[np.ndarray]:
    """Inputs of the possible forecasts, simplest first: flat, by weekday, and by weekday with a trend."""
    flat = np.ones((len(day), 1))
    weekday = np.column_stack([flat, *[(day.weekday == d).astype(float) for d in range(1, 7)]])
    return [flat, weekday, np.column_stack([weekday, (day - start).days.to_numpy(dtype=float)])]


def _project(known: pd.Series, until: pd.DatetimeIndex) -> list[np.ndarray]:
    start = known.index[0]
    pairs = zip(_designs(known.index, start), _designs(until, start), strict=True)
    return [later @ np.linalg.lstsq(x, known.to_numpy(dtype=float), rcond=None)[0] for x, later in pairs]


def _fit_and_forecast(pdf: pd.DataFrame) -> pd.DataFrame:
    """Forecast one category's daily series for the month after it.

    Each of the last months is forecast from what was known before it. A forecast beyond the flat mean is
    used only if it came closer than every simpler one in all of them.
    """
    series = pd.Series(pdf["net"].to_numpy(), index=pd.DatetimeIndex(pdf["day"])).sort_index()
    last = series.index[-1]
    errors = []
    for months in range(1, BACKTEST_MONTHS + 1):
        cut = last - pd.DateOffset(months=months)
        known, truth = series[series.index <= cut], series[(series.index > cut) & (series.index <= cut + pd.DateOffset(months=1))]
        if len(known) >= 28:
            errors.append([np.abs(p - truth.to_numpy()).mean() for p in _project(known, truth.index)])
    best = 0
    for i in range(1, 3):
        if errors and all(e[i] < min(e[:i]) for e in errors):
            best = i
    horizon = pd.date_range(last + pd.Timedelta(days=1), last + pd.DateOffset(months=1), freq="D")
    return pd.DataFrame({"category": pdf["category"].iloc[0], "forecast_date": horizon.date, "forecast_net_amount": _project(series, horizon)[best]})


def daily_net_revenue(e: DataFrame) -> DataFrame:
    """Net revenue per (category, day) of every category, with days without events as zero."""
    e = e.where(F.col("category").isNotNull())
    daily = e.groupBy("category", F.to_date("event_ts").alias("day")).agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("net"))
    # One row per category; the whole period is that of all categories together.
    spans = daily.groupBy("category").agg(F.min("day").alias("s"), F.max("day").alias("t"))
    period = Window.partitionBy(F.lit(0))
    spans = spans.select("category", F.min("s").over(period).alias("s"), F.max("t").over(period).alias("t"))
    grid = spans.select("category", F.explode(F.sequence("s", "t")).alias("day"))
    return grid.join(daily, ["category", "day"], "left").fillna(0.0, ["net"])


def forecast_daily(daily: DataFrame) -> DataFrame:
    """Forecast each category's series (category, day, net) for the month after its last day."""
    return daily.groupBy("category").applyInPandas(_fit_and_forecast, FORECAST_SCHEMA)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net revenue per category for the month after the history ends.

    The events are reduced to one row per (category, day) by a distributed aggregate; only that
    series (one value per day) reaches each forecasting task.
    """
    return forecast_daily(daily_net_revenue(events(spark, folder)))
