"""Model jobs judged on held-out data or against brute force."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablesmith.plans import buyers, models
from tablesmith.plans.customers import customers
from tablesmith.plans.sales import events
from tablesmith.plans.visits import visits


def test_income_imputation_beats_median_on_held_out_incomes(spark, sf01):
    c = customers(spark, sf01).where(F.col("Income").isNotNull() & (F.col("Income") <= 600000))
    hidden = F.pmod(F.col("User_ID"), F.lit(5)) == 0
    masked = c.withColumn("Income", F.when(hidden, F.lit(None).cast("double")).otherwise(F.col("Income")))
    filled = {r["User_ID"]: r["Income"] for r in models.impute_incomes(masked).where("income_imputed").collect()}
    truth = {r["User_ID"]: r["Income"] for r in c.where(hidden).collect()}
    known = np.array([r["Income"] for r in c.where(~hidden).collect()])
    assert filled.keys() == truth.keys()
    err = np.mean([abs(filled[k] - truth[k]) for k in truth])
    baseline = np.mean([abs(np.median(known) - truth[k]) for k in truth])
    assert err < baseline


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_is_never_worse_than_the_flat_mean(spark, sf01, scale):
    daily = models.daily_net_revenue(events(spark, os.path.join(os.path.dirname(sf01), scale))).cache()
    last = daily.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=30)
    train = daily.where(F.col("day") <= F.lit(cut))
    fc = {(r["category"], r["forecast_date"]): r["forecast_net_amount"] for r in models.forecast_daily(train).collect()}
    held = [(r["category"], r["day"], r["net"]) for r in daily.where(F.col("day") > F.lit(cut)).collect()]
    means = {r["category"]: r["m"] for r in train.groupBy("category").agg(F.avg("net").alias("m")).collect()}
    scored = [(abs(fc[(c, d)] - y), abs(means[c] - y)) for c, d, y in held if (c, d) in fc]
    assert len(scored) >= 0.9 * len(held)
    model_err = np.mean([a for a, _ in scored])
    flat_err = np.mean([b for _, b in scored])
    assert model_err <= flat_err * (1 + 1e-9)


def test_forecast_follows_clear_weekdays():
    days = pd.date_range("2015-01-01", "2015-06-30")
    out = models._fit_and_forecast(pd.DataFrame({"category": "x", "day": days, "net": 100.0 + 50 * (days.weekday == 5) + 0.1 * np.arange(len(days))}))
    saturday = np.array([d.weekday() == 5 for d in out["forecast_date"]])
    assert len(out) == 31 - 1 and out["forecast_net_amount"][saturday].min() > out["forecast_net_amount"][~saturday].max() + 40


def test_next_month_buyers(spark, sf01, tmp_path):
    bought, seen = events(spark, sf01, "purchase"), visits(spark, sf01)
    scores = {r["User_ID"]: r["score"] for r in buyers.score_buyers(bought, seen, buyers.AS_OF, str(tmp_path / "model")).collect()}
    landed = F.col("ingest_ts") < F.lit(buyers.AS_OF).cast("timestamp_ntz")
    assert scores.keys() == {r[0] for r in bought.where(landed).select("User_ID").distinct().collect()}
    june = {r[0] for r in bought.where(F.trunc("event_ts", "month") == F.lit(buyers.AS_OF)).select("User_ID").distinct().collect()}
    rank = pd.Series(scores).rank()
    hit = rank.index.isin(june)
    auc = (rank[hit].sum() - hit.sum() * (hit.sum() + 1) / 2) / (hit.sum() * (~hit).sum())
    assert auc >= 0.75 and all(0 <= s <= 1 for s in scores.values())
    again = buyers.score_buyers(bought.where(landed), seen.where(landed), buyers.AS_OF, str(tmp_path / "again")).collect()
    assert {r["User_ID"]: r["score"] for r in again} == scores


def test_cut_offs_cross_the_year():
    assert buyers.cut_offs("2015-02-01", 3) == ["2015-02-01", "2015-01-01", "2014-12-01", "2014-11-01"]


def test_segments_are_nearest_centres(spark, sf001):
    from tablesmith.session import output_path

    seg = {r["User_ID"]: r["segment"] for r in models.kmeans_customer_segments(spark, sf001).collect()}
    model = PipelineModel.load(output_path(spark, sf001, "models", "customer_segments"))
    centres = np.array(model.stages[-1].clusterCenters())
    c = customers(spark, sf001).select("User_ID", "Recency")
    summary = models.customer_purchase_summary(spark, sf001)
    counts = ["num_web", "num_catalog", "num_store", "num_deals", "num_returns"]
    spend = [f"mnt_{x}" for x in models.CATEGORIES]
    joined = c.join(summary, "User_ID", "left").fillna(0, counts).fillna(0.0, spend)
    feats = joined.select("User_ID", *[F.log1p(F.col(x).cast("double")).alias(x) for x in counts],
                          *[F.log1p(F.greatest(F.col(x), F.lit(0.0))).alias(x) for x in spend])
    scaled = model.stages[0].transform(feats)
    scaled = model.stages[1].transform(scaled).select("User_ID", vector_to_array("features").alias("f"))
    for r in scaled.collect():
        d = ((centres - np.array(r["f"])) ** 2).sum(axis=1)
        assert seg[r["User_ID"]] == int(np.argmin(d))


def test_propensity_scores_are_reproducible(spark, sf001):
    first = sorted(tuple(r) for r in models.response_propensity_model(spark, sf001).collect())
    second = sorted(tuple(r) for r in models.response_propensity_model(spark, sf001).collect())
    assert first == second
