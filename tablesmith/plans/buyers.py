"""Which earlier buyers will buy again next month, learned from earlier months of the same tables.

Features and labels are cut at points in time: a cut-off's features use only rows that had landed by
then, its label is whether the customer bought in the month after. The model is chosen by how it ranks
the customers of the last known month, and then learns from all known months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.plans.sales import events
from tablesmith.plans.visits import visits
from tablesmith.session import output_path, stage_table

AS_OF = "2015-06-01"
# Known months before the scored one that the model learns from.
MONTHS = 3
WINDOW_DAYS = (30, 90, 180)
SEED = 42


def cut_offs(as_of: str, months: int = MONTHS) -> list[str]:
    """The first day that is scored, and those as many months earlier as there are to learn from."""
    first = dt.date.fromisoformat(as_of)
    back = [first.year * 12 + first.month - 1 - n for n in range(months + 1)]
    return [first.replace(year=m // 12, month=m % 12 + 1, day=min(first.day, 28) if n else first.day).isoformat() for n, m in enumerate(back)]


def _at_cut_offs(rows: DataFrame, ts: str, cuts: list[str]) -> DataFrame:
    """A copy of every row for each cut-off, with its age in days then (negative for later rows)."""
    cut = F.explode(F.array(*[F.lit(c).cast("date") for c in cuts])).alias("cut")
    return rows.select("*", cut).withColumn("age", F.datediff("cut", F.to_date(ts)))


def _windows(known: Column, name: str) -> list[Column]:
    counts = [F.count_if(known & (F.col("age") <= days)).alias(f"{name}_{days}") for days in WINDOW_DAYS]
    recency = F.coalesce(F.min(F.when(known, F.col("age"))), F.lit(2 * WINDOW_DAYS[-1]))
    return [*counts, F.least(recency, F.lit(2 * WINDOW_DAYS[-1])).alias(f"{name}_age")]


def buyer_history(purchases: DataFrame, visits: DataFrame, as_of: str, months: int = MONTHS) -> DataFrame:
    """One row per cut-off and customer who had bought by then: ``features`` and, if known, ``label``."""
    cuts = cut_offs(as_of, months)
    landed = F.col("ingest_ts") < F.lit(as_of).cast("timestamp_ntz")
    known = F.col("ingest_ts") < F.col("cut").cast("timestamp_ntz")
    bought = _at_cut_offs(purchases.where(landed).select("User_ID", "event_ts", "ingest_ts"), "event_ts", cuts)
    in_month = (F.col("age") <= 0) & (F.to_date("event_ts") < F.add_months("cut", 1))
    bought = bought.groupBy("User_ID", "cut").agg(
        *_windows(known, "bought"), F.count_if(known).alias("n_known"), F.least(F.max(F.when(known, F.col("age"))), F.lit(WINDOW_DAYS[-1])).alias("tenure"),
        F.max(F.when(in_month, 1.0).otherwise(0.0)).alias("label"))
    seen = visits.where(landed & F.col("User_ID").isNotNull()).select("User_ID", "visit_ts", "ingest_ts")
    seen = _at_cut_offs(seen, "visit_ts", cuts).where(known).groupBy("User_ID", "cut").agg(*_windows(known, "visited"))
    numbers = [c for c in (*bought.columns, *seen.columns) if c.startswith(("bought", "visited"))] + ["tenure"]
    both = bought.where(F.col("n_known") > 0).join(seen, ["User_ID", "cut"], "left").fillna(2 * WINDOW_DAYS[-1], ["visited_age"]).fillna(0)
    both = both.select("User_ID", "cut", "label", *[F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).alias(c) for c in numbers])
    return VectorAssembler(inputCols=numbers, outputCol="features").transform(both).select("User_ID", "cut", "label", "features")


def _candidates() -> list[Pipeline]:
    scale = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    return [
        Pipeline(stages=[scale, LogisticRegression(featuresCol="scaled", regParam=0.01)]),
        Pipeline(stages=[GBTClassifier(maxDepth=3, maxIter=20, stepSize=0.2, seed=SEED)]),
    ]


def train_on_earlier_months(history: DataFrame, as_of: str) -> PipelineModel:
    """The candidate that ranks the last known month best after learning from earlier ones, trained on all."""
    known = history.where(F.col("cut") < F.lit(as_of).cast("date"))
    last = F.lit(cut_offs(as_of, 1)[1]).cast("date")
    evaluator = BinaryClassificationEvaluator()
    quality = [evaluator.evaluate(c.fit(known.where(F.col("cut") < last)).transform(known.where(F.col("cut") == last))) for c in _candidates()]
    return _candidates()[quality.index(max(quality))].fit(known)


def score_buyers(purchases: DataFrame, visits: DataFrame, as_of: str, model_path: str) -> DataFrame:
    """Probability that each customer with a purchase landed before ``as_of`` buys in the month from then on.

    Rows that landed later change nothing. The trained model is saved at ``model_path``.
    """
    history = stage_table(buyer_history(purchases, visits, as_of).repartition("User_ID").sortWithinPartitions("User_ID", "cut"), "buyer-history")
    model = train_on_earlier_months(history, as_of)
    model.write().overwrite().save(model_path)
    scored = model.transform(history.where(F.col("cut") == F.lit(as_of).cast("date")))
    return scored.select("User_ID", vector_to_array("probability")[1].alias("score"))


def next_month_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Score every earlier buyer for June 2015, save the model and write the scores as a table."""
    scores = score_buyers(events(spark, folder, "purchase"), visits(spark, folder), AS_OF, output_path(spark, folder, "models", "next_month_buyers"))
    path = output_path(spark, folder, "scores", "next_month_buyers")
    scores.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
