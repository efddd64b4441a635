"""How likely past buyers are to order again soon, learned from earlier periods."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import line_amount
from emporia.operators.cleaning import dedupe_order_items
from emporia.schemas import LINE_KEY

# Earlier periods to learn from; four of ninety days cover all seasons.
TRAINING_PERIODS = 4
RECENT_DAYS = (30, 90, 365)
FEATURES = ["orders", "order_recency", "order_span", "spend", "visits", "visit_recency",
            *[f"{kind}_{days}" for kind in ("orders", "visits") for days in RECENT_DAYS]]


def _at(moment: dt.datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _per_moment(df: DataFrame, moments: list[dt.datetime], since: str) -> DataFrame:
    """Each row once for every moment at or after its `since`."""
    all_moments = F.array(*map(_at, moments))
    return df.withColumn("moment", F.explode(F.filter(all_moments, lambda m: m >= F.col(since))))


def _history(df: DataFrame, moments: list[dt.datetime], date: str, kind: str) -> DataFrame:
    """Per customer and moment: how many rows were known, how recent the last is, and how many are recent."""
    age = F.datediff("moment", date)
    return _per_moment(df, moments, "known").groupBy("customer_id", "moment").agg(
        F.count(F.lit(1)).alias(f"{kind}s"), F.min(age).alias(f"{kind}_recency"),
        (F.max(age) - F.min(age)).alias(f"{kind}_span"),
        *[F.count_if(age < days).alias(f"{kind}s_{days}") for days in RECENT_DAYS])


def buyer_histories(orders: DataFrame, items: DataFrame, sessions: DataFrame, cutoff: dt.datetime,
                    horizon: dt.timedelta) -> DataFrame:
    """What was known of each buyer at the cutoff and at earlier moments, and whether they ordered again.

    A row is known once both its own date and its load time have passed. Whether
    a buyer ordered within the horizon after an earlier moment is told by the
    orders known at the cutoff only.
    """
    moments = [cutoff - k * horizon for k in range(TRAINING_PERIODS + 1)]
    orders = orders.where("customer_id IS NOT NULL").select(
        "order_id", "customer_id", "order_date", F.greatest("order_date", "loaded_at").alias("known"))
    visits = sessions.where("customer_id IS NOT NULL").select(
        "customer_id", "session_id", "session_date", F.greatest("session_date", "loaded_at").alias("known")).distinct()
    lines = dedupe_order_items(items.where("quantity > 0").select(*LINE_KEY, "loaded_at")).join(orders, "order_id")
    spend = (_per_moment(lines.withColumn("known", F.greatest("known", "loaded_at")), moments, "known")
             .groupBy("customer_id", "moment").agg(F.sum(line_amount()).cast("double").alias("spend")))
    later = F.filter(F.array(*map(_at, moments)), lambda m: (
        (m < F.col("order_date")) & (F.col("order_date") <= m + F.lit(horizon))
        & ((m == _at(cutoff)) | (F.col("known") <= _at(cutoff)))))
    again = (orders.select("customer_id", F.explode(later).alias("moment")).distinct()
             .withColumn("bought_again", F.lit(True)))
    keys = ["customer_id", "moment"]
    return (_history(orders, moments, "order_date", "order").join(spend, keys, "left")
            .join(_history(visits, moments, "session_date", "visit").drop("visit_span"), keys, "left")
            .join(again, keys, "left").fillna({"bought_again": False, "visit_recency": 10_000}).fillna(0))


def predict_repeat_buyers(orders: DataFrame, items: DataFrame, sessions: DataFrame,
                          horizon: dt.timedelta = dt.timedelta(days=90)) -> DataFrame:
    """The probability that each past buyer orders again within the horizon, and whether they did.

    The cutoff is one horizon before the latest order. A logistic regression
    learns from buyers' histories at earlier moments and is applied to what was
    known at the cutoff. known_orders is the plain order count, to compare with.
    Without two outcomes to learn from, every probability is the earlier share of
    repeat buyers, or one half without any earlier buyer.
    """
    latest = orders.agg(F.max("order_date")).first()[0]
    cutoff = (latest or dt.datetime(1970, 1, 1)) - horizon
    histories = buyer_histories(orders, items, sessions, cutoff, horizon).persist()
    rows = histories.select("customer_id", "moment", "bought_again", F.col("orders").alias("known_orders"),
                            F.col("bought_again").cast("double").alias("label"),
                            *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in FEATURES])
    past, now = rows.where(F.col("moment") < _at(cutoff)), rows.where(F.col("moment") == _at(cutoff))
    share = past.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        scored = now.withColumn("p", F.lit(0.5 if share is None else share))
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                                 LogisticRegression(regParam=1e-4, maxIter=100)]).fit(past)
        scored = model.transform(now).withColumn("p", vector_to_array("probability")[1]).drop("probability")
    return scored.select("customer_id", F.col("p").alias("probability"), "bought_again", "known_orders")


def ranking_quality(predictions: DataFrame) -> DataFrame:
    """How well predictions rank repeat buyers before others, beside ranking by order count.

    Both are the chance that a random repeat buyer is ranked above a random other
    buyer, ties counting half. Mean probability and actual share follow.
    """
    spark = predictions.sparkSession
    rows = predictions.select(F.col("bought_again").cast("double").alias("label"), "probability",
                              F.col("known_orders").cast("double").alias("known_orders"))
    quality = [BinaryClassificationEvaluator(rawPredictionCol=c, numBins=0).evaluate(rows)
               for c in ("probability", "known_orders")]
    totals = rows.agg(F.count(F.lit(1)), F.avg("probability"), F.avg("label")).first()
    return spark.createDataFrame([(totals[0], *quality, totals[1], totals[2])],
                                 "buyers long, model_quality double, order_count_quality double, "
                                 "mean_probability double, repeat_share double")
