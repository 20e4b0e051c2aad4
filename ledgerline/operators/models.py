"""Order-level classifiers trained with Spark ML on a time-based split.

Both models turn the gold fact table into one feature row per order with
built-in aggregates, train a logistic regression on orders purchased before a
cutoff and score later orders. The fitted coefficients become a plain column
expression, so scoring needs no model object on the executors.

- ``late_delivery``: uses only what is known at purchase (lines, sellers'
  late rate in the training period, prices, freight, promised lead time,
  purchase calendar); never delivery dates, flags or reviews of scored orders.
- ``negative_review``: uses the order's lines and delivery outcome; never the
  review columns of scored orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.joins import join_small
from ledgerline.session import stored

TRAIN_BEFORE = dt.datetime(2018, 4, 1)
SCORE_UNTIL = dt.datetime(2018, 8, 1)


def _probability(train: DataFrame, features: list[str], label: str) -> Column:
    """Fit on the training rows; the chance of label 1 as an expression over the features."""
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(train)
    model = LogisticRegression(labelCol=label, featuresCol="features", regParam=0.01).fit(rows.select("features", label))
    total = F.lit(float(model.intercept))
    for name, weight in zip(features, model.coefficients):
        total += F.col(name) * float(weight)
    return 1 / (1 + F.exp(-total))


def _filled(rows: DataFrame, features: list[str]) -> DataFrame:
    """Missing feature values as -1."""
    return rows.fillna(-1.0, subset=features)


def _purchase_features(fact: DataFrame) -> DataFrame:
    lead = F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date("purchase_timestamp"))
    return fact.groupBy("order_id").agg(
        F.min("purchase_timestamp").alias("purchase_timestamp"),
        F.max("delivered_date").alias("delivered_date"),
        F.max("delay_flag").alias("late"),
        F.count(F.lit(1)).cast(T.DoubleType()).alias("lines"),
        F.count_distinct("seller_id").cast(T.DoubleType()).alias("sellers"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
        F.max(lead).cast(T.DoubleType()).alias("lead_days"),
    ).withColumns({
        "freight_share": F.col("freight_total") / (F.col("price_total") + F.lit(1.0)),
        "month": F.month("purchase_timestamp").cast(T.DoubleType()),
        "weekday": F.dayofweek("purchase_timestamp").cast(T.DoubleType()),
        "hour": F.hour("purchase_timestamp").cast(T.DoubleType()),
    })


def late_delivery(fact: DataFrame, train_before: dt.datetime = TRAIN_BEFORE,
                  score_until: dt.datetime = SCORE_UNTIL) -> DataFrame:
    """Probability that each order purchased in [train_before, score_until) arrives late."""
    # Read four times below: stored once, the fact table's own joins run once.
    fact = stored(fact.select("order_id", "seller_id", "price", "freight_value", "purchase_timestamp", "delivered_date",
                              "order_estimated_delivery_date", "delay_flag"), "delivery-lines")
    orders = _purchase_features(fact).where(F.col("delivered_date").isNotNull())
    purchased = F.col("purchase_timestamp")
    train_ids = orders.where(purchased < F.lit(train_before)).select("order_id")
    # Sellers' late rate over training orders only (one row per seller, a small table).
    history = (fact.join(train_ids, "order_id", "left_semi")
               .where(F.col("delivered_date").isNotNull())
               .groupBy("seller_id").agg(F.avg("delay_flag").alias("seller_late_rate"),
                                         F.count(F.lit(1)).cast(T.DoubleType()).alias("seller_lines")))
    per_order = (join_small(fact.select("order_id", "seller_id"), history, "seller_id", "left")
                 .groupBy("order_id").agg(F.max("seller_late_rate").alias("seller_late_rate"),
                                          F.min("seller_lines").alias("seller_lines")))
    rows = orders.join(per_order, "order_id", "left").withColumn("label", F.col("late").cast("double"))
    features = ["lines", "sellers", "price_total", "freight_total", "lead_days", "freight_share",
                "month", "weekday", "hour", "seller_late_rate", "seller_lines"]
    rows = stored(_filled(rows, features), "delivery-features")
    train = rows.where(purchased < F.lit(train_before))
    score = rows.where((purchased >= F.lit(train_before)) & (purchased < F.lit(score_until)))
    return score.select("order_id", _probability(train, features, "label").alias("late_probability"))


def negative_review(fact: DataFrame, review_rollup: DataFrame,
                    train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Probability that each order purchased from ``train_before`` on gets a score of 2 or less."""
    days_late = F.datediff(F.to_date("delivered_date"), F.to_date("order_estimated_delivery_date"))
    outcome = fact.groupBy("order_id").agg(
        F.min("purchase_timestamp").alias("purchase_timestamp"),
        F.count(F.lit(1)).cast(T.DoubleType()).alias("lines"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
        F.max("delivery_days").cast(T.DoubleType()).alias("delivery_days"),
        F.max("delay_flag").cast(T.DoubleType()).alias("late"),
        F.max("on_time_flag").cast(T.DoubleType()).alias("on_time"),
        F.max(days_late).cast(T.DoubleType()).alias("days_late"),
        F.max(F.col("delivered_date").isNull().cast("double")).alias("undelivered"),
        F.max((F.col("order_status") == "delivered").cast("double")).alias("status_delivered"),
        F.max((F.col("order_status").isin("canceled", "unavailable")).cast("double")).alias("cancelled"),
    )
    scores = review_rollup.where(F.col("review_score").isNotNull()).select(
        "order_id", (F.col("review_score") <= 2).cast("double").alias("label"))
    rows = outcome.join(scores, "order_id", "inner")
    features = ["lines", "price_total", "freight_total", "delivery_days", "late", "on_time",
                "days_late", "undelivered", "status_delivered", "cancelled"]
    rows = stored(_filled(rows, features), "review-features")  # read to train and to score
    purchased = F.col("purchase_timestamp")
    chance = _probability(rows.where(purchased < F.lit(train_before)), features, "label")
    return rows.where(purchased >= F.lit(train_before)).select("order_id", chance.alias("negative_probability"))
