"""Gold layer: the item-grain fact table and its KPI marts.

The fact keeps one row per order line. Payments and reviews are rolled up to
one row per order *before* they are joined, so an order with several payments
or reviews never multiplies its lines. Every join is on ``order_id``: each
input is shuffled once by that key and the joins then line up partition by
partition, with no further exchange.

Marts group the fact by one key. Sums and means of money are exact decimals
rounded half away from zero (see ``ledgerline.functions.exact``); distinct
counts are exact. Business conventions kept on purpose:

- an unreviewed order scores 0, and averages are weighted by line;
- the order's whole payment value repeats on each of its lines;
- the payment type is the alphabetically last one, not the largest payment's;
- cancelled orders count as sales;
- a line delivered after the estimate is late even on the estimated day, and
  undelivered lines count against a seller's on-time rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.exact import (exact_mean, exact_mean_int, exact_mean_score, exact_percent,
                                        exact_sum, exact_total)

FACT_COLUMNS = (
    "order_id", "order_item_id", "customer_id", "product_id", "seller_id", "price",
    "freight_value", "total_amount", "payment_value", "payment_type", "avg_installments",
    "order_status", "purchase_timestamp", "delivered_date", "order_estimated_delivery_date",
    "review_score", "delivery_days", "delay_flag", "on_time_flag",
)


# The silver columns the fact table reads, per input table, in argument order.
FACT_INPUTS = {
    "orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
               "order_delivered_customer_date", "order_estimated_delivery_date"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value"),
    "order_payments": ("order_id", "payment_type", "payment_installments", "payment_value"),
    "order_reviews": ("order_id", "review_score"),
}


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total paid, alphabetically last type, mean installments."""
    return payments.groupBy("order_id").agg(
        exact_total("payment_value").alias("payment_value"),
        F.max("payment_type").alias("payment_type"),
        F.avg("payment_installments").cast(T.DoubleType()).alias("avg_installments"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: mean of the non-NULL review scores."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").cast(T.DoubleType()).alias("review_score"))


def delivery_days(delivered: Column, purchased: Column) -> Column:
    """Calendar days from the purchase date to the delivery date; may be negative."""
    return F.datediff(F.to_date(delivered), F.to_date(purchased))


def fact_order_items(orders: DataFrame, items: DataFrame, payments: DataFrame,
                     reviews: DataFrame) -> DataFrame:
    """One row per order line whose order exists, with order, payment and review measures."""
    o = orders.select(
        "order_id", "customer_id", "order_status",
        F.col("order_purchase_timestamp").alias("purchase_timestamp"),
        F.col("order_delivered_customer_date").alias("delivered_date"),
        "order_estimated_delivery_date",
    )
    i = items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                     "freight_value")
    joined = (i.join(o, "order_id", "inner")
              .join(payment_rollup(payments), "order_id", "left")
              .join(review_rollup(reviews).withColumnRenamed("review_score", "order_score"),
                    "order_id", "left"))
    delivered, estimated = F.col("delivered_date"), F.col("order_estimated_delivery_date")
    return joined.select(
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id", "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_amount"),
        "payment_value", "payment_type", "avg_installments", "order_status",
        "purchase_timestamp", "delivered_date", "order_estimated_delivery_date",
        F.coalesce(F.col("order_score"), F.lit(0.0)).alias("review_score"),
        delivery_days(delivered, F.col("purchase_timestamp")).alias("delivery_days"),
        F.when(delivered > estimated, 1).otherwise(0).alias("delay_flag"),
        F.when(delivered <= estimated, 1).otherwise(0).alias("on_time_flag"),
    )


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order: item count, rounded totals, status, dates, mean delivery days."""
    return fact.groupBy("order_id").agg(
        F.count("order_item_id").alias("total_items"),
        exact_sum("price", 2).alias("total_price"),
        exact_sum("freight_value", 2).alias("total_freight"),
        exact_sum("total_amount", 2).alias("total_amount"),
        F.max("order_status").alias("order_status"),
        F.min("purchase_timestamp").alias("purchase_date"),
        F.max("delivered_date").alias("delivered_date"),
        exact_mean_int("delivery_days").alias("delivery_days"),
    )


def customer_metrics(fact: DataFrame) -> DataFrame:
    """One row per customer account: orders, spend, mean line value, recency, score."""
    return fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        exact_sum("total_amount", 2).alias("total_spent"),
        exact_mean("total_amount", 2).alias("avg_order_value"),
        F.max("purchase_timestamp").alias("last_order_date"),
        exact_mean_score("review_score", 1).alias("avg_review_score"),
    )


def seller_performance(fact: DataFrame) -> DataFrame:
    """One row per seller: orders, revenue without freight, score, on-time rate, delivery days."""
    return fact.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        exact_sum("price", 2).alias("total_revenue"),
        exact_mean_score("review_score", 2).alias("avg_review_score"),
        exact_percent(F.sum("on_time_flag"), F.count(F.lit(1)), 1).alias("on_time_delivery_rate"),
        exact_mean("delivery_days", 1).alias("avg_delivery_days"),
    )


def product_performance(fact: DataFrame) -> DataFrame:
    """One row per product: lines sold, sales, mean price, mean score."""
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_quantity"),
        exact_sum("price", 2).alias("total_sales"),
        exact_mean("price", 2).alias("avg_price"),
        exact_mean_score("review_score", 2).alias("avg_review_score"),
    )


MARTS = {
    "order_summary": order_summary,
    "customer_metrics": customer_metrics,
    "seller_performance": seller_performance,
    "product_performance": product_performance,
}
