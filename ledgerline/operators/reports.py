"""Business reports over the gold fact table and silver dimensions.

Each report is a DataFrame function: grouped aggregates with exact money,
windows only over already-aggregated rows, and dimension lookups through
size-checked joins. None of them collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.exact import (MONEY, as_exact, exact_mean, exact_percent, exact_ratio,
                                        exact_sum, rounded)
from ledgerline.functions.geo import haversine_km
from ledgerline.functions.ordering import ascending, latest_per_key
from ledgerline.functions.ranks import rows_below
from ledgerline.operators.joins import join_small
from ledgerline.session import stored

UNKNOWN = "unknown"
CANCELLED_STATUSES = ("canceled", "unavailable")


def month_of(ts: str) -> F.Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def with_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """The fact with each line's customer state (NULL when the customer is missing)."""
    states = customers.select("customer_id", "customer_state")
    return join_small(fact, states, "customer_id", "left")


def with_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with each line's English category ('unknown' when the product is missing)."""
    cats = products.select("product_id", "product_category_name_english")
    return (join_small(fact, cats, "product_id", "left")
            .withColumn("category", F.coalesce("product_category_name_english", F.lit(UNKNOWN))))


def state_monthly_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return (with_state(fact, customers)
            .groupBy("customer_state", month_of("purchase_timestamp").alias("month"))
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                 exact_sum("price", 2).alias("revenue")))


def category_sales_summary(fact: DataFrame, products: DataFrame) -> DataFrame:
    return (with_category(fact, products).groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 exact_sum("price", 2).alias("revenue"),
                 exact_sum("freight_value", 2).alias("freight")))


def freight_ratio_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    priced = with_category(fact, products).where(
        F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    return priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_ratio(F.sum(as_exact("freight_value")), F.sum(as_exact("price")), 4)
        .alias("freight_ratio"))


def monthly_order_kpis(fact: DataFrame) -> DataFrame:
    return fact.groupBy(month_of("purchase_timestamp").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        exact_sum("price", 2).alias("revenue"),
        exact_mean("delivery_days", 1).alias("avg_delivery_days"),
        exact_percent(F.sum("on_time_flag"), F.count(F.lit(1)), 1).alias("on_time_rate"))


def top_sellers_by_revenue(seller_performance: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the highest revenue (a top-k report, so the limit is the feature)."""
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("seller_id").asc())
    top = seller_performance.orderBy(F.col("total_revenue").desc_nulls_last(),
                                     F.col("seller_id").asc()).limit(k)
    return top.select(F.row_number().over(w).cast(T.IntegerType()).alias("rank"), "seller_id",
                      "total_revenue", "total_orders")


def top_products_per_category(fact: DataFrame, products: DataFrame, per_category: int = 3
                              ) -> DataFrame:
    sales = (with_category(fact, products).groupBy("category", "product_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(as_exact("price")).alias("exact_sales")))
    w = Window.partitionBy("category").orderBy(F.col("exact_sales").desc_nulls_last(),
                                               F.col("product_id").asc())
    ranked = sales.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))
    return ranked.where(F.col("rank") <= per_category).select(
        "category", "rank", "product_id", "lines", rounded(F.col("exact_sales"), 2).alias("sales"))


def seller_monthly_revenue(fact: DataFrame) -> DataFrame:
    monthly = fact.groupBy("seller_id", month_of("purchase_timestamp").alias("month")).agg(
        F.sum(as_exact("price")).alias("exact_revenue"))
    # Lines without a purchase time have no month; they form their own running total.
    w = (Window.partitionBy("seller_id", F.col("month").isNull()).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "seller_id", "month", rounded(F.col("exact_revenue"), 2).alias("revenue"),
        rounded(F.sum("exact_revenue").over(w), 2).alias("cumulative_revenue"))


def cancelled_revenue_by_seller(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("order_status").isin(*CANCELLED_STATUSES)).groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 exact_sum("price", 2).alias("revenue")))


def payment_mix_summary(payments: DataFrame) -> DataFrame:
    by_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(as_exact("payment_value")).alias("exact_value"),
        F.avg(F.col("payment_installments").cast(MONEY)).alias("exact_installments"))
    total = F.sum("exact_value").over(Window.partitionBy())
    return by_type.select(
        "payment_type", "payments", rounded(F.col("exact_value"), 2).alias("total_value"),
        rounded(F.when(total != 0, F.col("exact_value") * 100 / total), 2).alias("value_share"),
        rounded(F.col("exact_installments"), 2).alias("avg_installments"))


def delivery_performance_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    delivered = F.col("delivered_date").isNotNull()
    return with_state(fact, customers).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delivered, 1)).alias("delivered_lines"),
        exact_percent(F.sum("on_time_flag"), F.count(F.when(delivered, 1)), 1).alias("on_time_rate"),
        exact_mean("delivery_days", 1).alias("avg_delivery_days"))


def delivery_days_quantiles(fact: DataFrame, customers: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across partitions, so a state holding most lines costs no more
    memory than any other; every returned value is one of the inputs.
    """
    lines = with_state(fact, customers).where(F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return lines.groupBy("customer_state").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "customer_state", "lines", F.col("q")[0].cast(T.IntegerType()).alias("p50"),
        F.col("q")[1].cast(T.IntegerType()).alias("p90"))


def approx_distinct_customers_by_seller(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per seller (relative error ``rsd``)."""
    return fact.groupBy("seller_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast(T.LongType()).alias("approx_customers"))


def approx_top_products(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k most sold products with their line counts (a top-k report).

    Line counts per product are exact: a partially aggregated count per product
    is as cheap as any sketch here and carries no error. The top k are then
    taken with a per-partition top-k and one small merge.
    """
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.orderBy(F.col("approx_lines").desc(), F.col("product_id").asc()).limit(k)


def customer_geo_enrichment(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    geo = geolocation.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
                             "geolocation_lat", "geolocation_lng")
    return join_small(customers.select("customer_id", "customer_zip_code_prefix", "customer_state"),
                      geo, "customer_zip_code_prefix", "left").select(
        "customer_id", "customer_zip_code_prefix", "customer_state", "geolocation_lat",
        "geolocation_lng")


def seller_customer_distance(fact: DataFrame, sellers: DataFrame, customers: DataFrame,
                             geolocation: DataFrame) -> DataFrame:
    """Great-circle distance between the seller's and the customer's zip prefix centres.

    Sellers and the zip-prefix centres are small dimensions (checked before
    they are broadcast); customers grow with the data and join by shuffle on
    ``customer_id``, which is not skewed. The hot seller therefore never meets
    a shuffle on its own key.
    """
    geo = geolocation.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
    s_geo = join_small(sellers.select("seller_id", "seller_zip_code_prefix"),
                       geo.withColumnRenamed("geolocation_zip_code_prefix", "seller_zip_code_prefix")
                       .withColumnRenamed("geolocation_lat", "s_lat")
                       .withColumnRenamed("geolocation_lng", "s_lng"),
                       "seller_zip_code_prefix", "left")
    c_geo = join_small(customers.select("customer_id", "customer_zip_code_prefix"),
                       geo.withColumnRenamed("geolocation_zip_code_prefix", "customer_zip_code_prefix")
                       .withColumnRenamed("geolocation_lat", "c_lat")
                       .withColumnRenamed("geolocation_lng", "c_lng"),
                       "customer_zip_code_prefix", "left")
    lines = fact.select("order_id", "order_item_id", "seller_id", "customer_id")
    joined = join_small(lines, s_geo, "seller_id", "left").join(c_geo, "customer_id", "left")
    return joined.select(
        "order_id", "order_item_id", "seller_id", "customer_id",
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
        .alias("distance_km"))


def repeat_customer_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    people = customers.select("customer_id", "customer_unique_id")
    lines = fact.select("customer_id", "order_id", "purchase_timestamp").join(
        people, "customer_id", "inner")
    return lines.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("accounts"),
        F.count_distinct("order_id").alias("orders"),
        F.min("purchase_timestamp").alias("first_purchase"),
        F.max("purchase_timestamp").alias("last_purchase"),
    ).withColumn("is_repeat", F.col("orders") >= 2)


def review_response_time(reviews: DataFrame) -> DataFrame:
    micros = (F.unix_micros("review_answer_timestamp")
              - F.unix_micros("review_creation_date")).cast(T.DecimalType(38, 0))
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        rounded(F.avg(micros) / F.lit(3_600_000_000), 2).alias("avg_response_hours"))


def order_status_funnel(orders: DataFrame) -> DataFrame:
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("order_status", "orders",
                         exact_percent(F.col("orders"), total, 2).alias("share"))


def late_delivery_orders(fact: DataFrame) -> DataFrame:
    late = fact.where(F.col("delay_flag") == 1)
    return late.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.max("order_status").alias("order_status"),
        F.max(F.datediff(F.to_date("delivered_date"), F.to_date("order_estimated_delivery_date")))
        .cast(T.IntegerType()).alias("days_late"))


def seller_state_flows(fact: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, lines and revenue per (seller state, customer state) pair.

    Sellers are a small dimension (broadcast after a size check); customers
    join by shuffle on ``customer_id``. Lines whose seller or customer is
    missing fall under a NULL state.
    """
    s = sellers.select("seller_id", "seller_state")
    c = customers.select("customer_id", "customer_state")
    lines = join_small(fact.select("order_id", "seller_id", "customer_id", "price"), s,
                       "seller_id", "left").join(c, "customer_id", "left")
    return lines.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        exact_sum("price", 2).alias("revenue"))


def sales_by_order_column(orders: DataFrame, fact: DataFrame, column: str) -> DataFrame:
    """Orders, lines and revenue per value of a column of silver orders, NULL being one."""
    values = orders.select("order_id", column)
    lines = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(as_exact("price")).alias("price"))
    return values.join(lines, "order_id", "left").groupBy(column).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        rounded(F.sum("price"), 2).alias("revenue"))


def mart_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows inserted into, updated in or deleted from a mart between two of its states.

    ``change_type`` tells which; the values are the new ones, or the old ones of a
    deleted row. Rows that stayed the same are left out.
    """
    values = [c for c in after.columns if c != key]
    old = before.select(F.col(key).alias("_key"), F.struct(*values).alias("_old"))
    new = after.select(key, F.struct(*values).alias("_new"))
    both = new.join(old, F.col(key).eqNullSafe(F.col("_key")), "full_outer")
    kind = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    now = F.coalesce("_new", "_old")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        F.when(F.col("_new").isNull(), F.col("_key")).otherwise(F.col(key)).alias(key), kind.alias("change_type"),
        *[now[c].alias(c) for c in values])


def products_bought_together(fact: DataFrame, block: int = 200) -> DataFrame:
    """Pairs of products in the same order, and how much more often than chance (``lift``).

    An order with more than ``block`` products is cut into blocks, and each pair of
    blocks is compared on its own, so no single task holds all pairs of a huge order.
    """
    baskets = fact.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    cut = baskets.withColumn("blocks", F.ceil(size / block)).withColumn(
        "block", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    cell = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "order_id", "product_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    a, b = cell.alias("a"), cell.alias("b")
    same_cell = (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.low") == F.col("b.low")) & (F.col("a.high") == F.col("b.high"))
    once = (F.col("a.low") == F.col("a.high")) | (F.col("a.block") != F.col("b.block"))
    pairs = a.join(b, same_cell & once & (F.col("a.product_id") < F.col("b.product_id"))).groupBy(
        F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders_together"))
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = fact.agg(F.count_distinct("order_id").alias("total"))  # one row
    return (pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
            .join(F.broadcast(total)).select(
                "product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def customer_rfm_scores(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's recency, frequency and spend, scored 1 to 5 by the share of persons who are worse."""
    persons = customers.select("customer_id", "customer_unique_id")
    own = stored(fact.join(persons, "customer_id").groupBy("customer_unique_id").agg(
        F.to_date(F.max("purchase_timestamp")).alias("last"), F.count_distinct("order_id").alias("orders"),
        exact_sum("total_amount", 2).alias("total_spent")), "persons")
    known = own.agg(F.count(F.lit(1)).alias("persons"), F.max("last").alias("newest"))  # one row
    for column, score in (("last", "recency_score"), ("orders", "frequency_score"), ("total_spent", "monetary_score")):
        below = rows_below(own, F.col(column)).toDF("_value", score)
        own = own.join(below, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")

    def scored(c: str) -> Column:
        return (1 + F.floor(5 * F.col(c) / F.col("persons"))).cast("int").alias(c)

    return own.join(F.broadcast(known)).select(
        "customer_unique_id", F.datediff("newest", "last").alias("recency_days"), "orders", "total_spent",
        *[scored(c) for c in ("recency_score", "frequency_score", "monetary_score")])


def review_text_lengths(reviews: DataFrame) -> DataFrame:
    """Lengths of review messages per score, in characters, with exact percentiles.

    Reviews are counted per score and length first, so percentiles need no sorted texts.
    """
    counts = reviews.groupBy("review_score", F.char_length(F.coalesce("review_comment_message", F.lit(""))).alias("length")).agg(
        F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("review_score")
    held = F.when(F.col("length") > 0, F.col("n")).otherwise(0)
    counts = counts.select("*", F.sum(held).over(own).alias("total"),
                           F.sum(held).over(own.orderBy("length")).alias("upto"))
    written = F.col("length") > 0

    def at(percent: int) -> Column:
        rank = F.expr(f"(total * {percent} + 99) div 100")
        return F.min(F.when(written & (F.col("upto") >= rank), F.col("length"))).alias(f"p{percent}_length")

    return counts.groupBy("review_score").agg(
        F.sum("n").alias("reviews"), F.sum(held).alias("with_message"),
        exact_ratio(F.sum(F.col("length") * F.col("n")), F.sum(held), 2).alias("avg_length"),
        at(50), at(90), at(99), F.max(F.when(written, F.col("length"))).alias("max_length"))


def category_demand_forecast(fact: DataFrame, products: DataFrame, first_week: dt.date, weeks: int = 8,
                             history: int = 8) -> DataFrame:
    """Expected lines per category for the ``weeks`` weeks from ``first_week`` on, a Monday.

    The forecast is the weighted mean of the last ``history`` weeks before it, the
    newest weighing most; weeks without a sale count as 0. Later lines are not used.
    """
    past = with_category(fact, products).where(F.col("purchase_timestamp") < F.lit(first_week))
    ago = F.datediff(F.lit(first_week), F.trunc(F.to_date("purchase_timestamp"), "week")) / 7  # 1 is the last week
    weight = F.greatest(history + 1 - ago, F.lit(0))
    level = past.groupBy("category").agg((F.sum(weight) / (history * (history + 1) / 2)).alias("forecast_lines"))
    starts = F.array(*[F.lit(first_week + dt.timedelta(weeks=k)) for k in range(weeks)])
    return level.select("category", F.explode(starts).alias("week_start"), "forecast_lines")


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase, how many persons buy again in each later month.

    A person with several accounts counts once. Purchases without a time or a known customer are left out.
    """
    people = customers.select("customer_id", F.col("customer_unique_id").alias("person"))
    active = orders.where(F.col("order_purchase_timestamp").isNotNull()).join(people, "customer_id").select(
        "person", month_of("order_purchase_timestamp").alias("month")).distinct()
    firsts = active.groupBy("person").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.join(firsts, active["person"].eqNullSafe(firsts["person"])).groupBy(
        "cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_persons"))
    size = F.first("active_persons").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_persons",
        exact_percent(F.col("active_persons"), F.col("cohort_size"), 1).alias("retention_rate"))


def current_payments(payments: DataFrame) -> DataFrame:
    """The newest row per order and payment number, so that a payment sent again counts once."""
    values = ["payment_type", "payment_installments", "payment_value"]
    return latest_per_key(payments.select("order_id", "payment_sequential", *values, "landed_at"),
                          ["order_id", "payment_sequential"])


def payments_per_line(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """What was paid for an order, per payment type, split over its lines by their amounts.

    Parts are whole cents and add up to ``type_paid``: each is the step that the
    rounded-down running share makes at its line. Lines of an order without any
    amount weigh the same. Totals from 10^15 on are not split (NULL).
    """
    paid = current_payments(payments).groupBy("order_id", "payment_type").agg(
        exact_sum("payment_value", 2).alias("type_paid")).where("type_paid is not null")
    order = Window.partitionBy("order_id")
    so_far = order.orderBy(*ascending(["order_item_id"])).rowsBetween(Window.unboundedPreceding, 0)
    amount = F.coalesce(F.col("total_amount").try_cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)"))
    lines = fact.select("order_id", "order_item_id", "product_id", "seller_id", amount.alias("amount"))
    weight = F.when(F.sum("amount").over(order) == 0, F.lit(1).cast("decimal(18,4)")).otherwise(F.col("amount"))
    lines = lines.withColumn("weight", weight).select(
        "*", F.sum("weight").over(order).try_cast("decimal(20,4)").alias("whole"),
        F.sum("weight").over(so_far).try_cast("decimal(20,4)").alias("until"))
    cents = F.round(F.col("type_paid").try_cast("decimal(28,4)") * 100, 0).try_cast("decimal(17,0)")

    def share(upto: Column) -> Column:
        product = cents * (upto * F.signum("whole").cast("int")).try_cast("decimal(20,4)")
        return F.call_function("div", product - F.pmod(product, F.abs("whole")), F.abs("whole"))

    before = (F.col("until") - F.col("weight")).try_cast("decimal(20,4)")
    return lines.join(paid, "order_id").select(
        "order_id", "order_item_id", "product_id", "seller_id", "payment_type", "type_paid",
        ((share(F.col("until")) - share(before)) / F.lit(100.0)).alias("paid_value"))


def order_documents(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                    reviews: DataFrame) -> DataFrame:
    """One nested row per order, with its lines, current payments and reviews in order of their ids."""
    def nested(rows: DataFrame, name: str, columns: tuple[str, ...]) -> DataFrame:
        return rows.where("order_id is not null").groupBy("order_id").agg(
            F.array_sort(F.collect_list(F.struct(*columns))).alias(name))

    parts = {
        "lines": (items, ("order_item_id", "product_id", "seller_id", "price", "freight_value")),
        "payments": (current_payments(payments), ("payment_sequential", "payment_type", "payment_installments", "payment_value")),
        "reviews": (reviews, ("review_id", "review_score", "review_comment_title", "review_comment_message")),
    }
    out = join_small(orders, customers.select("customer_id", "customer_city", "customer_state"), "customer_id", "left")
    for name, (rows, columns) in parts.items():
        out = out.join(nested(rows, name, columns), "order_id", "left")
    return out.select("order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "customer_id",
                      "customer_city", "customer_state", *[F.coalesce(name, F.array()).alias(name) for name in parts])
