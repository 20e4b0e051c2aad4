"""The five-order golden case for the fact table and the four marts (made-up orders)."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import marts

T = dt.datetime


def _inputs(spark):
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered", T(2018, 1, 1, 23, 59), T(2018, 1, 5, 0, 1), T(2018, 1, 10)),
        ("o2", "c1", "delivered", T(2018, 2, 1, 10), T(2018, 2, 10, 9), T(2018, 2, 10)),
        ("o3", "c2", "canceled", T(2018, 3, 1, 8), None, T(2018, 3, 15)),
        ("o4", "c3", "delivered", T(2018, 4, 1), T(2018, 4, 3), T(2018, 4, 3)),
        ("o5", "c4", "created", T(2018, 5, 1, 12), None, T(2018, 5, 20)),
    ], "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp,"
       " order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")
    items = spark.createDataFrame([
        ("o1", 1, "p1", "s1", 100.0, 10.0), ("o1", 2, "p2", "s2", 50.0, 5.0),
        ("o2", 1, "p1", "s1", 120.0, 12.0), ("o3", 1, "p2", "s1", 40.0, 4.0),
        ("o4", 1, "p3", "s2", 30.0, None), ("o9", 1, "p1", "s1", 999.0, 9.0),
    ], "order_id string, order_item_id int, product_id string, seller_id string, price double,"
       " freight_value double")
    payments = spark.createDataFrame([
        ("o1", 1, "credit_card", 3, 100.0), ("o1", 2, "voucher", 1, 65.0),
        ("o2", 1, "unknown", 1, 132.0), ("o4", 1, "credit_card", 2, 30.0),
    ], "order_id string, payment_sequential int, payment_type string, payment_installments int,"
       " payment_value double")
    reviews = spark.createDataFrame(
        [("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o2", 2), ("r4", "o4", None)],
        "review_id string, order_id string, review_score int")
    return orders, items, payments, reviews


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_fact_and_marts(spark):
    fact = marts.fact_order_items(*_inputs(spark))
    assert fact.columns == list(marts.FACT_COLUMNS)
    f = {(r["order_id"], r["order_item_id"]): r for r in fact.collect()}
    assert set(f) == {("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o4", 1)}
    o1 = f[("o1", 1)]
    assert (o1.total_amount, o1.payment_value, o1.payment_type, o1.avg_installments,
            o1.review_score, o1.delivery_days, o1.delay_flag, o1.on_time_flag) == (
        110.0, 165.0, "voucher", 2.0, 4.5, 4, 0, 1)
    assert (f[("o2", 1)].delay_flag, f[("o2", 1)].on_time_flag, f[("o2", 1)].delivery_days) == (1, 0, 9)
    o3 = f[("o3", 1)]
    assert (o3.payment_value, o3.review_score, o3.delivery_days, o3.delay_flag, o3.on_time_flag) == (
        None, 0.0, None, 0, 0)
    o4 = f[("o4", 1)]
    assert (o4.total_amount, o4.review_score, o4.on_time_flag) == (None, 0.0, 1)

    summary = _by(marts.order_summary(fact), "order_id")
    assert (summary["o1"]["total_items"], summary["o1"]["total_amount"],
            summary["o1"]["delivery_days"]) == (2, 165.0, 4)
    assert (summary["o4"]["total_freight"], summary["o4"]["total_amount"]) == (None, None)
    assert summary["o3"]["delivery_days"] is None

    cust = _by(marts.customer_metrics(fact), "customer_id")
    assert (cust["c1"]["total_orders"], cust["c1"]["total_spent"], cust["c1"]["avg_order_value"],
            cust["c1"]["avg_review_score"]) == (2, 297.0, 99.0, 3.7)
    assert (cust["c3"]["total_spent"], cust["c3"]["avg_review_score"]) == (None, 0.0)

    sel = _by(marts.seller_performance(fact), "seller_id")
    assert (sel["s1"]["total_orders"], sel["s1"]["total_revenue"], sel["s1"]["avg_review_score"],
            sel["s1"]["on_time_delivery_rate"], sel["s1"]["avg_delivery_days"]) == (
        3, 260.0, 2.17, 33.3, 6.5)
    assert (sel["s2"]["avg_review_score"], sel["s2"]["on_time_delivery_rate"],
            sel["s2"]["avg_delivery_days"]) == (2.25, 100.0, 3.0)

    prod = _by(marts.product_performance(fact), "product_id")
    assert (prod["p1"]["total_quantity"], prod["p1"]["total_sales"], prod["p1"]["avg_price"],
            prod["p1"]["avg_review_score"]) == (2, 220.0, 110.0, 3.25)
    assert prod["p3"]["avg_review_score"] == 0.0
