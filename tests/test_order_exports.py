"""Payments split over order lines, nested order documents and feeds with deletes."""

from __future__ import annotations

import itertools
from decimal import Decimal

import pytest

from ledgerline.operators import reports
from ledgerline.operators.upsert import apply_feed
from ledgerline.plans import jobs

FACT = "order_id string, order_item_id int, product_id string, seller_id string, total_amount double"
PAYMENTS = ("order_id string, payment_sequential int, payment_type string, payment_installments int, "
            "payment_value double, landed_at timestamp")


def check_split(lines, amounts):
    """Parts add up per order and type, and each is within a cent of its exact share."""
    by_type = {}
    for r in lines:
        by_type.setdefault((r.order_id, r.payment_type), []).append(r)
    for (order, _), own in by_type.items():
        weights = {k: Decimal(str(v or 0)) for k, v in amounts[order].items()}
        if not sum(weights.values()):
            weights = dict.fromkeys(weights, Decimal(1))
        paid = Decimal(str(own[0].type_paid))
        assert {r.order_item_id for r in own} == set(weights)
        assert sum(Decimal(str(r.paid_value)) for r in own) == paid
        for r in own:
            assert abs(Decimal(str(r.paid_value)) - paid * weights[r.order_item_id] / sum(weights.values())) < Decimal("0.01")


def test_payments_split_to_the_cent(spark):
    amounts = {"a": {1: 10.0, 2: 10.0, 3: 10.0}, "b": {1: None, 2: 0.0}, "c": {1: 0.01, 2: 999.99}, "d": {1: 5.0}}
    fact = spark.createDataFrame([(o, i, "p", "s", v) for o, own in amounts.items() for i, v in own.items()], FACT)
    payments = [("a", 1, "card", 1, 100.0, 1), ("a", 1, "card", 1, 100.0, 1), ("a", 1, "card", 1, 70.0, 0),
                ("a", 2, "voucher", 1, 0.01, 1), ("b", 1, "card", 1, 0.05, 1), ("c", 1, "card", 1, 33.33, 1),
                ("d", 1, "card", 1, None, 1), ("x", 1, "card", 1, 1.0, 1)]
    rows = spark.createDataFrame(payments, PAYMENTS.replace("timestamp", "long")).withColumn("landed_at", jobs.F.timestamp_seconds("landed_at"))
    out = reports.payments_per_line(fact, rows).collect()
    assert {(r.order_id, r.payment_type, r.type_paid) for r in out} == {
        ("a", "card", 100.0), ("a", "voucher", 0.01), ("b", "card", 0.05), ("c", "card", 33.33)}
    check_split(out, amounts)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_payments_of_all_orders_split(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    amounts = {}
    for r in jobs.views(spark, raw_dir).fact.select("order_id", "order_item_id", "total_amount").collect():
        amounts.setdefault(r.order_id, {})[r.order_item_id] = r.total_amount
    out = jobs.payments_per_line(spark, raw_dir).collect()
    assert out
    check_split(out, amounts)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_order_documents_hold_every_row_once(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    v = jobs.views(spark, raw_dir)
    documents = jobs.order_documents(spark, raw_dir).cache()
    orders = v.silver("orders").select("order_id").cache()
    assert documents.count() == orders.count()
    assert not documents.where("lines is null or payments is null or reviews is null").count()
    for column, table, fields in (("lines", "order_items", ["order_item_id", "product_id", "seller_id", "price", "freight_value"]),
                                  ("reviews", "order_reviews", ["review_id", "review_score", "review_comment_title",
                                                                "review_comment_message"])):
        got = documents.selectExpr("order_id", f"inline({column})")
        want = v.silver(table).join(orders, "order_id", "left_semi").select("order_id", *fields)
        assert not got.exceptAll(want).count() and not want.exceptAll(got).count()
        ids = [[x[0] for x in r[0]] for r in documents.select(column).collect()]
        assert all(own == sorted(own, key=lambda x: (x is not None, x)) for own in ids)


def test_a_feed_ends_the_same_in_any_order(spark):
    schema = "id string, value string, landed_at int, deleted boolean"
    deliveries = [[("a", "old", 1, False), ("b", "x", 1, False), ("c", "x", 2, False)],
                  [("a", None, 2, True), ("c", "y", 2, True), (None, "n", 1, False)],
                  [("b", "new", 3, False), ("a", "again", 3, False), ("d", "z", 1, False), ("d", "y", 1, False)]]
    frames = [spark.createDataFrame(d, schema) for d in deliveries]
    for order in itertools.permutations([0, 1, 2]):
        known = None
        for i in (*order, order[0]):
            known = apply_feed(known, frames[i], ["id"], "landed_at")
        left = {(r.id, r.value) for r in known.where("not deleted").collect()}
        assert left == {("a", "again"), ("b", "new"), ("d", "y"), (None, "n")}
