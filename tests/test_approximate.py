"""Approximate queries against exact brute-force answers, within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerline.plans import jobs


def test_distinct_customers_within_bounds(spark, sf001):
    got = {r.seller_id: r.approx_customers
           for r in jobs.approx_distinct_customers_by_seller(spark, sf001).collect()}
    fact = jobs.views(spark, sf001).fact
    exact = {r.seller_id: r.n for r in fact.groupBy("seller_id").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[s] - n) <= allowed, (s, got[s], n)


def test_quantiles_are_members_with_close_ranks(spark, sf001):
    got = {r.customer_state: r for r in jobs.delivery_days_quantiles(spark, sf001).collect()}
    v = jobs.views(spark, sf001)
    lines = (v.fact.join(v.silver("customers").select("customer_id", "customer_state"),
                         "customer_id", "left")
             .where(F.col("delivery_days").isNotNull())
             .groupBy("customer_state").agg(F.sort_array(F.collect_list("delivery_days")).alias("d"))
             .collect())
    assert set(got) == {r.customer_state for r in lines}
    for r in lines:
        values, n = r.d, len(r.d)
        g = got[r.customer_state]
        assert g.lines == n
        for q, value in ((0.5, g.p50), (0.9, g.p90)):
            assert value in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (r.customer_state, q)
