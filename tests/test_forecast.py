"""The demand forecast against repeating the last week, and without later lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import reports
from ledgerline.plans import jobs

FIRST = dt.date(2018, 8, 6)


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    v = jobs.views(spark, sf001)
    fact, products = v.fact.cache(), v.silver("products")
    forecast = reports.category_demand_forecast(fact, products, FIRST)
    weekly = {(r.category, r.week): r.n for r in reports.with_category(fact, products).groupBy(
        "category", F.to_date(F.date_trunc("week", "purchase_timestamp")).alias("week")).agg(F.count("*").alias("n")).collect()}
    rows = forecast.collect()
    assert len(rows) == 8 * len({r.category for r in rows}) and all(r.forecast_lines >= 0 for r in rows)
    last = FIRST - dt.timedelta(weeks=1)
    own = sum((r.forecast_lines - weekly.get((r.category, r.week_start), 0)) ** 2 for r in rows)
    repeated = sum((weekly.get((r.category, last), 0) - weekly.get((r.category, r.week_start), 0)) ** 2 for r in rows)
    assert (own / repeated) ** 0.5 <= 0.95

    earlier = reports.category_demand_forecast(fact.where(F.col("purchase_timestamp") < F.lit(FIRST)), products, FIRST)
    assert sorted(map(tuple, earlier.collect())) == sorted(map(tuple, rows))
