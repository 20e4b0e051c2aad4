"""ledgerline: a layered order-analytics pipeline on Apache Spark.

Raw marketplace landings (orders, items, payments, reviews and their
dimensions) are loaded into audited bronze tables, refined into silver tables
by declarative table specs, kept current by keyed upserts of live changes, and
summarised into a gold fact table and KPI marts. Every step is a DataFrame or
Structured Streaming transformation on stock Spark.
"""

__version__ = "0.1.0"
