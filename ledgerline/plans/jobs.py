"""Runnable jobs over a folder of raw landing tables.

Each job takes a session and the folder holding the raw tables
(``raw_orders``, ``raw_order_items``, … as Parquet), runs its pipeline steps
and returns the resulting table as a DataFrame. Jobs that maintain tables
write them under a fresh run folder inside the cluster's shared checkpoint
folder and return the stored table read back; report jobs build their input
layers lazily and return one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import history, models, quality, reports
from ledgerline.operators import marts as gold_ops
from ledgerline.operators.refine import collapse, drop_outlying_points, refine
from ledgerline.operators.rules import apply_rules
from ledgerline.operators.upsert import LIVE_BATCH_ID, change_set, live_rows
from ledgerline.plans import commerce, corrections, incremental
from ledgerline.plans.layers import FACT, SILVER, Lakehouse
from ledgerline.plans.views import LayerViews
from ledgerline.session import configure, new_run_root
from ledgerline.sources.bronze import BRONZE, FACT_PARTITIONING, results_frame, with_audit
from ledgerline.sources.landing import LandingTables
from ledgerline.sources.storage import TableStore
from ledgerline.spec import spec_from_dict

FACT_NAMES = tuple(s.name for s in commerce.FACTS)
SELECTOR_ORDER = ("1", "2", "3", "4", "live")


def lakehouse(spark: SparkSession, raw_dir: str, label: str) -> Lakehouse:
    """A lakehouse over the raw tables in ``raw_dir``, stored in a fresh run folder."""
    configure(spark)
    store = TableStore(spark, new_run_root(spark, label))
    source = LandingTables.from_folder(spark, raw_dir, [s.name for s in commerce.ALL])
    return Lakehouse(store, source)


def views(spark: SparkSession, raw_dir: str) -> LayerViews:
    """Lazy bronze, silver and gold over every landing in ``raw_dir``."""
    configure(spark)
    return LayerViews.from_folder(spark, raw_dir)


def backfill_bronze(lh: Lakehouse, names=None) -> None:
    """Load every landing of the named tables into bronze in one write each."""
    loader = lh.loader()
    when = lh.clock()
    for name in names or [s.name for s in lh.specs]:
        loader.load_all_landings(lh.by_name[name], when)


def _silver_job(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    lh = lakehouse(spark, raw_dir, f"silver-{name}")
    spec = lh.by_name[name]
    needs = [name] + ([spec.join.source_table] if spec.join else [])
    backfill_bronze(lh, needs)
    if spec.join:
        lh.build_silver(lh.by_name[spec.join.source_table])
    lh.build_silver(spec)
    return lh.silver(name)


# -- silver tables -----------------------------------------------------------------
def silver_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with typed lifecycle times, newest version per order."""
    return _silver_job(spark, raw_dir, "orders")


def silver_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines with numeric price and freight, newest version per line."""
    return _silver_job(spark, raw_dir, "order_items")


def silver_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments with typed value and installments, every row kept."""
    return _silver_job(spark, raw_dir, "order_payments")


def silver_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reviews with typed score and times, newest version per review id."""
    return _silver_job(spark, raw_dir, "order_reviews")


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers with standardised city and state, one row per customer id."""
    return _silver_job(spark, raw_dir, "customers")


def silver_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers with standardised city and state, one row per seller id."""
    return _silver_job(spark, raw_dir, "sellers")


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products with fixed column names and the English category name."""
    return _silver_job(spark, raw_dir, "products")


def silver_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The category translation, one row per local name."""
    return _silver_job(spark, raw_dir, "category_translation")


def silver_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per zip prefix with mean coordinates and a representative place."""
    return _silver_job(spark, raw_dir, "geolocation")


def silver_rebuild(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild all nine silver tables from bronze; report rows per table."""
    lh = lakehouse(spark, raw_dir, "silver-rebuild")
    backfill_bronze(lh)
    reports = lh.silver_rebuild()
    return spark.createDataFrame([(r.table_name, r.row_count, r.status) for r in reports],
                                 "table_name string, row_count bigint, status string")


# -- gold ----------------------------------------------------------------------------
def _gold_lakehouse(spark: SparkSession, raw_dir: str, label: str) -> Lakehouse:
    lh = lakehouse(spark, raw_dir, label)
    backfill_bronze(lh, FACT_NAMES)
    for name in FACT_NAMES:
        lh.build_silver(lh.by_name[name])
    return lh


def fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The item-grain gold fact, written and read back."""
    lh = _gold_lakehouse(spark, raw_dir, "gold-fact")
    lh.build_fact()
    return lh.gold(FACT)


def gold_rebuild(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the fact, then the four marts from the stored fact; report rows per table."""
    lh = _gold_lakehouse(spark, raw_dir, "gold-rebuild")
    reports = lh.gold_rebuild()
    return spark.createDataFrame([(r.table_name, r.row_count) for r in reports],
                                 "table_name string, row_count bigint")


def payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order: total paid, alphabetically last type, mean installments."""
    return gold_ops.payment_rollup(views(spark, raw_dir).silver("order_payments"))


def review_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order: mean review score."""
    return gold_ops.review_rollup(views(spark, raw_dir).silver("order_reviews"))


def order_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per order from the fact table."""
    return views(spark, raw_dir).mart("order_summary")


def customer_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per customer account from the fact table."""
    return views(spark, raw_dir).mart("customer_metrics")


def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per seller from the fact table."""
    return views(spark, raw_dir).mart("seller_performance")


def product_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per product from the fact table."""
    return views(spark, raw_dir).mart("product_performance")


# -- bronze ----------------------------------------------------------------------------
def _ingest_up_to(lh: Lakehouse, selector: str):
    if selector not in SELECTOR_ORDER:
        raise ValueError(f"landing selector must be one of {SELECTOR_ORDER}, got {selector!r}")
    results = None
    for s in SELECTOR_ORDER[: SELECTOR_ORDER.index(selector) + 1]:
        results = lh.ingest(s)
    return results


def bronze_batch_ingest(spark: SparkSession, raw_dir: str, selector: str = "live") -> DataFrame:
    """Run the landings '1' … ``selector`` on empty storage; report the last run."""
    lh = lakehouse(spark, raw_dir, "bronze-ingest")
    return results_frame(spark, _ingest_up_to(lh, selector))


def bronze_dimension_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the five dimensions twice (a full replace each time); return bronze customers."""
    lh = lakehouse(spark, raw_dir, "bronze-dimensions")
    loader = lh.loader()
    for _ in range(2):
        when = lh.clock()
        for spec in loader.dimensions:
            loader.load_dimension(spec, when)
    return lh.bronze("customers")


def bronze_fact_batch_load(spark: SparkSession, raw_dir: str, k: int = 4) -> DataFrame:
    """Load fact batches 1 … k, batch k twice; return bronze order items."""
    lh = lakehouse(spark, raw_dir, "bronze-facts")
    loader = lh.loader()
    for n in list(range(1, k + 1)) + [k]:
        when = lh.clock()
        for spec in loader.facts:
            loader.load_fact_batch(spec, n, when)
    return lh.bronze("order_items")


def bronze_live_append(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load batches 1-4, then the live folder twice; return bronze orders."""
    lh = lakehouse(spark, raw_dir, "bronze-live")
    for s in SELECTOR_ORDER + ("live",):
        lh.ingest(s)
    return lh.bronze("orders")


def end_to_end_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh bronze, silver and gold for every landing in order; return seller performance."""
    lh = lakehouse(spark, raw_dir, "end-to-end")
    for s in SELECTOR_ORDER:
        lh.refresh(s)
    return lh.gold("seller_performance")



# -- change data capture -----------------------------------------------------------------
def _numbered_silver(spark: SparkSession, raw_dir: str, label: str, names=FACT_NAMES) -> Lakehouse:
    """Bronze with every landing, silver facts built from the numbered batches only."""
    lh = lakehouse(spark, raw_dir, label)
    backfill_bronze(lh, names)
    for name in names:
        spec = lh.by_name[name]
        numbered = lh.bronze(name).where(F.col("batch_id") != F.lit(LIVE_BATCH_ID))
        lh.write_silver(refine(numbered, spec, lh.lookup), spec)
    return lh


def _upsert_job(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    lh = _numbered_silver(spark, raw_dir, f"upsert-{name}", (name,))
    lh.merge_live(lh.by_name[name])
    return lh.silver(name)


def upsert_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver orders from the numbered batches, then the live changes upserted."""
    return _upsert_job(spark, raw_dir, "orders")


def upsert_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver order items from the numbered batches, then the live changes upserted."""
    return _upsert_job(spark, raw_dir, "order_items")


def upsert_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver payments from the numbered batches, then the live changes upserted."""
    return _upsert_job(spark, raw_dir, "order_payments")


def upsert_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Silver reviews from the numbered batches, then the live changes upserted."""
    return _upsert_job(spark, raw_dir, "order_reviews")


def cdc_bootstrap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """With no silver orders table yet, the merge creates it from the live changes alone."""
    lh = lakehouse(spark, raw_dir, "cdc-bootstrap")
    backfill_bronze(lh, ("orders",))
    lh.merge_live(lh.by_name["orders"])
    return lh.silver("orders")


def cdc_merge_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge live changes into all four silver facts; report changes, inserts, updates, size."""
    lh = _numbered_silver(spark, raw_dir, "cdc-merge-all")
    reports = lh.cdc_merge_all()
    return spark.createDataFrame(
        [(r.table_name, r.changes, r.inserted, r.updated, r.total_rows, r.status) for r in reports],
        "table_name string, changes bigint, inserted bigint, updated bigint, total_rows bigint, "
        "status string")


def live_change_set(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cleaned live order changes, newest version per order."""
    v = views(spark, raw_dir)
    return change_set(live_rows(v.bronze("orders")), v.specs["orders"])


def silver_as_of_landing(spark: SparkSession, raw_dir: str,
                         cutoff: dt.datetime = dt.datetime(2018, 4, 1, 3, 0)) -> DataFrame:
    """Silver orders as they stood after the landing at ``cutoff``."""
    return views(spark, raw_dir).silver_as_of("orders", cutoff)


def silver_history_by_landing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders known, delivered and open after every landing."""
    v = views(spark, raw_dir)
    return history.status_history(v.bronze("orders"), v.specs["orders"])


# -- reports -----------------------------------------------------------------------------
def _fact_and(spark: SparkSession, raw_dir: str, *dims: str):
    v = views(spark, raw_dir)
    return (v.fact, *[v.silver(d) for d in dims])


def approx_distinct_customers_by_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_seller(views(spark, raw_dir).fact)


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_top_products(views(spark, raw_dir).fact)


def delivery_days_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.delivery_days_quantiles(*_fact_and(spark, raw_dir, "customers"))


def customer_geo_enrichment(spark: SparkSession, raw_dir: str) -> DataFrame:
    v = views(spark, raw_dir)
    return reports.customer_geo_enrichment(v.silver("customers"), v.silver("geolocation"))


def seller_customer_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.seller_customer_distance(
        *_fact_and(spark, raw_dir, "sellers", "customers", "geolocation"))


def delivery_performance_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.delivery_performance_by_state(*_fact_and(spark, raw_dir, "customers"))


def repeat_customer_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.repeat_customer_summary(*_fact_and(spark, raw_dir, "customers"))


def review_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.review_response_time(views(spark, raw_dir).silver("order_reviews"))


def order_status_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_status_funnel(views(spark, raw_dir).silver("orders"))


def late_delivery_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_delivery_orders(views(spark, raw_dir).fact)


def state_monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.state_monthly_sales(*_fact_and(spark, raw_dir, "customers"))


def category_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_sales_summary(*_fact_and(spark, raw_dir, "products"))


def monthly_order_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_order_kpis(views(spark, raw_dir).fact)


def top_sellers_by_revenue(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return reports.top_sellers_by_revenue(views(spark, raw_dir).mart("seller_performance"), k)


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_products_per_category(*_fact_and(spark, raw_dir, "products"))


def seller_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.seller_monthly_revenue(views(spark, raw_dir).fact)


def cancelled_revenue_by_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.cancelled_revenue_by_seller(views(spark, raw_dir).fact)


def freight_ratio_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.freight_ratio_by_category(*_fact_and(spark, raw_dir, "products"))


def payment_mix_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_mix_summary(views(spark, raw_dir).silver("order_payments"))


# -- data quality ------------------------------------------------------------------------
def _raw(spark: SparkSession, raw_dir: str, names) -> dict[str, DataFrame]:
    v = views(spark, raw_dir)
    return {n: v.raw(n) for n in names}


def cast_failure_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.cast_failure_report(_raw(spark, raw_dir, FACT_NAMES))


def duplicate_row_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_row_report(_raw(spark, raw_dir, [s.name for s in commerce.ALL]))


def multi_version_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.multi_version_keys(_raw(spark, raw_dir, FACT_NAMES))


def late_item_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir, ("orders", "order_items"))
    return quality.late_item_report(raw["orders"], raw["order_items"])


def referential_integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    v = views(spark, raw_dir)
    names = ("orders", "order_items", "order_payments", "order_reviews", "customers",
             "products", "sellers")
    return quality.referential_integrity_report({n: v.silver(n) for n in names})


def orders_without_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    v = views(spark, raw_dir)
    return quality.orders_without_items(v.silver("orders"), v.silver("order_items"))


def untranslated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    v = views(spark, raw_dir)
    return quality.untranslated_categories(v.silver("products"), v.silver("category_translation"))


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    v = views(spark, raw_dir)
    return quality.payment_reconciliation(v.silver("order_items"), v.silver("order_payments"))


def order_lifecycle_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.order_lifecycle_anomalies(views(spark, raw_dir).silver("orders"))


def null_rate_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    v = views(spark, raw_dir)
    return quality.null_rate_profile({n: v.silver(n) for n in FACT_NAMES})


def quarantine_bad_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hold back unfit raw order lines in a quarantine table; load the rest into bronze."""
    lh = lakehouse(spark, raw_dir, "quarantine")
    spec = lh.by_name["order_items"]
    raw = lh.source.all_rows(spec).withColumn("reason", quality.quarantine_reason())
    lh.store.replace(raw.where(F.col("reason").isNotNull()), "quarantine", spec.name)
    accepted = raw.where(F.col("reason").isNull()).drop("reason")
    lh.store.replace(with_audit(accepted, spec, lh.clock()), BRONZE, spec.name, FACT_PARTITIONING)
    return lh.store.read("quarantine", spec.name)


def geolocation_outlier_filter(spark: SparkSession, raw_dir: str, max_km: float = 300.0
                               ) -> DataFrame:
    """Zip prefix centres computed after dropping points far from their prefix's median."""
    v = views(spark, raw_dir)
    spec = v.specs["geolocation"]
    points = apply_rules(v.bronze("geolocation"), spec.rules)
    kept = drop_outlying_points(points, "geolocation_zip_code_prefix", "geolocation_lat",
                                "geolocation_lng", max_km, bounds=commerce.MARKET_BOUNDS)
    return collapse(kept, spec.aggregate)


# A table spec in plain configuration form: any table can be refined this way.
REVIEWS_SPEC_CONFIG = {
    "source_file": "order_reviews_dataset.csv",
    "cleaning_rules": [
        {"column": "review_score", "action": "cast_int"},
        {"column": "review_comment_title", "action": "fill_null", "default": ""},
        {"column": "review_comment_message", "action": "fill_null", "default": ""},
        {"column": "review_creation_date", "action": "to_timestamp"},
        {"column": "review_answer_timestamp", "action": "to_timestamp"},
    ],
    "merge_keys": ["review_id"],
    "dedup_keys": ["review_id"],
}


def spec_driven_transform(spark: SparkSession, raw_dir: str, name: str = "order_reviews",
                          config: dict | None = None) -> DataFrame:
    """Refine one bronze table by a spec given as a plain dict, and write it to silver."""
    lh = lakehouse(spark, raw_dir, "spec-transform")
    spec = spec_from_dict(name, config or REVIEWS_SPEC_CONFIG)
    backfill_bronze(lh, (name,))
    lh.write_silver(refine(lh.bronze(name), spec, lh.lookup), spec)
    return lh.silver(name)


# -- models --------------------------------------------------------------------------------
def late_delivery_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late-delivery probability for orders purchased April-July 2018, trained on earlier ones."""
    return models.late_delivery(views(spark, raw_dir).fact)


def negative_review_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Negative-review probability for orders from April 2018 on, trained on earlier ones."""
    v = views(spark, raw_dir)
    return models.negative_review(v.fact, gold_ops.review_rollup(v.silver("order_reviews")))


# -- incremental refresh ---------------------------------------------------------------------
def incremental_mart_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apply the landings one by one to silver and gold; return seller performance."""
    lh = lakehouse(spark, raw_dir, "incremental")
    incremental.refresh_by_landing(lh)
    return lh.gold("seller_performance")


def seller_state_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue flowing from each seller state to each customer state."""
    return reports.seller_state_flows(*_fact_and(spark, raw_dir, "sellers", "customers"))


# -- corrections and history -------------------------------------------------------------------
def _all_layers(spark: SparkSession, raw_dir: str, label: str) -> Lakehouse:
    """Bronze, silver and gold with every landing."""
    lh = lakehouse(spark, raw_dir, label)
    backfill_bronze(lh)
    lh.silver_rebuild()
    lh.gold_rebuild()
    return lh


def withdraw_landing(spark: SparkSession, raw_dir: str, landing: str = "batch_3") -> DataFrame:
    """Load everything, take one landing back out of all layers; return the order summary."""
    lh = _all_layers(spark, raw_dir, "withdraw")
    corrections.withdraw_landing(lh, landing)
    return lh.gold("order_summary")


def erase_persons(spark: SparkSession, raw_dir: str, starting_with: str = "0") -> DataFrame:
    """Load everything, erase the persons whose id starts so; report rows per table."""
    lh = _all_layers(spark, raw_dir, "erase")
    persons = lh.source.all_rows(lh.by_name["customers"]).select("customer_unique_id").distinct()
    return corrections.erase_persons(lh, persons.where(F.col("customer_unique_id").startswith(starting_with)))


def order_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every state each order was known in, with its period, as a stored table."""
    lh = lakehouse(spark, raw_dir, "order-history")
    backfill_bronze(lh, ("orders",))
    spec = lh.by_name["orders"]
    state = ("customer_id", "order_status", *[r.column for r in spec.rules])
    lh.store.replace(history.version_periods(lh.bronze("orders"), spec, state), SILVER, "order_history")
    return lh.store.read(SILVER, "order_history")


def customer_metrics_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What the live landings inserted, updated and deleted in the customer mart."""
    after = views(spark, raw_dir)
    numbered = {n: after.raw(n).where("landing_batch != 'live'") for n in FACT_NAMES}
    before = LayerViews(LandingTables(numbered))
    return reports.mart_changes(before.mart("customer_metrics"), after.mart("customer_metrics"), "customer_id")


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.products_bought_together(views(spark, raw_dir).fact)


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customer_rfm_scores(*_fact_and(spark, raw_dir, "customers"))


def review_text_length_by_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.review_text_lengths(views(spark, raw_dir).silver("order_reviews"))


def category_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected lines per category and week from 6 August 2018 on."""
    return reports.category_demand_forecast(*_fact_and(spark, raw_dir, "products"), dt.date(2018, 8, 6))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    v = views(spark, raw_dir)
    return reports.customer_cohort_retention(v.silver("orders"), v.silver("customers"))


def payments_per_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    v = views(spark, raw_dir)
    return reports.payments_per_line(v.fact, v.silver("order_payments"))


def order_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders as nested documents, written as JSON lines and read back."""
    v = views(spark, raw_dir)
    tables = ("orders", "customers", "order_items", "order_payments", "order_reviews")
    documents = reports.order_documents(*[v.silver(name) for name in tables])
    path = new_run_root(spark, "order-documents")
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    documents.write.options(**times).json(path)
    return spark.read.schema(documents.schema).options(**times).json(path)
