"""Reference SQL (DuckDB dialect) for the silver tables, the gold fact and its marts.

An independent statement of what the jobs compute, over the raw tables
registered as views under their own names (``raw_orders``, …). Tests run it
in DuckDB and compare with the Spark jobs. Audit load times are not part of
the result (they are the load's wall clock), so they are NULL here.

Exact rounding: money is summed as DECIMAL(28,10); a rounded mean is computed
in integers as floor((2|S|·10^d + n·10^10) / (2n·10^10)) with the sign of S,
which is half away from zero on the exact mean S / n.
"""

from __future__ import annotations

import re

DECIMAL_RE = r"^ *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *$"
INTEGER_RE = r"^ *[+-]?[0-9]+ *$"
TIME_RE = (r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2}"
           r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)? *$")


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{DECIMAL_RE}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{INTEGER_RE}') THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{TIME_RE}') "
            f"THEN TRY_CAST(trim({c}) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END")


def _batch_id() -> str:
    return "CASE WHEN landing_batch = 'live' THEN 'live_stream' ELSE landing_batch END"


def _audit(source_file: str, fact: bool = True) -> str:
    batch = _batch_id() if fact else "'batch_1'"
    return (f"CAST(NULL AS TIMESTAMP) AS ingestion_timestamp, '{source_file}' AS source_file, "
            f"{batch} AS batch_id")


def _latest(select: str, key: str, others: list[str], newest: bool = True) -> str:
    order = (["landed_at DESC NULLS LAST"] if newest else []) + [f"{c} ASC NULLS LAST" for c in others]
    return (f"SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {', '.join(order)}) AS __rn FROM ({select})) WHERE __rn = 1")


def _title(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split(trim({c}, ' '), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') END")


def _round_mean(x: str, d: int) -> str:
    s = f"(sum(CAST({x} AS DECIMAL(28,10))) * 10000000000)::HUGEINT"
    n = f"count({x})"
    p = 10 ** d
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE sign({s}) * ((2 * abs({s}) * {p} + {n} * 10000000000)"
            f" // (2 * {n} * 10000000000)) / {p}.0 END")


def _round_sum(x: str, d: int) -> str:
    return f"CAST(round(sum(CAST({x} AS DECIMAL(28,10))), {d}) AS DOUBLE)"


_ORDER_TIMES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                "order_delivered_customer_date", "order_estimated_delivery_date"]

_ORDERS_CLEAN = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(f"{_ts(c)} AS {c}" for c in _ORDER_TIMES)
    + f", landing_batch, landed_at, {_audit('orders_dataset.csv')} FROM raw_orders"
)
SILVER_ORDERS_SQL = _latest(
    _ORDERS_CLEAN, "order_id",
    ["customer_id", "order_status", *_ORDER_TIMES, "landing_batch", "source_file", "batch_id"])

_ITEMS_CLEAN = (
    "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, "
    f"{_dec('price')} AS price, {_dec('freight_value')} AS freight_value, landing_batch, "
    f"landed_at, {_audit('order_items_dataset.csv')} FROM raw_order_items"
)
SILVER_ORDER_ITEMS_SQL = _latest(
    _ITEMS_CLEAN, "order_id, order_item_id",
    ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "landing_batch",
     "source_file", "batch_id"])

SILVER_ORDER_PAYMENTS_SQL = (
    "SELECT order_id, payment_sequential, "
    "CASE WHEN payment_type = 'not_defined' THEN 'unknown' ELSE payment_type END AS payment_type, "
    f"{_int('payment_installments')} AS payment_installments, "
    f"{_dec('payment_value')} AS payment_value, landing_batch, landed_at, "
    f"{_audit('order_payments_dataset.csv')} FROM raw_order_payments"
)

_REVIEWS_CLEAN = (
    f"SELECT review_id, order_id, {_int('review_score')} AS review_score, "
    "coalesce(review_comment_title, '') AS review_comment_title, "
    "coalesce(review_comment_message, '') AS review_comment_message, "
    f"{_ts('review_creation_date')} AS review_creation_date, "
    f"{_ts('review_answer_timestamp')} AS review_answer_timestamp, landing_batch, landed_at, "
    f"{_audit('order_reviews_dataset.csv')} FROM raw_order_reviews"
)
SILVER_ORDER_REVIEWS_SQL = _latest(
    _REVIEWS_CLEAN, "review_id",
    ["order_id", "review_score", "review_comment_title", "review_comment_message",
     "review_creation_date", "review_answer_timestamp", "landing_batch", "source_file", "batch_id"])


def _people(table: str, idc: str, cols: list[str], source: str) -> str:
    zipc, city, state = cols[-3:]
    lead = cols[:-3]
    clean = (f"SELECT {idc}, {''.join(c + ', ' for c in lead)}{zipc}, {_title(city)} AS {city}, "
             f"upper(trim({state}, ' ')) AS {state}, {_audit(source, fact=False)} FROM {table}")
    return _latest(clean, idc, [*lead, zipc, city, state, "source_file", "batch_id"], newest=False)


SILVER_CUSTOMERS_SQL = _people(
    "raw_customers", "customer_id",
    ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    "customers_dataset.csv")
SILVER_SELLERS_SQL = _people(
    "raw_sellers", "seller_id", ["seller_zip_code_prefix", "seller_city", "seller_state"],
    "sellers_dataset.csv")

SILVER_CATEGORY_TRANSLATION_SQL = _latest(
    "SELECT product_category_name, product_category_name_english, "
    f"{_audit('product_category_name_translation.csv', fact=False)} FROM raw_category_translation",
    "product_category_name", ["product_category_name_english"], newest=False)

PAYMENT_ROLLUP_SQL = (
    "SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(28,10))) AS DOUBLE) AS payment_value, "
    "max(payment_type) AS payment_type, CAST(avg(payment_installments) AS DOUBLE) AS avg_installments "
    f"FROM ({SILVER_ORDER_PAYMENTS_SQL}) GROUP BY order_id"
)
REVIEW_ROLLUP_SQL = (
    "SELECT order_id, CAST(avg(review_score) AS DOUBLE) AS review_score "
    f"FROM ({SILVER_ORDER_REVIEWS_SQL}) GROUP BY order_id"
)

FACT_ORDER_ITEMS_SQL = (
    "SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id, i.price, "
    "i.freight_value, i.price + i.freight_value AS total_amount, p.payment_value, p.payment_type, "
    "p.avg_installments, o.order_status, o.order_purchase_timestamp AS purchase_timestamp, "
    "o.order_delivered_customer_date AS delivered_date, o.order_estimated_delivery_date, "
    "coalesce(r.review_score, 0.0) AS review_score, "
    "CAST(date_diff('day', o.order_purchase_timestamp, o.order_delivered_customer_date) AS INTEGER) "
    "AS delivery_days, "
    "CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END "
    "AS delay_flag, "
    "CASE WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 1 ELSE 0 END "
    "AS on_time_flag "
    f"FROM ({SILVER_ORDER_ITEMS_SQL}) i JOIN ({SILVER_ORDERS_SQL}) o ON i.order_id = o.order_id "
    f"LEFT JOIN ({PAYMENT_ROLLUP_SQL}) p ON i.order_id = p.order_id "
    f"LEFT JOIN ({REVIEW_ROLLUP_SQL}) r ON i.order_id = r.order_id"
)

ORDER_SUMMARY_SQL = (
    "SELECT order_id, count(order_item_id) AS total_items, "
    f"{_round_sum('price', 2)} AS total_price, {_round_sum('freight_value', 2)} AS total_freight, "
    f"{_round_sum('total_amount', 2)} AS total_amount, max(order_status) AS order_status, "
    "min(purchase_timestamp) AS purchase_date, max(delivered_date) AS delivered_date, "
    f"CAST({_round_mean('delivery_days', 0)} AS INTEGER) AS delivery_days "
    f"FROM ({FACT_ORDER_ITEMS_SQL}) GROUP BY order_id"
)
CUSTOMER_METRICS_SQL = (
    "SELECT customer_id, count(DISTINCT order_id) AS total_orders, "
    f"{_round_sum('total_amount', 2)} AS total_spent, "
    f"{_round_mean('total_amount', 2)} AS avg_order_value, "
    "max(purchase_timestamp) AS last_order_date, "
    f"{_round_mean('review_score', 1)} AS avg_review_score "
    f"FROM ({FACT_ORDER_ITEMS_SQL}) GROUP BY customer_id"
)
SELLER_PERFORMANCE_SQL = (
    "SELECT seller_id, count(DISTINCT order_id) AS total_orders, "
    f"{_round_sum('price', 2)} AS total_revenue, "
    f"{_round_mean('review_score', 2)} AS avg_review_score, "
    f"{_round_mean('100 * on_time_flag', 1)} AS on_time_delivery_rate, "
    f"{_round_mean('delivery_days', 1)} AS avg_delivery_days "
    f"FROM ({FACT_ORDER_ITEMS_SQL}) GROUP BY seller_id"
)
PRODUCT_PERFORMANCE_SQL = (
    "SELECT product_id, count(*) AS total_quantity, "
    f"{_round_sum('price', 2)} AS total_sales, {_round_mean('price', 2)} AS avg_price, "
    f"{_round_mean('review_score', 2)} AS avg_review_score "
    f"FROM ({FACT_ORDER_ITEMS_SQL}) GROUP BY product_id"
)
MONTHLY_ORDER_KPIS_SQL = (
    "SELECT CAST(date_trunc('month', purchase_timestamp) AS DATE) AS month, "
    "count(DISTINCT order_id) AS orders, count(*) AS lines, "
    f"{_round_sum('price', 2)} AS revenue, {_round_mean('delivery_days', 1)} AS avg_delivery_days, "
    f"{_round_mean('100 * on_time_flag', 1)} AS on_time_rate "
    f"FROM ({FACT_ORDER_ITEMS_SQL}) GROUP BY 1"
)
ORDER_STATUS_FUNNEL_SQL = (
    "SELECT order_status, count(*) AS orders, "
    "CAST(round(CAST(count(*) AS DECIMAL(38,10)) * 100 / sum(count(*)) OVER (), 2) AS DOUBLE) AS share "
    f"FROM ({SILVER_ORDERS_SQL}) GROUP BY order_status"
)

def _with_state() -> str:
    return (f"SELECT f.*, c.customer_state FROM ({FACT_ORDER_ITEMS_SQL}) f "
            f"LEFT JOIN ({SILVER_CUSTOMERS_SQL}) c ON f.customer_id = c.customer_id")


_PRODUCTS_CLEAN = (
    "SELECT p.product_id, p.product_category_name, p.product_name_length, "
    "p.product_description_length, p.product_photos_qty, p.product_weight_g, "
    "CAST(NULL AS TIMESTAMP) AS ingestion_timestamp, 'products_dataset.csv' AS source_file, "
    "'batch_1' AS batch_id, coalesce(t.product_category_name_english, 'unknown') "
    "AS product_category_name_english FROM (SELECT product_id, "
    "coalesce(product_category_name, 'unknown') AS product_category_name, "
    "product_name_lenght AS product_name_length, "
    "product_description_lenght AS product_description_length, product_photos_qty, "
    f"product_weight_g FROM raw_products) p LEFT JOIN ({SILVER_CATEGORY_TRANSLATION_SQL}) t "
    "ON p.product_category_name = t.product_category_name"
)
SILVER_PRODUCTS_SQL = _latest(
    _PRODUCTS_CLEAN, "product_id",
    ["product_category_name", "product_name_length", "product_description_length",
     "product_photos_qty", "product_weight_g", "source_file", "batch_id",
     "product_category_name_english"], newest=False)


def _with_category() -> str:
    return (f"SELECT f.*, coalesce(p.product_category_name_english, 'unknown') AS category "
            f"FROM ({FACT_ORDER_ITEMS_SQL}) f LEFT JOIN ({SILVER_PRODUCTS_SQL}) p "
            "ON f.product_id = p.product_id")


STATE_MONTHLY_SALES_SQL = (
    "SELECT customer_state, CAST(date_trunc('month', purchase_timestamp) AS DATE) AS month, "
    "count(DISTINCT order_id) AS orders, count(*) AS lines, "
    f"{_round_sum('price', 2)} AS revenue FROM ({_with_state()}) GROUP BY 1, 2"
)
DELIVERY_PERFORMANCE_BY_STATE_SQL = (
    "SELECT customer_state, count(*) AS lines, count(delivered_date) AS delivered_lines, "
    "CASE WHEN count(delivered_date) = 0 THEN NULL ELSE CAST(round(CAST(sum(on_time_flag) AS "
    "DECIMAL(38,10)) * 100 / count(delivered_date), 1) AS DOUBLE) END AS on_time_rate, "
    f"{_round_mean('delivery_days', 1)} AS avg_delivery_days FROM ({_with_state()}) GROUP BY 1"
)
CATEGORY_SALES_SUMMARY_SQL = (
    "SELECT category, count(*) AS lines, count(DISTINCT order_id) AS orders, "
    f"{_round_sum('price', 2)} AS revenue, {_round_sum('freight_value', 2)} AS freight "
    f"FROM ({_with_category()}) GROUP BY 1"
)
CANCELLED_REVENUE_BY_SELLER_SQL = (
    "SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders, "
    f"{_round_sum('price', 2)} AS revenue FROM ({FACT_ORDER_ITEMS_SQL}) "
    "WHERE order_status IN ('canceled', 'unavailable') GROUP BY 1"
)
LATE_DELIVERY_ORDERS_SQL = (
    "SELECT order_id, max(customer_id) AS customer_id, max(order_status) AS order_status, "
    "CAST(max(date_diff('day', order_estimated_delivery_date, delivered_date)) AS INTEGER) "
    f"AS days_late FROM ({FACT_ORDER_ITEMS_SQL}) WHERE delay_flag = 1 GROUP BY 1"
)
ORDERS_WITHOUT_ITEMS_SQL = (
    f"SELECT o.order_id, o.order_status, o.order_purchase_timestamp FROM ({SILVER_ORDERS_SQL}) o "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({SILVER_ORDER_ITEMS_SQL}) i WHERE i.order_id = o.order_id)"
)
PAYMENT_MIX_SUMMARY_SQL = (
    "SELECT payment_type, count(*) AS payments, "
    "CAST(round(sum(CAST(payment_value AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_value, "
    "CAST(round(sum(CAST(payment_value AS DECIMAL(28,10))) * 100 / "
    "sum(sum(CAST(payment_value AS DECIMAL(28,10)))) OVER (), 2) AS DOUBLE) AS value_share, "
    f"{_round_mean('payment_installments', 2)} AS avg_installments "
    f"FROM ({SILVER_ORDER_PAYMENTS_SQL}) GROUP BY 1"
)
ORDER_LIFECYCLE_ANOMALIES_SQL = (
    "SELECT order_id, anomaly FROM ("
    "SELECT order_id, 'approved_before_purchase' AS anomaly FROM o WHERE order_approved_at < order_purchase_timestamp "
    "UNION ALL SELECT order_id, 'carrier_before_approval' FROM o WHERE order_delivered_carrier_date < order_approved_at "
    "UNION ALL SELECT order_id, 'delivered_before_carrier' FROM o WHERE order_delivered_customer_date < order_delivered_carrier_date "
    "UNION ALL SELECT order_id, 'delivered_before_purchase' FROM o WHERE order_delivered_customer_date < order_purchase_timestamp "
    "UNION ALL SELECT order_id, 'delivery_without_status' FROM o WHERE order_delivered_customer_date IS NOT NULL AND order_status IS DISTINCT FROM 'delivered' "
    "UNION ALL SELECT order_id, 'status_without_delivery' FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)"
)
ORDER_LIFECYCLE_ANOMALIES_SQL = f"WITH o AS ({SILVER_ORDERS_SQL}) " + ORDER_LIFECYCLE_ANOMALIES_SQL
SELLER_MONTHLY_REVENUE_SQL = (
    "SELECT seller_id, month, CAST(round(rev, 2) AS DOUBLE) AS revenue, "
    "CAST(round(sum(rev) OVER (PARTITION BY seller_id, month IS NULL ORDER BY month ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS cumulative_revenue FROM ("
    "SELECT seller_id, CAST(date_trunc('month', purchase_timestamp) AS DATE) AS month, "
    f"sum(CAST(price AS DECIMAL(28,10))) AS rev FROM ({FACT_ORDER_ITEMS_SQL}) GROUP BY 1, 2)"
)
TOP_PRODUCTS_PER_CATEGORY_SQL = (
    "SELECT category, CAST(rank AS INTEGER) AS rank, product_id, lines, "
    "CAST(round(s, 2) AS DOUBLE) AS sales FROM (SELECT category, product_id, lines, s, "
    "row_number() OVER (PARTITION BY category ORDER BY s DESC NULLS LAST, product_id ASC) AS rank "
    "FROM (SELECT category, product_id, count(*) AS lines, sum(CAST(price AS DECIMAL(28,10))) AS s "
    f"FROM ({_with_category()}) GROUP BY 1, 2)) WHERE rank <= 3"
)
REVIEW_RESPONSE_TIME_SQL = (
    "SELECT review_score, count(*) AS reviews, CAST(round(avg(CAST(epoch_us(review_answer_timestamp) "
    "- epoch_us(review_creation_date) AS DECIMAL(38,0))) / 3600000000, 2) AS DOUBLE) "
    f"AS avg_response_hours FROM ({SILVER_ORDER_REVIEWS_SQL}) GROUP BY 1"
)

_ORDER_COLS = ["customer_id", "order_status", *_ORDER_TIMES, "landing_batch", "source_file",
               "batch_id"]
LIVE_CHANGE_SET_SQL = _latest(_ORDERS_CLEAN + " WHERE landing_batch = 'live'", "order_id",
                              _ORDER_COLS)
SILVER_AS_OF_LANDING_SQL = _latest(
    _ORDERS_CLEAN + " WHERE landed_at <= TIMESTAMP '2018-04-01 03:00:00'", "order_id", _ORDER_COLS)


def _upsert(clean: str, key: str, others: list[str], key_cols: list[str], dedup: bool) -> str:
    target_rows = f"SELECT * FROM ({clean}) WHERE landing_batch <> 'live'"
    target = _latest(target_rows, key, others) if dedup else target_rows
    changes = _latest(f"SELECT * FROM ({clean}) WHERE landing_batch = 'live'", key, others)
    match = " AND ".join(f"t.{k} IS NOT DISTINCT FROM c.{k}" for k in key_cols)
    return (f"SELECT *, CAST(NULL AS TIMESTAMP) AS cdc_merge_timestamp FROM ({target}) t "
            f"WHERE NOT EXISTS (SELECT 1 FROM ({changes}) c WHERE {match}) "
            f"UNION ALL SELECT *, CAST(NULL AS TIMESTAMP) AS cdc_merge_timestamp FROM ({changes})")


UPSERT_ORDERS_SQL = _upsert(_ORDERS_CLEAN, "order_id", _ORDER_COLS, ["order_id"], True)
UPSERT_ORDER_ITEMS_SQL = _upsert(
    _ITEMS_CLEAN, "order_id, order_item_id",
    ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "landing_batch",
     "source_file", "batch_id"], ["order_id", "order_item_id"], True)
_PAYMENT_COLS = ["payment_type", "payment_installments", "payment_value", "landing_batch",
                 "source_file", "batch_id"]
UPSERT_ORDER_PAYMENTS_SQL = _upsert(
    SILVER_ORDER_PAYMENTS_SQL, "order_id, payment_sequential", _PAYMENT_COLS,
    ["order_id", "payment_sequential"], False)
UPSERT_ORDER_REVIEWS_SQL = _upsert(
    _REVIEWS_CLEAN, "review_id",
    ["order_id", "review_score", "review_comment_title", "review_comment_message",
     "review_creation_date", "review_answer_timestamp", "landing_batch", "source_file", "batch_id"],
    ["review_id"], True)
CDC_BOOTSTRAP_SQL = (f"SELECT *, CAST(NULL AS TIMESTAMP) AS cdc_merge_timestamp "
                     f"FROM ({LIVE_CHANGE_SET_SQL})")

REPEAT_CUSTOMER_SUMMARY_SQL = (
    "SELECT c.customer_unique_id, count(DISTINCT f.customer_id) AS accounts, "
    "count(DISTINCT f.order_id) AS orders, min(f.purchase_timestamp) AS first_purchase, "
    "max(f.purchase_timestamp) AS last_purchase, count(DISTINCT f.order_id) >= 2 AS is_repeat "
    f"FROM ({FACT_ORDER_ITEMS_SQL}) f JOIN ({SILVER_CUSTOMERS_SQL}) c "
    "ON f.customer_id = c.customer_id GROUP BY 1"
)
UNTRANSLATED_CATEGORIES_SQL = (
    "SELECT p.product_category_name, count(DISTINCT p.product_id) AS products, "
    "CASE WHEN max(t.n) IS NULL THEN 'no_translation' ELSE 'null_translation' END AS reason "
    f"FROM ({SILVER_PRODUCTS_SQL}) p LEFT JOIN (SELECT product_category_name, count(*) AS n, "
    f"count(product_category_name_english) AS named FROM ({SILVER_CATEGORY_TRANSLATION_SQL}) "
    "GROUP BY 1) t ON p.product_category_name = t.product_category_name "
    "WHERE t.n IS NULL OR t.named = 0 GROUP BY 1"
)
FREIGHT_RATIO_BY_CATEGORY_SQL = (
    "SELECT category, count(*) AS lines, CASE WHEN sum(CAST(price AS DECIMAL(28,10))) = 0 THEN NULL "
    "ELSE CAST(round(sum(CAST(freight_value AS DECIMAL(28,10))) / sum(CAST(price AS DECIMAL(28,10))), 4) "
    f"AS DOUBLE) END AS freight_ratio FROM ({_with_category()}) "
    "WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1"
)
TOP_SELLERS_BY_REVENUE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id) AS INTEGER) "
    f"AS rank, seller_id, total_revenue, total_orders FROM ({SELLER_PERFORMANCE_SQL}) "
    "ORDER BY total_revenue DESC NULLS LAST, seller_id LIMIT 10"
)
PAYMENT_RECONCILIATION_SQL = (
    "SELECT order_id, CAST(it AS DOUBLE) AS items_total, CAST(pt AS DOUBLE) AS paid_total, "
    "CAST(pt - it AS DOUBLE) AS difference, CASE WHEN abs(pt - it) <= 0.01 THEN 'match' "
    "WHEN pt - it > 0 THEN 'over' ELSE 'under' END AS status FROM ("
    "SELECT i.order_id, round(i.s, 2) AS it, round(p.s, 2) AS pt FROM "
    "(SELECT order_id, coalesce(sum(CAST(price AS DECIMAL(28,10))), 0) + "
    f"coalesce(sum(CAST(freight_value AS DECIMAL(28,10))), 0) AS s FROM ({SILVER_ORDER_ITEMS_SQL}) "
    "WHERE order_id IS NOT NULL GROUP BY 1) i JOIN "
    "(SELECT order_id, coalesce(sum(CAST(payment_value AS DECIMAL(28,10))), 0) AS s "
    f"FROM ({SILVER_ORDER_PAYMENTS_SQL}) WHERE order_id IS NOT NULL GROUP BY 1) p "
    "ON i.order_id = p.order_id)"
)
LATE_ITEM_REPORT_SQL = (
    "SELECT i.landing_batch, count(*) AS item_rows, count(*) FILTER (WHERE i.landed_at > f.fl) "
    "AS late_rows, coalesce(max(CAST(floor(date_diff('second', f.fl, i.landed_at) / 3600) AS BIGINT)) "
    "FILTER (WHERE i.landed_at > f.fl), 0) AS max_delay_hours FROM raw_order_items i JOIN "
    "(SELECT order_id, min(landed_at) AS fl FROM raw_orders GROUP BY 1) f ON i.order_id = f.order_id "
    "GROUP BY 1"
)
CUSTOMER_GEO_ENRICHMENT_SQL = (
    "SELECT c.customer_id, c.customer_zip_code_prefix, c.customer_state, g.lat AS geolocation_lat, "
    f"g.lng AS geolocation_lng FROM ({SILVER_CUSTOMERS_SQL}) c LEFT JOIN "
    "(SELECT geolocation_zip_code_prefix AS p, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng "
    "FROM raw_geolocation GROUP BY 1) g ON c.customer_zip_code_prefix = g.p"
)
_GEO_FIRST = (
    "arg_min({'city': geolocation_city, 'state': geolocation_state}, (geolocation_lat, "
    "geolocation_lng, geolocation_city IS NULL, geolocation_city, geolocation_state IS NULL, "
    "geolocation_state))"
)
SILVER_GEOLOCATION_SQL = (
    "SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat, "
    f"avg(geolocation_lng) AS geolocation_lng, {_GEO_FIRST}.city AS geolocation_city, "
    f"{_GEO_FIRST}.state AS geolocation_state FROM raw_geolocation GROUP BY 1"
)

def _bronze(table: str, source: str, fact: bool = True) -> str:
    batch = _batch_id() if fact else "'batch_1'"
    return (f"SELECT *, CAST(NULL AS TIMESTAMP) AS ingestion_timestamp, '{source}' AS source_file, "
            f"{batch} AS batch_id FROM {table}")


BRONZE_DIMENSION_LOAD_SQL = _bronze("raw_customers", "customers_dataset.csv", fact=False)
BRONZE_ORDER_ITEMS_SQL = _bronze("raw_order_items", "order_items_dataset.csv")
BRONZE_FACT_BATCH_LOAD_SQL = (BRONZE_ORDER_ITEMS_SQL
                              + " WHERE landing_batch IN ('batch_1', 'batch_2', 'batch_3', 'batch_4')")
BRONZE_LIVE_APPEND_SQL = _bronze("raw_orders", "orders_dataset.csv")
BRONZE_BATCH_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE landing_batch = 'live') AS rows_loaded, "
    f"count(*) AS total_rows, 'ok' AS status FROM raw_{t}"
    for t in ("orders", "order_items", "order_payments", "order_reviews"))

_SILVER_COUNTS = [
    ("category_translation", SILVER_CATEGORY_TRANSLATION_SQL),
    ("geolocation", SILVER_GEOLOCATION_SQL), ("sellers", SILVER_SELLERS_SQL),
    ("customers", SILVER_CUSTOMERS_SQL), ("products", SILVER_PRODUCTS_SQL),
    ("orders", SILVER_ORDERS_SQL), ("order_items", SILVER_ORDER_ITEMS_SQL),
    ("order_payments", SILVER_ORDER_PAYMENTS_SQL), ("order_reviews", SILVER_ORDER_REVIEWS_SQL),
]
SILVER_REBUILD_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, 'ok' AS status FROM ({q})"
    for n, q in _SILVER_COUNTS)
GOLD_REBUILD_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM ({q})"
    for n, q in (("fact_order_items", FACT_ORDER_ITEMS_SQL), ("order_summary", ORDER_SUMMARY_SQL),
                 ("customer_metrics", CUSTOMER_METRICS_SQL),
                 ("seller_performance", SELLER_PERFORMANCE_SQL),
                 ("product_performance", PRODUCT_PERFORMANCE_SQL)))

_RAW_DEDUP_TABLES = ("orders", "order_items", "order_payments", "order_reviews", "customers",
                     "sellers", "products", "geolocation", "category_translation")
_BATCH_OF = {t: ("landing_batch" if i < 4 else "'batch_1'") for i, t in enumerate(_RAW_DEDUP_TABLES)}
DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_BATCH_OF[t]} AS landing_batch, "
    f"CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, "
    f"CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows FROM "
    f"(SELECT *, count(*) AS n FROM raw_{t} GROUP BY ALL) GROUP BY 2"
    for t in _RAW_DEDUP_TABLES)

_CHECKS = {
    "orders": [(c, "time") for c in _ORDER_TIMES],
    "order_items": [("price", "decimal"), ("freight_value", "decimal")],
    "order_payments": [("payment_value", "decimal"), ("payment_installments", "integer")],
    "order_reviews": [("review_score", "integer"), ("review_creation_date", "time"),
                      ("review_answer_timestamp", "time")],
}
_PARSE = {"decimal": _dec, "integer": _int, "time": _ts}
CAST_FAILURE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, landing_batch, count({c}) AS rows_checked, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_PARSE[k](c)}) IS NULL) AS rows_failed "
    f"FROM raw_{t} GROUP BY landing_batch HAVING count({c}) > 0"
    for t, cols in _CHECKS.items() for c, k in cols)

_REFS = [("order_items", "order_id", "orders", "order_id"),
         ("order_payments", "order_id", "orders", "order_id"),
         ("order_reviews", "order_id", "orders", "order_id"),
         ("orders", "customer_id", "customers", "customer_id"),
         ("order_items", "product_id", "products", "product_id"),
         ("order_items", "seller_id", "sellers", "seller_id")]
_SILVER_BY_NAME = dict(_SILVER_COUNTS)
REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, "
    f"count(*) AS rows_checked, count(*) FILTER (WHERE x.{col} IS NULL OR NOT EXISTS "
    f"(SELECT 1 FROM ({_SILVER_BY_NAME[p]}) y WHERE y.{pk} = x.{col})) AS rows_unmatched "
    f"FROM ({_SILVER_BY_NAME[c]}) x"
    for c, col, p, pk in _REFS)

SILVER_HISTORY_BY_LANDING_SQL = (
    "WITH v AS (" + _latest(_ORDERS_CLEAN, "order_id, landed_at", _ORDER_COLS, newest=False)
    + "), t AS (SELECT landed_at, min(landing_batch) AS landing_batch FROM raw_orders GROUP BY 1), "
    "s AS (SELECT t.landed_at, t.landing_batch, v.order_id, arg_max({'st': v.order_status}, "
    "v.landed_at).st AS st FROM t JOIN v ON v.landed_at <= t.landed_at GROUP BY 1, 2, 3) "
    "SELECT landed_at, landing_batch, count(*) AS orders, "
    "count(*) FILTER (WHERE st = 'delivered') AS delivered_orders, "
    "count(*) FILTER (WHERE st IS NULL OR st NOT IN ('delivered', 'canceled', 'unavailable')) "
    "AS open_orders FROM s GROUP BY 1, 2"
)

_CENTRES = ("SELECT geolocation_zip_code_prefix AS p, avg(geolocation_lat) AS lat, "
            "avg(geolocation_lng) AS lng FROM raw_geolocation GROUP BY 1")
_HAV = ("pow(sin(radians(c.lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(c.lat)) "
        "* pow(sin(radians(c.lng - s.lng) / 2), 2)")
SELLER_CUSTOMER_DISTANCE_SQL = (
    "SELECT f.order_id, f.order_item_id, f.seller_id, f.customer_id, "
    f"2 * 6371.0 * asin(sqrt(CASE WHEN {_HAV} > 1 THEN 1.0 ELSE {_HAV} END)) AS distance_km "
    f"FROM ({FACT_ORDER_ITEMS_SQL}) f "
    f"LEFT JOIN ({SILVER_SELLERS_SQL}) se ON f.seller_id = se.seller_id "
    f"LEFT JOIN ({_CENTRES}) s ON se.seller_zip_code_prefix = s.p "
    f"LEFT JOIN ({SILVER_CUSTOMERS_SQL}) cu ON f.customer_id = cu.customer_id "
    f"LEFT JOIN ({_CENTRES}) c ON cu.customer_zip_code_prefix = c.p"
)

APPROX_TOP_PRODUCTS_SQL = (
    f"SELECT product_id, count(*) AS approx_lines FROM ({FACT_ORDER_ITEMS_SQL}) GROUP BY 1 "
    "ORDER BY approx_lines DESC, product_id LIMIT 20"
)
QUARANTINE_BAD_ROWS_SQL = (
    "SELECT * FROM (SELECT *, CASE WHEN order_id IS NULL THEN 'null_key' "
    f"WHEN price IS NOT NULL AND NOT regexp_matches(price, '{DECIMAL_RE}') THEN 'bad_price' "
    f"WHEN freight_value IS NOT NULL AND NOT regexp_matches(freight_value, '{DECIMAL_RE}') "
    "THEN 'bad_freight' END AS reason FROM raw_order_items) WHERE reason IS NOT NULL"
)
SCHEMA_EVOLVING_APPEND_SQL = (
    "SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
    "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, "
    "landing_batch, landed_at, CASE WHEN landing_batch IN ('batch_4', 'live') THEN "
    "CASE WHEN regexp_matches(order_id, '^[0-7]') THEN 'web' ELSE 'app' END END AS sales_channel, "
    "CAST(NULL AS TIMESTAMP) AS ingestion_timestamp, 'orders_dataset.csv' AS source_file, "
    f"{_batch_id()} AS batch_id FROM raw_orders"
)
APPEND_SCHEMA_CHECK_SQL = (
    "SELECT * FROM (VALUES ('shipping_limit_date', 'string', NULL, 'rejected'), "
    "('price', 'string', 'double', 'rejected')) t(column_name, stored_type, incoming_type, action)"
)
STREAMING_ORDER_STATUS_COUNTS_SQL = (
    "SELECT order_status, count(*) AS orders FROM ("
    + _latest("SELECT * FROM raw_orders", "order_id",
              ["customer_id", "order_status", *_ORDER_TIMES, "landing_batch"])
    + ") GROUP BY 1"
)
STREAMING_REVIEW_FIRST_SEEN_SQL = (
    "SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY "
    "landed_at ASC, order_id ASC NULLS LAST, review_score ASC NULLS LAST, "
    "review_comment_title ASC NULLS LAST, review_comment_message ASC NULLS LAST, "
    "review_creation_date ASC NULLS LAST, review_answer_timestamp ASC NULLS LAST, "
    "landing_batch ASC NULLS LAST) AS __rn FROM raw_order_reviews) WHERE __rn = 1"
)
LIVE_LANDING_MONITOR_SQL = (
    "WITH first AS (SELECT order_id, min(landed_at) AS fl FROM raw_orders GROUP BY 1) "
    "SELECT r.landed_at, count(*) AS rows, count(DISTINCT r.order_id) AS distinct_orders, "
    "count(DISTINCT r.order_id) FILTER (WHERE f.fl = r.landed_at) AS new_orders, "
    "count(DISTINCT r.order_id) - count(DISTINCT r.order_id) FILTER (WHERE f.fl = r.landed_at) "
    "AS updated_orders FROM raw_orders r JOIN first f ON r.order_id = f.order_id "
    "WHERE r.landing_batch = 'live' GROUP BY 1"
)
STREAMING_DAILY_NEW_ORDERS_SQL = (
    f"WITH e AS (SELECT order_id, landed_at, {_ts('order_purchase_timestamp')} AS t "
    "FROM raw_orders), ev AS (SELECT * FROM e WHERE t IS NOT NULL), "
    "l AS (SELECT landed_at, max(t) AS mt FROM ev GROUP BY 1), "
    "w AS (SELECT landed_at, max(mt) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING) - INTERVAL 2 DAY AS wm FROM l), "
    "kept AS (SELECT ev.* FROM ev JOIN w ON ev.landed_at = w.landed_at "
    "WHERE w.wm IS NULL OR ev.t >= w.wm), "
    "firsts AS (SELECT order_id, arg_min(t, landed_at) AS t FROM kept GROUP BY 1) "
    "SELECT CAST(t AS DATE) AS purchase_date, count(*) AS new_orders FROM firsts GROUP BY 1"
)

_MERGE_KEYS = {"orders": ["order_id"], "order_items": ["order_id", "order_item_id"],
               "order_payments": ["order_id", "payment_sequential"], "order_reviews": ["review_id"]}
_CONTENT = {
    "orders": ["order_id", "customer_id", "order_status", *_ORDER_TIMES],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                    "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments",
                       "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_comment_title",
                      "review_comment_message", "review_creation_date", "review_answer_timestamp"],
}
MULTI_VERSION_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS keys, count(*) FILTER (WHERE landings >= 2) "
    f"AS keys_multi_landing, count(*) FILTER (WHERE versions >= 2) AS keys_conflicting, "
    f"max(n) AS max_rows_per_key FROM (SELECT {', '.join(k)}, count(*) AS n, "
    f"count(DISTINCT landed_at) AS landings, "
    f"count(DISTINCT row({', '.join(_CONTENT[t])})) AS versions "
    f"FROM raw_{t} GROUP BY {', '.join(k)})"
    for t, k in _MERGE_KEYS.items())

_SILVER_FACT_COLUMNS = {
    "orders": ["order_id", "customer_id", "order_status", *_ORDER_TIMES],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                    "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments",
                       "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_comment_title",
                      "review_comment_message", "review_creation_date", "review_answer_timestamp"],
}
_AUDITED = ["landing_batch", "landed_at", "ingestion_timestamp", "source_file", "batch_id"]
# The load time is always set by the load, so its column has no NULLs.
_NULL_TEST = {"ingestion_timestamp": "FALSE"}
NULL_RATE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_NULL_TEST.get(c, c + ' IS NULL')}) AS null_rows, "
    f"CAST(count(*) FILTER (WHERE {_NULL_TEST.get(c, c + ' IS NULL')}) AS DOUBLE) / count(*) "
    f"AS null_share FROM ({_SILVER_BY_NAME[t]})"
    for t, cols in _SILVER_FACT_COLUMNS.items() for c in [*cols, *_AUDITED])

SELLER_STATE_FLOWS_SQL = (
    "SELECT s.seller_state, c.customer_state, count(DISTINCT f.order_id) AS orders, "
    f"count(*) AS lines, {_round_sum('f.price', 2)} AS revenue FROM ({FACT_ORDER_ITEMS_SQL}) f "
    f"LEFT JOIN ({SILVER_SELLERS_SQL}) s ON f.seller_id = s.seller_id "
    f"LEFT JOIN ({SILVER_CUSTOMERS_SQL}) c ON f.customer_id = c.customer_id GROUP BY 1, 2"
)


# -- corrections, history and customer reports ------------------------------------------------
def _over_rows(sql: str, condition: str, tables: str = "orders|order_items|order_payments|order_reviews") -> str:
    """``sql`` over only those rows of the raw tables that meet ``condition``."""
    return re.sub(rf"\braw_({tables})\b", rf"(SELECT * FROM raw_\1 WHERE {condition})", sql)


WITHDRAW_LANDING_SQL = _over_rows(ORDER_SUMMARY_SQL, "landing_batch <> 'batch_3'")

_ERASED_ACCOUNTS = ("SELECT customer_id FROM raw_customers WHERE customer_unique_id IN "
                    "(SELECT customer_unique_id FROM raw_customers WHERE customer_unique_id LIKE '0%')")
_NOT_ERASED = ("(order_id IS NULL OR order_id NOT IN "
               f"(SELECT order_id FROM raw_orders WHERE customer_id IN ({_ERASED_ACCOUNTS})))")


def _after_erasing(sql: str) -> str:
    return _over_rows(_over_rows(sql, f"customer_id NOT IN ({_ERASED_ACCOUNTS})", "customers")
                      if "raw_customers" in sql else sql, _NOT_ERASED)


_ERASED_TABLES = [("bronze", t, f"SELECT * FROM raw_{t}")
                  for t in ("customers", "orders", "order_items", "order_payments", "order_reviews")] + [
    ("silver", "customers", SILVER_CUSTOMERS_SQL), ("silver", "orders", SILVER_ORDERS_SQL),
    ("silver", "order_items", SILVER_ORDER_ITEMS_SQL), ("silver", "order_payments", SILVER_ORDER_PAYMENTS_SQL),
    ("silver", "order_reviews", SILVER_ORDER_REVIEWS_SQL), ("gold", "fact_order_items", FACT_ORDER_ITEMS_SQL),
    ("gold", "order_summary", ORDER_SUMMARY_SQL), ("gold", "customer_metrics", CUSTOMER_METRICS_SQL),
    ("gold", "seller_performance", SELLER_PERFORMANCE_SQL), ("gold", "product_performance", PRODUCT_PERFORMANCE_SQL)]
ERASE_PERSONS_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows_before, "
    f"(SELECT count(*) FROM ({_after_erasing(sql)})) AS rows_after" for layer, name, sql in _ERASED_TABLES)

_STATE = ["customer_id", "order_status", *_ORDER_TIMES]
ORDER_VERSION_HISTORY_SQL = (
    f"SELECT order_id, {', '.join(_STATE)}, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to, "
    "lead(landed_at) OVER w IS NULL AS is_current FROM (SELECT *, lag(landed_at) OVER v IS NULL OR "
    + " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER v" for c in _STATE)
    + f" AS is_new FROM ({_latest(_ORDERS_CLEAN, 'order_id, landed_at', _ORDER_COLS)}) "
    "WINDOW v AS (PARTITION BY order_id ORDER BY landed_at)) WHERE is_new "
    "WINDOW w AS (PARTITION BY order_id ORDER BY landed_at)")

_NUMBERED_CUSTOMER_METRICS = _over_rows(CUSTOMER_METRICS_SQL, "landing_batch <> 'live'")
_CUSTOMER_VALUES = ["total_orders", "total_spent", "avg_order_value", "last_order_date", "avg_review_score"]
CUSTOMER_METRICS_CHANGES_SQL = (
    "SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, CASE WHEN b.customer_id IS NULL THEN 'insert' "
    "WHEN a.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change_type, "
    + ", ".join(f"CASE WHEN a.customer_id IS NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in _CUSTOMER_VALUES)
    + f" FROM ({CUSTOMER_METRICS_SQL}) a FULL JOIN "
    f"({_NUMBERED_CUSTOMER_METRICS}) b "
    "ON a.customer_id = b.customer_id WHERE a.customer_id IS NULL OR b.customer_id IS NULL OR "
    + " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _CUSTOMER_VALUES))

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    f"WITH f AS MATERIALIZED (SELECT DISTINCT order_id, product_id FROM ({FACT_ORDER_ITEMS_SQL})), "
    "n AS (SELECT product_id, count(*) AS n FROM f GROUP BY 1), "
    "p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together "
    "FROM f a JOIN f b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2) "
    "SELECT p.*, x.n AS orders_a, y.n AS orders_b, orders_together * "
    "(SELECT count(DISTINCT order_id) FROM f) / (CAST(x.n AS DOUBLE) * y.n) AS lift "
    "FROM p JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b")

CUSTOMER_RFM_SCORES_SQL = (
    "WITH p AS MATERIALIZED (SELECT c.customer_unique_id, CAST(max(purchase_timestamp) AS DATE) AS last, "
    f"count(DISTINCT order_id) AS orders, {_round_sum('total_amount', 2)} AS total_spent "
    f"FROM ({FACT_ORDER_ITEMS_SQL}) f JOIN ({SILVER_CUSTOMERS_SQL}) c ON f.customer_id = c.customer_id GROUP BY 1) "
    "SELECT customer_unique_id, CAST(date_diff('day', last, max(last) OVER ()) AS INTEGER) AS recency_days, "
    "orders, total_spent, "
    + ", ".join(f"CAST(1 + 5 * (rank() OVER (ORDER BY {c} NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS {score}"
                for c, score in (("last", "recency_score"), ("orders", "frequency_score"), ("total_spent", "monetary_score")))
    + " FROM p")

_MESSAGE_LENGTHS = (f"SELECT review_score, length(review_comment_message) AS n FROM ({SILVER_ORDER_REVIEWS_SQL})")
REVIEW_TEXT_LENGTH_BY_SCORE_SQL = (
    "SELECT review_score, count(*) AS reviews, count(*) FILTER (WHERE n > 0) AS with_message, "
    "round(CAST(sum(n) AS DECIMAL(28,10)) / nullif(count(*) FILTER (WHERE n > 0), 0), 2) AS avg_length, "
    + ", ".join(f"CAST(quantile_disc(n, {q}) FILTER (WHERE n > 0) AS INTEGER) AS p{round(100 * q)}_length" for q in (0.5, 0.9, 0.99))
    + f", CAST(max(n) FILTER (WHERE n > 0) AS INTEGER) AS max_length FROM ({_MESSAGE_LENGTHS}) GROUP BY 1")

CSV_LANDING_BACKFILL_SQL = _bronze("raw_order_reviews", "order_reviews_dataset.csv")
EVOLVED_COLUMN_REFRESH_SQL = (
    "SELECT sales_channel, count(*) AS orders, CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines, "
    "CAST(round(sum(price), 2) AS DOUBLE) AS revenue FROM (SELECT order_id, CASE WHEN landing_batch IN "
    "('batch_4', 'live') THEN CASE WHEN regexp_matches(order_id, '^[0-7]') THEN 'web' ELSE 'app' END END AS "
    f"sales_channel FROM ({SILVER_ORDERS_SQL})) o LEFT JOIN (SELECT order_id, count(*) AS lines, "
    f"sum(CAST(price AS DECIMAL(28,10))) AS price FROM ({FACT_ORDER_ITEMS_SQL}) GROUP BY 1) f "
    "ON o.order_id = f.order_id GROUP BY 1")


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS MATERIALIZED (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS m
  FROM ({SILVER_ORDERS_SQL}) JOIN ({SILVER_CUSTOMERS_SQL}) USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
f AS (SELECT person, min(m) AS first FROM a GROUP BY person),
n AS (SELECT first, count(*) AS persons FROM f GROUP BY first)
SELECT CAST(first AS DATE) AS cohort_month, CAST(date_diff('month', first, m) AS INTEGER) AS months_since,
       any_value(persons) AS cohort_size, count(*) AS active_persons,
       floor((2000 * count(*) + any_value(persons)) / (2 * any_value(persons))) / 10 AS retention_rate
FROM a JOIN f USING (person) JOIN n USING (first) GROUP BY first, m
"""

STREAMING_COMPLETE_ORDERS_SQL = """
SELECT order_id, order_landed_at, item_landed_at, payment_landed_at,
       greatest(order_landed_at, item_landed_at, payment_landed_at) AS complete_at
FROM (SELECT order_id, min(landed_at) AS order_landed_at FROM raw_orders GROUP BY order_id)
JOIN (SELECT order_id, min(landed_at) AS item_landed_at FROM raw_order_items GROUP BY order_id) USING (order_id)
JOIN (SELECT order_id, min(landed_at) AS payment_landed_at FROM raw_order_payments GROUP BY order_id) USING (order_id)
"""

BY_QUERY = {
    "withdraw_landing": WITHDRAW_LANDING_SQL,
    "erase_persons": ERASE_PERSONS_SQL,
    "order_version_history": ORDER_VERSION_HISTORY_SQL,
    "customer_metrics_changes": CUSTOMER_METRICS_CHANGES_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "review_text_length_by_score": REVIEW_TEXT_LENGTH_BY_SCORE_SQL,
    "csv_landing_backfill": CSV_LANDING_BACKFILL_SQL,
    "evolved_column_refresh": EVOLVED_COLUMN_REFRESH_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "silver_order_payments": SILVER_ORDER_PAYMENTS_SQL,
    "silver_order_reviews": SILVER_ORDER_REVIEWS_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_sellers": SILVER_SELLERS_SQL,
    "silver_category_translation": SILVER_CATEGORY_TRANSLATION_SQL,
    "payment_rollup": PAYMENT_ROLLUP_SQL,
    "review_rollup": REVIEW_ROLLUP_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
    "order_summary": ORDER_SUMMARY_SQL,
    "customer_metrics": CUSTOMER_METRICS_SQL,
    "seller_performance": SELLER_PERFORMANCE_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "monthly_order_kpis": MONTHLY_ORDER_KPIS_SQL,
    "order_status_funnel": ORDER_STATUS_FUNNEL_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "state_monthly_sales": STATE_MONTHLY_SALES_SQL,
    "delivery_performance_by_state": DELIVERY_PERFORMANCE_BY_STATE_SQL,
    "category_sales_summary": CATEGORY_SALES_SUMMARY_SQL,
    "cancelled_revenue_by_seller": CANCELLED_REVENUE_BY_SELLER_SQL,
    "late_delivery_orders": LATE_DELIVERY_ORDERS_SQL,
    "orders_without_items": ORDERS_WITHOUT_ITEMS_SQL,
    "payment_mix_summary": PAYMENT_MIX_SUMMARY_SQL,
    "order_lifecycle_anomalies": ORDER_LIFECYCLE_ANOMALIES_SQL,
    "seller_monthly_revenue": SELLER_MONTHLY_REVENUE_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "review_response_time": REVIEW_RESPONSE_TIME_SQL,
    "seller_state_flows": SELLER_STATE_FLOWS_SQL,
    "seller_customer_distance": SELLER_CUSTOMER_DISTANCE_SQL,
    "approx_top_products": APPROX_TOP_PRODUCTS_SQL,
    "spec_driven_transform": SILVER_ORDER_REVIEWS_SQL,
    "multi_version_keys": MULTI_VERSION_KEYS_SQL,
    "null_rate_profile": NULL_RATE_PROFILE_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "schema_evolving_append": SCHEMA_EVOLVING_APPEND_SQL,
    "append_schema_check": APPEND_SCHEMA_CHECK_SQL,
    "streaming_order_status_counts": STREAMING_ORDER_STATUS_COUNTS_SQL,
    "streaming_review_first_seen": STREAMING_REVIEW_FIRST_SEEN_SQL,
    "live_landing_monitor": LIVE_LANDING_MONITOR_SQL,
    "streaming_daily_new_orders": STREAMING_DAILY_NEW_ORDERS_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "streaming_complete_orders": STREAMING_COMPLETE_ORDERS_SQL,
    "streaming_silver_upsert": UPSERT_ORDERS_SQL,
    "incremental_file_ingest": BRONZE_ORDER_ITEMS_SQL,
    "live_change_set": LIVE_CHANGE_SET_SQL,
    "silver_as_of_landing": SILVER_AS_OF_LANDING_SQL,
    "upsert_orders": UPSERT_ORDERS_SQL,
    "upsert_order_items": UPSERT_ORDER_ITEMS_SQL,
    "upsert_order_payments": UPSERT_ORDER_PAYMENTS_SQL,
    "upsert_order_reviews": UPSERT_ORDER_REVIEWS_SQL,
    "cdc_bootstrap": CDC_BOOTSTRAP_SQL,
    "repeat_customer_summary": REPEAT_CUSTOMER_SUMMARY_SQL,
    "untranslated_categories": UNTRANSLATED_CATEGORIES_SQL,
    "freight_ratio_by_category": FREIGHT_RATIO_BY_CATEGORY_SQL,
    "top_sellers_by_revenue": TOP_SELLERS_BY_REVENUE_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "late_item_report": LATE_ITEM_REPORT_SQL,
    "customer_geo_enrichment": CUSTOMER_GEO_ENRICHMENT_SQL,
    "silver_geolocation": SILVER_GEOLOCATION_SQL,
    "bronze_dimension_load": BRONZE_DIMENSION_LOAD_SQL,
    "bronze_fact_batch_load": BRONZE_FACT_BATCH_LOAD_SQL,
    "bronze_live_append": BRONZE_LIVE_APPEND_SQL,
    "bronze_batch_ingest": BRONZE_BATCH_INGEST_SQL,
    "silver_rebuild": SILVER_REBUILD_SQL,
    "gold_rebuild": GOLD_REBUILD_SQL,
    "duplicate_row_report": DUPLICATE_ROW_REPORT_SQL,
    "cast_failure_report": CAST_FAILURE_REPORT_SQL,
    "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT_SQL,
    "silver_history_by_landing": SILVER_HISTORY_BY_LANDING_SQL,
    "end_to_end_refresh": SELLER_PERFORMANCE_SQL,
    "incremental_mart_refresh": SELLER_PERFORMANCE_SQL,
}
