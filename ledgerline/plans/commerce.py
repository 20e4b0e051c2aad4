"""The bundled marketplace configuration: five dimensions and four facts.

Each raw landing file becomes one bronze table (raw rows plus audit columns)
and one silver table refined by the spec below. Dimensions arrive once, with
batch 1; facts arrive in numbered batches and in live drops and can be upserted
by their merge keys.
"""

from __future__ import annotations

from ledgerline.spec import Collapse, Lookup, Rule, TableSpec

# South, west, north and east of the marketplace's country, Brazil, in degrees.
MARKET_BOUNDS = (-33.8, -74.0, 5.3, -34.7)

# Declared raw schemas, so landing files are read without type inference and
# ids and zip prefixes stay text (a leading zero is never lost).
RAW_SCHEMAS = {
    "orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string, landing_batch string, landed_at timestamp"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price string, freight_value string, "
        "landing_batch string, landed_at timestamp"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments string, payment_value string, landing_batch string, "
        "landed_at timestamp"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score string, review_comment_title string, "
        "review_comment_message string, review_creation_date string, "
        "review_answer_timestamp string, landing_batch string, landed_at timestamp"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "products": (
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g int"
    ),
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
    "category_translation": "product_category_name string, product_category_name_english string",
}

# Review messages hold quoted line ends, which stay as they are, and doubled quotes.
_MULTILINE_CSV = (("multiLine", "true"), ("escape", '"'), ("lineSep", "\n"))

_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
          "order_delivered_customer_date", "order_estimated_delivery_date")

DIMENSIONS: tuple[TableSpec, ...] = (
    TableSpec(
        name="category_translation", source_file="product_category_name_translation.csv",
        kind="dimension", dedup_keys=("product_category_name",),
        merge_keys=("product_category_name",), raw_schema=RAW_SCHEMAS["category_translation"],
    ),
    TableSpec(
        name="geolocation", source_file="geolocation_dataset.csv", kind="dimension",
        rules=(Rule("geolocation_zip_code_prefix", "cast_string"),),
        aggregate=Collapse(
            group_by=("geolocation_zip_code_prefix",),
            aggs=(("geolocation_lat", "avg"), ("geolocation_lng", "avg"),
                  ("geolocation_city", "first"), ("geolocation_state", "first")),
        ),
        merge_keys=("geolocation_zip_code_prefix",), raw_schema=RAW_SCHEMAS["geolocation"],
    ),
    TableSpec(
        name="sellers", source_file="sellers_dataset.csv", kind="dimension",
        rules=(Rule("seller_city", "initcap_trim"), Rule("seller_state", "upper_trim"),
               Rule("seller_zip_code_prefix", "cast_string")),
        dedup_keys=("seller_id",), merge_keys=("seller_id",), raw_schema=RAW_SCHEMAS["sellers"],
    ),
    TableSpec(
        name="customers", source_file="customers_dataset.csv", kind="dimension",
        rules=(Rule("customer_city", "initcap_trim"), Rule("customer_state", "upper_trim"),
               Rule("customer_zip_code_prefix", "cast_string")),
        dedup_keys=("customer_id",), merge_keys=("customer_id",),
        raw_schema=RAW_SCHEMAS["customers"],
    ),
    TableSpec(
        name="products", source_file="products_dataset.csv", kind="dimension",
        rules=(Rule("product_name_lenght", "rename", new_name="product_name_length"),
               Rule("product_description_lenght", "rename", new_name="product_description_length"),
               Rule("product_category_name", "fill_null", default="unknown")),
        join=Lookup(source_table="category_translation", on=("product_category_name",),
                    how="left", fill_after=(("product_category_name_english", "unknown"),)),
        dedup_keys=("product_id",), merge_keys=("product_id",), raw_schema=RAW_SCHEMAS["products"],
    ),
)

FACTS: tuple[TableSpec, ...] = (
    TableSpec(
        name="orders", source_file="orders_dataset.csv",
        rules=tuple(Rule(c, "to_timestamp") for c in _TIMES),
        dedup_keys=("order_id",), merge_keys=("order_id",), raw_schema=RAW_SCHEMAS["orders"],
    ),
    TableSpec(
        name="order_items", source_file="order_items_dataset.csv",
        rules=(Rule("price", "cast_double"), Rule("freight_value", "cast_double")),
        dedup_keys=("order_id", "order_item_id"), merge_keys=("order_id", "order_item_id"),
        raw_schema=RAW_SCHEMAS["order_items"],
    ),
    TableSpec(
        name="order_payments", source_file="order_payments_dataset.csv",
        rules=(Rule("payment_type", "replace_value", old="not_defined", new="unknown"),
               Rule("payment_value", "cast_double"), Rule("payment_installments", "cast_int")),
        merge_keys=("order_id", "payment_sequential"), raw_schema=RAW_SCHEMAS["order_payments"],
    ),
    TableSpec(
        name="order_reviews", source_file="order_reviews_dataset.csv",
        rules=(Rule("review_score", "cast_int"),
               Rule("review_comment_title", "fill_null", default=""),
               Rule("review_comment_message", "fill_null", default=""),
               Rule("review_creation_date", "to_timestamp"),
               Rule("review_answer_timestamp", "to_timestamp")),
        dedup_keys=("review_id",), merge_keys=("review_id",),
        raw_schema=RAW_SCHEMAS["order_reviews"], csv_options=_MULTILINE_CSV,
    ),
)

ALL: tuple[TableSpec, ...] = DIMENSIONS + FACTS
BY_NAME: dict[str, TableSpec] = {s.name: s for s in ALL}


def spec(name: str) -> TableSpec:
    """The bundled spec of one table."""
    return BY_NAME[name]
