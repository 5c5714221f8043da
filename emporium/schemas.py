"""Table names, column layouts and declared rules of the marketplace data.

Raw tables hold the export files as loaded: one table per file, columns named
and ordered as in the export. Staging models type them; the order-line table
and the marts are built from staging.
"""

from __future__ import annotations

# The nine export files a load expects, in load order, by file stem.
EXPECTED_EXPORTS: tuple[str, ...] = (
    "shop_customers",
    "geolocation",
    "order_items",
    "order_payments",
    "order_reviews",
    "shop_orders",
    "products",
    "sellers",
    "category_translation",
)

RAW_ORDERS = "shop_orders"
RAW_ITEMS = "order_items"
RAW_PAYMENTS = "order_payments"
RAW_REVIEWS = "order_reviews"
RAW_CUSTOMERS = "shop_customers"
RAW_PRODUCTS = "products"
RAW_SELLERS = "sellers"
RAW_CATEGORIES = "category_translation"
RAW_GEOLOCATION = "geolocation"
# What each nightly export said about the orders that were new or had changed.
RAW_ORDER_EXPORTS = "order_exports"

# Raw tables the transformation reads (geolocation is loaded but unused).
MODEL_INPUTS: tuple[str, ...] = (
    RAW_ORDERS,
    RAW_ITEMS,
    RAW_PAYMENTS,
    RAW_REVIEWS,
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_SELLERS,
    RAW_CATEGORIES,
)

# Staging model name for each raw table.
STAGING_NAMES: dict[str, str] = {
    RAW_ORDERS: "stg_orders",
    RAW_ITEMS: "stg_order_items",
    RAW_PAYMENTS: "stg_order_payments",
    RAW_REVIEWS: "stg_reviews",
    RAW_CUSTOMERS: "stg_customers",
    RAW_PRODUCTS: "stg_products",
    RAW_SELLERS: "stg_sellers",
    RAW_CATEGORIES: "stg_category_translation",
}

# Staging columns: (output name, raw source column, kind). Kinds are typed
# by emporium.functions.casts: text, integer, money, timestamp, double.
STAGING_COLUMNS: dict[str, tuple[tuple[str, str, str], ...]] = {
    RAW_ORDERS: (
        ("order_id", "order_id", "text"),
        ("customer_id", "customer_id", "text"),
        ("order_status", "order_status", "text"),
        ("order_purchase_timestamp", "order_purchase_timestamp", "timestamp"),
        ("order_approved_at", "order_approved_at", "timestamp"),
        ("order_delivered_carrier_date", "order_delivered_carrier_date", "timestamp"),
        ("order_delivered_customer_date", "order_delivered_customer_date", "timestamp"),
        ("order_estimated_delivery_date", "order_estimated_delivery_date", "timestamp"),
    ),
    RAW_ITEMS: (
        ("order_id", "order_id", "text"),
        ("order_item_id", "order_item_id", "integer"),
        ("product_id", "product_id", "text"),
        ("seller_id", "seller_id", "text"),
        ("shipping_limit_date", "shipping_limit_date", "timestamp"),
        ("price", "price", "money"),
        ("freight_value", "freight_value", "money"),
    ),
    RAW_PAYMENTS: (
        ("order_id", "order_id", "text"),
        ("payment_sequential", "payment_sequential", "integer"),
        ("payment_type", "payment_type", "text"),
        ("payment_installments", "payment_installments", "integer"),
        ("payment_value", "payment_value", "money"),
    ),
    RAW_REVIEWS: (
        ("review_id", "review_id", "text"),
        ("order_id", "order_id", "text"),
        ("review_score", "review_score", "integer"),
        ("review_comment_title", "review_comment_title", "text"),
        ("review_comment_message", "review_comment_message", "text"),
        ("review_creation_date", "review_creation_date", "timestamp"),
        ("review_answer_timestamp", "review_answer_timestamp", "timestamp"),
    ),
    RAW_CUSTOMERS: (
        ("customer_id", "customer_id", "text"),
        ("customer_unique_id", "customer_unique_id", "text"),
        ("customer_zip_code_prefix", "customer_zip_code_prefix", "text"),
        ("customer_city", "customer_city", "text"),
        ("customer_state", "customer_state", "text"),
    ),
    RAW_PRODUCTS: (
        ("product_id", "product_id", "text"),
        ("product_category_name", "product_category_name", "text"),
        # The export misspells these two headers; staging fixes the names.
        ("product_name_length", "product_name_lenght", "integer"),
        ("product_description_length", "product_description_lenght", "integer"),
        ("product_photos_qty", "product_photos_qty", "integer"),
        ("product_weight_g", "product_weight_g", "integer"),
        ("product_length_cm", "product_length_cm", "integer"),
        ("product_height_cm", "product_height_cm", "integer"),
        ("product_width_cm", "product_width_cm", "integer"),
    ),
    RAW_SELLERS: (
        ("seller_id", "seller_id", "text"),
        ("seller_zip_code_prefix", "seller_zip_code_prefix", "text"),
        ("seller_city", "seller_city", "text"),
        ("seller_state", "seller_state", "text"),
    ),
    RAW_CATEGORIES: (
        ("product_category_name", "product_category_name", "text"),
        ("product_category_name_english", "product_category_name_english", "text"),
    ),
    RAW_GEOLOCATION: (
        ("geolocation_zip_code_prefix", "geolocation_zip_code_prefix", "text"),
        ("geolocation_lat", "geolocation_lat", "double"),
        ("geolocation_lng", "geolocation_lng", "double"),
        ("geolocation_city", "geolocation_city", "text"),
        ("geolocation_state", "geolocation_state", "text"),
    ),
    RAW_ORDER_EXPORTS: (
        ("order_id", "order_id", "text"),
        ("exported_at", "exported_at", "timestamp"),
        ("order_status", "order_status", "text"),
        ("order_purchase_timestamp", "order_purchase_timestamp", "timestamp"),
        ("order_approved_at", "order_approved_at", "timestamp"),
        ("order_delivered_carrier_date", "order_delivered_carrier_date", "timestamp"),
        ("order_delivered_customer_date", "order_delivered_customer_date", "timestamp"),
    ),
}

# The order-line table, in output order.
ORDER_LINE_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "customer_state",
    "customer_city",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "product_category_name",
    "product_category_name_english",
    "seller_state",
    "seller_city",
    "total_payment_value",
    "avg_payment_installments",
    "avg_review_score",
    "delivery_days",
)

DAILY_SALES_COLUMNS: tuple[str, ...] = (
    "order_date",
    "total_orders",
    "total_items",
    "gross_item_revenue",
    "total_freight",
    "gross_merchandise_value",
    "avg_review_score",
    "avg_delivery_days",
)

# Declared data-quality rules: (model, column, rule).
STAGING_RULES: tuple[tuple[str, str, str], ...] = (
    ("stg_orders", "order_id", "not_null"),
    ("stg_orders", "customer_id", "not_null"),
    ("stg_order_items", "order_id", "not_null"),
    ("stg_order_items", "product_id", "not_null"),
    ("stg_order_payments", "order_id", "not_null"),
    ("stg_customers", "customer_id", "not_null"),
    ("stg_products", "product_id", "not_null"),
    ("stg_sellers", "seller_id", "not_null"),
    ("stg_reviews", "review_id", "not_null"),
    ("stg_orders", "order_id", "unique"),
    ("stg_customers", "customer_id", "unique"),
    ("stg_products", "product_id", "unique"),
    ("stg_sellers", "seller_id", "unique"),
)

MART_RULES: tuple[tuple[str, str, str], ...] = (
    ("daily_sales", "order_date", "not_null"),
    ("state_sales", "customer_state", "not_null"),
    ("seller_performance", "seller_id", "not_null"),
)

# Published models of one transformation run, in build order.
MODEL_NAMES: tuple[str, ...] = (
    "stg_orders",
    "stg_order_items",
    "stg_order_payments",
    "stg_reviews",
    "stg_customers",
    "stg_products",
    "stg_sellers",
    "stg_category_translation",
    "order_lines",
    "daily_sales",
    "seller_performance",
    "state_sales",
)

MART_NAMES: tuple[str, ...] = ("daily_sales", "seller_performance", "state_sales")
