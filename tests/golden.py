"""A hand-made set of raw tables whose marts can be worked out by hand.

Columns not given are null. All sixteen declared checks pass on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium import schemas

RAW_ROWS = {
    schemas.RAW_ORDERS: (
        ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date"),
        [
            ("o1", "c1", "delivered", "2018-01-01 23:00:00", "2018-01-02 01:00:00"),
            ("o2", "c2", "delivered", "2018-01-01 10:00:00", "2018-01-04 09:59:59"),
            ("o3", "c3", "canceled", "2018-01-02 08:00:00", None),
            ("o4", "c9", "delivered", "2018-01-03 12:00:00", "2018-01-02 00:00:00"),
            ("o5", "c4", "shipped", "2018-01-03 13:00:00", None),
        ],
    ),
    schemas.RAW_ITEMS: (
        ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
        [
            ("o1", "1", "p1", "s1", "10.00", "1.00"),
            ("o1", "2", "p1", "s1", "10.00", "1.00"),
            ("o1", "3", "p2", "s2", "20.00", "2.00"),
            ("o2", "1", "p2", "s1", "30.00", None),
            ("o4", "1", "p9", "s9", "5.50", "0.50"),
            ("o5", "1", "p3", None, "7.00", "1.00"),
            ("o9", "1", "p1", "s1", "99.00", "9.00"),
        ],
    ),
    schemas.RAW_PAYMENTS: (
        ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        [
            ("o1", "1", "card", "3", "40.00"),
            ("o1", "2", "voucher", "1", "4.00"),
            ("o2", "1", "card", "1", "30.00"),
            ("o3", "1", "card", "2", "15.00"),
        ],
    ),
    schemas.RAW_REVIEWS: (
        ("review_id", "order_id", "review_score"),
        [("r1", "o1", "5"), ("r2", "o1", "4"), ("r3", "o2", "1"), ("r3", "o3", "1"), ("r4", "o5", "3")],
    ),
    schemas.RAW_CUSTOMERS: (
        ("customer_id", "customer_state"),
        [("c1", "SP"), ("c2", "SP"), ("c3", "RJ"), ("c4", "MG")],
    ),
    schemas.RAW_PRODUCTS: (
        ("product_id", "product_category_name"),
        [("p1", "livros"), ("p2", "jogos"), ("p3", None)],
    ),
    schemas.RAW_SELLERS: (("seller_id", "seller_state"), [("s1", "SP"), ("s2", "PR")]),
    schemas.RAW_CATEGORIES: (
        ("product_category_name", "product_category_name_english"),
        [("livros", "books")],
    ),
}


def raw_columns(table: str) -> list[str]:
    return [source for _, source, _ in schemas.STAGING_COLUMNS[table]]


def raw_frames(spark: SparkSession, overrides: dict | None = None) -> dict[str, DataFrame]:
    """The golden raw tables as all-text DataFrames with every export
    column (unlisted columns null)."""
    frames = {}
    data = dict(RAW_ROWS)
    data.update(overrides or {})
    for table, (given, rows) in data.items():
        columns = raw_columns(table)
        full = [tuple(dict(zip(given, row)).get(c) for c in columns) for row in rows]
        schema = ", ".join(f"`{c}` string" for c in columns)
        frames[table] = spark.createDataFrame(full, schema)
    return frames
