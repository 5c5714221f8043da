"""The three marts built from the order-line table.

Each is one hash aggregation. Exact distinct order counts compile to a
two-level aggregate (first by key and ``order_id``, then by key), so a key
holding a third of all lines is pre-aggregated map-side before its final
shuffle instead of landing whole in one task. Averages are line-weighted:
an order counts once per line, as the marts have always reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.casts import line_value


def _gmv() -> F.Column:
    return F.sum(line_value(F.col("price"), F.col("freight_value"))).alias("gross_merchandise_value")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per purchase date (wall clock as stored): distinct orders, lines,
    item revenue, freight, GMV over lines with both values, and
    line-weighted mean review score and delivery days. A null purchase
    time forms one row with a null date."""
    return lines.groupBy(F.to_date("order_purchase_timestamp").alias("order_date")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        F.sum("price").alias("gross_item_revenue"),
        F.sum("freight_value").alias("total_freight"),
        _gmv(),
        F.avg("avg_review_score").alias("avg_review_score"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def seller_performance(lines: DataFrame) -> DataFrame:
    """Per (seller_id, seller_state), all time, lines with a seller only.
    A seller missing from the sellers table stays with a null state."""
    return (
        lines.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "seller_state")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("price").alias("total_item_revenue"),
            F.sum("freight_value").alias("total_freight_value"),
            F.avg("avg_review_score").alias("avg_review_score"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )


def state_sales(lines: DataFrame) -> DataFrame:
    """Per customer state exactly as stored, all time, lines with a state."""
    return (
        lines.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            _gmv(),
            F.avg("avg_review_score").alias("avg_review_score"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )


# Line columns each mart reads; pass them to ``enrich.order_lines`` so only
# the lookups a mart needs are joined.
DAILY_SALES_INPUTS = (
    "order_id", "order_purchase_timestamp", "price", "freight_value", "avg_review_score", "delivery_days",
)
SELLER_METRIC_INPUTS = ("order_id", "seller_id", "price", "freight_value", "avg_review_score", "delivery_days")
STATE_SALES_INPUTS = ("order_id", "customer_state", "price", "freight_value", "avg_review_score", "delivery_days")


def seller_performance_from(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """The seller mart from lines that carry ``seller_id`` but no seller
    location: metrics are aggregated per seller first (a seller holding a
    third of all lines is reduced map-side), then the one-row-per-seller
    result picks up ``seller_state``. Same rows as grouping by (seller_id,
    seller_state) on fully joined lines, since seller ids are unique."""
    metrics = (
        lines.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("price").alias("total_item_revenue"),
            F.sum("freight_value").alias("total_freight_value"),
            F.avg("avg_review_score").alias("avg_review_score"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )
    located = metrics.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    return located.select(
        "seller_id",
        "seller_state",
        "total_orders",
        "total_item_revenue",
        "total_freight_value",
        "avg_review_score",
        "avg_delivery_days",
    )
