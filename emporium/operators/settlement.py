"""Whether orders were paid in full, and who made deliveries late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.casts import line_value


def _once(rows: DataFrame, key: str, amount: Column) -> DataFrame:
    """(order_id, amount) of each distinct order and ``key``, whose further rows are copies."""
    return rows.groupBy("order_id", key).agg(F.min(F.struct(amount.alias("amount"))).alias("row")).select("order_id", "row.amount")


def reconcile_payments(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's items cost against what was paid for it. Orders, items and
    payments are entries of one ledger, summed per order in one shuffle, so an order
    that only some of the tables know is there too. An amount with a missing value is
    unknown, not smaller."""
    due = _once(items, "order_item_id", line_value(F.col("price"), F.col("freight_value")))
    paid = _once(payments, "payment_sequential", F.col("payment_value"))
    ledger = (
        orders.select("order_id", F.lit("order").alias("entry"), F.lit(None).cast("decimal(29,9)").alias("amount"))
        .unionByName(due.select("order_id", F.lit("due").alias("entry"), "amount"))
        .unionByName(paid.select("order_id", F.lit("paid").alias("entry"), "amount"))
    )
    is_due, is_paid = F.col("entry") == "due", F.col("entry") == "paid"

    def total(kind: Column, amount: Column) -> Column:
        known = (F.count_if(kind) > 0) & (F.count_if(kind & F.col("amount").isNull()) == 0)
        return F.when(known, F.sum(F.when(kind, amount))).cast("decimal(38,9)")

    amount = F.col("amount")
    sums = ledger.groupBy("order_id").agg(
        F.bool_or(F.col("entry") == "order").alias("in_orders"),
        total(is_due, amount).alias("amount_due"),
        total(is_paid, amount).alias("amount_paid"),
        # Summed by sign: subtracting the two sums would cost a decimal place.
        F.sum(F.when(is_paid, amount).when(is_due, -amount)).cast("decimal(38,9)").alias("balance"),
        F.count_if(is_due).alias("n_due"),
        F.count_if(is_paid).alias("n_paid"),
    )
    both = F.col("amount_due").isNotNull() & F.col("amount_paid").isNotNull()
    outcome = (
        F.when(F.col("n_due") == 0, "no items")
        .when(F.col("n_paid") == 0, "unpaid")
        .when(~both, "unknown")
        .when(F.col("balance") == 0, "paid")
        .when(F.col("balance") > 0, "overpaid")
        .otherwise("underpaid")
    )
    difference = F.when(both, F.col("balance")).alias("difference")
    return sums.select("order_id", "in_orders", "amount_due", "amount_paid", difference, outcome.alias("outcome"))


def late_delivery_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Late deliveries per seller: handed to the carrier after the seller's last
    shipping limit in that order, or in time and then delayed by the carrier."""
    parcels = items.where(F.col("seller_id").isNotNull()).groupBy("order_id", "seller_id").agg(
        F.max("shipping_limit_date").alias("limit")
    )
    arrived = orders.where("order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL").select(
        "order_id",
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"),
        F.col("order_delivered_carrier_date").alias("handed_over"),
    )
    overdue = F.col("handed_over") > F.col("limit")
    return parcels.join(arrived, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("late").alias("late"),
        F.count_if(F.col("late") & overdue).alias("late_by_seller"),
        F.count_if(F.col("late") & ~overdue).alias("late_by_carrier"),
        F.count_if(F.col("late") & overdue.isNull()).alias("late_unknown"),
    )
