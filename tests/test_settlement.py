"""Hand-worked payments and late deliveries, made up for the test."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from emporium.operators.settlement import late_delivery_causes, reconcile_payments


def test_each_outcome_of_a_payment(spark):
    orders = spark.createDataFrame([(o,) for o in ("paid", "over", "under", "unpaid", "empty", "gap")], "order_id string")
    items = [("paid", 1, "10", "2"), ("paid", 1, "10", "2"), ("paid", 2, "1", "0"), ("over", 1, "5", "0"),
             ("under", None, "5", "0.000000001"), ("unpaid", 1, "5", "0"), ("gap", 1, "5", None), ("gap", 2, "5", "1"),
             ("stray", 1, "3", "0")]
    payments = [("paid", 1, "6"), ("paid", 2, "7"), ("paid", 2, "7"), ("over", 1, "6"), ("under", 1, "5"), ("gap", 1, "11"),
                ("empty", 1, "4"), ("stray", 1, "3")]
    money = "decimal(28,9)"

    def decimal(rows):
        return [(order, number, *[v and Decimal(v) for v in values]) for order, number, *values in rows]

    got = reconcile_payments(
        orders,
        spark.createDataFrame(decimal(items), f"order_id string, order_item_id bigint, price {money}, freight_value {money}"),
        spark.createDataFrame(decimal(payments), f"order_id string, payment_sequential bigint, payment_value {money}"),
    )
    rows = {r.order_id: (r.in_orders, r.amount_due, r.amount_paid, r.difference, r.outcome) for r in got.collect()}
    assert rows == {
        "paid": (True, 13, 13, 0, "paid"),
        "over": (True, 5, 6, 1, "overpaid"),
        "under": (True, Decimal("5.000000001"), 5, Decimal("-0.000000001"), "underpaid"),
        "unpaid": (True, 5, None, None, "unpaid"),
        "empty": (True, None, 4, None, "no items"),
        "gap": (True, None, 11, None, "unknown"),
        "stray": (False, 3, 3, 0, "paid"),
    }


def test_each_seller_is_judged_by_its_own_items(spark):
    def day(n, hour=12):
        return n and datetime(2021, 3, n, hour)

    orders = [("late", day(5), day(12), day(10)), ("same day", day(5), day(10, 23), day(10, 0)), ("lost", None, day(12), day(10)),
              ("open", day(5), None, day(10))]
    items = [("late", "slow", day(3)), ("late", "slow", day(4)), ("late", "prompt", day(4)), ("late", "prompt", day(6)),
             ("late", "free", None), ("same day", "slow", day(3)), ("lost", "slow", day(3)), ("open", "slow", day(3)),
             ("late", None, day(3))]
    time = "timestamp_ntz"
    got = late_delivery_causes(
        spark.createDataFrame(orders, f"order_id string, order_delivered_carrier_date {time}, "
                              f"order_delivered_customer_date {time}, order_estimated_delivery_date {time}"),
        spark.createDataFrame(items, f"order_id string, seller_id string, shipping_limit_date {time}"),
    )
    assert {tuple(r) for r in got.collect()} == {("slow", 3, 2, 1, 0, 1), ("prompt", 1, 1, 0, 1, 0), ("free", 1, 1, 0, 0, 1)}
