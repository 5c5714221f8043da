"""What was known about each order, and when.

Nightly exports repeat an order whenever it is new or has changed. From these
rows follow the states an order went through, its state on any past night, and
when it first arrived. All of it depends on the export times alone: neither the
order of the rows nor copies of them change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: An order's state in an export.
STATE = (
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def one_per_night(exports: DataFrame) -> DataFrame:
    """One row for each order and export; copies count once. Should an export
    contradict itself about an order, the greatest state counts."""
    state = F.max(F.struct(*STATE)).alias("state")
    return exports.groupBy("order_id", "exported_at").agg(state).select("order_id", "exported_at", "state.*")


def with_validity(nights: DataFrame) -> DataFrame:
    """Adds to each row of ``one_per_night`` whether it ``opens`` a state, one
    that differs from the night before, and ``valid_to``, when the order's next
    state begins (null for its last)."""
    in_time = Window.partitionBy("order_id").orderBy("exported_at")
    before = F.lag(F.struct(*STATE)).over(in_time)
    opened = nights.withColumn("opens", ~before.eqNullSafe(F.struct(*STATE)))
    later = in_time.rowsBetween(1, Window.unboundedFollowing)
    return opened.withColumn("valid_to", F.min(F.when(F.col("opens"), F.col("exported_at"))).over(later))


def status_periods(nights: DataFrame) -> DataFrame:
    """The states of each order with the time that each was valid, without gaps
    or overlaps, from rows of ``with_validity``. A state that returns after
    another one opens again."""
    return nights.where("opens").select(
        "order_id",
        F.col("exported_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *STATE,
    )


def orders_as_of(exports: DataFrame, moment: str) -> DataFrame:
    """Every order exported by ``moment``, as its latest export until then had
    it. An aggregate, so only one row for each order is shuffled."""
    known = exports.where(F.col("exported_at") <= F.lit(moment).cast("timestamp_ntz"))
    latest = F.max(F.struct("exported_at", *STATE)).alias("latest")
    return known.groupBy("order_id").agg(latest).select("order_id", *[f"latest.{name}" for name in STATE])


def first_arrivals(exports: DataFrame) -> DataFrame:
    """(order_id, exported_at, order_purchase_timestamp) of each order's earliest
    export. It may be applied to its own results and further exports."""
    first = F.min(F.struct("exported_at", "order_purchase_timestamp")).alias("first")
    return exports.groupBy("order_id").agg(first).select("order_id", "first.*")


def order_delays(arrivals: DataFrame) -> DataFrame:
    """Per purchase date: orders, those that arrived more than 24 hours after
    their purchase, and when the last one arrived. Orders without a purchase time
    form one row and are never late."""
    late = F.col("exported_at") - F.col("order_purchase_timestamp") > F.expr("INTERVAL '24' HOUR")
    return arrivals.groupBy(F.to_date("order_purchase_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).alias("late_orders"),
        F.max("exported_at").alias("complete_at"),
    )
