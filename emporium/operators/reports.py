"""Dashboard tiles and analyses over the marts.

The daily mart holds one row per calendar day and the state mart one per
state, so windows over them without a partition key stay small by
construction. Queries over the seller mart, whose size grows with the number
of sellers, are written so no single task has to hold a whole state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.casts import safe_ratio


def _as_date(value: str | _dt.date) -> F.Column:
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def daily_sales_between(daily: DataFrame, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Mart rows dated from ``start`` through ``end``, both inclusive."""
    return daily.where(F.col("order_date").between(_as_date(start), _as_date(end)))


def gmv_trend(daily: DataFrame, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Trend tile: GMV and mean review score per date in the range, numbered
    in date order."""
    rows = daily_sales_between(daily, start, end).select(
        "order_date", "gross_merchandise_value", "avg_review_score"
    )
    order = Window.orderBy("order_date")
    return rows.select(
        F.row_number().over(order).alias("position"),
        "order_date",
        "gross_merchandise_value",
        "avg_review_score",
    )


def total_gmv(daily: DataFrame) -> DataFrame:
    """Scorecard: GMV over every mart row, the null date included."""
    return daily.agg(F.sum("gross_merchandise_value").alias("total_gmv"))


def states_by_orders(state: DataFrame) -> DataFrame:
    """State tile: states by descending order count, ties by state."""
    order = Window.orderBy(F.col("total_orders").desc(), F.col("customer_state").asc())
    return state.select(
        F.row_number().over(order).alias("position"),
        "customer_state",
        "total_orders",
        "gross_merchandise_value",
        "avg_delivery_days",
    )


def state_logistics_gaps(state: DataFrame) -> DataFrame:
    """States with a delivery figure, slowest first, ties by state."""
    order = Window.orderBy(F.col("avg_delivery_days").desc(), F.col("customer_state").asc())
    return state.where(F.col("avg_delivery_days").isNotNull()).select(
        F.row_number().over(order).alias("position"),
        "customer_state",
        "avg_delivery_days",
        "avg_review_score",
        "total_orders",
    )


def freight_share_daily(daily: DataFrame) -> DataFrame:
    """Freight as a share of each day's item revenue."""
    return daily.select(
        "order_date",
        "total_freight",
        "gross_item_revenue",
        safe_ratio(F.col("total_freight"), F.col("gross_item_revenue")).alias("freight_share"),
    )


def _pearson(x: F.Column, y: F.Column, count_name: str) -> list[F.Column]:
    """Pair count and Pearson correlation over rows where both are set;
    null for fewer than two pairs or a constant series."""
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    pairs = F.count(xs)
    defined = (pairs >= 2) & (F.min(xs) != F.max(xs)) & (F.min(ys) != F.max(ys))
    return [
        pairs.alias(count_name),
        F.when(defined, F.corr(xs, ys)).alias("correlation"),
    ]


def score_delivery_correlation(daily: DataFrame) -> DataFrame:
    """Correlation of daily mean review score and mean delivery days,
    each day weighing equally."""
    return daily.agg(*_pearson(F.col("avg_review_score"), F.col("avg_delivery_days"), "pairs"))


def state_gmv_score_correlation(state: DataFrame) -> DataFrame:
    """Correlation of state GMV and mean review score, each state equal."""
    return state.agg(
        *_pearson(F.col("gross_merchandise_value"), F.col("avg_review_score"), "states")
    )


def _same_day_months_back(date: F.Column, months: int) -> F.Column:
    """The same day number ``months`` calendar months earlier, or null when
    that day does not exist (31 April, 29 February)."""
    shifted = F.add_months(date, -months)
    return F.when(F.dayofmonth(shifted) == F.dayofmonth(date), shifted)


def daily_sales_period_change(daily: DataFrame) -> DataFrame:
    """GMV of each day against the day a week earlier, the same day a month
    earlier and a year earlier. Missing days are never skipped over."""
    base = daily.where(F.col("order_date").isNotNull()).select(
        "order_date", "gross_merchandise_value"
    )
    keyed = base.select(
        "order_date",
        "gross_merchandise_value",
        F.date_sub("order_date", 7).alias("week_key"),
        _same_day_months_back(F.col("order_date"), 1).alias("month_key"),
        _same_day_months_back(F.col("order_date"), 12).alias("year_key"),
    )

    def lookup(key: str, name: str) -> DataFrame:
        return base.select(
            F.col("order_date").alias(key), F.col("gross_merchandise_value").alias(name)
        )

    joined = (
        keyed.join(lookup("week_key", "prev_week_gmv"), "week_key", "left")
        .join(lookup("month_key", "prev_month_gmv"), "month_key", "left")
        .join(lookup("year_key", "prev_year_gmv"), "year_key", "left")
    )

    def change(prev: str) -> F.Column:
        gmv = F.col("gross_merchandise_value")
        return safe_ratio(gmv - F.col(prev), F.col(prev))

    return joined.select(
        "order_date",
        "gross_merchandise_value",
        "prev_week_gmv",
        "prev_month_gmv",
        "prev_year_gmv",
        change("prev_week_gmv").alias("week_change"),
        change("prev_month_gmv").alias("month_change"),
        change("prev_year_gmv").alias("year_change"),
    )


def _trailing_contributions(daily: DataFrame, days: int, include_today: bool, cols: list[str]) -> DataFrame:
    """Each mart row emitted once for every later date whose trailing window
    of ``days`` calendar days it falls in. Grouping by ``target_date`` then
    gives window aggregates with no single-partition window and no
    dependence on row counts: a gap in dates never shifts the window."""
    first = 0 if include_today else 1
    last = days - 1 if include_today else days
    offsets = F.sequence(F.lit(first), F.lit(last))
    exploded = daily.where(F.col("order_date").isNotNull()).select(
        "order_date", F.explode(offsets).alias("_offset"), *cols
    )
    return exploded.select(F.date_add("order_date", F.col("_offset")).alias("target_date"), *cols)


def daily_gmv_rolling_7d(daily: DataFrame) -> DataFrame:
    """Seven-day trailing GMV total and average (total / 7) per mart date,
    counting calendar days; ``days_with_sales`` counts mart rows in the
    window."""
    contributions = _trailing_contributions(daily, 7, True, ["gross_merchandise_value"])
    windows = contributions.groupBy("target_date").agg(
        F.sum("gross_merchandise_value").alias("gmv_7d"),
        F.count(F.lit(1)).alias("days_with_sales"),
    )
    dates = daily.where(F.col("order_date").isNotNull()).select("order_date")
    joined = dates.join(windows, dates["order_date"] == windows["target_date"], "inner")
    return joined.select(
        "order_date",
        "gmv_7d",
        "days_with_sales",
        (F.col("gmv_7d").cast("double") / F.lit(7.0)).alias("avg_gmv_7d"),
    )


ANOMALY_METRICS = ("total_orders", "gross_merchandise_value", "avg_review_score")


def daily_sales_anomalies(daily: DataFrame, baseline_days: int = 28, threshold: float = 3.0,
                          min_history: int = 7) -> DataFrame:
    """Days whose orders, GMV or mean review score depart from their recent
    pattern. For each day the baseline is the mean and standard deviation of
    the previous ``baseline_days`` calendar days that have a mart row (the
    day itself excluded); a metric is flagged when its z-score exceeds
    ``threshold`` in either direction and the baseline has at least
    ``min_history`` days; after a constant baseline any change is flagged. Every mart date gets a row; ``is_anomaly`` tells
    whether any metric is flagged."""
    metrics = list(ANOMALY_METRICS)
    history = _trailing_contributions(
        daily.select("order_date", *[F.col(m).cast("double").alias(m) for m in metrics]),
        baseline_days,
        False,
        metrics,
    )
    stats = history.groupBy("target_date").agg(
        *[F.count(m).alias(f"{m}_n") for m in metrics],
        *[F.avg(m).alias(f"{m}_mean") for m in metrics],
        *[F.stddev_samp(m).alias(f"{m}_sd") for m in metrics],
    )
    days = daily.where(F.col("order_date").isNotNull()).select("order_date", *metrics)
    joined = days.join(stats, days["order_date"] == stats["target_date"], "left")
    out = [F.col("order_date")] + [F.col(m) for m in metrics]
    flags = []
    for m in metrics:
        sd = F.col(f"{m}_sd")
        usable = (F.col(f"{m}_n") >= min_history) & sd.isNotNull()
        change = F.col(m).cast("double") - F.col(f"{m}_mean")
        z = F.when(usable & (sd > 0), change / sd)
        flag = F.coalesce(F.when(usable & (sd == 0), change != 0).otherwise(F.abs(z) > threshold), F.lit(False))
        out += [F.col(f"{m}_mean").alias(f"{m}_baseline"), z.alias(f"{m}_zscore"), flag.alias(f"{m}_flag")]
        flags.append(flag)
    is_anomaly = flags[0]
    for f in flags[1:]:
        is_anomaly = is_anomaly | f
    return joined.select(*out, is_anomaly.alias("is_anomaly"))


def top_sellers(seller: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most item revenue; ties by seller id, then
    state with nulls first. A distributed top-k: each partition keeps only
    its best ``k`` rows."""
    ordering = [
        F.col("total_item_revenue").desc(),
        F.col("seller_id").asc(),
        F.col("seller_state").asc_nulls_first(),
    ]
    best = seller.where(F.col("total_item_revenue").isNotNull()).orderBy(*ordering).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).alias("position"),
        "seller_id",
        "seller_state",
        "total_orders",
        "total_item_revenue",
        "avg_review_score",
        "avg_delivery_days",
    )


def underperforming_sellers(seller: DataFrame, min_orders: int = 10, max_score: float = 3.0,
                            max_days: float = 15.0) -> DataFrame:
    """Sellers with at least ``min_orders`` orders whose mean review score is
    below ``max_score`` or mean delivery days above ``max_days``."""
    low = F.coalesce(F.col("avg_review_score") < F.lit(max_score), F.lit(False))
    slow = F.coalesce(F.col("avg_delivery_days") > F.lit(max_days), F.lit(False))
    return seller.where((F.col("total_orders") >= min_orders) & (low | slow)).select(
        "seller_id",
        "seller_state",
        "total_orders",
        "avg_review_score",
        "avg_delivery_days",
        low.alias("low_score"),
        slow.alias("slow_delivery"),
    )


def seller_rank_in_state(seller: DataFrame) -> DataFrame:
    """Competition rank of each seller by item revenue within its state
    (equal revenue shares a rank, gaps follow; null revenue ranks last).

    Rank = 1 + number of sellers in the state with strictly higher revenue.
    Computed without a per-state window, so a state holding most sellers is
    never sorted in one task: revenue values are counted per (state,
    revenue), the counts are range-partitioned by (state, revenue) so a large
    state spreads over many tasks, and a per-partition running sum plus the
    totals of earlier partitions (one small row per partition and state)
    gives each value the count above it.
    """
    from emporium.operators.ranking import rank_within_groups

    ranked = rank_within_groups(
        seller,
        group_col="seller_state",
        value_col="total_item_revenue",
        rank_name="state_rank",
        size_name="sellers_in_state",
    )
    return ranked.select(
        "seller_id", "seller_state", "total_item_revenue", "state_rank", "sellers_in_state"
    )


def category_sales(lines_with_items: DataFrame) -> DataFrame:
    """Sales per English category from lines that carry an item; lines with
    no translation form one row with a null category."""
    return lines_with_items.groupBy("product_category_name_english").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        F.sum("price").alias("gross_item_revenue"),
        F.sum(F.col("price") + F.col("freight_value")).alias("gross_merchandise_value"),
    )


def seller_state_summary(lines: DataFrame) -> DataFrame:
    """Per seller state (sellers missing from the sellers table form the
    null row): distinct sellers and orders, item revenue and line-weighted
    review and delivery means."""
    return (
        lines.where(F.col("seller_id").isNotNull())
        .groupBy("seller_state")
        .agg(
            F.count_distinct("seller_id").alias("sellers"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("price").alias("total_item_revenue"),
            F.avg("avg_review_score").alias("avg_review_score"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )


# Further analyses over the staged tables


def late_delivery_share(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state and purchase month: delivered orders (with both a
    delivery and an estimated date) and how many arrived on a later calendar
    day than estimated. Status is not used, as for delivery days. The
    customer lookup is by unique id, so each order counts once."""
    delivered = orders.where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        "customer_id",
        F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month"),
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"),
    )
    located = delivered.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return (
        located.groupBy("customer_state", "purchase_month")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


def repeat_customer_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: persons (``customer_unique_id``) who placed an
    order there, and how many placed more than one distinct order. Orders are
    first reduced to one row per (state, person), so a state holding most
    customers is aggregated map-side."""
    placed = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "inner"
    )
    per_person = placed.where(F.col("customer_unique_id").isNotNull()).groupBy(
        "customer_state", "customer_unique_id"
    ).agg(F.count_distinct("order_id").alias("orders"))
    return (
        per_person.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("persons"), F.count_if(F.col("orders") > 1).alias("repeat_persons"))
        .withColumn("repeat_rate", F.col("repeat_persons") / F.col("persons"))
    )


def payment_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month and payment type: orders paying that way, the
    value paid, and its share of the month's payment value. Payments of
    unknown orders are left out. The share window runs over one row per
    (month, type), a few rows per month."""
    dated = orders.select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month")
    )
    mix = (
        payments.join(dated, "order_id", "inner")
        .groupBy("purchase_month", "payment_type")
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("payment_value").alias("payment_value"))
    )
    month_total = F.sum("payment_value").over(Window.partitionBy("purchase_month"))
    return mix.withColumn("value_share", safe_ratio(F.col("payment_value"), month_total))
