"""Analyses whose result SQL cannot pin down exactly: anomaly flags on a made-up daily
series, and sketch answers within their stated error bounds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium import schemas
from emporium.operators import reports


def test_anomaly_flags_a_spike(spark):
    start = dt.date(2021, 1, 1)
    rows = []
    for i in range(60):
        orders = 100 + (i % 5)
        if i == 45:
            orders = 400  # made-up spike
        rows.append((start + dt.timedelta(days=i), orders, Decimal(1000 + i % 7), 4.0 + (i % 3) / 10))
    daily = spark.createDataFrame(
        rows, "order_date date, total_orders bigint, gross_merchandise_value decimal(38,9), avg_review_score double"
    )
    flagged = reports.daily_sales_anomalies(daily).where("is_anomaly").collect()
    assert [r.order_date for r in flagged] == [start + dt.timedelta(days=45)]
    assert flagged[0].total_orders_flag and not flagged[0].gross_merchandise_value_flag
    assert reports.daily_sales_anomalies(daily).count() == 60


def test_anomaly_flags_a_jump_after_a_constant_baseline(spark):
    start = dt.date(2021, 1, 1)
    rows = [(start + dt.timedelta(days=i), 500 if i == 40 else 10, Decimal(100), 4.0) for i in range(41)]
    daily = spark.createDataFrame(
        rows, "order_date date, total_orders bigint, gross_merchandise_value decimal(38,9), avg_review_score double"
    )
    flagged = reports.daily_sales_anomalies(daily).where("is_anomaly").collect()
    assert [r.order_date for r in flagged] == [start + dt.timedelta(days=40)]


def test_marts_skip_the_product_join_unless_a_translation_repeats(spark):
    from emporium.operators import enrich, marts
    from emporium.operators.staging import Staged
    from emporium.sources.tables import DataFrames
    from tests.golden import RAW_ROWS, raw_frames

    def lines(frames):
        return enrich.order_lines(Staged.from_source(DataFrames(frames)), columns=marts.DAILY_SALES_INPUTS)

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    once = lines(raw_frames(spark))
    assert "product_category_name" not in plan(once)
    assert once.count() == 7
    columns, rows = RAW_ROWS[schemas.RAW_CATEGORIES]
    twice = lines(raw_frames(spark, {schemas.RAW_CATEGORIES: (columns, [*rows, ("livros", "reading")])}))
    # Both lines of o1 with product p1 are books.
    assert twice.count() == 9
