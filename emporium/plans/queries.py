"""Ready-to-run queries over a folder of raw tables.

Each function takes a session and the folder holding the raw tables as
``<table>.parquet`` and returns a lazy DataFrame; nothing runs until the
caller acts on it. Every query rebuilds what it needs from the raw tables,
and Catalyst prunes what it does not: a mart never reads payment columns,
and a staging check never evaluates casts of columns it does not test.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium import schemas
from emporium.operators import enrich, geo, history, join_keys, lanes, marts, quality, reports, settlement, staging
from emporium.operators.staging import Staged
from emporium.sources.tables import ParquetFolder


def staged(spark: SparkSession, raw_dir: str) -> Staged:
    return Staged.from_source(ParquetFolder(spark, raw_dir))


def _raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return ParquetFolder(spark, raw_dir).read(name)


# Staging models


def stage_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_orders(_raw(spark, raw_dir, schemas.RAW_ORDERS))


def stage_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_order_items(_raw(spark, raw_dir, schemas.RAW_ITEMS))


def stage_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_order_payments(_raw(spark, raw_dir, schemas.RAW_PAYMENTS))


def stage_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_reviews(_raw(spark, raw_dir, schemas.RAW_REVIEWS))


def stage_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_customers(_raw(spark, raw_dir, schemas.RAW_CUSTOMERS))


def stage_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_products(_raw(spark, raw_dir, schemas.RAW_PRODUCTS))


def stage_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_sellers(_raw(spark, raw_dir, schemas.RAW_SELLERS))


def stage_category_translation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_category_translation(_raw(spark, raw_dir, schemas.RAW_CATEGORIES))


def stage_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_geolocation(_raw(spark, raw_dir, schemas.RAW_GEOLOCATION))


# Order lines and their parts


def order_payment_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return enrich.order_payment_totals(stage_order_payments(spark, raw_dir))


def order_review_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return enrich.order_review_scores(stage_reviews(spark, raw_dir))


def delivery_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return enrich.delivery_days(stage_orders(spark, raw_dir))


def order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return enrich.order_lines(staged(spark, raw_dir))


# Marts


def _daily(models: Staged) -> DataFrame:
    return marts.daily_sales(enrich.order_lines(models, columns=marts.DAILY_SALES_INPUTS))


def _sellers(models: Staged) -> DataFrame:
    lines = enrich.order_lines(models, columns=marts.SELLER_METRIC_INPUTS)
    return marts.seller_performance_from(lines, models.sellers)


def _states(models: Staged) -> DataFrame:
    return marts.state_sales(enrich.order_lines(models, columns=marts.STATE_SALES_INPUTS))


def daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _daily(staged(spark, raw_dir))


def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _sellers(staged(spark, raw_dir))


def state_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _states(staged(spark, raw_dir))


# Data quality


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_not_null(staged(spark, raw_dir).by_model_name())


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_unique(staged(spark, raw_dir).by_model_name())


def check_translation_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_translation_unique(stage_category_translation(spark, raw_dir))


def quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The sixteen-rule report over staging and the three marts. Use
    ``quality.enforce`` on it to fail a run on any failure."""
    models = staged(spark, raw_dir)
    built = {"daily_sales": _daily(models), "state_sales": _states(models), "seller_performance": _sellers(models)}
    return quality.quality_report(models.by_model_name(), built)


# Dashboard tiles


def gmv_trend(spark: SparkSession, raw_dir: str, start: str = "2020-01-01",
              end: str = "2020-12-31") -> DataFrame:
    return reports.gmv_trend(daily_sales(spark, raw_dir), start, end)


def daily_sales_between(spark: SparkSession, raw_dir: str, start: str = "2021-11-01",
                        end: str = "2021-11-30") -> DataFrame:
    return reports.daily_sales_between(daily_sales(spark, raw_dir), start, end)


def states_by_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.states_by_orders(state_sales(spark, raw_dir))


def total_gmv(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.total_gmv(daily_sales(spark, raw_dir))


# Analyses


def daily_sales_period_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_sales_period_change(daily_sales(spark, raw_dir))


def daily_sales_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_sales_anomalies(daily_sales(spark, raw_dir))


def daily_gmv_rolling_7d(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_gmv_rolling_7d(daily_sales(spark, raw_dir))


def freight_share_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.freight_share_daily(daily_sales(spark, raw_dir))


def score_delivery_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.score_delivery_correlation(daily_sales(spark, raw_dir))


def state_gmv_score_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.state_gmv_score_correlation(state_sales(spark, raw_dir))


def state_logistics_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.state_logistics_gaps(state_sales(spark, raw_dir))


def top_sellers(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    return reports.top_sellers(seller_performance(spark, raw_dir), k)


def underperforming_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.underperforming_sellers(seller_performance(spark, raw_dir))


def seller_rank_in_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.seller_rank_in_state(seller_performance(spark, raw_dir))


def seller_state_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    columns = ("order_id", "seller_id", "seller_state", "price", "avg_review_score", "delivery_days")
    return reports.seller_state_summary(enrich.order_lines(staged(spark, raw_dir), columns=columns))


def category_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    columns = ("order_id", "product_category_name_english", "price", "freight_value")
    lines = enrich.order_lines(staged(spark, raw_dir), keep_orders_without_items=False, columns=columns)
    return reports.category_sales(lines)


# Sketches


# Geolocation


def dedupe_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return geo.dedupe_geolocation(stage_geolocation(spark, raw_dir))


def zip_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return geo.zip_centroids(stage_geolocation(spark, raw_dir))


# Further analyses


def late_delivery_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_delivery_share(stage_orders(spark, raw_dir), stage_customers(spark, raw_dir))


def repeat_customer_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.repeat_customer_rate(stage_orders(spark, raw_dir), stage_customers(spark, raw_dir))


def payment_mix_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_mix_monthly(stage_order_payments(spark, raw_dir), stage_orders(spark, raw_dir))


def shipping_lanes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lanes.shipping_lanes(staged(spark, raw_dir), stage_geolocation(spark, raw_dir))


def audit_join_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return join_keys.audit_join_keys(staged(spark, raw_dir))


def reconcile_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return settlement.reconcile_payments(
        stage_orders(spark, raw_dir), stage_order_items(spark, raw_dir), stage_order_payments(spark, raw_dir)
    )


def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return settlement.late_delivery_causes(stage_orders(spark, raw_dir), stage_order_items(spark, raw_dir))


# Past states


def _order_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_order_exports(_raw(spark, raw_dir, schemas.RAW_ORDER_EXPORTS))


def daily_sales_as_of(spark: SparkSession, raw_dir: str, moment: str = "2021-07-01 02:00:00") -> DataFrame:
    """The daily mart as it stood at ``moment``: the orders exported until then,
    as they were known, and the reviews written until then. Items carry no
    arrival time, so all items of known orders count."""
    models = staged(spark, raw_dir)
    known = history.orders_as_of(_order_exports(spark, raw_dir), moment)
    return _daily(
        replace(
            models,
            orders=known.withColumn("customer_id", F.lit(None).cast("string")),
            reviews=models.reviews.where(F.col("review_creation_date") <= F.lit(moment).cast("timestamp_ntz")),
        )
    )
