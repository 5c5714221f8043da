"""Every query with reference SQL returns the same rows as that SQL, on the
regular tables and on the odd copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from emporium.plans import queries, queries_sql
from tests.helpers import assert_same_rows

CASES = {
    "stage_orders": queries_sql.STAGE_ORDERS_SQL,
    "stage_order_items": queries_sql.STAGE_ORDER_ITEMS_SQL,
    "stage_order_payments": queries_sql.STAGE_ORDER_PAYMENTS_SQL,
    "stage_reviews": queries_sql.STAGE_REVIEWS_SQL,
    "stage_customers": queries_sql.STAGE_CUSTOMERS_SQL,
    "stage_products": queries_sql.STAGE_PRODUCTS_SQL,
    "stage_sellers": queries_sql.STAGE_SELLERS_SQL,
    "stage_category_translation": queries_sql.STAGE_CATEGORY_TRANSLATION_SQL,
    "stage_geolocation": queries_sql.STAGE_GEOLOCATION_SQL,
    "order_payment_totals": queries_sql.ORDER_PAYMENT_TOTALS_SQL,
    "order_review_scores": queries_sql.ORDER_REVIEW_SCORES_SQL,
    "delivery_days": queries_sql.DELIVERY_DAYS_SQL,
    "order_lines": queries_sql.ORDER_LINES_SQL,
    "daily_sales": queries_sql.DAILY_SALES_SQL,
    "seller_performance": queries_sql.SELLER_PERFORMANCE_SQL,
    "state_sales": queries_sql.STATE_SALES_SQL,
    "check_not_null": queries_sql.CHECK_NOT_NULL_SQL,
    "check_unique": queries_sql.CHECK_UNIQUE_SQL,
    "check_translation_unique": queries_sql.CHECK_TRANSLATION_UNIQUE_SQL,
    "quality_gate": queries_sql.QUALITY_GATE_SQL,
    "gmv_trend": queries_sql.GMV_TREND_SQL,
    "daily_sales_between": queries_sql.DAILY_SALES_BETWEEN_SQL,
    "states_by_orders": queries_sql.STATES_BY_ORDERS_SQL,
    "total_gmv": queries_sql.TOTAL_GMV_SQL,
    "state_logistics_gaps": queries_sql.STATE_LOGISTICS_GAPS_SQL,
    "freight_share_daily": queries_sql.FREIGHT_SHARE_DAILY_SQL,
    "score_delivery_correlation": queries_sql.SCORE_DELIVERY_CORRELATION_SQL,
    "state_gmv_score_correlation": queries_sql.STATE_GMV_SCORE_CORRELATION_SQL,
    "daily_sales_period_change": queries_sql.DAILY_SALES_PERIOD_CHANGE_SQL,
    "daily_gmv_rolling_7d": queries_sql.DAILY_GMV_ROLLING_7D_SQL,
    "top_sellers": queries_sql.TOP_SELLERS_SQL,
    "underperforming_sellers": queries_sql.UNDERPERFORMING_SELLERS_SQL,
    "seller_rank_in_state": queries_sql.SELLER_RANK_IN_STATE_SQL,
    "category_sales": queries_sql.CATEGORY_SALES_SQL,
    "seller_state_summary": queries_sql.SELLER_STATE_SUMMARY_SQL,
    "dedupe_geolocation": queries_sql.DEDUPE_GEOLOCATION_SQL,
    "zip_centroids": queries_sql.ZIP_CENTROIDS_SQL,
    "late_delivery_share": queries_sql.LATE_DELIVERY_SHARE_SQL,
    "repeat_customer_rate": queries_sql.REPEAT_CUSTOMER_RATE_SQL,
    "payment_mix_monthly": queries_sql.PAYMENT_MIX_MONTHLY_SQL,
    "shipping_lanes": queries_sql.SHIPPING_LANES_SQL,
    "audit_join_keys": queries_sql.AUDIT_JOIN_KEYS_SQL,
    "reconcile_payments": queries_sql.RECONCILE_PAYMENTS_SQL,
    "late_delivery_causes": queries_sql.LATE_DELIVERY_CAUSES_SQL,
    "daily_sales_as_of": queries_sql.DAILY_SALES_AS_OF_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    df = getattr(queries, name)(spark, path)
    assert_same_rows(df, CASES[name], path)
