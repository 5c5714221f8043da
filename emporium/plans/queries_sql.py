"""Reference SQL (DuckDB dialect) for the queries in ``queries.py``.

Each constant states in plain SQL what the query of the same name returns,
over the raw tables registered as views under their own names. Tests run
both and compare. Averages are written as sum / count in double so they
match Spark's arithmetic; integer counts are cast to BIGINT.
"""

from __future__ import annotations

from emporium.operators.staging import STAGING_SQL_CTES

_LINES_CTES = """,
payment_totals AS (
  SELECT order_id, sum(payment_value) AS total_payment_value,
         CAST(sum(payment_installments) AS DOUBLE) / count(payment_installments) AS avg_payment_installments
  FROM stg_order_payments GROUP BY order_id
),
review_scores AS (
  SELECT order_id, CAST(sum(review_score) AS DOUBLE) / count(review_score) AS avg_review_score
  FROM stg_reviews GROUP BY order_id
),
order_lines AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_delivered_customer_date, cu.customer_state, cu.customer_city,
         it.order_item_id, it.product_id, it.seller_id, it.price, it.freight_value,
         pr.product_category_name, tr.product_category_name_english,
         se.seller_state, se.seller_city,
         pt.total_payment_value, pt.avg_payment_installments, rs.avg_review_score,
         date_sub('day', o.order_purchase_timestamp, o.order_delivered_customer_date) AS delivery_days,
         it.order_id IS NOT NULL AS has_item
  FROM stg_orders o
  LEFT JOIN stg_order_items it ON it.order_id = o.order_id
  LEFT JOIN stg_customers cu ON cu.customer_id = o.customer_id
  LEFT JOIN stg_products pr ON pr.product_id = it.product_id
  LEFT JOIN stg_category_translation tr ON tr.product_category_name = pr.product_category_name
  LEFT JOIN stg_sellers se ON se.seller_id = it.seller_id
  LEFT JOIN payment_totals pt ON pt.order_id = o.order_id
  LEFT JOIN review_scores rs ON rs.order_id = o.order_id
),
daily AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS order_date,
         CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         CAST(count(*) AS BIGINT) AS total_items,
         sum(price) AS gross_item_revenue,
         sum(freight_value) AS total_freight,
         sum(price + freight_value) AS gross_merchandise_value,
         CAST(sum(avg_review_score) AS DOUBLE) / count(avg_review_score) AS avg_review_score,
         CAST(sum(delivery_days) AS DOUBLE) / count(delivery_days) AS avg_delivery_days
  FROM order_lines GROUP BY 1
),
sellers_mart AS (
  SELECT seller_id, seller_state,
         CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         sum(price) AS total_item_revenue,
         sum(freight_value) AS total_freight_value,
         CAST(sum(avg_review_score) AS DOUBLE) / count(avg_review_score) AS avg_review_score,
         CAST(sum(delivery_days) AS DOUBLE) / count(delivery_days) AS avg_delivery_days
  FROM order_lines WHERE seller_id IS NOT NULL GROUP BY 1, 2
),
states_mart AS (
  SELECT customer_state,
         CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         sum(price + freight_value) AS gross_merchandise_value,
         CAST(sum(avg_review_score) AS DOUBLE) / count(avg_review_score) AS avg_review_score,
         CAST(sum(delivery_days) AS DOUBLE) / count(delivery_days) AS avg_delivery_days
  FROM order_lines WHERE customer_state IS NOT NULL GROUP BY 1
)
"""

_WITH = "WITH\n" + STAGING_SQL_CTES + _LINES_CTES


def _staged(model: str) -> str:
    return f"{_WITH}SELECT * FROM {model}"


STAGE_ORDERS_SQL = _staged("stg_orders")
STAGE_ORDER_ITEMS_SQL = _staged("stg_order_items")
STAGE_ORDER_PAYMENTS_SQL = _staged("stg_order_payments")
STAGE_REVIEWS_SQL = _staged("stg_reviews")
STAGE_CUSTOMERS_SQL = _staged("stg_customers")
STAGE_PRODUCTS_SQL = _staged("stg_products")
STAGE_SELLERS_SQL = _staged("stg_sellers")
STAGE_CATEGORY_TRANSLATION_SQL = _staged("stg_category_translation")
STAGE_GEOLOCATION_SQL = _staged("stg_geolocation")

ORDER_PAYMENT_TOTALS_SQL = f"{_WITH}SELECT * FROM payment_totals"
ORDER_REVIEW_SCORES_SQL = f"{_WITH}SELECT * FROM review_scores"
DELIVERY_DAYS_SQL = (
    f"{_WITH}SELECT order_id, date_sub('day', order_purchase_timestamp, "
    "order_delivered_customer_date) AS delivery_days FROM stg_orders"
)
ORDER_LINES_SQL = f"{_WITH}SELECT * EXCLUDE (has_item) FROM order_lines"
DAILY_SALES_SQL = f"{_WITH}SELECT * FROM daily"
SELLER_PERFORMANCE_SQL = f"{_WITH}SELECT * FROM sellers_mart"
STATE_SALES_SQL = f"{_WITH}SELECT * FROM states_mart"

CHECK_NOT_NULL_SQL = f"""{_WITH}
SELECT 'stg_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS rule,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM stg_orders
UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM stg_orders
UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM stg_order_items
UNION ALL SELECT 'stg_order_items', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM stg_order_items
UNION ALL SELECT 'stg_order_payments', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM stg_order_payments
UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM stg_customers
UNION ALL SELECT 'stg_products', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM stg_products
UNION ALL SELECT 'stg_sellers', 'seller_id', 'not_null', count(*) FILTER (WHERE seller_id IS NULL) FROM stg_sellers
UNION ALL SELECT 'stg_reviews', 'review_id', 'not_null', count(*) FILTER (WHERE review_id IS NULL) FROM stg_reviews
"""


def _unique_sql(model: str, column: str) -> str:
    return (
        f"SELECT '{model}' AS table_name, '{column}' AS column_name, 'unique' AS rule, "
        f"CAST(count(*) AS BIGINT) AS failures FROM (SELECT {column} FROM {model} "
        f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
    )


CHECK_UNIQUE_SQL = _WITH + "\nUNION ALL ".join(
    [
        _unique_sql("stg_orders", "order_id"),
        _unique_sql("stg_customers", "customer_id"),
        _unique_sql("stg_products", "product_id"),
        _unique_sql("stg_sellers", "seller_id"),
    ]
)

CHECK_TRANSLATION_UNIQUE_SQL = _WITH + _unique_sql("stg_category_translation", "product_category_name")

QUALITY_GATE_SQL = f"""{CHECK_NOT_NULL_SQL}
UNION ALL {_unique_sql("stg_orders", "order_id")}
UNION ALL {_unique_sql("stg_customers", "customer_id")}
UNION ALL {_unique_sql("stg_products", "product_id")}
UNION ALL {_unique_sql("stg_sellers", "seller_id")}
UNION ALL SELECT 'daily_sales', 'order_date', 'not_null', count(*) FILTER (WHERE order_date IS NULL) FROM daily
UNION ALL SELECT 'state_sales', 'customer_state', 'not_null', count(*) FILTER (WHERE customer_state IS NULL) FROM states_mart
UNION ALL SELECT 'seller_performance', 'seller_id', 'not_null', count(*) FILTER (WHERE seller_id IS NULL) FROM sellers_mart
"""

GMV_TREND_SQL = f"""{_WITH}
SELECT CAST(row_number() OVER (ORDER BY order_date) AS INTEGER) AS position,
       order_date, gross_merchandise_value, avg_review_score
FROM daily WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""

DAILY_SALES_BETWEEN_SQL = f"""{_WITH}
SELECT * FROM daily WHERE order_date BETWEEN DATE '2021-11-01' AND DATE '2021-11-30'
"""

STATES_BY_ORDERS_SQL = f"""{_WITH}
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, customer_state) AS INTEGER) AS position,
       customer_state, total_orders, gross_merchandise_value, avg_delivery_days
FROM states_mart
"""

TOTAL_GMV_SQL = f"{_WITH}SELECT sum(gross_merchandise_value) AS total_gmv FROM daily"

STATE_LOGISTICS_GAPS_SQL = f"""{_WITH}
SELECT CAST(row_number() OVER (ORDER BY avg_delivery_days DESC, customer_state) AS INTEGER) AS position,
       customer_state, avg_delivery_days, avg_review_score, total_orders
FROM states_mart WHERE avg_delivery_days IS NOT NULL
"""

FREIGHT_SHARE_DAILY_SQL = f"""{_WITH}
SELECT order_date, total_freight, gross_item_revenue,
       CASE WHEN gross_item_revenue <> 0
            THEN CAST(total_freight AS DOUBLE) / CAST(gross_item_revenue AS DOUBLE) END AS freight_share
FROM daily
"""


def _pearson_sql(x: str, y: str, count_name: str, source: str) -> str:
    return f"""{_WITH},
pairs AS (SELECT CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM {source}
          WHERE {x} IS NOT NULL AND {y} IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS {count_name},
       CASE WHEN count(*) >= 2 AND min(x) <> max(x) AND min(y) <> max(y) THEN corr(x, y) END AS correlation
FROM pairs
"""


SCORE_DELIVERY_CORRELATION_SQL = _pearson_sql("avg_review_score", "avg_delivery_days", "pairs", "daily")
STATE_GMV_SCORE_CORRELATION_SQL = _pearson_sql(
    "gross_merchandise_value", "avg_review_score", "states", "states_mart"
)

DAILY_SALES_PERIOD_CHANGE_SQL = f"""{_WITH},
dated AS (SELECT order_date, gross_merchandise_value AS gmv FROM daily WHERE order_date IS NOT NULL),
keyed AS (
  SELECT order_date, gmv,
         order_date - 7 AS week_key,
         CASE WHEN day(order_date - INTERVAL 1 MONTH) = day(order_date)
              THEN CAST(order_date - INTERVAL 1 MONTH AS DATE) END AS month_key,
         CASE WHEN day(order_date - INTERVAL 1 YEAR) = day(order_date)
              THEN CAST(order_date - INTERVAL 1 YEAR AS DATE) END AS year_key
  FROM dated
)
SELECT k.order_date, k.gmv AS gross_merchandise_value,
       w.gmv AS prev_week_gmv, m.gmv AS prev_month_gmv, y.gmv AS prev_year_gmv,
       CASE WHEN w.gmv <> 0 THEN CAST(k.gmv - w.gmv AS DOUBLE) / CAST(w.gmv AS DOUBLE) END AS week_change,
       CASE WHEN m.gmv <> 0 THEN CAST(k.gmv - m.gmv AS DOUBLE) / CAST(m.gmv AS DOUBLE) END AS month_change,
       CASE WHEN y.gmv <> 0 THEN CAST(k.gmv - y.gmv AS DOUBLE) / CAST(y.gmv AS DOUBLE) END AS year_change
FROM keyed k
LEFT JOIN dated w ON w.order_date = k.week_key
LEFT JOIN dated m ON m.order_date = k.month_key
LEFT JOIN dated y ON y.order_date = k.year_key
"""

DAILY_GMV_ROLLING_7D_SQL = f"""{_WITH}
SELECT d.order_date, sum(w.gross_merchandise_value) AS gmv_7d,
       CAST(count(*) AS BIGINT) AS days_with_sales,
       CAST(sum(w.gross_merchandise_value) AS DOUBLE) / 7.0 AS avg_gmv_7d
FROM daily d JOIN daily w ON w.order_date BETWEEN d.order_date - 6 AND d.order_date
WHERE d.order_date IS NOT NULL
GROUP BY d.order_date
"""

TOP_SELLERS_SQL = f"""{_WITH}
SELECT CAST(row_number() OVER (ORDER BY total_item_revenue DESC, seller_id, seller_state NULLS FIRST) AS INTEGER)
         AS position,
       seller_id, seller_state, total_orders, total_item_revenue, avg_review_score, avg_delivery_days
FROM sellers_mart WHERE total_item_revenue IS NOT NULL
ORDER BY position LIMIT 10
"""

UNDERPERFORMING_SELLERS_SQL = f"""{_WITH}
SELECT seller_id, seller_state, total_orders, avg_review_score, avg_delivery_days,
       coalesce(avg_review_score < 3.0, false) AS low_score,
       coalesce(avg_delivery_days > 15.0, false) AS slow_delivery
FROM sellers_mart
WHERE total_orders >= 10 AND (coalesce(avg_review_score < 3.0, false) OR coalesce(avg_delivery_days > 15.0, false))
"""

SELLER_RANK_IN_STATE_SQL = f"""{_WITH}
SELECT seller_id, seller_state, total_item_revenue,
       CAST(rank() OVER (PARTITION BY seller_state ORDER BY total_item_revenue DESC NULLS LAST) AS INTEGER)
         AS state_rank,
       CAST(count(*) OVER (PARTITION BY seller_state) AS BIGINT) AS sellers_in_state
FROM sellers_mart
"""

CATEGORY_SALES_SQL = f"""{_WITH}
SELECT product_category_name_english,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(*) AS BIGINT) AS total_items,
       sum(price) AS gross_item_revenue,
       sum(price + freight_value) AS gross_merchandise_value
FROM order_lines WHERE has_item GROUP BY 1
"""

SELLER_STATE_SUMMARY_SQL = f"""{_WITH}
SELECT seller_state,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS sellers,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       sum(price) AS total_item_revenue,
       CAST(sum(avg_review_score) AS DOUBLE) / count(avg_review_score) AS avg_review_score,
       CAST(sum(delivery_days) AS DOUBLE) / count(delivery_days) AS avg_delivery_days
FROM order_lines WHERE seller_id IS NOT NULL GROUP BY 1
"""

DEDUPE_GEOLOCATION_SQL = f"""{_WITH}
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
       geolocation_state, CAST(count(*) AS BIGINT) AS copies
FROM stg_geolocation GROUP BY 1, 2, 3, 4, 5
"""

ZIP_CENTROIDS_SQL = f"""{_WITH}
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       CAST(count(*) AS BIGINT) AS points,
       CAST(count(DISTINCT struct_pack(a := geolocation_lat, b := geolocation_lng)) AS BIGINT) AS distinct_points,
       CAST(sum(geolocation_lat) AS DOUBLE) / count(geolocation_lat) AS lat,
       CAST(sum(geolocation_lng) AS DOUBLE) / count(geolocation_lng) AS lng
FROM stg_geolocation GROUP BY 1
"""

# Exact answers the sketch-based queries are checked against (within their
# stated error bounds, not for equality).
EXACT_DAILY_ORDERS_SQL = f"""{_WITH}
SELECT CAST(order_purchase_timestamp AS DATE) AS order_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS exact_total_orders
FROM stg_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

EXACT_SELLER_ORDER_COUNTS_SQL = f"""{_WITH}
SELECT seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS exact_total_orders
FROM stg_order_items WHERE seller_id IS NOT NULL GROUP BY 1
"""

STATE_DELIVERY_DAYS_SQL = f"""{_WITH}
SELECT cu.customer_state,
       date_sub('day', o.order_purchase_timestamp, o.order_delivered_customer_date) AS delivery_days
FROM stg_orders o JOIN stg_customers cu ON cu.customer_id = o.customer_id
WHERE cu.customer_state IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_purchase_timestamp IS NOT NULL
"""

LATE_DELIVERY_SHARE_SQL = f"""{_WITH}
SELECT cu.customer_state, date_trunc('month', o.order_purchase_timestamp)::DATE AS purchase_month,
       CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                                   > CAST(o.order_estimated_delivery_date AS DATE)) AS BIGINT) AS late_orders,
       CAST(count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                                   > CAST(o.order_estimated_delivery_date AS DATE)) AS DOUBLE) / count(*) AS late_share
FROM stg_orders o LEFT JOIN stg_customers cu ON cu.customer_id = o.customer_id
WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1, 2
"""

REPEAT_CUSTOMER_RATE_SQL = f"""{_WITH},
per_person AS (
  SELECT cu.customer_state, cu.customer_unique_id, count(DISTINCT o.order_id) AS orders
  FROM stg_orders o JOIN stg_customers cu ON cu.customer_id = o.customer_id
  WHERE cu.customer_unique_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT customer_state, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE orders > 1) AS BIGINT) AS repeat_persons,
       CAST(count(*) FILTER (WHERE orders > 1) AS DOUBLE) / count(*) AS repeat_rate
FROM per_person GROUP BY 1
"""

PAYMENT_MIX_MONTHLY_SQL = f"""{_WITH},
mix AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS purchase_month, p.payment_type,
         CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders, sum(p.payment_value) AS payment_value
  FROM stg_order_payments p JOIN stg_orders o ON o.order_id = p.order_id
  GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(payment_value) OVER (PARTITION BY purchase_month) <> 0
               THEN CAST(payment_value AS DOUBLE) / CAST(sum(payment_value) OVER (PARTITION BY purchase_month) AS DOUBLE)
          END AS value_share
FROM mix
"""

_FULL_ZIP = "CASE WHEN length({0}) < 5 THEN lpad({0}, 5, '0') ELSE {0} END"
SHIPPING_LANES_SQL = f"""{_WITH}, points AS (
  SELECT {_FULL_ZIP.format('geolocation_zip_code_prefix')} AS zip, radians(avg(geolocation_lat)) AS lat,
         radians(avg(geolocation_lng)) AS lng
  FROM stg_geolocation GROUP BY 1
),
routes AS (
  SELECT l.*, acos(least(1, greatest(-1,
           sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng)))) * 6371 AS arc,
         a.lat IS NULL OR a.lng IS NULL OR b.lat IS NULL OR b.lng IS NULL AS lost,
         a.lat = b.lat AND a.lng = b.lng AS same
  FROM order_lines l
  LEFT JOIN stg_customers c ON c.customer_id = l.customer_id
  LEFT JOIN stg_sellers s ON s.seller_id = l.seller_id
  LEFT JOIN points a ON a.zip = {_FULL_ZIP.format('s.seller_zip_code_prefix')}
  LEFT JOIN points b ON b.zip = {_FULL_ZIP.format('c.customer_zip_code_prefix')}
  WHERE l.has_item
)
SELECT seller_state, customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(*) AS BIGINT) AS total_items,
       avg(CASE WHEN lost THEN NULL WHEN same THEN 0 ELSE arc END) AS avg_distance_km,
       CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS avg_freight,
       CAST(sum(delivery_days) AS DOUBLE) / count(delivery_days) AS avg_delivery_days
FROM routes GROUP BY 1, 2
"""


def _join_keys_sql(name: str, left: str, right: str, key: str) -> str:
    return f"""
SELECT '{name}' AS join_name,
  (SELECT CAST(count(*) AS BIGINT) FROM {left}) AS left_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM {left} WHERE {key} IS NULL) AS left_null_keys,
  (SELECT CAST(count(*) AS BIGINT) FROM {left} l WHERE {key} IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {right} r WHERE r.{key} = l.{key})) AS left_unmatched,
  (SELECT CAST(count(*) AS BIGINT) FROM {right} r
     WHERE NOT EXISTS (SELECT 1 FROM {left} l WHERE r.{key} = l.{key})) AS right_unmatched,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT {key} FROM {right} WHERE {key} IS NOT NULL
     GROUP BY {key} HAVING count(*) > 1)) AS right_repeated_keys"""


AUDIT_JOIN_KEYS_SQL = _WITH + "\nUNION ALL".join(
    [
        _join_keys_sql("orders-items", "stg_orders", "stg_order_items", "order_id"),
        _join_keys_sql("orders-payments", "stg_orders", "stg_order_payments", "order_id"),
        _join_keys_sql("orders-reviews", "stg_orders", "stg_reviews", "order_id"),
        _join_keys_sql("orders-customers", "stg_orders", "stg_customers", "customer_id"),
        _join_keys_sql("items-products", "stg_order_items", "stg_products", "product_id"),
        _join_keys_sql("items-sellers", "stg_order_items", "stg_sellers", "seller_id"),
        _join_keys_sql("products-translation", "stg_products", "stg_category_translation", "product_category_name"),
    ]
)

_KNOWN = """
known AS (
  SELECT order_id, NULL AS customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS newest
        FROM stg_order_exports WHERE exported_at <= TIMESTAMP '2021-07-01 02:00:00')
  WHERE newest = 1
),
written AS (SELECT * FROM stg_reviews WHERE review_creation_date <= TIMESTAMP '2021-07-01 02:00:00')"""
DAILY_SALES_AS_OF_SQL = (
    f"WITH\n{STAGING_SQL_CTES},{_KNOWN}"
    + _LINES_CTES.replace("FROM stg_orders o", "FROM known o").replace("FROM stg_reviews", "FROM written")
    + "SELECT * FROM daily"
)

_NIGHTS = f"""WITH
{STAGING_SQL_CTES},
nights AS (SELECT DISTINCT * FROM stg_order_exports)"""
ORDER_STATUS_HISTORY_SQL = f"""{_NIGHTS},
states AS (
  SELECT *, lag((order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                 order_delivered_customer_date)) OVER (PARTITION BY order_id ORDER BY exported_at)
            IS DISTINCT FROM (order_status, order_purchase_timestamp, order_approved_at,
                              order_delivered_carrier_date, order_delivered_customer_date) AS opens
  FROM nights
)
SELECT order_id, exported_at AS valid_from, lead(exported_at) OVER following AS valid_to,
       lead(exported_at) OVER following IS NULL AS is_current, order_status, order_purchase_timestamp,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date
FROM states WHERE opens WINDOW following AS (PARTITION BY order_id ORDER BY exported_at)
"""
ORDER_DELAYS_SQL = f"""{_NIGHTS},
arrivals AS (
  SELECT order_id, min(exported_at) AS arrived, arg_min_null(order_purchase_timestamp, exported_at) AS bought
  FROM nights GROUP BY 1
)
SELECT CAST(bought AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE arrived > bought + INTERVAL 24 HOURS) AS BIGINT) AS late_orders,
       max(arrived) AS complete_at
FROM arrivals GROUP BY 1
"""

RECONCILE_PAYMENTS_SQL = f"""WITH
{STAGING_SQL_CTES},
lines AS (SELECT order_id, order_item_id, any_value(price) + any_value(freight_value) AS cost
          FROM stg_order_items GROUP BY ALL),
due AS (SELECT order_id, CASE WHEN count(*) = count(cost) THEN sum(cost) END AS amount_due FROM lines GROUP BY 1),
parts AS (SELECT order_id, payment_sequential, any_value(payment_value) AS value FROM stg_order_payments GROUP BY ALL),
paid AS (SELECT order_id, CASE WHEN count(*) = count(value) THEN sum(value) END AS amount_paid FROM parts GROUP BY 1),
ids AS (SELECT order_id FROM stg_orders UNION SELECT order_id FROM due UNION SELECT order_id FROM paid)
SELECT order_id, order_id IN (SELECT order_id FROM stg_orders) AS in_orders,
       CAST(amount_due AS DECIMAL(38,9)) AS amount_due, CAST(amount_paid AS DECIMAL(38,9)) AS amount_paid,
       CAST(amount_paid - amount_due AS DECIMAL(38,9)) AS difference,
       CASE WHEN order_id NOT IN (SELECT order_id FROM due) THEN 'no items'
            WHEN order_id NOT IN (SELECT order_id FROM paid) THEN 'unpaid'
            WHEN amount_paid - amount_due IS NULL THEN 'unknown'
            WHEN amount_paid = amount_due THEN 'paid'
            WHEN amount_paid > amount_due THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM ids LEFT JOIN due USING (order_id) LEFT JOIN paid USING (order_id)
"""
LATE_DELIVERY_CAUSES_SQL = f"""WITH
{STAGING_SQL_CTES},
parcels AS (
  SELECT i.order_id, i.seller_id, max(i.shipping_limit_date) AS due_by, any_value(o.order_delivered_carrier_date) AS handed,
         bool_or(CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)) AS late
  FROM stg_order_items i JOIN stg_orders o USING (order_id)
  WHERE i.seller_id IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
  GROUP BY ALL
)
SELECT seller_id, count(*) AS deliveries, count(*) FILTER (late) AS late,
       count(*) FILTER (late AND handed > due_by) AS late_by_seller,
       count(*) FILTER (late AND handed <= due_by) AS late_by_carrier,
       count(*) FILTER (late AND (handed IS NULL OR due_by IS NULL)) AS late_unknown
FROM parcels GROUP BY 1
"""
