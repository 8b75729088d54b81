"""Reference SQL (DuckDB dialect) for sales trends, returns and the status log, default parameters."""

from shoplens.functions.exact import sql_pct, sql_rounded_ratio
from shoplens.plans.analyses_sql import COUNTED_LINES_CTE

COUNTRY_MONTHLY_REVENUE = (
    "WITH "
    + COUNTED_LINES_CTE
    + """
SELECT shipping_country AS country, strftime(order_date, '%Y-%m') AS month,
       COUNT(DISTINCT order_id) AS orders, SUM(revenue) AS revenue
FROM cl GROUP BY 1, 2"""
)

CATEGORY_YOY_GROWTH = (
    "WITH "
    + COUNTED_LINES_CTE
    + """,
y AS (
  SELECT p.category,
         COALESCE(SUM(CASE WHEN year(cl.order_date) = 2022 THEN cl.revenue END), 0) AS base,
         COALESCE(SUM(CASE WHEN year(cl.order_date) = 2023 THEN cl.revenue END), 0) AS cmp
  FROM cl JOIN shop_products p ON p.product_id = cl.product_id GROUP BY p.category
)
SELECT category, CAST(ROUND(base, 2) AS DOUBLE) AS rev_2022, CAST(ROUND(cmp, 2) AS DOUBLE) AS rev_2023,
       CAST(ROUND(cmp - base, 2) AS DOUBLE) AS abs_growth, %s AS yoy_growth_pct
FROM y WHERE base > 0 ORDER BY yoy_growth_pct DESC, category"""
    % sql_pct("cmp - base", "base", 1, num_scale=2, den_scale=2)
)

PRICE_REALISATION_BY_CATEGORY = (
    "WITH "
    + COUNTED_LINES_CTE
    + """,
g AS (
  SELECT p.category, COUNT(*) AS lines, SUM(cl.quantity * p.price) AS list_x, SUM(cl.revenue) AS paid_x,
         COUNT(*) FILTER (WHERE cl.unit_price < p.price) AS lines_below_list
  FROM cl JOIN shop_products p ON p.product_id = cl.product_id
  WHERE cl.unit_price IS NOT NULL GROUP BY p.category
)
SELECT category, lines, CAST(ROUND(list_x, 2) AS DOUBLE) AS list_value, CAST(ROUND(paid_x, 2) AS DOUBLE) AS paid_value,
       %s AS discount_pct, lines_below_list
FROM g ORDER BY category NULLS FIRST"""
    % sql_pct("list_x - paid_x", "list_x", 1, num_scale=2, den_scale=2)
)

ORDER_STATUS_MIX_BY_MONTH = """
WITH g AS (SELECT strftime(order_date, '%%Y-%%m') AS month, status, COUNT(*) AS orders FROM shop_orders GROUP BY 1, 2),
w AS (SELECT *, SUM(orders) OVER (PARTITION BY month) AS total FROM g)
SELECT month, status, orders, %s AS share_pct FROM w ORDER BY month, status""" % sql_pct("orders", "total", 2)

COHORT_RETENTION_BY_OFFSET = """
WITH co AS (SELECT customer_id, strftime(order_date, '%%Y-%%m') AS m FROM shop_orders WHERE status = 'completed'),
first AS (SELECT customer_id, MIN(m) AS cohort_month FROM co GROUP BY 1),
act AS (
  SELECT f.cohort_month,
         (CAST(substr(co.m, 1, 4) AS INT) * 12 + CAST(substr(co.m, 6, 2) AS INT))
           - (CAST(substr(f.cohort_month, 1, 4) AS INT) * 12 + CAST(substr(f.cohort_month, 6, 2) AS INT)) AS month_offset,
         COUNT(DISTINCT co.customer_id) AS active_customers
  FROM co JOIN first f ON f.customer_id = co.customer_id
  WHERE f.cohort_month BETWEEN '2022-01' AND '2022-06'
  GROUP BY 1, 2
),
size AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY 1)
SELECT a.cohort_month, CAST(a.month_offset AS BIGINT) AS month_offset, s.cohort_size, a.active_customers,
       %s AS retention_pct
FROM act a JOIN size s ON s.cohort_month = a.cohort_month
ORDER BY a.cohort_month, a.month_offset""" % sql_pct("a.active_customers", "s.cohort_size", 1)

_RETURN_CATEGORIES = """
oc AS (
  SELECT DISTINCT i.order_id, p.category
  FROM shop_order_items i JOIN shop_products p ON p.product_id = i.product_id
)"""

RETURN_REASONS_BY_CATEGORY = (
    "WITH "
    + _RETURN_CATEGORIES
    + """,
rk AS (
  SELECT DISTINCT r.order_id,
         CASE WHEN r.reason IS NULL OR lower(trim(split_part(r.reason, ':', 1))) = '' THEN 'unknown'
              ELSE lower(trim(split_part(r.reason, ':', 1))) END AS reason_key
  FROM shop_returns r JOIN shop_orders o ON o.order_id = r.order_id
),
j AS (SELECT oc.category, rk.reason_key, rk.order_id FROM rk JOIN oc ON oc.order_id = rk.order_id),
g AS (SELECT category, reason_key, COUNT(DISTINCT order_id) AS returned_orders FROM j GROUP BY 1, 2),
t AS (SELECT category, COUNT(DISTINCT order_id) AS total FROM j GROUP BY 1)
SELECT g.category, g.reason_key, g.returned_orders, %s AS share_pct
FROM g JOIN t ON t.category IS NOT DISTINCT FROM g.category
ORDER BY g.category NULLS FIRST, g.reason_key"""
    % sql_pct("g.returned_orders", "t.total", 1)
)

RETURN_LAG_BY_CATEGORY = (
    "WITH "
    + _RETURN_CATEGORIES
    + """,
r AS (
  SELECT r.return_id, r.order_id, r.return_date - o.order_date AS lag
  FROM shop_returns r JOIN shop_orders o ON o.order_id = r.order_id
  WHERE r.return_date IS NOT NULL
),
g AS (
  SELECT oc.category, COUNT(*) AS returns, SUM(r.lag) AS s, MAX(r.lag) AS max_lag_days,
         COUNT(*) FILTER (WHERE r.lag BETWEEN 0 AND 30) AS w30, COUNT(*) FILTER (WHERE r.lag < 0) AS negative_lags
  FROM r JOIN oc ON oc.order_id = r.order_id GROUP BY oc.category
)
SELECT category, returns, %s AS avg_lag_days, CAST(max_lag_days AS BIGINT) AS max_lag_days,
       %s AS within_30_pct, negative_lags
FROM g ORDER BY category NULLS FIRST"""
    % (sql_rounded_ratio("s", "returns", 2), sql_pct("w30", "returns", 1))
)

# Latest event per order: greatest changed_at, ties to the greater event_id.
LATEST_CTE = """
ev AS (SELECT DISTINCT event_id, order_id, lower(trim(status)) AS status, changed_at FROM shop_order_status_log),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY order_id) AS events
  FROM ev
),
latest AS (SELECT order_id, status, changed_at, events FROM ranked WHERE rn = 1)"""

APPLY_ORDER_STATUS_UPDATES = (
    "WITH "
    + LATEST_CTE
    + """
SELECT o.order_id, o.customer_id, o.order_date, COALESCE(l.status, o.status) AS status, o.shipping_country,
       l.changed_at AS status_changed_at
FROM shop_orders o LEFT JOIN latest l ON l.order_id = o.order_id"""
)

STATUS_SNAPSHOT_VS_LOG = (
    "WITH "
    + LATEST_CTE
    + """,
p AS (
  SELECT o.status AS snapshot_status, COALESCE(l.status, 'none') AS log_status
  FROM shop_orders o LEFT JOIN latest l ON l.order_id = o.order_id
  UNION ALL
  SELECT 'missing', l.status FROM latest l WHERE l.order_id NOT IN (SELECT order_id FROM shop_orders)
)
SELECT snapshot_status, log_status, COUNT(*) AS orders FROM p GROUP BY 1, 2"""
)

STALE_PROCESSING_ORDERS = (
    "WITH "
    + LATEST_CTE
    + """,
s AS (
  SELECT o.order_id, o.customer_id, o.order_date,
         COALESCE(l.changed_at, CAST(o.order_date AS TIMESTAMP) AT TIME ZONE 'UTC') AS last_change,
         CASE WHEN l.status IS NOT NULL THEN l.status = 'processing' ELSE o.status = 'processing' END AS processing
  FROM shop_orders o LEFT JOIN latest l ON l.order_id = o.order_id
)
SELECT order_id, customer_id, order_date, last_change,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(last_change)) / 86400000000) AS BIGINT)
         AS days_waiting
FROM s
WHERE processing AND epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(last_change) > 14 * 86400000000"""
)

ORDER_FULFILMENT_TIMES = """
WITH ev AS (SELECT DISTINCT event_id, order_id, lower(trim(status)) AS status, changed_at FROM shop_order_status_log),
f AS (
  SELECT order_id, MIN(changed_at) FILTER (WHERE status = 'processing') AS p,
         MIN(changed_at) FILTER (WHERE status = 'completed') AS c
  FROM ev GROUP BY 1
),
t AS (
  SELECT strftime(o.order_date, '%%Y-%%m') AS month, epoch_us(f.c) - epoch_us(f.p) AS us
  FROM f JOIN shop_orders o ON o.order_id = f.order_id
  WHERE f.p IS NOT NULL AND f.c IS NOT NULL
),
g AS (SELECT month, COUNT(*) AS fulfilled_orders, SUM(us) AS total, MAX(us) AS longest FROM t GROUP BY 1)
SELECT month, fulfilled_orders, %s AS avg_hours, %s AS max_hours FROM g ORDER BY month""" % (
    sql_rounded_ratio("total", "fulfilled_orders * 3600000000", 2),
    sql_rounded_ratio("longest", "3600000000", 2),
)

CATEGORY_MARGIN_BY_MONTH = (
    "WITH "
    + COUNTED_LINES_CTE
    + """,
g AS (
  SELECT p.category, strftime(cl.order_date, '%%Y-%%m') AS month, SUM(cl.revenue) AS rev,
         SUM(cl.quantity * (cl.unit_price - p.cost)) AS profit
  FROM cl JOIN shop_products p ON p.product_id = cl.product_id GROUP BY 1, 2
),
m AS (SELECT *, %s AS margin_pct FROM g),
w AS (SELECT *, LAG(margin_pct) OVER (PARTITION BY category ORDER BY month) AS prev FROM m)
SELECT category, month, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue, CAST(ROUND(profit, 2) AS DOUBLE) AS profit,
       margin_pct, prev AS prev_margin_pct, ROUND(margin_pct - prev, 1) AS margin_change_pts
FROM w ORDER BY category NULLS FIRST, month"""
    % sql_pct("profit", "rev", 1, num_scale=2, den_scale=2)
)

SEGMENT_RETURN_RATES = (
    "WITH "
    + COUNTED_LINES_CTE
    + """,
o AS (SELECT DISTINCT order_id, customer_id FROM cl),
g AS (
  SELECT c.segment, COUNT(*) AS completed_orders,
         COUNT(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM shop_returns)) AS returned_orders
  FROM o JOIN shop_customers c ON c.customer_id = o.customer_id GROUP BY c.segment
)
SELECT segment, completed_orders, returned_orders, %s AS return_rate_pct
FROM g ORDER BY return_rate_pct DESC, segment NULLS FIRST"""
    % sql_pct("returned_orders", "completed_orders", 2)
)

TRENDS_SQL = {
    "category_margin_by_month": CATEGORY_MARGIN_BY_MONTH,
    "segment_return_rates": SEGMENT_RETURN_RATES,
    "country_monthly_revenue": COUNTRY_MONTHLY_REVENUE,
    "category_yoy_growth": CATEGORY_YOY_GROWTH,
    "price_realisation_by_category": PRICE_REALISATION_BY_CATEGORY,
    "order_status_mix_by_month": ORDER_STATUS_MIX_BY_MONTH,
    "cohort_retention_by_offset": COHORT_RETENTION_BY_OFFSET,
    "return_reasons_by_category": RETURN_REASONS_BY_CATEGORY,
    "return_lag_by_category": RETURN_LAG_BY_CATEGORY,
    "status_snapshot_vs_log": STATUS_SNAPSHOT_VS_LOG,
    "stale_processing_orders": STALE_PROCESSING_ORDERS,
    "order_fulfilment_times": ORDER_FULFILMENT_TIMES,
    "apply_order_status_updates": APPLY_ORDER_STATUS_UPDATES,
}
