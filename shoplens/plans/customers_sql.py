"""Reference SQL (DuckDB dialect) for the customer analytics, with default parameters."""

from shoplens.functions.exact import sql_pct, sql_rounded_ratio
from shoplens.plans.analyses_sql import BUYERS_CTE

CUSTOMER_RFM_SCORES = (
    "WITH "
    + BUYERS_CTE
    + """,
b AS (SELECT customer_id, CAST(DATE '2024-01-01' - last_order_date AS BIGINT) AS recency_days,
             order_count, revenue FROM buyers)
SELECT customer_id, recency_days, order_count, revenue,
       NTILE(5) OVER (ORDER BY recency_days DESC, customer_id) AS r_score,
       NTILE(5) OVER (ORDER BY order_count ASC, customer_id) AS f_score,
       NTILE(5) OVER (ORDER BY revenue ASC NULLS FIRST, customer_id) AS m_score,
       CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id) AS VARCHAR)
         || CAST(NTILE(5) OVER (ORDER BY order_count ASC, customer_id) AS VARCHAR)
         || CAST(NTILE(5) OVER (ORDER BY revenue ASC NULLS FIRST, customer_id) AS VARCHAR) AS rfm
FROM b"""
)

REPEAT_PURCHASE_INTERVALS = """
WITH o AS (
  SELECT o.customer_id, c.segment, o.order_date,
         o.order_date - LAG(o.order_date) OVER (PARTITION BY o.customer_id ORDER BY o.order_date) AS gap
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.status = 'completed'
),
g AS (
  SELECT segment, COUNT(DISTINCT CASE WHEN gap IS NOT NULL THEN customer_id END) AS repeat_buyers,
         COUNT(gap) AS intervals, SUM(gap) AS total, MAX(gap) AS max_days
  FROM o GROUP BY segment
)
SELECT segment, repeat_buyers, intervals, %s AS avg_days, CAST(max_days AS BIGINT) AS max_days
FROM g WHERE intervals > 0 ORDER BY segment NULLS FIRST""" % sql_rounded_ratio("total", "intervals", 2)

SIGNUP_CONVERSION_BY_MONTH = """
WITH f AS (SELECT customer_id, MIN(order_date) AS first_order FROM shop_orders WHERE status = 'completed' GROUP BY 1),
a AS (
  SELECT strftime(c.signup_date, '%%Y-%%m') AS signup_month, f.first_order - c.signup_date AS days
  FROM shop_customers c LEFT JOIN f ON f.customer_id = c.customer_id
  WHERE c.signup_date IS NOT NULL
),
g AS (SELECT signup_month, COUNT(*) AS accounts, COUNT(days) AS converted, SUM(days) AS days FROM a GROUP BY 1)
SELECT signup_month, accounts, converted, %s AS conversion_pct, %s AS avg_days_to_first_order
FROM g ORDER BY signup_month""" % (
    sql_pct("converted", "accounts", 1),
    sql_rounded_ratio("days", "converted", 1),
)

CROSS_BORDER_ORDERS = """
WITH o AS (
  SELECT c.country AS home_country, o.shipping_country
  FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
  WHERE o.status = 'completed'
),
g AS (
  SELECT home_country, COUNT(*) AS completed_orders,
         COUNT(*) FILTER (WHERE shipping_country IS NOT NULL AND home_country IS NOT NULL
                                AND shipping_country <> home_country) AS cross_border_orders,
         COUNT(*) FILTER (WHERE shipping_country IS NULL) AS unknown_destination
  FROM o GROUP BY home_country
)
SELECT home_country, completed_orders, cross_border_orders, unknown_destination, %s AS cross_border_pct
FROM g ORDER BY home_country NULLS FIRST""" % sql_pct("cross_border_orders", "completed_orders", 1)

LAPSED_BUYERS = (
    "WITH "
    + BUYERS_CTE
    + """
SELECT b.customer_id, b.name, c.email, b.segment, b.last_order_date,
       CAST(DATE '2024-01-01' - b.last_order_date AS BIGINT) AS days_since, b.revenue
FROM buyers b JOIN shop_customers c ON c.customer_id = b.customer_id
WHERE DATE '2024-01-01' - b.last_order_date > 180"""
)

TOP_CUSTOMERS_PER_COUNTRY = (
    "WITH "
    + BUYERS_CTE
    + """,
r AS (
  SELECT country, customer_id, name, ROUND(revenue, 2) AS revenue,
         ROW_NUMBER() OVER (PARTITION BY country ORDER BY ROUND(revenue, 2) DESC NULLS LAST, customer_id) AS rank,
         SUM(ROUND(revenue, 2)) OVER (PARTITION BY country) AS total
  FROM buyers
)
SELECT country, CAST(rank AS BIGINT) AS rank, customer_id, name, CAST(revenue AS DOUBLE) AS revenue,
       %s AS pct_of_country
FROM r WHERE rank <= 5 ORDER BY country NULLS FIRST, rank"""
    % sql_pct("revenue", "total", 1, num_scale=2, den_scale=2)
)

CUSTOMER_LTV_QUARTILE = (
    "WITH "
    + BUYERS_CTE
    + """
SELECT customer_id, revenue AS lifetime_revenue,
       NTILE(4) OVER (ORDER BY revenue ASC NULLS FIRST, customer_id) AS ltv_tile
FROM buyers"""
)

CUSTOMER_360 = (
    "WITH "
    + BUYERS_CTE
    + """,
act AS (
  SELECT customer_id, COUNT(DISTINCT order_id) AS completed_orders, SUM(revenue) AS revenue,
         MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
  FROM cl GROUP BY customer_id
),
ret AS (
  SELECT o.customer_id, COUNT(DISTINCT o.order_id) AS returned_orders
  FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM shop_returns) GROUP BY 1
),
coh AS (
  SELECT customer_id, strftime(MIN(order_date), '%Y-%m') AS cohort_month
  FROM shop_orders WHERE status = 'completed' GROUP BY 1
)
SELECT c.customer_id, c.name, c.email, c.country, c.segment, c.signup_date,
       COALESCE(a.completed_orders, 0) AS completed_orders,
       CASE WHEN a.customer_id IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE a.revenue END AS revenue,
       a.first_order_date, a.last_order_date, COALESCE(r.returned_orders, 0) AS returned_orders,
       coh.cohort_month,
       CASE WHEN a.completed_orders = 1 THEN 'one-time' WHEN a.completed_orders > 1 THEN 'repeat' END AS buyer_type
FROM shop_customers c
LEFT JOIN act a ON a.customer_id = c.customer_id
LEFT JOIN ret r ON r.customer_id = c.customer_id
LEFT JOIN coh ON coh.customer_id = c.customer_id"""
)

REVENUE_PARETO_CUTOFF = (
    "WITH "
    + BUYERS_CTE
    + """,
r AS (
  SELECT ROUND(revenue, 2) AS rev,
         ROW_NUMBER() OVER (ORDER BY ROUND(revenue, 2) DESC NULLS LAST, customer_id) AS k,
         SUM(ROUND(revenue, 2)) OVER (ORDER BY ROUND(revenue, 2) DESC NULLS LAST, customer_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         SUM(ROUND(revenue, 2)) OVER () AS grand
  FROM buyers
),
s AS (
  SELECT COUNT(*) AS buyers, MAX(grand) AS grand, MIN(CASE WHEN cum * 100 >= grand * 80 THEN k END) AS top_customers
  FROM r
)
SELECT buyers, CAST(ROUND(grand, 2) AS DOUBLE) AS total_revenue, CAST(top_customers AS BIGINT) AS top_customers,
       %s AS top_share_pct
FROM s"""
    % sql_pct("top_customers", "buyers", 2)
)

CUSTOMER_360_PARTITIONED_EXPORT = """
SELECT country, CAST(year(signup_date) AS INTEGER) AS signup_year, COUNT(*) AS customers
FROM shop_customers GROUP BY 1, 2"""

CUSTOMERS_SQL = {
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "repeat_purchase_intervals": REPEAT_PURCHASE_INTERVALS,
    "signup_conversion_by_month": SIGNUP_CONVERSION_BY_MONTH,
    "cross_border_orders": CROSS_BORDER_ORDERS,
    "lapsed_buyers": LAPSED_BUYERS,
    "top_customers_per_country": TOP_CUSTOMERS_PER_COUNTRY,
    "customer_ltv_quartile": CUSTOMER_LTV_QUARTILE,
    "customer_360": CUSTOMER_360,
    "revenue_pareto_cutoff": REVENUE_PARETO_CUTOFF,
}
