"""Reference SQL (DuckDB dialect) for the shared derived tables and table-level jobs."""

from shoplens.plans.analyses_sql import BUYERS_CTE, COUNTED_LINES_CTE
from shoplens.tables import SCHEMAS

SALES_LINES = (
    "WITH "
    + COUNTED_LINES_CTE
    + """
SELECT cl.item_id, cl.order_id, cl.customer_id, cl.order_date, cl.product_id, p.category, cl.quantity,
       cl.unit_price, p.cost, CAST(cl.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(cl.quantity * p.cost AS DECIMAL(38,2)) AS line_cost,
       CAST(cl.revenue - cl.quantity * p.cost AS DECIMAL(38,2)) AS profit
FROM cl JOIN shop_products p ON p.product_id = cl.product_id"""
)

CUSTOMER_LIFETIME = (
    "WITH "
    + BUYERS_CTE
    + """
SELECT customer_id, name, segment, country, order_count, revenue, first_order_date, last_order_date FROM buyers"""
)

ORDER_TOTALS = (
    "WITH "
    + COUNTED_LINES_CTE
    + """
SELECT cl.order_id, cl.customer_id, cl.shipping_country AS country, c.segment, COUNT(*) AS line_items,
       CAST(SUM(cl.quantity) AS BIGINT) AS total_units, SUM(cl.revenue) AS order_value
FROM cl JOIN shop_customers c ON c.customer_id = cl.customer_id
GROUP BY cl.order_id, cl.customer_id, cl.shipping_country, c.segment"""
)

PRODUCT_PERFORMANCE = (
    "WITH "
    + COUNTED_LINES_CTE
    + """
SELECT p.product_id, p.category, p.name, p.price, CAST(SUM(cl.quantity) AS BIGINT) AS units_sold,
       SUM(cl.revenue) AS revenue, SUM(cl.quantity * (cl.unit_price - p.cost)) AS profit
FROM cl JOIN shop_products p ON p.product_id = cl.product_id
GROUP BY p.product_id, p.category, p.name, p.price"""
)

REVENUE_BY_PERIOD = (
    "WITH "
    + COUNTED_LINES_CTE
    + """
SELECT strftime(order_date, '%Y-%m') AS period, SUM(revenue) AS revenue FROM cl GROUP BY 1"""
)

CUSTOMER_COHORTS = """
SELECT customer_id, MIN(order_date) AS first_order_date, strftime(MIN(order_date), '%Y-%m') AS cohort_month
FROM shop_orders WHERE status = 'completed' GROUP BY customer_id"""

TABLE_ROW_COUNTS = "\nUNION ALL\n".join(
    "SELECT '%s' AS table_name, COUNT(*) AS row_count FROM %s" % (name, name) for name in SCHEMAS
)

INCREMENTAL_ORDERS_UPSERT = "SELECT order_id, customer_id, order_date, status, shipping_country FROM shop_orders"

STREAM_MONTHLY_REVENUE = (
    "WITH "
    + COUNTED_LINES_CTE
    + """
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS lines, SUM(revenue) AS revenue FROM cl GROUP BY 1"""
)

STREAM_CURRENT_ORDER_STATUS = """
WITH ev AS (SELECT DISTINCT event_id, order_id, lower(trim(status)) AS status, changed_at FROM shop_order_status_log),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY order_id) AS events
  FROM ev
)
SELECT order_id, status, changed_at, events FROM r WHERE rn = 1"""

STREAM_DAILY_STATUS_COUNTS = """
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(status)) AS status,
       COUNT(DISTINCT event_id) AS events
FROM shop_order_status_log GROUP BY 1, 2"""

WRITE_SALES_BY_MONTH = (
    "WITH "
    + COUNTED_LINES_CTE
    + """
SELECT strftime(cl.order_date, '%Y-%m') AS month, COUNT(DISTINCT cl.item_id) AS lines, SUM(cl.revenue) AS revenue
FROM cl JOIN shop_products p ON p.product_id = cl.product_id GROUP BY 1"""
)

# Pairs by self-join of each basket: fine for checking at test scale.
PRODUCT_CO_PURCHASE_PAIRS = (
    "WITH "
    + COUNTED_LINES_CTE
    + """,
b AS (
  SELECT DISTINCT cl.order_id, cl.product_id FROM cl JOIN shop_products p ON p.product_id = cl.product_id
)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5"""
)
