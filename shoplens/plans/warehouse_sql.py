"""Reference SQL (DuckDB dialect) for the sales warehouse and merged accounts."""

from collections.abc import Iterable

from shoplens.plans.analyses_sql import COUNTED_LINES_CTE
from shoplens.plans.warehouse import CATEGORIES, COUNTRIES, SEGMENTS


def _unified(column: str, spellings: Iterable[str]) -> str:
    cases = " ".join("WHEN '%s' THEN '%s'" % (s.lower(), s) for s in spellings)
    return "CASE lower(trim(%s)) %s ELSE %s END" % (column, cases, column)


SALES_WAREHOUSE = """
WITH l AS (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price FROM shop_order_items)
SELECT l.item_id, l.order_id, o.order_date, o.status, c.customer_id, %s, %s, p.product_id, %s,
       l.quantity, l.unit_price, l.quantity * l.unit_price, l.quantity * (l.unit_price - p.cost)
FROM l JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN shop_products p ON p.product_id = l.product_id""" % (
    _unified("c.segment", SEGMENTS),
    _unified("o.shipping_country", COUNTRIES),
    _unified("p.category", CATEGORIES),
)

MERGED_ACCOUNTS = (
    "WITH "
    + COUNTED_LINES_CTE
    + r""",
k AS (SELECT customer_id, NULLIF(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email FROM shop_customers),
p AS (SELECT customer_id, IF(email IS NULL, customer_id, MIN(customer_id) OVER (PARTITION BY email)) AS person FROM k),
b AS (
  SELECT person, COUNT(DISTINCT order_id) AS orders, SUM(revenue) AS revenue, MIN(order_date) AS first, MAX(order_date) AS last
  FROM cl JOIN p USING (customer_id) GROUP BY 1
),
a AS (SELECT person, list_sort(list(customer_id)) AS ids FROM p GROUP BY 1)
SELECT person, ids, COALESCE(orders, 0), COALESCE(revenue, 0), first, last,
       CASE WHEN orders = 1 THEN 'one-time' WHEN orders > 1 THEN 'repeat' END
FROM a LEFT JOIN b USING (person)"""
)
