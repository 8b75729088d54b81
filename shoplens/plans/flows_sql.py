"""Reference SQL (DuckDB dialect) for revenue and order flows, default parameters."""

from shoplens.functions.exact import sql_pct, sql_rounded_ratio
from shoplens.plans.analyses_sql import COUNTED_LINES_CTE

# Value of every order with lines, whatever its status.
_ORDER_VALUES = """
lines AS (SELECT DISTINCT item_id, order_id, quantity, unit_price FROM shop_order_items),
v AS (SELECT order_id, SUM(quantity * unit_price) AS value FROM lines GROUP BY 1)"""

# Latest event of each order.
_LATEST = """
latest AS (
  SELECT order_id, lower(trim(status)) AS logged FROM shop_order_status_log
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) = 1
)"""

GROSS_TO_NET_REVENUE = "WITH " + _ORDER_VALUES + """,
o AS (
  SELECT strftime(order_date, '%Y-%m') AS month, status, COALESCE(value, 0) AS value,
         order_id IN (SELECT order_id FROM shop_returns) AS returned
  FROM shop_orders JOIN v USING (order_id)
)
SELECT month, SUM(value), SUM(IF(status = 'cancelled', value, 0)), SUM(IF(status = 'processing', value, 0)),
       SUM(IF(status NOT IN ('cancelled', 'processing', 'completed'), value, 0)),
       SUM(IF(status = 'completed', value, 0)), SUM(IF(status = 'completed' AND returned, value, 0)),
       SUM(IF(status = 'completed' AND NOT returned, value, 0))
FROM o GROUP BY month"""

RESTATE_REVENUE = "WITH " + _ORDER_VALUES + "," + _LATEST + """,
o AS (
  SELECT strftime(order_date, '%Y-%m') AS month, COALESCE(value, 0) AS value,
         status = 'completed' AS was, COALESCE(logged, status) = 'completed' AS is_now
  FROM shop_orders JOIN v USING (order_id) LEFT JOIN latest USING (order_id)
)
SELECT month, SUM(IF(was, value, 0)), SUM(IF(is_now, value, 0)), SUM(IF(is_now, value, 0)) - SUM(IF(was, value, 0)),
       COUNT(*) FILTER (WHERE is_now AND NOT was), COUNT(*) FILTER (WHERE was AND NOT is_now)
FROM o WHERE was OR is_now GROUP BY month"""

# Each event opens or closes its order until the next event; a day counts what holds at its end.
ORDER_BACKLOG_BY_DAY = """
WITH e AS (
  SELECT DISTINCT event_id, order_id, lower(trim(status)) = 'processing' AS is_open, changed_at,
         CAST(epoch_us(changed_at) // 86400000000 AS INT) AS d
  FROM shop_order_status_log
),
spells AS (
  SELECT order_id, is_open, d AS from_day,
         COALESCE(LEAD(d) OVER (PARTITION BY order_id ORDER BY changed_at, event_id), 2000000) AS to_day FROM e
),
days AS (SELECT UNNEST(range((SELECT MIN(d) FROM e), (SELECT MAX(d) FROM e) + 1)) AS d),
held AS (SELECT order_id, from_day, to_day FROM spells WHERE is_open AND from_day < to_day),
o AS (
  SELECT from_day AS d, 1 AS opened, 0 AS closed FROM held h
  WHERE NOT EXISTS (SELECT 1 FROM held p WHERE p.order_id = h.order_id AND p.to_day = h.from_day)
  UNION ALL
  SELECT to_day, 0, 1 FROM held h
  WHERE NOT EXISTS (SELECT 1 FROM held n WHERE n.order_id = h.order_id AND n.from_day = h.to_day)
),
g AS (SELECT days.d, COALESCE(SUM(opened), 0) AS opened, COALESCE(SUM(closed), 0) AS closed FROM days LEFT JOIN o USING (d) GROUP BY 1)
SELECT DATE '1970-01-01' + CAST(d AS INT) AS day, CAST(opened AS BIGINT), CAST(closed AS BIGINT),
       CAST(SUM(opened - closed) OVER (ORDER BY d) AS BIGINT) FROM g"""

REVENUE_BRIDGE = "WITH " + COUNTED_LINES_CTE + """,
b AS (
  SELECT customer_id, segment, bool_or(year(order_date) = 2022) AS a22, bool_or(year(order_date) = 2023) AS a23,
         bool_or(year(order_date) < 2023) AS earlier,
         COALESCE(SUM(revenue) FILTER (WHERE year(order_date) = 2022), 0) AS r22,
         COALESCE(SUM(revenue) FILTER (WHERE year(order_date) = 2023), 0) AS r23
  FROM cl JOIN shop_customers USING (customer_id) GROUP BY 1, 2
)
SELECT segment,
       CASE WHEN a22 AND a23 THEN CASE sign(r23 - r22) WHEN 1 THEN 'grown' WHEN -1 THEN 'shrunk' ELSE 'flat' END
            WHEN a22 THEN 'lost' WHEN earlier THEN 'returning' ELSE 'new' END AS movement,
       COUNT(*), SUM(r22), SUM(r23), SUM(r23 - r22)
FROM b WHERE a22 OR a23 GROUP BY 1, 2"""

NEXT_ORDER_CATEGORIES = "WITH " + COUNTED_LINES_CTE + """,
oc AS (SELECT DISTINCT order_id, customer_id, order_date, category FROM cl JOIN shop_products USING (product_id)),
o AS (
  SELECT order_id, order_date, LEAD(order_id) OVER w AS next_id, LEAD(order_date) OVER w AS next_date
  FROM (SELECT DISTINCT order_id, customer_id, order_date FROM oc) WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
),
f AS (SELECT oc.category AS from_category, o.* FROM o JOIN oc USING (order_id) WHERE next_id IS NOT NULL),
n AS (SELECT from_category, COUNT(*) AS total FROM f GROUP BY 1),
g AS (
  SELECT from_category, oc.category AS to_category, COUNT(*) AS steps, SUM(next_date - f.order_date) AS days
  FROM f JOIN oc ON oc.order_id = f.next_id GROUP BY 1, 2
)
SELECT from_category, to_category, steps, %s, %s FROM g JOIN n USING (from_category)""" % (
    sql_pct("steps", "total", 1),
    sql_rounded_ratio("days", "steps", 1),
)

REVENUE_CUBE = "WITH " + COUNTED_LINES_CTE + """,
d AS (
  SELECT strftime(order_date, '%Y-%m') AS period, shipping_country AS country, segment, category, order_id, revenue
  FROM cl LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_products USING (product_id)
)
SELECT concat_ws(',', IF(GROUPING(period) = 0, 'period', NULL), IF(GROUPING(country) = 0, 'country', NULL),
                 IF(GROUPING(segment) = 0, 'segment', NULL), IF(GROUPING(category) = 0, 'category', NULL)) AS level,
       period, country, segment, category, COUNT(DISTINCT order_id), SUM(revenue)
FROM d GROUP BY CUBE (period, country, segment, category)"""

FLOWS_SQL = {
    "gross_to_net_revenue": GROSS_TO_NET_REVENUE,
    "restate_revenue": RESTATE_REVENUE,
    "order_backlog_by_day": ORDER_BACKLOG_BY_DAY,
    "revenue_bridge": REVENUE_BRIDGE,
    "next_order_categories": NEXT_ORDER_CATEGORIES,
    "revenue_cube": REVENUE_CUBE,
}
