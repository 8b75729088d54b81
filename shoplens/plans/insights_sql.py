"""Reference SQL (DuckDB dialect) for visits, waiting times, returns by status and revenue anomalies, default parameters."""

REPEAT_PURCHASE_SURVIVAL = """
WITH o AS (
  SELECT customer_id, segment, order_date,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n
  FROM shop_orders JOIN shop_customers USING (customer_id)
  WHERE status = 'completed' AND order_date <= DATE '2023-12-31'
),
b AS (
  SELECT a.segment, z.order_date IS NOT NULL AS again, COALESCE(z.order_date, DATE '2023-12-31') - a.order_date AS days
  FROM (FROM o WHERE n = 1) a LEFT JOIN (FROM o WHERE n = 2) z USING (customer_id)
),
r AS (
  SELECT x.segment, x.days, (SELECT COUNT(*) FROM b WHERE b.segment IS NOT DISTINCT FROM x.segment AND b.days >= x.days) AS at_risk, x.n
  FROM (SELECT segment, days, COUNT(*) AS n FROM b WHERE again GROUP BY 1, 2) x
)
SELECT segment, days, at_risk, n, PRODUCT(1 - n / at_risk) OVER (PARTITION BY segment ORDER BY days) FROM r"""

RETURNS_BY_STATUS_AT_RETURN = """
WITH e AS (SELECT DISTINCT event_id, order_id, lower(trim(status)) AS status, changed_at FROM shop_order_status_log),
r AS (
  SELECT return_id, order_id, o.status AS status_now,
         CASE WHEN return_date IS NULL THEN 'undated' ELSE COALESCE((
           SELECT arg_max(e.status, (e.changed_at, e.event_id)) FROM e
           WHERE e.order_id = r.order_id AND e.changed_at < (r.return_date + 1)::TIMESTAMP), 'none') END AS held
  FROM shop_returns r JOIN shop_orders o USING (order_id)
),
v AS (
  SELECT order_id, SUM(quantity * unit_price) AS value
  FROM (SELECT DISTINCT item_id, order_id, quantity, unit_price FROM shop_order_items) GROUP BY 1
)
SELECT held, status_now, SUM(n), COUNT(*), COALESCE(SUM(value), 0)
FROM (SELECT held, status_now, order_id, COUNT(*) AS n FROM r GROUP BY 1, 2, 3) LEFT JOIN v USING (order_id) GROUP BY 1, 2"""

REVENUE_ANOMALIES = """
WITH l AS (
  SELECT category, order_date, quantity * unit_price AS revenue
  FROM (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price FROM shop_order_items)
  JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id) WHERE status = 'completed'
),
days AS (SELECT UNNEST(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY))::DATE AS day FROM l),
g AS (
  SELECT c.category, day, COALESCE((SELECT SUM(revenue) FROM l WHERE l.category = c.category AND order_date = day), 0) AS revenue
  FROM days, (SELECT DISTINCT category FROM l) c
),
m AS (
  SELECT a.category, a.day, a.revenue, MEDIAN(b.revenue::DOUBLE) AS expected, LIST(b.revenue::DOUBLE) AS around
  FROM g a JOIN g b ON a.category = b.category AND abs(a.day - b.day) IN (7, 14, 21, 28) GROUP BY ALL
),
s AS (SELECT *, greatest(list_median(list_transform(around, lambda v: abs(v - expected))), expected / 10) AS spread FROM m)
SELECT category, day, revenue, expected, IF(revenue > expected, 'high', 'low')
FROM s WHERE expected > 0 AND abs(revenue - expected) > 6 * spread"""

EVENT_SESSIONS = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (
  SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS opens FROM e
),
v AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM p)
SELECT user_id, MIN(ts), MAX(ts), COUNT(*), COUNT(*) FILTER (WHERE event_type = 'purchase') FROM v GROUP BY user_id, visit"""

FULFILMENT_TIMES = """
WITH f AS (
  SELECT order_id, MIN(changed_at) FILTER (WHERE lower(trim(status)) = 'processing') AS started_at,
         MIN(changed_at) FILTER (WHERE lower(trim(status)) = 'completed') AS completed_at
  FROM shop_order_status_log GROUP BY 1
)
SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 3600000000 AS hours FROM f
WHERE started_at IS NOT NULL AND completed_at IS NOT NULL"""
