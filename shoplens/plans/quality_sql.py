"""Reference SQL (DuckDB dialect) for the audits and line-cleaning counts, default parameters."""

from shoplens.plans.quality import DOMAINS, FOREIGN_KEYS
from shoplens.tables import SCHEMAS


def _quote(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


CHECK_PRIMARY_KEYS = "\nUNION ALL\n".join(
    "SELECT '%s' AS table_name, 'primary_key' AS check_name, "
    "(SELECT COUNT(*) FROM (SELECT %s FROM %s GROUP BY %s HAVING COUNT(*) > 1)) AS violations"
    % (table, schema.fields[0].name, table, schema.fields[0].name)
    for table, schema in SCHEMAS.items()
)

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    "SELECT '%s' AS table_name, 'not_null:%s' AS check_name, COUNT(*) FILTER (WHERE %s IS NULL) AS violations FROM %s"
    % (table, f.name, f.name, table)
    for table, schema in SCHEMAS.items()
    for f in schema.fields
)

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    "SELECT '%s' AS table_name, 'fk:%s' AS check_name, COUNT(*) AS violations FROM %s c "
    "WHERE c.%s IS NOT NULL AND NOT EXISTS (SELECT 1 FROM %s p WHERE p.%s = c.%s)"
    % (child, key, child, key, parent, pkey, key)
    for child, key, parent, pkey in FOREIGN_KEYS
)

CHECK_DOMAINS = "\nUNION ALL\n".join(
    "SELECT '%s' AS table_name, 'domain:%s' AS check_name, "
    "COUNT(*) FILTER (WHERE %s IS NOT NULL AND %s NOT IN (%s)) AS violations FROM %s"
    % (table, col, col, col, ", ".join(_quote(v) for v in values), table)
    for (table, col), values in DOMAINS.items()
)

CHECK_RETURNS = """
SELECT 'shop_returns' AS table_name, 'multiple_returns' AS check_name,
       (SELECT COUNT(*) FROM (SELECT r.order_id FROM shop_returns r JOIN shop_orders o ON o.order_id = r.order_id
                              GROUP BY r.order_id HAVING COUNT(*) > 1)) AS violations
UNION ALL
SELECT 'shop_returns', 'return_not_completed',
       (SELECT COUNT(*) FROM shop_returns r JOIN shop_orders o ON o.order_id = r.order_id
        WHERE o.status <> 'completed')"""

VALIDATE_COMMERCE_TABLES = "\nUNION ALL\n".join(
    "(%s)" % q for q in (CHECK_PRIMARY_KEYS, CHECK_NOT_NULL, CHECK_FOREIGN_KEYS, CHECK_DOMAINS, CHECK_RETURNS)
)

CHECK_DATES = """
SELECT 'shop_orders' AS table_name, 'order_before_signup' AS check_name,
       (SELECT COUNT(*) FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
        WHERE c.signup_date IS NOT NULL AND c.signup_date > o.order_date) AS violations
UNION ALL
SELECT 'shop_orders', 'order_outside_period',
       (SELECT COUNT(*) FROM shop_orders WHERE order_date < DATE '2021-01-01' OR order_date > DATE '2023-12-31')
UNION ALL
SELECT 'shop_returns', 'return_before_order',
       (SELECT COUNT(*) FROM shop_returns r JOIN shop_orders o ON o.order_id = r.order_id
        WHERE r.return_date IS NOT NULL AND r.return_date < o.order_date)"""

QUARANTINE_INVALID_ROWS = """
WITH l AS (SELECT DISTINCT * FROM shop_order_items),
c AS (
  SELECT CASE
           WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
           WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
           WHEN NOT (quantity > 0) THEN 'bad_quantity'
           WHEN unit_price IS NULL THEN 'missing_price'
           ELSE 'clean' END AS reason
  FROM l
)
SELECT reason, COUNT(*) AS lines FROM c GROUP BY reason"""

DEDUPE_ORDER_ITEMS = "SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price FROM shop_order_items"

DUPLICATE_ACCOUNTS_BY_EMAIL = """
WITH k AS (SELECT lower(trim(email)) AS email_key, customer_id FROM shop_customers)
SELECT email_key, COUNT(*) AS accounts, list_sort(list(customer_id)) AS customer_ids
FROM k WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING COUNT(*) >= 2"""

QUALITY_SQL = {
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "check_not_null": CHECK_NOT_NULL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_domains": CHECK_DOMAINS,
    "check_returns": CHECK_RETURNS,
    "validate_commerce_tables": VALIDATE_COMMERCE_TABLES,
    "check_dates": CHECK_DATES,
    "dedupe_order_items": DEDUPE_ORDER_ITEMS,
    "duplicate_accounts_by_email": DUPLICATE_ACCOUNTS_BY_EMAIL,
}
