"""Synthetic commerce tables generated as Spark jobs, at any size.

Every random draw is a hash of (seed, field name, row key), so a given input
and seed give the same rows whatever the partitioning or the number of
executors, and rows are produced where their parent rows lie: orders from
customers, lines from orders (``explode`` of a per-row count), returns from
completed orders. Ids derive from the parent id and position, which keeps
them unique without a global sort.

Distributions follow the shop's generator: 0 to 12 orders per customer placed
1 to 900 days after signup and capped at the end date; status completed 3/5,
cancelled 1/5, processing 1/5; 1 to 5 lines per order with a uniformly drawn
product, quantity 1 to 4 at list price; 12% of completed orders returned 2 to
30 days later with one of four reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.labels import date_lit
from shoplens.operators.joins import join_dimension
from shoplens.plans.quality import DOMAINS
from shoplens.tables import MONEY

# Return reasons the generator draws from, uniformly: the documented list.
RETURN_REASONS = DOMAINS[("shop_returns", "reason")]


def draw(seed: int, field: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) from the seed, a field name and the row's key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(field), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def draw_int(seed: int, field: str, low: int, high: int, *keys: Column | str) -> Column:
    """A uniform integer in [low, high] (inclusive)."""
    return (F.lit(low) + F.floor(draw(seed, field, *keys) * F.lit(high - low + 1))).cast("long")


def _choice(values, seed: int, field: str, key: str) -> Column:
    options = F.array(*[F.lit(v) for v in values])
    return F.element_at(options, draw_int(seed, field, 1, len(values), key).cast("int"))


def generate_products(spark, n: int = 50, seed: int = 42) -> DataFrame:
    """A catalog of ``n`` products: price 10 to 500, cost 30 to 70% of price, one of six categories."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "product_id")
    price_cents = draw_int(seed, "price", 1000, 50000, "product_id")
    cost_pct = draw_int(seed, "cost_pct", 30, 70, "product_id")
    return ids.select(
        "product_id",
        F.format_string("Product %d", "product_id").alias("name"),
        _choice(DOMAINS[("shop_products", "category")], seed, "category", "product_id").alias("category"),
        (price_cents / F.lit(100)).cast(MONEY).alias("price"),
        F.floor(price_cents * cost_pct / F.lit(100)).cast("long").cast(MONEY).alias("_c"),
    ).select("product_id", "name", "category", "price", (F.col("_c") / F.lit(100)).cast(MONEY).alias("cost"))


def generate_customers(spark, n: int = 300, seed: int = 42) -> DataFrame:
    """``n`` customers: signup 0 to 1,095 days after 2021-01-01, one of eight countries and three segments."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    return ids.select(
        "customer_id",
        F.format_string("Customer %d", "customer_id").alias("name"),
        F.format_string("cust%d@example.com", "customer_id").alias("email"),
        _choice(DOMAINS[("shop_customers", "country")], seed, "country", "customer_id").alias("country"),
        F.date_add(date_lit("2021-01-01"), draw_int(seed, "signup", 0, 1095, "customer_id").cast("int")).alias(
            "signup_date"
        ),
        _choice(DOMAINS[("shop_customers", "segment")], seed, "segment", "customer_id").alias("segment"),
    )


def generate_orders(customers: DataFrame, seed: int = 42, end: str | dt.date = "2023-12-31") -> DataFrame:
    """Orders for customers with a signup date: count, date, status and shipping country."""
    base = customers.filter(F.col("signup_date").isNotNull()).select("customer_id", "signup_date", "country")
    counted = base.withColumn("_n", draw_int(seed, "orders", 0, 12, "customer_id")).filter(F.col("_n") > 0)
    exploded = counted.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    days = draw_int(seed, "order_day", 1, 900, "customer_id", "_i").cast("int")
    status_draw = draw(seed, "status", "customer_id", "_i")
    status = F.when(status_draw < 0.6, "completed").when(status_draw < 0.8, "cancelled").otherwise("processing")
    return exploded.select(
        (F.col("customer_id") * F.lit(16) + F.col("_i")).alias("order_id"),
        "customer_id",
        F.least(F.date_add("signup_date", days), date_lit(end)).alias("order_date"),
        status.alias("status"),
        F.col("country").alias("shipping_country"),
    )


def generate_order_items(orders: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """1 to 5 lines per order, each a uniformly drawn catalog product, quantity 1 to 4, at list price.

    Catalog rows are numbered 0..P-1 once (the catalog is bounded) and joined
    back by that number through a checked broadcast.
    """
    catalog = products.select(
        (F.row_number().over(Window.orderBy("product_id")) - 1).cast("long").alias("_slot"),
        "product_id",
        F.col("price").alias("unit_price"),
    )
    size = catalog.agg(F.count(F.lit(1))).scalar()
    counted = orders.select("order_id").withColumn("_n", draw_int(seed, "lines", 1, 5, "order_id"))
    lines = counted.withColumn("_l", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    lines = lines.withColumn(
        "_slot", F.floor(draw(seed, "product", "order_id", "_l") * size).cast("long")
    ).withColumn("quantity", draw_int(seed, "quantity", 1, 4, "order_id", "_l"))
    joined = join_dimension(lines, catalog, "_slot")
    return joined.select(
        (F.col("order_id") * F.lit(8) + F.col("_l")).alias("item_id"),
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
    )


def generate_returns(orders: DataFrame, rate: float = 0.12, seed: int = 42) -> DataFrame:
    """One return for a ``rate`` share of completed orders, 2 to 30 days later, with a reason."""
    completed = orders.filter(F.col("status") == "completed").select("order_id", "order_date")
    chosen = completed.filter(draw(seed, "returned", "order_id") < F.lit(rate))
    reasons = F.array(*[F.lit(r) for r in RETURN_REASONS])
    reason = F.element_at(reasons, (draw_int(seed, "reason", 1, len(RETURN_REASONS), "order_id")).cast("int"))
    return chosen.select(
        F.col("order_id").alias("return_id"),
        "order_id",
        reason.alias("reason"),
        F.date_add("order_date", draw_int(seed, "return_day", 2, 30, "order_id").cast("int")).alias("return_date"),
    )
