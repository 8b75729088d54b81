"""Shared derived tables of completed sales.

A *counted line* is an order line taken once per ``item_id`` (re-delivered
copies are identical rows) whose order exists with status exactly
``completed``. Its revenue is ``quantity * unit_price``; sums skip nulls.

Plan shape: lines and completed orders are both hash-partitioned on
``order_id`` for the join, and the copy removal (a distinct over the line's
columns, which include ``order_id``) is already satisfied by that
partitioning, so it adds no shuffle. Order-level results stay on that partitioning; per-customer results
pre-aggregate each order first and shuffle one row per order, not per line.
The product catalog is bounded, so it joins by a checked broadcast and the
heavily skewed ``product_id`` never becomes a shuffle key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.labels import month_label, year_label
from shoplens.operators.joins import join_dimension, join_large, row_count
from shoplens.tables import COMPLETED, Tables


LINE_COLUMNS = ("item_id", "order_id", "product_id", "quantity", "unit_price")
ORDER_COLUMNS = ("customer_id", "order_date", "shipping_country")


def share_counted_lines(t: Tables) -> DataFrame:
    """Persist the counted lines with every order column for queries that run together.

    Later :func:`counted_lines` calls on ``t`` read this copy (it keeps the
    ``order_id`` partitioning). Cached partitions lost with an executor are
    recomputed from lineage. Call ``unpersist()`` on the result when done.
    """
    lines = counted_lines(t, *ORDER_COLUMNS).persist()
    t.shared["counted_lines"] = lines
    return lines


def completed_orders(t: Tables, *cols: str, where: Column | None = None) -> DataFrame:
    """Orders whose status is exactly 'completed', with ``order_id`` and the given columns."""
    cond = F.col("status") == COMPLETED
    if where is not None:
        cond = cond & where
    return t.orders.filter(cond).select("order_id", *cols)


def counted_lines(t: Tables, *order_cols: str, orders_where: Column | None = None) -> DataFrame:
    """Counted lines with their order's columns ``order_cols`` and ``revenue``.

    Columns: item_id, order_id, product_id, quantity, unit_price, revenue, *order_cols.
    ``orders_where`` narrows the orders further (e.g. a date range) before the join,
    where the Parquet scan can use it.
    """
    shared = t.shared.get("counted_lines")
    if shared is not None and orders_where is None and set(order_cols) <= set(ORDER_COLUMNS):
        return shared.select(*LINE_COLUMNS, "revenue", *order_cols)
    items = t.order_items.select(*LINE_COLUMNS)
    orders = completed_orders(t, *order_cols, where=orders_where)
    # a shuffle join on order_id, even when the orders would fit a broadcast: the copy removal
    # and every per-order sum below then reuse its partitioning instead of shuffling again
    lines = join_large(items, orders.hint("merge"), "order_id", rows=row_count(t.order_items))
    # copies of a line are identical rows (and order columns depend on order_id only), so a
    # key-only distinct removes them: a hash aggregate with no buffers, on the join's partitioning
    return lines.distinct().withColumn("revenue", F.col("quantity") * F.col("unit_price"))


def with_products(lines: DataFrame, t: Tables, *product_cols: str, how: str = "inner") -> DataFrame:
    """Join lines to the catalog by product_id (checked broadcast)."""
    products = t.products.select("product_id", *product_cols)
    return join_dimension(lines, products, "product_id", how)


def sales_lines(t: Tables) -> DataFrame:
    """Counted lines of existing products, with order, customer and product attributes."""
    lines = counted_lines(t, "customer_id", "order_date")
    lines = with_products(lines, t, "category", "cost")
    line_cost = F.col("quantity") * F.col("cost")
    return lines.select(
        "item_id",
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "category",
        "quantity",
        "unit_price",
        "cost",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        line_cost.cast("decimal(38,2)").alias("line_cost"),
        (F.col("revenue") - line_cost).cast("decimal(38,2)").alias("profit"),
    )


def order_revenue(t: Tables, *order_cols: str, orders_where: Column | None = None) -> DataFrame:
    """One row per completed order with at least one line: lines, units, revenue (exact).

    Grouping on order_id reuses the join's partitioning, so it adds no shuffle.
    """
    lines = counted_lines(t, *order_cols, orders_where=orders_where)
    return lines.groupBy("order_id", *order_cols).agg(
        F.count(F.lit(1)).alias("line_items"),
        F.sum("quantity").alias("total_units"),
        F.sum("revenue").cast("decimal(38,2)").alias("order_value"),
    )


def buyer_totals(t: Tables) -> DataFrame:
    """Per customer_id with counted lines: order_count, revenue, first and last order date."""
    orders = order_revenue(t, "customer_id", "order_date")
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_value").cast("decimal(38,2)").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_lifetime(t: Tables) -> DataFrame:
    """Per existing account with a counted line: profile, order count, revenue and order dates."""
    profile = t.customers.select("customer_id", "name", "segment", "country")
    return buyer_totals(t).join(profile, "customer_id").select(
        "customer_id",
        "name",
        "segment",
        "country",
        "order_count",
        "revenue",
        "first_order_date",
        "last_order_date",
    )


def order_totals(t: Tables) -> DataFrame:
    """Per completed order with lines and an existing customer: country, segment, lines, units, value."""
    orders = order_revenue(t, "customer_id", "shipping_country")
    segments = t.customers.select("customer_id", "segment")
    return orders.join(segments, "customer_id").select(
        "order_id",
        "customer_id",
        F.col("shipping_country").alias("country"),
        "segment",
        "line_items",
        "total_units",
        "order_value",
    )


def product_sales(t: Tables, *order_cols: str, orders_where: Column | None = None) -> DataFrame:
    """Counted lines pre-aggregated per product_id (and ``order_cols``), before the catalog join.

    lines, units_sold, revenue, and priced_units = units on lines with a known
    unit price, so that cost sums become ``cost * units`` once joined. Partial
    aggregation keeps the hot product from skewing the shuffle.
    """
    lines = counted_lines(t, *order_cols, orders_where=orders_where)
    return lines.groupBy("product_id", *order_cols).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("quantity"))).alias("priced_units"),
    )


def product_performance(t: Tables) -> DataFrame:
    """Per product with a counted line: category, name, list price, units, revenue, profit (exact)."""
    products = t.products.select("product_id", "category", "name", "price", "cost")
    joined = join_dimension(product_sales(t), products, "product_id")
    profit = F.col("revenue") - F.col("priced_units") * F.col("cost")
    return joined.select(
        "product_id",
        "category",
        "name",
        "price",
        "units_sold",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        profit.cast("decimal(38,2)").alias("profit"),
    )


def revenue_by_period(t: Tables, grain: str = "month", by: Sequence[str] = (), with_orders: bool = False) -> DataFrame:
    """Completed revenue per calendar month ('yyyy-MM') or year ('yyyy').

    ``by`` names order columns to group by as well, such as ``shipping_country``;
    ``with_orders`` adds the number of orders.
    """
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    label = month_label if grain == "month" else year_label
    orders = order_revenue(t, "order_date", *by)
    measures = [F.count(F.lit(1)).alias("orders")] if with_orders else []
    measures.append(F.sum("order_value").cast("decimal(38,2)").alias("revenue"))
    return orders.groupBy(label("order_date").alias("period"), *by).agg(*measures)


def customer_cohorts(t: Tables) -> DataFrame:
    """Per customer_id with a completed order (lines or not): first order date and cohort month."""
    firsts = completed_orders(t, "customer_id", "order_date").groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )
    return firsts.withColumn("cohort_month", month_label("first_order_date"))
