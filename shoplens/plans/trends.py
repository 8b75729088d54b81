"""Sales trends by country, category, price realisation, order status and cohort offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import money, pct
from shoplens.functions.labels import month_label
from shoplens.operators.joins import join_dimension
from shoplens.plans import facts
from shoplens.plans.analyses import customer_months, years_filter, yoy_growth
from shoplens.tables import Tables


def country_monthly_revenue(t: Tables) -> DataFrame:
    """Completed revenue and order count per shipping country and calendar month."""
    revenue = facts.revenue_by_period(t, "month", by=["shipping_country"], with_orders=True)
    return revenue.select(F.col("shipping_country").alias("country"), F.col("period").alias("month"), "orders", "revenue")


def category_yoy_growth(t: Tables, base_year: int = 2022, compare_year: int = 2023) -> DataFrame:
    """Completed revenue per category in two years, with absolute and percentage growth.

    Lines are summed per (product, year) before the catalog join.
    """
    years = years_filter(base_year, compare_year)
    lines = facts.counted_lines(t, "order_date", orders_where=years)
    per_product = lines.groupBy("product_id", F.year("order_date").alias("year")).agg(
        F.sum("revenue").alias("value")
    )
    per_cat = join_dimension(per_product, t.products.select("product_id", "category"), "product_id")
    return yoy_growth(per_cat, "category", base_year, compare_year, "value")


def price_realisation_by_category(t: Tables) -> DataFrame:
    """List value, paid value and average discount of completed lines per category."""
    lines = facts.counted_lines(t).filter(F.col("unit_price").isNotNull())
    lines = join_dimension(lines, t.products.select("product_id", "category", "price"), "product_id")
    per_cat = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity") * F.col("price")).alias("list_x"),
        F.sum("revenue").alias("paid_x"),
        F.count_if(F.col("unit_price") < F.col("price")).alias("lines_below_list"),
    )
    return per_cat.select(
        "category",
        "lines",
        money(F.col("list_x")).alias("list_value"),
        money(F.col("paid_x")).alias("paid_value"),
        pct(F.col("list_x") - F.col("paid_x"), F.col("list_x"), 1, num_scale=2, den_scale=2).alias(
            "discount_pct"
        ),
        F.col("lines_below_list").cast("long").alias("lines_below_list"),
    ).orderBy(F.col("category").asc_nulls_first())


def order_status_mix_by_month(t: Tables) -> DataFrame:
    """Orders per calendar month and stored status, with each status's share of the month."""
    counts = t.orders.groupBy(month_label("order_date").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.select(
        "month", "status", "orders", pct(F.col("orders"), month_total, 2).alias("share_pct")
    ).orderBy("month", "status")


def _month_index(label):
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")


def cohort_retention_by_offset(t: Tables, first: str = "2022-01", last: str = "2022-06") -> DataFrame:
    """Cohort retention indexed by months since the first completed order."""
    members = customer_months(t).filter(F.col("cohort_month").between(first, last))
    offset = (_month_index(F.col("order_month")) - _month_index(F.col("cohort_month"))).cast("long")
    active = members.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        pct(F.col("active_customers"), F.col("cohort_size"), 1).alias("retention_pct"),
    ).orderBy("cohort_month", "month_offset")


def category_margin_by_month(t: Tables) -> DataFrame:
    """Revenue, profit and margin of completed sales per category and month, with the change in
    margin since the category's previous month with sales.

    Lines are summed per (product, month) before the catalog join; the lag runs
    per category over its months only.
    """
    lines = facts.counted_lines(t, "order_date")
    per_product = lines.groupBy("product_id", month_label("order_date").alias("month")).agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("quantity"))).alias("priced_units"),
    )
    products = t.products.select("product_id", "category", "cost")
    joined = join_dimension(per_product, products, "product_id")
    per_month = joined.groupBy("category", "month").agg(
        F.sum("revenue").alias("rev_x"),
        F.sum(F.col("revenue") - F.col("priced_units") * F.col("cost")).alias("profit_x"),
    )
    margin = pct(F.col("profit_x"), F.col("rev_x"), 1, num_scale=2, den_scale=2)
    with_margin = per_month.withColumn("margin_pct", margin)
    prev = F.lag("margin_pct").over(Window.partitionBy("category").orderBy("month"))
    return with_margin.select(
        "category",
        "month",
        money(F.col("rev_x")).alias("revenue"),
        money(F.col("profit_x")).alias("profit"),
        "margin_pct",
        prev.alias("prev_margin_pct"),
        F.round(F.col("margin_pct") - prev, 1).alias("margin_change_pts"),
    ).orderBy(F.col("category").asc_nulls_first(), "month")
