"""The ten business analyses of the shop, as parameterised DataFrame functions.

Each takes a :class:`~shoplens.tables.Tables` bundle and returns a lazy,
sorted DataFrame. Money is summed as exact decimals; percentages and means are
rounded half away from zero from their exact value
(:mod:`shoplens.functions.exact`) and returned as doubles.

Windows run either over a few rows per category, month or segment, or are
replaced by distributed forms: global tiles in
:mod:`shoplens.operators.positions` and a top-n that keeps only n rows before
its running total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import mean, money, pct
from shoplens.functions.labels import month_label
from shoplens.operators.joins import join_dimension, join_large, row_count
from shoplens.operators.positions import global_tiles
from shoplens.plans import facts
from shoplens.tables import COMPLETED, Tables


def category_profitability(t: Tables) -> DataFrame:
    """Revenue, cost, profit and margin of completed sales per category, ranked by revenue and profit.

    ``units_sold`` counts lines, not quantity. Sales are summed per product
    first, so the catalog join and the category grouping see one row per product.
    """
    products = t.products.select("product_id", "category", "cost")
    per_product = join_dimension(facts.product_sales(t), products, "product_id")
    cost = F.col("units_sold") * F.col("cost")
    profit = F.col("revenue") - F.col("priced_units") * F.col("cost")
    per_cat = per_product.groupBy("category").agg(
        F.sum("lines").alias("units_sold"),
        F.sum("revenue").alias("gross_revenue_x"),
        F.sum(cost).alias("total_cost_x"),
        F.sum(profit).alias("gross_profit_x"),
    )
    # a handful of categories: unpartitioned windows are fine here
    by_rev = Window.orderBy(F.col("gross_revenue_x").desc_nulls_last())
    by_profit = Window.orderBy(F.col("gross_profit_x").desc_nulls_last())
    return per_cat.select(
        "category",
        "units_sold",
        money(F.col("gross_revenue_x")).alias("gross_revenue"),
        money(F.col("total_cost_x")).alias("total_cost"),
        money(F.col("gross_profit_x")).alias("gross_profit"),
        pct(F.col("gross_profit_x"), F.col("gross_revenue_x"), 1, num_scale=2, den_scale=2).alias(
            "margin_pct"
        ),
        F.rank().over(by_rev).cast("long").alias("revenue_rank"),
        F.rank().over(by_profit).cast("long").alias("profit_rank"),
        "gross_revenue_x",
    ).orderBy(F.col("gross_revenue_x").desc_nulls_last(), "category").drop("gross_revenue_x")


def monthly_revenue_trend(t: Tables) -> DataFrame:
    """Completed revenue per month, the previous month that has sales, and the growth between them."""
    months = facts.revenue_by_period(t, "month").withColumnRenamed("period", "month")
    prev = F.lag("revenue").over(Window.orderBy("month"))  # one row per month with sales
    with_prev = months.withColumn("prev_x", prev)
    growth = pct(F.col("revenue") - F.col("prev_x"), F.col("prev_x"), 1, num_scale=2, den_scale=2)
    return with_prev.select(
        "month",
        money(F.col("revenue")).alias("revenue"),
        money(F.col("prev_x")).alias("prev_month_revenue"),
        growth.alias("mom_growth_pct"),
    ).orderBy("month")


def ltv_quartiles_by_segment(t: Tables, tiles: int = 4) -> DataFrame:
    """Lifetime-value statistics per segment and global lifetime-value tile of buyers.

    Tiles are cut over all buyers together (revenue ascending, nulls first,
    ties by customer_id) with the distributed NTILE of
    :func:`~shoplens.operators.positions.global_tiles`.
    """
    buyers = facts.customer_lifetime(t).select("customer_id", "segment", "revenue", "order_count")
    tiled = global_tiles(
        buyers, [F.col("revenue").asc_nulls_first(), F.col("customer_id")], tiles, tile="ltv_quartile"
    )
    per_group = tiled.groupBy("segment", "ltv_quartile").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("revenue").alias("rev_sum"),
        F.count("revenue").alias("rev_n"),
        F.min("revenue").alias("rev_min"),
        F.max("revenue").alias("rev_max"),
        F.sum("order_count").alias("orders_sum"),
    )
    return per_group.select(
        "segment",
        "ltv_quartile",
        "customer_count",
        mean(F.col("rev_sum"), F.col("rev_n"), 2, scale=2).alias("avg_ltv"),
        money(F.col("rev_min")).alias("min_ltv"),
        money(F.col("rev_max")).alias("max_ltv"),
        mean(F.col("orders_sum"), F.col("customer_count"), 1).alias("avg_orders"),
    ).orderBy(F.col("segment").asc_nulls_first(), "ltv_quartile")


def buyer_revenue(t: Tables) -> DataFrame:
    """Buyers with total_revenue rounded to cents, as ranked by the share analyses."""
    return facts.customer_lifetime(t).withColumn("total_revenue", F.round("revenue", 2))


def top_customers_share(t: Tables, n: int = 20) -> DataFrame:
    """Top n buyers by completed revenue, each one's share and the cumulative share of all revenue.

    Only n rows survive the top-n (each task keeps its own n best, then they
    merge), so the ranking windows run on n rows. The grand total over all
    buyers is a scalar subquery.
    """
    buyers = buyer_revenue(t)
    grand = buyers.agg(F.sum("total_revenue")).scalar()
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_id")]
    top = buyers.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    running = F.sum("total_revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = top.select(
        F.row_number().over(w).cast("long").alias("rank"),
        "name",
        "segment",
        "country",
        "total_revenue",
        running.alias("running"),
        grand.alias("grand"),
    )
    return ranked.select(
        "rank",
        "name",
        "segment",
        "country",
        money(F.col("total_revenue")).alias("total_revenue"),
        pct(F.col("total_revenue"), F.col("grand"), 1, num_scale=2, den_scale=2).alias("pct_of_total"),
        pct(F.col("running"), F.col("grand"), 1, num_scale=2, den_scale=2).alias("cumulative_pct"),
    ).orderBy("rank")


def order_categories(t: Tables) -> DataFrame:
    """Distinct (order_id, category) of existing orders in any status, with ``completed`` flag.

    Lines must name an existing order and product. Copies of a line collapse in
    the distinct, which groups on the join's order_id partitioning.
    """
    items = t.order_items.select("order_id", "product_id")
    orders = t.orders.select("order_id", (F.col("status") == COMPLETED).alias("completed"))
    lines = join_large(items, orders.hint("merge"), "order_id", rows=row_count(t.order_items))  # the distinct below reuses this partitioning
    lines = join_dimension(lines, t.products.select("product_id", "category"), "product_id")
    return lines.select("order_id", "category", "completed").distinct()


def category_return_rates(t: Tables) -> DataFrame:
    """Share of completed orders per category that have a return record, ranked by rate.

    Returns count on orders in any status, so the rate may pass 100.
    """
    returned = t.returns.select("order_id").distinct().withColumn("returned", F.lit(True))
    flagged = order_categories(t).join(returned, "order_id", "left")
    per_cat = flagged.groupBy("category").agg(
        F.count_if(F.col("completed")).alias("completed_orders"),
        F.count_if(F.col("returned").isNotNull()).alias("returned_orders"),
    ).filter(F.col("completed_orders") > 0)
    rate = F.col("returned_orders").cast("double") / F.col("completed_orders")
    out = per_cat.select(
        "category",
        "completed_orders",
        "returned_orders",
        pct(F.col("returned_orders"), F.col("completed_orders"), 2).alias("return_rate_pct"),
        F.rank().over(Window.orderBy(rate.desc())).cast("long").alias("return_rank"),
    )
    return out.orderBy(F.col("return_rate_pct").desc(), "return_rank", "category")


def _year_range(first: int, last: int):
    return (F.col("order_date") >= F.lit(dt.date(first, 1, 1))) & (
        F.col("order_date") < F.lit(dt.date(last + 1, 1, 1))
    )


def yoy_growth(per_key: DataFrame, key: str, base_year: int, compare_year: int, value: str) -> DataFrame:
    """Pivot ``value`` of two years per key (rows carry a ``year`` column) and add the growth.

    Keys without positive base-year revenue are dropped; a missing year counts as 0.
    """
    year = F.col("year")
    pivot = per_key.groupBy(key).agg(
        F.coalesce(F.sum(F.when(year == base_year, F.col(value))), F.lit(0)).alias("base"),
        F.coalesce(F.sum(F.when(year == compare_year, F.col(value))), F.lit(0)).alias("cmp"),
    ).filter(F.col("base") > 0)
    growth = F.col("cmp") - F.col("base")
    return pivot.select(
        key,
        money(F.col("base")).alias("rev_%d" % base_year),
        money(F.col("cmp")).alias("rev_%d" % compare_year),
        money(growth).alias("abs_growth"),
        pct(growth, F.col("base"), 1, num_scale=2, den_scale=2).alias("yoy_growth_pct"),
    ).orderBy(F.col("yoy_growth_pct").desc(), F.col(key).asc_nulls_first())


def years_filter(*years: int):
    """Orders dated in any of the given calendar years, as date ranges the scan can prune on."""
    cond = None
    for y in years:
        part = _year_range(y, y)
        cond = part if cond is None else cond | part
    return cond


def country_yoy_growth(t: Tables, base_year: int = 2022, compare_year: int = 2023) -> DataFrame:
    """Completed revenue per shipping country in two years, with absolute and percentage growth."""
    years = years_filter(base_year, compare_year)
    orders = facts.order_revenue(t, "order_date", "shipping_country", orders_where=years)
    per_year = orders.groupBy(F.col("shipping_country").alias("country"), F.year("order_date").alias("year")).agg(
        F.sum("order_value").alias("value")
    )
    return yoy_growth(per_year, "country", base_year, compare_year, "value")


def repeat_buyer_share(t: Tables) -> DataFrame:
    """Revenue split between one-time and repeat buyers within each customer segment."""
    buyers = facts.customer_lifetime(t).withColumn(
        "buyer_type", F.when(F.col("order_count") == 1, "one-time").otherwise("repeat")
    )
    per_type = buyers.groupBy("segment", "buyer_type").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("revenue").alias("rev_sum"),
        F.count("revenue").alias("rev_n"),
    )
    segment_total = F.sum("rev_sum").over(Window.partitionBy("segment"))
    return per_type.select(
        "segment",
        "buyer_type",
        "customer_count",
        money(F.col("rev_sum")).alias("total_revenue"),
        mean(F.col("rev_sum"), F.col("rev_n"), 2, scale=2).alias("avg_revenue_per_customer"),
        pct(F.col("rev_sum"), segment_total, 1, num_scale=2, den_scale=2).alias("pct_of_segment_revenue"),
    ).orderBy(F.col("segment").asc_nulls_first(), "buyer_type")


def basket_size(t: Tables, min_orders: int = 5) -> DataFrame:
    """Average lines, units and value per completed order by shipping country and buyer segment.

    Orders are summed per (customer, shipping country) before the customer join,
    so an account holding a large share of all orders joins as a few rows.
    """
    orders = facts.order_revenue(t, "customer_id", "shipping_country")
    per_buyer = orders.groupBy("customer_id", "shipping_country").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("line_items").alias("lines"),
        F.sum("total_units").alias("units"),
        F.sum("order_value").alias("value"),
        F.count("order_value").alias("value_n"),
        F.max("order_value").alias("value_max"),
    )
    joined = per_buyer.join(t.customers.select("customer_id", "segment"), "customer_id")
    groups = joined.groupBy(F.col("shipping_country").alias("country"), "segment").agg(
        F.sum("n").alias("order_count"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("value").alias("value"),
        F.sum("value_n").alias("value_n"),
        F.max("value_max").alias("value_max"),
    ).filter(F.col("order_count") >= min_orders)
    avg_value = mean(F.col("value"), F.col("value_n"), 2, scale=2)
    return groups.select(
        "country",
        "segment",
        "order_count",
        mean(F.col("lines"), F.col("order_count"), 2).alias("avg_line_items"),
        mean(F.col("units"), F.col("order_count"), 2).alias("avg_units"),
        avg_value.alias("avg_order_value"),
        money(F.col("value_max")).alias("max_order_value"),
    ).orderBy(
        F.col("avg_order_value").desc_nulls_last(),
        F.col("country").asc_nulls_first(),
        F.col("segment").asc_nulls_first(),
    )


def customer_months(t: Tables) -> DataFrame:
    """Distinct (customer_id, order_month) of completed orders with each customer's cohort_month.

    Each customer's set of active months is gathered in one aggregation that
    combines on the map side; a set holds at most one entry per calendar month
    of the data, so even a customer with a very large share of orders yields a
    small row, and the whole step takes a single shuffle.
    """
    orders = facts.completed_orders(t, "customer_id", "order_date")
    per_customer = orders.groupBy("customer_id").agg(
        F.collect_set(month_label("order_date")).alias("months")
    )
    return per_customer.select(
        "customer_id",
        F.explode("months").alias("order_month"),
        F.array_min("months").alias("cohort_month"),
    )


def cohort_retention(t: Tables, first: str = "2022-01", last: str = "2022-06") -> DataFrame:
    """Share of each first-purchase monthly cohort active in each later calendar month."""
    members = customer_months(t).filter(F.col("cohort_month").between(first, last))
    active = members.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # every member is active in its own cohort month, so that row holds the cohort size
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "cohort_size",
        "order_month",
        "active_customers",
        pct(F.col("active_customers"), F.col("cohort_size"), 1).alias("retention_pct"),
    ).orderBy("cohort_month", "order_month")


def top_products_per_category(t: Tables, n: int = 3) -> DataFrame:
    """Best-selling products by completed revenue within each category, keeping ties."""
    perf = facts.product_performance(t)
    rank = F.dense_rank().over(
        Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last())
    )
    ranked = perf.withColumn("rank_in_category", rank.cast("long")).filter(F.col("rank_in_category") <= n)
    return ranked.select(
        "category",
        "rank_in_category",
        F.col("name").alias("product_name"),
        F.col("price").cast("double").alias("price"),
        "units_sold",
        money(F.col("revenue")).alias("total_revenue"),
        money(F.col("profit")).alias("total_profit"),
        pct(F.col("profit"), F.col("revenue"), 1, num_scale=2, den_scale=2).alias("margin_pct"),
        "product_id",
    ).orderBy(F.col("category").asc_nulls_first(), "rank_in_category", "product_id")


ANALYSES = {
    "category_profitability": category_profitability,
    "monthly_revenue_trend": monthly_revenue_trend,
    "ltv_quartiles_by_segment": ltv_quartiles_by_segment,
    "top_customers_share": top_customers_share,
    "category_return_rates": category_return_rates,
    "country_yoy_growth": country_yoy_growth,
    "repeat_buyer_share": repeat_buyer_share,
    "basket_size": basket_size,
    "cohort_retention": cohort_retention,
    "top_products_per_category": top_products_per_category,
}
