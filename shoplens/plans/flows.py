"""How revenue and orders move: from gross to net, between years, between orders and from day to day.

Each query first sums lines to one row per order on the ``order_id``
partitioning of its join, so later steps shuffle orders or less, never lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import mean, pct
from shoplens.functions.labels import month_label, utc_day
from shoplens.operators.joins import join_large, row_count
from shoplens.operators.positions import global_positions
from shoplens.plans.facts import LINE_COLUMNS, counted_lines, order_revenue, with_products
from shoplens.plans.status import events, latest_status
from shoplens.tables import COMPLETED, Tables

MONEY = "decimal(38,2)"


def _sum_where(condition: Column, amount: str) -> Column:
    """Exact sum of ``amount`` over the rows that meet ``condition``; 0 when nothing is known."""
    return F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0)).cast(MONEY)


def _order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``orders`` that have lines, with ``value``: the exact sum over their lines, taken once per item_id."""
    lines = join_large(items.select(*LINE_COLUMNS), orders.hint("merge"), "order_id", rows=row_count(items)).distinct()
    return lines.groupBy(*orders.columns).agg(F.sum(F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("value"))


def gross_to_net_revenue(t: Tables) -> DataFrame:
    """Per order month: value ordered, its split by order status, the part returned and what is left.

    A return names an order, so the whole completed order counts as returned, once.
    """
    orders = _order_values(t.orders.select("order_id", "order_date", "status"), t.order_items)
    returned = t.returns.select("order_id").distinct().withColumn("returned", F.lit(True))
    orders = orders.join(returned, "order_id", "left")
    status, completed = F.col("status"), F.col("status") == COMPLETED
    months = orders.groupBy(month_label("order_date").alias("month")).agg(
        _sum_where(F.lit(True), "value").alias("ordered_value"),
        _sum_where(status == "cancelled", "value").alias("cancelled_value"),
        _sum_where(status == "processing", "value").alias("processing_value"),
        _sum_where(~F.coalesce(status.isin("cancelled", "processing", COMPLETED), F.lit(False)), "value").alias("other_value"),
        _sum_where(completed, "value").alias("completed_value"),
        _sum_where(completed & F.col("returned"), "value").alias("returned_value"),
    )
    return months.withColumn("net_revenue", (F.col("completed_value") - F.col("returned_value")).cast(MONEY))


def restate_revenue(t: Tables) -> DataFrame:
    """Completed revenue per month as reported and as the latest status events restate it."""
    latest = latest_status(events(t), with_events=False).select("order_id", F.col("status").alias("logged"))
    orders = t.orders.select("order_id", "order_date", "status").join(latest, "order_id", "left").select(
        "order_id",
        "order_date",
        F.col("status").eqNullSafe(COMPLETED).alias("reported"),
        F.coalesce("logged", "status").eqNullSafe(COMPLETED).alias("restated"),
    )
    orders = _order_values(orders.filter("reported OR restated"), t.order_items)
    months = orders.groupBy(month_label("order_date").alias("month")).agg(
        _sum_where(F.col("reported"), "value").alias("reported_revenue"),
        _sum_where(F.col("restated"), "value").alias("restated_revenue"),
        F.count_if(~F.col("reported")).alias("orders_added"),
        F.count_if(~F.col("restated")).alias("orders_removed"),
    )
    change = (F.col("restated_revenue") - F.col("reported_revenue")).cast(MONEY).alias("change")
    return months.select("month", "reported_revenue", "restated_revenue", change, "orders_added", "orders_removed")


def order_backlog_by_day(t: Tables) -> DataFrame:
    """Per UTC day of the status log: orders that became open, ceased to be, and are open at its end.

    An order is open while its latest event says 'processing'. Events are first
    reduced to the last one of each order and day; days without any are included.
    """
    last = F.max(F.struct("changed_at", "event_id", "status")).alias("last")
    days = events(t).groupBy("order_id", utc_day("changed_at").alias("day")).agg(last)
    days = days.withColumn("open", F.col("last.status") == "processing")
    was_open = F.lag("open", 1, False).over(Window.partitionBy("order_id").orderBy("day"))
    moves = days.withColumn("was_open", was_open).groupBy("day").agg(
        F.count_if(F.col("open") & ~F.col("was_open")).alias("opened"),
        F.count_if(~F.col("open") & F.col("was_open")).alias("closed"),
    )
    span = t.status_log.agg(F.min(utc_day("changed_at")).alias("first"), F.max(utc_day("changed_at")).alias("final"))
    calendar = span.filter("first IS NOT NULL").select(F.explode(F.sequence("first", "final")).alias("day"))
    filled = calendar.join(moves, "day", "left").fillna(0, ["opened", "closed"])
    # one row per calendar day: a window over all of them stays small
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("day", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_orders"))


def revenue_bridge(t: Tables, base_year: int = 2022, compare_year: int = 2023) -> DataFrame:
    """Revenue change between two years per customer segment, by how buyers moved.

    ``movement`` is 'lost', 'grown', 'shrunk' or 'flat' for buyers of the base
    year, and 'returning' or 'new' for other buyers of the compared year.
    """
    if base_year >= compare_year:
        raise ValueError("base_year must come before compare_year")
    until = F.col("order_date") < F.lit(dt.date(compare_year + 1, 1, 1))
    orders = order_revenue(t, "customer_id", "order_date", orders_where=until)
    year = F.year("order_date")
    buyers = orders.groupBy("customer_id").agg(
        F.max(year == base_year).alias("in_base"),
        F.max(year == compare_year).alias("in_compare"),
        F.max(year < compare_year).alias("before"),
        _sum_where(year == base_year, "order_value").alias("base"),
        _sum_where(year == compare_year, "order_value").alias("compare"),
    ).filter("in_base OR in_compare")
    movement = (
        F.when(~F.col("in_compare"), "lost")
        .when(~F.col("in_base"), F.when(F.col("before"), "returning").otherwise("new"))
        .when(F.col("compare") > F.col("base"), "grown")
        .when(F.col("compare") < F.col("base"), "shrunk")
        .otherwise("flat")
    )
    return buyers.join(t.customers.select("customer_id", "segment"), "customer_id").groupBy(
        "segment", movement.alias("movement")
    ).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("base").cast(MONEY).alias("base_revenue"),
        F.sum("compare").cast(MONEY).alias("compare_revenue"),
        F.sum(F.col("compare") - F.col("base")).cast(MONEY).alias("change"),
    )


def next_order_categories(t: Tables) -> DataFrame:
    """How often, and how soon, an order with one category is followed by one with another.

    Orders are numbered by customer and date over the whole table, and each is
    joined to the next number: a customer with very many orders is spread over
    many tasks, where a window per customer would hold them in one.
    """
    lines = with_products(counted_lines(t, "customer_id", "order_date"), t, "category")
    orders = lines.groupBy("order_id", "customer_id", "order_date").agg(F.collect_set("category").alias("categories"))
    placed = global_positions(orders, [F.col("customer_id"), F.col("order_date"), F.col("order_id")])
    following = placed.select(
        (F.col("position") - 1).alias("position"),
        F.col("customer_id").alias("next_customer"),
        F.col("order_date").alias("next_date"),
        F.col("categories").alias("next_categories"),
    )
    steps = placed.join(following, "position").filter("customer_id = next_customer")
    steps = steps.select(
        F.explode("categories").alias("from_category"),
        F.datediff("next_date", "order_date").cast("long").alias("days"),
        # the step itself counts once under a null category, next to one row per category it leads to
        F.explode(F.concat(F.array(F.lit(None).cast("string")), "next_categories")).alias("to_category"),
    )
    pairs = steps.groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("steps"), F.sum("days").alias("days"))
    all_steps = F.max(F.when(F.col("to_category").isNull(), F.col("steps"))).over(Window.partitionBy("from_category"))
    return pairs.withColumn("all_steps", all_steps).filter("to_category IS NOT NULL").select(
        "from_category",
        "to_category",
        "steps",
        pct(F.col("steps"), F.col("all_steps"), 1).alias("share_pct"),
        mean(F.col("days"), F.col("steps"), 1).alias("avg_days"),
    )


def revenue_cube(t: Tables, grain: str = "month") -> DataFrame:
    """Completed orders and revenue for every subset of period, country, segment and category.

    ``level`` names the subset. Orders are counted exactly without a distinct
    count: one row per order and category is kept, and one of an order's rows
    stands for the order wherever categories are added up.
    """
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    period = F.date_format("order_date", "yyyy-MM" if grain == "month" else "yyyy").alias("period")
    lines = with_products(counted_lines(t, "customer_id", "order_date", "shipping_country"), t, "category", how="left")
    parts = lines.groupBy("order_id", "customer_id", "order_date", "shipping_country", "category").agg(F.sum("revenue").alias("revenue"))
    nth = F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
    cells = parts.withColumn("nth", nth).groupBy("customer_id", period, F.col("shipping_country").alias("country"), "category").agg(
        F.count(F.lit(1)).alias("with_category"), F.count_if(F.col("nth") == 1).alias("whole"), F.sum("revenue").alias("revenue")
    )
    cells = cells.join(t.customers.select("customer_id", "segment"), "customer_id", "left")
    dimensions = ["period", "country", "segment", "category"]
    cells = cells.groupBy(*dimensions).agg(*[F.sum(c).alias(c) for c in ("with_category", "whole", "revenue")])
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dimensions])
    orders = F.when(F.grouping("category") == 0, F.sum("with_category")).otherwise(F.sum("whole"))
    cube = cells.cube(*dimensions).agg(level.alias("level"), orders.alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"))
    # without any sale there is no grand total either
    return cube.filter("orders IS NOT NULL").select("level", *dimensions, "orders", "revenue")
