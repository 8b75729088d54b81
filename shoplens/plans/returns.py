"""Returns broken down by product category: reasons and time to return.

A return names an order, not a line, so it belongs to every category among
its order's lines (existing products, copies collapsed). Only the lines of
returned orders are read past the semi join, which keeps the join small:
returns are a few percent of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exact import mean, pct
from shoplens.functions.labels import normalised, reason_key, utc_day
from shoplens.operators.joins import join_dimension
from shoplens.plans import facts
from shoplens.tables import Tables


def existing_returns(t: Tables, *cols: str) -> DataFrame:
    """Return records whose order exists, with the order's date."""
    return t.returns.select("order_id", *cols).join(t.orders.select("order_id", "order_date"), "order_id")


def categories_of(t: Tables, orders: DataFrame) -> DataFrame:
    """Distinct (order_id, category) over the lines of the given orders, existing products only."""
    ids = orders.select("order_id").distinct()
    lines = t.order_items.select("order_id", "product_id").join(ids, "order_id", "left_semi")
    lines = join_dimension(lines, t.products.select("product_id", "category"), "product_id")
    return lines.select("order_id", "category").distinct()


def return_reasons_by_category(t: Tables) -> DataFrame:
    """Returned orders per category and normalised reason, with the reason's share of the category."""
    keyed = existing_returns(t, "reason").select("order_id", reason_key("reason").alias("reason_key")).distinct()
    cats = categories_of(t, keyed)
    joined = keyed.join(cats, "order_id")
    per_key = joined.groupBy("category", "reason_key").agg(F.count(F.lit(1)).alias("returned_orders"))
    per_cat = cats.join(keyed.select("order_id").distinct(), "order_id", "left_semi").groupBy("category").agg(
        F.count(F.lit(1)).alias("category_orders")
    )
    out = per_key.join(per_cat, per_key["category"].eqNullSafe(per_cat["category"])).drop(per_cat["category"])
    return out.select(
        "category",
        "reason_key",
        "returned_orders",
        pct(F.col("returned_orders"), F.col("category_orders"), 1).alias("share_pct"),
    ).orderBy(F.col("category").asc_nulls_first(), "reason_key")


def return_lag_by_category(t: Tables) -> DataFrame:
    """Days from order to return per category, with the share filed within 30 days."""
    returns = existing_returns(t, "return_id", "return_date").filter(F.col("return_date").isNotNull())
    lagged = returns.select("return_id", "order_id", F.datediff("return_date", "order_date").alias("lag"))
    joined = lagged.join(categories_of(t, lagged), "order_id")
    per_cat = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("returns"),
        F.sum("lag").alias("lag_sum"),
        F.max("lag").alias("max_lag_days"),
        F.count_if(F.col("lag").between(0, 30)).alias("within_30"),
        F.count_if(F.col("lag") < 0).alias("negative_lags"),
    )
    return per_cat.select(
        "category",
        "returns",
        mean(F.col("lag_sum"), F.col("returns"), 2).alias("avg_lag_days"),
        F.col("max_lag_days").cast("long").alias("max_lag_days"),
        pct(F.col("within_30"), F.col("returns"), 1).alias("within_30_pct"),
        F.col("negative_lags").cast("long").alias("negative_lags"),
    ).orderBy(F.col("category").asc_nulls_first())


def segment_return_rates(t: Tables) -> DataFrame:
    """Share of completed orders with lines that have a return record, per buyer segment.

    Orders are counted per customer before the customer join, so a customer
    holding many orders joins as one row.
    """
    orders = facts.order_revenue(t, "customer_id").select("order_id", "customer_id")
    returned = t.returns.select("order_id").distinct().withColumn("returned", F.lit(1))
    flagged = orders.join(returned, "order_id", "left")
    per_customer = flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("returned").alias("r")
    )
    joined = per_customer.join(t.customers.select("customer_id", "segment"), "customer_id")
    per_segment = joined.groupBy("segment").agg(
        F.sum("n").alias("completed_orders"), F.sum("r").alias("returned_orders")
    )
    return per_segment.select(
        "segment",
        "completed_orders",
        "returned_orders",
        pct(F.col("returned_orders"), F.col("completed_orders"), 2).alias("return_rate_pct"),
    ).orderBy(F.col("return_rate_pct").desc(), F.col("segment").asc_nulls_first())


def returns_by_status_at_return(t: Tables) -> DataFrame:
    """Returns by the status their order had on the day of return, next to the status it has now.

    An as-of join: the event in force is the order's latest one before the end of the return date (UTC), by time and then
    event id; 'none' stands for no event by then and 'undated' for a return without a date. ``order_value`` counts each order once
    per row of the result. Returns of unknown orders don't count.

    Events are first reduced to the last one of each order and day, and returns to one row per order and date. An order with
    very many events or returns therefore meets itself at most once per pair of calendar days.
    """
    orders = t.orders.select("order_id", F.col("status").alias("status_now"))
    asked = t.returns.join(orders, "order_id").groupBy("order_id", "status_now", "return_date").agg(F.count(F.lit(1)).alias("returns"))
    returned = t.returns.select("order_id").distinct()

    event = F.struct("changed_at", "event_id", normalised("status").alias("status"))
    log = t.status_log.join(returned, "order_id", "left_semi")
    last_of_day = log.groupBy("order_id", utc_day("changed_at").alias("day")).agg(F.max(event).alias("event"))
    by_then = last_of_day.withColumnRenamed("order_id", "logged_id")
    found = asked.join(by_then, (F.col("order_id") == F.col("logged_id")) & (F.col("day") <= F.col("return_date")), "left")
    in_force = found.groupBy("order_id", "status_now", "return_date", "returns").agg(F.max("event").alias("event"))
    status = F.when(F.col("return_date").isNull(), "undated").when(F.col("event").isNull(), "none").otherwise(F.col("event.status"))

    lines = t.order_items.select("item_id", "order_id", "quantity", "unit_price").join(returned, "order_id", "left_semi").distinct()
    values = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("value"))
    per_order = in_force.groupBy("order_id", status.alias("status_at_return"), "status_now").agg(F.sum("returns").alias("returns"))
    return per_order.join(values, "order_id", "left").groupBy("status_at_return", "status_now").agg(
        F.sum("returns").alias("returns"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("order_value"),
    )
