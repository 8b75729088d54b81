"""How long buyers wait before they buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.plans.facts import completed_orders
from shoplens.tables import Tables


def repeat_purchase_survival(t: Tables, as_of: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Share of buyers still waiting for their second order, by days since the first, per segment.

    A Kaplan-Meier curve: buyers with one order count as waiting until ``as_of`` and then
    leave unobserved, so recent buyers don't make the shop look worse than it is. Completed orders of existing
    customers up to ``as_of`` count; two on one day are a wait of 0 days. One row per segment and
    number of days after which someone reordered: ``at_risk`` buyers had waited that long,
    ``reordered`` of them bought then, and ``waiting_share`` is the share still waiting after that day.

    Orders are counted per customer and day first, so a customer holds one entry per calendar day at most; the
    curve itself is made from one row per segment and day.
    """
    orders = completed_orders(t, "customer_id", "order_date", where=F.col("order_date") <= F.lit(as_of))
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("orders"))
    first_two = F.slice(F.sort_array(F.collect_list(F.struct("order_date", "orders"))), 1, 2)
    buyers = days.groupBy("customer_id").agg(first_two.alias("days")).join(t.customers.select("customer_id", "segment"), "customer_id")

    first, second = F.get("days", F.lit(0)), F.get("days", F.lit(1))
    wait = F.when(first.orders > 1, 0).otherwise(F.datediff(second.order_date, first.order_date))
    spans = buyers.select("segment", wait.alias("wait"), F.datediff(F.lit(as_of), first.order_date).alias("observed"))
    ends = spans.groupBy("segment", F.coalesce("wait", "observed").cast("long").alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("wait").alias("reordered")
    )
    per_segment = Window.partitionBy("segment")
    from_here_on = per_segment.orderBy(F.col("day").desc())
    curve = ends.withColumn("at_risk", F.sum("leaving").over(from_here_on)).filter("reordered > 0")
    stay = 1 - F.col("reordered") / F.col("at_risk")
    return curve.select(
        "segment", "day", "at_risk", "reordered", F.product(stay).over(per_segment.orderBy("day")).alias("waiting_share")
    )
