"""Approximate answers for very large histories: sketches, sampling and heavy hitters.

Each trades exactness for bounded error where exact work would need a full
shuffle of distinct values: HyperLogLog++ for distinct buyers, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles, and a
repeatable hash sample of orders that is applied to both sides of the
order/line join before it, so the join reads a fraction of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.labels import date_lit, month_label
from shoplens.operators.joins import join_dimension
from shoplens.plans import facts
from shoplens.tables import COMPLETED, Tables

# Relative standard deviation of the distinct-count sketches (HyperLogLog++ with 2^14 registers).
DISTINCT_RSD = 0.01


def approx_distinct_buyers_by_month(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Completed orders per month with an estimate of their distinct buyers."""
    orders = facts.completed_orders(t, "customer_id", "order_date")
    return orders.groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"),
    ).orderBy("month")


DEFAULT_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_ltv_quantiles(
    t: Tables, probabilities: Sequence[float] = DEFAULT_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of buyer lifetime revenue (rank error about 1/accuracy of N)."""
    buyers = facts.customer_lifetime(t).filter(F.col("revenue").isNotNull())
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    values = buyers.agg(F.percentile_approx("revenue", probs, accuracy).alias("q"))
    return values.select(
        F.posexplode("q").alias("i", "ltv")
    ).select(
        F.element_at(probs, F.col("i") + 1).alias("probability"), F.col("ltv").cast("double").alias("ltv")
    ).orderBy("probability")


def approx_top_products(t: Tables, threshold: float = 0.01) -> DataFrame:
    """Products whose completed units reach ``threshold`` of all units, with their unit counts.

    Per-product sums are computed exactly: partial aggregation leaves each task
    one row per product, so the shuffle is bounded by tasks times catalog size
    and the reported counts carry no error. The total is a scalar subquery.
    """
    lines = facts.counted_lines(t).filter(F.col("quantity") > 0)
    units = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = lines.agg(F.sum("quantity")).scalar()
    return units.filter(F.col("units") >= total * F.lit(threshold)).select(
        "product_id", F.col("units").cast("double").alias("est_units")
    ).orderBy(F.col("est_units").desc(), "product_id")


def sample_draw(key: str, seed: int):
    """A repeatable uniform draw in [0, 1) from a key column and a seed, independent of partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sampled_country_revenue(t: Tables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Completed revenue per shipping country estimated from a repeatable sample of orders.

    The same draw on order_id filters orders and lines, so only sampled lines
    reach the join and its shuffle.
    """
    in_sample = sample_draw("order_id", seed) < F.lit(fraction)
    items = t.order_items.select("item_id", "order_id", "quantity", "unit_price").filter(in_sample)
    orders = t.orders.filter((F.col("status") == COMPLETED) & in_sample).select("order_id", "shipping_country")
    lines = items.join(orders, "order_id").dropDuplicates(["order_id", "item_id"])
    per_order = lines.groupBy("order_id", "shipping_country").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("value")
    )
    return per_order.groupBy(F.col("shipping_country").alias("country")).agg(
        F.count(F.lit(1)).alias("sampled_orders"),
        (F.coalesce(F.sum("value"), F.lit(0)).cast("double") / F.lit(fraction)).alias("est_revenue"),
    ).orderBy(F.col("country").asc_nulls_first())


def approx_cohort_retention(
    t: Tables, first: str = "2022-01", last: str = "2022-06", rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Cohort retention with sketch-estimated distinct customers per cohort and month.

    The members of the chosen cohorts, one row each, meet the orders placed
    since the first cohort month. Distinct customers are counted from those
    orders with HyperLogLog++ sketches, which merge on the map side; while the
    members fit a broadcast, no order is shuffled.
    """
    month = month_label("order_date")
    starts = facts.completed_orders(t, "customer_id", "order_date").groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    members = starts.select("customer_id", month.alias("cohort_month")).filter(F.col("cohort_month").between(first, last))
    orders = facts.completed_orders(t, "customer_id", "order_date", where=F.col("order_date") >= date_lit(first + "-01"))
    orders = orders.select("customer_id", month.alias("order_month"))
    active = join_dimension(orders, members, "customer_id").groupBy("cohort_month", "order_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers")
    )
    # every member is active in its own cohort month, so that row holds the cohort size
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "order_month",
        "cohort_size",
        "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"),
    ).orderBy("cohort_month", "order_month")
