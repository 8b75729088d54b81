"""Customer-level analytics: scores, intervals, conversion, lapsed buyers, shares and a 360 view.

Buyers are accounts with counted lines (see :mod:`shoplens.plans.facts`).
Work per customer is pre-aggregated before any join on ``customer_id`` so the
guest-checkout account, which holds a few percent of all orders, joins as a
handful of rows. Global orderings (tiles, positions, running totals) use the
distributed forms in :mod:`shoplens.operators.positions`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.exact import mean, money, pct
from shoplens.functions.labels import date_lit, month_label
from shoplens.operators.positions import global_running_total, global_tiles
from shoplens.plans import facts
from shoplens.sources.commerce import write_partitioned
from shoplens.tables import Tables


def customer_rfm_scores(t: Tables, as_of: str | dt.date = "2024-01-01") -> DataFrame:
    """Score every buyer 1 to 5 on recency, frequency and monetary value by equal-count tiles."""
    buyers = facts.customer_lifetime(t).select(
        "customer_id",
        F.datediff(date_lit(as_of), F.col("last_order_date")).cast("long").alias("recency_days"),
        "order_count",
        "revenue",
    )
    key = F.col("customer_id")
    scored = global_tiles(buyers, [F.col("recency_days").desc(), key], 5, tile="r_score")
    scored = global_tiles(scored, [F.col("order_count").asc(), key], 5, tile="f_score")
    scored = global_tiles(scored, [F.col("revenue").asc_nulls_first(), key], 5, tile="m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        "order_count",
        "revenue",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm"),
    )


def repeat_purchase_intervals(t: Tables) -> DataFrame:
    """Days between consecutive completed orders of the same buyer, summarised per segment.

    Orders are first reduced to distinct (customer, day) with counts; the
    per-customer window then runs over at most one row per calendar day, and
    same-day orders add zero-day intervals.
    """
    days = facts.completed_orders(t, "customer_id", "order_date").groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff(F.col("order_date"), prev))
    per_customer = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("orders"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        # a day with several orders also holds zero-day intervals
        F.max(F.greatest(F.col("gap"), F.when(F.col("n") > 1, F.lit(0)))).alias("max_gap"),
    ).filter(F.col("orders") >= 2)
    joined = per_customer.join(t.customers.select("customer_id", "segment"), "customer_id")
    per_segment = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("repeat_buyers"),
        F.sum(F.col("orders") - 1).alias("intervals"),
        F.sum(F.datediff("last", "first")).alias("total_days"),
        F.max("max_gap").alias("max_days"),
    )
    return per_segment.select(
        "segment",
        "repeat_buyers",
        F.col("intervals").cast("long").alias("intervals"),
        mean(F.col("total_days"), F.col("intervals"), 2).alias("avg_days"),
        F.col("max_days").cast("long").alias("max_days"),
    ).orderBy(F.col("segment").asc_nulls_first())


def signup_conversion_by_month(t: Tables) -> DataFrame:
    """Per signup month: accounts, converted accounts, and mean days from signup to first order."""
    firsts = facts.customer_cohorts(t).select("customer_id", "first_order_date")
    accounts = t.customers.filter(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    joined = accounts.join(firsts, "customer_id", "left")
    per_month = joined.groupBy(month_label("signup_date").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("first_order_date").alias("converted"),
        F.sum(F.datediff("first_order_date", "signup_date")).alias("days"),
    )
    return per_month.select(
        "signup_month",
        "accounts",
        "converted",
        pct(F.col("converted"), F.col("accounts"), 1).alias("conversion_pct"),
        mean(F.col("days"), F.col("converted"), 1).alias("avg_days_to_first_order"),
    ).orderBy("signup_month")


def cross_border_orders(t: Tables) -> DataFrame:
    """Per home country: completed orders, those shipped abroad or to an unknown place, and the share."""
    per_buyer = facts.completed_orders(t, "customer_id", "shipping_country").groupBy(
        "customer_id", "shipping_country"
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = per_buyer.join(t.customers.select("customer_id", F.col("country").alias("home")), "customer_id")
    cross = F.col("shipping_country").isNotNull() & F.col("home").isNotNull() & (
        F.col("shipping_country") != F.col("home")
    )
    per_home = joined.groupBy(F.col("home").alias("home_country")).agg(
        F.sum("n").alias("completed_orders"),
        F.sum(F.when(cross, F.col("n")).otherwise(0)).alias("cross_border_orders"),
        F.sum(F.when(F.col("shipping_country").isNull(), F.col("n")).otherwise(0)).alias("unknown_destination"),
    )
    return per_home.select(
        "home_country",
        "completed_orders",
        "cross_border_orders",
        "unknown_destination",
        pct(F.col("cross_border_orders"), F.col("completed_orders"), 1).alias("cross_border_pct"),
    ).orderBy(F.col("home_country").asc_nulls_first())


def lapsed_buyers(t: Tables, as_of: str | dt.date = "2024-01-01", days: int = 180) -> DataFrame:
    """Buyers whose last completed order lies more than ``days`` days before ``as_of``."""
    profile = t.customers.select("customer_id", "name", "email", "segment")
    since = F.datediff(date_lit(as_of), F.col("last_order_date")).cast("long")
    lapsed = facts.buyer_totals(t).withColumn("days_since", since).filter(F.col("days_since") > days)
    return lapsed.join(profile, "customer_id").select(
        "customer_id", "name", "email", "segment", "last_order_date", "days_since", "revenue"
    )


def top_customers_per_country(t: Tables, n: int = 5) -> DataFrame:
    """Top n buyers by completed revenue within each home country, with their share of the country.

    The rank filter lets Spark keep only n rows per country in each task
    before the shuffle (window group limit), so a large country is never
    sorted whole in one task.
    """
    buyers = facts.customer_lifetime(t).select(
        "customer_id", "name", "country", F.round("revenue", 2).alias("revenue")
    )
    order = Window.partitionBy("country").orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id"))
    top = buyers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    totals = buyers.groupBy("country").agg(F.sum("revenue").alias("country_revenue"))
    joined = top.join(totals, top["country"].eqNullSafe(totals["country"])).drop(totals["country"])
    return joined.select(
        "country",
        F.col("rank").cast("long").alias("rank"),
        "customer_id",
        "name",
        money(F.col("revenue")).alias("revenue"),
        pct(F.col("revenue"), F.col("country_revenue"), 1, num_scale=2, den_scale=2).alias("pct_of_country"),
    ).orderBy(F.col("country").asc_nulls_first(), "rank")


def customer_ltv_quartile(t: Tables, tiles: int = 4) -> DataFrame:
    """Every buyer's global equal-count lifetime-revenue tile (NTILE semantics, distributed)."""
    buyers = facts.customer_lifetime(t).select("customer_id", F.col("revenue").alias("lifetime_revenue"))
    return global_tiles(
        buyers,
        [F.col("lifetime_revenue").asc_nulls_first(), F.col("customer_id")],
        tiles,
        tile="ltv_tile",
    )


def customer_360(t: Tables) -> DataFrame:
    """One wide row per account: profile, completed activity, returns, cohort and buyer type."""
    activity = facts.buyer_totals(t).withColumnRenamed("order_count", "completed_orders")
    returned = (
        t.returns.select("order_id")
        .distinct()
        .join(t.orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("returned_orders"))
    )
    cohorts = facts.customer_cohorts(t).select("customer_id", "cohort_month")
    wide = (
        t.customers.join(activity, "customer_id", "left")
        .join(returned, "customer_id", "left")
        .join(cohorts, "customer_id", "left")
    )
    buyer_type = F.when(F.col("completed_orders") == 1, "one-time").when(F.col("completed_orders") > 1, "repeat")
    return wide.select(
        "customer_id",
        "name",
        "email",
        "country",
        "segment",
        "signup_date",
        F.coalesce(F.col("completed_orders"), F.lit(0)).cast("long").alias("completed_orders"),
        F.when(F.col("completed_orders").isNull(), F.lit(0).cast("decimal(38,2)"))
        .otherwise(F.col("revenue"))
        .cast("decimal(38,2)")
        .alias("revenue"),
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("returned_orders"), F.lit(0)).cast("long").alias("returned_orders"),
        "cohort_month",
        buyer_type.alias("buyer_type"),
    )


def revenue_pareto_cutoff(t: Tables, share: float = 80) -> DataFrame:
    """Smallest number of top buyers whose revenue reaches ``share`` percent of all buyers' revenue.

    Buyers are ranked by cent-rounded revenue (descending, ties by id) and a
    running total is formed in that order without a single-task window.
    """
    buyers = facts.customer_lifetime(t).select("customer_id", F.round("revenue", 2).alias("total_revenue"))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_id")]
    ranked = global_running_total(buyers, order, "total_revenue", position="k", running="cum")
    total = F.col("grand")
    target_met = F.col("cum") * F.lit(100) >= total * F.lit(share).cast("decimal(10,4)")
    summary = ranked.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.first("grand", ignorenulls=True).alias("grand"),
        F.min(F.when(target_met, F.col("k"))).alias("top_customers"),
    )
    return summary.select(
        "buyers",
        money(F.col("grand")).alias("total_revenue"),
        F.col("top_customers").cast("long").alias("top_customers"),
        pct(F.col("top_customers"), F.col("buyers"), 2).alias("top_share_pct"),
    )


def customer_360_partitioned_export(t: Tables, folder: str) -> DataFrame:
    """Write the customer 360 view partitioned by home country and signup year for CRM loads.

    Rewriting replaces only the (country, year) partitions present in this
    run. Returns customers stored per partition (country, signup_year).
    """
    view = customer_360(t).withColumn("signup_year", F.year("signup_date"))
    return write_partitioned(view, folder, ["country", "signup_year"]).withColumnRenamed("rows", "customers")
