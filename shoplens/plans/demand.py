"""What will sell: units per product in the coming months, and products to suggest to each buyer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.labels import date_lit, month_label
from shoplens.operators.joins import join_dimension
from shoplens.operators.positions import global_positions
from shoplens.plans.facts import counted_lines
from shoplens.sources.storage import reliable_checkpoint
from shoplens.tables import Tables


def _expected_levels(lines: list[int], months: int) -> list[float]:
    """Order lines of the coming months, from those of 15 past months, latest first.

    Each is the same month of last year times the growth of the last three
    months over a year; without a year of sales, the mean of the last three.
    """
    recent, year_ago = sum(lines[:3]), sum(lines[12:15])
    same_month = [lines[11 - i % 12] for i in range(months)]
    return [n * recent / year_ago if n and year_ago else recent / 3 for n in same_month]


def forecast_product_demand(t: Tables, cutoff: str | dt.date = "2023-10-01", months: int = 3) -> DataFrame:
    """Units of each product expected per month, for ``months`` months from ``cutoff`` on.

    The shop's growth and season set how many order lines a month will have;
    the product takes its usual units per line of the shop: the median of the
    last twelve months, so that one bulk order does not raise it. ``cutoff`` is
    the first day of a month; later orders are not read.
    """
    first = date_lit(cutoff)
    lines = counted_lines(t, "order_date", orders_where=F.col("order_date") < first)
    lines = join_dimension(lines, t.products.select("product_id"), "product_id")
    # 1 for the month before the cutoff, 2 for the one before that
    back = F.months_between(first, F.trunc("order_date", "month")).cast("int").alias("back")
    sold = lines.groupBy("product_id", back).agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    sold = reliable_checkpoint(sold)
    total = sold.agg(*[F.coalesce(F.sum(F.when(F.col("back") == i, F.col("lines"))), F.lit(0)) for i in range(1, 16)])
    past = list(total.first())

    shares = [F.coalesce(F.sum(F.when(F.col("back") == i + 1, F.col("units"))), F.lit(0)) / F.lit(max(1, past[i])) for i in range(12)]
    usual = sold.groupBy("product_id").agg(F.sort_array(F.array(*shares)).alias("shares"))
    median = F.greatest((F.col("shares")[5] + F.col("shares")[6]) / 2, F.lit(0.0))
    coming = [
        F.struct(month_label(F.add_months(first, i)).alias("month"), (median * F.lit(float(level))).alias("expected_units"))
        for i, level in enumerate(_expected_levels(past, months))
    ]
    return usual.select("product_id", F.inline(F.array(*coming)))


def recommend_products(t: Tables, as_of: str | dt.date = "2023-07-01", n: int = 10) -> DataFrame:
    """For every buyer the ``n`` products with most buyers among those it has not bought yet.

    Only orders before ``as_of`` are read. Products are numbered by their
    buyers; a buyer who owns k products finds its suggestions among the first
    n + k numbers, so no buyer is compared with the whole catalog.
    """
    lines = counted_lines(t, "customer_id", orders_where=F.col("order_date") < date_lit(as_of))
    bought = lines.select("customer_id", "product_id").distinct().join(t.customers.select("customer_id"), "customer_id")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    products = t.products.select("product_id").join(buyers, "product_id", "left").fillna(0, ["buyers"])
    places = global_positions(products, [F.col("buyers").desc(), F.col("product_id")], position="place", total="catalog")
    owned = join_dimension(bought, places.select("product_id", "place", "catalog"), "product_id")
    owned = owned.groupBy("customer_id").agg(F.collect_set("place").alias("places"), F.max("catalog").alias("catalog"))
    first = F.sequence(F.lit(1).cast("long"), F.least(F.col("catalog"), F.size("places") + F.lit(n)))
    chosen = owned.select("customer_id", F.posexplode(F.slice(F.array_except(first, "places"), 1, n)).alias("rank", "place"))
    chosen = join_dimension(chosen, places.select("place", "product_id"), "place")
    return chosen.select("customer_id", (F.col("rank") + 1).cast("long").alias("rank"), "product_id")
