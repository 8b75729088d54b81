"""Days on which a category's revenue is out of line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.joins import join_dimension
from shoplens.plans.facts import product_sales
from shoplens.tables import Tables

WEEKS = 4  # on each side
FACTOR = 6  # times the usual spread


def _twice_median(values: Column) -> Column:
    """Sum of the middle two values, or twice the middle one: exact for decimals. Null for no values."""
    ordered, size = F.sort_array(values), F.size(values)
    return F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))


def revenue_anomalies(t: Tables) -> DataFrame:
    """Days on which a category's completed revenue departs sharply from the same weekday in the weeks around.

    ``expected`` is the median of that weekday in ``WEEKS`` weeks before and after, which follows the season but not
    single odd days. A day is reported as 'high' or 'low' when it is more than ``FACTOR`` times the usual spread away: the median
    distance of those days from ``expected``, at least a tenth of it. Days without sales count as 0.

    Sales are summed per product and day before the catalog join, and per category and day after it; all later steps
    work on one row per category and calendar day. Medians are kept as exact multiples, so no result depends on rounding.
    """
    catalog = t.products.select("product_id", "category")
    daily = join_dimension(product_sales(t, "order_date"), catalog, "product_id").groupBy("category", "order_date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue")
    )
    sales = F.map_from_entries(F.collect_list(F.struct("order_date", "revenue")))
    known = daily.groupBy("category").agg(sales.alias("sales"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    every = Window.partitionBy()  # one row per category
    days = F.sequence(F.min("first").over(every), F.max("last").over(every))
    filled = known.withColumn("days", days).select("category", "sales", F.explode("days").alias("day")).select(
        "category", "day", F.coalesce(F.col("sales")[F.col("day")], F.lit(0).cast("decimal(30,2)")).alias("revenue")
    )
    weekday = Window.partitionBy("category", F.weekday("day")).orderBy("day")
    around = [f("revenue", week).over(weekday) for week in range(1, WEEKS + 1) for f in (F.lag, F.lead)]
    compared = filled.withColumn("around", F.array_compact(F.array(*around))).withColumn("twice", _twice_median(F.col("around")))
    apart = F.transform("around", lambda v: F.abs(2 * v - F.col("twice")))  # twice the distances
    far = 20 * F.abs(F.col("revenue") - F.col("twice") / 2) > FACTOR * F.greatest(5 * _twice_median(apart), F.col("twice"))
    return compared.filter((F.col("twice") > 0) & far).select(
        "category",
        "day",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        (F.col("twice").cast("double") / 2).alias("expected"),
        F.when(2 * F.col("revenue") > F.col("twice"), "high").otherwise("low").alias("direction"),
    )
