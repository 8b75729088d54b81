"""Market-basket analysis of completed orders: co-purchased pairs and frequent itemsets.

Pairs are counted directly. Larger itemsets are mined with Spark ML's parallel FP-growth, which builds
conditional pattern trees per item group instead of listing every pair of
products inside every order. Baskets are the distinct products of one order,
so each basket is as small as an order.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import join_dimension
from shoplens.plans import facts
from shoplens.tables import Tables


def baskets(t: Tables) -> DataFrame:
    """One row per completed order with counted lines of existing products: its product set."""
    lines = facts.with_products(facts.counted_lines(t), t)
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def _frequent(basket_df: DataFrame, min_count: int, n_baskets: int) -> DataFrame:
    # FP-growth keeps sets seen in at least ceil(minSupport * n) baskets; half a basket
    # below min_count keeps float rounding from raising that bound
    support = min(1.0, max(min_count - 0.5, 0.5) / max(n_baskets, 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(basket_df)
    return model.freqItemsets.filter(F.col("freq") >= min_count)


def frequent_itemsets(t: Tables, min_support: float = 0.001) -> DataFrame:
    """Every product set contained in at least ``min_support`` of completed baskets, any size."""
    b = baskets(t)
    n = b.count()
    min_count = max(1, math.ceil(min_support * n - 1e-9))
    found = _frequent(b, min_count, n)
    return found.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def product_co_purchase_pairs(t: Tables, min_orders: int = 5) -> DataFrame:
    """Pairs of different products bought together in at least ``min_orders`` completed orders.

    Products in fewer orders than that cannot be in such a pair and go first. An
    order's pairs are counted where they are made, before any shuffle; there are
    at most as many as pairs of catalog products, whatever the order's size.
    """
    held = facts.with_products(facts.counted_lines(t), t).select("order_id", "product_id").distinct()
    common = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    held = join_dimension(held, common.select("product_id"), "product_id", "left_semi")
    items = held.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    first = items.select("items", F.posexplode("items").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
