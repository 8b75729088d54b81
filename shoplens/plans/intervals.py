"""How certain averages are: confidence intervals from a bootstrap."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.facts import order_revenue
from shoplens.tables import Tables

REPLICATES = 200
FEWEST_ORDERS = 5
WITHIN_95 = 1.96  # standard errors on either side of the mean
_ORDERS_AT_ONCE = 20_000

# Chance of drawing an order at most 0, 1, 2, ... times: Poisson with mean 1.
_AT_MOST = np.exp(-1) * np.cumsum(1 / np.cumprod(np.maximum(np.arange(12.0), 1)))


def _draws(order_ids: np.ndarray, seed: int) -> np.ndarray:
    """How often each order (row) is drawn in each replicate (column); depends on the order's id and the seed alone."""
    h = order_ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    h = h + np.random.default_rng(seed).integers(0, 2**64, REPLICATES, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_AT_MOST, (h >> np.uint64(11)) / 2.0**53, "right")


def _resampled(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """Per group and replicate: orders drawn and their value in cents, summed over the task."""
    sums: dict[tuple, np.ndarray] = {}
    for batch in batches:
        for start in range(0, len(batch), _ORDERS_AT_ONCE):
            part = batch.iloc[start : start + _ORDERS_AT_ONCE].reset_index(drop=True)
            drawn = _draws(part["order_id"].to_numpy(), seed)
            for group, rows in part.groupby(["country", "segment"], dropna=False).indices.items():
                group = tuple(None if pd.isna(g) else g for g in group)
                times = drawn[rows]
                both = np.stack([times.sum(axis=0), part["cents"].to_numpy()[rows] @ times])
                sums[group] = sums.get(group, 0) + both
    for (country, segment), (drawn, cents) in sums.items():
        yield pd.DataFrame({"country": country, "segment": segment, "replicate": range(REPLICATES), "drawn": drawn, "cents": cents})


def revenue_confidence_intervals(t: Tables, seed: int = 11) -> DataFrame:
    """Average order value per shipping country and buyer segment, with a 95% interval.

    The orders are resampled ``REPLICATES`` times in one pass: each is drawn a Poisson number of times, which stands for
    drawing as many orders as there are at random. The spread of the resampled means gives the interval. Groups of fewer than ``FEWEST_ORDERS`` orders are left
    out, as are orders without a known price. Draws depend on the order id and ``seed`` and are summed in whole
    cents, so a rerun gives the same limits however the data is partitioned. Each task sends one sum per group and replicate.
    """
    orders = order_revenue(t, "customer_id", "shipping_country").filter("order_value IS NOT NULL")
    priced = orders.join(t.customers.select("customer_id", "segment"), "customer_id").select(
        "order_id", F.col("shipping_country").alias("country"), "segment", (F.col("order_value") * 100).cast("long").alias("cents")
    )
    result = "country string, segment string, replicate int, drawn long, cents long"
    resampled = priced.mapInPandas(partial(_resampled, seed=seed), result).groupBy("country", "segment", "replicate")
    means = resampled.agg(F.try_divide(F.sum("cents"), F.sum("drawn")).alias("mean"))
    errors = means.groupBy("country", "segment").agg((WITHIN_95 / 100 * F.coalesce(F.stddev("mean"), F.lit(0.0))).alias("reach"))
    totals = priced.groupBy("country", "segment").agg(F.count(F.lit(1)).alias("orders"), (F.sum("cents") / F.lit(100)).alias("value"))
    mean = F.col("value") / F.col("orders")
    theirs = errors.select(F.col("country").alias("their_country"), F.col("segment").alias("their_segment"), "reach")
    same = F.col("country").eqNullSafe(F.col("their_country")) & F.col("segment").eqNullSafe(F.col("their_segment"))
    return totals.filter(F.col("orders") >= FEWEST_ORDERS).join(theirs, same).select(
        "country", "segment", "orders", mean.alias("avg_order_value"), (mean - F.col("reach")).alias("low"), (mean + F.col("reach")).alias("high")
    )
