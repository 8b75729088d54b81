"""Small stored summaries of each month's buyers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.labels import month_label
from shoplens.plans.facts import completed_orders
from shoplens.tables import Tables

LOG_REGISTERS = 14  # 16,384 registers: up to 16 KB a month, standard error about 0.8%


def store_buyer_sketches(t: Tables, folder: str, months: Collection[str] | None = None) -> DataFrame:
    """Write one distinct-count sketch of the buyers of each month ('yyyy-MM') to ``folder`` and return all stored ones.

    With ``months``, only these are built anew, as after late orders; the others stay as they are. A sketch depends only on who
    bought, so building it again gives the same one. Each task keeps one sketch per month, so the shuffle does not grow with orders.
    """
    orders = completed_orders(t, "customer_id", month_label("order_date").alias("month"))
    chosen = orders if months is None else orders.filter(F.col("month").isin(list(months)))
    sketches = chosen.groupBy("month").agg(F.hll_sketch_agg("customer_id", F.lit(LOG_REGISTERS)).alias("buyers"))
    mode = "static" if months is None else "dynamic"
    sketches.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("month").parquet(folder)
    return t.orders.sparkSession.read.schema("buyers binary, month string").parquet(folder)


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct buyers of every run of months, from the stored sketches alone.

    One row per ``first_month`` and ``last_month``; someone who buys in several of the months counts once. The work depends on
    the number of months only.
    """
    up_to_now = Window.orderBy("month")  # one row per month
    starts = sketches.withColumn("firsts", F.collect_list("month").over(up_to_now)).withColumn("first_month", F.explode("firsts"))
    merged = F.hll_union_agg("buyers").over(Window.partitionBy("first_month").orderBy("month"))
    return starts.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(merged).cast("double").alias("approx_buyers"))
