"""The order status log: latest status per order, reconciliation, stale and fulfilment times.

Log events are taken once per event_id; an event's status is trimmed and
lower-cased. The latest event of an order has the greatest ``changed_at``,
ties to the greater event_id. It is found with a ``max`` over a struct, which
aggregates partially on the map side, so an order with many events never
gathers them in one task and repeated copies need no separate pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.exact import mean
from shoplens.functions.labels import MICROS_PER_DAY, MICROS_PER_HOUR, month_label, normalised, utc_instant, utc_midnight
from shoplens.tables import Tables


def events(t: Tables) -> DataFrame:
    """Status events with normalised status (copies still present; they are identical)."""
    return t.status_log.select("event_id", "order_id", normalised("status").alias("status"), "changed_at")


def latest_status(log: DataFrame, with_events: bool = True) -> DataFrame:
    """Per order_id in the log: latest status, its changed_at and (optionally) the number of
    distinct events. Without the count, the aggregate is a single map-side-combined max."""
    latest = F.max(F.struct("changed_at", "event_id", "status")).alias("_l")
    aggs = [latest, F.count_distinct("event_id").alias("events")] if with_events else [latest]
    cols = ["order_id", F.col("_l.status").alias("status"), F.col("_l.changed_at").alias("changed_at")]
    return log.groupBy("order_id").agg(*aggs).select(*cols, *(["events"] if with_events else []))


def apply_status_updates(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Orders with status replaced by their latest logged status, and ``status_changed_at``.

    Orders without events keep their stored status; events of unknown orders
    are ignored. Applying the same log again gives the same rows.
    """
    latest = latest_status(log, with_events=False).select(
        "order_id", F.col("status").alias("_new"), F.col("changed_at").alias("status_changed_at")
    )
    merged = orders.join(latest, "order_id", "left")
    return merged.select(
        "order_id",
        "customer_id",
        "order_date",
        F.coalesce(F.col("_new"), F.col("status")).alias("status"),
        "shipping_country",
        "status_changed_at",
    )


def status_snapshot_vs_log(t: Tables) -> DataFrame:
    """Orders per (stored status, latest logged status or 'none'); unknown logged orders as 'missing'."""
    latest = latest_status(events(t), with_events=False).select("order_id", F.col("status").alias("log_status"))
    known = t.orders.select("order_id", F.col("status").alias("snapshot_status")).join(latest, "order_id", "left")
    pairs = known.select("snapshot_status", F.coalesce("log_status", F.lit("none")).alias("log_status"))
    missing = latest.join(t.orders.select("order_id"), "order_id", "left_anti").select(
        F.lit("missing").alias("snapshot_status"), "log_status"
    )
    return pairs.unionByName(missing).groupBy("snapshot_status", "log_status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def stale_processing_orders(
    t: Tables, as_of: str | dt.datetime = "2024-01-31T00:00:00", days: int = 14
) -> DataFrame:
    """Orders still processing whose last status change is more than ``days`` days before ``as_of`` (UTC)."""
    latest = latest_status(events(t), with_events=False).select(
        "order_id", F.col("status").alias("log_status"), F.col("changed_at").alias("log_changed_at")
    )
    orders = t.orders.select("order_id", "customer_id", "order_date", "status").join(latest, "order_id", "left")
    processing = F.when(F.col("log_status").isNotNull(), F.col("log_status") == "processing").otherwise(
        F.col("status") == "processing"
    )
    last_change = F.coalesce(F.col("log_changed_at"), utc_midnight("order_date"))
    waited = F.unix_micros(utc_instant(as_of)) - F.unix_micros(F.col("last_change"))
    return (
        orders.filter(processing)
        .withColumn("last_change", last_change)
        .filter(waited > F.lit(days * MICROS_PER_DAY))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "last_change",
            F.floor(waited / F.lit(MICROS_PER_DAY)).cast("long").alias("days_waiting"),
        )
    )


def order_fulfilment_times(t: Tables) -> DataFrame:
    """Hours from first processing to first completed event, summarised per order month."""
    log = events(t).filter(F.col("status").isin("processing", "completed"))
    firsts = log.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "processing", F.col("changed_at"))).alias("p"),
        F.min(F.when(F.col("status") == "completed", F.col("changed_at"))).alias("c"),
    ).filter(F.col("p").isNotNull() & F.col("c").isNotNull())
    micros = (F.unix_micros("c") - F.unix_micros("p")).alias("micros")
    timed = firsts.select("order_id", micros).join(t.orders.select("order_id", "order_date"), "order_id")
    per_month = timed.groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("fulfilled_orders"),
        F.sum("micros").alias("total"),
        F.max("micros").alias("longest"),
    )
    per_hour = F.lit(MICROS_PER_HOUR)
    return per_month.select(
        "month",
        "fulfilled_orders",
        mean(F.col("total"), F.col("fulfilled_orders") * per_hour, 2).alias("avg_hours"),
        mean(F.col("longest"), per_hour, 2).alias("max_hours"),
    ).orderBy("month")
