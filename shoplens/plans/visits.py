"""Visits to the shop's site, from the events each visitor leaves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_sessions(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per visitor and visit: first and last event, number of events and of purchases.

    A visit goes on as long as each event comes at most ``gap`` after the one before. Rows equal in every column are
    copies and count once; events without a user or time belong to no visit.

    Events are first summed up per user and clock slot of length ``gap``: two in one slot are always closer than that, so
    they share a visit. Only slots are then put in order, so a user who holds a third of all events is as little work
    as any other who was there as often.
    """
    slot = F.window("ts", "%d microseconds" % (gap // dt.timedelta(microseconds=1)))
    slots = events.filter("user_id IS NOT NULL AND ts IS NOT NULL").distinct().groupBy("user_id", slot).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    in_order = Window.partitionBy("user_id").orderBy("started_at")
    goes_on = F.col("started_at") <= F.lag("ended_at").over(in_order) + F.lit(gap)
    opened = slots.withColumn("opens", F.when(goes_on, 0).otherwise(1))
    visits = opened.withColumn("visit", F.sum("opens").over(in_order)).groupBy("user_id", "visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"),
    )
    return visits.drop("visit")
