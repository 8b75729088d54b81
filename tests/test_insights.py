"""Waiting times, returns by status, linked accounts, anomalies, sketches and intervals, by SQL, brute force and hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators import joins
from shoplens.plans import accounts, anomalies, flows, insights_sql, intervals, retention, returns, sketches
from shoplens.sources.commerce import load_tables, read_table
from shoplens.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, RETURNS, STATUS_LOG, Tables

from conftest import assert_same_rows, duck_rows


def day(n):
    return dt.date(2023, 1, 1) + dt.timedelta(n)


def at(n, hour=0):
    return dt.datetime(2023, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(n)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["repeat_purchase_survival", "returns_by_status_at_return", "revenue_anomalies", "event_sessions"])
def test_matches_reference_sql(spark, data_root, name, which):
    folder = "%s/%s" % (data_root, which)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_rows(folder, getattr(insights_sql, name.upper())))


def test_waiting_buyers_are_counted_until_they_leave(spark):
    customers = [(i, None, None, None, None, "retail") for i in range(1, 6)]
    dates = [(1, 0), (1, 10), (1, 11), (2, 0), (2, 30), (3, 0), (3, 0), (4, 80), (5, 95), (5, 200), (9, 0), (9, 1)]  # 9 has no account
    orders = [(n, who, day(when), "completed", "US") for n, (who, when) in enumerate(dates)] + [(99, 4, day(81), "cancelled", "US")]
    t = Tables(spark.createDataFrame(customers, CUSTOMERS), orders=spark.createDataFrame(orders, ORDERS))
    rows = [tuple(r) for r in retention.repeat_purchase_survival(t, as_of=day(100)).orderBy("day").collect()]
    # 5 was seen for 5 days and 4 for 20; both leave unobserved
    assert [r[:4] for r in rows] == [("retail", 0, 5, 1), ("retail", 10, 3, 1), ("retail", 30, 1, 1)]
    assert [r[4] for r in rows] == pytest.approx([4 / 5, 4 / 5 * 2 / 3, 0])


def test_status_in_force_on_the_day_of_return(spark):
    orders = [(1, 1, day(0), "cancelled", None), (2, 1, day(0), "completed", None)]
    log = [(1, 1, " Processing", at(0), "web"), (2, 1, "completed", at(5, 23), "web"), (3, 1, "cancelled", at(6), "web"), (4, 2, "processing", at(9), "web")]
    log += [(5, 1, "cancelled", at(6), "web"), (5, 1, "cancelled", at(6), "web")]
    back = [(1, 1, None, day(5)), (2, 1, None, day(6)), (3, 1, None, day(7)), (4, 2, None, day(8)), (5, 2, None, None), (6, 7, None, day(1))]
    lines = [(1, 1, 1, 2, Decimal("1.50")), (1, 1, 1, 2, Decimal("1.50")), (2, 1, 1, 1, None)]
    t = Tables(
        orders=spark.createDataFrame(orders, ORDERS),
        order_items=spark.createDataFrame(lines, ORDER_ITEMS),
        returns=spark.createDataFrame(back, RETURNS),
        status_log=spark.createDataFrame(log, STATUS_LOG),
    )
    assert_same_rows(
        returns.returns_by_status_at_return(t),
        [("completed", "cancelled", 1, 1, 3), ("cancelled", "cancelled", 2, 1, 3), ("none", "completed", 1, 1, 0), ("undated", "completed", 1, 1, 0)],
    )


def test_orders_without_a_status_are_in_one_part(spark):
    orders = [(1, 1, day(0), None, None), (2, 1, day(0), "completed", None), (3, 1, day(1), "cancelled", None)]
    lines = [(n, n, 1, n, Decimal("1.00")) for n in (1, 2, 3)]
    log = [(1, 1, "completed", at(3), "web"), (2, 3, "cancelled", at(3), "web")]
    t = Tables(
        orders=spark.createDataFrame(orders, ORDERS),
        order_items=spark.createDataFrame(lines, ORDER_ITEMS),
        returns=spark.createDataFrame([], RETURNS),
        status_log=spark.createDataFrame(log, STATUS_LOG),
    )
    split = flows.gross_to_net_revenue(t).first()
    assert (split.ordered_value, split.cancelled_value, split.other_value, split.completed_value) == (6, 3, 1, 2)
    restated = flows.restate_revenue(t).first()
    assert (restated.reported_revenue, restated.restated_revenue, restated.orders_added, restated.orders_removed) == (2, 3, 1, 0)


def test_small_side_from_many_files_asks_for_no_file(spark, scratch_dir, monkeypatch):
    spark.range(200).repartition(12).write.parquet(scratch_dir + "/many")
    asked = []
    monkeypatch.setattr(joins, "STORED_FILES", 10)
    monkeypatch.setattr(joins, "versions", lambda spark, paths: asked.extend(paths) or tuple(paths))
    small = spark.read.parquet(scratch_dir + "/many").groupBy((F.col("id") % 5).alias("k")).count()
    joined = joins.join_dimension(spark.range(5).withColumnRenamed("id", "k"), small, "k")
    assert joined.count() == 5 and len(asked) == 0


def test_linked_accounts_are_the_closest(spark, sf001):
    """Against the distances of all pairs; at most one match in fifty may be missing."""
    market, shop = read_table(spark, sf001, "shop_market_accounts"), load_tables(spark, sf001).customers
    found = {r.account_id: (r.edits, r.customer_id) for r in accounts.link_similar_accounts(market, shop).collect()}
    a, b = (df.select(df.columns[0], *[F.lower(F.trim(c)).alias(c + side) for c in ("name", "email")]) for df, side in ((market, "1"), (shop, "2")))
    edits = F.levenshtein("name1", "name2") + F.levenshtein("email1", "email2")
    pairs = a.filter("name1 <> '' AND email1 <> ''").crossJoin(b.filter("name2 <> '' AND email2 <> ''")).withColumn("edits", edits).filter("edits <= 2")
    best = {r.account_id: tuple(r.best) for r in pairs.groupBy("account_id").agg(F.min(F.struct("edits", "customer_id")).alias("best")).collect()}
    assert set(found.items()) <= set(best.items())
    assert len(found) >= 0.98 * len(best) > 50


def test_every_place_of_an_error_is_found(spark):
    """Made-up accounts with two typing errors at all places of one name and email."""
    name, email = "Ana Müller", "ana.mueller7@example.com"
    whole = name + "\n" + email
    rows = []
    for i in range(len(whole)):
        for j in range(i, len(whole), 3):
            for wrong in ("", "xy"):
                text = list(whole)
                text[i], text[j] = text[i] + wrong[:1] if wrong else "", text[j] if i == j else (wrong[1:] or "")
                text = "".join(text)
                if text.count("\n") == 1 and "@" in text:
                    rows.append((len(rows), *text.split("\n")))
    market = spark.createDataFrame(rows + [(-1, None, email), (-2, name, " ")], "account_id long, name string, email string")
    shop = spark.createDataFrame([(5, " ANA MÜLLER ", email), (4, "Someone Else", "else@example.com"), (6, name.upper(), email + " ")], "customer_id long, name string, email string")
    found = accounts.link_similar_accounts(market, shop).collect()
    assert {r.account_id for r in found} == {r[0] for r in rows} and {r.customer_id for r in found} == {5}


def test_planted_days_stand_out(spark):
    """A season and a weekly rhythm stay unreported; an outage and a bulk order do not."""
    orders, lines = [], []
    for n in range(200):
        units = round(100 + 40 * np.sin(n / 30) + 25 * (n % 7 == 5)) * (20 if n == 90 else 1)
        orders.append((n, 1, day(n), "completed", None))
        if n != 120:
            lines.append((n, n, 1, units, Decimal("2.00")))
    catalog = spark.createDataFrame([(1, "x", "Books", None, None), (2, "y", "Home", None, None)], PRODUCTS)
    t = Tables(products=catalog, orders=spark.createDataFrame(orders, ORDERS), order_items=spark.createDataFrame(lines, ORDER_ITEMS))
    found = anomalies.revenue_anomalies(t).orderBy("day").collect()
    assert [(r.category, r.day, r.direction) for r in found] == [("Books", day(90), "high"), ("Books", day(120), "low")]
    assert found[1].revenue == 0


def test_sketches_estimate_any_period(spark, sf001, scratch_dir):
    t = load_tables(spark, sf001)
    stored = sketches.store_buyer_sketches(t, scratch_dir + "/sketches")
    whole = sorted(map(tuple, sketches.buyers_by_period(stored).collect()))
    bought = t.orders.filter("status = 'completed'").select("customer_id", F.date_format("order_date", "yyyy-MM").alias("month")).distinct().collect()
    months = sorted({r.month for r in bought})
    assert len(whole) == len(months) * (len(months) + 1) // 2
    for first, last, estimate in whole:
        exact = len({r.customer_id for r in bought if first <= r.month <= last})
        assert abs(estimate - exact) <= max(1, 0.05 * exact)
    # a late order changes only its own month, and gives what building everything anew gives
    late = t.orders.limit(1).select(F.lit(-1).cast("long").alias("order_id"), F.lit(-5).cast("long").alias("customer_id"), F.lit(dt.date(2022, 5, 9)).alias("order_date"), F.lit("completed").alias("status"), "shipping_country")
    more = Tables(orders=t.orders.unionByName(late))
    again = sketches.store_buyer_sketches(more, scratch_dir + "/sketches", months=["2022-05"])
    anew = sketches.store_buyer_sketches(more, scratch_dir + "/anew")
    assert sorted(map(tuple, sketches.buyers_by_period(again).collect())) == sorted(map(tuple, sketches.buyers_by_period(anew).collect())) != whole


def test_intervals_are_as_wide_as_theory_says(spark):
    draw = np.random.default_rng(4)
    values = np.round(draw.gamma(2, 50, 6000), 2)
    orders = [(n, n % 3, day(0), "completed", "US" if n % 2 else None) for n in range(6000)]
    lines = [(n, n, 1, 1, Decimal(str(v))) for n, v in enumerate(values)] + [(9999, 0, 1, 1, None)]
    people = [(0, None, None, None, None, "retail"), (1, None, None, None, None, "retail")]
    t = Tables(spark.createDataFrame(people, CUSTOMERS), orders=spark.createDataFrame(orders, ORDERS).repartition(5), order_items=spark.createDataFrame(lines, ORDER_ITEMS))
    rows = intervals.revenue_confidence_intervals(t).collect()
    assert {(r.country, r.segment, r.orders) for r in rows} == {("US", "retail", 2000), (None, "retail", 2000)}
    for r in rows:
        chosen = np.array([v for n, v in enumerate(values) if n % 3 < 2 and ("US" if n % 2 else None) == r.country])
        error = chosen.std(ddof=1) / len(chosen) ** 0.5
        assert r.avg_order_value == pytest.approx(chosen.mean())
        assert abs(r.low - (chosen.mean() - 1.96 * error)) < 0.4 * error > abs(r.high - (chosen.mean() + 1.96 * error))
    again = Tables(t.customers, orders=t.orders.repartition(2), order_items=t.order_items)
    assert sorted(map(repr, intervals.revenue_confidence_intervals(again).collect())) == sorted(map(repr, rows))
