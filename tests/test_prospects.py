"""Forecasts per buyer beat repeating the past, and also cover shops without a past."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from shoplens.plans import prospects
from shoplens.sources.commerce import load_tables
from shoplens.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, Tables

from conftest import duck_rows

ORDER_VALUES = """
SELECT customer_id, order_id, order_date, COALESCE(SUM(quantity * unit_price), 0)
FROM (SELECT DISTINCT * FROM shop_order_items) JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
WHERE status = 'completed' AND order_date < DATE '2024-01-01' GROUP BY ALL"""


def test_forecast_beats_repeating_the_past(spark, data_root):
    folder = data_root + "/sf0.1"
    cutoff, half_year_before = dt.date(2023, 7, 1), dt.date(2023, 1, 1)
    orders, recent, revenue, past = Counter(), Counter(), Counter(), Counter()
    for customer, _, day, value in duck_rows(folder, ORDER_VALUES):
        if day >= cutoff:
            orders[customer] += 1
            revenue[customer] += value
        else:
            recent[customer] += day >= half_year_before
            past[customer] += value
    rows = prospects.customer_value_forecast(load_tables(spark, folder)).collect()
    assert len(rows) == len(past) and {r.customer_id for r in rows} == set(past)
    assert all(r.expected_orders >= 0 and r.expected_revenue >= 0 for r in rows)
    ours = sum(abs(r.expected_orders - orders[r.customer_id]) for r in rows)
    assert ours < sum(abs(recent[c] - orders[c]) for c in past)
    best = sorted(rows, key=lambda r: -r.expected_revenue)[: len(rows) // 10]
    assert sum(revenue[r.customer_id] for r in best) > sum(revenue[c] for c, _ in past.most_common(len(rows) // 10))


def test_young_shop_repeats_its_last_months(spark):
    people = [(i, None, None, None, None, None) for i in (1, 2)]
    orders = [(1, 1, dt.date(2023, 5, 1), "completed", None), (2, 1, dt.date(2023, 6, 1), "completed", None), (3, 2, dt.date(2023, 6, 1), "completed", None)]
    orders += [(4, 1, dt.date(2023, 7, 1), "completed", None), (5, 9, dt.date(2023, 6, 1), "completed", None)]
    lines = [(n, n, 1, 1, Decimal("5.00") if n < 3 else None) for n in range(1, 6)]
    t = Tables(spark.createDataFrame(people, CUSTOMERS), orders=spark.createDataFrame(orders, ORDERS), order_items=spark.createDataFrame(lines, ORDER_ITEMS))
    rows = {r.customer_id: (round(r.expected_orders, 9), round(r.expected_revenue, 9)) for r in prospects.customer_value_forecast(t).collect()}
    assert rows == {1: (2, 10), 2: (1, 0)}
