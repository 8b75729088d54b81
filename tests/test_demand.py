"""Forecasts beat repeating the last months; suggestions are new to the buyer and find later purchases."""

from __future__ import annotations

from collections import Counter, defaultdict

from shoplens.plans import demand
from shoplens.sources.commerce import load_tables

from conftest import duck_rows

SALES = """
SELECT DISTINCT l.item_id, o.customer_id, l.product_id, l.quantity, strftime(o.order_date, '%Y-%m') AS month
FROM shop_order_items l JOIN shop_orders o USING (order_id) JOIN shop_products USING (product_id)
WHERE o.status = 'completed'"""


def test_forecast_beats_the_mean_of_three_months(spark, data_root):
    folder = data_root + "/sf0.1"
    units = Counter()
    for _, _, product, quantity, month in duck_rows(folder, SALES):
        units[product, month] += quantity
    rows = demand.forecast_product_demand(load_tables(spark, folder)).collect()
    products = {p for p, month in units if month < "2023-10"}
    assert {(r.product_id, r.month) for r in rows} == {(p, m) for p in products for m in ("2023-10", "2023-11", "2023-12")}
    assert len(rows) == 3 * len(products) and all(r.expected_units >= 0 for r in rows)
    before = {p: sum(units[p, m] for m in ("2023-07", "2023-08", "2023-09")) / 3 for p in products}
    ours = sum(abs(r.expected_units - units[r.product_id, r.month]) for r in rows)
    assert ours < sum(abs(before[r.product_id] - units[r.product_id, r.month]) for r in rows)


def test_suggestions_are_the_most_bought_unbought_products(spark, sf001):
    t = load_tables(spark, sf001)
    accounts = {r.customer_id for r in t.customers.select("customer_id").collect()}
    owned = defaultdict(set)
    for _, customer, product, _, month in duck_rows(sf001, SALES):
        if month < "2023-07" and customer in accounts:
            owned[customer].add(product)
    buyers = Counter(p for products in owned.values() for p in products)
    ranked = sorted((r.product_id for r in t.products.select("product_id").collect()), key=lambda p: (-buyers[p], p))
    got = defaultdict(list)
    for r in demand.recommend_products(t).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append((r.rank, r.product_id))
    expected = {c: list(enumerate([p for p in ranked if p not in products][:10], 1)) for c, products in owned.items()}
    assert got == {c: rows for c, rows in expected.items() if rows}
