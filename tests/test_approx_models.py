"""Approximate queries within their error bounds, baskets against brute force, models and generators."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from shoplens.plans import approx, baskets, facts
from shoplens.sources import commerce, generate
from shoplens.sources.commerce import load_tables
from shoplens.tables import SCHEMAS

from conftest import duck_rows


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


def test_distinct_buyers_within_bounds(odd_tables, odd):
    got = {r.month: (r.orders, r.approx_buyers) for r in approx.approx_distinct_buyers_by_month(odd_tables).collect()}
    exact = duck_rows(
        odd,
        "SELECT strftime(order_date, '%Y-%m'), COUNT(*), COUNT(DISTINCT customer_id) FROM shop_orders "
        "WHERE status = 'completed' GROUP BY 1",
    )
    assert len(got) == len(exact)
    for month, orders, buyers in exact:
        n, est = got[month]
        assert n == orders
        assert abs(est - buyers) <= (1 if buyers <= 100 else 0.05 * buyers)


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    ranked = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    # Mann-Whitney U with average ranks for ties
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + j + 1) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1] == 1)
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


def test_generators_are_repeatable_and_shaped(spark, data_root):
    t = load_tables(spark, data_root + "/sf0.1")
    orders = generate.generate_orders(t.customers)
    again = generate.generate_orders(t.customers.repartition(5))
    assert orders.exceptAll(again).count() == 0 and again.exceptAll(orders).count() == 0
    with_signup = t.customers.filter(F.col("signup_date").isNotNull()).count()
    stats = orders.agg(F.count("*").alias("n"), F.avg((F.col("status") == "completed").cast("double")).alias("c")).first()
    assert with_signup >= 10_000
    assert abs(stats.n / with_signup - 6) <= 0.18
    assert abs(stats.c - 0.6) <= 0.02
    assert orders.select("order_id").distinct().count() == stats.n
    assert orders.filter(F.col("order_date") > F.lit("2023-12-31").cast("date")).count() == 0

    items = generate.generate_order_items(orders, t.products)
    istats = items.agg(F.count("*").alias("n"), F.avg("quantity").alias("q")).first()
    assert abs(istats.n / stats.n - 3) <= 0.09 and abs(istats.q - 2.5) <= 0.075
    assert items.select("item_id").distinct().count() == istats.n
    assert items.join(t.products, "product_id", "left_anti").count() == 0
    per_product = items.groupBy("product_id").count()
    n_products = t.products.count()
    if istats.n / n_products > 1000:
        share = per_product.agg(F.min("count"), F.max("count")).first()
        assert share[0] >= 0.8 * istats.n / n_products and share[1] <= 1.2 * istats.n / n_products

    rets = generate.generate_returns(orders)
    completed = orders.filter(F.col("status") == "completed").count()
    assert abs(rets.count() / completed - 0.12) <= 0.01
    assert rets.select("order_id").distinct().count() == rets.count()
    lag = rets.join(orders, "order_id").select(F.datediff("return_date", "order_date").alias("d"))
    assert lag.agg(F.min("d"), F.max("d")).first() == (2, 30)


def test_sales_by_month_overwrites_only_present_months(spark, odd_tables, scratch_dir):
    sales = facts.sales_lines(odd_tables)
    out = scratch_dir + "/sales"
    first = {r.month: (r.lines, r.revenue) for r in commerce.write_sales_by_month(sales, out).collect()}
    one_month = sales.filter(F.col("order_date").between("2022-03-01", "2022-03-31")).limit(3)
    second = {r.month: (r.lines, r.revenue) for r in commerce.write_sales_by_month(one_month, out).collect()}
    assert set(second) == set(first)
    assert second["2022-03"][0] == 3
    assert all(second[m] == first[m] for m in first if m != "2022-03")


def test_product_and_customer_generators(spark):
    products = generate.generate_products(spark, n=2000)
    stats = products.agg(
        F.min("price").alias("lo"), F.max("price").alias("hi"),
        F.min(F.col("cost") / F.col("price")).alias("rlo"), F.max(F.col("cost") / F.col("price")).alias("rhi"),
        F.countDistinct("category").alias("cats"), F.countDistinct("product_id").alias("ids"),
    ).first()
    assert 10 <= stats.lo and stats.hi <= 500 and 0.29 <= stats.rlo and stats.rhi <= 0.701
    assert stats.cats == 6 and stats.ids == 2000
    assert [(f.name, f.dataType) for f in products.schema] == [(f.name, f.dataType) for f in SCHEMAS["shop_products"]]
    customers = generate.generate_customers(spark, n=5000)
    again = generate.generate_customers(spark, n=5000).repartition(3)
    assert customers.exceptAll(again).count() == 0
    span = customers.agg(F.min("signup_date"), F.max("signup_date")).first()
    assert str(span[0]) >= "2021-01-01" and str(span[1]) <= "2024-01-01"
    assert customers.select("segment").distinct().count() == 3 and customers.select("country").distinct().count() == 8
    orders = generate.generate_orders(customers)
    items = generate.generate_order_items(orders, products)
    assert items.join(orders, "order_id", "left_anti").count() == 0
