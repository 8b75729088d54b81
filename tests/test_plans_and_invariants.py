"""Plan checks (no cartesian products, nested-loop joins or Python evaluation) and cross-query invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import joins
from shoplens.operators.positions import global_positions, global_running_total, global_tiles
from shoplens.plans import accounts, analyses, customers, facts, flows, returns, status, trends, warehouse
from shoplens.sources.commerce import load_tables, read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return load_tables(spark, sf001)


def test_lines_are_never_shuffled_by_product(spark, shop):
    plan = facts.sales_lines(shop)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_id" not in plan


def test_revenue_totals_agree(shop):
    total = facts.order_totals(shop).agg(F.sum("order_value")).first()[0]
    by_month = facts.revenue_by_period(shop, "month").agg(F.sum("revenue")).first()[0]
    by_year = facts.revenue_by_period(shop, "year").agg(F.sum("revenue")).first()[0]
    by_country_month = trends.country_monthly_revenue(shop).agg(F.sum("revenue")).first()[0]
    lines = facts.counted_lines(shop).agg(F.sum("revenue")).first()[0]
    assert by_month == by_year == by_country_month == lines
    # order totals need an existing customer; buyers' revenue equals their orders' revenue
    buyers = facts.customer_lifetime(shop).agg(F.sum("revenue")).first()[0]
    assert total == buyers


def test_cumulative_share_never_falls_and_cohorts_start_at_100(shop):
    rows = analyses.top_customers_share(shop, n=200).collect()
    cum = [r.cumulative_pct for r in rows]
    assert cum == sorted(cum)
    for r in analyses.cohort_retention(shop).collect():
        if r.order_month == r.cohort_month:
            assert r.retention_pct == 100.0


def test_repartitioning_changes_nothing(spark, shop):
    before = sorted(analyses.basket_size(shop, min_orders=1).collect(), key=repr)
    moved = shop.__class__(
        customers=shop.customers.repartition(3),
        products=shop.products,
        orders=shop.orders.repartition(5, "customer_id"),
        order_items=shop.order_items.repartition(7),
        returns=shop.returns,
        status_log=shop.status_log,
    )
    assert sorted(analyses.basket_size(moved, min_orders=1).collect(), key=repr) == before


def test_tiles_with_a_hot_value_match_ntile(spark):
    # made-up values: a third of all rows share one value, plus nulls and repeats
    rows = [(i, None if i % 11 == 0 else (7 if i % 3 == 0 else i % 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long")
    order = [F.col("v").asc_nulls_first(), F.col("k")]
    got = {r.k: r.t for r in global_tiles(df, order, 7, tile="t", partitions=6).collect()}
    expected = {r.k: r.t for r in df.select("k", F.ntile(7).over(Window.orderBy(*order)).alias("t")).collect()}
    assert got == expected
    pos = global_positions(df, order, position="p", total="n", partitions=6).collect()
    assert sorted(r.p for r in pos) == list(range(1, 3001)) and {r.n for r in pos} == {3000}
    run = global_running_total(df, order, "v", position="p", running="s", partitions=4).orderBy("p").collect()
    acc = 0
    for r in run:
        acc += r.v or 0
        assert r.s == acc
    assert {r.grand for r in run} == {acc}


@pytest.mark.parametrize("query", [flows.revenue_cube, flows.gross_to_net_revenue])
def test_larger_tables_get_more_tasks_not_larger_ones(shop, monkeypatch, query):
    expected = sorted(map(repr, query(shop).collect()))
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    parts = -(-shop.order_items.count() // 500)
    result = query(shop)
    assert ", %d)" % parts in result._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(repr, result.collect())) == expected


def test_warehouse_lines_are_spread_by_their_number(spark, shop, monkeypatch, scratch_dir):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    warehouse.build_sales_warehouse(shop, scratch_dir)
    parts = -(-shop.order_items.count() // 500)
    assert len(spark.read.parquet(scratch_dir + "/lines_with_orders").inputFiles()) > parts // 2 > 8


def test_customers_with_equal_name_and_email_are_compared_once(spark, sf001, shop, monkeypatch):
    found = read_table(spark, sf001, "shop_market_accounts")
    expected = sorted(accounts.link_similar_accounts(found, shop.customers).collect())
    more = shop.customers.withColumn("customer_id", F.explode(F.array(*[F.col("customer_id") + k * 10**9 for k in range(20)])))
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    links = accounts.link_similar_accounts(found, more)
    assert "hashpartitioning(meet" in links._jdf.queryExecution().executedPlan().toString()
    assert "keys=[name" in links._jdf.queryExecution().executedPlan().toString()
    assert sorted(links.collect()) == expected
