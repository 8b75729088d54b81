"""Customer analytics against their reference SQL, plus tile invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.plans import customers
from shoplens.plans.customers_sql import CUSTOMERS_SQL
from shoplens.sources.commerce import load_tables

from conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("name", sorted(CUSTOMERS_SQL))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_customer_query_matches_reference_sql(spark, data_root, name, which):
    folder = "%s/%s" % (data_root, which)
    t = load_tables(spark, folder)
    got = getattr(customers, name)(t)
    expected = duck_rows(folder, CUSTOMERS_SQL[name])
    assert len(expected) > 0
    assert_same_rows(got, expected)


def test_tiles_are_balanced_and_monotone(spark, sf001):
    t = load_tables(spark, sf001)
    tiles = customers.customer_ltv_quartile(t, tiles=7)
    sizes = [r["n"] for r in tiles.groupBy("ltv_tile").agg(F.count("*").alias("n")).collect()]
    assert max(sizes) - min(sizes) <= 1 and len(sizes) == 7
    bounds = tiles.groupBy("ltv_tile").agg(F.min("lifetime_revenue").alias("lo"), F.max("lifetime_revenue").alias("hi"))
    rows = sorted(bounds.collect(), key=lambda r: r.ltv_tile)
    for a, b in zip(rows, rows[1:]):
        assert a.hi is None or b.lo is None or a.hi <= b.lo


def test_tiles_do_not_depend_on_partitioning(spark, sf001):
    t = load_tables(spark, sf001)
    a = customers.customer_ltv_quartile(t).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = customers.customer_ltv_quartile(t).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)


def test_partitioned_export_replaces_only_present_partitions(spark, odd, scratch_dir):
    from conftest import duck_rows as rows_of
    from shoplens.plans.customers_sql import CUSTOMER_360_PARTITIONED_EXPORT

    t = load_tables(spark, odd)
    out = scratch_dir + "/c360"
    first = customers.customer_360_partitioned_export(t, out)
    assert_same_rows(first, rows_of(odd, CUSTOMER_360_PARTITIONED_EXPORT))
    # a second run holding one country's 2022 signups replaces just that partition
    one = load_tables(spark, odd)
    from shoplens.tables import Tables

    subset = Tables(
        customers=one.customers.filter((F.col("country") == "US") & (F.year("signup_date") == 2022)).limit(5),
        products=one.products, orders=one.orders, order_items=one.order_items,
        returns=one.returns, status_log=one.status_log,
    )
    second = {(r.country, r.signup_year): r.customers for r in customers.customer_360_partitioned_export(subset, out).collect()}
    before = {(r.country, r.signup_year): r.customers for r in first.collect()}
    assert second[("US", 2022)] == 5
    assert all(second[k] == v for k, v in before.items() if k != ("US", 2022))
