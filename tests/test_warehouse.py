"""The sales warehouse and merged accounts against their reference SQL, and the tables they leave."""

from __future__ import annotations

import pytest

from shoplens.plans import warehouse, warehouse_sql
from shoplens.sources.commerce import load_tables

from conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sales_warehouse(spark, data_root, scratch_dir, which):
    folder = "%s/%s" % (data_root, which)
    t = load_tables(spark, folder)
    for _ in range(2):  # a rerun replaces what is there
        sales = warehouse.build_sales_warehouse(t, scratch_dir)
    assert_same_rows(sales, duck_rows(folder, warehouse_sql.SALES_WAREHOUSE))
    placed, left_out = sales.count(), spark.read.parquet(scratch_dir + "/lines_without_order").count()
    assert placed + left_out == t.order_items.select("item_id").distinct().count()
    dates = spark.read.parquet(scratch_dir + "/dates")
    assert t.orders.join(dates, t.orders.order_date == dates.date, "left_anti").count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_merged_accounts(spark, data_root, scratch_dir, which):
    folder = "%s/%s" % (data_root, which)
    t = load_tables(spark, folder)
    assert_same_rows(warehouse.merge_duplicate_accounts(t, scratch_dir), duck_rows(folder, warehouse_sql.MERGED_ACCOUNTS))
    assert spark.read.parquet(scratch_dir + "/persons").count() == t.customers.count()
