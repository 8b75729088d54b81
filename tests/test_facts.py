"""Shared derived tables and table-level jobs against their reference SQL."""

from __future__ import annotations

import pytest

from shoplens.plans import facts
from shoplens.plans import facts_sql
from shoplens.sources import commerce
from shoplens.sources.commerce import load_tables

from conftest import assert_same_rows, duck_rows


def test_sales_by_month_matches_reference_sql(spark, odd, scratch_dir):
    t = load_tables(spark, odd)
    got = commerce.write_sales_by_month(facts.sales_lines(t), scratch_dir + "/sales")
    assert_same_rows(got, duck_rows(odd, facts_sql.WRITE_SALES_BY_MONTH))
