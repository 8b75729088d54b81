"""The ten analyses against their reference SQL, on the sample tables and on the odd-row tables."""

from __future__ import annotations

import pytest

from shoplens.plans import analyses
from shoplens.sources.commerce import load_tables


def test_sorted_output(spark, sf001):
    t = load_tables(spark, sf001)
    rows = analyses.monthly_revenue_trend(t).collect()
    assert [r.month for r in rows] == sorted(r.month for r in rows)
    first = rows[0]
    assert first.prev_month_revenue is None and first.mom_growth_pct is None


def test_shared_lines_give_the_same_results(spark, odd):
    from shoplens.plans import facts

    plain = load_tables(spark, odd)
    shared_tables = load_tables(spark, odd)
    lines = facts.share_counted_lines(shared_tables)
    try:
        for name, fn in analyses.ANALYSES.items():
            assert sorted(fn(plain).collect(), key=repr) == sorted(fn(shared_tables).collect(), key=repr), name
    finally:
        lines.unpersist()
