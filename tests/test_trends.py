"""Sales trends, returns and status-log queries against their reference SQL."""

from __future__ import annotations

import pytest

from shoplens.plans import returns, status, trends
from shoplens.plans.trends_sql import TRENDS_SQL
from shoplens.sources.commerce import load_tables

from conftest import assert_same_rows, duck_rows


def _run(name, t):
    if name == "apply_order_status_updates":
        return status.apply_status_updates(t.orders, status.events(t))
    for module in (trends, returns, status):
        if hasattr(module, name):
            return getattr(module, name)(t)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(TRENDS_SQL))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_trend_matches_reference_sql(spark, data_root, name, which):
    folder = "%s/%s" % (data_root, which)
    t = load_tables(spark, folder)
    expected = duck_rows(folder, TRENDS_SQL[name])
    assert len(expected) > 0
    assert_same_rows(_run(name, t), expected)


def test_status_updates_are_idempotent(spark, odd):
    t = load_tables(spark, odd)
    once = status.apply_status_updates(t.orders, status.events(t))
    twice = status.apply_status_updates(once.drop("status_changed_at"), status.events(t))
    assert sorted(once.collect()) == sorted(twice.collect())
