"""Revenue and order flows against their reference SQL."""

from __future__ import annotations

import pytest

from shoplens.plans import flows
from shoplens.plans.flows_sql import FLOWS_SQL
from shoplens.sources.commerce import load_tables

from conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("name", sorted(FLOWS_SQL))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_flow_matches_reference_sql(spark, data_root, name, which):
    folder = "%s/%s" % (data_root, which)
    expected = duck_rows(folder, FLOWS_SQL[name])
    assert len(expected) > 0
    assert_same_rows(getattr(flows, name)(load_tables(spark, folder)), expected)
