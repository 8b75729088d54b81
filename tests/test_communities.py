"""Products planted in groups come out in those groups; the rest stay alone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from shoplens.plans import communities
from shoplens.tables import ORDER_ITEMS, ORDERS, PRODUCTS, Tables


def test_planted_groups_are_found(spark):
    draw = np.random.default_rng(3)
    groups = [range(1, 13), range(13, 31), range(31, 41)]
    lines = []
    for order in range(3000):
        # three products of one group, one at random, and in every other order the product that everyone buys
        items = {*draw.choice(groups[order % 3], 3, replace=False).tolist(), int(draw.integers(1, 60))} | ({60} if order % 2 else set())
        lines += [(len(lines) + n, order, item, 1, Decimal(1)) for n, item in enumerate(items)]
    t = Tables(
        products=spark.createDataFrame([(p, "x", "Books", None, None) for p in range(1, 62)], PRODUCTS),
        orders=spark.createDataFrame([(n, 1, dt.date(2023, 1, 1), "completed", None) for n in range(3000)], ORDERS),
        order_items=spark.createDataFrame(lines, ORDER_ITEMS),
    )
    rows = communities.product_communities(t).collect()
    first = {p: group[0] for group in groups for p in group}
    assert {r.product_id: r.community_id for r in rows} == {p: first.get(p, p) for p in range(1, 62)}
    assert all(r.products == (len(groups[[1, 13, 31].index(r.community_id)]) if r.product_id < 41 else 1) for r in rows)


def test_shop_without_sales(spark):
    t = Tables(
        products=spark.createDataFrame([(1, "x", "Books", None, None)], PRODUCTS),
        orders=spark.createDataFrame([], ORDERS),
        order_items=spark.createDataFrame([], ORDER_ITEMS),
    )
    assert [tuple(r) for r in communities.product_communities(t).collect()] == [(1, 1, 1, None)]
