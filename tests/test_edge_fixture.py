"""A hand-made 33-row shop (made up for the test) with ties, month gaps, orders without
lines, double returns and a returned cancelled order, and the expected result of each analysis."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.plans import analyses, customers, flows, trends
from shoplens.tables import SCHEMAS, Tables

CUSTOMERS = [(1, "US", "retail"), (2, "US", "retail"), (3, "UK", "wholesale"), (4, "France", "wholesale"), (5, "UK", "enterprise")]
PRODUCTS = [(1, "Books", 10, 4), (2, "Books", 20, 10), (3, "Sports", 50, 45), (4, "Beauty", 5, 1)]
ORDERS = [
    (1, 1, "2022-01-10", "completed", "US"),
    (2, 1, "2022-03-05", "completed", "US"),
    (3, 2, "2022-01-31", "completed", "US"),
    (4, 3, "2022-06-30", "completed", "UK"),
    (5, 3, "2023-02-01", "completed", "Germany"),
    (6, 4, "2022-07-01", "completed", "France"),
    (7, 2, "2021-12-15", "cancelled", "US"),
    (8, 1, "2023-02-20", "completed", "US"),
    (9, 2, "2022-02-14", "completed", "US"),
    (10, 4, "2023-05-05", "processing", "France"),
]
ITEMS = [
    (1, 1, 1, 2, 10), (2, 1, 2, 1, 20), (3, 1, 3, 1, 50), (4, 2, 1, 1, 10), (5, 3, 2, 2, 20), (6, 4, 3, 2, 45),
    (7, 5, 4, 4, 5), (8, 6, 4, 8, 5), (9, 7, 3, 1, 50), (10, 8, 1, 3, 10), (11, 10, 1, 1, 10),
]
RETURNS = [(1, 1), (2, 1), (3, 7)]


@pytest.fixture(scope="module")
def shop(spark):
    d = dt.date.fromisoformat

    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    orders = {o[0]: o for o in ORDERS}
    return Tables(
        customers=df(
            "shop_customers",
            [(c, "Customer %d" % c, "cust%d@example.com" % c, country, d("2021-01-01"), seg) for c, country, seg in CUSTOMERS],
        ),
        products=df(
            "shop_products",
            [(p, "Product %d" % p, cat, Decimal(price), Decimal(cost)) for p, cat, price, cost in PRODUCTS],
        ),
        orders=df("shop_orders", [(o, c, d(day), s, ship) for o, c, day, s, ship in ORDERS]),
        order_items=df("shop_order_items", [(i, o, p, q, Decimal(u)) for i, o, p, q, u in ITEMS]),
        returns=df(
            "shop_returns",
            [(r, o, "Damaged", d(orders[o][2]) + dt.timedelta(days=5)) for r, o in RETURNS],
        ),
        status_log=df("shop_order_status_log", []),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_category_profitability(shop):
    assert rows(analyses.category_profitability(shop)) == [
        ("Sports", 2, 140.0, 135.0, 5.0, 3.6, 1, 3),
        ("Books", 5, 120.0, 54.0, 66.0, 55.0, 2, 1),
        ("Beauty", 2, 60.0, 12.0, 48.0, 80.0, 3, 2),
    ]


def test_monthly_revenue_trend(shop):
    assert rows(analyses.monthly_revenue_trend(shop)) == [
        ("2022-01", 130.0, None, None),
        ("2022-03", 10.0, 130.0, -92.3),
        ("2022-06", 90.0, 10.0, 800.0),
        ("2022-07", 40.0, 90.0, -55.6),
        ("2023-02", 50.0, 40.0, 25.0),
    ]


def test_ltv_quartiles(shop):
    assert rows(analyses.ltv_quartiles_by_segment(shop)) == [
        ("retail", 1, 1, 40.0, 40.0, 40.0, 1.0),
        ("retail", 4, 1, 130.0, 130.0, 130.0, 3.0),
        ("wholesale", 2, 1, 40.0, 40.0, 40.0, 1.0),
        ("wholesale", 3, 1, 110.0, 110.0, 110.0, 2.0),
    ]


def test_top_customers_share(shop):
    assert rows(analyses.top_customers_share(shop)) == [
        (1, "Customer 1", "retail", "US", 130.0, 40.6, 40.6),
        (2, "Customer 3", "wholesale", "UK", 110.0, 34.4, 75.0),
        (3, "Customer 2", "retail", "US", 40.0, 12.5, 87.5),
        (4, "Customer 4", "wholesale", "France", 40.0, 12.5, 100.0),
    ]


def test_category_return_rates(shop):
    assert rows(analyses.category_return_rates(shop)) == [
        ("Sports", 2, 2, 100.0, 1),
        ("Books", 4, 1, 25.0, 2),
        ("Beauty", 2, 0, 0.0, 3),
    ]


def test_country_yoy_growth(shop):
    assert rows(analyses.country_yoy_growth(shop)) == [
        ("US", 140.0, 30.0, -110.0, -78.6),
        ("France", 40.0, 0.0, -40.0, -100.0),
        ("UK", 90.0, 0.0, -90.0, -100.0),
    ]


def test_repeat_buyer_share(shop):
    assert rows(analyses.repeat_buyer_share(shop)) == [
        ("retail", "one-time", 1, 40.0, 40.0, 23.5),
        ("retail", "repeat", 1, 130.0, 130.0, 76.5),
        ("wholesale", "one-time", 1, 40.0, 40.0, 26.7),
        ("wholesale", "repeat", 1, 110.0, 110.0, 73.3),
    ]


def test_basket_size(shop):
    assert rows(analyses.basket_size(shop, min_orders=4)) == [("US", "retail", 4, 1.5, 2.5, 42.5, 90.0)]
    assert rows(analyses.basket_size(shop)) == []


def test_cohort_retention(shop):
    assert rows(analyses.cohort_retention(shop)) == [
        ("2022-01", 2, "2022-01", 2, 100.0),
        ("2022-01", 2, "2022-02", 1, 50.0),
        ("2022-01", 2, "2022-03", 1, 50.0),
        ("2022-01", 2, "2023-02", 1, 50.0),
        ("2022-06", 1, "2022-06", 1, 100.0),
        ("2022-06", 1, "2023-02", 1, 100.0),
    ]


def test_top_products_per_category(shop):
    assert rows(analyses.top_products_per_category(shop)) == [
        ("Beauty", 1, "Product 4", 5.0, 12, 60.0, 48.0, 80.0, 4),
        ("Books", 1, "Product 1", 10.0, 6, 60.0, 36.0, 60.0, 1),
        ("Books", 1, "Product 2", 20.0, 3, 60.0, 30.0, 50.0, 2),
        ("Sports", 1, "Product 3", 50.0, 3, 140.0, 5.0, 3.6, 3),
    ]
    assert len(rows(analyses.top_products_per_category(shop, n=1))) == 4


def test_every_analysis_runs_on_empty_tables(spark):
    empty = Tables(**{name: spark.createDataFrame([], SCHEMAS[table]) for table, name in (
        ("shop_customers", "customers"), ("shop_products", "products"), ("shop_orders", "orders"),
        ("shop_order_items", "order_items"), ("shop_returns", "returns"), ("shop_order_status_log", "status_log"),
    )})
    for name, fn in analyses.ANALYSES.items():
        assert fn(empty).collect() == [], name


def test_zero_revenue_month_gives_no_growth(spark, shop):
    # made-up extra order: a completed March 2023 order whose only line is free
    extra_order = spark.createDataFrame([(11, 1, dt.date(2023, 3, 1), "completed", "US")], SCHEMAS["shop_orders"])
    extra_line = spark.createDataFrame([(12, 11, 1, 1, Decimal("0.00"))], SCHEMAS["shop_order_items"])
    t = Tables(
        customers=shop.customers,
        products=shop.products,
        orders=shop.orders.unionByName(extra_order),
        order_items=shop.order_items.unionByName(extra_line),
        returns=shop.returns,
        status_log=shop.status_log,
    )
    last = rows(analyses.monthly_revenue_trend(t))[-1]
    assert last == ("2023-03", 0.0, 50.0, -100.0)


def test_tiles_with_buyers_not_divisible_by_four(spark, shop):
    # four buyers in the fixture; drop one to get three: tiles 1, 2, 3 of one buyer each
    t = Tables(
        customers=shop.customers.filter("customer_id <> 4"),
        products=shop.products,
        orders=shop.orders,
        order_items=shop.order_items,
        returns=shop.returns,
        status_log=shop.status_log,
    )
    got = rows(analyses.ltv_quartiles_by_segment(t))
    assert [(r[0], r[1], r[2]) for r in got] == [("retail", 1, 1), ("retail", 3, 1), ("wholesale", 2, 1)]


def test_lapsed_buyers(shop):
    got = customers.lapsed_buyers(shop, as_of="2023-03-01", days=30).select("customer_id", "days_since", "revenue")
    # customer 2's later order has no lines and customer 1 bought nine days before; customer 3 28 days before
    assert rows(got.orderBy("customer_id")) == [(2, 394, 40), (4, 243, 40)]


def test_order_status_mix_by_month(shop):
    got = rows(trends.order_status_mix_by_month(shop))
    assert [r[:3] for r in got if r[0] in ("2021-12", "2022-01", "2023-02", "2023-05")] == [
        ("2021-12", "cancelled", 1), ("2022-01", "completed", 2), ("2023-02", "completed", 2), ("2023-05", "processing", 1)
    ]
    assert all(r[3] == 100 for r in got)


def test_gross_to_net_revenue(shop):
    got = {r[0]: [int(v) for v in r[1:]] for r in rows(flows.gross_to_net_revenue(shop))}
    # order 1 (90) has two returns and counts once; returned order 7 was cancelled, so nothing of it is taken off
    assert got["2022-01"] == [130, 0, 0, 0, 130, 90, 40]
    assert got["2021-12"] == [50, 50, 0, 0, 0, 0, 0]
    assert got["2023-05"] == [10, 0, 10, 0, 0, 0, 0]


def test_revenue_bridge(shop):
    got = {r[:2]: (r[2], *map(int, r[3:])) for r in rows(flows.revenue_bridge(shop))}
    # customer 1: 100 then 30; customer 2: 40, then nothing; customer 3: 90 then 20; customer 4: 40, then nothing
    assert got == {
        ("retail", "shrunk"): (1, 100, 30, -70),
        ("retail", "lost"): (1, 40, 0, -40),
        ("wholesale", "shrunk"): (1, 90, 20, -70),
        ("wholesale", "lost"): (1, 40, 0, -40),
    }


def test_next_order_categories(shop):
    got = {r[:2]: r[2:] for r in rows(flows.next_order_categories(shop))}
    # customer 1: Books and Sports, Books 54 days later, Books 352 days later; customer 3: Sports, Beauty 216 days later
    assert got == {
        ("Books", "Books"): (2, 100.0, 203.0),
        ("Sports", "Books"): (1, 50.0, 54.0),
        ("Sports", "Beauty"): (1, 50.0, 216.0),
    }


def test_order_backlog_by_day(spark, shop):
    # made up for the test: order 1 waits two days, order 2 opens and closes within one
    at = dt.datetime.fromisoformat
    log = [
        (1, 1, "processing", at("2023-01-01T10:00:00+00:00"), "web"),
        (2, 2, "processing", at("2023-01-02T10:00:00+00:00"), "web"),
        (3, 2, " Completed", at("2023-01-02T12:00:00+00:00"), "web"),
        (4, 1, "completed", at("2023-01-03T00:00:00+00:00"), "web"),
        (4, 1, "completed", at("2023-01-03T00:00:00+00:00"), "web"),
    ]
    t = Tables(status_log=spark.createDataFrame(log, SCHEMAS["shop_order_status_log"]))
    got = [(r.day.day, r.opened, r.closed, r.open_orders) for r in flows.order_backlog_by_day(t).orderBy("day").collect()]
    assert got == [(1, 1, 0, 1), (2, 0, 0, 1), (3, 0, 1, 0)]
