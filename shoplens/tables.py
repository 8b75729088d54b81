"""Declared schemas of the six commerce tables and the bundle that carries them.

Every job takes a :class:`Tables` bundle of lazy DataFrames. Loading goes
through :func:`shoplens.sources.commerce.load_tables`, which reads each table
under the schema declared here and refuses files whose columns differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("segment", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("cost", MONEY),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("shipping_country", T.StringType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]
)

RETURNS = T.StructType(
    [
        T.StructField("return_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("return_date", T.DateType()),
    ]
)

STATUS_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

# Stored table name -> declared schema, in load order.
SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "shop_order_items": ORDER_ITEMS,
    "shop_returns": RETURNS,
    "shop_order_status_log": STATUS_LOG,
}

# Exports of sales channels and of the site beside the shop; only jobs that need them read them.
CHANNEL_SCHEMAS: dict[str, T.StructType] = {
    "shop_market_accounts": T.StructType(
        [
            T.StructField("account_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("opened_date", T.DateType()),
        ]
    ),
    "events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("props", T.StringType()),
        ]
    ),
}


def schema_of(table: str) -> T.StructType:
    """Declared schema of a stored table."""
    return SCHEMAS[table] if table in SCHEMAS else CHANNEL_SCHEMAS[table]


# The only status text that makes an order a completed sale.
COMPLETED = "completed"


# Attribute name of each stored table in a Tables bundle.
SHORT_NAMES: dict[str, str] = {
    "shop_customers": "customers",
    "shop_products": "products",
    "shop_orders": "orders",
    "shop_order_items": "order_items",
    "shop_returns": "returns",
    "shop_order_status_log": "status_log",
}


class Tables:
    """The six commerce tables as lazy DataFrames, by short name (``t.orders``).

    Tables are given directly or produced by ``loader(table_name)`` on first
    use, so a job that reads two tables never opens the other four.
    """

    def __init__(
        self,
        customers: DataFrame | None = None,
        products: DataFrame | None = None,
        orders: DataFrame | None = None,
        order_items: DataFrame | None = None,
        returns: DataFrame | None = None,
        status_log: DataFrame | None = None,
        *,
        loader: Callable[[str], DataFrame] | None = None,
    ):
        given = (customers, products, orders, order_items, returns, status_log)
        self._frames = {name: df for name, df in zip(SCHEMAS, given) if df is not None}
        self._loader = loader
        # derived frames that jobs running several queries over the same tables may share
        self.shared: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError("table %s was not given" % name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("shop_order_items")

    @property
    def returns(self) -> DataFrame:
        return self.table("shop_returns")

    @property
    def status_log(self) -> DataFrame:
        return self.table("shop_order_status_log")

    def by_table_name(self) -> dict[str, DataFrame]:
        """Stored table name -> DataFrame, in the order of :data:`SCHEMAS`."""
        return {name: self.table(name) for name in SCHEMAS}

    @staticmethod
    def from_table_names(frames: dict[str, DataFrame]) -> "Tables":
        return Tables(**{SHORT_NAMES[t]: df for t, df in frames.items()})
