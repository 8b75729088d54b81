"""Tables built once for other teams: a sales warehouse, and accounts merged into persons.

Both write their tables to a folder, replacing what an earlier run left there,
and return the main one as stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.labels import month_label
from shoplens.operators.joins import join_dimension, join_large, row_count
from shoplens.plans.facts import LINE_COLUMNS, buyer_totals
from shoplens.plans.quality import DOMAINS
from shoplens.tables import Tables

MONEY = "decimal(38,2)"
COUNTRIES = DOMAINS["shop_customers", "country"]
SEGMENTS = DOMAINS["shop_customers", "segment"]
CATEGORIES = DOMAINS["shop_products", "category"]


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing earlier content, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unified(text: str, spellings: Iterable[str]) -> Column:
    """``text`` in its documented spelling if it differs only by letter case and outer spaces, else as stored."""
    found = F.lit(None).cast("string")
    for spelling in spellings:
        found = F.when(F.lower(F.trim(F.col(text))) == spelling.lower(), spelling).otherwise(found)
    return F.coalesce(found, F.col(text)).alias(text)


def build_sales_warehouse(t: Tables, folder: str) -> DataFrame:
    """Write customer, product and date dimensions, the sales fact table and the lines that fit no order.

    Returns the fact table: one row per order line, in any order status. Ids
    that name no customer or product become null. Orders meet their customers
    first, so the lines are shuffled once, on ``order_id``.
    """
    customers = t.customers.withColumns({"country": unified("country", COUNTRIES), "segment": unified("segment", SEGMENTS)})
    customers = _stored(customers, folder + "/customers")
    products = _stored(t.products.withColumn("category", unified("category", CATEGORIES)), folder + "/products")

    span = t.orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).filter("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    parts = [F.year("date").alias("year"), F.quarter("date").alias("quarter"), month_label("date").alias("month"), F.weekday("date").alias("weekday")]
    _stored(days.select("date", *parts), folder + "/dates")

    known = customers.select(F.col("customer_id").alias("known_customer"), "segment")
    orders = t.orders.withColumn("shipping_country", unified("shipping_country", COUNTRIES))
    orders = orders.join(known, F.col("customer_id") == F.col("known_customer"), "left").drop("customer_id")
    orders = orders.withColumn("placed", F.lit(True))
    lines = join_large(t.order_items.select(*LINE_COLUMNS), orders, "order_id", "left", rows=row_count(t.order_items)).distinct()
    # both outputs come from one stored join
    lines = _stored(lines, folder + "/lines_with_orders")
    _stored(lines.filter("placed IS NULL").select(*LINE_COLUMNS), folder + "/lines_without_order")

    catalog = products.select("product_id", F.col("product_id").alias("known_product"), "category", "cost")
    sales = join_dimension(lines.filter("placed"), catalog, "product_id", "left")
    fact = sales.select(
        "item_id",
        "order_id",
        "order_date",
        "status",
        F.col("known_customer").alias("customer_id"),
        "segment",
        "shipping_country",
        F.col("known_product").alias("product_id"),
        "category",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast(MONEY).alias("revenue"),
        (F.col("quantity") * (F.col("unit_price") - F.col("cost"))).cast(MONEY).alias("profit"),
    )
    return _stored(fact, folder + "/sales")


def merge_duplicate_accounts(t: Tables, folder: str) -> DataFrame:
    """One row per person: its accounts, completed orders, revenue, order dates and buyer type.

    Accounts with one email address, apart from letter case and outer white
    space, belong to one person, named by the smallest of their ids. The
    account-to-person table and the orders under their person's id are written
    to ``folder`` for other jobs.
    """
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    # an account without an address gets a key of its own, which no trimmed address can equal
    key = F.when(email != "", email).otherwise(F.concat(F.lit(" "), "customer_id"))
    accounts = t.customers.select("customer_id", key.alias("key"))
    persons = accounts.groupBy("key").agg(F.min("customer_id").alias("person_id"))
    persons = _stored(accounts.join(persons, "key").select("customer_id", "person_id"), folder + "/persons")

    orders = t.orders.join(persons, "customer_id").withColumn("customer_id", F.col("person_id"))
    orders = _stored(orders.select(*t.orders.columns), folder + "/orders")
    bought = buyer_totals(Tables(orders=orders, order_items=t.order_items))
    ids = persons.groupBy(F.col("person_id").alias("customer_id")).agg(F.sort_array(F.collect_list("customer_id")).alias("account_ids"))
    return ids.join(bought, "customer_id", "left").select(
        "customer_id",
        "account_ids",
        F.coalesce("order_count", F.lit(0)).alias("completed_orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        "first_order_date",
        "last_order_date",
        F.when(F.col("order_count") == 1, "one-time").when(F.col("order_count") > 1, "repeat").alias("buyer_type"),
    )
