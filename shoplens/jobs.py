"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls. Each loads the commerce tables
from the folder under their declared schemas, runs one operator with its
default parameters and returns the result DataFrame (lazy unless the job's
purpose is to write). Jobs that write have one folder each per input folder,
under the session's shared checkpoint folder: a rerun resumes a stream or an
upsert where it stopped, and replaces an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.labels import utc_day

from shoplens.plans import accounts, analyses, anomalies, approx, baskets, communities, customers, demand, facts, flows, intervals
from shoplens.plans import models, prospects, quality, retention, returns, sketches, status, trends, visits, warehouse
from shoplens.sources import commerce, generate, versioned
from shoplens.sources.storage import job_folder
from shoplens.streaming import jobs as streams
from shoplens.tables import SCHEMAS

# Order ids that are stored, and rewritten, together: some 100 MB of orders.
ORDERS_PER_RANGE = 5_000_000


def _tables(spark: SparkSession, folder: str):
    return commerce.load_tables(spark, folder)


# --- the ten business analyses -------------------------------------------------


def category_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.category_profitability(_tables(spark, folder))


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.monthly_revenue_trend(_tables(spark, folder))


def ltv_quartiles_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.ltv_quartiles_by_segment(_tables(spark, folder))


def top_customers_share(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_customers_share(_tables(spark, folder))


def category_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.category_return_rates(_tables(spark, folder))


def country_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.country_yoy_growth(_tables(spark, folder))


def repeat_buyer_share(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.repeat_buyer_share(_tables(spark, folder))


def basket_size(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.basket_size(_tables(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.cohort_retention(_tables(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_products_per_category(_tables(spark, folder))


# --- shared derived tables -------------------------------------------------------


def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return facts.sales_lines(_tables(spark, folder))


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return facts.customer_lifetime(_tables(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return facts.order_totals(_tables(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return facts.product_performance(_tables(spark, folder))


def revenue_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return facts.revenue_by_period(_tables(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.customer_cohorts(_tables(spark, folder))


# --- customers ----------------------------------------------------------------------


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rfm_scores(_tables(spark, folder))


def repeat_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_purchase_intervals(_tables(spark, folder))


def signup_conversion_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers.signup_conversion_by_month(_tables(spark, folder))


def cross_border_orders(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cross_border_orders(_tables(spark, folder))


def lapsed_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.lapsed_buyers(_tables(spark, folder))


def top_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_customers_per_country(_tables(spark, folder))


def customer_ltv_quartile(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_ltv_quartile(_tables(spark, folder))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_360(_tables(spark, folder))


def customer_360_partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the 360 view partitioned by country and signup year to the job folder."""
    out = job_folder(spark, "customer_360_partitioned_export", folder) + "/customer_360"
    return customers.customer_360_partitioned_export(_tables(spark, folder), out)


def revenue_pareto_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return customers.revenue_pareto_cutoff(_tables(spark, folder))


# --- data quality -------------------------------------------------------------------


def validate_commerce_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_commerce_tables(_tables(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domains(_tables(spark, folder))


def check_returns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_returns(_tables(spark, folder))


def check_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_dates(_tables(spark, folder))


def duplicate_accounts_by_email(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_accounts_by_email(_tables(spark, folder))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Writes clean and quarantined lines to the job folder; returns counts per reason."""
    return quality.quarantine_invalid_rows(_tables(spark, folder), job_folder(spark, "quarantine_invalid_rows", folder))


def dedupe_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the deduplicated lines table to the job folder and returns it as stored."""
    out = job_folder(spark, "dedupe_order_items", folder) + "/order_items"
    quality.dedupe_order_items(_tables(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- sales trends, returns, status log ------------------------------------------------


def country_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.country_monthly_revenue(_tables(spark, folder))


def category_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return trends.category_yoy_growth(_tables(spark, folder))


def price_realisation_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return trends.price_realisation_by_category(_tables(spark, folder))


def order_status_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.order_status_mix_by_month(_tables(spark, folder))


def cohort_retention_by_offset(spark: SparkSession, folder: str) -> DataFrame:
    return trends.cohort_retention_by_offset(_tables(spark, folder))


def category_margin_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.category_margin_by_month(_tables(spark, folder))


def segment_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return returns.segment_return_rates(_tables(spark, folder))


def return_reasons_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return returns.return_reasons_by_category(_tables(spark, folder))


def return_lag_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return returns.return_lag_by_category(_tables(spark, folder))


def status_snapshot_vs_log(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_snapshot_vs_log(_tables(spark, folder))


def stale_processing_orders(spark: SparkSession, folder: str) -> DataFrame:
    return status.stale_processing_orders(_tables(spark, folder))


def order_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    return status.order_fulfilment_times(_tables(spark, folder))


# --- loading, writing, exporting -------------------------------------------------------


def load_commerce_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the six tables under their declared schemas, registers them for SQL, counts rows."""
    commerce.load_tables(spark, folder, register=True)
    return commerce.row_counts({name: spark.table(name) for name in commerce.SCHEMAS})


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return commerce.table_row_counts(_tables(spark, folder))


def write_commerce_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-loads the six tables into the job folder; returns rows written per table."""
    return commerce.write_tables(_tables(spark, folder), job_folder(spark, "write_commerce_tables", folder))


def export_report_results(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the ten analyses as JSON under the job folder; returns rows per report."""
    t = _tables(spark, folder)
    shared = facts.share_counted_lines(t)  # the ten reports read one copy of the counted lines
    reports = {name: (lambda fn=fn: fn(t)) for name, fn in analyses.ANALYSES.items()}
    try:
        return commerce.export_results(reports, job_folder(spark, "export_report_results", folder))
    finally:
        shared.unpersist()


# --- revenue and order flows ---------------------------------------------------------


def gross_to_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return flows.gross_to_net_revenue(_tables(spark, folder))


def restate_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return flows.restate_revenue(_tables(spark, folder))


def order_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return flows.order_backlog_by_day(_tables(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return flows.revenue_bridge(_tables(spark, folder))


def next_order_categories(spark: SparkSession, folder: str) -> DataFrame:
    return flows.next_order_categories(_tables(spark, folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    return flows.revenue_cube(_tables(spark, folder))


# --- tables for other teams -----------------------------------------------------------


def build_sales_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Writes dimensions and the sales fact table to the job folder; returns the fact table."""
    return warehouse.build_sales_warehouse(_tables(spark, folder), job_folder(spark, "build_sales_warehouse", folder))


def merge_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each account's person and the orders per person to the job folder; returns the persons."""
    return warehouse.merge_duplicate_accounts(_tables(spark, folder), job_folder(spark, "merge_duplicate_accounts", folder))


# --- demand ---------------------------------------------------------------------------


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand.forecast_product_demand(_tables(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    return demand.recommend_products(_tables(spark, folder))


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return prospects.customer_value_forecast(_tables(spark, folder))


# --- visits ---------------------------------------------------------------------------


def event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return visits.event_sessions(commerce.read_table(spark, folder, "events"))


# --- merges and upserts --------------------------------------------------------------


def apply_order_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the orders into a versioned table, then updates it in place from the status log.

    Both steps are recorded with the contents they applied: new orders or events
    are applied by the next run, and a run over unchanged tables writes nothing.
    """
    t = _tables(spark, folder)
    target = job_folder(spark, "apply_order_status_updates", folder) + "/orders"
    orders = "orders:" + versioned.content_id(t.orders)
    if orders not in versioned.committed_increments(spark, target):
        versioned.commit(spark, target, t.orders.withColumn("status_changed_at", F.lit(None).cast("timestamp")), [orders])
    log = status.events(t)

    def change(current: DataFrame) -> DataFrame:
        return status.apply_status_updates(current.drop("status_changed_at"), log)

    note = "%s log:%s" % (orders, versioned.content_id(t.status_log))
    return versioned.update_in_place(spark, target, change, note)


def incremental_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the orders one order date at a time into a versioned table, merging by order_id.

    Increments are applied oldest date first, a year of them at a time, each rewriting only
    the ranges of order ids it has orders in. A date is recorded with its contents: rows that arrive late for a
    committed date make it pending again, and a rerun over unchanged orders writes nothing.
    """
    t = _tables(spark, folder)
    target = job_folder(spark, "incremental_orders_upsert", folder) + "/orders"
    contents = versioned.content_columns(t.orders)
    days = t.orders.groupBy("order_date").agg(*contents).select("order_date", F.concat_ws(":", "order_date", "rows", "hash").alias("increment"))
    # one id per calendar day: bounded by the length of the data period
    ids = {r.order_date: r.increment for r in days.orderBy("order_date").collect()}
    named = spark.createDataFrame(list(ids.items()), days.schema)
    updates = t.orders.join(F.broadcast(named), "order_date").select(*t.orders.columns, "increment")
    return versioned.upsert_increments(spark, target, updates, list(ids.values()), "order_id", batch_size=366, range_size=ORDERS_PER_RANGE)


# --- streams ------------------------------------------------------------------------------


def stream_order_items_dedup(spark: SparkSession, folder: str) -> DataFrame:
    base = job_folder(spark, "stream_order_items_dedup", folder)
    return streams.order_items_dedup(spark, folder, base + "/order_items", base + "/checkpoint")


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    base = job_folder(spark, "stream_monthly_revenue", folder)
    orders = commerce.read_table(spark, folder, "shop_orders")
    return streams.monthly_revenue(spark, folder, orders, base + "/result", base + "/checkpoint")


def stream_current_order_status(spark: SparkSession, folder: str) -> DataFrame:
    base = job_folder(spark, "stream_current_order_status", folder)
    return streams.current_order_status(spark, folder, base + "/result", base + "/checkpoint")


def stream_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    base = job_folder(spark, "stream_fulfilment_times", folder)
    return streams.fulfilment_times(spark, folder, base + "/result", base + "/checkpoint")


def stream_daily_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = job_folder(spark, "stream_daily_status_counts", folder)
    return streams.daily_status_counts(spark, folder, base + "/result", base + "/checkpoint")


def stream_late_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and status: events counted on time and events diverted to quarantine."""
    base = job_folder(spark, "stream_late_event_quarantine", folder)
    counts, quarantine = streams.late_event_quarantine(spark, folder, base + "/result", base + "/checkpoint")
    late = quarantine.groupBy(utc_day("changed_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("quarantined")
    )
    return counts.join(late, ["day", "status"], "full").select(
        "day",
        "status",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
    )


# --- approximate answers -------------------------------------------------------------------


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_month(_tables(spark, folder))


def approx_ltv_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_ltv_quantiles(_tables(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(_tables(spark, folder))


def sampled_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return approx.sampled_country_revenue(_tables(spark, folder))


def approx_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cohort_retention(_tables(spark, folder))


# --- baskets and models ----------------------------------------------------------------------


def product_co_purchase_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_co_purchase_pairs(_tables(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_itemsets(_tables(spark, folder))


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    return communities.product_communities(_tables(spark, folder))


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_kmeans_segments(_tables(spark, folder))


def repeat_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.repeat_purchase_propensity(_tables(spark, folder))


def return_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.return_risk_model(_tables(spark, folder))


# --- generation and partitioned writes ----------------------------------------------------------


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic orders for the stored customers."""
    return generate.generate_orders(_tables(spark, folder).customers)


def generate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic lines for the stored orders from the stored catalog."""
    t = _tables(spark, folder)
    return generate.generate_order_items(t.orders, t.products)


def generate_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic returns for the stored completed orders."""
    return generate.generate_returns(_tables(spark, folder).orders)


def write_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Writes completed sales lines partitioned by month to the job folder; reports each month."""
    out = job_folder(spark, "write_sales_by_month", folder) + "/sales_by_month"
    return commerce.write_sales_by_month(facts.sales_lines(_tables(spark, folder)), out)


# --- waiting times, certainty and oddities --------------------------------------------------------


def repeat_purchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    return retention.repeat_purchase_survival(_tables(spark, folder))


def returns_by_status_at_return(spark: SparkSession, folder: str) -> DataFrame:
    return returns.returns_by_status_at_return(_tables(spark, folder))


def link_similar_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Links marketplace accounts to the shop's customers."""
    return accounts.link_similar_accounts(commerce.read_table(spark, folder, "shop_market_accounts"), _tables(spark, folder).customers)


def revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.revenue_anomalies(_tables(spark, folder))


def stored_buyer_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Stores each month's buyer sketch in the job folder and estimates the buyers of every run of months from them."""
    target = job_folder(spark, "stored_buyer_sketches", folder) + "/sketches"
    return sketches.buyers_by_period(sketches.store_buyer_sketches(_tables(spark, folder), target))


def revenue_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.revenue_confidence_intervals(_tables(spark, folder))
