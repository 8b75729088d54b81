"""Loading, writing, exporting, and the versioned table behind merges and upserts."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from shoplens.plans import analyses, status
from shoplens.sources import commerce, versioned
from shoplens.tables import SCHEMAS

from conftest import duck_rows


def test_load_registers_tables_and_counts(spark, odd):
    t = commerce.load_tables(spark, odd, register=True)
    counts = {r.table_name: r.row_count for r in commerce.table_row_counts(t).collect()}
    for name in SCHEMAS:
        assert counts[name] == duck_rows(odd, "SELECT COUNT(*) FROM %s" % name)[0][0]
        assert spark.table(name).count() == counts[name]


def test_load_rejects_missing_and_mistyped_columns(spark, odd, scratch_dir):
    for name in SCHEMAS:
        shutil.copy("%s/%s.parquet" % (odd, name), "%s/%s.parquet" % (scratch_dir, name))
    orders = spark.read.parquet(odd + "/shop_orders.parquet")
    bad = scratch_dir + "/bad"
    os.makedirs(bad)
    for name in SCHEMAS:
        shutil.copy("%s/%s.parquet" % (odd, name), "%s/%s.parquet" % (bad, name))
    os.remove(bad + "/shop_orders.parquet")
    # a deliberately mistyped copy of the orders table, made up for the test
    orders.withColumn("customer_id", F.col("customer_id").cast("int")).toPandas().to_parquet(
        bad + "/shop_orders.parquet"
    )
    with pytest.raises(commerce.TableSchemaError, match="shop_orders"):
        commerce.load_tables(spark, bad, register=True)
    with pytest.raises(commerce.TableSchemaError, match="shop_orders"):
        commerce.load_tables(spark, bad).orders  # lazily loaded tables are checked on first use
    os.remove(bad + "/shop_orders.parquet")
    with pytest.raises(commerce.TableSchemaError, match="shop_orders"):
        commerce.load_tables(spark, bad, register=True)
    assert commerce.load_tables(spark, scratch_dir).orders.count() == orders.count()


def test_write_round_trip_and_rerun(spark, odd, scratch_dir):
    t = commerce.load_tables(spark, odd)
    first = sorted(commerce.write_tables(t, scratch_dir).collect())
    second = sorted(commerce.write_tables(t, scratch_dir).collect())
    assert first == second
    back = commerce.load_tables(spark, scratch_dir, register=False)
    for name, df in t.by_table_name().items():
        other = back.by_table_name()[name]
        assert other.schema.simpleString() == df.schema.simpleString()
        assert other.exceptAll(df).count() == 0 and df.exceptAll(other).count() == 0


def test_export_writes_json_with_nulls(spark, odd, scratch_dir):
    t = commerce.load_tables(spark, odd)
    reports = {name: (lambda fn=fn: fn(t)) for name, fn in analyses.ANALYSES.items()}
    out = {r.report: r.row_count for r in commerce.export_results(reports, scratch_dir).collect()}
    again = {r.report: r.row_count for r in commerce.export_results(reports, scratch_dir).collect()}
    assert out == again and set(out) == set(analyses.ANALYSES)
    assert out["category_profitability"] == analyses.category_profitability(t).count()
    trend = [json.loads(line) for f in sorted(os.listdir(scratch_dir + "/monthly_revenue_trend"))
             if f.endswith(".json") for line in open(scratch_dir + "/monthly_revenue_trend/" + f)]
    assert any(r["prev_month_revenue"] is None for r in trend)
    assert all(set(r) == {"month", "revenue", "prev_month_revenue", "mom_growth_pct"} for r in trend)


def test_upsert_resumes_after_stop_and_ignores_reruns(spark, odd, scratch_dir):
    t = commerce.load_tables(spark, odd)
    updates = t.orders.withColumn("increment", F.col("order_date").cast("string"))
    dates = [r.increment for r in updates.select("increment").distinct().collect()]
    dates.reverse()  # any sequence works
    target = scratch_dir + "/orders"
    versioned.upsert_increments(spark, target, updates, dates, "order_id", batch_size=200, stop_after_batches=2)
    assert len(versioned.committed_increments(spark, target)) == 400
    result = versioned.upsert_increments(spark, target, updates, dates, "order_id", batch_size=200)
    result = versioned.upsert_increments(spark, target, updates, dates, "order_id", batch_size=200)
    assert result.count() == t.orders.count()
    assert result.exceptAll(t.orders).count() == 0


def test_upsert_replaces_existing_rows(spark, scratch_dir):
    rows = [(1, "a", "d1"), (2, "b", "d1"), (1, "c", "d2"), (3, "d", "d2")]
    updates = spark.createDataFrame(rows, "order_id long, status string, increment string")
    target = scratch_dir + "/t"
    out = versioned.upsert_increments(spark, target, updates, ["d1"], "order_id")
    assert sorted(out.collect()) == [(1, "a"), (2, "b")]
    out = versioned.upsert_increments(spark, target, updates, ["d1", "d2"], "order_id")
    assert sorted(out.collect()) == [(1, "c"), (2, "b"), (3, "d")]


def test_upsert_rewrites_only_the_ranges_it_touches(spark, odd, scratch_dir):
    orders = commerce.load_tables(spark, odd).orders
    low, high = orders.agg(F.min("order_id"), F.max("order_id")).first()
    size = (high - low) // 8
    target = scratch_dir + "/orders"
    versioned.commit(spark, target, orders.limit(5))  # not kept in ranges yet
    first = orders.withColumn("increment", F.lit("all"))
    assert versioned.upsert_increments(spark, target, first, ["all"], "order_id", range_size=size).exceptAll(orders).isEmpty()
    before = set(versioned.read_current(spark, target).inputFiles())

    late = orders.filter(F.col("order_id") == high).withColumn("status", F.lit("late")).withColumn("increment", F.lit("late"))
    result = versioned.upsert_increments(spark, target, late, ["late"], "order_id", range_size=size)
    expected = orders.withColumn("status", F.when(F.col("order_id") == high, "late").otherwise(F.col("status")))
    assert result.count() == orders.count() and result.exceptAll(expected).isEmpty()
    number = high // size
    assert before - set(result.inputFiles()) == {f for f in before if "/key_range=%d/" % number in f}
    assert len({f.split("/key_range=")[1].split("/")[0] for f in before}) >= 8


def test_status_update_in_place_is_idempotent(spark, odd, scratch_dir):
    t = commerce.load_tables(spark, odd)
    target = scratch_dir + "/orders"
    versioned.commit(spark, target, t.orders.withColumn("status_changed_at", F.lit(None).cast("timestamp")))
    log = status.events(t)

    def change(current):
        return status.apply_status_updates(current.drop("status_changed_at"), log)

    once = versioned.update_in_place(spark, target, change, "log-1").collect()
    twice = versioned.update_in_place(spark, target, change, "log-1").collect()
    assert sorted(once) == sorted(twice)
    assert len(once) == t.orders.count()


@pytest.mark.parametrize("fmt", ["orc", "json", "csv"])
def test_round_trip_in_other_formats(spark, odd, scratch_dir, fmt):
    t = commerce.load_tables(spark, odd)
    written = {r.table_name: r.row_count for r in commerce.write_tables(t, scratch_dir, fmt=fmt).collect()}
    back = commerce.load_tables(spark, scratch_dir, fmt=fmt)
    for name, df in t.by_table_name().items():
        other = back.by_table_name()[name]
        assert written[name] == df.count()
        assert [f.dataType for f in other.schema] == [f.dataType for f in df.schema]
        assert other.exceptAll(df).count() == 0 and df.exceptAll(other).count() == 0


def test_command_line_runs_a_job(spark, odd, scratch_dir):
    from shoplens import cli

    assert "category_profitability" in cli.job_names() and "stream_monthly_revenue" in cli.job_names()
    cli.main(["category_profitability", odd, scratch_dir + "/out", "--format", "json"])
    saved = spark.read.json(scratch_dir + "/out")
    assert saved.count() == analyses.category_profitability(commerce.load_tables(spark, odd)).count()


def _copy_orders(spark, folder, rows):
    rows.write.mode("overwrite").parquet(folder + "/shop_orders.parquet")


def test_orders_arriving_late_for_a_committed_date_are_loaded(spark, sf001, scratch_dir):
    from shoplens import jobs
    from shoplens.sources.storage import job_folder

    orders = commerce.load_tables(spark, sf001).orders.orderBy("order_id").limit(300).checkpoint()
    late = orders.orderBy("order_id").limit(1).first().order_id
    _copy_orders(spark, scratch_dir, orders.filter(F.col("order_id") != late))
    assert jobs.incremental_orders_upsert(spark, scratch_dir).count() == 299
    _copy_orders(spark, scratch_dir, orders)
    assert sorted(jobs.incremental_orders_upsert(spark, scratch_dir).collect()) == sorted(orders.collect())
    target = job_folder(spark, "incremental_orders_upsert", scratch_dir) + "/orders"
    versions = versioned.commit_log(spark, target).count()
    jobs.incremental_orders_upsert(spark, scratch_dir)
    assert versioned.commit_log(spark, target).count() == versions


def test_new_status_events_are_applied_and_an_unchanged_run_writes_nothing(spark, sf001, scratch_dir):
    from shoplens import jobs
    from shoplens.sources.storage import job_folder

    t = commerce.load_tables(spark, sf001)
    _copy_orders(spark, scratch_dir, t.orders)
    one = t.orders.first().order_id
    log = t.status_log.filter(F.col("order_id") != one)
    log.write.parquet(scratch_dir + "/shop_order_status_log.parquet")
    assert jobs.apply_order_status_updates(spark, scratch_dir).filter(F.col("order_id") == one).first().status_changed_at is None
    # an event made up for the test
    event = spark.sql("SELECT -5L AS event_id, %dL AS order_id, 'cancelled' AS status, timestamp'2030-01-01' AS changed_at, 'web' AS source" % one)
    event.write.mode("append").parquet(scratch_dir + "/shop_order_status_log.parquet")
    assert jobs.apply_order_status_updates(spark, scratch_dir).filter(F.col("order_id") == one).first().status == "cancelled"
    target = job_folder(spark, "apply_order_status_updates", scratch_dir) + "/orders"
    versions = versioned.commit_log(spark, target).count()
    jobs.apply_order_status_updates(spark, scratch_dir)
    assert versioned.commit_log(spark, target).count() == versions


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_tables_with_other_columns_are_refused(spark, sf001, scratch_dir, fmt):
    orders = commerce.load_tables(spark, sf001).orders.limit(20)
    swapped = orders.select("customer_id", "order_id", "order_date", "status", "shipping_country")
    mistyped = orders.withColumn("order_id", F.concat(F.lit("no-"), "order_id"))
    cases = [orders.drop("status"), mistyped] + ([swapped] if fmt == "csv" else [])
    for i, rows in enumerate(cases):
        folder = "%s/%d" % (scratch_dir, i)
        rows.write.option("header", True).format(fmt).save(folder + "/shop_orders")
        with pytest.raises(commerce.TableSchemaError, match="shop_orders"):
            commerce.read_table(spark, folder, "shop_orders", fmt)
