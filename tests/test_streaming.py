"""Streaming jobs keep exactly-once results across a stop and restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.sources.marketplace import SCHEMAS, read_table
from orderlens.streaming import orders as jobs


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The orders table split into four arriving batches by a hash of the order id."""
    base = tempfile.mkdtemp(prefix="stream-")
    orders = read_table(spark, sf0001, "shop_orders")
    parts = orders.withColumn("_p", F.pmod(F.hash("order_id"), F.lit(4)))
    batches = [parts.where(F.col("_p") == i).drop("_p") for i in range(4)]
    return base, batches, read_table(spark, sf0001, "shop_orders")


def feed(batch, landing_dir):
    batch.coalesce(1).write.mode("append").parquet(landing_dir)


def test_ingest_survives_restart_and_repeats(spark, landing):
    base, batches, orders = landing
    src, sink, ck = f"{base}/in", f"{base}/bronze", f"{base}/ck"
    feed(batches[0], src)
    feed(batches[1], src)
    stream = spark.readStream.schema(SCHEMAS["shop_orders"]).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.start_order_ingest(stream, sink, ck).awaitTermination()
    feed(batches[2], src)
    feed(batches[3], src)
    feed(batches[0], src)   # the first batch delivered again
    stream = spark.readStream.schema(SCHEMAS["shop_orders"]).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.start_order_ingest(stream, sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == orders.select("order_id").distinct().count()
    assert got.exceptAll(orders.distinct()).count() == 0


def test_alerts_once_across_restarts(spark, landing):
    base, batches, orders = landing
    src, sink, ck = f"{base}/in2", f"{base}/alerts", f"{base}/ck2"
    for b in batches[:2]:
        feed(b, src)
    stream = spark.readStream.schema(SCHEMAS["shop_orders"]).parquet(src)
    jobs.start_late_delivery_alerts(stream, sink, ck).awaitTermination()
    for b in batches[2:] + batches[:1]:
        feed(b, src)
    stream = spark.readStream.schema(SCHEMAS["shop_orders"]).parquet(src)
    jobs.start_late_delivery_alerts(stream, sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    late = orders.where("order_delivered_customer_date > order_estimated_delivery_date")
    assert got.count() == late.select("order_id").distinct().count()
    assert got.groupBy("order_id").count().where("count > 1").count() == 0


def test_monthly_revenue_counts_each_line_once(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    items = read_table(spark, sf0001, "shop_order_items")
    orders = read_table(spark, sf0001, "shop_orders")
    src, table, ck = f"{base}/in", f"{base}/monthly", f"{base}/ck"
    items.coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(SCHEMAS["shop_order_items"]).parquet(src)
    jobs.start_monthly_item_revenue(stream, orders, table, ck).awaitTermination()
    items.limit(50).coalesce(1).write.mode("append").parquet(src)   # repeated deliveries
    stream = spark.readStream.schema(SCHEMAS["shop_order_items"]).parquet(src)
    jobs.start_monthly_item_revenue(stream, orders, table, ck).awaitTermination()
    got = {(r.year, r.month): (r.lines, r.revenue) for r in spark.read.parquet(table).collect()}
    batch = jobs._finish(jobs.monthly_item_revenue(items, orders))
    want = {(r.year, r.month): (r.lines, r.revenue) for r in batch.collect()}
    assert got == want


def test_bucketed_lookup_spares_the_order_history_a_shuffle(spark, sf0001):
    from orderlens.sources.warehouse import Warehouse
    orders = read_table(spark, sf0001, "shop_orders")
    lookup = jobs.bucketed_order_lookup(orders, Warehouse.of(spark, "stream_test_db"), "lookup", buckets=8)
    items = read_table(spark, sf0001, "shop_order_items")
    with_broadcast_off = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = items.join(lookup, "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert joined.count() == items.join(orders.select("order_id").distinct(), "order_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_broadcast_off)
