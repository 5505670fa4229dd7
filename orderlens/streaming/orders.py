"""Structured Streaming jobs over arriving orders and order items.

Each job is a transformation of a streaming DataFrame plus a ``start_*``
helper that runs it with a checkpoint folder, so a restart after a stop
resumes from the last committed micro-batch and neither loses nor repeats
rows:

* order ingest drops repeated deliveries of an order wherever they arrive and
  appends each order once to a bronze Parquet table (the file sink commits
  each batch exactly once);
* late-delivery alerts raise one alert per order delivered after its
  promised date, once across restarts;
* monthly item revenue keeps one row per purchase month current, counting
  each item line once; late lines update the month they belong to.

Deduplication keeps every key seen in the state store, because
late rows may arrive weeks after later purchases and must still be kept.  For
long histories use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps that state on
local disk with checkpointed changelogs instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.columns import calendar_days, money, revenue
from orderlens.operators.order_lines import valid_price
from orderlens.sources.warehouse import Warehouse

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                 "order_delivered_carrier_date", "order_delivered_customer_date",
                 "order_estimated_delivery_date"]


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Each order once, its columns unchanged; repeats are dropped wherever they arrive."""
    return orders.select(*ORDER_COLUMNS).dropDuplicates(["order_id"])


def late_delivery_alerts(orders: DataFrame) -> DataFrame:
    """One alert per order delivered after its promised date, with days late by calendar date."""
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = orders.where(delivered.isNotNull() & promised.isNotNull() & (delivered > promised))
    return (late.dropDuplicates(["order_id"])
            .select("order_id", "customer_id", "order_status",
                    calendar_days(promised, delivered).alias("days_late")))


def monthly_item_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines and revenue per purchase month of arriving item lines.

    ``items`` may be a stream; ``orders`` is the static order table.  Each
    (order_id, order_item_id) counts once; lines count when
    0 < price < 10000 and freight is present; items of unknown orders are
    ignored.  Every micro-batch joins against the static side, so for a large
    order history pass the table from ``bucketed_order_lookup``: its scan
    already has the join's partitioning and only the batch's item lines are
    shuffled.
    """
    lines = (items.dropDuplicates(["order_id", "order_item_id"])
             .where(valid_price(F.col("price")) & F.col("freight_value").isNotNull()))
    purchases = orders.select("order_id", "order_purchase_timestamp").dropDuplicates(["order_id"])
    ts = F.col("order_purchase_timestamp")
    return (lines.join(purchases, "order_id", "inner")
            .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(money(revenue())).alias("revenue_dec")))


ORDER_LOOKUP_BUCKETS = 64


def bucketed_order_lookup(orders: DataFrame, warehouse: Warehouse, table: str = "order_purchase_lookup",
                          buckets: int = ORDER_LOOKUP_BUCKETS) -> DataFrame:
    """Save each order's purchase time as a table bucketed and sorted by order_id.

    A stream-static join re-reads its static side in every micro-batch; a
    bucketed scan already carries the join's partitioning, so only the
    batch's item lines are shuffled, never the order history.
    """
    warehouse.create_database()
    lookup = orders.select("order_id", "order_purchase_timestamp").dropDuplicates(["order_id"])
    (lookup.write.mode("overwrite").format("parquet").option("path", warehouse.path(table))
     .bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(f"{warehouse.database}.{table}"))
    return warehouse.spark.table(warehouse.qualified(table))


def _finish(df: DataFrame) -> DataFrame:
    return df.select("year", "month", "lines", F.col("revenue_dec").cast("double").alias("revenue"))


def start_order_ingest(orders: DataFrame, bronze_path: str, checkpoint: str, *,
                       available_now: bool = True) -> StreamingQuery:
    """Append each arriving order once to the bronze Parquet table at ``bronze_path``."""
    writer = (distinct_orders(orders).writeStream.format("parquet").outputMode("append")
              .option("path", bronze_path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_late_delivery_alerts(orders: DataFrame, alerts_path: str, checkpoint: str, *,
                               available_now: bool = True) -> StreamingQuery:
    """Append one alert per late order to the Parquet table at ``alerts_path``."""
    writer = (late_delivery_alerts(orders).writeStream.format("parquet").outputMode("append")
              .option("path", alerts_path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_monthly_item_revenue(items: DataFrame, orders: DataFrame, table_path: str, checkpoint: str, *,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the monthly revenue table at ``table_path`` current as item lines arrive.

    The aggregate runs in complete mode; each micro-batch rewrites the small
    monthly table whole, so replaying a batch after a failure writes the same
    table again.
    """
    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        _finish(batch).write.mode("overwrite").parquet(table_path)

    writer = (monthly_item_revenue(items, orders).writeStream.outputMode("complete")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
