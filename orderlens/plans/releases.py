"""Publish the order-line fact only from raw tables that pass a check."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.features import add_features
from orderlens.operators.order_lines import order_lines_from_sources, quarantine_reason, wide_order_lines
from orderlens.sources.marketplace import Marketplace
from orderlens.sources.warehouse import Warehouse

MOST_REJECTED = 0.1     # share of a delivery's lines that may break a cleaning rule


def order_line_fact(market: Marketplace) -> DataFrame:
    """The cleaned order lines with their derived columns."""
    return add_features(order_lines_from_sources(market))


def check_delivery(market: Marketplace) -> tuple[int, int]:
    """The number of joined order lines of a delivery, and how many of them a cleaning rule rejects."""
    found = wide_order_lines(market).agg(F.count(F.lit(1)).alias("lines"),
                                         F.count_if(quarantine_reason().isNotNull()).alias("rejected")).first()
    return found["lines"], found["rejected"]


def visible_lines(warehouse: Warehouse, table: str) -> int:
    """Rows that a reader of ``table`` sees now, 0 while nothing has been published."""
    try:
        return warehouse.load(table).count()
    except LookupError:
        return 0


def publish_deliveries(spark: SparkSession, deliveries: Iterable[Marketplace], table: str,
                       most_rejected: float = MOST_REJECTED) -> DataFrame:
    """Handle deliveries in order; each that passes its check replaces ``table`` whole.

    A delivery without lines, or with more than ``most_rejected`` of them
    rejected, leaves the table as it was.  The check comes before anything is
    written, and readers keep the old version until the new one is complete.
    Returns one row per delivery, with the rows that readers see afterwards.
    """
    warehouse, rows = Warehouse.of(spark), []
    for number, market in enumerate(deliveries, 1):
        lines, rejected = check_delivery(market)
        passed = lines > 0 and rejected <= most_rejected * lines
        if passed:
            warehouse.save(order_line_fact(market), table)
        rows.append((number, lines, rejected, passed, visible_lines(warehouse, table)))
    return spark.createDataFrame(
        rows, "delivery int, lines bigint, rejected_lines bigint, published boolean, visible_lines bigint")
