"""Order lines saved apart by purchase month, so that a monthly report reads only its months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.warehouse import Warehouse

MONTH = "purchase_month"


def save_by_month(warehouse: Warehouse, fact: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` whole with ``fact`` and its ``purchase_month`` ('YYYY-MM'), one folder per month.

    Rows are gathered by month before they are written, which keeps the files
    few; the rebalancing splits a month that is too large for one task.
    """
    purchase = F.col("order_purchase_timestamp")
    month = F.format_string("%04d-%02d", F.year(purchase), F.month(purchase))
    return warehouse.save(fact.withColumn(MONTH, month).hint("rebalance", MONTH), table, partition_by=[MONTH])


def lines_of(warehouse: Warehouse, table: str, first: str, last: str) -> DataFrame:
    """Order lines purchased from month ``first`` to month ``last``; no other month's files are read."""
    return warehouse.load(table).where(F.col(MONTH).between(first, last))
