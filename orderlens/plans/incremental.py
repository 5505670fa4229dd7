"""Merge newly arrived marketplace rows into the saved order-line fact.

A fact line depends only on rows of its own order (the order, its items,
payments and reviews) and on the dimension tables.  So when new order, item,
payment or review rows arrive, only the orders they name need rebuilding:
their rows are gathered from the full raw tables with semi-joins, rebuilt
with the usual cleaning and features, and swapped in for those orders' old
lines.  The rest of the fact is carried over untouched.  The merged fact is
written as a new table version before the table is repointed, so the saved
fact is never overwritten while it is being read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.features import add_features
from orderlens.operators.order_lines import order_lines_from_sources
from orderlens.sources.marketplace import Marketplace
from orderlens.sources.warehouse import Warehouse

# Raw tables whose new rows can change an order's lines, all keyed by order_id.
ORDER_TABLES = ("orders", "items", "payments", "reviews")


def affected_orders(arrivals: dict[str, DataFrame]) -> DataFrame:
    """Distinct order ids named by any newly arrived order, item, payment or review row."""
    ids = [df.select("order_id") for name, df in arrivals.items() if name in ORDER_TABLES]
    return reduce(DataFrame.unionByName, ids).where(F.col("order_id").isNotNull()).distinct()


def restrict_to_orders(market: Marketplace, orders: DataFrame) -> Marketplace:
    """The raw tables with order-keyed tables cut down to the given orders."""
    def keep(df: DataFrame) -> DataFrame:
        return df.join(orders, "order_id", "left_semi")
    return Marketplace(orders=keep(market.orders), items=keep(market.items), customers=market.customers,
                       sellers=market.sellers, products=market.products, translation=market.translation,
                       payments=keep(market.payments), reviews=keep(market.reviews))


def merge_order_lines(fact: DataFrame, market: Marketplace, changed: DataFrame) -> DataFrame:
    """The fact with the lines of ``changed`` orders rebuilt from ``market``.

    ``market`` holds the raw tables including the new arrivals; ``changed``
    has one ``order_id`` column.
    """
    rebuilt = add_features(order_lines_from_sources(restrict_to_orders(market, changed)))
    kept = fact.join(changed, "order_id", "left_anti")
    return kept.unionByName(rebuilt.select(*fact.columns))


def refresh_order_lines(warehouse: Warehouse, market: Marketplace, arrivals: dict[str, DataFrame],
                        table: str = "order_lines") -> DataFrame:
    """Merge ``arrivals`` into the saved fact ``table`` and save the result as its new version."""
    merged = merge_order_lines(warehouse.load(table), market, affected_orders(arrivals))
    return warehouse.save(merged, table)
