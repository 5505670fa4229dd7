"""Merging late rows into the saved fact equals rebuilding it whole."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from orderlens.operators.features import add_features
from orderlens.operators.order_lines import order_lines_from_sources
from orderlens.plans.incremental import affected_orders, merge_order_lines, refresh_order_lines
from orderlens.sources.marketplace import Marketplace, load_marketplace
from orderlens.sources.warehouse import Warehouse


def test_merge_equals_full_rebuild(spark, odd):
    full = load_marketplace(spark, odd)
    # Hold back orders whose id starts with a chosen hex digit, and some items and reviews of others.
    is_late = {"orders": F.col("order_id").startswith("a"), "items": F.col("order_id").startswith("b"),
               "reviews": F.col("order_id").startswith("c")}
    late_orders, late_items, late_reviews = (getattr(full, t).where(c) for t, c in is_late.items())
    history = Marketplace(
        orders=full.orders.where(~is_late["orders"]), items=full.items.where(~is_late["items"]),
        customers=full.customers, sellers=full.sellers, products=full.products, translation=full.translation,
        payments=full.payments, reviews=full.reviews.where(~is_late["reviews"]))
    saved = add_features(order_lines_from_sources(history))
    arrivals = {"orders": late_orders, "items": late_items, "reviews": late_reviews}
    merged = merge_order_lines(saved, full, affected_orders(arrivals))
    rebuilt = add_features(order_lines_from_sources(full))
    assert late_orders.count() > 0 and late_items.count() > 0 and late_reviews.count() > 0
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, rebuilt.collect()))


def test_refresh_writes_a_new_version(spark, sf0001):
    full = load_marketplace(spark, sf0001)
    wh = Warehouse.of(spark, "incremental_test_db")
    wh.save(add_features(order_lines_from_sources(full)), "lines")
    before = wh.load("lines").count()
    again = refresh_order_lines(wh, full, {"orders": full.orders.limit(5)}, "lines")
    assert again.count() == before
