"""A seller holding a third of all item lines: skew splitting changes plans, not results."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from orderlens.operators import analytics
from orderlens.operators.features import add_features
from orderlens.operators.order_lines import order_lines_from_sources
from orderlens.sources.marketplace import Marketplace, load_marketplace


@contextmanager
def conf(spark, **settings):
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.fixture(scope="module")
def skewed(spark, sf001):
    m = load_marketplace(spark, sf001)
    # Made-up alteration for the test: every third item line moves to one seller.
    items = m.items.withColumn(
        "seller_id", F.when(F.pmod(F.hash("order_id", "order_item_id"), F.lit(3)) == 0, F.lit("hot-seller"))
        .otherwise(F.col("seller_id")))
    sellers = m.sellers.unionByName(
        m.sellers.limit(1).withColumn("seller_id", F.lit("hot-seller")))
    return Marketplace(orders=m.orders, items=items, customers=m.customers, sellers=sellers, products=m.products,
                       translation=m.translation, payments=m.payments, reviews=m.reviews)


def run(spark, m):
    fact = add_features(order_lines_from_sources(m))
    return Counter(map(tuple, fact.collect())), fact


def test_skew_split_keeps_results(spark, skewed):
    # Tiny thresholds make this small input count as skewed; partitions are not
    # coalesced so upstream stages keep several map tasks, as at full size.
    with conf(spark, spark__sql__autoBroadcastJoinThreshold="-1", spark__sql__adaptive__skewJoin__enabled="false"):
        plain, _ = run(spark, skewed)
    with conf(spark, spark__sql__autoBroadcastJoinThreshold="-1",
              spark__sql__adaptive__skewJoin__enabled="true",
              spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes="1",
              spark__sql__adaptive__skewJoin__skewedPartitionFactor="1",
              spark__sql__adaptive__advisoryPartitionSizeInBytes="1024",
              spark__sql__adaptive__coalescePartitions__enabled="false"):
        split, df = run(spark, skewed)
        executed = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in executed
    hot = sum(n for r, n in split.items() if r[2] == "hot-seller")
    assert hot > sum(split.values()) / 4
    assert plain == split


def test_per_seller_reports_on_skewed_lines(spark, skewed):
    fact = add_features(order_lines_from_sources(skewed)).cache()
    cards = {r.seller_id: r for r in analytics.seller_scorecard(fact, skewed.sellers).collect()}
    lines = fact.groupBy("seller_id").count().collect()
    assert {r.seller_id: r["count"] for r in lines} == {k: v.lines for k, v in cards.items()}
    states = analytics.delivery_time_estimate_error(fact, skewed.sellers).collect()
    assert sum(r.delivered_lines for r in states) == fact.where("order_delivered_customer_date IS NOT NULL").count()


def test_wide_lines_do_not_move(spark, sf001):
    with conf(spark, spark__sql__autoBroadcastJoinThreshold="10000"):
        plan = order_lines_from_sources(load_marketplace(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    last = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "SortMergeJoin [order_id#" in last and "Exchange hashpartitioning" not in plan[:plan.index(last)]
