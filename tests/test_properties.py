"""Properties of the fact and the summaries that must hold on any input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import marts, training
from orderlens.plans.context import order_data


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fact(request, spark):
    return order_data(spark, f"{os.environ['TEST_DATA_DIR']}/{request.param}").fact


def test_fact_key_is_unique(fact):
    assert fact.groupBy("order_id", "product_id").count().where("count > 1").count() == 0


def test_revenue_totals_agree(fact):
    total = marts.sales_summary(fact).first().total_revenue
    for df, col in [(marts.category_revenue(fact), "revenue"), (marts.seller_performance(fact), "revenue"),
                    (marts.monthly_sales(fact), "total_revenue"), (marts.state_sales(fact), "revenue")]:
        assert df.agg(F.sum(col)).first()[0] == pytest.approx(total, rel=1e-12)


def test_no_order_on_both_sides(fact):
    sides = training.train_test_split(fact).groupBy("order_id").agg(F.countDistinct("is_train").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_test_labels_do_not_move_training_statistics(fact):
    split = training.with_split(fact)
    flipped = split.withColumn("is_delayed", F.when(F.col("is_train"), F.col("is_delayed"))
                               .otherwise(1 - F.col("is_delayed")))
    assert sorted(training.seller_train_stats(split).collect()) == \
        sorted(training.seller_train_stats(flipped).collect())
    assert sorted(training.category_train_stats(split).collect()) == \
        sorted(training.category_train_stats(flipped).collect())


def test_results_do_not_depend_on_partitioning(fact):
    one = sorted(marts.category_revenue(fact.repartition(1)).collect())
    many = sorted(marts.category_revenue(fact.repartition(13, "seller_id")).collect())
    assert one == many


def test_row_split_covers_every_line_once(fact):
    split = training.random_row_split(fact)
    assert split.count() == fact.count()
    share = split.where("is_train").count() / split.count()
    assert 0.6 < share < 0.95


def test_shared_inputs_are_built_once_across_threads(spark, sf0001):
    from concurrent.futures import ThreadPoolExecutor

    from orderlens.plans.context import OrderData
    data = OrderData(spark, sf0001)
    with ThreadPoolExecutor(max_workers=4) as pool:
        facts = list(pool.map(lambda _: data.fact, range(4)))
    assert all(f is facts[0] for f in facts)
