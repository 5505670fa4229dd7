"""Each step of the order-line flow against its SQL statement."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from orderlens.plans import steps, steps_sql

STEPS = [
    "join_items",
    "join_products",
    "join_customers",
    "join_payments",
    "join_reviews",
    "join_sellers",
    "translate_category",
    "cast_measures",
    "filter_price",
    "filter_review_score",
    "dedup_order_product",
    "fill_unknown_category",
    "rating_category",
    "price_bucket",
    "order_month",
    "order_dayofweek",
    "delivery_days",
    "processing_days",
    "estimated_days",
    "delivery_pressure",
    "freight_ratio",
    "high_freight_flag",
    "high_price_flag",
    "slow_processing_flag",
    "is_delayed",
    "fill_feature_nulls",
    "revenue",
    "attach_train_stats",
    "fill_numeric_nulls",
    "drop_incomplete_rows",
    "class_weights",
    "apply_threshold",
    "prediction_table",
    "load_sources",
]


@pytest.mark.parametrize("name", STEPS)
def test_step_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(steps, name)(spark, sf001), sf001, getattr(steps_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["join_payments", "dedup_order_product", "delivery_pressure", "attach_train_stats"])
def test_step_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(steps, name)(spark, odd), odd, getattr(steps_sql, name.upper() + "_SQL"))


def test_model_steps(spark, sf0001):
    gbt = steps.train_gbt(spark, sf0001).collect()
    rf = steps.train_rf(spark, sf0001).collect()
    assert len(gbt) == 50 and max(r.depth for r in gbt) <= 7
    assert len(rf) == 100 and max(r.depth for r in rf) <= 10
    scored = steps.score_delay_probability(spark, sf0001)
    assert scored.where("delay_probability < 0 OR delay_probability > 1").count() == 0
    vectors = steps.assemble_features(spark, sf0001).first().features
    assert len(vectors) == 14
