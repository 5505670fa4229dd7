"""Delay models: laws that hold whatever the trees learn."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.plans import jobs
from orderlens.plans.context import order_data


@pytest.fixture(scope="module")
def predictions(spark, sf0001):
    return {kind: order_data(spark, sf0001).predictions(kind) for kind in ("gbt", "rf")}


@pytest.mark.parametrize("kind", ["gbt", "rf"])
def test_prediction_laws(spark, sf0001, predictions, kind):
    pred = predictions[kind]
    test_rows = order_data(spark, sf0001).frame.where("NOT is_train").count()
    assert pred.count() == test_rows
    bad = pred.where(
        (F.col("delay_probability") < 0) | (F.col("delay_probability") > 1)
        | (F.col("prediction") != F.when(F.col("delay_probability") > 0.5, 1.0).otherwise(0.0))
        | (F.col("adjusted_prediction") != F.when(F.col("delay_probability") > 0.2, 1).otherwise(0)))
    assert bad.count() == 0


def test_feature_importance_sums_to_one(spark, sf0001):
    rows = jobs.feature_importance(spark, sf0001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 15))
    assert rows[0].feature == "price" and rows[-1].feature == "order_dayofweek"
    total = sum(r.importance for r in rows)
    assert all(r.importance >= 0 for r in rows) and (total == pytest.approx(1.0) or total == 0)


def test_model_comparison_laws(spark, sf0001):
    rows = {r.model: r for r in jobs.model_comparison(spark, sf0001).collect()}
    assert set(rows) == {"gbt", "rf"} and rows["gbt"].selected and not rows["rf"].selected
    for r in rows.values():
        assert all(0 <= v <= 1 for v in (r.auc, r.precision, r.recall, r.f1))
        if r.precision + r.recall > 0:
            assert r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall))


def test_gold_refresh_writes_fifteen_tables(spark, sf0001):
    counts = {r.table_name: r.row_count for r in jobs.gold_refresh(spark, sf0001).collect()}
    data = order_data(spark, sf0001)
    assert len(counts) == 15
    assert counts["order_lines"] == data.fact.count()
    test_rows = data.frame.where("NOT is_train").count()
    for name in ("delay_predictions_gbt", "delay_predictions_rf", "delay_predictions"):
        assert counts[name] == test_rows
    assert counts["sales_summary"] == 1 and counts["top_products"] <= 10
