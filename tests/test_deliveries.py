"""Changes between states, guarded releases, calibration and drift, on small rows made up for the tests."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orderlens.operators.calibration import calibrated_scores
from orderlens.operators.changes import apply_changes, changed_rows
from orderlens.operators.drift import input_drift, running_counts
from orderlens.plans.releases import order_line_fact, publish_deliveries
from orderlens.sources.marketplace import load_marketplace

STATE = "id string, part string, price double, note string"


def test_changes_lead_from_one_state_to_the_other(spark):
    before = spark.createDataFrame([("a", "1", 1.0, None), ("a", "2", 2.0, "x"), ("b", None, 3.0, "y"), ("c", "1", 4.0, "z")], STATE)
    after = spark.createDataFrame([("a", "1", 1.0, None), ("a", "2", None, "x"), ("b", None, 3.0, "y"), ("d", "1", None, None)], STATE)
    key = ["id", "part"]
    changes = changed_rows(before, after, key)
    assert sorted(map(tuple, changes.collect())) == [
        ("a", "2", "changed", None, "x"), ("c", "1", "removed", None, None), ("d", "1", "added", None, None)]
    assert set(apply_changes(before, changes, key).collect()) == set(after.collect())
    back = {(r.id, r.part): r.change for r in changed_rows(after, before, key).collect()}
    assert back == {("a", "2"): "changed", ("c", "1"): "added", ("d", "1"): "removed"}
    assert changed_rows(before, before, key).isEmpty()


def test_a_failed_delivery_leaves_the_table(spark, odd):
    market = load_marketplace(spark, odd)
    good = replace(market, items=market.items.withColumn("price", F.lit(5).cast(market.items.schema["price"].dataType)),
                   reviews=market.reviews.withColumn("review_score", F.lit(4).cast(market.reviews.schema["review_score"].dataType)),
                   orders=market.orders.join(market.reviews.select("order_id").distinct(), "order_id", "left_semi"))
    faulty = replace(good, items=good.items.withColumn("price", F.lit(None).cast(good.items.schema["price"].dataType)))
    empty = replace(good, orders=good.orders.limit(0))
    rows = publish_deliveries(spark, [faulty, good, faulty, empty], "guarded_for_test").collect()
    want = order_line_fact(good).count()
    assert [(r.delivery, r.published, r.visible_lines) for r in rows] == [(1, False, 0), (2, True, want), (3, False, want), (4, False, want)]
    assert want > 0 and rows[0].rejected_lines == rows[0].lines > 0 and rows[3].lines == 0


def test_calibration_equals_the_min_max_formula(spark):
    draw = random.Random(5)
    lines = [(score, int(draw.random() < score / 12)) for score in (draw.randrange(12) for _ in range(300))]
    found = calibrated_scores(spark.createDataFrame([(s / 12, y) for s, y in lines], "delay_probability double, is_delayed int")).collect()
    by_score = {r.delay_probability: r for r in found}
    scores = sorted(by_score)

    def mean(low, high):
        inside = [y for s, y in lines if low <= s / 12 <= high]
        return sum(inside) / len(inside)

    for s in scores:
        want = max(min(mean(low, high) for high in scores if high >= s) for low in scores if low <= s)
        assert by_score[s].calibrated_probability == pytest.approx(want)
        assert (by_score[s].lines, by_score[s].delayed_lines) == (sum(x / 12 == s for x, _ in lines), sum(y for x, y in lines if x / 12 == s))
    empty = spark.createDataFrame([], "delay_probability double, is_delayed int")
    assert calibrated_scores(empty).columns == list(found[0].asDict()) and calibrated_scores(empty).isEmpty()


def test_drift_equals_brute_force(spark):
    draw = random.Random(6)
    rows = [(f"2017-{draw.choice([1, 2, 5]):02d}", float(draw.randrange(40)), draw.random()) for _ in range(400)]
    table = spark.createDataFrame([*rows, (None, 1.0, 1.0)], "purchase_month string, x double, y double")
    found = {(r.purchase_month, r.input): (r.lines, r.earlier_lines, r.distance) for r in input_drift(table, ["x", "y"]).collect()}
    assert set(found) == {(m, i) for m in ("2017-02", "2017-05") for i in "xy"}
    for (month, name), (lines, earlier, distance) in found.items():
        column = 1 + "xy".index(name)
        now, before = [r[column] for r in rows if r[0] == month], [r[column] for r in rows if r[0] < month]
        assert (lines, earlier) == (len(now), len(before))
        assert distance == pytest.approx(max(abs(sum(x <= v for x in now) / lines - sum(x <= v for x in before) / earlier)
                                             for v in now + before))
    assert input_drift(table.where("purchase_month = '2017-01'"), ["x", "y"]).isEmpty()


def test_running_counts_take_one_row_per_month(spark):
    counts = spark.createDataFrame([("x", 1.0, "2017-01", 2), ("x", 1.0, "2017-02", 1), ("x", 3.0, "2017-02", 4),
                                    ("y", 0.5, "2017-01", 7)], "input string, value double, purchase_month string, n bigint")
    found = running_counts(counts, ["2017-01", "2017-02"]).collect()
    assert sorted(map(tuple, found)) == [("x", 1.0, 2, 1), ("x", 3.0, 2, 5), ("y", 0.5, 7, 0)]
