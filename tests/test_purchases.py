"""Baskets, recent delay rates and reconciliation at their edges, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from orderlens.operators.analytics import payment_reconciliation, seller_delay_rate_asof_window
from orderlens.operators.baskets import products_bought_together


@pytest.mark.parametrize("share", [7, 500])
def test_a_large_basket_is_paired_whole(spark, share):
    baskets = {"big": [f"p{i:03d}" for i in range(120)], "a": ["p001", "p002", "p002"], "b": ["p002"], "c": ["p003", "p001", None]}
    rows = [(o, p) for o, products in baskets.items() for p in products]
    found = products_bought_together(spark.createDataFrame([*rows, *rows[:9]], "order_id string, product_id string"), share)
    sets = [sorted({p for p in products if p}) for products in baskets.values()]
    pairs = Counter(pair for basket in sets for pair in combinations(basket, 2))
    alone = Counter(p for basket in sets for p in basket)
    got = {(r.product_a, r.product_b): r for r in found.collect()}
    assert {k: r.orders_together for k, r in got.items()} == pairs
    r = got["p001", "p002"]
    assert (r.orders_a, r.orders_b) == (alone["p001"], alone["p002"]) and r.lift == pytest.approx(2 * 4 / (3 * 3))


def test_window_edges_and_a_hot_seller(spark):
    start = datetime(2018, 1, 1, 12)
    times = [start, start, start + timedelta(days=90), start + timedelta(days=90, microseconds=1)]
    times += [start + timedelta(minutes=7 * i) for i in range(900)]
    rows = [(f"o{i}", "p", "hot" if i != 3 else "cold", t, i % 3 == 0) for i, t in enumerate(times)]
    fact = spark.createDataFrame([(*r[:4], int(r[4])) for r in rows], "order_id string, product_id string, seller_id string, "
                                 "order_purchase_timestamp timestamp_ntz, is_delayed int")
    for r in seller_delay_rate_asof_window(fact).collect():
        _, _, seller, at, _ = rows[int(r.order_id[1:])]
        prior = [late for _, _, s, t, late in rows if s == seller and at - timedelta(days=90) <= t < at]
        assert r.prior_lines_90d == len(prior)
        assert r.prior_delay_rate_90d == (pytest.approx(sum(prior) / len(prior)) if prior else None)


def test_reconciliation_without_usable_amounts_and_below_a_cent(spark):
    nan = float("nan")
    items = {"unpriced": [(None, 1.0), (nan, 2.0)], "nan_paid": [(5.0, 1.0)], "cent": [(1.005, 0.0)], "over": [(1.0, 0.004)],
             "match": [(0.1, 0.2)], "unpaid": [(1.0, 1.0)], "free": [(None, None)]}
    paid = {"unpriced": [3.0], "nan_paid": [nan], "cent": [1.015], "over": [1.0141], "match": [0.3], "none": [1.0], "free": [0.01]}
    orders = spark.createDataFrame([(o,) for o in {**items, **paid}], "order_id string")
    item_rows = spark.createDataFrame([(o, i, p, f) for o, own in items.items() for i, (p, f) in enumerate(own)],
                                      "order_id string, order_item_id int, price double, freight_value double")
    paid_rows = spark.createDataFrame([(o, i, v) for o, own in paid.items() for i, v in enumerate(own)],
                                      "order_id string, payment_sequential int, payment_value double")
    found = {r.order_id: (r.items_total, r.paid_total, r.status) for r in payment_reconciliation(orders, item_rows, paid_rows).collect()}
    assert found == {"unpriced": (0.0, 3.0, "mismatch"), "nan_paid": (6.0, 0.0, "mismatch"), "over": (1.004, 1.0141, "mismatch"),
                     "unpaid": (2.0, None, "no_payment"), "none": (None, 1.0, "no_items")}
