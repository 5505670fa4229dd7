"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import bisect

import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_distinct_buyers_within_five_percent(spark, folder):
    exact = {(r.year, r.month): r.customers for r in reports.distinct_customers_by_month(spark, folder).collect()}
    approx = {(r.year, r.month): r.customers_approx
              for r in reports.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_price_quartiles_within_rank_error(spark, folder):
    quartiles = reports.price_quantiles_by_category(spark, folder).collect()
    fact = reports.order_line_features(spark, folder)
    prices = {}
    for r in fact.select("product_category_name_english", "price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for row in quartiles:
        values = sorted(prices[row.product_category_name_english])
        n = len(values)
        assert row.lines == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert got in values
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            target = q * n
            # Some rank of the reported value lies within 1% of n of the exact quantile's rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_binned_auc_close_to_exact(spark, folder):
    exact = reports.roc_auc(spark, folder).first().auc
    binned = reports.roc_auc_binned(spark, folder).first()
    assert binned.n_bins <= 1000
    assert exact is None or abs(binned.auc - exact) <= 0.01


def test_weekly_rolling_share_by_brute_force(spark, folder):
    fact = reports.order_line_features(spark, folder).where(F.col("order_delivered_customer_date").isNotNull())
    weeks = {}
    for r in fact.select(F.date_trunc("week", "order_purchase_timestamp").cast("date").alias("w"),
                         "is_delayed").collect():
        n, ok = weeks.get(r.w, (0, 0))
        weeks[r.w] = (n + 1, ok + (r.is_delayed == 0))
    import datetime as dt
    for row in reports.weekly_on_time_rolling(spark, folder).collect():
        window = [weeks.get(row.week - dt.timedelta(days=7 * k), (0, 0)) for k in range(4)]
        assert row.rolling_4w == pytest.approx(sum(o for _, o in window) / sum(n for n, _ in window))
