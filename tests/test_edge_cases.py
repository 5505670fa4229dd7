"""Hand-made marketplace rows that hit every boundary of the cleaning and feature rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.operators import marts, quality, training
from orderlens.operators.features import add_features
from orderlens.operators.order_lines import (
    bad_line_quarantine, clean_order_lines, order_lines_from_sources, wide_order_lines)
from orderlens.sources.marketplace import SCHEMAS, Marketplace, conform

# Orders, items and the small tables below are made up for the test.
ORDERS = [
    ("o1", "c1", "2018-01-07 23:30:00", "2018-01-08 00:10:00", "2018-01-15 08:00:00", "2018-01-15 00:00:00"),
    ("o2", "c2", "2018-02-01 10:00:00", "2018-02-05 09:00:00", "2018-02-10 12:00:00", "2018-02-20 00:00:00"),
    ("o3", "c9", "2017-02-03 10:00:00", None, None, "2017-02-23 00:00:00"),
    ("o4", "c1", "2018-03-01 10:00:00", "2018-03-04 10:00:00", "2018-03-10 00:00:00", "2018-03-10 00:00:00"),
    ("o5", "c1", "2018-03-01 10:00:00", "2018-03-04 10:00:00", "2018-03-10 00:00:00", "2018-03-10 00:00:00"),
    ("o6", "c1", "2018-03-01 10:00:00", "2018-03-04 10:00:00", "2018-03-10 00:00:00", "2018-03-10 00:00:00"),
]
ITEMS = [
    ("o1", "1", "p1", "s1", "50.00", "10.00"),    # price exactly 50, ratio exactly 0.2, late on due date
    ("o1", "2", "p1", "s1", "50.00", "10.00"),    # a repeat unit collapses
    ("o2", "1", "p2", "s2", "200.00", "50.00"),   # premium but unflagged; untranslated category
    ("o2", "2", "p1", "s1", "49.99", "5.00"),     # budget; two reviews
    ("o3", "1", "p3", "s2", "200.01", "20.00"),   # null dates, unknown customer, no payment
    ("o4", "1", "p1", "s1", "30.00", "3.00"),     # dropped: no review
    ("o5", "1", "p1", "s1", "0", "1.00"),         # dropped: lower price bound
    ("o5", "2", "p2", "s1", "10000", "1.00"),     # dropped: upper price bound
    ("o5", "3", "p3", "s1", "abc", "1.00"),       # dropped: malformed price
    ("o5", "4", "p9", "s9", "80.00", None),       # unknown product and seller; null revenue
    ("o9", "1", "p1", "s1", "10.00", "1.00"),     # dropped: no such order
]


def _table(spark, name, columns, rows):
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return conform(raw, SCHEMAS[name])


@pytest.fixture(scope="module")
def market(spark):
    return Marketplace(
        orders=_table(spark, "shop_orders", ["order_id", "customer_id", "order_purchase_timestamp",
                                             "order_approved_at", "order_delivered_customer_date",
                                             "order_estimated_delivery_date"], ORDERS),
        items=_table(spark, "shop_order_items", ["order_id", "order_item_id", "product_id", "seller_id",
                                                 "price", "freight_value"], ITEMS),
        customers=_table(spark, "shop_customers", ["customer_id", "customer_state"], [("c1", "SP"), ("c2", "RJ")]),
        sellers=_table(spark, "shop_sellers", ["seller_id", "seller_city"], [("s1", "campinas"), ("s2", "recife")]),
        products=_table(spark, "shop_products", ["product_id", "product_category_name"],
                        [("p1", "livros"), ("p2", "sem_traducao"), ("p3", None)]),
        translation=_table(spark, "shop_category_translation",
                           ["product_category_name", "product_category_name_english"], [("livros", "books")]),
        payments=_table(spark, "shop_payments", ["order_id", "payment_sequential", "payment_type"],
                        [("o1", "1", "credit_card"), ("o1", "2", "voucher"), ("o2", "1", "boleto"),
                         ("o4", "1", "boleto"), ("o5", "1", "credit_card")]),
        reviews=_table(spark, "shop_reviews", ["review_id", "order_id", "review_score"],
                       [("r1", "o1", "5"), ("r2", "o2", "4"), ("r3", "o2", "1"), ("r4", "o3", "2"),
                        ("r5", "o5", "6"), ("r6", "o5", "3")]),
    )


@pytest.fixture(scope="module")
def fact(market):
    return add_features(order_lines_from_sources(market)).cache()


def rows_by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_wide_relation_keeps_fan_out_and_quality_counts(market):
    wide = wide_order_lines(market)
    assert wide.count() == 18
    q = quality.quality_report(wide).first().asDict()
    assert q == {"total_rows": 18, "null_price": 2, "null_review_score": 1, "invalid_price": 2,
                 "invalid_review_score": 4}


def test_both_cleaning_routes_agree(market):
    literal = clean_order_lines(wide_order_lines(market))
    reduced = order_lines_from_sources(market)
    assert literal.count() == 5
    assert sorted(map(tuple, literal.collect())) == sorted(map(tuple, reduced.collect()))


def test_features(fact):
    got = rows_by_key(fact, "order_id", "product_id")
    assert set(got) == {("o1", "p1"), ("o2", "p1"), ("o2", "p2"), ("o3", "p3"), ("o5", "p9")}
    expected = {
        ("o1", "p1"): ("books", 5.0, "credit_card", "Excellent", "Mid", 1, 1, 8, 1, 8, 7, 0.2, 0, 0, 0, 1),
        ("o2", "p1"): ("books", 4.0, "boleto", "Good", "Budget", 2, 5, 9, 4, 19, 15, 5.0 / 49.99, 0, 0, 1, 0),
        ("o2", "p2"): ("Unknown", 4.0, "boleto", "Good", "Premium", 2, 5, 9, 4, 19, 15, 0.25, 1, 0, 1, 0),
        ("o3", "p3"): ("Unknown", 2.0, None, "Low", "Premium", 2, 6, 0, 0, 20, 0, 20 / 200.01, 0, 1, 0, 0),
        ("o5", "p9"): ("Unknown", 3.0, "credit_card", "Average", "Mid", 3, 5, 9, 3, 9, 6, 0.0, 0, 0, 0, 0),
    }
    cols = ["product_category_name_english", "review_score", "payment_type", "rating_category", "price_bucket",
            "order_month", "order_dayofweek", "delivery_days", "processing_days", "estimated_days",
            "delivery_pressure", "freight_ratio", "high_freight_flag", "high_price_flag",
            "slow_processing_flag", "is_delayed"]
    for key, values in expected.items():
        row = got[key]
        actual = tuple(row[c] for c in cols)
        assert actual[:11] == values[:11], key
        assert actual[11] == pytest.approx(values[11]), key
        assert actual[12:] == values[12:], key


def test_split_buckets(fact):
    got = rows_by_key(training.train_test_split(fact), "order_id", "product_id")
    assert {k: v["bucket"] for k, v in got.items()} == {
        ("o1", "p1"): 70, ("o2", "p1"): 6, ("o2", "p2"): 6, ("o3", "p3"): 44, ("o5", "p9"): 68}
    assert all(v["is_train"] for v in got.values())


def test_sales_summaries(fact):
    s = marts.sales_summary(fact).first()
    assert s.total_orders == 5 and s.total_revenue == pytest.approx(585.0)
    assert s.avg_order_value == pytest.approx(146.25) and s.avg_rating == pytest.approx(3.6)
    assert rows_by_key(marts.category_revenue(fact), "product_category_name_english") == {
        ("Unknown",): {"product_category_name_english": "Unknown", "revenue": pytest.approx(470.01)},
        ("books",): {"product_category_name_english": "books", "revenue": pytest.approx(114.99)}}
    assert [tuple(r) for r in marts.top_products(fact).collect()] == [("p1", 2), ("p2", 1), ("p3", 1), ("p9", 1)]
    sellers = {r.seller_id: r.revenue for r in marts.seller_performance(fact).collect()}
    assert sellers["s2"] == pytest.approx(470.01) and sellers["s1"] == pytest.approx(114.99)
    assert sellers["s9"] is None
    cities = {r.seller_city: r.avg_delivery_days for r in marts.delivery_performance(fact).collect()}
    assert cities == {"recife": 9.0, None: 9.0, "campinas": 8.5}
    months = {(r.year, r.month): r.total_revenue for r in marts.monthly_sales(fact).collect()}
    assert months[(2017, 2)] == pytest.approx(220.01) and months[(2018, 1)] == pytest.approx(60.0)
    assert months[(2018, 2)] == pytest.approx(304.99) and months[(2018, 3)] is None
    states = {r.customer_state: r.revenue for r in marts.state_sales(fact).collect()}
    assert states["RJ"] == pytest.approx(304.99) and states[None] == pytest.approx(220.01)
    assert states["SP"] == pytest.approx(60.0)
    assert {r.payment_type: r.total_orders for r in marts.payment_analysis(fact).collect()} == {
        "boleto": 2, "credit_card": 2, None: 1}
    price_only = {r.product_category_name_english: r.revenue for r in marts.category_price_revenue(fact).collect()}
    assert price_only["Unknown"] == pytest.approx(480.01) and price_only["books"] == pytest.approx(99.99)


def test_training_statistics(fact):
    split = training.with_split(fact)
    sellers = {r.seller_id: (r.seller_delay_rate, r.seller_avg_processing)
               for r in training.seller_train_stats(split).collect()}
    assert sellers == {"s1": (0.5, 2.5), "s2": (0.0, 2.0), "s9": (0.0, 3.0)}
    cats = {r.product_category_name_english: r.category_delay_rate
            for r in training.category_train_stats(split).collect()}
    assert cats == {"books": 0.5, "Unknown": 0.0}


def test_unseen_keys_get_zero_statistics(fact):
    split = training.with_split(fact).withColumn("is_train", F.col("order_id") != "o5")
    frame = training.attach_train_stats(split)
    row = frame.where("order_id = 'o5'").first()
    assert (row.seller_delay_rate, row.seller_avg_processing) == (0.0, 0.0)
    assert row.category_delay_rate == 0.0 and row.is_train is False
    s1 = frame.where("seller_id = 's1'").first()
    assert (s1.seller_delay_rate, s1.seller_avg_processing) == (0.5, 2.5)
    assert [r.class_weight for r in frame.orderBy("order_id", "product_id").collect()] == [5.0, 1, 1, 1, 1]


def test_quarantine_reasons(market):
    reasons = [r.reason for r in bad_line_quarantine(wide_order_lines(market)).collect()]
    assert sorted(reasons) == sorted(["null_price"] * 2 + ["bad_price"] * 4 + ["null_score"] + ["bad_score"])


def test_rules_are_parameters(market):
    from orderlens.operators.features import FeatureRules
    from orderlens.operators.order_lines import CleaningRules
    strict = order_lines_from_sources(market, CleaningRules(price_high=200.0, unknown_category="n/a"))
    got = {(r.order_id, r.product_id): r.product_category_name_english for r in strict.collect()}
    assert got == {("o1", "p1"): "books", ("o2", "p1"): "books", ("o5", "p9"): "n/a"}
    flagged = add_features(order_lines_from_sources(market), FeatureRules(high_price=100.0))
    assert {r.product_id for r in flagged.where("high_price_flag = 1").collect()} == {"p2", "p3"}
