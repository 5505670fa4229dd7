"""The no-fan-out fact equals the literal join-then-clean route on random inputs."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators.order_lines import clean_order_lines, order_lines_from_sources, wide_order_lines
from orderlens.sources.marketplace import SCHEMAS, Marketplace, conform

# Small made-up key spaces so that random rows collide: repeated orders, repeat
# units of a product, several payments and reviews per order, unknown keys.
ORDER_IDS = ["o1", "o2", "o3", "o4"]
PRODUCT_IDS = ["p1", "p2", "p3"]
SELLER_IDS = ["s1", "s2"]
PRICES = ["0", "10.00", "49.99", "50.00", "200.00", "9999.99", "10000", "NaN", "abc", None]
SCORES = ["0", "1", "3", "5", "6", None]

orders = st.lists(st.tuples(st.sampled_from(ORDER_IDS), st.sampled_from(["c1", "c2", "c3"])), max_size=6)
items = st.lists(st.tuples(st.sampled_from(ORDER_IDS + ["o9"]), st.integers(1, 3), st.sampled_from(PRODUCT_IDS),
                           st.sampled_from(SELLER_IDS), st.sampled_from(PRICES),
                           st.sampled_from(["1.00", "2.50", None])), max_size=10)
payments = st.lists(st.tuples(st.sampled_from(ORDER_IDS), st.integers(1, 3),
                              st.sampled_from(["boleto", "credit_card", "voucher"])), max_size=6)
reviews = st.lists(st.tuples(st.sampled_from(["r1", "r2", "r3"]), st.sampled_from(ORDER_IDS),
                             st.sampled_from(SCORES)), max_size=6)


def table(spark, name, columns, rows):
    schema = ", ".join(f"{c} string" for c in columns)
    return conform(spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], schema),
                   SCHEMAS[name])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(orders=orders, items=items, payments=payments, reviews=reviews)
def test_routes_agree(spark, orders, items, payments, reviews):
    purchase = "2018-01-01 10:00:00"
    # Copies of an order id are identical rows, as the order table promises.
    first_customer = {}
    for order_id, customer in orders:
        first_customer.setdefault(order_id, customer)
    order_rows = [(o, first_customer[o], purchase) for o, _ in orders]
    m = Marketplace(
        orders=table(spark, "shop_orders", ["order_id", "customer_id", "order_purchase_timestamp"], order_rows),
        items=table(spark, "shop_order_items", ["order_id", "order_item_id", "product_id", "seller_id", "price",
                                                "freight_value"], items),
        customers=table(spark, "shop_customers", ["customer_id", "customer_state"], [("c1", "SP"), ("c2", None)]),
        sellers=table(spark, "shop_sellers", ["seller_id", "seller_city"], [("s1", "campinas")]),
        products=table(spark, "shop_products", ["product_id", "product_category_name"],
                       [("p1", "livros"), ("p2", None)]),
        translation=table(spark, "shop_category_translation",
                          ["product_category_name", "product_category_name_english"], [("livros", "books")]),
        payments=table(spark, "shop_payments", ["order_id", "payment_sequential", "payment_type"], payments),
        reviews=table(spark, "shop_reviews", ["review_id", "order_id", "review_score"], reviews),
    )
    literal = Counter(map(tuple, clean_order_lines(wide_order_lines(m)).collect()))
    reduced = Counter(map(tuple, order_lines_from_sources(m).collect()))
    assert literal == reduced
