"""The steps of ``steps.py`` restated as plain SQL over the raw tables."""

from __future__ import annotations

from orderlens.plans.reports_sql import MODEL_FRAME_SQL, ORDER_LINE_FEATURES_SQL, STAND_IN_PREDICTIONS_SQL

_ORDER_COLS = ("o.order_id, o.customer_id, o.order_purchase_timestamp, o.order_approved_at, "
               "o.order_delivered_customer_date, o.order_estimated_delivery_date")

JOIN_ITEMS_SQL = f"""
SELECT {_ORDER_COLS}, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value
FROM shop_orders o JOIN shop_order_items i ON o.order_id = i.order_id
"""

JOIN_PRODUCTS_SQL = f"""
SELECT j.*, p.product_category_name FROM ({JOIN_ITEMS_SQL}) j
LEFT JOIN shop_products p ON j.product_id = p.product_id
"""

JOIN_CUSTOMERS_SQL = f"""
SELECT j.*, c.customer_state FROM ({JOIN_PRODUCTS_SQL}) j
LEFT JOIN shop_customers c ON j.customer_id = c.customer_id
"""

JOIN_PAYMENTS_SQL = f"""
SELECT j.*, p.payment_sequential, p.payment_type FROM ({JOIN_CUSTOMERS_SQL}) j
LEFT JOIN shop_payments p ON j.order_id = p.order_id
"""

JOIN_REVIEWS_SQL = f"""
SELECT j.*, r.review_id, r.review_score FROM ({JOIN_PAYMENTS_SQL}) j
LEFT JOIN shop_reviews r ON j.order_id = r.order_id
"""

JOIN_SELLERS_SQL = f"""
SELECT j.*, s.seller_city FROM ({JOIN_REVIEWS_SQL}) j
LEFT JOIN shop_sellers s ON j.seller_id = s.seller_id
"""

TRANSLATE_CATEGORY_SQL = f"""
SELECT order_id, customer_id, order_purchase_timestamp, order_approved_at, order_delivered_customer_date,
       order_estimated_delivery_date, order_item_id, product_id, seller_id, price, freight_value,
       j.product_category_name, customer_state, payment_sequential, payment_type, review_id, review_score,
       seller_city, t.product_category_name_english
FROM ({JOIN_SELLERS_SQL}) j
LEFT JOIN shop_category_translation t ON j.product_category_name = t.product_category_name
"""

CAST_MEASURES_SQL = f"""
SELECT w.* REPLACE (TRY_CAST(price AS DOUBLE) AS price, TRY_CAST(freight_value AS DOUBLE) AS freight_value,
                    TRY_CAST(review_score AS DOUBLE) AS review_score)
FROM ({TRANSLATE_CATEGORY_SQL}) w
"""

FILTER_PRICE_SQL = f"SELECT * FROM ({CAST_MEASURES_SQL}) c WHERE price > 0 AND price < 10000"

FILTER_REVIEW_SCORE_SQL = f"SELECT * FROM ({FILTER_PRICE_SQL}) c WHERE review_score BETWEEN 1 AND 5"

DEDUP_ORDER_PRODUCT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT c.*, row_number() OVER (PARTITION BY order_id, product_id ORDER BY
           order_item_id ASC NULLS LAST, seller_id ASC NULLS LAST, price ASC NULLS LAST,
           freight_value ASC NULLS LAST, payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST,
           review_id ASC NULLS LAST, review_score ASC NULLS LAST) AS rn
  FROM ({FILTER_REVIEW_SCORE_SQL}) c
) r WHERE rn = 1
"""

FILL_UNKNOWN_CATEGORY_SQL = f"""
SELECT d.* REPLACE (coalesce(product_category_name_english, 'Unknown') AS product_category_name_english)
FROM ({DEDUP_ORDER_PRODUCT_SQL}) d
"""


def _fact_column(column: str) -> str:
    return f"SELECT order_id, product_id, {column} FROM ({ORDER_LINE_FEATURES_SQL}) f"


RATING_CATEGORY_SQL = _fact_column("rating_category")
PRICE_BUCKET_SQL = _fact_column("price_bucket")
ORDER_MONTH_SQL = _fact_column("order_month")
ORDER_DAYOFWEEK_SQL = _fact_column("order_dayofweek")
DELIVERY_DAYS_SQL = _fact_column("delivery_days")
PROCESSING_DAYS_SQL = _fact_column("processing_days")
ESTIMATED_DAYS_SQL = _fact_column("estimated_days")
DELIVERY_PRESSURE_SQL = _fact_column("delivery_pressure")
FREIGHT_RATIO_SQL = _fact_column("freight_ratio")
HIGH_FREIGHT_FLAG_SQL = _fact_column("high_freight_flag")
HIGH_PRICE_FLAG_SQL = _fact_column("high_price_flag")
SLOW_PROCESSING_FLAG_SQL = _fact_column("slow_processing_flag")
IS_DELAYED_SQL = _fact_column("is_delayed")
FILL_FEATURE_NULLS_SQL = _fact_column("delivery_days, processing_days, estimated_days, delivery_pressure, "
                                      "freight_ratio")
REVENUE_SQL = _fact_column("price, freight_value, price + freight_value AS revenue")

_INPUTS = ("price, freight_value, processing_days, estimated_days, freight_ratio, delivery_pressure, "
           "high_freight_flag, high_price_flag, slow_processing_flag, seller_delay_rate, seller_avg_processing, "
           "category_delay_rate, order_month, order_dayofweek")

ATTACH_TRAIN_STATS_SQL = f"""
SELECT order_id, product_id, seller_id, product_category_name_english, is_train, seller_delay_rate,
       seller_avg_processing, category_delay_rate
FROM ({MODEL_FRAME_SQL}) m
"""

FILL_NUMERIC_NULLS_SQL = f"SELECT order_id, product_id, {_INPUTS} FROM ({MODEL_FRAME_SQL}) m"

DROP_INCOMPLETE_ROWS_SQL = f"SELECT order_id, product_id, is_delayed FROM ({MODEL_FRAME_SQL}) m WHERE is_train"

CLASS_WEIGHTS_SQL = f"""
SELECT order_id, product_id, is_delayed, class_weight FROM ({MODEL_FRAME_SQL}) m WHERE is_train
"""

APPLY_THRESHOLD_SQL = f"""
SELECT order_id, seller_id, delay_probability, CASE WHEN delay_probability > 0.2 THEN 1 ELSE 0 END
       AS adjusted_prediction
FROM ({STAND_IN_PREDICTIONS_SQL}) p
"""

PREDICTION_TABLE_SQL = STAND_IN_PREDICTIONS_SQL

_TABLE_COLUMNS = {"shop_orders": 8, "shop_order_items": 7, "shop_customers": 5, "shop_sellers": 4,
                  "shop_products": 9, "shop_category_translation": 2, "shop_payments": 5, "shop_reviews": 7}

LOAD_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {n} AS columns FROM {t}" for t, n in _TABLE_COLUMNS.items())
