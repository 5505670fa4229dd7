"""The reports of ``reports.py`` restated as plain SQL over the raw tables.

The statements use only portable SQL plus DuckDB's date functions, read the
eight marketplace tables as views named after them, and serve as independent
checks of the DataFrame code: they build the wide relation with the join
fan-out and clean it with a window, the literal form of the rules.
"""

from __future__ import annotations

WIDE_ORDER_LINES_SQL = """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       p.product_category_name, c.customer_state, pay.payment_sequential, pay.payment_type,
       r.review_id, r.review_score, s.seller_city, t.product_category_name_english
FROM shop_orders o
JOIN shop_order_items i ON o.order_id = i.order_id
LEFT JOIN shop_products p ON i.product_id = p.product_id
LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
LEFT JOIN shop_payments pay ON o.order_id = pay.order_id
LEFT JOIN shop_reviews r ON o.order_id = r.order_id
LEFT JOIN shop_sellers s ON i.seller_id = s.seller_id
LEFT JOIN shop_category_translation t ON p.product_category_name = t.product_category_name
"""

CLEAN_ORDER_LINES_SQL = f"""
SELECT order_id, customer_id, order_purchase_timestamp, order_approved_at,
       order_delivered_customer_date, order_estimated_delivery_date, order_item_id, product_id,
       seller_id, price, freight_value, product_category_name, customer_state, payment_sequential,
       payment_type, review_id, review_score, seller_city,
       coalesce(product_category_name_english, 'Unknown') AS product_category_name_english
FROM (
  SELECT w.* REPLACE (CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value,
                      CAST(review_score AS DOUBLE) AS review_score),
         row_number() OVER (PARTITION BY order_id, product_id ORDER BY
           order_item_id ASC NULLS LAST, seller_id ASC NULLS LAST, price ASC NULLS LAST,
           freight_value ASC NULLS LAST, payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST,
           review_id ASC NULLS LAST, review_score ASC NULLS LAST) AS rn
  FROM ({WIDE_ORDER_LINES_SQL}) w
  WHERE price > 0 AND price < 10000 AND review_score BETWEEN 1 AND 5
) ranked
WHERE rn = 1
"""

ORDER_LINE_FEATURES_SQL = f"""
SELECT order_id, product_id, seller_id, customer_id, price, freight_value, review_score, payment_type,
       customer_state, seller_city, product_category_name_english, order_purchase_timestamp,
       order_approved_at, order_delivered_customer_date, order_estimated_delivery_date,
       CASE WHEN review_score >= 4.5 THEN 'Excellent' WHEN review_score >= 4 THEN 'Good'
            WHEN review_score >= 3 THEN 'Average' ELSE 'Low' END AS rating_category,
       CASE WHEN price < 50 THEN 'Budget' WHEN price < 200 THEN 'Mid' ELSE 'Premium' END AS price_bucket,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month,
       CAST(dayofweek(order_purchase_timestamp) + 1 AS INTEGER) AS order_dayofweek,
       CAST(coalesce(dd, 0) AS INTEGER) AS delivery_days,
       CAST(coalesce(pd, 0) AS INTEGER) AS processing_days,
       CAST(coalesce(ed, 0) AS INTEGER) AS estimated_days,
       CAST(coalesce(ed - pd, 0) AS INTEGER) AS delivery_pressure,
       coalesce(fr, 0.0) AS freight_ratio,
       CASE WHEN fr > 0.2 THEN 1 ELSE 0 END AS high_freight_flag,
       CASE WHEN price > 200 THEN 1 ELSE 0 END AS high_price_flag,
       CASE WHEN pd > 3 THEN 1 ELSE 0 END AS slow_processing_flag,
       CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS is_delayed
FROM (
  SELECT c.*,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS dd,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_approved_at AS DATE)) AS pd,
         date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS ed,
         CASE WHEN price > 0 THEN freight_value / price ELSE 0.0 END AS fr
  FROM ({CLEAN_ORDER_LINES_SQL}) c
) f
"""

_FACT = f"({ORDER_LINE_FEATURES_SQL}) fact"
_REVENUE = "CAST(price + freight_value AS DECIMAL(18,2))"

QUALITY_REPORT_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE review_score IS NULL) AS null_review_score,
       count(*) FILTER (WHERE price <= 0) AS invalid_price,
       count(*) FILTER (WHERE review_score > 5) AS invalid_review_score
FROM ({WIDE_ORDER_LINES_SQL}) w
"""

BAD_LINE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT order_id, order_item_id, product_id, seller_id, CAST(price AS DOUBLE) AS price,
         CAST(review_score AS DOUBLE) AS review_score,
         CASE WHEN price IS NULL THEN 'null_price'
              WHEN isnan(price) OR price <= 0 OR price >= 10000 THEN 'bad_price'
              WHEN review_score IS NULL THEN 'null_score'
              WHEN review_score < 1 OR review_score > 5 THEN 'bad_score' END AS reason
  FROM ({WIDE_ORDER_LINES_SQL}) w
) q WHERE reason IS NOT NULL
"""

SALES_SUMMARY_SQL = f"""
SELECT count(order_id) AS total_orders,
       CAST(sum({_REVENUE}) AS DOUBLE) AS total_revenue,
       CAST(sum({_REVENUE}) AS DOUBLE) / count({_REVENUE}) AS avg_order_value,
       avg(review_score) AS avg_rating
FROM {_FACT}
"""

CATEGORY_REVENUE_SQL = f"""
SELECT product_category_name_english, CAST(sum({_REVENUE}) AS DOUBLE) AS revenue
FROM {_FACT} GROUP BY product_category_name_english
"""

TOP_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS total_sales FROM {_FACT}
GROUP BY product_id ORDER BY total_sales DESC, product_id ASC LIMIT 10
"""

BEST_SELLING_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS sales FROM {_FACT}
GROUP BY product_id ORDER BY sales DESC, product_id ASC LIMIT 10
"""

SELLER_PERFORMANCE_SQL = f"""
SELECT seller_id, CAST(sum({_REVENUE}) AS DOUBLE) AS revenue FROM {_FACT} GROUP BY seller_id
"""

DELIVERY_PERFORMANCE_SQL = f"""
SELECT seller_city,
       avg(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                     CAST(order_delivered_customer_date AS DATE))) AS avg_delivery_days
FROM {_FACT} GROUP BY seller_city
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       CAST(sum({_REVENUE}) AS DOUBLE) AS total_revenue
FROM {_FACT} GROUP BY 1, 2 ORDER BY 1, 2
"""

STATE_SALES_SQL = f"""
SELECT customer_state, CAST(sum({_REVENUE}) AS DOUBLE) AS revenue FROM {_FACT} GROUP BY customer_state
"""

PAYMENT_ANALYSIS_SQL = f"""
SELECT payment_type, count(*) AS total_orders FROM {_FACT} GROUP BY payment_type
"""

CATEGORY_PRICE_REVENUE_SQL = f"""
SELECT product_category_name_english, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM {_FACT} GROUP BY product_category_name_english
ORDER BY revenue DESC, product_category_name_english ASC NULLS LAST LIMIT 10
"""

AVERAGE_RATING_SQL = f"SELECT avg(review_score) AS avg_rating FROM {_FACT}"

KPI_OVERVIEW_SQL = f"""
SELECT total_orders, round(total_revenue, 2) AS total_revenue, round(avg_order_value, 2) AS avg_order_value,
       round(avg_rating, 2) AS avg_rating
FROM ({SALES_SUMMARY_SQL}) s
"""

PAYMENT_SHARE_SQL = f"""
SELECT payment_type, total_orders, total_orders / sum(total_orders) OVER () AS share
FROM ({PAYMENT_ANALYSIS_SQL}) p
"""


def _top10(sql: str, measure: str, key: str, where: str = "") -> str:
    return f"SELECT * FROM ({sql}) t {where} ORDER BY {measure} DESC, {key} ASC NULLS LAST LIMIT 10"


TOP10_CATEGORY_REVENUE_SQL = _top10(CATEGORY_REVENUE_SQL, "revenue", "product_category_name_english")
TOP10_STATE_SALES_SQL = _top10(STATE_SALES_SQL, "revenue", "customer_state")
TOP10_SELLER_REVENUE_SQL = _top10(SELLER_PERFORMANCE_SQL, "revenue", "seller_id")
TOP10_SLOWEST_CITIES_SQL = _top10(DELIVERY_PERFORMANCE_SQL, "avg_delivery_days", "seller_city",
                                  "WHERE avg_delivery_days IS NOT NULL")

PREVIEW_ORDER_LINES_SQL = f"""
SELECT order_id, product_id, price, freight_value, rating_category, price_bucket, is_delayed
FROM {_FACT} ORDER BY order_id, product_id LIMIT 10
"""

_BUCKET = "CAST(CAST(('0x' || substr(md5('42:' || order_id), 1, 8)) AS UBIGINT) % 100 AS INTEGER)"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT order_id, product_id, {_BUCKET} AS bucket, {_BUCKET} < 80 AS is_train FROM {_FACT}
"""

_SPLIT = f"(SELECT fact.*, {_BUCKET} AS bucket, {_BUCKET} < 80 AS is_train FROM {_FACT}) split"

SELLER_TRAIN_STATS_SQL = f"""
SELECT seller_id, avg(is_delayed) AS seller_delay_rate, avg(processing_days) AS seller_avg_processing
FROM {_SPLIT} WHERE is_train GROUP BY seller_id
"""

CATEGORY_TRAIN_STATS_SQL = f"""
SELECT product_category_name_english, avg(is_delayed) AS category_delay_rate
FROM {_SPLIT} WHERE is_train GROUP BY product_category_name_english
"""


def _zero(c: str) -> str:
    return f"coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END, 0.0) AS {c}"


_INPUTS = ["price", "freight_value", "processing_days", "estimated_days", "freight_ratio",
           "delivery_pressure", "high_freight_flag", "high_price_flag", "slow_processing_flag",
           "seller_delay_rate", "seller_avg_processing", "category_delay_rate", "order_month",
           "order_dayofweek"]

MODEL_FRAME_SQL = f"""
SELECT split.order_id, split.product_id, split.seller_id, split.product_category_name_english, split.is_train,
       {", ".join(_zero(c) for c in _INPUTS)},
       split.is_delayed, CASE WHEN split.is_delayed = 1 THEN 5.0 ELSE 1.0 END AS class_weight
FROM {_SPLIT}
LEFT JOIN ({SELLER_TRAIN_STATS_SQL}) ss ON split.seller_id = ss.seller_id
LEFT JOIN ({CATEGORY_TRAIN_STATS_SQL}) cs
  ON split.product_category_name_english = cs.product_category_name_english
"""

MODEL_INPUT_ROWS_SQL = f"""
SELECT order_id, product_id, is_train, {", ".join(_INPUTS)}, is_delayed, class_weight
FROM ({MODEL_FRAME_SQL}) mf
"""

_LONG_INPUTS = " UNION ALL ".join(
    f"SELECT purchase_month, '{c}' AS input, CAST({c} AS DOUBLE) AS value FROM monthly" for c in _INPUTS)

MODEL_INPUT_DRIFT_SQL = f"""
WITH monthly AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, mi.*
  FROM ({MODEL_INPUT_ROWS_SQL}) mi
  JOIN (SELECT order_id, product_id, order_purchase_timestamp FROM {_FACT}) f USING (order_id, product_id)
  WHERE order_purchase_timestamp IS NOT NULL
), long AS ({_LONG_INPUTS}), months AS (SELECT DISTINCT purchase_month AS m FROM monthly), shares AS (
  SELECT m, input,
         count(*) FILTER (WHERE purchase_month = m) OVER upto AS now,
         count(*) FILTER (WHERE purchase_month < m) OVER upto AS before,
         count(*) FILTER (WHERE purchase_month = m) OVER whole AS lines,
         count(*) FILTER (WHERE purchase_month < m) OVER whole AS earlier_lines
  FROM long JOIN months ON purchase_month <= m
  WINDOW upto AS (PARTITION BY m, input ORDER BY value), whole AS (PARTITION BY m, input)
)
SELECT m AS purchase_month, input, lines, earlier_lines, max(abs(now / lines - before / earlier_lines)) AS distance
FROM shares WHERE earlier_lines > 0 GROUP BY ALL
"""

STAND_IN_PREDICTIONS_SQL = f"""
SELECT order_id, seller_id, product_category_name_english,
       CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END AS prediction,
       CASE WHEN p > 0.2 THEN 1 ELSE 0 END AS adjusted_prediction,
       p AS delay_probability, is_delayed
FROM (
  SELECT mf.*, least(1000.0, greatest(0.0, 1000 - 25 * delivery_pressure + 10 * order_dayofweek)) / 1000.0 AS p
  FROM ({MODEL_FRAME_SQL}) mf WHERE NOT is_train
) s
"""

_PRED = f"({STAND_IN_PREDICTIONS_SQL}) pred"

DELAY_SUMMARY_SQL = f"SELECT prediction, count(*) AS total_orders FROM {_PRED} GROUP BY prediction"

HIGH_RISK_SELLERS_SQL = f"""
SELECT seller_id, avg(prediction) AS delay_risk FROM {_PRED}
GROUP BY seller_id ORDER BY delay_risk DESC, seller_id ASC LIMIT 10
"""

CATEGORY_DELAY_SQL = f"""
SELECT product_category_name_english, avg(prediction) AS delay_rate FROM {_PRED}
GROUP BY product_category_name_english
"""

TOP10_CATEGORY_DELAY_SQL = _top10(CATEGORY_DELAY_SQL, "delay_rate", "product_category_name_english")

SELLER_RISK_SQL = f"""
SELECT seller_id, avg(adjusted_prediction) AS avg_predicted_delay_rate FROM {_PRED}
GROUP BY seller_id ORDER BY avg_predicted_delay_rate DESC, seller_id ASC LIMIT 10
"""

CONFUSION_MATRIX_SQL = f"""
SELECT a.is_delayed, a.adjusted_prediction, coalesce(c.cnt, 0) AS count
FROM (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(is_delayed, adjusted_prediction)) a
LEFT JOIN (SELECT is_delayed, adjusted_prediction, count(*) AS cnt FROM {_PRED} GROUP BY 1, 2) c
  ON a.is_delayed = c.is_delayed AND a.adjusted_prediction = c.adjusted_prediction
"""

PRECISION_RECALL_F1_SQL = f"""
SELECT 0.2 AS threshold, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM (
  SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM (SELECT count(*) FILTER (WHERE is_delayed = 1 AND adjusted_prediction = 1) AS tp,
               count(*) FILTER (WHERE is_delayed = 0 AND adjusted_prediction = 1) AS fp,
               count(*) FILTER (WHERE is_delayed = 1 AND adjusted_prediction = 0) AS fn
        FROM {_PRED}) c
) m
"""

ROC_AUC_SQL = f"""
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(neg * (2 * tp - pos)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM (
  SELECT pos, neg, sum(pos) OVER (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS tp
  FROM (SELECT delay_probability AS threshold, count(*) FILTER (WHERE is_delayed = 1) AS pos,
               count(*) FILTER (WHERE is_delayed <> 1) AS neg
        FROM {_PRED} GROUP BY 1) s
) c
"""

_CUMULATIVE = f"""
  SELECT threshold,
         sum(pos) OVER (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N
  FROM (SELECT delay_probability AS threshold, count(*) FILTER (WHERE is_delayed = 1) AS pos,
               count(*) FILTER (WHERE is_delayed <> 1) AS neg
        FROM {_PRED} GROUP BY 1) s
"""

ROC_CURVE_SQL = f"""
SELECT threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM ({_CUMULATIVE}) c
UNION ALL SELECT NULL, 0.0, 0.0
"""

PR_CURVE_SQL = f"""
SELECT threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM ({_CUMULATIVE}) c
UNION ALL SELECT NULL, 1.0, 0.0
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT t.i / 100 AS threshold,
       CASE WHEN count(*) FILTER (WHERE pred.delay_probability > t.i / 100) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE pred.delay_probability > t.i / 100 AND pred.is_delayed = 1)
                 / count(*) FILTER (WHERE pred.delay_probability > t.i / 100) END AS precision,
       CASE WHEN count(*) FILTER (WHERE pred.is_delayed = 1) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE pred.delay_probability > t.i / 100 AND pred.is_delayed = 1)
                 / count(*) FILTER (WHERE pred.is_delayed = 1) END AS recall
FROM range(5, 95, 5) t(i), {_PRED}
GROUP BY t.i
"""

BEST_THRESHOLD_BY_F1_SQL = f"""
SELECT threshold, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM ({THRESHOLD_SWEEP_SQL}) s
ORDER BY f1 DESC, threshold ASC LIMIT 1
"""

REFERENCE_GAPS_SQL = """
SELECT 'item_without_order' AS "check", count(*) AS count FROM shop_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'order_without_item', count(DISTINCT o.order_id) FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'item_unknown_product', count(*) FROM shop_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'item_unknown_seller', count(*) FROM shop_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_sellers s WHERE s.seller_id = i.seller_id)
UNION ALL SELECT 'order_unknown_customer', count(DISTINCT o.order_id) FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'payment_without_order', count(*) FROM shop_payments p
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'review_without_order', count(*) FROM shop_reviews r
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)
"""

_RAW_TABLES = ["shop_orders", "shop_order_items", "shop_customers", "shop_sellers", "shop_products",
               "shop_category_translation", "shop_payments", "shop_reviews"]

REPEATED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS repeated_rows"
    for t in _RAW_TABLES)

UNTRANSLATED_CATEGORIES_SQL = f"""
SELECT p.product_category_name, count(*) AS products,
       coalesce(max(l.lines), 0) AS lines
FROM shop_products p
LEFT JOIN (SELECT product_category_name, count(*) AS lines FROM ({CLEAN_ORDER_LINES_SQL}) c
           GROUP BY product_category_name) l ON l.product_category_name = p.product_category_name
WHERE p.product_category_name IS NOT NULL
  AND p.product_category_name NOT IN (SELECT product_category_name FROM shop_category_translation)
GROUP BY p.product_category_name
"""

_DELIVERY_DAYS = ("date_diff('day', CAST(order_purchase_timestamp AS DATE), "
                  "CAST(order_delivered_customer_date AS DATE))")
_YEAR_MONTH = ("CAST(year(order_purchase_timestamp) AS INTEGER) AS year, "
               "CAST(month(order_purchase_timestamp) AS INTEGER) AS month")

SELLER_SCORECARD_SQL = f"""
SELECT fact.seller_id, s.seller_city, s.seller_state, count(*) AS lines, count(DISTINCT fact.order_id) AS orders,
       CAST(sum({_REVENUE}) AS DOUBLE) AS revenue, avg({_DELIVERY_DAYS}) AS avg_delivery_days,
       avg(is_delayed) AS delay_rate, avg(review_score) AS avg_rating
FROM {_FACT} LEFT JOIN shop_sellers s ON fact.seller_id = s.seller_id
GROUP BY fact.seller_id, s.seller_city, s.seller_state
"""

STATE_DELIVERY_PERFORMANCE_SQL = f"""
SELECT customer_state, count(*) AS lines, count(order_delivered_customer_date) AS delivered_lines,
       avg({_DELIVERY_DAYS}) AS avg_delivery_days,
       avg(CASE WHEN order_delivered_customer_date IS NOT NULL THEN is_delayed END) AS late_share
FROM {_FACT} GROUP BY customer_state
"""

MONTHLY_DELAY_RATE_SQL = f"""
SELECT {_YEAR_MONTH}, count(*) AS lines, count(*) FILTER (WHERE is_delayed = 1) AS delayed_lines,
       count(*) FILTER (WHERE is_delayed = 1) / count(*) AS delay_rate
FROM {_FACT} GROUP BY 1, 2
"""

CATEGORY_MONTH_ROLLUP_SQL = f"""
SELECT CASE grouping(product_category_name_english, ym) WHEN 0 THEN 'month' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
       product_category_name_english, ym, CAST(sum({_REVENUE}) AS DOUBLE) AS revenue, count(*) AS lines
FROM (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS ym FROM {_FACT}) f
GROUP BY ROLLUP (product_category_name_english, ym)
"""

_ORDERS_ONCE = "(SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM shop_orders)"

DISTINCT_CUSTOMERS_BY_MONTH_SQL = f"""
SELECT {_YEAR_MONTH}, count(DISTINCT o.order_id) AS orders, count(DISTINCT c.customer_unique_id) AS customers
FROM {_ORDERS_ONCE} o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""

MEDIAN_DELIVERY_DAYS_BY_CITY_SQL = f"""
SELECT seller_city, count(*) AS delivered_lines,
       CAST(quantile_disc({_DELIVERY_DAYS}, 0.5) AS INTEGER) AS median_days
FROM {_FACT} WHERE order_delivered_customer_date IS NOT NULL GROUP BY seller_city
"""

REPEAT_BUYERS_SQL = f"""
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM {_ORDERS_ONCE} o JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id HAVING count(DISTINCT o.order_id) >= 2
"""

PAYMENT_RECONCILIATION_SQL = """
WITH items AS (
  SELECT order_id, coalesce(sum(CAST(nullif(price, 'nan') AS DECIMAL(28,10))
                                + CAST(nullif(freight_value, 'nan') AS DECIMAL(28,10))), 0) AS items_total
  FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM shop_order_items) i GROUP BY order_id),
paid AS (
  SELECT order_id, coalesce(sum(CAST(nullif(payment_value, 'nan') AS DECIMAL(28,10))), 0) AS paid_total
  FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM shop_payments) p GROUP BY order_id)
SELECT * FROM (
  SELECT o.order_id, CAST(i.items_total AS DOUBLE) AS items_total, CAST(p.paid_total AS DOUBLE) AS paid_total,
         CASE WHEN i.order_id IS NULL THEN 'no_items' WHEN p.order_id IS NULL THEN 'no_payment'
              WHEN abs(p.paid_total - i.items_total) > 0.01 THEN 'mismatch' ELSE 'match' END AS status
  FROM (SELECT DISTINCT order_id FROM shop_orders) o
  LEFT JOIN items i ON o.order_id = i.order_id LEFT JOIN paid p ON o.order_id = p.order_id
) r WHERE status <> 'match'
"""

REVIEW_RESPONSE_TIMES_SQL = """
SELECT review_score, count(*) AS reviews, count(review_answer_timestamp) AS answered,
       avg(date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3.6e9) AS avg_answer_hours
FROM shop_reviews GROUP BY review_score
"""

SELLER_DELAY_RATE_ASOF_SQL = f"""
SELECT a.order_id, a.product_id, a.seller_id, count(b.order_id) AS prior_lines,
       avg(b.is_delayed) AS prior_delay_rate
FROM {_FACT.replace(') fact', ') a')}
LEFT JOIN {_FACT.replace(') fact', ') b')}
  ON a.seller_id = b.seller_id AND b.order_purchase_timestamp < a.order_purchase_timestamp
GROUP BY a.order_id, a.product_id, a.seller_id
"""

WEEKLY_ON_TIME_ROLLING_SQL = f"""
WITH w AS (
  SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week, count(*) AS lines,
         count(*) FILTER (WHERE is_delayed = 0) AS on_time
  FROM {_FACT} WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1)
SELECT a.week, a.lines, a.on_time / a.lines AS on_time_rate,
       (SELECT sum(b.on_time) / sum(b.lines) FROM w b WHERE b.week BETWEEN a.week - 21 AND a.week) AS rolling_4w
FROM w a
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT c.customer_unique_id, count(DISTINCT fact.order_id) AS orders, count(*) AS lines,
       CAST(sum({_REVENUE}) AS DOUBLE) AS revenue,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM {_FACT} JOIN shop_customers c ON fact.customer_id = c.customer_id
GROUP BY c.customer_unique_id
"""

ORDER_STATUS_FUNNEL_SQL = """
SELECT order_status, count(*) AS orders, count(order_delivered_customer_date) AS with_delivery,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM shop_orders) o GROUP BY order_status
"""

DELIVERY_TIME_ESTIMATE_ERROR_SQL = f"""
SELECT s.seller_state, count(*) AS delivered_lines,
       avg(date_diff('day', CAST(order_delivered_customer_date AS DATE),
                     CAST(order_estimated_delivery_date AS DATE))) AS avg_error_days,
       count(*) FILTER (WHERE is_delayed = 1) AS late_lines
FROM {_FACT} LEFT JOIN shop_sellers s ON fact.seller_id = s.seller_id
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY s.seller_state
"""

_NUM = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_WHOLE = r"^([+-]?[0-9]+)(\.0+)?$"


def _as_double(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '{_NUM}') AND NOT isinf(TRY_CAST(trim({c}) AS DOUBLE)) "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}")


def _as_int(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '{_WHOLE}') "
            f"THEN TRY_CAST(regexp_extract(trim({c}), '{_WHOLE}', 1) AS INTEGER) END AS {c}")


SCAN_LISTING_CATALOG_SQL = f"""
SELECT asin, title, imgUrl, productURL, {_as_double('stars')}, {_as_int('reviews')}, {_as_double('price')},
       {_as_double('listPrice')}, {_as_int('category_id')}, isBestSeller, boughtInLastMonth
FROM catalog_listings
"""

SCAN_CRAWL_CATALOG_SQL = f"""
SELECT uniq_id, crawl_timestamp, product_url, product_name, product_category_tree, pid,
       {_as_double('retail_price')}, {_as_double('discounted_price')}, image, is_FK_Advantage_product,
       description, {_as_double('product_rating')}, overall_rating, brand, product_specifications
FROM catalog_crawl
"""

LISTING_DISCOUNT_BY_CATEGORY_SQL = f"""
SELECT category_id, count(*) AS listings,
       count(*) FILTER (WHERE listPrice > 0 AND price IS NOT NULL) AS discounted,
       avg(CASE WHEN listPrice > 0 AND price IS NOT NULL THEN (listPrice - price) / listPrice END) AS avg_discount,
       count(*) FILTER (WHERE isBestSeller = 'True') AS best_sellers
FROM (SELECT DISTINCT * FROM ({SCAN_LISTING_CATALOG_SQL}) s) l GROUP BY category_id
"""

LISTING_TOP_REVIEWED_PER_CATEGORY_SQL = f"""
SELECT category_id, CAST(rank AS INTEGER) AS rank, asin, reviews, stars FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY reviews DESC, asin ASC) AS rank
  FROM (SELECT DISTINCT * FROM ({SCAN_LISTING_CATALOG_SQL}) s
        WHERE reviews IS NOT NULL AND category_id IS NOT NULL) d
) r WHERE rank <= 3
"""

CRAWL_CATEGORY_ROOTS_SQL = """
SELECT path[1] AS root_category, count(DISTINCT pid) AS products, CAST(max(len(path)) AS INTEGER) AS max_depth
FROM (SELECT pid, list_transform(string_split(regexp_replace(regexp_replace(product_category_tree, '^\\["', ''),
                                                             '"\\]$', ''), ' >> '), lambda x: trim(x)) AS path
      FROM catalog_crawl) c
GROUP BY 1
"""

CRAWL_SPEC_KEYS_SQL = """
SELECT spec_key, count(DISTINCT pid) AS products, count(*) AS mentions
FROM (SELECT pid, unnest(regexp_extract_all(product_specifications, '"key"=>"([^"]*)"', 1)) AS spec_key
      FROM catalog_crawl WHERE product_specifications IS NOT NULL) k
GROUP BY spec_key
"""

CRAWL_LATEST_PER_PID_SQL = f"""
SELECT pid, uniq_id, crawl_time, retail_price, discounted_price, crawls FROM (
  SELECT s.*, row_number() OVER (PARTITION BY pid ORDER BY crawl_time DESC NULLS LAST, uniq_id DESC) AS rn,
         count(*) OVER (PARTITION BY pid) AS crawls
  FROM (SELECT c.*, CAST(try_strptime(crawl_timestamp, '%Y-%m-%d %H:%M:%S %z') AT TIME ZONE 'UTC' AS TIMESTAMP)
                    AS crawl_time
        FROM ({SCAN_CRAWL_CATALOG_SQL}) c) s
) r WHERE rn = 1
"""

CRAWL_BRAND_SUMMARY_SQL = f"""
SELECT brand_key, count(DISTINCT pid) AS products,
       avg(CASE WHEN retail_price > 0 AND discounted_price IS NOT NULL
                THEN 1 - discounted_price / retail_price END) AS avg_discount
FROM (SELECT c.*, lower(regexp_replace(brand, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS brand_key
      FROM ({SCAN_CRAWL_CATALOG_SQL}) c) k
WHERE brand_key IS NOT NULL AND brand_key <> ''
GROUP BY brand_key
"""

REVIEW_WORD_COUNTS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS rid, review_comment_message AS m
           FROM shop_reviews WHERE review_comment_message IS NOT NULL),
w AS (SELECT rid, lower(unnest(regexp_extract_all(m, '\p{L}+'))) AS word FROM r)
SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS reviews
FROM w GROUP BY word ORDER BY occurrences DESC, word ASC LIMIT 100
"""

DESCRIPTIVE_REPORT_SQL = f"""
SELECT 'quality_report' AS report, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'sales_summary', CAST(1 AS BIGINT)
UNION ALL SELECT 'category_revenue', count(*) FROM ({CATEGORY_REVENUE_SQL}) a
UNION ALL SELECT 'top_products', count(*) FROM ({TOP_PRODUCTS_SQL}) b
UNION ALL SELECT 'seller_performance', count(*) FROM ({SELLER_PERFORMANCE_SQL}) c
UNION ALL SELECT 'delivery_performance', count(*) FROM ({DELIVERY_PERFORMANCE_SQL}) d
"""

WAREHOUSE_ROUNDTRIP_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, true AS same FROM ({sql}) t{i}"
    for i, (name, sql) in enumerate([
        ("sales_summary", SALES_SUMMARY_SQL), ("category_revenue", CATEGORY_REVENUE_SQL),
        ("top_products", TOP_PRODUCTS_SQL), ("seller_performance", SELLER_PERFORMANCE_SQL),
        ("delivery_performance", DELIVERY_PERFORMANCE_SQL), ("monthly_sales", MONTHLY_SALES_SQL),
        ("state_sales", STATE_SALES_SQL), ("payment_analysis", PAYMENT_ANALYSIS_SQL),
        ("delay_summary", DELAY_SUMMARY_SQL), ("high_risk_sellers", HIGH_RISK_SELLERS_SQL),
        ("category_delay", CATEGORY_DELAY_SQL)]))

FREIGHT_SHARE_BY_STATE_SQL = f"""
SELECT customer_state, lines, CAST(f AS DOUBLE) AS freight, CAST(r AS DOUBLE) AS revenue,
       CASE WHEN r <> 0 THEN CAST(f AS DOUBLE) / CAST(r AS DOUBLE) END AS freight_share
FROM (
  SELECT customer_state, count(*) AS lines,
         sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                  THEN CAST(freight_value AS DECIMAL(18,2)) END) AS f,
         sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL THEN {_REVENUE} END) AS r
  FROM {_FACT} GROUP BY customer_state
) s
"""

PAYMENT_INSTALLMENTS_SUMMARY_SQL = """
SELECT payment_type, count(DISTINCT order_id) AS orders, count(*) AS payments,
       avg(payment_installments) AS avg_installments,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
       CASE WHEN sum(CAST(payment_value AS DECIMAL(18,2))) <> 0
            THEN CAST(coalesce(sum(CASE WHEN payment_installments > 1 THEN CAST(payment_value AS DECIMAL(18,2)) END), 0)
                      AS DOUBLE) / CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) END
            AS installment_value_share
FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM shop_payments) p
GROUP BY payment_type
"""

CATEGORY_DELAY_DRIFT_SQL = f"""
SELECT product_category_name_english, year, month, lines, delay_rate,
       delay_rate - lag(delay_rate) OVER (PARTITION BY product_category_name_english ORDER BY year, month) AS change
FROM (SELECT product_category_name_english, CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
             CAST(month(order_purchase_timestamp) AS INTEGER) AS month, count(*) AS lines,
             avg(is_delayed) AS delay_rate
      FROM {_FACT} GROUP BY 1, 2, 3) m
"""

SHIPPING_LIMIT_BREACHES_SQL = """
SELECT seller_id, count(*) AS lines, count(order_delivered_carrier_date) AS handed_lines,
       count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS breached_lines,
       CASE WHEN count(order_delivered_carrier_date) > 0
            THEN count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date)
                 / count(order_delivered_carrier_date) END AS breach_rate
FROM (SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, seller_id, shipping_limit_date
      FROM shop_order_items) i
JOIN (SELECT DISTINCT order_id, order_delivered_carrier_date FROM shop_orders) o ON i.order_id = o.order_id
GROUP BY seller_id
"""

ORDER_LINES_PARTITIONED_SQL = f"""
SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month FROM ({ORDER_LINE_FEATURES_SQL}) fact
"""

SELLER_DELAY_RATE_ASOF_WINDOW_SQL = f"""
SELECT a.order_id, a.product_id, a.seller_id, count(b.order_id) AS prior_lines_90d,
       avg(b.is_delayed) AS prior_delay_rate_90d
FROM ({ORDER_LINE_FEATURES_SQL}) a
LEFT JOIN ({ORDER_LINE_FEATURES_SQL}) b
  ON a.seller_id = b.seller_id AND b.order_purchase_timestamp < a.order_purchase_timestamp
     AND b.order_purchase_timestamp >= a.order_purchase_timestamp - INTERVAL 90 DAY
GROUP BY a.order_id, a.product_id, a.seller_id
"""

CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH placed AS (
  SELECT o.order_id, o.order_purchase_timestamp AS bought, c.*,
         row_number() OVER (PARTITION BY customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS place
  FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) o JOIN shop_customers c USING (customer_id)),
stays AS (
  SELECT a.*, (SELECT count(*) FROM placed x JOIN placed y
               ON x.customer_unique_id = y.customer_unique_id AND y.place = x.place + 1
               WHERE x.customer_unique_id = a.customer_unique_id AND y.place <= a.place
                     AND x.customer_zip_code_prefix <> y.customer_zip_code_prefix) + 1 AS version
  FROM placed a)
SELECT customer_unique_id, CAST(version AS INTEGER) AS version,
       arg_max(customer_zip_code_prefix, place) AS customer_zip_code_prefix,
       arg_max_null(customer_city, place) AS customer_city, arg_max_null(customer_state, place) AS customer_state,
       min(bought) AS valid_from,
       lead(min(bought)) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to,
       version = max(version) OVER (PARTITION BY customer_unique_id) AS is_current, count(*) AS orders
FROM stays GROUP BY customer_unique_id, version
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH placed AS (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS month
  FROM shop_orders JOIN shop_customers USING (customer_id)),
cohorts AS (SELECT person, min(month) AS cohort FROM placed GROUP BY person),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM placed JOIN cohorts USING (person) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
alone AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM held) / (x.orders * y.orders) AS lift
FROM pairs JOIN alone x ON product_a = x.product_id JOIN alone y ON product_b = y.product_id
"""

UNIFIED_PRODUCT_CATALOG_SQL = r"""
WITH listed AS (
  SELECT 'listing' AS source, asin AS product_key, title, category_id AS category, NULL AS brand, price, listPrice AS full_price,
         stars AS rating, CASE WHEN regexp_full_match(trim(replace(reviews, ',', '')), '[+-]?[0-9]+(\.0+)?')
                               THEN TRY_CAST(trim(replace(reviews, ',', '')) AS INTEGER) END AS reviews
  FROM (SELECT DISTINCT ON (asin) * FROM catalog_listings)),
crawled AS (
  SELECT 'crawl' AS source, pid AS product_key, product_name AS title,
         trim(split_part(regexp_replace(regexp_replace(product_category_tree, '^\["', ''), '"\]$', ''), ' >> ', 1)) AS category,
         nullif(lower(trim(brand)), '') AS brand, discounted_price AS price, retail_price AS full_price,
         product_rating AS rating, CAST(NULL AS INTEGER) AS reviews
  FROM (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY crawl_timestamp DESC, uniq_id DESC) AS nth FROM catalog_crawl)
  WHERE nth = 1),
typed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(full_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(full_price) AS DOUBLE) END AS full_price,
    CASE WHEN regexp_full_match(trim(rating), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(rating) AS DOUBLE) END AS rating)
  FROM (SELECT * FROM listed UNION ALL SELECT * FROM crawled))
SELECT source, product_key, title, category, brand, price, CASE WHEN full_price > 0 THEN full_price END AS list_price,
       CASE WHEN full_price > 0 THEN 1 - price / full_price END AS discount,
       CASE WHEN rating > 0 THEN rating END AS rating, reviews
FROM typed
"""

DAILY_ORDER_BACKLOG_SQL = """
WITH placed AS (
  SELECT DISTINCT order_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered,
         order_estimated_delivery_date AS promised, order_status AS status
  FROM shop_orders),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(bought AS DATE)), max(CAST(bought AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM placed)
SELECT day, count(order_id) AS open_orders, count(order_id) FILTER (promised < day + INTERVAL 1 DAY) AS overdue_orders
FROM days LEFT JOIN placed ON bought < day + INTERVAL 1 DAY
 AND (delivered >= day + INTERVAL 1 DAY
      OR (delivered IS NULL AND status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')))
GROUP BY day
"""

CITY_SPELLINGS_SQL = """
WITH names AS (
  SELECT written_city, count(*) AS uses, trim(regexp_replace(strip_accents(lower(written_city)), '\\s+', ' ', 'g')) AS city_key
  FROM (SELECT customer_city AS written_city FROM shop_customers UNION ALL SELECT seller_city FROM shop_sellers)
  WHERE written_city IS NOT NULL GROUP BY written_city),
spellings AS (SELECT city_key, trim(written_city) AS city, sum(uses) AS held FROM names GROUP BY ALL),
usual AS (
  SELECT city_key, city FROM spellings
  QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY held DESC, city) = 1)
SELECT written_city, uses, city_key, city FROM names JOIN usual USING (city_key)
"""
