"""Every report against an independent SQL statement of it, run by DuckDB.

The SQL builds the wide relation with its join fan-out and cleans it with a
window, the literal form of the rules, while the library reduces rows before
joining; agreement on the regular and the odd tables (nulls, repeated rows,
repeated keys) checks both the rules and the rewrite.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from orderlens.plans import jobs, reports, reports_sql

# Report name -> (builder, SQL statement of its result).
CASES = {
    name: (getattr(reports, builder), getattr(reports_sql, sql))
    for name, builder, sql in [
        ("order_lines_partitioned", "order_lines_partitioned", "ORDER_LINES_PARTITIONED_SQL"),
        ("seller_delay_rate_asof_window", "seller_delay_rate_asof_window", "SELLER_DELAY_RATE_ASOF_WINDOW_SQL"),
        ("customer_address_history", "customer_address_history", "CUSTOMER_ADDRESS_HISTORY_SQL"),
        ("customer_cohort_retention", "customer_cohort_retention", "CUSTOMER_COHORT_RETENTION_SQL"),
        ("products_bought_together", "products_bought_together", "PRODUCTS_BOUGHT_TOGETHER_SQL"),
        ("unified_product_catalog", "unified_product_catalog", "UNIFIED_PRODUCT_CATALOG_SQL"),
        ("daily_order_backlog", "daily_order_backlog", "DAILY_ORDER_BACKLOG_SQL"),
        ("city_spellings", "city_spellings", "CITY_SPELLINGS_SQL"),
        ("wide_order_lines", "wide_order_lines", "WIDE_ORDER_LINES_SQL"),
        ("clean_order_lines", "clean_order_lines_report", "CLEAN_ORDER_LINES_SQL"),
        ("clean_wide_lines", "clean_wide_lines", "CLEAN_ORDER_LINES_SQL"),
        ("order_line_features", "order_line_features", "ORDER_LINE_FEATURES_SQL"),
        ("quality_report", "quality_report", "QUALITY_REPORT_SQL"),
        ("bad_line_quarantine", "bad_lines", "BAD_LINE_QUARANTINE_SQL"),
        ("reference_gaps", "reference_gaps", "REFERENCE_GAPS_SQL"),
        ("repeated_row_counts", "repeated_row_counts", "REPEATED_ROW_COUNTS_SQL"),
        ("untranslated_categories", "untranslated_categories", "UNTRANSLATED_CATEGORIES_SQL"),
        ("sales_summary", "sales_summary", "SALES_SUMMARY_SQL"),
        ("category_revenue", "category_revenue", "CATEGORY_REVENUE_SQL"),
        ("top_products", "top_products", "TOP_PRODUCTS_SQL"),
        ("seller_performance", "seller_performance", "SELLER_PERFORMANCE_SQL"),
        ("delivery_performance", "delivery_performance", "DELIVERY_PERFORMANCE_SQL"),
        ("monthly_sales", "monthly_sales", "MONTHLY_SALES_SQL"),
        ("state_sales", "state_sales", "STATE_SALES_SQL"),
        ("payment_analysis", "payment_analysis", "PAYMENT_ANALYSIS_SQL"),
        ("category_price_revenue", "category_price_revenue", "CATEGORY_PRICE_REVENUE_SQL"),
        ("best_selling_products", "best_selling_products", "BEST_SELLING_PRODUCTS_SQL"),
        ("average_rating", "average_rating", "AVERAGE_RATING_SQL"),
        ("kpi_overview", "kpi_overview", "KPI_OVERVIEW_SQL"),
        ("payment_share", "payment_share", "PAYMENT_SHARE_SQL"),
        ("top10_category_revenue", "top10_category_revenue", "TOP10_CATEGORY_REVENUE_SQL"),
        ("top10_state_sales", "top10_state_sales", "TOP10_STATE_SALES_SQL"),
        ("top10_seller_revenue", "top10_seller_revenue", "TOP10_SELLER_REVENUE_SQL"),
        ("top10_slowest_cities", "top10_slowest_cities", "TOP10_SLOWEST_CITIES_SQL"),
        ("preview_order_lines", "preview_order_lines", "PREVIEW_ORDER_LINES_SQL"),
        ("train_test_split", "train_test_split", "TRAIN_TEST_SPLIT_SQL"),
        ("seller_train_stats", "seller_train_stats", "SELLER_TRAIN_STATS_SQL"),
        ("category_train_stats", "category_train_stats", "CATEGORY_TRAIN_STATS_SQL"),
        ("model_input_rows", "model_input_rows", "MODEL_INPUT_ROWS_SQL"),
        ("stand_in_predictions", "stand_in_predictions", "STAND_IN_PREDICTIONS_SQL"),
        ("delay_summary", "delay_summary", "DELAY_SUMMARY_SQL"),
        ("high_risk_sellers", "high_risk_sellers", "HIGH_RISK_SELLERS_SQL"),
        ("category_delay", "category_delay", "CATEGORY_DELAY_SQL"),
        ("top10_category_delay", "top10_category_delay", "TOP10_CATEGORY_DELAY_SQL"),
        ("seller_risk_sql", "seller_risk_sql", "SELLER_RISK_SQL"),
        ("roc_auc", "roc_auc", "ROC_AUC_SQL"),
        ("confusion_matrix", "confusion_matrix", "CONFUSION_MATRIX_SQL"),
        ("precision_recall_f1", "precision_recall_f1", "PRECISION_RECALL_F1_SQL"),
        ("roc_curve", "roc_curve", "ROC_CURVE_SQL"),
        ("pr_curve", "pr_curve", "PR_CURVE_SQL"),
        ("threshold_sweep", "threshold_sweep", "THRESHOLD_SWEEP_SQL"),
        ("best_threshold_by_f1", "best_threshold_by_f1", "BEST_THRESHOLD_BY_F1_SQL"),
        ("scan_listing_catalog", "scan_listing_catalog", "SCAN_LISTING_CATALOG_SQL"),
        ("scan_crawl_catalog", "scan_crawl_catalog", "SCAN_CRAWL_CATALOG_SQL"),
        ("listing_discount_by_category", "listing_discount_by_category", "LISTING_DISCOUNT_BY_CATEGORY_SQL"),
        ("listing_top_reviewed_per_category", "listing_top_reviewed_per_category",
         "LISTING_TOP_REVIEWED_PER_CATEGORY_SQL"),
        ("crawl_category_roots", "crawl_category_roots", "CRAWL_CATEGORY_ROOTS_SQL"),
        ("crawl_latest_per_pid", "crawl_latest_per_pid", "CRAWL_LATEST_PER_PID_SQL"),
        ("crawl_brand_summary", "crawl_brand_summary", "CRAWL_BRAND_SUMMARY_SQL"),
        ("crawl_spec_keys", "crawl_spec_keys", "CRAWL_SPEC_KEYS_SQL"),
        ("seller_scorecard", "seller_scorecard", "SELLER_SCORECARD_SQL"),
        ("state_delivery_performance", "state_delivery_performance", "STATE_DELIVERY_PERFORMANCE_SQL"),
        ("monthly_delay_rate", "monthly_delay_rate", "MONTHLY_DELAY_RATE_SQL"),
        ("category_month_rollup", "category_month_rollup", "CATEGORY_MONTH_ROLLUP_SQL"),
        ("distinct_customers_by_month", "distinct_customers_by_month", "DISTINCT_CUSTOMERS_BY_MONTH_SQL"),
        ("median_delivery_days_by_city", "median_delivery_days_by_city", "MEDIAN_DELIVERY_DAYS_BY_CITY_SQL"),
        ("repeat_buyers", "repeat_buyers", "REPEAT_BUYERS_SQL"),
        ("payment_reconciliation", "payment_reconciliation", "PAYMENT_RECONCILIATION_SQL"),
        ("review_response_times", "review_response_times", "REVIEW_RESPONSE_TIMES_SQL"),
        ("seller_delay_rate_asof", "seller_delay_rate_asof", "SELLER_DELAY_RATE_ASOF_SQL"),
        ("weekly_on_time_rolling", "weekly_on_time_rolling", "WEEKLY_ON_TIME_ROLLING_SQL"),
        ("customer_lifetime_value", "customer_lifetime_value", "CUSTOMER_LIFETIME_VALUE_SQL"),
        ("order_status_funnel", "order_status_funnel", "ORDER_STATUS_FUNNEL_SQL"),
        ("review_word_counts", "review_word_counts", "REVIEW_WORD_COUNTS_SQL"),
        ("delivery_time_estimate_error", "delivery_time_estimate_error", "DELIVERY_TIME_ESTIMATE_ERROR_SQL"),
        ("freight_share_by_state", "freight_share_by_state", "FREIGHT_SHARE_BY_STATE_SQL"),
        ("payment_installments_summary", "payment_installments_summary", "PAYMENT_INSTALLMENTS_SUMMARY_SQL"),
        ("category_delay_drift", "category_delay_drift", "CATEGORY_DELAY_DRIFT_SQL"),
        ("shipping_limit_breaches", "shipping_limit_breaches", "SHIPPING_LIMIT_BREACHES_SQL"),
    ]
}
CASES["descriptive_report"] = (jobs.descriptive_report, reports_sql.DESCRIPTIVE_REPORT_SQL)
CASES["warehouse_roundtrip"] = (jobs.warehouse_roundtrip, reports_sql.WAREHOUSE_ROUNDTRIP_SQL)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    build, sql = CASES[name]
    assert_same_rows(build(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    build, sql = CASES[name]
    assert_same_rows(build(spark, odd), odd, sql)
