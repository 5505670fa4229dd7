"""Report jobs over a folder of marketplace tables.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame.  Published reports are saved to the warehouse database,
replacing the table whole, and return the saved version, so a concurrent job
that saves the same table cannot change the answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import analytics, baskets, catalog, customers, marts, metrics, open_orders, quality, risk, training
from orderlens.operators.order_lines import bad_line_quarantine, clean_order_lines, order_lines_from_sources
from orderlens.plans.context import order_data
from orderlens.plans.monthly import save_by_month
from orderlens.sources.catalog import read_crawl_catalog, read_listing_catalog
from orderlens.sources.marketplace import SCHEMAS


def _publish(spark: SparkSession, folder: str, df: DataFrame, table: str) -> DataFrame:
    """Save ``df`` as ``table`` and return the saved rows."""
    return order_data(spark, folder).warehouse.save(df, table)


# Order lines ---------------------------------------------------------------

def wide_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return order_data(spark, folder).wide()


def clean_order_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines, built without the join fan-out."""
    return order_lines_from_sources(order_data(spark, folder).market)


def clean_wide_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines, built by cleaning the fanned-out wide relation."""
    return clean_order_lines(order_data(spark, folder).wide())


def order_line_features(spark: SparkSession, folder: str) -> DataFrame:
    """The silver fact, saved as table ``order_lines``."""
    return order_data(spark, folder).published_fact()


def order_lines_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with its ``purchase_month``, saved so that each month can be read alone."""
    data = order_data(spark, folder)
    return save_by_month(data.warehouse, data.fact, "order_lines_partitioned")


def bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected wide lines with the first rule they break, saved as ``rejected_order_lines``."""
    return _publish(spark, folder, bad_line_quarantine(order_data(spark, folder).wide()),
                    "rejected_order_lines")


def preview_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return marts.preview_rows(order_data(spark, folder).fact)


# Data quality ---------------------------------------------------------------

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(order_data(spark, folder).wide())


def reference_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reference_gaps(order_data(spark, folder).market)


def repeated_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_row_counts(order_data(spark, folder).market)


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    data = order_data(spark, folder)
    return quality.untranslated_categories(data.market, data.fact)


# Sales summaries ------------------------------------------------------------

def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, marts.sales_summary(order_data(spark, folder).fact), "sales_summary")


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, marts.category_revenue(order_data(spark, folder).fact), "category_revenue")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, marts.top_products(order_data(spark, folder).fact), "top_products")


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, marts.seller_performance(order_data(spark, folder).fact),
                    "seller_performance")


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, marts.delivery_performance(order_data(spark, folder).fact),
                    "delivery_performance")


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, marts.monthly_sales(order_data(spark, folder).fact), "monthly_sales")


def state_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, marts.state_sales(order_data(spark, folder).fact), "state_sales")


def payment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, marts.payment_analysis(order_data(spark, folder).fact), "payment_analysis")


def category_price_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.category_price_revenue(order_data(spark, folder).fact)


def best_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_products(order_data(spark, folder).fact, name="sales")


def average_rating(spark: SparkSession, folder: str) -> DataFrame:
    return marts.average_rating(order_data(spark, folder).fact)


# Dashboard feeds ------------------------------------------------------------

def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    return marts.kpi_overview(marts.sales_summary(order_data(spark, folder).fact))


def payment_share(spark: SparkSession, folder: str) -> DataFrame:
    return marts.payment_share(marts.payment_analysis(order_data(spark, folder).fact))


def top10_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_n(marts.category_revenue(order_data(spark, folder).fact),
                       "revenue", "product_category_name_english")


def top10_state_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_n(marts.state_sales(order_data(spark, folder).fact), "revenue", "customer_state")


def top10_seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_n(marts.seller_performance(order_data(spark, folder).fact), "revenue", "seller_id")


def top10_slowest_cities(spark: SparkSession, folder: str) -> DataFrame:
    per_city = marts.delivery_performance(order_data(spark, folder).fact).where("avg_delivery_days IS NOT NULL")
    return marts.top_n(per_city, "avg_delivery_days", "seller_city")


def top10_category_delay(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_n(risk.category_delay(order_data(spark, folder).stand_in),
                       "delay_rate", "product_category_name_english")


# Training rows --------------------------------------------------------------

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return training.train_test_split(order_data(spark, folder).fact)


def seller_train_stats(spark: SparkSession, folder: str) -> DataFrame:
    return training.seller_train_stats(training.with_split(order_data(spark, folder).fact))


def category_train_stats(spark: SparkSession, folder: str) -> DataFrame:
    return training.category_train_stats(training.with_split(order_data(spark, folder).fact))


def model_input_rows(spark: SparkSession, folder: str) -> DataFrame:
    return training.model_input_rows(order_data(spark, folder).frame)


def stand_in_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return order_data(spark, folder).stand_in


# Risk summaries and metrics over the stand-in score --------------------------

def delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, risk.delay_summary(order_data(spark, folder).stand_in), "delay_summary")


def high_risk_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, risk.high_risk_sellers(order_data(spark, folder).stand_in),
                    "high_risk_sellers")


def category_delay(spark: SparkSession, folder: str) -> DataFrame:
    return _publish(spark, folder, risk.category_delay(order_data(spark, folder).stand_in), "category_delay")


def seller_risk_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Save the predictions as ``delay_predictions`` and answer from the saved table in SQL."""
    data = order_data(spark, folder)
    data.warehouse.save(data.stand_in, "delay_predictions")
    return risk.seller_risk_sql(spark, data.warehouse.qualified("delay_predictions"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(order_data(spark, folder).stand_in)


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc_binned(order_data(spark, folder).stand_in)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(order_data(spark, folder).stand_in)


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.precision_recall_f1(metrics.confusion_matrix(order_data(spark, folder).stand_in))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(order_data(spark, folder).stand_in)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.pr_curve(order_data(spark, folder).stand_in)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.threshold_sweep(order_data(spark, folder).stand_in)


def best_threshold_by_f1(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.best_threshold_by_f1(metrics.threshold_sweep(order_data(spark, folder).stand_in))


# Product catalogs -------------------------------------------------------------

def scan_listing_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_listing_catalog(spark, folder)


def scan_crawl_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_crawl_catalog(spark, folder)


def listing_discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.listing_discount_by_category(read_listing_catalog(spark, folder))


def listing_top_reviewed_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.listing_top_reviewed_per_category(read_listing_catalog(spark, folder))


def crawl_category_roots(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.crawl_category_roots(read_crawl_catalog(spark, folder))


def crawl_latest_per_pid(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.crawl_latest_per_pid(read_crawl_catalog(spark, folder))


def crawl_brand_summary(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.crawl_brand_summary(read_crawl_catalog(spark, folder))


def crawl_spec_keys(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.crawl_spec_keys(read_crawl_catalog(spark, folder))


def unified_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.unified_product_catalog(*[spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
                                             for name in ("catalog_listings", "catalog_crawl")])


# Further analyses ---------------------------------------------------------------

def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    data = order_data(spark, folder)
    return analytics.seller_scorecard(data.fact, data.market.sellers)


def state_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.state_delivery_performance(order_data(spark, folder).fact)


def monthly_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_delay_rate(order_data(spark, folder).fact)


def category_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_month_rollup(order_data(spark, folder).fact)


def distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = order_data(spark, folder).market
    return analytics.distinct_customers_by_month(m.orders, m.customers)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    m = order_data(spark, folder).market
    return analytics.approx_distinct_customers_by_month(m.orders, m.customers)


def price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_quantiles_by_category(order_data(spark, folder).fact)


def median_delivery_days_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.median_delivery_days_by_city(order_data(spark, folder).fact)


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    m = order_data(spark, folder).market
    return analytics.repeat_buyers(m.orders, m.customers)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    m = order_data(spark, folder).market
    return analytics.payment_reconciliation(m.orders, m.items, m.payments)


def review_response_times(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.review_response_times(order_data(spark, folder).market.reviews)


def seller_delay_rate_asof(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seller_delay_rate_asof(order_data(spark, folder).fact)


def seller_delay_rate_asof_window(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seller_delay_rate_asof_window(order_data(spark, folder).fact)


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    m = order_data(spark, folder).market
    return customers.customer_address_history(m.orders, m.customers)


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return open_orders.daily_order_backlog(order_data(spark, folder).market.orders)


def city_spellings(spark: SparkSession, folder: str) -> DataFrame:
    m = order_data(spark, folder).market
    return customers.city_spellings(m.customers, m.sellers)


def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the marketplace tables and the two crawls, as they are stored."""
    return reduce(DataFrame.unionByName, [
        quality.column_profile(name, spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))
        for name in (*SCHEMAS, "catalog_listings", "catalog_crawl")])


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = order_data(spark, folder).market
    return customers.customer_cohort_retention(m.orders, m.customers)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(order_data(spark, folder).market.items)


def weekly_on_time_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekly_on_time_rolling(order_data(spark, folder).fact)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    data = order_data(spark, folder)
    return analytics.customer_lifetime_value(data.fact, data.market.customers)


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_status_funnel(order_data(spark, folder).market.orders)


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.review_word_counts(order_data(spark, folder).market.reviews)


def delivery_time_estimate_error(spark: SparkSession, folder: str) -> DataFrame:
    data = order_data(spark, folder)
    return analytics.delivery_time_estimate_error(data.fact, data.market.sellers)



def freight_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.freight_share_by_state(order_data(spark, folder).fact)


def payment_installments_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payment_installments_summary(order_data(spark, folder).market.payments)


def category_delay_drift(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_delay_drift(order_data(spark, folder).fact)


def shipping_limit_breaches(spark: SparkSession, folder: str) -> DataFrame:
    m = order_data(spark, folder).market
    return analytics.shipping_limit_breaches(m.orders, m.items)
