"""Sales summaries over the order-line fact and the dashboard feeds built on them.

Counts named ``total_orders`` or ``total_sales`` count order-product lines,
not orders or units.  Revenue is price plus freight per line, null when either
is null; null revenues are skipped by sums and means.  Money is summed exactly
as a decimal and returned as a double.  Every aggregate plans as a partial
aggregation before its shuffle, so hot keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import calendar_days, money_mean, money_sum, revenue

TOP_N = 10


def top_n(df: DataFrame, measure: str, key: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` rows with the largest ``measure``; ties by ``key`` ascending, nulls last.

    Plans as a per-partition top-k merged once, never a global sort.
    """
    return df.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last()).limit(n)


def sales_summary(fact: DataFrame) -> DataFrame:
    """One row: line count, total and mean line revenue, mean review score."""
    return fact.agg(
        F.count("order_id").alias("total_orders"),
        money_sum(revenue()).alias("total_revenue"),
        money_mean(revenue()).alias("avg_order_value"),
        F.avg("review_score").cast("double").alias("avg_rating"),
    )


def revenue_by(fact: DataFrame, key: str, name: str = "revenue") -> DataFrame:
    """Sum of line revenue per value of ``key``, largest first."""
    return (fact.groupBy(key).agg(money_sum(revenue()).alias(name))
            .orderBy(F.col(name).desc_nulls_last(), F.col(key).asc_nulls_last()))


def category_revenue(fact: DataFrame) -> DataFrame:
    return revenue_by(fact, "product_category_name_english")


def seller_performance(fact: DataFrame) -> DataFrame:
    return revenue_by(fact, "seller_id")


def state_sales(fact: DataFrame) -> DataFrame:
    return revenue_by(fact, "customer_state")


def line_counts_by(fact: DataFrame, key: str, name: str) -> DataFrame:
    return fact.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def top_products(fact: DataFrame, name: str = "total_sales") -> DataFrame:
    """The ten products with the most order-product lines."""
    return top_n(line_counts_by(fact, "product_id", name), name, "product_id")


def delivery_days(fact: DataFrame) -> Column:
    """Calendar days from purchase to delivery, recomputed so undelivered lines stay null."""
    return calendar_days("order_purchase_timestamp", "order_delivered_customer_date")


def delivery_performance(fact: DataFrame) -> DataFrame:
    """Mean delivery days per seller city over delivered lines, slowest first."""
    return (fact.groupBy("seller_city").agg(F.avg(delivery_days(fact)).alias("avg_delivery_days"))
            .orderBy(F.col("avg_delivery_days").desc_nulls_last(), F.col("seller_city").asc_nulls_last()))


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Revenue per calendar month of purchase, in time order; empty months are absent."""
    ts = F.col("order_purchase_timestamp")
    return (fact.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(money_sum(revenue()).alias("total_revenue"))
            .orderBy("year", "month"))


def payment_analysis(fact: DataFrame) -> DataFrame:
    """Lines per payment type, most first; a null type is its own group."""
    return (line_counts_by(fact, "payment_type", "total_orders")
            .orderBy(F.col("total_orders").desc(), F.col("payment_type").asc_nulls_last()))


def category_price_revenue(fact: DataFrame) -> DataFrame:
    """Item revenue without freight per English category; the ten largest."""
    per = fact.groupBy("product_category_name_english").agg(money_sum("price").alias("revenue"))
    return top_n(per, "revenue", "product_category_name_english")


def average_rating(fact: DataFrame) -> DataFrame:
    return fact.agg(F.avg("review_score").cast("double").alias("avg_rating"))


def kpi_overview(summary: DataFrame) -> DataFrame:
    """The sales summary with money and rating rounded half away from zero to 2 places."""
    return summary.select(
        "total_orders",
        *[F.round(F.col(c), 2).alias(c) for c in ("total_revenue", "avg_order_value", "avg_rating")])


def payment_share(payments: DataFrame) -> DataFrame:
    """Each payment type's share of all lines.

    ``payments`` is the small aggregated table (one row per payment type), so
    the un-partitioned window totals a handful of rows.
    """
    total = F.sum("total_orders").over(Window.partitionBy())
    return payments.select("payment_type", "total_orders",
                           (F.col("total_orders") / total).cast("double").alias("share"))


def preview_rows(fact: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines by order and product, a few columns."""
    return (fact.select("order_id", "product_id", "price", "freight_value", "rating_category",
                        "price_bucket", "is_delayed")
            .orderBy("order_id", "product_id").limit(n))
