"""What the dashboard page shows, from the saved summary tables alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.marts import TOP_N, kpi_overview

# Charts with the largest values first: table, label, value.
RANKED = [
    ("payment_analysis", "payment_type", "total_orders"),
    ("category_revenue", "product_category_name_english", "revenue"),
    ("top_products", "product_id", "total_sales"),
    ("seller_performance", "seller_id", "revenue"),
    ("delivery_performance", "seller_city", "avg_delivery_days"),
    ("state_sales", "customer_state", "revenue"),
    ("high_risk_sellers", "seller_id", "delay_risk"),
    ("category_delay", "product_category_name_english", "delay_rate"),
]
# Charts that show every row of their table; the others show the first ten.
WHOLE = {"payment_analysis", "top_products", "high_risk_sellers"}


def _points(chart: str, rows: DataFrame, label: Column, value: Column, *order: Column) -> DataFrame:
    """Chart points numbered in order; ``rows`` are few, so one task can number them."""
    return rows.select(F.lit(chart).alias("chart"), F.row_number().over(Window.orderBy(*order)).alias("position"),
                       label.cast("string").alias("label"), value.cast("double").alias("value"))


def dashboard_feeds(tables: dict[str, DataFrame]) -> DataFrame:
    """Headline figures and the points of ten charts: ``chart``, ``position``, ``label`` and ``value``.

    ``tables`` are the eleven saved summary tables by name.
    """
    names = ["total_orders", "total_revenue", "avg_order_value", "avg_rating"]
    figures = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(n).alias("name"), F.col(n).cast("double").alias("value"))
                        for i, n in enumerate(names)])
    kpis = kpi_overview(tables["sales_summary"]).select(F.explode(figures).alias("f")).select("f.*")
    charts = [
        _points("kpi", kpis, F.col("name"), F.col("value"), F.col("i")),
        _points("monthly_sales", tables["monthly_sales"], F.format_string("%04d-%02d", "year", "month"),
                F.col("total_revenue"), F.col("year"), F.col("month")),
        _points("delay_summary", tables["delay_summary"], F.col("prediction").cast("int"), F.col("total_orders"),
                F.col("prediction")),
    ]
    for chart, label, value in RANKED:
        order = [F.col(value).desc_nulls_last(), F.col(label).asc_nulls_last()]
        rows = tables[chart]
        if chart == "delivery_performance":
            rows = rows.where(F.col(value).isNotNull())
        charts.append(_points(chart, rows if chart in WHOLE else rows.orderBy(*order).limit(TOP_N),
                              F.col(label), F.col(value), *order))
    return reduce(DataFrame.unionByName, charts)
