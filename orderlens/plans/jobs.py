"""Whole batch jobs: the descriptive refresh and the gold refresh with models.

Both jobs read the eight raw tables by name with fixed types, build the
order-line fact once and write their tables into the warehouse
database, each replaced whole, so rerunning a job after a stop rewrites every
table with no leftovers.  Each returns one row per output with its row count,
counted from the saved tables in a single job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import marts, metrics, quality, risk
from orderlens.operators.models import feature_importance as importance_table
from orderlens.plans.context import FACT_TABLE, OrderData, order_data
from orderlens.sources.csv_ingest import read_marketplace_csv
from orderlens.sources.warehouse import Warehouse

# The eight sales summaries every refresh publishes, in publishing order.
SALES_TABLES = {
    "sales_summary": marts.sales_summary,
    "category_revenue": marts.category_revenue,
    "top_products": marts.top_products,
    "seller_performance": marts.seller_performance,
    "delivery_performance": marts.delivery_performance,
    "monthly_sales": marts.monthly_sales,
    "state_sales": marts.state_sales,
    "payment_analysis": marts.payment_analysis,
}
# The three risk summaries over the published predictions.
RISK_TABLES = {
    "delay_summary": risk.delay_summary,
    "high_risk_sellers": risk.high_risk_sellers,
    "category_delay": risk.category_delay,
}
# The first five sales summaries, written by the descriptive job.
DESCRIPTIVE_TABLES = ["sales_summary", "category_revenue", "top_products", "seller_performance",
                      "delivery_performance"]
PUBLISHED_MODEL = "gbt"


def _row_counts(outputs: dict[str, DataFrame], name_column: str) -> DataFrame:
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
               for name, df in outputs.items()]
    return reduce(DataFrame.unionByName, counted)


def publish_predictions(data: OrderData, kind: str) -> DataFrame:
    """Save the ``kind`` model's test predictions as ``delay_predictions_<kind>``."""
    return data.warehouse.save(data.predictions(kind), f"delay_predictions_{kind}")


def refresh(data: OrderData) -> dict[str, DataFrame]:
    """Raw tables to the fact, both delay models, predictions and eleven summaries: the 15 saved tables."""
    wh = data.warehouse
    saved = {FACT_TABLE: data.published_fact()}
    for kind in ("gbt", "rf"):
        saved[f"delay_predictions_{kind}"] = publish_predictions(data, kind)
    published = data.predictions(PUBLISHED_MODEL)
    saved["delay_predictions"] = wh.save(published, "delay_predictions")
    for name, build in SALES_TABLES.items():
        saved[name] = wh.save(build(data.fact), name)
    for name, build in RISK_TABLES.items():
        saved[name] = wh.save(build(published), name)
    return saved


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on Parquet tables; returns the row count of each table it saved."""
    return _row_counts(refresh(OrderData(spark, folder)), "table_name")


def refresh_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on a folder of CSV exports; returns the saved order-line fact."""
    refresh(OrderData(spark, folder, read_marketplace_csv))
    return Warehouse.of(spark).load(FACT_TABLE)


def descriptive_report(spark: SparkSession, folder: str) -> DataFrame:
    """No models: the fact, quality counts over the cleaned lines and five sales tables."""
    data = order_data(spark, folder)
    outputs = {"quality_report": data.warehouse.save(quality.quality_report(data.fact), "quality_report")}
    for name in DESCRIPTIVE_TABLES:
        outputs[name] = data.warehouse.save(SALES_TABLES[name](data.fact), name)
    return _row_counts(outputs, "report")


def delay_model_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree predictions, saved as ``delay_predictions_gbt`` and published as ``delay_predictions``."""
    data = OrderData(spark, folder)
    publish_predictions(data, "gbt")
    data.warehouse.save(data.predictions("gbt"), "delay_predictions")
    return data.predictions("gbt")


def delay_model_rf(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest predictions, saved as ``delay_predictions_rf``."""
    data = OrderData(spark, folder)
    publish_predictions(data, "rf")
    return data.predictions("rf")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC and precision, recall and F1 at 0.2 of both models on the same test lines."""
    data = order_data(spark, folder)
    rows = []
    for kind in ("gbt", "rf"):
        pred = data.predictions(kind)
        prf = metrics.precision_recall_f1(metrics.confusion_matrix(pred))
        auc = metrics.roc_auc(pred)
        merged = (prf.select(F.lit(kind).alias("model"), "precision", "recall", "f1")
                  .unionByName(auc.select(F.lit(kind).alias("model"), F.col("auc")), allowMissingColumns=True)
                  .groupBy("model").agg(F.max("auc").alias("auc"), F.max("precision").alias("precision"),
                                        F.max("recall").alias("recall"), F.max("f1").alias("f1")))
        rows.append(merged)
    return (reduce(DataFrame.unionByName, rows)
            .withColumn("selected", F.col("model") == PUBLISHED_MODEL))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each model input in the boosted-tree delay model."""
    return importance_table(spark, order_data(spark, folder).model("gbt"))


def _same_rows(written: DataFrame, read: DataFrame) -> DataFrame:
    """One row: rows read and whether both sides hold the same multiset of rows."""
    read = read.select(*written.columns)
    differences = written.exceptAll(read).unionByName(read.exceptAll(written))
    tallies = (read.select(F.lit(1).alias("read"), F.lit(0).alias("diff"))
               .unionByName(differences.select(F.lit(0).alias("read"), F.lit(1).alias("diff"))))
    return tallies.agg(F.coalesce(F.sum("read"), F.lit(0)).cast("bigint").alias("row_count"),
                       (F.coalesce(F.sum("diff"), F.lit(0)) == 0).alias("same"))


def load_summary_tables(spark: SparkSession, database: str = "ecommerce_db") -> dict[str, DataFrame]:
    """The eleven saved summary tables of a refresh, as lazy DataFrames (nothing is collected)."""
    wh = Warehouse.of(spark, database)
    return {name: wh.load(name) for name in [*SALES_TABLES, *RISK_TABLES]}


def save_summary_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Save the eleven dashboard tables; those on delay risk come from the stand-in predictions."""
    data = order_data(spark, folder)
    built = {name: build(data.fact) for name, build in SALES_TABLES.items()}
    built.update({name: build(data.stand_in) for name, build in RISK_TABLES.items()})
    for name, df in built.items():
        data.warehouse.save(df, name)
    return built


def warehouse_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the eleven dashboard tables twice and read them back from a fresh session.

    Each save creates the database if needed and replaces the table whole;
    reading goes through a new session, which shares only the catalog and the
    files.
    """
    for _ in range(2):
        built = save_summary_tables(spark, folder)
    loaded = load_summary_tables(spark.newSession())
    checks = [_same_rows(df, loaded[name]).select(F.lit(name).alias("table_name"), "row_count", "same")
              for name, df in built.items()]
    return reduce(DataFrame.unionByName, checks)
