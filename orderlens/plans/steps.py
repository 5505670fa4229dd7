"""The individual steps of the order-line flow, each runnable on its own.

Every function takes a session and the folder of raw tables and returns the
output of one step: a join of the wide relation, a cleaning rule, a derived
column, a model-input step or a model.  They make each step inspectable and
testable in isolation; the reports and jobs compose the same operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import revenue as line_revenue
from orderlens.operators import features, models, order_lines, training
from orderlens.plans.context import order_data
from orderlens.sources.marketplace import SCHEMAS

KEYS = ["order_id", "product_id"]


# Joins of the wide relation, applied in order ------------------------------------

# Columns after each join, in the order the joins add them.
JOINED_COLUMNS = {
    "items": [*order_lines.ORDER_COLUMNS, "order_item_id", "product_id", "seller_id", "price", "freight_value"],
    "products": ["product_category_name"],
    "customers": ["customer_state"],
    "payments": ["payment_sequential", "payment_type"],
    "reviews": ["review_id", "review_score"],
    "sellers": ["seller_city"],
}


def _columns_through(step: str) -> list[str]:
    names = list(JOINED_COLUMNS)
    return [c for name in names[: names.index(step) + 1] for c in JOINED_COLUMNS[name]]


def join_items(spark: SparkSession, folder: str) -> DataFrame:
    m = order_data(spark, folder).market
    items = m.items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    joined = order_lines.join_items(m.orders.select(*order_lines.ORDER_COLUMNS), items)
    return joined.select(*_columns_through("items"))


def join_products(spark: SparkSession, folder: str) -> DataFrame:
    products = order_data(spark, folder).market.products.select("product_id", "product_category_name")
    return order_lines.join_products(join_items(spark, folder), products).select(*_columns_through("products"))


def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    joined = order_lines.join_customers(join_products(spark, folder), order_data(spark, folder).market.customers)
    return joined.select(*_columns_through("customers"))


def join_payments(spark: SparkSession, folder: str) -> DataFrame:
    joined = order_lines.join_payments(join_customers(spark, folder), order_data(spark, folder).market.payments)
    return joined.select(*_columns_through("payments"))


def join_reviews(spark: SparkSession, folder: str) -> DataFrame:
    joined = order_lines.join_reviews(join_payments(spark, folder), order_data(spark, folder).market.reviews)
    return joined.select(*_columns_through("reviews"))


def join_sellers(spark: SparkSession, folder: str) -> DataFrame:
    joined = order_lines.join_sellers(join_reviews(spark, folder), order_data(spark, folder).market.sellers)
    return joined.select(*_columns_through("sellers"))


def translate_category(spark: SparkSession, folder: str) -> DataFrame:
    joined = order_lines.translate_category(join_sellers(spark, folder),
                                            order_data(spark, folder).market.translation)
    return joined.select(*order_lines.WIDE_COLUMNS)


# Cleaning rules, applied in order ------------------------------------------------

def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines.cast_measures(order_data(spark, folder).wide())


def filter_price(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines.filter_price(cast_measures(spark, folder))


def filter_review_score(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines.filter_review_score(filter_price(spark, folder))


def dedup_order_product(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines.dedup_order_product(filter_review_score(spark, folder))


def fill_unknown_category(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines.fill_unknown_category(dedup_order_product(spark, folder))


# Derived columns of the fact -------------------------------------------------------

def _fact_column(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return order_data(spark, folder).fact.select(*KEYS, column)


def rating_category(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "rating_category")


def price_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "price_bucket")


def order_month(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "order_month")


def order_dayofweek(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "order_dayofweek")


def delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "delivery_days")


def processing_days(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "processing_days")


def estimated_days(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "estimated_days")


def delivery_pressure(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "delivery_pressure")


def freight_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "freight_ratio")


def high_freight_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "high_freight_flag")


def high_price_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "high_price_flag")


def slow_processing_flag(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "slow_processing_flag")


def is_delayed(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_column(spark, folder, "is_delayed")


def fill_feature_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return order_data(spark, folder).fact.select(*KEYS, *features.ZERO_FILLED)


def revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue, price plus freight (null if either is null); not stored in the fact."""
    return order_data(spark, folder).fact.select(*KEYS, "price", "freight_value",
                                                 line_revenue().alias("revenue"))


# Model inputs and models ------------------------------------------------------------

def attach_train_stats(spark: SparkSession, folder: str) -> DataFrame:
    return order_data(spark, folder).frame.select(
        *KEYS, "seller_id", training.CATEGORY, "is_train", "seller_delay_rate", "seller_avg_processing",
        "category_delay_rate")


def fill_numeric_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return order_data(spark, folder).frame.select(*KEYS, *training.MODEL_INPUTS)


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines that keep every model input and the label (all of them, after filling)."""
    frame = order_data(spark, folder).frame
    return (frame.where("is_train").na.drop(subset=[*training.MODEL_INPUTS, training.LABEL])
            .select(*KEYS, training.LABEL))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return order_data(spark, folder).frame.where("is_train").select(*KEYS, training.LABEL, training.WEIGHT)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The assembled input vector of every line, returned as an array of doubles."""
    assembled = models.assemble_features().transform(order_data(spark, folder).frame)
    return assembled.select(*KEYS, vector_to_array("features").alias("features"))


def _trees(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    rows = models.tree_summary(order_data(spark, folder).model(kind))
    schema = T.StructType([T.StructField("tree", T.IntegerType()), T.StructField("weight", T.DoubleType()),
                           T.StructField("nodes", T.IntegerType()), T.StructField("depth", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def train_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """The trees of the fitted boosted model: weight, node count and depth of each."""
    return _trees(spark, folder, "gbt")


def train_rf(spark: SparkSession, folder: str) -> DataFrame:
    """The trees of the fitted forest: weight, node count and depth of each."""
    return _trees(spark, folder, "rf")


def score_delay_probability(spark: SparkSession, folder: str) -> DataFrame:
    data = order_data(spark, folder)
    return models.score_delay_probability(data.model("gbt"), data.frame).select(
        *KEYS, "seller_id", "delay_probability")


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The 0.2 cut-off applied to the stand-in delay score of the test lines."""
    return order_data(spark, folder).stand_in.select(
        "order_id", "seller_id", "delay_probability",
        training.apply_threshold("delay_probability").alias("adjusted_prediction"))


def prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    return order_data(spark, folder).stand_in


def load_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and typed columns of each of the eight raw tables, loaded by name."""
    tables = order_data(spark, folder).market.tables()
    counted = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count",
                       F.lit(len(SCHEMAS[name].fields)).alias("columns"))
               for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counted)
