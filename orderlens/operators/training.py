"""Training and test rows for the late-delivery models.

Lines are split by order, so all lines of one order fall on the same side and
a shared label never leaks from training into test.  Per-seller and
per-category statistics come from training lines only and are attached to both
sides; unseen keys get 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import split_bucket

SPLIT_SEED = 42
TRAIN_BUCKETS = 80          # buckets 0..79 of 100 are training
POSITIVE_WEIGHT = 5.0       # row weight of a delayed line; on-time lines weigh 1.0

# The fourteen model inputs, in order.  delivery_days would reveal the label.
MODEL_INPUTS = [
    "price", "freight_value", "processing_days", "estimated_days", "freight_ratio",
    "delivery_pressure", "high_freight_flag", "high_price_flag", "slow_processing_flag",
    "seller_delay_rate", "seller_avg_processing", "category_delay_rate", "order_month",
    "order_dayofweek",
]
LABEL = "is_delayed"
WEIGHT = "class_weight"
CATEGORY = "product_category_name_english"


def with_split(fact: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``bucket`` (0-99, from an md5 of the order id) and ``is_train``."""
    return (fact.withColumn("bucket", split_bucket("order_id", seed))
            .withColumn("is_train", F.col("bucket") < TRAIN_BUCKETS))


def random_row_split(fact: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Alternative split: each line on its own, about 80/20 from a seeded random draw.

    Lines of one order can land on both sides, and the draw depends on how the
    input is partitioned; prefer ``with_split`` unless a row-level split is
    wanted.
    """
    return fact.withColumn("is_train", F.rand(seed) < TRAIN_BUCKETS / 100)


def train_test_split(fact: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return with_split(fact, seed).select("order_id", "product_id", "bucket", "is_train")


def seller_train_stats(split: DataFrame) -> DataFrame:
    """Per seller over training lines: mean label and mean processing days."""
    return (split.where("is_train").groupBy("seller_id")
            .agg(F.avg(LABEL).cast("double").alias("seller_delay_rate"),
                 F.avg("processing_days").cast("double").alias("seller_avg_processing")))


def category_train_stats(split: DataFrame) -> DataFrame:
    """Per English category over training lines: mean label."""
    return (split.where("is_train").groupBy(CATEGORY)
            .agg(F.avg(LABEL).cast("double").alias("category_delay_rate")))


def model_frame(fact: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Every fact line with its split, the fourteen inputs as doubles, label and weight."""
    return attach_train_stats(with_split(fact, seed))


def attach_train_stats(split: DataFrame) -> DataFrame:
    """Attach training statistics to split lines and build the model inputs.

    Keeps ``seller_id`` and the category so predictions can be reported by
    them.  The category statistics are broadcast: the translation lookup bounds their
    rows.  Those of sellers are left to the optimizer.  Unseen keys
    and any null or NaN input become 0.
    """
    joined = (split.join(seller_train_stats(split), "seller_id", "left")
              .join(F.broadcast(category_train_stats(split)), CATEGORY, "left"))
    rows = joined.select("order_id", "product_id", "seller_id", CATEGORY, "is_train",
                         *[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS],
                         F.coalesce(F.col(LABEL), F.lit(0)).alias(LABEL))
    return fill_numeric_nulls(rows, MODEL_INPUTS).withColumn(WEIGHT, class_weights())


def fill_numeric_nulls(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Null or NaN becomes 0 in the given numeric columns; other columns are untouched."""
    return rows.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in columns})


def class_weights(label: str = LABEL) -> Column:
    """Row weight: 5.0 for a delayed line, 1.0 otherwise."""
    return F.when(F.col(label) == 1, POSITIVE_WEIGHT).otherwise(1.0)


def model_input_rows(frame: DataFrame) -> DataFrame:
    return frame.select("order_id", "product_id", "is_train", *MODEL_INPUTS, LABEL, WEIGHT)


def stand_in_predictions(frame: DataFrame) -> DataFrame:
    """Predictions for test lines from a fixed stand-in score instead of a model.

    ``delay_probability = clamp(1000 - 25 * delivery_pressure + 10 * weekday, 0, 1000) / 1000``
    lets the risk summaries and metrics be checked exactly without training.
    """
    raw = 1000 - 25 * F.col("delivery_pressure") + 10 * F.col("order_dayofweek")
    probability = F.least(F.lit(1000.0), F.greatest(F.lit(0.0), raw)) / 1000.0
    return predictions_table(frame.where(~F.col("is_train")), probability)


MODEL_CUTOFF = 0.5      # the model's own prediction
ADJUSTED_CUTOFF = 0.2   # the lower cut-off used for the published flag and the metrics


def apply_threshold(probability: str | Column = "delay_probability", cutoff: float = ADJUSTED_CUTOFF) -> Column:
    """1 when the probability is strictly above ``cutoff``, else 0."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.when(p > cutoff, 1).otherwise(0)


def predictions_table(test: DataFrame, probability: Column) -> DataFrame:
    """The seven-column prediction table from test lines and a probability column.

    The result has no unique key: it keeps one row per test line.
    """
    p = test.withColumn("delay_probability", probability.cast("double"))
    return p.select(
        "order_id", "seller_id", CATEGORY,
        apply_threshold("delay_probability", MODEL_CUTOFF).cast("double").alias("prediction"),
        apply_threshold("delay_probability", ADJUSTED_CUTOFF).alias("adjusted_prediction"),
        "delay_probability",
        F.col(LABEL).cast("int").alias(LABEL))
