"""Delay-risk summaries over a prediction table.

The model's ``prediction`` (cut at 0.5) feeds the delay distribution, seller
and category summaries; the saved-table seller report uses
``adjusted_prediction`` (cut at 0.2).  Both columns are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.marts import top_n


def delay_summary(pred: DataFrame, column: str = "prediction") -> DataFrame:
    """Test lines per predicted class."""
    return pred.groupBy(column).agg(F.count(F.lit(1)).alias("total_orders"))


def high_risk_sellers(pred: DataFrame, column: str = "prediction") -> DataFrame:
    """The ten sellers with the highest mean prediction; ties by seller id."""
    per = pred.groupBy("seller_id").agg(F.avg(column).cast("double").alias("delay_risk"))
    return top_n(per, "delay_risk", "seller_id")


def category_delay(pred: DataFrame, column: str = "prediction") -> DataFrame:
    """Mean prediction per English category, highest first."""
    return (pred.groupBy("product_category_name_english")
            .agg(F.avg(column).cast("double").alias("delay_rate"))
            .orderBy(F.col("delay_rate").desc(), F.col("product_category_name_english").asc_nulls_last()))


# Mean thresholded prediction per seller, read from a saved prediction table.
SELLER_RISK_SQL = """
SELECT seller_id, CAST(AVG(adjusted_prediction) AS DOUBLE) AS avg_predicted_delay_rate
FROM {table}
GROUP BY seller_id
ORDER BY avg_predicted_delay_rate DESC, seller_id ASC NULLS LAST
LIMIT 10
"""


def seller_risk_sql(spark, table: str) -> DataFrame:
    """The ten sellers with the highest mean ``adjusted_prediction`` in a saved table, in SQL."""
    return spark.sql(SELLER_RISK_SQL.format(table=table))
