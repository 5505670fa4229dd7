"""Turn the scores of a model into chances that match what happened."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.training import LABEL


def calibrated_scores(predictions: DataFrame, score: str = "delay_probability", label: str = LABEL) -> DataFrame:
    """For each distinct score: its lines, its delayed lines and the chance of lateness that fits best.

    The chance never falls as the score rises, and has the least squared
    error over all lines among all such functions.  Rows of equal score are
    counted before the fit.  Rows without a score are left out.
    """
    counts = (predictions.where(F.col(score).isNotNull()).groupBy(score)
              .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col(label) == 1).alias("delayed_lines")))
    if counts.isEmpty():
        return counts.withColumn("calibrated_probability", F.lit(None).cast("double"))
    rated = counts.withColumns({"rate": F.col("delayed_lines") / F.col("lines"), "weight": F.col("lines").cast("double")})
    points = VectorAssembler(inputCols=[score], outputCol="score_vector").transform(rated)
    fit = IsotonicRegression(featuresCol="score_vector", labelCol="rate", weightCol="weight",
                             predictionCol="calibrated_probability").fit(points)
    return fit.transform(points).select(score, "lines", "delayed_lines", "calibrated_probability")
