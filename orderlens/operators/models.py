"""Weighted tree-ensemble models that flag lines likely to arrive late.

Both models are MLlib pipelines (vector assembly then a classifier) trained on
training lines with delayed lines weighted five times; they score the test
lines into the seven-column prediction table.  The learners cache their binned
training rows for the many passes tree learning makes, and long learner
lineages are checkpointed into the session's checkpoint folder when one is
set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.training import LABEL, MODEL_INPUTS, WEIGHT, predictions_table
from orderlens.sources.warehouse import has_checkpoint_dir


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of one delay model; other settings are MLlib defaults."""

    kind: str            # "gbt" or "rf"
    trees: int           # boosting rounds or forest size
    depth: int
    seed: int = 42


GBT = TreeSettings("gbt", trees=50, depth=7)
RANDOM_FOREST = TreeSettings("rf", trees=100, depth=10)
SETTINGS = {"gbt": GBT, "rf": RANDOM_FOREST}


def classifier(settings: TreeSettings, checkpoint: bool):
    common = dict(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                  maxDepth=settings.depth, seed=settings.seed,
                  checkpointInterval=10 if checkpoint else -1)
    if settings.kind == "gbt":
        return GBTClassifier(maxIter=settings.trees, **common)
    if settings.kind == "rf":
        return RandomForestClassifier(numTrees=settings.trees, **common)
    raise ValueError(f"unknown model kind {settings.kind!r}; expected 'gbt' or 'rf'")


def assemble_features(output: str = "features") -> VectorAssembler:
    """Pack the fourteen inputs, unscaled and in order, into one vector column."""
    return VectorAssembler(inputCols=MODEL_INPUTS, outputCol=output)


def train(frame: DataFrame, settings: TreeSettings = GBT) -> PipelineModel:
    """Fit the assembler and classifier on the training lines of a model frame.

    The learners cache their own binned copy of the training rows, so the
    rows are not cached again here; the frame itself is expected to be
    materialized (checkpointed) already.
    """
    training = (frame.where("is_train")
                .select(*MODEL_INPUTS, F.col(LABEL).cast("double").alias(LABEL), WEIGHT)
                .na.drop(subset=[*MODEL_INPUTS, LABEL]))
    pipeline = Pipeline(stages=[
        assemble_features(),
        classifier(settings, has_checkpoint_dir(frame.sparkSession)),
    ])
    return pipeline.fit(training)


def train_gbt(frame: DataFrame) -> PipelineModel:
    """Weighted gradient-boosted trees: 50 rounds, depth 7, seed 42."""
    return train(frame, GBT)


def train_rf(frame: DataFrame) -> PipelineModel:
    """Weighted random forest: 100 trees, depth 10, seed 42."""
    return train(frame, RANDOM_FOREST)


def score_delay_probability(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Test lines with ``delay_probability``, the model's probability of class 1."""
    scored = model.transform(frame.where(~F.col("is_train")))
    return scored.withColumn("delay_probability", vector_to_array("probability")[1])


def score(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Score the test lines: class-1 probability with cut-offs 0.5 and 0.2."""
    return predictions_table(score_delay_probability(model, frame), F.col("delay_probability"))


def tree_summary(model: PipelineModel) -> list[tuple[int, float, int, int]]:
    """(tree, weight, nodes, depth) of each tree of a fitted ensemble."""
    ensemble = model.stages[-1]
    return [(i, float(w), t.numNodes, t.depth)
            for i, (t, w) in enumerate(zip(ensemble.trees, ensemble.treeWeights))]


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Importance of each input in input order, as a 14-row table.

    The importances are a 14-element vector held by the fitted model on the
    driver; only that fixed-size vector becomes rows.
    """
    values = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i + 1, name, float(values[i]) if i < len(values) else 0.0)
            for i, name in enumerate(MODEL_INPUTS)]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(rows, schema)
