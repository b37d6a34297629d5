"""The fare model pipeline: preprocessing plus a random forest regressor.

Rows are unweighted and the label is the segment mean fare.  Every split tries
all features, every route, carrier and fare class among them, and nodes of at
least 23 rows are split.  Depth and tree count are the tuned settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.model.features import indexing_stages
from skyfare.model.trees import SAMPLE_ROWS, CategoryForest
from skyfare.schemas import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES

DEFAULT_TREES = 100
DEFAULT_DEPTH = 16
DEFAULT_MIN_ROWS = 23


def fare_pipeline(strategy: str = "mean", num_trees: int = DEFAULT_TREES, max_depth: int = DEFAULT_DEPTH,
                  seed: int = 42, min_rows: int = DEFAULT_MIN_ROWS, sample_rows: int = SAMPLE_ROWS,
                  tree_depths: Sequence[int] = ()) -> Pipeline:
    """Preprocessing and forest as one estimator, refit as a whole on any rows.

    ``tree_depths`` gives every tree a depth of its own, up to ``max_depth``.
    """
    forest = CategoryForest(
        numberCols=[f"{c}__scaled" for c in NUMERIC_FEATURES], categoryCols=[f"{c}__idx" for c in CATEGORICAL_FEATURES],
        labelCol=LABEL, numTrees=num_trees, maxDepth=max_depth, treeDepths=tree_depths,
        minRows=min_rows, sampleRows=sample_rows, seed=seed,
    )
    return Pipeline(stages=indexing_stages(strategy) + [forest])


def forest_fit(train: DataFrame, strategy: str = "mean", num_trees: int = DEFAULT_TREES,
               max_depth: int = DEFAULT_DEPTH, seed: int = 42, **settings) -> PipelineModel:
    """Fit preprocessing and one forest on training segments."""
    return fare_pipeline(strategy, num_trees, max_depth, seed, **settings).fit(train)


PREDICTION_COLUMNS = ["itinerary", "quarter", "rp_carrier", "fare_class", "passengers"]


def batch_score(model: PipelineModel, segments: DataFrame) -> DataFrame:
    """Price any table of segments: its keys, passengers and unrounded ``price``."""
    return model.transform(segments).select(*PREDICTION_COLUMNS, F.col("prediction").alias("price"))


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = LABEL) -> DataFrame:
    """One row: ``rows`` and root mean squared error of a prediction column."""
    err = F.col(prediction) - F.col(label)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def error_by_route(scored: DataFrame, prediction: str = "prediction", label: str = LABEL) -> DataFrame:
    """Per (itinerary, rp_carrier): rows ``n``, ``rmse`` and ``bias`` (mean of prediction minus label)."""
    err = F.col(prediction) - F.col(label)
    return scored.groupBy("itinerary", "rp_carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )


def mean_predictor_rmse(segments: DataFrame, label: str = LABEL) -> DataFrame:
    """Baseline predicting every row by the mean label: rows, mean, rmse, neg_rmse.

    The RMSE of the mean predictor is the population deviation of the label.
    """
    return segments.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(label).alias("mean_fare"),
        F.stddev_pop(label).alias("rmse"),
    ).withColumn("neg_rmse", -F.col("rmse"))
