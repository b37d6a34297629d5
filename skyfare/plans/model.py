"""Jobs of the model stage: statistics, split, folds, tuning and scoring.

Tuning is the expensive step, so the tuned model and its search table are
saved once per input folder and search configuration; later jobs (holdout
error, batch scoring, quotes) load the saved model instead of tuning again.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfare.model import features as FT
from skyfare.model import forest as FR
from skyfare.model import search as SR
from skyfare.model import split as SP
from skyfare.model.drivers import feature_importance
from skyfare.operators import quotes as Q
from skyfare.operators.medians import join_groups
from skyfare.schemas import LABEL, NUMERIC_FEATURES, PREDICTION_SCHEMA, SEGMENT_KEYS, SEGMENT_SCHEMA
from skyfare.sources.stage import current_version, read_stage, stored, write_stage
from skyfare.plans.segments import FARE_SEGMENTS_SQL, fare_segments_job, segments_by_year_job
from skyfare.sources.tables import read_table
from skyfare.workspace import table_location

DEFAULT_SEED = 42


def _train_and_holdout(segments: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    split = SP.holdout_split(segments, seed)
    train = split.where(F.col("split") == "train").drop("split")
    holdout = split.where(F.col("split") == "holdout").drop("split")
    return train, holdout


def numeric_impute_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and present count of the five numeric features."""
    return FT.numeric_fill_statistics(fare_segments_job(spark, data_dir), NUMERIC_FEATURES)


def standard_scale_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and population deviation of the mean-filled numeric features."""
    return FT.scale_statistics(fare_segments_job(spark, data_dir), NUMERIC_FEATURES)


def category_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of route, carrier and fare class with their positions."""
    return FT.category_vocabulary(fare_segments_job(spark, data_dir))


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector of every segment, from statistics fitted on all segments."""
    segments = fare_segments_job(spark, data_dir)
    model = Pipeline(stages=FT.preprocessing_stages("mean")).fit(segments)
    return model.transform(segments).select(
        *SEGMENT_KEYS, F.col(LABEL).alias("label"), vector_to_array("features").alias("features")
    )


def holdout_split_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every segment with ``train`` or ``holdout``."""
    return SP.holdout_split(fare_segments_job(spark, data_dir), seed).select(*SEGMENT_KEYS, "split")


def kfold_assign_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every segment with a cross-validation fold in 0..4."""
    return SP.assign_folds(fare_segments_job(spark, data_dir), SR.DEFAULT_FOLDS, seed).select(*SEGMENT_KEYS, "fold")


def mean_predictor_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting every segment's fare by the mean fare."""
    return FR.mean_predictor_rmse(fare_segments_job(spark, data_dir))


TREE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("nodes", T.IntegerType(), False),
        T.StructField("train_rows", T.LongType(), False),
        T.StructField("train_rmse", T.DoubleType(), True),
    ]
)


def forest_fit_job(spark: SparkSession, data_dir: str, strategy: str = "mean", num_trees: int = 16,
                   max_depth: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit one forest on the training segments; one row per tree with its size."""
    train, _ = _train_and_holdout(fare_segments_job(spark, data_dir), seed)
    model = FR.forest_fit(train, strategy, num_trees, max_depth, seed)
    fit = FR.rmse(model.transform(train)).first()
    rows = [(i, d, n, int(fit["rows"]), fit["rmse"]) for i, d, n in SR.forest_summary(model)]
    return spark.createDataFrame(rows, TREE_SCHEMA)


def kfold_validate_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Five-fold validation of 16 trees of depth 4 over all segments."""
    return SR.kfold_validate(fare_segments_job(spark, data_dir), "mean", 16, 4, SR.DEFAULT_FOLDS, seed)


# ---------------------------------------------------------------------------
# Tuned model, saved once per input and configuration


def _fingerprint(**config) -> str:
    text = json.dumps({**config, "grid": SR.search_grid()}, sort_keys=True)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def _load_tuned(spark: SparkSession, base: str) -> tuple[PipelineModel, DataFrame] | None:
    if current_version(spark, f"{base}/search") is None:
        return None
    return PipelineModel.load(f"{base}/model"), read_stage(spark, f"{base}/search", SR.SEARCH_SCHEMA)


def content_tag(rows: DataFrame) -> str:
    """Order-independent fingerprint of a table's rows (count and hash sum)."""
    n, h = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{n}:{h}".encode("utf-8")).hexdigest()[:12]


def tuned_folder(train: DataFrame, base: str) -> str:
    """Folder of the model tuned on exactly these training rows."""
    return f"{base}/tuned-{content_tag(train)}"


def serving_location(segments: DataFrame, base: str) -> str:
    """Stage that names the model in service for this state of the segments."""
    return f"{base}/serving-{content_tag(segments)}"


def publish_model(spark: SparkSession, folder: str, serving: str) -> None:
    """Put the saved model of ``folder`` into service; earlier ones stay on storage."""
    write_stage(spark.range(1).select(F.lit(folder).alias("folder")), serving)


def serving_model(spark: SparkSession, serving: str) -> PipelineModel:
    """Load the model in service."""
    return PipelineModel.load(read_stage(spark, serving, "folder string").first()["folder"] + "/model")


def tuned_model(spark: SparkSession, train: DataFrame, base: str, seed: int = DEFAULT_SEED,
                n_iter: int = SR.DEFAULT_ITERATIONS, folds: int = SR.DEFAULT_FOLDS,
                reuse: bool = True) -> tuple[PipelineModel, DataFrame]:
    """Tune on ``train`` and save model and search table under ``base``.

    The save is keyed by a fingerprint of the training rows, so a model is
    reused only for exactly the rows it was tuned on.  With ``reuse``, a
    model already saved for these rows is loaded instead of tuning again.
    The search table is written after the model, so its presence marks a
    complete save.
    """
    base = tuned_folder(train, base)
    if reuse:
        loaded = _load_tuned(spark, base)
        if loaded is not None:
            return loaded
    model, search = SR.random_search(train, n_iter, folds, seed, progress=f"{base}/folds-{seed}-{n_iter}-{folds}")
    model.write().overwrite().save(f"{base}/model")
    write_stage(search, f"{base}/search")
    return PipelineModel.load(f"{base}/model"), read_stage(spark, f"{base}/search", SR.SEARCH_SCHEMA)


def model_base(spark: SparkSession, data_dir: str, seed: int, out_root: str | None = None,
               name: str = "model") -> str:
    """Folder of the split, model and predictions of one data folder and configuration."""
    from skyfare import __version__

    tag = _fingerprint(seed=seed, n_iter=SR.DEFAULT_ITERATIONS, folds=SR.DEFAULT_FOLDS, name=name,
                       version=__version__, min_rows=FR.DEFAULT_MIN_ROWS, sample_rows=FR.SAMPLE_ROWS, features="all")
    return table_location(spark, data_dir, f"{name}-{tag}", out_root)


def _stage_split(spark: SparkSession, segments: DataFrame, base: str, seed: int) -> tuple[DataFrame, DataFrame]:
    train, holdout = _train_and_holdout(segments, seed)
    write_stage(train, f"{base}/train")
    write_stage(holdout, f"{base}/holdout")
    return read_stage(spark, f"{base}/train", SEGMENT_SCHEMA), read_stage(spark, f"{base}/holdout", SEGMENT_SCHEMA)


def random_search_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                      out_root: str | None = None) -> DataFrame:
    """Random search over 32 settings; the best is refit and saved."""
    base = model_base(spark, data_dir, seed, out_root)
    train, _ = _stage_split(spark, fare_segments_job(spark, data_dir, out_root), base, seed)
    _, search = tuned_model(spark, train, base, seed)
    return search


def train_and_score_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                        out_root: str | None = None) -> DataFrame:
    """Split, tune on the training part, and price the holdout.

    Writes the train and holdout tables, the tuned model and the predictions
    table; returns the predictions as read back.
    """
    base = model_base(spark, data_dir, seed, out_root)
    train, holdout = _stage_split(spark, fare_segments_job(spark, data_dir, out_root), base, seed)
    model, _ = tuned_model(spark, train, base, seed)
    write_stage(FR.batch_score(model, holdout), f"{base}/predictions")
    return read_stage(spark, f"{base}/predictions", PREDICTION_SCHEMA)


def holdout_rmse_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     out_root: str | None = None) -> DataFrame:
    """Holdout error of the tuned model against the training-mean baseline."""
    base = model_base(spark, data_dir, seed, out_root)
    train, holdout = _stage_split(spark, fare_segments_job(spark, data_dir, out_root), base, seed)
    model, _ = tuned_model(spark, train, base, seed)
    train_mean = train.agg(F.avg(LABEL).alias("_m"))
    scored = model.transform(holdout).join(F.broadcast(train_mean), how="left")
    model_err = F.col("prediction") - F.col(LABEL)
    base_err = F.col("_m") - F.col(LABEL)
    return scored.agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.sqrt(F.avg(model_err * model_err)).alias("model_rmse"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"),
    )


def holdout_error_by_route_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                               out_root: str | None = None) -> DataFrame:
    """Tuned model's holdout error per route and reporting carrier.

    Per (itinerary, rp_carrier): holdout segments ``n``, ``rmse`` and ``bias``
    (mean of price minus avg_fare), to show where the model prices badly.
    Uses the saved tuned model when one matches the training rows.
    """
    base = model_base(spark, data_dir, seed, out_root)
    train, holdout = _stage_split(spark, fare_segments_job(spark, data_dir, out_root), base, seed)
    model, _ = tuned_model(spark, train, base, seed)
    return FR.error_by_route(model.transform(holdout))


def batch_score_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                    out_root: str | None = None) -> DataFrame:
    """Price every segment with the model in service, loaded from storage.

    The first run over a state of the segments tunes a model and puts it into
    service; :func:`retrain_after_refresh_job` may replace it by a better one.
    """
    base = model_base(spark, data_dir, seed, out_root)
    segments = fare_segments_job(spark, data_dir, out_root)
    serving = serving_location(segments, base)
    if current_version(spark, serving) is None:
        train, _ = _stage_split(spark, segments, base, seed)
        tuned_model(spark, train, base, seed)
        publish_model(spark, tuned_folder(train, base), serving)
    write_stage(FR.batch_score(serving_model(spark, serving), segments), f"{base}/predictions_all")
    return read_stage(spark, f"{base}/predictions_all", PREDICTION_SCHEMA)


def fare_drivers_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     out_root: str | None = None) -> DataFrame:
    """How much worse the tuned model prices the holdout when one feature is scrambled."""
    base = model_base(spark, data_dir, seed, out_root)
    train, holdout = _stage_split(spark, fare_segments_job(spark, data_dir, out_root), base, seed)
    model, _ = tuned_model(spark, train, base, seed)
    return feature_importance(model, holdout, seed)


def forecast_latest(segments: DataFrame, base: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Price the segments of the latest survey period with a model tuned on all earlier ones.

    ``segments`` has a survey ``year`` beside the segment columns.  Without an
    earlier period there is nothing to learn from, and the result is empty.
    """
    period = F.struct("year", "quarter")
    latest = segments.agg(F.max(period).alias("latest")).first()["latest"]
    known = F.lit(False) if latest is None else period < F.struct(*(F.lit(v).cast("int") for v in latest))
    train, test = segments.where(known), segments.where(~known)
    if train.isEmpty():
        return segments.limit(0).withColumn("price", F.lit(None).cast("double"))
    model, _ = tuned_model(segments.sparkSession, train, base, seed)
    return model.transform(test).select(*segments.columns, F.col("prediction").alias("price"))


def next_quarter_forecast_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                              out_root: str | None = None) -> DataFrame:
    """Prices for the latest survey quarter, learned from all earlier quarters."""
    base = model_base(spark, data_dir, seed, out_root, name="forecast_model")
    return forecast_latest(stored(segments_by_year_job(spark, data_dir), f"{base}/segments"), base, seed)


def retrained(current: DataFrame, refreshed: DataFrame, base: str, serving: str,
              seed: int = DEFAULT_SEED) -> DataFrame:
    """Compare a model of the refreshed segments with one of the current segments.

    Both are tested on the same random fifth of the refreshed segments, and neither
    learns from a segment with the keys of a test segment.  The candidate goes into
    service if its error is lower.  Otherwise the model in service stays, or the
    current one starts to serve if there was none.
    """
    spark = refreshed.sparkSession
    test = stored(_train_and_holdout(refreshed, seed)[1], f"{base}/test")
    rows = []
    for name, segments in (("current", current), ("candidate", refreshed)):
        known = stored(join_groups(segments, test.select(*SEGMENT_KEYS), SEGMENT_KEYS, "left_anti"), f"{base}/{name}")
        model, _ = tuned_model(spark, known, base, seed)
        rows.append((name, known.count(), FR.rmse(model.transform(test)).first()["rmse"], tuned_folder(known, base)))
    better = rows[1][2] is not None and rows[1][2] < rows[0][2]
    if better or current_version(spark, serving) is None:
        publish_model(spark, rows[better][3], serving)
    found = [(name, n, error, (name == "candidate") == better) for name, n, error, _ in rows]
    return spark.createDataFrame(found, "model string, n_train long, rmse double, serving boolean")


def retrain_after_refresh_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                              out_root: str | None = None) -> DataFrame:
    """Retrain with newly downloaded archives; serve the new model only if it predicts better."""
    from skyfare.plans.archives import incremental_segment_refresh_job

    current = fare_segments_job(spark, data_dir, out_root)
    refreshed = incremental_segment_refresh_job(spark, data_dir, out_root)
    serving = serving_location(current, model_base(spark, data_dir, seed, out_root))
    return retrained(current, refreshed, model_base(spark, data_dir, seed, out_root, name="retrained"), serving, seed)


def archive_to_quotes_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                          out_root: str | None = None) -> DataFrame:
    """Zip downloads to segments, tuned model, holdout prices and request quotes."""
    from skyfare.plans.archives import archive_fare_segments_job

    base = model_base(spark, data_dir, seed, out_root, name="archive_model")
    segments = archive_fare_segments_job(spark, data_dir, out_root)
    train, holdout = _stage_split(spark, segments, base, seed)
    model, _ = tuned_model(spark, train, base, seed)
    write_stage(FR.batch_score(model, holdout), f"{base}/predictions")
    predictions = read_stage(spark, f"{base}/predictions", PREDICTION_SCHEMA)
    return Q.route_quotes(predictions, read_table(spark, data_dir, "fare_requests"), price="price")


# Reference SQL (DuckDB dialect): categories of the segments with their
# code-point positions.
CATEGORY_VOCABULARY_SQL = """
WITH s AS (""" + FARE_SEGMENTS_SQL + """),
c AS (
  SELECT 'itinerary' AS feature, coalesce(itinerary, 'missing_value') AS category FROM s
  UNION ALL SELECT 'rp_carrier', coalesce(rp_carrier, 'missing_value') FROM s
  UNION ALL SELECT 'fare_class', coalesce(fare_class, 'missing_value') FROM s
)
SELECT feature, category,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY CAST(category AS BLOB)) - 1 AS INTEGER) AS position,
       rows
FROM (SELECT feature, category, count(*) AS rows FROM c GROUP BY feature, category)
"""
