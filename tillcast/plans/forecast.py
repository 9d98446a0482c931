"""Jobs that train the revenue model and generate forecasts for requests."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import r_squared
from tillcast.functions.identifiers import REQUEST_ID
from tillcast.models.drift import compute_feature_drift
from tillcast.models.revenue import RevenueModel
from tillcast.models.training_data import TrainingData, filter_valid_segments
from tillcast.operators.segments import SegmentScope
from tillcast.plans.prepare import FeatureTables
from tillcast.settings import ForecastSettings
from tillcast.sources.filesystem import create_or_match_marker, fingerprint_files
from tillcast.sources.submission import write_submission
from tillcast.sources.workspace import (
    run_concurrently,
    materialize,
    read_table,
    write_table,
)

logger = logging.getLogger(__name__)

# Table in the tuning directory that holds the best hyperparameters for each segment.
BEST_PARAMS_TABLE = "chosen_settings.parquet"


def forecast_requests(model: RevenueModel, requests: DataFrame) -> DataFrame:
    """Return every expanded request with a ``status`` and its forecast ``total_sales``.

    Requests for ``zero_subgroups`` bypass the model and are forecast as zero. Forecasts depend only on the request
    id, so duplicate ids get the same value. Invalid requests get the status ``bad_id`` or, in regional mode,
    ``no_region``; the rest get the status of their segment.
    """
    settings = model.settings
    is_zero = F.col("subgroup").isin(*settings.zero_subgroups)
    bypass_status = (
        F.when(is_zero, "zero")
        .when(F.expr("sale_date IS NULL"), "bad_id")
        .when(F.expr(f"{settings.by_region} AND region IS NULL"), "no_region")
    )
    id_cols = ["request_no", REQUEST_ID, "subgroup", "region"]
    rule_based_df = requests.select(
        *id_cols, bypass_status.alias("status"), F.when(is_zero, 0.0).alias("forecast")
    )
    forecasts = model.forecast(requests.filter(bypass_status.isNull()), id_cols)
    return forecasts.unionByName(
        rule_based_df.filter("status IS NOT NULL")
    ).withColumnRenamed("forecast", "total_sales")


def compute_request_drift(data: TrainingData, requests: DataFrame) -> DataFrame:
    """Compute feature drift between the training data and the requests a model would score, without training one."""
    scorable_df = requests.filter("sale_date IS NOT NULL").filter(
        ~F.col("subgroup").isin(*data.settings.zero_subgroups)
    )
    return compute_feature_drift(
        filter_valid_segments(data.build().rows, data.segment),
        data.priced(scorable_df),
        data.segment,
    )


def find_unanswerable_requests(
    requests: DataFrame, training_df: DataFrame, zero_subgroups: tuple[str, ...]
) -> DataFrame:
    """Return the parsed requests that would get a null forecast, with the ``reason``, without training a model."""
    trained_subgroups = (
        training_df.select("subgroup").distinct().withColumn("trained", F.lit(True))
    )
    reason = F.expr(
        "CASE WHEN sale_date IS NULL THEN 'bad_id' WHEN trained IS NULL THEN 'no_history' END"
    )
    return (
        requests.filter(
            F.col("subgroup").isNull() | ~F.col("subgroup").isin(*zero_subgroups)
        )
        .join(materialize(trained_subgroups, "trained-subgroups"), "subgroup", "left")
        .select("request_no", REQUEST_ID, "subgroup", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def align_forecasts(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Left-join ``total_sales`` onto the requests. ``forecasts`` must be unique by request id."""
    return requests.join(
        forecasts.select(REQUEST_ID, "total_sales"), REQUEST_ID, "left"
    )


def submit(forecasts: DataFrame, output_dir: str) -> tuple[str, DataFrame]:
    """Write the submission and the requests without a forecast. Return the submission path and those requests."""
    path = f"{output_dir}/submission.csv"
    _, missing_df = run_concurrently(
        forecasts.sparkSession,
        partial(write_submission, forecasts, path),
        partial(
            write_table,
            forecasts.filter("total_sales IS NULL"),
            f"{output_dir}/missing_forecasts.parquet",
        ),
    )
    logger.info("wrote %s", path)
    return path, missing_df


def require_same_inputs(spark: SparkSession, model_dir: str, *input_paths: str) -> None:
    """Record the input fingerprint in ``model_dir``, or raise if it differs from the one already recorded.

    Resuming on different inputs would mix models trained on the old data with models trained on the new.
    """
    if not create_or_match_marker(
        spark, f"{model_dir}/inputs.txt", fingerprint_files(spark, input_paths)
    ):
        raise ValueError(
            f"{model_dir} holds a model of other feature tables; train into a new folder"
        )


@dataclass(frozen=True)
class ForecastRun:
    """The outputs of :func:`run_forecast`, and the total counts of panel rows dropped and retained by screening."""

    answers: DataFrame
    segment_report: DataFrame
    submission_path: str
    missing: DataFrame
    screening_totals: dict[str, int]


def _train_revenue_model(
    model: RevenueModel,
    input_paths: list[str] | None,
    tuning_dir: str | None,
    max_segments: int | None = None,
) -> RevenueModel:
    """Train the model, using the best hyperparameters in ``tuning_dir`` if given.

    A persisted model can only be resumed with the same hyperparameters and ``input_paths``.
    """
    spark = model.data.spark
    best_params_paths = [f"{tuning_dir}/{BEST_PARAMS_TABLE}"] if tuning_dir else []
    if input_paths:
        require_same_inputs(spark, model.data.folder, *input_paths, *best_params_paths)
    return model.train(
        max_segments,
        read_table(spark, *best_params_paths) if best_params_paths else None,
    )


def run_forecast(
    spark: SparkSession,
    features_dir: str,
    output_dir: str,
    settings: ForecastSettings = ForecastSettings(),
    model_dir: str | None = None,
    estimator: Estimator | None = None,
    tuning_dir: str | None = None,
) -> ForecastRun:
    """Train on the stored wide table, forecast the stored requests and write the submission.

    With ``model_dir``, the model is persisted there, and segments completed by an earlier run or by
    :func:`train_models` are not retrained. With ``tuning_dir``, each segment uses its tuned hyperparameters. In a
    limited run, requests beyond the limit get the status ``skipped``.
    """
    features = FeatureTables(spark, features_dir)
    history = features.wide()
    requests = features.requests()
    input_paths = [features.wide_path]
    scope = SegmentScope.of(requests, settings)
    # A pooled model trains on all segments, and a persisted model may later have to score any of them.
    if scope.limited or not (settings.pooled or model_dir):
        history = scope.modelled(history)
        input_paths = [*input_paths, features.requests_path]
    model = RevenueModel(TrainingData(spark, history, settings, model_dir), estimator)
    _train_revenue_model(model, input_paths if model_dir else None, tuning_dir)
    forecasts, report = run_concurrently(
        spark,
        lambda: write_table(
            scope.mark_skipped(forecast_requests(model, requests)),
            f"{output_dir}/forecasts.parquet",
        ),
        partial(write_table, model.report(), f"{output_dir}/segment_report.parquet"),
    )
    return ForecastRun(
        forecasts, report, *submit(forecasts, output_dir), model.data.screening_totals()
    )


def train_models(
    spark: SparkSession,
    features_dir: str,
    model_dir: str,
    settings: ForecastSettings = ForecastSettings(),
    max_segments: int | None = None,
    tuning_dir: str | None = None,
) -> RevenueModel:
    """Train and persist a model for every segment of the stored wide table that does not have one yet."""
    features = FeatureTables(spark, features_dir)
    model = RevenueModel(TrainingData(spark, features.wide(), settings, model_dir))
    return _train_revenue_model(model, [features.wide_path], tuning_dir, max_segments)


def write_training_reports(model: RevenueModel, output_dir: str) -> list[DataFrame]:
    """Write and return the segment status report and the validation curves (errors per boosting iteration)."""
    return run_concurrently(
        model.data.spark,
        lambda: write_table(model.report(), f"{output_dir}/segment_report.parquet"),
        lambda: write_table(
            model.validation_curves(), f"{output_dir}/validation_curves.parquet"
        ),
    )


def build_boosting_trace(model: RevenueModel) -> DataFrame:
    """Return each training row of an early-stopping model with its first-tree and final predictions.

    Segments too small for a validation split are excluded, because early stopping could not choose their tree count.
    """
    validated_segments = model.encoding.filter("validation_cutoff IS NOT NULL").join(
        model.trained, model.keys, "left_semi"
    )
    tree_counts_df = model.regressors.evaluate(
        model.matrix.stored.join(validated_segments, model.keys, "left_semi"),
        trees_grown="trees + size(discarded)",
        trees_kept="trees",
    )
    predictions = model.regressors.with_prediction(
        model.regressors.with_prediction(tree_counts_df, "first_prediction", trees=1)
    )
    return predictions.drop("features", "draw", "label", "segment_hash")


def build_training_summary(model: RevenueModel) -> DataFrame:
    """Return the status, row count, mean label, tree count and training R-squared per segment of a boosted model."""
    train_metrics = (
        model.predict(model.data.rows, [*model.segment, "total_sales"])
        .groupBy(*model.segment)
        .agg(
            F.expr("avg(total_sales) AS mean_label"),
            r_squared("total_sales", "forecast").alias("train_r2"),
        )
    )
    tree_counts_df = model.trained.select(*model.keys, "trees")
    summary = (
        model.keyed(model.report())
        .join(tree_counts_df, model.keys, "left")
        .join(train_metrics, model.segment, "left")
    )
    return summary.select(
        *model.segment, "status", "training_rows", "mean_label", "trees", "train_r2"
    )
