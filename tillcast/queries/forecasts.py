"""Forecast and backtest queries for the gradient-boosted revenue model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.identifiers import REQUEST_ID
from tillcast.models.importance import permutation_importance
from tillcast.models.revenue import RevenueModel
from tillcast.operators.outliers import filter_valid_rows
from tillcast.operators.segments import with_level_number
from tillcast.plans import backtest
from tillcast.plans.challenge import ChallengeSettings, challenge
from tillcast.plans.export import export_trees
from tillcast.plans.forecast import (
    forecast_requests,
    build_boosting_trace,
    compute_request_drift,
    run_forecast,
    build_training_summary,
    find_unanswerable_requests,
    write_training_reports,
)
from tillcast.plans.prepare import build_feature_tables
from tillcast.plans.tables import RetailTables
from tillcast.plans.tuning import TuningSettings, tune
from tillcast.settings import (
    HOLDOUT,
    ZERO_SUBGROUPS,
    BoostingSettings,
    ForecastSettings,
)
from tillcast.sources.workspace import create_scratch_folder

FORECAST_COLUMNS = ["request_no", REQUEST_ID, "status", "total_sales"]
BACKTEST_DETAIL_COLUMNS = ["imputed_quantity", "train_mean"]


def _run_forecast_job(
    spark: SparkSession, data_dir: str, settings: ForecastSettings
) -> DataFrame:
    """Run the job end to end, from building feature tables to writing the submission, and return its forecasts."""
    folder = create_scratch_folder(spark, "forecast")
    build_feature_tables(spark, data_dir, folder)
    return run_forecast(spark, folder, folder, settings).answers


def _train_and_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings
) -> DataFrame:
    """Train a model directly on the input tables and return its forecasts."""
    tables = RetailTables(spark, data_dir)
    model = RevenueModel(tables.training_data(settings)).train()
    return forecast_requests(model, tables.expanded_requests()).select(
        *FORECAST_COLUMNS
    )


def forecast_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for every request using one model per subgroup."""
    return _run_forecast_job(spark, data_dir, ForecastSettings()).select(
        *FORECAST_COLUMNS
    )


def forecast_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for every request using one model per subgroup and region."""
    forecasts_df = _run_forecast_job(spark, data_dir, ForecastSettings(by_region=True))
    return forecasts_df.select(
        "request_no", REQUEST_ID, "region", "status", "total_sales"
    )


def forecast_sales_limited(
    spark: SparkSession, data_dir: str, max_subgroups: int | None = None
) -> DataFrame:
    """Forecast the first ``max_subgroups`` subgroups, or all; ``subgroup_no`` is the lowest limit covering a request."""
    forecasts_df = with_level_number(
        _run_forecast_job(
            spark, data_dir, ForecastSettings(max_subgroups=max_subgroups)
        ),
        "subgroup",
    )
    return forecasts_df.select(
        "request_no", REQUEST_ID, "subgroup_no", "status", "total_sales"
    )


def forecast_sales_daily_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue using models trained at the store-day grain, which matches the requests."""
    return _train_and_forecast(spark, data_dir, ForecastSettings(grain="daily"))


def forecast_sales_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue using a single model pooled across all subgroups."""
    return _train_and_forecast(spark, data_dir, ForecastSettings(pooled=True))


def forecast_sales_curve_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue using seasonal curve prices, since historical calendar means ignore seasonality and trend."""
    return _train_and_forecast(spark, data_dir, ForecastSettings(price_source="curve"))


def missing_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that cannot be forecast, with the reason for each."""
    tables = RetailTables(spark, data_dir)
    return find_unanswerable_requests(
        tables.requests(),
        filter_valid_rows(tables.training_data().screen()),
        ZERO_SUBGROUPS,
    )


def train_segment_models(
    spark: SparkSession, data_dir: str, first_run_limit: int = 8
) -> DataFrame:
    """Train, persist and reload each subgroup's model, and return its size and training metrics.

    Training stops after ``first_run_limit`` subgroups and a second run trains the rest, which also verifies that
    resuming works on this storage.
    """
    tables = RetailTables(spark, data_dir)
    folder = create_scratch_folder(spark, "models")
    RevenueModel(tables.training_data(folder=folder)).train(first_run_limit)
    RevenueModel(tables.training_data(folder=folder)).train()
    return build_training_summary(RevenueModel.load(spark, folder))


def boosting_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subgroup's training and validation error per boosting iteration."""
    return (
        RevenueModel(RetailTables(spark, data_dir).training_data())
        .train()
        .validation_curves()
    )


def train_patient_models(
    spark: SparkSession, data_dir: str, patience: int = 10
) -> DataFrame:
    """Predict each training row using a persisted model with shrinkage on all trees, truncated at its best iteration."""
    settings = ForecastSettings(boosting=BoostingSettings(patience=patience))
    folder = create_scratch_folder(spark, "models")
    model = RevenueModel(
        RetailTables(spark, data_dir).training_data(settings, folder)
    ).train()
    write_training_reports(model, folder)
    return build_boosting_trace(model)


def export_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the tree nodes of all subgroups, using the original feature names and units."""
    model = RevenueModel(RetailTables(spark, data_dir).training_data()).train()
    return export_trees(model, f"{create_scratch_folder(spark, 'export')}/nodes").nodes


def tune_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate shallow and deep trees on two six-month folds and flag the selected depth per subgroup."""
    tables = RetailTables(spark, data_dir)
    scores_df = tune(
        tables.lines(), create_scratch_folder(spark, "tuning"), stores=tables.stores
    ).scores
    metric_columns = ["rmse", "mae", "mean_mae", "cv_rmse"]
    return scores_df.select(
        "subgroup",
        "cutoff",
        "max_depth",
        "training_rows",
        "scored_rows",
        *metric_columns,
        "is_chosen",
    )


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training data and the requests per subgroup and feature."""
    tables = RetailTables(spark, data_dir)
    return compute_request_drift(tables.training_data(), tables.expanded_requests())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance per subgroup and feature, including the residual that the price search varies."""
    return permutation_importance(
        RevenueModel(RetailTables(spark, data_dir).training_data()).train()
    )


def _run_backtest(
    spark: SparkSession, data_dir: str, settings: ForecastSettings
) -> DataFrame:
    folder = create_scratch_folder(spark, "backtest")
    build_feature_tables(spark, data_dir, folder)
    scored_df, _ = backtest.run_backtest(spark, folder, folder, settings=settings)
    return scored_df


def backtest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast revenue for each holdout store-day, with its subgroup's R-squared."""
    return _run_backtest(spark, data_dir, ForecastSettings()).drop(
        *BACKTEST_DETAIL_COLUMNS
    )


def backtest_forecast_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest per-region models to check whether they perform better despite having less training data."""
    return _run_backtest(spark, data_dir, ForecastSettings(by_region=True)).drop(
        *BACKTEST_DETAIL_COLUMNS
    )


def backtest_forecast_daily_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest models trained at the store-day grain, including the imputed quantity and the training-mean baseline."""
    return _run_backtest(spark, data_dir, ForecastSettings(grain="daily"))


def backtest_known_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout at the training grain using its actual quantities and prices."""
    tables = RetailTables(spark, data_dir)
    return backtest.backtest_known_covariates(tables.lines(), stores=tables.stores)


def backtest_patient_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosting with early-stopping patience (the challenger) against the default, per subgroup.

    Both are evaluated over six months because few stores sell a given subgroup within a single week.
    """
    tables = RetailTables(spark, data_dir)
    settings = ChallengeSettings(
        holdout=TuningSettings(months=6).scored_days(HOLDOUT.first)
    )
    return challenge(
        tables.lines(),
        create_scratch_folder(spark, "challenge"),
        settings,
        stores=tables.stores,
    ).scores


def compare_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout accuracy of the boosted model, the baseline and a simple mean per subgroup."""
    tables = RetailTables(spark, data_dir)
    return backtest.compare_forecasters(
        tables.lines(), tables.requests(), stores=tables.stores
    )
