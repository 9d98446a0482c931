"""Backtests that train on data before a holdout period and evaluate against the holdout's actual sales."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import r_squared, rmse
from tillcast.models.baseline import fit_baseline
from tillcast.models.price_curve import forecast_price
from tillcast.models.revenue import RevenueModel
from tillcast.models.training_data import TrainingData
from tillcast.operators.features import STORE_DAY_KEY, split_requests
from tillcast.operators.filters import filter_not_null
from tillcast.operators.grids import KeyDomain
from tillcast.operators.imputation import impute_covariates, impute_weekday_price
from tillcast.operators.panels import (
    DAILY_KEY,
    TRAINING_KEY,
    aggregate_lines,
    daily_panel,
    build_daily_series,
    aggregate_sales_by_keys,
    split_by_time,
    with_split,
)
from tillcast.operators.segments import SegmentScope
from tillcast.plans.prepare import FeatureTables
from tillcast.settings import BASELINE_KEYS, HOLDOUT, DateRange, ForecastSettings
from tillcast.sources.submission import read_submission
from tillcast.sources.workspace import run_concurrently, materialize, write_table


def write_splits(history: DataFrame, holdout: DateRange, path: str) -> DataFrame:
    """Write each split to its own partition, ``<path>/split=<name>``, in one pass and return all written rows."""
    return write_table(with_split(history, holdout), path, ["split"])


def get_pre_holdout_range(holdout: DateRange) -> DateRange:
    """Return the eight days immediately before the holdout, for fitting a baseline without leakage."""
    return DateRange(
        holdout.first - timedelta(days=8), holdout.first - timedelta(days=1)
    )


@dataclass(frozen=True)
class Backtest:
    """A model trained on pre-holdout data, and the holdout's store-days with imputed covariates."""

    scope: SegmentScope
    model: RevenueModel
    priced: DataFrame

    @classmethod
    def train(
        cls,
        history: DataFrame,
        requests: DataFrame,
        holdout: DateRange = HOLDOUT,
        settings: ForecastSettings = ForecastSettings(),
        estimator: Estimator | None = None,
        stores: DataFrame | None = None,
    ) -> Backtest:
        """Train a backtest for the segments in ``requests``, from wide rows or from sale lines plus ``stores``."""
        spark = history.sparkSession
        scope = SegmentScope.of(requests, settings)
        train_df, holdout_df = split_by_time(history, holdout)
        holdout_df = scope.modelled(holdout_df, ["subgroup"])
        training_data = TrainingData(
            spark, scope.modelled(train_df), settings, stores=stores
        ).build()
        model, priced_df = run_concurrently(
            spark,
            RevenueModel(training_data, estimator).train,
            lambda: materialize(
                training_data.priced(daily_panel(holdout_df, stores)), "holdout"
            ),
        )
        return cls(scope, model, priced_df)

    @property
    def row_key(self) -> list[str]:
        """The key columns that identify a holdout row."""
        return list(dict.fromkeys([*self.model.segment, *DAILY_KEY]))

    def forecasts(self) -> DataFrame:
        """Return ``status``, ``actual`` and ``forecast`` revenue for every holdout store-day, including outliers.

        Rows with a forecast also include the imputed quantity and the segment's mean training revenue. In regional
        mode, rows for stores without a region are kept with status ``no_region``.
        """
        forecasts_df = self.model.predict(
            self.priced, [*self.row_key, "total_sales", "quantity", "mean_label"]
        )
        status = (
            "nvl2(region, status, 'no_region')"
            if self.model.settings.by_region
            else "status"
        )
        return self.scope.mark_skipped(forecasts_df, "forecast").selectExpr(
            *self.row_key,
            f"{status} AS status",
            "total_sales AS actual",
            "nvl2(forecast, quantity, NULL) AS imputed_quantity",
            "nvl2(forecast, mean_label, NULL) AS train_mean",
            "forecast",
        )

    def scores(self, forecasts_df: DataFrame) -> DataFrame:
        """Compute ``r_squared`` per segment from the output of :meth:`forecasts`."""
        grouped = filter_not_null(forecasts_df, self.model.segment).groupBy(
            *self.model.segment
        )
        return grouped.agg(r_squared("actual", "forecast").alias("r_squared"))

    def report(self, forecasts_df: DataFrame) -> DataFrame:
        """Return the model's segment report with each segment's ``holdout_r_squared``."""
        scores_df = self.scores(forecasts_df).withColumnRenamed(
            "r_squared", "holdout_r_squared"
        )
        return (
            self.model.report()
            .join(scores_df, self.model.segment, "full")
            .fillna({"status": "no_history"})
        )


def run_backtest(
    spark: SparkSession,
    features_dir: str,
    output_dir: str,
    holdout: DateRange = HOLDOUT,
    settings: ForecastSettings = ForecastSettings(),
    estimator: Estimator | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run a backtest on the stored feature tables. Return the scored store-days and the saved segment report."""
    features = FeatureTables(spark, features_dir)
    backtest = Backtest.train(
        features.history(), features.requests(), holdout, settings, estimator
    )
    forecasts_df = write_table(backtest.forecasts(), f"{output_dir}/backtest.parquet")
    report_df = write_table(
        backtest.report(forecasts_df), f"{output_dir}/segment_report.parquet"
    )
    scores_df = report_df.selectExpr(
        *settings.segment, "holdout_r_squared AS r_squared"
    )
    return forecasts_df.join(scores_df, settings.segment, "left"), report_df


def score_submission(sales: DataFrame, submission_csv: str) -> DataFrame:
    """Evaluate a submission against actual ``sales``, with one row per submitted subgroup and one with scope ``all``.

    Records with a valid date and a forecast are scored, including duplicates. A store-day without sales counts
    as 0. The model that produced the file is not required.
    """
    submission_df = read_submission(
        sales.sparkSession, submission_csv
    ).withColumnRenamed("total_sales", "forecast")
    records_df = split_requests(submission_df).selectExpr(
        *STORE_DAY_KEY, "nvl2(sale_date, forecast, NULL) AS forecast"
    )
    min_date, max_date = records_df.selectExpr(
        "min(sale_date)", "max(sale_date)"
    ).first()
    actuals_df = aggregate_sales_by_keys(
        sales, BASELINE_KEYS, DateRange(min_date or date.max, max_date or date.max)
    )
    actual = F.expr("nvl2(forecast, coalesce(total_sales, 0D), NULL)")
    scored_df = materialize(
        records_df.join(actuals_df, STORE_DAY_KEY, "left").withColumn("actual", actual),
        "scored-records",
    )
    metrics = [
        *map(F.expr, ["count(*) AS record_count", "count(forecast) AS scored_count"]),
        *map(
            F.expr, ["sum(actual) AS actual_sales", "sum(forecast) AS predicted_sales"]
        ),
        rmse("actual", "forecast").alias("rmse"),
        r_squared("actual", "forecast").alias("r_squared"),
    ]
    subgroup_metrics_df = scored_df.groupBy(
        F.lit("subgroup").alias("scope"), "subgroup"
    ).agg(*metrics)
    return subgroup_metrics_df.unionByName(
        scored_df.select(F.lit("all").alias("scope"), *metrics),
        allowMissingColumns=True,
    )


def backtest_known_covariates(
    history: DataFrame, holdout: DateRange = HOLDOUT, stores: DataFrame | None = None
) -> DataFrame:
    """Score complete holdout rows at the training grain using their actual quantity and prices.

    No covariates are imputed, which isolates model error from imputation error.
    """
    train_df, holdout_df = split_by_time(history, holdout)
    model = RevenueModel(
        TrainingData(history.sparkSession, train_df, stores=stores)
    ).train()
    return (
        model.predict(model.data.as_known(holdout_df), [*TRAINING_KEY, "total_sales"])
        .filter("forecast IS NOT NULL")
        .join(model.encoding, model.segment)
        .selectExpr(
            *TRAINING_KEY,
            "total_sales AS actual",
            "mean_label AS train_mean",
            "forecast",
        )
    )


def compare_forecasters(
    history: DataFrame,
    requests: DataFrame,
    holdout: DateRange = HOLDOUT,
    stores: DataFrame | None = None,
) -> DataFrame:
    """Compare per-subgroup RMSE of the boosted model, the linear baseline and the historical mean on the same rows.

    Ties are broken in favor of the simpler forecaster.
    """
    train_df, _ = split_by_time(history, holdout)
    mean_revenue_df = (
        aggregate_lines(train_df, "daily")
        .groupBy("subgroup")
        .agg(F.expr("avg(total_sales) AS mean"))
    )
    backtest, baseline, mean_revenue_df = run_concurrently(
        history.sparkSession,
        lambda: Backtest.train(history, requests, holdout, stores=stores),
        lambda: fit_baseline(
            history,
            KeyDomain.of(history, BASELINE_KEYS),
            get_pre_holdout_range(holdout),
        ),
        lambda: materialize(mean_revenue_df, "mean-revenue"),
    )
    boosted_df = filter_not_null(
        backtest.forecasts(), ["store_id", "forecast"]
    ).withColumnRenamed("forecast", "boosted")
    forecasts_df = (
        baseline.predict(boosted_df)
        .withColumnRenamed("forecast", "baseline")
        .join(mean_revenue_df, "subgroup")
    )
    forecasters = ["boosted", "baseline", "mean"]
    errors_df = forecasts_df.groupBy("subgroup").agg(
        F.expr("count(*) AS row_count"),
        *(rmse("actual", name).alias(f"{name}_rmse") for name in forecasters),
    )
    min_rmse = f"least({', '.join(f'{name}_rmse' for name in forecasters)})"
    when_clauses = " ".join(
        f"WHEN {name}_rmse THEN '{name}'" for name in reversed(forecasters)
    )
    return errors_df.withColumn("winner", F.expr(f"CASE {min_rmse} {when_clauses} END"))


def compare_price_sources(
    history: DataFrame, holdout: DateRange = HOLDOUT, by_region: bool = False
) -> DataFrame:
    """Compute the error of each price estimation method against the holdout's daily mean prices, per segment."""
    train_df, holdout_df = split_by_time(history, holdout)
    training_data = TrainingData(
        history.sparkSession, train_df, ForecastSettings(by_region=by_region)
    )
    segment_cols = training_data.segment
    methods = {
        "curve": (forecast_price, training_data.curves),
        "weekday": (impute_weekday_price, training_data.means),
        "calendar": (impute_covariates, training_data.means),
    }
    daily_df = filter_not_null(
        build_daily_series(holdout_df, segment_cols), ["price"]
    ).selectExpr(*segment_cols, "sale_date", "price AS actual")
    for method, (estimate_price, fitted_params) in methods.items():
        daily_df = estimate_price(daily_df, fitted_params, segment_cols).selectExpr(
            *daily_df.columns, f"price AS by_{method}"
        )
    stack_args = ", ".join(f"'{method}', by_{method}" for method in methods)
    return (
        daily_df.selectExpr(
            *segment_cols,
            "actual",
            f"stack({len(methods)}, {stack_args}) AS (method, estimate)",
        )
        .groupBy(*segment_cols, "method")
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr("avg(actual) AS mean_actual"),
            F.expr("avg(estimate) AS mean_estimate"),
            F.expr("avg(abs(actual - estimate)) AS mean_abs_error"),
        )
    )
