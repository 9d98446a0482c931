"""Reports that fit and backtest the linear baseline model."""

from __future__ import annotations

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.baseline import fit_baseline
from tillcast.models.baseline_errors import BacktestTrial
from tillcast.models.observed_baseline import fit_observed_baseline
from tillcast.operators.grids import KeyDomain, build_zero_filled_panel
from tillcast.plans import baseline
from tillcast.plans.tables import RetailTables
from tillcast.settings import BASELINE_KEYS, BASELINE_WEEK, HOLDOUT
from tillcast.sources.workspace import run_concurrently, create_scratch_folder

TRIALS = {
    "next_week": baseline.make_trial(HOLDOUT.first),
    "in_sample": BacktestTrial(BASELINE_WEEK, BASELINE_WEEK),
}


def baseline_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on the last week and return its saved intercept and weekday, store and subgroup effects."""
    model = baseline.train_baseline(RetailTables(spark, data_dir).lines())
    return model.save(f"{create_scratch_folder(spark, 'baseline')}/effects").effects


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's R-squared on the week after its training window, and in-sample on the last week."""
    scores = baseline.run_baseline_backtest(
        RetailTables(spark, data_dir).lines(), TRIALS
    )
    return scores.select(
        "trial",
        "fit_start",
        "fit_end",
        "score_start",
        "score_end",
        "cells",
        "r_squared",
    )


def baseline_backtest_without_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest trials with and without zero filling, toggled independently for fitting and scoring."""
    lines = RetailTables(spark, data_dir).lines()

    def run_variant(fit_zeros: bool, score_zeros: bool) -> DataFrame:
        scores = baseline.run_baseline_backtest(
            lines, TRIALS, fit_zeros=fit_zeros, score_zeros=score_zeros
        )
        flag_exprs = [f"{fit_zeros} AS fit_zeros", f"{score_zeros} AS score_zeros"]
        return scores.selectExpr(
            "trial", *flag_exprs, "fit_cells", "cells", "rmse", "r_squared"
        )

    variants = (
        partial(run_variant, *flags) for flags in product([True, False], repeat=2)
    )
    return reduce(DataFrame.union, run_concurrently(spark, *variants))


def baseline_week_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual revenue and the baseline forecast for every day, store and subgroup in the holdout week."""
    tables = RetailTables(spark, data_dir)
    trial = baseline.make_trial(HOLDOUT.first)
    domain = KeyDomain.of(tables["transactions"], BASELINE_KEYS)
    model = fit_baseline(tables.lines(), domain, trial.fit)
    return model.predict(build_zero_filled_panel(tables.lines(), domain, trial.score))


def baseline_rolling_backtest(
    spark: SparkSession, data_dir: str, weeks: int = 52
) -> DataFrame:
    """Return the scores of a rolling backtest that refits the baseline every week, by default over a year."""
    return baseline.run_rolling_backtest(
        RetailTables(spark, data_dir).lines(), HOLDOUT.first, weeks
    )


def baseline_observed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's store-days with sales, and their fitted values from a baseline without zero filling."""
    observed_df = baseline.get_observed_cells(
        RetailTables(spark, data_dir).lines(), BASELINE_KEYS, BASELINE_WEEK
    )
    predictions = fit_observed_baseline(observed_df, BASELINE_KEYS).predict(observed_df)
    return predictions.selectExpr(
        "sale_date", *BASELINE_KEYS, "total_sales", "forecast AS fitted"
    )


def store_product_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive weekday, store and product effects on daily revenue, fitted jointly on the full history."""
    path = f"{create_scratch_folder(spark, 'baseline')}/effects"
    return baseline.run_joint_effects(
        RetailTables(spark, data_dir).sales(), path
    ).effects
