"""Compute the baseline's error metrics on a zero-filled panel without materializing the panel.

For actual ``a`` and prediction ``p``, the squared error is ``sum(a^2) - 2 * sum(a * p) + sum(p^2)``. The first two
sums need only the cells with sales. The third is derived from the effects, because each key's effects sum to zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import totals
from tillcast.functions.calendar import iso_weekday
from tillcast.functions.dates import explode_date_range
from tillcast.models.baseline import (
    LinearBaseline,
    factor_levels,
    require_full_week,
    stacked,
    weekday_counts,
)
from tillcast.operators.filters import filter_date_ranges, filter_not_null
from tillcast.operators.grids import KeyDomain
from tillcast.settings import DateRange
from tillcast.sources.literals import create_small_df


@dataclass(frozen=True)
class BacktestTrial:
    """The fit and scoring date ranges of one baseline backtest."""

    fit: DateRange
    score: DateRange


def _build_trial_tables(
    spark: SparkSession, trials: Mapping[str, BacktestTrial]
) -> tuple[DataFrame, DataFrame]:
    """Build two DataFrames: one with a row per trial, and one with a row per trial and fit or scoring date."""
    trial_rows, day_rows = [], []
    for name, trial in trials.items():
        require_full_week(trial.fit)
        fit_dates, score_dates = trial.fit.dates(), trial.score.dates()
        fit_weekdays, score_weekdays = weekday_counts(trial.fit), weekday_counts(
            trial.score
        )
        trial_rows.append(
            {
                "trial": name,
                "fit_start": fit_dates[0],
                "fit_end": fit_dates[-1],
                "fit_days": len(fit_dates),
            }
            | {
                "score_start": score_dates[0],
                "score_end": score_dates[-1],
                "score_days": len(score_dates),
            }
        )
        day_rows += [
            {
                "trial": name,
                "sale_date": day,
                "fitted": day in fit_dates,
                "scored": day in score_dates,
            }
            | {
                "fit_weekdays": fit_weekdays[day.isoweekday()],
                "score_weekdays": score_weekdays[day.isoweekday()],
            }
            for day in {*fit_dates, *score_dates}
        ]
    trial_schema = """trial string, fit_start date, fit_end date, fit_days bigint,
                        score_start date, score_end date, score_days bigint"""
    day_schema = "trial string, sale_date date, fitted boolean, scored boolean, fit_weekdays int, score_weekdays int"
    return (
        create_small_df(spark, trial_rows, trial_schema),
        create_small_df(spark, day_rows, day_schema),
    )


def _aggregate_by_level(
    history: DataFrame, keys: Sequence[str], trial_days_df: DataFrame
) -> DataFrame:
    """Sum ``fitted`` and ``scored`` revenue per trial, factor and level, with extra statistics for the scoring days."""
    cells_df = (
        filter_not_null(history, keys)
        .groupBy("sale_date", *keys)
        .agg(*totals("total_sales"))
    )
    return (
        cells_df.join(trial_days_df, "sale_date")
        .withColumns(
            {
                "weekday": iso_weekday(),
                "actual": F.expr("IF(scored, total_sales, NULL)"),
            }
        )
        .selectExpr("*", stacked(factor_levels(keys), "factor, level"))
        .groupBy("trial", "factor", "level")
        .agg(
            F.expr("sum(IF(fitted, total_sales, 0D)) AS fitted"),
            F.expr("coalesce(sum(actual), 0D) AS scored"),
            F.expr("sum(actual * actual) AS squares"),
            F.expr("count(actual) AS sold"),
            F.expr("min(actual) AS least"),
            F.expr("max(actual) AS most"),
            F.expr("max(fit_weekdays) AS fit_weekdays"),
            F.expr("max(score_weekdays) AS score_weekdays"),
        )
    )


def _aggregate_by_trial(level_sums_df: DataFrame, domain: KeyDomain) -> DataFrame:
    """Aggregate the error terms per trial. The product and square terms of predictions are not yet divided by cells per day."""
    mean_daily_sales = "(fitted / fit_weekdays)"
    # Every cell has exactly one weekday, so the weekday factor also gives the totals over all cells.
    weekday_aggs = {
        "fit_sales": "sum(fitted)",
        "actual_sales": "sum(scored)",
        "predicted_sales": f"sum({mean_daily_sales} * score_weekdays)",
        "actual_squares": "sum(squares)",
        "weekday_products": f"sum({mean_daily_sales} * scored)",
        "weekday_squares": f"sum({mean_daily_sales} * {mean_daily_sales} * score_weekdays)",
        "sold": "sum(sold)",
        "least": "min(least)",
        "most": "max(most)",
    }
    level_count = (
        "CASE factor "
        + " ".join(f"WHEN '{key}' THEN {size}L" for key, size in domain.sizes.items())
        + " END"
    )
    return level_sums_df.groupBy("trial").agg(
        *(
            F.expr(f"{agg_expr} FILTER (WHERE factor = 'weekday') AS {name}")
            for name, agg_expr in weekday_aggs.items()
        ),
        F.expr(f"sum({level_count} * fitted * scored) AS key_products"),
        F.expr(f"sum({level_count} * fitted * fitted) AS key_squares"),
    )


def backtest_baseline(
    history: DataFrame, domain: KeyDomain, trials: Mapping[str, BacktestTrial]
) -> DataFrame:
    """Fit and score any number of trials on zero-filled panels, in one pass over the history.

    A prediction is the weekday mean plus one effect per key, so ``sum(a * p)`` and ``sum(p^2)`` decompose into one
    term per factor. Each term needs only the fit-period and scoring-period revenue of that factor's levels.
    """
    trials_df, trial_days_df = _build_trial_tables(history.sparkSession, trials)
    trial_history_df = filter_date_ranges(
        history,
        *(period for trial in trials.values() for period in (trial.fit, trial.score)),
    )
    trial_sums_df = _aggregate_by_trial(
        _aggregate_by_level(trial_history_df, domain.keys, trial_days_df), domain
    )

    key_count = len(domain.keys)
    cells_per_day = domain.combination_count
    products = f"weekday_products + (key_products - {key_count} * fit_sales * actual_sales) / fit_days"
    squares = f"weekday_squares + (key_squares - {key_count} * fit_sales * fit_sales) * score_days / pow(fit_days, 2)"
    has_variance = "most > least OR (sold < cells AND most != 0)"
    return (
        trials_df.join(trial_sums_df, "trial", "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"score_days * {cells_per_day} AS cells",
            f"greatest(0D, actual_squares + try_divide({squares} - 2 * ({products}), {cells_per_day})) AS error",
        )
        .selectExpr(
            *[
                "trial",
                "fit_start",
                "fit_end",
                "score_start",
                "score_end",
                "cells",
                "actual_sales",
                "predicted_sales",
            ],
            f"fit_days * {cells_per_day} AS fit_cells",
            "sqrt(try_divide(error, cells)) AS rmse",
            f"IF({has_variance}, 1 - try_divide(error, actual_squares - pow(actual_sales, 2) / cells), NULL) AS r_squared",
        )
    )


def compute_expected_sales(
    baseline: LinearBaseline, date_range: DateRange
) -> DataFrame:
    """Return the number of ``stores`` and the sum and sum of squares of their predictions, per subgroup and day."""
    store_count, effect_sum_squares = (
        baseline.effects_of("store_id")
        .selectExpr("count(*)", "sum(pow(store_id_effect, 2))")
        .first()
    )
    subgroups_df = baseline.effects_of("subgroup").selectExpr(
        "subgroup_level AS subgroup"
    )
    cells_df = subgroups_df.withColumn("sale_date", explode_date_range(date_range))
    return (
        LinearBaseline(["subgroup"], baseline.effects)
        .predict(cells_df)
        .selectExpr(
            *cells_df.columns,
            f"{store_count}L AS stores",
            f"{store_count} * forecast AS predicted_sales",
            f"{store_count} * forecast * forecast + {effect_sum_squares or 0.0}D AS predicted_squares",
        )
    )


def compute_daily_errors(
    baseline: LinearBaseline, expected_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Score the output of :func:`compute_expected_sales` against ``sales_df``, treating missing store-days as zero sales."""
    actuals_df = (
        baseline.predict(sales_df)
        .groupBy("subgroup", "sale_date")
        .agg(
            F.expr("sum(total_sales) AS actual_sales"),
            F.expr(
                "sum(total_sales * (total_sales - 2 * coalesce(forecast, 0))) AS correction"
            ),
        )
    )
    return expected_df.join(actuals_df, ["subgroup", "sale_date"], "left").selectExpr(
        "subgroup",
        "sale_date",
        "coalesce(actual_sales, 0D) AS actual_sales",
        "predicted_sales",
        "sqrt(try_divide(greatest(0D, predicted_squares + coalesce(correction, 0D)), stores)) AS rmse",
    )
