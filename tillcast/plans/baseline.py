"""Forecasting and backtesting with the linear baseline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.identifiers import REQUEST_ID, proxy_subgroup
from tillcast.models.baseline import LinearBaseline, fit_baseline
from tillcast.models.baseline_errors import BacktestTrial, backtest_baseline
from tillcast.models.joint_effects import MAX_ITERATIONS, TOLERANCE, fit_joint_effects
from tillcast.models.observed_baseline import fit_observed_baseline
from tillcast.operators.features import expand_requests, split_requests
from tillcast.operators.filters import filter_not_null
from tillcast.operators.grids import KeyDomain, build_zero_filled_panel
from tillcast.operators.panels import aggregate_sales_by_keys
from tillcast.settings import (
    ALL_DAYS,
    BASELINE_KEYS,
    BASELINE_WEEK,
    EFFECT_KEYS,
    PROXY_SUBGROUPS,
    DateRange,
)
from tillcast.sources.submission import read_requests
from tillcast.sources.workspace import run_concurrently, materialize

WEEK = timedelta(days=7)


def make_trial(cutoff: date) -> BacktestTrial:
    """Build a trial that fits on the eight days ending at the cutoff and scores the eight days starting at it."""
    return BacktestTrial(
        DateRange(cutoff - WEEK, cutoff), DateRange(cutoff, cutoff + WEEK)
    )


def get_observed_cells(
    history: DataFrame, keys: Sequence[str], date_range: DateRange
) -> DataFrame:
    """Return aggregated sales for each observed combination of date and keys."""
    return materialize(
        aggregate_sales_by_keys(filter_not_null(history, keys), keys, date_range),
        "cells",
    )


def train_baseline(
    history: DataFrame,
    date_range: DateRange = BASELINE_WEEK,
    keys: Sequence[str] = BASELINE_KEYS,
    zero_fill: bool = True,
) -> LinearBaseline:
    """Fit the baseline on ``date_range``.

    With ``zero_fill``, every key level in the full history is included, and cells without sales count as 0.
    """
    if zero_fill:
        return fit_baseline(history, KeyDomain.of(history, keys), date_range)
    return fit_observed_baseline(get_observed_cells(history, keys, date_range), keys)


def run_joint_effects(
    history: DataFrame,
    path: str,
    keys: Sequence[str] = EFFECT_KEYS,
    date_range: DateRange = ALL_DAYS,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_ITERATIONS,
) -> LinearBaseline:
    """Jointly fit effects for the weekday and all ``keys`` on the observed cells in ``date_range``, and save them.

    Unlike :func:`train_baseline` with ``zero_fill=False``, this supports any cardinality in every key.
    """
    return fit_joint_effects(
        get_observed_cells(history, keys, date_range), keys, tolerance, max_steps
    ).save(path)


def score_requests(
    baseline: LinearBaseline,
    requests: DataFrame,
    proxies: Mapping[str, str] = PROXY_SUBGROUPS,
) -> DataFrame:
    """Return a ``forecast`` for every request, substituting its proxy subgroup where one is defined.

    Keys other than store and subgroup must be columns of ``requests``.
    """
    proxied_df = split_requests(requests).withColumn(
        "subgroup", proxy_subgroup(proxies)
    )
    return baseline.predict(proxied_df).selectExpr(
        "request_no", REQUEST_ID, "subgroup AS scored_subgroup", "forecast"
    )


def run_baseline_forecast(
    history: DataFrame,
    requests_csv: str,
    date_range: DateRange = BASELINE_WEEK,
    keys: Sequence[str] = BASELINE_KEYS,
    proxies: Mapping[str, str] = PROXY_SUBGROUPS,
    zero_fill: bool = True,
    stores: DataFrame | None = None,
) -> DataFrame:
    """Fit the baseline on ``date_range`` and score the requests in a CSV file.

    Keys not encoded in the request id, such as the region, are looked up in the store dimension ``stores``.
    """
    spark = history.sparkSession
    baseline, requests = run_concurrently(
        spark,
        lambda: train_baseline(history, date_range, keys, zero_fill),
        lambda: read_requests(spark, requests_csv),
    )
    return score_requests(
        baseline,
        requests if stores is None else expand_requests(requests, stores),
        proxies,
    )


def run_baseline_backtest(
    history: DataFrame,
    trials: Mapping[str, BacktestTrial],
    keys: Sequence[str] = BASELINE_KEYS,
    fit_zeros: bool = True,
    score_zeros: bool = True,
) -> DataFrame:
    """Backtest the baseline and return one row of metrics per named trial.

    ``fit_zeros`` and ``score_zeros`` control whether cells without sales are zero-filled or excluded during
    fitting and scoring. When both are set, metrics for all trials are derived from sums in a single pass.
    """
    domain = KeyDomain.of(history, keys) if fit_zeros or score_zeros else None
    if fit_zeros and score_zeros:
        return backtest_baseline(history, domain, trials)

    def run_trial(name: str, fit_range: DateRange, score_range: DateRange) -> DataFrame:
        baseline = (
            fit_baseline(history, domain, fit_range)
            if fit_zeros
            else train_baseline(history, fit_range, keys, False)
        )
        cells_df = (
            build_zero_filled_panel(history, domain, score_range)
            if score_zeros
            else get_observed_cells(history, keys, score_range)
        )
        metadata = {
            "trial": name,
            "fit_start": fit_range.first,
            "fit_end": fit_range.last,
        }
        metadata |= {"score_start": score_range.first, "score_end": score_range.last}
        fit_cells = F.lit(baseline.fit_cells()).cast("long").alias("fit_cells")
        return baseline.score(cells_df).select(
            *(F.lit(value).alias(key) for key, value in metadata.items()),
            fit_cells,
            "*",
        )

    trial_jobs = (
        partial(run_trial, name, trial.fit, trial.score)
        for name, trial in trials.items()
    )
    return reduce(
        DataFrame.unionByName, run_concurrently(history.sparkSession, *trial_jobs)
    )


def run_rolling_backtest(
    history: DataFrame,
    first_cutoff: date,
    num_weeks: int,
    keys: Sequence[str] = BASELINE_KEYS,
    fit_zeros: bool = True,
    score_zeros: bool = True,
) -> DataFrame:
    """Refit and score the baseline at weekly cutoffs to measure how stable its accuracy is over time."""
    trials = {
        str(week): make_trial(first_cutoff + week * WEEK) for week in range(num_weeks)
    }
    scores_df = run_baseline_backtest(history, trials, keys, fit_zeros, score_zeros)
    return scores_df.selectExpr(
        "score_start AS cutoff",
        "cells",
        "actual_sales",
        "predicted_sales",
        "rmse",
        "r_squared",
    )
