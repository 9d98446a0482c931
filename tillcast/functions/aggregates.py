"""Aggregate expressions shared by panels, reports and backtests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def totals(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The result is 0 if there are no non-null values."""
    return [F.expr(f"coalesce(sum({column}), 0D) AS {column}") for column in columns]


def means(*columns: str) -> list[Column]:
    """Compute each column's unweighted mean, keeping its name. The result is null if there are no non-null values."""
    return [F.expr(f"avg({column}) AS {column}") for column in columns]


def partial_mean_aggs(columns: Iterable[str]) -> list[Column]:
    """Return ``<column>_sum`` and ``<column>_count``, partial aggregates that can be merged into a mean."""
    return [
        F.expr(f"{agg}({column}) AS {column}_{agg}")
        for column in columns
        for agg in ("sum", "count")
    ]


def means_from_partials(columns: Iterable[str]) -> dict[str, Column]:
    """Compute the means from a single row of :func:`partial_mean_aggs` output."""
    return {
        column: F.expr(f"try_divide({column}_sum, {column}_count)")
        for column in columns
    }


def merge_partial_means(columns: Iterable[str]) -> list[Column]:
    """Merge rows of :func:`partial_mean_aggs` output into overall means."""
    return [
        F.expr(f"try_divide(sum({column}_sum), sum({column}_count)) AS {column}")
        for column in columns
    ]


def rmse(actual: str, predicted: str) -> Column:
    """Compute the root mean squared error."""
    return F.expr(f"sqrt(avg(pow({actual} - {predicted}, 2)))")


def r_squared(actual: str, predicted: str) -> Column:
    """Compute the coefficient of determination, ``1 - SS_res / SS_tot``; null if all actuals are equal.

    Unlike ``regr_r2``, which is a squared correlation, it penalises bias and can be negative.
    """
    ss_res = f"sum(pow({actual} - {predicted}, 2))"
    ss_tot = f"var_pop({actual}) * count({actual})"
    return F.expr(
        f"CASE WHEN max({actual}) > min({actual}) THEN 1 - try_divide({ss_res}, {ss_tot}) END"
    )


def round_significant_digits(value: str) -> Column:
    """Round to 11 significant digits so that values differing only by floating-point summation order compare equal."""
    return F.expr(f"nvl2({value}, double(format_string('%.11g', {value})), NULL)")
