"""Calendar-based mean imputation of covariates unknown at request time: quantity, price, list price and cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.aggregates import partial_mean_aggs, merge_partial_means
from tillcast.functions.calendar import iso_weekday
from tillcast.functions.prices import average_ratios, clip_lower
from tillcast.operators.filters import filter_not_null

COVARIATES = ["quantity", "price", "base_price", "costos"]
CALENDAR_KEY = ["weekday", "day"]
# Calendar grouping columns for each imputation basis.
IMPUTATION_BASES = {"calendar": CALENDAR_KEY, "weekday": ["weekday"], "segment": []}


def with_calendar_key(rows: DataFrame) -> DataFrame:
    """Add the weekday and day of month of ``sale_date``."""
    return rows.withColumns({"weekday": iso_weekday(), "day": F.expr("day(sale_date)")})


def compute_daily_totals(history: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Compute covariate sums and counts per segment and date, grouping undated rows under a null date.

    A single pass over the history produces a few rows per calendar day, from which the price curves and
    all means are derived. Covariates missing from the history are skipped.
    """
    available_covariates = [
        column for column in COVARIATES if column in history.columns
    ]
    grouped = filter_not_null(history, segment).groupBy(*segment, "sale_date")
    return grouped.agg(
        F.expr("count(*) AS row_count"), *partial_mean_aggs(available_covariates)
    )


def _aggregate_means(grouped, daily_totals: DataFrame, *extra_aggs) -> DataFrame:
    available_covariates = [
        column for column in COVARIATES if f"{column}_sum" in daily_totals.columns
    ]
    return grouped.agg(
        *extra_aggs,
        F.expr("sum(row_count) AS row_count"),
        *merge_partial_means(available_covariates),
    )


def compute_calendar_profile(
    daily_totals: DataFrame, segment: Sequence[str]
) -> DataFrame:
    """Compute means per segment, weekday and day of month from the dated rows of :func:`compute_daily_totals`."""
    dated_totals = with_calendar_key(filter_not_null(daily_totals, ["sale_date"]))
    return _aggregate_means(dated_totals.groupBy(*segment, *CALENDAR_KEY), daily_totals)


def compute_covariate_means(
    daily_totals: DataFrame, segment: Sequence[str]
) -> DataFrame:
    """Compute means for each ``basis`` in :data:`IMPUTATION_BASES` from :func:`compute_daily_totals`.

    The result has at most 227 rows per segment.
    """
    grouping_sets = [
        [*segment, *calendar_columns] for calendar_columns in IMPUTATION_BASES.values()
    ]
    basis_sql = "CASE WHEN grouping(day) = 0 THEN 'calendar' WHEN grouping(weekday) = 0 THEN 'weekday' ELSE 'segment' END"
    grouped = with_calendar_key(daily_totals).groupingSets(
        grouping_sets, *segment, *CALENDAR_KEY
    )
    return _aggregate_means(grouped, daily_totals, F.expr(f"{basis_sql} AS basis"))


def _with_means(
    rows: DataFrame,
    means: DataFrame,
    segment: Sequence[str],
    basis: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``<basis>_mean`` and ``segment_mean`` structs with the means of each row's calendar group and segment."""
    rows = with_calendar_key(rows)
    for basis_name in (basis, "segment"):
        join_keys = [*segment, *IMPUTATION_BASES[basis_name]]
        lookup_df = means.filter(f"basis = '{basis_name}'").select(
            *join_keys, F.struct(*columns).alias(f"{basis_name}_mean")
        )
        rows = rows.join(lookup_df, join_keys, "left")
    return rows


def impute_covariates(
    rows: DataFrame, means: DataFrame, segment: Sequence[str]
) -> DataFrame:
    """Set each covariate to its mean for the row's weekday and day of month, falling back to the segment mean.

    Existing values are overwritten, negative means are clipped to 0, and the price ratios are recomputed.
    """
    available_covariates = [column for column in COVARIATES if column in means.columns]
    imputed_df = (
        _with_means(rows, means, segment, "calendar", available_covariates)
        .withColumns(
            {
                name: clip_lower(f"coalesce(calendar_mean.{name}, segment_mean.{name})")
                for name in available_covariates
            }
        )
        .drop("calendar_mean", "segment_mean")
    )
    has_prices = {"price", "base_price", "costos"} <= set(imputed_df.columns)
    return imputed_df.withColumns(average_ratios()) if has_prices else imputed_df


def impute_weekday_price(
    rows: DataFrame, means: DataFrame, segment: Sequence[str]
) -> DataFrame:
    """Set ``price`` to its weekday mean, falling back to the segment mean, and record the source in ``basis``."""
    basis_sql = """CASE WHEN weekday_mean.price IS NOT NULL THEN 'weekday'
                    WHEN segment_mean.price IS NOT NULL THEN 'subgroup' ELSE 'none' END"""
    return (
        _with_means(rows, means, segment, "weekday", ["price"])
        .withColumns(
            {
                "price": F.expr("coalesce(weekday_mean.price, segment_mean.price)"),
                "basis": F.expr(basis_sql),
            }
        )
        .drop("weekday_mean", "segment_mean")
    )
