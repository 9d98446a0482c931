"""Row filters that support predicate pushdown to the file scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.settings import DateRange

# The raw string that ``sale_date`` was parsed from.
DATE_TEXT_COLUMN = "sale_date_text"
# Partition column of stored tables: the month of ``sale_date`` as ``YYYYMM``.
SALE_MONTH_COLUMN = "sale_month"


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_date_ranges(df: DataFrame, *ranges: DateRange) -> DataFrame:
    """Keep rows whose ``sale_date`` falls within any of the ranges.

    A filter on a parsed date cannot be pushed down. ISO dates sort lexicographically, so the raw date string is
    filtered instead when available. The month partition column, if present, is used for partition pruning.
    """
    merged_ranges = _merge_overlapping_ranges(ranges)
    if SALE_MONTH_COLUMN in df.columns:
        month_bounds = (
            [100 * day.year + day.month for day in (r.first, r.last)]
            for r in merged_ranges
        )
        df = df.filter(
            " OR ".join(
                f"{SALE_MONTH_COLUMN} BETWEEN {first} AND {last}"
                for first, last in month_bounds
            )
        )
    if DATE_TEXT_COLUMN in df.columns:
        filtered_df = df.filter(
            " OR ".join(
                f"{DATE_TEXT_COLUMN} BETWEEN '{r.first}' AND '{r.last}'"
                for r in merged_ranges
            )
        )
        return filter_not_null(filtered_df, ["sale_date"])
    return df.filter(
        " OR ".join(
            f"sale_date BETWEEN DATE '{r.first}' AND DATE '{r.last}'"
            for r in merged_ranges
        )
    )


def _merge_overlapping_ranges(ranges: Sequence[DateRange]) -> list[DateRange]:
    """Merge overlapping date ranges into a sorted list of disjoint ranges."""
    merged: list[DateRange] = []
    for date_range in sorted(ranges):
        if merged and date_range.first <= merged[-1].last:
            merged[-1] = DateRange(
                merged[-1].first, max(merged[-1].last, date_range.last)
            )
        else:
            merged.append(date_range)
    return merged


def filter_by_keys(
    df: DataFrame, record: Mapping[str, object], keys: Sequence[str]
) -> DataFrame:
    """Keep rows that match ``record`` on all ``keys``."""
    for key in keys:
        df = df.filter(F.col(key) == record[key])
    return df
