"""Interquartile range (IQR) outlier detection, and screening of panel rows for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.ranking import compute_nearest_quantiles, with_nearest_quantiles
from tillcast.settings import LINE_IQR_MULTIPLIER, TRAINING_IQR_MULTIPLIER
from tillcast.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}
FENCE_COLUMNS = ["lower_fence", "upper_fence"]
# Panel revenue fences are computed per subgroup and store.
FENCE_KEY = ["subgroup", "store_id"]
# Amounts often fall exactly on a fence; the tolerance keeps floating-point error from flagging them as outliers.
FENCE_TOLERANCE = 1e-6


def fence_expressions(multiplier: float) -> dict[str, Column]:
    """Return expressions for the fences ``multiplier`` IQRs below ``q1`` and above ``q3``."""
    return {
        "lower_fence": F.expr(f"q1 - {multiplier}D * (q3 - q1)"),
        "upper_fence": F.expr(f"q3 + {multiplier}D * (q3 - q1)"),
    }


def is_outside_fences(column: str) -> Column:
    """Return whether ``column`` is outside the row's fences; null if the value or the fences are null."""
    return F.expr(
        f"{column} < lower_fence - {FENCE_TOLERANCE}D OR {column} > upper_fence + {FENCE_TOLERANCE}D"
    )


def compute_quartile_fences(
    df: DataFrame, keys: Sequence[str], column: str, multiplier: float
) -> DataFrame:
    """Compute ``row_count``, the exact quartiles of ``column`` and the IQR fences per group."""
    return compute_nearest_quantiles(df, keys, column, QUARTILES).withColumns(
        fence_expressions(multiplier)
    )


def with_fences(
    df: DataFrame, keys: Sequence[str], column: str, multiplier: float
) -> DataFrame:
    """Join each row to its group's fences. Rows with a null key get null fences."""
    fences = compute_quartile_fences(df, keys, column, multiplier).select(
        *keys, *FENCE_COLUMNS
    )
    return df.join(materialize(fences, "fences"), list(keys), "left")


def remove_iqr_outliers(
    df: DataFrame,
    keys: Sequence[str] = ("store_id",),
    column: str = "total_sales",
    multiplier: float = LINE_IQR_MULTIPLIER,
) -> DataFrame:
    """Keep rows within their group's fences. Rows with a null key or value are dropped."""
    return (
        with_fences(df, keys, column, multiplier)
        .filter(~is_outside_fences(column))
        .select(*df.columns)
    )


def find_iqr_outliers(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    multiplier: float = LINE_IQR_MULTIPLIER,
) -> DataFrame:
    """Return rows outside their group's fences, with the fence columns and a ``side`` of ``low`` or ``high``."""
    outliers = with_fences(df, keys, column, multiplier).filter(
        is_outside_fences(column)
    )
    return outliers.withColumn(
        "side", F.expr(f"IF({column} < lower_fence, 'low', 'high')")
    )


def screen_panel(
    panel: DataFrame,
    multiplier: float = TRAINING_IQR_MULTIPLIER,
    small_stores: bool = False,
) -> DataFrame:
    """Add a ``verdict`` column: ``outlier``, ``incomplete`` (any null or NaN) or ``kept``, in that order of precedence.

    Revenue fences are computed per subgroup and store, including incomplete rows. Each store belongs to one region,
    so the same fences apply to regional runs. Rows with a null store have no fences and are treated as outliers.

    Set ``small_stores`` when each store fits in a single task to compute the fences in one scan, without a join.
    """
    has_missing_sql = " OR ".join(
        f"{column} IS NULL" + (f" OR isnan({column})" if dtype == "double" else "")
        for column, dtype in panel.dtypes
    )
    verdict = (
        F.when(F.coalesce(is_outside_fences("total_sales"), F.lit(True)), "outlier")
        .when(F.expr(has_missing_sql), "incomplete")
        .otherwise("kept")
    )
    if small_stores:
        panel_with_quartiles = with_nearest_quantiles(
            panel, FENCE_KEY[::-1], "total_sales", QUARTILES
        )
        panel_with_fences = panel_with_quartiles.withColumns(
            fence_expressions(multiplier)
        ).drop(*QUARTILES)
    else:
        panel_with_fences = with_fences(panel, FENCE_KEY, "total_sales", multiplier)
    return panel_with_fences.withColumn("verdict", verdict).drop(*FENCE_COLUMNS)


def filter_valid_rows(screened_df: DataFrame) -> DataFrame:
    """Keep the rows that passed :func:`screen_panel`."""
    return screened_df.filter("verdict = 'kept'").drop("verdict")


def screening_count_aggregates() -> list[Column]:
    """Return aggregates that count the total, outlier, incomplete and kept rows from :func:`screen_panel`."""
    return [
        F.expr("count(*) AS rows_before"),
        F.expr("count_if(verdict = 'outlier') AS rows_removed"),
        F.expr("count_if(verdict = 'incomplete') AS rows_incomplete"),
        F.expr("count_if(verdict = 'kept') AS training_rows"),
    ]


def build_outlier_report(screened_df: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Compute the :func:`screening_count_aggregates` and the outlier percentage per segment."""
    counts = screened_df.groupBy(*segment).agg(*screening_count_aggregates())
    return counts.withColumn("removed_pct", F.expr("100D * rows_removed / rows_before"))
