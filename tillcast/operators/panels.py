"""Aggregation of sale lines to the grains used for model training and evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.aggregates import means, totals
from tillcast.functions.calendar import CYCLIC_FEATURES, iso_weekday
from tillcast.functions.identifiers import REQUEST_ID
from tillcast.functions.prices import average_ratios
from tillcast.operators.dimensions import LOYALTY_COUNT_COLUMNS
from tillcast.operators.features import with_calendar_features
from tillcast.operators.filters import filter_date_ranges, filter_not_null
from tillcast.settings import DateRange

TRAINING_KEY = ["subgroup", "store_id", "sale_date", "quantity"]
DAILY_KEY = ["subgroup", "store_id", "sale_date", REQUEST_ID]
GRAIN_KEYS = {"quantity": TRAINING_KEY, "daily": DAILY_KEY}
UNIT_PRICE_COLUMNS = ["price", "base_price", "costos"]
RATIO_COLUMNS = ["avg_price_ratio", "avg_profit_ratio"]
STORE_FEATURES = [
    "region",
    "store_cluster",
    "store_type",
    "brand_house",
    *LOYALTY_COUNT_COLUMNS,
]
# Sale line columns required by the panels, and therefore by all models.
LINE_COLUMNS = [*DAILY_KEY, "quantity", "total_sales", *UNIT_PRICE_COLUMNS]
PANEL_COLUMNS = [
    *["region", "store_cluster", "store_type", "brand_house"],
    *["estacion", "day", "weekday", "month", "year", "days_since_start"],
    *[
        "price",
        "total_sales",
        "base_price",
        "costos",
        *LOYALTY_COUNT_COLUMNS,
        *CYCLIC_FEATURES,
    ],
]


def aggregate_lines(
    history: DataFrame, grain: str, stores: DataFrame | None = None
) -> DataFrame:
    """Compute total revenue and mean prices at the given grain. The daily grain also sums quantity.

    Store features already in ``history`` are functionally dependent on the store, so they are added to the grouping
    columns. Plain sale lines are joined to ``stores`` after aggregation, which reduces skew from high-volume stores.
    """
    grain_keys = GRAIN_KEYS[grain]
    store_columns = [column for column in STORE_FEATURES if column in history.columns]
    sum_columns = [
        column for column in ("quantity", "total_sales") if column not in grain_keys
    ]
    aggregated_df = history.groupBy(*grain_keys, *store_columns).agg(
        *totals(*sum_columns), *means(*UNIT_PRICE_COLUMNS)
    )
    if stores is None:
        return aggregated_df
    return aggregated_df.join(
        stores.select("store_id", *STORE_FEATURES).drop(*store_columns),
        "store_id",
        "left",
    )


def with_panel_features(aggregated_df: DataFrame) -> DataFrame:
    """Add calendar features and price ratios after aggregation, since they are cheaper to derive than to shuffle."""
    loyalty_casts = {
        column: F.expr(f"double({column})") for column in LOYALTY_COUNT_COLUMNS
    }
    return with_calendar_features(aggregated_df).withColumns(
        loyalty_casts | average_ratios()
    )


def build_training_panel(
    history: DataFrame, stores: DataFrame | None = None
) -> DataFrame:
    """Build one row per subgroup, store, date and line quantity from the wide table, or sale lines plus ``stores``."""
    panel = with_panel_features(aggregate_lines(history, "quantity", stores))
    return panel.selectExpr(*TRAINING_KEY, *PANEL_COLUMNS, *RATIO_COLUMNS)


def daily_panel(history: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Build one row per subgroup, store and date from the wide table, or sale lines plus ``stores``."""
    panel = with_panel_features(aggregate_lines(history, "daily", stores))
    return panel.selectExpr(*DAILY_KEY, "quantity", *PANEL_COLUMNS)


def build_daily_series(history: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Build each segment's date-ordered series of mean price, quantity, revenue and days since its first sale.

    Dates with no sales are omitted.
    """
    grouped = filter_not_null(history, [*segment, "sale_date"]).groupBy(
        *segment, "sale_date"
    )
    # The window runs after aggregation, so each partition has one row per day regardless of sales volume.
    elapsed_days = F.datediff(
        "sale_date", F.min("sale_date").over(Window.partitionBy(*segment))
    )
    return (
        grouped.agg(*means("price"), *totals("quantity", "total_sales"))
        .select(
            *segment,
            "sale_date",
            elapsed_days.alias("days_since_first_sale"),
            "price",
            "quantity",
            "total_sales",
        )
        .sortWithinPartitions(*segment, "sale_date")
    )


def aggregate_sales_by_keys(
    history: DataFrame, keys: Sequence[str], date_range: DateRange
) -> DataFrame:
    """Sum revenue by date and ``keys`` within ``date_range``. Combinations with no sales are omitted."""
    sales = (
        filter_date_ranges(history, date_range)
        .groupBy("sale_date", *keys)
        .agg(*totals("total_sales"))
    )
    return sales.select(
        "sale_date", *keys, iso_weekday().alias("weekday"), "total_sales"
    )


def with_split(history: DataFrame, holdout: DateRange) -> DataFrame:
    """Add a ``split`` column: ``train`` (before the holdout), ``holdout``, ``later`` or ``undated``."""
    split_sql = f"""CASE WHEN sale_date IS NULL THEN 'undated'
                     WHEN sale_date < DATE '{holdout.first}' THEN 'train'
                     WHEN sale_date <= DATE '{holdout.last}' THEN 'holdout'
                     ELSE 'later' END"""
    return history.withColumn("split", F.expr(split_sql))


def split_by_time(
    history: DataFrame, holdout: DateRange
) -> tuple[DataFrame, DataFrame]:
    """Return the training rows (dated before the holdout period) and the holdout rows (dated within it)."""
    return filter_date_ranges(
        history, DateRange.before(holdout.first)
    ), filter_date_ranges(history, holdout)


def summarize_coverage(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, distinct store count, first and last sale dates, and revenue per group."""
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT store_id) AS store_count"),
        F.expr("min(sale_date) AS first_date"),
        F.expr("max(sale_date) AS last_date"),
        *totals("total_sales"),
    )
