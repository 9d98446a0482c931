"""Queries that aggregate sales history at each grain and profile its segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import grids, imputation, panels, segments, sketches
from tillcast.plans import incremental
from tillcast.plans.backtest import write_splits
from tillcast.plans.baseline import make_trial
from tillcast.plans.prepare import FeatureTables
from tillcast.plans.tables import RetailTables
from tillcast.settings import BASELINE_KEYS, HISTORY_START, HOLDOUT, DateRange
from tillcast.sources.upsert_table import UpsertTable
from tillcast.sources.workspace import create_scratch_folder

THREE_YEARS = DateRange(HISTORY_START, date(2023, 12, 31))
DELIVERY_CUTOFFS = (date(2023, 12, 1), date(2024, 1, 1))
WEEK_BEFORE_HOLDOUT = make_trial(HOLDOUT.first).fit


def training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales history by subgroup, store, day and line quantity."""
    tables = RetailTables(spark, data_dir)
    return panels.build_training_panel(tables.lines(), tables.stores)


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales history by subgroup, store and day."""
    tables = RetailTables(spark, data_dir)
    return panels.daily_panel(tables.lines(), tables.stores)


def bucketed_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel from a wide table bucketed by store and day, so the aggregation needs no shuffle."""
    feature_tables = FeatureTables(spark, create_scratch_folder(spark, "features"))
    feature_tables.write_wide(
        RetailTables(spark, data_dir),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return panels.daily_panel(feature_tables.wide())


def refresh_daily_panel(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Upsert sales into the daily panel in batches and return the result. Each cutoff starts a new batch."""
    lines_df = RetailTables(spark, data_dir).lines()
    panel_table = UpsertTable(spark, create_scratch_folder(spark, "panel"))
    for batch_id, batch_df in enumerate(
        incremental.split_deliveries(lines_df, cutoffs), start=1
    ):
        incremental.merge_delivery(panel_table, batch_df, batch_id)
    return incremental.read_daily_panel(panel_table)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subgroup's daily mean price, units and revenue, ordered by date."""
    return panels.build_daily_series(
        RetailTables(spark, data_dir).lines(), ["subgroup"]
    )


def calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean quantity, price, list price and cost per subgroup, weekday and day of month."""
    totals_df = imputation.compute_daily_totals(
        RetailTables(spark, data_dir).lines(), ["subgroup"]
    )
    return imputation.compute_calendar_profile(totals_df, ["subgroup"])


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, quantity, revenue and cost statistics per subgroup and region."""
    return segments.segment_stats(
        RetailTables(spark, data_dir).regional_lines(), ["subgroup", "region"]
    )


def segment_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subgroup and region combinations that a run covers, with their sizes and processing order."""
    tables = RetailTables(spark, data_dir)
    return segments.segment_worklist(
        tables.requests(), tables["transactions"], tables["stores"]
    )


def time_split(
    spark: SparkSession, data_dir: str, holdout: DateRange = HOLDOUT
) -> DataFrame:
    """Write time-based splits of the sales history and summarize each split per subgroup."""
    lines_df = RetailTables(spark, data_dir).lines().select(*panels.LINE_COLUMNS)
    splits_df = write_splits(
        lines_df, holdout, f"{create_scratch_folder(spark, 'splits')}/history"
    )
    return panels.summarize_coverage(splits_df, ["subgroup", "split"])


def sales_by_keys(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("region", "category"),
    date_range: DateRange = THREE_YEARS,
) -> DataFrame:
    """Aggregate daily revenue by ``keys``, which may include the store's region and any sale line or product column."""
    return panels.aggregate_sales_by_keys(
        RetailTables(spark, data_dir).regional_lines(), keys, date_range
    )


def zero_filled_panel(
    spark: SparkSession, data_dir: str, date_range: DateRange = WEEK_BEFORE_HOLDOUT
) -> DataFrame:
    """Return revenue for every day, store and subgroup, filling combinations without sales with 0."""
    tables = RetailTables(spark, data_dir)
    return grids.build_zero_filled_panel(
        tables.lines(),
        grids.KeyDomain.of(tables["transactions"], BASELINE_KEYS),
        date_range,
    )


def approx_panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate store, product, store-day and training row counts per subgroup, to size a run in advance."""
    return sketches.approx_panel_size(RetailTables(spark, data_dir).sales())
