"""Queries for quartiles, IQR fences and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.prices import average_ratios
from tillcast.operators import outliers, sketches
from tillcast.operators.features import AMOUNT_COLUMNS, STORE_DAY_KEY
from tillcast.operators.filters import filter_not_null
from tillcast.operators.panels import DAILY_KEY, RATIO_COLUMNS, aggregate_lines
from tillcast.plans.tables import RetailTables
from tillcast.settings import TRAINING_IQR_MULTIPLIER
from tillcast.sources.literals import create_small_df
from tillcast.sources.workspace import materialize

LINE_KEY_COLUMNS = ["transaction_id", "sale_date", "store_id", "sku"]


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sale lines whose revenue is an outlier for their store."""
    inliers_df = outliers.remove_iqr_outliers(
        RetailTables(spark, data_dir)["transactions"]
    )
    return inliers_df.select(*LINE_KEY_COLUMNS, "subgroup", *AMOUNT_COLUMNS)


def sku_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale lines whose price is an outlier for their SKU."""
    outliers_df = outliers.find_iqr_outliers(
        RetailTables(spark, data_dir)["transactions"], ["sku"], "price"
    )
    return outliers_df.select(
        *LINE_KEY_COLUMNS, "price", *outliers.FENCE_COLUMNS, "side"
    )


def store_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact revenue quartiles and fences used to filter training rows, per subgroup and store."""
    panel_df = aggregate_lines(RetailTables(spark, data_dir).lines(), "quantity")
    revenue_df = materialize(
        panel_df.select(*outliers.FENCE_KEY, "total_sales"), "panel"
    )
    return outliers.compute_quartile_fences(
        revenue_df, outliers.FENCE_KEY, "total_sales", TRAINING_IQR_MULTIPLIER
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel rows dropped as outliers, dropped as incomplete and retained for training, per subgroup."""
    return outliers.build_outlier_report(
        RetailTables(spark, data_dir).training_data().screen(), ["subgroup"]
    )


def screening_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's total counts of dropped and retained panel rows, collected during the write."""
    totals = RetailTables(spark, data_dir).training_data().screening_totals()
    return create_small_df(
        spark, [totals], ", ".join(f"{name} bigint" for name in totals)
    )


def clean_daily_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and markup per store, subgroup and day, excluding outlier days."""
    daily_df = materialize(
        aggregate_lines(
            filter_not_null(RetailTables(spark, data_dir).lines(), STORE_DAY_KEY),
            "daily",
        ),
        "panel",
    )
    inliers_df = outliers.remove_iqr_outliers(
        daily_df, outliers.FENCE_KEY, "total_sales", TRAINING_IQR_MULTIPLIER
    )
    return inliers_df.withColumns(average_ratios()).select(
        *DAILY_KEY, "quantity", "total_sales", "price", *RATIO_COLUMNS
    )


def approx_store_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue quartiles, fences and outlier counts per store."""
    return sketches.approx_fences(
        RetailTables(spark, data_dir)["transactions"], ["store_id"]
    )


def approx_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the paid price per product and year."""
    return sketches.approx_price_distribution(RetailTables(spark, data_dir).sales())
