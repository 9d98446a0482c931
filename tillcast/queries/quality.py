"""Data quality reports for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import quality
from tillcast.plans import ingest
from tillcast.plans.tables import LINE_INPUTS, RetailTables
from tillcast.sources.workspace import create_scratch_folder


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined sale lines, with one flag per quality check."""
    quarantine_df, _ = ingest.validate_transactions(
        spark, data_dir, create_scratch_folder(spark, "validation")
    )
    return quarantine_df.select(
        "transaction_id",
        "sale_date",
        "store_id",
        "sku",
        "subgroup",
        *quality.QUALITY_CHECKS,
    )


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched lines for each lookup and revenue duplicated by the price group join, per subgroup."""
    tables = RetailTables(spark, data_dir)
    transactions_df, product_master_df, product_groups_df = tables.open(*LINE_INPUTS)
    return quality.compute_join_coverage(
        transactions_df, tables.stores, product_master_df, product_groups_df
    )


def feature_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training-serving skew per feature: history rows whose value differs when rebuilt as a request by ID."""
    tables = RetailTables(spark, data_dir)
    return quality.check_feature_parity(tables.wide(), tables.stores)


def closed_store_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores with sales or requests outside their trading dates."""
    tables = RetailTables(spark, data_dir)
    return quality.find_closed_store_activity(
        *tables.open("transactions", "forecast_requests", "stores")
    )
