"""Queries for typed inputs, dimension tables and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import dimensions, features, segments
from tillcast.plans import prepare
from tillcast.plans.ingest import ingest_exports
from tillcast.sources.catalog import Catalog
from tillcast.sources.workspace import create_scratch_folder


def ingest_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest point-of-sale exports and return every stored line: typed if parsable, else with its quarantine reason."""
    output_dir = create_scratch_folder(spark, "exports")
    raw_lines_df = Catalog(spark, data_dir)["transaction_csv"]
    return ingest_exports(
        raw_lines_df, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    ).lines()


def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale line with its date parsed and the composite ID dropped."""
    return features.normalize_sales(Catalog(spark, data_dir)["transactions"])


def loyalty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loyalty members and non-members per city and state."""
    return dimensions.count_loyalty_customers(Catalog(spark, data_dir)["customer_data"])


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension with each store's cluster, trading dates and local loyalty counts."""
    return dimensions.build_store_dimension(
        *Catalog(spark, data_dir).open("stores", "stores_clusters", "customer_data")
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension as a full outer join of products and price groups."""
    return dimensions.product_dimension(
        *Catalog(spark, data_dir).open("product_master", "product_groups")
    )


def build_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide table of sale lines with all their features."""
    return prepare.build_wide(spark, data_dir, create_scratch_folder(spark, "features"))


def expand_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the forecast requests enriched with store and calendar features."""
    return prepare.build_requests(
        spark, data_dir, create_scratch_folder(spark, "features")
    )


def history_slice(
    spark: SparkSession,
    data_dir: str,
    subgroup: str = "Baseball",
    region: str | None = "North",
) -> DataFrame:
    """Return one segment's features and targets from the persisted wide table."""
    folder = create_scratch_folder(spark, "features")
    prepare.build_wide(spark, data_dir, folder)
    return segments.history_slice(
        prepare.FeatureTables(spark, folder).wide(subgroup), subgroup, region
    )


def request_slice(
    spark: SparkSession,
    data_dir: str,
    subgroup: str = "Baseball",
    region: str | None = "North",
) -> DataFrame:
    """Return one segment's request features from the persisted expanded requests."""
    return segments.request_slice(expand_requests(spark, data_dir), subgroup, region)
