"""Queries for the revenue model's training set and encoded features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import encoding
from tillcast.models.encoding import (
    CATEGORICAL_COLUMNS,
    RESIDUAL_COLUMN,
    SCALED_COLUMNS,
)
from tillcast.models.training_data import TrainingData, filter_valid_segments
from tillcast.operators.outliers import filter_valid_rows
from tillcast.operators.panels import PANEL_COLUMNS, RATIO_COLUMNS, TRAINING_KEY
from tillcast.plans.tables import RetailTables
from tillcast.sources.workspace import materialize


def _get_dated_requests(tables: RetailTables) -> DataFrame:
    return tables.expanded_requests().filter("sale_date IS NOT NULL")


def _materialize_encoding(data: TrainingData) -> DataFrame:
    return materialize(encoding.fit_encoding(data.rows, data.segment), "encoding")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows for each subgroup's model, with their price residuals."""
    data = RetailTables(spark, data_dir).training_data()
    valid_df = filter_valid_segments(data.rows, data.segment)
    return valid_df.selectExpr(
        *TRAINING_KEY, *PANEL_COLUMNS, *RATIO_COLUMNS, "curve_price", RESIDUAL_COLUMN
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical features of each forecastable request using its subgroup's training levels."""
    tables = RetailTables(spark, data_dir)
    data = tables.training_data()
    levels_df = materialize(
        filter_valid_rows(data.screen())
        .groupBy(*data.segment)
        .agg(*encoding.category_level_aggregates()),
        "levels",
    )
    encoded_df = encoding.encode_categories(
        _get_dated_requests(tables), levels_df, data.segment
    )
    return encoded_df.select(
        "request_no",
        "subgroup",
        *(f"{name}_hot" for name in CATEGORICAL_COLUMNS),
        "season_code",
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of each forecastable request using its subgroup's training statistics."""
    tables = RetailTables(spark, data_dir)
    data = tables.training_data().build()
    priced_df = data.priced(_get_dated_requests(tables))
    scaled_df = encoding.standardize(
        priced_df, _materialize_encoding(data), data.segment
    )
    return scaled_df.select(
        "request_no",
        "subgroup",
        *(f"z_{name}" for name in [RESIDUAL_COLUMN, *SCALED_COLUMNS]),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the training rows into a labelled feature matrix."""
    data = RetailTables(spark, data_dir).training_data()
    features_df = encoding.assemble_features(
        data.rows, _materialize_encoding(data), data.segment
    )
    return features_df.select(
        *TRAINING_KEY, "features", f"z_{RESIDUAL_COLUMN}", "label"
    )
