"""Queries for seasonal price curves and future price estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.models import elasticity, price_curve
from tillcast.models.price_cycles import find_price_cycles
from tillcast.operators import imputation
from tillcast.operators.panels import RATIO_COLUMNS, aggregate_lines
from tillcast.plans.backtest import compare_price_sources
from tillcast.plans.tables import RetailTables
from tillcast.sources.workspace import materialize

SUBGROUP_KEYS = ["subgroup"]
REQUEST_COLUMNS = ["request_no", "subgroup", "sale_date"]


def fit_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price curve with seasonality and trend for each subgroup."""
    totals_df = imputation.compute_daily_totals(
        RetailTables(spark, data_dir).lines(), SUBGROUP_KEYS
    )
    return price_curve.fit_price_curves(totals_df, SUBGROUP_KEYS)


def fit_price_curve_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate price curve for each subgroup and region."""
    segment_keys = ["subgroup", "region"]
    totals_df = imputation.compute_daily_totals(
        RetailTables(spark, data_dir).regional_lines(), segment_keys
    )
    return price_curve.fit_price_curves(totals_df, segment_keys)


def price_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subgroup's dominant price cycle in five period bands, from days to years, and flag the best fit."""
    return find_price_cycles(
        imputation.compute_daily_totals(
            RetailTables(spark, data_dir).lines(), SUBGROUP_KEYS
        ),
        SUBGROUP_KEYS,
    )


def forecast_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each request's price from its subgroup's price curve."""
    curves_df = materialize(fit_price_curve(spark, data_dir), "curves")
    priced_df = price_curve.forecast_price(
        RetailTables(spark, data_dir).requests(), curves_df, SUBGROUP_KEYS
    )
    return priced_df.select(*REQUEST_COLUMNS, "days_from_origin", "price")


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subgroup's price elasticity: the percent change in units at a price 1% above the seasonal curve."""
    curves_df = materialize(fit_price_curve(spark, data_dir), "curves")
    daily_df = aggregate_lines(RetailTables(spark, data_dir).lines(), "daily")
    return elasticity.price_elasticity(daily_df, curves_df, SUBGROUP_KEYS)


def _compute_subgroup_means(tables: RetailTables) -> DataFrame:
    return materialize(
        imputation.compute_covariate_means(
            imputation.compute_daily_totals(tables.lines(), SUBGROUP_KEYS),
            SUBGROUP_KEYS,
        ),
        "means",
    )


def weekday_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each request's price from its subgroup's mean for that weekday."""
    tables = RetailTables(spark, data_dir)
    priced_df = imputation.impute_weekday_price(
        tables.requests(), _compute_subgroup_means(tables), SUBGROUP_KEYS
    )
    return priced_df.select(*REQUEST_COLUMNS, "price", "basis")


def impute_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each request's quantity, price, list price and cost from its subgroup's calendar means."""
    tables = RetailTables(spark, data_dir)
    imputed_df = imputation.impute_covariates(
        tables.requests(), _compute_subgroup_means(tables), SUBGROUP_KEYS
    )
    return imputed_df.select(*REQUEST_COLUMNS, *imputation.COVARIATES, *RATIO_COLUMNS)


def price_source_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the curve, weekday mean and calendar mean against actual prices in the holdout week."""
    return compare_price_sources(RetailTables(spark, data_dir).lines())
