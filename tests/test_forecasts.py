"""Tests for the status, accuracy and mutual consistency of the gradient-boosted forecast reports."""

import os
from pathlib import Path

import numpy as np
import pytest

from tillcast.operators.panels import DAILY_KEY
from tillcast.plans.backtest import Backtest
from tillcast.plans.tables import RetailTables
from tillcast.queries import forecasts
from tillcast.settings import HOLDOUT

FORECAST_REPORTS = [
    forecasts.forecast_sales,
    forecasts.forecast_sales_pooled,
    forecasts.forecast_sales_daily_grain,
    forecasts.forecast_sales_curve_price,
]


@pytest.fixture(scope="module")
def requests(defined):
    return defined("expanded_requests").to_pandas().set_index("request_no")


@pytest.fixture(scope="module")
def training(defined):
    return defined("screened_panel").to_pandas().query("verdict == 'kept'")


def assert_plausible_level(revenue, subgroups, training, min_rows=200):
    """Assert that subgroups with enough history are forecast within a factor of three of their mean revenue."""
    historical_means = (
        training.groupby("subgroup")
        .total_sales.agg(["mean", "size"])
        .query(f"size >= {min_rows}")["mean"]
    )
    ratios = (revenue.groupby(subgroups).mean() / historical_means).dropna()
    assert len(ratios) > 3 and ratios.between(1 / 3, 3).all()


def test_backtest_error_is_within_bound_on_larger_dataset(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
    tables = RetailTables(spark, data_dir)
    results = (
        Backtest.train(tables.lines(), tables.requests(), stores=tables.stores)
        .forecasts()
        .toPandas()
        .dropna()
    )
    assert len(results) >= 200
    assert ((results.actual - results.forecast) ** 2).sum() <= 1.25 * (
        (results.actual - results.train_mean) ** 2
    ).sum()
