"""Tests that compare reports expressible in SQL with their SQL definitions."""

import pytest

from tests.comparison import assert_same_rows
from tillcast.queries import features, forecasts, panels


def test_bucketed_daily_panel_matches_daily_panel_definition(reports, defined):
    assert_same_rows(reports[panels.bucketed_daily_panel], defined("daily_panel"))


def test_daily_series_is_sorted_by_date(reports):
    series = reports[panels.daily_series].to_pandas()
    assert series.groupby("subgroup")["sale_date"].is_monotonic_increasing.all()
