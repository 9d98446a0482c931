import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import best_r_squared, evaluate_curve
from tillcast.models.sinusoid import (
    HIGHEST_FREQUENCY,
    LOWEST_FREQUENCY,
    YEARLY_FREQUENCY,
    fit_sinusoid,
)
from tillcast.queries import prices


def assert_best_fit(curve, days, values):
    assert LOWEST_FREQUENCY <= curve["frequency"] <= HIGHEST_FREQUENCY
    assert curve["amplitude"] >= 0 and abs(curve["phase"]) <= np.pi
    recomputed_r_squared = 1 - np.mean(
        (values - evaluate_curve(curve, days)) ** 2
    ) / np.var(values)
    assert recomputed_r_squared == pytest.approx(curve["r_squared"], abs=1e-8)
    assert curve["r_squared"] >= best_r_squared(days, values) - 1e-8


def test_fit_recovers_true_parameters():
    true_params = {
        "amplitude": 5,
        "frequency": YEARLY_FREQUENCY,
        "phase": 0.5,
        "level": 100,
        "slope": 0.01,
    }
    days = np.arange(730.0)
    assert fit_sinusoid(days, evaluate_curve(true_params, days)) == pytest.approx(
        true_params | {"r_squared": 1}, rel=1e-6
    )


def test_fit_is_robust_to_far_future_date():
    true_params = {
        "amplitude": 5,
        "frequency": YEARLY_FREQUENCY,
        "phase": 0.5,
        "level": 100,
        "slope": 0,
    }
    days = np.r_[np.arange(1095.0), 2_900_000]
    curve = fit_sinusoid(days, evaluate_curve(true_params, days))
    assert curve["r_squared"] == pytest.approx(1, abs=1e-8)
    assert evaluate_curve(curve, days) == pytest.approx(
        evaluate_curve(true_params, days), abs=1e-3
    )


def test_constant_prices_give_flat_curve_with_null_r_squared():
    curve = fit_sinusoid(np.arange(6.0), np.full(6, 0.1))
    assert curve["r_squared"] is None
    assert evaluate_curve(curve, 500) == pytest.approx(0.1)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(5, 40), st.sampled_from([0, 3, 30, 300, 1100]), st.integers(0, 10**6)
)
def test_fit_on_noise_is_at_least_as_good_as_brute_force(
    num_points, num_missing_days, seed
):
    rng = np.random.default_rng(seed)
    days = np.sort(
        rng.choice(num_points + num_missing_days, num_points, replace=False)
    ).astype(float)
    values = 20 + rng.normal(size=num_points)
    assert_best_fit(fit_sinusoid(days - days[0], values), days - days[0], values)


@pytest.mark.parametrize(
    "report, segment",
    [
        (prices.fit_price_curve, ["subgroup"]),
        (prices.fit_price_curve_by_region, ["subgroup", "region"]),
    ],
)
def test_fits_best_curve_per_segment(reports, defined, report, segment):
    daily_prices = (
        defined("wide_table")
        .to_pandas()
        .groupby([*segment, "sale_date"])["price"]
        .mean()
        .dropna()
        .reset_index()
    )
    by_segment = daily_prices.groupby(segment)
    curves = reports[report].to_pylist()
    assert len(curves) == by_segment.ngroups
    assert {curve["status"] for curve in curves} == {"ok", "failed"}
    for curve in curves:
        points = by_segment.get_group(tuple(curve[key] for key in segment))
        assert (curve["origin"], curve["day_count"]) == (
            points.sale_date.min(),
            len(points),
        )
        if len(points) < 5:
            assert (curve["status"], curve["amplitude"], curve["r_squared"]) == (
                "failed",
                None,
                None,
            )
        else:
            days = np.array(
                [(day - curve["origin"]).days for day in points.sale_date], float
            )
            assert_best_fit(curve, days, points.price.to_numpy())


def test_requests_are_priced_relative_to_curve_origin(reports, defined):
    curves = reports[prices.fit_price_curve].to_pandas().query("status == 'ok'")
    requests = (
        defined("split_requests")
        .to_pandas()
        .merge(curves, how="left", on="subgroup")
        .set_index("request_no")
    )
    days = (
        pd.to_datetime(requests.sale_date) - pd.to_datetime(requests.origin)
    ).dt.days
    forecasts = (
        reports[prices.forecast_price]
        .to_pandas()
        .set_index("request_no")
        .loc[requests.index]
    )
    np.testing.assert_array_equal(forecasts.days_from_origin, days)
    np.testing.assert_allclose(
        forecasts.price, evaluate_curve(requests, days).clip(lower=0)
    )
