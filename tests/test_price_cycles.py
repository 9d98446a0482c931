from datetime import date, timedelta

import numpy as np
import pytest

from tillcast.models.price_cycles import PERIOD_BANDS, find_price_cycles
from tillcast.queries.prices import price_cycles


def grid_search_r_squared(days, prices, min_period, max_period):
    """Return the best least-squares R-squared over a frequency grid and the limiting cases of the outer bands."""
    x = days / days.max() - 0.5
    centered_prices = prices - prices.mean()
    min_freq = max(2 * np.pi / max_period, 0.03 / days.max())
    max_freq = min(2 * np.pi / min_period, np.pi - 1e-4)
    angles = np.outer(
        np.linspace(
            min_freq, max_freq, 300 + int(8 * (max_freq - min_freq) * days.max())
        ),
        days,
    )
    bases = [np.stack([np.sin(angles), np.cos(angles)], axis=2)]
    bases += [np.stack([x**2, x**3], axis=1)[None]] * (max_period == np.inf)
    bases += [np.stack([(-1) ** days, x * (-1) ** days], axis=1)[None]] * (
        min_period == 2 and len(set(days % 2)) == 2
    )
    bases = np.concatenate(bases)
    design_matrices = np.concatenate(
        [np.broadcast_to(np.stack([x**0, x], axis=1), bases.shape), bases], axis=2
    )
    return (
        np.square(centered_prices @ np.linalg.qr(design_matrices)[0]).sum(axis=1).max()
        / np.square(centered_prices).sum()
    )


def test_fits_best_curve_per_period_band(reports, defined):
    daily_prices = (
        defined("sale_lines")
        .to_pandas()
        .groupby(["subgroup", "sale_date"])
        .price.mean()
        .dropna()
    )
    cycles = reports[price_cycles].to_pandas()
    day_counts = daily_prices.groupby("subgroup").size()
    assert cycles.groupby("subgroup").size().to_dict() == dict.fromkeys(
        day_counts[day_counts >= 5].index, 5
    )
    assert sorted(cycles.index[cycles.is_best]) == sorted(
        cycles.groupby("subgroup").r_squared.idxmax()
    )
    for curve in cycles.itertuples():
        prices = daily_prices[curve.subgroup]
        days = np.array([(day - curve.origin).days for day in prices.index], float)
        sinusoid = curve.amplitude * np.sin(
            2 * np.pi / curve.period_days * days + curve.phase
        )
        mse = np.square(prices - sinusoid - curve.level - curve.slope * days).mean()
        assert (
            PERIOD_BANDS[curve.band][0]
            <= curve.period_days
            <= PERIOD_BANDS[curve.band][1]
        )
        assert curve.r_squared == pytest.approx(1 - mse / prices.var(ddof=0), abs=1e-6)
        assert (
            curve.r_squared
            > grid_search_r_squared(days, prices.to_numpy(), *PERIOD_BANDS[curve.band])
            - 1e-4
        )


def test_detects_synthetic_cycles_despite_outlier_date(frame):
    series = {
        "monthly": {
            day: 9 + np.sin(2 * np.pi * day / 30.4) for day in [*range(200), 36_500]
        },
        "cubic": {day: 9 + (day / 100) ** 3 for day in range(200)},
        "alternating": {day: 9 + day / 100 * (-1) ** day for day in range(200)},
        "constant": dict.fromkeys(range(5), 0.1),
        "short": {day: 1.0 + day for day in range(4)},
    }
    rows = [
        (name, date(2021, 1, 1) + timedelta(day), prices[day], 1)
        for name, prices in series.items()
        for day in prices
    ]
    totals_df = frame(
        "subgroup string, sale_date date, price_sum double, price_count bigint", *rows
    )
    best_fits = {
        row.subgroup: row
        for row in find_price_cycles(totals_df, ["subgroup"]).where("is_best").collect()
    }
    constant = best_fits.pop("constant")
    assert (constant.band, constant.r_squared, constant.amplitude, constant.level) == (
        "long",
        None,
        0,
        0.1,
    )
    bands = {name: row.band for name, row in best_fits.items()}
    assert bands == {"monthly": "month", "cubic": "long", "alternating": "week"}
    assert all(row.r_squared > 1 - 1e-4 for row in best_fits.values())
    assert best_fits["monthly"].period_days == pytest.approx(30.4, abs=0.1)
