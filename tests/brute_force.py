"""Brute-force reference implementations of the numerical steps."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tillcast.models.sinusoid import HIGHEST_FREQUENCY, LOWEST_FREQUENCY, fit_sinusoid


def evaluate_curve(curve, days):
    sinusoid = curve["amplitude"] * np.sin(curve["frequency"] * days + curve["phase"])
    return sinusoid + curve["level"] + curve["slope"] * days


def best_r_squared(days: np.ndarray, values: np.ndarray) -> float:
    """Return the best R² of a sinusoid plus trend, using OLS and a coarse-to-fine frequency grid search."""

    def r_squared(frequency: float) -> float:
        angles = frequency * days
        design = np.column_stack(
            [np.sin(angles), np.cos(angles), np.ones(len(days)), days / days.max()]
        )
        return 1 - np.mean(
            (values - design @ np.linalg.lstsq(design, values)[0]) ** 2
        ) / np.var(values)

    grid = np.linspace(LOWEST_FREQUENCY, HIGHEST_FREQUENCY, 300)
    for _ in range(3):
        best_idx = int(np.argmax([r_squared(frequency) for frequency in grid]))
        grid = np.linspace(
            grid[max(best_idx - 1, 0)], grid[min(best_idx + 1, len(grid) - 1)], 21
        )
    return max(map(r_squared, grid))


def fit_price_curves(line_items: pd.DataFrame) -> pd.DataFrame:
    """Sequentially fit a price curve for each subgroup with at least five days of price data."""
    curves = []
    for subgroup, group_df in line_items.groupby("subgroup"):
        daily = group_df.groupby("sale_date")["price"].mean().dropna()
        if len(daily) >= 5:
            days = np.array([(day - daily.index[0]).days for day in daily.index], float)
            curves.append(
                {
                    "subgroup": subgroup,
                    "origin": daily.index[0],
                    **fit_sinusoid(days, daily.to_numpy()),
                }
            )
    return pd.DataFrame(curves)


def with_residuals(df: pd.DataFrame, curves: pd.DataFrame) -> pd.DataFrame:
    df = df.merge(curves, how="left", on="subgroup")
    df["elapsed"] = (pd.to_datetime(df.sale_date) - pd.to_datetime(df.origin)).dt.days
    df["curve_price"] = evaluate_curve(df, df.elapsed)
    return df.assign(
        residuos_precio=(df.price - df.curve_price).where(df.curve_price.notna(), 0.0)
    )


def seasonal_mean(
    line_items: pd.DataFrame,
    subgroup: str,
    day,
    column: str,
    same_day_of_month: bool = True,
) -> float:
    """Return the subgroup's mean for the same weekday (and optionally day of month), or else its overall mean."""
    group_df = line_items[line_items.subgroup == subgroup]
    dates = pd.to_datetime(group_df.sale_date).dt
    matching_df = group_df[
        (dates.weekday == day.weekday())
        & ((dates.day == day.day) | (not same_day_of_month))
    ]
    return (
        matching_df[column].mean()
        if matching_df[column].count()
        else group_df[column].mean()
    )


def least_squares_fit(cells: pd.DataFrame, factors: list[str]) -> np.ndarray:
    """Return fitted revenue from a least-squares regression on the one-hot encoded factors."""
    design = pd.get_dummies(cells[factors].astype(str)).to_numpy(float)
    return design @ np.linalg.lstsq(design, cells.total_sales)[0]
