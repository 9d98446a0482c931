from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import least_squares_fit
from tests.planted import planted_history, planted_stores
from tillcast.models.baseline_errors import BacktestTrial
from tillcast.models.observed_baseline import fit_observed_baseline
from tillcast.operators.grids import KeyDomain, build_zero_filled_panel
from tillcast.plans.baseline import (
    get_observed_cells,
    run_baseline_backtest,
    run_baseline_forecast,
)
from tillcast.queries import baselines
from tillcast.settings import DateRange

KEYS = ["store_id", "subgroup", "floor"]
FIT_RANGE = DateRange(date(2023, 1, 1), date(2023, 1, 10))
SCORE_RANGE = DateRange(date(2023, 1, 9), date(2023, 1, 13))
SCHEMA = (
    "sale_date date, store_id string, subgroup string, floor int, total_sales double"
)


@pytest.fixture(scope="module")
def history(frame):
    rng = np.random.default_rng(2)
    sales = [
        (
            FIT_RANGE.first + timedelta(int(day)),
            f"S{store}",
            "ABC"[subgroup],
            int(floor),
            float(amount * (1 + store)),
        )
        for day, store, subgroup, floor, amount in rng.integers(
            0, [14, 5, 3, 2, 50], (400, 5)
        )
    ]
    rows_with_nulls = [
        (None, "idle", "A", 0, 5.0),
        (FIT_RANGE.first, None, "D", 0, 99.0),
        (FIT_RANGE.first, "S0", "A", 0, None),
    ]
    return frame(SCHEMA, *sales, *rows_with_nulls).coalesce(2)


@pytest.fixture(scope="module")
def domain(history):
    return KeyDomain.of(history, KEYS)


def test_forecast_uses_proxies_and_is_null_for_unknown_levels(history, tmp_path):
    request_ids = [
        "S1_A_2024-01-01",
        "S1_New_2024-01-01",
        "S9_A_2024-01-01",
        "S1_A_never",
        '""',
    ]
    (tmp_path / "ids.csv").write_text(
        "\n".join(["STORE_SUBGROUP_DATE_ID", *request_ids])
    )
    rows = sorted(
        run_baseline_forecast(
            history, str(tmp_path / "ids.csv"), FIT_RANGE, proxies={"New": "A"}
        ).collect()
    )
    assert rows[1][1:] == ("S1_New_2024-01-01", "A", rows[0].forecast)
    assert [row.forecast is None for row in rows] == [False, False, True, True, True]


def test_csv_requests_can_be_scored_by_region(spark, tmp_path):
    (tmp_path / "ids.csv").write_text(
        "STORE_SUBGROUP_DATE_ID\nS1_Rugs_2024-01-01\nS2_Rugs_2024-01-01\n"
    )
    args = (
        planted_history(spark),
        str(tmp_path / "ids.csv"),
        FIT_RANGE,
        ["region", "subgroup"],
    )
    first, second = run_baseline_forecast(*args, stores=planted_stores(spark)).collect()
    assert first.forecast == second.forecast > 0


@pytest.mark.parametrize("subgroups", [20, 600])
def test_observed_fit_matches_minimum_norm_least_squares(frame, subgroups):
    samples = (
        np.random.default_rng(4)
        .integers(0, [10, subgroups + 50, subgroups, 99], (5 * subgroups, 4))
        .tolist()
    )
    sales = [
        (FIT_RANGE.first + timedelta(day), f"S{store}", f"G{group}", 0, 1.0 * amount)
        for day, store, group, amount in samples
    ]
    cells_df = get_observed_cells(
        frame(SCHEMA, *sales, (FIT_RANGE.first, "island", "only there", 0, 500.0)),
        KEYS[:2],
        FIT_RANGE,
    )
    model = fit_observed_baseline(cells_df, KEYS[:2])
    pdf = model.predict(cells_df).toPandas()
    np.testing.assert_allclose(
        pdf.forecast, least_squares_fit(pdf, ["weekday", *KEYS[:2]]), atol=1e-6
    )
    design = pd.get_dummies(pdf[["weekday", *KEYS[:2]]].astype(str)).astype(float)
    min_norm_solution = np.linalg.lstsq(
        design - design.mean(), pdf.total_sales - pdf.total_sales.mean(), rcond=1e-10
    )[0]
    effects = {
        f"{row.factor}_{row.level}": row.effect for row in model.effects.collect()
    }
    np.testing.assert_allclose(
        [effects[name] for name in design], min_norm_solution, atol=1e-6
    )


def test_zero_filling_is_configured_separately_for_fitting_and_scoring(frame):
    fit_range = DateRange(date(2023, 1, 1), date(2023, 1, 7))
    score_range = DateRange(date(2023, 1, 8), date(2023, 1, 8))
    sales = [(day, "busy", "A", 0, 10.0) for day in fit_range.dates()] + [
        (score_range.first, "new", "A", 0, 4.0)
    ]

    def get_metrics(**kwargs):
        metrics_df = run_baseline_backtest(
            frame(SCHEMA, *sales),
            {"trial": BacktestTrial(fit_range, score_range)},
            **kwargs,
        )
        return tuple(metrics_df.select("fit_cells", "cells", "rmse").first())

    assert get_metrics(score_zeros=False) == pytest.approx((14, 1, 4))
    assert get_metrics(fit_zeros=False, score_zeros=False) == pytest.approx((7, 1, 6))
    assert get_metrics(fit_zeros=False) == pytest.approx(
        (7, 2, np.sqrt((10**2 + 6**2) / 2))
    )


def test_observed_fit_handles_sparse_and_disconnected_levels(reports):
    pdf = reports[baselines.baseline_observed_fit].to_pandas()
    pdf["weekday"] = [day.isoweekday() for day in pdf.sale_date]
    assert "One Day" in set(pdf.subgroup)
    np.testing.assert_allclose(
        pdf.fitted, least_squares_fit(pdf, ["weekday", *KEYS[:2]]), atol=1e-6
    )
