import numpy as np
import pandas as pd
import pytest

from tests.brute_force import fit_price_curves, with_residuals
from tillcast.queries.prices import price_elasticity


def test_price_elasticity_matches_ols_with_store_fixed_effects(reports, defined):
    panel = (
        defined("daily_panel")
        .to_pandas()
        .dropna(subset=["subgroup", "store_id", "sale_date"])
    )
    priced_panel = with_residuals(
        panel, fit_price_curves(defined("sale_lines").to_pandas())
    )
    groups = priced_panel.query(
        "quantity > 0 and price > 0 and curve_price > 0"
    ).groupby("subgroup")
    reported = {
        row.pop("subgroup"): row for row in reports[price_elasticity].to_pylist()
    }
    assert reported.keys() == groups.groups.keys()
    for subgroup, rows in groups:
        design = np.column_stack(
            [np.log(rows.price / rows.curve_price), pd.get_dummies(rows.store_id)]
        )
        (slope, *_), (rss,), *_ = np.linalg.lstsq(design, np.log(rows.quantity))
        std_error = np.sqrt(
            rss / (len(rows) - design.shape[1]) * np.linalg.inv(design.T @ design)[0, 0]
        )
        expected = [len(rows), rows.store_id.nunique(), slope, std_error]
        assert list(reported[subgroup].values()) == pytest.approx(expected, abs=1e-5)
