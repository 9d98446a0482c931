import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tests.comparison import connect
from tillcast.models.elasticity import build_elasticity_scorer
from tillcast.operators import pricing
from tillcast.settings import HOLDOUT, PricingSettings

FLAT_CURVE = [
    "0D AS amplitude",
    "1D AS frequency",
    "0D AS phase",
    "100D AS level",
    "0D AS slope",
]


@pytest.fixture
def priced(frame):
    """Return a factory for DataFrames of priced rows with a flat price curve at 100."""
    return lambda *rows: frame(
        "subgroup string, price double, costos double", *rows
    ).selectExpr("*", *FLAT_CURVE, "0 AS days_from_origin", "100D AS curve_price")


def make_constant_predictor(revenue):
    return lambda df, offsets_df, postprocess: postprocess(
        df.join(offsets_df, "subgroup").selectExpr("*", f"{revenue}D AS revenue")
    )


def test_price_bounds_are_intersection_of_all_constraints(priced):
    df = priced(
        *(("wide", price, 80.0) for price in (85.0, 100.0, 115.0)),
        *(("costly", price, 95.0) for price in (99.0, 100.0, 101.0)),
        *(("uncosted", price, None) for price in (99.0, 101.0)),
        ("single", 100.0, 50.0),
    )
    bounds_df = pricing.price_bounds(df, ["subgroup"]).selectExpr(
        "subgroup", "status", "round(price_lo, 9)", "price_hi"
    )
    assert sorted(bounds_df.collect()) == [
        ("costly", "infeasible", 104.5, 102),
        ("single", "infeasible", None, None),
        ("uncosted", "infeasible", None, None),
        ("wide", "ok", 88, 130),
    ]


def test_computes_profit_at_new_and_original_price(frame, priced):
    offsets_df = frame("subgroup string, offset double", ("A", 20.0), ("A", -500.0))
    clamped, raised = (
        make_constant_predictor(1200)(
            priced(("A", 100.0, 60.0)), offsets_df, pricing.with_profit
        )
        .orderBy("offset")
        .collect()
    )
    assert (raised.price, raised.units, raised.profit, raised.profit_same_price) == (
        120,
        10,
        600,
        480,
    )
    assert clamped.price == pricing.MIN_PRICE


def test_ties_prefer_current_price_only_when_within_bounds(priced):
    df = priced(
        ("usual", 90.0, 50.0),
        ("usual", 110.0, 50.0),
        ("cheap", 90.0, 95.0),
        ("cheap", 110.0, 95.0),
    )
    bounds_df = pricing.price_bounds(df, ["subgroup"])
    settings = PricingSettings(reprice=False)
    optima_df = pricing.find_optimal_prices(
        df, bounds_df, ["subgroup"], make_constant_predictor(1000), settings
    )
    assert dict(
        optima_df.select("subgroup", "optimal_residual").collect()
    ) == pytest.approx({"usual": 0, "cheap": 4.5})


def test_ranks_by_uplift_amount_and_excludes_implausible_gains(frame):
    profits = [
        ("b", 100, 150),
        ("a", 900, 950),
        ("loss", -50, -25),
        ("zero", 0, 99),
        ("wild", 1, 99),
        ("last", 1, 2),
    ]
    optima_df = pricing.with_uplift(
        frame("subgroup string, current_profit double, max_profit double", *profits)
    )
    ranked_df = pricing.rank_top_uplift(optima_df, ["subgroup"], top=3).select(
        "top_rank", "subgroup"
    )
    assert ranked_df.collect() == [(1, "a"), (2, "b"), (3, "loss")]


def filter_to_holdout(table):
    pdf = table.to_pandas().dropna(subset=["subgroup", "sale_date"])
    return pdf[pdf.sale_date.between(HOLDOUT.first, HOLDOUT.last)].copy()


def test_optimal_price_for_elastic_demand_matches_closed_form(priced, frame):
    elasticities = {"elastic": -3.0, "inelastic": -0.5, "unknown": None}
    sales = [
        (name, price, 60.0)
        for name in elasticities
        for price in (85.0, 100.0, 100.0, 115.0)
    ]
    df = priced(*sales).selectExpr("*", "2D AS quantity")
    settings = PricingSettings(steps=51, deviations=9)
    scorer = build_elasticity_scorer(
        frame("subgroup string, elasticity double", *elasticities.items()), ["subgroup"]
    )
    bounds_df = pricing.price_bounds(df, ["subgroup"], settings)
    optima = {
        row.subgroup: row
        for row in pricing.find_optimal_prices(
            df, bounds_df, ["subgroup"], scorer, settings
        ).collect()
    }
    # The optimal price is cost * e / (1 + e) for elasticity e; with no interior maximum it is the upper bound.
    optimal_prices = {name: 100 + row.optimal_residual for name, row in optima.items()}
    assert optimal_prices == pytest.approx({"elastic": 90, "inelastic": 130})
    assert optima["elastic"].max_profit == pytest.approx(
        sum(30 * 2 * (90 / old_price) ** -3 for old_price in (85, 100, 100, 115))
    )
