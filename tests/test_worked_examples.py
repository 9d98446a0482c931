"""Check reports on small synthetic datasets against hand-computed results."""

import math
from datetime import date

import pytest

from tillcast.models.elasticity import price_elasticity
from tillcast.operators.pricing import compute_realised_profit
from tillcast.operators.quality import find_closed_store_activity, compute_join_coverage
from tillcast.plans.backtest import score_submission

DAY = date(2024, 1, 1)


def test_join_coverage(frame):
    rows = [
        ("full", "twice", 10.0),
        ("bare", "ungrouped", 1.0),
        ("unknown", "unknown", 100.0),
    ]
    transactions = frame(
        "store_id string, sku string, total_sales double", *rows
    ).selectExpr("*", "'A' AS subgroup")
    stores = frame(
        "store_id string, store_cluster string, loyalty_count long",
        ("full", "C", 1),
        ("bare", None, None),
    )
    product_master = frame(
        "sku string, subgroup string", ("twice", "A"), ("ungrouped", "A")
    )
    report = compute_join_coverage(
        transactions,
        stores,
        product_master,
        frame("sku string", ("twice",), ("twice",)),
    )
    assert report.collect() == [("A", 3, 1, 1, 1, 1, 1, 4, 111, 121)]


def test_closed_store_activity(frame):
    stores = frame(
        "store_id string, opendate string, closedate string",
        ("S", "2021-02-01", "31/12/2021"),
    )
    daily_sales = {
        "2021-01-31": 1.0,
        "2021-02-01": 10.0,
        "2021-12-31": 20.0,
        "2022-01-01": 2.0,
        "2022-01-02": None,
    }
    sales = frame(
        "store_id string, sale_date string, total_sales double",
        *(("S", *item) for item in daily_sales.items())
    )
    requests = frame(
        "store_subgroup_date_id string",
        ("S_A_2024-01-01",),
        ("S_A_2021-06-01",),
        ("T_A_2024-01-01",),
    )
    report = find_closed_store_activity(sales, requests, stores)
    assert report.collect() == [("S", date(2021, 2, 1), date(2021, 12, 31), 1, 2, 3, 1)]


def test_realised_profit(frame):
    store_days = [
        ("A", 100.0, 6.0, 10.0),
        ("A", -10.0, 6.0, -1.0),
        ("A", 50.0, None, 5.0),
        (None, 1.0, 1.0, 1.0),
    ]
    panel = frame(
        "subgroup string, total_sales double, costos double, quantity double",
        *store_days
    )
    assert compute_realised_profit(panel, ["subgroup"]).collect() == [
        ("A", 3, 2, 140, 36)
    ]


def test_elasticity_is_within_store_slope(frame):
    # Both stores have a log-log slope of -2, with residuals of -0.1, 0.2 and -0.1. The higher-priced store sells more.
    points = [(-1, -0.1), (0, 0.2), (1, -0.1)]
    log_rows = [
        ("A", store, level + x, 9 * level - 2 * x + e)
        for level, store in enumerate("ST")
        for x, e in points
    ]
    log_rows += [("B", "S", 0, 0), ("B", "S", 1, 1), ("no curve", "S", 0, 0)]
    rows = [
        (subgroup, store, DAY, 10 * math.exp(x), math.exp(y))
        for subgroup, store, x, y in log_rows
    ]
    schema = "subgroup string, store_id string, sale_date date, price double, quantity double"
    flat_curve = [
        "0D AS amplitude",
        "1D AS frequency",
        "0D AS phase",
        "10D AS level",
        "0D AS slope",
        "'ok' AS status",
    ]
    curves = frame("subgroup string, origin date", ("A", DAY), ("B", DAY)).selectExpr(
        "*", *flat_curve
    )
    fit_a, fit_b = sorted(
        price_elasticity(frame(schema, *rows), curves, ["subgroup"]).collect()
    )
    assert fit_a[:3] == ("A", 6, 2) and fit_a[3:] == pytest.approx(
        (-2, math.sqrt(0.12 / (3 * 4)))
    )
    assert fit_b == ("B", 2, 1, None, None)


def test_submission_scores(frame, tmp_path):
    csv_lines = [
        "S_A_2024-01-01,7",
        "S_A_2024-01-02,4",
        "S_A_never,1",
        "S_B_2024-01-01,",
        ",",
    ]
    (tmp_path / "submission.csv").write_text(
        "\n".join(["STORE_SUBGROUP_DATE_ID,TOTAL_SALES", *csv_lines])
    )
    rows = [
        ("S", "A", DAY, 12.0),
        ("S", "A", DAY, -2.0),
        ("S", "B", DAY, 5.0),
        ("T", "A", DAY, 99.0),
    ]
    sales = frame(
        "store_id string, subgroup string, sale_date date, total_sales double", *rows
    )
    scores = score_submission(sales, str(tmp_path / "submission.csv")).orderBy(
        "scope", "subgroup"
    )
    assert scores.collect() == [
        ("all", None, 5, 2, 10, 11, math.sqrt(12.5), 0.5),
        ("subgroup", None, 1, 0, None, None, None, None),
        ("subgroup", "A", 3, 2, 10, 11, math.sqrt(12.5), 0.5),
        ("subgroup", "B", 1, 0, None, None, None, None),
    ]
