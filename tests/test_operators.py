from datetime import date
from itertools import product

import numpy as np
import pytest

from tests.spark_tools import override_conf
from tillcast.operators import imputation, outliers, panels, quality
from tillcast.operators.grids import KeyDomain
from tillcast.operators.ranking import compute_nearest_quantiles
from tillcast.plans.tables import RetailTables
from tillcast.queries import outliers as outlier_reports
from tillcast.queries import panels as panel_reports
from tillcast.sources.schemas import SchemaError

QUANTILES = {"least": 0.0, "q1": 0.25, "q3": 0.75, "most": 1.0}


@pytest.mark.parametrize(
    "task_values", [10**6, 50, 0], ids=["all small", "some hot", "all hot"]
)
def test_quantiles_are_exact_regardless_of_group_partitioning(
    spark, frame, task_values
):
    rng = np.random.default_rng(1)
    groups = {f"size {size}": rng.normal(size=size) for size in range(1, 10)}
    groups |= {
        "hot": rng.normal(size=3000),
        "tied": rng.integers(-3, 4, 2001) * 1.0,
        "flat": np.zeros(99),
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = frame(
            "key string, amount double",
            *rows,
            (None, 1.0),
            ("hot", None),
            ("valueless", None),
        )
        actual = compute_nearest_quantiles(
            df, ["key"], "amount", QUANTILES, task_values
        ).collect()
    assert sorted(actual) == sorted(
        (
            key,
            len(values),
            *(
                sorted(values)[int((len(values) - 1) * q + 0.5)]
                for q in QUANTILES.values()
            ),
        )
        for key, values in groups.items()
    )


def test_value_equal_to_iqr_fence_is_not_an_outlier(frame):
    sales = [
        (store, float(amount))
        for store, max_amount in (("on", 7), ("over", 8))
        for amount in (1, 2, 3, 4, max_amount)
    ]
    inliers_df = outliers.remove_iqr_outliers(
        frame("store_id string, total_sales double", *sales, (None, 3.0), ("on", None))
    )
    assert sorted(inliers_df.collect()) == sorted(sales[:-1])


def test_screening_computes_iqr_fences_before_excluding_incomplete_rows(frame):
    rows = [
        ("S", 10.0, 1.0),
        ("S", 11.0, None),
        ("S", 12.0, float("nan")),
        ("S", 13.0, 1.0),
        ("S", 99.0, None),
    ]
    panel_df = frame(
        "store_id string, total_sales double, price double", *rows, (None, 14.0, 1.0)
    )
    screened_df = outliers.screen_panel(
        panel_df.selectExpr("'A' AS subgroup", "*")
    ).orderBy("total_sales")
    verdicts = [row.verdict for row in screened_df.collect()]
    assert verdicts == [
        "kept",
        "incomplete",
        "incomplete",
        "kept",
        "outlier",
        "outlier",
    ]


def test_aggregates_lines_at_quantity_and_daily_grain(frame):
    lines_df = frame(
        "quantity double, total_sales double", (1.0, 10.0), (1.0, 12.0), (2.0, 20.0)
    ).selectExpr(
        "*",
        *(f"'x' AS {key}" for key in panels.DAILY_KEY),
        *(f"1D AS {price}" for price in panels.UNIT_PRICE_COLUMNS),
    )
    for grain, expected in {"quantity": [(1, 22), (2, 20)], "daily": [(4, 42)]}.items():
        assert (
            sorted(
                panels.aggregate_lines(lines_df, grain)
                .select("quantity", "total_sales")
                .collect()
            )
            == expected
        )


def test_imputation_falls_back_to_overall_mean_clips_at_zero_and_skips_missing_history(
    frame,
):
    monday = date(2023, 5, 1)
    tuesday = date(2023, 5, 2)
    history_df = frame(
        "subgroup string, sale_date date, price double",
        *[
            ("A", monday, 10.0),
            ("A", monday, 20.0),
            ("A", tuesday, 60.0),
            ("B", None, -4.0),
        ],
    )
    means = imputation.compute_covariate_means(
        imputation.compute_daily_totals(history_df, ["subgroup"]), ["subgroup"]
    )
    requests = [
        ("A", date(2024, 1, 1)),
        ("A", date(2024, 1, 3)),
        ("A", None),
        ("B", monday),
        ("C", monday),
    ]
    imputed_df = imputation.impute_covariates(
        frame("subgroup string, sale_date date", *requests), means, ["subgroup"]
    )
    prices = {(row.subgroup, row.sale_date): row.price for row in imputed_df.collect()}
    assert prices == dict(zip(requests, [15, 30, 30, 0, None]))
    assert "quantity" not in imputed_df.columns


def test_tiled_grid_contains_each_key_combination_once(frame):
    df = frame(
        "a int, b string, c int",
        *((n, f"b{n % 5}", n % 2) for n in range(7)),
        (None, None, None),
    )
    grid_df = KeyDomain.of(df, ["a", "b", "c"]).combinations(tile_side=2)
    assert sorted(grid_df.collect()) == list(
        product(range(7), [f"b{n}" for n in range(5)], range(2))
    )


def test_quality_checks_raise_descriptive_error_on_schema_mismatch(spark, data_dir):
    tables = RetailTables(spark, data_dir)
    with pytest.raises(SchemaError, match="transactions lacks required columns: price"):
        quality.find_invalid_lines(
            tables["transactions"].drop("price"),
            tables["stores"],
            tables["product_master"],
        )
    wide_df = tables.wide()
    with pytest.raises(SchemaError, match="type of: year"):
        quality.check_feature_parity(
            wide_df.withColumn("year", wide_df.year.cast("string")), tables.stores
        )


def assert_near_rank(values, estimate, quantile):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1


def test_outlier_counts_are_exact_for_approx_fences(reports, defined):
    sales = (
        defined("dated_transactions")
        .to_pandas()
        .dropna(subset=["total_sales"])
        .groupby("store_id")["total_sales"]
    )
    estimates = reports[outlier_reports.approx_store_quartiles].to_pandas()
    assert dict(zip(estimates.store_id, estimates.line_count)) == sales.size().to_dict()
    for row in estimates.itertuples():
        values = sales.get_group(row.store_id)
        assert_near_rank(values, row.q1, 0.25)
        assert_near_rank(values, row.q3, 0.75)
        assert (
            row.outlier_count
            == (~values.between(row.lower_fence - 1e-6, row.upper_fence + 1e-6)).sum()
        )


def test_approx_price_percentiles_are_within_rank_tolerance(reports, defined):
    sales = (
        defined("dated_transactions").to_pandas().dropna(subset=["price", "sale_date"])
    )
    prices = sales.groupby(["sku", sales.sale_date.map(lambda day: day.year)])["price"]
    estimates = reports[outlier_reports.approx_price_distribution].to_pandas()
    assert len(estimates) == prices.ngroups
    for row in estimates.itertuples():
        values = prices.get_group((row.sku, row.year))
        assert (row.line_count, row.min_price, row.max_price) == (
            len(values),
            values.min(),
            values.max(),
        )
        for percentile in (5, 25, 50, 75, 95):
            assert_near_rank(
                values, getattr(row, f"p{percentile:02}"), percentile / 100
            )


def test_approx_panel_sizes_are_close_to_exact_counts(reports, defined):
    sales = (
        defined("dated_transactions")
        .to_pandas()
        .dropna(subset=["store_id", "sale_date"])
        .groupby("subgroup")
    )
    estimates = reports[panel_reports.approx_panel_size].to_pandas()
    assert dict(zip(estimates.subgroup, estimates.line_count)) == sales.size().to_dict()
    for row in estimates.itertuples():
        lines = sales.get_group(row.subgroup)
        exact_counts = [
            len(lines.drop_duplicates(["store_id", "sale_date", "quantity"][:n]))
            for n in (1, 2, 3)
        ]
        assert row.sku_count == pytest.approx(lines.sku.nunique(), rel=0.05)
        assert [row.store_count, row.store_days, row.panel_rows] == pytest.approx(
            exact_counts, rel=0.05
        )
