"""Tests training rows, scaling and the feature matrix against a pandas reference."""

import pyarrow as pa
import pytest

from tests.brute_force import fit_price_curves, with_residuals
from tests.comparison import assert_same_rows
from tillcast.models import encoding
from tillcast.models.encoding import RESIDUAL_COLUMN, SCALED_COLUMNS
from tillcast.models.training_data import filter_valid_segments
from tillcast.queries import features


@pytest.fixture(scope="module")
def curves(reports, defined):
    reports.start(
        features.training_set, features.standardize_features, features.assemble_features
    )
    return fit_price_curves(defined("sale_lines").to_pandas())


@pytest.fixture(scope="module")
def training(defined, curves):
    return with_residuals(
        defined("screened_panel").to_pandas().query("verdict == 'kept'"), curves
    )


def with_z_scores(rows, training):
    rows = rows[rows.subgroup.isin(training.subgroup)].copy()
    for name in [RESIDUAL_COLUMN, *SCALED_COLUMNS]:
        values = training.groupby("subgroup")[name]
        scale = values.std(ddof=0).where(values.nunique() > 1, 1.0)
        rows[f"z_{name}"] = (
            rows[name] - rows.subgroup.map(values.mean())
        ) / rows.subgroup.map(scale)
    return rows


def assert_matches(actual, expected):
    assert_same_rows(
        actual,
        pa.Table.from_pandas(expected[actual.column_names], preserve_index=False),
        1e-7,
    )


def test_segment_with_missing_residual_is_logged_and_dropped_without_affecting_others(
    frame, caplog
):
    df = frame(
        "subgroup string, residuos_precio double",
        ("Fine", 0.0),
        ("Broken", 0.0),
        ("Broken", float("nan")),
    )
    assert filter_valid_segments(
        df.selectExpr("*", "1D AS total_sales"), ["subgroup"]
    ).collect() == [("Fine", 0, 1)]
    assert "Broken" in caplog.text and "residual is missing" in caplog.text


def test_validation_split_holds_out_20_percent_regardless_of_size_and_row_order(frame):
    sizes = [1, 4, 5, 11, 100, 4000, 9000]
    df = frame("size int", *((size,) for size in sizes)).selectExpr(
        "size", "explode(sequence(1, size)) AS row"
    )

    def collect_validation_rows(input_df):
        hashed_df = input_df.withColumn("draw", encoding.seeded_row_hash(["row"], 42))
        cutoffs_df = encoding.compute_validation_cutoffs(hashed_df, ["size"], 0.2)
        return sorted(
            hashed_df.join(cutoffs_df, "size")
            .where(encoding.held_back())
            .select("size", "row")
            .collect()
        )

    validation_rows = collect_validation_rows(df)
    assert [sum(row[0] == size for row in validation_rows) for size in sizes] == [
        0,
        0,
        1,
        3,
        20,
        800,
        1800,
    ]
    assert validation_rows == collect_validation_rows(df.repartition(7))
