"""Helpers for comparing results, ignoring row order and floating-point error."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.sources.schemas import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    return connection


def _to_arrow(result: DataFrame | duckdb.DuckDBPyRelation | pa.Table) -> pa.Table:
    if isinstance(result, DataFrame):
        return result.toArrow()
    return result if isinstance(result, pa.Table) else result.to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error cannot reorder rows that differ in those columns."""
    scalar_cols = [
        column for column in table.columns if not pa.types.is_list(column.type)
    ]
    exact_cols = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(pc.add(column, 1e-8), 5)
        for column in scalar_cols
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same columns and rows, ignoring row order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_list(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name}: {len(mismatches)} values differ, such as {mismatches[:3]}"
