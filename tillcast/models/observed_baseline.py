"""The linear baseline without zero filling, where the design is unbalanced and group means are no longer the solution.

The highest-cardinality factor, usually the store, is absorbed: its effects are the per-level means of the residuals
after subtracting the other effects. Spark aggregates the cells into moment matrices of the other factors' indicators.
Their size is independent of the number of cells and stores, and the resulting system is solved exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.baseline import INTERCEPT, LinearBaseline, stacked
from tillcast.operators.grids import KeyDomain
from tillcast.sources.literals import create_small_df
from tillcast.sources.workspace import materialize

# Limit on the number of unabsorbed levels, since the moment matrices grow quadratically with it.
MAX_LEVELS = 5000
# An eigenvalue this small, relative to the number of cells, is rounding error from a collinear indicator.
RANK_TOLERANCE = 1e-12


def _compute_moments(
    cells: DataFrame,
    levels: DataFrame,
    num_levels: int,
    absorbed_factor: str,
    other_factors: Sequence[str],
) -> np.ndarray:
    """Sum the outer products of (indicators, revenue, 1), both within absorbed levels and over those levels' means."""
    for factor in other_factors:
        level_indices_df = levels.filter(f"factor = '{factor}'").selectExpr(
            f"level AS {factor}_level", f"place AS {factor}_no"
        )
        cells = cells.join(
            level_indices_df, F.expr(f"string({factor}) = {factor}_level")
        )
    nonzero_entries = [
        *((f"{factor}_no", "1D") for factor in other_factors),
        (num_levels, "total_sales"),
        (num_levels + 1, "1D"),
    ]
    entries_sql = ", ".join(
        f"named_struct('place', {index}, 'value', {value})"
        for index, value in nonzero_entries
    )
    vectors_df = cells.selectExpr(absorbed_factor, f"array({entries_sql}) AS entries")
    sums_df = (
        vectors_df.selectExpr(absorbed_factor, "inline(entries)")
        .groupBy(absorbed_factor, "place")
        .agg(F.sum("value").alias("value"))
    )
    group_vectors_df = sums_df.groupBy(absorbed_factor).agg(
        F.expr("collect_list(struct(place, value)) AS entries"),
        F.expr("max_by(value, place) AS cells"),
    )
    outer_products_df = (
        vectors_df.selectExpr("entries", "1D AS within", "0D AS among")
        .union(
            group_vectors_df.selectExpr("entries", "-1 / cells", "1 / (cells * cells)")
        )
        .selectExpr("*", "explode(entries) AS a")
        .selectExpr("a", "within", "among", "explode(entries) AS b")
        .groupBy(F.expr("a.place AS down"), F.expr("b.place AS across"))
        .agg(
            *(
                F.expr(f"sum({weight} * a.value * b.value)")
                for weight in ("within", "among")
            )
        )
    )
    row_indices, col_indices, *values = (
        column.to_numpy() for column in outer_products_df.toArrow().columns
    )
    moments = np.zeros((2, num_levels + 2, num_levels + 2))
    moments[:, row_indices, col_indices] = values
    return moments


def _solve(
    within: np.ndarray, between: np.ndarray, cell_count: int
) -> tuple[float, np.ndarray]:
    """Return the intercept and the unabsorbed effects of the minimum-norm least-squares solution."""
    eigenvalues, eigenvectors = np.linalg.eigh(within[:-2, :-2])
    is_nonzero = eigenvalues > RANK_TOLERANCE * cell_count
    effects = eigenvectors[:, is_nonzero] @ (
        eigenvectors[:, is_nonzero].T @ within[:-2, -2] / eigenvalues[is_nonzero]
    )
    # Moving within the null space changes no fitted value, only how it is split with the absorbed effects.
    null_basis = eigenvectors[:, ~is_nonzero]
    means = between[-1] / max(between[-1, -1], 1)
    scatter = between - np.outer(means, between[-1])
    norm_matrix = scatter[:-2, :-2] + np.eye(len(effects))
    effects += null_basis @ np.linalg.solve(
        null_basis.T @ norm_matrix @ null_basis,
        null_basis.T @ (scatter[:-2, -2] - norm_matrix @ effects),
    )
    return float(means[-2] - means[:-2] @ effects), effects


def fit_observed_baseline(cells: DataFrame, keys: Sequence[str]) -> LinearBaseline:
    """Fit least squares on only the given cells (``weekday``, non-null ``keys`` and ``total_sales``).

    The fitted values are unique, but the effects are not. The minimum-norm effects are chosen, excluding the intercept
    from the norm, so 0 is the natural effect for a level not seen in training.
    """
    spark = cells.sparkSession
    domain = KeyDomain.of(cells, ["weekday", *keys])
    absorbed_factor, *other_factors = sorted(
        domain.keys, key=domain.sizes.get, reverse=True
    )
    if sum(domain.sizes[factor] for factor in other_factors) > MAX_LEVELS:
        raise ValueError(
            f"besides {absorbed_factor}, the baseline's keys may have at most {MAX_LEVELS} levels together"
        )
    unpivoted_df = cells.selectExpr(
        stacked(
            [f"'{factor}', string({factor})" for factor in other_factors],
            "factor, level",
        )
    )
    level_counts = sorted(
        unpivoted_df.groupBy("factor", "level")
        .agg(F.expr("count(*) AS cells"))
        .collect()
    )
    levels = [
        level.asDict() | {"place": index} for index, level in enumerate(level_counts)
    ]

    levels_df = create_small_df(spark, levels, "factor string, level string, place int")
    cell_count = sum(level["cells"] for level in levels) // len(other_factors)
    intercept, coefficients = _solve(
        *_compute_moments(
            cells, levels_df, len(levels), absorbed_factor, other_factors
        ),
        cell_count,
    )
    records = [
        level | {"effect": float(effect)} for level, effect in zip(levels, coefficients)
    ]
    records.append(
        {
            "factor": INTERCEPT,
            "level": "all",
            "cells": cell_count,
            "effect": intercept if levels else None,
        }
    )
    effects_df = create_small_df(
        spark, records, "factor string, level string, cells bigint, effect double"
    )
    partial_baseline = LinearBaseline(other_factors, effects_df)

    for factor in other_factors:
        cells = cells.join(
            partial_baseline.effects_of(factor),
            F.expr(f"string({factor}) = {factor}_level"),
        )
    residual = (
        F.expr(
            " - ".join(
                ["total_sales", *(f"{factor}_effect" for factor in other_factors)]
            )
        )
        - intercept
    )
    grouped = cells.groupBy(
        F.lit(absorbed_factor).alias("factor"),
        F.expr(f"string({absorbed_factor}) AS level"),
    )
    absorbed_effects_df = grouped.agg(
        F.expr("count(*) AS cells"), F.avg(residual).alias("effect")
    )
    return LinearBaseline(
        keys, materialize(effects_df.union(absorbed_effects_df), "effects")
    )
