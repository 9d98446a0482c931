"""Least-squares effects of multiple factors of arbitrary cardinality, such as stores and products.

The normal equations are sparse: an entry is nonzero only if its two levels co-occur in a cell. They are solved by
conjugate gradients, with the matrix and all vectors stored as DataFrames. Each iteration is one join and one
aggregation, and only three scalars are returned to the driver. The recurrence of Chronopoulos and Gear (1989) allows
these to be computed while the iteration is checkpointed.

Levels are identified by a numeric ID. As long as a vector is small enough to broadcast, the matrix is never shuffled
during an iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.baseline import INTERCEPT, LinearBaseline, factor_levels, stacked
from tillcast.sources.literals import create_small_df
from tillcast.sources.workspace import (
    IterationCheckpointer,
    can_broadcast,
    run_concurrently,
    materialize,
)

TOLERANCE = 1e-6
MAX_ITERATIONS = 500
# Tightens the solver's tolerance, because the recursively updated residual drifts from the true residual.
SAFETY_FACTOR = 0.01
EFFECTS_SCHEMA = (
    "factor string, level string, cells bigint, mean_sales double, effect double"
)

# Applies a join strategy hint to a DataFrame of levels before it is joined to a large table.
JoinHint = Callable[[DataFrame], DataFrame]


class ConvergenceError(ArithmeticError):
    """Raised when the effects do not converge to the requested tolerance."""


def _levels(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the cell count (``cells``) and ``mean_sales`` per ``factor`` and ``level``."""
    unpivoted_df = cells.selectExpr(
        stacked(factor_levels(keys), "factor, level"), "total_sales"
    )
    return unpivoted_df.groupBy("factor", "level").agg(
        F.expr("count(*) AS cells"), F.expr("avg(total_sales) AS mean_sales")
    )


def _count_cooccurrences(
    cells: DataFrame, levels: DataFrame, factors: Sequence[str], hint: JoinHint
) -> DataFrame:
    """Return the nonzero off-diagonal matrix entries: the number of cells ``shared`` by each ordered pair of levels."""
    indexed_df = cells.selectExpr(
        *(f"string({factor}) AS {factor}" for factor in factors)
    )
    for factor in factors:
        level_ids_df = levels.filter(F.col("factor") == factor).selectExpr(
            f"level AS {factor}", "number"
        )
        indexed_df = (
            indexed_df.join(hint(level_ids_df), factor)
            .drop(factor)
            .withColumnRenamed("number", factor)
        )
    pair_columns = ["number, met", "met, number"]
    pairs_df = indexed_df.selectExpr(
        stacked(
            [f"{left}, {right}" for left, right in combinations(factors, 2)],
            pair_columns[0],
        )
    )
    return (
        pairs_df.groupBy(*pairs_df.columns)
        .count()
        .selectExpr(stacked(pair_columns, pair_columns[0]), "count AS shared")
    )


def _with_matrix_vector_product(
    meetings: DataFrame, hint: JoinHint, levels: DataFrame, vector: str
) -> DataFrame:
    """Add the matrix-vector ``product`` to ``levels``: the predictions of ``vector`` summed over each level's cells."""
    grouped = meetings.join(
        hint(levels.selectExpr("number AS met", f"{vector} AS value")), "met"
    ).groupBy("number")
    summed_df = levels.join(
        grouped.agg(F.expr("sum(shared * value) AS others")), "number"
    )
    return summed_df.withColumn("product", F.expr(f"others + cells * ({vector})")).drop(
        "others"
    )


def _solve(
    initial_df: DataFrame,
    with_product: Callable[[DataFrame, str], DataFrame],
    abs_tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve for the effects by conjugate gradients, until each level's mean residual (``gap``) is within tolerance.

    Returns the last iterate if the solver stops before converging.
    """
    metric_exprs = [
        "sum(cells * gap * gap) AS size",
        "sum(gap * product) AS curvature",
        "max(abs(gap)) AS largest",
    ]
    levels = initial_df.withColumns(
        dict.fromkeys(["effect", "direction", "response"], F.lit(0.0))
    )
    prev_squared_norm = alpha = None
    with IterationCheckpointer(initial_df.sparkSession, "effects") as checkpointer:
        for _ in range(max_steps):
            levels, metrics = checkpointer.store_measured(
                with_product(levels, "gap"), *map(F.expr, metric_exprs)
            )
            if not (metrics["largest"] > abs_tolerance and metrics["curvature"] > 0):
                break
            beta = metrics["size"] / prev_squared_norm if prev_squared_norm else 0.0
            alpha = 1 / (
                metrics["curvature"] / metrics["size"] - (beta / alpha if beta else 0)
            )
            prev_squared_norm = metrics["size"]
            direction_updates = {
                "direction": F.col("gap") + beta * F.col("direction"),
                "response": F.col("product") / F.col("cells")
                + beta * F.col("response"),
            }
            solution_updates = {
                "effect": F.col("effect") + alpha * F.col("direction"),
                "gap": F.col("gap") - alpha * F.col("response"),
            }
            levels = levels.withColumns(direction_updates).withColumns(solution_updates)
        return materialize(
            levels.select("number", "factor", "level", "cells", "mean_sales", "effect"),
            "effects",
        )


def fit_joint_effects(
    cells: DataFrame,
    keys: Sequence[str],
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_ITERATIONS,
) -> LinearBaseline:
    """Fit least squares on only the given cells (``weekday``, one or more non-null ``keys``, and ``total_sales``).

    Each factor's effects are centred to average 0 over the cells, so the intercept is the mean revenue. Every level's
    mean prediction must match its ``mean_sales`` to within ``tolerance`` times the root mean square of revenue. Raises
    :class:`ConvergenceError` if this is not achieved in ``max_steps`` iterations. Well-connected levels converge in a
    few dozen iterations; a long chain of stores that each share products only with the next needs about one per link.
    """
    spark = cells.sparkSession
    factors = ["weekday", *keys]
    (count, mean, scale), levels = run_concurrently(
        spark,
        cells.selectExpr(
            "count(*)", "avg(total_sales)", "sqrt(avg(total_sales * total_sales))"
        ).first,
        lambda: materialize(
            _levels(cells, keys).withColumn("number", F.monotonically_increasing_id()),
            "levels",
        ),
    )
    intercept_row = {
        "factor": INTERCEPT,
        "level": "all",
        "cells": count,
        "mean_sales": mean,
        "effect": mean,
    }
    intercept_df = create_small_df(spark, [intercept_row], EFFECTS_SCHEMA)
    if not count:
        return LinearBaseline(keys, intercept_df)

    hint = F.broadcast if can_broadcast(levels) else lambda df: df
    cooccurrences_df = materialize(
        _count_cooccurrences(cells, levels, factors, hint), "meetings"
    )
    with_product = partial(_with_matrix_vector_product, cooccurrences_df, hint)
    initial_df = levels.withColumn("gap", levels.mean_sales - mean)
    solution_df = _solve(
        initial_df, with_product, SAFETY_FACTOR * tolerance * scale, max_steps
    )
    factor_means_df = solution_df.groupBy("factor").agg(
        F.expr("sum(cells * effect) / sum(cells) AS centre")
    )
    # Safe to broadcast: there is only one row per factor.
    centred_df = solution_df.join(F.broadcast(factor_means_df), "factor").withColumn(
        "effect", F.expr("effect - centre")
    )
    effects_df = materialize(centred_df.drop("centre"), "effects")
    max_residual_expr = F.max(F.abs(mean + F.expr("product / cells - mean_sales")))
    max_residual = (
        with_product(effects_df, "effect").select(max_residual_expr).first()[0]
    )
    if not max_residual <= tolerance * scale < float("inf"):
        raise ConvergenceError(
            f"a level's mean is off by {max_residual:.3g}, over the {tolerance * scale:.3g} allowed"
        )
    return LinearBaseline(keys, intercept_df.unionByName(effects_df.drop("number")))
