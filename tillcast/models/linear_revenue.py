"""An interpretable alternative to the boosted model: a linear regression of revenue on the price residual."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.encoding import CONSTANT_TOLERANCE, LABEL_COLUMN, RESIDUAL_COLUMN
from tillcast.operators.pricing import RevenueScorer, Transform


def fit_linear_revenue(
    training_df: DataFrame, segment_keys: Sequence[str]
) -> DataFrame:
    """Fit a least-squares intercept and slope per segment, skipping segments with constant residuals."""
    coefficients_df = training_df.groupBy(*segment_keys).agg(
        F.expr(
            f"regr_intercept({LABEL_COLUMN}, {RESIDUAL_COLUMN}) AS revenue_at_curve"
        ),
        F.expr(f"regr_slope({LABEL_COLUMN}, {RESIDUAL_COLUMN}) AS revenue_per_offset"),
        F.expr(f"stddev_pop({RESIDUAL_COLUMN}) > {CONSTANT_TOLERANCE}D AS varies"),
    )
    return coefficients_df.filter("varies").drop("varies")


def deduplicate_prices(priced_df: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    """Deduplicate priced rows that are identical to the linear model, recording their count in ``copies``.

    This leaves one row per segment and day, so the cost of a price search is independent of the number of stores.
    """
    return priced_df.groupBy(*segment_keys, "curve_price", "price", "costos").agg(
        F.expr("count(*) AS copies")
    )


def build_linear_scorer(
    coefficients_df: DataFrame, segment_keys: Sequence[str]
) -> RevenueScorer:
    """Build a scorer for the output of :func:`deduplicate_prices`.

    Revenue is the total over all ``copies`` of a row. Segments without fitted coefficients are dropped.
    """

    def score(
        df: DataFrame, candidates_df: DataFrame, postprocess: Transform
    ) -> DataFrame:
        joined_df = df.join(coefficients_df, list(segment_keys)).join(
            candidates_df, list(segment_keys)
        )
        return postprocess(
            joined_df.withColumn(
                "revenue",
                F.expr("copies * (revenue_at_curve + revenue_per_offset * offset)"),
            )
        )

    return score
