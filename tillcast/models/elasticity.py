"""Price elasticity of demand, estimated from price deviations around the seasonal curve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.prices import clip_lower
from tillcast.models.price_curve import with_curve
from tillcast.operators.filters import filter_not_null
from tillcast.operators.pricing import MIN_PRICE, RevenueScorer, Transform

# Minimum within-store sum of squares of log price needed to estimate a slope.
MIN_PRICE_VARIATION = 1e-6


def price_elasticity(
    store_days_df: DataFrame, curves_df: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Estimate each segment's slope of log ``quantity`` on log ``price`` relative to the curve, with its standard error.

    Store fixed effects keep large stores with their own price level from being mistaken for a price effect, and need
    only each store's sums of squares. Rows without a positive quantity, price and curve price are ignored.
    """
    priced_df = with_curve(
        filter_not_null(store_days_df, ["store_id"]), curves_df, segment_cols
    )
    log_df = priced_df.filter(
        "quantity > 0 AND price > 0 AND curve_price > 0"
    ).selectExpr(
        *segment_cols, "store_id", "ln(price / curve_price) AS x", "ln(quantity) AS y"
    )
    sum_sq_cols = ["sxx", "sxy", "syy"]
    store_stats_df = log_df.groupBy(*segment_cols, "store_id").agg(
        F.expr("count(*) AS rows"),
        *(F.expr(f"regr_{name}(y, x) AS {name}") for name in sum_sq_cols),
    )
    pooled_df = store_stats_df.groupBy(*segment_cols).agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("count(*) AS store_count"),
        *(F.sum(s).alias(s) for s in sum_sq_cols),
    )
    degrees_of_freedom = "(row_count - store_count - 1)"
    is_estimable = f"sxx >= {MIN_PRICE_VARIATION}D AND {degrees_of_freedom} > 0"
    return pooled_df.selectExpr(
        *[*segment_cols, "row_count", "store_count"],
        f"IF({is_estimable}, sxy / sxx, NULL) AS elasticity",
        f"IF({is_estimable}, sqrt(greatest(0D, syy - sxy * sxy / sxx) / ({degrees_of_freedom} * sxx)), NULL) AS std_error",
    )


def build_elasticity_scorer(
    elasticities_df: DataFrame, segment_cols: Sequence[str]
) -> RevenueScorer:
    """Build a revenue scorer that scales ``quantity`` by the price ratio raised to the segment's ``elasticity``.

    Rows with the same price and cost are aggregated before the join with the candidates, so the cost of a search does
    not depend on the number of stores. Segments without an elasticity are dropped.
    """
    estimates_df = filter_not_null(elasticities_df, ["elasticity"]).select(
        *segment_cols, "elasticity"
    )
    candidate_price = clip_lower("curve_price + offset", MIN_PRICE)
    base_price = clip_lower("price", MIN_PRICE)
    revenue = (
        candidate_price
        * F.col("quantity")
        * F.pow(candidate_price / base_price, F.col("elasticity"))
    )

    def score(
        df: DataFrame, candidates_df: DataFrame, finalize: Transform
    ) -> DataFrame:
        demand_df = df.groupBy(*segment_cols, "curve_price", "price", "costos").agg(
            F.expr("sum(quantity) AS quantity")
        )
        return finalize(
            demand_df.join(estimates_df, list(segment_cols))
            .join(candidates_df, list(segment_cols))
            .withColumn("revenue", revenue)
        )

    return score
