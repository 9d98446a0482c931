"""Grid search for the profit-maximizing price.

The decision variable is one *offset* per segment: the difference between its price and the seasonal curve,
shared by all stores and days. Tree model predictions are piecewise constant in the offset, so a local search
can stall on a plateau. The whole allowed range is therefore evaluated in a single pass.

The ``priced_df`` input must contain ``price``, ``costos``, the segment's curve parameter columns,
``days_from_origin``, ``curve_price`` and ``residuos_precio``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.aggregates import totals
from tillcast.functions.prices import CURVE_PARAMETERS, clip_lower, seasonal_curve
from tillcast.operators.filters import filter_not_null
from tillcast.settings import PricingSettings
from tillcast.sources.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]
# Takes input rows, per-segment candidates (``step`` and ``offset``) and a final transform. Joins the rows to their
# candidates, adds the predicted ``revenue`` and applies the transform, possibly in batches of complete segments.
RevenueScorer = Callable[[DataFrame, DataFrame, Transform], DataFrame]

MIN_PRICE = 0.01
# An uplift percentage outside this range indicates a faulty model rather than a real opportunity.
PLAUSIBLE_UPLIFT_PCT = (-100, 1000)
BOUND_COLUMNS = ["curve_price", "price_lo", "price_hi"]
OPTIMUM_COLUMNS = [
    "optimal_residual",
    "max_profit",
    "current_profit",
    "uplift",
    "uplift_pct",
]
SCENARIO_OFFSETS = {
    "low": "price_lo - curve_price",
    "current": "residual_mean",
    "high": "price_hi - curve_price",
}


def price_bounds(
    priced_df: DataFrame,
    segment_cols: Sequence[str],
    settings: PricingSettings = PricingSettings(),
) -> DataFrame:
    """Compute each segment's price bounds by intersecting its historical variation with the commercial limits.

    ``curve_price`` is the curve evaluated at the segment's mean day. ``status`` is ``no_curve``, ``infeasible``
    (a single row, no cost, or conflicting limits) or ``ok``.
    """
    stats_df = priced_df.groupBy(*segment_cols, *CURVE_PARAMETERS).agg(
        F.expr("count(*) AS row_count"),
        F.expr("IF(amplitude IS NULL, NULL, avg(price)) AS mean_price"),
        F.expr("IF(amplitude IS NULL, NULL, avg(costos)) AS mean_cost"),
        F.expr("avg(price - curve_price) AS residual_mean"),
        F.expr(f"{settings.deviations}D * stddev_samp(price - curve_price) AS reach"),
        F.expr("avg(days_from_origin) AS mean_day"),
    )
    center = "curve_price + residual_mean"
    lower = f"greatest({center} - reach, {settings.min_markup}D * mean_cost, {settings.min_change}D * mean_price)"
    upper = f"least({center} + reach, {settings.max_change}D * mean_price)"
    has_bounds = "reach IS NOT NULL AND mean_cost IS NOT NULL"
    status = "CASE WHEN amplitude IS NULL THEN 'no_curve' WHEN price_lo <= price_hi THEN 'ok' ELSE 'infeasible' END"
    return (
        filter_not_null(stats_df, segment_cols)
        .withColumn("curve_price", seasonal_curve("mean_day"))
        .selectExpr(
            "*",
            f"IF({has_bounds}, {lower}, NULL) AS price_lo",
            f"IF({has_bounds}, {upper}, NULL) AS price_hi",
        )
        .selectExpr(
            *segment_cols,
            f"{status} AS status",
            *[
                "row_count",
                "mean_price",
                "mean_cost",
                "curve_price",
                "residual_mean",
                "price_lo",
                "price_hi",
            ],
        )
    )


def _grid_price_sql(step_col: str, num_steps: int) -> str:
    """Return SQL for the price at one step of an evenly spaced grid that includes both bounds."""
    return f"least(price_hi, price_lo + (price_hi - price_lo) * {step_col} / {num_steps - 1})"


def _grid_offsets_sql(num_steps: int) -> str:
    return f"transform(sequence(0, {num_steps - 1}), step -> {_grid_price_sql('step', num_steps)} - curve_price)"


def _build_candidates(
    bounds_df: DataFrame, segment_cols: Sequence[str], offsets_sql: str
) -> DataFrame:
    """Explode the offsets into one row per feasible segment and ``step``.

    The result is materialized so that the planner has an accurate size estimate for joins.
    """
    feasible_df = bounds_df.filter("status = 'ok'")
    return materialize(
        feasible_df.selectExpr(
            *segment_cols, f"posexplode({offsets_sql}) AS (step, offset)"
        ),
        "candidates",
    )


def with_profit(scored: DataFrame) -> DataFrame:
    """Add the adjusted price, units and profit to priced rows that have an ``offset`` and predicted ``revenue``.

    The model predicts revenue, so units are revenue divided by the adjusted price. ``profit_same_price`` derives
    units from the row's original price instead.
    """
    price_exprs = {
        "same_price": clip_lower("price", MIN_PRICE),
        "price": clip_lower("curve_price + offset", MIN_PRICE),
    }
    return scored.withColumns(price_exprs).selectExpr(
        "* EXCEPT (same_price)",
        "revenue / price AS units",
        "revenue - costos * (revenue / price) AS profit",
        "revenue - costos * (revenue / same_price) AS profit_same_price",
    )


def score_scenarios(
    priced_df: DataFrame,
    bounds_df: DataFrame,
    segment_cols: Sequence[str],
    scorer: RevenueScorer,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Score each row of a feasible segment in the ``low``, ``current`` and ``high`` scenarios, keeping ``keep_cols``."""
    scenario = F.get(F.lit(list(SCENARIO_OFFSETS)), "step").alias("scenario")
    output_cols = [
        *keep_cols,
        scenario,
        "price",
        "costos",
        "revenue",
        "units",
        "profit",
    ]
    candidates_df = _build_candidates(
        bounds_df, segment_cols, f"array({', '.join(SCENARIO_OFFSETS.values())})"
    )
    return scorer(
        priced_df,
        candidates_df,
        lambda scored_df: with_profit(scored_df).select(*output_cols),
    )


def _aggregate_by_step(
    priced_df: DataFrame,
    bounds_df: DataFrame,
    segment_cols: Sequence[str],
    scorer: RevenueScorer,
    offsets_sql: str,
) -> DataFrame:
    """Sum revenue, cost and profit by feasible segment, ``step`` and ``offset``, and join the segment's bounds."""
    agg_exprs = [
        *totals("revenue", "profit", "profit_same_price"),
        F.expr("sum(costos * units) AS cost"),
    ]

    def aggregate_totals(scored_df: DataFrame) -> DataFrame:
        return (
            with_profit(scored_df)
            .groupBy(*segment_cols, "step", "offset")
            .agg(*agg_exprs)
        )

    return scorer(
        priced_df,
        _build_candidates(bounds_df, segment_cols, offsets_sql),
        aggregate_totals,
    ).join(bounds_df, list(segment_cols))


def compute_scenario_profit(
    priced_df: DataFrame,
    bounds_df: DataFrame,
    segment_cols: Sequence[str],
    scorer: RevenueScorer,
    settings: PricingSettings = PricingSettings(),
) -> DataFrame:
    """Compute total revenue, cost and profit at every step of each feasible segment's price grid."""
    return (
        _aggregate_by_step(
            priced_df,
            bounds_df,
            segment_cols,
            scorer,
            _grid_offsets_sql(settings.steps),
        )
        .withColumn("price_level", F.expr(_grid_price_sql("step", settings.steps)))
        .select(
            *segment_cols,
            "step",
            "price_level",
            "revenue",
            "cost",
            "profit",
            "profit_same_price",
        )
    )


def find_optimal_prices(
    priced_df: DataFrame,
    bounds_df: DataFrame,
    segment_cols: Sequence[str],
    scorer: RevenueScorer,
    settings: PricingSettings = PricingSettings(),
) -> DataFrame:
    """Find each feasible segment's profit-maximizing offset and its uplift over the current offset.

    The current offset is scored as an extra step, but is only eligible if it is within the bounds. Ties are
    broken by the smallest price change.
    """
    offsets_sql = f"array_append({_grid_offsets_sql(settings.steps)}, residual_mean)"
    profit_col = "profit" if settings.reprice else "profit_same_price"
    is_current = f"step = {settings.steps}"
    is_eligible = (
        f"NOT {is_current} OR curve_price + residual_mean BETWEEN price_lo AND price_hi"
    )
    sort_key = f"struct({profit_col}, -abs(offset - residual_mean), -offset)"
    optima_df = (
        _aggregate_by_step(priced_df, bounds_df, segment_cols, scorer, offsets_sql)
        .groupBy(*segment_cols, *BOUND_COLUMNS)
        .agg(
            F.expr(
                f"max_by(offset, {sort_key}) FILTER (WHERE {is_eligible}) AS optimal_residual"
            ),
            F.expr(f"max({profit_col}) FILTER (WHERE {is_eligible}) AS max_profit"),
            F.expr(f"max({profit_col}) FILTER (WHERE {is_current}) AS current_profit"),
        )
    )
    return with_uplift(optima_df)


def with_uplift(optima_df: DataFrame) -> DataFrame:
    """Add the absolute and percentage uplift of ``max_profit`` over ``current_profit``."""
    return optima_df.selectExpr(
        "*",
        "max_profit - current_profit AS uplift",
        "try_divide(100 * (max_profit - current_profit), abs(current_profit)) AS uplift_pct",
    )


def rank_top_uplift(
    optima_df: DataFrame, segment_cols: Sequence[str], top: int = PricingSettings.top
) -> DataFrame:
    """Return the ``top`` segments by uplift amount with a 1-based ``top_rank``, excluding implausible uplifts."""
    plausible_df = optima_df.filter(F.col("uplift_pct").between(*PLAUSIBLE_UPLIFT_PCT))
    top_df = plausible_df.orderBy(F.desc("uplift"), *segment_cols).limit(top)
    sorted_rows_sql = f"sort_array(collect_list(struct(-uplift, {', '.join(segment_cols)}, struct(*) AS row))) AS ordered"
    return (
        top_df.selectExpr(sorted_rows_sql)
        .selectExpr("posexplode(ordered)")
        .selectExpr("col.row.*", "pos + 1 AS top_rank")
    )


def compute_realised_profit(
    daily_panel: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute actual revenue and profit per segment. Profit only covers store-days with a known cost."""
    return (
        filter_not_null(daily_panel, segment_cols)
        .groupBy(*segment_cols)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(costos) AS costed_rows"),
            *totals("total_sales"),
            F.expr("coalesce(sum(total_sales - costos * quantity), 0D) AS profit"),
        )
    )
