"""Fit a seasonal price curve per segment and compute price residuals against it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.functions.prices import CURVE_PARAMETERS, clip_lower, seasonal_curve
from tillcast.models import sinusoid
from tillcast.sources.literals import build_keyed_schema

# Pickle the fitting code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sinusoid)

MIN_CURVE_DAYS = len(CURVE_PARAMETERS)
CURVE_SCHEMA = "origin date, day_count bigint, status string, " + ", ".join(
    f"{name} double" for name in [*CURVE_PARAMETERS, "r_squared"]
)


def compute_daily_prices(
    daily_totals_df: DataFrame, segment: Sequence[str]
) -> DataFrame:
    """Compute the mean ``price`` per segment and day from ``imputation.compute_daily_totals``, dropping unpriced days."""
    prices_df = daily_totals_df.selectExpr(
        *segment, "sale_date", "try_divide(price_sum, price_count) AS price"
    )
    return prices_df.where("sale_date IS NOT NULL AND price IS NOT NULL")


def fit_price_curves(daily_totals_df: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Fit a curve to each segment's daily mean prices from ``imputation.compute_daily_totals``, weighting days equally.

    The input is already aggregated to one row per calendar day, so groups stay small regardless of sales
    volume. ``origin`` is the segment's first day with a price. With fewer days than parameters, ``status`` is
    ``failed`` and the parameters are null.
    """
    # The data is small but expensive to fit, so set the partition count explicitly to prevent size-based coalescing.
    prices_df = compute_daily_prices(daily_totals_df, segment).repartition(
        daily_totals_df.sparkSession.sparkContext.defaultParallelism, *segment
    )
    schema = build_keyed_schema(prices_df, segment, CURVE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_segment(key: tuple[pa.Scalar, ...], series: pa.Table) -> pa.Table:
        series = series.sort_by("sale_date")
        dates = series["sale_date"].to_numpy()
        prices = series["price"].to_numpy()
        curve = {name: value.as_py() for name, value in zip(segment, key)}
        curve |= {
            "origin": series["sale_date"][0].as_py(),
            "day_count": len(series),
            "status": "failed",
        }
        if len(series) >= MIN_CURVE_DAYS and np.isfinite(np.abs(prices).sum()):
            curve |= sinusoid.fit_sinusoid(
                (dates - dates[0]) / np.timedelta64(1, "D"), prices
            ) | {"status": "ok"}
        return pa.Table.from_pylist([curve], arrow_schema)

    return prices_df.groupBy(*segment).applyInArrow(fit_segment, schema)


def with_curve(rows: DataFrame, curves: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Add the segment's curve parameters, ``days_from_origin`` and the unclipped ``curve_price`` to each row.

    Days are counted from the curve's origin. The derived columns are null if the row has no date or no fitted curve.
    """
    fitted_curves_df = curves.where("status = 'ok'").select(
        *segment, "origin", *CURVE_PARAMETERS
    )
    return (
        rows.join(fitted_curves_df, list(segment), "left")
        .withColumn("days_from_origin", F.expr("datediff(sale_date, origin)"))
        .withColumn("curve_price", seasonal_curve("days_from_origin"))
        .drop("origin")
    )


def forecast_price(
    rows: DataFrame, curves: DataFrame, segment: Sequence[str]
) -> DataFrame:
    """Set ``price`` to the curve's value on the row's date, clipped at 0."""
    return with_curve(rows, curves, segment).withColumn(
        "price", clip_lower("curve_price")
    )


def with_residual(rows: DataFrame) -> DataFrame:
    """Add ``residuos_precio`` to the output of :func:`with_curve`: price minus curve price, or 0 without a curve."""
    return rows.withColumn(
        "residuos_precio", F.expr("IF(curve_price IS NULL, 0D, price - curve_price)")
    )
