"""Margins, price ratios and the seasonal price curve. Division by zero returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURVE_PARAMETERS = ["amplitude", "frequency", "phase", "level", "slope"]


def price_margins() -> dict[str, Column]:
    """Compute differences and ratios between a sale line's price and its product's list price and cost."""
    return {
        "price_diff": F.expr("price - base_price"),
        "price_ratio": F.expr("try_divide(price, base_price)"),
        "profit_diff": F.expr("price - costos"),
        "profit_ratio": F.expr("try_divide(price, costos)"),
    }


def average_ratios(price_col: str = "price") -> dict[str, Column]:
    """Divide the mean price by the mean list price and the mean cost. These are ratios of means, not means of ratios."""
    return {
        "avg_price_ratio": F.expr(f"try_divide({price_col}, base_price)"),
        "avg_profit_ratio": F.expr(f"try_divide({price_col}, costos)"),
    }


def seasonal_curve(day_offset: str) -> Column:
    """Evaluate the curve defined by the ``CURVE_PARAMETERS`` columns at ``day_offset`` days after its origin."""
    return F.expr(
        f"amplitude * sin(frequency * ({day_offset}) + phase) + level + slope * ({day_offset})"
    )


def clip_lower(value: str, lower_bound: float = 0.0) -> Column:
    """Clip a value to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.expr(
        f"CASE WHEN {value} < {lower_bound}D THEN {lower_bound}D ELSE {value} END"
    )
