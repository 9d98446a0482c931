"""Calendar features shared by the history and request tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.settings import HISTORY_START

# Season labels used in the feature tables (spring, summer, autumn, winter) and their start dates as MMDD.
SEASON_STARTS = {"Primavera": 320, "Verano": 621, "Otoño": 922, "Invierno": 1221}
DEFAULT_SEASON = "Otoño"
# Period of each calendar cycle. Every month is treated as 31 days long.
CYCLE_LENGTHS = {"day": 31, "weekday": 7, "month": 12}
CYCLIC_FEATURES = [
    f"{part}_{trig_fn}" for part in CYCLE_LENGTHS for trig_fn in ("sin", "cos")
]


def iso_weekday(date_col: str = "sale_date") -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.expr(f"weekday({date_col}) + 1")


def season(month_col: str = "month", day_col: str = "day") -> Column:
    """Return the season label for a month and day. The last season wraps around into the next year."""
    seasons_desc = list(SEASON_STARTS.items())[::-1]
    branches = " ".join(
        f"WHEN {month_col} * 100 + {day_col} >= {start} THEN '{name}'"
        for name, start in seasons_desc
    )
    return F.expr(
        f"CASE WHEN {month_col} IS NULL THEN '{DEFAULT_SEASON}' {branches} ELSE '{seasons_desc[0][0]}' END"
    )


def season_code(season_col: str = "estacion") -> Column:
    """Encode the season label as an ordinal, starting at 0 for spring."""
    branches = " ".join(
        f"WHEN '{name}' THEN {code}" for code, name in enumerate(SEASON_STARTS)
    )
    return F.expr(f"CASE {season_col} {branches} END")


def calendar_parts(
    date_col: str = "sale_date", origin: date = HISTORY_START
) -> dict[str, Column]:
    """Extract the day of month, weekday, month, year and number of days since ``origin``."""
    return {
        "day": F.expr(f"day({date_col})"),
        "weekday": iso_weekday(date_col),
        "month": F.expr(f"month({date_col})"),
        "year": F.expr(f"year({date_col})"),
        "days_since_start": F.expr(f"datediff({date_col}, DATE '{origin}')"),
    }


def cyclic_features() -> dict[str, Column]:
    """Encode ``day``, ``weekday`` and ``month`` as sine and cosine pairs, so December is adjacent to January."""
    return {
        f"{part}_{trig_fn}": F.expr(f"{trig_fn}(2 * pi() * {part} / {period})")
        for part, period in CYCLE_LENGTHS.items()
        for trig_fn in ("sin", "cos")
    }


def store_age(date_col: str = "sale_date", open_date_col: str = "opendate") -> Column:
    """Return the store's age in 365-day years, rounded down. It is negative before the opening date."""
    return F.expr(f"CAST(floor(datediff({date_col}, {open_date_col}) / 365) AS int)")
