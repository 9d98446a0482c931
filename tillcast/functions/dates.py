"""Date parsing expressions. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.settings import DateRange

ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
LENIENT_DATE_PATTERN = r"\A(?!.*0000)(\d{4}-\d{1,2}-\d{1,2}|\d{1,2}-\d{1,2}-\d{4})\z"
# Formats of manually entered dates, in order of precedence: year first, day first, month first.
LENIENT_DATE_FORMATS = ("yyyy-M-d", "d-M-yyyy", "M-d-yyyy")


def parse_iso_date(text: str) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format. A plain cast would also accept ``2021`` or a timestamp."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast({text} AS date) END"
    )


def parse_lenient_date(text: str) -> Column:
    """Parse a manually entered date with ``-`` or ``/`` separators and an optional midnight time.

    The first format that yields a valid date is used, so ``03-04-2021`` is April 3 and ``12/25/2020`` is
    December 25.
    """
    cleaned = rf"translate(regexp_replace({text}, r' 00:00:00\z', ''), '/', '-')"
    parse_exprs = ", ".join(
        f"try_to_date({cleaned}, '{date_format}')"
        for date_format in LENIENT_DATE_FORMATS
    )
    return F.expr(
        f"CASE WHEN {cleaned} RLIKE r'{LENIENT_DATE_PATTERN}' THEN coalesce({parse_exprs}) END"
    )


def explode_date_range(date_range: DateRange) -> Column:
    """Explode each row into one row per day of the date range."""
    return F.expr(
        f"explode(sequence(DATE '{date_range.first}', DATE '{date_range.last}'))"
    )


def year_month(date_col: Column) -> Column:
    """Return the month as a ``YYYYMM`` integer, or 0 for a null date."""
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(0))
