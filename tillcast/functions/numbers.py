"""Number parsing expressions. Malformed input returns null instead of raising an error."""

INTEGER_PATTERN = r"\A[+-]?\d++\z"
DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def parse_number(text: str, data_type: str) -> str:
    """Build a SQL expression that parses a ``bigint`` or a finite ``double`` and returns null for other input.

    A plain cast would also accept whitespace-padded numbers, ``NaN`` and ``1d``.
    """
    if data_type == "bigint":
        return f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS bigint) END"
    is_finite = f"abs(try_cast({text} AS double)) < double('inf')"
    return f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' AND {is_finite} THEN try_cast({text} AS double) END"
