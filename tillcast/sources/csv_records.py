"""Split CSV files with multiline quoted fields into records, without reading a whole file in a single task.

Whether a line starts inside quotes depends on all preceding lines. However, each line either resets the quote state
(it ends inside or outside quotes regardless of how it started), preserves it or toggles it. The state can therefore be
derived from the last resetting line and the number of toggles since then, both of which are running aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.filesystem import escape_glob
from tillcast.sources.record_order import (
    number_records,
    with_exclusive_running_aggregate,
    with_file_split,
)

# Only a leading quote opens a quoted field; elsewhere it is literal. Possessive quantifiers keep matching linear.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_LENIENT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_ENDS_OUTSIDE_QUOTES_PATTERN = (
    rf"\A{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+\z"
)
# Without this limit, an unterminated quote would turn the rest of the file into a single record.
MAX_RECORD_LINES = 100_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``source_file``, ``line_no``, ``is_header`` and the raw text of each ``record`` without its line ending.

    Lines are numbered across all files in file name order. A file's header is its first non-blank line.
    """
    raw_df = with_file_split(spark.read.text(escape_glob(path), lineSep="\n"))
    lines_df = number_records(raw_df, "line_no", per_file=False)
    headers_df = (
        lines_df.filter(r"value RLIKE r'\S'")
        .groupBy("source_file")
        .agg(F.min("line_no").alias("header_no"))
    )
    quote_state_df = (
        lines_df.join(headers_df, "source_file")
        .filter("line_no >= header_no")
        .selectExpr(
            "*",
            "line_no = header_no AS is_header",
            f"int(NOT value RLIKE r'{_ENDS_OUTSIDE_QUOTES_PATTERN}') AS opens",
        )
        .withColumn(
            "stays",
            F.expr(
                f"""IF(is_header, opens, int(NOT concat('"', value) RLIKE r'{_ENDS_OUTSIDE_QUOTES_PATTERN}'))"""
            ),
        )
    )
    quote_state_df = with_exclusive_running_aggregate(
        quote_state_df, "swaps", "sum", "int(opens > stays)"
    )
    quote_state_df = with_exclusive_running_aggregate(
        quote_state_df,
        "settled",
        "max",
        "IF(opens = stays, 2 * line_no + (opens + swaps) % 2, 0)",
    )
    is_record_start = "is_header OR (settled + swaps) % 2 = 0"
    quote_state_df = with_exclusive_running_aggregate(
        quote_state_df, "last_start", "max", f"IF({is_record_start}, line_no, 0)"
    )
    first_line_expr = f"""CASE WHEN {is_record_start} THEN line_no WHEN line_no - last_start < {MAX_RECORD_LINES} THEN last_start
                          ELSE raise_error(concat(source_file, ' has a quote that is never closed')) END"""
    record_text_expr = (
        r"array_join(sort_array(collect_list(struct(line_no, value))).value, '\n')"
    )
    return (
        quote_state_df.groupBy(
            "source_file", F.expr(first_line_expr).alias("first_line")
        )
        .agg(
            F.expr("bool_or(is_header) AS is_header"),
            F.expr(rf"regexp_replace({record_text_expr}, r'\r\z', '') AS record"),
        )
        .withColumnRenamed("first_line", "line_no")
    )
