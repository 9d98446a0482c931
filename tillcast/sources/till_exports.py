"""Read and parse raw till exports: text files of sale lines that may contain invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import parse_iso_date
from tillcast.functions.numbers import parse_number
from tillcast.sources.csv_files import CSV_DIALECT
from tillcast.sources.filesystem import escape_glob, qualify_path
from tillcast.sources.record_order import number_records, with_file_split
from tillcast.sources.schemas import TRANSACTIONS

EXPORT_TYPES = {column: TRANSACTIONS.types[column] for column in TRANSACTIONS.required}
REJECTION_REASONS = ("malformed", "bad_number", "bad_date")

# Possessive quantifiers prevent backtracking, so matching stays linear on error messages thousands of characters long.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
WELL_FORMED_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_TYPES) - 1}}}\z"
)


def number_export_lines(text_df: DataFrame, folder: str) -> DataFrame:
    """Convert a :func:`with_file_split` scan of ``folder`` to relative ``file_path``, ``line_no`` and ``line_text``."""
    prefix = qualify_path(text_df.sparkSession, folder) + "/"
    return number_records(text_df, "line_no", per_file=True).selectExpr(
        f"substring(regexp_replace(source_file, ':///', ':/'), {len(prefix) + 1}) AS file_path",
        "line_no",
        "value AS line_text",
    )


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under ``folder`` and number the lines within each file."""
    text_df = spark.read.text(escape_glob(folder), recursiveFileLookup=True)
    return number_export_lines(with_file_split(text_df), folder)


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-header line into a ``status`` and, when the status is ``ok``, its typed fields.

    The first failed check sets the status: ``malformed`` (bad quoting or the wrong number of fields),
    ``bad_number``, then ``bad_date``. Empty fields are valid and parse as null.
    """
    numeric_cols = [
        column for column, dtype in EXPORT_TYPES.items() if dtype != "string"
    ]
    typed_cols = {column: F.col(f"fields.{column}") for column in EXPORT_TYPES}
    typed_cols |= {
        column: F.expr(parse_number(f"fields.{column}", EXPORT_TYPES[column]))
        for column in numeric_cols
    }
    typed_cols["sale_date"] = parse_iso_date("fields.sale_date")

    def any_parse_failed(columns: list[str]) -> str:
        return " OR ".join(
            f"(fields.{column} IS NOT NULL AND {column} IS NULL)" for column in columns
        )

    text_schema = ", ".join(f"{column} string" for column in EXPORT_TYPES)
    fields = F.when(
        F.col("line_text").rlike(WELL_FORMED_LINE_PATTERN),
        F.from_csv("line_text", text_schema, CSV_DIALECT),
    )
    status_sql = f"""CASE WHEN fields IS NULL THEN 'malformed'
                      WHEN {any_parse_failed(numeric_cols)} THEN 'bad_number'
                      WHEN {any_parse_failed(["sale_date"])} THEN 'bad_date'
                      ELSE 'ok' END"""
    return (
        lines_df.filter("line_no > 1")
        .withColumn("fields", fields)
        .withColumns(typed_cols)
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "file_path",
            "line_no",
            "line_text",
            "status",
            *(
                f"CASE WHEN status = 'ok' THEN {column} END AS {column}"
                for column in EXPORT_TYPES
            ),
        )
    )
