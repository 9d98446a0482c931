"""Assign row numbers to text file records without reading each file in a single task.

Readers preserve order within a file split, so a record's number is its position in the split plus
the row counts of all preceding splits. The window runs only over those counts, one row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.sources.workspace import materialize

FILE_SPLIT_COLUMNS = ["source_file", "split_start"]
BLOCK_LINES = 200_000


def with_file_split(scan_df: DataFrame) -> DataFrame:
    """Add the source file and split offset to each row of a batch or streaming file scan."""
    return scan_df.selectExpr(
        "*",
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS source_file",
        "_metadata.file_block_start AS split_start",
    )


def number_records(df: DataFrame, output_col: str, per_file: bool) -> DataFrame:
    """Add 1-based row numbers to unshuffled :func:`with_file_split` output, per file or across files in name order."""
    records_df = materialize(
        df.withColumn("read_order", F.monotonically_increasing_id()), "records"
    )
    window = Window.partitionBy("source_file") if per_file else Window.partitionBy()
    split_offsets_df = (
        records_df.groupBy(*FILE_SPLIT_COLUMNS)
        .agg(F.expr("count(*) AS records"), F.expr("max(read_order) AS last_read"))
        .select(
            *FILE_SPLIT_COLUMNS,
            (
                F.sum("records").over(window.orderBy(*FILE_SPLIT_COLUMNS))
                - F.col("last_read")
            ).alias("shift"),
        )
    )
    return (
        records_df.join(materialize(split_offsets_df, "splits"), FILE_SPLIT_COLUMNS)
        .withColumn(output_col, F.expr("read_order + shift"))
        .drop("split_start", "read_order", "shift")
    )


def with_exclusive_running_aggregate(
    lines_df: DataFrame, output_col: str, agg_func: str, value_sql: str
) -> DataFrame:
    """Add the ``sum`` or ``max`` of non-negative ``value_sql`` over rows with a lower ``line_no``, or 0 if none."""
    blocks_df = lines_df.selectExpr(
        "*", f"line_no DIV {BLOCK_LINES} AS block", f"{value_sql} AS term"
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    agg_expr = F.expr(f"{agg_func}(term)")
    block_aggs_df = blocks_df.groupBy("block").agg(agg_expr.alias("term"))
    block_prefix_df = block_aggs_df.select(
        "block", agg_expr.over(preceding_window.orderBy("block")).alias("carried")
    )
    within_block_df = blocks_df.withColumn(
        "within",
        agg_expr.over(preceding_window.partitionBy("block").orderBy("line_no")),
    )
    combined_sql = {"sum": "within + carried", "max": "greatest(within, carried)"}[
        agg_func
    ]
    joined_df = within_block_df.join(block_prefix_df, "block").fillna(
        0, ["within", "carried"]
    )
    return materialize(
        joined_df.selectExpr(*lines_df.columns, f"{combined_sql} AS {output_col}"),
        output_col,
    )
