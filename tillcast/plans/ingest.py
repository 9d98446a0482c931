"""Ingestion and validation of incoming sale lines. Invalid lines are quarantined with a rejection reason."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.aggregates import totals
from tillcast.operators.quality import count_check_failures, find_invalid_lines
from tillcast.sources.catalog import Catalog, FileNaming
from tillcast.sources.till_exports import (
    EXPORT_TYPES,
    REJECTION_REASONS,
    parse_export_lines,
)
from tillcast.sources.workspace import run_concurrently, materialize, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestedExports:
    """The stored accepted and quarantine tables. Every export line appears in exactly one of them."""

    accepted: DataFrame
    quarantine: DataFrame

    def lines(self) -> DataFrame:
        """Return every line with its ``status`` and, if accepted, its parsed fields."""
        rejected_df = self.quarantine.selectExpr(
            "file_path", "line_no", "reason AS status"
        )
        accepted_df = self.accepted.selectExpr(
            "file_path", "line_no", "'ok' AS status", *EXPORT_TYPES
        )
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True)

    def ledger(self) -> DataFrame:
        """Summarize each file: line counts by status, and the revenue and date range of the accepted lines."""
        return (
            self.lines()
            .groupBy("file_path")
            .agg(
                F.expr("count_if(status = 'ok') AS accepted"),
                *(
                    F.expr(f"count_if(status = '{reason}') AS {reason}")
                    for reason in REJECTION_REASONS
                ),
                *totals("total_sales"),
                F.expr("min(sale_date) AS first_date"),
                F.expr("max(sale_date) AS last_date"),
            )
        )


def ingest_exports(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> IngestedExports:
    """Write numbered export lines as typed sales or as quarantined raw text. A rerun overwrites both tables."""
    parsed_df = parse_export_lines(lines).withColumn(
        "line_text", F.expr("IF(status = 'ok', NULL, line_text)")
    )
    parsed_df = materialize(parsed_df, "parsed-lines")
    accepted_df = parsed_df.filter("status = 'ok'").drop("status", "line_text")
    rejected_df = parsed_df.filter("status != 'ok'").selectExpr(
        "file_path", "line_no", "line_text", "status AS reason"
    )
    writes = partial(write_table, accepted_df, accepted_path), partial(
        write_table, rejected_df, quarantine_path
    )
    return IngestedExports(*run_concurrently(lines.sparkSession, *writes))


def validate_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    naming: FileNaming = FileNaming(),
) -> tuple[DataFrame, dict[str, int]]:
    """Quarantine sale lines that fail the data quality checks. Return them and the failure count per check."""
    tables = Catalog(spark, input_dir, naming)
    invalid_df = find_invalid_lines(
        tables["transactions"], tables["stores"], tables["product_master"]
    )
    quarantine_df = write_table(invalid_df, f"{output_dir}/quarantine.parquet")
    failure_counts = dict(count_check_failures(quarantine_df).collect())
    logger.info("faulty sale lines: %s", failure_counts)
    return quarantine_df, failure_counts
