"""Streaming ingestion and enrichment of sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.plans.ingest import ingest_exports
from tillcast.plans.prepare import (
    PARTITION_COLUMNS,
    WIDE_COMPRESSION,
    WIDE_TABLE,
    with_partition_columns,
)
from tillcast.plans.tables import RetailTables
from tillcast.sources.filesystem import exists, is_complete
from tillcast.sources.literals import create_small_df
from tillcast.sources.record_order import with_file_split
from tillcast.sources.schemas import TRANSACTIONS
from tillcast.sources.till_exports import number_export_lines
from tillcast.sources.workspace import write_table
from tillcast.streaming.landing import Landing, batch_path, read_batches

LEDGER_SCHEMA = """file_path string, accepted bigint, malformed bigint, bad_number bigint, bad_date bigint,
                   total_sales double, first_date date, last_date date"""


def stream_exports(landing: Landing, output_dir: str) -> StreamingQuery:
    """Ingest each till export once into the ``accepted``, ``quarantine`` and ``ledger`` (one row per file) tables."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_path = batch_path(output_dir, "accepted", batch_id)
        quarantine_path = batch_path(output_dir, "quarantine", batch_id)
        ingest_result = ingest_exports(
            number_export_lines(batch_df, landing.folder),
            accepted_path,
            quarantine_path,
        )
        write_table(ingest_result.ledger(), batch_path(output_dir, "ledger", batch_id))

    return landing.each_batch(
        with_file_split(landing.text()), output_dir, "accepted", ingest_batch
    )


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the per-file ingestion statistics from :func:`stream_exports`; empty until the first file is loaded."""
    if exists(spark, f"{output_dir}/ledger"):
        return read_batches(spark, output_dir, "ledger")
    return create_small_df(spark, [], LEDGER_SCHEMA)


def _repartition_with_salt(rows: DataFrame) -> DataFrame:
    """Salt each month across three tasks, without coalescing, so the sink's sort of wide rows can handle a backlog."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_partition_columns(rows).repartition(
        num_partitions, *PARTITION_COLUMNS, F.expr("day(sale_date) DIV 11")
    )


def stream_wide(
    landing: Landing, tables: RetailTables, output_dir: str
) -> StreamingQuery:
    """Append incoming transactions to a wide table with the same features and layout as the batch job's output.

    Readers only see files written by the stream, so ``output_dir`` must not already contain a batch-built wide table.
    """
    if is_complete(landing.spark, f"{output_dir}/{WIDE_TABLE}"):
        raise FileExistsError(
            f"streaming into {output_dir} would hide the wide table that a batch job stored there"
        )
    wide_df = tables.arranged_wide(_repartition_with_salt, landing.rows(TRANSACTIONS))
    return landing.append(
        wide_df, output_dir, WIDE_TABLE, PARTITION_COLUMNS, compression=WIDE_COMPRESSION
    )
