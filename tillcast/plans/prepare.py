"""Jobs that turn raw input files into the two feature tables that every forecast reads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import year_month
from tillcast.operators.filters import SALE_MONTH_COLUMN
from tillcast.plans.tables import LINE_INPUTS, STORE_INPUTS, RetailTables
from tillcast.sources.bucketed import is_bucketed, read_bucketed, write_bucketed
from tillcast.sources.catalog import FileNaming
from tillcast.sources.csv_files import parquet_path, read_csv, with_inferred_types
from tillcast.sources.filesystem import (
    create_text_atomically,
    exists,
    find_by_suffix,
    fingerprint_files,
    is_complete,
    read_text,
)
from tillcast.sources.schemas import REQUESTS, SCHEMAS
from tillcast.sources.submission import read_requests
from tillcast.sources.upsert_table import UpsertTable
from tillcast.sources.workspace import run_concurrently, read_table, write_table

logger = logging.getLogger(__name__)

TASKS = ("convert", "wide", "requests")
WIDE_INPUTS = [*LINE_INPUTS, *STORE_INPUTS]
REQUEST_INPUTS = ["forecast_requests", *STORE_INPUTS]
# Marker file written to a task's output on completion; holds the fingerprint of the task's inputs.
INPUT_FINGERPRINT_FILE = "_INPUTS"
WIDE_TABLE = "wide.parquet"
REQUESTS_TABLE = "expanded_requests.parquet"
SUBGROUP_BUCKET_COLUMN = "subgroup_bucket"
NUM_SUBGROUP_BUCKETS = 4
PARTITION_COLUMNS = [SALE_MONTH_COLUMN, SUBGROUP_BUCKET_COLUMN]
# Both panels group by these keys. The date avoids skew from large stores and orders each bucket for pruning.
BUCKET_KEYS = ["sale_date", "store_id"]
# In an incrementally refreshed table, records which run wrote each row.
LAST_RUN_COLUMN = "last_run"
# This sort order puts repeated product attributes and margins in consecutive rows, so they compress well.
PRODUCT_SORT_COLUMNS = ["subgroup", "sku", "product_name", "price"]
WIDE_COMPRESSION = "zstd"


def _subgroup_bucket(subgroup: Column) -> Column:
    return F.pmod(F.hash(subgroup), NUM_SUBGROUP_BUCKETS)


def with_partition_columns(wide_df: DataFrame) -> DataFrame:
    """Add the sale month and subgroup hash bucket columns, so that filters on either can prune partitions.

    The raw subgroup is a poor partition key: directory names cannot distinguish null from an empty string, some
    file systems are case-insensitive, and every misspelling would add a partition.
    """
    return wide_df.withColumns(
        {
            SALE_MONTH_COLUMN: year_month(F.col("sale_date")),
            SUBGROUP_BUCKET_COLUMN: _subgroup_bucket(F.col("subgroup")),
        }
    )


def sort_for_write(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Sort each task's sale lines or wide rows by partition columns and product, so the writer need not re-sort."""
    sorted_df = rows.sortWithinPartitions(
        *partition_cols,
        *(column for column in PRODUCT_SORT_COLUMNS if column in rows.columns),
    )
    # The optimizer eliminates a sort that feeds directly into a join; observe() prevents that.
    return sorted_df.observe("ordered_rows", F.count("*").alias("rows"))


def _presort_by_product(rows: DataFrame) -> DataFrame:
    """Presort each task's rows into price-ordered runs per partition and product, for :func:`sort_for_write` to merge.

    Spark radix-sorts a single numeric key without comparing rows. A multi-column sort needs full row comparisons for
    all rows of the same month.
    """
    product_cols = [
        column
        for column in PRODUCT_SORT_COLUMNS
        if column in rows.columns and column != "price"
    ]
    price_key = (
        f"coalesce(try_cast(price * 100 AS int) + {2**31}L, 0L)"
        if "price" in rows.columns
        else "0L"
    )
    presorted_df = rows.sortWithinPartitions(
        F.shiftleft(F.xxhash64(*PARTITION_COLUMNS, *product_cols), 32).bitwiseOR(
            F.expr(price_key)
        )
    )
    # The optimizer eliminates a sort that is followed by another sort; observe() prevents that.
    return presorted_df.observe("rows_in_runs", F.count("*").alias("rows"))


def _prepare_partitioned_write(rows: DataFrame) -> DataFrame:
    # Rebalance so that tasks do not each write a small file to every partition, while large partitions are still split.
    return sort_for_write(
        _presort_by_product(
            with_partition_columns(rows).hint("rebalance", *PARTITION_COLUMNS)
        ),
        PARTITION_COLUMNS,
    )


def _prepare_bucketed_write(rows: DataFrame, buckets: int) -> DataFrame:
    return with_partition_columns(rows.repartition(buckets, *BUCKET_KEYS))


class FeatureTables:
    """Reads and writes the wide table and the expanded requests in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.wide_path = f"{folder}/{WIDE_TABLE}"
        self.requests_path = f"{folder}/{REQUESTS_TABLE}"

    def write_wide(
        self, source: RetailTables | DataFrame, buckets: int | None = None
    ) -> DataFrame:
        """Overwrite the wide table from the input tables or from a wide DataFrame, and return the stored rows.

        With ``buckets``, the table is bucketed by store-day instead of partitioned by month, so downstream panels
        aggregate without a shuffle. Each task then reads one bucket, so aim for about 200 MB per bucket.
        """
        layout_fn = (
            partial(_prepare_bucketed_write, buckets=buckets)
            if buckets
            else _prepare_partitioned_write
        )
        wide_df = (
            source.arranged_wide(layout_fn)
            if isinstance(source, RetailTables)
            else layout_fn(source)
        )
        if buckets:
            return write_bucketed(
                wide_df, self.wide_path, BUCKET_KEYS, buckets, WIDE_COMPRESSION
            ).drop(*PARTITION_COLUMNS)
        return write_table(
            wide_df, self.wide_path, PARTITION_COLUMNS, WIDE_COMPRESSION
        ).drop(*PARTITION_COLUMNS)

    def write_requests(self, requests: DataFrame) -> DataFrame:
        """Overwrite the expanded requests table and return the stored rows."""
        return write_table(requests, self.requests_path)

    def history(self) -> DataFrame:
        """Read the wide table with its partition columns, which ``filters.filter_date_ranges`` uses to prune months."""
        if is_bucketed(self.spark, self.wide_path):
            return read_bucketed(self.spark, self.wide_path)
        if (
            (upsert_table := UpsertTable(self.spark, self.wide_path))
            .log.newest()
            .number
        ):
            return upsert_table.read().drop(LAST_RUN_COLUMN)
        return read_table(self.spark, self.wide_path)

    def wide(self, subgroup: str | None = None) -> DataFrame:
        """Read the wide table without its partition columns, optionally filtered to one subgroup."""
        df = self.history()
        if subgroup is not None:
            df = df.filter(
                F.col(SUBGROUP_BUCKET_COLUMN) == _subgroup_bucket(F.lit(subgroup))
            ).filter(F.col("subgroup") == subgroup)
        return df.drop(*PARTITION_COLUMNS)

    def requests(self) -> DataFrame:
        """Read the expanded requests table."""
        return read_table(self.spark, self.requests_path)


def build_wide(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    naming: FileNaming = FileNaming(),
) -> DataFrame:
    """Write the wide history table, overwriting any existing one, and return the stored rows."""
    return FeatureTables(spark, output_dir).write_wide(
        RetailTables(spark, input_dir, naming)
    )


def build_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    naming: FileNaming = FileNaming(),
) -> DataFrame:
    """Write the expanded requests table, overwriting any existing one, and return the stored rows."""
    return FeatureTables(spark, output_dir).write_requests(
        RetailTables(spark, input_dir, naming).expanded_requests()
    )


def build_feature_tables(
    spark: SparkSession, input_dir: str, output_dir: str
) -> FeatureTables:
    """Write both feature tables, building the shared store dimension only once."""
    tables = RetailTables(spark, input_dir)
    feature_tables = FeatureTables(spark, output_dir)
    run_concurrently(
        spark,
        partial(feature_tables.write_wide, tables),
        partial(feature_tables.write_requests, tables.expanded_requests()),
    )
    return feature_tables


def _build_if_stale(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_path: str,
    build_fn: Callable[[], object],
    buckets: int | None = None,
) -> bool:
    """Build the output unless it is complete and its input fingerprint and bucketing match. Return True if built."""
    fingerprint = fingerprint_files(spark, input_paths) + (
        f" in {buckets} buckets" if buckets else ""
    )
    marker_path = f"{output_path}/{INPUT_FINGERPRINT_FILE}"
    if (
        is_complete(spark, output_path)
        and exists(spark, marker_path)
        and read_text(spark, marker_path) == fingerprint
    ):
        logger.info("%s is up to date", output_path)
        return False
    build_fn()
    create_text_atomically(spark, marker_path, fingerprint)
    logger.info("wrote %s", output_path)
    return True


def _read_typed_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a CSV table with its declared schema, so that zip codes keep leading zeros. Infer types if it has none."""
    if table_name == REQUESTS.name:
        return read_requests(spark, path)
    raw_df = read_csv(spark, path)
    return (
        SCHEMAS[table_name].conform(raw_df, keep_others=True)
        if table_name in SCHEMAS
        else with_inferred_types(raw_df)
    )


def prepare(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tasks: Sequence[str] = TASKS,
    naming: FileNaming = FileNaming(),
    buckets: int | None = None,
) -> list[str]:
    """Run the named :data:`TASKS` in order, skipping up-to-date outputs. Return the tasks that did any work.

    ``convert`` writes a Parquet copy next to every CSV table in ``input_dir``; ``wide`` and ``requests`` write
    the feature tables to ``output_dir``. Safe to rerun after an interruption. For ``buckets``, see
    :meth:`FeatureTables.write_wide`.
    """
    unknown_tasks = set(tasks) - set(TASKS)
    if unknown_tasks:
        raise ValueError(f"unknown tasks {sorted(unknown_tasks)}; choose from {TASKS}")
    tables = RetailTables(spark, input_dir, naming)
    feature_tables = FeatureTables(spark, output_dir)

    def convert_file(path: str) -> bool:
        table_name = naming.table_name(path)
        output_path = parquet_path(path)
        return _build_if_stale(
            spark,
            [path],
            output_path,
            lambda: write_table(
                _read_typed_table(spark, path, table_name), output_path
            ),
        )

    def run_convert() -> bool:
        paths = find_by_suffix(spark, input_dir, ".csv")
        return any(
            run_concurrently(spark, *(partial(convert_file, path) for path in paths))
        )

    def run_wide() -> bool:
        input_paths = [tables.path(name) for name in WIDE_INPUTS]
        output_path = feature_tables.wide_path
        return _build_if_stale(
            spark,
            input_paths,
            output_path,
            lambda: feature_tables.write_wide(tables, buckets),
            buckets,
        )

    def run_requests() -> bool:
        input_paths = [tables.path(name) for name in REQUEST_INPUTS]
        output_path = feature_tables.requests_path
        return _build_if_stale(
            spark,
            input_paths,
            output_path,
            lambda: feature_tables.write_requests(tables.expanded_requests()),
        )

    return [
        name
        for name, task in zip(TASKS, (run_convert, run_wide, run_requests))
        if name in tasks and task()
    ]
