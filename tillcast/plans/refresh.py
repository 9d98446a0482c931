"""Incremental refresh of the wide table as sales files are added, modified and deleted.

A *manifest* lists every sales file that the table was built from, with its size, modification time and sale months.
Diffing it against the current file listing gives the changed month partitions and the files needed to rebuild them.
The new partitions and manifest are committed atomically, so an interrupted run leaves the table unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import parse_iso_date, year_month
from tillcast.operators.features import WIDE_COLUMNS
from tillcast.operators.filters import SALE_MONTH_COLUMN
from tillcast.plans.prepare import (
    LAST_RUN_COLUMN,
    WIDE_COMPRESSION,
    WIDE_INPUTS,
    FeatureTables,
    sort_for_write,
    with_partition_columns,
)
from tillcast.plans.tables import RetailTables
from tillcast.sources.catalog import FileNaming
from tillcast.sources.commit_log import Commit
from tillcast.sources.filesystem import (
    FILE_METADATA_COLUMNS,
    ManagedFolder,
    fingerprint_files,
    is_complete,
    list_files,
    escape_glob,
    qualify_path,
)
from tillcast.sources.literals import create_small_df
from tillcast.sources.schemas import TRANSACTIONS
from tillcast.sources.upsert_table import UpsertTable
from tillcast.sources.workspace import (
    run_concurrently,
    materialize,
    read_table,
    scratch_scope,
    write_table,
)

logger = logging.getLogger(__name__)

LOOKUP_TABLES = [name for name in WIDE_INPUTS if name != TRANSACTIONS.name]
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Keep splits small: each task sorts its input, which takes over ten times its on-disk size in memory.
MAX_SPLIT_BYTES = 24 << 20


@dataclass(frozen=True)
class RefreshRun:
    """The month partitions (``YYYYMM``, or 0 for undated lines) that a run rewrote, and those it removed as empty."""

    number: int
    rewritten: list[int]
    removed: list[int]

    @classmethod
    def of(cls, commit: Commit) -> RefreshRun:
        """Build the run summary from a commit."""
        affected_months = set(commit.notes["months"])
        current_months = set(map(int, commit.parts))
        return cls(
            commit.number,
            sorted(affected_months & current_months),
            sorted(affected_months - current_months),
        )


def _read_sales(files_df: DataFrame, sales_dir: str) -> DataFrame:
    """Read the sale lines of the listed files under ``sales_dir``, adding each line's source file ``uri``."""
    spark = files_df.sparkSession
    paths = [escape_glob(row.path) for row in files_df.select("path").collect()]
    if not paths:
        return create_small_df(spark, [], TRANSACTIONS.ddl).withColumn("uri", F.lit(""))
    # Partition discovery needs ``basePath`` to derive columns from ``column=value`` directories.
    options = (
        {} if paths == [qualify_path(spark, sales_dir)] else {"basePath": sales_dir}
    )
    lines = spark.read.options(**options).parquet(*paths)
    return TRANSACTIONS.conform(lines).withColumn("uri", F.col("_metadata.file_path"))


def _with_sale_months(files_df: DataFrame, sales_dir: str) -> DataFrame:
    """Add a ``months`` column with the distinct sale months in each file. Only the date column is scanned."""
    months = F.collect_set(year_month(parse_iso_date("sale_date"))).alias("months")
    return files_df.join(
        _read_sales(files_df, sales_dir).groupBy("uri").agg(months), "uri", "left"
    )


def _collect_sale_months(files_df: DataFrame) -> list[int]:
    return sorted(
        row[0] for row in files_df.select(F.explode("months")).distinct().collect()
    )


@contextmanager
def limit_split_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size at ``MAX_SPLIT_BYTES``."""
    original_value = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    exceeds_limit = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            original_value
        )
        > MAX_SPLIT_BYTES
    )
    if exceeds_limit:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, MAX_SPLIT_BYTES)
    try:
        yield
    finally:
        if exceeds_limit:
            spark.conf.set(MAX_PARTITION_BYTES_KEY, original_value)


def _build_wide_for_months(
    tables: RetailTables, manifest: DataFrame, sales_dir: str, months: Iterable[int]
) -> DataFrame:
    """Build the wide rows for the given months, reading only the files that contain them.

    There is no shuffle: each task writes the lines it reads, producing one file per month in its input.
    """
    target_months = F.lit(list(months)).cast("array<int>")
    lines = _read_sales(
        manifest.filter(F.arrays_overlap("months", target_months)), sales_dir
    )
    lines = lines.filter(
        F.array_contains(target_months, year_month(parse_iso_date("sale_date")))
    )
    return tables.arranged_wide(
        lambda df: sort_for_write(with_partition_columns(df), [SALE_MONTH_COLUMN]),
        lines,
    )


def _try_refresh(
    tables: RetailTables, sales_dir: str, wide_table: UpsertTable
) -> RefreshRun | None:
    """Attempt one refresh on top of the latest commit. Return ``None`` if a concurrent run committed first."""
    spark = tables.spark
    base_commit = wide_table.log.newest()
    files_df, lookup_fingerprint = run_concurrently(
        spark,
        lambda: materialize(list_files(spark, [sales_dir]), "sales-files"),
        lambda: fingerprint_files(spark, [tables.path(name) for name in LOOKUP_TABLES]),
    )
    if base_commit.number:
        previous_manifest = read_table(
            spark, f"{wide_table.folder}/_manifests/{base_commit.notes['manifest']}"
        )
    else:
        previous_manifest = _with_sale_months(files_df.limit(0), sales_dir)
    new_files_df = _with_sale_months(
        files_df.join(previous_manifest, FILE_METADATA_COLUMNS, "left_anti"), sales_dir
    )
    manifest_folder = ManagedFolder(spark, f"{wide_table.folder}/_manifests", "files")
    manifest = write_table(
        previous_manifest.join(
            files_df, FILE_METADATA_COLUMNS, "left_semi"
        ).unionByName(new_files_df),
        manifest_folder.path,
    )

    all_files_df = previous_manifest.unionByName(manifest)
    changed_files_df = (
        all_files_df.groupBy(*FILE_METADATA_COLUMNS, "months")
        .count()
        .filter("count = 1")
    )
    months = _collect_sale_months(
        changed_files_df
        if lookup_fingerprint == base_commit.notes.get("lookups")
        else all_files_df
    )
    run_no = base_commit.number + 1
    wide_df = _build_wide_for_months(tables, manifest, sales_dir, months).withColumn(
        LAST_RUN_COLUMN, F.lit(run_no)
    )
    commit_metadata = {
        "manifest": manifest_folder.name,
        "lookups": lookup_fingerprint,
        "months": months,
    }
    with limit_split_size(spark):
        if wide_table.replace(
            f"run-{run_no}",
            wide_df,
            F.col(SALE_MONTH_COLUMN),
            months,
            commit_metadata,
            arranged=True,
        ):
            return RefreshRun.of(wide_table.log.at(run_no))
    manifest_folder.remove()
    return None


def refresh_wide(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    naming: FileNaming = FileNaming(),
    sales_dir: str | None = None,
) -> RefreshRun:
    """Incrementally refresh the wide table in ``output_dir`` from the input tables, and return a run summary.

    Sales files are listed recursively under the ``transactions`` table, or under ``sales_dir``. Only months with a line
    in an added, modified or deleted file are rebuilt, unless a store, product or customer table has changed, which
    rebuilds all months. The result always equals a full build, and :class:`FeatureTables` reads it the same way.
    """
    wide_table = UpsertTable(
        spark, FeatureTables(spark, output_dir).wide_path, WIDE_COMPRESSION
    )
    run = None
    if is_complete(spark, wide_table.folder):
        raise FileExistsError(
            f"{wide_table.folder} was built whole and has no manifest; refresh into a new folder"
        )
    while run is None:
        with scratch_scope():
            tables = RetailTables(spark, input_dir, naming)
            run = _try_refresh(
                tables, sales_dir or tables.path(TRANSACTIONS.name), wide_table
            )
    logger.info("%s", run)
    return run


def read_refreshed_wide(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table maintained by :func:`refresh_wide`, including the ``sale_month`` and ``last_run`` columns."""
    wide_df = UpsertTable(spark, FeatureTables(spark, output_dir).wide_path).read()
    return wide_df.select(
        *WIDE_COLUMNS,
        F.trunc("sale_date", "month").alias(SALE_MONTH_COLUMN),
        LAST_RUN_COLUMN,
    )
