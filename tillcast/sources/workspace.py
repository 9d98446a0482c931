"""Table I/O for job outputs, resumable steps, and scratch tables in the cluster's shared folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.filesystem import (
    TemporaryFolder,
    is_complete,
    list_names,
    escape_glob,
    require_replaceable,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Overwrite all partitions and write a success marker, regardless of the cluster's defaults.
FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Row limit for broadcasting a lookup to avoid shuffling a large table. Assumes at most a few hundred bytes per row.
BROADCAST_ROWS = 1_000_000

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir(), "tillcast").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the shared folder, deleted when the enclosing :func:`scratch_scope` or application ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), label)
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, to limit disk usage in long-running applications.

    DataFrames backed by those folders cannot be used afterwards.
    """
    token = _scoped_folders.set([])
    try:
        yield
    finally:
        created_folders = _scoped_folders.get()
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``."""
    return spark.read.parquet(escape_glob(path))


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing table, and return a DataFrame over the written files."""
    require_replaceable(rows.sparkSession, path)
    rows.write.options(**FULL_OVERWRITE_OPTIONS).parquet(
        path, "overwrite", list(partition_by) or None, compression
    )
    if partition_by and not list_names(rows.sparkSession, path):
        # An empty partitioned write produces no data files, so add one that readers can infer the schema from.
        rows.limit(0).write.parquet(path, mode="append")
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_if_missing(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building and writing it only if no previous run completed it."""
    return (
        read_table(spark, path)
        if is_complete(spark, path)
        else write_table(build_df(), path)
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    This truncates lineage in a way that survives executor loss. It also gives the planner the table's
    actual size, so a lookup is broadcast when it is under Spark's threshold and otherwise uses a shuffle
    join whose skewed partitions adaptive query execution can split.
    """
    return write_table(rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows")


def write_with_metrics(
    rows: DataFrame, path: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`write_table`, but also return the named aggregate ``metrics``, observed during the write."""
    observation = Observation()
    return write_table(rows.observe(observation, *metrics), path), observation.get


class IterationCheckpointer:
    """Checkpoints a DataFrame on each loop iteration, keeping lineage and disk usage bounded.

    Only the latest checkpoint is readable, and only until the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = TemporaryFolder(spark, get_shared_folder(spark), label)
        self._steps = 0

    def __enter__(self) -> IterationCheckpointer:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    @contextmanager
    def _next_path(self) -> Iterator[str]:
        self._steps += 1
        yield f"{self._folder.path}/{self._steps}"
        self._folder.remove_within([str(self._steps - 1)])

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the next checkpoint, which may be derived from the previous one."""
        with self._next_path() as path:
            return write_table(rows, path)

    def store_measured(
        self, rows: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`store`, but also return the metrics observed by :func:`write_with_metrics`."""
        with self._next_path() as path:
            return write_with_metrics(rows, path, *metrics)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def can_broadcast(*lookups: DataFrame) -> bool:
    """Return whether each of these materialized lookup tables has at most ``BROADCAST_ROWS`` rows."""
    return (
        max(
            run_concurrently(
                lookups[0].sparkSession, *(lookup.count for lookup in lookups)
            )
        )
        <= BROADCAST_ROWS
    )


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan across all cores before expensive per-row work, unless it has enough splits."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if 2 * scan_df.rdd.getNumPartitions() > num_cores:
        return scan_df
    # Unlike round-robin partitioning, hashing is deterministic without a sort and preserves the files' date order.
    return scan_df.repartition(
        num_cores, F.expr("hash(_metadata.file_name, _metadata.row_index)")
    )
