"""Path-based bucketed tables that do not require a persistent metastore.

Rows with equal keys share a bucket, so Spark can aggregate by those keys, or a superset of them, without a shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.filesystem import (
    create_text_atomically,
    exists,
    qualify_path,
    read_text,
    require_replaceable,
)
from tillcast.sources.workspace import FULL_OVERWRITE_OPTIONS

BUCKET_SPEC_FILE = "_BUCKETS"


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and open DataFrames remain valid."""
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a complete table written by :func:`write_bucketed`."""
    return exists(spark, f"{path}/{BUCKET_SPEC_FILE}")


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    buckets: int,
    compression: str | None = None,
) -> DataFrame:
    """Write one file per bucket, sorted by ``keys``, overwriting any existing table. Return the written table.

    Input that is already partitioned into these buckets is not shuffled again.
    """
    spark = df.sparkSession
    require_replaceable(spark, path)
    writer = (
        df.repartition(buckets, *keys)
        .write.bucketBy(buckets, *keys)
        .sortBy(*keys)
        .options(**FULL_OVERWRITE_OPTIONS)
    )
    with _temp_external_table(spark) as table_name:
        compression_options = {"compression": compression} if compression else {}
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=qualify_path(spark, path),
            **compression_options,
        )
    bucket_spec = {
        "columns": df.schema.toNullable().toDDL(),
        "keys": list(keys),
        "buckets": buckets,
    }
    create_text_atomically(spark, f"{path}/{BUCKET_SPEC_FILE}", json.dumps(bucket_spec))
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in this or an earlier session."""
    bucket_spec = json.loads(read_text(spark, f"{path}/{BUCKET_SPEC_FILE}"))
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    bucket_clause = f"CLUSTERED BY ({', '.join(bucket_spec['keys'])}) INTO {bucket_spec['buckets']} BUCKETS"
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({bucket_spec['columns']}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)
