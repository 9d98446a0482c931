"""Helpers for building small DataFrames from Python values, such as parameters."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, records: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the planner. Missing fields are null; extra ones are ignored."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def build_keyed_schema(df: DataFrame, keys: Sequence[str], ddl: str) -> StructType:
    """Build a schema from the key columns of ``df`` followed by the columns in ``ddl``."""
    return StructType([*(df.schema[key] for key in keys), *StructType.fromDDL(ddl)])
