"""Running totals and exact quantiles that tolerate heavy skew, such as one group with a third of all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.filters import filter_not_null
from tillcast.sources.workspace import materialize

# Maximum number of values from one group to sort in a single task.
MAX_VALUES_PER_TASK = 100_000


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Add the per-key ``total`` and inclusive ``running`` sum of ``weight_col``, ordered by a unique ``order_col``.

    A window over the key would put a whole group into one task. Instead, rows are range-partitioned, summed
    within each partition and offset by the totals of the preceding partitions. Range boundaries are sampled,
    so the partitioned data is materialized to keep them consistent across both reads.
    """
    partitioned_df = df.repartitionByRange(*keys, order_col).withColumn(
        "range_no", F.spark_partition_id()
    )
    ranges_df = materialize(partitioned_df, "ranges")
    range_keys = [*keys, "range_no"]
    key_window = Window.partitionBy(*keys)
    offsets_df = (
        ranges_df.groupBy(*range_keys)
        .agg(F.expr(f"sum({weight_col}) AS range_total"))
        .select(
            *range_keys,
            (
                F.sum("range_total").over(key_window.orderBy("range_no"))
                - F.col("range_total")
            ).alias("shift"),
            F.sum("range_total").over(key_window).alias("total"),
        )
    )
    local_cumsum = F.expr(f"sum({weight_col})").over(
        Window.partitionBy(*range_keys).orderBy(order_col)
    )
    return (
        ranges_df.join(offsets_df, range_keys)
        .withColumn("running", F.col("shift") + local_cumsum)
        .drop("range_no", "shift")
    )


def _quantile_index_sql(quantile: float) -> str:
    """Return SQL for the zero-based index of the value nearest to the quantile, rounding half up."""
    return f"floor((row_count - 1) * {quantile}D + 0.5D)"


def _quantiles_by_sorting(
    values_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    grouped_df = values_df.groupBy(*keys).agg(
        F.expr("count(*) AS row_count"),
        F.expr("sort_array(collect_list(value)) AS ordered"),
    )
    quantile_exprs = (
        f"ordered[CAST({_quantile_index_sql(quantile)} AS int)] AS {name}"
        for name, quantile in quantiles.items()
    )
    return grouped_df.selectExpr(*keys, "row_count", *quantile_exprs)


def _quantiles_by_ranges(
    values_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    value_counts_df = values_df.groupBy(*keys, "value").agg(
        F.expr("count(*) AS copies")
    )
    ranked_df = with_running_total(
        value_counts_df, keys, "value", "copies"
    ).withColumnRenamed("total", "row_count")
    quantile_exprs = (
        F.expr(
            f"min(value) FILTER (WHERE running > {_quantile_index_sql(q)}) AS {name}"
        )
        for name, q in quantiles.items()
    )
    return ranked_df.groupBy(*keys, "row_count").agg(*quantile_exprs)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_group_size: int = MAX_VALUES_PER_TASK
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``max_group_size`` rows and larger groups (``None`` if there are none)."""
    # Identify groups by key hash. This keeps the large-group lookup small, and since no aggregation reuses the
    # join's partitioning, Spark can split skewed partitions. A hash collision only affects performance.
    hashed_df = df.withColumn("group_hash", F.xxhash64(*keys))
    large_groups_df = materialize(
        hashed_df.groupBy("group_hash").count().filter(f"count > {max_group_size}"),
        "large-groups",
    )
    if large_groups_df.isEmpty():
        return df, None
    return tuple(
        hashed_df.join(large_groups_df, "group_hash", how).drop("group_hash")
        for how in ("left_anti", "left_semi")
    )


def with_nearest_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Add per-key quantiles to every row, as in :func:`compute_nearest_quantiles`. Each group must fit in one task."""
    partition_spec = f"PARTITION BY {', '.join(keys)}"
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    # Windows with the same ordering are evaluated in a single pass.
    window_spec = f"{partition_spec} ORDER BY {value_col} NULLS LAST"
    count_expr = f"count({value_col}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS row_count"
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) - 1 AS value_place", count_expr
    )
    quantile_exprs = (
        f"max(IF({keys_not_null} AND value_place = {_quantile_index_sql(quantile)}, {value_col}, NULL)) OVER ({partition_spec}) AS {name}"
        for name, quantile in quantiles.items()
    )
    return ranked_df.selectExpr(*df.columns, *quantile_exprs)


def compute_nearest_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_group_size: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute ``row_count`` and the named quantiles per key, using the nearest observed value without interpolation.

    Null keys and values are excluded. Group sizes are computed first. Groups of at most ``max_group_size`` values
    are sorted within the aggregation; larger ones are reduced to distinct values and ranked across tasks.
    """
    values_df = filter_not_null(df, [*keys, value_col]).selectExpr(
        *keys, f"{value_col} AS value"
    )
    small_df, large_df = split_by_group_size(values_df, keys, max_group_size)
    quantiles_df = _quantiles_by_sorting(small_df, keys, quantiles)
    return (
        quantiles_df
        if large_df is None
        else quantiles_df.unionByName(_quantiles_by_ranges(large_df, keys, quantiles))
    )
