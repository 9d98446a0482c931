"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.filters import filter_not_null
from tillcast.operators.outliers import (
    FENCE_COLUMNS,
    QUARTILES,
    fence_expressions,
    is_outside_fences,
)
from tillcast.settings import LINE_IQR_MULTIPLIER
from tillcast.sources.workspace import materialize

PRICE_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
# Theta sketches with 2^14 entries are exact up to that cardinality, with about 0.8% error above it.
SKETCH_BITS = 14
# Each scan task produces one sketch per subgroup. They are merged in two stages; this is the first stage's fan-in.
MAX_MERGED_SKETCHES = 1000


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute approximate quantiles per key, with exact ``line_count``, ``min_<value_col>`` and ``max_<value_col>``."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    grouped = filter_not_null(df, [*keys, value_col]).groupBy(*keys)
    return grouped.agg(
        F.expr("count(*) AS line_count"),
        F.expr(f"min({value_col}) AS min_{value_col}"),
        F.expr(f"max({value_col}) AS max_{value_col}"),
        estimates.alias("estimates"),
    ).selectExpr(
        *keys,
        "line_count",
        f"min_{value_col}",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
        f"max_{value_col}",
    )


def approx_fences(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "total_sales",
    multiplier: float = LINE_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute approximate quartiles and IQR fences per key, with the exact count of rows outside those fences."""
    summary_cols = [*keys, "line_count", *QUARTILES, *FENCE_COLUMNS]
    fences_df = (
        approx_quantiles(df, keys, value_col, QUARTILES)
        .withColumns(fence_expressions(multiplier))
        .select(*summary_cols)
    )
    # Sketch results depend on merge order, so materialize the fences to stop task retries from recomputing them.
    joined_df = df.select(*keys, value_col).join(
        materialize(fences_df, "fences"), list(keys)
    )
    # Grouping by a struct avoids reusing the join's partitioning, which lets Spark split skewed partitions.
    grouped = joined_df.groupBy(F.struct(*summary_cols).alias("summary"))
    return grouped.agg(
        F.count_if(is_outside_fences(value_col)).alias("outlier_count")
    ).select("summary.*", "outlier_count")


def approx_price_distribution(sales: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the paid price per product and year."""
    return approx_quantiles(
        sales.withColumn("year", F.year("sale_date")),
        ["sku", "year"],
        "price",
        PRICE_PERCENTILES,
    )


def approx_panel_size(sales: DataFrame) -> DataFrame:
    """Count each subgroup's lines and estimate its distinct stores, products, store-days and training rows."""
    hash_exprs = {
        "store_count": "xxhash64(store_id)",
        "sku_count": "IF(sku IS NULL, NULL, xxhash64(sku))",
        "store_days": "xxhash64(store_id, sale_date)",
        "panel_rows": "xxhash64(store_id, sale_date, quantity)",
    }
    partial_sketches_df = (
        filter_not_null(sales, ["subgroup", "store_id", "sale_date"])
        .groupBy("subgroup", F.expr(f"spark_partition_id() div {MAX_MERGED_SKETCHES}"))
        .agg(
            F.expr("count(*) AS line_count"),
            *(
                F.expr(f"theta_sketch_agg({expr}, {SKETCH_BITS}) AS {name}")
                for name, expr in hash_exprs.items()
            ),
        )
    )
    return partial_sketches_df.groupBy("subgroup").agg(
        F.expr("sum(line_count) AS line_count"),
        *(
            F.expr(
                f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS})) AS {name}"
            )
            for name in hash_exprs
        ),
    )
