"""Tests for the sort order of the stored wide table."""

from tests.spark_tools import plan_of
from tillcast.plans.prepare import (
    PARTITION_COLUMNS,
    _prepare_partitioned_write,
    sort_for_write,
    with_partition_columns,
)


def test_presort_by_single_numeric_key_preserves_final_order(spark):
    prices_sql = "array(NULL, 'nan', 'inf', '-inf', '-3e7', '-1', '0', '1.004', '1.001', '9.99', '3e7')"
    sales_df = spark.range(0, 3_000, 1, 1).selectExpr(
        "id",
        "date_add(DATE '2022-01-01', nullif(int(id % 97), 0)) AS sale_date",
        "string(nullif(id % 5, 0)) AS subgroup",
        "string(nullif(id % 7, 0)) AS sku",
        f"double({prices_sql}[int(id % 11)]) AS price",
    )
    sorted_df = _prepare_partitioned_write(sales_df)
    sort_nodes = [
        line for line in plan_of(sorted_df).splitlines() if "ASC NULLS FIRST" in line
    ]
    assert [line.count("ASC NULLS FIRST") for line in sort_nodes] == [1, 5]
    expected_df = sort_for_write(
        with_partition_columns(sales_df).hint("rebalance", *PARTITION_COLUMNS),
        PARTITION_COLUMNS,
    )
    assert [row.id for row in sorted_df.collect()] == [
        row.id for row in expected_df.collect()
    ]
