"""Tests for the shuffle volume of each write strategy for the wide table."""

import pytest

from tests.comparison import assert_same_rows
from tests.spark_tools import track_jobs, plan_of, get_shuffle_write_metrics
from tillcast.plans.prepare import (
    PARTITION_COLUMNS,
    FeatureTables,
    build_wide,
    sort_for_write,
    with_partition_columns,
)
from tillcast.plans.refresh import MAX_PARTITION_BYTES_KEY, refresh_wide
from tillcast.plans.tables import RetailTables
from tillcast.queries.panels import bucketed_daily_panel
from tillcast.sources import workspace


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return RetailTables(spark, data_dir)


@pytest.fixture(scope="module")
def wide_bytes(spark, tables):
    """Return the bytes written by one full shuffle of the wide table."""
    wide_df = workspace.materialize(tables.wide().coalesce(1), "wide")
    with track_jobs(spark) as jobs:
        wide_df.repartition(8, "sale_date").write.save(format="noop", mode="overwrite")
    return get_shuffle_write_metrics(spark, jobs)[1]


def test_build_shuffles_and_sorts_sales_before_lookup_joins(
    spark, data_dir, tables, wide_bytes, tmp_path
):
    with track_jobs(spark) as jobs:
        build_wide(spark, data_dir, str(tmp_path))
    assert 0 < get_shuffle_write_metrics(spark, jobs)[1] < 0.7 * wide_bytes
    sorted_df = tables.arranged_wide(
        lambda sales_df: sort_for_write(
            with_partition_columns(sales_df), PARTITION_COLUMNS
        )
    )
    plan_tree = plan_of(sorted_df.sortWithinPartitions(*PARTITION_COLUMNS)).split(
        "\n\n"
    )[0]
    assert plan_tree.index("Sort") > plan_tree.rindex("Join")


@pytest.mark.parametrize("buckets", [None, 3])
def test_wide_table_is_unchanged_when_lookups_exceed_broadcast_limit(
    spark, tables, defined, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 5)
    assert_same_rows(
        FeatureTables(spark, str(tmp_path)).write_wide(tables, buckets),
        defined("wide_table"),
    )


def test_refresh_does_not_shuffle_sales_rows(spark, data_dir, tables, tmp_path):
    original_max_partition_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    with track_jobs(spark) as jobs:
        refresh_wide(spark, data_dir, str(tmp_path))
    assert (
        get_shuffle_write_metrics(spark, jobs)[0] < tables["transactions"].count() / 10
    )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_max_partition_bytes


def test_bucketed_write_shuffles_sales_rows_once(spark, data_dir, wide_bytes):
    with track_jobs(spark) as jobs:
        bucketed_daily_panel(spark, data_dir).collect()
    assert 0 < get_shuffle_write_metrics(spark, jobs)[1] < 0.7 * wide_bytes
