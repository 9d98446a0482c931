"""Tests for physical plan properties that small datasets would otherwise hide."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.spark_tools import override_conf, plan_of
from tillcast.operators.features import wide_table
from tillcast.operators.outliers import remove_iqr_outliers
from tillcast.operators.panels import daily_panel, split_by_time, build_training_panel
from tillcast.plans.prepare import FeatureTables
from tillcast.plans.tables import RetailTables
from tillcast.queries import baselines, panels
from tillcast.settings import HOLDOUT
from tillcast.sources.workspace import materialize

# Simulate a cluster where no lookup table is small enough to broadcast and a hot key causes a skewed partition.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return RetailTables(spark, data_dir)


def test_backtest_date_ranges_are_pushed_down_to_scan(spark, data_dir):
    plan = plan_of(baselines.baseline_backtest(spark, data_dir))
    pushed_bounds = set(re.findall(r"ThanOrEqual\(sale_date,([\d-]+)\)", plan))
    assert pushed_bounds == {"2022-12-25", "2023-01-08", "2023-12-25", "2024-01-01"}


def test_subgroup_filter_prunes_to_one_partition(spark, frame, tmp_path):
    feature_tables = FeatureTables(spark, str(tmp_path))
    subgroups = [None, "", "a", "A", "A ", *"bcdefg"]
    feature_tables.write_wide(
        frame("subgroup string, sale_date date", *((name, None) for name in subgroups))
    )
    assert re.search(
        r"PartitionFilters: .*subgroup_bucket#\d+ = \d",
        plan_of(feature_tables.wide("A")),
    )
    assert [feature_tables.wide(name).count() for name in (None, "", "A")] == [11, 1, 1]


def test_holdout_filter_prunes_month_partitions(spark, frame, tmp_path):
    feature_tables = FeatureTables(spark, str(tmp_path))
    days = [
        None,
        date(2022, 12, 31),
        date(2023, 1, 8),
        date(2023, 1, 9),
        date(2023, 2, 1),
    ]
    feature_tables.write_wide(
        frame("subgroup string, sale_date date", *(("A", day) for day in days))
    )
    train_df, holdout_df = split_by_time(feature_tables.history(), HOLDOUT)
    assert re.search(
        r"PartitionFilters: .*sale_month#\d+ >= 202301.*sale_month#\d+ <= 202301",
        plan_of(holdout_df),
    )
    assert [
        [row.sale_date for row in df.collect()] for df in (train_df, holdout_df)
    ] == [days[1:2], days[2:3]]


def test_bucketing_avoids_panel_shuffles_and_distributes_hot_store_evenly(
    spark, tables, tmp_path
):
    wide_df = tables.wide().withColumn(
        "store_id", F.expr("IF(hash(price) % 3 = 0, 'hot', store_id)")
    )
    FeatureTables(
        spark, features_dir := str(tmp_path / "a store's history")
    ).write_wide(wide_df, buckets=8)
    bucketed_df = FeatureTables(spark.newSession(), features_dir).wide()
    assert not any(
        "Exchange" in plan_of(build_panel(bucketed_df))
        for build_panel in (build_training_panel, daily_panel)
    )
    assert_same_rows(build_training_panel(bucketed_df), build_training_panel(wide_df))
    rows_per_file = (
        bucketed_df.where("store_id = 'hot'")
        .groupBy(F.input_file_name())
        .count()
        .toPandas()["count"]
    )
    assert list(rows_per_file / rows_per_file.sum()) == pytest.approx(
        [1 / 8] * 8, rel=0.3
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_zero_filled_panel_uses_only_equi_joins(spark, data_dir):
    assert not re.search(
        "CartesianProduct|NestedLoop",
        plan_of(panels.zero_filled_panel(spark, data_dir)),
    )


def test_hot_store_triggers_skew_join_optimization(spark, tables):
    skewed_store_id = F.expr(
        "IF(pmod(transaction_id, 3) = 0, 'S0000001', string(transaction_id))"
    )
    transactions_df = materialize(
        tables["transactions"].withColumn("store_id", skewed_store_id).repartition(8),
        "hot-store",
    )
    with override_conf(spark, LARGE_TABLE_CONF):
        wide_df = wide_table(
            transactions_df,
            tables.stores,
            tables["product_master"],
            tables["product_groups"],
        )
        for joined_df in (wide_df, remove_iqr_outliers(transactions_df)):
            joined_df.collect()
            last_join = next(
                line for line in plan_of(joined_df).splitlines() if "Join" in line
            )
            assert "skew=true" in last_join
