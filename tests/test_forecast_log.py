"""Tests for concurrent writes to the commit log and the forecast table built on it."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

from tillcast.plans.forecast_log import ForecastLog
from tillcast.sources.commit_log import Commit, CommitLog
from tillcast.sources.filesystem import ManagedFolder
from tillcast.sources.upsert_table import UpsertTable
from tillcast.sources.workspace import run_concurrently

JANUARY = "S_A_2024-01-01"
FEBRUARY = "S_A_2024-02-01"
FORECAST_SETS = {
    "a": {JANUARY: 1.0, FEBRUARY: 2.0},
    "b": {JANUARY: 1.0, "odd": 4.0},
    "c": {JANUARY: 5.0, "S_B_2024-01-01": 6.0},
}


@pytest.fixture
def forecasts(frame):
    return lambda values: frame(
        "store_subgroup_date_id string, total_sales double", *values.items()
    )


def test_each_commit_number_is_claimed_by_exactly_one_writer(spark, tmp_path):
    def commit_with_retry(label):
        log = CommitLog(spark, str(tmp_path))
        while not log.has(label, latest := log.newest()):
            if log.try_append(Commit(latest.number + 1, label), latest):
                return latest.number + 1

    labels = [f"step {number // 2}" for number in range(40)]
    with ThreadPoolExecutor(8) as pool:
        committed = sorted(
            (number, label)
            for number, label in zip(pool.map(commit_with_retry, labels), labels)
            if number
        )
    assert [
        (commit.number, commit.label)
        for commit in CommitLog(spark, str(tmp_path)).all()
    ] == committed
    assert sorted(label for _, label in committed) == sorted(set(labels))
    assert not list(tmp_path.rglob(".draft*"))


def test_concurrent_writes_match_serial_merges_in_commit_order(
    spark, forecasts, tmp_path
):
    log = ForecastLog(spark, str(tmp_path))
    writes = []
    assert log.read().collect() == log.history().collect() == []
    for source, values in FORECAST_SETS.items():
        writer = ForecastLog(spark, str(tmp_path))
        writes.append(
            partial(
                writer.publish, forecasts(values), source, seen=writer.newest_commit()
            )
        )
    assert sorted(run_concurrently(spark, *writes, writes[0])) == [
        False,
        True,
        True,
        True,
    ]

    history = log.history().collect()
    snapshot = {}
    expected = []
    for number, source in sorted({(row.commit_no, row.source) for row in history}):
        for key, value in FORECAST_SETS[source].items():
            expected.append(
                (source, key, number, value, *snapshot.get(key, (None, None)))
            )
            snapshot[key] = source, value
        assert {
            key: (source, value)
            for key, value, source in log.read(as_of=number).collect()
        } == snapshot
    assert number == 3 and sorted(history) == sorted(
        (*row, snapshot[row[1]][0] == row[0]) for row in expected
    )
    assert (
        len(list((tmp_path / "data").iterdir())) == 3
    ), "attempts that lost leave no files"

    assert not any(
        log.publish(forecasts(values), name)
        for name, values in [*FORECAST_SETS.items(), ("d", {JANUARY: None})]
    )
    writer.table.expire(retained_commits=1)
    assert sorted(log.history().collect()) == sorted(history)


def test_interrupted_write_leaves_table_unchanged_and_does_not_block_other_writers(
    spark, forecasts, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    log = ForecastLog(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ManagedFolder, "try_move", raise_interrupt)
        ForecastLog(spark, str(tmp_path)).publish(forecasts(FORECAST_SETS["a"]), "a")
    assert log.read().isEmpty() and log.publish(forecasts({"odd": 1.0}), "b")
    assert log.history().collect() == [("b", "odd", 1, 1.0, None, None, True)]


def test_stale_merge_is_recomputed_only_if_its_partitions_changed(
    spark, frame, tmp_path
):
    table = UpsertTable(spark, str(tmp_path))
    combine_calls = []

    def merge(label, key, base_commit=None):
        def sum_amounts(existing_df, updates_df):
            combine_calls.append(label)
            return (
                existing_df.union(updates_df)
                .groupBy("key")
                .agg(F.sum("amount").alias("amount"))
            )

        assert table.merge(
            label,
            frame("key int, amount bigint", (key, 1)),
            sum_amounts,
            F.col("key"),
            seen=base_commit,
        )

    merge("first", 1)
    stale_commit = table.log.newest()
    merge("elsewhere", 2)
    merge("beside it", 1, stale_commit)
    merge("behind it", 1, stale_commit)
    assert combine_calls == ["beside it", "behind it", "behind it"]
    assert sorted(table.read().collect()) == [(1, 3), (2, 1)]
