import csv
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import EXPORT_LINES
from tests.spark_tools import override_conf
from tillcast.plans.incremental import merge_partial_aggregates
from tillcast.plans.ingest import ingest_exports
from tillcast.sources.catalog import Catalog, FileNaming
from tillcast.sources.filesystem import exists
from tillcast.sources.schemas import STORE_CLUSTERS, TRANSACTIONS, SchemaError
from tillcast.sources.till_exports import read_export_lines
from tillcast.sources.upsert_table import UpsertTable
from tillcast.sources.workspace import (
    run_concurrently,
    materialize,
    read_table,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
    write_table,
)


def save_csv(path: Path, *records) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(records)


def test_schema_ignores_case_resolves_aliases_and_reports_missing_columns(frame):
    df = frame("STORE_ID int, Cluster string, extra int", (7, "C1", 0))
    assert STORE_CLUSTERS.conform(df).first().asDict() == {
        "store_id": "7",
        "store_cluster": "C1",
    }
    with pytest.raises(
        SchemaError, match="stores_clusters lacks required columns: store_cluster"
    ):
        STORE_CLUSTERS.conform(df.drop("Cluster"))


def test_schema_preserves_timestamp_dates_and_parses_strings_strictly(spark):
    def conform_values(date_sql, amount_sql):
        null_columns = [
            f"NULL AS {name}"
            for name in TRANSACTIONS.required
            if name not in ("sale_date", "total_sales")
        ]
        df = TRANSACTIONS.conform(
            spark.range(1).selectExpr(
                f"{date_sql} AS DATE", f"{amount_sql} AS total_sales", *null_columns
            )
        )
        return df.select("sale_date", "total_sales").first()

    with override_conf(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert conform_values(
            "TIMESTAMP_NTZ '2021-03-04 23:59:59.999999'", "' 2.5'"
        ) == ("2021-03-04", 2.5)
    assert conform_values("DATE '2021-03-04'", "'NaN'") == ("2021-03-04", None)
    assert conform_values("'2021-03-04 00:00:00'", "'1d'") == (
        "2021-03-04 00:00:00",
        None,
    )


def test_catalog_discovers_tables_recursively(spark, frame, tmp_path):
    for path in (
        "x_top.parquet",
        "a/b/x_deep.parquet",
        "ids.parquet",
        "a/twice.parquet",
        "c/x_twice.parquet",
    ):
        frame("origin string", (path,)).write.parquet(str(tmp_path / path))
    catalog = Catalog(spark, str(tmp_path), FileNaming("x_", {"ids": "asked"}))
    assert catalog.names() == ["asked", "deep", "top", "twice"]
    assert catalog["deep"].first().origin == "a/b/x_deep.parquet"
    with pytest.raises(ValueError, match="several tables"):
        catalog.path("twice")
    with pytest.raises(FileNotFoundError):
        catalog.path("absent")
    Catalog(spark, str(tmp_path / "a"), FileNaming("x_")).register_views()
    assert spark.sql("SELECT origin FROM twice").first().origin == "a/twice.parquet"


def test_ingest_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    export_path = tmp_path / "in" / "2021" / "a+b c%.csv"
    export_path.parent.mkdir(parents=True)
    export_path.write_text("\n".join(EXPORT_LINES) + "\n")
    lines_df = read_export_lines(spark, str(tmp_path / "in"))
    assert sorted(lines_df.collect()) == [
        ("2021/a+b c%.csv", *line) for line in enumerate(EXPORT_LINES, start=1)
    ]
    for _ in range(2):
        result = ingest_exports(
            lines_df, str(tmp_path / "accepted"), str(tmp_path / "quarantine")
        )
    by_status_df = (
        result.lines().groupBy("status").agg(F.sort_array(F.collect_list("line_no")))
    )
    assert dict(by_status_df.collect()) == {
        "ok": [2, 3, 4, 14],
        "bad_number": [5, 6, 7, 8, 9, 12],
        "bad_date": [10],
        "malformed": [11, 13, 15],
    }
    assert result.accepted.filter("line_no = 4").first()[2:] == (
        None,
        None,
        None,
        " ",
        'a "b", c',
        -0.5,
        2,
        3,
        '"',
    )
    assert all(
        row.line_text == EXPORT_LINES[row.line_no - 1]
        for row in result.quarantine.collect()
    )


def test_upserts_are_atomic_idempotent_and_rewrite_only_affected_partitions(
    spark, frame, tmp_path
):
    table = UpsertTable(spark, str(tmp_path))

    def sum_by_key(existing_df, updates_df):
        return (
            existing_df.union(updates_df)
            .groupBy("key")
            .agg(F.sum("amount").alias("amount"))
        )

    def merge(batch_id, *rows, combine=sum_by_key):
        return table.merge(
            batch_id,
            frame("key int, amount bigint", *rows),
            combine,
            F.expr("key div 10"),
        )

    with pytest.raises(FileNotFoundError):
        table.read()
    assert merge("nothing") and table.read().isEmpty()
    assert merge("first", (1, 5), (11, 7))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped halfway"):
        merge(
            "second",
            (1, 1),
            combine=lambda existing_df, updates_df: existing_df.filter(
                "raise_error('stopped halfway') IS NULL"
            ),
        )
    assert sorted(table.read().collect()) == [(1, 5), (11, 7)]

    assert merge("second", (1, 1), (2, 2))
    assert not merge("second", (1, 1), (2, 2))
    assert table.applied() == ["nothing", "first", "second"]
    assert sorted(table.read().collect()) == [(1, 6), (2, 2), (11, 7)]
    assert sorted(snapshot_df.collect()) == [(1, 5), (11, 7)]
    assert [Path(path).name for path in table.superseded()] == ["part=0"]


def test_append_compacts_only_above_threshold_and_expire_removes_only_own_files(
    spark, frame, tmp_path
):
    def append(table, batch_id, *keys):
        batch_df = frame("key int, amount bigint", *((key, 1) for key in keys))
        return table.append(
            batch_id,
            batch_df,
            lambda df: merge_partial_aggregates(df, ["key"]),
            F.expr("key div 10"),
            max_pieces=2,
        )

    append(UpsertTable(spark, str(tmp_path)), "an earlier/run", 1, 2)
    table = UpsertTable(spark, str(tmp_path))
    assert append(table, "late line", 1, 11) and not append(
        table, "an earlier/run", 1, 2
    )
    assert table.superseded() == []
    append(table, "compacting", 1)
    assert len(table.superseded()) == 2
    table.expire(retained_commits=1)
    assert len(table.superseded()) == 1
    assert sorted(table.read().collect()) == [(1, 3), (2, 1), (11, 1)]


def test_write_table_does_not_overwrite_unrelated_files(frame, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(frame("n int", (1,)), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_empty_partitioned_table_can_be_read_back(spark, frame, tmp_path):
    write_table(frame("part int, amount double"), str(tmp_path), ["part"])
    assert read_table(spark, str(tmp_path)).columns == ["part", "amount"]


def test_materialize_writes_to_shared_folder(spark, frame):
    (file,) = materialize(frame("n int", (1,)), "probe").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_scratch_scope_removes_only_its_own_folders(spark):
    existing_dir = create_scratch_folder(spark, "before")
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "inside")
        )
        assert exists(spark, scoped_dir)
    assert [
        exists(spark, path)
        for path in (existing_dir, scoped_dir, create_scratch_folder(spark, "after"))
    ] == [True, False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
