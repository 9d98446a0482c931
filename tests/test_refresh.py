"""Tests that incremental refreshes of the wide table match a full rebuild as input files change."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, connect
from tillcast.cli import main
from tillcast.plans.prepare import FeatureTables
from tillcast.plans.refresh import (
    LOOKUP_TABLES,
    RefreshRun,
    refresh_wide,
    read_refreshed_wide,
)
from tillcast.queries.definitions import build_sql_definition
from tillcast.sources.commit_log import CommitLog


def test_refresh_rewrites_only_affected_months_and_matches_full_rebuild(
    spark, data_dir, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inputs"
    sales_dir = tmp_path / "sales [100%]"
    output_dir = tmp_path / "features"
    input_dir.mkdir()
    (sales_dir / "late").mkdir(parents=True)
    for name in [*LOOKUP_TABLES, "forecast_requests"]:
        pq.write_table(
            pq.read_table(Path(data_dir, f"{name}.parquet")),
            input_dir / f"{name}.parquet",
        )
    transactions = pq.read_table(Path(data_dir, "transactions.parquet"))

    def write_sales_file(name, *sale_dates):
        batch = (
            transactions[: len(sale_dates)]
            .drop_columns("sale_date")
            .append_column("sale_date", pa.array(sale_dates, pa.string()))
        )
        pq.write_table(batch, sales_dir / f"{name}.parquet")

    def refresh_and_verify():
        run = refresh_wide(
            spark, str(input_dir), str(output_dir), sales_dir=str(sales_dir)
        )
        connection = connect(str(input_dir))
        connection.register(
            "transactions",
            pa.concat_tables(map(pq.read_table, sales_dir.rglob("*.parquet"))),
        )
        assert_same_rows(
            FeatureTables(spark, str(output_dir)).wide(),
            connection.sql(build_sql_definition("wide_table")),
        )
        return run

    def get_partition_files(month):
        return {
            path
            for path in FeatureTables(spark, str(output_dir)).wide().inputFiles()
            if f"part={month}/" in path
        }

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    assert refresh_wide(
        spark, str(input_dir), str(output_dir), sales_dir=str(sales_dir)
    ) == RefreshRun(1, [], [])
    write_sales_file("january", "2021-01-05", "2021-01-05", "soon")
    write_sales_file("february", "2021-02-01", "2021-03-01")
    write_sales_file("empty")
    assert refresh_and_verify() == RefreshRun(2, [0, 202101, 202102, 202103], [])
    null_date_files = get_partition_files(0)

    write_sales_file("late/a line", "2021-01-31")
    write_sales_file("february", "2021-02-01", "2021-02-02", "2021-02-03")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CommitLog, "try_append", raise_interrupt)
        refresh_and_verify()
    assert (
        refresh_and_verify() == RefreshRun(3, [202101, 202102], [202103])
        and get_partition_files(0) == null_date_files != set()
    )
    (sales_dir / "february.parquet").unlink()
    assert refresh_and_verify() == RefreshRun(4, [], [202102])
    last_runs_df = read_refreshed_wide(spark, str(output_dir)).selectExpr(
        "string(sale_month)", "last_run"
    )
    assert set(last_runs_df.collect()) == {(None, 2), ("2021-01-01", 3)}

    stores = pq.read_table(input_dir / "stores.parquet")
    updated_stores = stores.drop_columns("brand").append_column(
        "brand", pc.utf8_upper(stores["brand"])
    )
    pq.write_table(updated_stores, input_dir / "stores.parquet")
    assert refresh_and_verify() == RefreshRun(5, [0, 202101], [])


def test_cli_refresh_of_single_file_is_idempotent(
    spark, data_dir, defined, tmp_path, capsys
):
    for _ in range(2):
        main(["refresh", data_dir, str(tmp_path)])
    assert capsys.readouterr().out.endswith("run 2 rewrote [] and removed []\n")
    feature_tables = FeatureTables(spark, str(tmp_path))
    assert_same_rows(
        feature_tables.wide("Candles"),
        defined("wide_table").filter(pc.field("subgroup") == "Candles"),
    )
    with pytest.raises(FileExistsError):
        feature_tables.write_wide(feature_tables.wide())
