"""End-to-end tests from CSV exports to forecasts and prices, through the jobs and the CLI."""

from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tillcast.cli import main
from tillcast.plans.prepare import (
    INPUT_FINGERPRINT_FILE,
    TASKS,
    WIDE_INPUTS,
    FeatureTables,
    prepare,
)
from tillcast.sources.catalog import FileNaming

NAMING = FileNaming("shop_", {"ids": "forecast_requests"})
EXPORT_NAMES = {
    "sale_date": "DATE",
    "store_cluster": "CLUSTER",
    "product_group": "group",
}
REQUEST_IDS = [
    "S0000002_Candles_2024-01-02",
    "S0000001_Basketball_2024-01-01",
    "odd",
    "S0000001_Candles_2024-01-01",
]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """Return the directories of CSV exports with source column names and of the feature tables built from them."""
    exports_dir = tmp_path_factory.mktemp("exports")
    features_dir = tmp_path_factory.mktemp("features")
    (exports_dir / "nested").mkdir()
    for name in WIDE_INPUTS:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        table = table.rename_columns(
            [EXPORT_NAMES.get(column, column.upper()) for column in table.column_names]
        )
        pyarrow.csv.write_csv(table, exports_dir / "nested" / f"shop_{name}.csv")
    (exports_dir / "ids.csv").write_text(
        "\n".join(["STORE_SUBGROUP_DATE_ID", *REQUEST_IDS])
    )
    assert prepare(
        spark, str(exports_dir), str(features_dir), ["convert", "wide"], NAMING
    ) == ["convert", "wide"]
    assert prepare(spark, str(exports_dir), str(features_dir), TASKS, NAMING) == [
        "requests"
    ]
    return exports_dir, features_dir


def test_features_from_csv_match_sql_definition(spark, folders, defined):
    wide = FeatureTables(spark, str(folders[1])).wide().toArrow()
    expected = defined("wide_table")
    assert wide.schema.names == expected.schema.names
    assert len(wide) == len(expected)
    assert set(wide["zip"].to_pylist()) == set(expected["zip"].to_pylist())


def test_reruns_only_stale_or_incomplete_tasks(spark, folders):
    exports_dir, features_dir = folders

    def rerun():
        return prepare(spark, str(exports_dir), str(features_dir), TASKS, NAMING)

    assert rerun() == []
    (features_dir / "wide.parquet" / INPUT_FINGERPRINT_FILE).unlink()
    assert rerun() == ["wide"]
    with (exports_dir / "ids.csv").open("a") as requests_file:
        requests_file.write("\n")
    assert rerun() == ["convert", "requests"]
    with pytest.raises(ValueError, match="unknown tasks"):
        prepare(spark, str(exports_dir), str(features_dir), ["tall"])


def test_cli_runs_baseline_backtest_and_validation(
    spark, folders, data_dir, tmp_path, capsys
):
    features_dir = str(folders[1])
    output_dir = str(tmp_path)
    main(["baseline", features_dir, output_dir, "--keys", "region", "subgroup"])
    assert (
        spark.read.parquet(f"{output_dir}/baseline_forecasts.parquet")
        .filter("forecast IS NOT NULL")
        .count()
        == 3
    )
    main(["baseline-backtest", features_dir, output_dir, "--weeks", "2"])
    assert spark.read.parquet(f"{output_dir}/baseline_backtest.parquet").count() == 2
    main(["validate", data_dir, output_dir])
    assert "repeated_id: " in capsys.readouterr().out


def test_cli_converts_and_ingests_exports(spark, tmp_path, capsys):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "till.csv").write_text(
        "a,b,c,d,e,f,g,h,i\n1,2021-01-02,S1,K1,Candles,1.5,2,3,id\ncut off\n"
    )
    main(["ingest", str(exports_dir), str(tmp_path)])
    assert "till.csv" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/quarantine.parquet").collect() == [
        ("till.csv", 3, "cut off", "malformed")
    ]
    with pytest.raises(Exception, match="without 9 well-formed fields: cut off"):
        main(["convert", str(exports_dir)])
    (exports_dir / "till.csv").write_text("a,b\n1,x\n2,y\n")
    main(["convert", str(exports_dir)])
    assert spark.read.parquet(f"{exports_dir}/till.parquet").count() == 2


def test_cli_buckets_wide_table_and_computes_cycles_and_effects(
    spark, data_dir, tmp_path
):
    main(
        [
            "prepare",
            data_dir,
            output_dir := str(tmp_path),
            "--tasks",
            "wide",
            "--buckets",
            "3",
        ]
    )
    assert len(FeatureTables(spark, output_dir).wide().inputFiles()) == 3
    main(["cycles", output_dir, output_dir])
    assert (
        spark.read.parquet(f"{output_dir}/price_cycles.parquet")
        .filter("subgroup = 'Candles'")
        .count()
        == 5
    )
    main(
        [
            "effects",
            data_dir,
            output_dir,
            "--keys",
            "subgroup",
            "--days",
            "2023-01-02",
            "2023-01-03",
        ]
    )
    assert (
        spark.read.parquet(f"{output_dir}/effects.parquet")
        .filter("factor = 'weekday'")
        .count()
        == 2
    )
