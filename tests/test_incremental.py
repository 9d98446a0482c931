from tests.comparison import assert_same_rows
from tillcast.plans.incremental import merge_delivery, merge_forecasts, read_daily_panel
from tillcast.plans.tables import RetailTables
from tillcast.sources.upsert_table import UpsertTable


def test_forecast_upsert_keeps_latest_values_and_is_idempotent(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path))
    schema = "store_subgroup_date_id string, total_sales double"
    first_df = frame(
        schema,
        ("S_A_2024-01-01", 1.0),
        ("S_A_2024-01-01", 1.0),
        ("S_A_2024-02-01", 2.0),
        (None, 3.0),
    )
    second_df = frame(
        schema, ("S_A_2024-01-01", 0.0), ("S_A_2024-02-01", None), ("odd", 4.0)
    )
    assert merge_forecasts(table, first_df, "first")
    assert merge_forecasts(table, second_df, "second")
    assert not merge_forecasts(table, second_df, "second")
    assert sorted(table.read().collect()) == [
        ("S_A_2024-01-01", 0, "second", 2),
        ("S_A_2024-02-01", 2, "first", 1),
        ("odd", 4, "second", 1),
    ]


def test_later_set_from_same_source_overwrites_and_replayed_set_id_is_skipped(
    spark, frame, tmp_path
):
    table = UpsertTable(spark, str(tmp_path))

    def merge(values, set_id=None):
        forecasts_df = frame(
            "store_subgroup_date_id string, total_sales double", *values.items()
        )
        return merge_forecasts(table, forecasts_df, "baseline", set_id)

    assert (
        merge({"a": 1.0}, "week 1")
        and merge({"a": 2.0, "b": 3.0})
        and not merge({"a": 1.0}, "week 1")
    )
    assert sorted(table.read().collect()) == [
        ("a", 2, "baseline", 2),
        ("b", 3, "baseline", 1),
    ]


def test_out_of_order_and_duplicate_deliveries_match_full_daily_panel(
    spark, data_dir, defined, tmp_path
):
    lines_df = RetailTables(spark, data_dir).lines()
    for delivery_id in (1, 1, 0, 1):
        delivery_df = lines_df.filter(f"pmod(transaction_id, 2) = {delivery_id}")
        merge_delivery(UpsertTable(spark, str(tmp_path)), delivery_df, delivery_id)
    panel_df = read_daily_panel(UpsertTable(spark, str(tmp_path)))
    assert set(
        panel_df.select("first_delivery", "last_delivery").distinct().collect()
    ) == {(0, 0), (0, 1), (1, 1)}
    measures_df = panel_df.drop("row_count", "first_delivery", "last_delivery")
    assert_same_rows(measures_df, defined("daily_panel").select(measures_df.columns))
