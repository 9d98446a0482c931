"""Tests for revenue model persistence, resumed training and variants, using synthetic sales history."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.planted import LIST_PRICES, planted_history, planted_requests
from tillcast.models.importance import permutation_importance
from tillcast.models.revenue import RevenueModel
from tillcast.models.training_data import TrainingData
from tillcast.operators import pricing
from tillcast.plans.backtest import Backtest
from tillcast.plans.forecast import (
    forecast_requests,
    run_forecast,
    train_models,
    build_training_summary,
)
from tillcast.plans.prepare import FeatureTables
from tillcast.settings import BoostingSettings, ForecastSettings


@pytest.fixture(scope="module")
def features_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("planted"))
    FeatureTables(spark, path).write_wide(planted_history(spark).coalesce(1))
    FeatureTables(spark, path).write_requests(planted_requests(spark).coalesce(1))
    return path


@pytest.fixture(scope="module")
def history(spark, features_dir):
    return FeatureTables(spark, features_dir).wide()


@pytest.fixture(scope="module")
def requests(spark, features_dir):
    return FeatureTables(spark, features_dir).requests()


@pytest.fixture(scope="module")
def model(spark, history):
    return RevenueModel(TrainingData(spark, history.repartition(5))).train()


@pytest.fixture(scope="module")
def answers(model, requests):
    return forecast_requests(model, requests).toArrow()


def test_forecasts_reflect_store_and_subgroup_effects(answers):
    revenue = {
        row["store_subgroup_date_id"][:-11]: row["total_sales"]
        for row in answers.to_pylist()
    }
    assert revenue["S1_Rugs"] < revenue["S3_Rugs"] < revenue["S2_Rugs"]
    assert revenue["S1_Rugs"] < revenue["unknown_Rugs"] < revenue["S2_Rugs"]
    assert revenue["S2_Cups"] < revenue["S2_Rugs"]


def test_resumed_training_matches_uninterrupted_run(
    spark, features_dir, requests, answers, tmp_path
):
    partial_model = train_models(spark, features_dir, str(tmp_path), max_segments=1)
    assert sorted(row.status for row in partial_model.report().collect()) == [
        "ok",
        "untrained",
        "untrained",
    ]
    mtimes = {
        path: path.stat().st_mtime_ns
        for extension in ("parquet", "json")
        for path in tmp_path.rglob(f"*.{extension}")
    }
    Path(tmp_path, "regressors", "segments", ".half-written.json.draft").write_text(
        '{"subgroup": "cut off'
    )

    train_models(spark, features_dir, str(tmp_path))
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    reloaded_model = RevenueModel.load(spark, str(tmp_path))
    assert reloaded_model.regressors.table.count() == len(LIST_PRICES)
    assert_same_rows(
        forecast_requests(reloaded_model, requests), answers, tolerance=1e-12
    )
    assert all(
        row.train_r2 > 0.95 for row in build_training_summary(reloaded_model).collect()
    )
    with pytest.raises(ValueError, match="other settings"):
        train_models(
            spark, features_dir, str(tmp_path), ForecastSettings(grain="daily")
        )
    FeatureTables(spark, str(tmp_path / "newer")).write_wide(
        planted_history(spark).limit(9)
    )
    with pytest.raises(ValueError, match="other feature tables"):
        train_models(spark, str(tmp_path / "newer"), str(tmp_path))


def test_failed_and_skipped_segments_are_reported_without_affecting_others(
    spark, history, requests, answers, tmp_path
):
    feature_tables = FeatureTables(spark, str(tmp_path))
    feature_tables.write_wide(
        history.withColumn(
            "total_sales", F.expr("IF(subgroup = 'Cups', 1e200, total_sales)")
        )
    )
    feature_tables.write_requests(requests)
    run = run_forecast(
        spark, str(tmp_path), str(tmp_path), ForecastSettings(max_subgroups=2)
    )
    statuses = dict(run.answers.select("subgroup", "status").collect())
    assert statuses == {"Cups": "failed", "Rugs": "ok", "Vases": "skipped"}
    assert "too large" in run.segment_report.where("status = 'failed'").first().error
    assert run.missing.count() == 8
    assert_same_rows(
        run.answers.where("subgroup = 'Rugs'"),
        spark.createDataFrame(answers).where("subgroup = 'Rugs'"),
    )


def test_validation_curves_match_stored_model_errors_at_final_tree(spark, history):
    settings = ForecastSettings(boosting=BoostingSettings(max_trees=3))
    model = RevenueModel(TrainingData(spark, history, settings)).train()
    predictions_df = model.predict(model.data.rows, ["subgroup", "total_sales"])
    sse_by_subgroup = dict(
        predictions_df.groupBy("subgroup")
        .agg(F.expr("sum(pow(total_sales - forecast, 2))"))
        .collect()
    )
    final_metrics = (
        model.validation_curves().join(model.trained, ["subgroup", "trees"]).collect()
    )
    assert len(final_metrics) == len(LIST_PRICES)
    for row in final_metrics:
        fit_row_count = row.training_rows - row.validation_rows
        reported_sse = (
            row.fit_rmse**2 * fit_row_count
            + row.validation_rmse**2 * row.validation_rows
        )
        assert sse_by_subgroup[row.subgroup] == pytest.approx(reported_sse)


def test_permutation_importance_identifies_informative_features(model):
    importance = permutation_importance(model).toPandas()
    for _, group in importance.sort_values("importance_rank").groupby("subgroup"):
        assert list(group.importance_rank) == list(range(1, 20))
        assert {"store_id", "quantity"} <= set(
            group.feature[:3]
        ) and "residuos_precio" in set(group.feature[:4])
        assert set(
            group.query(
                "feature in ('store_type', 'brand_house', 'loyalty_count')"
            ).importance
        ) == {0}
    grouped_predictions = model.predict(
        model.data.rows, ["subgroup", "total_sales"]
    ).groupBy("subgroup")
    expected_rmse = dict(
        grouped_predictions.agg(
            F.expr("sqrt(avg(pow(total_sales - forecast, 2)))")
        ).collect()
    )
    assert dict(zip(importance.subgroup, importance.base_rmse)) == pytest.approx(
        expected_rmse
    )


def test_mllib_failure_is_recorded_and_retried_on_next_run(spark, history, requests):
    # Poisson regression rejects negative labels.
    refunds_df = history.withColumn(
        "total_sales", F.expr("IF(subgroup = 'Cups', -total_sales, total_sales)")
    )
    data = TrainingData(spark, refunds_df.where("subgroup != 'Vases'"))
    poisson_model = RevenueModel(
        data, GeneralizedLinearRegression(family="poisson", regParam=0.1)
    ).train()
    statuses = dict(
        forecast_requests(poisson_model, requests)
        .select("subgroup", "status")
        .collect()
    )
    assert statuses == {"Cups": "failed", "Rugs": "ok", "Vases": "no_history"}
    retried_model = RevenueModel(data, LinearRegression(regParam=0.1)).train()
    assert (
        retried_model.report().select("status", "error").collect() == [("ok", None)] * 2
    )
    assert retried_model.trained.count() == 2


def test_pooled_model_outperforms_mean_baseline_in_every_subgroup(spark, history):
    pooled_model = RevenueModel(
        TrainingData(spark, history, ForecastSettings(pooled=True))
    ).train()
    assert pooled_model.regressors.table.count() == 1
    assert [
        row.train_r2 > 0.9 for row in build_training_summary(pooled_model).collect()
    ] == [True] * len(LIST_PRICES)


def test_regional_backtest_has_no_leakage_from_holdout_or_other_regions(
    history, requests
):
    def forecast_south_region(history_df):
        backtest = Backtest.train(
            history_df, requests, settings=ForecastSettings(by_region=True)
        )
        return backtest.forecasts().where("region = 'South'").drop("actual")

    factor = F.expr("IF(sale_date >= '2023-01-01' OR region = 'North', 9, 1)")
    perturbed_df = history.withColumns(
        {name: F.col(name) * factor for name in ("price", "total_sales")}
    )
    assert_same_rows(
        forecast_south_region(perturbed_df), forecast_south_region(history)
    )


@pytest.mark.parametrize("move_ratios", [False, True])
def test_optimal_price_stays_below_synthetic_demand_drop(
    frame, model, requests, move_ratios
):
    rugs_df = model.data.priced(requests.where("subgroup = 'Rugs'"))
    bounds_df = frame(
        "subgroup string, status string, curve_price double, residual_mean double, price_lo double, price_hi double",
        ("Rugs", "ok", 50.0, 0.0, 42.0, 58.0),
    )
    optimum = pricing.find_optimal_prices(
        rugs_df, bounds_df, ["subgroup"], model.scorer(["request_no"], move_ratios)
    ).first()
    assert 1 < optimum.optimal_residual < 3.5
    assert optimum.uplift > 0


def test_request_price_comes_from_curve_or_weekday_average(
    spark, model, history, requests
):
    def get_priced_request(price_source):
        data = TrainingData(
            spark, None, ForecastSettings(price_source=price_source), model.data.folder
        )
        return data.priced(requests).where("subgroup = 'Rugs'").first()

    curve_row = get_priced_request("curve")
    weekday_row = get_priced_request("weekday")
    assert (curve_row.residuos_precio, curve_row.avg_price_ratio) == (
        0,
        curve_row.curve_price / 50,
    )
    avg_friday_price = (
        history.where("subgroup = 'Rugs' AND weekday(sale_date) = 4")
        .agg(F.avg("price"))
        .first()[0]
    )
    assert weekday_row.price == pytest.approx(avg_friday_price)
