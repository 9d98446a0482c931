"""Tests in-task feature permutation against the fallback that replicates each row per feature."""

from tests.comparison import assert_same_rows
from tests.planted import planted_history
from tests.spark_tools import track_jobs, plan_of, get_shuffle_write_metrics
from tillcast.models import regressors
from tillcast.models.importance import _with_permuted_features, permutation_importance
from tillcast.models.revenue import RevenueModel
from tillcast.models.training_data import TrainingData
from tillcast.settings import BoostingSettings, ForecastSettings


def test_permutation_assigns_previous_row_features_in_one_shuffle(spark):
    pool_sql = (
        "CASE WHEN id = 0 THEN 'one' WHEN id < 4 THEN 'three' ELSE 'many' END AS pool"
    )
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        pool_sql, "id AS total_sales", "array(id) AS features", "id AS draw"
    )
    with track_jobs(spark) as jobs:
        actual = [
            (row.total_sales, *row.donated)
            for row in _with_permuted_features(df, ["pool"]).collect()
        ]
    sort_keys = dict(df.selectExpr("draw", "xxhash64(draw)").collect())
    cycles = [
        sorted(row_ids, key=sort_keys.get)
        for row_ids in ([0], range(1, 4), range(4, 20_000))
    ]
    assert sorted(actual) == sorted(
        (row_id, cycle[i - 1]) for cycle in cycles for i, row_id in enumerate(cycle)
    )
    assert get_shuffle_write_metrics(spark, jobs)[0] < 1.2 * 20_000


def test_in_task_permutation_matches_row_replication_fallback(spark, monkeypatch):
    settings = ForecastSettings(boosting=BoostingSettings(max_trees=3))
    model = RevenueModel(TrainingData(spark, planted_history(spark), settings)).train()
    in_task_df = permutation_importance(model)
    assert "MapInArrow" in plan_of(in_task_df)
    monkeypatch.setattr(regressors, "BROADCAST_BYTES", 0)
    assert_same_rows(in_task_df, permutation_importance(model))
