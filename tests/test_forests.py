"""Tests for stored tree ensembles: scoring all segments in one plan, the fit queue and the exported node table."""

import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import functions as F
from tests.spark_tools import override_conf, track_jobs, plan_of
from tillcast.models import fit_queue, regressors
from tillcast.models.boosting import build_early_stopping_gbt, build_fixed_size_gbt
from tillcast.models.fit_queue import run_fits_concurrently
from tillcast.models.learners import (
    MAX_TASK_ROWS,
    TrainingMatrix,
    fit_segments,
    count_training_tasks,
)
from tillcast.models.regressors import SegmentRegressorStore
from tillcast.models.revenue import RevenueModel
from tillcast.plans.tables import RetailTables
from tillcast.settings import BoostingSettings


def identity(rows):
    return rows


def make_noisy_rows(spark, num_rows):
    features_sql = (
        "array(float(sin(id) / 1e5), float(id % 7), float(cos(3 * id) * 1e9))"
    )
    label_sql = "1e5 * features[0] + features[1] % 3 + hash(id) / 1e9"
    return spark.range(num_rows).selectExpr(
        "'a' AS pool",
        f"{features_sql} AS features",
        f"{label_sql} AS label",
        "id AS draw",
    )


@pytest.mark.parametrize(
    "learner, size",
    [
        (GBTRegressor, {"maxIter": 3}),
        (RandomForestRegressor, {"numTrees": 3}),
        (DecisionTreeRegressor, {}),
    ],
)
def test_stored_forest_predictions_match_mllib(spark, tmp_path, learner, size):
    df = (
        make_noisy_rows(spark, 500)
        .withColumn("vector", array_to_vector("features"))
        .coalesce(1)
    )
    mllib_model = learner(featuresCol="vector", predictionCol="expected", **size).fit(
        df
    )
    model_store = SegmentRegressorStore(spark, str(tmp_path), ["pool"])
    model_store.commit_model({"pool": "a"}, mllib_model)
    scored = model_store.predict(
        mllib_model.transform(df).drop("vector"), identity, identity
    ).toPandas()
    assert scored.expected.nunique() > 10
    np.testing.assert_allclose(scored.prediction, scored.expected, rtol=0, atol=1e-12)


def test_scoring_job_count_is_independent_of_segment_count(
    spark, tmp_path, monkeypatch
):
    model_store = SegmentRegressorStore(spark, str(tmp_path), ["pool"])
    df = spark.range(100).selectExpr(
        "id", "string(id) AS pool", "array(float(id % 2)) AS features"
    )

    def add_segments_and_count_jobs(segment_ids):
        for segment_id in segment_ids:
            stump = [
                {"place": 0, "threshold": 0.5, "left": 1, "right": 2},
                {"value": segment_id},
                {"value": -segment_id},
            ]
            model_store.commit({"pool": str(segment_id)}, forest=[stump], depth=1)
        with track_jobs(spark) as jobs:
            scored = sorted(model_store.predict(df, identity, identity).collect())
        assert [row.prediction for row in scored] == [
            n * (-1) ** n if n < segment_ids.stop else None for n in range(100)
        ]
        return len(jobs)

    assert (
        add_segments_and_count_jobs(range(2))
        == add_segments_and_count_jobs(range(2, 90))
        <= 2
    )
    monkeypatch.setattr(regressors, "BROADCAST_BYTES", 100)
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan_of(model_store.predict(df, identity, identity))
        add_segments_and_count_jobs(range(90, 91))


def test_fixed_size_refit_reproduces_early_stopping_trees_on_large_segment(
    spark, tmp_path
):
    # Above 65,025 rows, MLlib computes its split points from a sample.
    matrix = TrainingMatrix(
        make_noisy_rows(spark, 270_000).withColumn("held_back", F.expr("draw % 5 = 0")),
        ["pool"],
    )
    segment = {"pool": "a", "training_rows": 270_000, "validation_cutoff": 0}
    settings = BoostingSettings(max_trees=2, max_depth=3)
    early_stop_store, refit_store = (
        SegmentRegressorStore(spark, str(tmp_path / name), ["pool"])
        for name in ("stopped", "regrown")
    )
    fit_segments(
        matrix,
        [segment],
        lambda _: build_early_stopping_gbt(settings),
        early_stop_store,
    )
    fit_segments(
        matrix,
        [segment],
        lambda _: build_fixed_size_gbt(settings, 3),
        refit_store,
        "NOT held_back",
    )
    assert refit_store.table.first().forest[:2] == early_stop_store.table.first().forest
    partition_sizes = (
        matrix.segment_rows(segment).groupBy(F.spark_partition_id()).count().collect()
    )
    assert [row["count"] for row in partition_sizes] == pytest.approx(
        [90_000] * 3, rel=0.05
    )


def test_rows_per_task_are_bounded():
    assert all(
        10**power / count_training_tasks(10**power) <= MAX_TASK_ROWS
        for power in range(13)
    )


def test_fits_bypass_straggler_in_separate_scheduler_pools_within_cluster_capacity(
    spark,
):
    capacity = fit_queue.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    others_done = threading.Event()
    pools = {}
    completion_order = []

    def fit(name):
        pools[name] = spark.sparkContext.getLocalProperty(
            fit_queue.SCHEDULER_POOL_PROPERTY
        )
        assert name != "slow" or others_done.wait(60)
        completion_order.append(name)
        if len(completion_order) == 3 * capacity:
            others_done.set()

    queue = [
        (capacity - 1, "slow"),
        *((1, fit_id) for fit_id in range(3 * capacity)),
        (2 * capacity, "huge"),
    ]
    run_fits_concurrently(
        spark, ((num_tasks, lambda name=name: fit(name)) for num_tasks, name in queue)
    )
    assert completion_order == [*range(3 * capacity), "slow", "huge"]
    assert pools["slow"] not in {
        None,
        *(pools[fit_id] for fit_id in range(3 * capacity)),
    }
    with pytest.raises(ZeroDivisionError):
        run_fits_concurrently(spark, [(1, lambda: 1 / 0)])


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return RevenueModel(RetailTables(spark, data_dir).training_data()).train()
