"""Check that the default booster produces the same trees as MLlib while running far fewer Spark jobs."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.spark_tools import track_jobs
from tillcast.models import default_boosting
from tillcast.models.boosting import build_early_stopping_gbt
from tillcast.models.default_boosting import NON_FINITE_ERROR, boost_segments
from tillcast.models.learners import MAX_TASK_ROWS, TrainingMatrix, fit_segments
from tillcast.models.regressors import SegmentRegressorStore
from tillcast.settings import BoostingSettings

DISTINCT_INPUTS = [
    "0",
    "sin(id)",
    "id % 7 - 3",
    "int(id % 11 = 0)",
    "greatest(0, cos(3 * id)) * 1e9",
]
# Each added feature splits the rows the same way as an existing one, so floating-point rounding breaks the tie.
TIED_INPUTS = [*DISTINCT_INPUTS, "int(id % 11 != 0)", "-(id % 7)", "round(sin(id), 1)"]


def make_noisy_rows(spark, sizes, feature_exprs=DISTINCT_INPUTS):
    pools_sql = ", ".join(
        f"IF(id < {size}, '{pool}', NULL)" for pool, size in sizes.items()
    )
    return spark.range(max(sizes.values())).selectExpr(
        f"explode(array_compact(array({pools_sql}))) AS pool",
        f"CAST(array({', '.join(feature_exprs)}) AS array<float>) AS features",
        "9 * sin(id) + id % 7 % 3 * cos(3 * id) + 4 * int(id % 11 = 0) + hash(id) / 1e9 AS label",
        "pmod(xxhash64(id), 1000000000000) AS draw",
        "id % 5 = 4 AS held_back",
    )


def make_segments(sizes, settings):
    return [
        {
            "pool": pool,
            "training_rows": size,
            "validation_cutoff": size // 5 or None,
            "boosting": settings.to_json(),
        }
        for pool, size in sizes.items()
    ]


def train_native_and_mllib_forests(
    spark, output_dir, sizes, feature_exprs, settings, task_rows=MAX_TASK_ROWS
):
    matrix = TrainingMatrix(make_noisy_rows(spark, sizes, feature_exprs), ["pool"])
    segments = make_segments(sizes, settings)
    native_store, mllib_store = (
        SegmentRegressorStore(spark, str(output_dir / name), ["pool"])
        for name in ("own", "mllib")
    )
    boost_segments(matrix, segments, native_store, task_rows)
    fit_segments(
        matrix, segments, lambda _: build_early_stopping_gbt(settings), mllib_store
    )
    return [
        dict(model_store.trained.select("pool", "forest").collect())
        for model_store in (native_store, mllib_store)
    ]


@pytest.mark.parametrize(
    "settings",
    [BoostingSettings(max_trees=8), BoostingSettings(2, 9, 0.5, 1, max_bins=40)],
)
def test_small_segments_match_mllib_exactly_including_ties(spark, tmp_path, settings):
    sizes = {"one": 1, "four": 4, "few": 90, "many": 3_000}
    actual, expected = train_native_and_mllib_forests(
        spark, tmp_path, sizes, TIED_INPUTS, settings
    )
    assert set(actual) == set(sizes) and actual == expected


@pytest.mark.parametrize("task_rows", [MAX_TASK_ROWS, 1_000])
def test_segments_with_sampled_split_points_match_mllib(
    spark, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr(default_boosting, "LINEAGE_TREES", 2)
    monkeypatch.setattr(default_boosting, "COHORT_SEGMENTS", 2)
    sizes = {"by row": 100_000, "by gap": 250_000}
    settings = BoostingSettings(max_trees=4, max_depth=3)
    actual, expected = train_native_and_mllib_forests(
        spark, tmp_path, sizes, DISTINCT_INPUTS, settings, task_rows
    )
    for pool in sizes:
        assert len(actual[pool]) == 4
        np.testing.assert_allclose(
            *(
                np.array(sum(forests[pool], []), float)
                for forests in (actual, expected)
            ),
            rtol=1e-9,
        )


@pytest.mark.parametrize("task_rows", [MAX_TASK_ROWS, 10])
def test_infinite_feature_fails_only_the_affected_segment(spark, tmp_path, task_rows):
    sizes = {"sound": 200, "broken": 200}
    model_store = SegmentRegressorStore(spark, str(tmp_path), ["pool"])
    features_with_inf = F.expr(
        "features || array(float(IF(pool = 'broken' AND held_back, 'inf', '0')))"
    )
    matrix = TrainingMatrix(
        make_noisy_rows(spark, sizes).withColumn("features", features_with_inf),
        ["pool"],
    )
    boost_segments(
        matrix,
        make_segments(sizes, BoostingSettings(max_trees=1)),
        model_store,
        task_rows,
    )
    assert dict(model_store.table.select("pool", "error").collect()) == {
        "sound": None,
        "broken": NON_FINITE_ERROR,
    }


def test_job_count_is_independent_of_small_segment_tree_count_and_large_segment_count(
    spark, tmp_path
):
    sizes = dict.fromkeys("abcd", 2_000)
    settings = BoostingSettings(max_trees=3, max_depth=2)
    matrix = TrainingMatrix(make_noisy_rows(spark, sizes), ["pool"])
    assert matrix.stored.count() == 8_000

    def count_jobs(num_segments, num_trees, task_rows):
        model_store = SegmentRegressorStore(
            spark, str(tmp_path / f"{num_segments}-{num_trees}-{task_rows}"), ["pool"]
        )
        with track_jobs(spark) as job_ids:
            boost_segments(
                matrix,
                make_segments(sizes, replace(settings, max_trees=num_trees))[
                    :num_segments
                ],
                model_store,
                task_rows,
            )
        assert [row.trees for row in model_store.table.collect()] == [
            num_trees
        ] * num_segments
        return len(job_ids)

    assert count_jobs(4, 3, MAX_TASK_ROWS) == count_jobs(4, 30, MAX_TASK_ROWS) == 4
    assert count_jobs(1, 3, 100) == count_jobs(4, 3, 100)
