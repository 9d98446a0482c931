"""Tests single-task early-stopping boosting of small segments against the distributed passes used for large ones."""

from tests.spark_tools import track_jobs
from tests.test_default_boosting import make_noisy_rows, make_segments
from tillcast.models.learners import MAX_TASK_ROWS, TrainingMatrix
from tillcast.models.patient_boosting import (
    CHECKPOINT_INTERVAL,
    boost_with_early_stopping,
)
from tillcast.models.regressors import SegmentRegressorStore
from tillcast.settings import BoostingSettings


def test_single_task_boosting_matches_distributed_boosting_without_a_job_per_tree(
    spark, tmp_path
):
    sizes = {"four": 4, "few": 90, "many": 2_000}
    num_trees = CHECKPOINT_INTERVAL + 1
    matrix = TrainingMatrix(
        make_noisy_rows(spark, sizes).withColumnRenamed("label", "total_sales"),
        ["pool"],
    )
    segments = make_segments(
        sizes, BoostingSettings(max_trees=num_trees, max_depth=3, patience=3)
    )

    def train_and_count_jobs(task_rows):
        model_store = SegmentRegressorStore(
            spark, str(tmp_path / str(task_rows)), ["pool"]
        )
        with track_jobs(spark) as jobs:
            boost_with_early_stopping(
                matrix, segments, model_store, block_rows=300, task_rows=task_rows
            )
        return {row.pool: row for row in model_store.table.collect()}, len(jobs)

    (distributed, distributed_jobs), (single_task, single_task_jobs) = (
        train_and_count_jobs(4),
        train_and_count_jobs(MAX_TASK_ROWS),
    )
    assert (
        set(single_task) == set(sizes)
        and single_task == distributed
        and single_task["many"].trees == num_trees
    )
    assert single_task_jobs < distributed_jobs - num_trees
