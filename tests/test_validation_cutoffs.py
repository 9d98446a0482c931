"""Tests that the train/validation split cutoff is exact without sorting all rows."""

import pytest

from tests.spark_tools import track_jobs, get_shuffle_write_metrics
from tillcast.models.encoding import seeded_row_hash, compute_validation_cutoffs


def test_cutoff_is_exact_and_shuffles_few_rows(spark):
    hashed_df = (
        spark.range(0, 100_001, 1, 2)
        .selectExpr("id % 1 AS pool", "id")
        .withColumn("draw", seeded_row_hash(["id"], 42))
    )
    with track_jobs(spark) as jobs:
        cutoffs = compute_validation_cutoffs(hashed_df, ["pool"], 0.2).collect()
    assert cutoffs == [(0, sorted(hashed_df.toArrow()["draw"].to_pylist())[20_000])]
    assert get_shuffle_write_metrics(spark, jobs)[0] < 10_000


@pytest.mark.parametrize("step", [1, 2**45])
def test_tied_hashes_stay_in_same_split(frame, step):
    hashes_by_pool = {
        "late tie": [1, 2, 2, *range(3, 10)],
        "early tie": [1, 1, 1, *range(3, 10)],
        "few": [1, 2],
    }
    hashed_df = frame(
        "pool string, draw bigint",
        *(
            (pool, step * value)
            for pool, hashes in hashes_by_pool.items()
            for value in hashes
        ),
    )
    cutoffs = dict(compute_validation_cutoffs(hashed_df, ["pool"], 0.2).collect())
    assert cutoffs == {"late tie": step, "early tie": None, "few": None}
