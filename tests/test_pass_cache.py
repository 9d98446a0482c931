"""Tests for caching the row blocks read by boosting passes."""

from tillcast.models.default_boosting import _apply_trees


def test_blocks_are_cached_deserialized_and_can_spill_to_disk(spark):
    blocks_rdd = _apply_trees(
        spark.sparkContext.parallelize([(0, ()), (1, ())], 1), {0: []}
    )
    storage_level = blocks_rdd.getStorageLevel()
    assert (
        blocks_rdd.collect() == [(0, ())]
        and storage_level.deserialized
        and storage_level.useDisk
    )
    blocks_rdd.unpersist()
