"""Tests for concurrent access to broadcast forests."""

from tests.test_packed_forests import STUMP
from tillcast.models.regressors import SegmentRegressorStore
from tillcast.sources.workspace import run_concurrently


def test_concurrent_steps_share_one_broadcast(spark, tmp_path):
    model_store = SegmentRegressorStore(spark, str(tmp_path), ["subgroup"])
    model_store.commit({"subgroup": "a"}, forest=[STUMP], depth=1)
    first, second = run_concurrently(spark, model_store._packed, model_store._packed)
    assert first is second and list(first.value) == [("a",)]
