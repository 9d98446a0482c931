"""Tests vectorized forest scoring against the row-by-row SQL implementation."""

import pickle

import numpy as np
import pyarrow as pa

from tests.spark_tools import plan_of
from tillcast.models import regressors
from tillcast.models.packed_forests import LOOKUP_MIN_ROWS, PackedForest, pack
from tillcast.models.regressors import SegmentRegressorStore

STUMP = [
    {"place": 0, "threshold": 0.5, "left": 1, "right": 2},
    {"value": 0.1},
    {"value": 1e9},
]
UNBALANCED_TREE = [
    {"place": 1, "threshold": -1.0, "left": 1, "right": 4},
    {"place": 0, "threshold": 2.0, "left": 2, "right": 3},
    *({"value": value} for value in (0.7, -0.3, -1e9)),
]


def test_broadcast_scoring_avoids_join_and_exactly_matches_sql_scoring(
    spark, frame, tmp_path, monkeypatch
):
    model_store = SegmentRegressorStore(spark, str(tmp_path), ["subgroup", "region"])
    model_store.commit(
        {"subgroup": "a", "region": "N"},
        forest=[STUMP, UNBALANCED_TREE, [{"value": 0.2}]] * 70,
        depth=2,
    )
    model_store.commit(
        {"subgroup": "a", "region": "S"},
        forest=[UNBALANCED_TREE],
        discarded=[STUMP],
        base=3.3,
        depth=6,
    )
    model_store.commit(
        {"subgroup": "b", "region": "N"},
        forest=[],
        discarded=[STUMP],
        base=1.0,
        depth=1,
    )
    model_store.commit({"subgroup": "b", "region": "S"}, error="no rows")
    feature_values = [-1.0, 0.5, 2.5, None, float("nan")]
    feature_arrays = [
        None,
        *([x, y] for x in feature_values for y in feature_values),
    ] * 4
    cases = [
        (subgroup, region, features)
        for features in feature_arrays
        for subgroup in ("a", "b", None)
        for region in "NS"
    ]
    schema = "id int, subgroup string, region string, features array<float>"
    df = frame(
        schema, *((row_id, *case) for row_id, case in enumerate(cases))
    ).coalesce(1)

    def score():
        return model_store.with_stages(
            model_store.with_prediction(model_store.with_prediction(df), "first", 1)
        ).drop("features")

    assert "Join" not in plan_of(model_store.predict(df, lambda df: df, lambda df: df))
    broadcast_scores = sorted(score().collect())
    assert b"tillcast" not in pickle.dumps(
        model_store._packed().value
    ), "executors need not have the package"
    monkeypatch.setattr(regressors, "BROADCAST_BYTES", 0)
    assert "Join" in plan_of(score())
    assert broadcast_scores == sorted(score().collect())


def test_leaf_lookup_matches_tree_traversal_on_large_batches():
    node_type = pa.struct(
        {
            "place": "int32",
            "threshold": "double",
            "left": "int32",
            "right": "int32",
            "value": "double",
        }
    )
    trees = pa.array(
        [STUMP, UNBALANCED_TREE, [{"value": 0.2}], UNBALANCED_TREE], pa.list_(node_type)
    )
    forest = PackedForest(*pack(trees, 0.0, 4, 2))
    num_rows = 2 * LOOKUP_MIN_ROWS + 5
    features = np.random.default_rng(0).choice(
        [-1.0, 0.5, 2.0, 2.5, np.nan], 2 * num_rows
    )
    # Without child pointers, a forest can only be scored by leaf lookup.
    lookup_forest = forest._replace(children=None)
    traversal_forest = forest._replace(sieve=None)
    for num_trees in (0, 2, 9):
        sums = (
            variant.running_sums(features, 2 * np.arange(num_rows), num_trees)
            for variant in (lookup_forest, traversal_forest)
        )
        np.testing.assert_array_equal(*sums, strict=True)
