"""Tests for the on-disk layout of features in the training matrix."""

import pytest

from tests.comparison import assert_same_rows
from tests.planted import planted_history
from tillcast.models.learners import MAX_FLAT_FEATURES, TrainingMatrix
from tillcast.models.revenue import RevenueModel
from tillcast.models.training_data import TrainingData


def has_array_columns(df):
    return any(
        "array" in dtype
        for _, dtype in df.sparkSession.read.parquet(df.inputFiles()[0]).dtypes
    )


@pytest.mark.parametrize("width", [3, MAX_FLAT_FEATURES, MAX_FLAT_FEATURES + 1])
def test_feature_arrays_of_any_length_round_trip(frame, width):
    arrays = {
        "null": None,
        "empty": [],
        "gaps": [None, 0.5, None],
        "longest": list(map(float, range(width))),
    }
    stored_df = TrainingMatrix(
        frame("pool string, features array<float>", *arrays.items()), ["pool"], width
    ).stored
    assert stored_df.dtypes == [
        ("pool", "string"),
        ("features", "array<float>"),
        ("segment_hash", "bigint"),
    ]
    assert dict(stored_df.drop("segment_hash").collect()) == arrays
    assert has_array_columns(stored_df) == (width > MAX_FLAT_FEATURES)


def test_model_stores_all_features_as_scalar_columns(spark):
    model = RevenueModel(TrainingData(spark, planted_history(spark))).prepare()
    assert not has_array_columns(model.matrix.stored)
    assert_same_rows(
        model.matrix.stored.drop("label", "segment_hash"), model.training_rows()
    )
