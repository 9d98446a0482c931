"""Tests that feature arrays are built with expressions that support code generation."""

from tests.spark_tools import plan_of
from tillcast.models.encoding import one_hot_sql


def test_one_hot_encoding_avoids_lambdas_and_flags_only_known_levels(frame):
    cases = [
        (levels, value)
        for levels in (None, [], ["a"], ["a", "b", "c"])
        for value in (None, *"abcd")
    ]
    df = frame("kind_levels array<string>, kind string", *cases).repartition(2)
    encoded_df = df.selectExpr("*", f"{one_hot_sql('kind')} AS hot")
    assert "lambda" not in plan_of(encoded_df)
    for levels, value, one_hot in encoded_df.collect():
        assert one_hot == (
            None if levels is None else [int(level == value) for level in levels]
        )
