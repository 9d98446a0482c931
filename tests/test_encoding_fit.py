"""Tests for fitting scaling statistics and category levels per segment."""

from tests.spark_tools import plan_of
from tillcast.models.encoding import (
    CATEGORICAL_COLUMNS,
    LABEL_COLUMN,
    RESIDUAL_COLUMN,
    SCALED_COLUMNS,
    fit_encoding,
)


def test_scaling_stats_avoid_object_hash_aggregate_and_levels_are_fitted_per_key(spark):
    df = spark.range(12).selectExpr(
        "IF(id < 6, 'a', NULL) AS subgroup",
        *(
            f"double(id) AS {name}"
            for name in [LABEL_COLUMN, RESIDUAL_COLUMN, *SCALED_COLUMNS]
        ),
        *(f"string(nullif(id div 4, 0)) AS {name}" for name in CATEGORICAL_COLUMNS),
    )
    encoding_df = fit_encoding(df, ["subgroup"])
    plan_nodes = plan_of(encoding_df).split("\n\n")[1:]
    assert not [
        node
        for node in plan_nodes
        if "ObjectHashAggregate" in node and "stddev_pop" in node
    ]
    actual = encoding_df.select(
        "subgroup", "training_rows", "quantity_mean", "store_type_levels"
    ).orderBy("subgroup")
    assert list(map(tuple, actual.collect())) == [
        (None, 6, 8.5, ["1", "2"]),
        ("a", 6, 2.5, ["1"]),
    ]
