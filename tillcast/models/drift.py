"""Feature drift between training data and forecast requests, which matters because trees cannot extrapolate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import CYCLIC_FEATURES
from tillcast.models.encoding import (
    CATEGORICAL_COLUMNS,
    RESIDUAL_COLUMN,
    SCALED_COLUMNS,
)
from tillcast.sources.workspace import materialize

CATEGORICAL_FEATURES = ["store_id", *CATEGORICAL_COLUMNS, "estacion"]
NUMERIC_FEATURES = [*CYCLIC_FEATURES, *SCALED_COLUMNS, RESIDUAL_COLUMN]
RANGE_TOLERANCE = 1e-6
# A feature with a lower training standard deviation is treated as constant, so its distance is undefined.
MIN_STDDEV = 1e-9
# Histogram bin width in standard deviations, which is also the maximum error of a numeric distance.
BIN_WIDTH = 0.004
COUNT_COLUMNS = ["training_rows", "request_rows", "null_requests", "outside_requests"]


def _unpivot_features(
    df: DataFrame, segment_cols: Sequence[str], features: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with its ``value`` cast to ``data_type``."""
    cast_cols = (F.col(name).cast(data_type) for name in features)
    return df.select(*segment_cols, *cast_cols).unpivot(
        list(segment_cols), list(features), "feature", "value"
    )


def _union_training_and_requests(
    training_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    return training_df.withColumn("is_request", F.lit(False)).union(
        requests_df.withColumn("is_request", F.lit(True))
    )


def _compute_categorical_drift(
    training_df: DataFrame, requests_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Compute the total variation distance. Cardinality is unbounded, so totals use a join rather than a window."""
    count_aggs = map(
        F.expr, ["count_if(NOT is_request) AS seen", "count_if(is_request) AS asked"]
    )
    counts_df = materialize(
        _union_training_and_requests(training_df, requests_df)
        .groupBy(*group_cols, "value")
        .agg(*count_aggs),
        "value-counts",
    )
    total_exprs = [
        "sum(seen) AS training_rows",
        "sum(asked) AS request_rows",
        "sum(nvl2(value, 0, asked)) AS null_requests",
    ]
    frequency_diff = "abs(try_divide(seen, training_rows) - try_divide(asked, request_rows - null_requests))"
    return (
        counts_df.join(
            materialize(
                counts_df.groupBy(*group_cols).agg(*map(F.expr, total_exprs)),
                "feature-counts",
            ),
            group_cols,
        )
        .groupBy(*group_cols, *COUNT_COLUMNS[:3])
        .agg(
            F.expr(
                "sum(IF(seen = 0 AND value IS NOT NULL, asked, 0)) AS outside_requests"
            ),
            F.expr(
                f"sum({frequency_diff} / 2) FILTER (WHERE value IS NOT NULL) AS distance"
            ),
        )
    )


def _compute_numeric_drift(
    training_df: DataFrame, requests_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Compute the Wasserstein distance (the area between the two CDFs) in training standard deviations.

    Outside the training range, that area is the requests' mean excess. Inside it, values are aggregated into bins on
    the map side. Few values can be many standard deviations from the mean, so the window sees few bins at any scale.
    """
    range_aggs = map(
        F.expr,
        ["min(value) AS low", "max(value) AS high", "stddev_pop(value) AS deviation"],
    )
    ranges_df = materialize(
        training_df.groupBy(*group_cols).agg(*range_aggs), "training-ranges"
    )
    bins_df = (
        _union_training_and_requests(training_df, requests_df)
        .join(
            ranges_df.withColumn(
                "unit", F.expr(f"IF(deviation >= {MIN_STDDEV}, deviation, NULL)")
            ),
            group_cols,
        )
        .withColumn(
            "within", F.expr("nvl2(value, least(greatest(value, low), high), NULL)")
        )
        .groupBy(
            *group_cols,
            F.expr(f"rint((within - low) / unit / {BIN_WIDTH}D) * {BIN_WIDTH}D AS bin"),
        )
        .agg(
            *map(
                F.expr,
                [
                    "count_if(NOT is_request) AS training_rows",
                    "count_if(is_request) AS request_rows",
                ],
            ),
            F.expr("count_if(is_request AND value IS NULL) AS null_requests"),
            F.expr(
                f"count_if(abs(value - within) > {RANGE_TOLERANCE}) AS outside_requests"
            ),
            F.expr("sum(abs(value - within) / unit) AS excess"),
        )
    )
    partition_by = f"PARTITION BY {', '.join(group_cols)}"

    def cdf_sql(count_expr: str) -> str:
        return f"try_divide(sum({count_expr}) OVER ({partition_by} ORDER BY bin), sum({count_expr}) OVER ({partition_by}))"

    cdf_diff = (
        f"abs({cdf_sql('training_rows')} - {cdf_sql('request_rows - null_requests')})"
    )
    areas_df = bins_df.withColumn(
        "area",
        F.expr(f"{cdf_diff} * (lead(bin) OVER ({partition_by} ORDER BY bin) - bin)"),
    )
    distance_expr = "sum(area) + try_divide(sum(excess), sum(request_rows - null_requests)) AS distance"
    return areas_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS), F.expr(distance_expr)
    )


def compute_feature_drift(
    training_df: DataFrame,
    requests_df: DataFrame,
    segment_cols: Sequence[str],
    categorical_cols: Sequence[str] = tuple(CATEGORICAL_FEATURES),
    numeric_cols: Sequence[str] = tuple(NUMERIC_FEATURES),
) -> DataFrame:
    """Return row counts and a drift distance per ``feature`` for each segment present in both inputs.

    Training rows must have no missing values. ``null_requests`` counts requests with a null value, which are excluded
    from the drift metrics. ``outside_requests`` counts unseen categories and numbers outside the training range.

    For categorical features, ``distance`` is the share of requests that would have to change to match the training
    distribution; for numeric features, it is how many standard deviations they would have to move on average. It is
    null if all request values are null, or if a numeric feature is constant in training.
    """
    group_cols = [*segment_cols, "feature"]
    categorical_df = _compute_categorical_drift(
        *(
            _unpivot_features(df, segment_cols, categorical_cols, "string")
            for df in (training_df, requests_df)
        ),
        group_cols,
    )
    numeric_df = _compute_numeric_drift(
        *(
            _unpivot_features(df, segment_cols, numeric_cols, "double")
            for df in (training_df, requests_df)
        ),
        group_cols,
    )
    return categorical_df.unionByName(numeric_df).filter(
        "training_rows > 0 AND request_rows > 0"
    )
