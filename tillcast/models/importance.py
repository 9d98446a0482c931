"""Permutation feature importance: the increase in a revenue model's error when a single feature is permuted."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.models.encoding import LABEL_COLUMN
from tillcast.models.packed_forests import (
    EXACT_SUM_TYPE,
    compute_permuted_squared_errors,
)
from tillcast.models.revenue import RevenueModel
from tillcast.sources.workspace import materialize

# Decimal sums are order-independent, so a feature that changes no prediction has an importance of exactly 0.
SQUARED_ERROR_TYPE = f"decimal({EXACT_SUM_TYPE.precision}, {EXACT_SUM_TYPE.scale})"
# Each key's rows are split into 2 ** BUCKET_BITS hash buckets, which are sorted in parallel.
BUCKET_BITS = 8


def _with_permuted_features(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add a ``donated`` column with the previous row's features, ordering each key's rows cyclically by ``draw`` hash.

    The last row of each bucket (``arc``) is also copied to the next bucket, so a single shuffle colocates every row
    with its predecessor.
    """
    hashed_df = df.selectExpr(*keys, LABEL_COLUMN, "features", "xxhash64(draw) AS turn")
    bucketed_df = hashed_df.withColumn("arc", F.shiftright("turn", 64 - BUCKET_BITS))
    bucket_window = Window.partitionBy(*keys).orderBy("arc")
    next_bucket = F.coalesce(
        F.lead("arc").over(bucket_window), F.first("arc").over(bucket_window)
    ).alias("next_arc")
    boundaries_df = (
        bucketed_df.groupBy(*keys, "arc")
        .agg(F.max("turn").alias("turn"))
        .select(*keys, "turn", next_bucket)
    )
    exploded_df = bucketed_df.join(
        materialize(boundaries_df, "arc-ends"), [*keys, "turn"], "left"
    ).selectExpr(
        *hashed_df.columns,
        "posexplode(nvl2(next_arc, array(arc, next_arc), array(arc))) AS (lent, arc)",
    )
    prev_features = F.lag("features").over(
        Window.partitionBy(*keys, "arc").orderBy(F.desc("lent"), "turn")
    )
    return (
        exploded_df.withColumn("donated", prev_features)
        .filter("lent = 0")
        .select(*keys, LABEL_COLUMN, "features", "donated")
    )


def _permuted_errors_in_tasks(
    model: RevenueModel, df: DataFrame, forests: Broadcast
) -> DataFrame:
    """Return partial row counts (``rows``) and squared error sums (``squares``) per regressor and ``feature``.

    Each row is passed to its forest only once.
    """
    key = F.struct(
        *(F.col(name).cast("string").alias(name) for name in model.keys)
    ).alias("key")
    name_rows = model.encoding.select(key, F.expr(model.input_names)).collect()
    feature_names = df.sparkSession.sparkContext.broadcast(
        {tuple(segment): names for segment, names in name_rows}
    )

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compute_permuted_squared_errors(
                forests.value, feature_names.value, batch
            )

    keyed_df = df.select(key, "features", "donated", F.col(LABEL_COLUMN).alias("label"))
    schema = f"key {dict(keyed_df.dtypes)['key']}, feature string, rows bigint, squares {SQUARED_ERROR_TYPE}"
    return keyed_df.mapInArrow(sum_squared_errors, schema).select(
        "key.*", "feature", "rows", "squares"
    )


def _permuted_errors_by_explode(model: RevenueModel, df: DataFrame) -> DataFrame:
    """Like :func:`_permuted_errors_in_tasks`, for any type and number of regressors. Replicates each row per feature."""
    keys = model.keys
    positions_df = model.encoding.selectExpr(
        *keys, f"posexplode({model.input_names}) AS (place, feature)"
    )
    spans_df = positions_df.groupBy(*keys, "feature").agg(
        F.min("place").alias("start"), F.expr("int(count(*)) AS width")
    )
    unpermuted_df = model.encoding.selectExpr(*keys, "string(NULL)", "0", "0")
    permutations_df = materialize(spans_df.union(unpermuted_df), "inputs")
    permuted_expr = """concat(slice(features, 1, start), slice(donated, start + 1, width),
                        slice(features, start + width + 1, size(features)))"""
    agg_exprs = [
        "count(*) AS rows",
        f"try_sum(try_cast(pow({LABEL_COLUMN} - prediction, 2) AS {SQUARED_ERROR_TYPE})) AS squares",
    ]
    return model.regressors.predict(
        df,
        lambda input_df: input_df.join(permutations_df, keys).withColumn(
            "features", F.expr(permuted_expr)
        ),
        lambda scored_df: scored_df.groupBy(*keys, "feature").agg(
            *map(F.expr, agg_exprs)
        ),
    )


def permutation_importance(model: RevenueModel) -> DataFrame:
    """Return the RMSE over all training rows per regressor and feature, before and after permuting that feature.

    The one-hot columns of a categorical feature are permuted together. The permutation is derived from the row keys,
    so it is reproducible. ``importance_rank`` orders features by descending error increase, breaking ties by name.
    """
    keys = model.keys
    forests = model.regressors.all_packed()
    trained_df = materialize(model.trained.select(*keys), "trained-segments")
    permuted_df = _with_permuted_features(
        model.training_rows().join(trained_df, keys, "left_semi"), keys
    )
    errors_df = (
        _permuted_errors_in_tasks(model, permuted_df, forests)
        if forests
        else _permuted_errors_by_explode(model, permuted_df)
    )
    rmse_df = errors_df.groupBy(*keys, "feature").agg(
        F.expr("sum(rows) AS training_rows"),
        F.expr("sqrt(double(try_sum(squares)) / sum(rows)) AS rmse"),
    )
    model_window = Window.partitionBy(*keys)
    return (
        rmse_df.withColumn(
            "base_rmse",
            F.max(F.when(F.isnull("feature"), F.col("rmse"))).over(model_window),
        )
        .filter("feature IS NOT NULL")
        .selectExpr(
            *keys, "feature", "training_rows", "base_rmse", "rmse AS shuffled_rmse"
        )
        .withColumn("importance", F.expr("shuffled_rmse - base_rmse"))
        .withColumn(
            "importance_rank",
            F.row_number().over(model_window.orderBy(F.desc("importance"), "feature")),
        )
    )
