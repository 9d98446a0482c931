"""Feature encoding for panel rows and requests, based on each segment's training statistics.

The *encoding* is a table with one row per segment, so all segments are fitted in one aggregation and applied
with one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import CYCLIC_FEATURES, SEASON_STARTS, season_code
from tillcast.operators.filters import filter_not_null
from tillcast.sources.workspace import materialize

LABEL_COLUMN = "total_sales"
RESIDUAL_COLUMN = "residuos_precio"
CATEGORICAL_COLUMNS = ["store_type", "brand_house", "store_cluster"]
SCALED_COLUMNS = [
    *["loyalty_count", "non_loyalty_count", "year", "quantity"],
    *["days_since_start", "avg_price_ratio", "avg_profit_ratio"],
]
# A standard deviation this small, relative to the mean, is rounding noise on a constant feature.
CONSTANT_TOLERANCE = 1e-9
# A store needs this many rows to get its own target encoding, and its mean is shrunk toward the segment mean by this
# many standard errors. Otherwise the encoding would leak a row's own label to the trees.
STORE_MIN_ROWS = 20
STORE_MARGIN = 2.0
# Number of bits in the row hash (``draw``), and how many of the highest bits form its bucket (``band``).
ROW_HASH_BITS = 52
BUCKET_BITS = 10


def category_level_aggregates() -> list[Column]:
    """Return aggregates that collect the sorted distinct values of each categorical column."""
    return [
        F.expr(f"sort_array(collect_set({name})) AS {name}_levels")
        for name in CATEGORICAL_COLUMNS
    ]


def fit_encoding(
    training_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the row count, mean label, sorted category levels, and each numeric feature's mean and scale per key.

    The scale is the population standard deviation, or 1 for a constant. ``extra_aggs`` are computed in the same pass.
    """
    stat_exprs = ["count(*) AS training_rows", f"avg({LABEL_COLUMN}) AS mean_label"]
    for name in [RESIDUAL_COLUMN, *SCALED_COLUMNS]:
        has_variance = f"stddev_pop({name}) > {CONSTANT_TOLERANCE}D * greatest(1, abs(avg({name})))"
        stat_exprs += [
            f"avg({name}) AS {name}_mean",
            f"IF({has_variance}, stddev_pop({name}), 1D) AS {name}_scale",
        ]
    # collect_set disables codegen for its aggregation, so collect the levels separately from the few distinct rows.
    stats_df = training_df.groupBy(*keys).agg(*map(F.expr, stat_exprs), *extra_aggs)
    categories_df = training_df.select(*keys, *CATEGORICAL_COLUMNS).distinct()
    levels_df = categories_df.groupBy(F.struct(*keys).alias("key")).agg(
        *category_level_aggregates()
    )
    return stats_df.join(levels_df, F.struct(*keys) == F.col("key")).drop("key")


def one_hot_sql(name: str, kind: str = "int") -> str:
    """Return SQL for a one-hot array of type ``kind`` over the training levels; all zeros for a null or unseen value.

    Avoids lambda functions, which would disable codegen for the whole projection.
    """
    position = f"int(coalesce(array_position({name}_levels, {name}), 0))"
    runs = [
        (0, f"{position} - 1"),
        (1, f"least({position}, 1)"),
        (0, f"array_size({name}_levels) - {position}"),
    ]
    return f"concat({', '.join(f'array_repeat({kind}({value}), {length})' for value, length in runs)})"


def z_score_sql(name: str, value: str | None = None) -> str:
    """Return SQL that standardizes a feature, or ``value`` if given, with the feature's training mean and scale."""
    return f"({value or name} - {name}_mean) / {name}_scale"


def feature_array(*extra_cols: str, kind: str = "double") -> Column:
    """Build an array of one-hot categories, season, z-scores, cyclic features and ``extra_cols``.

    Null z-scores and cyclic features are filled with 0, which for a z-score is mean imputation.
    """
    imputed_cols = (
        F.expr(f"coalesce({expr}, 0D)")
        for expr in [*map(z_score_sql, SCALED_COLUMNS), *CYCLIC_FEATURES]
    )
    numeric_array = F.array(
        *(
            col.cast(kind)
            for col in [season_code(), *imputed_cols, *map(F.col, extra_cols)]
        )
    )
    # Using the array twice makes Spark compile it into its own method. Inlined, the method is too long for the JIT.
    return F.concat(
        *(F.expr(one_hot_sql(name, kind)) for name in CATEGORICAL_COLUMNS),
        F.slice(numeric_array, 1, F.array_size(numeric_array)),
    )


def input_names(id_cols: Sequence[str] = ("store_id",)) -> str:
    """Return SQL for the feature name at each index of :func:`feature_array`, then ``id_cols`` and the residual."""
    one_hot_names = (
        f"array_repeat('{name}', size({name}_levels))" for name in CATEGORICAL_COLUMNS
    )
    return f"concat({', '.join(one_hot_names)}, array{('estacion', *SCALED_COLUMNS, *CYCLIC_FEATURES, *id_cols, RESIDUAL_COLUMN)})"


def encode_categories(
    df: DataFrame, encoding_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``<category>_hot`` arrays and ``season_code``, keeping only rows of trained segments."""
    one_hot_cols = (
        F.expr(f"{one_hot_sql(name)} AS {name}_hot") for name in CATEGORICAL_COLUMNS
    )
    return df.join(encoding_df, list(keys)).select(
        *df.columns, *one_hot_cols, season_code().alias("season_code")
    )


def standardize(
    df: DataFrame, encoding_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``z_<feature>`` for every numeric feature, keeping only rows of trained segments. Nulls stay null."""
    z_score_exprs = (
        f"{z_score_sql(name)} AS z_{name}"
        for name in [RESIDUAL_COLUMN, *SCALED_COLUMNS]
    )
    return df.join(encoding_df, list(keys)).selectExpr(*df.columns, *z_score_exprs)


def assemble_features(
    training_df: DataFrame, encoding_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``features`` and ``label`` to training rows. The residual is a separate column, as price searches vary it."""
    return training_df.join(encoding_df, list(keys)).select(
        *training_df.columns,
        feature_array().alias("features"),
        F.expr(f"{z_score_sql(RESIDUAL_COLUMN)} AS z_{RESIDUAL_COLUMN}"),
        F.expr(f"{LABEL_COLUMN} AS label"),
    )


def seeded_row_hash(row_key: Sequence[str], seed: int) -> Column:
    """Return a pseudo-random number that depends only on the row key and seed, not on row order."""
    return F.pmod(F.xxhash64(*row_key, F.lit(seed)), 2**ROW_HASH_BITS)


def compute_validation_cutoffs(
    df: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Compute each key's ``validation_cutoff``: the highest ``draw`` in the lowest ``fraction`` of rows, rounded up.

    Rows are ranked exactly, so sampling noise cannot leave a small segment with too few rows. The cutoff is null if the
    fraction is less than one row. Hashes are uniformly distributed, so they are counted per bucket and only the bucket
    containing the cutoff is sorted.
    """
    target_count = f"total * {fraction}BD"
    partition_by = f"PARTITION BY {', '.join(keys)}"
    bucketed_df = df.selectExpr(
        *keys, "draw", f"shiftright(draw, {ROW_HASH_BITS - BUCKET_BITS}) AS band"
    )
    counts_df = bucketed_df.groupBy(*keys, "band").agg(
        F.expr("count(*) AS rows"), F.expr("max(draw) AS draw")
    )
    window_exprs = [
        f"sum(rows) OVER ({partition_by} ORDER BY band) AS running",
        f"sum(rows) OVER ({partition_by}) AS total",
    ]
    buckets_df = materialize(
        filter_not_null(counts_df, keys).selectExpr("*", *window_exprs), "draw-bands"
    )
    boundary_df = buckets_df.filter(
        f"running - rows < ceil({target_count}) AND ceil({target_count}) < running"
    )
    offsets_df = materialize(
        boundary_df.selectExpr(*keys, "band", "running - rows AS before", "total"),
        "last-bands",
    )
    rank_expr = f"before + count(*) OVER ({partition_by} ORDER BY draw) AS running"
    ranked_df = bucketed_df.join(offsets_df, [*keys, "band"]).selectExpr(
        *keys, "draw", rank_expr, "total"
    )
    cutoff = F.expr(
        f"max(draw) FILTER (WHERE {target_count} >= 1 AND running <= ceil({target_count})) AS validation_cutoff"
    )
    return (
        ranked_df.union(buckets_df.select(*ranked_df.columns))
        .groupBy(*keys)
        .agg(cutoff)
    )


def held_back() -> Column:
    """Return whether a row is in the early-stopping validation set. Requires a joined ``validation_cutoff``."""
    return F.expr("coalesce(draw <= validation_cutoff, false)")


def fit_target_encoding(train_df: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Compute ``revenue_level`` per segment (null ``store_id``) and per store that differs significantly from it."""
    grouped = train_df.groupingSets(
        [[*segment_cols, "store_id"], list(segment_cols)], *segment_cols, "store_id"
    )
    stat_aggs = map(
        F.expr,
        [
            "count(*) AS rows",
            f"avg({LABEL_COLUMN}) AS mean",
            f"stddev_pop({LABEL_COLUMN}) AS spread",
        ],
    )
    stats_df = materialize(grouped.agg(*stat_aggs), "store-revenue")
    segment_stats_df = stats_df.filter("store_id IS NULL").selectExpr(
        *segment_cols, "mean AS usual", "spread"
    )
    return (
        stats_df.drop("spread")
        .join(segment_stats_df, list(segment_cols))
        .withColumn(
            "excess",
            F.expr(
                f"greatest(0, abs(mean - usual) - {STORE_MARGIN}D * spread / sqrt(rows))"
            ),
        )
        .filter(f"store_id IS NULL OR rows >= {STORE_MIN_ROWS} AND excess > 0")
        .selectExpr(
            *segment_cols,
            "store_id",
            "usual + sign(mean - usual) * excess AS revenue_level",
        )
    )


def _select_segment_encoding(
    target_encoding_df: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    return target_encoding_df.filter("store_id IS NULL").selectExpr(
        *segment_cols, "revenue_level AS segment_level"
    )


def with_target_encoding(
    df: DataFrame, target_encoding_df: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Add ``segment_level`` and ``store_level``, which target-encode the segment and store by typical revenue.

    Unlike one-hot encoding, this scales to any number of stores. An unseen store falls back to its segment's value.
    """
    return (
        df.join(
            _select_segment_encoding(target_encoding_df, segment_cols),
            list(segment_cols),
            "left",
        )
        .join(target_encoding_df, [*segment_cols, "store_id"], "left")
        .withColumn("store_level", F.coalesce("revenue_level", "segment_level"))
        .drop("revenue_level")
    )


def build_feature_metadata(
    encoding_df: DataFrame, target_encoding_df: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Return the ``feature`` name and default code per segment and feature index (``place``).

    The default code, ``absent``, is used for null or unseen values. Numeric features also have the ``centre`` and
    ``scale`` needed to invert their encoding; for categorical features, see :func:`build_category_codes`.
    """

    def feature_stat_sql(stat_suffix: str, cyclic_value: str) -> str:
        branches = " ".join(
            f"WHEN feature = '{name}' THEN {name}_{stat_suffix}"
            for name in [RESIDUAL_COLUMN, *SCALED_COLUMNS]
        )
        return f"CASE {branches} WHEN feature IN {tuple(CYCLIC_FEATURES)} THEN {cyclic_value} END"

    joined_df = encoding_df.join(
        _select_segment_encoding(target_encoding_df, segment_cols), list(segment_cols)
    )
    return joined_df.selectExpr(
        "*", f"posexplode({input_names()}) AS (place, feature)"
    ).selectExpr(
        *segment_cols,
        "place",
        "feature",
        "CASE feature WHEN 'store_id' THEN segment_level WHEN 'estacion' THEN NULL ELSE 0D END AS absent",
        f"{feature_stat_sql('mean', '0D')} AS centre",
        f"{feature_stat_sql('scale', '1D')} AS scale",
    )


def build_category_codes(
    encoding_df: DataFrame, target_encoding_df: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Return the ``code`` of each categorical ``value`` per segment and feature index (``place``).

    Values that are encoded the same way as unseen values are omitted.
    """

    def feature_index_sql(feature: str) -> str:
        return f"int(array_position({input_names()}, '{feature}')) - 1 AS place"

    levels_expr = f"posexplode(concat({', '.join(f'{name}_levels' for name in CATEGORICAL_COLUMNS)})) AS (place, value)"
    one_hot_df = encoding_df.selectExpr(*segment_cols, levels_expr, "1D AS code")
    seasons_expr = f"posexplode(array{tuple(SEASON_STARTS)}) AS (code, value)"
    stores_df = target_encoding_df.filter("store_id IS NOT NULL").selectExpr(
        *segment_cols, "store_id AS value", "revenue_level AS code"
    )
    return one_hot_df.unionByName(
        encoding_df.selectExpr(
            *segment_cols, feature_index_sql("estacion"), seasons_expr
        )
    ).unionByName(
        stores_df.join(
            encoding_df.selectExpr(*segment_cols, feature_index_sql("store_id")),
            list(segment_cols),
        )
    )
