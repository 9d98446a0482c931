"""MLlib estimators for the default gradient boosting settings, and staged errors for any tree ensemble."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.aggregates import round_significant_digits
from tillcast.models.regressors import SegmentRegressorStore
from tillcast.models.tree_growth import MIN_IMPROVEMENT
from tillcast.settings import BoostingSettings
from tillcast.sources.workspace import materialize


def build_fixed_size_gbt(settings: BoostingSettings, trees: int) -> GBTRegressor:
    """Build a GBT regressor with exactly ``trees`` trees. MLlib applies shrinkage to every tree but the first."""
    return GBTRegressor(
        maxIter=trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.max_bins,
        # MLlib fits each tree to twice the residual, so halve the learning rate to get the same step.
        stepSize=settings.learning_rate / 2,
        seed=settings.seed,
    )


def build_early_stopping_gbt(
    settings: BoostingSettings = BoostingSettings(),
) -> GBTRegressor:
    """Build a GBT regressor with early stopping, using the ``held_back`` rows as the validation set."""
    early_stopping_params = {
        "validationIndicatorCol": "held_back",
        "validationTol": MIN_IMPROVEMENT,
    }
    return build_fixed_size_gbt(settings, settings.max_trees).setParams(
        **early_stopping_params
    )


def _rmse(condition: str) -> Column:
    return round_significant_digits(
        f"sqrt(try_divide(sum(square) FILTER (WHERE {condition}), sum(rows) FILTER (WHERE {condition})))"
    )


def compute_staged_errors(
    training_df: DataFrame, regressors: SegmentRegressorStore
) -> DataFrame:
    """Compute each regressor's fit and validation RMSE on its own segment, for every number of ``trees`` grown.

    ``training_df`` has ``features``, ``label`` and ``held_back``. With zero trees, the prediction is the mean label of
    the fit rows. ``is_best`` marks the lowest ``validation_rmse``, with ties going to fewer trees. Segments with no
    validation rows are omitted.
    """
    keys = regressors.keys
    agg_exprs = map(
        F.expr,
        [
            "avg(label) FILTER (WHERE NOT held_back) AS mean",
            "bool_or(held_back) AS validates",
        ],
    )
    means_df = training_df.groupBy(*keys).agg(*agg_exprs)
    eligible_segments_df = (
        means_df.filter("validates")
        .join(regressors.trained, keys, "left_semi")
        .select(*keys, "mean")
    )
    eval_df = training_df.join(materialize(eligible_segments_df, "fitting-means"), keys)
    staged_df = regressors.staged_squares(
        regressors.evaluate(eval_df, start="coalesce(base, mean)")
    )
    errors_df = (
        staged_df.selectExpr(
            *keys, "held_back", "rows", "posexplode_outer(squares) AS (trees, square)"
        )
        .groupBy(*keys, "trees")
        .agg(
            *map(
                F.expr,
                [
                    "sum(rows) AS training_rows",
                    "sum(IF(held_back, rows, 0)) AS validation_rows",
                ],
            ),
            _rmse("NOT held_back").alias("fit_rmse"),
            _rmse("held_back").alias("validation_rmse"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy("validation_rmse", "trees")
    )
    return errors_df.withColumn("is_best", rank == 1)
