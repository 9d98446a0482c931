"""Tests the early-stopping booster against a row-by-row reference, and as the model for forecasts and price search."""

import numpy as np
import pytest
from tests.planted import planted_history, planted_requests
from tillcast.cli import main
from tillcast.models.learners import TrainingMatrix
from tillcast.models.patient_boosting import (
    CHECKPOINT_INTERVAL,
    boost_with_early_stopping,
)
from tillcast.models.regressors import SegmentRegressorStore
from tillcast.models.revenue import RevenueModel
from tillcast.models.training_data import TrainingData
from tillcast.plans.forecast import build_boosting_trace
from tillcast.settings import BoostingSettings, ForecastSettings

SHALLOW_SETTINGS = BoostingSettings(
    max_trees=24, max_depth=2, learning_rate=0.3, min_leaf_rows=8, patience=3
)
SETTINGS = {
    "signal": SHALLOW_SETTINGS,
    "noise": SHALLOW_SETTINGS,
    "constant": SHALLOW_SETTINGS,
    "stumps": BoostingSettings(
        max_trees=CHECKPOINT_INTERVAL + 2, max_depth=1, min_leaf_rows=8, patience=10
    ),
}


def split_leaves(features, residuals, train_mask, leaves, min_rows):
    """Apply each leaf's best valid split, if any, and return the new leaf ID of every row."""
    new_leaves = 2 * leaves
    for leaf in set(leaves):
        leaf_mask = train_mask & (leaves == leaf)
        candidates = []
        for column in features.T:
            for threshold in sorted(set(column[train_mask])):
                sides = (
                    residuals[leaf_mask & (column <= threshold)],
                    residuals[leaf_mask & (column > threshold)],
                )
                if min(map(len, sides)) >= min_rows:
                    candidates.append(
                        (
                            round(sum(side.var() * len(side) for side in sides), 6),
                            column > threshold,
                        )
                    )
        if candidates:
            new_leaves += (leaves == leaf) & min(
                candidates, key=lambda candidate: candidate[0]
            )[1]
    return new_leaves


def plain_boosting(features, labels, train_mask, settings):
    """Return the staged predictions, from zero trees until boosting stops, and their validation losses."""
    stages, partial_trees = [np.full(len(labels), labels[train_mask].mean())], []
    while True:
        validation_losses = [
            round(np.square(labels - stage)[~train_mask].sum(), 6) for stage in stages
        ]
        if len(stages) > min(
            settings.max_trees, np.argmin(validation_losses) + settings.patience
        ):
            return stages, validation_losses
        residuals, new_tree = labels - stages[-1], np.zeros(len(labels), int)
        partial_trees = [
            split_leaves(features, residuals, train_mask, tree, settings.min_leaf_rows)
            for tree in [*partial_trees, new_tree]
        ]
        if len(partial_trees) == settings.max_depth:
            leaves = partial_trees.pop(0)
            leaf_means = np.array(
                [residuals[train_mask & (leaves == leaf)].mean() for leaf in leaves]
            )
            stages.append(stages[-1] + settings.learning_rate * leaf_means)


def test_boosting_over_many_small_blocks_matches_reference(spark, frame, tmp_path):
    rng = np.random.default_rng(13)
    train_mask = np.arange(300) % 5 > 0
    features = rng.integers(0, 12, (300, 3)).astype(float)
    noise = rng.normal(0, 3, 300)
    signal = features[:, 0] + 4 * (features[:, 1] > 6) + noise
    labels = {
        "signal": signal,
        "noise": noise,
        "constant": np.full(300, 19.99),
        "stumps": signal,
    }
    rows = [
        (name, x.tolist(), y[i], not train_mask[i], i)
        for name, y in labels.items()
        for i, x in enumerate(features)
    ]
    rows = frame(
        "pool string, features array<float>, total_sales double, held_back boolean, draw bigint",
        *rows,
    )
    segment_stats = {"training_rows": 300, "validation_cutoff": 0}
    segments = [
        segment_stats | {"pool": name, "boosting": settings.to_json()}
        for name, settings in SETTINGS.items()
    ]
    model_store = SegmentRegressorStore(spark, str(tmp_path), ["pool"])
    boost_with_early_stopping(
        TrainingMatrix(rows, ["pool"]), segments, model_store, block_rows=40
    )

    records = {row.pool: row for row in model_store.table.collect()}
    scored = (
        model_store.predict(rows, lambda df: df, lambda df: df)
        .toPandas()
        .sort_values("draw")
    )
    for name, settings in SETTINGS.items():
        stages, validation_losses = plain_boosting(
            features, labels[name], train_mask, settings
        )
        best_iteration = np.argmin(validation_losses)
        assert (len(records[name].forest), len(records[name].discarded)) == (
            best_iteration,
            len(stages) - 1 - best_iteration,
        )
        np.testing.assert_allclose(
            scored.prediction[scored.pool == name], stages[best_iteration], atol=1e-7
        )
        if name == "signal":
            assert (
                np.diff(validation_losses[: best_iteration + 1]) > 0
            ).any(), "a tree that did not help was outlasted"
    assert (records["constant"].trees, records["stumps"].trees) == (
        0,
        SETTINGS["stumps"].max_trees,
    )


@pytest.fixture(scope="module")
def model(spark):
    history_df = planted_history(spark).where(
        "subgroup != 'Vases' OR sale_date < '2022-01-04'"
    )
    settings = ForecastSettings(
        boosting=BoostingSettings(
            max_trees=12, max_depth=4, learning_rate=0.4, patience=2
        )
    )
    return RevenueModel(TrainingData(spark, history_df, settings)).train()


def test_shrinkage_applies_to_first_tree_and_model_is_truncated_at_best_iteration(
    model,
):
    curves = model.validation_curves().toPandas()
    for subgroup, rows in build_boosting_trace(model).toPandas().groupby("subgroup"):
        train = rows[~rows.held_back]
        validation = rows[rows.held_back]
        curve = curves[curves.subgroup == subgroup]
        mean = train.total_sales.mean()
        leaf_means = train.groupby("first_prediction").total_sales.mean()
        np.testing.assert_allclose(
            leaf_means.index, mean + 0.4 * (leaf_means - mean), rtol=1e-9
        )
        (best,) = curve[curve.is_best].itertuples()
        assert set(rows.trees_kept) == {best.trees} and (best.trees == 0) == (
            subgroup == "Vases"
        )
        assert set(rows.trees_grown) == {curve.trees.max()} == {min(12, best.trees + 2)}
        assert np.sqrt(
            np.square(validation.total_sales - validation.prediction).mean()
        ) == pytest.approx(best.validation_rmse)


def test_cli_writes_validation_curves_exports_and_scores_stored_model(
    spark, model, tmp_path
):
    output_path, nodes_path, input_path = (
        str(tmp_path / name) for name in ("output", "nodes", "rows")
    )
    model.data.priced(planted_requests(spark)).write.parquet(input_path)
    for argv in (
        ["curves", model.data.folder, output_path],
        ["export", model.data.folder, nodes_path],
    ):
        main(argv)
    main(["predict", nodes_path, input_path, output_path])
    assert (
        spark.read.parquet(f"{output_path}/validation_curves.parquet")
        .where("is_best")
        .count()
        == 3
    )
    assert (
        spark.read.parquet(f"{output_path}/predictions.parquet")
        .where("prediction > 0")
        .count()
        == 12
    )
