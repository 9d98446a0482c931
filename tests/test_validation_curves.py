"""Tests for per-iteration errors computed from stored trees and from per-task partial sums."""

from tests.comparison import assert_same_rows
from tests.planted import planted_history
from tillcast.models import regressors, revenue
from tillcast.models.boosting import build_early_stopping_gbt
from tillcast.models.learners import fit_segments
from tillcast.models.revenue import RevenueModel
from tillcast.models.training_data import TrainingData
from tillcast.settings import BoostingSettings, ForecastSettings


def test_validation_curves_match_mllib_model_without_refitting(spark, monkeypatch):
    boosting = BoostingSettings(max_trees=12, learning_rate=1.0)
    history_df = planted_history(spark).filter("subgroup = 'Rugs'")
    model = RevenueModel(
        TrainingData(spark, history_df, ForecastSettings(boosting=boosting))
    ).train()
    mllib_model = model.variant("mllib", boosting)
    segment = model.encoding.first().asDict()
    segment["boosting"] = boosting.to_json()
    fit_segments(
        model.matrix,
        [segment],
        lambda _: build_early_stopping_gbt(boosting),
        mllib_model.regressors,
    )
    with monkeypatch.context() as patch:
        patch.setattr(regressors, "BROADCAST_BYTES", 0)
        expected = mllib_model.validation_curves().toArrow()

    monkeypatch.delattr(revenue, "fit_segments")
    assert_same_rows(model.validation_curves(), expected)
    assert len(expected) == model.trained.first().trees + 2
