"""Tests that a run writes training rows only for the segments it fits."""

from tests.planted import LIST_PRICES, planted_history
from tillcast.models import revenue
from tillcast.models.default_boosting import boost_segments
from tillcast.models.training_data import TrainingData
from tillcast.settings import BoostingSettings, ForecastSettings


def test_partial_and_resumed_runs_write_each_segment_once(spark, monkeypatch):
    written_subgroups = []

    def spy_boost_segments(matrix, *args):
        written_subgroups.extend(
            row.subgroup
            for row in matrix.stored.select("subgroup").distinct().collect()
        )
        boost_segments(matrix, *args)

    monkeypatch.setattr(revenue, "boost_segments", spy_boost_segments)
    data = TrainingData(
        spark,
        planted_history(spark),
        ForecastSettings(boosting=BoostingSettings(max_trees=1)),
    )
    revenue.RevenueModel(data).train(max_segments=1)
    assert revenue.RevenueModel(data).train().trained.count() == len(LIST_PRICES)
    assert sorted(written_subgroups) == sorted(LIST_PRICES)
