"""Tests for the stored training matrix of regional segments."""

from tests.comparison import assert_same_rows
from tests.planted import LIST_PRICES, planted_history
from tillcast.models.revenue import RevenueModel
from tillcast.models.training_data import TrainingData
from tillcast.settings import ForecastSettings
from tillcast.sources.workspace import materialize


def test_writes_one_file_per_small_regional_segment_regardless_of_input_partitioning(
    spark,
):
    data = TrainingData(spark, planted_history(spark), ForecastSettings(by_region=True))
    data.screened = materialize(data.screened.repartition(5), "spread-panel")
    model = RevenueModel(data).prepare()
    assert len(model.matrix.stored.inputFiles()) == 2 * len(LIST_PRICES)
    assert_same_rows(
        model.matrix.stored.drop("label", "segment_hash"), model.training_rows()
    )
