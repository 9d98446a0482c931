"""Preprocessing tables derived from the history: price curves, imputation means and cleaned training rows."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.prices import average_ratios, clip_lower
from tillcast.models.price_curve import fit_price_curves, with_curve, with_residual
from tillcast.operators.filters import filter_not_null
from tillcast.operators.imputation import (
    compute_covariate_means,
    compute_daily_totals,
    impute_covariates,
    impute_weekday_price,
)
from tillcast.operators.outliers import (
    filter_valid_rows,
    screen_panel,
    screening_count_aggregates,
)
from tillcast.operators.panels import (
    RATIO_COLUMNS,
    aggregate_lines,
    with_panel_features,
)
from tillcast.operators.ranking import MAX_VALUES_PER_TASK, split_by_group_size
from tillcast.settings import ForecastSettings
from tillcast.sources.filesystem import create_text_atomically, exists, read_text
from tillcast.sources.workspace import (
    run_concurrently,
    materialize,
    read_table,
    create_scratch_folder,
    write_with_metrics,
    write_if_missing,
)

logger = logging.getLogger(__name__)


class TrainingData:
    """Tables derived from the denormalized history, for all segments at once.

    Each table is computed on first use and persisted in ``folder`` for later runs. Without ``history_df``,
    only persisted tables can be read. ``stores`` supplies the store features if the history contains
    only sale lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        history_df: DataFrame | None,
        settings: ForecastSettings = ForecastSettings(),
        folder: str | None = None,
        stores: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.segment = settings.segment
        self.folder = folder or create_scratch_folder(spark, "model")
        self._history = history_df
        self._stores = stores

    def stored(self, table_name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a table from the model folder, building it first if it is missing or incomplete."""
        return write_if_missing(self.spark, f"{self.folder}/{table_name}", build)

    @property
    def history(self) -> DataFrame:
        """The history rows with non-null segment keys."""
        if self._history is None:
            raise FileNotFoundError(f"training into {self.folder} has not finished")
        return filter_not_null(self._history, self.segment)

    @cached_property
    def _totals(self) -> DataFrame:
        return self.stored(
            "daily_totals", lambda: compute_daily_totals(self.history, self.segment)
        )

    def _panel(self, history_df: DataFrame) -> DataFrame:
        return aggregate_lines(history_df, self.settings.grain, self._stores)

    @cached_property
    def curves(self) -> DataFrame:
        """Each segment's price curve, fitted before outlier removal."""
        return self.stored(
            "curves", lambda: fit_price_curves(self._totals, self.segment)
        )

    @cached_property
    def means(self) -> DataFrame:
        """Imputation means, computed over sale lines, or over store-days when training at the daily grain."""

        def build() -> DataFrame:
            is_daily = self.settings.grain == "daily"
            return compute_covariate_means(
                (
                    compute_daily_totals(self.screened, self.segment)
                    if is_daily
                    else self._totals
                ),
                self.segment,
            )

        return self.stored("means", build)

    def screen(self) -> DataFrame:
        """Return every panel row with its outlier screening result, unpersisted, for callers that read it only once.

        A single shuffle by store covers aggregating sale lines, adding store features and applying outlier fences. Only
        stores with too many lines for one task are aggregated and ranked across tasks, then joined to their fences.
        """

        def flag_outliers(panel_df: DataFrame, small_stores: bool) -> DataFrame:
            multiplier = self.settings.fence_multiplier
            return screen_panel(
                panel_df.withColumns(average_ratios()), multiplier, small_stores
            ).drop(*RATIO_COLUMNS)

        small_stores_df, large_stores_df = split_by_group_size(
            self.history, ["store_id"], MAX_VALUES_PER_TASK
        )
        screened_df = flag_outliers(
            self._panel(small_stores_df.repartition("store_id")), small_stores=True
        )
        if large_stores_df is None:
            return screened_df
        return screened_df.unionByName(
            flag_outliers(
                materialize(self._panel(large_stores_df), "panel"), small_stores=False
            )
        )

    @cached_property
    def screened(self) -> DataFrame:
        """The persisted result of :meth:`screen`."""
        self.screening_totals()
        return read_table(self.spark, f"{self.folder}/screened_panel")

    def screening_totals(self) -> dict[str, int]:
        """Return ``screening_count_aggregates`` over all segments, collected while writing the panel and saved with it."""
        table_path = f"{self.folder}/screened_panel"
        if not exists(self.spark, totals_path := f"{table_path}/_TOTALS"):
            _, counts = write_with_metrics(
                self.screen(), table_path, *screening_count_aggregates()
            )
            logger.info("screened the panel: %s", counts)
            create_text_atomically(self.spark, totals_path, json.dumps(counts))
        return json.loads(read_text(self.spark, totals_path))

    def build(self) -> TrainingData:
        """Eagerly persist all tables, running the two passes over the history concurrently."""
        if self.settings.grain == "daily":
            # At the daily grain the means depend on the screened panel, so they must run after it.
            run_concurrently(
                self.spark, lambda: (self.screened, self.means), lambda: self.curves
            )
        else:
            run_concurrently(
                self.spark, lambda: self.screened, lambda: (self.curves, self.means)
            )
        return self

    @cached_property
    def rows(self) -> DataFrame:
        """The training rows, with all features, curve price and residual."""
        screened_df, curves_df = run_concurrently(
            self.spark, lambda: self.screened, lambda: self.curves
        )
        return with_residual(
            with_curve(
                with_panel_features(filter_valid_rows(screened_df)),
                curves_df,
                self.segment,
            )
        )

    def gathered_rows(self) -> DataFrame:
        """Return :attr:`rows` rebalanced by segment before features widen them. Large segments span several tasks."""
        rebalanced_df = filter_valid_rows(self.screened).hint(
            "rebalance", *self.segment
        )
        return with_residual(
            with_curve(with_panel_features(rebalanced_df), self.curves, self.segment)
        )

    def as_known(self, history_df: DataFrame) -> DataFrame:
        """Return null-free panel rows for another period of history, including outliers, with actual prices and residuals."""
        panel_df = with_panel_features(self._panel(history_df))
        return with_residual(
            with_curve(
                filter_not_null(panel_df, panel_df.columns), self.curves, self.segment
            )
        )

    def priced(self, df: DataFrame) -> DataFrame:
        """Add imputed covariates, the price curve and the residual to the rows to be forecast.

        The price comes from ``settings.price_source``; segments without a curve fall back to weekday prices.
        """
        imputed_df = with_curve(
            impute_covariates(df, self.means, self.segment), self.curves, self.segment
        )
        if self.settings.price_source != "calendar":
            imputed_df = impute_weekday_price(
                imputed_df, self.means, self.segment
            ).drop("basis")
            if self.settings.price_source == "curve":
                imputed_df = imputed_df.withColumn(
                    "price", F.coalesce(clip_lower("curve_price"), "price")
                )
            imputed_df = imputed_df.withColumns(average_ratios())
        return with_residual(imputed_df)


def training_error_aggregate() -> Column:
    """Return an aggregate, ``fault``, giving the reason a segment's training rows are invalid, or null if valid."""
    return F.expr(
        """CASE WHEN bool_or(nanvl(residuos_precio, NULL) IS NULL) THEN 'a training residual is missing'
                          WHEN max(abs(total_sales)) > 1e38 THEN 'revenue is too large or not a number' END AS fault"""
    )


def filter_valid_segments(
    training_df: DataFrame, segment_columns: Sequence[str]
) -> DataFrame:
    """Persist the training rows, then log and exclude the segments flagged by :func:`training_error_aggregate`.

    Errors are detected during the write, so the table is only rescanned for invalid segments if there are any.
    """
    path = f"{create_scratch_folder(training_df.sparkSession, 'training-rows')}/rows"
    training_df, metrics = write_with_metrics(
        training_df, path, training_error_aggregate()
    )
    if metrics["fault"] is None:
        return training_df
    invalid_df = materialize(
        training_df.groupBy(*segment_columns)
        .agg(training_error_aggregate())
        .filter("fault IS NOT NULL"),
        "faults",
    )
    for invalid_segment in invalid_df.toLocalIterator():
        logger.warning("left out %s", invalid_segment.asDict())
    return training_df.join(invalid_df, list(segment_columns), "left_anti")
