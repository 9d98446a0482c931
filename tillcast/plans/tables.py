"""The retailer's input tables and the derived views that most jobs start from."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.training_data import TrainingData
from tillcast.operators import features
from tillcast.operators.dimensions import build_store_dimension, with_products
from tillcast.settings import ForecastSettings
from tillcast.sources.catalog import Catalog
from tillcast.sources.workspace import can_broadcast, materialize, spread

LINE_INPUTS = ["transactions", "product_master", "product_groups"]
STORE_INPUTS = ["stores", "stores_clusters", "customer_data"]


class RetailTables(Catalog):
    """A catalog with lazy views. Each joins only the tables it needs, as Spark cannot eliminate an unused join."""

    @cached_property
    def stores(self) -> DataFrame:
        """The store dimension, materialized so that the join planner has its size statistics."""
        return materialize(build_store_dimension(*self.open(*STORE_INPUTS)), "stores")

    def sales(self) -> DataFrame:
        """Return the transactions with parsed sale dates."""
        return features.with_sale_dates(self["transactions"])

    def lines(self) -> DataFrame:
        """Return the rows of the wide table with product columns, but without store or calendar features."""
        transactions, product_master, product_groups = self.open(*LINE_INPUTS)
        return with_products(
            features.with_sale_dates(transactions), product_master, product_groups
        )

    def regional_lines(self) -> DataFrame:
        """Return :meth:`lines` joined with each store's region."""
        return self.lines().join(
            self["stores"].select("store_id", "region"), "store_id", "left"
        )

    def wide(self) -> DataFrame:
        """Build the wide history table."""
        transactions, product_master, product_groups = self.open(*LINE_INPUTS)
        return features.wide_table(
            spread(transactions), self.stores, product_master, product_groups
        )

    def arranged_wide(
        self,
        layout_fn: Callable[[DataFrame], DataFrame],
        lines: DataFrame | None = None,
    ) -> DataFrame:
        """Build wide rows from ``lines`` (default: all transactions), shuffled and sorted for writing by ``layout_fn``.

        A wide row is several times the size of its sale line, so ``layout_fn`` is applied first and the lookup tables
        are broadcast. If a lookup table is too large to broadcast, ``layout_fn`` is applied after the joins instead.
        """
        lines = self["transactions"] if lines is None else lines
        lookups = [self.stores, *self.open("product_master", "product_groups")]
        if can_broadcast(*lookups):
            return features.wide_table(
                lines, *map(F.broadcast, lookups), arrange=layout_fn
            )
        return layout_fn(features.wide_table(lines, *lookups))

    def requests(self) -> DataFrame:
        """Return the forecast requests with the store, subgroup and date parsed from their ids."""
        return features.split_requests(self["forecast_requests"])

    def expanded_requests(self) -> DataFrame:
        """Return the forecast requests with all their features."""
        return features.expand_requests(spread(self["forecast_requests"]), self.stores)

    def training_data(
        self, settings: ForecastSettings = ForecastSettings(), folder: str | None = None
    ) -> TrainingData:
        """Create training data directly from the input tables, without writing a wide table first."""
        history = self.regional_lines() if settings.by_region else self.lines()
        return TrainingData(self.spark, history, settings, folder, self.stores)
