"""Dense panels with a row for every date and key combination, including those with no sales."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import iso_weekday
from tillcast.functions.dates import explode_date_range
from tillcast.operators.filters import filter_not_null
from tillcast.operators.panels import aggregate_sales_by_keys
from tillcast.settings import DateRange
from tillcast.sources.workspace import materialize

# Target number of distinct values along each side of a tile in the tiled cross join.
TILE_SIDE = 1000


@dataclass(frozen=True)
class KeyDomain:
    """The distinct non-null values of each key column. Each row of ``table`` holds one value of one key."""

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyDomain:
        """Compute the distinct values of all keys in a single pass."""
        distinct_df = (
            df.groupingSets([[key] for key in keys], *keys)
            .agg(F.expr("grouping_id()"))
            .select(*keys)
        )
        table = materialize(distinct_df, "levels")
        return cls(
            table,
            dict(
                zip(keys, table.selectExpr(*(f"count({key})" for key in keys)).first())
            ),
        )

    @property
    def keys(self) -> list[str]:
        return list(self.sizes)

    @property
    def combination_count(self) -> int:
        return math.prod(self.sizes.values())

    def levels(self, key: str) -> DataFrame:
        """Return the distinct values of ``key``."""
        return filter_not_null(self.table, [key]).select(key)

    def combinations(self, tile_side: int = TILE_SIDE) -> DataFrame:
        """Return the Cartesian product of all keys' distinct values.

        The cross join is implemented as an equi-join on tile coordinates, so neither side has to be small enough
        to broadcast and no join key produces much more than ``tile_side`` squared rows.
        """
        first_key, *other_keys = self.keys
        grid = self.levels(first_key)
        row_count = self.sizes[first_key]
        for key in other_keys:
            tile_counts = {
                "down": row_count // tile_side + 1,
                "across": self.sizes[key] // tile_side + 1,
            }
            join_inputs = _replicate_across_tiles(
                grid, tile_counts, "down", "across"
            ), _replicate_across_tiles(self.levels(key), tile_counts, "across", "down")
            grid = DataFrame.join(*join_inputs, list(tile_counts)).drop(*tile_counts)
            row_count = row_count * self.sizes[key]
        return grid


def _replicate_across_tiles(
    df: DataFrame, tile_counts: Mapping[str, int], hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash each row to one bucket along ``hash_axis`` and replicate it to every tile along ``replica_axis``."""
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64(*), {tile_counts[hash_axis]})) AS {hash_axis}",
        f"explode(sequence(0, {tile_counts[replica_axis] - 1})) AS {replica_axis}",
    )


def build_zero_filled_panel(
    history: DataFrame, domain: KeyDomain, date_range: DateRange
) -> DataFrame:
    """Return revenue for every date and key combination in ``domain``, filling missing sales with 0."""
    join_keys = ["sale_date", *domain.keys]
    sales = aggregate_sales_by_keys(history, domain.keys, date_range).drop("weekday")
    return (
        domain.combinations()
        .withColumn("sale_date", explode_date_range(date_range))
        .join(sales, join_keys, "left")
        .select(
            *join_keys,
            iso_weekday().alias("weekday"),
            F.expr("coalesce(total_sales, 0D) AS total_sales"),
        )
    )
