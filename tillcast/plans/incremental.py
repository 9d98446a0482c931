"""Incremental updates to stored tables. Every merge is idempotent."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.aggregates import partial_mean_aggs, means_from_partials, totals
from tillcast.functions.dates import year_month
from tillcast.functions.identifiers import REQUEST_ID, parse_request_id
from tillcast.operators.panels import DAILY_KEY, UNIT_PRICE_COLUMNS
from tillcast.sources.upsert_table import UpsertTable
from tillcast.sources.workspace import materialize

DELIVERY_AGGREGATIONS = {"first_delivery": "min", "last_delivery": "max"}


def build_forecast_set(forecasts: DataFrame, source: str) -> DataFrame:
    """Drop null ids and forecasts, deduplicate by id keeping the largest value, and add the ``source`` column."""
    grouped = forecasts.filter(
        f"{REQUEST_ID} IS NOT NULL AND total_sales IS NOT NULL"
    ).groupBy(REQUEST_ID)
    return grouped.agg(F.expr("max(double(total_sales)) AS total_sales")).withColumn(
        "source", F.lit(source)
    )


def hash_forecast_set(rows: DataFrame) -> str:
    """Return a content hash of the output of :func:`build_forecast_set`."""
    # Cast to single precision to ignore floating-point noise in recomputed sums.
    return rows.selectExpr(
        f"hex(coalesce(bit_xor(xxhash64({REQUEST_ID}, float(total_sales), source)), 0))"
    ).first()[0]


def forecast_month_partition() -> Column:
    """Return the partition expression for forecasts: the sale month parsed from the request id."""
    return year_month(parse_request_id()["sale_date"])


def merge_forecasts(
    table: UpsertTable, forecasts: DataFrame, source: str, set_id: str | None = None
) -> bool:
    """Upsert a forecast set from ``source`` by request id. Return False for a replay.

    A set is a replay if its ``set_id`` was already merged or, without one, if it equals the latest merged set.

    The table holds each id's latest ``total_sales`` and ``source``, and in ``set_count`` the number of sets that
    contained it. Null forecasts are ignored. For duplicate ids within a set, the largest value is used.
    """
    updates = build_forecast_set(forecasts, source).withColumn("set_count", F.lit(1))
    if set_id is None:
        updates = materialize(updates, "forecast-set")
        digest = hash_forecast_set(updates)
        latest_commit = table.log.newest()
        set_id = (
            latest_commit.label
            if (latest_commit.label or "").endswith(f"-{digest}")
            else f"set-{latest_commit.number}-{digest}"
        )

    def last_write_wins(stored: DataFrame, new: DataFrame) -> DataFrame:
        return (
            stored.alias("stored")
            .join(new.alias("new"), REQUEST_ID, "full")
            .selectExpr(
                REQUEST_ID,
                "coalesce(new.total_sales, stored.total_sales) AS total_sales",
                "coalesce(new.source, stored.source) AS source",
                "coalesce(stored.set_count, 0) + coalesce(new.set_count, 0) AS set_count",
            )
        )

    return table.merge(set_id, updates, last_write_wins, forecast_month_partition())


def merge_partial_aggregates(
    rows: DataFrame, key: Sequence[str], folds: Mapping[str, str] | None = None
) -> DataFrame:
    """Merge partial aggregates into one row per ``key``, summing columns unless ``folds`` names another aggregate."""
    agg_exprs = (
        f"{(folds or {}).get(name, 'sum')}({name}) AS {name}"
        for name in rows.columns
        if name not in key
    )
    return rows.groupBy(*key).agg(*map(F.expr, agg_exprs))


def append_partial_aggregates(
    table: UpsertTable,
    label: str,
    partials_df: DataFrame,
    key: Sequence[str],
    folds: Mapping[str, str] | None = None,
) -> bool:
    """Append partial aggregates by a ``key`` that includes ``sale_date``; read with :func:`merge_partial_aggregates`.

    A late-arriving line adds just one row. A month partition is compacted only after many appends have accumulated.
    """
    return table.append(
        label,
        partials_df,
        partial(merge_partial_aggregates, key=key, folds=folds),
        year_month(F.col("sale_date")),
    )


def split_deliveries(lines: DataFrame, cutoffs: Sequence[date]) -> Iterator[DataFrame]:
    """Yield batches split by ``loaded_at``: before the first cutoff (midnight UTC), between cutoffs, and the rest."""
    for cutoff in cutoffs:
        cutoff_ts = f"TIMESTAMP '{cutoff} 00:00:00Z'"
        yield lines.filter(f"loaded_at < {cutoff_ts}")
        lines = lines.filter(f"loaded_at >= {cutoff_ts}")
    yield lines


def merge_delivery(panel: UpsertTable, lines: DataFrame, delivery_no: int) -> bool:
    """Merge a numbered batch of sale lines, with product prices, into a store-day panel. Return False for a replay.

    A late-arriving line updates its original sale date. Means are stored as sums and counts, so they stay correct
    across batches.
    """
    partials_df = lines.groupBy(*DAILY_KEY).agg(
        F.expr("count(*) AS row_count"),
        *totals("quantity", "total_sales"),
        *partial_mean_aggs(UNIT_PRICE_COLUMNS),
        F.lit(delivery_no).alias("first_delivery"),
        F.lit(delivery_no).alias("last_delivery"),
    )
    return append_partial_aggregates(
        panel, f"delivery-{delivery_no}", partials_df, DAILY_KEY, DELIVERY_AGGREGATIONS
    )


def read_daily_panel(panel: UpsertTable) -> DataFrame:
    """Read the panel maintained by :func:`merge_delivery`, computing its means from the partial aggregates."""
    return (
        merge_partial_aggregates(panel.read(), DAILY_KEY, DELIVERY_AGGREGATIONS)
        .withColumns(means_from_partials(UNIT_PRICE_COLUMNS))
        .select(
            *DAILY_KEY,
            "row_count",
            "quantity",
            "total_sales",
            *UNIT_PRICE_COLUMNS,
            "first_delivery",
            "last_delivery",
        )
    )
