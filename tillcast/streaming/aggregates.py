"""Streaming aggregations over incoming sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.aggregates import (
    partial_mean_aggs,
    means,
    means_from_partials,
    totals,
)
from tillcast.operators.dimensions import with_products
from tillcast.operators.features import STORE_DAY_KEY, with_sale_dates
from tillcast.operators.filters import filter_not_null
from tillcast.operators.imputation import CALENDAR_KEY, COVARIATES, with_calendar_key
from tillcast.plans.incremental import (
    append_partial_aggregates,
    merge_partial_aggregates,
)
from tillcast.sources.catalog import Catalog
from tillcast.sources.schemas import TRANSACTIONS
from tillcast.sources.upsert_table import UpsertTable
from tillcast.streaming.landing import Landing


def stream_daily_sales(landing: Landing, output_dir: str) -> StreamingQuery:
    """Maintain line count, units, revenue and mean price per store, subgroup and day.

    Store-day groups are never finalized and their number is unbounded, so they are kept in the output table rather
    than in streaming state.
    """
    table = UpsertTable(landing.spark, f"{output_dir}/daily_sales")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs_df = batch_df.groupBy(*STORE_DAY_KEY).agg(
            F.expr("count(*) AS line_count"),
            *totals("quantity", "total_sales"),
            *partial_mean_aggs(["price"]),
        )
        append_partial_aggregates(
            table, f"batch-{batch_id}", partial_aggs_df, STORE_DAY_KEY
        )
        table.expire()

    valid_sales_df = filter_not_null(
        with_sale_dates(landing.rows(TRANSACTIONS)), STORE_DAY_KEY
    )
    return landing.each_batch(valid_sales_df, output_dir, "daily_sales", upsert_batch)


def read_daily_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current output of :func:`stream_daily_sales`."""
    merged_df = merge_partial_aggregates(
        UpsertTable(spark, f"{output_dir}/daily_sales").read(), STORE_DAY_KEY
    )
    daily_sales_df = merged_df.withColumns(means_from_partials(["price"]))
    return daily_sales_df.select(
        *STORE_DAY_KEY, "line_count", "quantity", "total_sales", "price"
    )


def stream_calendar_profile(
    landing: Landing, catalog: Catalog, output_dir: str
) -> StreamingQuery:
    """Maintain the calendar means used for imputation. Streaming state stays small: at most 217 keys per subgroup."""
    sales_df = with_products(
        with_sale_dates(landing.rows(TRANSACTIONS)),
        *catalog.open("product_master", "product_groups"),
    )
    grouped_sales = with_calendar_key(
        filter_not_null(sales_df, ["subgroup", "sale_date"])
    ).groupBy("subgroup", *CALENDAR_KEY)
    table = UpsertTable(landing.spark, f"{output_dir}/calendar_profile")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.publish(f"batch-{batch_id}", batch_df):
            # Spark only commits state for batches that are evaluated, so force evaluation of a replayed batch.
            batch_df.write.format("noop").mode("append").save()
        table.expire()

    profile_df = grouped_sales.agg(F.expr("count(*) AS row_count"), *means(*COVARIATES))
    return landing.each_batch(
        profile_df, output_dir, "calendar_profile", publish_batch, mode="complete"
    )


def read_calendar_profile(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current output of :func:`stream_calendar_profile`."""
    return UpsertTable(spark, f"{output_dir}/calendar_profile").read()
