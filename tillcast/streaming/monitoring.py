"""Streaming outlier detection and forecast error monitoring for incoming sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.aggregates import totals
from tillcast.models.baseline import LinearBaseline
from tillcast.models.baseline_errors import compute_daily_errors, compute_expected_sales
from tillcast.operators.dimensions import with_products
from tillcast.operators.features import STORE_DAY_KEY, with_sale_dates
from tillcast.operators.filters import filter_date_ranges, filter_not_null
from tillcast.operators.outliers import (
    FENCE_COLUMNS,
    is_outside_fences,
    compute_quartile_fences,
)
from tillcast.plans.incremental import (
    append_partial_aggregates,
    merge_partial_aggregates,
)
from tillcast.settings import TRAINING_IQR_MULTIPLIER, DateRange
from tillcast.sources.catalog import Catalog
from tillcast.sources.schemas import TRANSACTIONS
from tillcast.sources.upsert_table import UpsertTable
from tillcast.sources.workspace import materialize, write_if_missing
from tillcast.streaming.landing import Landing


def stream_outlier_alerts(
    landing: Landing,
    history_df: DataFrame,
    output_dir: str,
    start_date: date,
    multiplier: float = TRAINING_IQR_MULTIPLIER,
) -> StreamingQuery:
    """Append sale lines dated ``start_date`` or later whose revenue is outside the IQR fences to the ``alerts`` table.

    Fences are computed per store and subgroup from the sales in ``history_df`` dated before ``start_date``. They
    are persisted with the output and reused after a restart.
    """
    group_keys = ["store_id", "subgroup"]
    fences_df = write_if_missing(
        landing.spark,
        f"{output_dir}/fences",
        lambda: compute_quartile_fences(
            filter_date_ranges(history_df, DateRange.before(start_date)),
            group_keys,
            "total_sales",
            multiplier,
        ),
    )
    alerts_df = (
        filter_date_ranges(
            with_sale_dates(landing.rows(TRANSACTIONS)), DateRange(start_date, date.max)
        )
        .join(fences_df, group_keys)
        .filter(is_outside_fences("total_sales"))
        .select("transaction_id", *STORE_DAY_KEY, "total_sales", *FENCE_COLUMNS)
    )
    return landing.append(alerts_df, output_dir, "alerts")


def stream_forecast_error(
    landing: Landing,
    catalog: Catalog,
    baseline: LinearBaseline,
    date_range: DateRange,
    output_dir: str,
) -> StreamingQuery:
    """Maintain the error of a store and subgroup baseline per subgroup and day as sales in ``date_range`` arrive.

    Errors are computed on full-day totals, so those totals are persisted per store. After the first commit, each
    micro-batch recomputes errors only for the dates it contains.
    """
    expected_df = materialize(
        compute_expected_sales(baseline, date_range), "expected-sales"
    )
    sales_df = filter_not_null(
        filter_date_ranges(with_sale_dates(landing.rows(TRANSACTIONS)), date_range),
        STORE_DAY_KEY,
    )
    actuals_table, errors_table = (
        UpsertTable(landing.spark, f"{output_dir}/{name}")
        for name in ("actuals", "forecast_error")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = materialize(
            batch_df.groupBy(*STORE_DAY_KEY).agg(*totals("total_sales")),
            "arrived-sales",
        )
        append_partial_aggregates(
            actuals_table, f"batch-{batch_id}", batch_totals_df, STORE_DAY_KEY
        )
        affected_dates = (
            batch_totals_df.agg(F.collect_set("sale_date")).first()[0]
            if errors_table.log.newest().number
            else date_range.dates()
        )
        is_affected = F.col("sale_date").isin(affected_dates)
        errors_df = compute_daily_errors(
            baseline,
            expected_df.filter(is_affected),
            merge_partial_aggregates(
                actuals_table.read().filter(is_affected), STORE_DAY_KEY
            ),
        )
        errors_table.merge(
            f"batch-{batch_id}",
            errors_df,
            lambda existing_df, updates_df: updates_df,
            F.unix_date("sale_date"),
        )
        actuals_table.expire()
        errors_table.expire()

    product_master_df, product_groups_df = catalog.open(
        "product_master", "product_groups"
    )
    return landing.each_batch(
        with_products(sales_df, product_master_df, product_groups_df),
        output_dir,
        "forecast_error",
        upsert_batch,
    )


def read_forecast_error(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current output of :func:`stream_forecast_error`."""
    return UpsertTable(spark, f"{output_dir}/forecast_error").read()
