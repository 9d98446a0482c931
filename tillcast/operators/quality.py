"""Data quality checks for the inputs of the feature and forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.aggregates import totals
from tillcast.functions.dates import parse_iso_date
from tillcast.functions.identifiers import REQUEST_ID, composite_id
from tillcast.operators.dimensions import with_trading_dates
from tillcast.operators.features import (
    REQUEST_FEATURES,
    split_requests,
    with_sale_dates,
    with_shared_features,
)
from tillcast.sources.schemas import TRANSACTIONS, SchemaError, require_columns
from tillcast.sources.workspace import materialize

QUALITY_CHECKS = [
    "bad_date",
    "missing_amount",
    "unknown_store",
    "unknown_product",
    "id_mismatch",
    "repeated_id",
]
PARITY_TOLERANCE = 1e-9


def find_invalid_lines(
    transactions: DataFrame, stores: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Return the sale lines that fail any check, with all their columns and a flag per :data:`QUALITY_CHECKS` entry."""
    require_columns(transactions, TRANSACTIONS.required, "transactions")
    require_columns(stores, ["store_id"], "stores")
    require_columns(product_master, ["sku", "subgroup"], "product_master")
    # Aggregate and join back, because a window would shuffle all duplicates of an id into a single task.
    duplicate_ids_df = (
        transactions.groupBy("transaction_id")
        .agg(F.expr("count(*) > 1 AS reused"))
        .filter("reused")
    )
    failure_flags = {
        "bad_date": parse_iso_date("sale_date").isNull(),
        "missing_amount": F.expr(
            "price IS NULL OR quantity IS NULL OR total_sales IS NULL"
        ),
        "unknown_store": F.expr("store_found IS NULL"),
        "unknown_product": F.expr("product_found IS NULL"),
        "id_mismatch": F.coalesce(composite_id() != F.col(REQUEST_ID), F.lit(True)),
        "repeated_id": F.expr("reused IS NOT NULL"),
    }
    return (
        transactions.join(
            product_master.selectExpr("sku", "subgroup", "true AS product_found"),
            ["sku", "subgroup"],
            "left",
        )
        .join(stores.selectExpr("store_id", "true AS store_found"), "store_id", "left")
        .join(materialize(duplicate_ids_df, "reused-ids"), "transaction_id", "left")
        .withColumns(failure_flags)
        .filter(" OR ".join(QUALITY_CHECKS))
        .select(*transactions.columns, *QUALITY_CHECKS)
    )


def count_check_failures(invalid_df: DataFrame) -> DataFrame:
    """Count the lines that fail each quality check."""
    counts_df = invalid_df.selectExpr(
        *(f"count_if({check}) AS {check}" for check in QUALITY_CHECKS)
    )
    return counts_df.unpivot([], QUALITY_CHECKS, "fault", "line_count")


def compute_join_coverage(
    transactions: DataFrame,
    stores: DataFrame,
    product_master: DataFrame,
    price_groups: DataFrame,
) -> DataFrame:
    """Report, per subgroup, the unmatched lines for each lookup and the revenue inflated by price group fan-out.

    ``stores`` is the store dimension. Lines are weighted by their number of price groups instead of being
    duplicated, and are pre-aggregated by store before the store join.
    """
    group_counts_df = price_groups.groupBy("sku").agg(F.expr("count(*) AS memberships"))
    fanout = "IF(product_found, coalesce(memberships, 1), 1)"
    store_totals_df = (
        transactions.join(
            product_master.selectExpr("sku", "subgroup", "true AS product_found"),
            ["sku", "subgroup"],
            "left",
        )
        .join(group_counts_df, "sku", "left")
        .groupBy("subgroup", "store_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(product_found IS NULL) AS no_product"),
            F.expr("count_if(product_found AND memberships IS NULL) AS no_price_group"),
            F.expr(f"sum({fanout}) AS wide_rows"),
            F.expr("sum(total_sales) AS line_sales"),
            F.expr(f"sum(total_sales * {fanout}) AS wide_sales"),
        )
    )
    unmatched_conditions = {
        "no_store": "store_found IS NULL",
        "no_cluster": "store_found AND store_cluster IS NULL",
        "no_customers": "store_found AND loyalty_count IS NULL",
    }
    return (
        store_totals_df.join(
            stores.withColumn("store_found", F.lit(True)), "store_id", "left"
        )
        .groupBy("subgroup")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            *(
                F.expr(f"sum(IF({condition}, line_count, 0)) AS {name}")
                for name, condition in unmatched_conditions.items()
            ),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("no_product", "no_price_group", "wide_rows")
            ),
            *totals("line_sales", "wide_sales"),
        )
    )


def check_feature_parity(wide_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Count, per request feature, the wide rows whose value differs from the one derived from their composite id.

    A mismatch indicates training-serving skew: the same store-day has different features in training and inference.
    """
    history_df = wide_df.selectExpr(
        REQUEST_ID, *(f"{name} AS history_{name}" for name in REQUEST_FEATURES)
    )
    comparison_df = with_shared_features(split_requests(history_df), stores)
    history_types = dict(wide_df.dtypes)
    request_types = dict(comparison_df.dtypes)
    type_mismatches = [
        name for name in REQUEST_FEATURES if history_types[name] != request_types[name]
    ]
    if type_mismatches:
        raise SchemaError(
            f"history and requests differ in the type of: {', '.join(type_mismatches)}"
        )

    def mismatch_sql(name: str) -> str:
        not_equal = f"NOT ({name} <=> history_{name})"
        if request_types[name] != "double":
            return not_equal
        return (
            f"coalesce(abs({name} - history_{name}) > {PARITY_TOLERANCE}D, {not_equal})"
        )

    counts_df = comparison_df.selectExpr(
        "count(*) AS compared",
        *(f"count_if({mismatch_sql(name)}) AS {name}" for name in REQUEST_FEATURES),
    )
    feature_counts_df = counts_df.unpivot(
        "compared", REQUEST_FEATURES, "feature", "mismatches"
    )
    return feature_counts_df.select("feature", "compared", "mismatches")


def find_closed_store_activity(
    transactions: DataFrame, requests: DataFrame, stores: DataFrame
) -> DataFrame:
    """Find stores with sales or requests dated before they opened or after they closed."""
    sales_df = with_sale_dates(transactions).selectExpr(
        "store_id", "sale_date", "total_sales", "1 AS lines"
    )
    parsed_requests_df = split_requests(requests).selectExpr(
        "store_id", "sale_date", "1 AS requests"
    )
    daily_activity_df = (
        sales_df.unionByName(parsed_requests_df, allowMissingColumns=True)
        .groupBy("store_id", "sale_date")
        .agg(
            F.expr("count(lines) AS lines"),
            F.expr("count(requests) AS requests"),
            *totals("total_sales"),
        )
    )
    return (
        daily_activity_df.join(
            with_trading_dates(stores).select("store_id", "opendate", "closedate"),
            "store_id",
        )
        .filter("sale_date < opendate OR sale_date > closedate")
        .groupBy("store_id", "opendate", "closedate")
        .agg(
            F.expr("sum(IF(sale_date < opendate, lines, 0)) AS lines_before"),
            F.expr("sum(IF(sale_date > closedate, lines, 0)) AS lines_after"),
            F.expr("sum(total_sales) AS outside_sales"),
            F.expr("sum(requests) AS outside_requests"),
        )
    )
