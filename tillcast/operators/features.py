"""Feature tables: the wide sales history and the expanded forecast requests."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import (
    CYCLIC_FEATURES,
    calendar_parts,
    cyclic_features,
    season,
    store_age,
)
from tillcast.functions.dates import parse_iso_date
from tillcast.functions.identifiers import REQUEST_ID, parse_request_id
from tillcast.functions.prices import price_margins
from tillcast.operators.dimensions import (
    LOYALTY_COUNT_COLUMNS,
    PRICE_GROUP_COLUMNS,
    with_products,
)
from tillcast.operators.filters import DATE_TEXT_COLUMN
from tillcast.settings import HISTORY_START

STORE_DAY_KEY = ["store_id", "subgroup", "sale_date"]
AMOUNT_COLUMNS = ["price", "quantity", "total_sales"]
CALENDAR_COLUMNS = [
    *[
        "day",
        "weekday",
        "month",
        "year",
        "days_since_start",
        "years_since_open",
        "estacion",
    ],
    *CYCLIC_FEATURES,
]
WIDE_COLUMNS = [
    *[REQUEST_ID, *STORE_DAY_KEY, *AMOUNT_COLUMNS],
    *[
        "brand_house",
        "store_name",
        "city",
        "state",
        "zip",
        "store_type",
        "region",
        "store_cluster",
    ],
    *["opendate", "closedate", *LOYALTY_COUNT_COLUMNS],
    *[
        "product_name",
        "category",
        "product_group",
        "brand",
        *PRICE_GROUP_COLUMNS,
        "base_price",
        "costos",
    ],
    *["price_diff", "price_ratio", "profit_diff", "profit_ratio"],
    *CALENDAR_COLUMNS,
]
REQUEST_FEATURES = [
    *STORE_DAY_KEY,
    *[
        "brand_house",
        "city",
        "state",
        "store_type",
        "region",
        "store_cluster",
        "opendate",
        "closedate",
    ],
    *LOYALTY_COUNT_COLUMNS,
    *CALENDAR_COLUMNS,
]


def with_sale_dates(transactions: DataFrame) -> DataFrame:
    """Parse ``sale_date`` as a date, keeping the raw string for predicate pushdown in ``filters.filter_date_ranges``."""
    return transactions.withColumns(
        {DATE_TEXT_COLUMN: F.col("sale_date"), "sale_date": parse_iso_date("sale_date")}
    )


def normalize_sales(transactions: DataFrame) -> DataFrame:
    """Return all sale lines with ``sale_date`` parsed and the composite ID dropped."""
    return with_sale_dates(transactions).select(
        "transaction_id", "sale_date", "store_id", "sku", "subgroup", *AMOUNT_COLUMNS
    )


def split_requests(requests: DataFrame) -> DataFrame:
    """Add the store, subgroup and date columns parsed from each request ID."""
    return requests.withColumns(parse_request_id())


def with_calendar_features(df: DataFrame, origin: date = HISTORY_START) -> DataFrame:
    """Add all features derived solely from ``sale_date``."""
    return df.withColumns(calendar_parts(origin=origin)).withColumns(
        {"estacion": season(), **cyclic_features()}
    )


def with_shared_features(
    df: DataFrame, stores: DataFrame, origin: date = HISTORY_START
) -> DataFrame:
    """Add the store and calendar features shared by the sales history and the requests."""
    return with_calendar_features(
        df.join(stores, "store_id", "left"), origin
    ).withColumn("years_since_open", store_age())


def wide_table(
    transactions: DataFrame,
    stores: DataFrame,
    product_master: DataFrame,
    price_groups: DataFrame,
    origin: date = HISTORY_START,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Enrich batch or streaming sale lines with store, product, margin and calendar features.

    ``stores`` is the store dimension. Lines are duplicated for products in multiple price groups. ``arrange`` may
    repartition and sort the date-parsed lines before the joins widen them; any columns it adds are preserved.
    """
    parsed_df = with_sale_dates(transactions)
    arranged_df = arrange(parsed_df)
    added_columns = [
        column for column in arranged_df.columns if column not in parsed_df.columns
    ]
    sale_lines = with_products(arranged_df, product_master, price_groups)
    return (
        with_shared_features(sale_lines, stores, origin)
        .withColumns(price_margins())
        .selectExpr(*WIDE_COLUMNS, *added_columns)
    )


def expand_requests(
    requests: DataFrame, stores: DataFrame, origin: date = HISTORY_START
) -> DataFrame:
    """Enrich each request with the store and calendar features of its store-day. Malformed requests are retained."""
    expanded_df = with_shared_features(split_requests(requests), stores, origin)
    return expanded_df.selectExpr("request_no", REQUEST_ID, *REQUEST_FEATURES)
