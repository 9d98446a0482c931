"""Store and product dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import parse_lenient_date

LOYALTY_COUNT_COLUMNS = ["loyalty_count", "non_loyalty_count"]
STORE_COLUMNS = [
    *[
        "store_name",
        "brand_house",
        "city",
        "state",
        "zip",
        "store_type",
        "region",
        "store_cluster",
    ],
    *["opendate", "closedate", *LOYALTY_COUNT_COLUMNS],
]
MASTER_COLUMNS = [
    "sku",
    "product_name",
    "category",
    "product_group",
    "subgroup",
    "brand",
    "base_price",
    "costos",
]
PRICE_GROUP_COLUMNS = ["price_group_id", "price_group_name", "group_type"]


def count_loyalty_customers(customers: DataFrame) -> DataFrame:
    """Count customer records with and without a loyalty number per city and state."""
    return customers.groupBy("city", "state").agg(
        F.expr("count(loyalty_number) AS loyalty_count"),
        F.expr("count_if(loyalty_number IS NULL) AS non_loyalty_count"),
    )


def with_trading_dates(stores: DataFrame) -> DataFrame:
    """Parse the manually entered store opening and closing dates."""
    return stores.withColumns(
        {column: parse_lenient_date(column) for column in ("opendate", "closedate")}
    )


def build_store_dimension(
    stores: DataFrame, clusters: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one row per store with its cluster and its city's loyalty counts (null if the city has no customers).

    The store's ``brand`` is renamed to ``brand_house`` to avoid a collision with the product ``brand``.
    """
    # Rebalance so a skewed city can be split across tasks; reusing the aggregate's partitioning would prevent that.
    loyalty_counts = count_loyalty_customers(customers).hint("rebalance")
    return (
        with_trading_dates(stores)
        .withColumnRenamed("brand", "brand_house")
        .join(clusters.select("store_id", "store_cluster"), "store_id", "left")
        .join(loyalty_counts, ["city", "state"], "left")
        .select("store_id", *STORE_COLUMNS)
    )


def _select_price_group_memberships(price_groups: DataFrame) -> DataFrame:
    return price_groups.selectExpr("sku AS member_sku", *PRICE_GROUP_COLUMNS)


def product_dimension(product_master: DataFrame, price_groups: DataFrame) -> DataFrame:
    """Build one row per product and price group. Memberships with no matching product have a null ``sku``."""
    joined_df = product_master.join(
        _select_price_group_memberships(price_groups),
        F.expr("sku = member_sku"),
        "full",
    )
    return joined_df.select(*MASTER_COLUMNS, *PRICE_GROUP_COLUMNS)


def with_products(
    sale_lines: DataFrame, product_master: DataFrame, price_groups: DataFrame
) -> DataFrame:
    """Left-join sale lines to products on subgroup and SKU, yielding one row per price group and at least one per line.

    The two tables are joined separately rather than through :func:`product_dimension`: Spark knows the size
    of each file, but would overestimate the size of their join and shuffle the sale lines as a result.
    """
    return (
        sale_lines.join(
            product_master.withColumn("member_sku", F.col("sku")),
            ["subgroup", "sku"],
            "left",
        )
        .join(_select_price_group_memberships(price_groups), "member_sku", "left")
        .drop("member_sku")
    )
