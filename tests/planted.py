"""A small synthetic sales history with a known revenue function, used as ground truth in model tests."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.features import expand_requests

LIST_PRICES = {"Cups": 10.0, "Rugs": 50.0, "Vases": 30.0}
# Maps each store ID to its (region, revenue multiplier).
STORES = {"S1": ("North", 1), "S2": ("North", 3), "S3": ("South", 2)}


def planted_stores(spark: SparkSession) -> DataFrame:
    defaults = dict.fromkeys(
        ["brand_house", "city", "state", "store_type", "store_cluster"], "same"
    )
    defaults |= {
        "opendate": date(2000, 1, 1),
        "closedate": date(2100, 1, 1),
        "loyalty_count": 1,
        "non_loyalty_count": 1,
    }
    rows = [
        {"store_id": store, "region": region, **defaults}
        for store, (region, _) in STORES.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def planted_history(spark: SparkSession) -> DataFrame:
    """Build denormalised sales rows up to mid-January 2023.

    Revenue halves when the price exceeds its seasonal baseline by more than 5% of the list price.
    """
    rng, rows = np.random.default_rng(3), []
    for subgroup, list_price in LIST_PRICES.items():
        for store, (_, multiplier) in STORES.items():
            for offset in range(380):
                day = date(2022, 1, 1) + timedelta(offset)
                quantity = rng.integers(1, 4)
                markup = rng.uniform(0.8, 1.2)
                rows.append(
                    {
                        "store_subgroup_date_id": f"{store}_{subgroup}_{day}",
                        "store_id": store,
                        "subgroup": subgroup,
                        "sale_date": day,
                        "quantity": float(quantity),
                        "price": list_price
                        * (markup + 0.1 * math.sin(2 * math.pi * offset / 365)),
                        "total_sales": list_price
                        * quantity
                        * multiplier
                        * (0.5 if markup > 1.05 else 1.0),
                        "base_price": list_price,
                        "costos": list_price / 2,
                    }
                )
    return spark.createDataFrame(pa.Table.from_pylist(rows)).join(
        planted_stores(spark), "store_id"
    )


def planted_requests(spark: SparkSession) -> DataFrame:
    request_ids = [
        f"{store}_{subgroup}_2023-01-20"
        for store in [*STORES, "unknown"]
        for subgroup in LIST_PRICES
    ]
    requests = pa.table(
        {"request_no": range(len(request_ids)), "store_subgroup_date_id": request_ids}
    )
    return expand_requests(spark.createDataFrame(requests), planted_stores(spark))
