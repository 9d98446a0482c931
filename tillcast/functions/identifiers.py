"""Expressions for the composite key ``<store>_<subgroup>_<YYYY-MM-DD>``, which identifies a subgroup's store-day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.dates import parse_iso_date

REQUEST_ID = "store_subgroup_date_id"


def parse_request_id(id_col: str = REQUEST_ID) -> dict[str, Column]:
    """Split a request id into store, subgroup and date. Missing fields are null and extra fields are ignored."""
    store_expr, subgroup_expr, date_expr = (
        f"get(split({id_col}, '_'), {index})" for index in range(3)
    )
    return {
        "store_id": F.expr(store_expr),
        "subgroup": F.expr(subgroup_expr),
        "sale_date": parse_iso_date(date_expr),
    }


def composite_id(
    store_col: str = "store_id",
    subgroup_col: str = "subgroup",
    date_col: str = "sale_date",
) -> Column:
    """Concatenate store, subgroup and date into the composite key; null if any of them is null."""
    return F.expr(f"concat({store_col}, '_', {subgroup_col}, '_', {date_col})")


def proxy_subgroup(
    proxies: Mapping[str, str], subgroup_col: str = "subgroup"
) -> Column:
    """Map subgroups without usable history to their proxies for scoring, leaving the others unchanged."""
    original = F.col(subgroup_col)
    return F.coalesce(
        *(F.when(original == name, proxy) for name, proxy in proxies.items()), original
    )
