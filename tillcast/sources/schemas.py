"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillcast.functions.numbers import parse_number


class SchemaError(ValueError):
    """Raised when an input is missing required columns."""


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a :class:`SchemaError` listing any of ``columns`` that are missing from ``df``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


@dataclass(frozen=True)
class TableSchema:
    """Column names and data types of a table.

    ``aliases`` maps alternative column names used in export files to their declared names. ``days`` lists string
    columns that represent dates, which a source may store as dates or timestamps instead.
    """

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    days: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    def declared_name(self, column: str) -> str:
        """Return the lowercase name of a source column, with aliases resolved."""
        return self.aliases.get(column.lower(), column.lower())

    def _converted(self, column: str, source_col: str, source_type: str) -> str:
        """Return a SQL expression that casts a source column to its declared type."""
        target_type = self.types[column]
        if column in self.days and source_type.startswith("timestamp"):
            return f"string(date({source_col}))"
        if target_type in ("bigint", "double") and source_type == "string":
            return parse_number(f"trim({source_col})", target_type)
        return f"try_cast({source_col} AS {target_type})"

    def conform(self, df: DataFrame, keep_others: bool = False) -> DataFrame:
        """Select and cast the declared columns, matching names case-insensitively. Invalid values become null."""
        column_map = {self.declared_name(column): column for column in df.columns}
        column_map |= {
            column.lower(): column
            for column in df.columns
            if column.lower() in self.types
        }
        missing = [column for column in self.required if column not in column_map]
        if missing:
            raise SchemaError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )
        source_types = dict(df.dtypes)
        sources = {
            name: (quote_identifier(source), source_types[source])
            for name, source in column_map.items()
        }
        declared_exprs = [
            f"{self._converted(name, *sources.get(name, ('NULL', 'void')))} AS {name}"
            for name in self.types
        ]
        extra_exprs = [
            f"{quote_identifier(source)} AS {quote_identifier(name)}"
            for name, source in column_map.items()
            if name not in self.types
        ]
        return df.selectExpr(*declared_exprs, *(extra_exprs if keep_others else []))


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


TRANSACTIONS = TableSchema(
    "transactions",
    {
        "transaction_id": "bigint",
        **_string_columns("sale_date", "store_id", "sku", "subgroup"),
        "price": "double",
        "quantity": "double",
        "total_sales": "double",
        "store_subgroup_date_id": "string",
        "loaded_at": "timestamp",
    },
    optional=("loaded_at",),
    aliases={"date": "sale_date"},
    days=("sale_date",),
)
TILL_EXPORT_LINES = TableSchema(
    "transaction_csv",
    {"file_path": "string", "line_no": "bigint", "line_text": "string"},
)
STORES = TableSchema(
    "stores",
    {
        **_string_columns(
            "store_id",
            "store_name",
            "brand",
            "address1",
            "address2",
            "city",
            "state",
            "zip",
        ),
        **_string_columns("store_type", "region", "opendate", "closedate"),
    },
    optional=("address1", "address2"),
    days=("opendate", "closedate"),
)
STORE_CLUSTERS = TableSchema(
    "stores_clusters",
    _string_columns("store_id", "store_cluster"),
    aliases={"cluster": "store_cluster"},
)
PRODUCT_MASTER = TableSchema(
    "product_master",
    {
        **_string_columns(
            "sku", "product_name", "category", "product_group", "subgroup", "brand"
        ),
        "base_price": "double",
        "costos": "double",
    },
    aliases={"group": "product_group"},
)
PRODUCT_GROUPS = TableSchema(
    "product_groups",
    _string_columns("sku", "price_group_id", "price_group_name", "group_type"),
)
CUSTOMERS = TableSchema(
    "customer_data", _string_columns("city", "state", "loyalty_number")
)
REQUESTS = TableSchema(
    "forecast_requests", {"request_no": "bigint", "store_subgroup_date_id": "string"}
)

SCHEMAS = {
    schema.name: schema
    for schema in (
        TRANSACTIONS,
        TILL_EXPORT_LINES,
        STORES,
        STORE_CLUSTERS,
        PRODUCT_MASTER,
        PRODUCT_GROUPS,
        CUSTOMERS,
        REQUESTS,
    )
}
