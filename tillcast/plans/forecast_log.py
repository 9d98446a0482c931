"""A versioned forecast table that supports concurrent writers and retains the full change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.identifiers import REQUEST_ID
from tillcast.plans.incremental import (
    forecast_month_partition,
    build_forecast_set,
    hash_forecast_set,
)
from tillcast.sources.commit_log import Commit
from tillcast.sources.literals import create_small_df
from tillcast.sources.upsert_table import UpsertTable
from tillcast.sources.workspace import materialize

CURRENT_SCHEMA = f"{REQUEST_ID} string, total_sales double, source string"
HISTORY_SCHEMA = f"""source string, {REQUEST_ID} string, commit_no int, total_sales double,
              previous_source string, previous_sales double, is_current boolean"""


def _upsert_forecast_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` into ``stored`` by request id, recording the previous source and value of each replaced row."""
    update_exprs = {name: f"new.{name}" for name in ("total_sales", "source", "set_id")}
    update_exprs |= {
        "previous_source": "stored.source",
        "previous_sales": "stored.total_sales",
    }
    columns = (
        f"nvl2(new.set_id, {expr}, stored.{name}) AS {name}"
        for name, expr in update_exprs.items()
    )
    return (
        stored.alias("stored")
        .join(new.alias("new"), REQUEST_ID, "full")
        .selectExpr(REQUEST_ID, *columns)
    )


class ForecastLog:
    """The current and historical forecasts of every request id. Multiple applications may share the same folder.

    Concurrent writes are serializable: the result equals merging their forecast sets sequentially in commit order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = UpsertTable(spark, folder)

    def newest_commit(self) -> Commit:
        """Return the latest commit. Its number is 0 if nothing has been published."""
        return self.table.log.newest()

    def publish(
        self,
        forecasts: DataFrame,
        source: str,
        set_id: str | None = None,
        seen: Commit | None = None,
    ) -> bool:
        """Commit a forecast set atomically and idempotently. Return False if it is empty or already committed.

        A set is identified by its ``set_id``, or else by its source and content hash, so reverting to earlier values
        requires a new ``set_id``. ``seen`` is the commit at which the writer read the table, and may be stale.
        """
        forecast_set = materialize(
            build_forecast_set(forecasts, source), "forecast-set"
        )
        if forecast_set.isEmpty():
            return False
        label = set_id or f"{source}-{hash_forecast_set(forecast_set)}"
        null_previous_cols = [
            "string(NULL) AS previous_source",
            "double(NULL) AS previous_sales",
        ]
        updates = forecast_set.withColumn("set_id", F.lit(label)).selectExpr(
            "*", *null_previous_cols
        )
        return self.table.merge(
            label,
            updates,
            _upsert_forecast_rows,
            forecast_month_partition(),
            F.col("set_id") == label,
            seen,
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return each id's ``total_sales`` and ``source`` as of the given commit, by default the latest."""
        commit_no = self.newest_commit().number if as_of is None else as_of
        snapshot_df = (
            self.table.read(commit_no)
            if commit_no
            else create_small_df(self.table.spark, [], CURRENT_SCHEMA)
        )
        return snapshot_df.select(REQUEST_ID, "total_sales", "source")

    def history(self) -> DataFrame:
        """Return one row per commit and published id, with its value, previous value and ``is_current`` flag.

        Reads only the rows that each commit changed, not a full snapshot per commit.
        """
        spark = self.table.spark
        commits = self.table.log.all()
        empty_df = create_small_df(spark, [], HISTORY_SCHEMA)
        if not commits:
            return empty_df
        commit_rows = [
            {"set_id": commit.label, "commit_no": commit.number} for commit in commits
        ]
        changes_df = self.table.changes(commits).join(
            create_small_df(spark, commit_rows, "set_id string, commit_no int"),
            "set_id",
        )
        # An id has at most one row per commit.
        latest_commit_no = F.max("commit_no").over(Window.partitionBy(REQUEST_ID))
        return changes_df.withColumn(
            "is_current", F.col("commit_no") == latest_commit_no
        ).select(*empty_df.columns)
