from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.comparison import connect
from tests.odd_rows import EDGE_CASE_ROWS
from tillcast.queries.definitions import build_sql_definition
from tillcast.session import build_session
from tillcast.sources.literals import create_small_df
from tillcast.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Above this limit Spark evicts skipped stages first, including those of the job a test is inspecting.
            "spark.ui.retainedStages": "100000",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_df(ddl: str, *rows: tuple):
        schema = StructType.fromDDL(ddl)
        return create_small_df(
            spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the smallest dataset (sf0.001) with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def defined(data_dir):
    """Return a function that runs a named SQL definition against the test tables."""
    connection = connect(data_dir)
    return lambda name: connection.sql(build_sql_definition(name)).to_arrow_table()


class ReportRunner:
    """Run each report once against the test tables and cache the result.

    Reports run concurrently because small jobs spend most of their time in Spark query planning.
    """

    def __init__(self, spark, data_dir: str, pool: ThreadPoolExecutor) -> None:
        self._run = lambda report: report(spark, data_dir).toArrow()
        self._pool = pool
        self._results: dict[object, Future] = {}

    def start(self, *reports) -> None:
        for report in reports:
            if report not in self._results:
                self._results[report] = self._pool.submit(self._run, report)

    def __getitem__(self, report) -> pa.Table:
        self.start(report)
        return self._results[report].result()


@pytest.fixture(scope="session")
def reports(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        yield ReportRunner(spark, data_dir, pool)
        pool.shutdown(cancel_futures=True)
