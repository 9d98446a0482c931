"""SparkSession setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One store can account for a third of sales, so split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Segments are trained concurrently, each in its own scheduler pool.
    "spark.scheduler.mode": "FAIR",
    # Capturing the Python call site of every column expression dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Set the master and resources through ``spark-submit`` or ``overrides``."""
    options = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("tillcast").config(map=options).getOrCreate()
