"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.workspace import materialize


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given one in-memory batch of edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with star graphs of the same connectivity, reducing both rows and iterations."""
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in batch.columns]),
            return_inverse=True,
        )
        parents = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
        )


def _min_parent_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node to its parent's smallest parent, or keep the edge if the parent has none."""
    grandparents_df = _min_parent_per_node(edges_df).withColumnRenamed("node", "parent")
    return edges_df.join(grandparents_df, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min_parent_df = edges_df.join(_min_parent_per_node(edges_df), "node")
    return with_min_parent_df.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_by_node = edges_df.selectExpr(
        "stack(2, node, 1, parent, 0) AS (member, parents)"
    ).groupBy("member")
    return (
        endpoints_by_node.agg(F.expr("max(parents) = 1 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its component. Roots get no row.

    Each step is an aggregation with map-side combine and a join that Spark can split on skew, so the neighbours of a
    high-degree node are never collected in one task. Each iteration is materialized in the shared workspace, and the
    loop runs until convergence.
    """
    edges_df = (
        links_df.toDF("node", "parent")
        .selectExpr("bigint(node) AS node", "bigint(parent) AS parent")
        .dropna()
    )
    while True:
        edges_df = materialize(
            edges_df.mapInArrow(
                _contract_edges, "node bigint, parent bigint"
            ).distinct(),
            "edges",
        )
        if _is_star_forest(edges_df):
            return edges_df.withColumnRenamed("parent", "root")
        edges_df = _small_star(_large_star(edges_df))
