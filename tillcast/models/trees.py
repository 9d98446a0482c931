"""Regression trees as plain data, and SQL expressions to evaluate them.

A *forest* is an array of trees, and a tree is an array of nodes with the root first and children after their parent.
A split node routes a row ``left`` if the feature at index ``place`` is at most ``threshold``, and ``right`` otherwise;
a leaf has only a ``value``. Joining forests to rows as a column lets one query plan score any number of segments
in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressionModel,
)

Tree = list[dict]

FOREST_SCHEMA = "array<array<struct<place: int, threshold: double, left: int, right: int, value: double>>>"
GOES_LEFT_SQL = "features[node.place] <= node.threshold"
# Matches the lines that start a node in an MLlib model's debug string, which lists nodes depth-first.
NODE_LINE_PATTERN = re.compile(
    r"^ +(?:If \(feature (?P<place>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+))$",
    re.M,
)


def leaf_lookup_sql(tree: str, left_condition: str = GOES_LEFT_SQL) -> str:
    """Return SQL for the leaf a row reaches in a tree of at most ``depth`` levels.

    ``left_condition`` is a SQL predicate on ``node`` that is true when the row goes to the left child.
    """
    next_node = f"IF(node.left IS NULL, node, {tree}[IF({left_condition}, node.left, node.right)])"
    return f"aggregate(array_repeat(0, depth), {tree}[0], (node, level) -> {next_node})"


def forest_sum_sql(
    initial_value: str, forest: str = "forest", left_condition: str = GOES_LEFT_SQL
) -> str:
    """Return SQL that adds a row's leaf values to ``initial_value`` in tree order; null if the forest is null."""
    return f"aggregate({forest}, {initial_value}, (total, tree) -> total + {leaf_lookup_sql('tree', left_condition)}.value)"


def running_sums(initial_value: str, forest: str = "forest") -> str:
    """Return SQL for the array of staged predictions: :func:`forest_sum_sql` over the first 0, 1, 2, ... trees."""
    append_sum = (
        f"array_append(sums, element_at(sums, -1) + {leaf_lookup_sql('tree')}.value)"
    )
    return f"aggregate({forest}, array({initial_value}), (sums, tree) -> {append_sum})"


def make_split_node(feature_index: int, threshold: float) -> dict:
    """Build a node for a split learned on float32 features that routes a value the same way before and after rounding.

    The threshold is moved to the midpoint of the two adjacent float32 values it separates.
    """
    lower = np.float32(threshold)
    if float(lower) > threshold:
        lower = np.nextafter(lower, np.float32(-np.inf))
    return {
        "place": feature_index,
        "threshold": (float(lower) + float(np.nextafter(lower, np.float32(np.inf))))
        / 2,
    }


def _parse_subtree(matches: Iterator[re.Match], weight: float, tree: Tree) -> int:
    """Parse the next subtree, append its nodes to ``tree`` and return the index of its root."""
    node_match, root_index = next(matches), len(tree)
    if node_match["value"]:
        tree.append({"value": weight * float(node_match["value"])})
    else:
        tree.append(
            make_split_node(int(node_match["place"]), float(node_match["threshold"]))
        )
        tree[root_index] |= {
            side: _parse_subtree(matches, weight, tree) for side in ("left", "right")
        }
    return root_index


def extract_mllib_forest(model: Transformer) -> list[Tree] | None:
    """Extract the weighted trees of a regressor fitted on continuous features, or ``None`` if it is not tree-based."""
    if isinstance(model, GBTRegressionModel):
        weights = model.treeWeights
    elif isinstance(model, RandomForestRegressionModel):
        weights = [1 / model.getNumTrees] * model.getNumTrees
    elif isinstance(model, DecisionTreeRegressionModel):
        weights = [1.0]
    else:
        return None
    # The debug string has full numeric precision and, unlike saving the model, does not trigger a Spark job.
    matches = NODE_LINE_PATTERN.finditer(model.toDebugString)
    forest = [[] for _ in weights]
    for weight, tree in zip(weights, forest):
        _parse_subtree(matches, weight, tree)
    return forest
