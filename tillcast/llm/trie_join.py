"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

The join traverses pairs of nodes at the same depth. Each level at which their paths differ counts as one mismatch,
and a pair that exceeds the distance budget is pruned along with its subtrees.

The budget grows with depth so that pairs are pruned early: the levels are split into ``distance + 1`` equal blocks,
with no mismatches allowed in the first and one more in each subsequent block. By the cycle lemma, every matching
pair stays within this budget when its bits are rotated to start at one of the blocks, so traversing the trie once
per rotation finds all matches.

Spark traverses the top of the trie. Each row is a fingerprint under one node pair, identified by ``flips`` (the XOR
of the two paths) and ``low`` (the smaller path). Only oversized node pairs are expanded further in Spark; the rest
are traversed locally within tasks. No task receives a large subtree, however skewed the fingerprints are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.workspace import materialize

NODE_PAIR_KEY = ["rotation", "flips", "low"]
# A node pair with up to ROWS_PER_TASK fingerprints is handled by one task; a larger one is expanded by STRIDE levels.
ROWS_PER_TASK = 20_000
STRIDE = 4
# Maximum number of node pairs that a task expands at once.
MAX_FRONTIER_PAIRS = 100_000


def _distance_budget(depth: int, max_distance: int) -> int:
    """Return the number of bits allowed to differ in the first ``depth`` levels."""
    return min(max_distance, (depth - 1) // (64 // (max_distance + 1)))


def traverse_node_pairs(
    keys: np.ndarray, frontier: np.ndarray, depth: int, max_distance: int
) -> np.ndarray:
    """Return the indices in ``keys`` of the matching leaf pairs below ``frontier``, as an array of shape (2, n).

    A node is a range of sorted keys. Each column of ``frontier`` holds the start and stop of both nodes and their
    mismatch count so far. A node paired with itself yields each pair of its leaves once.
    """
    zero_prefix_counts = {
        level: np.r_[0, np.cumsum(keys >> np.uint64(63 - level) & np.uint64(1) == 0)]
        for level in range(depth, 64)
    }
    leaf_pairs = [np.empty((2, 0), np.int64)]
    stack = [(depth, frontier)]
    while stack:
        level, pairs = stack.pop()
        a_start, a_stop, b_start, b_stop, mismatches = pairs
        has_pairs = (a_start < a_stop) & (b_start < b_stop) & (a_start + 1 < b_stop)
        a_start, a_stop, b_start, b_stop, mismatches = pairs[
            :, has_pairs & (mismatches <= _distance_budget(level, max_distance))
        ]
        if level == 64 or not len(mismatches):
            leaf_pairs.append(np.stack([a_start, b_start]))
            continue
        zeros = zero_prefix_counts[level]
        a_split = a_start + zeros[a_stop] - zeros[a_start]
        b_split = b_start + zeros[b_stop] - zeros[b_start]
        children = np.hstack(
            [
                (a_start, a_split, b_start, b_split, mismatches),
                (a_split, a_stop, b_split, b_stop, mismatches),
                (a_start, a_split, b_split, b_stop, mismatches + 1),
                (a_split, a_stop, b_start, b_split, mismatches + 1),
            ]
        )
        chunks = np.array_split(
            children, math.ceil(children.shape[1] / MAX_FRONTIER_PAIRS), axis=1
        )
        stack += [(level + 1, chunk) for chunk in chunks]
    return np.hstack(leaf_pairs)


def _find_links_in_tasks(
    members_df: DataFrame,
    row_count: int,
    depth: int,
    max_distance: int,
    rows_per_task: int,
) -> DataFrame:
    """Find links under node pairs that fit in one task, hashing them into buckets of about ``rows_per_task`` rows."""

    def find_bucket_links(bucket: pa.Table) -> pa.Table:
        pair_keys = np.stack([bucket[name].to_numpy() for name in NODE_PAIR_KEY])
        keys = bucket["key"].to_numpy().view(np.uint64)
        order = np.lexsort([keys, *pair_keys])
        keys = keys[order]
        ids = bucket["id"].to_numpy()[order]
        mismatches = bucket["errors"].to_numpy()[order]
        is_pair_start = np.r_[True, np.diff(pair_keys[:, order]).any(axis=0)]
        starts = np.flatnonzero(
            is_pair_start | np.r_[True, np.diff(keys >> np.uint64(64 - depth)) != 0]
        )
        stops = np.r_[starts[1:], len(keys)]
        # A node with no mismatches is paired with itself. Otherwise a pair's second node is paired with the previous one.
        self_paired = np.flatnonzero(mismatches[starts] == 0)
        second_nodes = np.flatnonzero(~is_pair_start[starts])
        a = np.r_[self_paired, second_nodes - 1]
        b = np.r_[self_paired, second_nodes]
        frontier = np.stack(
            [starts[a], stops[a], starts[b], stops[b], mismatches[starts[a]]]
        )
        id_pairs = ids[traverse_node_pairs(keys, frontier, depth, max_distance)]
        return pa.table({"id": id_pairs.min(axis=0), "other_id": id_pairs.max(axis=0)})

    num_buckets = max(
        math.ceil(row_count / rows_per_task),
        4 * members_df.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed_df = members_df.withColumns(
        {
            "errors": F.bit_count("flips"),
            "bundle": F.pmod(F.xxhash64(*NODE_PAIR_KEY), num_buckets),
        }
    )
    return bucketed_df.groupBy("bundle").applyInArrow(
        find_bucket_links, "id bigint, other_id bigint"
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``other_id`` for all row pairs whose ``fingerprint`` differs in at most ``max_distance`` bits.

    Fingerprints must be distinct, which bounds the links per row. A link appears once per rotation that finds it.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("distance must be from 0 to 31")
    depth = 64 // (max_distance + 1)
    members_df = fingerprints.selectExpr(
        "*", f"explode(sequence(0, {max_distance * depth}, {depth})) AS rotation"
    ).selectExpr(
        "bigint(id) AS id",
        "rotation",
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation) AS key",
        "0L AS flips",
    )
    links_df = fingerprints.sparkSession.range(0).selectExpr("id", "id AS other_id")
    while True:
        path = F.shiftrightunsigned("key", 64 - depth)
        members_df = members_df.withColumn(
            "low", F.least(path, path.bitwiseXOR(F.col("flips")))
        )
        row_count = members_df.count()
        pair_sizes_df = members_df.groupBy(*NODE_PAIR_KEY).count()
        oversized_df = materialize(
            pair_sizes_df.filter(F.col("count") > rows_per_task), "crowded-nodes"
        )
        if depth == 64 or oversized_df.isEmpty():
            return links_df.union(
                _find_links_in_tasks(
                    members_df, row_count, depth, max_distance, rows_per_task
                )
            )
        small_pairs_df = members_df.join(oversized_df, NODE_PAIR_KEY, "left_anti")
        links_df = links_df.union(
            _find_links_in_tasks(
                small_pairs_df, row_count, depth, max_distance, rows_per_task
            )
        )

        stride = min(STRIDE, 64 - depth)
        depth += stride
        children_df = (
            members_df.join(oversized_df, NODE_PAIR_KEY, "left_semi")
            .selectExpr("*", f"explode(sequence(0, {2**stride - 1})) AS turns")
            .selectExpr(
                "id", "rotation", "key", f"shiftleft(flips, {stride}) | turns AS flips"
            )
        )
        members_df = materialize(
            children_df.filter(
                F.bit_count("flips") <= _distance_budget(depth, max_distance)
            ),
            "node-pairs",
        )
