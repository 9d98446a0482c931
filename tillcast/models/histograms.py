"""Executor-side histogram building and split finding for gradient boosting with early-stopping patience.

Residuals are stored as integers, so sums do not depend on how rows are partitioned into blocks and tasks. Trees use a
binary heap layout: node 1 is the root, and node ``n`` has the children ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Threshold of a node that does not split: every bin goes left.
NO_SPLIT = 255
# Key emitted in place of a feature index when the value holds squared errors rather than a histogram.
SQUARED_ERRORS_KEY = -1
# For this many top levels, comparing every row's bins with every node is faster than looking up each row's node.
COMPARED_LEVELS = 6
# Features with at most this many bin combinations, such as eight binary indicators, are bundled into one histogram.
MAX_BUNDLE_BINS = 256


class HeapTree(NamedTuple):
    """A decision tree in heap layout.

    A row goes right at node ``n`` if its bin for feature ``places[n]`` exceeds ``cuts[n]``. ``values`` holds the leaf
    values once the tree is finished.
    """

    places: np.ndarray = np.zeros(1, np.int64)
    cuts: np.ndarray = np.zeros(1, np.uint8)
    values: np.ndarray | None = None

    @property
    def frontier(self) -> slice:
        """The nodes below the last level that has splits."""
        return slice(len(self.cuts), 2 * len(self.cuts))

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return the frontier node that each row reaches. ``bins`` has shape (features, rows)."""
        levels = range(len(self.cuts).bit_length() - 1)
        nodes = np.ones(bins.shape[1], np.uint8)
        for level in levels[:COMPARED_LEVELS]:
            level_nodes = np.arange(1 << level, 2 << level, dtype=np.uint8)
            nodes = 2 * nodes + (
                (bins[self.places[level_nodes]] > self.cuts[level_nodes, None])
                & (nodes == level_nodes[:, None])
            ).any(axis=0)
        nodes = nodes.astype(np.int64)
        for _ in levels[COMPARED_LEVELS:]:
            nodes = 2 * nodes + (
                bins[self.places[nodes], np.arange(len(nodes))] > self.cuts[nodes]
            )
        return nodes


class BinnedBlock(NamedTuple):
    """Bins and residuals for a block of one segment. The first ``fitting`` rows are training, the rest validation."""

    segment: int
    fitting: int
    bins: bytes
    errors: bytes

    def arrays(self, trees: Sequence[HeapTree]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bins with shape (features, rows), and the residuals after applying the additional ``trees``."""
        residuals = np.frombuffer(self.errors, np.int64)
        bins = np.frombuffer(self.bins, np.uint8).reshape(-1, len(residuals))
        return bins, residuals - sum(
            tree.values[tree.route(bins) - tree.frontier.start] for tree in trees
        )


class PassSpec(NamedTuple):
    """A segment's inputs to a pass: trees not yet applied to its blocks, growing trees, and bin counts per feature."""

    finished: list[HeapTree]
    growing: list[HeapTree]
    widths: list[int]
    error_bits: int
    min_leaf_rows: int


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values, using equal-frequency bins above ``max_bins``."""
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    edge_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        edge_indices = np.intersect1d(
            edge_indices,
            np.searchsorted(
                np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
            ),
        )
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def bundle_features(bin_counts: Sequence[int]) -> list[list[int]]:
    """Group all feature indices into bundles with at most ``MAX_BUNDLE_BINS`` bin combinations each."""
    bundles = []
    for feature in sorted(
        range(len(bin_counts)), key=bin_counts.__getitem__, reverse=True
    ):
        candidates = (
            bundle
            for bundle in bundles
            if math.prod(bin_counts[i] for i in [*bundle, feature]) <= MAX_BUNDLE_BINS
        )
        if bundle := next(candidates, None):
            bundle.append(feature)
        else:
            bundles.append([feature])
    return bundles


def compute_histograms(
    blocks: Iterable[BinnedBlock], spec: PassSpec
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the training and validation squared errors, then one histogram per feature.

    A histogram holds training row counts and residual sums by node and bin. The growing trees all have different
    depths, so their frontier node ids do not collide. Rows are counted once per bundle (see :func:`bundle_features`),
    and a feature's histogram is a marginal of its bundle's joint histogram.
    """
    bin_counts = spec.widths
    squared_errors = np.zeros(2, np.int64)
    bundles, node_count = (
        (bundle_features(bin_counts), spec.growing[0].frontier.stop)
        if spec.growing
        else ([], 0)
    )
    histograms = np.zeros((len(bundles), node_count, MAX_BUNDLE_BINS, 2), np.int64)
    for block in blocks:
        bins, residuals = block.arrays(spec.finished)
        block_squared_errors = [
            np.square(part, dtype=np.float64).sum()
            for part in np.split(residuals, [block.fitting])
        ]
        squared_errors += np.rint(
            np.ldexp(block_squared_errors, -spec.error_bits)
        ).astype(np.int64)
        bins = bins[:, : block.fitting]
        node_offsets = MAX_BUNDLE_BINS * np.array(
            [tree.route(bins) for tree in spec.growing]
        )
        # Pack each row's count and residual into a complex number to accumulate both in one operation.
        weights = np.tile(1 + 1j * residuals[: block.fitting], len(node_offsets))
        for histogram, (first, *others) in zip(histograms, bundles):
            codes = bins[first]
            cells = np.zeros(node_count * MAX_BUNDLE_BINS, np.complex128)
            for feature in others:
                codes = codes * bin_counts[feature] + bins[feature]
            np.add.at(cells, (node_offsets + codes.astype(np.int64)).ravel(), weights)
            histogram += (
                cells.view(np.float64).astype(np.int64).reshape(histogram.shape)
            )
    yield SQUARED_ERRORS_KEY, squared_errors
    for histogram, bundle in zip(histograms, bundles):
        remaining = np.moveaxis(
            histogram[:, : math.prod(bin_counts[feature] for feature in bundle)], 2, 0
        ).copy()
        for feature in bundle:
            joint = remaining.reshape(2, node_count, bin_counts[feature], -1)
            yield feature, joint.sum(axis=3).ravel()
            remaining = joint.sum(axis=2)


def find_best_splits(
    histogram: np.ndarray, num_bins: int, min_leaf_rows: int
) -> np.ndarray:
    """Return the gain, threshold, and left and right mean residuals of each node's best squared-error split.

    A node with no gain gets ``NO_SPLIT``, with its own mean as the left mean.
    """
    left_counts, left_sums = np.cumsum(
        histogram.reshape(2, -1, num_bins), axis=2
    ).astype(np.float64)
    total_counts = left_counts[:, -1:]
    right_counts = left_counts[:, -1:] - left_counts
    left_means = left_sums / left_counts.clip(1)
    right_means = (left_sums[:, -1:] - left_sums) / right_counts.clip(1)
    is_valid = np.minimum(left_counts, right_counts) >= min_leaf_rows
    gains = (
        is_valid
        * left_counts
        * right_counts
        / total_counts.clip(1)
        * np.square(left_means - right_means)
    )
    nodes = np.arange(len(gains))
    has_split = gains.any(axis=1)
    best = np.where(has_split, gains.argmax(axis=1), num_bins - 1)
    return np.column_stack(
        [
            gains[nodes, best],
            np.where(has_split, best, NO_SPLIT),
            left_means[nodes, best],
            right_means[nodes, best],
        ]
    )
