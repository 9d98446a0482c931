"""Level-wise growth of a gradient-boosted tree: per-block statistics, and split selection from their aggregates.

Trees use binary heap indexing: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. Pairs of sums
over the same rows are packed into one complex number so that both accumulate in a single operation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import itemgetter, methodcaller, or_
from types import SimpleNamespace

import numpy as np

from tillcast.models.split_points import MAX_CODES, EPSILON, FeatureBins

# Early stopping threshold: stop at the first tree whose validation improvement is within floating-point noise.
MIN_IMPROVEMENT = 1e-12
# Relative tolerance for treating gains as tied, since they may differ only by rounding error.
TIE_TOLERANCE = 1e-7

# Maps each node ID to its split condition from :meth:`FeatureBins.test`, with parents before children.
Tests = Mapping[int, tuple[int, int, int]]


@dataclass
class RowBlock:
    """A block of rows from one segment, with each row's current tree node.

    The first ``fitting`` rows are training rows; the rest are held out for validation.
    """

    fitting: int
    codes: list[np.ndarray]
    labels: np.ndarray
    predictions: np.ndarray

    def __post_init__(self) -> None:
        self.nodes, self._passed = np.ones(len(self.labels), np.uint8), 0

    @staticmethod
    def unboosted(num_train_rows: int, codes: np.ndarray, labels: np.ndarray) -> tuple:
        """Return a block's initial fields, downcasting each packed feature word to the smallest dtype that fits."""
        downcast_codes = [
            word_codes.astype(np.min_scalar_type(word_codes.max(initial=0)))
            for word_codes in codes
        ]
        return num_train_rows, downcast_codes, labels, np.zeros(len(labels))

    def _masked(
        self, word: int, mask: int, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return self.codes[word][rows] & mask % 256 ** self.codes[word].itemsize

    def descend(self, splits: Tests) -> RowBlock:
        """Route rows to child nodes for every split that has not been applied yet."""
        self.nodes = self.nodes.astype(
            np.min_scalar_type(2 * max(splits, default=0) + 1), copy=False
        )
        for node, (word, mask, threshold) in list(splits.items())[self._passed :]:
            child_offset = (self._masked(word, mask) > threshold).view(
                np.uint8
            ) + self.nodes.dtype.type(node)
            self.nodes += child_offset * (self.nodes == node).view(np.uint8)
        self._passed = len(splits)
        return self

    def after(self, splits: Tests, values: np.ndarray) -> tuple:
        """Return the block's fields with a completed tree's per-node ``values`` added to the predictions."""
        return (
            self.fitting,
            self.codes,
            self.labels,
            self.predictions + values.take(self.descend(splits).nodes),
        )

    @cached_property
    def _errors(self) -> np.ndarray:
        return self.labels - self.predictions

    def squared_errors(self) -> np.ndarray:
        """Return the row count and sum of squared errors for the training and validation sets."""
        subsets = np.split(self._errors, [self.fitting])
        return np.array(
            [complex(len(errors), np.square(errors).sum()) for errors in subsets]
        )

    def histograms(self, node_ids: Sequence[int]) -> np.ndarray:
        """Return the training row count and residual sum per feature word, node in ``node_ids`` and bin code."""
        select_rows = itemgetter(slice(self.fitting))
        node_offsets = 0
        if self._passed:
            nodes = self.nodes[: self.fitting]
            slots = np.zeros_like(nodes)
            for slot, node in enumerate(node_ids, 1):
                slots += (nodes == node).view(np.uint8) * nodes.dtype.type(slot)
            select_rows = methodcaller("take", np.flatnonzero(slots > 0))
            node_offsets = (select_rows(slots) - 1).astype(
                np.min_scalar_type(len(node_ids) * MAX_CODES)
            ) * MAX_CODES
        errors = select_rows(self._errors)
        weights = np.ones(len(errors), complex)
        hist = np.zeros((len(self.codes), len(node_ids) * MAX_CODES), complex)
        weights.imag = errors
        for word_hist, codes in zip(hist, self.codes):
            np.add.at(
                word_hist, (node_offsets + select_rows(codes)).astype(np.intp), weights
            )
        return hist.reshape(len(hist), -1, MAX_CODES)

    @cached_property
    def _powers(self) -> np.ndarray:
        powers = self._errors[: self.fitting].astype(complex)
        powers.imag = np.square(powers.real)
        return powers

    def _first_moments(
        self, fields_by_node: Mapping[int, list[tuple[int, int, int]]]
    ) -> np.ndarray:
        """Compute :meth:`moments` for each node's first bit field in a single pass, avoiding per-node row selection."""
        nodes = self.nodes[: self.fitting]
        nodes_by_field = {}
        for node, node_fields in fields_by_node.items():
            nodes_by_field.setdefault(node_fields[0], []).append(node)
        size = (max(int(nodes.max(initial=0)), *fields_by_node) + 1) * MAX_CODES
        bin_indices = nodes.astype(np.min_scalar_type(size)) * MAX_CODES
        sums = np.zeros(size, complex)
        for (word, mask, shift), field_nodes in nodes_by_field.items():
            in_nodes = reduce(or_, (nodes == node for node in field_nodes))
            bin_indices += (
                self._masked(word, mask, slice(self.fitting)) >> shift
            ) * in_nodes.view(np.uint8)
        np.add.at(sums, bin_indices.astype(np.intp), self._powers)
        return sums.reshape(-1, MAX_CODES)

    def moments(
        self, fields_by_node: Mapping[int, list[tuple[int, int, int]]]
    ) -> np.ndarray:
        """Return per-bin sums of residuals and squared residuals for each node's bit fields, summed in row order."""
        results = []
        first_field_sums = self._first_moments(fields_by_node)
        for node, (_, *other_fields) in fields_by_node.items():
            results.append(first_field_sums[node])
            if other_fields:
                rows = np.flatnonzero(self.nodes[: self.fitting] == node)
                powers = self._powers.take(rows)
                for word, mask, shift in other_fields:
                    results.append(np.zeros(MAX_CODES, complex))
                    np.add.at(
                        results[-1],
                        (self._masked(word, mask, rows) >> shift).astype(np.intp),
                        powers,
                    )
        return np.array(results)


def _variance(rows: np.ndarray, errors: np.ndarray, squares: np.ndarray) -> np.ndarray:
    return (squares - errors * errors / np.maximum(rows, 1)) / np.maximum(rows, 1)


class Booster:
    """Boosting state for one segment: the completed ``trees`` and the tree in progress.

    The booster works only on aggregated statistics. The first ``kept`` trees are those that reduced the error.
    A completed tree is either a leaf value or a list ``[feature index, threshold, left subtree, right subtree]``.
    """

    def __init__(self, bins: FeatureBins, settings: SimpleNamespace) -> None:
        self.bins, self.settings = bins, settings
        self.trees = []
        self.kept = 0
        self._least_error = np.inf
        self._plant()

    def _plant(self) -> None:
        # Histogram subtraction: ``counted`` holds only the smaller sibling; the other is derived from the parent.
        self.tests, self.counted, self._frontier = {}, [1], [1]
        self._cuts, self._lefts, self._totals = {}, {}, {}

    def goes_on(self, squared_errors: np.ndarray) -> bool:
        """Record the latest tree's error and return whether boosting should continue.

        Early stopping uses the validation error, or the training error if there are no validation rows.
        """
        if self.trees:
            eval_stats = squared_errors[int(squared_errors[1].real > 0)]
            mse = eval_stats.imag / eval_stats.real
            if self._least_error - mse < MIN_IMPROVEMENT * max(mse, 0.01):
                return False
            self.kept, self._least_error = len(self.trees), mse
        return len(self.trees) < self.settings.max_trees

    def split(self, histograms: np.ndarray, blocks: Sequence[RowBlock] = ()) -> None:
        """Grow one level from the histograms of the ``counted`` nodes. ``counted`` is empty once the tree is complete.

        Ties in gain go to the first candidate split, unless all of the segment's ``blocks`` are passed to break them.
        """
        for node, node_sums in zip(self.counted, self.bins.left_sums(histograms)):
            self._lefts[node] = node_sums
            if node > 1:
                self._lefts[node ^ 1] = self._lefts.pop(node // 2) - node_sums
        left_sums = np.array([self._lefts[node] for node in self._frontier])
        right_sums = left_sums[:, -1:] - left_sums
        self._totals.setdefault(
            1, (left_sums[0, -1].real, left_sums[0, -1].imag, np.inf)
        )
        is_valid = (
            np.minimum(left_sums.real, right_sums.real) >= self.settings.min_leaf_rows
        )
        numerator = np.square(
            left_sums.imag * right_sums.real - right_sums.imag * left_sums.real
        )
        gains = np.where(
            is_valid,
            numerator
            / np.maximum(left_sums.real * right_sums.real * left_sums.real[:, -1:], 1),
            -np.inf,
        )
        best_splits = (
            self._settled(gains, left_sums.real, blocks)
            if blocks
            else self._first_best(gains, left_sums, right_sums)
        )
        self.counted, self._frontier = [], []
        for node, split_idx, left, right in best_splits:
            self._cuts[node], self.tests[node] = split_idx, self.bins.test(split_idx)
            self._totals[2 * node], self._totals[2 * node + 1] = left, right
            if node.bit_length() < self.settings.max_depth:
                if impure_children := [
                    child
                    for child in (2 * node, 2 * node + 1)
                    if self._varies(*self._totals[child])
                ]:
                    self._frontier += impure_children
                    self.counted.append(2 * node + int(right[0] < left[0]))

    def _varies(self, rows: float, errors: float, squares: float) -> bool:
        # After the first tree, impurity is the variance of the gradient, which is twice the residual.
        return (
            abs((squares - errors * errors / rows) / rows) * (4 if self.trees else 1)
            >= EPSILON
        )

    def _first_best(
        self, gains: np.ndarray, left_sums: np.ndarray, right_sums: np.ndarray
    ) -> list[tuple]:
        """Return the first best split of each splittable node, with each child's row count and residual sum.

        Sums of squared residuals are not available here and are reported as infinity.
        """
        split_indices = (
            gains >= (1 - TIE_TOLERANCE) * gains.max(axis=1, keepdims=True)
        ).argmax(axis=1)
        return [
            (
                node,
                split_idx,
                *(
                    (sums[i, split_idx].real, sums[i, split_idx].imag, np.inf)
                    for sums in (left_sums, right_sums)
                ),
            )
            for i, (node, split_idx) in enumerate(zip(self._frontier, split_indices))
            if gains[i, split_idx] > 0
        ]

    def _settled(
        self, gains: np.ndarray, left_counts: np.ndarray, blocks: Sequence[RowBlock]
    ) -> list[tuple]:
        """Like :meth:`_first_best`, but break ties by recomputing statistics separately for each near-best feature.

        In a small node, several features often produce the same split of the rows. Recomputing their variance
        reductions reproduces the floating-point rounding of ``GBTRegressor``, so the same feature is selected.
        """

        def compute_child_stats(
            node_indices: np.ndarray, features: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            fields_by_node = {}
            for i, feature in zip(node_indices.tolist(), features.tolist()):
                fields_by_node.setdefault(self._frontier[i], []).append(
                    self.bins.fields[feature]
                )
            sums = sum(block.moments(fields_by_node) for block in blocks).cumsum(axis=1)
            left = np.array(
                [
                    left_counts[node_indices[:, None], self.bins.cuts[features]],
                    sums.real,
                    sums.imag,
                ]
            )
            return left, left[:, :, -1:] - left

        if not self.tests and len(self.bins.places):
            self._totals[1] = sum(
                compute_child_stats(np.zeros(1, int), self.bins.places[:1])
            )[:, 0, 0]
        totals = np.array([self._totals[node] for node in self._frontier]).T
        tolerance = TIE_TOLERANCE * (totals[2] + TIE_TOLERANCE * self._totals[1][2])
        node_indices, split_indices = np.nonzero(
            gains >= np.maximum(gains.max(axis=1) - np.abs(tolerance), 0)[:, None]
        )
        if not len(node_indices):
            return []
        num_features = len(self.bins.points)
        node_indices, features = np.divmod(
            np.unique(node_indices * num_features + self.bins.places[split_indices]),
            num_features,
        )
        (left, right), parent = (
            compute_child_stats(node_indices, features),
            totals[:, node_indices, None],
        )
        reductions = (
            _variance(*parent)
            - left[0] / parent[0] * _variance(*left)
            - right[0] / parent[0] * _variance(*right)
        )
        reductions[np.minimum(left[0], right[0]) < self.settings.min_leaf_rows] = 0
        best = np.lexsort((-reductions.max(axis=1), node_indices))[
            np.unique(node_indices, return_index=True)[1]
        ]
        return [
            (
                self._frontier[node_indices[i]],
                self.bins.cuts[features[i], bin_idx],
                left[:, i, bin_idx],
                right[:, i, bin_idx],
            )
            for i, bin_idx in zip(best, reductions[best].argmax(axis=1))
            if reductions[i, bin_idx] > 0
        ]

    def finish(self) -> tuple[Tests, np.ndarray]:
        """Finalize the current tree and return its split conditions and per-node values.

        Every tree after the first is scaled by the learning rate.
        """
        splits = self.tests
        values = np.zeros(max(self._totals) + 1)
        for node, (row_count, residual_sum, _) in self._totals.items():
            values[node] = (self.settings.learning_rate if self.trees else 1) * (
                residual_sum / row_count
            )

        def build_subtree(node: int) -> list | float:
            if node not in splits:
                return float(values[node])
            (feature, bin_idx), left, right = (
                self.bins.locate(self._cuts[node]),
                build_subtree(2 * node),
                build_subtree(2 * node + 1),
            )
            is_redundant = isinstance(left, float) and left == right
            return (
                left
                if is_redundant
                else [feature, self.bins.points[feature][bin_idx], left, right]
            )

        self.trees.append(build_subtree(1))
        self._plant()
        return splits, values
