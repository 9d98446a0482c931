"""Per-segment state for gradient boosting with early stopping, updated after each pass over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from types import SimpleNamespace

import numpy as np

from tillcast.models.histograms import (
    SQUARED_ERRORS_KEY,
    BinnedBlock,
    HeapTree,
    PassSpec,
    find_best_splits,
    compute_histograms,
)


@dataclass
class BoostingState:
    """Boosting state of one segment. Residuals, leaf values and ``base`` are fixed-point integers in units of ``unit``."""

    settings: SimpleNamespace
    edges: list[np.ndarray]
    error_bits: int
    unit: float
    base: int
    validates: bool
    trees: list[HeapTree] = field(default_factory=list)
    growing: list[HeapTree] = field(default_factory=lambda: [HeapTree()])
    watched_errors: dict[int, float] = field(default_factory=dict)
    trees_in_blocks: int = 0

    @property
    def best(self) -> int:
        """The number of trees with the lowest evaluation error so far, preferring fewer trees on ties."""
        return min(self.watched_errors, key=self.watched_errors.get)

    def orders(self) -> PassSpec:
        unapplied_trees = self.trees[self.trees_in_blocks :]
        bin_counts = [len(edges) + 1 for edges in self.edges]
        return PassSpec(
            unapplied_trees,
            self.growing,
            bin_counts,
            self.error_bits,
            self.settings.min_leaf_rows,
        )

    def advance(self, pass_results: Mapping[int, np.ndarray]) -> bool:
        """Update the state from ``pass_results``, keyed by feature index. Return False once boosting has finished.

        A segment too small for a validation set is evaluated on its training error instead.
        """
        settings = self.settings
        self.watched_errors[len(self.trees)] = pass_results[SQUARED_ERRORS_KEY][
            int(self.validates)
        ]
        if len(self.trees) >= min(settings.max_trees, self.best + settings.patience):
            return False
        candidate_splits = np.stack(
            [
                pass_results[feature_idx].reshape(-1, 4)
                for feature_idx in range(len(self.edges))
            ]
        )
        best_features = candidate_splits[:, :, 0].argmax(axis=0)
        best_splits = candidate_splits[best_features, np.arange(len(best_features))]
        split_bins = best_splits[:, 1].astype(np.uint8)
        child_means = best_splits[self.growing[0].frontier, 2:]
        self.growing = [
            HeapTree(
                np.r_[tree.places, best_features[tree.frontier]],
                np.r_[tree.cuts, split_bins[tree.frontier]],
            )
            for tree in self.growing
        ]
        if child_means.size == 1 << settings.max_depth:
            leaf_values = np.rint(settings.learning_rate * child_means.ravel()).astype(
                np.int64
            )
            self.trees.append(self.growing.pop(0)._replace(values=leaf_values))
        if len(self.trees) + len(self.growing) < settings.max_trees:
            self.growing.append(HeapTree())
        return True

    def run_through(self, blocks: Sequence[BinnedBlock]) -> None:
        """Run all remaining passes locally. All of the segment's ``blocks`` must fit in memory."""
        should_continue = True
        while should_continue:
            unapplied_trees, self.trees_in_blocks = self.trees[
                self.trees_in_blocks :
            ], len(self.trees)
            blocks, spec = [
                block._replace(errors=block.arrays(unapplied_trees)[1].tobytes())
                for block in blocks
            ], self.orders()
            (_, squared_errors), *feature_histograms = compute_histograms(blocks, spec)
            splits = {
                idx: find_best_splits(histogram, spec.widths[idx], spec.min_leaf_rows)
                for idx, histogram in feature_histograms
            }
            should_continue = self.advance(
                splits | {SQUARED_ERRORS_KEY: squared_errors.astype(np.float64)}
            )
