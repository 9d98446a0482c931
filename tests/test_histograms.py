"""Tests the early-stopping booster's bundled feature histograms against a row-by-row reference."""

import numpy as np

from tillcast.models.histograms import (
    NO_SPLIT,
    SQUARED_ERRORS_KEY,
    BinnedBlock,
    HeapTree,
    PassSpec,
    bundle_features,
    compute_histograms,
)

WIDTHS = [2] * 17 + [255, 1, 7, 31, 4, 128]


def test_low_cardinality_features_are_bundled_and_histograms_are_exact():
    rng, num_train_rows = np.random.default_rng(5), 90
    bins = [
        np.array([rng.integers(0, width, 100) for width in WIDTHS], np.uint8)
        for _ in range(2)
    ]
    residuals = rng.integers(-(2**36), 2**36, (2, 100))
    trees = []
    for depth in (8, 6, 3, 0):
        feature_indices = rng.integers(0, len(WIDTHS), 1 << depth)
        thresholds = np.where(
            rng.random(1 << depth) < 0.1,
            NO_SPLIT,
            (np.array(WIDTHS)[feature_indices] - 1) // 2,
        )
        trees.append(HeapTree(feature_indices, thresholds.astype(np.uint8)))

    expected = [np.zeros((2, 512, width), np.int64) for width in WIDTHS]
    for block_bins, block_residuals in zip(bins, residuals):
        for row, residual in zip(block_bins.T[:num_train_rows], block_residuals):
            for tree in trees:
                node = 1
                while node < len(tree.cuts):
                    node = 2 * node + int(row[tree.places[node]] > tree.cuts[node])
                for histogram, bin_index in zip(expected, row):
                    histogram[:, node, bin_index] += 1, residual

    blocks = [
        BinnedBlock(0, num_train_rows, block_bins.tobytes(), block_residuals.tobytes())
        for block_bins, block_residuals in zip(bins, residuals)
    ]
    actual = dict(compute_histograms(blocks, PassSpec([], trees, WIDTHS, 36, 1)))
    assert len(bundle_features(WIDTHS)) == 6
    assert set(actual) == {SQUARED_ERRORS_KEY, *range(len(WIDTHS))}
    for feature_index, histogram in enumerate(expected):
        np.testing.assert_array_equal(actual[feature_index], histogram.ravel())
