"""Candidate split thresholds for tree features, and bit-packed feature binning based on those thresholds.

The thresholds match those that ``GBTRegressor`` finds for the same rows and seed, so both implementations grow the
same trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, takewhile

import numpy as np

EPSILON = np.finfo(float).eps
# A larger-than-expected sample can add a few bins beyond the configurable maximum of 255.
MAX_CODES = 288
# Up to this fraction, use gap sampling instead of drawing a random number for every row.
GAP_SAMPLING_MAX_FRACTION = 0.4


def sample_fraction(num_training_rows: int, max_bins: int) -> float:
    """Return the fraction of a segment's training rows sampled to find split points. Splits and leaves use all rows."""
    return min(1.0, max(max_bins**2, 10_000) / num_training_rows)


def _xorshift_uniforms(state: int) -> Iterator[float]:
    """Yield uniform random numbers in [0, 1) from Marsaglia's xorshift generator."""
    while True:
        mantissa = 0
        for bits in (26, 27):
            state ^= (state << 21) % 2**64
            state ^= state >> 35
            state ^= (state << 4) % 2**64
            mantissa = mantissa << bits | state % (1 << bits)
        yield mantissa / 2**53


def sample_row_indices(rows: int, fraction: float, rng_state: int) -> np.ndarray:
    """Return the indices of a Bernoulli sample of ``range(rows)``, determined by the initial ``rng_state``."""
    if fraction == 1:
        return np.arange(rows)
    if fraction > GAP_SAMPLING_MAX_FRACTION:
        return np.flatnonzero(
            np.fromiter(_xorshift_uniforms(rng_state), float, rows) <= fraction
        )
    gaps = (
        1 + int(math.log(max(uniform, 5e-11)) / math.log1p(-fraction))
        for uniform in _xorshift_uniforms(rng_state)
    )
    return (
        np.fromiter(
            takewhile(lambda row_number: row_number <= rows, accumulate(gaps)), int
        )
        - 1
    )


def find_split_points(
    sample: np.ndarray, num_training_rows: int, max_bins: int
) -> list[float]:
    """Return the midpoints between a feature's adjacent distinct values, or an equal-frequency subset if too many.

    The number of zeros is inferred as the expected sample size minus the number of nonzero values.
    """
    expected_size = sample_fraction(num_training_rows, max_bins) * num_training_rows
    num_bins = min(max_bins, num_training_rows)
    values, counts = np.unique(sample[sample != 0].astype(float), return_counts=True)
    if (zero_count := expected_size - counts.sum()) > EPSILON * counts.sum() * 100:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(values) <= num_bins:
        return midpoints
    points = []
    target_count = expected_size / num_bins
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            points.append(midpoint)
            target_count += expected_size / num_bins
    return points


class FeatureBins:
    """A segment's split ``points`` per feature. Each point is a *cut*, and cuts are indexed across all features.

    A row's bin indices are bit-packed into a few *words*. Low-cardinality features, such as eight binary indicators,
    share the eight bits of one word and are therefore counted in a single histogram.
    """

    def __init__(self, points: Sequence[Sequence[float]]) -> None:
        self.points = points
        cut_counts = np.array(list(map(len, points)))
        # Bit field of each feature's bin index: (word index, bit mask, bit shift).
        self.fields = {}
        bits_used = np.zeros(len(points), int)
        for feature in np.argsort(-cut_counts, kind="stable").tolist():
            bit_width = max(1, len(points[feature]).bit_length())
            word = int(np.argmax(bits_used <= max(0, 8 - bit_width)))
            self.fields[feature] = (
                word,
                (2**bit_width - 1) << int(bits_used[word]),
                int(bits_used[word]),
            )
            bits_used[word] += bit_width
        self.words = np.count_nonzero(bits_used)
        self.places = np.repeat(np.arange(len(points)), cut_counts)
        self.first_cuts = cut_counts.cumsum() - cut_counts
        codes = np.arange(MAX_CODES)
        # Upper cut index per (feature, bin). The last bin maps to -1, where :meth:`left_sums` puts the totals.
        self.cuts = np.where(
            codes < cut_counts[:, None], self.first_cuts[:, None] + codes, -1
        )
        word, mask, shift = np.array(
            [self.fields[feature] for feature in range(len(points))]
        ).T[:, :, None]
        self._by_bin = MAX_CODES * word + np.argsort(
            codes & mask, axis=1, kind="stable"
        )
        cumulative_code_counts = np.array(
            [
                np.bincount(bins, minlength=MAX_CODES).cumsum()
                for bins in (codes & mask) >> shift
            ]
        )
        self._ends = (
            np.r_[
                MAX_CODES * self.places + cumulative_code_counts[self.cuts >= 0],
                MAX_CODES,
            ]
            - 1
        )

    def codes(self, features: np.ndarray) -> np.ndarray:
        """Bin a (row, feature) matrix and return the packed bin indices as a (word, row) array."""
        codes = np.zeros((self.words, len(features)), np.uint16)
        for feature, (word, _, shift) in self.fields.items():
            codes[word] |= (
                np.searchsorted(self.points[feature], features[:, feature]).astype(
                    np.uint16
                )
                << shift
            )
        return codes

    def left_sums(self, histograms: np.ndarray) -> np.ndarray:
        """Reduce (word, node, code) histograms to each node's sum left of every cut, followed by the node's total."""
        num_nodes = histograms.shape[1]
        sorted_by_bin = (
            histograms.swapaxes(0, 1).reshape(num_nodes, -1).take(self._by_bin, axis=1)
        )
        return (
            sorted_by_bin.cumsum(axis=2).reshape(num_nodes, -1).take(self._ends, axis=1)
        )

    def locate(self, cut: int) -> tuple[int, int]:
        """Return a cut's feature index and the index of the last bin on its left."""
        feature = int(self.places[cut])
        return feature, int(cut - self.first_cuts[feature])

    def test(self, cut: int) -> tuple[int, int, int]:
        """Return a cut's (word, mask, threshold). A row goes right if its masked word exceeds the threshold."""
        feature, last_left_bin = self.locate(cut)
        word, mask, shift = self.fields[feature]
        return word, mask, last_left_bin << shift
