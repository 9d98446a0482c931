"""Tests for the partial aggregates that a row block computes for one tree level."""

from unittest.mock import patch

import numpy as np
import pytest

from tillcast.models.split_points import MAX_CODES
from tillcast.models.tree_growth import RowBlock

NUM_FITTING_ROWS = 2_500
WIDE, NARROW = (0, 511, 0), (1, 12, 2)


def make_block_at_depth(depth):
    rng = np.random.default_rng(depth)
    codes = np.array(
        [rng.integers(0, limit, 3_000) for limit in (MAX_CODES, 256, 256, 256)]
    )
    block = RowBlock(
        *RowBlock.unboosted(NUM_FITTING_ROWS, codes, rng.normal(size=3_000))
    )
    levels = {node: node.bit_length() for node in range(1, 2**depth)}
    return block.descend(
        {node: (2 + level // 8, 1 << level % 8, 0) for node, level in levels.items()}
    )


def plain_sums(block, node, field, value_fn):
    (word, mask, shift), sums = field, np.zeros(MAX_CODES, complex)
    for row in np.flatnonzero(block.nodes[:NUM_FITTING_ROWS] == node):
        sums[(int(block.codes[word][row]) & mask) >> shift] += value_fn(
            block.labels[row]
        )
    return sums


@pytest.mark.parametrize("depth", [0, 3, 7, 10])
def test_moments_and_histograms_exactly_match_reference_loop(depth):
    block = make_block_at_depth(depth)
    nodes = list(range(2**depth, 2 ** (depth + 1), 2))
    fields = {node: [[WIDE], [NARROW], [NARROW, WIDE]][node % 3] for node in nodes}
    moments = [
        plain_sums(block, node, field, lambda x: complex(x, x * x))
        for node in nodes
        for field in fields[node]
    ]
    histograms = [
        plain_sums(block, node, WIDE, lambda x: complex(1, x)) for node in nodes
    ]
    assert np.array_equal(block.moments(fields), moments)
    assert np.array_equal(block.histograms(nodes)[0], histograms)


def test_rows_are_filtered_only_for_nodes_with_multiple_candidate_features():
    fields = {node: [WIDE] for node in range(32, 64)} | {40: [WIDE, NARROW]}
    with patch.object(np, "flatnonzero", wraps=np.flatnonzero) as flatnonzero_spy:
        make_block_at_depth(5).moments(fields)
    assert flatnonzero_spy.call_count == 1
