"""Tests for computing final forest predictions without retaining intermediate sums."""

import numpy as np
import pyarrow as pa
import pytest

from tests.test_packed_forests import UNBALANCED_TREE, STUMP
from tillcast.models.packed_forests import LOOKUP_MIN_ROWS, PackedForest, pack


@pytest.mark.parametrize("rows", [0, 5, LOOKUP_MIN_ROWS, 5_000])
def test_totals_exactly_match_final_running_sums(rows):
    node_type = pa.struct(
        {
            "place": "int32",
            "threshold": "double",
            "left": "int32",
            "right": "int32",
            "value": "double",
        }
    )
    forest = PackedForest(
        *pack(
            pa.array(
                [STUMP, UNBALANCED_TREE, [{"value": 0.2}]] * 70, pa.list_(node_type)
            ),
            3.3,
            210,
            2,
        )
    )
    features = np.random.default_rng(0).choice([-1.0, 0.5, 2.0, 2.5, np.nan], 2 * rows)
    row_offsets = 2 * np.arange(rows)
    for num_trees in (0, 2, 210):
        expected = forest._replace(sieve=None).running_sums(
            features, row_offsets, num_trees
        )[:, -1]
        np.testing.assert_array_equal(
            forest.totals(features, row_offsets, num_trees), expected, strict=True
        )
