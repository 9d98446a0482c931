"""BPE merging using a segment tree over the ranks of adjacent symbol pairs.

Each leaf stores the rank and position of the pair starting at a symbol, and each internal node stores the minimum of
its children, so the root is the leftmost lowest-rank pair. A merge updates at most three leaves and their paths to
the root, so a piece of n bytes takes O(n log n) time regardless of its length.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Leaves are encoded as ``rank << POSITION_BITS | position``, so the minimum orders by rank, then by position.
POSITION_BITS = 32
NO_MERGE = 1 << 59
NO_RANK = NO_MERGE >> POSITION_BITS
# Id pairs are encoded as ``left << ID_BITS | right``. GAP_ID marks an empty position and is never part of a merge.
ID_BITS = 24
GAP_ID = (1 << ID_BITS) - 1
# Batch size limits: fewer pieces do not justify the vectorization overhead, and more leaves exceed the CPU cache.
LOCKSTEP_PIECES = 32
LOCKSTEP_LEAVES = 1 << 15
# Above WAVE_HEIGHT, enough pairs tie with the root to justify vectorizing their merges, WAVE_PAIRS at a time.
WAVE_HEIGHT = 17
WAVE_PAIRS = 1 << 16


class MinSegmentTree:
    """A min segment tree over ``count`` ranks, with vectorized leaf lookups and updates."""

    def __init__(self, count: int) -> None:
        heights = range(max(count - 1, 0).bit_length() + 1)
        # Pad each level so that its last node has a sibling.
        self._levels = [
            np.full((count >> height) + 2, NO_RANK, np.intc) for height in heights
        ]

    @property
    def least(self) -> int:
        """The minimum rank, stored at the root."""
        return self._levels[-1][0]

    def leftmost(self, limit: int) -> np.ndarray:
        """Return the first ``limit`` positions with the minimum rank."""
        nodes, min_rank = np.zeros(1, int), self.least
        for level in reversed(self._levels[:-1]):
            children = (2 * nodes).repeat(2)
            children[1::2] += 1
            nodes = children[level[children] == min_rank][:limit]
        return nodes

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Set the ranks at ``positions``, which must be ascending, and recompute their ancestors."""
        self._levels[0][positions], nodes = ranks, positions
        for child_level, level in pairwise(self._levels):
            nodes = nodes >> 1
            nodes = nodes[np.concatenate(([True], nodes[1:] != nodes[:-1]))]
            level[nodes] = np.minimum(
                child_level[2 * nodes], child_level[2 * nodes + 1]
            )


class PairMerger:
    """Applies BPE ``merges``, (left, right, merged) ids in rank order. ``byte_ids`` maps bytes to their initial ids."""

    def __init__(self, byte_ids: Sequence[int], merges: np.ndarray) -> None:
        pairs = merges[:, 0] << ID_BITS | merges[:, 1]
        self._byte_ids = np.array(byte_ids, np.intc)
        self._merged = merges[:, 2]
        self._ranks = {
            pair: rank << POSITION_BITS for rank, pair in enumerate(pairs.tolist())
        }
        self._sorted_pairs, self._sorted_ranks = np.array(
            [*sorted(self._ranks.items()), (NO_MERGE, NO_MERGE)]
        ).T.copy()
        ranks = np.arange(len(merges))
        first_use_rank = np.full(merges.max(initial=0) + 1, NO_RANK)
        np.minimum.at(first_use_rank, merges[:, :2].ravel(), ranks.repeat(2))
        # Per rank: whether the merged symbol can form a pair that takes priority over that rank's remaining pairs.
        self._overtakes = first_use_rank[self._merged] <= ranks

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank shifted by ``POSITION_BITS``, or ``NO_MERGE`` if it has no merge rule."""
        pairs = left.astype(np.int64, copy=False) << ID_BITS | right
        indices = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[indices] == pairs, self._sorted_ranks[indices], NO_MERGE
        )

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece, batching pieces by tree height."""
        heights = np.ceil(np.log2(pc.binary_length(pieces).to_numpy().clip(2))).astype(
            int
        )
        merged = [pa.array([], pa.list_(pa.int32()))]
        for height in np.unique(heights):
            for batch in batched(
                pieces.filter(heights == height).to_pylist(),
                max(1, LOCKSTEP_LEAVES >> height),
            ):
                if height > WAVE_HEIGHT:
                    merged.append(
                        pa.array(map(self.merge_in_waves, batch), pa.list_(pa.int32()))
                    )
                elif len(batch) < LOCKSTEP_PIECES:
                    merged.append(
                        pa.array(map(self.merge_one, batch), pa.list_(pa.int32()))
                    )
                else:
                    merged.append(self.merge_in_lockstep(batch, height))
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(heights, stable=True))
        )

    def merge_one(self, piece: bytes) -> list[int]:
        """Return the token ids of one piece by merging the lowest-rank pair until no merge rule applies."""
        count = len(piece)
        symbols = array("i", self._byte_ids[np.frombuffer(piece, np.uint8)].tobytes())
        symbols.append(GAP_ID)

        def encode_leaf(pos: int, right: int) -> int:
            return (
                self._ranks.get(symbols[pos] << ID_BITS | symbols[right], NO_MERGE)
                | pos
            )

        def update_leaf(pos: int, value: int) -> None:
            node = count + pos
            while node and tree[node] != value:
                tree[node], value, node = value, min(value, tree[node ^ 1]), node >> 1

        tree = array("q", [NO_MERGE]) * count
        tree.extend(map(encode_leaf, range(count), range(1, count + 1)))
        for node in range(count - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        prev_pos = array("i", range(-1, count))
        next_pos = array("i", range(1, count + 1))
        while count and tree[1] < NO_MERGE:
            rank, pos = divmod(tree[1], 1 << POSITION_BITS)
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[pos] = next_pos[removed]
            prev_pos[right], symbols[pos], symbols[removed] = (
                pos,
                int(self._merged[rank]),
                GAP_ID,
            )
            update_leaf(removed, NO_MERGE)
            if left >= 0:
                update_leaf(left, encode_leaf(left, pos))
            update_leaf(pos, encode_leaf(pos, right))
        return [symbol for symbol in symbols if symbol != GAP_ID]

    def merge_in_waves(self, piece: bytes, wave_pairs: int = WAVE_PAIRS) -> np.ndarray:
        """Vectorized :meth:`merge_one` for megabytes of text without spaces, using about 20 bytes per input byte.

        Pairs tied for the minimum rank would be merged consecutively from left to right, so they are merged in one
        step. If the merged symbol could form a higher-priority pair, only the leftmost pair is merged.
        """
        count = len(piece)
        tree = MinSegmentTree(len(piece))
        symbols = np.append(
            self._byte_ids[np.frombuffer(piece, np.uint8)], np.intc(GAP_ID)
        )
        prev_pos = np.arange(-1, count, dtype=np.intc)
        next_pos = np.arange(1, count + 1, dtype=np.intc)

        def update_ranks(positions: np.ndarray) -> None:
            tree.update(
                positions,
                self._pair_ranks(symbols[positions], symbols[next_pos[positions]])
                >> POSITION_BITS,
            )

        for start in range(0, count, wave_pairs):
            update_ranks(np.arange(start, min(start + wave_pairs, count)))
        while (rank := tree.least) < NO_RANK:
            tied = tree.leftmost(1 if self._overtakes[rank] else wave_pairs)
            # Pairs overlap in a run of identical symbols, so skip every second pair: the previous merge consumes it.
            indices = np.arange(len(tied))
            is_run_start = np.concatenate(([True], next_pos[tied[:-1]] != tied[1:]))
            pos = tied[
                (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
            ]
            removed = next_pos[pos]
            right = next_pos[pos] = next_pos[removed]
            prev_pos[right], symbols[pos], symbols[removed] = (
                pos,
                self._merged[rank],
                GAP_ID,
            )
            left = prev_pos[pos]
            update_ranks(np.sort(np.concatenate((left[left >= 0], pos, removed))))
        return symbols[symbols != GAP_ID]

    def merge_in_lockstep(self, pieces: Sequence[bytes], height: int) -> pa.ListArray:
        """Batched :meth:`merge_one` for pieces of up to ``2 ** height`` bytes, with one tree each in a shared array."""
        width = 1 << height
        lengths = np.fromiter(map(len, pieces), int)
        grid = np.full((len(pieces), width + 1), GAP_ID)
        grid[np.arange(width + 1) < lengths[:, None]] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        # Positions index the flattened grid. Each row's trailing GAP_ID is also the next row's left sentinel.
        symbols = grid.ravel()
        positions = np.arange(grid.size).reshape(grid.shape)[:, :-1]

        def encode_leaves(pos: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self._pair_ranks(symbols[pos], symbols[right]) | pos

        def update_leaves(pos: np.ndarray, values: np.ndarray | int) -> None:
            row, column = np.divmod(pos, width + 1)
            tree_offset = row * 2 * width
            node = width + column
            for _ in range(height + 1):
                tree[index := tree_offset + node] = values
                values = np.minimum(values, tree[index ^ 1])
                node = node >> 1

        levels = [encode_leaves(positions, positions + 1)]
        for _ in range(height):
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        tree = np.hstack([levels[0], *levels]).ravel()
        prev_pos = np.arange(-1, grid.size)
        next_pos = np.arange(1, grid.size + 1)
        roots = np.arange(1, len(tree), 2 * width)
        while len(roots := roots[tree[roots] < NO_MERGE]):
            rank, pos = np.divmod(tree[roots], 1 << POSITION_BITS)
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[pos] = next_pos[removed]
            prev_pos[right], symbols[pos], symbols[removed] = (
                pos,
                self._merged[rank],
                GAP_ID,
            )
            update_leaves(removed, NO_MERGE)
            has_left = symbols[left] != GAP_ID
            update_leaves(left[has_left], encode_leaves(left[has_left], pos[has_left]))
            update_leaves(pos, encode_leaves(pos, right))
        offsets = np.r_[0, np.cumsum((grid != GAP_ID).sum(axis=1))]
        return pa.ListArray.from_arrays(
            offsets, symbols[symbols != GAP_ID].astype(np.int32)
        )
