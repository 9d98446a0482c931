"""Forests packed into flat arrays for vectorized scoring of row batches within a task.

Results are bit-identical to the SQL in :mod:`tillcast.models.trees`, because leaf values are summed in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate number of (row, tree) pairs traversed at once, chosen so that their nodes stay in the CPU cache.
TRAVERSAL_BATCH_PAIRS = 100_000
# Lookup tables are faster than traversal for at least this many rows and trees of at most this depth.
LOOKUP_MIN_ROWS = 128
LOOKUP_MAX_DEPTH = 7
# With lookup tables, a (row, tree) pair takes only one byte, so batches can be larger.
LOOKUP_BATCH_PAIRS = 400_000
# Decimal sums are order-independent.
EXACT_SUM_TYPE = pa.decimal128(38, 10)


class PackedForest(NamedTuple):
    """The nodes of all trained trees, concatenated into flat arrays. Predictions use the first ``kept`` trees.

    Node ``n`` has its right child at ``children[2 * n]`` and its left child at the next index. A leaf is its own child.
    For shallow trees, ``sieve`` holds the lookup tables from :func:`_build_lookup_tables`.
    """

    base: float
    kept: int
    depth: int
    roots: np.ndarray
    places: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    sieve: tuple | None

    def leaves(self, inputs: np.ndarray, starts: np.ndarray, trees: int) -> np.ndarray:
        """Return leaf indices by tree and row for the first ``trees`` trees. ``starts`` are row offsets in ``inputs``."""
        if self.sieve and len(starts) >= LOOKUP_MIN_ROWS:
            leaf_table = self.sieve[2][:trees]
            return leaf_table.take(
                self._paths(inputs, starts, trees)
                + leaf_table.shape[1] * np.arange(len(leaf_table))[:, None]
            )
        nodes = np.repeat(self.roots[:trees, None], len(starts), axis=1)
        for _ in range(self.depth):
            goes_left = inputs.take(
                self.places.take(nodes) + starts
            ) <= self.thresholds.take(nodes)
            nodes = self.children.take(2 * nodes + goes_left)
        return nodes

    def _paths(self, inputs: np.ndarray, starts: np.ndarray, trees: int) -> np.ndarray:
        """Return the bit-encoded decision path by tree and row.

        Each distinct split is evaluated once for all trees. The rows at a node are stored as a bitset, so one
        operation routes 64 rows.
        """
        (feature_thresholds, levels, leaf_table), num_rows = self.sieve, len(starts)
        leaf_table = leaf_table[:trees]
        padded_starts = np.resize(starts, num_rows + -num_rows % 64)
        goes_left = [
            np.packbits(
                inputs.take(padded_starts + index) <= thresholds[:, None], axis=1
            )
            for index, thresholds in feature_thresholds
        ]
        goes_right = ~np.concatenate(goes_left).view(np.uint64)
        paths = np.zeros((len(leaf_table), num_rows), np.uint8)
        node_masks = np.empty(
            (1 << len(levels), len(leaf_table), len(padded_starts) // 64), np.uint64
        )
        node_masks[0] = ~np.uint64(0)
        for split_ids in levels:
            left = node_masks[: len(split_ids)]
            right = node_masks[len(split_ids) : 2 * len(split_ids)]
            left ^= np.bitwise_and(
                left, goes_right.take(split_ids[:, :trees], axis=0), out=right
            )
            paths += len(split_ids) * np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), axis=1, count=num_rows
            )
        return paths

    def running_sums(
        self, inputs: np.ndarray, starts: np.ndarray, trees: int
    ) -> np.ndarray:
        """Return each row's cumulative predictions after 0 to ``trees`` trees. ``starts`` are row offsets in ``inputs``."""
        sums = np.vstack(
            [
                np.full(len(starts), self.base),
                self.values.take(self.leaves(inputs, starts, trees)),
            ]
        )
        if len(starts) < LOOKUP_MIN_ROWS:
            return sums.cumsum(axis=0).T
        for previous, current in zip(sums, sums[1:]):
            current += previous
        return sums.T

    def totals(self, inputs: np.ndarray, starts: np.ndarray, trees: int) -> np.ndarray:
        """Return the last of each row's :meth:`running_sums`, processing any number of rows in chunks.

        Intermediate sums are not stored when lookup tables are used.
        """
        totals = np.full(len(starts), self.base, float)
        if not self.sieve or len(starts) < LOOKUP_MIN_ROWS:
            for chunk in self.parts(len(starts)):
                totals[chunk] = self.running_sums(inputs, starts[chunk], trees)[:, -1]
            return totals
        values_by_path = self.values.take(self.sieve[2][:trees])
        for chunk in self.parts(len(starts), LOOKUP_BATCH_PAIRS):
            chunk_totals = totals[chunk]
            for values, paths in zip(
                values_by_path, self._paths(inputs, starts[chunk], trees)
            ):
                chunk_totals += values.take(paths)
        return totals

    def parts(self, rows: int, pairs_per_chunk: int | None = None) -> list[slice]:
        """Return slices that split ``rows`` rows into chunks of about ``pairs_per_chunk`` (row, tree) pairs."""
        chunk_size = 1 + (pairs_per_chunk or TRAVERSAL_BATCH_PAIRS) // (
            1 + len(self.roots)
        )
        return [
            slice(start, start + chunk_size) for start in range(0, rows, chunk_size)
        ]


# Maps each key to the fields of its packed forest. Plain tuples can be broadcast to executors that lack this package.
ForestsByKey = Mapping[tuple, tuple]


def _build_lookup_tables(
    roots: np.ndarray,
    feature_indices: np.ndarray,
    thresholds: np.ndarray,
    children: np.ndarray,
) -> tuple | None:
    """Build lookup tables by padding the trees to perfect binary trees. Return None if too deep or without splits.

    The tables are: the distinct thresholds per feature index, whose order defines the split IDs; per level, the split
    ID by path and tree; and the leaf by tree and path. Bit ``n`` of a path is set if it goes right at level ``n``.
    """
    is_split = children[::2] != np.arange(len(feature_indices))
    nodes = roots[None]
    levels = []
    # Complex numbers sort lexicographically like pairs, and many times faster than structured arrays.
    splits = feature_indices.astype(complex)
    splits.imag = thresholds
    distinct_splits, split_ids = np.unique(splits, return_inverse=True)
    while is_split[nodes].any():
        if len(levels) == LOOKUP_MAX_DEPTH:
            return None
        levels.append(split_ids[nodes].astype(np.int32))
        nodes = np.concatenate([children[2 * nodes + 1], children[2 * nodes]])
    feature_thresholds = [
        (index, distinct_splits.imag[distinct_splits.real == index])
        for index in np.unique(feature_indices)
    ]
    return (feature_thresholds, levels, nodes.T.copy()) if levels else None


def pack(trees: pa.ListArray, base: float, kept: int, depth: int) -> tuple:
    """Convert a stored array of trees into the fields of a :class:`PackedForest`."""
    tree_sizes = trees.value_lengths().to_numpy().astype(np.int64)
    nodes = trees.flatten()
    feature_index, threshold, left, right, value = (
        field.fill_null(0).to_numpy() for field in nodes.flatten()
    )
    roots = np.cumsum(tree_sizes) - tree_sizes
    children = np.where(
        left > 0,
        np.stack([right, left]) + np.repeat(roots, tree_sizes),
        np.arange(len(nodes)),
    )
    structure = roots, feature_index.astype(np.int64), threshold, children.T.ravel()
    return base, kept, depth, *structure, value, _build_lookup_tables(*structure)


def group_rows_by_key(keys: pa.StructArray) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each distinct key in a batch with its row indices."""
    indexed_keys = pa.Table.from_struct_array(keys).append_column(
        "row", pa.array(np.arange(len(keys)))
    )
    segments = indexed_keys.group_by(
        indexed_keys.column_names[:-1], use_threads=False
    ).aggregate([("row", "list")])
    for key, row_indices in zip(
        segments.drop_columns("row_list").to_pylist(), segments["row_list"]
    ):
        yield tuple(key.values()), row_indices.values.to_numpy()


def _group_rows_by_forest(
    forests: ForestsByKey, keys: pa.StructArray, features: pa.ListArray
) -> Iterator[tuple[PackedForest, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each forest with its row indices, flattened features and row offsets. Nulls take the right branch."""
    for key, row_indices in group_rows_by_key(keys):
        if fields := forests.get(key):
            forest = PackedForest(*fields)
            group_features = features.take(row_indices)
            values = group_features.values.to_numpy(False)
            nan_padding = np.full(forest.places.max(initial=0) + 1, np.nan)
            starts = np.where(
                group_features.is_valid().to_numpy(False),
                group_features.offsets.to_numpy()[:-1].astype(np.int64),
                len(values),
            )
            yield forest, row_indices, np.concatenate([values, nan_padding]), starts


def _traverse_forests(
    forests: ForestsByKey, keys: pa.StructArray, features: pa.ListArray, trees: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices with their cumulative predictions, covering every row that has a forest."""
    for forest, row_indices, inputs, starts in _group_rows_by_forest(
        forests, keys, features
    ):
        for chunk in forest.parts(len(row_indices)):
            yield row_indices[chunk], forest.running_sums(inputs, starts[chunk], trees)


def predictions(
    forests: ForestsByKey,
    keys: pa.StructArray,
    features: pa.ListArray,
    trees: int | None,
) -> pa.Array:
    """Predict each row with its forest's first ``trees`` trees (``kept`` if None). Rows without a forest get null."""
    totals = np.zeros(len(keys))
    null_mask = np.ones(len(keys), bool)
    for forest, row_indices, inputs, starts in _group_rows_by_forest(
        forests, keys, features
    ):
        totals[row_indices], null_mask[row_indices] = (
            forest.totals(inputs, starts, forest.kept if trees is None else trees),
            False,
        )
    return pa.array(totals, mask=null_mask)


def stages(
    forests: ForestsByKey, keys: pa.StructArray, features: pa.ListArray
) -> pa.Array:
    """Return each row's staged predictions, from zero trees to all trained trees. Rows without a forest get null."""
    max_trees = max(
        (len(PackedForest(*fields).roots) for fields in forests.values()), default=0
    )
    padded_sums = np.zeros((len(keys), max_trees + 1))
    lengths = np.zeros(len(keys), np.int32)
    for row_indices, sums in _traverse_forests(forests, keys, features, max_trees):
        padded_sums[row_indices, : sums.shape[1]], lengths[row_indices] = (
            sums,
            sums.shape[1],
        )
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    valid_mask = np.arange(max_trees + 1) < lengths[:, None]
    return pa.ListArray.from_arrays(
        offsets, padded_sums[valid_mask], mask=pa.array(lengths == 0)
    )


def staged_squares(
    forests: ForestsByKey, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield partial row counts and per-stage sums of squared errors, grouped by ``key`` and ``held_back``.

    Errors compare ``label`` with :func:`stages`, except that stage 0 uses the row's ``start`` as its prediction.
    """
    max_trees = max(
        (len(PackedForest(*fields).roots) for fields in forests.values()), default=0
    )
    labels, initial_predictions, is_holdout = (
        batch[name].to_numpy(False) for name in ("label", "start", "held_back")
    )
    for row_indices, sums in _traverse_forests(
        forests, batch["key"], batch["features"], max_trees
    ):
        sums[:, 0] = initial_predictions[row_indices]
        squared_errors, split_masks = np.square(sums.T - labels[row_indices]), [
            ~is_holdout[row_indices],
            is_holdout[row_indices],
        ]
        totals = {
            "rows": [mask.sum() for mask in split_masks],
            "squares": [squared_errors[:, mask].sum(axis=1) for mask in split_masks],
        }
        yield pa.record_batch(
            {"key": batch["key"].take(row_indices[[0, 0]]), "held_back": [False, True]}
            | totals
        )


def _exact_sum(squares: np.ndarray) -> Decimal | None:
    """Sum like ``try_sum`` over ``try_cast`` to ``EXACT_SUM_TYPE``.

    Values are scaled to integers and summed in 24-bit limbs, so that each partial sum is exact in a double.
    """
    scaled = np.rint(squares * 10.0**EXACT_SUM_TYPE.scale)
    total = 0
    shift = 0
    scaled = scaled[scaled < 10.0**EXACT_SUM_TYPE.precision]
    while scaled.any():
        high_bits = np.floor(scaled / 2**24)
        scaled, total, shift = (
            high_bits,
            total + (int((scaled - high_bits * 2**24).sum()) << shift),
            shift + 24,
        )
    return (
        Decimal(f"{total}e-{EXACT_SUM_TYPE.scale}")
        if len(scaled) and total < 10**EXACT_SUM_TYPE.precision
        else None
    )


def compute_permuted_squared_errors(
    forests: ForestsByKey,
    feature_names: Mapping[tuple, Sequence[str]],
    batch: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Yield partial row counts and sums of squared errors per ``key``, taking each feature in turn from ``donated``.

    ``feature_names`` maps each key to its feature names by index. The error on the unpermuted ``features`` is reported
    under a null feature name. Only rows changed by the permutation are rescored.
    """
    for key, row_indices in group_rows_by_key(batch["key"]):
        forest, group, names_by_index = (
            PackedForest(*forests[key]),
            batch.take(row_indices),
            np.array(feature_names[key]),
        )
        inputs, donor_inputs = (
            group[name]
            .flatten()
            .to_numpy(False)
            .astype(float)
            .reshape(len(row_indices), -1)
            for name in ("features", "donated")
        )
        labels = group["label"].to_numpy(False)
        starts = len(names_by_index) * np.arange(len(row_indices))
        base_squared_errors = np.square(
            labels - forest.totals(inputs.ravel(), starts, forest.kept)
        )
        error_sums = {None: _exact_sum(base_squared_errors)}
        for name in dict.fromkeys(feature_names[key]):
            feature_mask = names_by_index == name
            squared_errors = base_squared_errors.copy()
            is_changed = (inputs[:, feature_mask] != donor_inputs[:, feature_mask]).any(
                axis=1
            )
            permuted_inputs = inputs[is_changed]
            permuted_inputs[:, feature_mask] = donor_inputs[:, feature_mask][is_changed]
            permuted_predictions = forest.totals(
                permuted_inputs.ravel(), starts[: len(permuted_inputs)], forest.kept
            )
            squared_errors[is_changed] = np.square(
                labels[is_changed] - permuted_predictions
            )
            error_sums[name] = _exact_sum(squared_errors)
        columns = {
            "key": group["key"].take([0] * len(error_sums)),
            "feature": list(error_sums),
            "rows": [len(row_indices)] * len(error_sums),
        }
        yield pa.record_batch(
            columns | {"squares": pa.array(error_sums.values(), EXACT_SUM_TYPE)}
        )
