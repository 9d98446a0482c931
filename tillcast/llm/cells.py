"""Spherical k-means: partition vectors into cells by cosine similarity and assign each vector to its nearest cells."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.vector_sketches import quantize_vectors
from tillcast.sources.literals import build_keyed_schema
from tillcast.sources.workspace import materialize

# Maximum number of vector-to-centroid cosine similarities held in memory at once.
MAX_COSINES_PER_BLOCK = 1 << 21
# Tolerance that stops rounding errors from admitting a vector to a core whose other members it might not link to.
CORE_MARGIN = 1e-9
CELL_SUMS_SCHEMA = "cell int, total array<float>"


@dataclass(frozen=True)
class CellSettings:
    """Settings for partitioning vectors into cells.

    For n vectors there are ``cells_per_root * sqrt(n)`` cells, which balances assignment cost against comparison cost.
    The centroids hold at most ``max_centroid_values`` values, which bounds the broadcast size. They are fitted on a
    hash-based sample of about ``sample_per_cell`` vectors per cell.

    Each vector is assigned to up to ``probes`` cells, so that pairs on opposite sides of a cell boundary are still
    compared. With ``exact``, it is assigned to every cell whose boundary is close enough for a link to cross, so no
    link is missed. This is cheap on clustered data but expensive on uniform noise.

    A cell with more than ``max_cell_rows`` vectors outside its core is split into parts using its own centroids, which
    are never broadcast. Its vectors are assigned to up to ``part_probes`` parts or, with ``exact``, to every part that
    a link can reach.

    Vectors are shuffled to their cells as quantised sketches with ``sketch_bits`` bits per component. More bits make
    the sketches larger but prune more full-precision comparisons; the result is the same.
    """

    cells_per_root: float = 4.0
    max_centroid_values: int = 1 << 23
    sample_per_cell: int = 32
    iterations: int = 4
    probes: int = 8
    exact: bool = False
    sketch_bits: int = 4
    max_cell_rows: int = 1 << 14
    part_probes: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.sketch_bits <= 8:
            raise ValueError("sketch_bits must be from 1 to 8")


def normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise non-zero vectors of equal dimension in double precision, avoiding overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def split_batches(
    batches: Iterable[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks small enough to hold ``values_per_row`` values for each row in memory."""
    block_rows = max(1, MAX_COSINES_PER_BLOCK // values_per_row)
    return (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    )


def deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates of earlier centroids, which would split a large duplicate group across cells."""
    block_rows = max(1, MAX_COSINES_PER_BLOCK // len(centroids))
    duplicate_masks = [
        np.tril(
            centroids[start : start + block_rows] @ centroids[: start + block_rows].T
            >= threshold,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(centroids), block_rows)
    ]
    return centroids[~np.concatenate(duplicate_masks)]


def sum_by_nearest_centroid(
    blocks: Iterable[np.ndarray], centroids: np.ndarray
) -> np.ndarray:
    """Sum unit vectors grouped by their nearest centroid."""
    sums = np.zeros(centroids.shape)
    for vectors in blocks:
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
    return sums


def update_centroids(sums: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the normalised sums as the new centroids, keeping the old centroid where the sum is zero."""
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > 0)


def _sums_to_record_batch(sums: np.ndarray) -> pa.RecordBatch:
    """Convert the non-zero cell sums to a record batch with schema ``CELL_SUMS_SCHEMA``."""
    cells = np.flatnonzero(sums.any(axis=1)).astype(np.int32)
    return pa.record_batch(
        {
            "cell": cells,
            "total": pa.array(list(np.float32(sums[cells])), pa.list_(pa.float32())),
        }
    )


def _merged(batches: Iterable[pa.RecordBatch], shape: tuple[int, int]) -> np.ndarray:
    """Merge batches of partial sums (``CELL_SUMS_SCHEMA``) into one total per cell."""
    sums = np.zeros(shape)
    for batch in batches:
        np.add.at(
            sums,
            batch["cell"].to_numpy(),
            pc.list_flatten(batch["total"]).to_numpy().reshape(-1, shape[1]),
        )
    return sums


def _run_lloyd_step(sample_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration: set each centroid to the normalised sum of its assigned unit vectors, if it has any."""
    centroids_bc = sample_df.sparkSession.sparkContext.broadcast(centroids)
    shape = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            normalise_vectors(block["embedding"])
            for block in split_batches(batches, len(centroids_bc.value))
        )
        yield _sums_to_record_batch(sum_by_nearest_centroid(blocks, centroids_bc.value))

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _sums_to_record_batch(_merged(batches, shape))

    totals = (
        sample_df.mapInArrow(sum_partition, CELL_SUMS_SCHEMA)
        .repartition("cell")
        .mapInArrow(merge_sums, CELL_SUMS_SCHEMA)
        .toArrow()
    )
    centroids_bc.destroy()
    return update_centroids(_merged(totals.to_batches(), shape), centroids)


def fit_centroids(
    vectors_df: DataFrame,
    num_vectors: int,
    dimensions: int,
    threshold: float,
    settings: CellSettings,
) -> np.ndarray:
    """Fit unit centroids to ``num_vectors`` distinct ``embedding`` values of size ``dimensions``.

    No two of the returned centroids have a cosine similarity of ``threshold`` or more.
    """
    cell_limits = [
        settings.cells_per_root * math.sqrt(num_vectors),
        num_vectors / settings.probes,
    ]
    num_cells = max(
        1, int(min(*cell_limits, settings.max_centroid_values / dimensions))
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("embedding"), 11) / 2.0**53
    filtered_df = vectors_df.select("embedding").filter(
        uniform_hash < num_cells * settings.sample_per_cell / num_vectors
    )
    sample_df = materialize(filtered_df, "centroid-sample")
    seeds = (
        vectors_df.select("embedding").orderBy(uniform_hash).limit(num_cells).toArrow()
    )
    centroids = deduplicate_centroids(normalise_vectors(seeds["embedding"]), threshold)
    for _ in range(settings.iterations):
        centroids = deduplicate_centroids(
            _run_lloyd_step(sample_df, centroids), threshold
        )
    return centroids


def find_probe_cells(
    cosines: np.ndarray,
    centroids: np.ndarray,
    radius: float | np.ndarray,
    probes: int | None,
) -> pa.Array:
    """Return, for each vector, the cells whose boundary with its nearest cell is within ``radius`` of the vector.

    Only the nearest ``probes`` cells are considered, or all cells if ``probes`` is None.
    """
    centroid_distances = np.sqrt(
        (2 - 2 * centroids[cosines.argmax(axis=1)] @ centroids.T).clip(0)
    )
    probe_mask = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= radius * centroid_distances + CORE_MARGIN
    )
    if probes is not None and probes < len(centroids):
        np.put_along_axis(
            probe_mask,
            np.argpartition(cosines, -probes, axis=1)[:, :-probes],
            False,
            axis=1,
        )
    return pa.ListArray.from_arrays(
        np.r_[0, probe_mask.sum(axis=1).cumsum()],
        probe_mask.nonzero()[1].astype(np.int32),
    )


def place_in_cells(
    vectors_df: DataFrame,
    centroids: np.ndarray,
    threshold: float,
    settings: CellSettings,
) -> DataFrame:
    """Add the ``cells``, ``core`` and ``sketch`` columns to every row.

    A cell's core is the region within half the threshold angle of its centroid, so all core members link to each
    other. ``core`` is the cell whose core contains the vector, or -1. If two linked vectors are in different cells, one
    of them is within half the link distance of the hyperplane between those cells, so in exact mode it is also
    assigned to the other's cell.
    """
    centroids_bc = vectors_df.sparkSession.sparkContext.broadcast(centroids)
    max_angle = math.acos(threshold)
    probes = None if settings.exact else settings.probes

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, len(centroids_bc.value)):
            unit_vectors = normalise_vectors(block["embedding"])
            cosines = unit_vectors @ centroids_bc.value.T
            cells = find_probe_cells(
                cosines, centroids_bc.value, math.sin(max_angle / 2), probes
            )
            in_core = cosines.max(axis=1) >= math.cos(max_angle / 2) + CORE_MARGIN
            core = pa.array(np.where(in_core, cosines.argmax(axis=1), -1), pa.int32())
            assigned = block.append_column("cells", cells).append_column("core", core)
            yield assigned.append_column(
                "sketch", quantize_vectors(unit_vectors, settings.sketch_bits)
            )

    schema = build_keyed_schema(
        vectors_df, vectors_df.columns, "cells array<int>, core int, sketch binary"
    )
    return vectors_df.mapInArrow(assign_partition, schema)
