"""Vector sketches: directions quantized to a few bits per component, with a bound on the angular error.

Angles satisfy the triangle inequality, so two sketches give an upper bound on the cosine similarity of their vectors.
Candidate pairs can therefore be pruned with no false negatives using a fraction of the bytes.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The angular error is below 90 degrees. A sketch's first byte stores it in units of this step, rounded up.
ANGULAR_ERROR_STEP = math.pi / 500
# Added to every angular error to absorb floating-point rounding in the cosines.
ANGULAR_ERROR_MARGIN = 1e-6


def _decode_directions(levels: np.ndarray, bits: int) -> np.ndarray:
    centred = levels - ((1 << bits) - 1) / 2
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def quantize_vectors(vectors: np.ndarray, bits: int) -> pa.Array:
    """Encode each unit vector as a binary sketch, quantizing its components to ``2 ** bits`` uniform levels."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    levels = np.rint((scaled + 1) * ((1 << bits) - 1) / 2).astype(np.uint8)
    angular_error = (
        np.arccos(
            np.einsum("ij,ij->i", vectors, _decode_directions(levels, bits)).clip(max=1)
        )
        + ANGULAR_ERROR_MARGIN
    )
    level_bits = np.unpackbits(
        levels[:, :, None], axis=2, count=bits, bitorder="little"
    ).reshape(len(levels), -1)
    packed = np.column_stack(
        [
            np.ceil(angular_error / ANGULAR_ERROR_STEP).astype(np.uint8),
            np.packbits(level_bits, axis=1),
        ]
    )
    return pa.array([row.tobytes() for row in packed], pa.binary())


class VectorSketches(NamedTuple):
    """Decoded sketches: unit ``directions``, each within ``slack`` radians of its original vector."""

    directions: np.ndarray
    slack: np.ndarray

    @classmethod
    def read(
        cls, sketches: pa.Array | pa.ChunkedArray, dim: int, bits: int
    ) -> VectorSketches:
        """Decode the binary sketches of vectors that all have dimension ``dim``."""
        packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            len(sketches), -1
        )
        level_bits = np.unpackbits(packed[:, 1:], axis=1, count=dim * bits).reshape(
            len(packed), dim, bits
        )
        levels = sum(level_bits[:, :, bit] << bit for bit in range(bits))
        return cls(_decode_directions(levels, bits), packed[:, 0] * ANGULAR_ERROR_STEP)

    def may_link(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a ``rows`` by ``columns`` mask of the pairs whose cosine similarity could reach ``threshold``."""
        max_angle = (
            math.acos(threshold) + self.slack[rows] + self.slack[columns].max(initial=0)
        )
        min_cosine = np.where(max_angle < math.pi, np.cos(max_angle), -np.inf)
        return self.directions[rows] @ self.directions[columns].T >= min_cosine[:, None]
