"""Piece table: text represented as a sequence of zero-copy slices of immutable buffers (Crowley, 1998)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Piece(NamedTuple):
    """A reference to the byte range ``[start, stop)`` of ``buffer``."""

    buffer: bytes
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start

    def split(self, offset: int) -> tuple[Piece, Piece]:
        """Split into the first ``offset`` bytes and the remainder."""
        return Piece(self.buffer, self.start, self.start + offset), Piece(
            self.buffer, self.start + offset, self.stop
        )


@dataclass(frozen=True)
class PieceTable:
    """An immutable piece table. Edit time and memory scale with the piece count; only :meth:`render` copies text."""

    pieces: tuple[Piece, ...]

    @classmethod
    def over(cls, buffer: bytes) -> PieceTable:
        """Create a table with a single piece covering the whole buffer."""
        return cls((Piece(buffer, 0, len(buffer)),))

    def __add__(self, other: PieceTable) -> PieceTable:
        return PieceTable(self.pieces + other.pieces)

    def first(self, count: int) -> PieceTable:
        """Return a table of the first ``count`` pieces."""
        return PieceTable(self.pieces[:count])

    def cut(self, *offsets: int) -> PieceTable:
        """Return the same text split at each byte offset. Splitting on an existing boundary adds an empty piece."""
        pieces = list(self.pieces)
        for offset in offsets:
            index = 0
            while offset > pieces[index].size:
                offset = offset - pieces[index].size
                index = index + 1
            pieces[index : index + 1] = pieces[index].split(offset)
        return PieceTable(tuple(pieces))

    def permuted(self, order: Sequence[int]) -> PieceTable:
        """Return a reordered table whose piece ``i`` is this table's piece ``order[i]``."""
        return PieceTable(tuple(self.pieces[index] for index in order))

    def unpermuted(self, order: Sequence[int]) -> PieceTable:
        """Apply the inverse of :meth:`permuted`."""
        return self.permuted(sorted(range(len(order)), key=order.__getitem__))

    def _views(self) -> Iterator[memoryview]:
        return (memoryview(buffer)[start:stop] for buffer, start, stop in self.pieces)

    def sha256(self) -> str:
        """Return the SHA-256 hex digest of the text, hashing the pieces incrementally."""
        digest = hashlib.sha256()
        for view in self._views():
            digest.update(view)
        return digest.hexdigest()

    def render(self) -> bytes:
        """Concatenate the pieces into a new buffer."""
        return b"".join(self._views())
