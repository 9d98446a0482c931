"""Pack tokenised documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Only documents longer than a sequence are split (Ding et al., 2024). Pieces are hash-partitioned into *lanes* of roughly
equal size, and a task streams through each lane with a fixed number of open sequences. Each lane is divided into *runs*
sorted by descending length, so a run's short pieces fill the space left by its long ones while those bins are open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import limit_arrow_batches
from tillcast.llm.token_ids import ID_BYTES
from tillcast.sources.literals import build_keyed_schema

# Sequence ids are encoded as ``lane << LANE_SHIFT | index within the lane``.
LANE_SHIFT = 36
PLACEMENT_COLUMNS = ["sequence_id", "offset"]


@dataclass(frozen=True)
class PackSettings:
    """Sequence packing settings. Each sequence holds up to ``capacity`` tokens.

    A lane has about ``lane_documents`` documents and up to ``open_bins`` open sequences. A run has about
    ``2 * open_bins`` documents.
    """

    capacity: int = 2048
    open_bins: int = 4096
    lane_documents: int = 32_768

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.lane_documents) < 1:
            raise ValueError("capacity, open_bins and lane_documents must be positive")


class OpenBins:
    """Tracks up to ``max_open_bins`` partially filled sequences, with ids starting at ``first_id``.

    Bit ``n`` of a bitmask is set if any open sequence has exactly ``n`` free tokens. The best fit for a piece is the
    lowest set bit at or above its length, and the fullest sequence is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open_bins: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._unused = max_open_bins
        self._next = first_id
        self._spaces = 0
        self._by_space: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece a sequence id and offset. If no sequence fits, open one, closing the fullest if needed."""
        if self._spaces >> length:
            sequence_id, free_space = self._take_tightest(length)
        else:
            if not self._unused and length < self._capacity:
                self._take_tightest(0)
            sequence_id, free_space, self._next = (
                self._next,
                self._capacity,
                self._next + 1,
            )
        if remaining := free_space - length:
            self._by_space[remaining].append(sequence_id)
            self._spaces |= 1 << remaining
            self._unused -= 1
        return sequence_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        """Pop the best-fit sequence for ``length`` and return its id and free space. Ties go to the last one used."""
        fit_mask = self._spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        sequence_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._unused += 1
        return sequence_id, free_space


def split_into_pieces(
    tokens_df: DataFrame, capacity: int = PackSettings.capacity
) -> DataFrame:
    """Split packed ``ids`` into rows of ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Every piece except a document's last has ``capacity`` tokens. Null or empty ids produce no rows.
    """
    stride = capacity * ID_BYTES
    # Bind the ids to a lambda variable to read them once; a column reference would copy them in full for every piece.
    split_expr = f"whole -> transform(sequence(1, length(whole), {stride}), at -> substring(whole, at, {stride}))"
    explode_expr = f"posexplode(transform(array(nullif(ids, X'')), {split_expr})[0]) AS (piece, ids)"
    return tokens_df.selectExpr("doc_id", explode_expr).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(
    pieces_df: DataFrame, num_documents: int, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` in it. ``num_documents`` may be an estimate.

    Only ``length`` is required, and it must be between 1 and the capacity. All columns pass through a single shuffle;
    existing ``sequence_id`` and ``offset`` columns are replaced. A piece's lane and processing order are derived from a
    content hash, so the result is independent of input order and partitioning, and task retries are deterministic.
    Duplicate rows are packed separately, and empty input returns no rows.
    """
    num_lanes = max(1, math.ceil(num_documents / settings.lane_documents))
    num_runs = max(1, round(num_documents / num_lanes / (2 * settings.open_bins)))
    length_expr = f"""IF(row.length BETWEEN 1 AND {settings.capacity}, row.length,
                    raise_error('a piece must have from 1 to {settings.capacity} tokens')) AS length"""
    sorted_df = (
        pieces_df.drop(*PLACEMENT_COLUMNS)
        .select(F.struct("*").alias("row"))
        .selectExpr("row", length_expr, "xxhash64(row) AS draw")
        .selectExpr(
            "*",
            f"pmod(draw, {num_lanes}) AS lane",
            f"pmod(shiftright(draw, 32), {num_runs}) AS run",
        )
        .repartition("lane")
        .sortWithinPartitions("lane", "run", F.desc("length"), "draw")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, bins = None, None
        for batch in batches:
            placements = np.empty((len(batch), 2), np.int64)
            for i, (lane, length) in enumerate(
                zip(batch["lane"].to_pylist(), batch["length"].to_pylist())
            ):
                if lane != current_lane:
                    current_lane = lane
                    bins = OpenBins(
                        settings.capacity, settings.open_bins, lane << LANE_SHIFT
                    )
                placements[i] = bins.place(length)
            yield pa.record_batch(
                [batch["row"], *placements.T], ["row", *PLACEMENT_COLUMNS]
            )

    limit_arrow_batches(pieces_df.sparkSession)
    packed_df = sorted_df.mapInArrow(
        pack_partition,
        build_keyed_schema(sorted_df, ["row"], "sequence_id bigint, offset bigint"),
    )
    return packed_df.select("row.*", *PLACEMENT_COLUMNS)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate by ``sequence_id`` into ``length``, packed ``ids`` and ``pieces`` (the attention mask boundaries)."""
    parts_expr = (
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids))) AS parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), F.expr(parts_expr))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (ids, more) -> ids || more) AS ids",
            "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.piece)) AS pieces",
        )
    )
