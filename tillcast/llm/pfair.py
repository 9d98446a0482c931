"""Distributed proportionate-fair (Pfair) scheduling of blocks from weighted sources (Baruah et al., 1996).

Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Assigning each slot to the released block with the earliest deadline keeps every source less
than one block away from its share, in every prefix of the schedule.

Earliest-deadline-first (EDF) scheduling is sequential, but it can be partitioned into spans of slots. Nearly all blocks
are released and due within one span, and at most one per source crosses each boundary. A block due after a span can
only use slots left idle by the blocks due within it. Running EDF on just the crossing blocks and the idle slots, a much
smaller instance of the same problem, therefore determines the span of each crossing block. Each span is then scheduled
independently, with the same result as a single sequential pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.literals import create_small_df
from tillcast.sources.workspace import materialize

# A task schedules about this many blocks at a time, or a few per source if that is larger.
SLOTS_PER_SPAN = 10_000
# Blocks are generated from a tiny input, so Spark cannot infer a suitable partition count.
BLOCKS_PER_TASK = 2_000_000
SCHEDULE_SCHEMA = (
    "source_no int, block bigint, release bigint, deadline bigint, slot bigint"
)


def _generate_released_blocks(
    spark: SparkSession, shares: Sequence[int], num_slots: int
) -> DataFrame:
    """Generate the blocks released within ``num_slots``, with their time windows. Large sources use multiple tasks."""
    total = sum(shares)
    source_rows = [
        dict(source_no=i, share=share, last=(num_slots * share - 1) // total)
        for i, share in enumerate(shares)
    ]
    return (
        create_small_df(spark, source_rows, "source_no int, share bigint, last bigint")
        .filter("last >= 0")
        .selectExpr("*", f"explode(sequence(0L, last, {SLOTS_PER_SPAN})) AS first")
        .repartition(
            max(spark.sparkContext.defaultParallelism, num_slots // BLOCKS_PER_TASK),
            "source_no",
            "first",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {SLOTS_PER_SPAN - 1}, last))) AS block",
        )
        .selectExpr(
            "source_no",
            "block",
            f"block * {total}BD DIV share AS release",
            f"((block + 1) * {total}BD + share - 1) DIV share AS deadline",
        )
    )


def earliest_deadline_first(blocks: pa.Table, free_slots: pa.Table) -> pa.Table:
    """Assign each free slot in a span the ready block with the earliest deadline, or nulls if none is ready."""
    blocks = blocks.drop_columns("span").sort_by(
        [("deadline", "ascending"), ("source_no", "ascending")]
    )
    slots = free_slots["slot"].sort()
    unreleased = sorted(
        (
            (release, priority)
            for priority, release in enumerate(blocks["release"].to_pylist())
        ),
        reverse=True,
    )
    ready_heap, block_indices = [], []
    for slot in slots.to_pylist():
        while unreleased and unreleased[-1][0] <= slot:
            heapq.heappush(ready_heap, unreleased.pop()[1])
        block_indices.append(heapq.heappop(ready_heap) if ready_heap else None)
    return blocks.take(pa.array(block_indices, pa.int64())).append_column("slot", slots)


def _fill_free_slots(
    blocks: DataFrame,
    free_slots_df: DataFrame,
    num_slots: int,
    span_slots: int,
    growth_factor: int,
) -> DataFrame:
    """Assign blocks to free slots in spans of ``span_slots``, recursing with wider spans for crossing blocks."""

    def with_span(df: DataFrame, slot_col: str) -> DataFrame:
        return df.withColumn("span", F.expr(f"{slot_col} DIV {span_slots}"))

    def schedule_spans(span_blocks_df: DataFrame) -> DataFrame:
        cogrouped = span_blocks_df.groupBy("span").cogroup(
            with_span(free_slots_df, "slot").groupBy("span")
        )
        return cogrouped.applyInArrow(earliest_deadline_first, SCHEDULE_SCHEMA)

    by_release_df = with_span(blocks, "release")
    if span_slots >= num_slots:
        return schedule_spans(by_release_df)
    is_crossing = F.expr(f"deadline > least((span + 1) * {span_slots}, {num_slots})")
    contained_df = by_release_df.filter(~is_crossing)
    crossing_df = materialize(
        by_release_df.filter(is_crossing).drop("span"), "crossing-blocks"
    )
    idle_slots_df = materialize(
        schedule_spans(contained_df).filter("block IS NULL").select("slot"),
        "idle-slots",
    )
    crossing_schedule_df = _fill_free_slots(
        crossing_df, idle_slots_df, num_slots, span_slots * growth_factor, growth_factor
    )
    return schedule_spans(
        contained_df.unionByName(with_span(crossing_schedule_df, "slot").drop("slot"))
    )


def pfair_timetable(
    spark: SparkSession,
    shares: Sequence[int],
    num_slots: int,
    span_slots: int = SLOTS_PER_SPAN,
) -> DataFrame:
    """Return one row per zero-based ``slot``, with its ``source_no``, ``block``, ``release`` and ``deadline``.

    ``source_no`` is an index into ``shares``, which must be positive, and a source's weight is its fraction of their
    sum. Deadline ties go to the lower ``source_no``. The result does not depend on ``span_slots``.
    """
    growth_factor = max(2, span_slots // max(2 * len(shares), 1))
    return _fill_free_slots(
        _generate_released_blocks(spark, shares, num_slots),
        spark.range(num_slots).toDF("slot"),
        num_slots,
        span_slots,
        growth_factor,
    )
