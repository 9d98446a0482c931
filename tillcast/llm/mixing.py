"""Interleave document sources according to target weights.

The mixture is a sequence of slots, each holding one block of documents from a single source, in the proportionate-fair
order of :mod:`tillcast.llm.pfair`. Documents are numbered within their source and joined to blocks using two hashes
as the row key, so full rows are shuffled only once their positions are known.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.pfair import pfair_timetable
from tillcast.sources.literals import create_small_df
from tillcast.sources.workspace import materialize

# Target rows per hash range when numbering a source's documents. There are at least 2 ** MIN_RANGE_BITS ranges.
RANGE_ROWS = 20_000
MIN_RANGE_BITS = 10
# Fixed-point scale for weights: close to double precision, and exact for decimals and denominators from 2 to 10.
WEIGHT_UNITS = 25_200 * 10**10
ROW_KEY_COLUMNS = ["draw", "digest"]


@dataclass(frozen=True)
class MixSettings:
    """Source mixing settings. ``weights`` are relative document shares; sources missing from it are excluded.

    By default, a source's weight is its size to the power ``1 / temperature``, which upsamples small sources, divided
    by its rank to the power ``rank_decay``. Sources are ranked by descending size, with ties broken by name. Default
    weights are capped at about ``max_boost`` times the source's natural share. The mixture has ``scale`` times as many
    documents as its sources, rounded up to whole blocks of ``block_docs``. Exceeding ``max_sources`` raises an error.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    rank_decay: float = 0.0
    max_boost: float = 4.0
    scale: float = 1.0
    block_docs: int = 1
    max_sources: int = 100_000
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(
                self.temperature,
                self.max_boost,
                self.scale,
                self.block_docs,
                self.max_sources,
            )
            <= 0
        ):
            raise ValueError(
                "temperature, max_boost, scale, block_docs and max_sources must be positive"
            )
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("weights must be finite and not negative")


def compute_source_shares(
    sizes: Mapping[str | None, int], settings: MixSettings
) -> dict[str | None, int]:
    """Return the ``WEIGHT_UNITS`` share of each non-empty source with a positive weight, sorted by name, null first."""
    sources = sorted(sizes, key=lambda source: (source is not None, source))
    if settings.weights is None:
        ranked = enumerate(sorted(sources, key=sizes.get, reverse=True), start=1)
        tempered = {
            name: sizes[name] ** (1 / settings.temperature) / rank**settings.rank_decay
            for rank, name in ranked
        }
        max_weight_per_doc = (
            settings.max_boost * sum(tempered.values()) / max(sum(sizes.values()), 1)
        )
        weights = {
            source: min(tempered[source], max_weight_per_doc * sizes[source])
            for source in sources
        }
    else:
        weights = {
            source: settings.weights[source]
            for source in sources
            if settings.weights.get(source)
        }
    total = sum(weights.values())
    return {
        source: max(1, round(weight / total * WEIGHT_UNITS))
        for source, weight in weights.items()
    }


def _number_within_source(keys_df: DataFrame, max_source_size: int) -> DataFrame:
    """Return each row's ``ROW_KEY_COLUMNS``, ``source_no`` and zero-based ``number`` in its source, by ``draw`` order.

    Each source is range-partitioned on ``draw``. Ranges are numbered independently and offset by the row count of the
    preceding ranges, which spreads a skewed source across all tasks. The result is independent of the range count.
    """
    range_bits = max(MIN_RANGE_BITS, (max_source_size // RANGE_ROWS).bit_length())
    ranged_df = keys_df.withColumn("range_no", F.shiftright("draw", 64 - range_bits))
    range_keys = ["source_no", "range_no"]
    offset = F.sum("count").over(
        Window.partitionBy("source_no").orderBy("range_no")
    ) - F.col("count")
    offsets_df = materialize(
        ranged_df.groupBy(*range_keys)
        .count()
        .select(*range_keys, offset.alias("shift")),
        "shifts",
    )
    row_number = F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(*ROW_KEY_COLUMNS)
    )
    numbered_df = ranged_df.withColumn("place", row_number).join(offsets_df, range_keys)
    return numbered_df.selectExpr(
        *ROW_KEY_COLUMNS, "source_no", "shift + place - 1 AS number"
    )


def schedule_mixture(
    docs_df: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row per zero-based ``position`` in the mixture, with the input row as a ``document`` struct.

    The other columns are the ``source`` and its target ``weight``, the ``epoch``, and the source's ``block`` with its
    ``release``, ``deadline`` and ``slot``. Each source is read in pseudorandom order, by a hash of ``doc_id``. A source
    larger than its share is truncated; a smaller one repeats for additional epochs.

    Null is treated as a separate source, rows without an id are ordered by a content hash, and duplicate rows count as
    separate documents. Null, empty and long texts all count equally. Weights of missing sources are redistributed to
    the others, and the mixture is empty if there are no documents or no positive weights. Only one row per source is
    collected and broadcast, subject to the ``max_sources`` limit.
    """
    spark = docs_df.sparkSession
    block_docs = settings.block_docs
    hashed_df = (
        docs_df.select(
            F.struct("*").alias("document"),
            F.col("source").cast("string").alias("name"),
        )
        .withColumn("digest", F.xxhash64(F.to_json("document")))
        .withColumn(
            "draw",
            F.expr(
                f"xxhash64(document.doc_id, nvl2(document.doc_id, NULL, digest), {settings.seed})"
            ),
        )
    )
    keys_df = materialize(hashed_df.drop("document"), "mixing-keys")
    sizes = dict(keys_df.groupBy("name").count().take(settings.max_sources + 1))
    if len(sizes) > settings.max_sources:
        raise ValueError(
            f"more than {settings.max_sources} sources: group them, or raise max_sources"
        )
    shares = compute_source_shares(sizes, settings)
    total = sum(shares.values())
    source_rows = [
        dict(source=s, source_no=i, size=sizes[s], weight=shares[s] / total)
        for i, s in enumerate(shares)
    ]
    sources_df = F.broadcast(
        create_small_df(
            spark,
            source_rows,
            "source string, source_no int, size bigint, weight double",
        )
    )

    num_slots = math.ceil(
        settings.scale * sum(sizes[source] for source in shares) / block_docs
    )
    schedule_df = (
        pfair_timetable(spark, list(shares.values()), num_slots)
        .join(sources_df, "source_no")
        .withColumn(
            "position",
            F.expr(
                f"explode(sequence(slot * {block_docs}, (slot + 1) * {block_docs} - 1))"
            ),
        )
        .withColumn(
            "reading", F.expr(f"block * {block_docs} + position % {block_docs}")
        )
        .withColumns(
            {"epoch": F.expr("reading DIV size"), "number": F.expr("reading % size")}
        )
    )
    numbered_df = _number_within_source(
        keys_df.join(sources_df, F.expr("source <=> name")),
        max(sizes.values(), default=0),
    )
    # Duplicates are already numbered, so keep one row per join key. Spark also applies this limit before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("draw")
    )
    deduped_df = hashed_df.withColumn("copy", row_number).filter("copy = 1")
    mixture_df = schedule_df.join(numbered_df, ["source_no", "number"]).join(
        deduped_df, ROW_KEY_COLUMNS
    )
    return mixture_df.select(
        "position",
        "document",
        "source",
        "weight",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
    )


def mix_sources(docs_df: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """Return the documents from :func:`schedule_mixture` sorted by position, with the input schema."""
    return schedule_mixture(docs_df, settings).orderBy("position").select("document.*")


def with_positions(
    docs_df: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the documents from :func:`schedule_mixture` with a ``position`` column, replacing any existing one.

    Use this when writing the mixture, since files do not preserve row order. It also avoids sorting the texts.
    """
    document_with_position = F.col("document").withField("position", F.col("position"))
    return (
        schedule_mixture(docs_df, settings)
        .select(document_with_position.alias("document"))
        .select("document.*")
    )
