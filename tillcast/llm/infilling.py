"""Fill-in-the-middle (FIM): move a random span of each text to the end so that a model learns to infill.

Follows Bavarian et al. (2022). Each document's split points and format are derived in Spark SQL from a hash of its id,
so results are deterministic across reruns and task retries. The text and sentinels are then stored as six pieces in a
piece table, and each FIM format is a permutation of those pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.piece_table import PieceTable
from tillcast.llm.texts import to_utf8_bytes, limit_arrow_batches, text_or_empty

PLAIN_FORMAT = "plain"
PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, MIDDLE_MARK, SUFFIX_MARK = range(6)
FIM_LAYOUTS = {
    "psm": (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    "spm": (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}
OUTPUT_COLUMNS = ["output", "output_sha256", "restored_sha256"]


@dataclass(frozen=True)
class InfillSettings:
    """FIM settings: ``percent`` of texts are transformed, and ``spm_percent`` of those use suffix-prefix-middle order.

    The ``sentinels`` mark the start of the prefix, middle and suffix. They must not overlap themselves or each other;
    otherwise the end of a piece and the following sentinel could combine into a spurious sentinel.
    """

    percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 1

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must be from 0 to 100")
        overlaps = (
            (left != right and left in right)
            or any(right.startswith(left[offset:]) for offset in range(1, len(left)))
            for left, right in product(self.sentinels, repeat=2)
        )
        if len(set(self.sentinels)) != 3 or any(overlaps):
            raise ValueError("the three sentinels must differ and must not overlap")

    @property
    def marks(self) -> list[bytes]:
        """The sentinels encoded as UTF-8."""
        return [sentinel.encode() for sentinel in self.sentinels]


def apply_fim_layout(
    text: bytes, fim_format: str, split_offsets: list[int], sentinels: list[bytes]
) -> PieceTable:
    """Rearrange ``text`` into ``fim_format``. The two byte offsets in ``split_offsets`` delimit the middle span."""
    table = PieceTable.over(text)
    if fim_format == PLAIN_FORMAT:
        return table
    sentinel_table = PieceTable.over(b"".join(sentinels)).cut(
        *accumulate(map(len, sentinels[:-1]))
    )
    return (table.cut(*split_offsets) + sentinel_table).permuted(
        FIM_LAYOUTS[fim_format]
    )


def invert_fim_layout(
    output: bytes, fim_format: str | None, sentinels: list[bytes]
) -> PieceTable | None:
    """Reconstruct the original text from ``output``, or return ``None`` if it does not match ``fim_format``."""
    table = PieceTable.over(output)
    if fim_format not in FIM_LAYOUTS:
        return table if fim_format == PLAIN_FORMAT else None
    boundaries = []
    for piece_index in FIM_LAYOUTS[fim_format][::2]:
        sentinel = sentinels[piece_index - PREFIX_MARK]
        boundaries += [start := output.find(sentinel), start + len(sentinel)]
    if boundaries[0] != 0 or boundaries != sorted(boundaries):
        return None
    return (
        table.cut(*boundaries[1:]).unpermuted(FIM_LAYOUTS[fim_format]).first(SUFFIX + 1)
    )


def _with_random_splits(docs: DataFrame, settings: InfillSettings) -> DataFrame:
    """Return ``doc_id``, ``text``, its length ``n`` in code points, its ``form``, and the prefix and middle ``ends``."""
    digest = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("doc_id").cast("string")), 256
    )
    random_ints = [
        F.conv(F.substring("digest", start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    ]
    has_sentinel = F.array_max(
        F.array(*(F.col("text").contains(sentinel) for sentinel in settings.sentinels))
    )
    use_fim = (
        (F.col("n") > 0) & (random_ints[2] % 100 < settings.percent) & ~has_sentinel
    )
    fim_format = F.when(
        use_fim,
        F.when(random_ints[3] % 100 < settings.spm_percent, "spm").otherwise("psm"),
    ).otherwise(PLAIN_FORMAT)
    split_points = F.sort_array(
        F.array(*(value % (F.col("n") + 1) for value in random_ints[:2]))
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"), digest.alias("digest"))
        .withColumn("n", F.length("text").cast("long"))
        .withColumn("form", fim_format)
        .withColumn("ends", F.when(F.col("form") != PLAIN_FORMAT, split_points))
    )


def fill_in_middle(
    docs: DataFrame, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Apply the fill-in-the-middle transformation to each document.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, the ``output`` text and two checksums.
    Lengths are in code points. For the ``plain`` format, the span lengths are null and the output is the original text.
    ``output_sha256`` hashes the output, and ``restored_sha256`` hashes the text reconstructed from it, which can be
    used to verify a lossless round trip.

    A text stays plain if it is null or empty, contains a sentinel, or has a null id. Equal split points produce an
    empty middle, and duplicate rows produce identical results. Texts are processed without truncation, in one pass with
    no shuffle. Other columns are ignored, and empty input produces no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    sentinels = settings.marks

    def transform_text(
        text: bytes, fim_format: str, split_offsets: list[int]
    ) -> tuple[bytes, str, str]:
        table = apply_fim_layout(text, fim_format, split_offsets, sentinels)
        output = table.render()
        return (
            output,
            table.sha256(),
            invert_fim_layout(output, fim_format, sentinels).sha256(),
        )

    @F.arrow_udf(", ".join(f"{name} string" for name in OUTPUT_COLUMNS))
    def transform_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, formats, split_offsets in batches:
            results = list(
                map(
                    transform_text,
                    to_utf8_bytes(texts),
                    formats.to_pylist(),
                    split_offsets.to_pylist(),
                )
            )
            yield pa.array(
                results, pa.struct(dict.fromkeys(OUTPUT_COLUMNS, pa.string()))
            )

    byte_offsets = F.expr(
        "transform(ends, chars -> octet_length(left(text, int(chars))))"
    )
    return (
        _with_random_splits(docs, settings)
        .withColumn("outcome", transform_udf("text", "form", byte_offsets))
        .selectExpr(
            "doc_id",
            "n",
            "form",
            "ends[0] AS prefix_chars",
            "ends[1] - ends[0] AS middle_chars",
            "outcome.*",
        )
    )


def restore(
    output: Column | str,
    fim_format: Column | str,
    settings: InfillSettings = InfillSettings(),
) -> Column:
    """Return the original text for a :func:`fill_in_middle` output, or null if its format's sentinels are missing."""
    sentinels = settings.marks

    @F.arrow_udf("string")
    def restore_udf(outputs: pa.Array, formats: pa.Array) -> pa.Array:
        tables = (
            invert_fim_layout(*row, sentinels)
            for row in zip(to_utf8_bytes(outputs), formats.to_pylist())
        )
        return pa.array([table and table.render() for table in tables], pa.string())

    return restore_udf(text_or_empty(output), fim_format)
