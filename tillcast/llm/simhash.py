"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), matched by a binary trie self-join."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.texts import to_utf8_bytes, map_texts
from tillcast.llm.trie_join import find_hamming_links
from tillcast.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000
# Salt the component join to avoid skew: duplicates of one text are spread over up to this many tasks.
NUM_SALTS = 4096


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    bit_votes = np.zeros(64, np.int64)
    for digests in batched(
        map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)), SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(digests)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in the XXH64 hash of more than half of the text's word shingles, counting repeats.
    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle counts as one
    shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_slices(slices: Iterator[pa.Array]) -> Iterator[list[int]]:
        for texts in slices:
            yield [
                _compute_fingerprint(text_bytes, shingle_words)
                for text_bytes in to_utf8_bytes(texts)
            ]

    return map_texts(fingerprint_slices, "bigint", text)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row."""
    fingerprints_df = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    salted_df = materialize(fingerprints_df, "fingerprints").withColumn(
        "salt", F.pmod(F.hash("doc_id"), NUM_SALTS)
    )
    # Deduplicate by fingerprint so that any number of duplicates become a single trie leaf.
    by_fingerprint = salted_df.filter("doc_id IS NOT NULL").groupBy("fingerprint")
    leaves_df = materialize(
        by_fingerprint.agg(
            F.min("doc_id").alias("id"), F.collect_set("salt").alias("salts")
        ),
        "leaves",
    )
    roots_df = connected_components(find_hamming_links(leaves_df, max_distance))
    components_df = leaves_df.join(roots_df, F.expr("id = node"), "left").selectExpr(
        "fingerprint", "explode(salts) AS salt", "coalesce(root, id) AS root"
    )
    return salted_df.join(components_df, ["fingerprint", "salt"], "left").selectExpr(
        *fingerprints_df.columns, "nvl2(doc_id, root, NULL) AS component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint``, ``component_id`` and a ``kept`` flag for each row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked. Each connected component is identified by
    its lowest id, which is the document kept. Blank texts are linked like any others, and duplicate rows are
    preserved. A row with a null id is never linked: it has a null component and is kept.
    """
    return _assign_components(docs, shingle_words, max_distance).selectExpr(
        "doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, deduplicated by id and text."""
    duplicates_df = _assign_components(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    dedup_keys = ["doc_id", "text_hash"]
    keyed_df = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("document")
    )
    # Spark also applies this window limit before the shuffle, and the join reuses that shuffle.
    row_num = F.row_number().over(Window.partitionBy(*dedup_keys).orderBy("text_hash"))
    return (
        keyed_df.withColumn("copy", row_num)
        .filter("copy = 1")
        .join(duplicates_df, dedup_keys, "left_anti")
        .select("document.*")
    )
