"""Filter documents by length, repetition and proportion of content.

A conditional random field labels each line as content or boilerplate, based on the line's features and the labels of
adjacent lines. Lines are split on ``\\n`` and words on ASCII whitespace.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.crf import LinearChainCRF, fit_crf, viterbi
from tillcast.llm.texts import to_utf8_bytes, map_texts, text_or_empty

SYMBOLS = b"#*$%&|<>"
# Characters that are rare in prose, and sentence-ending punctuation.
NOISE_CHARS = SYMBOLS + b"!+=@[\\]^_`{}~"
SENTENCE_TERMINATORS = tuple(mark.encode() for mark in '.?!"”»…。')
CAPITALS = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
REPEAT_WINDOW = 3
# A line with fewer words than this and no sentence terminator is a fragment, such as a menu entry.
FRAGMENT_WORDS = 10

# Line features and their prior weights before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "bias": -2.0,
    "log_words": 1.5,
    "noise_per_word": -16.0,
    "capital_share": -4.0,
    "digit_share": -3.0,
    "stutter_share": -8.0,
    "is_fragment": -4.0,
    "is_duplicate": -1.0,
    "is_first": -0.5,
    "is_last": -0.5,
}
PRIOR_MODEL = LinearChainCRF(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Maximum number of labelled documents to train on. All of their lines are used.
TRAINING_DOCUMENTS = 2_000
# A short line found near the start or end of at least this many training documents is treated as a header or footer.
TEMPLATE_DOCUMENTS = 3
TEMPLATE_END_LINES = 2
TEMPLATE_WORDS = 25
# Log odds added to every line in favour of content, since dropping content is worse than keeping a header.
CONTENT_BIAS = 1.5

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
QUALITY_RESULT_SCHEMA = f"""{", ".join(f"{name} bigint" for name in COUNT_COLUMNS)}, base_failed boolean, kept boolean,
              content_share double, is_content array<boolean>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum word count, maximum percentage of words in repeated n-grams, and minimum share in content lines."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once."""
    is_repeated = np.zeros(len(words), bool)
    ngrams = zip(*(words[offset:] for offset in range(REPEAT_WINDOW)))
    first_indices = np.fromiter(map({}.setdefault, ngrams, count()), np.int64)
    repeat_starts = np.flatnonzero(np.bincount(first_indices)[first_indices] > 1)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.count_nonzero(is_repeated)


def _count_characters(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _compute_line_features(line: bytes, words: list[bytes]) -> list[float]:
    """Compute the features that depend only on the line itself, ``log_words`` through ``is_fragment``."""
    return [
        math.log1p(len(words)),
        min(1, _count_characters(line, NOISE_CHARS) / len(words)),
        _count_characters(line, CAPITALS) / len(line),
        _count_characters(line, DIGITS) / len(line),
        sum(map(eq, words, words[1:])) / len(words),
        len(words) < FRAGMENT_WORDS
        and not line.rstrip().endswith(SENTENCE_TERMINATORS),
    ]


class _ParsedLines:
    """A text's non-blank lines, with per-line word counts (``sizes``) and ``features``, and document ``counts``."""

    def __init__(self, text: bytes) -> None:
        self.lines = [line for line in text.split(b"\n") if line.strip()]
        words = [line.split() for line in self.lines]
        self.sizes = [len(line_words) for line_words in words]
        feature_rows, seen = [], set()
        for i, line in enumerate(self.lines):
            feature_rows.append(
                [
                    1,
                    *_compute_line_features(line, words[i]),
                    line in seen,
                    i == 0,
                    i == len(words) - 1,
                ]
            )
            seen.add(line)
        self.features = np.array(feature_rows, np.float64).reshape(
            -1, len(PRIOR_WEIGHTS)
        )
        self.counts = {
            "n_words": sum(self.sizes),
            "word_chars": len(
                text.translate(None, string.whitespace.encode()).decode()
            ),
            "n_symbols": _count_characters(text, SYMBOLS),
            "n_dup_lines": len(self.lines) - len(seen),
            "n_repeat_words": _count_repeated_words(list(chain.from_iterable(words))),
        }


def _iter_training_sequences(slices: Iterator[pa.Array]) -> Iterator[list[tuple]]:
    """Yield each text's line features and line hashes. The hash is 0 unless the line may be a header or footer."""

    def extract_features(text: _ParsedLines) -> tuple[list, list[int]]:
        line_hashes = []
        for i, (line, word_count) in enumerate(zip(text.lines, text.sizes)):
            is_candidate = (
                min(i, len(text.lines) - 1 - i) < TEMPLATE_END_LINES
                and word_count <= TEMPLATE_WORDS
            )
            line_hashes.append(xxhash.xxh64_intdigest(line) >> 1 if is_candidate else 0)
        return text.features.tolist(), line_hashes

    for texts in slices:
        yield [extract_features(_ParsedLines(text)) for text in to_utf8_bytes(texts)]


def fit_line_model(
    labelled_df: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> LinearChainCRF:
    """Train the line classifier on up to ``max_documents`` distinct (``text``, ``good``) rows, sampled by hash.

    Lines inherit their document's label: content if it is good and boilerplate otherwise. Short lines that start or
    end several documents are always boilerplate. Only features, not texts, are collected to the driver.
    """
    features_col = map_texts(
        _iter_training_sequences,
        "features array<array<double>>, edges array<bigint>",
        "text",
    )
    features_df = labelled_df.filter("good IS NOT NULL").select(
        F.xxhash64("text").alias("draw"), "good", features_col.alias("chain")
    )
    sample_df = (
        features_df.dropDuplicates(["draw", "good"])
        .orderBy("draw", "good")
        .limit(max_documents)
    )
    sample_rows = [
        row for row in sample_df.select("good", "chain.*").collect() if row.edges
    ]
    doc_freq = Counter(
        line_hash for row in sample_rows for line_hash in set(row.edges) if line_hash
    )
    sequences = [
        (
            row.features,
            [
                row.good and doc_freq[line_hash] < TEMPLATE_DOCUMENTS
                for line_hash in row.edges
            ],
        )
        for row in sample_rows
    ]
    weights, transitions = fit_crf(sequences, PRIOR_MODEL)
    return LinearChainCRF(
        weights + [CONTENT_BIAS * (name == "bias") for name in PRIOR_WEIGHTS],
        transitions,
    )


def _quality_result_column(
    model: LinearChainCRF, thresholds: QualityThresholds
) -> Column:
    def evaluate_text(text: _ParsedLines) -> dict:
        n_words = text.counts["n_words"]
        n_repeat_words = text.counts["n_repeat_words"]
        is_content = viterbi(text.features, model)
        content_share = sum(
            size
            for size, is_content_line in zip(text.sizes, is_content)
            if is_content_line
        ) / max(n_words, 1)
        base_failed = (
            n_words < thresholds.min_words
            or 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        )
        passed = not base_failed and content_share >= thresholds.min_content_share
        return text.counts | {
            "base_failed": base_failed,
            "kept": passed,
            "content_share": content_share,
            "is_content": is_content,
        }

    def evaluate_batches(slices: Iterator[pa.Array]) -> Iterator[list[dict]]:
        for texts in slices:
            yield [evaluate_text(_ParsedLines(text)) for text in to_utf8_bytes(texts)]

    return map_texts(evaluate_batches, QUALITY_RESULT_SCHEMA, "text")


def evaluate_document_quality(
    docs_df: DataFrame,
    model: LinearChainCRF,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, five counts, ``base_failed``, ``kept``, ``content_share`` and ``content`` lines.

    The counts are words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, and words
    in repeated trigrams. A document fails the base rules if it is too short or too repetitive. Otherwise it is kept if
    enough of its words are in content lines.

    Null and empty texts have zero counts and fail. Every row, including duplicates, is evaluated in full and
    independently, without a shuffle. Other columns are ignored, and empty input returns no rows.
    """
    lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S"))
    content = F.array_join(
        F.filter(lines, lambda _, i: F.col("verdict.is_content")[i]), "\n"
    )
    evaluated_df = docs_df.select(
        "doc_id", "text", _quality_result_column(model, thresholds).alias("verdict")
    )
    return evaluated_df.select("doc_id", "verdict.*", content.alias("content")).drop(
        "is_content"
    )


def filter_quality_documents(
    docs_df: DataFrame,
    model: LinearChainCRF,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the input rows that :func:`evaluate_document_quality` marks as ``kept``, unchanged."""
    return docs_df.filter(_quality_result_column(model, thresholds)["kept"])
