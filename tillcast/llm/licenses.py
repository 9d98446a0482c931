"""Detect license notices with ordered signature rules, using only Spark SQL.

Text is tokenized into words: runs of digits, lowercased ASCII letters and non-ASCII characters. A keyword prefilter
selects the candidate rules, so most texts are never tested against a rule's regex. Each match is an interval of word
positions. A match is suppressed if it overlaps a higher-priority match or is contained in a match of the same
priority. For identical intervals, the earlier rule takes precedence.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Composite key that identifies the source row, even when the input contains duplicates.
ROW_KEY_COLUMNS = ["row_hash", "row_no"]


@dataclass(frozen=True)
class Signature:
    """A regex ``pattern`` over space-joined words, applied only to texts that contain one of the ``keywords``.

    A signature without a ``label`` adds no label to the result, but can still suppress other matches.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def parse_signatures(text: str) -> list[Signature]:
    """Parse signatures in the ``data/license_signatures.txt`` format, preserving their order."""
    macros, tier, signatures = {}, (1, 1.0), []
    for line in text.splitlines():
        match line.split(maxsplit=2):
            case [] | ["#", *_]:
                pass
            case ["priority", priority, confidence]:
                tier = int(priority), float(confidence.removeprefix("confidence"))
            case [name, keywords, pattern]:
                pattern = re.sub(
                    r"\{([A-Z]+)}", lambda macro: macros[macro[1]], pattern
                )
                if keywords == "=":
                    macros[name] = f"(?:{pattern})"
                else:
                    label = None if name == "-" else name
                    signatures.append(
                        Signature(label, tuple(keywords.split(",")), pattern, *tier)
                    )
            case _:
                raise ValueError(f"not a signature: {line}")
    return signatures


def default_signatures() -> list[Signature]:
    """Load the built-in signatures for software, content, data and model licenses."""
    return parse_signatures(
        files(__package__)
        .joinpath("data/license_signatures.txt")
        .read_text(encoding="utf-8")
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a literal of a nested type from JSON. The optimizer constant-folds it, so it is parsed only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _find_matches(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return one row per match with its ``rule`` index and word interval. A text with no matches gets one row with nulls."""
    rules_by_keyword = defaultdict(list)
    for rule_index, signature in enumerate(signatures):
        for keyword in signature.keywords:
            rules_by_keyword[keyword].append(rule_index)
    keyword_map = _nested_literal(rules_by_keyword, "map<string, array<int>>")
    # Every word is preceded by a space and a match includes its leading space, so its space count equals its word count.
    patterns = _nested_literal(
        [f" (?:{signature.pattern})(?= )" for signature in signatures], "array<string>"
    )

    def count_segment_words(rule: Column) -> Column:
        """Return the rule index and the word counts of the alternating non-matching and matching segments."""
        segments = F.split(F.regexp_replace("line", patterns[rule], ",$0,"), ",")
        word_counts = F.transform(
            segments,
            lambda segment: F.octet_length(segment)
            - F.octet_length(F.replace(segment, F.lit(" "))),
        )
        return F.struct(rule.alias("rule"), word_counts.alias("sizes"))

    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )
    matched_keywords = F.array_intersect("words", F.map_keys(keyword_map))
    candidate_rules = F.array_distinct(
        F.flatten(F.transform(matched_keywords, lambda keyword: keyword_map[keyword]))
    )
    joined_words = F.when(
        F.size("tried") > 0, F.concat_ws(" ", F.lit(""), "words", F.lit(""))
    )
    matched_rules = F.filter(
        "tried", lambda rule: F.regexp_like("line", patterns[rule])
    )
    id_cols = ["doc_id", *ROW_KEY_COLUMNS]
    segments = (
        docs.select(
            "doc_id",
            F.xxhash64("doc_id", "text").alias("row_hash"),
            F.monotonically_increasing_id().alias("row_no"),
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("tried", candidate_rules)
        .select(
            *id_cols,
            F.size("words").cast("long").alias("n_words"),
            "tried",
            joined_words.alias("line"),
        )
        .select(
            *id_cols,
            "n_words",
            F.inline_outer(F.transform(matched_rules, count_segment_words)),
        )
        .select(
            *id_cols,
            "n_words",
            "rule",
            F.posexplode_outer("sizes").alias("piece", "size"),
        )
        # Partition by the content hash only, so a retried task sends each row to the same partition.
        .repartition("row_hash")
    )
    cumulative_words = F.sum("size").over(
        Window.partitionBy(*ROW_KEY_COLUMNS, "rule").orderBy("piece")
    )
    spans = segments.withColumns(
        {
            "first_word": cumulative_words - F.col("size"),
            "last_word": cumulative_words - 1,
        }
    )
    return spans.filter("piece IS NULL OR piece % 2 = 1").drop("piece", "size")


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag suppressed matches, using running min/max windows in both directions to avoid pairwise comparisons."""
    first_word = F.col("first_word")
    last_word = F.col("last_word")
    priority = F.col("priority")
    preceding = Window.partitionBy(*ROW_KEY_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    asc_window = preceding.orderBy(first_word, last_word.desc(), "rule")
    desc_window = preceding.orderBy(first_word.desc(), last_word, F.desc("rule"))

    def is_suppressed_at(level: int) -> Column:
        is_contained = (
            F.max(F.when(priority == level, last_word)).over(asc_window) >= last_word
        )
        overlaps_higher_left = (
            F.max(F.when(priority > level, last_word)).over(asc_window) >= first_word
        )
        overlaps_higher_right = (
            F.min(F.when(priority > level, first_word)).over(desc_window) <= last_word
        )
        return (priority == level) & (
            is_contained | overlaps_higher_left | overlaps_higher_right
        )

    return F.coalesce(
        reduce(or_, map(is_suppressed_at, sorted(priorities)), F.lit(False)),
        F.lit(False),
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, all ``detections``, and the ``labels`` and ``score`` of unsuppressed ones.

    Each detection has a zero-based ``first_word`` and ``last_word``, a ``rule`` index, a ``label``, a ``confidence``
    and a ``suppressed`` flag. ``labels`` is deduplicated and sorted. ``score`` is the highest confidence among the
    detections that contribute a label, or 0 if there are none.

    Null text is treated as empty, and duplicate rows are preserved. Texts are read once, without truncation. Only the
    intervals are shuffled, not the text, and no group is larger than the matches of a single text.
    """
    signatures = default_signatures() if signatures is None else signatures
    rule_metadata = _nested_literal(
        [
            dict(label=rule.label, priority=rule.priority, confidence=rule.confidence)
            for rule in signatures
        ],
        "array<struct<label: string, priority: int, confidence: double>>",
    )
    matches = (
        _find_matches(docs, signatures)
        .withColumn("facts", rule_metadata[F.col("rule")])
        .select("*", "facts.*")
        .drop("facts")
    )
    flagged_matches = matches.withColumn(
        "suppressed", _is_suppressed({rule.priority for rule in signatures})
    )
    detection = F.struct(
        "first_word", "last_word", "rule", "label", "confidence", "suppressed"
    )
    detections = F.sort_array(
        F.collect_list(F.when(F.isnotnull("rule"), detection))
    ).alias("detections")
    unsuppressed_sql = (
        "filter(detections, found -> NOT found.suppressed AND found.label IS NOT NULL)"
    )
    return (
        flagged_matches.groupBy(*ROW_KEY_COLUMNS, "doc_id", "n_words")
        .agg(detections)
        .selectExpr(
            "doc_id",
            "n_words",
            "detections",
            f"sort_array(array_distinct({unsuppressed_sql}.label)) AS labels",
            f"coalesce(array_max({unsuppressed_sql}.confidence), 0D) AS score",
        )
    )
