"""Word-based language identification with backoff to shorter character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is scored
by the mean log frequency of its longest character n-grams found in the model. The predicted language is the one with
the highest total score for the text.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import map_texts, text_or_empty
from tillcast.sources.workspace import materialize

UNDETERMINED = "und"
WHOLE_WORD = 0
MAX_NGRAM = 4
# Approximate cap on the number of training documents per language.
MAX_DOCUMENTS_PER_LANGUAGE = 5_000
# A feature missing from a language is scored as this many times rarer than the lowest frequency possible in any language.
ABSENCE_PENALTY = 10
MAX_MODEL_ROWS = 3_000_000


def _normalise_text() -> Column:
    """Lowercase the text and replace all but letters and combining marks with spaces. Letterless text becomes empty."""
    normalised = F.regexp_replace(F.lower(text_or_empty()), r"[^ a-z\p{L}\p{M}]+", " ")
    return F.when(F.col("text").rlike(r"\p{L}"), normalised).otherwise("")


def _count_ngrams(word_counts: DataFrame, max_ngram: int) -> DataFrame:
    """Count character n-grams, including word boundaries. Each distinct word is split once; prefixes give shorter n-grams."""
    windows_sql = f"explode(regexp_extract_all(concat(' ', feature, ' '), '(?=(.{{1,{max_ngram}}})).')) AS longest"
    window_counts = (
        word_counts.selectExpr("lang", windows_sql, "seen")
        .groupBy("lang", "longest")
        .agg(F.sum("seen").alias("seen"))
    )
    prefixes = window_counts.selectExpr(
        "*", "explode(sequence(1, length(longest))) AS length"
    )
    ngrams = prefixes.groupBy(
        "lang", "length", F.expr("left(longest, length) AS feature")
    )
    return ngrams.agg(F.sum("seen").alias("seen")).filter("feature != ' '")


def fit_language_model(
    labelled_docs: DataFrame,
    max_ngram: int = MAX_NGRAM,
    language_documents: int = MAX_DOCUMENTS_PER_LANGUAGE,
) -> DataFrame:
    """Fit a model on ``text`` and ``lang``, returning ``lang``, ``length`` (0 for words), ``feature`` and ``evidence``.

    Languages with more than ``language_documents`` rows are downsampled to about that many by text hash. Sampled texts
    are not truncated, and rare words and n-grams are not pruned. ``evidence`` is a feature's log frequency minus that
    of an absent feature. Duplicate rows are each counted, and rows with a null language are ignored.
    """
    doc_counts = materialize(
        labelled_docs.groupBy("lang").agg(F.count("*").alias("documents")),
        "language-sizes",
    )
    word_counts = (
        labelled_docs.select("lang", "text")
        .join(doc_counts, "lang")
        .filter(f"pmod(xxhash64(text), documents) < {language_documents}")
        .select("lang", F.explode(F.split(_normalise_text(), " ")).alias("feature"))
        .filter("feature != ''")
        .groupBy("lang", "feature")
        .agg(F.count("*").alias("seen"))
    )
    word_counts = materialize(word_counts, "word-counts")
    ngram_counts = materialize(_count_ngrams(word_counts, max_ngram), "ngram-counts")
    feature_counts = ngram_counts.unionByName(
        word_counts.withColumn("length", F.lit(WHOLE_WORD))
    )
    totals = feature_counts.groupBy("lang", "length").agg(F.sum("seen").alias("total"))
    totals = materialize(
        totals.selectExpr("*", "max(total) OVER (PARTITION BY length) AS largest"),
        "language-totals",
    )
    evidence_sql = f"ln(seen / total * {ABSENCE_PENALTY} * largest) AS evidence"
    model = feature_counts.join(totals, ["lang", "length"]).selectExpr(
        "lang", "length", "feature", evidence_sql
    )
    return materialize(model, "language-model")


def _build_model_lookup(model: DataFrame, max_rows: int) -> dict:
    """Collect the model into a sparse (CSR) feature-by-language evidence matrix, with one vocabulary per n-gram length."""
    if model.count() > max_rows:
        raise ValueError(
            f"the model has over {max_rows} rows: fit it with fewer language_documents"
        )
    table = model.toArrow().sort_by([("length", "ascending"), ("feature", "ascending")])
    languages = pc.unique(table["lang"]).sort()
    vocab_by_length: list[dict[str, int]] = [
        {} for _ in range((pc.max(table["length"]).as_py() or 0) + 1)
    ]
    row_offsets = []
    for row_index, (length, feature) in enumerate(
        zip(table["length"].to_pylist(), table["feature"].to_pylist())
    ):
        if feature not in vocab_by_length[length]:
            vocab_by_length[length][feature] = len(row_offsets)
            row_offsets.append(row_index)
    return {
        "languages": languages.to_pylist(),
        "numbers": vocab_by_length,
        "starts": np.array([*row_offsets, len(table)]),
        "language": pc.index_in(table["lang"], languages).to_numpy(),
        "evidence": table["evidence"].to_numpy(),
    }


def _get_backoff_features(
    word: str, vocab_by_length: list[dict[str, int]]
) -> list[int]:
    """Return the word's feature id if it is in the vocabulary, otherwise the ids of its longest known n-grams."""
    if word in vocab_by_length[WHOLE_WORD]:
        return [vocab_by_length[WHOLE_WORD][word]]
    padded = f" {word} "
    for length in range(len(vocab_by_length) - 1, 0, -1):
        vocab = vocab_by_length[length]
        feature_ids = [
            vocab[ngram]
            for i in range(len(padded) - length + 1)
            if (ngram := padded[i : i + length]) in vocab
        ]
        if feature_ids:
            return feature_ids
    return []


def _compute_word_evidence(words: list[str], lookup: dict) -> np.ndarray:
    """Return a language-by-word matrix with the mean evidence of each word's features."""
    word_features = [_get_backoff_features(word, lookup["numbers"]) for word in words]
    feature_counts = np.fromiter(map(len, word_features), np.int64)
    feature_ids = np.fromiter(chain.from_iterable(word_features), np.int64)
    end_offsets = lookup["starts"][feature_ids + 1]
    row_counts = end_offsets - lookup["starts"][feature_ids]
    row_indices = np.repeat(
        end_offsets - np.cumsum(row_counts), row_counts
    ) + np.arange(row_counts.sum())
    word_indices = np.repeat(
        np.repeat(np.arange(len(words)), feature_counts), row_counts
    )
    evidence = np.zeros((len(lookup["languages"]), len(words)))
    np.add.at(
        evidence.reshape(-1),
        lookup["language"][row_indices] * len(words) + word_indices,
        lookup["evidence"][row_indices],
    )
    return evidence / np.maximum(feature_counts, 1)


def identify_languages(
    docs: DataFrame, model: DataFrame, max_model_rows: int = MAX_MODEL_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the posterior probability under uniform priors) for each row.

    The model is checked against ``max_model_rows`` and broadcast, so no shuffle is needed. Null or letterless text, or
    any text if the model is empty, gets ``und`` with score 0. Ties, such as for an unknown script, resolve to the first
    language alphabetically. Texts are not truncated, duplicate rows are preserved, other columns are ignored, and empty
    input produces no rows.
    """
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _build_model_lookup(model, max_model_rows)
    )

    def predict_batch(texts: pa.Array) -> list[tuple[str, float]]:
        languages = broadcast_lookup.value["languages"]
        if not languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        tokenized = pc.ascii_split_whitespace(texts)
        words = tokenized.flatten().dictionary_encode()
        text_indices = pc.list_parent_indices(tokenized).to_numpy()
        evidence = _compute_word_evidence(
            words.dictionary.to_pylist(), broadcast_lookup.value
        )
        logits = np.stack(
            [
                np.bincount(text_indices, row[words.indices.to_numpy()], len(texts))
                for row in evidence
            ]
        )
        scores = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        results = zip(
            pc.binary_length(texts).to_pylist(), logits.argmax(axis=0), scores
        )
        return [
            (languages[lang_index], score) if length else (UNDETERMINED, 0.0)
            for length, lang_index, score in results
        ]

    prediction = map_texts(
        lambda batches: map(predict_batch, batches),
        "lang_pred string, score double",
        _normalise_text(),
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
