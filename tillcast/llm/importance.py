"""Select high-quality documents with importance resampling (Xie et al., 2023).

Two bag-of-hashed-n-grams models are fitted, one on the target text and one on the full raw corpus. A document's
importance weight is the ratio of its likelihoods under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import (
    to_utf8_bytes,
    limit_arrow_batches,
    map_texts,
    slice_batches,
    text_or_empty,
)
from tillcast.operators.ranking import with_running_total
from tillcast.sources.workspace import materialize

SPACE, WORD, SYMBOL = range(3)
BYTE_CLASSES = np.uint8(
    [
        (
            SPACE
            if bytes([byte]).isspace()
            else WORD if byte > 127 or chr(byte).isalnum() else SYMBOL
        )
        for byte in range(256)
    ]
)
# Tabulation hashing: one fixed random value per (offset in token, byte value) pair.
BYTE_HASHES = np.random.RandomState(0).randint(0, 2**32, 16 * 256, dtype=np.uint32)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
REPEAT_TOKEN_HASH = 1
# Histogram resolution for labelled documents, in bins per unit of asinh(log weight).
BINS_PER_UNIT = 8


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for importance resampling.

    ``smoothing`` is the pseudocount added to each of the ``2 ** bucket_bits`` buckets in both models. ``size`` is the
    number of documents to sample. If unset, it is the number of documents classified as similar to the target, with a
    false negative costing ``loss_cost`` times as much as a false positive.
    """

    size: int | None = None
    bucket_bits: int = 18
    smoothing: float = 10.0
    loss_cost: float = 10.0
    seed: int = 42


def hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    A token is a case-sensitive run of either alphanumeric characters or symbols. A token equal to the previous one is
    hashed as ``REPEAT_TOKEN_HASH``, so repetition becomes one frequent feature instead of many rare ones.
    """
    encoded = to_utf8_bytes(texts)
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    byte_classes = BYTE_CLASSES.take(data)
    run_starts = np.flatnonzero(np.r_[True, byte_classes[1:] != byte_classes[:-1]])
    offsets = np.arange(len(data), dtype=np.int32) - np.repeat(
        np.int32(run_starts), np.diff(run_starts, append=len(data))
    )
    is_token = byte_classes[run_starts] != SPACE
    token_hashes = np.add.reduceat(
        BYTE_HASHES.take((offsets & 15) << 8 | data), run_starts, dtype=np.uint32
    )[is_token]
    text_ends = np.searchsorted(
        run_starts[is_token], np.cumsum([len(text) + 1 for text in encoded])
    )
    text_indices = np.repeat(np.arange(len(encoded)), np.diff(text_ends, prepend=0))

    is_same_text = text_indices[1:] == text_indices[:-1]
    token_hashes[1:][
        is_same_text & (token_hashes[1:] == token_hashes[:-1])
    ] = REPEAT_TOKEN_HASH
    unigrams = token_hashes * HASH_MULTIPLIER
    bigrams = ((unigrams[:-1] + token_hashes[1:]) * HASH_MULTIPLIER)[is_same_text]
    buckets = np.concatenate([unigrams, bigrams]) >> np.uint64(64 - bucket_bits)
    return np.concatenate([text_indices, text_indices[1:][is_same_text]]), buckets.view(
        np.int64
    )


def count_ngrams(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for texts in slice_batches(batch.column(0) for batch in batches):
            counts += np.bincount(
                hash_ngrams(texts, bucket_bits)[1], minlength=len(counts)
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    limit_arrow_batches(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket bigint, seen bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("seen").alias("seen")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["seen"].to_numpy(), 1 << bucket_bits
    )


def fit_log_weight(
    raw_docs: DataFrame, target_docs: DataFrame, settings: ResamplingSettings
) -> Column:
    """Fit both models and return a column for log p_target(text) - log p_raw(text), or 0 if the text or target is empty."""
    target_counts, raw_counts = (
        count_ngrams(docs, settings.bucket_bits) for docs in (target_docs, raw_docs)
    )
    # Scale raw counts to the target total so smoothing mixes the same share of the uniform distribution into both models.
    scaled_raw_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    ratios = (target_counts + settings.smoothing) / (
        scaled_raw_counts + settings.smoothing
    )
    log_ratios = raw_docs.sparkSession.sparkContext.broadcast(np.log(ratios))
    bucket_bits = settings.bucket_bits

    def compute_log_weights(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        for texts in batches:
            text_indices, buckets = hash_ngrams(texts, bucket_bits)
            yield np.bincount(text_indices, log_ratios.value[buckets], len(texts))

    return map_texts(compute_log_weights, "double", "text")


def _find_log_weight_threshold(
    labelled_docs: DataFrame, log_weight: Column, loss_cost: float
) -> float:
    """Return the lowest log-weight threshold that minimizes the misclassification cost on the labelled documents."""
    bins = labelled_docs.select(
        F.floor(F.asinh(log_weight) * BINS_PER_UNIT).alias("bin"), "good"
    ).groupBy("bin")
    gains = sorted(bins.agg(F.expr(f"sum(IF(good, {-loss_cost}D, 1D))")).collect())
    bins_below = int(np.argmax(np.cumsum([0, *(gain for _, gain in gains)])))
    return (
        math.sinh((gains[bins_below - 1].bin + 1) / BINS_PER_UNIT)
        if bins_below
        else -math.inf
    )


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise derived from ``doc_id`` and the seed, so it is deterministic across task retries."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, value_col: str, k: int) -> float:
    """Return the exact k-th largest value using distributed ranking: ``inf`` if k <= 0, ``-inf`` with fewer than k rows."""
    if k <= 0:
        return math.inf
    ranked = with_running_total(
        df.groupBy((-F.col(value_col)).alias("falling")).count(), [], "falling", "count"
    )
    negated_value = (
        ranked.filter(F.col("running") >= k).agg(F.min("falling")).first()[0]
    )
    return -math.inf if negated_value is None else -negated_value


class ImportanceSample:
    """A sample of ``docs`` weighted towards the ``labelled_docs`` rows (``text``, ``good``) where ``good`` is true.

    The raw model, sample size and top k are computed over all documents without shuffling any text. Null text is
    treated as empty and has log weight 0. Duplicate rows get the same sample key, and all rows tied with the k-th are
    kept. Rows with a null id share the same noise value. If there is no target text, all weights are equal and every
    row is kept unless a size is set.
    """

    def __init__(
        self,
        docs: DataFrame,
        labelled_docs: DataFrame,
        settings: ResamplingSettings = ResamplingSettings(),
    ):
        labelled_docs = materialize(
            labelled_docs.select("text", "good").filter("good IS NOT NULL"), "labelled"
        )
        log_weight = fit_log_weight(docs, labelled_docs.filter("good"), settings)
        noise = gumbel_noise(settings.seed)
        weights = docs.select("doc_id", log_weight.alias("log_weight"))
        self._docs, self._key = docs, log_weight + noise
        self._keys = materialize(
            weights.withColumn("sample_key", F.col("log_weight") + noise), "sample-keys"
        )
        self.size = settings.size
        if self.size is None:
            threshold = _find_log_weight_threshold(
                labelled_docs, log_weight, settings.loss_cost
            )
            self.size = self._keys.filter(F.col("log_weight") >= threshold).count()
        self._last_key = kth_largest(self._keys, "sample_key", self.size)

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, the noisy ``sample_key`` and a ``kept`` flag for each input row."""
        return self._keys.withColumn("kept", F.col("sample_key") >= self._last_key)

    def documents(self) -> DataFrame:
        """Return the sampled rows. Recomputing weights on read is cheaper than a shuffle join with :meth:`verdicts`."""
        return self._docs.filter(self._key >= self._last_key)
