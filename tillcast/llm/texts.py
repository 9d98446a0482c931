"""Helpers for passing texts to Python UDFs in size-bounded slices and for sampling labelled training documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are many times larger than their input, so a task processes about this much text at a time.
SLICE_BYTES = 1 << 20
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size, since Arrow buffers are off-heap. An existing session limit takes precedence."""
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, MAX_ARROW_BATCH_BYTES)


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings, and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def slice_batches(
    batches: Iterator[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split batches into slices of about ``slice_bytes`` without splitting any individual text."""
    for texts in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        yield from (
            texts[start:stop] for start, stop in pairwise([*starts, len(texts)])
        )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, whose ``split`` and ``lower`` only handle ASCII whitespace and A-Z."""
    return texts.cast(pa.large_binary()).to_pylist()


def map_texts(
    func: Callable[[Iterator[pa.Array]], Iterator],
    result_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF that returns one value per text.

    ``func`` receives an iterator over a task's slices and yields a list or Arrow array for each.
    """
    limit_arrow_batches(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in func(slice_batches(batches, slice_bytes)):
            yield (
                values.cast(arrow_type)
                if isinstance(values, pa.Array)
                else pa.array(values, arrow_type)
            )

    return F.arrow_udf(process_batches, result_type)(text_or_empty(text))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, is_good: Column, max_labels: int
) -> DataFrame:
    """Return ``text`` and ``good`` for the documents of up to ``max_labels`` labelled ids, sampled by id hash.

    Labels with a null id or value are ignored, and an id with several labels is good only if all of them are. The
    limit keeps the labels small enough to broadcast, which avoids shuffling the corpus.
    """
    doc_labels_df = (
        labels.select("doc_id", is_good.alias("good"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"))
    )
    sampled_df = doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_df), "doc_id")
        .drop("doc_id")
    )
