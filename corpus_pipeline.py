"""Build a tokenised training mixture from raw documents: ``spark-submit corpus_pipeline.py <tables> <output>``.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` holds the
labelled documents used to train the filters. All stages except the last preserve the columns of ``docs``, regardless
of their names, and mixing adds a ``position`` column that defines the read order. Every stage handles texts of any
length without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.bpe import Vocabulary, encode_and_decode
from tillcast.llm.importance import ImportanceSample
from tillcast.llm.mixing import with_positions
from tillcast.llm.quality_rules import filter_quality_documents
from tillcast.llm.queries import train_line_model, build_target_examples
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.session import build_session
from tillcast.sources.catalog import Catalog
from tillcast.sources.workspace import materialize, write_table


def resample_by_importance(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Select documents by importance resampling, using the clean labelled documents as the target distribution.

    Null and empty texts get a neutral weight. Duplicate rows are either all selected or all dropped.
    """
    return ImportanceSample(
        docs, build_target_examples(Catalog(spark, sf_dir))
    ).documents()


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate.

    Null and empty texts count as short. Only the text is checked, so duplicate rows and nulls in other columns get
    no special treatment.
    """
    return filter_quality_documents(docs, train_line_model(Catalog(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Null and empty texts form a single group, and duplicate rows are reduced to one. Rows with a null id are never
    grouped.
    """
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighting each by the square root of its size.

    Large sources are downsampled and small ones are upsampled. A null source is treated as a separate source.
    Duplicate rows and rows with a null id or text each count as a document.
    """
    return with_positions(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``position``, ``source``, token ids and a SHA-256 digest of the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are encoded individually.
    """
    passthrough_cols = [
        name for name in ("position", "doc_id", "source") if name in docs.columns
    ]
    return encode_and_decode(docs, Vocabulary.load(), passthrough_cols).selectExpr(
        *passthrough_cols,
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", resample_by_importance),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_by_source),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = Catalog(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    tables_dir, output_dir = sys.argv[1:]
    write_table(run(build_session(), tables_dir), output_dir)
