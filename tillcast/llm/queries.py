"""Predefined queries that run each corpus operator on a directory of tables, called as ``report(spark, data_dir)``.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` for a subset of them
(``doc_id``, and ``quality`` and ``toxic`` as 0 or 1), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings``
(``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.bpe import Vocabulary, encode_and_decode
from tillcast.llm.clustering import Clustering
from tillcast.llm.crf import LinearChainCRF
from tillcast.llm.embedding_dedup import find_duplicate_groups
from tillcast.llm.example_pages import generate_example_pages
from tillcast.llm.importance import ImportanceSample
from tillcast.llm.infilling import fill_in_middle
from tillcast.llm.language import fit_language_model, identify_languages
from tillcast.llm.licenses import Signature, default_signatures, scan_licenses
from tillcast.llm.main_text import extract_main_text, fit_block_tree
from tillcast.llm.mixing import MixSettings, schedule_mixture
from tillcast.llm.packing import split_into_pieces, pack_pieces
from tillcast.llm.quality_rules import (
    TRAINING_DOCUMENTS,
    fit_line_model,
    evaluate_document_quality,
)
from tillcast.llm.sharding import assign_shards, write_shards
from tillcast.llm.simhash import find_near_duplicate_groups
from tillcast.llm.texts import sample_labelled_documents
from tillcast.llm.token_ids import tokenise_documents
from tillcast.sources.catalog import Catalog
from tillcast.sources.workspace import create_scratch_folder

# Maximum number of labelled documents used to define the importance resampling target.
TARGET_DOCUMENTS = 20_000
SHARDS = range(64)
# The k-th largest source has weight sqrt(size / k), so target weights differ even when sizes are equal.
TARGET_MIXTURE = MixSettings(rank_decay=0.5)
# Hold out a quarter of the documents to evaluate the language model.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"
# Every match of these signatures is counted and labelled, even when a more specific signature takes priority.
BASE_LICENSE_SIGNATURES = [
    Signature(
        "mit", ("license",), "under the mit license", priority=3, confidence=0.95
    ),
    Signature(
        "apache-2", ("apache",), "apache license version 2", priority=3, confidence=0.95
    ),
    Signature("cc-by-nc", ("nc",), "cc by nc", priority=2, confidence=0.7),
]


def build_target_examples(catalog: Catalog) -> DataFrame:
    """Sample labelled texts for importance resampling. The target is high-quality, non-toxic text."""
    is_clean = F.expr("quality = 1 AND toxic IS DISTINCT FROM 1")
    return sample_labelled_documents(
        catalog["documents"], catalog["labels"], is_clean, TARGET_DOCUMENTS
    )


def train_line_model(catalog: Catalog) -> LinearChainCRF:
    """Train the line classifier on documents that have a quality label."""
    is_good = F.expr("quality = 1")
    return fit_line_model(
        sample_labelled_documents(
            catalog["documents"], catalog["labels"], is_good, TRAINING_DOCUMENTS
        )
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether resampling towards clean text selects it."""
    catalog = Catalog(spark, data_dir)
    return ImportanceSample(
        catalog["documents"], build_target_examples(catalog)
    ).verdicts()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(Catalog(spark, data_dir)["documents"])


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and return each stored document's shard, slot and text size in bytes."""
    assigned_df = assign_shards(Catalog(spark, data_dir)["documents"], SHARDS)
    stored_df = write_shards(
        assigned_df, f"{create_scratch_folder(spark, 'shards')}/documents"
    )
    return stored_df.selectExpr(
        "document.doc_id",
        "shard",
        "slot",
        "coalesce(octet_length(document.text), 0L) AS n_bytes",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the ``held_out`` documents."""
    docs_df = Catalog(spark, data_dir)["documents"]
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(f"NOT ({HOLDOUT_CONDITION})"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule for a corpus-sized mixture weighted by ``TARGET_MIXTURE``."""
    schedule_df = schedule_mixture(
        Catalog(spark, data_dir)["documents"].select("doc_id", "source"), TARGET_MIXTURE
    )
    return schedule_df.select("document.doc_id", "*").drop("document")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts_df = extract_main_text(
        Catalog(spark, data_dir)["pages"], fit_block_tree(generate_example_pages(spark))
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        Catalog(spark, data_dir)["documents"], Vocabulary.load()
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the count and positions of ``BASE_LICENSE_SIGNATURES`` matches."""
    scanned_df = scan_licenses(
        Catalog(spark, data_dir)["documents"],
        [*BASE_LICENSE_SIGNATURES, *default_signatures()],
    )
    return scanned_df.selectExpr(
        "*",
        f"filter(detections, found -> found.rule < {len(BASE_LICENSE_SIGNATURES)}) AS base",
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "greatest(score, array_max(base.confidence)) AS score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content share and whether it passes the quality rules."""
    catalog = Catalog(spark, data_dir)
    return evaluate_document_quality(
        catalog["documents"], train_line_model(catalog)
    ).drop("content")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group and whether it is the group's representative."""
    return find_duplicate_groups(Catalog(spark, data_dir)["embeddings"])


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its placement in a 2,048-token sequence."""
    docs_df = Catalog(spark, data_dir)["documents"]
    pieces_df = split_into_pieces(tokenise_documents(docs_df)).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(pieces_df, docs_df.count())


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling split points and format, with digests of the output and the restored text."""
    return fill_in_middle(Catalog(spark, data_dir)["documents"]).drop("output")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid vector's cluster and distance, with the cluster's inertia and a digest of its centroid."""
    model = Clustering.fit(Catalog(spark, data_dir)["embeddings"])
    clusters_df = model.clusters().withColumn(
        "centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)
    )
    # Safe to broadcast: there is only one row per centroid.
    assignments_df = model.assign().join(F.broadcast(clusters_df), "cluster")
    return assignments_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
