import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillcast.llm import queries
from tillcast.llm.importance import (
    ImportanceSample,
    ResamplingSettings,
    gumbel_noise,
    hash_ngrams,
    kth_largest,
)
from tillcast.llm.texts import sample_labelled_documents
from tillcast.sources.catalog import Catalog

LABELLED_SCHEMA = "text string, good boolean"


def buckets(text: str) -> list[int]:
    return hash_ngrams(pa.array([text]), 18)[1].tolist()


def test_hashes_unigrams_and_bigrams_independently_per_text():
    texts = ["a b,  c", "", "c a", " ", "né!! né"]
    text_indices, bucket_ids = hash_ngrams(pa.array(texts), 18)
    assert [bucket_ids[text_indices == i].tolist() for i in range(5)] == [
        buckets(text) for text in texts
    ]
    assert [len(buckets(text)) for text in texts] == [7, 0, 3, 0, 5]
    assert (
        buckets("a b")[:2] == buckets("b a")[1::-1]
        and buckets("a b")[2] != buckets("b a")[2]
    )
    assert buckets("a a")[1] == buckets("b b")[1]


def test_buckets_map_one_to_one_to_reference_ngrams():
    text = "the cat, the the Cat sat!! on 12 mats, and the cat sat"
    words = re.findall(r"[^\W_]+|[^\w\s]+", text)
    tokens = [
        word if word != prev_word else "ditto"
        for prev_word, word in pairwise([None, *words])
    ]
    ngrams = [*tokens, *pairwise(tokens)]
    bucket_ids = buckets(text)
    assert (
        len(set(zip(ngrams, bucket_ids, strict=True)))
        == len(set(ngrams))
        == len(set(bucket_ids))
    )


def test_weights_and_top_k_match_brute_force(docs, frame):
    texts = [
        "good clean text",
        "clean text here",
        "$$$ buy $$$",
        "buy buy buy",
        None,
        "",
        "text " * 20_000,
    ]
    target = ["good clean text", "more clean text"]
    settings = ResamplingSettings(size=3, smoothing=0.5)
    sample = ImportanceSample(
        docs(*texts),
        frame(LABELLED_SCHEMA, *((text, True) for text in target)),
        settings,
    )
    rows = sorted(sample.verdicts().collect())

    raw_freq, target_freq = (
        np.bincount(sum((buckets(t or "") for t in group), []), None, 2**18)
        for group in (texts, target)
    )
    log_ratios = np.log(
        (target_freq + 0.5) / (raw_freq * target_freq.sum() / raw_freq.sum() + 0.5)
    )
    assert [row.log_weight for row in rows] == pytest.approx(
        [log_ratios[buckets(text or "")].sum() for text in texts]
    )
    top_ids = {row.doc_id for row in sorted(rows, key=lambda row: -row.sample_key)[:3]}
    assert (
        {row.doc_id for row in rows if row.kept}
        == {row.doc_id for row in sample.documents().collect()}
        == top_ids
    )


def test_gumbel_max_samples_in_proportion_to_weight(spark):
    trials_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "id DIV 3 AS trial", "id % 3 + 1 AS weight"
    )
    sampled_df = trials_df.groupBy("trial").agg(
        F.max_by("weight", F.log("weight") + gumbel_noise(7)).alias("weight")
    )
    frequencies = {
        weight: count / 20_000
        for weight, count in sampled_df.groupBy("weight").count().collect()
    }
    assert frequencies == pytest.approx({1: 1 / 6, 2: 2 / 6, 3: 3 / 6}, abs=0.015)


def test_kth_largest_counts_ties(spark):
    df = spark.range(3000).selectExpr("double(id DIV 3) AS value")
    assert [kth_largest(df, "value", k) for k in (0, 3, 4, 3001)] == [
        math.inf,
        999,
        998,
        -math.inf,
    ]


def test_keeps_clean_and_drops_low_quality_held_out_documents(
    spark, corpus_dir, corpus
):
    catalog = Catalog(spark, corpus_dir)
    train_labels = catalog["labels"].filter("doc_id % 3 != 0")
    labelled = sample_labelled_documents(
        catalog["documents"], train_labels, F.expr("quality = 1 AND toxic = 0"), 1000
    )
    sampled_df = ImportanceSample(catalog["documents"], labelled).documents()
    assert sampled_df.columns == catalog["documents"].columns
    sampled_ids = {row.doc_id for row in sampled_df.select("doc_id").collect()}
    held_out = [
        doc for doc in corpus.values() if doc["doc_id"] % 3 == 0 and "quality" in doc
    ]
    assert (
        np.mean(
            [
                doc["doc_id"] in sampled_ids
                for doc in held_out
                if doc["quality"] and not doc["toxic"]
            ]
        )
        >= 0.97
    )
    assert (
        np.mean(
            [doc["doc_id"] in sampled_ids for doc in held_out if not doc["quality"]]
        )
        <= 0.15
    )


def test_report_includes_all_documents(spark, corpus_dir, corpus):
    rows = queries.importance_sample(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    assert all(math.isfinite(row.sample_key) for row in rows)


def test_keeps_all_rows_without_labels_and_scores_duplicates_equally(frame, docs):
    df = frame("doc_id bigint, text string", (1, "a b"), (1, "a b"), (None, None))
    results = (
        ImportanceSample(df, frame(LABELLED_SCHEMA, ("a", None))).verdicts().collect()
    )
    assert [row.kept for row in results] == [True] * 3 and len(set(results)) == 2
    assert ImportanceSample(docs(), frame(LABELLED_SCHEMA)).documents().isEmpty()
