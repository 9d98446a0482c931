from collections import Counter
from hashlib import sha256
from itertools import pairwise

import corpus_pipeline
from tests.llm.test_mixing import assert_proportionate_fairness
from tillcast.sources.catalog import Catalog
from tillcast.sources.workspace import materialize


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, corpus):
    dfs = [Catalog(spark, corpus_dir)["documents"]]
    for name, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], corpus_dir), name))
    assert all(df.drop("position").dtypes == dfs[0].dtypes for df in dfs[:-1])
    raw, resampled, filtered, deduped, mixed, encoded = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in dfs
    )

    assert all(
        after < before
        for before, after in pairwise([raw, resampled, filtered, deduped])
    )
    clean = {
        i
        for i, doc in corpus.items()
        if doc.get("quality") and not doc["toxic"] and doc["text"].count(" ") > 60
    }
    assert len(clean & filtered.keys()) >= 0.95 * len(clean)
    assert not any(corpus[doc_id].get("quality") == 0 for doc_id in filtered)
    assert (
        len({corpus[doc_id]["text"] for doc_id in deduped})
        == deduped.total()
        == mixed.total()
    )
    assert mixed != deduped and mixed.keys() <= deduped.keys() and encoded == mixed
    rows = dfs[-1].orderBy("position").collect()
    assert [row.position for row in rows] == list(range(len(rows)))
    sizes = Counter(corpus[doc_id]["source"] for doc_id in deduped)
    assert_proportionate_fairness(
        [list(sizes).index(row.source) for row in rows],
        [size**0.5 for size in sizes.values()],
    )
    for row in rows:
        assert row.n_tokens == len(row.ids)
        assert (
            row.decoded_sha256
            == sha256(corpus[row.doc_id]["text"].encode()).hexdigest()
        )


def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, frame, corpus_dir, corpus
):
    clean_texts = (
        doc["text"]
        for doc in corpus.values()
        if doc.get("quality") and not doc["toxic"]
    )
    dup_text, no_id_text, *_ = (
        text
        for text in clean_texts
        if text.count(" ") > 300 and len(set(text.split())) > 200
    )
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, dup_text, "a"),
        (3, dup_text, "a"),
        (None, no_id_text, None),
        (4, " ", None),
    ]
    docs = frame(
        "doc_id bigint, text string, source string, position string",
        *((*row, "clash") for row in rows),
    )
    resampled, filtered, deduped, mixed, encoded = (
        Counter(row.doc_id for row in stage(spark, docs, corpus_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    )
    assert resampled >= filtered == Counter([3, 3, None])
    assert deduped == Counter([1, 3, None])
    assert mixed == encoded == Counter(row[0] for row in rows)


def test_empty_corpus_returns_empty_result(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        Catalog(spark, corpus_dir)[name].limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
