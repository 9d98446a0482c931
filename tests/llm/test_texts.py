import pyarrow as pa
from pyspark.sql import functions as F

from tests.spark_tools import override_conf
from tillcast.llm.texts import (
    MAX_ARROW_BATCH_BYTES,
    ARROW_BATCH_CONFIG_KEY,
    sample_labelled_documents,
    limit_arrow_batches,
    slice_batches,
)


def test_slice_batches_preserves_texts_and_order():
    texts = ["", "a" * 25, "b" * 3, "c" * 4, "", "d" * 9]
    slices = [
        batch.to_pylist()
        for batch in slice_batches(
            iter([pa.array(texts), pa.array([], pa.string())]), 10
        )
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(batch[1:])) < 10 for batch in slices)


def test_arrow_batch_size_is_limited_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    limit_arrow_batches(spark)
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes = [
        row.size
        for row in texts_df.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert sum(sizes) >= 20_000_000 and max(sizes) < 1.1 * MAX_ARROW_BATCH_BYTES


def test_custom_session_batch_limit_is_not_overridden(spark):
    limit_arrow_batches(spark)
    with override_conf(spark, {ARROW_BATCH_CONFIG_KEY: "1000"}):
        limit_arrow_batches(spark)
        assert spark.conf.get(ARROW_BATCH_CONFIG_KEY) == "1000"


def test_labelled_sample_respects_limit_and_treats_conflicts_as_negative(docs, frame):
    labels_df = frame(
        "doc_id bigint, quality int",
        (0, 1),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 1),
    )
    docs_df = docs("a", "b", "c", None)
    is_positive = F.expr("quality = 1")
    assert dict(
        sample_labelled_documents(docs_df, labels_df, is_positive, 10).collect()
    ) == {"a": True, "b": False, "": True}
    assert sample_labelled_documents(docs_df, labels_df, is_positive, 2).count() == 2
