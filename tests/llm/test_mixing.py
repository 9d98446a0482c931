from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.llm import queries
from tillcast.llm.mixing import (
    WEIGHT_UNITS,
    MixSettings,
    mix_sources,
    schedule_mixture,
    compute_source_shares,
)
from tillcast.llm.pfair import earliest_deadline_first, pfair_timetable


def brute_force_order(weights: list[Fraction], num_slots: int) -> list[int]:
    counts, order = [0] * len(weights), []
    for slot in range(num_slots):
        released = [
            source
            for source, weight in enumerate(weights)
            if floor(counts[source] / weight) <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: ceil((counts[source] + 1) / weights[source]),
            )
        )
        counts[order[-1]] += 1
    return order


def assert_proportionate_fairness(order: list[int], shares: list) -> None:
    counts = Counter()
    total_shares = sum(map(Fraction, shares))
    for num_slots, source in enumerate(order, 1):
        counts[source] += 1
        assert all(
            abs(counts[i] - num_slots * Fraction(share) / total_shares) < 1
            for i, share in enumerate(shares)
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_every_prefix_is_within_one_block_of_target_shares(shares):
    num_slots = sum(shares)
    blocks = [
        dict(
            source_no=source,
            release=block * num_slots // share,
            deadline=ceil((block + 1) * num_slots / share),
            span=0,
        )
        for source, share in enumerate(shares)
        for block in range(share)
    ]
    schedule = earliest_deadline_first(
        pa.Table.from_pylist(blocks), pa.table({"slot": range(num_slots)})
    )
    assert_proportionate_fairness(schedule["source_no"].to_pylist(), shares)


@pytest.mark.parametrize(
    ("shares", "slots", "span_slots"),
    [
        ([7919, 3001, 997, 89, 13, 5], 1500, 100),
        ([3, 500, 41, 41, 7, 230, 1, 97], 250, 37),
        ([5], 20, 10),
    ],
)
def test_schedule_split_into_spans_matches_single_pass(
    spark, shares, slots, span_slots
):
    rows = pfair_timetable(spark, shares, slots, span_slots).orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(slots))
    assert [row.source_no for row in rows] == brute_force_order(
        [Fraction(n, sum(shares)) for n in shares], slots
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_large_mixture_respects_irrational_and_tiny_weights(spark):
    weights = {"0": 2**0.5, "1": 0.3183098861, "2": 3e-5}
    docs_df = spark.range(60_000).selectExpr("id AS doc_id", "string(id % 3) AS source")
    mixture = mix_sources(docs_df, MixSettings(weights)).toArrow()
    order = list(map(int, mixture["source"].to_pylist()))
    assert len(order) == 60_000 and 2 in order
    assert_proportionate_fairness(order, list(weights.values()))


def test_mixture_schedule_matches_brute_force(spark):
    source_expr = "CASE WHEN id < 700 THEN 'hot' WHEN id < 730 THEN 'small' WHEN id >= 1000 THEN 'unwanted' END AS source"
    docs_df = spark.range(1100).selectExpr("id AS doc_id", source_expr)
    mix_settings = MixSettings(
        {None: 2, "hot": 7, "small": 3, "absent": 5}, block_docs=3
    )
    rows = schedule_mixture(docs_df, mix_settings).orderBy("position").collect()

    order = brute_force_order([Fraction(2, 12), Fraction(7, 12), Fraction(3, 12)], 334)
    assert [row.source for row in rows] == [
        [None, "hot", "small"][source_no] for source_no in order for _ in range(3)
    ]
    assert [row.position for row in rows] == list(range(1002))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    doc_counts = Counter(row.document.doc_id for row in rows)
    assert {doc_counts[doc_id] for doc_id in range(700)} == {0, 1}
    assert {doc_counts[doc_id] for doc_id in range(700, 730)} == {8, 9}
    assert (
        schedule_mixture(docs_df.repartition(7), mix_settings)
        .orderBy("position")
        .collect()
        == rows
    )


def test_default_weights_upsample_small_sources_up_to_cap():
    assert compute_source_shares({"a": 900, "b": 100}, MixSettings()) == {
        "a": 0.75 * WEIGHT_UNITS,
        "b": 0.25 * WEIGHT_UNITS,
    }
    assert (
        round(
            compute_source_shares({"a": 9999, "b": 1}, MixSettings())["b"]
            / WEIGHT_UNITS
            * 10_000
        )
        == 4
    )


def test_preserves_duplicates_nulls_and_extra_columns(frame):
    schema = "doc_id bigint, text string, source string, position int, document string"
    rows = [
        (1, "a", "x", 5, "d"),
        (1, "a", "x", 5, "d"),
        (None, None, None, None, None),
        (None, "", None, 0, ""),
    ]
    assert Counter(map(tuple, mix_sources(frame(schema, *rows)).collect())) == Counter(
        rows
    )
    assert mix_sources(frame(schema)).isEmpty()
    with pytest.raises(ValueError, match="sources"):
        mix_sources(frame(schema, *rows), MixSettings(max_sources=1))


def test_report_source_counts_match_weights(spark, corpus_dir, corpus):
    rows = queries.source_mixture(spark, corpus_dir).collect()
    assert sorted(row.position for row in rows) == list(range(len(corpus)))
    assert all(corpus[row.doc_id]["source"] == row.source for row in rows)
    source_counts = Counter((row.source, row.weight) for row in rows)
    assert all(
        abs(count - weight * len(rows)) < 1
        for (_, weight), count in source_counts.items()
    )
    weights = {source: weight for source, weight in source_counts}
    assert max(weights.values()) > 3 * sorted(weights.values())[2]
    order = [
        list(weights).index(row.source)
        for row in sorted(rows, key=lambda row: row.position)
    ]
    assert_proportionate_fairness(order, list(weights.values()))
