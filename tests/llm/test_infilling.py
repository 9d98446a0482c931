import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.spark_tools import plan_of
from tillcast.llm.infilling import (
    InfillSettings,
    apply_fim_layout,
    fill_in_middle,
    restore,
    invert_fim_layout,
)
from tillcast.llm.piece_table import PieceTable
from tillcast.llm.queries import infill_digests

SENTINELS = InfillSettings().marks


@given(st.binary(max_size=30), st.data())
def test_piece_table_matches_slicing_without_copying_buffer(buffer, data):
    split_points = data.draw(st.lists(st.integers(0, len(buffer)), max_size=5))
    order = data.draw(st.permutations(range(len(split_points) + 1)))
    offsets = [0, *sorted(split_points), len(buffer)]
    expected = b"".join(buffer[offsets[i] : offsets[i + 1]] for i in order)
    table = PieceTable.over(buffer).cut(*split_points).permuted(order)
    assert (table.render(), table.sha256()) == (
        expected,
        hashlib.sha256(expected).hexdigest(),
    )
    assert all(piece.buffer is buffer for piece in table.pieces)
    assert table.unpermuted(order).render() == buffer


@given(
    st.lists(st.text("<>PSMé🙂", max_size=4), min_size=3, max_size=3),
    st.sampled_from(["psm", "spm"]),
)
def test_round_trip_preserves_partial_sentinels_at_split_points(parts, layout):
    prefix, middle, suffix = (part.encode() for part in parts)
    if not any(sentinel in prefix + middle + suffix for sentinel in SENTINELS):
        output = apply_fim_layout(
            prefix + middle + suffix,
            layout,
            [len(prefix), len(prefix + middle)],
            SENTINELS,
        ).render()
        context = [b"<P>" + prefix, b"<S>" + suffix]
        assert (
            output
            == b"".join(context if layout == "psm" else context[::-1]) + b"<M>" + middle
        )
        assert (
            invert_fim_layout(output, layout, SENTINELS).render()
            == prefix + middle + suffix
        )


def test_digests_match_sql_definition_without_shuffle(spark, corpus_dir, corpus_sql):
    digests_df = infill_digests(spark, corpus_dir)
    assert_same_rows(digests_df, corpus_sql("infill_digests"))
    assert "Exchange" not in plan_of(digests_df)


def test_edge_case_rows_pass_through_or_round_trip(frame):
    long_text = "é🙂\x00 " * 500_000
    plain_rows = [(1, None), (2, ""), (3, "has <M> in it"), (None, "no id")]
    fim_rows = [
        (4, long_text),
        (5, "x"),
        (6, "twice"),
        (6, "twice"),
        (-(2**63), "lowest id"),
    ]
    df = frame(
        "doc_id bigint, text string, form int, n string",
        *((*row, 0, "clash") for row in plain_rows + fim_rows),
    )
    results = (
        fill_in_middle(df, InfillSettings(percent=100))
        .withColumn("back", restore("output", "form"))
        .collect()
    )
    assert [row.back for row in results] == [
        text or "" for _, text in plain_rows + fim_rows
    ]
    assert [(row.form, row.prefix_chars, row.middle_chars) for row in results[:4]] == [
        ("plain", None, None)
    ] * 4
    assert (
        all(len(row.output) == row.n + 9 for row in results[4:])
        and results[6] == results[7]
    )
    assert all(
        row.output_sha256 == hashlib.sha256(row.output.encode()).hexdigest()
        for row in results
    )
    assert fill_in_middle(df.limit(0)).collect() == []


def test_applies_custom_sentinels_and_rates(docs):
    settings = InfillSettings(100, 100, ("«pre»", "«mid»", "«suf»"), seed=7)
    fim_df = fill_in_middle(docs("a <P> is now text"), settings)
    row = fim_df.withColumn("back", restore("output", "form", settings)).first()
    assert row.output.startswith("«suf»") and row.back == "a <P> is now text"
    with pytest.raises(ValueError, match="overlap"):
        InfillSettings(sentinels=("|p|", "<M>", "<S>"))


def test_restore_returns_null_for_mismatched_layout(frame):
    df = frame(
        "output string, form string",
        ("<S>a<P>b<M>c", "psm"),
        ("<P>a<S>b", "psm"),
        ("a", None),
        (None, "spm"),
    )
    assert [row[0] for row in df.select(restore("output", "form")).collect()] == [
        None
    ] * 4
