import math
import os
import struct
import zlib
from itertools import accumulate, groupby
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.conftest import EDGE_CASE_TEXTS
from tillcast.llm.packing import (
    OpenBins,
    PackSettings,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tillcast.llm.queries import packing_plan
from tillcast.llm.token_ids import tokenise_documents


def reference_token_ids(texts, tokenizer_file="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_file))
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def count_gapless_sequences(rows, capacity):
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(group) for _, group in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    loads = []
    open_bin_ids = []
    for length in lengths:
        candidates = [bin_id for bin_id in open_bin_ids if loads[bin_id] + length <= 12]
        if candidates:
            open_bin_ids.remove(best_bin := max(candidates, key=loads.__getitem__))
        else:
            if len(open_bin_ids) == max_open_bins and length < 12:
                open_bin_ids.remove(max(open_bin_ids, key=loads.__getitem__))
            best_bin = len(loads)
            loads.append(0)
        assert bins.place(length) == (best_bin, loads[best_bin])
        loads[best_bin] += length
        if loads[best_bin] < 12:
            open_bin_ids.insert(0, best_bin)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(docs, name):
    texts = [
        *EDGE_CASE_TEXTS,
        " ́e ́ é ΟΔΟΣ ΟΔΟΣ\n<|END OF|> <|startoftext|> 's ' s",
        "ÉCOLE, Straße?! (ÿ) a.b d'É.",
    ]
    rows = (
        tokenise_documents(docs(*texts), Path(os.environ["TOKENIZER_DIR"], name))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in rows] == list(
        map(packed, reference_token_ids(texts, name))
    )


def test_packing_plan_covers_each_token_once_with_near_optimal_sequence_count(
    spark, corpus_dir, corpus
):
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(piece := ids[start : start + 2048]),
            zlib.crc32(packed(piece)),
        )
        for doc_id, ids in zip(
            corpus, reference_token_ids(row["text"] for row in corpus.values())
        )
        for start in range(0, len(ids), 2048)
    ]
    rows = packing_plan(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_gapless_sequences(rows, 2048) <= 1.003 * math.ceil(
        sum(row.length for row in rows) / 2048
    )


def test_documents_round_trip_through_assembled_sequences(frame):
    texts = [
        None,
        "",
        "a " * 7,
        "a " * 8,
        "b " * 15,
        "one two three",
        "one two three",
        "c " * 40,
    ]
    doc_ids = [1, 2, 3, 4, 5, 6, 6, None]
    df = frame(
        "doc_id bigint, text string, ids int, offset int",
        *((*row, 0, 0) for row in zip(doc_ids, texts)),
    )
    settings = PackSettings(capacity=8, open_bins=2, lane_documents=3)
    actual = []
    for sequence in assemble_sequences(
        pack_pieces(split_into_pieces(tokenise_documents(df), 8), 8, settings)
    ).collect():
        assert len(sequence.ids) == 4 * sequence.length <= 32
        actual += [
            (p.doc_id, p.piece, sequence.ids[4 * p.offset :][: 4 * p.length])
            for p in sequence.pieces
        ]
    documents = zip(doc_ids, reference_token_ids(texts))
    expected = [
        (doc_id, i // 8, packed(ids[i : i + 8]))
        for doc_id, ids in documents
        for i in range(0, len(ids), 8)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        pack_pieces(split_into_pieces(tokenise_documents(df.limit(0))), 0).collect()
        == []
    )
    assert (
        split_into_pieces(
            frame("doc_id bigint, ids binary", (1, None), (2, b""))
        ).collect()
        == []
    )


def test_lanes_are_balanced_and_independent_of_input_order(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "id AS piece", "id % 97 + 1 AS length"
    )
    settings = PackSettings(capacity=128, open_bins=256, lane_documents=3_000)
    rows = pack_pieces(pieces_df, 30_000, settings).collect()
    shuffled_df = pieces_df.repartition(5).withColumn("offset", pieces_df.piece)
    assert sorted(pack_pieces(shuffled_df, 30_000, settings).collect()) == sorted(rows)
    assert (
        count_gapless_sequences(rows, 128)
        < 1.02 * sum(row.length for row in rows) / 128
    )
    lane_sizes = [
        len(list(group))
        for _, group in groupby(sorted(row.sequence_id >> 36 for row in rows))
    ]
    assert lane_sizes == pytest.approx([3_000] * 10, rel=0.1)
    with pytest.raises(PySparkException, match="from 1 to 64 tokens"):
        pack_pieces(pieces_df, 30_000, PackSettings(capacity=64)).collect()
