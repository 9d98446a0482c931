import os
import tracemalloc
from hashlib import sha256
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import EDGE_CASE_TEXTS
from tillcast.llm import queries
from tillcast.llm.bpe import (
    DEFAULT_VOCABULARY,
    PRETOKENIZE_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_and_decode,
)
from tillcast.llm.merge_trees import WAVE_HEIGHT, PairMerger


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(scope="module")
def merger(vocabulary):
    return PairMerger(vocabulary.byte_ids, vocabulary.merges)


@settings(max_examples=300, deadline=None)
@given(words=st.lists(st.text("aaabeinstéß語", max_size=40), min_size=1))
def test_merge_matches_reference_tokenizer_with_leftmost_tie_breaking(
    merger, library, words
):
    pieces = [word.encode() for word in words]
    expected = [library.encode(word).ids for word in words]
    assert list(map(merger.merge_one, pieces)) == expected
    assert (
        merger.merge_in_lockstep(
            pieces, (max(2, *map(len, pieces)) - 1).bit_length()
        ).to_pylist()
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(
    word=st.text("aaaabeinstéß語", max_size=70),
    wave_pairs=st.sampled_from([1, 2, 3, 100]),
)
def test_merge_in_waves_matches_reference_tokenizer_for_any_batch_size(
    merger, library, word, wave_pairs
):
    assert (
        merger.merge_in_waves(word.encode(), wave_pairs).tolist()
        == library.encode(word).ids
    )


def test_new_higher_priority_pair_merges_before_remaining_pairs_of_current_rank():
    # Synthetic vocabulary that ranks "ab" + "a" before "a" + "b".
    a, b, ab, aba = *b"ab", 256, 257
    merger = PairMerger(range(256), np.int64([(ab, a, aba), (a, b, ab)]))
    assert (
        merger.merge_in_waves(b"ababab").tolist()
        == merger.merge_one(b"ababab")
        == [aba, b, ab]
    )


@pytest.mark.parametrize("letters", ["a", "aab", "etaoinshré"])
def test_mixed_long_and_short_pieces_match_reference_tokenizer(
    merger, library, letters
):
    words = [
        "first",
        "".join(np.random.default_rng(0).choice(list(letters), (1 << WAVE_HEIGHT) + 1)),
        "last",
    ]
    assert merger.merge(pa.array(words, pa.binary())).to_pylist() == [
        library.encode(word).ids for word in words
    ]


def test_multi_megabyte_piece_merges_in_bounded_memory(merger, library):
    pieces = pa.array([b"a" * 4_000_000])
    tracemalloc.start()
    try:
        ids = merger.merge(pieces).flatten()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (len(ids), ids.unique().to_pylist()) == (
        1_000_000,
        library.encode("aaaa").ids,
    )
    assert peak_bytes < 25 * 4_000_000


def test_token_digests_match_reference_tokenizer(spark, corpus_dir, corpus, library):
    expected = []
    for doc_id, doc in corpus.items():
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        )
    assert sorted(
        map(tuple, queries.token_digests(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_pretokenization_matches_reference_tokenizer_for_all_characters(library):
    pattern = regex.compile(PRETOKENIZE_PATTERN)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    # A letter, digit or symbol shares a piece with the preceding character only if both are in the same class.
    for batch in batched(regex.sub(r"[\p{Cn}\p{Co}]", "", characters), 1000):
        text = "".join(f"{character}a{character}1{character}!" for character in batch)
        expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [piece.span() for piece in pattern.finditer(text)] == expected


def test_encode_decode_round_trip(docs, vocabulary):
    texts = EDGE_CASE_TEXTS * 2
    decoded_df = docs(*texts).select(decode(encode("text", vocabulary), vocabulary))
    assert [row[0] for row in decoded_df.collect()] == [text or "" for text in texts]
    assert encode_and_decode(docs(), vocabulary).isEmpty()


def test_decode_handles_truncated_null_and_out_of_range_ids(frame, vocabulary, library):
    truncated_ids = library.encode("a🙂").ids[:-1]
    ids_df = frame(
        "ids array<int>",
        (truncated_ids,),
        (None,),
        ([],),
        ([64, None, -1, 10**6, 50256],),
    )
    decoded = [row[0] for row in ids_df.select(decode("ids", vocabulary)).collect()]
    assert decoded == [library.decode(truncated_ids), "", "", "a<|endoftext|>"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
