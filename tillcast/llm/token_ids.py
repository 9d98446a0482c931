"""Tokenise documents with a ``tokenizers`` file and pack the ids in the binary format that data loaders read."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillcast.llm.texts import map_texts

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Each token id is stored as a little-endian uint32.
ID_BYTES = 4
ENCODER_BATCH_SIZE = 2_000
# Larger slices contain more repeated words, so deduplication saves more work.
SLICE_BYTES = 4 << 20
# Limits on the per-worker stem cache: entry count and stem length. Uncached stems are re-encoded each time.
MAX_CACHED_STEMS = 1_000_000
MAX_CACHED_STEM_CHARS = 40
# A *plain* word is a run of these letters (its stem), optionally followed by these punctuation marks.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = '!"#$%&()*+,-./:;?'
PLAIN_WORD_PATTERN = f"^[{LETTERS}]+[{re.escape(PUNCTUATION)}]*$"


def _packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    batches = (
        tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
        for chunk in batched(texts, ENCODER_BATCH_SIZE)
    )
    return [_packed(encoding.ids) for batch in batches for encoding in batch]


def _encode_distinct(
    values: pa.Array, encode: Callable[[list[str]], list[bytes]]
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return pa.array(encode(dict_array.dictionary.to_pylist()), pa.binary()).take(
        dict_array.indices
    )


def _encode_stems(
    tokenizer: Tokenizer, cache: dict[str, bytes], stems: list[str]
) -> list[bytes]:
    """Encode stems directly with the tokenizer's model, using the cache where possible.

    Stems need no normalisation or pre-tokenisation, which account for most of the library's work.
    """
    ids = list(map(cache.get, stems))
    tokenize = tokenizer.model.tokenize
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    char_map = {
        ord(letter): "".join(part for part, _ in pre_tokenize(letter))
        for letter in LETTERS
    }
    for i in [i for i, cached in enumerate(ids) if cached is None]:
        stem = stems[i]
        ids[i] = _packed(
            [
                token.id
                for token in tokenize(
                    stem if stem.isascii() else stem.translate(char_map)
                )
            ]
        )
        if len(cache) < MAX_CACHED_STEMS and len(stem) <= MAX_CACHED_STEM_CHARS:
            cache[stem] = ids[i]
    return ids


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict[str, bytes], texts: pa.Array
) -> pa.Array:
    """Encode each distinct stem, punctuation suffix and non-plain word once, then concatenate the ids per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_array = word_lists.flatten().dictionary_encode()
    words = dict_array.dictionary
    is_plain = pc.match_substring_regex(dict_array.dictionary, PLAIN_WORD_PATTERN)
    stems = pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(words, PUNCTUATION)), "")
    remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, LETTERS), words)
    parts = _encode_distinct(
        stems, partial(_encode_stems, tokenizer, cache)
    ), _encode_distinct(remainders, partial(_encode, tokenizer))
    encoded_words = pc.binary_join_element_wise(*parts, b"").take(dict_array.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, encoded_words), b""
    )


def _build_encoder(
    tokenizer_json: str, cache: dict[str, bytes]
) -> Callable[[pa.Array], pa.Array | list[bytes]]:
    """Build the per-task function that encodes texts as packed ids.

    A vocabulary with an end-of-word suffix uses the word-level fast path, provided it matches the library's output
    on probes covering every letter, punctuation mark and whitespace character. Otherwise whole texts are encoded.
    """
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if getattr(tokenizer.model, "end_of_word_suffix", None) and tokenizer.pre_tokenizer:
        probes = [
            LETTERS,
            *(f"{mark} ".join(LETTERS) for mark in PUNCTUATION),
            "ab".join(string.whitespace),
        ]
        if _encode_by_word(tokenizer, {}, pa.array(probes)).to_pylist() == _encode(
            tokenizer, probes
        ):
            return partial(_encode_by_word, tokenizer, cache)
    return lambda texts: _encode(tokenizer, texts.to_pylist())


def tokenise_documents(
    docs: DataFrame, path: str | Path | None = None, end_ids: Sequence[int] = (0,)
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row: the packed token ids of its full text, followed by ``end_ids``.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. No other special tokens are added, so a null or
    empty text yields only ``end_ids``. Duplicate rows are preserved, other columns are ignored, and there is no shuffle.
    """
    tokenizer_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Each worker deserialises a broadcast once, so all its tasks share its copy of the initially empty cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_path.read_text(encoding="utf-8"), {})
    )
    ids = map_texts(
        lambda slices: map(_build_encoder(*broadcast_state.value), slices),
        "binary",
        "text",
        SLICE_BYTES,
    )
    return docs.select("doc_id", F.concat(ids, F.lit(_packed(end_ids))).alias("ids"))
