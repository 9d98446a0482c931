"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are split into pre-tokens by the vocabulary's pattern, and merges run once per distinct pre-token in a batch slice.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.merge_trees import PairMerger
from tillcast.llm.texts import map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Letters and numbers added after Unicode 16. ``regex`` recognises them, but ``tokenizers`` treats them as symbols.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
NEWER_UNICODE_CLASS = regex.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), NEWER_UNICODE_RANGES
)
# List the ASCII ranges first so that most characters skip the Unicode checks.
LETTER = rf"[a-zA-Z[\p{{L}}--[{NEWER_UNICODE_CLASS}]]]"
NUMBER = rf"[0-9[\p{{N}}--[{NEWER_UNICODE_CLASS}]]]"
# Pre-tokenization pattern used to train byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
PRETOKENIZE_PATTERN = rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?[^\s{LETTER}{NUMBER}]+|\s+(?!\S)|\s+"
# Bytes that map to their own code point in a vocabulary file; the rest map to consecutive code points from 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Larger slices contain more duplicate pre-tokens, so deduplication saves more work.
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. ``merges`` holds one (left id, right id, merged id) row per merge rank."""

    byte_ids: list[int]
    merges: np.ndarray
    token_bytes: list[bytes]
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a byte-level BPE file in the ``tokenizers`` format, by default from ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _validate_byte_level_spec(spec)
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        byte_to_char = {byte: chr(byte) for byte in PRINTABLE_BYTES} | {
            byte: chr(256 + n) for n, byte in enumerate(non_printable)
        }
        codepoint_to_byte = {ord(char): byte for byte, char in byte_to_char.items()}
        vocab = spec["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in spec.get("added_tokens", [])
        }
        id_to_bytes = {
            vocab[token]: token.translate(codepoint_to_byte).encode("latin-1")
            for token in vocab.keys() - special_ids.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        merges = np.int64(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ).reshape(-1, 3)
        return cls(
            [vocab[byte_to_char[byte]] for byte in range(256)],
            merges,
            token_bytes,
            special_ids,
        )


def _validate_byte_level_spec(spec: dict) -> None:
    """Raise ``ValueError`` if the spec uses options that would make ``tokenizers`` produce different ids."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    unsupported_options = [
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ["single_word", "lstrip", "rstrip"]
        ),
    ]
    if any(unsupported_options):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.ListArray]:
    """Build a per-task function that encodes texts to token ids."""
    pretoken_pattern = regex.compile(PRETOKENIZE_PATTERN)
    merger = PairMerger(vocabulary.byte_ids, vocabulary.merges)
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
    )
    special_ids = pa.array(
        [[vocabulary.special_ids[token]] for token in special_tokens],
        pa.list_(pa.int32()),
    )

    def pretokenize(text: str) -> pa.BinaryArray:
        pretokens = []
        for part in special_pattern.split(text):
            pretokens += (
                [part]
                if part in vocabulary.special_ids
                else pretoken_pattern.findall(part, concurrent=False)
            )
        return pa.array(pretokens, pa.binary())

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        # Prepend the special tokens so that they get the lowest dictionary indices.
        pretokens = [
            pa.array(special_tokens, pa.binary()),
            *map(pretokenize, texts.to_pylist()),
        ]
        dict_encoded = pa.concat_arrays(pretokens).dictionary_encode()
        merged_ids = pa.concat_arrays(
            [special_ids, merger.merge(dict_encoded.dictionary[len(special_tokens) :])]
        )
        ids = merged_ids.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([len(part) for part in pretokens])), ids.values
        )

    return encode_texts


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    """Build a per-task function that decodes token ids to texts."""
    unknown_id = len(vocabulary.token_bytes)
    id_to_bytes = pa.array([*vocabulary.token_bytes, b""], pa.binary())

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = id_to_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.r_[
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decode_ids


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids. Null or empty text yields an empty array.

    No special tokens are added, but any that appear in the text are mapped to their ids. Letters and digits follow
    Unicode 16, matching the ``tokenizers`` library.
    """
    return map_texts(
        lambda slices: map(_make_encoder(vocabulary), slices),
        "array<int>",
        text,
        SLICE_BYTES,
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    A null array yields an empty string, null and unknown ids are skipped, and incomplete UTF-8 sequences become U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_make_decoder(vocabulary), batches)

    return F.arrow_udf(decode_batches, "string")(ids)


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols``, the token ``ids`` and the text ``decoded`` from them for every row, including duplicates.

    Equivalent to :func:`encode` followed by :func:`decode`, in a single Python UDF and without a shuffle.
    """

    def round_trip(slices: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        decode_ids = _make_decoder(vocabulary)
        for ids in map(_make_encoder(vocabulary), slices):
            yield pa.StructArray.from_arrays([ids, decode_ids(ids)], ["ids", "decoded"])

    tokens = map_texts(
        round_trip, "ids array<int>, decoded string", "text", SLICE_BYTES
    )
    return docs.select(*keep_cols, tokens.alias("tokens")).select(
        *keep_cols, "tokens.*"
    )
