"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file."""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pulselake.llm.support.arrays import lengths_to_offsets
from pulselake.llm.support.batches import (
    Texts,
    make_array_udf,
    list_array,
    struct_array,
    make_text_udf,
)
from pulselake.llm.support.frames import restore_input_columns, stash_input_columns
from pulselake.llm.tokens import ChunkedEncoder, broadcast_tokenizer

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Each slice is matched against the entire chunk cache, so larger slices amortize the cost.
_SLICE_BYTES = 4 << 20


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize the full text into ``token_ids``, without padding or added special tokens.

    Special tokens that appear in the text are mapped to their ids. Rows are encoded independently, so null or
    duplicate document ids and duplicate rows are allowed. Null and empty texts have no tokens. Encoding an n-byte word
    takes O(n log n) time. Empty input returns no rows, and an existing ``token_ids`` column is overwritten.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: Texts) -> pa.ListArray:
        return load(definition.value).encode_texts(texts).by_text()

    encode_udf = make_text_udf(encode_batch, "array<int>", _SLICE_BYTES)
    return restore_input_columns(
        stash_input_columns(docs, ids=encode_udf("text")), token_ids="ids"
    )


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``. Null and unknown ids are skipped; a null list is treated as empty."""
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    decode_udf = make_array_udf(
        lambda ids: load(definition.value).decode(ids), "string", pc.list_value_length
    )
    return restore_input_columns(
        stash_input_columns(df, text=decode_udf("token_ids")), decoded_text="text"
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs))`` in one pass, to show each text as a model will see it."""
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def round_trip_batch(texts: Texts) -> pa.StructArray:
        codec = load(definition.value)
        ids = codec.encode_texts(texts).by_text()
        return struct_array(ids=ids, text=codec.decode(ids))

    round_trip_udf = make_text_udf(
        round_trip_batch, "struct<ids: array<int>, text: string>", _SLICE_BYTES
    )
    return restore_input_columns(
        stash_input_columns(docs, both=round_trip_udf("text")),
        token_ids="both.ids",
        decoded_text="both.text",
    )


class BytePairCodec:
    """BPE codec for a tokenizer file. Normalization and pre-tokenization are delegated to ``tokenizers``."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (self._ids[left], self._ids[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merges = [
            (self._ids[left], self._ids[right], self._ids[left + right])
            for left, right in pairs
        ]

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._split_at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"added_tokens": [], "model": model | {"merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

        id_to_token = {
            token_id: token for token, token_id in (self._ids | self._special).items()
        }
        to_bytes = _decode_byte_level_token if decoder else str.encode
        self._spellings = pa.array(
            [
                to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._separator = b"" if decoder else b" "
        self.encode_texts = ChunkedEncoder(
            lambda chunks: list(map(self.encode, chunks)), self._special
        )

    def encode(self, text: str) -> list[int]:
        ids = []
        for i, part in enumerate(self._split_at_special(text)):
            if i % 2:
                ids.append(self._special[part])
                continue
            for word, _ in self._split(self._normalize(part)):
                symbols = map(self._ids.get, (*word[:-1], word[-1] + self._word_end))
                ids += self.merge([symbol for symbol in symbols if symbol is not None])
        return ids

    def merge(self, word: list[int]) -> list[int]:
        """Apply the merges to one word, lowest rank first, breaking ties from left to right.

        The symbols form a doubly linked list between two sentinels. The heap holds (rank, position) for every
        mergeable pair that has been adjacent; stale entries are skipped when popped.
        """
        get_rank, merges = self._ranks.get, self._merges
        symbols = [None, *word, None]
        prev_links = list(range(-1, len(word) + 1))
        next_links = list(range(1, len(word) + 3))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(word)), 1)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, None
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol is not None]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode id lists to text. Tokens are concatenated as bytes, or joined with spaces if there is no decoder."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        unknown = np.flatnonzero((ids < 0) | (ids >= len(self._spellings)))
        tokens = list_array(
            offsets - np.searchsorted(unknown, offsets),
            self._spellings.take(np.delete(ids, unknown)),
        )
        joined = pc.binary_join(tokens, self._separator)
        return pa.array(
            [text.as_py().decode(errors="replace") for text in joined], pa.string()
        )


@lru_cache(maxsize=1)
def load(definition: str) -> BytePairCodec:
    """Return the codec, cached per worker so that it and its chunk cache are reused across tasks."""
    return BytePairCodec(definition)


def _byte_level_alphabet() -> Iterator[str]:
    """Yield each byte's character in a byte-level vocabulary: itself if printable, else the next one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return (
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(0x100))
    )


_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_byte_level_alphabet())}


def _decode_byte_level_token(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
