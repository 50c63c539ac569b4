"""Tokenization with a per-worker cache, so that only rare words need encoding.

Texts are split into chunks (roughly words) at boundaries that no token can span. Each worker caches the token IDs of
recent chunks, so only cache misses reach the encoder and the rest are copied from cached arrays.
"""

import os
from collections import deque
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pulselake.files import Folder
from pulselake.llm.support.batches import Texts, is_space, list_array

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_REMEMBERED_BYTES = 64 << 20
_CHUNKS_PER_BATCH = 2048
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_PROBE_TEXT = "It's a  test, isn't it?\n\n Café no. 12,5...  End. "


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file from a local path or URI. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    path = str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    folder, _, filename = (
        path if "://" in path else f"file://{os.path.abspath(path)}"
    ).rpartition("/")
    return spark.sparkContext.broadcast(Folder(spark, folder).read_text(filename))


class Tokens(NamedTuple):
    """Concatenated token ``ids`` for a batch of texts.

    ``offsets`` holds the token offset of each text. ``chunk_bytes`` and ``chunk_tokens`` hold the byte and token
    offsets of each chunk. All three include a final end offset.
    """

    ids: np.ndarray
    offsets: np.ndarray
    chunk_bytes: np.ndarray
    chunk_tokens: np.ndarray

    def by_text(self) -> pa.ListArray:
        return list_array(self.offsets, self.ids)


def chunk_bounds(texts: Texts) -> np.ndarray:
    """Return chunk byte offsets, splitting where whitespace begins and between an ASCII letter and punctuation."""
    data = texts.data
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_starts = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    is_boundary[
        space_starts[
            (data[space_starts - 1] < 0x80)
            | ~_MULTIBYTE_SPACE_MASK[data[space_starts - 2]]
        ]
    ] = True
    candidates = np.flatnonzero((data > 0x20) & (data < 0x40))
    is_boundary[
        candidates[_PUNCTUATION[data[candidates]] & _ASCII_LETTER[data[candidates - 1]]]
    ] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkedEncoder:
    """Caching encoder that returns the same token IDs as ``encode``. Rejects tokenizers whose tokens span chunks."""

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        special_tokens: Iterable[str],
    ):
        self._encode = encode
        self._remembered: deque[pa.RecordBatch] = deque(
            [self._encoded(pa.array([""], pa.large_binary()))]
        )
        probe = _PROBE_TEXT.join(["", *special_tokens, ""])
        if self(Texts(pa.array([probe]))).ids.tolist() != encode([probe])[0]:
            raise ValueError("this tokenizer makes tokens that reach across words")

    def __call__(self, texts: Texts) -> Tokens:
        bounds = chunk_bounds(texts)
        chunks = texts.pieces(bounds).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        starts = ids.offsets.to_numpy()
        return Tokens(
            ids.values.to_numpy(),
            starts[np.searchsorted(bounds, texts.offsets)],
            bounds,
            starts,
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        cache = pa.Table.from_batches(self._remembered)
        chunk_idx = pc.index_in(cache["chunk"], value_set=chunks)
        hits = chunk_idx.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        id_arrays = cache["ids"].filter(chunk_idx.is_valid()).chunks
        if len(misses):
            self._remembered.append(self._encoded(chunks.take(misses)))
            id_arrays.append(self._remembered[-1]["ids"])
        while (
            len(self._remembered) > 1
            and sum(batch.nbytes for batch in self._remembered) > _REMEMBERED_BYTES
        ):
            self._remembered.popleft()
        return (
            pa.chunked_array(id_arrays, cache["ids"].type)
            .combine_chunks()
            .take(np.argsort(np.append(hits, misses)))
        )

    def _encoded(self, chunks: pa.Array) -> pa.RecordBatch:
        ids = []
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH].to_numpy(
                zero_copy_only=False
            )
            ids.append(
                pa.array(
                    self._encode([chunk.decode(errors="replace") for chunk in batch]),
                    pa.list_(pa.int32()),
                )
            )
        return pa.record_batch({"chunk": chunks, "ids": pa.concat_arrays(ids)})


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> ChunkedEncoder:
    """Return this worker's cached encoder, backed by the ``tokenizers`` library and single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]

    return ChunkedEncoder(
        encode,
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
    )
