"""Pack tokenised documents, in id order, into training sequences of a fixed capacity."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from pulselake.llm.lanes import partition_by_id_range
from pulselake.llm.support.arrays import concat_ranges
from pulselake.llm.support.batches import (
    Texts,
    rebatch_by_size,
    is_space,
    group_batches_by_label,
    map_batches,
)
from pulselake.llm.support.frames import prepare_documents
from pulselake.llm.tokens import Tokens, library_encoder, broadcast_tokenizer

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Cut penalties are measured in padding tokens; cuts between documents have none.

    A sentence can be split only every ``sentence_step`` tokens, so typical sentences stay intact. Cuts are optimal
    within each block of about ``block_bytes`` of text, and every block starts a new sequence.
    """

    capacity: int = 4096
    end_id: int = 2
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    sentence_step: int = 64
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if min(self.capacity, self.sentence_step, self.block_bytes) < 1:
            raise ValueError("capacity, sentence_step and block_bytes must be positive")
        if min(self.end_id, self.sentence_penalty, self.mid_sentence_penalty) < 0:
            raise ValueError(
                "end_id, sentence_penalty and mid_sentence_penalty must not be negative"
            )


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into sequences, minimising padding plus cut penalties, and return one row per document piece.

    Each document is encoded as its tokens followed by ``end_id``, ``doc_tokens`` in total. A piece contains ``length``
    tokens from ``start``, stored as little-endian 32-bit ``ids``, and is placed at ``offset`` in ``sequence_id``.
    Sequence ids increase with document ids but have gaps between id ranges (lanes).

    A null or empty text is encoded as just ``end_id``, and a long text spans multiple sequences. Null ids sort last,
    ties are broken by a hash of the text, and duplicate rows are each packed. Empty input returns no rows, and other
    input columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane, lane_batches in group_batches_by_label(
            batches, lambda batch: batch["lane"].to_numpy()
        ):
            next_sequence_id = lane << 32
            for block in rebatch_by_size(lane_batches, 2 * config.block_bytes):
                texts = Texts(block["text"])
                tokens = library_encoder(tokenizer_broadcast.value)(texts)
                pieces = _pack_batch(
                    block["doc_id"].combine_chunks(),
                    texts,
                    tokens,
                    config,
                    next_sequence_id,
                )
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return map_batches(
        partition_by_id_range(
            prepare_documents(docs).select("doc_id", "text"), config.block_bytes
        ),
        pack_partition,
        _PIECES_SCHEMA,
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its padded ``ids`` and the ``piece_lengths`` used to build attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Select cuts from ascending ``positions``, including the first and last, to minimise padding plus penalties.

    A window from i to j costs ``capacity - positions[j] + positions[i]``, so the best start for j is the one within
    ``capacity`` that minimises cost plus position. A monotonic queue holds the starts that can still become optimal.
    """
    starts = deque([(positions[0], positions[0] + capacity, 0)])
    predecessors = [0] * len(positions)
    for cut in range(1, len(positions)):
        position = positions[cut]
        while starts[0][1] < position:
            starts.popleft()
        min_cost, _, predecessors[cut] = starts[0]
        cost = min_cost + capacity + penalties[cut]
        while starts[-1][0] >= cost:
            starts.pop()
        starts.append((cost, position + capacity, cut))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def _pack_batch(
    doc_ids: pa.Array,
    texts: Texts,
    tokens: Tokens,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_stream = np.insert(tokens.ids, tokens.offsets[1:], config.end_id).astype(
        "<i4", copy=False
    )
    doc_offsets = tokens.offsets + np.arange(len(tokens.offsets))
    positions, penalties = _find_candidate_cuts(
        doc_offsets, _find_sentence_starts(texts, tokens), config
    )
    cuts = np.array(find_optimal_cuts(positions, penalties, config.capacity))
    bounds = np.union1d(doc_offsets, cuts)
    starts = bounds[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(edges, starts, "right") - 1 for edges in (doc_offsets, cuts)
    )
    buffers = [
        None,
        pa.py_buffer((4 * bounds).astype(np.int32)),
        pa.py_buffer(token_stream),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def _find_sentence_starts(texts: Texts, tokens: Tokens) -> np.ndarray:
    """Return the token stream positions of newlines and of whitespace after sentence-ending punctuation."""
    byte_offsets = tokens.chunk_bytes[1:-1]
    first_bytes = texts.data[byte_offsets]
    is_start = (first_bytes == ord("\n")) | (
        is_space(first_bytes) & np.isin(texts.data[byte_offsets - 1], list(b".!?"))
    )
    return (
        tokens.chunk_tokens[1:-1][is_start]
        + np.searchsorted(texts.offsets, byte_offsets[is_start], "right")
        - 1
    )


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_starts: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    boundaries = np.union1d(doc_offsets, sentence_starts)
    step = min(config.sentence_step, config.capacity)
    positions = np.append(
        concat_ranges(boundaries[:-1], -(-np.diff(boundaries) // step), step),
        boundaries[-1],
    )
    penalties = np.full(len(positions), config.mid_sentence_penalty)
    penalties[np.searchsorted(positions, sentence_starts)] = config.sentence_penalty
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()
