"""Arrow batch helpers for Python workers, which process text as flat byte buffers in size-limited slices."""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

import pulselake
from pulselake.llm.support.arrays import (
    unaligned_view,
    lengths_to_offsets,
    run_bounds,
    run_start_mask,
    mix64,
)

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Texts:
    """A batch of texts in a single byte buffer. Text n is ``data[offsets[n] : offsets[n + 1]]``."""

    def __init__(self, values: pa.Array | pa.ChunkedArray):
        values = values.cast(pa.large_binary()).fill_null(b"")
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.offsets = bounds - bounds[0]
        # Some Arrow string functions behave incorrectly unless the first offset is 0.
        self.array = self.pieces(self.offsets)

    def __len__(self) -> int:
        return len(self.array)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(pc.ascii_lower(self.array.view(pa.large_string())))

    def pieces(self, bounds: np.ndarray) -> pa.Array:
        """Return a zero-copy binary array of the byte ranges between consecutive bounds."""
        buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordSpans:
    """Byte ranges of the words in a batch of texts. Text n contains words ``offsets[n]`` up to ``offsets[n + 1]``."""

    def __init__(self, texts: Texts):
        self.texts = texts
        in_word = ~is_space(texts.data)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[texts.offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Words of up to 16 bytes are read as two integers in a vectorised pass."""
        data = self.texts.data
        lengths = self.ends - self.starts
        uint64_view = unaligned_view(
            np.concatenate([data, np.zeros(16, np.uint8)]), "<u8"
        )
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        tail = (
            uint64_view[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
        )
        long_idx = np.flatnonzero(lengths > 16)
        bounds = zip(
            self.starts[long_idx].tolist(), self.ends[long_idx].tolist(), strict=True
        )
        tail[long_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in bounds),
            np.uint64,
            len(long_idx),
        )
        return mix64(mix64(mix64(head) + lengths.astype(np.uint64)) ^ tail)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words and return their IDs, which are collision-free within this batch."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.texts.data)
        )
        return (
            self.texts.pieces(bounds)
            .take(np.arange(0, len(bounds) - 1, 2))
            .dictionary_encode()
            .indices.to_numpy()
        )


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slices(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices by size. A slice may exceed ``limit`` by less than its last row's size."""
    return map(
        slice,
        *run_bounds(lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit)
    )


def make_array_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    size_func: Callable,
    limit: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``func(*arrays)`` as an Arrow UDF. Batches are sliced by applying ``size_func`` to the first array."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in (batch.flatten() for batch in batches):
            for row_slice in slices(size_func(arrays[0]), limit):
                yield func(*(array[row_slice] for array in arrays))
        _release_memory()

    _prepare_workers()
    udf = arrow_udf(process_batches, return_type)
    return lambda *columns: udf(struct(*columns))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` with ``make_array_udf``, passing its first argument as ``Texts``."""
    return make_array_udf(
        lambda texts, *args: func(Texts(texts), *args),
        return_type,
        pc.binary_length,
        limit,
    )


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    _prepare_workers()
    return df.mapInArrow(process_batches, schema)


def _release_memory() -> None:
    """Release unused Arrow memory. Reused workers would otherwise hold a task's peak memory through later stages."""
    pa.default_memory_pool().release_unused()


def _prepare_workers() -> None:
    """Add the library's location on the driver to the workers' ``PYTHONPATH``, in case it isn't installed.

    Unless already configured, also use small Arrow batches, since both the JVM and Python buffer each batch, and the
    system allocator, so that Arrow and NumPy can reuse each other's freed memory.
    """
    spark = SparkSession.active()
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(pulselake.__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def group_batches_by_label(
    batches: Iterable[pa.RecordBatch],
    label_func: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows with the same label across a stream of batches, without buffering a whole group."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            labels = label_func(batch)
            for start, end in zip(*run_bounds(labels), strict=True):
                yield int(labels[start]), batch[start:end]

    for label, group in groupby(split_batches(), itemgetter(0)):
        yield label, map(itemgetter(1), group)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit: int, unsplit: str | None = None
) -> Iterator[pa.Table]:
    """Regroup batches into tables with about ``limit`` bytes of ``text``, regardless of input batch boundaries.

    Consecutive rows with the same value in the ``unsplit`` column stay in the same table.
    """
    total_bytes, last_value, last_block_id = 0, None, 0

    def assign_block_ids(batch: pa.RecordBatch) -> np.ndarray:
        nonlocal total_bytes, last_value, last_block_id
        byte_offsets = total_bytes + lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )
        block_ids = byte_offsets[:-1] // limit
        if unsplit:
            values = batch[unsplit].to_numpy()
            is_run_start = run_start_mask(values)
            is_run_start[0], last_value = values[0] != last_value, values[-1]
            block_ids = np.maximum.accumulate(
                np.where(is_run_start, block_ids, last_block_id)
            )
        total_bytes, last_block_id = byte_offsets[-1], block_ids[-1]
        return block_ids

    return (
        pa.Table.from_batches(group)
        for _, group in group_batches_by_label(batches, assign_block_ids)
    )
