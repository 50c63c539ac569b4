"""Exact substring deduplication using suffix arrays: remove all occurrences of long repeated byte strings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from pulselake.llm.segments import Matches, TextUnits, WindowSearch, with_repeated_spans
from pulselake.llm.suffix_sort import SuffixSorter
from pulselake.llm.support.arrays import unaligned_view, concat_ranges, run_start_mask
from pulselake.llm.support.batches import Texts
from pulselake.llm.support.expressions import remove_byte_spans
from pulselake.llm.support.frames import restore_input_columns, prepare_documents

_COMPARED_BYTES = 4 << 20


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, min_count: int = 2, **sizes: int
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that occurs at least ``min_count`` times.

    All occurrences are removed, including the first. They are counted in the original input and may overlap or fall
    within one document, but never cross a document boundary. Adds ``removed_spans`` (the merged spans of removed
    UTF-8 bytes) and ``kept_bytes``, which is binary because a span can split a multi-byte character. ``sizes``
    configures shard sizing; see ``WindowSearch``.

    IDs do not affect the result, so they may be null or duplicated. A duplicate row counts as another occurrence.
    Nothing is removed from texts that are null, empty or shorter than ``min_length``. Long texts are searched in
    segments like any other. Empty input returns no rows. Input columns with the same names as the outputs are replaced.
    """
    if min_count < 2:
        raise ValueError("min_count must be at least 2")
    df = with_repeated_spans(
        prepare_documents(docs),
        SuffixArraySearch(min_length, min_count=min_count, **sizes),
    )
    kept_bytes = remove_byte_spans(col("text").cast("binary"), col("spans"))
    return restore_input_columns(df, removed_spans="spans", kept_bytes=kept_bytes)


@dataclass(frozen=True)
class SuffixArraySearch(WindowSearch):
    """Finds duplicate windows in a shard by sorting the suffixes they start, which makes equal windows adjacent."""

    min_count: int = 2

    def units(self, texts: Texts) -> TextUnits:
        return TextUnits(texts.data, texts.offsets)

    def may_repeat(self) -> Column:
        return (F.sum("copies") > 1) | bool_or("loops")

    def search(self, shard: pa.Table) -> Matches:
        texts = Texts(shard["text"])
        window_counts = np.diff(texts.offsets) - self.window + 1
        suffixes = concat_ranges(texts.offsets[:-1], window_counts)
        class_ids = self._classes(texts.data, suffixes)
        occurrences = np.bincount(
            class_ids, weights=np.repeat(shard["copies"].to_numpy(), window_counts)
        )
        segment, start, end = self.spans_of(
            suffixes[occurrences[class_ids] >= self.min_count], texts.offsets
        )
        return Matches(segment, shard["first_id"].to_numpy()[segment], start, end)

    def _classes(self, data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return an equivalence class ID per window. Two windows share an ID if and only if they are equal."""
        windows = unaligned_view(data, f"S{self.window}")
        class_ids = np.zeros(len(data), np.int32)
        prev_suffix = suffixes[0]
        for bucket in SuffixSorter(
            data, _COMPARED_BYTES // max(self.window, 256) + 1
        ).buckets(suffixes):
            is_new_class = run_start_mask(windows[np.append(prev_suffix, bucket)])[1:]
            class_ids[bucket], prev_suffix = (
                class_ids[prev_suffix] + np.cumsum(is_new_class),
                bucket[-1],
            )
        return class_ids[suffixes]
