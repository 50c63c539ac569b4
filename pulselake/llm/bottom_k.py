"""Bottom-k sketches of shingle sets, with bounds for filtering candidate pairs by Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    sqrt,
    try_divide,
)

from pulselake.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    sliding_hashes,
)
from pulselake.llm.support.batches import Texts, WordSpans, list_array, struct_array

_PARITY_FIELDS = [f"parity{i}" for i in range(16)]
_MASK_FIELDS = [f"mask{i}" for i in range(4)]
_SIGNATURE_TYPE = ", ".join(
    f"{name}: long" for name in ("size", *_PARITY_FIELDS, *_MASK_FIELDS)
)
SKETCH_TYPE = f"struct<values: array<long>, outline: struct<{_SIGNATURE_TYPE}>>"

# Margin for sampling error. The filters reject a pair exactly at the threshold less than once in a million.
_STANDARD_DEVIATIONS, _SPARE_VALUES = 5, 2
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts are similar if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``threshold``.

    Words are compared after ASCII lowercasing. A text with fewer than ``shingle_words`` words forms a single shingle,
    and a text with no words has no shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and sizes must be positive"
            )

    def holds(self, texts: Texts, other_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the threshold, comparing full shingle sets rather than hashes."""
        words = WordSpans(
            Texts(pa.concat_arrays([texts.array, Texts(other_texts).array])).lowered()
        )
        text_indices, shingle_ids = self._numbered_shingles(words)
        # After sorting by (pair, shingle, side), a shared shingle gives two adjacent keys that differ in the last bit.
        keys = np.sort(
            (text_indices % len(texts)) << 33
            | shingle_ids << 1
            | text_indices // len(texts)
        )
        keys = keys[run_start_mask(keys)] >> 1
        is_first = run_start_mask(keys)
        unions, overlaps = (
            np.bincount(keys[mask] >> 32, minlength=len(texts)).tolist()
            for mask in (is_first, ~is_first)
        )
        threshold = Fraction(str(self.threshold))
        return pa.array(
            [
                overlap >= max(threshold * union, 1)
                for overlap, union in zip(overlaps, unions, strict=True)
            ]
        )

    def _numbered_shingles(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and id. Two shingles share an id if and only if they are equal."""
        lengths = np.diff(words.offsets)
        padding = self.shingle_words - 1
        ids = padded = np.insert(
            words.numbers().astype(np.int64) + 1,
            np.repeat(words.offsets[1:], padding),
            0,
        )
        for shift in range(1, self.shingle_words):
            extended = pa.array(ids[:-1] << 32 | padded[shift:])
            ids = extended.dictionary_encode().indices.to_numpy().astype(np.int64)
        counts = np.maximum(lengths - padding, lengths > 0)
        return (
            np.repeat(np.arange(len(counts)), counts),
            ids[concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)],
        )

    def sketches(self, texts: Texts) -> pa.StructArray:
        """Compute the k smallest hashes (``values``) and the signature (``outline``) of each text's shingle set.

        The signature holds the set size, the parity of the hash count in each of 1024 bins, and a 256-bin occupancy
        mask of the retained hashes.
        """
        words = WordSpans(texts.lowered())
        width = self.shingle_words
        hashes = mix64(sliding_hashes(words.hashes, width)).view(np.int64)
        hash_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= width:
                values = np.sort(hashes[start : end - width + 1])
                hash_sets.append(values[run_start_mask(values)])
            else:
                hash_sets.append(
                    np.full(
                        min(end - start, 1),
                        xxhash.xxh3_64_intdigest(words.hashes[start:end]) >> 1,
                    )
                )

        sizes = np.array(list(map(len, hash_sets)))
        retained = [values[: self.sketch_size] for values in hash_sets]
        bitmaps = _build_bitmaps(
            hash_sets, _PARITY_FIELDS, np.bitwise_xor
        ) | _build_bitmaps(retained, _MASK_FIELDS, np.bitwise_or)
        values = list_array(
            lengths_to_offsets(np.minimum(sizes, self.sketch_size)),
            np.concatenate(retained),
        )
        return struct_array(values=values, outline=struct_array(size=sizes, **bitmaps))

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum sketch overlap with any similar set. The worst case is the smallest or largest one."""
        min_size = ceil(size * self.threshold - _FLOAT_TOLERANCE)
        max_size = floor(size / self.threshold + _FLOAT_TOLERANCE)
        return greatest(
            lit(1),
            least(self._least_drawn(size, min_size), self._least_drawn(max_size, size)),
        )

    def outlines(self, sketches_df: DataFrame, *keys: str) -> DataFrame:
        """Flatten the signatures into columns and add ``spare``, the number of sketch values a similar set may lack."""
        max_missing = least("size", lit(self.sketch_size)) - self.least_overlap(
            col("size")
        )
        return sketches_df.select(*keys, "sketch.outline.*").withColumn(
            "spare", max_missing
        )

    def outlines_agree(self) -> Column:
        """Build a predicate that is false if signatures ``one`` and ``other`` rule out enough set or sketch overlap."""
        sizes = (col("one.size"), col("other.size"))
        return (
            (greatest(*sizes) * (self.threshold - _FLOAT_TOLERANCE) <= least(*sizes))
            & (
                symmetric_difference_lower_bound()
                <= add(*sizes)
                * ((1 - self.threshold) / (1 + self.threshold) + _FLOAT_TOLERANCE)
            )
            & (_hamming_distance(_MASK_FIELDS) <= col("one.spare") + col("other.spare"))
        )

    def estimate_suffices(self, left: Column, right: Column) -> Column:
        """Check whether the estimated Jaccard similarity meets the threshold, allowing for sampling error.

        The estimate is the fraction of the union's bottom-k sketch that is present in both sketches.
        """
        sizes = (left["outline"]["size"], right["outline"]["size"])
        union_sketch = F.slice(
            sort_array(array_union(left["values"], right["values"])),
            1,
            self.sketch_size,
        )
        sketch_overlap = F.size(
            array_intersect(
                union_sketch, array_intersect(left["values"], right["values"])
            )
        )
        min_intersection = ceil(
            add(*sizes) * (self.threshold / (1 + self.threshold)) - _FLOAT_TOLERANCE
        )
        return sketch_overlap >= self._least_drawn(
            add(*sizes) - min_intersection, min_intersection
        )

    def _least_drawn(self, set_size: Column, subset_size: Column) -> Column:
        """Return a high-probability lower bound on how many elements of a subset appear in the set's sketch."""
        sample_size = least(set_size, lit(self.sketch_size))
        fraction = try_divide(subset_size, set_size)
        stddev = sqrt(
            sample_size
            * fraction
            * (1 - fraction)
            * (1 - try_divide(sample_size, set_size))
        )
        probabilistic_bound = (
            floor(sample_size * fraction - _STANDARD_DEVIATIONS * stddev)
            - _SPARE_VALUES
        )
        return greatest(sample_size - (set_size - subset_size), probabilistic_bound)


def symmetric_difference_lower_bound() -> Column:
    """Return a lower bound on the symmetric difference size of ``one`` and ``other``, nearly exact when it is small."""
    return _hamming_distance(_PARITY_FIELDS)


def _hamming_distance(fields: list[str]) -> Column:
    return expr(" + ".join(f"bit_count(one.{name} ^ other.{name})" for name in fields))


def _build_bitmaps(
    hash_sets: list[np.ndarray], fields: list[str], combine: np.ufunc
) -> dict[str, np.ndarray]:
    values = np.concatenate(hash_sets)
    set_indices = np.repeat(np.arange(len(hash_sets)), list(map(len, hash_sets)))
    bitmaps = np.zeros(len(fields) * len(hash_sets), np.int64)
    combine.at(
        bitmaps,
        (values >> 6) % len(fields) * len(hash_sets) + set_indices,
        1 << (values & 63),
    )
    return dict(zip(fields, bitmaps.reshape(len(fields), -1), strict=True))
