"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for one shard inside a task."""

from collections.abc import Iterator

import numpy as np

from pulselake.llm.support.arrays import (
    unaligned_view,
    repeated_run_mask,
    run_start_mask,
)

# A minimum difference cover modulo 64: every residue is the difference of two of its members.
PERIOD = 64
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_SPLITTER_OVERSAMPLING = 16


def _shifts() -> np.ndarray:
    """Build a lookup table of the smallest shift that moves both residues of each pair into the cover."""
    residues = np.arange(PERIOD)
    in_cover = np.isin((residues[:, None] + residues) % PERIOD, COVER)
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


_SHIFT = _shifts()
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


def sort_by_prefix_doubling(
    order: np.ndarray, is_run_start: np.ndarray, stride: int = 1
) -> Iterator[np.ndarray]:
    """Finish sorting suffixes in place by prefix doubling, and yield the ranks after 1, 2, 4, ... symbols.

    ``order`` must be sorted by first symbol, and ``is_run_start`` marks the start of each run of equal first symbols.
    ``stride`` is the distance between consecutive symbols of a suffix. Ranks are 1-based and updated in place.
    Each round re-sorts only the suffixes that are still tied.
    """
    size = len(order)
    ranks = np.zeros(size + 1, np.int32)
    active_idx = np.arange(size)
    while len(active_idx):
        ranks[order[active_idx]] = np.maximum.accumulate(
            np.where(is_run_start, active_idx + 1, 0)
        )
        yield ranks
        active_idx = active_idx[repeated_run_mask(is_run_start)]
        tied = order[active_idx]
        keys = (
            ranks[tied].astype(np.int64) << 32 | ranks[np.minimum(tied + stride, size)]
        )
        key_order = np.argsort(keys)
        order[active_idx], is_run_start, stride = (
            tied[key_order],
            run_start_mask(keys[key_order]),
            2 * stride,
        )


class SuffixSorter:
    """Sorts any subset of a text's suffixes. The text is terminated with the sentinel byte 1.

    Suffixes that start in the difference cover are ranked once. Any two suffixes reach a ranked pair within 64 bytes,
    so no comparison reads more than that, regardless of repeat length, and buckets can be sorted independently.
    """

    def __init__(self, text: np.ndarray, bucket_size: int = 1 << 14):
        padded = np.zeros(len(text) + PERIOD + 1, np.uint8)
        padded[: len(text)], padded[len(text)] = text, 1
        self._prefixes = unaligned_view(padded, f"S{PERIOD}")
        self._heads = unaligned_view(padded, ">u8")
        self._bucket_size = bucket_size
        self._random = np.random.default_rng(0)
        sample = (np.arange(0, len(text) + 1, PERIOD)[:, None] + COVER).ravel()
        self._sample_ranks = self._rank_sample(sample[sample <= len(text)])

    def buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Return the suffix array of ``suffixes`` as an iterator of sorted buckets. Positions must be distinct."""
        n_buckets = len(suffixes) // self._bucket_size
        sample = self._random.choice(
            suffixes,
            min(len(suffixes), n_buckets * _SPLITTER_OVERSAMPLING),
            replace=False,
        )
        splitters = self._sorted(sample)[_SPLITTER_OVERSAMPLING::_SPLITTER_OVERSAMPLING]
        bucket_ids = np.concatenate(
            [
                self._bucket_of(part, splitters)
                for part in np.array_split(suffixes, n_buckets + 1)
            ]
        )
        return filter(
            len,
            (
                self._sorted(suffixes[bucket_ids == bucket_id])
                for bucket_id in range(len(splitters) + 1)
            ),
        )

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample's prefixes one bucket at a time, then rank its suffixes by prefix doubling."""
        heads = self._heads[sample].astype(np.uint64)
        order = np.argsort(heads)
        heads = heads[order]
        is_run_start = np.empty(len(order), bool)
        bucket_starts = np.unique(np.searchsorted(heads, heads[:: self._bucket_size]))
        for bucket in map(slice, bucket_starts, [*bucket_starts[1:], len(order)]):
            prefix_order, is_run_start[bucket] = self._by_prefix(sample[order[bucket]])
            order[bucket] = order[bucket][prefix_order]
        *_, ranks = sort_by_prefix_doubling(order, is_run_start, stride=len(COVER))
        return ranks

    def _by_prefix(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self._prefixes[suffixes]
        order = np.argsort(prefixes, kind="stable")
        return order, run_start_mask(prefixes[order])

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first 64 bytes, then break ties by sample rank with a quicksort vectorised across groups."""
        suffixes = suffixes[np.argsort(self._heads[suffixes].astype(np.uint64))]
        order, is_run_start = self._by_prefix(suffixes)
        suffixes = suffixes[order]
        active_idx = np.arange(len(order))
        while (is_tied := repeated_run_mask(is_run_start)).any():
            active_idx = active_idx[is_tied]
            is_run_start = is_run_start[is_tied]
            tied = suffixes[active_idx]
            run_starts = np.flatnonzero(is_run_start)
            run_ids = np.cumsum(is_run_start) - 1
            pivots = tied[
                run_starts
                + self._random.integers(np.diff(run_starts, append=len(tied)))
            ]
            keys = 3 * run_ids + self._compare_tied(tied, pivots[run_ids])
            order = np.argsort(keys, kind="stable")
            suffixes[active_idx], is_run_start = tied[order], run_start_mask(
                keys[order]
            )
        return suffixes

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first 64 bytes, returning -1, 0 or 1 for each pair."""
        shift = _SHIFT[left & (PERIOD - 1), right & (PERIOD - 1)]
        return np.sign(self._rank_at(left + shift) - self._rank_at(right + shift))

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Ties on padding can shift positions past the text; these clip to the last entry, 0."""
        sample_idx = (
            positions // PERIOD * len(COVER) + _COVER_INDEX[positions & (PERIOD - 1)]
        )
        return self._sample_ranks.take(sample_idx, mode="clip")

    def _bucket_of(self, suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Count the splitters that sort at or before each suffix. The first eight bytes resolve most suffixes."""
        heads = self._heads[suffixes].astype(np.uint64)
        bounds = self._heads[splitters].astype(np.uint64)
        low = np.searchsorted(bounds, heads, "left")
        high = np.searchsorted(bounds, heads, "right")
        while len(unresolved := np.flatnonzero(low < high)):
            mid = (low[unresolved] + high[unresolved]) // 2
            left, right = suffixes[unresolved], splitters[mid]
            is_less = self._prefixes[left] < self._prefixes[right]
            is_tied = self._prefixes[left] == self._prefixes[right]
            is_less[is_tied] = self._compare_tied(left[is_tied], right[is_tied]) < 0
            high[unresolved[is_less]], low[unresolved[~is_less]] = (
                mid[is_less],
                mid[~is_less] + 1,
            )
        return low.astype(np.min_scalar_type(len(splitters)))
