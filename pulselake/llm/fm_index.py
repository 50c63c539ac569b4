"""A compressed FM-index of one shard, with search vectorized across thousands of query texts.

Matching statistics follow Ohlebusch, Gog and Kügel (2010). The wavelet tree is shaped by the symbols' frequencies
and laid out level by level, after Claude, Navarro and Ordóñez (2015).
"""

import numpy as np

from pulselake.llm.suffix_sort import sort_by_prefix_doubling
from pulselake.llm.support.arrays import lengths_to_offsets, run_start_mask


class BitVector:
    """A bit vector with a cumulative popcount per 64-bit word, for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<i8")
        self.counts = lengths_to_offsets(
            np.bitwise_count(self.words.view(np.uint64))
        ).astype(np.int32)
        self.zeros = len(bits) - int(self.counts[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self.counts.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & ~(-1 << (positions & 63))
        )


class WaveletTree:
    """A wavelet tree that encodes a sequence in less than its entropy plus one bit per symbol.

    The alphabet must be dense: each of the symbols 0, 1, 2, ... occurs at least once.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._depths = np.maximum(np.ceil(np.log2(len(symbols) / counts)), 1).astype(
            np.uint8
        )
        self._paths = self._leaf_paths(self._depths)
        self.levels = []
        paths = self._paths[symbols]
        for num_finished in np.bincount(self._depths, weights=counts).astype(int)[1:]:
            bits = (paths & 1).astype(bool)
            self.levels.append(BitVector(bits))
            paths = (
                np.concatenate([paths.compress(~bits), paths.compress(bits)])[
                    : len(paths) - num_finished
                ]
                >> 1
            )
        leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]
        self._shifts = (lengths_to_offsets(counts)[:-1] - leaf_starts).astype(np.int32)

    @staticmethod
    def _leaf_paths(depths: np.ndarray) -> np.ndarray:
        """Assign each symbol a leaf at its depth. Leaves come last in their level, so the next level is contiguous."""
        paths = np.zeros(len(depths), np.int32)
        nodes = np.zeros(1, np.int32)
        for level in range(depths.max()):
            leaves = np.flatnonzero(depths == level + 1)
            nodes, paths[leaves] = np.split(
                np.concatenate([nodes, nodes | 1 << level]),
                [2 * len(nodes) - len(leaves)],
            )
        return paths

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus that of equal symbols before each position.

        ``positions`` has one column per symbol.
        """
        return self._descend(symbols, positions) + self._shifts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        by_depth = np.argsort(depths, kind="stable")
        paths = self._paths[symbols[by_depth]]
        cursors = positions.take(by_depth, axis=1)
        for level, num_finished in enumerate(np.cumsum(np.bincount(depths))[:-1]):
            bits = self.levels[level]
            active = cursors[:, num_finished:]
            ones = bits.ones_before(active)
            active[:] = np.where(
                paths[num_finished:] & (1 << level), bits.zeros + ones, active - ones
            )
        leaf_positions = np.empty_like(cursors)
        leaf_positions[:, by_depth] = cursors
        return leaf_positions


class MinTree:
    """A min segment tree for finding the nearest value below a positive bound. Values are right-padded with zeros."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << len(values).bit_length()
        self._nodes = np.zeros(2 * self._leaves, np.min_scalar_type(values.max()))
        self.values = self._nodes[self._leaves :]
        self.values[: len(values)] = values
        width = self._leaves
        while width := width // 2:
            children = self._nodes[2 * width : 4 * width]
            self._nodes[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def nearest_below(
        self, starts: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of the first value below each bound, searching from each start (inclusive).

        Searches right if ``step`` is 1 and left if it is -1.
        """
        nodes = starts + self._leaves
        leftward = int(step < 0)
        active = np.flatnonzero(self._nodes[nodes] >= bounds)
        while len(active):
            boundary = nodes[active] + 1 - leftward
            nodes[active] = adjacent = boundary // (boundary & -boundary) - leftward
            active = active[self._nodes[adjacent] >= bounds[active]]
        active = np.flatnonzero(nodes < self._leaves)
        while len(active):
            near_child = 2 * nodes[active] + leftward
            nodes[active] = child = near_child + step * (
                self._nodes[near_child] >= bounds[active]
            )
            active = active[child < self._leaves]
        return nodes - self._leaves


class FMIndex:
    """An FM-index of one or more sequences of small non-negative integers, each with a document id.

    Stores the Burrows-Wheeler transform as a wavelet tree, plus the document array and longest common prefix (LCP)
    array in the narrowest integer types. The sequences and their suffix array are not retained.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        present = np.append(np.bincount(symbols) > 0, False)
        self._letters = (np.cumsum(present) * present).astype(np.int32)
        # Code 0 is a sentinel that terminates each sequence and matches nothing, not even itself.
        text = np.insert(self._letters[symbols], offsets[1:], 0)
        suffixes = (
            np.sort(text.astype(np.int64) << 32 | np.arange(len(text))) & 0xFFFFFFFF
        )
        is_group_start = run_start_mask(text[suffixes])
        is_group_start[: len(doc_ids)] = True
        ranks_by_round = [
            ranks.copy() for ranks in sort_by_prefix_doubling(suffixes, is_group_start)
        ]

        left = suffixes[:-1].copy()
        right = suffixes[1:].copy()
        for power in reversed(range(len(ranks_by_round) - 1)):
            matching = np.flatnonzero(
                ranks_by_round[power][left] == ranks_by_round[power][right]
            )
            left[matching] += 1 << power
            right[matching] += 1 << power
        self._common = MinTree(np.append(0, right - suffixes[1:]))
        self._ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        self._owners = MinTree(np.repeat(doc_ranks + 1, np.diff(offsets) + 1)[suffixes])
        self._transform = WaveletTree(text[suffixes - 1])
        self._everything = np.array([[0], [len(text)]])

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position, among documents with a smaller id.

        Uses backward search. Each step extends the match by one symbol or, if that fails, shortens the match to the
        next length at which it has more occurrences and retries.
        """
        codes = self._letters.take(symbols, mode="clip")
        lengths = np.zeros(len(symbols), np.int32)
        starts, pos, bounds = (
            offsets[:-1],
            offsets[1:] - 1,
            np.searchsorted(self._ids, doc_ids) + 1,
        )
        match_len, intervals = np.zeros(len(pos), np.int64), np.repeat(
            self._everything, len(pos), axis=1
        )
        while len(active := np.flatnonzero(pos >= starts)):
            starts, pos, bounds, match_len, intervals = (
                arr.take(active, -1)
                for arr in (starts, pos, bounds, match_len, intervals)
            )
            code = codes[pos]
            extended = self._transform.sorted_places(code, intervals)
            found = (code > 0) & (extended[0] < extended[1])
            found[found] = (
                self._owners.nearest_below(extended[0, found], bounds[found], 1)
                < extended[1, found]
            )
            retry = ~found & (code > 0) & (match_len > 0)

            parent_lcp = np.where(retry, self._common.values[intervals].max(axis=0), 0)
            to_widen = np.flatnonzero(parent_lcp)
            low, high = intervals[:, to_widen]
            intervals, match_len = np.where(
                found, extended, self._everything
            ), np.where(found, match_len + 1, parent_lcp)
            intervals[0, to_widen] = self._common.nearest_below(
                low, parent_lcp[to_widen], -1
            )
            intervals[1, to_widen] = self._common.nearest_below(
                high, parent_lcp[to_widen], 1
            )
            lengths[pos] = match_len
            pos = pos - ~retry
        return lengths
