"""A compressed FM-index (Ferragina and Manzini, 2000) over passages of words, with vectorised multi-pattern search.

The Burrows-Wheeler transform is stored in a wavelet tree shaped by a prefix code, so a word takes about as many
bits as its entropy. Matching statistics follow Ohlebusch, Gog and Kügel (2010): a match is extended to the left
by backward search, and shortened from the right by moving to the parent suffix interval.
"""

from __future__ import annotations

import numpy as np

from eventmart.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    run_start_mask,
)

_ONE = np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree shaped by a canonical Shannon code. Symbols must be numbered by descending frequency.

    The nodes of each level are concatenated into one bit vector. Frequent symbols end in shallow leaves and use no
    space in deeper levels. Leaves are in symbol order, so a descent yields the position in the stably sorted sequence.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        sorted_starts = lengths_to_offsets(counts)
        self._depths = np.maximum(1, np.ceil(np.log2(len(symbols) / counts))).astype(
            np.uint8
        )
        self._height = int(self._depths[-1])
        self._codes = lengths_to_offsets(
            1 << (self._height - self._depths.astype(np.int64))
        )[:-1]
        self._levels = []
        codes = self._codes[symbols]
        for level in range(self._height):
            first_symbol = np.searchsorted(self._depths, level, side="right")
            shift = self._height - 1 - level
            base = sorted_starts[first_symbol]
            children = codes[base:] >> shift
            bits = BitVector((children & 1).astype(bool))

            prefixes = self._codes[first_symbol:] >> shift
            nodes = np.arange(prefixes[0], prefixes[-1] + 1)
            starts = sorted_starts[first_symbol + run_offsets(prefixes)[:-1]]
            parent_starts = starts[(nodes & ~1) - nodes[0]] - base
            ones = bits.rank(parent_starts)
            self._levels.append(
                (
                    base,
                    bits,
                    nodes[0],
                    starts - np.where(nodes & 1, ones, parent_starts - ones),
                )
            )
            codes[self._descend(level, children, np.arange(base, len(codes)))] = codes[
                base:
            ].copy()

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the symbol's occurrences before each position."""
        depths = self._depths[symbols]
        order = np.argsort(depths, kind="stable")
        codes = self._codes[symbols[order]]
        mapped = positions.take(order, axis=-1)
        for level, first_active in enumerate(np.cumsum(np.bincount(depths))[:-1]):
            children = codes[first_active:] >> (self._height - 1 - level)
            mapped[..., first_active:] = self._descend(
                level, children, mapped[..., first_active:]
            )
        result = np.empty_like(mapped)
        result[..., order] = mapped
        return result

    def _descend(
        self, level: int, children: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        base, bits, first_child, child_offsets = self._levels[level]
        level_positions = positions - base
        ones = bits.rank(level_positions)
        return child_offsets[children - first_child] + np.where(
            children & 1, ones, level_positions - ones
        )


class MinTree:
    """A segment tree for range minima and nearest smaller values. Node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, values: np.ndarray):
        self._leaves = width = 1 << len(values).bit_length()
        self._nodes = nodes = np.zeros(2 * width, values.dtype)
        nodes[width : width + len(values)] = values
        while width > 1:
            nodes[width // 2 : width] = np.minimum(
                nodes[width : 2 * width : 2], nodes[width + 1 : 2 * width : 2]
            )
            width //= 2

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._nodes[positions + self._leaves]

    def any_below(
        self, starts: np.ndarray, ends: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[start, end)`` contains a value below its limit."""
        found = np.zeros(len(starts), bool)
        pending = np.flatnonzero(starts < ends)
        left = starts[pending] + self._leaves
        right = ends[pending] + self._leaves
        while len(pending):
            found[pending] = hit = (
                np.minimum(self._nodes[left], self._nodes[right - 1]) < limits[pending]
            )
            left, right = (left + 1) >> 1, right >> 1
            unresolved = np.flatnonzero((left < right) & ~hit)
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
        return found

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, rightwards: bool
    ) -> np.ndarray:
        """Search from each position (inclusive) for the nearest index with a value below its limit. One must exist."""
        nodes = positions + self._leaves
        step = 1 if rightwards else -1
        to_descend = pending = np.flatnonzero(self._nodes[nodes] >= limits)
        while len(pending):
            adjacent = nodes[pending] + step
            nodes[pending] = adjacent = adjacent >> ((adjacent & 1) ^ rightwards)
            pending = pending[self._nodes[adjacent] >= limits[pending]]
        while len(to_descend := to_descend[nodes[to_descend] < self._leaves]):
            near_child = 2 * nodes[to_descend] + (not rightwards)
            nodes[to_descend] = near_child + step * (
                self._nodes[near_child] >= limits[to_descend]
            )
        return nodes - self._leaves


class FMIndex:
    """An FM-index of passages, built from their concatenated ``words``, their ``lengths`` and their ``doc_ids``."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray):
        self._words, word_ids = np.unique(words, return_inverse=True)
        # Terminate each passage with a separator, which has its own vocabulary id.
        text = np.full(len(words) + len(lengths), len(self._words))
        text[expand_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)] = word_ids
        self._symbols = np.argsort(np.argsort(-np.bincount(text), kind="stable"))
        text = self._symbols[text]
        suffix_array, lcp = _sort_rotations(text, int(lengths.max()) + 1)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._shared = MinTree(lcp)
        self._documents, doc_ranks = np.unique(doc_ids, return_inverse=True)
        self._ages = MinTree(
            np.repeat(doc_ranks.astype(np.int32), lengths + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        words: np.ndarray,
        lengths: np.ndarray,
        doc_ids: np.ndarray,
        at_least: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word, among indexed documents with a smaller id.

        Values below ``at_least`` may be reported as 0, since a search stops once it can no longer reach that length.
        """
        word_ids = np.minimum(np.searchsorted(self._words, words), len(self._words) - 1)
        symbols = self._symbols[word_ids]
        in_vocab = self._words[word_ids] == words
        doc_ranks = np.searchsorted(self._documents, doc_ids)
        starts = lengths_to_offsets(lengths)[:-1]

        statistics = np.zeros(len(words), np.int32)
        matched = np.zeros(len(lengths), np.int64)
        unread = lengths.copy()
        intervals = np.repeat([[0], [self._size]], len(lengths), axis=1)
        active = np.arange(len(lengths))
        while len(
            active := active[
                (unread[active] > 0) & (unread[active] + matched[active] >= at_least)
            ]
        ):
            word_pos = starts[active] + unread[active] - 1
            extended = self._transform.sorted_places(
                symbols[word_pos], intervals.take(active, axis=1)
            )
            can_extend = in_vocab[word_pos] & self._ages.any_below(
                *extended, doc_ranks[active]
            )
            intervals[:, active[can_extend]] = extended[:, can_extend]
            matched[active] += can_extend
            statistics[word_pos] = matched[active] * can_extend

            retry = ~can_extend & (matched[active] > 0)
            unread[active] -= ~retry
            intervals[:, active[retry]], matched[active[retry]] = self._parents(
                *intervals[:, active[retry]]
            )
        return statistics

    def _parents(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent suffix intervals and their longest common prefix (LCP) lengths."""
        depths = np.maximum(self._shared[starts], self._shared[ends])
        intervals = np.repeat([[0], [self._size]], len(starts), axis=1)
        non_root = np.flatnonzero(depths)
        intervals[0, non_root] = self._shared.nearest_below(
            starts[non_root], depths[non_root], rightwards=False
        )
        intervals[1, non_root] = self._shared.nearest_below(
            ends[non_root], depths[non_root], rightwards=True
        )
        return intervals, depths


def _sort_rotations(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rotations by at least ``depth`` symbols using prefix doubling. Return the sort order and the LCP array."""
    size = len(text)
    ranks = [text.astype(np.int32)]
    span = 1
    while span < depth:
        rank_pairs = ranks[-1].astype(np.int64) * size + np.roll(ranks[-1], -span)
        order = np.argsort(rank_pairs)
        ranks.append(np.empty(size, np.int32))
        ranks[-1][order] = np.cumsum(run_start_mask(rank_pairs[order])) - 1
        span *= 2
    lcp = np.zeros(size, np.int64)
    for rank in reversed(ranks):
        prev_rank, next_rank = (
            rank.take(starts + lcp[1:], mode="wrap")
            for starts in (order[:-1], order[1:])
        )
        lcp[1:] += span * (prev_rank == next_rank)
        span //= 2
    return order, lcp.astype(np.min_scalar_type(lcp.max()))
