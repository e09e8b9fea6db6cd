"""A compressed full-text index (FM-index) over one shard of passages, with batched pattern search."""

from __future__ import annotations

import numpy as np

from wattloom.llm.arrays import sizes_to_offsets, run_ids

SEPARATOR = 0


class WaveletTree:
    """Stores a sequence of small integers as one bit vector per level, with a precomputed rank every 64 bits.

    Each level's nodes are stored contiguously, left children first, so traversal needs no pointers.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols >> bit & 1).astype(bool)
            blocks = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            block_ranks = sizes_to_offsets(np.bitwise_count(blocks)).astype(np.int32)
            self._levels.append(
                (blocks, block_ranks, len(symbols) - int(block_ranks[-1]))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of smaller elements plus each symbol's occurrences before its position.

        Levels split on the least significant bit first, so the leaves end up in sorted order.
        """
        prefix_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        for bit, (blocks, block_ranks, n_zeros) in enumerate(self._levels):
            block_ids = positions >> 6
            ranks = block_ranks.take(block_ids) + np.bitwise_count(
                blocks.take(block_ids) & prefix_masks.take(positions & 63)
            )
            positions = np.where(symbols >> bit & 1, n_zeros + ranks, positions - ranks)
        return positions


class MinimumTree:
    """Segment tree for checking whether the minimum of a range is below a bound."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return whether each half-open range `[low, high)` contains a value below its bound."""
        found = np.zeros(len(low), bool)
        query_ids = np.arange(len(low))
        for values in self._levels:
            is_pending = (low < high) & ~found[query_ids]
            query_ids = query_ids[is_pending]
            low = low[is_pending]
            high = high[is_pending]
            if not len(query_ids):
                break
            found[query_ids] = (
                np.minimum(values[low], values[high - 1]) < bounds[query_ids]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text` by prefix doubling. Separators sort first, ordered by position."""
    size = len(text)
    keys = np.where(text == SEPARATOR, np.arange(size) - size, text)
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        ranks = np.empty(size, np.int64)
        ranks[order] = sizes_to_offsets(np.diff(keys[order]) != 0)
        if ranks[order[-1]] == size - 1:
            return order
        keys = ranks * size + np.roll(ranks, -prefix_length)
        prefix_length = prefix_length * 2


class FMIndex:
    """Stores the Burrows-Wheeler transform of passages in a wavelet tree, along with each suffix's owner ID.

    Neither the text nor its suffix array is retained. Passages are given as concatenated non-negative `symbols`,
    delimited by `offsets`, with one integer per passage in `owner_ids`.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray
    ) -> None:
        text = np.insert(symbols + 1, offsets[1:], SEPARATOR)
        suffixes = suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._owners, ranks = np.unique(owner_ids, return_inverse=True)
        ranks = ranks.astype(np.min_scalar_type(len(owner_ids)))
        self._suffix_owners = MinimumTree(
            ranks[run_ids(offsets + np.arange(len(offsets)))][suffixes]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owner_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of each span's longest suffix found in a passage with an owner ID below its limit.

        Runs backward search, vectorized across all spans of `symbols`. Symbols must belong to the indexed alphabet.
        """
        lengths = np.zeros(len(ends), np.int64)
        bounds = np.searchsorted(self._owners, owner_limits)
        active = np.flatnonzero(starts < ends)
        ranges = np.tile([[0], [self._size]], len(active))
        while len(active):
            positions = ends[active] - lengths[active] - 1
            ranges = self._transform.sorted_position(symbols[positions] + 1, ranges)
            matched = self._suffix_owners.any_below(*ranges, bounds[active])
            lengths[active] += matched
            can_extend = matched & (positions > starts[active])
            active = active[can_extend]
            ranges = ranges.compress(can_extend, axis=1)
        return lengths

    def long_matches(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owner_limits: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Return text indices, starts and ends of intervals covering exactly the matches of at least `min_length` symbols.

        The start of the longest match is non-decreasing in its end position. Matching statistics are therefore
        computed at the end of each text and then by bisection, only where the start can still differ.
        """
        text_ids = np.flatnonzero(np.diff(offsets) >= min_length)
        # End positions from `low` to `high` are unresolved; their matches start between `min_start` and `max_start`.
        min_start = offsets[text_ids]
        high = offsets[text_ids + 1]
        low = min_start + min_length
        max_start = high
        probe = high
        matches = [np.empty((3, 0), np.int64)]
        while len(text_ids):
            start = probe - self.matching_statistics(
                symbols, min_start, probe, owner_limits[text_ids]
            )
            matches.append(
                np.stack(
                    [text_ids, start - offsets[text_ids], probe - offsets[text_ids]]
                )[:, probe - start >= min_length]
            )
            halves = np.hstack(
                [
                    [text_ids, low, probe - 1, min_start, start],
                    [text_ids, probe + 1, high, start, max_start],
                ]
            )
            text_ids, low, high, min_start, max_start = halves
            np.maximum(low, min_start + min_length, out=low)
            text_ids, low, high, min_start, max_start = halves[
                :, (low <= high) & (min_start < max_start)
            ]
            probe = (low + high) // 2
        return np.hstack(matches)
