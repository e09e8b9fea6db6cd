"""Hashed n-gram count features for the linear quality models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattloom.llm.arrays import (
    hash_pairs,
    run_ids,
    run_offsets,
    run_sums,
    sliding_window_reduce,
)
from wattloom.llm.text import Words, code_points, hash_phrases, pad_with_spaces

# A row index within a chunk of texts and a column index are packed together into 32 bits.
HASH_BITS = 20
NUM_FEATURES = 1 << HASH_BITS


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix with `NUM_FEATURES` columns."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the column indices and values of each row."""
        return zip(
            np.split(self.columns, self.offsets[1:-1]),
            np.split(self.values, self.offsets[1:-1]),
        )

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` by row, given one value per stored entry."""
        return run_sums(entries, self.offsets, float)


@dataclass(frozen=True)
class NgramConfig:
    """N-gram lengths to count for each of three representations of a text.

    Attributes:
        words: word n-gram lengths. Case and punctuation are preserved.
        characters: character n-gram lengths, in code points.
        echoes: repeat-distance n-gram lengths. Each word is replaced by the log-scale distance to its previous
            occurrence, so repetitive text produces the same features regardless of vocabulary.
    """

    words: tuple[int, ...] = (1, 2)
    characters: tuple[int, ...] = (1, 3)
    echoes: tuple[int, ...] = (3, 12)

    def counts(self, texts: pa.Array) -> SparseRows:
        """Return hashed n-gram counts for one chunk of texts, with one row per text."""
        words = Words.of(texts)
        encoded = words.encoded()
        word_ids = encoded.indices.to_numpy()
        representations = [
            (
                hash_phrases(encoded.dictionary.to_pylist())[word_ids],
                words.offsets,
                self.words,
            ),
            (*code_points(pad_with_spaces(texts)), self.characters),
            (
                _repeat_distance_buckets(word_ids, words.offsets),
                words.offsets,
                self.echoes,
            ),
        ]
        packed_keys = [np.empty(0, np.uint32)]
        for symbols, offsets, lengths in representations:
            symbols = symbols.astype(np.uint64)
            row_bits = run_ids(offsets, np.uint32) << HASH_BITS
            for length in lengths:
                hashes = hash_pairs(
                    sliding_window_reduce(symbols, length, hash_pairs),
                    np.uint64(len(packed_keys)),
                )
                start_rows = row_bits[: len(hashes)]
                end_rows = row_bits[length - 1 :]
                packed_keys.append(
                    (start_rows | (hashes >> 64 - HASH_BITS).astype(np.uint32))[
                        start_rows == end_rows
                    ]
                )
        packed_keys = np.sort(np.concatenate(packed_keys))
        key_offsets = run_offsets(packed_keys)
        packed_keys = packed_keys[key_offsets[:-1]]
        offsets = np.searchsorted(
            packed_keys, np.arange(len(texts) + 1, dtype=np.uint32) << HASH_BITS
        )
        return SparseRows(
            offsets,
            packed_keys & NUM_FEATURES - 1,
            np.diff(key_offsets).astype(np.float32),
        )

    def indicators(self, texts: pa.Array) -> SparseRows:
        """Return a binary version of `counts`, broadcasting the value 1 to save memory."""
        counts = self.counts(texts)
        return counts._replace(
            values=np.broadcast_to(np.float32(1), counts.values.shape)
        )


def _repeat_distance_buckets(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the same text, or 0 if none."""
    sorted_keys = np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids)))
    positions = sorted_keys[1:] & 0xFFFFFFFF
    distances = np.diff(sorted_keys)
    is_repeat = distances <= positions - offsets[run_ids(offsets)][positions]
    buckets = np.zeros(len(word_ids), np.uint8)
    buckets[positions[is_repeat]] = np.frexp(distances[is_repeat])[1]
    return buckets
