"""Blocking keys for 64-bit fingerprints, based on the binary Golay code. Nearby fingerprints always share a key.

The Golay code is a perfect code: each 23-bit word decodes to exactly one of 4,096 codewords within Hamming distance 3.
A word and its one-bit neighbors decode to either one or six distinct codewords. Two words within distance 2 have such
a neighbor in common, and therefore share a codeword.

Each fingerprint is split into segments A, B and C. A key combines a nearby codeword of one segment with exact bits
from the others. For any distribution of up to four differing bits, at least one key type still matches:

    differing in A   implies                            codeword of   exact bits
    0                B or C has at most 2               that segment  A
    1 or 2           B and C have at most 3 in total    A             two of five blocks of B and C
    3 or 4           B and C have at most 1 in total    that segment  the other segment

This yields about 70 keys of at least 28 bits, so unrelated fingerprints rarely collide, even among billions.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
MAX_DISTANCE = 4
UNUSED = -1


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _bitmask(bits) -> int:
    return sum(1 << int(bit) for bit in bits)


def _corrections() -> np.ndarray:
    """Build a lookup table from each syndrome to the error patterns (up to six) that yield nearby codewords."""
    error_patterns = np.array(
        [
            _bitmask(bits)
            for weight in range(4)
            for bits in combinations(range(WORD_BITS), weight)
        ]
    )
    syndrome_table = error_patterns[np.argsort(compute_syndromes(error_patterns))]
    bit_flips = error_patterns[: WORD_BITS + 1]
    patterns = np.sort(
        bit_flips
        ^ syndrome_table[
            np.arange(len(syndrome_table))[:, None] ^ compute_syndromes(bit_flips)
        ]
    )
    patterns[:, 1:][patterns[:, 1:] == patterns[:, :-1]] = UNUSED
    return np.sort(patterns)[:, -6:]


class GolayKeyGenerator:
    """Generates blocking keys so that fingerprints within Hamming distance `max_distance` share at least one."""

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
        a, b, c = SEGMENTS
        blocks = np.array_split([*b, *c], max_distance + 1)
        self._kinds = [(b, _bitmask(a)), (c, _bitmask(a))]
        self._kinds += [
            (a, _bitmask([*first, *second]))
            for first, second in combinations(blocks, 2)
        ]
        if max_distance > 2:
            self._kinds += [(b, _bitmask(c)), (c, _bitmask(b))]
        self._corrections = _corrections()

    def nearby_codewords(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word positions and the 12-bit indices of their nearby codewords."""
        patterns = self._corrections[compute_syndromes(words)]
        rows, slots = np.nonzero(patterns != UNUSED)
        return rows, (words[rows] ^ patterns[rows, slots]) >> CHECK_BITS

    def __call__(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of keys and their fingerprints, both as signed 64-bit integers."""
        decoded = {
            bits: self.nearby_codewords(
                fingerprints >> bits.start & _bitmask(range(len(bits)))
            )
            for bits in SEGMENTS
        }
        keys, key_fingerprints = [], []
        for key_type, (segment, exact_mask) in enumerate(self._kinds):
            rows, indices = decoded[segment]
            key_fingerprints.append(fingerprints[rows])
            # Replace the decoded segment with the key type and codeword index.
            segment_code = (key_type << INDEX_BITS | indices) << segment.start
            keys.append(
                key_fingerprints[-1] & np.uint64(exact_mask).view(np.int64)
                | segment_code
            )
        return np.concatenate(keys), np.concatenate(key_fingerprints)
