"""Per-word tokenization cache. Subword tokenizers ignore a word's context, so each distinct word is tokenized once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import filterfalse, islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa

from wattloom.llm.text import SPACE, from_utf8_bytes, utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Bytes that can start a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = {*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3}
VISIBLE_ASCII = range(0x21, 0x7F)
ALL_BYTES = frozenset(range(256))
# Larger chunks have a higher share of duplicate words, which need no cache lookup.
WORD_CHUNK_BYTES = 4 << 20
WORDS_PER_CALL = 1 << 10
CACHE_BYTES = 96 << 20
ENTRY_BYTES = 128


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file on the submitting machine. `directory` defaults to `$TOKENIZER_DIR`."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory) / name


def splits_at_punctuation(tokens: Iterable[str]) -> bool:
    """Return True if no token crosses a line break or contains a letter followed by a comma or a full stop."""
    return not any(map(re.compile(r"[A-Za-z][,.]|.\n|\n.").search, tokens))


class WordCache:
    """Splits texts into words and caches each word's `tokenize` result, up to about `CACHE_BYTES` per task.

    Text is split before a single space that is followed by non-whitespace. Neither byte-level BPE nor SentencePiece
    has a token that crosses such a boundary. With `at_punctuation`, text is also split around single line breaks and
    before commas and full stops that follow a letter, which halves the number of distinct words. Concatenating the
    words reproduces the original text.
    """

    def __init__(
        self,
        tokenize: Callable[[Sequence[str]], Iterable],
        at_punctuation: bool = False,
    ) -> None:
        self._tokenize = tokenize
        self._at_punctuation = at_punctuation
        self._known, self._size = {}, 0

    def __call__(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the results for the distinct words, each word's index into them, and each text's word offset."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for split_points in (offsets, *self._cuts(data)):
            is_boundary[split_points] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_utf8_bytes(data, boundaries).dictionary_encode()
        words = (
            encoded.dictionary.view(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

        if self._size > CACHE_BYTES:
            self._known, self._size = {}, 0
        cache_misses = filterfalse(self._known.__contains__, words)
        while batch := list(islice(cache_misses, WORDS_PER_CALL)):
            self._known.update(zip(batch, self._tokenize(batch)))
            self._size += ENTRY_BYTES * len(batch) + 4 * sum(map(len, batch))
        return (
            list(map(self._known.get, words)),
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _cuts(self, data: np.ndarray) -> Iterator[np.ndarray]:
        def find_delimiters(
            delimiters: bytes, before: Collection[int], after: Collection[int]
        ) -> np.ndarray:
            positions = np.concatenate(
                [
                    np.flatnonzero(data[1:-1] == delimiter) + 1
                    for delimiter in delimiters
                ]
            )
            may_precede, may_follow = (
                np.isin(np.arange(256), list(allowed)) for allowed in (before, after)
            )
            return positions[
                may_precede[data[positions - 1]] & may_follow[data[positions + 1]]
            ]

        yield find_delimiters(
            b" ", ALL_BYTES - {SPACE}, ALL_BYTES - WHITESPACE_LEAD_BYTES
        )
        if self._at_punctuation:
            line_breaks = find_delimiters(
                b"\n", VISIBLE_ASCII, ALL_BYTES - WHITESPACE_LEAD_BYTES
            )
            yield from (
                line_breaks,
                line_breaks + 1,
                find_delimiters(b",.", ascii_letters.encode(), ALL_BYTES),
            )
