"""Utilities for processing Spark text columns as flat arrays of bytes, code points or words.

Texts are passed to Python in Arrow batches and processed in chunks of about a megabyte. A text is never split across
chunks, so a task's memory use is bounded by the chunk size or by its longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
)
from xxhash import xxh64_intdigest

from wattloom.llm.arrays import sizes_to_offsets

WORD = r"[^\x20\x09-\x0D]+"
SPACE = 0x20
HASH_SEED = 42
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 11


def word_count(text: Column | str) -> Column:
    """Count the words in a text using only built-in Spark functions. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as downstream tasks expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text_chunks(
    chunk_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `chunk_fn` to chunks of `sanitize_text` output in an Arrow UDF. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(texts[rows]) for rows in chunk_slices(texts, chunk_bytes)]
        )

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of at most `chunk_bytes`. A larger text gets its own slice."""
    offsets, start = utf8_bytes(texts)[1], 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right"))
            - 1
        )
        end = min(max(max_end, start + 1), start + CHUNK_ROWS)
        yield slice(start, end)
        start = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and each text's offset into it."""
    _, offsets, data = texts.buffers()
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the byte ranges between offsets. The inverse of `utf8_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Add a leading and a trailing space to each text."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return pc.binary_join_element_wise(empty, texts, empty, space)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and each text's offset into them."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: the concatenated word bytes, with one space after each word.
        starts: the byte offset of each word in `data`.
        offsets: the word offset of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        data, offsets = utf8_bytes(pad_with_spaces(texts))
        in_word = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
        after_word = np.roll(in_word, 1) & ~in_word
        keep_mask = in_word | after_word
        data = data[keep_mask]
        ends = np.flatnonzero(after_word[keep_mask])
        data[ends] = SPACE
        return cls(
            data,
            np.concatenate([[0], ends + 1]),
            np.searchsorted(np.flatnonzero(after_word), offsets),
        )

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words."""
        return from_utf8_bytes(self.data, self.starts).dictionary_encode()

    def phrases(self, start: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each range, joined by single spaces. Ranges must be non-empty."""
        data = self.data.tobytes()
        return (
            data[low:high]
            for low, high in zip(self.starts[start].data, (self.starts[end] - 1).data)
        )


def hash_phrases(phrases: Iterable[bytes]) -> np.ndarray:
    """Return the XXH64 hash of each phrase. Matches Spark's `xxhash64`, but unsigned."""
    return np.fromiter(map(xxh64_intdigest, phrases, repeat(HASH_SEED)), np.uint64)
