"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. An n-gram vector *binds* its letter vectors by rotating each by its
distance from the end and multiplying them elementwise. A text vector *bundles* (sums) its n-gram vectors, and a
language profile bundles its text vectors. Profile size is therefore independent of alphabet and corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, posexplode

from wattloom.llm.arrays import (
    number_pairs,
    run_ids,
    run_offsets,
    sliding_window_reduce,
)
from wattloom.llm.text import (
    SPACE,
    chunk_slices,
    code_points,
    pad_with_spaces,
    map_text_chunks,
    sanitize_text,
)

UNDETERMINED = "und"
# Maximum number of n-gram vectors held in memory at once.
BLOCK_SIZE = 512


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes n-grams of `length` lowercase letters as vectors of size `dimensions`.

    Each run of non-letters collapses to a single space that marks a word boundary.
    """

    dimensions: int = 2048
    length: int = 3

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum a chunk's n-gram vectors by group, given the zero-based group ID of each text.

        Each n-gram is weighted by the square root of its count in the text, rounded up, so repeated phrases do not
        dominate. All terms are integers, so the result does not depend on summation order.
        """
        letters, text_ids = _extract_letters(texts)
        ngram_ids = sliding_window_reduce(letters, self.length, number_pairs)
        ngram_starts = np.zeros(ngram_ids.max(initial=-1) + 1, np.int64)
        ngram_starts[ngram_ids] = np.arange(len(ngram_ids))
        start_text_ids = text_ids[: len(ngram_ids)]
        end_text_ids = text_ids[self.length - 1 :]
        pair_keys = np.sort(
            (ngram_ids.astype(np.int64) << 32 | start_text_ids)[
                start_text_ids == end_text_ids
            ]
        )
        offsets = run_offsets(pair_keys)
        pair_ngrams = pair_keys[offsets[:-1]] >> 32
        pair_groups = group_ids[pair_keys[offsets[:-1]] & 0xFFFFFFFF]
        weights = np.ceil(np.sqrt(np.diff(offsets)))

        bundles = np.zeros((group_ids.max() + 1, self.dimensions), np.float32)
        for start in range(0, len(ngram_starts), BLOCK_SIZE):
            vectors = self.bind(
                letters[
                    ngram_starts[start : start + BLOCK_SIZE, None]
                    + np.arange(self.length)
                ]
            )
            block_slice = slice(
                *np.searchsorted(pair_ngrams, [start, start + BLOCK_SIZE])
            )
            flat_indices = (
                pair_groups[block_slice] * len(vectors)
                + pair_ngrams[block_slice]
                - start
            )
            counts = np.bincount(
                flat_indices, weights[block_slice], len(bundles) * len(vectors)
            ).astype(np.float32)
            bundles += counts.reshape(len(bundles), -1) @ vectors
        return bundles.astype(float)

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as a vector. A set bit represents -1, so multiplication becomes XOR."""
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        digests = b"".join(
            shake_128(chr(letter).encode()).digest(-(-self.dimensions // 8))
            for letter in alphabet
        )
        bits = np.unpackbits(
            np.frombuffer(digests, np.uint8).reshape(len(alphabet), -1),
            axis=1,
            count=self.dimensions,
        )
        rotated = [
            np.packbits(np.roll(bits, shift, axis=1), axis=1)
            for shift in reversed(range(self.length))
        ]
        bound = np.bitwise_xor.reduce(
            [table[letters] for table, letters in zip(rotated, letter_ids.T)]
        )
        return (
            1 - 2 * np.unpackbits(bound, axis=1, count=self.dimensions).view(np.int8)
        ).astype(np.float32)


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted `languages`, each with a unit-length prototype vector."""

    encoder: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def nearest(self, texts: pa.Array) -> pa.Array:
        """Return the most similar language and its cosine similarity for each text in a chunk."""
        vectors = self.encoder.bundle(texts, np.arange(len(texts)))
        norms = np.linalg.norm(vectors, axis=1)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            is_nonzero = norms > 0
            similarities = (
                np.einsum("td,ld->tl", vectors[is_nonzero], self.prototypes)
                / norms[is_nonzero, None]
            )
            predictions[is_nonzero] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[is_nonzero] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def train_language_profiles(
    docs: DataFrame, encoder: NgramEncoder = NgramEncoder()
) -> LanguageProfiles:
    """Train one prototype per `lang` by summing its `text` vectors. Rows with no language or no letters are ignored.

    Each task pre-aggregates to one vector per language, so a dominant language does not skew the shuffle.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                languages = batch["lang"][rows].dictionary_encode()
                bundles = encoder.bundle(
                    batch["text"][rows], languages.indices.to_numpy()
                )
                for language, bundle in zip(languages.dictionary.to_pylist(), bundles):
                    sums[language] += bundle.astype(np.int64)
        if sums:
            yield pa.record_batch({"lang": list(sums), "bundle": list(sums.values())})

    labeled_docs = docs.filter(isnotnull("lang")).select(
        "lang", sanitize_text("text").alias("text")
    )
    partial_sums = labeled_docs.mapInArrow(
        compute_partial_sums, "lang string, bundle array<long>"
    ).select("lang", posexplode("bundle"))
    totals = (
        partial_sums.groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .filter("total != 0")
        .toArrow()
    )
    languages, rows = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    prototypes = np.zeros((len(languages), encoder.dimensions))
    prototypes[rows, totals["pos"].to_numpy()] = totals["total"].to_numpy()
    return LanguageProfiles(
        encoder,
        tuple(languages),
        prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's `doc_id`, predicted language (`lang_pred`) and cosine similarity clipped at 0 (`score`).

    Predictions use the full text and no other column. Ties go to the first language in sorted order. Null texts and
    texts with no letters get `und` with score 0, as do all texts if `profiles` is empty. Duplicate rows and rows with
    a null ID each get a prediction. Empty input returns no rows.
    """
    prediction = map_text_chunks(
        profiles.nearest, "lang_pred string, score double", "text"
    )
    return docs.select("doc_id", prediction.alias("nearest")).select(
        "doc_id", "nearest.*"
    )


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters, with single spaces around each run of letters, and their text indices."""
    codes, offsets = code_points(pad_with_spaces(texts))
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lowercase_table = np.zeros(distinct_codes[-1] + 1, np.int32)
    lowercase_table[distinct_codes] = [
        ord(char.lower()[0]) if char.isalpha() else SPACE
        for char in map(chr, distinct_codes)
    ]
    letters = lowercase_table.take(codes)
    keep_mask = (letters != SPACE) | (np.roll(letters, 1) != SPACE)
    keep_mask[offsets[:-1]] = True
    return letters[keep_mask], run_ids(offsets, np.int32)[keep_mask]
