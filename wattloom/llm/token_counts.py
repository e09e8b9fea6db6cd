"""Count unigram tokenizer tokens without materializing them."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wattloom.llm.arrays import run_sums
from wattloom.llm.subwords import WORD_CHUNK_BYTES, WordCache, splits_at_punctuation
from wattloom.llm.text import map_text_chunks

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """A unigram vocabulary.

    Attributes:
        scores: the score of each piece. Spaces are encoded as `WORD_START` and may only appear at the start of a piece.
        byte_fallback: whether unknown characters count as one token per byte. Otherwise consecutive unknown
            characters merge into one token, and the space must be a piece so that merging stops at word boundaries.
        model: the serialized SentencePiece model used to normalize text first. If None, text is not normalized.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    model: bytes | None = None

    def __post_init__(self) -> None:
        if multiword_pieces := [
            piece
            for piece in self.scores
            if re.search(f"[^{WORD_START}]{WORD_START}", piece)
        ]:
            raise ValueError(
                f"pieces may not span words, as {multiword_pieces[0]!r} does"
            )
        if not self.byte_fallback and WORD_START not in self.scores:
            raise ValueError(f"without byte fallback, {WORD_START} must be a piece")

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Vocabulary:
        """Load the non-special pieces and their stored scores from a model file, regardless of model type."""
        model_bytes = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_bytes)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model_bytes)


class TokenCounter:
    """Count tokens by running Viterbi over Aho-Corasick matches, tracking counts instead of backpointers.

    Scores are summed in double precision, and ties go to the path with the longer last piece, matching the unigram
    model in `tokenizers`. SentencePiece breaks ties the same way but sums in single precision, so it can miss the
    best path next to a piece with a very large penalty.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._words = WordCache(
            lambda words: (
                self.count_word(word.replace(" ", WORD_START)) for word in words
            ),
            at_punctuation=vocabulary.byte_fallback
            and splits_at_punctuation(vocabulary.scores),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._vocabulary.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._vocabulary.model)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in a chunk."""
        if self._vocabulary.model:
            texts = pa.array(
                [self._model.normalize(text) for text in texts.to_pylist()], texts.type
            )
        counts, word_indices, offsets = self._words(
            pc.replace_substring(texts, WORD_START, " ")
        )
        return pa.array(run_sums(np.array(counts, np.int64)[word_indices], offsets))

    def count_word(self, word: str) -> int:
        """Return the number of pieces in the highest-scoring segmentation of a normalized word."""
        scores, counts, unknown_end = [0.0], [0], None
        # Matches are ordered by end position, then longest first.
        matches = self._automaton.iter(word)
        no_match = (None, None)
        match_end, match = next(matches, no_match)
        for position, char in enumerate(word):
            best_score, count, length = -math.inf, 0, 0
            while match_end == position:
                length, score = match
                if (path_score := scores[-length] + score) > best_score:
                    best_score = path_score
                    count = counts[-length] + 1
                match_end, match = next(matches, no_match)
            if (
                length != 1
                and (path_score := scores[-1] + self._unknown_score) > best_score
            ):
                n_tokens = (
                    len(char.encode())
                    if self._vocabulary.byte_fallback
                    else unknown_end != position
                )
                best_score = path_score
                count = counts[-1] + n_tokens
                unknown_end = position + 1
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the full-text token count `n_tokens` for each row, in one pass without a shuffle.

    No BOS or EOS token is added, and special token strings are treated as plain text. Null or empty text has zero
    tokens. Duplicate rows and rows with a null id are each counted. Empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        map_text_chunks(
            TokenCounter(vocabulary), "long", "text", WORD_CHUNK_BYTES
        ).alias("n_tokens"),
    )
