"""Tests for hyperdimensional language profiles, using synthetic languages."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    count_row_occurrences,
    documents,
    odd_rows,
    prose,
    with_conflicting_columns,
)
from wattloom.llm.language import (
    NgramEncoder,
    identify_language,
    train_language_profiles,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "да не ко ми рус".split(),
}


def make_language_samples(ids, n_words):
    return [
        (doc_id, prose(doc_id, n_words, LANGUAGES[lang]), lang)
        for doc_id in ids
        for lang in LANGUAGES
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    edge_cases = [
        (1, None, "aa"),
        (2, "1234", "no letters"),
        (None, "unlabelled words", None),
    ]
    return train_language_profiles(
        with_conflicting_columns(
            documents(spark, make_language_samples(range(10), 100) + edge_cases)
        )
    )


def test_text_vector_is_sum_of_products_of_rotated_letter_vectors():
    def encode_letter(char):
        return NgramEncoder(length=1).bind(np.array([[ord(char)]]))[0]

    normalized = " abab é ab "
    trigram_counts = Counter(zip(normalized, normalized[1:], normalized[2:]))
    expected = sum(
        math.ceil(count**0.5)
        * np.roll(encode_letter(a), 2)
        * np.roll(encode_letter(b), 1)
        * encode_letter(c)
        for (a, b, c), count in trigram_counts.items()
    )
    assert (
        NgramEncoder()
        .bundle(pa.array(["x", "ABab, É\n12 ab", "y"]), np.arange(3))[1]
        .tolist()
        == expected.tolist()
    )


def test_identifies_unseen_texts_even_if_languages_differ_only_in_letter_order(
    spark, profiles
):
    rows = make_language_samples(range(100, 150), 12)
    assert profiles.languages == tuple(LANGUAGES)
    result = identify_language(
        documents(spark, [(n, text, "wrong") for n, (_, text, _) in enumerate(rows)]),
        profiles,
    )
    assert count_row_occurrences(result, "doc_id", "lang_pred") == Counter(
        enumerate(lang for *_, lang in rows)
    )


def test_assigns_language_or_und_to_edge_case_rows(spark, profiles):
    rows = [*odd_rows(), (8, "12 ² ... 😀"), (9, "漢")]
    result = identify_language(
        with_conflicting_columns(documents(spark, rows)), profiles
    ).collect()
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert {(row.doc_id, row.score) for row in result if row.lang_pred == "und"} == {
        (n, 0) for n in (1, 2, 3, 8, None)
    }
    assert {row.lang_pred for row in result if row.doc_id in (6, 7, 2**62)} == {"aa"}


def test_breaks_language_ties_alphabetically(spark):
    tied_profiles = train_language_profiles(
        documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    )
    assert tied_profiles.nearest(pa.array(["same words"])).to_pylist() == [
        {"lang_pred": "yy", "score": pytest.approx(1)}
    ]


def test_empty_training_set_predicts_und_and_empty_input_returns_no_rows(
    spark, profiles
):
    empty_profiles = train_language_profiles(documents(spark, []))
    assert identify_language(
        documents(spark, [(1, "words")]), empty_profiles
    ).collect() == [(1, "und", 0)]
    assert identify_language(documents(spark, []), profiles).isEmpty()
