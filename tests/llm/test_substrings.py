"""Tests for the FM-index and its use in removing repeated passages."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    HASH_COLLISION_TEXTS,
    count_row_occurrences,
    documents,
    odd_rows,
    prose,
    with_conflicting_columns,
)
from wattloom.llm.arrays import sizes_to_offsets
from wattloom.llm.fm_index import FMIndex
from wattloom.llm.substrings import SearchConfig, remove_repeated_passages

COLUMNS = ("doc_id", "n_words", "n_removed", "text")
PASSAGES = st.lists(
    st.tuples(st.integers(-3, 3), st.text("abc", min_size=1, max_size=40)),
    min_size=1,
    max_size=12,
)


def build_index(passages):
    doc_ids = np.array([doc_id for doc_id, _ in passages])
    texts = [text for _, text in passages]
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1]
    offsets = sizes_to_offsets(list(map(len, texts)))
    return FMIndex(symbols, offsets, doc_ids), symbols, offsets, doc_ids


def occurs_in_earlier_document(passages, doc_id, substring):
    return any(substring in text for other_id, text in passages if other_id < doc_id)


@settings(deadline=None, database=None)
@given(PASSAGES)
def test_matching_statistics_measure_longest_suffix_found_in_earlier_documents(
    passages,
):
    index, symbols, offsets, doc_ids = build_index(passages)
    expected = [
        sum(
            occurs_in_earlier_document(passages, doc_id, text[pos:])
            for pos in range(len(text))
        )
        for doc_id, text in passages
    ]
    assert (
        index.matching_statistics(symbols, offsets[:-1], offsets[1:], doc_ids).tolist()
        == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(PASSAGES, st.integers(1, 5))
def test_bisection_finds_every_long_match(passages, min_length):
    index, symbols, offsets, doc_ids = build_index(passages)
    matches = index.long_matches(symbols, offsets, doc_ids, min_length)
    assert {
        (passage_index, pos)
        for passage_index, start, end in matches.T
        for pos in range(start, end)
    } == {
        (passage_index, pos + offset)
        for passage_index, (doc_id, text) in enumerate(passages)
        for pos in range(len(text) - min_length + 1)
        if occurs_in_earlier_document(passages, doc_id, text[pos : pos + min_length])
        for offset in range(min_length)
    }


def test_removes_repeats_of_at_least_fifty_words_and_keeps_first_occurrence(spark):
    shared_words = prose("shared", 120).split()
    rows = [
        (5, " ".join(shared_words)),
        (6, " ".join(["start", *shared_words[:49], "end"])),
        (7, "\n".join(["start", *shared_words[:50], "gap", *shared_words[60:], "end"])),
        (8, " ".join(shared_words[:50]).upper()),
        (9, " ".join([prose("own", 60)] * 2)),
    ]
    removed_spans = dict(
        remove_repeated_passages(documents(spark, rows))
        .select("doc_id", "removed")
        .collect()
    )
    assert removed_spans == {5: [], 6: [], 7: [(0, 51), (52, 112)], 8: [], 9: []}


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(),
        SearchConfig(anchor_passages=2, shard_passages=5),
        SearchConfig(window=7, anchor_words=2),
    ],
    ids=repr,
)
def test_passage_removal_matches_brute_force(spark, search):
    rng = Random(1)
    blocks = [prose(size, size) for size in (20, 35, 49, 50, 64, 130)] + [
        "la " * 140,
        "tick tock " * 70,
    ]
    parts = (
        [rng.choice([*blocks, prose((doc, part), 9)]) for part in range(3)]
        for doc in range(90)
    )
    rows = list(zip(rng.sample(range(1000), 90), map(" ".join, parts)))
    rows += [(2000 + copy_index, rows[0][1]) for copy_index in range(70)]
    result_df = remove_repeated_passages(documents(spark, rows), search)
    assert count_row_occurrences(
        result_df, *COLUMNS
    ) == brute_force.remove_duplicate_substrings(rows, search.window)


def test_returns_result_for_every_edge_case_row(spark):
    rows = [
        *odd_rows(),
        (0, prose("twice", 70)),
        (-1, prose("two texts", 80)),
        (9, prose("no id", 60)),
    ]
    rows.append((2**62 + 1, prose("long", 3000)))
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    )
    assert count_row_occurrences(
        result_df, *COLUMNS
    ) == brute_force.remove_duplicate_substrings(rows)


def test_removal_does_not_affect_other_texts_with_same_doc_id(spark):
    rows = [(1, HASH_COLLISION_TEXTS[0]), *((2, text) for text in HASH_COLLISION_TEXTS)]
    result_df = remove_repeated_passages(documents(spark, rows), SearchConfig(window=3))
    assert count_row_occurrences(
        result_df, *COLUMNS
    ) == brute_force.remove_duplicate_substrings(rows, 3)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
