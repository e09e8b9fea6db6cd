"""Tests for tokenization, chunking and minimum bin slack packing."""

import math
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    odd_rows,
    with_conflicting_columns,
)
from wattloom.llm import subwords
from wattloom.llm.corpus import PACKING_TOKENIZER
from wattloom.llm.packing import (
    TOKEN_DTYPE,
    _CachingTokenizer,
    assemble_sequences,
    tokenize_and_chunk,
    solve_subset_sum,
    pack,
    plan_bins,
)
from wattloom.llm.subwords import tokenizer_file

TEXT_FRAGMENTS = [
    *"  \n\n\t\xa0\u3000\x1c.,!É😀",
    "  ",
    "'s",
    "word",
    "word",
    "12",
    "<|endoftext|>",
]
HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 4), max_size=5)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return _CachingTokenizer(tokenizer.to_str())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(
    tokenizer, encoder, texts
):
    ids, offsets = encoder(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_word_cache_resets_when_full(monkeypatch):
    cache_misses = []
    cache = subwords.WordCache(lambda words: cache_misses.extend(words) or words)
    assert (
        cache(pa.array(["a b b"]))[0]
        == cache(pa.array(["a b"]))[0]
        == cache_misses
        == ["a", " b"]
    )
    monkeypatch.setattr(subwords, "CACHE_BYTES", 1)
    assert cache(pa.array(["a"]))[0] == cache_misses[2:] == ["a"]


def test_rejects_tokenizer_whose_tokens_can_span_words(spark):
    with pytest.raises(ValueError):
        tokenize_and_chunk(documents(spark, []), tokenizer_file("word_bpe_49k.json"), 2)


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_solution_is_optimal(histogram, capacity):
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    subset = solve_subset_sum(histogram, capacity)
    assert subset <= Counter(histogram)
    assert sum(subset.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_plan_fills_bins_that_greedy_longest_first_would_not():
    assert list(plan_bins({3: 2, 2: 4}, 7)) == [(Counter({3: 1, 2: 2}), 2)]


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    counts = np.random.default_rng(0).poisson(1e8 * np.exp(-np.arange(1024) / 500))
    histogram = dict(enumerate(counts.tolist(), 1))
    plan = list(plan_bins(histogram, 1024))
    packed_counts = Counter()
    for pattern, n_bins in plan:
        assert sum(pattern.elements()) <= 1024
        packed_counts.update(
            {
                length: count_per_bin * n_bins
                for length, count_per_bin in pattern.items()
            }
        )
    assert packed_counts == histogram and len(plan) < 5000
    assert (
        sum(n_bins for _, n_bins in plan)
        < 1.001 * sum(length * count for length, count in histogram.items()) / 1024
    )


def test_edge_case_rows_round_trip_through_contiguous_sequences(spark, tokenizer):
    rows = [
        *odd_rows(),
        *((size, "a" + " a" * (size - 2)) for size in (1023, 1024, 1025, 2048)),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -1024)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                chunk_index,
                start,
                end - start,
                np.array(ids[start:end], TOKEN_DTYPE).tobytes(),
            ] += 1

    packed_df = pack(
        tokenize_and_chunk(
            with_conflicting_columns(documents(spark, rows)),
            tokenizer_file(PACKING_TOKENIZER),
            2,
        )
    )
    chunks = packed_df.orderBy("offset").collect()
    sequences = assemble_sequences(packed_df).collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected
    assert len(sequences) == math.ceil(sum(chunk.length for chunk in chunks) / 1024)
    for sequence in sequences:
        sequence_chunks = [
            chunk for chunk in chunks if chunk.sequence_id == sequence.sequence_id
        ]
        assert [chunk.offset + chunk.length for chunk in sequence_chunks] == list(
            accumulate(sequence.lengths)
        )
        assert (
            sequence.ids == b"".join(chunk.ids for chunk in sequence_chunks)
            and sum(sequence.lengths) <= 1024
        )


def test_placement_of_equal_length_chunks_is_independent_of_partitioning(spark):
    chunks_df = spark.range(900).selectExpr(
        "id AS row", "if(id % 3 = 0, 4, 3) AS length", "'old' AS offset", "1 AS each"
    )
    placements = count_row_occurrences(pack(chunks_df, 10))
    assert placements == count_row_occurrences(pack(chunks_df.repartition(5), 10))
    assert {row[-2:] for row in placements} == set(product(range(300), [0, 4, 7]))


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError):
        pack(spark.range(1).selectExpr(f"int({length}) AS length"), 10)


def test_empty_input_returns_no_sequences(spark):
    assert pack(
        tokenize_and_chunk(documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 2)
    ).isEmpty()
