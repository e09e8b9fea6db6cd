"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from wattloom.llm import neighbours
from wattloom.llm.neighbours import (
    SearchConfig,
    chi_square_quantile,
    find_nearest_neighbours,
    compute_recall,
)

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def arrow(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def collect_by_rank(df):
    return {
        (query_id, rank): (vec_id, score)
        for query_id, rank, vec_id, score in df.collect()
    }


def assert_same_neighbours(actual, expected):
    assert {key: vec_id for key, (vec_id, _) in actual.items()} == {
        key: vec_id for key, (vec_id, _) in expected.items()
    }
    assert all(
        actual[key][1] == pytest.approx(score, abs=1e-14)
        for key, (_, score) in expected.items()
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 16) == pytest.approx(32.000, abs=1e-3)
    with pytest.raises(ValueError):
        chi_square_quantile(0.9, 7)


def test_full_confidence_is_exact_and_default_has_high_recall(spark):
    vectors = dict(enumerate(np.random.default_rng(0).standard_normal((6000, 48))))
    df = spark.createDataFrame(arrow(vectors.items()))
    queries_df = df.filter("vec_id % 50 = 0")
    exact_df = find_nearest_neighbours(
        df, queries_df, SearchConfig(confidence=1, shard_rows=500, block_rows=50)
    )
    assert_same_neighbours(
        collect_by_rank(exact_df), brute_force.neighbours(vectors, range(0, 6000, 50))
    )
    assert compute_recall(find_nearest_neighbours(df, queries_df), exact_df) >= 0.97
    assert (
        compute_recall(
            find_nearest_neighbours(df, queries_df, SearchConfig(confidence=0.01)),
            exact_df,
        )
        < 0.9
    )


def test_prunes_most_candidates_when_vectors_are_clustered(monkeypatch):
    rng = np.random.default_rng(0)
    verified_counts = []
    verify = neighbours._TopKCandidates.verify
    vectors = rng.standard_normal((100, 32)).repeat(
        40, axis=0
    ) + 0.1 * rng.standard_normal((4000, 32))
    shard = (
        arrow(enumerate(vectors))
        .append_column("width", [[32] * 4000])
        .append_column("shard", [[0] * 4000])
    )
    monkeypatch.setattr(
        neighbours._TopKCandidates,
        "verify",
        lambda *args: (verified_counts.append(args[-1].sum()), verify(*args)),
    )
    result = neighbours._search_cell(
        shard, shard[::40], SearchConfig(), chi_square_quantile(0.97, 16)
    )
    assert (
        len(result) == 500
        and (
            result["vec_id"].to_numpy() // 40 == result["query_id"].to_numpy() // 40
        ).all()
    )
    assert sum(verified_counts) < 0.05 * 100 * 4000


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = {
        vec_id: [0.1, 0.7, -0.3] if vec_id % 3 else [vec_id, 1.0, 2.0]
        for vec_id in range(3000)
    }
    df = spark.createDataFrame(arrow(vectors.items()))
    result = collect_by_rank(
        find_nearest_neighbours(df, df.filter("vec_id IN (2, 2999)"))
    )
    assert [result[2, rank][0] for rank in range(1, 6)] == [1, 4, 5, 7, 8]
    assert [result[2999, rank][0] for rank in range(1, 6)] == [1, 2, 4, 5, 7]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
        (3, [1.0, 2.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            arrow([*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])])
        )
    )
    expected = brute_force.neighbours({0: [1, 0], 1: [1, 1], 2: [-1, 0]}, range(3))
    assert_same_neighbours(collect_by_rank(find_nearest_neighbours(df, df)), expected)


def test_empty_input_returns_no_neighbours(spark):
    empty_df = spark.createDataFrame(arrow([]))
    one_row_df = spark.createDataFrame(arrow([(1, [1.0])]))
    assert (
        find_nearest_neighbours(empty_df, one_row_df).isEmpty()
        and find_nearest_neighbours(one_row_df, empty_df).isEmpty()
    )
