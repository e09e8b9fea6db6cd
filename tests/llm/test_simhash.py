"""Tests for Golay-code bucket keys and SimHash near-duplicate grouping."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    HASH_COLLISION_TEXTS,
    count_row_occurrences,
    documents,
    odd_rows,
    prose,
    with_conflicting_columns,
)
from wattloom.llm import simhash
from wattloom.llm.golay import GolayKeyGenerator
from wattloom.llm.partitioning import with_salt, steps
from wattloom.llm.simhash import (
    _link_within_buckets,
    drop_near_duplicates,
    near_duplicate_groups,
)


def collect_unsigned_groups(groups_df) -> Counter:
    return Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups_df.collect()
    )


def replace_word(text: str, index: int) -> str:
    words = text.split()
    return " ".join([*words[:index], f"edit{index}", *words[index + 1 :]])


def make_similar_fingerprints(size: int, wavering_bits: int) -> list[int]:
    """Generate distinct fingerprints that differ only at a few random bit positions, simulating near duplicates."""
    rng = np.random.default_rng(0)
    bit_masks = 1 << rng.choice(63, wavering_bits, replace=False)
    original = rng.integers(2**62)
    flips = (
        rng.choice(1 << wavering_bits, (size, 1), replace=False)
        >> np.arange(wavering_bits)
        & 1
    )
    return (flips @ bit_masks ^ original).tolist()


@pytest.fixture
def roots_of(spark, monkeypatch):
    """Provide a function returning each fingerprint's component root and the number of tile-pair rows."""
    original_tile_pairs = simhash._tile_pairs
    row_counts = []

    def spy_tile_pairs(*args):
        tile_pairs_df = original_tile_pairs(*args)
        row_counts.append(tile_pairs_df.count())
        return tile_pairs_df

    def find_roots(fingerprints, bucket_rows):
        with steps(spark) as materialize:
            roots_df = simhash._find_components(
                spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
                4,
                bucket_rows,
                materialize,
            )
            return (
                dict(zip(fingerprints, fingerprints)) | dict(roots_df.collect()),
                row_counts.pop(),
            )

    monkeypatch.setattr(simhash, "_tile_pairs", spy_tile_pairs)
    return find_roots


def test_each_word_has_one_or_six_nearby_codewords():
    rows, indices = GolayKeyGenerator(4).nearby_codewords(np.arange(0, 1 << 23, 97))
    assert set(np.bincount(rows)) == {1, 6}
    assert set(indices) == set(range(4096))


@pytest.mark.parametrize("distance", range(5))
def test_fingerprints_at_max_hamming_distance_share_a_key(distance):
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    key_generator = GolayKeyGenerator(distance)
    original = np.random.default_rng(distance).integers(-(2**63), 2**63, 1)
    for batch in np.array_split(
        flip_masks.view(np.int64) ^ original, 1 + len(flip_masks) // 20_000
    ):
        keys, row_indices = key_generator(batch)
        assert len(
            np.unique(row_indices[np.isin(keys, key_generator(original)[0])])
        ) == len(batch)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = GolayKeyGenerator(4)(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) - len(np.unique(keys)) < 5e-6 * 20_000**2 / 2


def test_key_generator_rejects_unsupported_distance():
    with pytest.raises(ValueError):
        GolayKeyGenerator(5)


def test_buckets_may_span_batches():
    table = pa.table(
        {
            "key": [1, 1, 1, 2, 2, 2, 2, 2, 2, 2, 3, 3],
            "node": [0, 255, 1, *range(10, 17), 32, 33],
        }
    )
    actual = pa.Table.from_batches(
        _link_within_buckets(table.to_batches(2), max_distance=1, limit=3)
    ).to_pylist()
    assert [(row["node"], row["parent"]) for row in actual if row["key"] is None] == [
        (1, 0),
        (33, 32),
    ]
    assert [row["node"] for row in actual if row["key"] == 2] == list(range(10, 17))


@pytest.mark.parametrize("bucket_rows", [2048, 8])
def test_groups_match_brute_force_regardless_of_tile_size(spark, bucket_rows):
    rows = [
        (100 * cluster + variant, replace_word(prose(cluster, 200), 2 * variant))
        for cluster in range(4)
        for variant in range(60)
    ]
    expected = brute_force.simhash_groups(rows)
    assert 4 < len({group_id for *_, group_id in expected}) < 150
    assert (
        collect_unsigned_groups(
            near_duplicate_groups(documents(spark, rows), bucket_rows=bucket_rows)
        )
        == expected
    )


def test_dense_cluster_is_connected_without_tile_pairs(roots_of):
    fingerprints = make_similar_fingerprints(20_000, wavering_bits=16)
    assert roots_of(fingerprints, bucket_rows=64) == (
        dict.fromkeys(fingerprints, min(fingerprints)),
        0,
    )


def test_sparse_cluster_components_match_brute_force(roots_of):
    fingerprints = make_similar_fingerprints(700, wavering_bits=23)
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= 4
    ]
    roots, tile_pair_row_count = roots_of(fingerprints, bucket_rows=2)
    assert (
        roots == brute_force.components(fingerprints, edges) and tile_pair_row_count > 0
    )


def test_tile_pairs_cover_all_outlier_pairs_and_skip_core_only_pairs(spark):
    core_nodes, outliers = range(400), range(400, 425)
    hot_bucket_df = with_salt(
        spark.range(outliers.stop).selectExpr("7L AS key", "id AS node"), "node"
    )
    roots_df = spark.range(1, core_nodes.stop).selectExpr("id AS node", "0L AS root")
    tile_pairs_df = simhash._tile_pairs(hot_bucket_df, roots_df, bucket_rows=20)
    buckets = [
        sorted(nodes)
        for _, nodes in tile_pairs_df.groupBy("key")
        .agg({"node": "collect_list"})
        .collect()
    ]
    candidate_pairs = {pair for nodes in buckets for pair in combinations(nodes, 2)}
    assert candidate_pairs >= {
        (other, outlier) for outlier in outliers for other in range(outlier)
    }
    assert all(nodes[-1] in outliers for nodes in buckets)


def test_assigns_group_to_every_edge_case_row(spark):
    rows = [
        *odd_rows(),
        (8, "ONE"),
        (9, "a b c"),
        (10, "A\tB\n\nC "),
        (11, "a b c d e"),
        (12, "É"),
        (13, "é"),
    ]
    actual = collect_unsigned_groups(
        near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    )
    assert actual == brute_force.simhash_groups(rows)
    assert {(1, 0, 1), (2, 0, 1), (3, 0, 1), (None, 0, 1)} <= actual.keys()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, [*odd_rows(), (0, "ONE")]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_occurrences(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [0, 1, 5, 6, 7, 7, None, -(2**62), 2**62]
    )
    assert deduplicated_df.first()[-len(CONFLICTING_COLUMNS) :] == tuple(
        CONFLICTING_COLUMNS
    )


def test_deduplication_keeps_distinct_texts_with_null_ids(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(None, text) for text in HASH_COLLISION_TEXTS])
    )
    assert count_row_occurrences(deduplicated_df, "text") == Counter(
        zip(HASH_COLLISION_TEXTS)
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
