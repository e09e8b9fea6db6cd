"""Tests for source mixing targets and weighted fair queueing."""

from collections import Counter
from itertools import accumulate, cycle

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    HASH_COLLISION_TEXTS,
    count_row_occurrences,
    documents,
    odd_rows,
    with_conflicting_columns,
    words_of,
)
from wattloom.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
    source_targets,
)

CYCLIC_MIX_CONFIG = MixConfig(cyclic_weights(1, 2, 3))
SOURCES = ["B", "a", "a", "a", "a", "a", "b", "é", "￿", "😀", None]
ROWS = [
    (n, "word " * (1 + n * 7 % (3 if n % 11 == 6 else 40)), None, SOURCES[n % 11])
    for n in range(660)
]


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, ROWS), CYCLIC_MIX_CONFIG).collect()


def test_redistributes_budget_until_no_target_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 890, "d": 50, None: 0}
    weights = {"a": 4, "b": 2, "c": 2, "d": 0, None: 1}
    sources_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    for budget, expected in [(1.0, [30, 300, 720, 0, 0]), (9.0, [30, 300, 2670, 0, 0])]:
        result = source_targets(
            sources_df, MixConfig(named_weights(weights), budget)
        ).select("source", "target")
        assert dict(result.collect()) == pytest.approx(dict(zip(sizes, expected)))


def test_weights_follow_code_point_order_and_targets_are_met_within_one_document(plan):
    sizes = {
        source: sum(len(words_of(row[1])) for row in ROWS if row[3] == source)
        for source in SOURCES
    }
    expected = brute_force.compute_source_targets(
        sizes, dict(zip(sizes, cycle([1, 2, 3]))), sum(sizes.values()), 3
    )
    assert expected["b"] == 3 * sizes["b"]
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    for source, target in expected.items():
        source_rows = [row for row in plan if row.source == source]
        copy_counts = {row.taken / row.size for row in source_rows}
        assert abs(sum(row.taken for row in source_rows) - target) <= 40
        assert copy_counts <= {0, 1, 2, 3} and max(copy_counts) - min(copy_counts) <= 1


def test_mix_is_contiguous_within_budget_and_proportional_in_every_prefix(plan):
    stream = sorted(
        (position, row.size, row.source) for row in plan for position in row.positions
    )
    targets = {row.source: row.target for row in plan}
    budget = sum(row.size for row in plan)
    ends = list(accumulate(size for _, size, _ in stream))
    assert [position for position, *_ in stream] == [
        0,
        *ends[:-1],
    ] and budget - 40 < ends[-1] <= budget
    running_totals = Counter()
    for (_, size, source), end in zip(stream, ends):
        running_totals[source] += size
        assert all(
            abs(running_totals[name] - target * end / budget) <= 80
            for name, target in targets.items()
        )


def test_plan_is_independent_of_partitioning_and_varies_by_seed(spark, plan):
    def get_positions(rows):
        return {row.doc_id: row.positions for row in rows}

    reordered_df = documents(spark, ROWS[::-1]).repartition(3)
    assert get_positions(
        plan_mix(reordered_df, CYCLIC_MIX_CONFIG).collect()
    ) == get_positions(plan)
    assert get_positions(
        plan_mix(reordered_df, MixConfig(CYCLIC_MIX_CONFIG.weights, seed=1)).collect()
    ) != get_positions(plan)


def test_plans_and_upsamples_edge_case_rows_preserving_columns(spark):
    docs = with_conflicting_columns(documents(spark, odd_rows()))
    config = MixConfig(CYCLIC_MIX_CONFIG.weights, budget=2.0)
    rows_with_size = [
        (doc_id, text, len(words_of(text))) for doc_id, text in odd_rows()
    ]
    assert count_row_occurrences(
        plan_mix(docs, config), "doc_id", "size", "taken"
    ) == Counter((n, size, 2 * size) for n, _, size in rows_with_size)
    mixed_df = mix_documents(docs, config, position="place")
    assert mixed_df.columns == [*docs.columns, "place"]
    assert count_row_occurrences(mixed_df, "doc_id", "text") == Counter(
        2 * [(doc_id, text) for doc_id, text, size in rows_with_size if size]
    )
    assert set(count_row_occurrences(mixed_df, "place").values()) == {1}


def test_distinguishes_rows_with_duplicate_ids(spark):
    non_empty_rows = [
        (1, "web", None, None),
        *((None, text, None, None) for text in HASH_COLLISION_TEXTS),
    ]
    mixed_df = mix_documents(
        documents(spark, [(1, None, None, "web"), *non_empty_rows]), CYCLIC_MIX_CONFIG
    )
    assert count_row_occurrences(
        mixed_df, "doc_id", "text", "lang", "source"
    ) == Counter(non_empty_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert count_row_occurrences(
        plan_mix(documents(spark, rows), CYCLIC_MIX_CONFIG), "target", "taken"
    ) == Counter([(0, 0)] * len(rows))
