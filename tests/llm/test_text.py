"""Tests for text splitting and partitioning utilities."""

from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, xxhash64

from tests.llm import brute_force
from tests.llm.corpus import count_row_occurrences, documents, odd_rows, words_of
from wattloom.llm.arrays import sliding_window_reduce, union_sets
from wattloom.llm.components import connected_components
from wattloom.llm.partitioning import (
    NUM_SALTS,
    explode_salts,
    running_total,
    with_salt,
    salt_bitmask_agg,
    steps,
)
from wattloom.llm.text import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    Words,
    chunk_slices,
    hash_phrases,
    sanitize_text,
    word_count,
)

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.text("ab \t\n\r\x0b\x1cé 😀"), min_size=2))
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(texts)[1:])
    indices = np.arange(words.offsets[-1])
    decoded_words = [word.decode() for word in words.phrases(indices, indices + 1)]
    assert [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts[1:]))


@hypothesis_settings
@given(st.lists(st.integers(0, 99)), st.integers(1, 12))
def test_sliding_window_reduce_matches_brute_force(values, width):
    assert sliding_window_reduce(np.array(values), width, np.minimum).tolist() == list(
        map(min, brute_force.windows(values, width))
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_sets_uses_smallest_member_as_root(edges):
    assert dict(
        enumerate(union_sets(np.arange(20), *np.array(edges).T))
    ) == brute_force.components(range(20), edges)


def test_chunks_are_bounded_without_splitting_texts():
    texts = pa.array(["a", "x" * 2 * CHUNK_BYTES, *[""] * (CHUNK_ROWS + 1)])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts)] == [
        (0, 1),
        (1, 2),
        (2, 2050),
        (2050, 2051),
    ]


def test_spark_word_count_and_hash_match_python_implementations(spark):
    docs_df = documents(spark, odd_rows()).select(
        "text", word_count("text"), xxhash64(sanitize_text("text"))
    )
    for text, count, digest in docs_df.collect():
        assert count == len(words_of(text))
        assert digest == hash_phrases([(text or "").encode()]).view(np.int64)[0]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    assert (
        spark.range(1).select(sanitize_text(lit(b"a\xff").cast("string"))).first()[0]
        == "a�"
    )


def test_salting_spreads_hot_key_without_replicating_small_group(spark):
    salted_df = with_salt(
        spark.range(3000).select("id", least("id", lit(1)).alias("key")), "id"
    )
    replicated_df = explode_salts(salted_df.groupBy("key").agg(salt_bitmask_agg()))
    assert count_row_occurrences(replicated_df, "key") == {(0,): 1, (1,): NUM_SALTS}
    assert salted_df.join(replicated_df, ["key", "salt"]).count() == 3000


def test_running_total_accumulates_across_blocks(spark):
    input_df = spark.range(60).selectExpr("id", "id % 2 AS side", "id DIV 7 AS block")
    actual = dict(
        running_total(input_df, col("id"), ["side"], "block", ["id"])
        .select("id", "running_total")
        .collect()
    )
    groups = range(0, 60, 2), range(1, 60, 2)
    assert actual == {
        row_id: total
        for group in groups
        for row_id, total in zip(group, accumulate(group))
    }


def test_connected_components_span_tasks(spark):
    chain = Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2000, 2001),
        (2000, 2001),
    ]
    table = pa.table({"node": list(map(max, edges)), "parent": list(map(min, edges))})
    with steps(spark) as materialize:
        actual = dict(
            connected_components(
                materialize(spark.createDataFrame(table)), materialize, task_links=100
            ).collect()
        )
    expected = brute_force.components([node for edge in edges for node in edge], edges)
    assert actual == {node: root for node, root in expected.items() if node != root}
