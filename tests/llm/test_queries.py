"""End-to-end tests for the named queries and the pipeline on a full corpus."""

import math
import zlib
from collections import Counter
from hashlib import sha256
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    odd_rows,
    with_conflicting_columns,
    words_of,
)
from wattloom.llm import queries
from wattloom.llm.corpus import Corpus
from wattloom.statements import SQL_DIR, StatementRegistry
from wattloom.storage.scratch import materialize


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def column(data_dir):
    """Return a function that reads a column into a dict keyed by the table's first column."""

    def read_column(table_name, column_name):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


@pytest.fixture(scope="module")
def texts(column):
    return column("documents", "text")


def test_quality_verdicts_have_exact_statistics_and_match_held_out_labels(
    spark, data_dir, texts, column
):
    result = queries.quality_verdicts(spark, data_dir).collect()
    labels = column("labels", "quality")
    assert {row.doc_id: row[1:6] for row in result} == {
        n: brute_force.statistics(text) for n, text in texts.items()
    }
    held_out_rows = [
        row
        for row in result
        if row.doc_id in labels and zlib.crc32(b"%d" % row.doc_id) % 4 == 2
    ]
    is_correct = [
        row.kept == labels[row.doc_id] for row in held_out_rows if not row.base_failed
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_quality_scores_match_held_out_labels(spark, data_dir, column):
    result = queries.quality_scores(spark, data_dir).collect()
    labels = column("labels", "quality")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct) > 0


def test_document_languages_match_held_out_labels(spark, data_dir, column):
    result = queries.document_languages(spark, data_dir).collect()
    languages = column("documents", "lang")
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in result if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_simhash_groups_match_brute_force(spark, data_dir, texts):
    expected = {
        (n, f"{fingerprint:016x}", component_id): 1
        for n, fingerprint, component_id in brute_force.simhash_groups(
            list(texts.items())
        )
    }
    assert count_row_occurrences(queries.simhash_groups(spark, data_dir)) == expected


def test_repeated_passages_match_brute_force_and_sql(spark, data_dir, texts):
    expected = {
        (*fields, digest(deduped_text)): 1
        for *fields, deduped_text in brute_force.remove_duplicate_substrings(
            list(texts.items())
        )
    }
    result = queries.repeated_passages(spark, data_dir)
    assert count_row_occurrences(result) == expected
    statement = StatementRegistry(SQL_DIR).standalone("repeated_passages")
    assert_same_rows(result.toArrow(), run_sql(statement, data_dir, ["documents"]))


def test_embedding_neighbours_have_high_recall(spark, data_dir, column):
    vectors = {
        vec_id: vector
        for vec_id, vector in column("embeddings", "embedding").items()
        if vector
    }
    expected = brute_force.neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    result = count_row_occurrences(
        queries.embedding_neighbours(spark, data_dir), "query_id", "vec_id"
    )
    assert len(result) == len(expected)
    assert sum(
        (query_id, vec_id) in result for (query_id, _), (vec_id, _) in expected.items()
    ) >= 0.95 * len(expected)


def test_packed_pieces_use_near_minimal_sequence_count(spark, data_dir, texts):
    result = queries.packed_pieces(spark, data_dir).collect()
    assert {row.doc_id for row in result} == texts.keys()
    assert len({row.sequence_id for row in result}) <= 1.005 * math.ceil(
        sum(row.length for row in result) / 1024
    )


def test_source_mix_targets_match_brute_force(spark, data_dir, texts, column):
    sources = column("documents", "source")
    sizes = Counter()
    for doc_id, source in sorted(
        sources.items(), key=lambda item: (item[1] is None, item[1])
    ):
        sizes[source] += len(words_of(texts[doc_id]))
    expected = brute_force.compute_source_targets(
        sizes, dict(zip(sizes, cycle([1, 2, 3]))), sizes.total(), 3
    )
    result = queries.source_mix(spark, data_dir).collect()
    assert {row.doc_id: row.target for row in result} == pytest.approx(
        {n: expected[sources[n]] for n in texts}
    )
    assert (
        0
        <= sizes.total() - sum(row.taken for row in result)
        < max(row.size for row in result)
    )


def test_token_counts_are_bounded_by_word_and_byte_counts(spark, data_dir, texts):
    token_counts = dict(queries.unigram_token_counts(spark, data_dir).collect())
    assert all(
        len(words_of(text)) <= token_counts[n] <= len((text or "").encode()) + 1
        for n, text in texts.items()
    )


def test_each_pipeline_stage_applies_its_transformation(spark, data_dir):
    results = [Corpus(spark, data_dir)["documents"]]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, deduped, redacted, mixed, packed = (
        result.collect() for result in results
    )

    assert set(filtered) < set(raw) and len(filtered) > 0.8 * len(raw)
    groups = brute_force.simhash_groups([row[:2] for row in filtered])
    assert sorted(row.doc_id for row in deduped) == sorted(
        {component_id for *_, component_id in groups}
    )
    rows_without_secrets = {
        row for row in deduped if not brute_force.find_rule_spans(row.text)
    }
    assert rows_without_secrets < set(redacted) and len(redacted) == len(deduped)
    assert all(
        row.n_chars == len(row.text) and not brute_force.find_rule_spans(row.text)
        for row in redacted
    )
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.fixture
def unlabelled(tmp_path):
    """Return a corpus directory with an empty labels table."""
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "stage, n_documents",
    list(zip(dict(corpus_pipeline.STAGES).values(), [13, 9, 13, 9, 13])),
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, unlabelled, stage, n_documents
):
    docs = with_conflicting_columns(documents(spark, odd_rows()))
    result = stage(spark, docs, unlabelled)
    if stage is corpus_pipeline.pack_sequences:
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert len(result.collect()) == n_documents


@pytest.mark.parametrize(
    "rows, packed", [(odd_rows, {4, 5, 6, 7, None, -(2**62), 2**62}), (list, set())]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, unlabelled, rows, packed
):
    with_conflicting_columns(documents(spark, rows())).write.parquet(
        f"{unlabelled}/documents.parquet"
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.run(spark, unlabelled).select("doc_id").collect()
    } == packed
