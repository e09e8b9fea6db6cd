"""Tests for the quality rules and both quality models, using deliberately corrupted texts as low-quality samples."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    count_row_occurrences,
    documents,
    odd_rows,
    prose,
    with_conflicting_columns,
)
from wattloom.llm.ngrams import NgramConfig
from wattloom.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    dual_coordinate_descent,
    log_count_ratios,
    train_quality_classifier,
)
from wattloom.llm.quality_rules import (
    STATISTIC_COLUMNS,
    _compute_text_statistics,
    apply_quality_rules,
    train_logistic_model,
)
from wattloom.llm.training import SampleBound, sample_labelled_docs

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
]


def make_labelled_rows(ids):
    """Generate (id, text, quality) rows. Every fourth text is corrupted and labelled as low quality."""
    clean_rows = ((doc_id, prose(doc_id, 25 + doc_id * 37 % 300)) for doc_id in ids)
    return [
        (n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text), int(n % 4 > 0))
        for n, text in clean_rows
    ]


def tables(spark, rows):
    labels_df = spark.createDataFrame(
        [(doc_id, quality) for doc_id, _, quality in rows], "doc_id long, quality int"
    )
    return documents(spark, [row[:2] for row in rows]), labels_df


@pytest.fixture(scope="module")
def logistic(spark):
    return train_logistic_model(*tables(spark, make_labelled_rows(range(200))))


@pytest.fixture(scope="module")
def classifier(spark):
    return train_quality_classifier(*tables(spark, make_labelled_rows(range(200))))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a b c ", "a ", "é#", "\n", " ", "\r", "\x1c"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_statistics_match_brute_force(texts):
    assert list(zip(*_compute_text_statistics(pa.array(texts), 8))) == list(
        map(brute_force.statistics, texts)
    )


def test_rules_reject_texts_under_twenty_words_or_over_thirty_percent_repetition(
    spark, logistic
):
    def make_repetitive_text(n_filler_words):
        return " ".join(
            [prose("refrain", 15), prose("verse", n_filler_words), prose("refrain", 15)]
        )

    texts = [
        prose(0, 19),
        prose(0, 20),
        make_repetitive_text(70),
        make_repetitive_text(69),
        prose(1, 99).upper(),
    ]
    result = apply_quality_rules(documents(spark, enumerate(texts)), logistic).orderBy(
        "doc_id"
    )
    expected = [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
        (False, False),
    ]
    assert result.select("base_failed", "kept").collect() == expected


@pytest.mark.parametrize("name", ["logistic", "classifier"])
def test_models_generalize_to_unseen_texts(request, name):
    _, texts, labels = zip(*make_labelled_rows(range(1000, 1200)))
    probabilities = (
        request.getfixturevalue(name).probabilities(pa.array(texts)).to_numpy()
    )
    assert np.abs(probabilities - labels).max() < 0.3


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["", "a b a b a", "é", prose(0, 30), prose(0, 30)]
    for (columns, counts), text in zip(
        NgramConfig().counts(pa.array(texts)).each(), texts, strict=True
    ):
        expected = NgramConfig().counts(pa.array([text]))
        assert (columns.tolist(), counts.tolist()) == (
            expected.columns.tolist(),
            expected.values.tolist(),
        )


def test_scores_full_text_without_truncation(classifier):
    text = prose(0, 3000)
    clean_score, corrupted_score = classifier.probabilities(
        pa.array([text, f"{text} {prose(1, 9000).upper()}"])
    ).to_pylist()
    assert clean_score > 0.7 > corrupted_score


def test_log_count_ratios_match_class_sign_and_are_zero_without_evidence():
    rows = np.array([[0, 2]] * 7 + [[3, 2]] + [[1, 2]] * 4)
    assert np.sign(log_count_ratios(rows, np.arange(12) < 8)[:5]).tolist() == [
        1,
        -1,
        0,
        0,
        0,
    ]


def test_coordinate_descent_finds_max_margin_hyperplane():
    # The unit vectors are (0.6, 0.8, 0) and (0, 0, 1), so the separating hyperplane's normal is their difference.
    rows = [np.array([0, 1]), np.array([0, 1]), np.array([2])]
    scales = np.array([3.0, 4.0, 2.0])
    weights, bias = dual_coordinate_descent(
        rows, scales, np.array([True, True, False]), 10, tolerance=1e-7
    )
    assert (*weights / scales, bias) == pytest.approx((0.6, 0.8, -1, 0), abs=1e-4)


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, [*odd_rows(), *((n, "x" * 100) for n in range(10, 110))])
    )
    edge_case_labels = [
        (1, 0),
        (4, 1),
        (4, 0),
        (5, None),
        (6, 1),
        (6, 1),
        (None, 1),
        (999, 1),
        (2, 7),
        (2**62, 1),
    ]
    result = sample_labelled_docs(
        docs,
        spark.createDataFrame(edge_case_labels, "doc_id long, quality int"),
        SampleBound(),
    )
    assert sorted(zip(*result.to_pydict().values())) == [
        ("", False),
        (prose("twice", 70), True),
    ]
    labels_df = spark.range(10, 110).selectExpr("id AS doc_id", "1 AS quality")
    assert [
        len(sample_labelled_docs(docs, labels_df, bound))
        for bound in (SampleBound(7), SampleBound(99, 2550))
    ] == [7, 25]


@pytest.mark.parametrize("quality, score", [([], 1), ([1, 1], 1), ([0], 0)])
def test_empty_or_single_class_labels_produce_constant_score(spark, quality, score):
    model = train_quality_classifier(
        *tables(spark, [(n, "text", label) for n, label in enumerate(quality)])
    )
    assert model.probabilities(pa.array(["", "other text"])).to_pylist() == [
        score,
        score,
    ]


def test_computes_statistics_and_verdicts_for_edge_case_rows(spark, logistic):
    result = apply_quality_rules(
        with_conflicting_columns(documents(spark, odd_rows())), logistic
    )
    assert count_row_occurrences(result, "doc_id", *STATISTIC_COLUMNS) == Counter(
        (n, *brute_force.statistics(text)) for n, text in odd_rows()
    )
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_scores_edge_case_rows_and_filters_by_prediction(spark, classifier):
    docs = with_conflicting_columns(
        documents(spark, [*odd_rows(), (8, prose(8, 50).upper())])
    )
    predictions = classify_quality(docs, classifier).collect()
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert len({row.score for row in predictions if row.doc_id in (1, 2)}) == 1
    filtered_df = drop_low_quality(docs, classifier)
    assert filtered_df.columns == docs.columns
    assert count_row_occurrences(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in predictions if row.predicted
    )
    assert {row.doc_id: row.predicted for row in predictions}.items() >= {
        (6, 1),
        (8, 0),
        (2**62, 1),
    }


def test_empty_input_returns_no_rows(spark, logistic, classifier):
    assert apply_quality_rules(documents(spark, []), logistic).isEmpty()
    assert classify_quality(documents(spark, []), classifier).isEmpty()
