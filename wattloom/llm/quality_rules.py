"""Quality filtering by fixed rules on text statistics, followed by a calibrated logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.llm.arrays import number_pairs, run_ids, run_sums, sliding_window_reduce
from wattloom.llm.calibration import sigmoid
from wattloom.llm.ngrams import NUM_FEATURES, NgramConfig, SparseRows
from wattloom.llm.text import Words, map_text_chunks
from wattloom.llm.training import (
    Example,
    QualityModel,
    SampleBound,
    sample_labelled_docs,
)

# Characters used for markup or decoration rather than content.
SYMBOLS = b"#*$%&|<>"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: minimum word count.
        repeat_window: length of the word n-grams used to detect repetition.
        max_repeat_percent: maximum percentage of words covered by repeated n-grams.
        min_probability: minimum calibrated probability of being high quality.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class LogisticRegression:
    """A logistic regression model over hashed n-gram features."""

    weights: np.ndarray
    bias: float

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the uncalibrated log odds of each row."""
        return (
            features.sums(self.weights[features.columns] * features.values) + self.bias
        )

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        labels: np.ndarray,
        epochs: int = 3,
        learning_rate: float = 0.3,
        weight_decay: float = 1e-5,
    ) -> LogisticRegression:
        """Minimise the log loss, with weight decay, by stochastic gradient descent with AdaGrad steps."""
        weights = np.zeros(NUM_FEATURES, np.float32)
        grad_sq_sums = np.full(NUM_FEATURES, 1e-3, np.float32)
        bias, bias_grad_sq_sum = 0.0, 1.0
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for i in rng.permutation(len(examples)):
                columns = examples[i][0].astype(np.intp)
                values = examples[i][1]
                active_weights = weights[columns]
                error = float(sigmoid(active_weights @ values + bias)) - float(
                    labels[i]
                )
                gradient = error * values + weight_decay * active_weights
                grad_sq_sums[columns] = updated_sums = (
                    grad_sq_sums[columns] + gradient * gradient
                )
                weights[columns] = active_weights - learning_rate * gradient / np.sqrt(
                    updated_sums
                )
                bias_grad_sq_sum += error * error
                bias -= learning_rate * error / bias_grad_sq_sum**0.5
        return cls(weights, bias)


def train_logistic_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bound: SampleBound = SampleBound(),
    ngrams: NgramConfig = NgramConfig(),
) -> QualityModel:
    """Fit and calibrate a logistic regression on a bounded sample of documents that have a `quality` in `labels`."""
    featurize = partial(_sqrt_term_frequencies, ngrams=ngrams)
    return QualityModel.fit(
        sample_labelled_docs(docs, labels, sample_bound),
        featurize,
        LogisticRegression.fit,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute text statistics and quality flags for each row independently, in one pass without a shuffle.

    Returns `doc_id` and:
        n_words, word_chars: number of words and total code points in them.
        n_symbols: number of characters that are in `SYMBOLS`.
        n_dup_lines: number of non-blank lines that duplicate an earlier line.
        n_repeat_words: number of words covered by repeated n-grams, including the first occurrence.
        base_failed: whether the text is too short or too repetitive.
        kept: whether the text passes both those rules and the model.
        probability: the model's probability that the text is high quality.

    Null text is treated as empty and is therefore too short. Duplicate rows and rows with a null id are each
    evaluated. Empty input returns no rows.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        metrics = [
            *_compute_text_statistics(texts, thresholds.repeat_window),
            model.probabilities(texts),
        ]
        return pa.StructArray.from_arrays(metrics, [*STATISTIC_COLUMNS, "probability"])

    schema = ", ".join(
        [*(f"{name} long" for name in STATISTIC_COLUMNS), "probability double"]
    )
    scored = docs.select(
        "doc_id", map_text_chunks(compute_metrics, schema, "text").alias("figures")
    ).select("doc_id", "figures.*")
    too_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    fails_rules = (col("n_words") < thresholds.min_words) | too_repetitive
    passes_filter = ~fails_rules & (col("probability") >= thresholds.min_probability)
    return scored.select(
        "doc_id",
        *STATISTIC_COLUMNS,
        fails_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        "probability",
    )


def _sqrt_term_frequencies(texts: pa.Array, ngrams: NgramConfig) -> SparseRows:
    """Return the square root of each n-gram's relative frequency, so long and short texts have the same norm."""
    counts = ngrams.counts(texts)
    totals = np.repeat(
        counts.sums(counts.values).astype(np.float32), np.diff(counts.offsets)
    )
    return counts._replace(values=np.sqrt(counts.values / totals))


def _compute_text_statistics(texts: pa.Array, window_size: int) -> list[np.ndarray]:
    words = Words.of(texts)
    n_words = np.diff(words.offsets)
    byte_offsets = words.starts[words.offsets]

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_offsets))

    continuation_bytes = count_matching_bytes(words.data & 0xC0 == 0x80)
    return [
        n_words,
        np.diff(byte_offsets) - continuation_bytes - n_words,
        count_matching_bytes(np.isin(np.arange(256), list(SYMBOLS)).take(words.data)),
        np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            np.int64,
        ),
        _count_repeated_words(words, window_size),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    # Texts do not share word ids, so an n-gram that crosses a text boundary can never count as a repeat.
    word_ids = number_pairs(run_ids(words.offsets), words.encoded().indices.to_numpy())
    ngram_ids = sliding_window_reduce(word_ids, window_size, number_pairs)
    is_repeated = np.pad(
        np.bincount(ngram_ids)[ngram_ids] > 1,
        (window_size - 1, len(word_ids) - len(ngram_ids)),
    )
    return run_sums(
        sliding_window_reduce(is_repeated, window_size, np.logical_or), words.offsets
    )
