"""Quality classification using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.llm.ngrams import NUM_FEATURES, NgramConfig, SparseRows
from wattloom.llm.training import (
    Example,
    QualityModel,
    SampleBound,
    sample_labelled_docs,
)

MIN_SCORE = 0.7
MIN_TEXTS = 3
MAX_EPOCHS = 30


@dataclass(frozen=True)
class NaiveBayesSvm:
    """A linear model over binary n-gram features, scaled by `ratios` and then L2-normalised.

    The `weights` are already multiplied by the ratios.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return each row's signed margin from the separating hyperplane."""
        norms = np.sqrt(features.sums(self.ratios[features.columns] ** 2))
        return (
            features.sums(self.weights[features.columns])
            / np.where(norms > 0, norms, 1)
            + self.bias
        )

    @classmethod
    def fit(
        cls, examples: Sequence[Example], labels: np.ndarray, cost: float = 4.0
    ) -> NaiveBayesSvm:
        """Compute the log-count ratios, then fit the SVM with `cost` as the hinge loss weight."""
        rows = [columns for columns, _ in examples]
        ratios = log_count_ratios(rows, labels)
        return cls(ratios, *dual_coordinate_descent(rows, ratios, labels, cost))


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return the log ratio of each n-gram's normalised document frequency in the positive and negative classes.

    Each class is smoothed in proportion to its size. N-grams in fewer than `MIN_TEXTS` texts get a log ratio of 0.
    """
    counts = np.zeros((2, NUM_FEATURES), np.float32)
    for columns, label in zip(rows, labels):
        counts[int(label), columns] += 1
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    negative_freq, positive_freq = counts / totals + smoothing / totals.min()
    return np.log(positive_freq / negative_freq) * (counts.sum(axis=0) >= MIN_TEXTS)


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    scales: np.ndarray,
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM and return its weights, multiplied by `scales`, and its bias.

    Minimises half the squared norm of the weights and bias plus `cost` times the hinge loss. Each row lists feature
    indices and represents the L2-normalised vector of their scales. Each step solves exactly for one row's dual
    variable (Hsieh et al., 2008). Training stops early once all projected gradients are below `tolerance`.
    """
    squared_scales = scales * scales
    signs = np.where(labels, 1.0, -1.0).tolist()
    weights = np.zeros_like(squared_scales)
    bias = 0.0
    duals = [0.0] * len(rows)
    norms = [float(squared_scales.take(columns).sum()) ** 0.5 for columns in rows]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            columns, sign, norm, curvature = (
                rows[i],
                signs[i],
                norms[i] or 1,
                1 + bool(norms[i]),
            )
            gradient = sign * (float(weights.take(columns).sum()) / norm + bias) - 1
            if step := min(max(duals[i] - gradient / curvature, 0.0), cost) - duals[i]:
                duals[i] += step
                weights[columns] += step * sign / norm * squared_scales.take(columns)
                bias += step * sign
                max_gradient = max(max_gradient, abs(step) * curvature)
        if max_gradient < tolerance:
            break
    return weights, bias


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_bound: SampleBound = SampleBound(),
    ngrams: NgramConfig = NgramConfig(),
) -> QualityModel:
    """Fit and calibrate the classifier on a bounded sample of documents that have a `quality` in `labels`."""
    sample = sample_labelled_docs(docs, labels, sample_bound)
    return QualityModel.fit(
        sample, ngrams.indicators, NaiveBayesSvm.fit, with_excerpts=True
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and `predicted` (1 if `score >= min_score`, else 0).

    The score depends only on the full text. Null text is treated as empty. Duplicate rows and rows with a null id
    are each scored. Empty input returns no rows.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that `classify_quality` predicts to be high quality, preserving all columns."""
    return docs.filter(model.score() >= min_score)
