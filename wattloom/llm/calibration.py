"""Probability calibration and threshold selection for classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 50


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic curve that maps margins to probabilities."""

    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins.astype(float) + self.intercept)

    @classmethod
    def fit(cls, margins: np.ndarray, is_positive: np.ndarray) -> Calibration:
        """Fit the calibration curve to the margins of held-out examples.

        Targets are smoothed with one pseudo-example, so separable margins still give a finite slope.
        """
        n_positive = is_positive.sum()
        n_negative = (~is_positive).sum()
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])

        def log_loss(params: np.ndarray) -> float:
            logits = inputs @ params
            return (np.logaddexp(0, logits) - targets * logits).sum()

        params = np.array([0, np.log((n_positive + 1) / (n_negative + 1))])
        for _ in range(NEWTON_STEPS):
            probs = sigmoid(inputs @ params)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
            if np.abs(step).max() < 1e-8:
                break
            params = min(
                (params - step / 2**halvings for halvings in range(8)), key=log_loss
            )
        return cls(*map(float, params))


def threshold_for_recall(positive_scores: np.ndarray, recall: float) -> float:
    """Return the highest threshold expected to achieve `recall` on new data, estimated from held-out positives.

    If there are too few positives to support that recall, fall back to the smaller of 0.5 and the lowest score.
    """
    max_misses = int((1 - recall) * (len(positive_scores) + 1))
    return (
        float(np.sort(positive_scores)[max_misses - 1])
        if max_misses
        else float(positive_scores.min(initial=0.5))
    )
