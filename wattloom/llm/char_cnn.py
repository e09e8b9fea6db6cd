"""A small character-level CNN in NumPy that classifies a candidate string using its text and context.

Characters are embedded and convolved. The activations are max- and mean-pooled over each of three zones: the left
context, the candidate and the right context. One hidden layer maps the pooled features to a logit. Examples are
concatenated with fixed padding between them, which avoids padding a batch to its longest example.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wattloom.llm.arrays import sizes_to_offsets, run_ids
from wattloom.llm.calibration import sigmoid

# Non-ASCII characters all map to the last symbol.
SYMBOLS = 128
EMBEDDING = 12
KERNEL = 5
FILTERS = 32
ZONES = 3
HIDDEN = 32
PADDING = "\0" * (KERNEL - 1)
SCORING_BATCH = 256

# (left context, candidate, right context)
TextSegments = tuple[str, str, str]


class _ForwardCache(NamedTuple):
    """Intermediate values from the forward pass, cached for backpropagation."""

    symbols: np.ndarray
    zones: np.ndarray
    patches: np.ndarray
    activations: np.ndarray
    peaks: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


class CharCnn:
    """Character-level CNN classifier, with `weights` keyed by layer name."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)

        def he_normal(fan_in: int, *output_dims: int) -> np.ndarray:
            return (
                self._random.standard_normal((fan_in, *output_dims))
                * (2 / fan_in) ** 0.5
            )

        # Initialize digits similarly, and likewise same-case letters: a few thousand examples are too few to learn this.
        char_classes = [
            ord(
                "0"
                if c.isdigit()
                else "a" if c.islower() else "A" if c.isupper() else c
            )
            for c in _ascii_alphabet()
        ]
        class_vectors, char_vectors = self._random.standard_normal(
            (2, SYMBOLS, EMBEDDING)
        )
        weights = {
            "embedding": 0.5 * class_vectors[char_classes] + 0.2 * char_vectors,
            "filters": he_normal(KERNEL * EMBEDDING, FILTERS),
            "filter_bias": np.zeros(FILTERS),
            "hidden": he_normal(2 * ZONES * FILTERS, HIDDEN) / 2,
            "hidden_bias": np.zeros(HIDDEN),
            "output": he_normal(HIDDEN) / 2,
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, examples: Sequence[TextSegments]) -> np.ndarray:
        """Return the uncalibrated logit for each example."""
        batches = (
            examples[start : start + SCORING_BATCH]
            for start in range(0, len(examples), SCORING_BATCH)
        )
        return np.concatenate(
            [np.empty(0), *(self._forward(batch).logits for batch in batches)]
        )

    def fit(
        self,
        examples: Sequence[TextSegments],
        labels: np.ndarray,
        epochs: int = 5,
        batch_size: int = 32,
        learning_rate: float = 0.01,
    ) -> CharCnn:
        """Minimize the log loss with Adam, decaying the learning rate linearly to zero."""
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        order = np.concatenate(
            [self._random.permutation(len(examples)) for _ in range(epochs)]
        )
        for step, start in enumerate(range(0, len(order), batch_size), 1):
            rows = order[start : start + batch_size]
            step_size = (
                learning_rate
                * (1 - start / len(order))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(
                [examples[row] for row in rows], labels[rows]
            ).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.001 * (
                    gradient * gradient - second_moments[name]
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return self

    def gradients(
        self, examples: Sequence[TextSegments], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss for each layer."""
        cache = self._forward(examples)
        weights = self.weights
        grad_logits = (sigmoid(cache.logits) - labels) / len(examples)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (cache.hidden > 0)
        grad_max, grad_mean = np.hsplit(
            (grad_hidden @ weights["hidden"].T).reshape(-1, 2 * FILTERS), 2
        )
        zone_ids = run_ids(cache.zones)
        zone_sizes = np.diff(cache.zones).astype(np.float32)[:, None]
        is_max = (cache.activations == cache.peaks[zone_ids]).astype(np.float32)
        grad_max = grad_max / np.add.reduceat(is_max, cache.zones[:-1])
        grad_conv = (
            is_max * grad_max[zone_ids] + (grad_mean / zone_sizes)[zone_ids]
        ) * (cache.activations > 0)
        grad_patches = (grad_conv @ weights["filters"].T).reshape(-1, EMBEDDING)
        return {
            "embedding": np.stack(
                [
                    np.bincount(cache.symbols, column, SYMBOLS)
                    for column in grad_patches.T
                ],
                axis=1,
            ),
            "filters": cache.patches.T @ grad_conv,
            "filter_bias": grad_conv.sum(axis=0),
            "hidden": cache.pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": cache.hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _forward(self, examples: Sequence[TextSegments]) -> _ForwardCache:
        weights = self.weights
        joined = (
            "".join(
                f"{PADDING}{before}{candidate}{after}"
                for before, candidate, after in examples
            )
            + PADDING
        )
        char_ids = np.minimum(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), SYMBOLS - 1
        ).astype(np.intp)
        symbols = sliding_window_view(char_ids, KERNEL).ravel()
        # A patch belongs to the zone of its middle character, so padding gives even an empty context some patches.
        zone_padding = [KERNEL // 2, 0, KERNEL // 2]
        zone_sizes = (
            np.array([list(map(len, example)) for example in examples]) + zone_padding
        ).ravel()
        zone_offsets = sizes_to_offsets(zone_sizes)

        patches = (
            weights["embedding"].take(symbols, axis=0).reshape(-1, KERNEL * EMBEDDING)
        )
        activations = np.maximum(
            patches @ weights["filters"] + weights["filter_bias"], 0
        )
        max_pooled = np.maximum.reduceat(activations, zone_offsets[:-1])
        mean_pooled = (
            np.add.reduceat(activations, zone_offsets[:-1])
            / zone_sizes.astype(np.float32)[:, None]
        )
        pooled = np.hstack([max_pooled, mean_pooled]).reshape(len(examples), -1)
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        logits = hidden @ weights["output"] + weights["output_bias"]
        return _ForwardCache(
            symbols,
            zone_offsets,
            patches,
            activations,
            max_pooled,
            pooled,
            hidden,
            logits,
        )


def _ascii_alphabet() -> str:
    return bytes(range(SYMBOLS)).decode()
