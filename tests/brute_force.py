"""Brute-force reference implementations of statistics that the library computes from sketches or summaries."""

from __future__ import annotations

import math
from collections.abc import Collection

import numpy as np

from wattloom.learning.bands import MAX_CLIP_ITERATIONS


def assert_within_rank_tolerance(
    estimate: float, values: Collection[float], percent: float, tolerance: float
) -> None:
    """Assert that a percentile estimate has a rank error of at most `tolerance` percentage points."""
    sorted_values, n = sorted(values), len(values)
    min_rank = max(math.floor((percent - tolerance) * n / 100), 1)
    max_rank = min(math.ceil((percent + tolerance) * n / 100) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def reference_sigma_clip(values: Collection[float]) -> tuple:
    """Apply iterative 3-sigma clipping and return (input count, inlier count, iterations, lower bound, upper bound)."""
    inliers, n_clips = np.array(values), 0
    while (
        n_clips < MAX_CLIP_ITERATIONS
        and (is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
    ):
        inliers = inliers[~is_outlier]
        n_clips = n_clips + 1
    return (
        len(values),
        len(inliers),
        n_clips,
        inliers.mean() - 3 * inliers.std(),
        inliers.mean() + 3 * inliers.std(),
    )
