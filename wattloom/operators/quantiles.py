"""Exact quantiles for arbitrarily large groups.

Spark's `percentile` holds all distinct values of a group in one task's memory. That works for the hours
of a day, but does not scale to the full history of a respondent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, rint, signum, when

# Bins are linearly spaced below this magnitude and logarithmically spaced above it.
LINEAR_RANGE = 1e-6
RANKING_RESOLUTION = 32


def value_bin(value: Column, resolution: int) -> Column:
    """Map a value of any sign or magnitude to an order-preserving bin with relative width of about 1/`resolution`."""
    scaled = signum(value) * log1p(F.abs(value) / LINEAR_RANGE)
    return rint(scaled * resolution)


def exact_quantiles(
    counts_df: DataFrame,
    key: Sequence[str],
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per key with a quantile column per named probability, interpolated at position p * (n - 1).

    `weight_col` holds the frequency of each value in `counts_df`; null values are ignored. Values
    are ranked within narrow bins, so the running sum across a group only processes bin totals.
    """
    binned_df = counts_df.filter(col(value_col).isNotNull()).select(
        *key,
        col(value_col).cast("double").alias("value"),
        col(weight_col).alias("weight"),
        value_bin(col(value_col), RANKING_RESOLUTION).alias("bin"),
    )
    group_window = Window.partitionBy(*key)
    bin_offsets_df = (
        binned_df.groupBy(*key, "bin")
        .agg(F.sum("weight").alias("in_bin"))
        .select(
            *key,
            "bin",
            (F.sum("in_bin").over(group_window.orderBy("bin")) - col("in_bin")).alias(
                "below_bin"
            ),
            F.sum("in_bin").over(group_window).alias("total"),
        )
    )
    bin_window = Window.partitionBy(*key, "bin").orderBy("value")
    ranked_df = binned_df.join(bin_offsets_df, [*key, "bin"]).withColumn(
        "last_position", col("below_bin") + F.sum("weight").over(bin_window) - 1
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        lower, upper = (
            F.min(when(col("last_position") >= round_fn(position), col("value")))
            for round_fn in (floor, ceil)
        )
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(position % 1)
        )

    return ranked_df.groupBy(*key).agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )
