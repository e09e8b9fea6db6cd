"""Per-authority tolerance bands for the energy balance, computed by iterative sigma clipping.

Row-level clipping would scan the residuals once per iteration. Instead, one scan aggregates them into
narrow histogram bins with exact moments, and each iteration drops whole bins. This is exact unless a band
boundary falls between two values in one bin, in which case that authority is rescanned within its current bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from wattloom.functions.logic import first_matching_label
from wattloom.operators.lookup import join_lookup
from wattloom.operators.quantiles import value_bin
from wattloom.storage.scratch import materialize
from wattloom.storage.table import TableSpec

BANDS_LAYOUT = TableSpec(
    "ba_code string, n_hours bigint, n_kept bigint, n_rounds int, band_low double, band_high double",
    ["ba_code"],
)

CLIP_SIGMAS = 3
MAX_CLIP_ITERATIONS = 30
# Finer bins make rescans less likely. The result is the same at any resolution.
BIN_RESOLUTION = 2048

CLIPPING = "clipping"
SETTLED = "settled"
NEEDS_SCAN = "needs_scan"
_INITIAL_CLIP_STATE = (
    f"named_struct('status', '{CLIPPING}', 'n_clips', 0, 'floor', double('-inf'), 'ceiling', double('inf'), "
    "'n_kept', 0L, 'band_low', 0D, 'band_high', 0D)"
)
_EMPTY_MOMENTS = "named_struct('n', 0L, 'mean', 0D, 'spread', 0D, 'least', double('inf'), 'greatest', double('-inf'))"


def _build_histograms(residuals_df: DataFrame, resolution: int) -> DataFrame:
    """Return one row per authority with its histogram `bins`. A bin's `spread` is its sum of squared deviations."""
    # Clamping the mean to [min, max] makes it exact for identical values, which must never be clipped.
    moments_sql = (
        "named_struct('least', min(residual), 'greatest', max(residual), 'n', count(*), "
        "'mean', least(greatest(avg(residual), min(residual)), max(residual)), "
        "'spread', var_pop(residual) * count(*))"
    )
    return (
        residuals_df.groupBy("ba_code", value_bin(col("residual"), resolution))
        .agg(expr(moments_sql).alias("bin"))
        .groupBy("ba_code")
        .agg(
            F.sum("bin.n").alias("n_hours"),
            sort_array(collect_list("bin")).alias("bins"),
        )
    )


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two sets of values using the parallel variance algorithm of Chan, Golub and LeVeque."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    return struct(
        n.alias("n"),
        (left["mean"] + delta * (right["n"] / n)).alias("mean"),
        (
            left["spread"]
            + right["spread"]
            + delta * delta * left["n"] * (right["n"] / n)
        ).alias("spread"),
        least(left["least"], right["least"]).alias("least"),
        greatest(left["greatest"], right["greatest"]).alias("greatest"),
    )


def _next_clip_state(state: Column, moments: Column) -> Column:
    """Compute the next clipping state from the pooled moments of all bins that overlap the current bounds."""
    half_width = sqrt(moments["spread"] / moments["n"]) * CLIP_SIGMAS
    low = moments["mean"] - half_width
    high = moments["mean"] + half_width
    splits_bin = (moments["least"] < state["floor"]) | (
        moments["greatest"] > state["ceiling"]
    )
    should_clip = (
        ~splits_bin
        & (state["n_clips"] < MAX_CLIP_ITERATIONS)
        & ((moments["least"] < low) | (moments["greatest"] > high))
    )
    return struct(
        first_matching_label(
            {NEEDS_SCAN: splits_bin, CLIPPING: should_clip}, SETTLED
        ).alias("status"),
        (state["n_clips"] + should_clip.cast("int")).alias("n_clips"),
        greatest(state["floor"], when(should_clip, low)).alias("floor"),
        least(state["ceiling"], when(should_clip, high)).alias("ceiling"),
        moments["n"].alias("n_kept"),
        low.alias("band_low"),
        high.alias("band_high"),
    )


def _clip_once(state: Column, _: Column) -> Column:
    overlapping_bins = F.filter(
        "bins",
        lambda b: (b["greatest"] >= state["floor"]) & (b["least"] <= state["ceiling"]),
    )
    next_state = aggregate(
        overlapping_bins,
        expr(_EMPTY_MOMENTS),
        _merge_moments,
        lambda moments: _next_clip_state(state, moments),
    )
    return when(state["status"] == CLIPPING, next_state).otherwise(state)


def tolerance_bands(
    residuals_df: DataFrame, resolution: int = BIN_RESOLUTION
) -> DataFrame:
    """Compute each authority's three-sigma band around the mean `residual` after sigma clipping."""
    iterations = sequence(lit(0), lit(MAX_CLIP_ITERATIONS))
    final_state = aggregate(
        iterations, col("state").withField("status", lit(CLIPPING)), _clip_once
    )
    pending_df = _build_histograms(residuals_df, resolution).withColumn(
        "state", expr(_INITIAL_CLIP_STATE)
    )
    scan_results = []
    while True:
        scan_results.append(
            materialize(
                pending_df.select("ba_code", "n_hours", final_state.alias("state"))
            )
        )
        unconverged_df = scan_results[-1].filter(col("state.status") != SETTLED)
        if unconverged_df.isEmpty():
            break
        in_bounds_df = join_lookup(residuals_df, unconverged_df, ["ba_code"]).filter(
            "residual BETWEEN state.floor AND state.ceiling"
        )
        pending_df = (
            _build_histograms(in_bounds_df, resolution)
            .drop("n_hours")
            .join(unconverged_df, "ba_code")
        )
    return (
        reduce(DataFrame.unionByName, scan_results)
        .filter(col("state.status") == SETTLED)
        .selectExpr(
            "ba_code",
            "n_hours",
            "state.n_kept",
            "state.n_clips AS n_rounds",
            "state.band_low",
            "state.band_high",
        )
    )
