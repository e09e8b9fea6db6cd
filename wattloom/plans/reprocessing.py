"""Determine which hours an incremental build of the fact table reprocesses.

The lookback window is computed per authority. A global cutoff would skip the full history of a new authority
and any late-arriving data that a lagging authority delivers when it catches up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    sequence,
    when,
)

from wattloom.functions.clock import HOURS_PER_DAY, day_of, hours, month_of
from wattloom.operators.lookup import join_lookup
from wattloom.settings import DEFAULTS, Settings


def monthly_edges(held_hours: DataFrame) -> DataFrame:
    """Return high watermarks per authority and UTC month: the latest fact hour and the latest with a fuel report."""
    return held_hours.groupBy("ba_code", month_of("period_utc").alias("utc_month")).agg(
        F.max("period_utc").alias("newest_period"),
        F.max(when(col("is_fuel_reported"), col("period_utc"))).alias(
            "newest_fuel_period"
        ),
    )


def monthly_spans(readings: DataFrame) -> DataFrame:
    """Return the first and last hour with a reading for each respondent and UTC month."""
    return readings.groupBy(
        col("respondent").alias("ba_code"), month_of("period_utc").alias("utc_month")
    ).agg(
        F.min("period_utc").alias("first_period"),
        F.max("period_utc").alias("last_period"),
    )


def reprocess_cutoffs(
    monthly_watermarks_df: DataFrame,
    authorities_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute `reprocess_from` for each listed authority. Later hours are rebuilt; null means a full rebuild.

    `monthly_watermarks_df` is the output of `monthly_edges` for the fact table. The window is anchored on the
    latest hour with a fuel report, so fuel data arriving days after demand is still picked up. The lag is
    capped so that a stalled fuel feed cannot extend the window indefinitely.
    """
    watermark_aggs = (
        F.max(name).alias(name) for name in ("newest_period", "newest_fuel_period")
    )
    watermarks_df = monthly_watermarks_df.groupBy("ba_code").agg(*watermark_aggs)
    min_watermark = col("newest_period") - hours(
        settings.fuel_lag_cap_days * HOURS_PER_DAY
    )
    watermark = greatest(coalesce("newest_fuel_period", "newest_period"), min_watermark)
    return (
        authorities_df.select("ba_code")
        .join(watermarks_df, "ba_code", "left")
        .withColumn("reprocess_from", watermark - hours(settings.reprocess_hours))
    )


def _is_after_cutoff() -> Column:
    """Return whether a row's hour is after its authority's cutoff. A null cutoff matches every row."""
    return expr("reprocess_from IS NULL OR period_utc > reprocess_from")


def days_to_rebuild(region_spans_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Expand each authority's cutoff to one row per `utc_date` in its `monthly_spans` that may have later hours."""
    affected_df = region_spans_df.join(cutoffs_df, "ba_code").filter(
        "reprocess_from IS NULL OR last_period > reprocess_from"
    )
    dates = sequence(
        day_of(greatest("first_period", "reprocess_from")), day_of("last_period")
    )
    return affected_df.select(
        "ba_code", explode(dates).alias("utc_date"), "reprocess_from"
    )


def filter_after_cutoff(readings: DataFrame, daily_cutoffs_df: DataFrame) -> DataFrame:
    """Return the readings to reprocess. The join key includes the date to avoid skew from large authorities."""
    join_condition = expr("respondent = ba_code AND date(period_utc) = utc_date")
    return readings.join(
        daily_cutoffs_df, join_condition & _is_after_cutoff(), "left_semi"
    )


def with_rebuild_counts(cutoffs_df: DataFrame, all_hours_df: DataFrame) -> DataFrame:
    """Add `n_hours_to_rebuild` to each cutoff, counted from `all_hours_df`, which must already be deduplicated."""
    rebuild_counts_df = (
        join_lookup(all_hours_df, cutoffs_df, ["ba_code"])
        .filter(_is_after_cutoff())
        .groupBy("ba_code")
        .agg(count("*").alias("n_hours_to_rebuild"))
    )
    return cutoffs_df.join(rebuild_counts_df, "ba_code", "left").fillna(
        0, "n_hours_to_rebuild"
    )
