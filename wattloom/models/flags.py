"""Row-level data quality flags. No rows are dropped; downstream models decide how to handle each flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattloom.functions.logic import first_matching_label
from wattloom.vocabulary import METRIC_NAMES

# No authority reaches this in one hour; larger values are unit or data entry errors.
EXTREME_MWH = 500_000
# Demand and generation cannot be negative. Negative interchange is valid and indicates an import.
UNSIGNED_METRICS = ("D", "NG")
# Idle plants draw a little power, so negative generation is anomalous only below this threshold.
NEGATIVE_FUEL_FLOOR_MWH = -1000
# Fuel codes that include storage, which can be arbitrarily negative while charging.
CHARGING_FUELS = ("PS", "BAT", "OES", "SNB", "WNB", "UES", "OTH")


def _build_flag_columns(is_below_minimum: Column) -> list[Column]:
    value = col("value")
    return [
        (value.isNotNull() & is_below_minimum).alias("is_negative_anomaly"),
        (value.isNotNull() & (F.abs(value) > EXTREME_MWH)).alias("is_extreme_outlier"),
        value.isNull().alias("is_missing_value"),
    ]


def region_flags(readings: DataFrame) -> DataFrame:
    """Add metric names and quality flags to the current readings of the region feed."""
    code = col("series_code")
    return readings.select(
        col("respondent").alias("ba_code"),
        "period_utc",
        code.alias("metric_code"),
        first_matching_label(
            {name: code == metric for metric, name in METRIC_NAMES.items()}, "unknown"
        ).alias("metric_name"),
        col("value").alias("value_mwh"),
        *_build_flag_columns(code.isin(*UNSIGNED_METRICS) & (col("value") < 0)),
        "ingested_at",
    )


def fuel_flags(readings: DataFrame) -> DataFrame:
    """Add quality flags to the current readings of the fuel feed."""
    code = col("series_code")
    return readings.select(
        col("respondent").alias("ba_code"),
        "period_utc",
        code.alias("fuel_code"),
        col("value").alias("generation_mwh"),
        *_build_flag_columns(
            ~code.isin(*CHARGING_FUELS) & (col("value") < NEGATIVE_FUEL_FLOOR_MWH)
        ),
        "ingested_at",
    )
