"""Determine which fuel groups each authority is expected to report.

A missing row is not treated as zero, and a group only counts as missing if it is expected. Expectations are
inferred from the authority's history or declared in its dimension row. They end only with an explicit
retirement, so a long outage is never treated as normal.

Only the presence of readings matters here, so the input can be either a load log or a raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from wattloom.functions.clock import day_of, month_of
from wattloom.functions.groupset import (
    GROUP_BITS,
    VRE_BITS,
    explode_fuel_groups,
    overlaps,
    group_bitmask,
    without,
)
from wattloom.operators.lookup import broadcast_if_tiny
from wattloom.vocabulary import FUEL_GROUPS, HOUR_KEY, VRE_GROUPS

# Minimum reported hours in a month for a fuel group to count as material.
MATERIAL_HOURS = 100

MONTH_KEY = ["ba_code", "utc_month"]


def _with_group_bit(readings: DataFrame, fuel_types: DataFrame) -> DataFrame:
    groups = fuel_types.select(
        col("fuel_code").alias("series_code"),
        group_bitmask("fuel_group").alias("group_bit"),
    )
    return readings.join(
        broadcast_if_tiny(groups), "series_code", "left"
    ).withColumnRenamed("respondent", "ba_code")


def reported_groups(readings: DataFrame, fuel_types: DataFrame) -> DataFrame:
    """Return the `reported` group bitmask for each authority and hour with a fuel reading, including null values."""
    return (
        _with_group_bit(readings, fuel_types)
        .groupBy(*HOUR_KEY)
        .agg(bit_or("group_bit").alias("reported"))
    )


def monthly_hours(readings: DataFrame, fuel_types: DataFrame) -> DataFrame:
    """Count distinct reported hours per authority and UTC month, as a `group_hours` array in `FUEL_GROUPS` order.

    This scans the full history even in an incremental build. Each day's hours are aggregated into bitmasks, so
    only one row per authority and day is shuffled.
    """
    hour_bits = (
        f"bit_or(if(group_bit = {bit}, hour_bit, 0)) AS {group}"
        for group, bit in GROUP_BITS.items()
    )
    hour_counts = ", ".join(f"sum(bit_count({group}))" for group in FUEL_GROUPS)
    # Downstream joins imply the not-null filter for only some consumers. Making it explicit lets all reuse one scan.
    return (
        _with_group_bit(readings, fuel_types)
        .filter("ba_code IS NOT NULL")
        .withColumn("hour_bit", expr("shiftleft(1, hour(period_utc))"))
        .groupBy("ba_code", day_of("period_utc").alias("day"))
        .agg(*map(expr, hour_bits))
        .groupBy("ba_code", month_of("day").alias("utc_month"))
        .agg(expr(f"array({hour_counts}) AS group_hours"))
    )


def group_presence(monthly: DataFrame) -> DataFrame:
    """Return one row per authority, group and month with a reading, including the group's first material month."""
    first_material = F.min(when(col("is_material"), col("utc_month")))
    per_group = explode(map_from_arrays(lit(list(FUEL_GROUPS)), "group_hours")).alias(
        "fuel_group", "n_hours"
    )
    return (
        monthly.select(*MONTH_KEY, per_group)
        .filter("n_hours > 0")
        .selectExpr(
            "ba_code",
            "fuel_group",
            "utc_month",
            "n_hours",
            f"n_hours >= {MATERIAL_HOURS} AS is_material",
        )
        .withColumn(
            "first_material_month",
            first_material.over(Window.partitionBy("ba_code", "fuel_group")),
        )
    )


def expected_sets(
    monthly: DataFrame, authorities: DataFrame, retirements: DataFrame
) -> DataFrame:
    """Return the `learned` and `declared` group bitmasks per authority and UTC month, excluding retired groups.

    A group is learned from its first material month onwards, for months in which the authority reports any
    known fuel. Declarations apply to every month in which any authority reports a known fuel.
    """
    active_months = monthly.filter("array_max(group_hours) > 0")
    material_mask_expr = " | ".join(
        f"if(group_hours[{position}] >= {MATERIAL_HOURS}, {bit}, 0)"
        for position, bit in enumerate(GROUP_BITS.values())
    )
    window = Window.partitionBy("ba_code").orderBy("utc_month")
    learned = active_months.select(
        *MONTH_KEY, bit_or(expr(material_mask_expr)).over(window).alias("learned")
    )

    distinct_months = active_months.agg(collect_set("utc_month")).scalar()
    declared_mask_expr = " | ".join(
        f"if(expects_{group}, {GROUP_BITS[group]}, 0)" for group in VRE_GROUPS
    )
    declared = authorities.withColumn("months", distinct_months).selectExpr(
        "ba_code",
        "explode_outer(months) AS utc_month",
        f"{declared_mask_expr} AS declared",
    )

    retired = retirements.select(
        col("ba_code").alias("retiring"),
        "retired_month",
        group_bitmask("fuel_group").alias("retired"),
    )
    return (
        learned.unionByName(declared, allowMissingColumns=True)
        .join(
            retired, expr("ba_code = retiring AND utc_month >= retired_month"), "left"
        )
        .groupBy(*MONTH_KEY)
        .agg(*(bit_or(name).alias(name) for name in ("learned", "declared", "retired")))
        .filter("utc_month IS NOT NULL")
        .select(
            *MONTH_KEY,
            *(without(name, "retired").alias(name) for name in ("learned", "declared")),
        )
    )


def explode_expected_groups(expected: DataFrame) -> DataFrame:
    """Explode the expected group bitmasks into one row per authority, month and group."""
    bit = col("group_bit")
    return (
        expected.select("*", explode_fuel_groups())
        .select(
            *MONTH_KEY,
            "fuel_group",
            overlaps("learned", bit).alias("is_learned"),
            overlaps("declared", bit).alias("is_declared"),
        )
        .filter("is_learned OR is_declared")
    )


def due_sets(expected: DataFrame) -> DataFrame:
    """Return the `due` bitmask, the union of learned and declared groups, per authority and UTC month."""
    return expected.selectExpr(*MONTH_KEY, "learned | declared AS due")


def with_absent_groups(hourly_df: DataFrame, due_df: DataFrame) -> DataFrame:
    """Add an `absent` bitmask of the groups that are due but missing from each hour's `reported` bitmask."""
    return (
        hourly_df.withColumn("utc_month", month_of("period_utc"))
        .join(due_df, MONTH_KEY, "left")
        .withColumn("absent", without("due", "reported"))
        .drop("utc_month", "due")
    )


def absent_groups(reported_df: DataFrame, due_df: DataFrame) -> DataFrame:
    """Return one row per expected group that is missing from an hour's fuel report."""
    return (
        with_absent_groups(reported_df, due_df)
        .filter("absent != 0")
        .select("*", explode_fuel_groups())
        .filter(overlaps("absent", col("group_bit")))
        .select(
            *HOUR_KEY, "fuel_group", overlaps("group_bit", VRE_BITS).alias("is_vre")
        )
    )
