"""Aggregate both feeds to one row per authority and UTC hour, then join them into the hourly fact table.

Both aggregations shuffle on authority and hour, which avoids skew from large authorities and leaves both
sides of the join co-partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, hour, lit

from wattloom import schemas
from wattloom.functions.balance import demand_residual, exceeds_tolerance
from wattloom.functions.clock import day_of, to_local_time
from wattloom.functions.groupset import GROUP_BITS, VRE_BITS, overlaps, group_bitmask
from wattloom.functions.logic import none_of
from wattloom.models.expectations import with_absent_groups
from wattloom.operators.lookup import broadcast_if_tiny, join_lookup
from wattloom.vocabulary import HOUR_KEY, METRIC_NAMES

# Demand is excluded when the balance residual exceeds both this fraction of demand and this absolute tolerance.
IDENTITY_SHARE = 0.5
IDENTITY_FLOOR_MWH = 5000.0
# A fuel group's generation is implausible above this multiple of the hour's net generation.
FUEL_PLAUSIBILITY_MULTIPLE = 3

# Net load requires valid solar and wind readings; fuel shares require the entire report to be valid.
NET_LOAD_INVALIDATING_FLAGS = (
    "has_vre_missing_value",
    "has_vre_absent",
    "has_vre_negative_anomaly",
    "has_fuel_extreme_outlier",
    "has_fuel_implausible_value",
)
FUEL_MIX_INVALIDATING_FLAGS = (
    "has_fuel_missing_value",
    "has_fuel_negative_anomaly",
    "has_fuel_extreme_outlier",
    "has_fuel_group_absent",
    "has_fuel_implausible_value",
)

_FUEL_COLUMNS = (
    *schemas.FUEL_COUNTS,
    *schemas.FUEL_GROUP_AMOUNTS,
    *schemas.FUEL_TOTALS,
    *schemas.FUEL_HOUR_FLAGS,
)


def region_hourly(flags: DataFrame) -> DataFrame:
    """Pivot demand, generation and interchange into columns, flagging each hour that has a flagged reading."""
    metric_aggs = [
        f"max(if(metric_code = '{code}', value_mwh, NULL)) AS {name}_mwh"
        for code, name in METRIC_NAMES.items()
    ]
    flag_aggs = [
        f"bool_or({reading_flag}) AS {hour_flag}"
        for reading_flag, hour_flag in zip(
            schemas.READING_FLAGS, schemas.REGION_HOUR_FLAGS, strict=True
        )
    ]
    return flags.groupBy(*HOUR_KEY).agg(*map(expr, metric_aggs + flag_aggs))


def fuel_hourly(flags: DataFrame, fuel_types: DataFrame, due: DataFrame) -> DataFrame:
    """Aggregate hourly generation by fuel group, with flags for invalid readings and missing expected groups.

    A sum over no values is null, not zero. Fuel codes missing from the dimension table count as "other".
    """
    fuel_dim = fuel_types.select(
        "fuel_code",
        group_bitmask("fuel_group").alias("group_bit"),
        "is_renewable",
        "is_carbon_free",
    )
    is_vre = f"coalesce(group_bit, 0) & {VRE_BITS} != 0"
    sum_conditions = {
        **{
            f"{group}_mwh": f"coalesce(group_bit, {GROUP_BITS['other']}) = {bit}"
            for group, bit in GROUP_BITS.items()
        },
        "renewable_mwh": "is_renewable",
        "carbon_free_mwh": "is_carbon_free",
        "total_fuel_mwh": "true",
    }
    flag_conditions = {
        "has_fuel_negative_anomaly": "is_negative_anomaly",
        "has_fuel_missing_value": "is_missing_value",
        "has_fuel_extreme_outlier": "is_extreme_outlier",
        "has_vre_negative_anomaly": f"is_negative_anomaly AND {is_vre}",
        "has_vre_missing_value": f"is_missing_value AND {is_vre}",
    }
    measures = [
        "count(*) AS n_fuel_reports",
        "count_if(group_bit IS NULL) AS unmapped_fuel_reports",
        "bit_or(group_bit) AS reported",
        *(
            f"sum(if({condition}, generation_mwh, NULL)) AS {name}"
            for name, condition in sum_conditions.items()
        ),
        *(
            f"bool_or({condition}) AS {name}"
            for name, condition in flag_conditions.items()
        ),
    ]
    hourly_df = (
        flags.join(broadcast_if_tiny(fuel_dim), "fuel_code", "left")
        .groupBy(*HOUR_KEY)
        .agg(*map(expr, measures))
    )
    return (
        with_absent_groups(hourly_df, due)
        .withColumns(
            {
                "has_vre_absent": overlaps("absent", VRE_BITS),
                "has_fuel_group_absent": col("absent") != 0,
            }
        )
        .selectExpr(*HOUR_KEY, *_FUEL_COLUMNS)
    )


def with_local_time(hourly_df: DataFrame, authorities: DataFrame) -> DataFrame:
    """Add the time zone, region, local date and local hour, dropping rows with no match in `authorities`."""
    return (
        join_lookup(
            hourly_df,
            authorities.select("ba_code", "ba_region", "time_zone"),
            ["ba_code"],
        )
        .withColumn("period_local", to_local_time("period_utc", "time_zone"))
        .withColumns(
            {"local_date": day_of("period_local"), "local_hour": hour("period_local")}
        )
    )


def demand_hours(region: DataFrame, authorities: DataFrame) -> DataFrame:
    """Build the demand side of the fact table: hourly rows for known authorities, with local time and balance flags.

    The balance check fails closed: an hour with missing inputs is invalid, but is not flagged as implausible.
    """
    is_complete = expr(
        " AND ".join(f"{col_name} IS NOT NULL" for col_name in schemas.REGION_AMOUNTS)
    )
    is_imbalanced = exceeds_tolerance(
        demand_residual(), "demand_mwh", IDENTITY_SHARE, IDENTITY_FLOOR_MWH
    )
    return with_local_time(region, authorities).withColumns(
        {
            "is_region_complete": is_complete,
            "is_grid_identity_valid": is_complete & ~is_imbalanced,
            "has_grid_implausible_value": is_complete & is_imbalanced,
        }
    )


def hourly_fact(demand: DataFrame, fuel: DataFrame) -> DataFrame:
    """Left join hourly demand to fuel data and derive the validity flags, net load and generation shares."""
    max_group_mwh = greatest(*map(F.abs, schemas.FUEL_GROUP_AMOUNTS))
    max_plausible_mwh = (
        greatest(F.abs("net_generation_mwh"), lit(1.0)) * FUEL_PLAUSIBILITY_MULTIPLE
    )
    is_implausible = col("net_generation_mwh").isNotNull() & (
        max_group_mwh > max_plausible_mwh
    )
    is_reported = col("is_fuel_reported")
    return (
        demand.join(fuel, HOUR_KEY, "left")
        .withColumns(
            {
                "is_fuel_reported": col("n_fuel_reports").isNotNull(),
                "has_fuel_implausible_value": is_implausible,
            }
        )
        .fillna(False, [*schemas.FUEL_HOUR_FLAGS, "has_fuel_implausible_value"])
        .withColumns(
            {
                "is_net_load_valid": col("is_grid_identity_valid")
                & is_reported
                & none_of(*NET_LOAD_INVALIDATING_FLAGS),
                "is_fuel_mix_valid": is_reported
                & expr("unmapped_fuel_reports = 0")
                & none_of(*FUEL_MIX_INVALIDATING_FLAGS),
            }
        )
        .selectExpr(
            *HOUR_KEY,
            "period_local",
            "local_date",
            "local_hour",
            *schemas.REGION_AMOUNTS,
            *schemas.REGION_HOUR_FLAGS,
            *_FUEL_COLUMNS,
            *schemas.VALIDITY_FLAGS,
            "if(is_net_load_valid, demand_mwh - coalesce(solar_mwh, 0) - coalesce(wind_mwh, 0), NULL) AS net_load_mwh",
            "try_divide(renewable_mwh, total_fuel_mwh) AS renewable_share",
            "try_divide(carbon_free_mwh, total_fuel_mwh) AS carbon_free_share",
        )
    )
