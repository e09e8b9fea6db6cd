"""Aggregations of the hourly fact table by local day and month.

A local day has 23, 24 or 25 hours, so all groups are small. Each mart scans the fact table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    median,
    percentile,
    try_divide,
    when,
)

from wattloom import schemas
from wattloom.functions.balance import (
    fuel_residual,
    is_clean,
    is_fuel_total_valid,
    is_demand_residual_valid,
    relative_demand_residual,
)
from wattloom.functions.clock import HOURS_PER_DAY, hours_in_day, month_of
from wattloom.models.hourly import FUEL_MIX_INVALIDATING_FLAGS
from wattloom.operators.lookup import join_lookup
from wattloom.vocabulary import DAY_KEY

MWH_PER_GWH = 1000

# Daily aggregates over clean hours. Ties are broken by the earliest hour.
DEMAND_MEASURES = {
    "hours_valid": "count(*)",
    "demand_mwh": "sum(demand_mwh)",
    "peak_demand_mwh": "max(demand_mwh)",
    "peak_demand_hour": "min_by(local_hour, struct(-demand_mwh, period_utc))",
}
FUEL_MEASURES = {
    "hours_net_load_valid": "count_if(is_net_load_valid)",
    "hours_fuel_mix_valid": "count_if(is_fuel_mix_valid)",
    "n_fuel_anomalous_hours": f"count_if({' OR '.join(FUEL_MIX_INVALIDATING_FLAGS)})",
    "min_net_load_mwh": "min(net_load_mwh)",
    "min_net_load_hour": "min_by(local_hour, if(is_net_load_valid, struct(net_load_mwh, period_utc), NULL))",
    **{
        col_name: f"sum({col_name})"
        for col_name in ("solar_mwh", "wind_mwh", "storage_mwh", *schemas.FUEL_TOTALS)
    },
}


def _to_gwh_expr(name: str) -> str:
    return f"{name}_mwh / {MWH_PER_GWH} AS {name}_gwh"


def _with_day_length(df: DataFrame, authorities: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        df,
        authorities.select("ba_code", "time_zone"),
        ["ba_code"],
        spread_by=["local_date"],
    )
    return joined_df.withColumn(
        "hours_expected", hours_in_day("local_date", "time_zone")
    ).drop("time_zone")


def _aggregate_daily(
    hourly_df: DataFrame, authorities: DataFrame, measures: dict[str, str]
) -> DataFrame:
    clean_hour_aggs = [
        expr(f"{agg_expr} FILTER (WHERE is_clean) AS {name}")
        for name, agg_expr in measures.items()
    ]
    daily_df = (
        hourly_df.withColumn("is_clean", is_clean())
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("hours_present"), *clean_hour_aggs)
    )
    return _with_day_length(daily_df, authorities).selectExpr(
        "*", "hours_valid = hours_expected AS is_complete_day"
    )


def daily_demand(demand: DataFrame, authorities: DataFrame) -> DataFrame:
    """Compute the daily mart metrics that do not depend on fuel data, for days with at least one clean hour."""
    return (
        _aggregate_daily(demand, authorities, DEMAND_MEASURES)
        .filter("hours_valid > 0")
        .selectExpr(
            *DAY_KEY,
            "hours_valid",
            "hours_expected",
            "is_complete_day",
            _to_gwh_expr("demand"),
            "peak_demand_mwh",
            "peak_demand_hour",
        )
    )


def daily_totals(fact: DataFrame, authorities: DataFrame) -> DataFrame:
    """Aggregate the fact table by local day into hour counts, three completeness flags and totals over clean hours."""
    return _aggregate_daily(
        fact, authorities, DEMAND_MEASURES | FUEL_MEASURES
    ).selectExpr(
        "*",
        "hours_present - hours_valid AS n_anomalous_hours",
        "hours_net_load_valid = hours_expected AS is_net_load_complete_day",
        "hours_fuel_mix_valid = hours_expected AS is_fuel_mix_complete_day",
    )


def daily_mart(totals: DataFrame) -> DataFrame:
    """Build the daily mart from days with any clean hours. Shares are generation-weighted, not hourly averages."""
    return totals.filter("hours_valid > 0").selectExpr(
        *DAY_KEY,
        *schemas.DAY_COUNTS,
        *schemas.DAY_GATES,
        _to_gwh_expr("demand"),
        "peak_demand_mwh",
        "peak_demand_hour",
        "try_divide(demand_mwh / hours_valid, peak_demand_mwh) AS load_factor",
        "min_net_load_mwh",
        "min_net_load_hour",
        "try_divide(renewable_mwh, total_fuel_mwh) AS renewable_share",
        "try_divide(carbon_free_mwh, total_fuel_mwh) AS carbon_free_share",
        *map(_to_gwh_expr, ("solar", "wind", "storage")),
    )


def is_profile_day() -> Column:
    """Return whether a day qualifies for the hourly profile: 24 hours, all with clean demand and valid net load."""
    return expr(
        f"hours_expected = {HOURS_PER_DAY} AND hours_net_load_valid = hours_expected"
    )


def hourly_profile(fact: DataFrame, authorities: DataFrame) -> DataFrame:
    """Compute the average hourly profile per authority and local month, using the same days for every hour."""
    valid_df = fact.filter(is_clean() & col("is_net_load_valid")).withColumn(
        "hours_net_load_valid", count("*").over(Window.partitionBy(*DAY_KEY))
    )
    # A profile day has exactly one row per local hour, each with a valid net load, so the three counts are equal.
    counts = [
        count("*").alias(name)
        for name in ("n_hours", "n_days", "n_valid_net_load_hours")
    ]
    return (
        _with_day_length(valid_df, authorities)
        .filter(is_profile_day())
        .groupBy("ba_code", month_of("local_date").alias("local_month"), "local_hour")
        .agg(
            *counts,
            *(
                avg(col_name).alias(f"avg_{col_name}")
                for col_name in schemas.PROFILE_AMOUNTS
            ),
        )
    )


def _demand_error_quantiles() -> Column:
    return percentile(F.abs(relative_demand_residual()), [0.5, 0.95]).alias(
        "demand_errors"
    )


_DEMAND_ERROR_COLUMNS = (
    "demand_errors[0] AS demand_identity_median_rel",
    "demand_errors[1] AS demand_identity_p95_rel",
)


def demand_residuals(demand: DataFrame) -> DataFrame:
    """Compute the columns of `identity_residuals` that do not depend on fuel data."""
    daily_df = (
        demand.filter(is_demand_residual_valid())
        .groupBy(*DAY_KEY)
        .agg(_demand_error_quantiles())
    )
    return daily_df.selectExpr(*DAY_KEY, *_DEMAND_ERROR_COLUMNS)


def identity_residuals(fact: DataFrame) -> DataFrame:
    """Compute daily relative residuals for demand and total fuel, including hours that fail the balance check."""
    fuel_error = F.abs(try_divide(fuel_residual(), "net_generation_mwh"))
    return (
        fact.filter(is_demand_residual_valid())
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("n_hours"),
            _demand_error_quantiles(),
            median(when(is_fuel_total_valid(), fuel_error)).alias(
                "fuel_identity_median_rel"
            ),
            count_if(is_fuel_total_valid()).alias("n_fuel_hours"),
        )
        .selectExpr(
            *DAY_KEY,
            "n_hours",
            *_DEMAND_ERROR_COLUMNS,
            "fuel_identity_median_rel",
            "n_fuel_hours",
        )
    )
