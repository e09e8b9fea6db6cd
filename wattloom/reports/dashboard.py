"""Dashboard metrics, computed for all authorities at once."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    dayofmonth,
    expr,
    least,
    max_by,
    struct,
    try_divide,
    when,
)

from wattloom import schemas
from wattloom.functions.balance import is_clean
from wattloom.functions.clock import day_of, month_of
from wattloom.ingest.provenance import ALLOWED_PROVENANCE
from wattloom.models.marts import MWH_PER_GWH, is_profile_day
from wattloom.operators.latest import latest_per_key
from wattloom.vocabulary import DAY_KEY

log = logging.getLogger(__name__)

# Range of local hours in which solar drives net load to its minimum.
MIDDAY_HOURS = (9, 16)
SHARE_SERIES_DAYS = 90
SHARES_TRUSTED = "is_complete_day AND is_fuel_mix_complete_day"


def with_provenance(report: DataFrame, provenance: str) -> DataFrame:
    """Tag a report with the provenance of its readings and a `for_publication` flag.

    Both are stored as metadata on every column, so they survive any column selection and are written to Parquet.
    """
    metadata = {
        "provenance": provenance,
        "for_publication": provenance in ALLOWED_PROVENANCE["publish"],
    }
    if not metadata["for_publication"]:
        log.warning(
            "this report rests on %s data and is not for publication", provenance
        )
    return report.select(
        *(col(name).alias(name, metadata=metadata) for name in report.columns)
    )


def profile_windows(daily: DataFrame) -> DataFrame:
    """Return the date coverage of each authority's latest profile, so a partial month is not shown as complete."""
    monthly_coverage = (
        daily.filter(is_profile_day())
        .groupBy("ba_code", month_of("local_date").alias("local_month"))
        .agg(
            count("*").alias("n_days"),
            F.min("local_date").alias("first_day"),
            F.max("local_date").alias("last_day"),
        )
    )
    return latest_per_key(monthly_coverage, ["ba_code"], ["local_month"]).withColumn(
        "is_full_month", col("n_days") == dayofmonth(F.last_day("local_month"))
    )


def duck_curves(profile: DataFrame, authorities: DataFrame) -> DataFrame:
    """Return each authority's latest hourly profile in GW. The gap between demand and net load is wind plus solar."""
    return (
        profile.withColumn(
            "latest_month", F.max("local_month").over(Window.partitionBy("ba_code"))
        )
        .filter("local_month = latest_month")
        .join(authorities, "ba_code")
        .selectExpr(
            "ba_code",
            "local_hour",
            "ba_name",
            "local_month",
            "n_days",
            f"avg_demand_mwh / {MWH_PER_GWH} AS demand_gw",
            f"avg_net_load_mwh / {MWH_PER_GWH} AS net_load_gw",
            f"(coalesce(avg_solar_mwh, 0) + coalesce(avg_wind_mwh, 0)) / {MWH_PER_GWH} AS wind_solar_gw",
        )
    )


def duck_features(profile: DataFrame) -> DataFrame:
    """Compute each monthly profile's midday net load minimum and the ramp from there to the evening peak."""
    month_key = ["ba_code", "local_month"]
    hour = col("local_hour")
    net_load = col("avg_net_load_mwh") / MWH_PER_GWH
    midday_min = F.min(
        when(
            hour.between(*MIDDAY_HOURS),
            struct(net_load.alias("load"), hour.alias("hour")),
        )
    )
    return (
        profile.withColumn("midday", midday_min.over(Window.partitionBy(*month_key)))
        .filter(hour >= col("midday.hour"))
        .groupBy(
            *month_key,
            col("midday.hour").alias("midday_hour"),
            col("midday.load").alias("midday_min_gw"),
        )
        .agg(
            max_by(hour, struct(net_load, -hour)).alias("evening_hour"),
            F.max(net_load).alias("evening_peak_gw"),
        )
        .selectExpr(
            "*",
            "evening_peak_gw - midday_min_gw AS ramp_gw",
            "evening_hour - midday_hour AS ramp_hours",
        )
    )


def recent_shares(daily: DataFrame, days: int = SHARE_SERIES_DAYS) -> DataFrame:
    """Return fuel shares for complete days in the last `days` days, counted from each authority's latest date."""
    last_day = F.max("local_date").over(Window.partitionBy("ba_code"))
    return (
        daily.withColumn("age", datediff(last_day, "local_date"))
        .filter(f"age < {days} AND {SHARES_TRUSTED}")
        .select(*DAY_KEY, *schemas.SHARES)
    )


def monthly_shares(totals: DataFrame) -> DataFrame:
    """Compute monthly fuel shares over complete days, both as a mean of daily shares and weighted by generation."""
    generation = F.sum("total_fuel_mwh")
    return (
        totals.filter(SHARES_TRUSTED)
        .groupBy("ba_code", month_of("local_date").alias("local_month"))
        .agg(
            count("*").alias("n_days"),
            avg(try_divide("renewable_mwh", "total_fuel_mwh")).alias(
                "avg_daily_renewable_share"
            ),
            (generation / MWH_PER_GWH).alias("total_gwh"),
            try_divide(F.sum("renewable_mwh"), generation).alias("renewable_share"),
            try_divide(F.sum("carbon_free_mwh"), generation).alias("carbon_free_share"),
        )
    )


def regional_peaks(demand: DataFrame) -> DataFrame:
    """Compare each region's coincident peak demand per UTC day with the sum of its authorities' individual peaks."""
    day_key = ["ba_region", "utc_date"]
    clean_demand = (
        demand.filter(is_clean())
        .fillna("unassigned", "ba_region")
        .withColumn("utc_date", day_of("period_utc"))
    )
    coincident_peaks = (
        clean_demand.groupBy(*day_key, col("period_utc").alias("peak_period"))
        .agg(F.sum("demand_mwh").alias("peak_mwh"), count("*").alias("n_at_peak"))
        .groupBy(*day_key)
        .agg(
            expr(
                "min_by(struct(peak_mwh, peak_period, n_at_peak), struct(-peak_mwh, peak_period)) AS peak"
            )
        )
    )
    noncoincident_peaks = (
        clean_demand.groupBy(*day_key, "ba_code")
        .agg(F.max("demand_mwh").alias("own_peak"))
        .groupBy(*day_key)
        .agg(
            count("*").alias("n_authorities"),
            F.sum("own_peak").alias("sum_of_peaks_mwh"),
        )
    )
    # The coincident peak can only exceed the sum of individual peaks because of floating-point summation order.
    coincidence_factor = try_divide(
        least("peak.peak_mwh", "sum_of_peaks_mwh"), "sum_of_peaks_mwh"
    )
    return coincident_peaks.join(noncoincident_peaks, day_key).select(
        *day_key,
        "n_authorities",
        "peak.*",
        "sum_of_peaks_mwh",
        coincidence_factor.alias("coincidence_factor"),
    )
