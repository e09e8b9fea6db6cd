"""Cross-row and cross-table audits. Each returns the rows that need review."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from wattloom import schemas
from wattloom.functions.balance import (
    demand_residual,
    exceeds_tolerance,
    fuel_residual,
    is_fuel_total_valid,
    is_demand_residual_valid,
)
from wattloom.functions.clock import (
    HOURS_PER_DAY,
    day_duration,
    hours_in_day,
    hours,
    hours_between,
    moment,
)
from wattloom.functions.logic import (
    differs_beyond_tolerance,
    first_matching_label,
    none_of,
)
from wattloom.models.hourly import with_local_time
from wattloom.operators.lookup import (
    broadcast_if_tiny,
    join_lookup,
    shuffle_unless_tiny,
)
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.dataset import get_latest_readings
from wattloom.vocabulary import (
    DAY_KEY,
    FUEL_ROUTE,
    HOUR_KEY,
    METRIC_NAMES,
    ROUTE_RESPONDENT_KEY,
    ROUTES,
)

# An authority passes the coverage check if its metrics are fresh and enough recent hours satisfy each usability flag.
METRICS_STALE_AFTER = timedelta(days=5)
COVERAGE_DAYS = 3
MIN_USABLE_HOURS = 20
USABLE_HOURS = {
    "fuel": "is_fuel_reported",
    "net_load": "is_net_load_valid",
    "fuel_mix": "is_fuel_mix_valid",
}

# Freshness thresholds for the age of a feed's latest hour.
FRESHNESS_WARN_AFTER = timedelta(hours=36)
FRESHNESS_ERROR_AFTER = timedelta(hours=96)

FUTURE_GRACE = timedelta(hours=2)
HISTORY_TOLERANCE = timedelta(days=45)

DRIFT_COLUMNS = (*schemas.REGION_AMOUNTS, "total_fuel_mwh", "net_load_mwh")


def _exceeds_warn_threshold(reference_col: str, settings: Settings) -> Column:
    return exceeds_tolerance(
        col("residual_mwh"),
        reference_col,
        settings.balance_warn_share,
        settings.balance_warn_floor_mwh,
    )


def demand_breaches(demand_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return hours that balance well enough to publish but whose demand residual exceeds the warning threshold."""
    return (
        demand_df.filter(is_demand_residual_valid() & col("is_grid_identity_valid"))
        .select(
            *HOUR_KEY, *schemas.REGION_AMOUNTS, demand_residual().alias("residual_mwh")
        )
        .filter(_exceeds_warn_threshold("demand_mwh", settings))
    )


def fuel_breaches(fact_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return fully reported hours whose fuel total differs from net generation beyond the warning threshold."""
    return (
        fact_df.filter(
            is_fuel_total_valid() & none_of("has_missing_value", "has_negative_anomaly")
        )
        .select(
            *HOUR_KEY,
            "total_fuel_mwh",
            "net_generation_mwh",
            fuel_residual().alias("residual_mwh"),
        )
        .filter(_exceeds_warn_threshold("net_generation_mwh", settings))
    )


def unbalanced_net_loads(fact_df: DataFrame) -> DataFrame:
    """Return hours whose net load is populated or flagged valid even though demand does not balance."""
    invalid_df = fact_df.filter(
        "(net_load_mwh IS NOT NULL OR is_net_load_valid) AND NOT is_grid_identity_valid"
    )
    return invalid_df.select(*HOUR_KEY, "net_load_mwh", "is_net_load_valid")


def negative_totals(fuel_flags_df: DataFrame) -> DataFrame:
    """Return hours whose total generation across fuels is negative."""
    totals_df = fuel_flags_df.groupBy(*HOUR_KEY).agg(
        F.sum("generation_mwh").alias("total_fuel_mwh")
    )
    return totals_df.filter("total_fuel_mwh < 0")


def unmapped_hours(fuel_log_df: DataFrame, fuel_types_df: DataFrame) -> DataFrame:
    """Return load log hours with fuel codes missing from the dimension, and the latest generation for those codes."""
    unmapped_df = fuel_log_df.join(
        broadcast_if_tiny(fuel_types_df), expr("series_code = fuel_code"), "left_anti"
    )
    return (
        get_latest_readings(unmapped_df)
        .groupBy(col("respondent").alias("ba_code"), "period_utc")
        .agg(
            F.count("*").alias("unmapped_fuel_reports"),
            F.sum("value").alias("unmapped_mwh"),
        )
    )


def orphan_codes(
    readings_df: DataFrame, authorities_df: DataFrame, fuel_types_df: DataFrame
) -> DataFrame:
    """Return respondent, fuel and metric codes missing from the dimensions, with their row counts and time ranges."""
    series_stats_df = readings_df.groupBy(*ROUTE_RESPONDENT_KEY, "series_code").agg(
        F.count("*").alias("n_rows"),
        F.min("period_utc").alias("first_period"),
        F.max("period_utc").alias("last_period"),
    )
    unpivot_expr = f"stack(2, 'authority', respondent, if(route_key = '{FUEL_ROUTE}', 'fuel', 'metric'), series_code)"
    known_codes_df = authorities_df.selectExpr(
        "'authority' AS code_kind", "ba_code AS code"
    ).unionByName(fuel_types_df.selectExpr("'fuel' AS code_kind", "fuel_code AS code"))
    return (
        series_stats_df.select("*", expr(unpivot_expr).alias("code_kind", "code"))
        .filter((col("code_kind") != "metric") | ~col("code").isin(*METRIC_NAMES))
        .groupBy("route_key", "code_kind", "code")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_period").alias("first_period"),
            F.max("last_period").alias("last_period"),
        )
        .join(known_codes_df, ["code_kind", "code"], "left_anti")
        .select(
            "route_key", "code_kind", "code", "n_rows", "first_period", "last_period"
        )
    )


def unreconciled_hours(
    fact_df: DataFrame, source_hours_df: DataFrame, authorities_df: DataFrame
) -> DataFrame:
    """Return hours present in either the fact table or the region feed of listed authorities, but not both."""

    def get_distinct_hours(df: DataFrame, flag_col: str) -> DataFrame:
        # Wrap the hour in a struct to make the join null-safe on it.
        return (
            df.select("ba_code", struct("period_utc").alias("hour"))
            .distinct()
            .withColumn(flag_col, lit(True))
        )

    listed_hours_df = join_lookup(
        source_hours_df, authorities_df.select("ba_code"), ["ba_code"], "left_semi"
    )
    # Use a join rather than a union to avoid shuffling tables that are already sharded.
    return (
        get_distinct_hours(listed_hours_df, "in_source")
        .join(get_distinct_hours(fact_df, "in_fact"), ["ba_code", "hour"], "full")
        .filter("in_source IS NULL OR in_fact IS NULL")
        .selectExpr(
            "ba_code",
            "hour.period_utc",
            "if(in_source, 'missing_from_fct', 'not_in_source') AS issue",
        )
    )


def stale_fuel_hours(fact_df: DataFrame, fuel_df: DataFrame) -> DataFrame:
    """Return fact hours that are missing a late-arriving fuel report or have outdated fuel absence flags."""
    absence_flags = struct("has_fuel_group_absent", "has_vre_absent")
    issue = first_matching_label(
        {
            "fuel_missing_from_fct": ~col("is_fuel_reported"),
            "fuel_flags_stale": absence_flags != col("absences_now"),
        }
    )
    return (
        shuffle_unless_tiny(fact_df)
        .join(fuel_df.select(*HOUR_KEY, absence_flags.alias("absences_now")), HOUR_KEY)
        .select(*HOUR_KEY, issue.alias("issue"))
        .filter("issue IS NOT NULL")
    )


def drifted_values(incremental_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the `DRIFT_COLUMNS` values that differ between the incremental fact table and a full rebuild."""
    builds = (("incremental", incremental_df), ("full", rebuilt_df))
    left_df, right_df = (
        df.select(*HOUR_KEY, struct(*DRIFT_COLUMNS).alias(build))
        for build, df in builds
    )
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            *(col(build)[name].alias(f"{build}_value") for build, _ in builds),
        )
        for name in DRIFT_COLUMNS
    )
    return (
        shuffle_unless_tiny(left_df)
        .join(right_df, HOUR_KEY)
        .select(*HOUR_KEY, inline(array(*comparisons)))
        .filter(differs_beyond_tolerance(col("incremental_value"), col("full_value")))
    )


def coverage_gaps(
    fact_df: DataFrame, authorities_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return listed authorities that are missing, stale or have too few usable recent hours.

    The authority list drives the left join, so an authority with no fact rows is still checked.
    """
    is_recent = col("period_utc") >= moment(run_time - timedelta(days=COVERAGE_DAYS))
    count_aggs = {
        f"{category}_hours": count_if(is_recent & col(flag))
        for category, flag in USABLE_HOURS.items()
    }
    coverage_df = fact_df.groupBy("ba_code").agg(
        F.max("period_utc").alias("newest_metrics"),
        F.max(when(col("is_fuel_reported"), col("period_utc"))).alias("newest_fuel"),
        *(count.alias(name) for name, count in count_aggs.items()),
    )
    issue = first_matching_label(
        {
            "ba_entirely_absent": col("newest_metrics").isNull(),
            "metrics_stale": col("newest_metrics")
            < moment(run_time - METRICS_STALE_AFTER),
            "fuel_quantity_low": col("fuel_hours") < MIN_USABLE_HOURS,
            "net_load_unusable": col("net_load_hours") < MIN_USABLE_HOURS,
            "fuel_mix_unusable": col("fuel_mix_hours") < MIN_USABLE_HOURS,
        }
    )
    return (
        authorities_df.join(coverage_df, "ba_code", "left")
        .fillna(0, list(count_aggs))
        .select(
            "ba_code",
            issue.alias("issue"),
            "newest_metrics",
            "newest_fuel",
            *count_aggs,
        )
        .filter("issue IS NOT NULL")
    )


def freshness_status(run_time: datetime) -> Column:
    """Classify freshness by `newest_period`, not load time, which the lookback advances even without new data."""
    newest_period = col("newest_period")
    return first_matching_label(
        {
            "pass": newest_period >= moment(run_time - FRESHNESS_WARN_AFTER),
            "warn": newest_period >= moment(run_time - FRESHNESS_ERROR_AFTER),
        },
        "error",
    )


def feed_freshness(readings_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return the age and `status` of each route's latest hour. A route with no readings gets the error status."""
    is_route = col("route_key").eqNullSafe
    latest_df = readings_df.agg(
        *(
            F.max(when(is_route(route), col("period_utc"))).alias(route)
            for route in ROUTES
        )
    )
    return latest_df.unpivot(
        [], list(ROUTES), "route_key", "newest_period"
    ).withColumns(
        {
            "age_hours": hours_between("newest_period", moment(run_time)),
            "status": freshness_status(run_time),
        }
    )


def is_in_future(run_time: datetime) -> Column:
    """Return whether a row's hour is after `run_time` by more than the allowed clock skew."""
    return col("period_utc") > moment(run_time + FUTURE_GRACE)


def future_hours(
    readings_df: DataFrame, authorities_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return future-dated hours, which indicate a clock, time zone or parsing error."""
    return (
        readings_df.filter(is_in_future(run_time))
        .select(*ROUTE_RESPONDENT_KEY, "period_utc")
        .distinct()
        .join(authorities_df, expr("respondent = ba_code"), "left")
        .select(
            *ROUTE_RESPONDENT_KEY,
            "period_utc",
            hours_between(moment(run_time), "period_utc").alias("hours_ahead"),
            col("ba_code").isNotNull().alias("is_listed"),
        )
    )


def short_histories(
    hours_df: DataFrame, authorities_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return listed authorities whose earliest hour is missing or over `HISTORY_TOLERANCE` after `history_start`."""
    oldest_period = col("oldest_period")
    return (
        authorities_df.join(
            hours_df.groupBy("ba_code").agg(F.min("period_utc").alias("oldest_period")),
            "ba_code",
            "left",
        )
        .filter(
            oldest_period.isNull()
            | (oldest_period > moment(settings.history_start + HISTORY_TOLERANCE))
        )
        .select("ba_code", "oldest_period")
    )


def clock_change_days(hours_df: DataFrame, authorities_df: DataFrame) -> DataFrame:
    """Return local days that are not 24 hours long (e.g. DST changes), with reported UTC and wall-clock hour counts.

    A 24.5-hour day is included, even though `hours_expected` counts only whole hours.
    """
    return (
        with_local_time(hours_df.select(HOUR_KEY).distinct(), authorities_df)
        .filter(day_duration("local_date", "time_zone") != hours(HOURS_PER_DAY))
        .withColumn("hours_expected", hours_in_day("local_date", "time_zone"))
        .groupBy(*DAY_KEY, "time_zone", "hours_expected")
        .agg(
            F.count("*").alias("hours_present"),
            count_distinct("local_hour").alias("n_local_hours"),
        )
    )
