"""Distributions and alerts that show whether the fixed quality thresholds suit the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from wattloom.functions.balance import (
    is_demand_residual_valid,
    relative_demand_residual,
)
from wattloom.functions.clock import HOURS_PER_DAY, day_of, to_epoch_hour, hours
from wattloom.operators.quantiles import exact_quantiles
from wattloom.operators.series import trailing_median
from wattloom.quality.audits import COVERAGE_DAYS, MIN_USABLE_HOURS, USABLE_HOURS
from wattloom.storage.scratch import materialize
from wattloom.vocabulary import DAY_KEY, HOUR_KEY

# Demand is an outlier if it deviates from the trailing one-week median by more than this fraction of the median.
OUTLIER_WINDOW_HOURS = 168
OUTLIER_MIN_HOURS = 24
OUTLIER_SHARE = 0.5

# A day's balance residual raises an alert if it exceeds this multiple of the median of the preceding weeks.
ALERT_BASELINE_DAYS = 28
ALERT_MIN_DAYS = 7
ALERT_MULTIPLE = 2

RESIDUAL_PERCENTILES = (50, 95, 99)
EXCEEDED_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def demand_outliers(region_flags: DataFrame) -> DataFrame:
    """Return each demand value with its respondent's trailing one-week median and an outlier flag."""
    demand = region_flags.filter("metric_code = 'D' AND value_mwh IS NOT NULL").select(
        *HOUR_KEY,
        col("value_mwh").alias("demand_mwh"),
        to_epoch_hour("period_utc").alias("hour"),
    )
    return (
        trailing_median(
            demand, ["ba_code"], "hour", "demand_mwh", oldest=OUTLIER_WINDOW_HOURS - 1
        )
        .withColumn(
            "median",
            when(col("window_size") >= OUTLIER_MIN_HOURS, col("window_median")),
        )
        .selectExpr(
            *HOUR_KEY,
            "demand_mwh",
            "window_size AS n_window_hours",
            "median AS rolling_median_mwh",
            f"(abs(demand_mwh - median) > {OUTLIER_SHARE} * abs(median)) IS TRUE AS is_outlier",
        )
    )


def residual_alerts(residuals: DataFrame) -> DataFrame:
    """Return days on which an authority's p95 balance residual spikes above its trailing median."""
    daily_p95 = residuals.selectExpr(
        *DAY_KEY, "demand_identity_p95_rel AS p95_rel", "unix_date(local_date) AS day"
    )
    return (
        trailing_median(
            daily_p95.filter("p95_rel IS NOT NULL"),
            ["ba_code"],
            "day",
            "p95_rel",
            ALERT_BASELINE_DAYS,
            newest=1,
        )
        .filter(
            f"window_size >= {ALERT_MIN_DAYS} AND p95_rel > {ALERT_MULTIPLE} * window_median"
        )
        .selectExpr(
            *DAY_KEY,
            "p95_rel",
            "window_median AS baseline_rel",
            "window_size AS n_baseline_days",
        )
    )


def coverage_history(fact: DataFrame) -> DataFrame:
    """Count the authorities that would have failed the coverage check at the end of each UTC date in the fact table.

    An authority that has stopped reporting has no rows to count, so failures are derived by subtracting
    the passing authorities from those with enough history to be evaluated.
    """
    daily = materialize(
        fact.groupBy("ba_code", day_of("period_utc").alias("day")).agg(
            F.min("period_utc").alias("first_hour"),
            *(count_if(flag).alias(metric) for metric, flag in USABLE_HOURS.items()),
        )
    )
    window_end = F.min("first_hour") + hours(COVERAGE_DAYS * HOURS_PER_DAY - 1)
    start_dates = daily.groupBy("ba_code").agg(
        F.min("day").alias("first_day"), day_of(window_end).alias("judged_from")
    )
    pass_conditions = {
        f"n_{metric}_low": col(metric) >= MIN_USABLE_HOURS for metric in USABLE_HOURS
    }
    pass_conditions["n_failing"] = least(*USABLE_HOURS) >= MIN_USABLE_HOURS
    passing_counts = (
        daily.withColumn(
            "utc_date", explode(sequence("day", date_add("day", COVERAGE_DAYS - 1)))
        )
        .groupBy("ba_code", "utc_date")
        .agg(*(F.sum(metric).alias(metric) for metric in USABLE_HOURS))
        .join(start_dates, "ba_code")
        .filter("utc_date >= judged_from")
        .groupBy("utc_date")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in pass_conditions.items()
            )
        )
    )
    eligible_counts = (
        start_dates.groupBy("first_day", "judged_from")
        .agg(count("*").alias("cohort_size"))
        .withColumn("last_day", daily.agg(F.max("day")).scalar())
        .withColumn("utc_date", explode(sequence("first_day", "last_day")))
        .groupBy("utc_date")
        .agg(expr("sum(if(utc_date >= judged_from, cohort_size, 0)) AS n_authorities"))
    )
    return (
        eligible_counts.join(passing_counts, "utc_date", "left")
        .fillna(0)
        .selectExpr(
            "utc_date",
            "n_authorities",
            *(f"n_authorities - {name} AS {name}" for name in pass_conditions),
        )
        .withColumn("failing_share", try_divide("n_failing", "n_authorities"))
    )


def negative_fuels(fuel_flags: DataFrame) -> DataFrame:
    """Compute the frequency and size of negative generation per respondent and fuel, excluding extreme outliers."""
    group_key = ["ba_code", "fuel_code"]
    generation = col("generation_mwh")
    counts = materialize(
        fuel_flags.filter("NOT is_missing_value AND NOT is_extreme_outlier")
        .groupBy(*group_key, when(generation < 0, generation).alias("negative"))
        .agg(count("*").alias("n"), count_if("is_negative_anomaly").alias("n_flagged"))
    )
    totals = counts.groupBy(*group_key).agg(
        F.sum("n").alias("n_values"),
        expr("sum(if(negative IS NULL, 0, n)) AS n_negative"),
        F.sum("n_flagged").alias("n_flagged"),
        F.min("negative").alias("min_mwh"),
        expr("sum(negative * n) AS negative_mwh"),
    )
    return totals.join(
        exact_quantiles(
            counts, group_key, "negative", "n", {"median_negative_mwh": 0.5}
        ),
        group_key,
    )


def balance_errors(demand: DataFrame) -> DataFrame:
    """Return the signed relative `residual` for each hour where it can be computed."""
    residuals = demand.filter(is_demand_residual_valid()).select(
        "ba_code", relative_demand_residual().alias("residual")
    )
    return residuals.filter("residual IS NOT NULL")


def _percentile_sketch_aggs(value: Column, percentiles: Sequence[int]) -> list[Column]:
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    return [count("*").alias("n_hours"), estimates.alias("estimates")]


def _explode_estimates(
    labels: Sequence[int], label_name: str, value_name: str
) -> Column:
    return explode(map_from_arrays(lit(list(labels)), "estimates")).alias(
        label_name, value_name
    )


def residual_quantiles(residuals: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the absolute balance residual, per authority and across all authorities."""
    scopes = expr("stack(2, 'authority', ba_code, 'fleet', '*')").alias(
        "scope", "ba_code"
    )
    return (
        residuals.select(scopes, "residual")
        .groupBy("scope", "ba_code")
        .agg(*_percentile_sketch_aggs(F.abs("residual"), RESIDUAL_PERCENTILES))
        .select("*", _explode_estimates(RESIDUAL_PERCENTILES, "pct", "residual_rel"))
        .select("scope", "ba_code", "pct", "n_hours", "residual_rel")
    )


def net_load_duration(fact: DataFrame) -> DataFrame:
    """Compute each authority's approximate duration curve: the net load exceeded in a given percentage of hours."""
    return (
        fact.filter("net_load_mwh IS NOT NULL")
        .groupBy("ba_code")
        .agg(
            *_percentile_sketch_aggs(
                col("net_load_mwh"), [100 - percent for percent in EXCEEDED_PERCENTS]
            )
        )
        .select(
            "*", _explode_estimates(EXCEEDED_PERCENTS, "exceeded_pct", "net_load_mwh")
        )
        .select("ba_code", "exceeded_pct", "n_hours", "net_load_mwh")
    )
