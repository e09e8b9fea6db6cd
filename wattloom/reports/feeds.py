"""Feed diagnostics derived from the load logs: redeliveries, restatements, arrival lag and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wattloom.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    to_epoch_hour,
    from_epoch_hour,
    month_of,
    seconds_between,
)
from wattloom.functions.groupset import GROUP_BITS, explode_fuel_groups, overlaps
from wattloom.models.expectations import MONTH_KEY
from wattloom.operators.deliveries import repartition_by_hour, split_skewed_days
from wattloom.operators.lookup import join_lookup
from wattloom.operators.quantiles import exact_quantiles
from wattloom.operators.series import find_gaps
from wattloom.sources.dataset import DELIVERY_ORDER, first_arrivals
from wattloom.storage.scratch import materialize
from wattloom.vocabulary import ROUTE_RESPONDENT_KEY, READING_KEY, READING_LABEL_COLUMNS

# Windows for late-arriving data, in hours: the lookback, the fact refresh window and the maximum fuel lag.
RESTATEMENT_WINDOWS = {"n_within_72h": 72, "n_within_96h": 96, "n_within_14d": 336}
LATE_FUEL_MINUTES = 96 * 60
LAPSED_AFTER_HOURS = 24
# HyperLogLog sketches with 2^14 registers have a standard error under one percent.
SKETCH_SIZE_LOG2 = 14


def repeated_keys(log: DataFrame) -> DataFrame:
    """Return duplicate keys. One distinct value indicates a redelivery; several indicate a restatement.

    The log is shuffled once. Skewed days instead use two-stage aggregation to count loads and values,
    so no single task receives all the rows of a hot key.
    """
    non_skewed, skewed = split_skewed_days(log.dropna(subset=READING_KEY))
    value_window = Window.partitionBy(*READING_KEY).orderBy("value")
    key_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spread = F.max("value").over(key_window) - F.min("value").over(key_window)
    duplicates = (
        repartition_by_hour(non_skewed)
        .withColumns(
            {
                "n_deliveries": count("*").over(key_window),
                "value_no": dense_rank().over(value_window),
            }
        )
        .filter("n_deliveries > 1")
        .withColumns(
            {
                "n_values": F.max("value_no").over(key_window).cast("bigint"),
                "value_spread": spread,
            }
        )
    )
    key_stats = _load_stats_by_key(duplicates, "n_values", "value_spread")
    if skewed is not None:
        key_stats = key_stats.unionByName(
            _load_stats_by_key(skewed)
            .filter("n_rows > 1")
            .join(_value_stats_by_key(skewed), READING_KEY)
        )
    stat_columns = (
        "n_rows",
        "n_loads",
        "n_values",
        "initial_value",
        "current_value",
        "value_spread",
    )
    return materialize(key_stats.select(*READING_LABEL_COLUMNS, *stat_columns))


def _load_stats_by_key(log: DataFrame, *passthrough_columns: str) -> DataFrame:
    load_stats = log.groupBy(*READING_KEY, *passthrough_columns, "ingested_at").agg(
        count("*").alias("n_rows"),
        min_by("value", "reading_id").alias("opening"),
        max_by("value", "reading_id").alias("closing"),
    )
    return load_stats.groupBy(*READING_KEY, *passthrough_columns).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_loads"),
        min_by("opening", "ingested_at").alias("initial_value"),
        max_by("closing", "ingested_at").alias("current_value"),
    )


def _value_stats_by_key(log: DataFrame) -> DataFrame:
    return (
        log.select(*READING_KEY, "value")
        .distinct()
        .groupBy(*READING_KEY)
        .agg(
            count("*").alias("n_values"),
            (F.max("value") - F.min("value")).alias("value_spread"),
        )
    )


def restatements(deliveries: DataFrame) -> DataFrame:
    """Return deliveries whose value differs from the previous delivery of the same key.

    A continuously polled key may make up much of the log, so deliveries are sorted within evenly sized
    range partitions. Only a key's last value in each partition is carried forward to its next partition.
    """
    partitioned = materialize(
        deliveries.distinct()
        .repartitionByRange(*READING_KEY, *DELIVERY_ORDER)
        .withColumn("range_no", spark_partition_id())
    )
    value = struct("value")
    range_key = [*READING_KEY, "range_no"]
    key_window = Window.partitionBy(*READING_KEY).orderBy("range_no")
    boundary_values = (
        partitioned.groupBy(*range_key)
        .agg(max_by(value, struct(*DELIVERY_ORDER)).alias("closing"))
        .select(*range_key, F.lag("closing").over(key_window).alias("opening"))
        .filter("opening IS NOT NULL")
    )
    previous = coalesce(
        F.lag(value).over(Window.partitionBy(*range_key).orderBy(*DELIVERY_ORDER)),
        "opening",
    )
    return (
        partitioned.join(boundary_values, range_key, "left")
        .withColumn("previous", previous)
        .filter("previous IS NOT NULL AND previous.value IS DISTINCT FROM value")
        .select(deliveries.columns)
    )


def restatement_lags(log: DataFrame) -> DataFrame:
    """Compute restatement counts and lag since first delivery for each route and respondent.

    The log is shuffled once, and only deliveries on skewed days are range-partitioned.
    """
    non_skewed, skewed = split_skewed_days(log)
    lags = _lags_within_hours(non_skewed)
    if skewed is not None:
        count_aggs = (
            F.sum(name).alias(name) for name in lags.columns if name.startswith("n_")
        )
        combined = lags.unionByName(_lags_across_ranges(skewed))
        lags = combined.groupBy(*ROUTE_RESPONDENT_KEY).agg(
            *count_aggs, F.max("max_lag_hours").alias("max_lag_hours")
        )
    return materialize(lags)


def _lag_aggs(is_restatement: Column) -> list[Column]:
    lag = when(is_restatement, seconds_between("first_ingested_at", "ingested_at"))
    return [
        count_if(is_restatement).alias("n_restatements"),
        *(
            count_if(lag <= limit * SECONDS_PER_HOUR).alias(name)
            for name, limit in RESTATEMENT_WINDOWS.items()
        ),
        floor(F.max(lag) / SECONDS_PER_HOUR).cast("bigint").alias("max_lag_hours"),
    ]


def _lags_within_hours(log: DataFrame) -> DataFrame:
    delivery_window = Window.partitionBy(*READING_KEY).orderBy(*DELIVERY_ORDER)
    cumulative_window = delivery_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_restatement = ~col("is_first") & ~col("value").eqNullSafe(col("previous"))
    return (
        repartition_by_hour(log)
        .withColumns(
            {
                "is_first": row_number().over(delivery_window) == 1,
                "previous": F.lag("value").over(delivery_window),
                "first_ingested_at": F.min("ingested_at").over(cumulative_window),
            }
        )
        .withColumn("n_so_far", count_if(is_restatement).over(cumulative_window))
        .groupBy(*ROUTE_RESPONDENT_KEY)
        .agg(
            count_if("is_first").alias("n_keys"),
            count_if(is_restatement & (col("n_so_far") == 1)).alias("n_restated_keys"),
            *_lag_aggs(is_restatement),
        )
    )


def _lags_across_ranges(log: DataFrame) -> DataFrame:
    has_changed = expr("min(value) < max(value) OR count(value) NOT IN (0, count(*))")
    key_stats = materialize(
        log.groupBy(*READING_KEY).agg(
            F.min("ingested_at").alias("first_ingested_at"),
            has_changed.alias("is_restated"),
        )
    )
    deliveries = log.select(*READING_KEY, *DELIVERY_ORDER, "value").join(
        key_stats.filter("is_restated"), READING_KEY
    )
    lags = (
        restatements(materialize(deliveries))
        .groupBy(*ROUTE_RESPONDENT_KEY)
        .agg(*_lag_aggs(lit(True)))
    )
    return (
        key_stats.groupBy(*ROUTE_RESPONDENT_KEY)
        .agg(
            count("*").alias("n_keys"), count_if("is_restated").alias("n_restated_keys")
        )
        .join(lags, ROUTE_RESPONDENT_KEY, "left")
        .fillna(0, ["n_restatements", *RESTATEMENT_WINDOWS])
    )


def fuel_arrival_lags(log: DataFrame) -> DataFrame:
    """Compute per-respondent statistics on the lag in minutes from an hour's first demand to its first fuel report."""
    lag_minutes = floor(
        seconds_between("region_arrival", "fuel_arrival") / SECONDS_PER_MINUTE
    ).cast("bigint")
    counts = materialize(
        first_arrivals(log)
        .groupBy(
            "respondent",
            lag_minutes.alias("lag"),
            col("fuel_arrival").isNotNull().alias("has_fuel"),
        )
        .agg(count("*").alias("n_hours"))
    )

    def count_hours_where(condition: str) -> Column:
        return expr(f"sum(if({condition}, n_hours, 0))")

    quantiles = {"median_lag_minutes": 0.5, "p95_lag_minutes": 0.95}
    return (
        counts.groupBy("respondent")
        .agg(
            count_hours_where("lag IS NOT NULL").alias("n_both"),
            count_hours_where("NOT has_fuel").alias("n_region_only"),
            count_hours_where("has_fuel AND lag IS NULL").alias("n_fuel_only"),
            F.max("lag").alias("max_lag_minutes"),
            count_hours_where(f"lag > {LATE_FUEL_MINUTES}").alias("n_over_96h"),
        )
        .join(
            exact_quantiles(counts, ["respondent"], "lag", "n_hours", quantiles),
            "respondent",
            "left",
        )
        .select(
            "respondent",
            "n_both",
            "n_region_only",
            "n_fuel_only",
            *quantiles,
            "max_lag_minutes",
            "n_over_96h",
        )
    )


def reporting_gaps(readings: DataFrame) -> DataFrame:
    """Return the ranges of missing hours between reported hours for each route and respondent."""
    gaps = find_gaps(
        readings.select(
            *ROUTE_RESPONDENT_KEY, to_epoch_hour("period_utc").alias("hour")
        ),
        ROUTE_RESPONDENT_KEY,
        "hour",
    )
    return gaps.select(
        *ROUTE_RESPONDENT_KEY,
        from_epoch_hour("first_missing").alias("gap_start"),
        from_epoch_hour("last_missing").alias("gap_end"),
        expr("last_missing - first_missing + 1 AS n_hours"),
    )


def lapsed_groups(reported: DataFrame, expected: DataFrame) -> DataFrame:
    """Return fuel groups expected in a respondent's latest month but missing from all its most recent fuel reports."""
    last_seen_sql = ", ".join(
        f"'{group}', max(if(reported & {bit} != 0, period_utc, NULL))"
        for group, bit in GROUP_BITS.items()
    )
    latest_periods = reported.groupBy("ba_code").agg(
        F.max("period_utc").alias("newest"),
        expr(f"map({last_seen_sql}) AS last_seen_by_group"),
    )
    bit = col("group_bit")
    missing_groups = (
        latest_periods.withColumn("utc_month", month_of("newest"))
        .join(expected, MONTH_KEY)
        .select("*", explode_fuel_groups())
        .withColumns(
            {
                "last_seen": expr("last_seen_by_group[fuel_group]"),
                "is_declared": overlaps("declared", bit),
            }
        )
        .filter(overlaps("learned", bit) | col("is_declared"))
        .filter("last_seen IS DISTINCT FROM newest")
    )
    return (
        join_lookup(reported, missing_groups, ["ba_code"])
        .filter("last_seen IS NULL OR period_utc > last_seen")
        .groupBy("ba_code", "fuel_group", "last_seen", "is_declared")
        .agg(count("*").alias("n_hours_absent"))
        .filter(col("n_hours_absent") >= LAPSED_AFTER_HOURS)
        .select("ba_code", "fuel_group", "last_seen", "n_hours_absent", "is_declared")
    )


def redelivery_ratios(log: DataFrame) -> DataFrame:
    """Estimate the rows delivered per key for each route, by load month and across all months.

    The monthly HyperLogLog sketches are merged for the overall estimate, so the log is read once and no key is shuffled.
    """
    sketch = hll_sketch_agg(xxhash64(*READING_KEY), SKETCH_SIZE_LOG2)
    return (
        log.groupBy("route_key", month_of("ingested_at").alias("month"))
        .agg(count("*").alias("n_rows"), sketch.alias("keys"))
        .withColumn("load_month", expr("explode(array(left(string(month), 7), 'all'))"))
        .groupBy("route_key", "load_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("estimate"),
        )
        .selectExpr(
            "route_key",
            "load_month",
            "n_rows",
            "least(estimate, n_rows) AS approx_keys",
        )
        .withColumn("rows_per_key", col("n_rows") / col("approx_keys"))
    )
