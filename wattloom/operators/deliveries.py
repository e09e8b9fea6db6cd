"""Co-locate load log records with a single shuffle, splitting out skewed respondents for separate handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from wattloom.functions.clock import day_of

# Maximum records that a single task processes for one respondent and day.
MAX_DELIVERIES_PER_DAY = 1_000_000
# Maximum records for one respondent when a single task processes all of its days.
MAX_DELIVERIES_PER_OWNER = 500_000


def split_skewed_days(log_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split the log into (non-skewed, skewed) records by respondent and day. The latter is None if there is no skew."""
    return _split_hot_keys(
        log_df, xxhash64("respondent", day_of("period_utc")), MAX_DELIVERIES_PER_DAY
    )


def split_skewed_owners(
    log_df: DataFrame, respondent_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split the log into (non-skewed, skewed) records by respondent. The latter is None if there is no skew."""
    return _split_hot_keys(log_df, xxhash64(respondent_col), MAX_DELIVERIES_PER_OWNER)


def _split_hot_keys(
    log_df: DataFrame, key: Column, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    key_counts = log_df.groupBy(key.alias("_place")).count()
    hot_keys = key_counts.filter(col("count") > max_rows)
    if hot_keys.isEmpty():
        return log_df, None
    broadcast_keys = broadcast(hot_keys)
    condition = key == col("_place")
    return log_df.join(broadcast_keys, condition, "left_anti"), log_df.join(
        broadcast_keys, condition, "left_semi"
    )


def repartition_by_hour(log_df: DataFrame) -> DataFrame:
    """Repartition by respondent and hour so that downstream operations by key or hour need no further shuffle."""
    return log_df.repartition("respondent", "period_utc")
