"""Access to a directory of input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattloom import schemas
from wattloom.functions.clock import is_on_dates, moment
from wattloom.operators.deliveries import repartition_by_hour, split_skewed_days
from wattloom.operators.latest import latest_per_key
from wattloom.operators.lookup import broadcast_if_tiny
from wattloom.operators.nearby import filter_overlap_candidates
from wattloom.storage.scratch import materialize
from wattloom.storage.table import collect_distinct_dates
from wattloom.vocabulary import (
    FUEL_ROUTE,
    READING_KEY,
    REAL_SOURCES,
    REGION_ROUTE,
    ROUTES,
)

INPUT_SCHEMAS = {
    "region_readings": schemas.REGION_READINGS,
    "fuel_readings": schemas.FUEL_READINGS,
    "api_requests": schemas.API_REQUESTS,
    "api_pages": schemas.API_PAGES,
    "bulk_files": schemas.BULK_FILES,
    "bulk_lines": schemas.BULK_LINES,
    "bulk_fuel_labels": schemas.BULK_FUEL_LABELS,
    "ingest_watermarks": schemas.WATERMARKS,
    "authorities": schemas.AUTHORITIES,
    "fuel_types": schemas.FUEL_TYPES,
    "fuel_retirements": schemas.FUEL_RETIREMENTS,
    "declared_tests": schemas.DECLARED_TESTS,
    "model_inputs": schemas.MODEL_INPUTS,
}


class LoadLog(NamedTuple):
    """The table name and series code column of a route's load log."""

    table: str
    code_column: str


LOAD_LOGS = {
    REGION_ROUTE: LoadLog("region_readings", "metric_code"),
    FUEL_ROUTE: LoadLog("fuel_readings", "fuel_code"),
}

# Deduplication keeps the latest load, breaking ties by the highest reading ID.
DELIVERY_ORDER = ["ingested_at", "reading_id"]


@dataclass(frozen=True)
class Dataset:
    """The input tables under a root directory. `dataset[name]` reads a table listed in `INPUT_SCHEMAS`."""

    spark: SparkSession
    root: str
    logged_before: datetime | None = None
    gathers_hours: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.root}/{name}.parquet"
        )

    def before(self, cutoff: datetime) -> Dataset:
        """Return a copy whose load history only includes rows ingested before `cutoff`."""
        return replace(self, logged_before=cutoff)

    def by_hour(self) -> Dataset:
        """Return a copy for builds that repartitions by hour, so deduplication and rollups share one shuffle."""
        return replace(self, gathers_hours=True)

    def history(self, *routes: str) -> DataFrame:
        """Return all load log rows for the given routes (both by default)."""
        log = union_load_logs(
            {route: self[LOAD_LOGS[route].table] for route in routes or ROUTES}
        )
        return (
            log.filter(col("ingested_at") < moment(self.logged_before))
            if self.logged_before
            else log
        )

    def current(self, *routes: str, days: Collection[date] | None = None) -> DataFrame:
        """Return the latest reading per key for the given routes (both by default), optionally limited to `days`."""
        log = self.history(*routes)
        if days is not None:
            log = log.filter(is_on_dates("period_utc", days))
        return get_latest_readings(
            repartition_by_hour(compact_hot_keys(log)) if self.gathers_hours else log
        )

    def current_around(self, df: DataFrame) -> DataFrame:
        """Return a superset of the current readings that share a respondent and day with any row in `df`."""
        log = self.history().filter(
            is_on_dates("period_utc", collect_distinct_dates(df))
        )
        return get_latest_readings(
            filter_overlap_candidates(log, df, "respondent", "period_utc")
        )

    def bulk_lines_from(self, first_file_id: int) -> DataFrame:
        """Return the lines of bulk files from `first_file_id` onward. Earlier files are not read."""
        return self["bulk_lines"].filter(col("file_id") >= first_file_id)

    def empty_pages(self) -> DataFrame | None:
        """Return the zero-byte pages that a stream would skip, or None if pages are stored in a table."""
        return None

    def origins(self) -> DataFrame:
        """Return load sources that yield the same provenance classification as the current readings.

        A key with only real sources is real whichever row is latest, so only the other keys are deduplicated.
        """
        log = self.history()
        non_real_rows = log.filter(~col("load_source").isin(*REAL_SOURCES))
        non_real_keys = broadcast_if_tiny(
            materialize(non_real_rows.select(READING_KEY).distinct())
        )
        latest = get_latest_readings(log.join(non_real_keys, READING_KEY, "left_semi"))
        return latest.select("load_source").union(
            log.join(non_real_keys, READING_KEY, "left_anti").select("load_source")
        )

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table by name."""
        return self[name]


def union_load_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming load logs, keyed by route, into a common schema, converting NaN to null."""
    normalized_logs = (
        log.selectExpr(
            f"'{route}' AS route_key",
            "respondent",
            "period_utc",
            f"{LOAD_LOGS[route].code_column} AS series_code",
            "nanvl(value, NULL) AS value",
            "value_units",
            "ingested_at",
            "load_source",
            "reading_id",
        )
        for route, log in logs.items()
    )
    return reduce(DataFrame.unionByName, normalized_logs)


def get_latest_readings(log: DataFrame) -> DataFrame:
    """Return the latest row for each key in a load log, even if its value is null."""
    return latest_per_key(log, READING_KEY, DELIVERY_ORDER).drop("reading_id")


def compact_hot_keys(log: DataFrame) -> DataFrame:
    """Deduplicate skewed days so that no key has too many rows for one task. Current readings are unchanged."""
    unskewed, skewed = split_skewed_days(log)
    return (
        unskewed
        if skewed is None
        else unskewed.unionByName(latest_per_key(skewed, READING_KEY, DELIVERY_ORDER))
    )


def first_arrivals(log: DataFrame) -> DataFrame:
    """Return the earliest `region_arrival` and `fuel_arrival` per respondent and hour, or null if none arrived."""

    def min_ingested_at(route: str) -> Column:
        return F.min(when(col("route_key") == route, col("ingested_at")))

    return log.groupBy("respondent", "period_utc").agg(
        min_ingested_at(REGION_ROUTE).alias("region_arrival"),
        min_ingested_at(FUEL_ROUTE).alias("fuel_arrival"),
    )
