"""Warehouse table definitions. Each table is a Parquet directory under a common root."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom import schemas
from wattloom.settings import DEFAULTS, Settings
from wattloom.storage.table import TableSpec, Table
from wattloom.vocabulary import (
    DAY_KEY,
    HOUR_KEY,
    ROUTE_RESPONDENT_KEY,
    READING_LABEL_COLUMNS,
    ROUTES,
)

DIMENSION_TABLES = ("authorities", "fuel_types", "fuel_retirements")

# Source page and record number, used by streaming jobs to pick the latest reading. Null for other loads.
PAGE_POSITION_COLUMNS = ("page_id", "record_no")
_RUN_PAIRS_SPEC = TableSpec(
    "route_key string, respondent string, run_time timestamp_ntz, attempt int",
    ROUTE_RESPONDENT_KEY,
)


def _build_monthly_summary_spec(columns_ddl: str) -> TableSpec:
    return TableSpec(
        f"ba_code string, utc_month date, {columns_ddl}, edition string",
        ["ba_code", "utc_month"],
    )


TABLE_SPECS = {
    # One raw table per route: raw/route_key=region_data and raw/route_key=fuel_mix. They share a parent
    # directory so that a merge commits to both or neither.
    "raw": TableSpec(
        f"{schemas.RAW}, page_id bigint, record_no int",
        READING_LABEL_COLUMNS,
        partition_by=["route_key"],
        time_column="period_utc",
        owner_column="respondent",
        shard_column="respondent",
        optional=PAGE_POSITION_COLUMNS,
    ),
    # Ingestion progress.
    "watermarks": TableSpec(schemas.WATERMARKS, ROUTE_RESPONDENT_KEY),
    "finished_pairs": _RUN_PAIRS_SPEC,
    "last_complete_load": _RUN_PAIRS_SPEC,
    "load_notes": TableSpec("name string, value string", ["name"]),
    # Bulk file validation results, and the parsed lines of the files that passed.
    "bulk_catalog": TableSpec(
        f"{schemas.BULK_FILES}, verdict string, first_period timestamp_ntz, last_period timestamp_ntz, "
        "judged_by string, batch string",
        ["file_id"],
    ),
    "bulk_hours": TableSpec(
        "batch string, file_year int, file_half int, file_id bigint, line_no bigint, respondent string, "
        "period_utc timestamp_ntz, cells array<struct<route_key: string, series_code: string, cell: string>>",
        ["period_utc", "file_id", "line_no"],
        partition_by=["batch"],
        time_column="period_utc",
    ),
    # Data quarantined or deleted during ingestion.
    "refused_responses": TableSpec(
        f"{schemas.API_REQUESTS}, verdict string",
        ["request_id"],
        time_column="fetched_at",
    ),
    "refused_files": TableSpec(f"{schemas.BULK_FILES}, verdict string", ["file_id"]),
    "malformed_records": TableSpec(
        "page_id bigint, record_no int, route_key string, respondent string, period_utc timestamp_ntz, "
        "series_code string, value double, value_units string",
        ["page_id", "record_no"],
    ),
    "deleted_readings": TableSpec(
        f"{schemas.RAW}, deleted_at timestamp_ntz",
        [*READING_LABEL_COLUMNS, "deleted_at"],
        time_column="deleted_at",
    ),
    # Dimensions.
    "authorities": TableSpec(schemas.AUTHORITIES, ["ba_code"]),
    "fuel_types": TableSpec(schemas.FUEL_TYPES, ["fuel_code"]),
    "fuel_retirements": TableSpec(schemas.FUEL_RETIREMENTS, ["ba_code", "fuel_group"]),
    # Models.
    "region_flags": TableSpec(
        schemas.REGION_FLAGS, [*HOUR_KEY, "metric_code"], shard_column="ba_code"
    ),
    "fuel_flags": TableSpec(
        schemas.FUEL_FLAGS, [*HOUR_KEY, "fuel_code"], shard_column="ba_code"
    ),
    "region_hourly": TableSpec(schemas.REGION_HOURLY, HOUR_KEY, shard_column="ba_code"),
    "fuel_hourly": TableSpec(schemas.FUEL_HOURLY, HOUR_KEY, shard_column="ba_code"),
    "hourly_fact": TableSpec(
        schemas.HOURLY_FACT,
        HOUR_KEY,
        time_column="period_utc",
        owner_column="ba_code",
        shard_column="ba_code",
    ),
    "daily_mart": TableSpec(schemas.DAILY_MART, DAY_KEY),
    "hourly_profile": TableSpec(
        schemas.HOURLY_PROFILE, ["ba_code", "local_month", "local_hour"]
    ),
    "identity_residuals": TableSpec(schemas.IDENTITY_RESIDUALS, DAY_KEY),
    # Summaries that let incremental builds avoid scanning the full history.
    "fact_edges": _build_monthly_summary_spec(
        "newest_period timestamp_ntz, newest_fuel_period timestamp_ntz"
    ),
    "region_spans": _build_monthly_summary_spec(
        "first_period timestamp_ntz, last_period timestamp_ntz"
    ),
    "monthly_hours": _build_monthly_summary_spec("group_hours array<bigint>"),
    # Build and monitoring results.
    "build_status": TableSpec(
        "subject string, run_time timestamp_ntz, may_publish boolean", ["subject"]
    ),
    "residual_alerts": TableSpec(
        "ba_code string, local_date date, p95_rel double, baseline_rel double, n_baseline_days bigint",
        DAY_KEY,
    ),
}


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


@dataclass(frozen=True)
class Warehouse:
    """A warehouse root directory and its settings. `warehouse[name]` returns a table defined in `TABLE_SPECS`."""

    spark: SparkSession
    root: str
    settings: Settings = DEFAULTS

    def __getitem__(self, name: str) -> Table:
        return self.table(name, TABLE_SPECS[name])

    def table(self, name: str, layout: TableSpec) -> Table:
        """Return a table with the given layout under the warehouse root."""
        span = self.settings.partition_span
        buckets = self.settings.partition_buckets
        return Table(self.spark, f"{self.root}/{name}", layout, span, buckets)

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table."""
        return self[name].read()

    def current(self, *routes: str, days: Collection[date] | None = None) -> DataFrame:
        """Read the raw tables for the given routes (both by default), optionally filtered to `days`."""
        return (
            self["raw"]
            .read(days)
            .where(col("route_key").isin(*routes or ROUTES))
            .drop(*PAGE_POSITION_COLUMNS)
        )

    def current_around(self, df: DataFrame) -> DataFrame:
        """Read raw rows for the days and buckets covered by `df`, which must have respondent and hour columns."""
        return self["raw"].read_around(df).drop(*PAGE_POSITION_COLUMNS)

    def history(self, *routes: str) -> DataFrame:
        """Return the current readings, since the warehouse does not retain earlier versions."""
        return self.current(*routes)

    def origins(self) -> DataFrame:
        """Return the `load_source` of every stored reading."""
        return self["raw"].read().select("load_source")

    def note(self, **metadata: object) -> None:
        """Upsert metadata about the latest jobs into the `load_notes` key-value table."""
        table = self["load_notes"]
        table.upsert(
            create_literal_df(
                self.spark,
                table.schema,
                ((name, str(value)) for name, value in metadata.items()),
            )
        )
