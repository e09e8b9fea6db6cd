"""Helpers for generating large load logs and capturing the query plans of writes. All readings are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.helpers import get_physical_plan
from wattloom.operators import packed
from wattloom.session import session_setting
from wattloom.storage import shards


def generate_readings(
    spark: SparkSession, num_rows: int, source: str = "api"
) -> DataFrame:
    """Generate one reading per hour for each of 200 respondents, with incompressible values."""
    return spark.range(num_rows).selectExpr(
        "'region_data' AS route_key",
        "'R' || id % 200 AS respondent",
        "timestampadd(HOUR, id DIV 200, TIMESTAMP_NTZ '2026-01-01 00:00:00') AS period_utc",
        "'D' AS series_code",
        "double(xxhash64(id)) AS value",
        "'megawatthours' AS value_units",
        "TIMESTAMP_NTZ '2026-03-10 08:00:00' AS ingested_at",
        f"'{source}' AS load_source",
        "id AS reading_id",
    )


@contextmanager
def written_plans() -> Iterator[list[tuple[str, str]]]:
    """Capture the target path or table name and the physical plan of every Parquet write in the block."""
    original_parquet = DataFrameWriter.parquet
    original_insert = DataFrameWriter.insertInto
    plans = []
    # Writes run concurrently, and `get_physical_plan` temporarily changes a config on their shared session.
    plan_lock = Lock()

    def parquet_spy(writer: DataFrameWriter, path: str, **options: object) -> None:
        with plan_lock:
            plans.append((path, get_physical_plan(writer._df)))
        original_parquet(writer, path, **options)

    def insert_spy(writer: DataFrameWriter, table_name: str, **options: object) -> None:
        with plan_lock:
            plans.append((table_name, get_physical_plan(writer._df)))
        original_insert(writer, table_name, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "insertInto", insert_spy)
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield plans


def find_time_keyed_shuffles(plans: list[tuple[str, str]]) -> list[str]:
    """Return the shuffles captured by `written_plans` that hash-partition by hour or local date."""
    shuffle_keys = (
        keys
        for _, plan in plans
        for keys in re.findall(r"Exchange hashpartitioning\((.*)", plan)
    )
    return [
        keys for keys in shuffle_keys if "period_utc" in keys or "local_date" in keys
    ]


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force sharding and packing regardless of table size, and disable automatic broadcast joins."""
    with pytest.MonkeyPatch.context() as patch, session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        patch.setattr(shards, "MIN_SHARDED_BYTES", 1)
        patch.setattr(packed, "MIN_PACKED_BYTES", 1)
        yield
