"""Test helpers for inspecting small DataFrames and injecting job failures."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom.session import session_setting
from wattloom.storage.table import Table
from wattloom.storage.warehouse import create_literal_df


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def create_df(spark: SparkSession, schema: str, *records: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    return create_literal_df(spark, StructType.fromDDL(schema), records)


def rows(df: DataFrame, *columns: str) -> list:
    """Collect rows as a sorted list of tuples, or of scalars if exactly one column is specified."""
    selected_df = df.select(*columns or "*")
    records = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in records] if len(columns) == 1 else records


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect the given columns into a dict indexed by the `key` column, which must be unique."""
    records = rows(df, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in records
    }
    assert len(values_by_key) == len(records)
    return values_by_key


def list_parquet_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files in a directory. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's untruncated physical plan with expression ids removed."""
    with session_setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "10000"):
        return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


@contextmanager
def without_success_markers(spark: SparkSession) -> Iterator[None]:
    """Disable _SUCCESS files to simulate clusters whose output committer does not write them."""
    config_key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(config_key, "false")
    try:
        yield
    finally:
        spark.conf.unset(config_key)


@contextmanager
def failing_writes(
    table_name: str, damage: Callable[[Table], None] = lambda table: None
) -> Iterator[None]:
    """Patch writes to the given table to call `damage` on it and then raise `SimulatedJobFailure`."""
    original_write = Table._write

    def patched_write(table: Table, *args: object) -> None:
        if table.path.endswith(f"/{table_name}"):
            damage(table)
            raise SimulatedJobFailure
        original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", patched_write)
        yield
