"""Helpers for comparing Spark results with equivalent SQL queries run on DuckDB."""

from __future__ import annotations

from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pandas.testing import assert_frame_equal

from wattloom.sources.dataset import INPUT_SCHEMAS


def run_sql(
    statement: str, data_dir: str, tables: Iterable[str] = INPUT_SCHEMAS
) -> pa.Table:
    """Run a SQL statement against a dataset's input tables in an in-memory DuckDB database."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order and allowing for floating-point summation error."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    sort_keys = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    left, right = (
        table.select(sort_keys).sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    assert_frame_equal(left.to_pandas(), right.to_pandas(), rtol=1e-9, atol=1e-12)
    # Pandas represents both null and NaN as NaN, so compare null counts separately.
    assert [column.null_count for column in left.columns] == [
        column.null_count for column in right.columns
    ]
