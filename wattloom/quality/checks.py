"""Declarative data quality checks.

A suite maps table names to checks. All row-level checks on a table share one scan, and a failure never stops
other checks. Every failing row is stored as JSON, so failures from all tables share one schema.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import or_
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from wattloom.functions.clock import moment
from wattloom.operators.lookup import join_lookup
from wattloom.storage.scratch import materialize
from wattloom.storage.table import TableSpec, Table
from wattloom.storage.warehouse import Warehouse, create_literal_df

PASS = "pass"
WARN = "warn"
ERROR = "error"
SKIPPED = "skipped"

FAILURES_LAYOUT = TableSpec("table_name string, test_name string, failing_row string")
RESULTS_LAYOUT = TableSpec(
    "table_name string, test_name string, n_failures bigint, status string"
)

NamedTables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Severity:
    """Failure count thresholds above which a check reports a warning or an error."""

    warn_above: float = 0
    error_above: float = 0

    def grade(self, n_failures: int) -> str:
        """Return the check status for the given failure count."""
        if n_failures > self.error_above:
            return ERROR
        return WARN if n_failures > self.warn_above else PASS


STRICT = Severity()
ADVISORY = Severity(error_above=math.inf)


@dataclass(frozen=True, kw_only=True)
class Check(ABC):
    """Base class for checks. Only rows matching the SQL predicate `where` are checked."""

    where: str = "true"
    severity: Severity = STRICT

    @property
    @abstractmethod
    def label(self) -> str:
        """The name under which the check is reported."""


@dataclass(frozen=True)
class ColumnCheck(Check):
    """A check on the column or columns in `on`. Its label defaults to the column names followed by `kind`."""

    kind: ClassVar[str]

    on: str | Sequence[str]
    name: str = field(default="", kw_only=True)

    @property
    def columns(self) -> list[str]:
        """The columns under test."""
        return [self.on] if isinstance(self.on, str) else list(self.on)

    @property
    def label(self) -> str:
        return self.name or "_".join([*self.columns, self.kind])


class RowCheck(ColumnCheck):
    """A check evaluated independently for each row. A null predicate result counts as a pass."""

    def prepare(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        """Add any columns that `is_broken` needs from other tables, without adding or dropping rows."""
        return df

    def is_broken(self) -> Column:
        """Return whether a row fails the check in any of the columns."""
        return reduce(or_, (self.is_bad(col(name)) for name in self.columns))

    @abstractmethod
    def is_bad(self, value: Column) -> Column:
        """Return whether a single value fails the check."""


class TableCheck(Check):
    """A table-level check, evaluated across multiple rows."""

    @abstractmethod
    def failures(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        """Return one row per failure."""


class NotNull(RowCheck):
    """Check that values are not null."""

    kind = "not_null"

    def is_bad(self, value: Column) -> Column:
        return value.isNull()


class NonNegative(RowCheck):
    """Check that values are not negative."""

    kind = "non_negative"

    def is_bad(self, value: Column) -> Column:
        return value < 0


@dataclass(frozen=True)
class InRange(RowCheck):
    """Check that values are within an inclusive range. A bound of None leaves that side unbounded."""

    kind = "range"
    low: float | None
    high: float | None

    def is_bad(self, value: Column) -> Column:
        return ~value.between(self.low, self.high)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the columns contain only the given values."""

    kind = "accepted"
    values: Sequence[object]

    def is_bad(self, value: Column) -> Column:
        return ~value.isin(*self.values)


@dataclass(frozen=True)
class ForeignKey(RowCheck):
    """Check the referential integrity of a single column against a column of a parent table.

    Only distinct values are anti-joined with the parent. The orphan keys are then joined back to flag rows.
    There are normally so few that the rows need no shuffle, regardless of the parent's size.
    """

    kind = "listed"
    parent: str
    parent_column: str

    def prepare(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        parent_keys_df = tables[self.parent].select(
            col(self.parent_column).alias(self.on)
        )
        orphans_df = materialize(
            df.select(self.on).distinct().join(parent_keys_df, self.on, "left_anti")
        )
        return join_lookup(
            df,
            orphans_df.withColumn(f"_{self.label}", lit(True)),
            self.columns,
            "left",
            df.columns,
        )

    def is_bad(self, value: Column) -> Column:
        return col(f"_{self.label}")


class Unique(ColumnCheck, TableCheck):
    """Check that the columns form a unique key. Each duplicated key counts as one failure."""

    kind = "unique"

    def failures(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        return (
            df.groupBy(*self.columns)
            .agg(F.count("*").alias("n_rows"))
            .filter("n_rows > 1")
        )


@dataclass(frozen=True)
class Freshness(ColumnCheck, TableCheck):
    """Check that a column's latest timestamp is at or after `since`. A stale or empty table counts as one failure."""

    kind = "recency"
    since: datetime

    def failures(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        latest_ts = col("newest")
        return df.agg(F.max(self.on).alias("newest")).filter(
            latest_ts.isNull() | (latest_ts < moment(self.since))
        )


@dataclass(frozen=True)
class Audit(TableCheck):
    """A named custom check. `find` receives the table's rows and all tables, and returns the failures."""

    name: str
    find: Callable[[DataFrame, NamedTables], DataFrame]

    @property
    def label(self) -> str:
        return self.name

    def failures(self, df: DataFrame, tables: NamedTables) -> DataFrame:
        return self.find(df, tables)


Suite = Mapping[str, Sequence[Check]]


class CheckResult(NamedTuple):
    """The result of a single check. `n_failures` is None if the check was skipped."""

    table_name: str
    test_name: str
    n_failures: int | None
    status: str

    def __str__(self) -> str:
        count_suffix = (
            "" if self.n_failures is None else f" ({self.n_failures} failures)"
        )
        return f"{self.status}: {self.table_name}.{self.test_name}{count_suffix}"


def has_error(results: Iterable[CheckResult]) -> bool:
    """Return whether any check has the error status."""
    return any(result.status == ERROR for result in results)


def _iter_table_failures(
    table_name: str, checks: Sequence[Check], tables: NamedTables
) -> Iterator[DataFrame]:
    def to_failure_records(
        failing_df: DataFrame, test_name: Column, columns: Sequence[str]
    ) -> DataFrame:
        row_json = to_json(struct(*columns), {"ignoreNullFields": "false"})
        return failing_df.select(
            lit(table_name).alias("table_name"),
            test_name.alias("test_name"),
            row_json.alias("failing_row"),
        )

    df = tables[table_name]
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    if row_checks:
        prepared_df = reduce(
            lambda acc, check: check.prepare(acc, tables), row_checks, df
        )
        failed_labels = [
            when(expr(check.where) & check.is_broken(), check.label)
            for check in row_checks
        ]
        failing_df = prepared_df.filter(coalesce(*failed_labels).isNotNull())
        yield to_failure_records(
            failing_df, explode(array_compact(array(*failed_labels))), df.columns
        )
    for check in checks:
        if isinstance(check, TableCheck):
            failing_df = check.failures(df.filter(check.where), tables)
            yield to_failure_records(failing_df, lit(check.label), failing_df.columns)


def find_failing_rows(suite: Suite, tables: NamedTables) -> DataFrame:
    """Return one row per failure in the suite: `table_name`, `test_name` and the `failing_row` as JSON."""
    for table, checks in suite.items():
        if len({check.label for check in checks}) < len(checks):
            raise ValueError(f"two checks of {table} have the same name")
    failure_dfs = (
        df
        for table, checks in suite.items()
        for df in _iter_table_failures(table, checks, tables)
    )
    return reduce(DataFrame.unionByName, failure_dfs)


def failures_table(warehouse: Warehouse, suite_name: str) -> Table:
    """Return the table that stores the failing rows of a suite's latest run."""
    return warehouse.table(f"test_failures/{suite_name}", FAILURES_LAYOUT)


def results_table(warehouse: Warehouse, suite_name: str) -> Table:
    """Return the table that stores the results of a suite's latest run."""
    return warehouse.table(f"test_results/{suite_name}", RESULTS_LAYOUT)


def evaluate_suite(
    suite: Suite, tables: NamedTables, output_table: Table
) -> list[CheckResult]:
    """Overwrite `output_table` with a suite's failing rows and derive each check's status from its failure count."""
    if not any(suite.values()):
        output_table.clear()
        return []
    output_table.replace(find_failing_rows(suite, tables))
    counts_df = output_table.read().groupBy("table_name", "test_name").count()
    counts = {(table, label): count for table, label, count in counts_df.collect()}
    return [
        CheckResult(
            table,
            check.label,
            count := counts.get((table, check.label), 0),
            check.severity.grade(count),
        )
        for table, checks in suite.items()
        for check in checks
    ]


def store_results(
    warehouse: Warehouse, suite_name: str, results: Iterable[CheckResult]
) -> None:
    """Overwrite the stored results of a suite."""
    table = results_table(warehouse, suite_name)
    table.replace(create_literal_df(warehouse.spark, table.schema, results))


def run_suite(
    warehouse: Warehouse, suite_name: str, suite: Suite, tables: NamedTables
) -> list[CheckResult]:
    """Run a suite and store its failing rows and results under `suite_name`."""
    results = evaluate_suite(suite, tables, failures_table(warehouse, suite_name))
    store_results(warehouse, suite_name, results)
    return results
