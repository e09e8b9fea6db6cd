"""Build the materialized models: in full, incrementally, or layer by layer with data quality tests.

A build takes the target warehouse and the `TableRegistry` to build, usually `TableRegistry(warehouse)`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.models.lineage import RAW_TABLES, TableRegistry, upstream
from wattloom.outcome import InvalidBuildError
from wattloom.plans.reprocessing import (
    filter_after_cutoff,
    days_to_rebuild,
    monthly_edges,
    reprocess_cutoffs,
)
from wattloom.quality import suites
from wattloom.quality.checks import (
    SKIPPED,
    CheckResult,
    evaluate_suite,
    find_failing_rows,
    failures_table,
    has_error,
    run_suite,
    store_results,
)
from wattloom.quality.declarations import Declarations
from wattloom.session import run_concurrently
from wattloom.storage.scratch import materialize
from wattloom.storage.summary import refresh_summary
from wattloom.storage.warehouse import DIMENSION_TABLES, Warehouse, create_literal_df

log = logging.getLogger(__name__)

# Materialized models. Models in the same layer depend only on earlier layers and are written concurrently.
FLAG_MODELS = ("region_flags", "fuel_flags")
ROLLUP_MODELS = ("region_hourly", "fuel_hourly")
FACT = "hourly_fact"
MARTS = ("daily_mart", "hourly_profile", "identity_residuals")
LAYERS = (FLAG_MODELS, ROLLUP_MODELS, (FACT,), MARTS)
MATERIALIZED_MODELS = tuple(name for layer in LAYERS for name in layer)

INPUT_TABLES = (*DIMENSION_TABLES, *RAW_TABLES)


def materialize_models(
    warehouse: Warehouse, tables: TableRegistry, *layers: Sequence[str]
) -> TableRegistry:
    """Overwrite the models layer by layer and update `tables` to point to the materialized copies."""
    for layer in layers:
        run_concurrently(
            warehouse.spark,
            *(partial(warehouse[name].replace, tables[name]) for name in layer),
        )
        tables.update({name: warehouse[name].read() for name in layer})
    return tables


def record_build_status(
    warehouse: Warehouse, run_time: datetime, may_publish: bool
) -> None:
    """Record whether the models may be published. Builds record False first, in case they are interrupted."""
    status_table = warehouse["build_status"]
    status_table.upsert(
        create_literal_df(
            warehouse.spark, status_table.schema, [("models", run_time, may_publish)]
        )
    )


def require_publishable(warehouse: Warehouse) -> None:
    """Raise `InvalidBuildError` if the last tested build failed or did not finish, or a dimension key check fails."""
    failed_build = warehouse["build_status"].read().filter("NOT may_publish").first()
    if failed_build:
        raise InvalidBuildError(
            f"the build of {failed_build.run_time} failed its tests or did not finish"
        )
    dimensions = {
        name: warehouse.dimension(name)
        for name in DIMENSION_TABLES
        if warehouse[name].exists()
    }
    suite = {
        name: checks
        for name, checks in suites.grain_suite().items()
        if name in dimensions
    }
    if suite and (failure := find_failing_rows(suite, dimensions).first()):
        raise InvalidBuildError(
            f"{failure.table_name} fails {failure.test_name}: {failure.failing_row}"
        )


def run_gate(
    warehouse: Warehouse, tables: TableRegistry, run_time: datetime
) -> list[CheckResult]:
    """Run the quality gate for publishing the fact table and store its results."""
    suite = suites.gate_suite(
        run_time, tables["authorities"].count(), warehouse.settings
    )
    return run_suite(warehouse, "gate", suite, tables)


def run_full_build(
    warehouse: Warehouse, tables: TableRegistry, run_time: datetime
) -> list[CheckResult]:
    """Rebuild and test all eight materialized models, and return the results that can block publication.

    These cover the quality gate, the dimension key checks, and each model's grain and null checks.
    """
    record_build_status(warehouse, run_time, may_publish=False)
    materialize_models(warehouse, tables, *LAYERS)
    gate_results, grain_results, staging_results, mart_results = run_concurrently(
        warehouse.spark,
        partial(run_gate, warehouse, tables, run_time),
        partial(run_suite, warehouse, "grain", suites.grain_suite(), tables),
        partial(run_suite, warehouse, "staging", suites.staging_suite(), tables),
        partial(run_suite, warehouse, "marts", suites.mart_suite(run_time), tables),
    )
    blocking_results = (
        gate_results
        + grain_results
        + [
            result
            for result in staging_results + mart_results
            if result.test_name in suites.GRAIN_TESTS
        ]
    )
    record_build_status(
        warehouse, run_time, may_publish=not has_error(blocking_results)
    )
    return blocking_results


def rebuild_window(warehouse: Warehouse, tables: TableRegistry) -> DataFrame:
    """Recompute the fact rows after each authority's cutoff.

    Cutoffs come from a stored summary of the fact table, and values are read only from partitions that
    overlap the windows. Expected fuel groups are still derived from the full history.
    """

    def get_rebuild_days() -> DataFrame:
        edges_df = refresh_summary(
            warehouse["fact_edges"], warehouse[FACT], monthly_edges
        )
        cutoffs_df = reprocess_cutoffs(
            edges_df, tables["authorities"], warehouse.settings
        )
        return materialize(days_to_rebuild(tables["region_spans"], cutoffs_df))

    window_tables = TableRegistry(tables.source)
    days_df, window_tables["due_sets"] = run_concurrently(
        warehouse.spark, get_rebuild_days, lambda: tables["due_sets"]
    )
    readings_df = tables.source.current_around(
        days_df.selectExpr("ba_code AS respondent", "utc_date AS period_utc")
    )
    for name, route in RAW_TABLES.items():
        window_tables[name] = filter_after_cutoff(
            readings_df.filter(col("route_key") == route), days_df
        )
    return window_tables[FACT]


def refresh_fact(warehouse: Warehouse, tables: TableRegistry) -> DataFrame:
    """Rebuild each authority's trailing window of the fact table and return the rebuilt rows.

    Logs a warning and falls back to a full build if the table was never built or its last full build was interrupted.
    """
    if not warehouse[FACT].is_complete():
        log.warning("%s holds no complete fact, so all of it is built", warehouse.root)
        return materialize_models(warehouse, tables, [FACT])[FACT]
    rebuilt_df = materialize(rebuild_window(warehouse, tables))
    warehouse[FACT].upsert(rebuilt_df)
    return rebuilt_df


def build_and_test_models(
    warehouse: Warehouse,
    tables: TableRegistry,
    run_time: datetime,
    declarations: Declarations | None = None,
    continue_on_error: bool = False,
    suite_name: str = "declared",
) -> list[CheckResult]:
    """Build models in dependency order, running each table's tests as soon as it is written.

    Tests come from `declarations` if given, otherwise from the built-in suite. A model downstream of an error
    keeps its existing data and its tests are skipped, unless `continue_on_error` is set.
    """
    record_build_status(warehouse, run_time, may_publish=False)
    make_suite = declarations.suite if declarations else suites.declared_suite
    suite = make_suite(run_time, tables["authorities"].count(), warehouse.settings)
    build_deps = {
        name: upstream(name) & {*INPUT_TABLES, *MATERIALIZED_MODELS}
        for name in (*INPUT_TABLES, *MATERIALIZED_MODELS)
    }
    blocking_deps = declarations.inputs if declarations else build_deps
    results: list[CheckResult] = []
    failed_or_skipped: set[str] = set()

    def build_and_test(name: str) -> Iterable[CheckResult]:
        checks = suite.get(name, ())
        failures = failures_table(warehouse, f"{suite_name}/{name}")
        if blockers := blocking_deps.get(name, set()) & failed_or_skipped:
            log.warning("skipping %s because of %s", name, ", ".join(sorted(blockers)))
            failures.clear()
            failed_or_skipped.add(name)
            return [CheckResult(name, check.label, None, SKIPPED) for check in checks]
        if name not in INPUT_TABLES:
            materialize_models(warehouse, tables, [name])
        check_results = evaluate_suite({name: checks}, tables, failures)
        if has_error(check_results) and not continue_on_error:
            failed_or_skipped.add(name)
        return check_results

    sorter = TopologicalSorter(
        {name: build_deps[name] | blocking_deps.get(name, set()) for name in build_deps}
    )
    sorter.prepare()
    while layer := sorter.get_ready():
        for table_results in run_concurrently(
            warehouse.spark, *(partial(build_and_test, name) for name in layer)
        ):
            results.extend(table_results)
        sorter.done(*layer)
    store_results(warehouse, suite_name, results)
    record_build_status(warehouse, run_time, may_publish=not has_error(results))
    return results
