"""End-to-end development check: load sample pages, build and test the models, and dry-run the publication."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from wattloom.ingest.fixtures import load_fixtures
from wattloom.jobs.build import build_and_test_models
from wattloom.jobs.publish import Publication, plan_publication
from wattloom.models.lineage import TableRegistry
from wattloom.quality.checks import CheckResult, has_error
from wattloom.quality.declarations import Declarations
from wattloom.reports.jobs import refresh_reports
from wattloom.session import run_concurrently
from wattloom.sources.dataset import Dataset
from wattloom.storage.warehouse import DIMENSION_TABLES, Warehouse


@dataclass(frozen=True)
class DryRunResult:
    """Test results, plus the full and incremental publication plans if no test reported an error."""

    results: list[CheckResult]
    full: Publication | None = None
    incremental: Publication | None = None


def rehearse(
    warehouse: Warehouse,
    landing: Dataset,
    run_time: datetime,
    declarations: Declarations | None = None,
) -> DryRunResult:
    """Rebuild a development warehouse from sample pages, test it, and store its reports, marked as test data.

    Nothing is published. If the warehouse contains non-test data, raises `WarehouseStateError` without modifying it.
    """
    load_fixtures(warehouse, landing, run_time)
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse[name].replace, landing[name]) for name in DIMENSION_TABLES),
    )
    results = build_and_test_models(
        warehouse, TableRegistry(warehouse), run_time, declarations
    )
    if has_error(results):
        return DryRunResult(results)
    *plans, _ = run_concurrently(
        warehouse.spark,
        partial(plan_publication, warehouse, warehouse, None),
        partial(plan_publication, warehouse, warehouse, run_time),
        partial(refresh_reports, warehouse),
    )
    return DryRunResult(results, *plans)
