from dataclasses import replace
from pathlib import Path

import pytest

from tests.helpers import (
    SimulatedJobFailure,
    collect_by_key,
    list_parquet_files,
    failing_writes,
    rows,
    without_success_markers,
)
from tests.sample import LOADED_AT, at, hour_range
from wattloom.ingest.raw import restore
from wattloom.jobs import build
from wattloom.jobs.development import rehearse
from wattloom.models.lineage import TableRegistry
from wattloom.outcome import InvalidBuildError
from wattloom.quality import audits
from wattloom.quality.checks import failures_table, results_table
from wattloom.settings import Settings
from wattloom.sources.dataset import get_latest_readings

RUN_TIME = at(24)
OLD_PERIOD = at(-24 * 40)


def test_incremental_refresh_rebuilds_window_and_audits_detect_missed_updates(
    sample, warehouse
):
    for code in "AB":
        sample.authority(code)
    sample.healthy([at(-96), at(-95), at(0)])
    sample.demand(OLD_PERIOD, 100)
    with without_success_markers(warehouse.spark):
        build.refresh_fact(restore(warehouse, sample.land()), TableRegistry(warehouse))
    old_files = list_parquet_files(f"{warehouse['hourly_fact'].path}/month=2026-01-01")

    for period in (at(-97), at(-96), at(-95), at(1)):
        sample.demand(period, 101, loaded=LOADED_AT.replace(hour=9))
    sample.fuels(OLD_PERIOD, {"NG": 100})
    sample.healthy([at(-200)], "B")
    warehouse["raw"].upsert(get_latest_readings(sample.land().history()))
    with failing_writes("hourly_fact"), pytest.raises(SimulatedJobFailure):
        build.refresh_fact(warehouse, TableRegistry(warehouse))
    build.refresh_fact(warehouse, TableRegistry(warehouse))

    stored_fact_df = warehouse["hourly_fact"].read()
    registry = TableRegistry(warehouse)
    expected = {
        OLD_PERIOD: 100,
        at(-200): 100,
        at(-96): 100,
        at(-95): 101,
        at(0): 100,
        at(1): 101,
    }
    assert collect_by_key(stored_fact_df, "period_utc", "demand_mwh") == expected
    assert old_files and old_files <= list_parquet_files(warehouse["hourly_fact"].path)
    unreconciled_df = audits.unreconciled_hours(
        stored_fact_df, registry["region_hourly"], registry["authorities"]
    )
    assert rows(unreconciled_df) == [("A", at(-97), "missing_from_fct")]
    assert rows(audits.stale_fuel_hours(stored_fact_df, registry["fuel_hourly"])) == [
        ("A", OLD_PERIOD, "fuel_missing_from_fct")
    ]
    assert rows(
        audits.drifted_values(stored_fact_df, registry["hourly_fact"]).drop("ba_code")
    ) == [
        (OLD_PERIOD, "net_load_mwh", None, 100),
        (OLD_PERIOD, "total_fuel_mwh", None, 100),
        (at(-96), "demand_mwh", 100, 101),
        (at(-96), "net_generation_mwh", 100, 101),
        (at(-96), "net_load_mwh", 80, 81),
    ]


def test_failed_full_build_is_unpublishable_until_rerun(sample, warehouse):
    sample.authority()
    sample.healthy(hour_range(at(0), 24))
    restore(warehouse, sample.land())
    with failing_writes("daily_mart"), pytest.raises(SimulatedJobFailure):
        build.run_full_build(warehouse, TableRegistry(warehouse), RUN_TIME)
    with pytest.raises(InvalidBuildError):
        build.require_publishable(warehouse)

    assert {
        result.status
        for result in build.run_full_build(
            warehouse, TableRegistry(warehouse), RUN_TIME
        )
    } == {"pass"}
    build.require_publishable(warehouse)
    row_counts = [
        warehouse[name].read().count() for layer in build.LAYERS for name in layer
    ]
    assert row_counts == [72, 48, 24, 24, 24, 1, 24, 1]
    assert [
        results_table(warehouse, name).read().count()
        for name in ("staging", "marts", "gate")
    ] == [7, 16, 8]


def test_valid_data_passes_all_declared_tests(sample, warehouse):
    sample.authority(zone="America/New_York")
    sample.healthy(hour_range(at(5), 24 * 7))
    warehouse = replace(
        warehouse, settings=Settings(history_start=at(0), expect_full_history=True)
    )
    results = build.build_and_test_models(
        restore(warehouse, sample.land()), TableRegistry(warehouse), at(24 * 8)
    )
    assert len(results) > 120
    assert {"full_history", "clock_changes_exact"} < {
        result.test_name for result in results
    }
    assert {result.status for result in results} == {"pass"}
    build.require_publishable(warehouse)


def test_data_quality_error_skips_only_downstream_models(sample, warehouse):
    sample.authority()
    sample.healthy(hour_range(at(0), 24))
    sample.readings(at(0), {"DF": 1})
    sample.fuels(at(0), {"peat": 1})
    results = build.build_and_test_models(
        restore(warehouse, sample.land()), TableRegistry(warehouse), RUN_TIME
    )

    def get_tables_with_status(status):
        return {result.table_name for result in results if result.status == status}

    assert (get_tables_with_status("error"), get_tables_with_status("warn")) == (
        {"region_flags"},
        {"fuel_flags"},
    )
    assert get_tables_with_status("skipped") == {
        "region_hourly",
        build.FACT,
        *build.MARTS,
    }
    assert warehouse["fuel_hourly"].exists() and not warehouse[build.FACT].exists()
    failures_df = failures_table(warehouse, "declared/region_flags").read()
    assert rows(failures_df, "test_name") == [
        "metric_code_accepted",
        "metric_name_accepted",
    ]
    with pytest.raises(InvalidBuildError):
        build.require_publishable(warehouse)


def add_declared_test(
    sample,
    table,
    test_type,
    *columns,
    severity="error",
    values=(),
    min_value=None,
    if_true=(),
    if_negative=(),
):
    test_name = "_".join([*columns, test_type])
    parent_table = "authorities"
    sample.add(
        "declared_tests",
        table,
        test_name,
        test_type,
        severity,
        columns,
        values,
        min_value,
        None,
        parent_table,
        if_true,
        if_negative,
    )
