"""Tests for the shuffle and broadcast behavior of end-to-end jobs."""

import pytest

from tests.helpers import get_physical_plan, rows
from tests.sample import at
from tests.volume import generate_readings, written_plans
from wattloom.ingest import queries as ingest
from wattloom.jobs import queries as jobs
from wattloom.operators import lookup
from wattloom.quality import queries as quality

HOURLY_EXCHANGE = "Exchange hashpartitioning(respondent, period_utc, "


@pytest.fixture
def healthy(sample):
    sample.authority()
    sample.healthy([at(0), at(1)])
    return sample


def get_write_plans(query, sample, path_suffix=""):
    with written_plans() as plans:
        sample.query(query)
    return [plan for path, plan in plans if path.endswith(path_suffix)]


def test_staleness_audit_reuses_deduplication_partitioning_to_aggregate_fuel(healthy):
    assert HOURLY_EXCHANGE in get_write_plans(quality.fact_fuel_staleness, healthy)[-1]


def test_rebuilt_hours_are_flagged_without_broadcast(healthy, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_READINGS_BYTES", 0)
    fact_df = healthy.query(jobs.hourly_fact_incremental)
    assert "Broadcast" not in get_physical_plan(fact_df)
    assert rows(fact_df, "is_rebuilt") == [True, True]


def test_latest_load_is_deduplicated_before_join_with_existing_rows(healthy):
    log_scan_plans = [
        plan
        for plan in get_write_plans(ingest.upsert_latest_load, healthy)
        if "reading_id" in plan
    ]
    assert ["Join" in plan for plan in log_scan_plans] == [False] * 2
    assert [plan.count("Exchange") for plan in log_scan_plans] == [1] * 2


def test_micro_batch_is_upserted_and_clustered_in_one_shuffle(spark, warehouse):
    raw_table = warehouse["raw"]
    raw_table.replace(generate_readings(spark, 400))
    with written_plans() as plans:
        raw_table.upsert_latest(generate_readings(spark, 600), ["ingested_at"])
    assert sum(plan.count("Exchange") for _, plan in plans) == 1
    assert raw_table.read().count() == 600
