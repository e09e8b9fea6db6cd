from datetime import timedelta

import pytest

from tests.helpers import SimulatedJobFailure, collect_by_key, failing_writes, rows
from tests.sample import LOADED_AT, at, page, record
from wattloom.ingest.raw import restore
from wattloom.ingest.worklist import plan_run
from wattloom.outcome import WarehouseStateError

RUN_TIME = LOADED_AT + timedelta(days=1)


def read_raw_rows(warehouse):
    return rows(warehouse["raw"].read(), "respondent", "period_utc", "value")


def watermarks(warehouse):
    return collect_by_key(warehouse["watermarks"].read(), "respondent", "max_period")


def test_restore_rejects_initialized_warehouse(sample, warehouse):
    sample.demand(at(0), 1)
    restore(warehouse, sample.land())
    with pytest.raises(WarehouseStateError):
        restore(warehouse, sample.land())


def test_restore_can_be_retried_after_watermark_write_failure(sample, warehouse):
    sample.readings(at(0), {"D": 1})
    sample.watermark(at(0))
    with failing_writes("watermarks"), pytest.raises(SimulatedJobFailure):
        restore(warehouse, sample.land())
    restore(warehouse, sample.land())
    assert (read_raw_rows(warehouse), watermarks(warehouse)) == (
        [("A", at(0), 1)],
        {"A": at(0)},
    )


@pytest.fixture
def restarts(sample):
    """Simulate retries: A completes on attempt 1; B loads its first window on attempt 2 and its second on attempt 3."""
    for code in "AB":
        sample.authority(code)
        sample.watermark(at(0), code)
    sample.request(at(0), at(9), page(record(at(1), 1), record(at(2), None)))
    sample.request(at(0), at(9), page(record(at(1), 99)), attempt=2)
    sample.request(at(0), at(9), page(record(at(5), 3, "B")), respondent="B", attempt=2)
    sample.request(
        at(10), at(19), page(record(at(11), 4, "B")), respondent="B", attempt=3
    )
    return sample
