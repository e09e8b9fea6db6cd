import pytest

from tests.helpers import collect_by_key, rows
from tests.sample import LOADED_AT, at, page, record
from wattloom.ingest.fixtures import load_fixtures, summarize_raw_tables
from wattloom.ingest.queries import provenance_verdicts
from wattloom.ingest.raw import restore
from wattloom.outcome import WarehouseStateError


def test_provenance_verdicts_cover_current_and_superseded_rows(sample):
    sources = {
        "real": ["api", "bulk"],
        "test": ["fixtures"],
        "both": ["api", "fixtures"],
        "odd": ["api", "API"],
    }
    for respondent, hourly_sources in sources.items():
        for hour, source in enumerate(hourly_sources):
            sample.readings(at(hour), {"D": 1}, respondent, source=source)
    for source in ("fixtures", "api"):
        sample.readings(at(0), {"D": 1}, "healed", source=source)
    sample.authority("idle")
    columns = (
        "verdict",
        "verdict_ever",
        "n_rows",
        "may_load_real",
        "may_load_fixtures",
        "may_publish",
    )
    assert collect_by_key(
        sample.query(provenance_verdicts), "respondent", *columns
    ) == {
        "*": ("unknown", "unknown", 8, False, False, False),
        "real": ("real", "real", 2, True, False, True),
        "test": ("fixtures", "fixtures", 1, False, True, False),
        "both": ("mixed", "mixed", 2, False, False, False),
        "odd": ("unknown", "unknown", 2, False, False, False),
        "healed": ("real", "mixed", 1, True, False, True),
        "idle": ("empty", "empty", 0, True, True, False),
    }


def test_store_without_readings_has_empty_verdict(sample):
    assert rows(sample.query(provenance_verdicts), "scope", "verdict") == [
        ("store", "empty")
    ]


def test_load_fixtures_refuses_to_overwrite_real_data(sample, warehouse):
    sample.readings(at(0), {"D": 1})
    with pytest.raises(WarehouseStateError, match="real"):
        load_fixtures(restore(warehouse, sample.land()), sample.land(), LOADED_AT)


def test_load_fixtures_rebuilds_dev_store_from_api_pages_only(sample, warehouse):
    sample.readings(at(-2000), {"D": 1}, "old", source="fixtures")
    sample.watermark(at(99), "B")
    sample.request(
        at(0),
        at(1),
        page(
            record(at(5), 1, "B"),
            record(at(5), 2, "B"),
            record(at(6), 3, None),
            total=9,
        ),
    )
    restore(warehouse, sample.land()).note(last_incremental_at=LOADED_AT)
    load_fixtures(warehouse, sample.land(), LOADED_AT)
    assert rows(summarize_raw_tables(warehouse)) == [
        ("region_data", "B", 1, 0, 2, at(5), "fixtures")
    ]
    assert rows(warehouse["malformed_records"].read(), "record_no") == [3]
    assert rows(warehouse["load_notes"].read()) == [("source", "fixtures")]
