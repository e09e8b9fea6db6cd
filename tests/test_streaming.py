"""Streaming tests: land files, run the stream to completion, then land more and restart from the checkpoint."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import collect_by_key, failing_writes, rows
from tests.sample import LOADED_AT, at, hour_range, page, record
from wattloom.models.lineage import TableRegistry
from wattloom.settings import Settings
from wattloom.sources.landing import LandingDataset
from wattloom.storage.warehouse import DIMENSION_TABLES
from wattloom.streaming import freshness, pages
from wattloom.streaming.jobs import LIVE_MODELS, start_landing_stream
from wattloom.vocabulary import ROUTE_RESPONDENT_KEY

EARLIER = LOADED_AT - timedelta(days=30)
LATER = LOADED_AT + timedelta(days=30)


@pytest.fixture
def catch_up(sample):
    def run_stream(warehouse, stream_name):
        landing = sample.land()
        for dimension in DIMENSION_TABLES:
            warehouse[dimension].replace(landing[dimension])
        start_landing_stream(warehouse, landing, stream_name).awaitTermination()
        return (
            LIVE_MODELS[stream_name](warehouse).result.read()
            if stream_name in LIVE_MODELS
            else None
        )

    return run_stream


def test_keeps_latest_page_regardless_of_arrival_order_and_quarantines_invalid_pages(
    sample, warehouse, catch_up
):
    sample.request(
        at(0), at(9), page(record(at(1), 1), record(at(1), None), total=99), attempt=2
    )
    sample.add("api_pages", 500, 999, page(record(at(2), 5)))
    catch_up(warehouse, "pages")
    # The last page body is deliberately malformed.
    bodies = (
        page(record(at(0), 2), record(at(1), 2)),
        page(record(at(3), 5), record(at(3), 5, "B")),
        "<html>",
    )
    sample.request(at(0), at(9), *bodies)
    catch_up(warehouse, "pages")
    assert collect_by_key(warehouse["raw"].read(), "period_utc", "value") == {
        at(0): 2,
        at(1): None,
    }
    assert rows(warehouse["watermarks"].read(), "max_period") == [at(1)]
    assert rows(pages.refused_pages(warehouse).read(), "verdict") == [
        "bad_payload",
        "no_request",
        "wrong_respondent",
    ]


def test_failed_micro_batch_completes_on_restart(sample, warehouse, catch_up):
    sample.readings(at(0), {"D": -1, "NG": 5, "TI": 2})
    sample.readings(at(1), {"D": 3})
    assert rows(catch_up(warehouse, "region_hourly"), "has_negative_anomaly") == [
        False,
        True,
    ]
    sample.readings(at(0), {"D": 4, "TI": None}, loaded=LATER, copies=2)
    sample.readings(at(0), {"NG": 600_000}, loaded=EARLIER)
    with failing_writes("result"), pytest.raises(StreamingQueryException):
        catch_up(warehouse, "region_hourly")
    assert rows(catch_up(warehouse, "region_hourly")) == [
        ("A", at(0), 4, 5, None, False, False, True),
        ("A", at(1), 3, None, None, False, False, False),
    ]


def test_revisions_can_lower_daily_peak_and_delete_daily_row(
    sample, warehouse, catch_up
):
    warehouse = replace(warehouse, settings=Settings(partition_span="day"))
    sample.authority(zone="America/New_York")
    for hour, mwh in {6: 10, 26: 30, 240: 5}.items():
        sample.demand(at(hour), mwh)
    peak_columns = ("local_date", "hours_valid", "peak_demand_mwh", "peak_demand_hour")
    assert rows(catch_up(warehouse, "daily_demand"), *peak_columns) == [
        (date(2026, 3, 2), 2, 30, 21),
        (date(2026, 3, 11), 1, 5, 20),
    ]
    sample.demand(at(26), 8, loaded=LATER)
    sample.readings(at(240), {"TI": None}, loaded=LATER)
    assert rows(catch_up(warehouse, "daily_demand"), *peak_columns) == [
        (date(2026, 3, 2), 2, 10, 1)
    ]


def test_hourly_fact_is_recomputed_for_late_fuel_data_and_new_expected_groups(
    sample, warehouse, catch_up
):
    sample.authority()
    sample.demand(at(0), 100)
    sample.fuels(at(1), {"NG": 100})
    sample.healthy([at(2)])
    assert collect_by_key(
        catch_up(warehouse, "hourly_fact"), "period_utc", "net_load_mwh"
    ) == {at(0): None, at(2): 80}

    sample.fuels(at(0), {"NG": 70, "WND": 30})
    sample.demand(at(1), 100)
    for period in hour_range(datetime(2026, 1, 1), 100):
        sample.fuels(period, {"WND": 1})
    with failing_writes("result"), pytest.raises(StreamingQueryException):
        catch_up(warehouse, "hourly_fact")
    fact_df = catch_up(warehouse, "hourly_fact")
    assert collect_by_key(
        fact_df, "period_utc", "is_fuel_reported", "net_load_mwh"
    ) == {
        at(0): (True, 70),
        at(1): (True, None),
        at(2): (True, None),
    }
    assert rows(fact_df) == rows(TableRegistry(sample.land())["hourly_fact"])


def test_streams_single_file_table(spark, data_dir, warehouse):
    landing = LandingDataset(spark, data_dir)
    start_landing_stream(warehouse, landing, "feed_freshness").awaitTermination()
    assert (
        freshness.get_freshness_status(warehouse, LOADED_AT).count()
        == landing.history().select(ROUTE_RESPONDENT_KEY).distinct().count()
    )


def test_high_water_marks_are_monotonic_and_ignore_provisional_rows(
    sample, warehouse, catch_up
):
    sample.readings(at(10), {"D": 1})
    sample.readings(at(0), {"D": 1}, "silent", source="bulk")
    catch_up(warehouse, "feed_freshness")
    sample.readings(at(5), {"D": 1}, loaded=EARLIER)
    sample.readings(at(20), {"D": None}, loaded=EARLIER, source="bulk")
    catch_up(warehouse, "feed_freshness")
    assert rows(
        freshness.get_freshness_status(warehouse, at(50)).drop("route_key")
    ) == [
        ("A", at(20), at(10), LOADED_AT, "pass"),
        ("silent", at(0), None, LOADED_AT, "warn"),
    ]
