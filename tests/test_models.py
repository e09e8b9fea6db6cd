"""Tests for the models' business rules. Each rule is covered by an authority that violates only that rule."""

from datetime import date, datetime
from math import nan

import pytest
from pyspark.sql.types import StructType

from tests.helpers import collect_by_key, rows
from tests.sample import LOADED_AT, DatasetBuilder, at, hour_range
from wattloom.jobs.build import LAYERS
from wattloom.models.expectations import explode_expected_groups
from wattloom.models.lineage import TableRegistry
from wattloom.storage.scratch import materialize
from wattloom.storage.warehouse import TABLE_SPECS

BALANCED = {"D": 100, "NG": 110, "TI": 10}
FUEL_MIX = {"NG": 60, "SUN": 20, "SNB": 10, "WND": 10, "NUC": 10}

# Respondent -> (region readings, fuel readings, expected identity validity, net load and fuel mix validity).
HOURLY_CASES = {
    "sound": (BALANCED, FUEL_MIX, True, 60, True),
    "importing": ({"D": 100, "NG": 60, "TI": -40}, {"NG": 60}, True, 100, True),
    "on the floor": ({"D": 100, "NG": 5100, "TI": 0}, FUEL_MIX, True, 60, True),
    "past the floor": ({"D": 100, "NG": 5101, "TI": 0}, FUEL_MIX, False, None, True),
    "on the band": ({"D": 20000, "NG": 30000, "TI": 0}, FUEL_MIX, True, 19960, True),
    "unverifiable": ({"D": 100, "TI": 10}, FUEL_MIX, False, None, True),
    "nan demand": (BALANCED | {"D": nan}, FUEL_MIX, False, None, True),
    "no fuel report": (BALANCED, {}, True, None, False),
    "null solar": (BALANCED, FUEL_MIX | {"SUN": None}, True, None, False),
    "null gas": (BALANCED, FUEL_MIX | {"NG": None}, True, 60, False),
    "declared solar absent": (BALANCED, {"NG": 110}, True, None, False),
    "unknown fuel": (BALANCED, FUEL_MIX | {"sun": 5}, True, 60, False),
    "implausible fuel": (BALANCED, FUEL_MIX | {"NG": 331}, True, None, False),
    "charging": (
        {"D": 9000, "NG": 9000, "TI": 0},
        {"SUN": 11000, "BAT": -2000},
        True,
        -2000,
        True,
    ),
    "negative wind": (
        {"D": 9000, "NG": 9000, "TI": 0},
        {"NG": 10001, "WND": -1001},
        True,
        None,
        False,
    ),
}

SPRING_FORWARD = date(2026, 3, 8)
FALL_BACK = date(2025, 11, 2)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    sample = DatasetBuilder(spark, tmp_path_factory.mktemp("models"))
    for code, (region, fuels, *_) in HOURLY_CASES.items():
        sample.authority(code, solar=code == "declared solar absent")
        sample.readings(at(0), region, code)
        sample.fuels(at(0), fuels, code, copies=2)
    sample.healthy([at(0)], "unlisted")

    sample.authority("restated")
    sample.readings(at(0), {"D": None, "NG": 1, "TI": 600_000}, "restated")
    sample.readings(at(0), {"NG": -2}, "restated")
    sample.readings(
        at(0), {"D": 3, "NG": 3}, "restated", loaded=LOADED_AT.replace(hour=7)
    )

    sample.authority("east", "America/New_York")
    sample.healthy(hour_range(datetime(2025, 11, 2, 4), 25), "east")
    sample.healthy(hour_range(datetime(2026, 3, 7, 5), 24 + 23 + 24), "east")
    for peak in (datetime(2026, 3, 7, 20), datetime(2026, 3, 7, 22)):
        sample.demand(peak, 148, "east")
    sample.readings(datetime(2026, 3, 9, 12), {"D": -5}, "east")

    for code, n_hours in (("material", 100), ("blip", 99), ("retired", 100)):
        for period in hour_range(datetime(2026, 1, 1), n_hours):
            sample.fuels(period, {"COL": None}, code)
        sample.fuels(datetime(2025, 12, 1), {"NG": 1}, code)
        sample.fuels(datetime(2026, 2, 1), {"peat": 1}, code)
        sample.fuels(at(0), {"NG": 1}, code)
    sample.retirement("retired", "coal", date(2026, 3, 1))

    registry = TableRegistry(sample.land())
    for name in ("fuel_hourly", "hourly_fact"):
        registry[name] = materialize(registry[name])
    return registry


@pytest.mark.parametrize("code", HOURLY_CASES)
def test_validity_fails_closed(tables, code):
    hourly_df = tables["hourly_fact"].filter(f"ba_code = '{code}'")
    assert rows(
        hourly_df, "is_grid_identity_valid", "net_load_mwh", "is_fuel_mix_valid"
    ) == [HOURLY_CASES[code][2:]]


def test_only_failed_balance_check_sets_implausible_flag(tables):
    assert rows(
        tables["hourly_fact"].filter("has_grid_implausible_value"), "ba_code"
    ) == ["past the floor"]


def test_missing_values_stay_null_and_shares_are_not_clipped(tables):
    hourly_df = tables["hourly_fact"].filter("ba_code != 'east'")
    actual = collect_by_key(
        hourly_df,
        "ba_code",
        "solar_mwh",
        "other_mwh",
        "n_fuel_reports",
        "renewable_share",
    )
    assert actual["sound"] == (30, None, 5, 40 / 110)
    assert actual["unknown fuel"] == (30, 5, 6, 40 / 115)
    assert actual["no fuel report"] == (None, None, None, None)
    assert actual["charging"] == (11000, None, 2, 11 / 9)
    assert "unlisted" not in actual


def test_latest_reading_is_retained_even_when_flagged(tables):
    flags_df = tables["region_flags"].filter("ba_code = 'restated'")
    assert rows(
        flags_df,
        "metric_name",
        "value_mwh",
        "is_negative_anomaly",
        "is_extreme_outlier",
        "is_missing_value",
    ) == [
        ("demand", None, False, False, True),
        ("net_generation", -2, True, False, False),
        ("total_interchange", 600_000, False, True, False),
    ]


def test_material_fuel_group_stays_expected_until_retired(tables):
    learned_df = explode_expected_groups(tables["expected_sets"]).filter("is_learned")
    assert rows(learned_df, "ba_code", "utc_month", "fuel_group") == [
        ("material", date(2026, 1, 1), "coal"),
        ("material", date(2026, 3, 1), "coal"),
        ("retired", date(2026, 1, 1), "coal"),
    ]
    incomplete_df = tables["fuel_hourly"].filter("has_fuel_group_absent")
    assert collect_by_key(incomplete_df, "ba_code", "has_vre_absent") == {
        "material": False,
        "declared solar absent": True,
    }


def test_daily_hour_counts_account_for_dst(tables):
    daily_df = tables["daily_mart"].filter("ba_code = 'east'")
    assert collect_by_key(
        daily_df,
        "local_date",
        "hours_expected",
        "hours_valid",
        "n_anomalous_hours",
        "is_complete_day",
    ) == {
        FALL_BACK: (25, 25, 0, True),
        date(2026, 3, 7): (24, 24, 0, True),
        SPRING_FORWARD: (23, 23, 0, True),
        date(2026, 3, 9): (24, 23, 1, False),
    }


def test_ties_resolve_to_earliest_hour(tables):
    daily_df = tables["daily_mart"].filter(
        "ba_code = 'east' AND local_date = '2026-03-07'"
    )
    columns = (
        "demand_gwh",
        "peak_demand_mwh",
        "peak_demand_hour",
        "load_factor",
        "min_net_load_hour",
    )
    assert rows(daily_df, *columns) == [(2.496, 148, 15, 104 / 148, 0)]


def test_day_without_valid_hours_is_in_totals_but_excluded_from_mart(tables):
    assert rows(
        tables["daily_totals"].filter("ba_code = 'unverifiable'"),
        "hours_present",
        "hours_valid",
    ) == [(1, 0)]
    assert tables["daily_mart"].filter("ba_code = 'unverifiable'").isEmpty()


def test_hourly_profile_averages_only_complete_24_hour_days(tables):
    expected = [
        ("east", hour, 1, 128 if hour in (15, 17) else 80) for hour in range(24)
    ]
    assert (
        rows(
            tables["hourly_profile"],
            "ba_code",
            "local_hour",
            "n_days",
            "avg_net_load_mwh",
        )
        == expected
    )


def test_residuals_include_hours_that_fail_balance_check(tables):
    daily_df = tables["identity_residuals"].filter(
        "ba_code IN ('past the floor', 'unverifiable', 'null gas')"
    )
    assert rows(daily_df, "ba_code", "demand_identity_p95_rel", "n_fuel_hours") == [
        ("null gas", 0, 0),
        ("past the floor", 50.01, 1),
    ]


@pytest.mark.parametrize("name", [name for layer in LAYERS for name in layer])
def test_models_match_declared_schema(tables, name):
    assert (
        tables[name].schema.simpleString()
        == StructType.fromDDL(TABLE_SPECS[name].schema).simpleString()
    )
