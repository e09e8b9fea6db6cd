"""Boundary-value tests for named queries, with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.helpers import collect_by_key, rows
from tests.sample import LOADED_AT, at, hour_range
from wattloom.quality import queries as quality
from wattloom.reports import queries as reports


def add_full_day(sample, day, gas=80, solar=20, hours=24, respondent="A"):
    for period in hour_range(datetime(day.year, day.month, day.day), hours):
        sample.demand(period, gas + solar, respondent)
        sample.fuels(period, {"NG": gas, "SUN": solar}, respondent)


def test_share_series_looks_back_89_days_from_latest_day_even_if_incomplete(sample):
    sample.authority()
    latest_day = date(2026, 3, 10)
    add_full_day(sample, latest_day, hours=1)
    for days_before in (89, 90):
        add_full_day(sample, latest_day - timedelta(days=days_before))
    assert rows(sample.query(reports.share_series_90d)) == [
        ("A", latest_day - timedelta(days=89), 0.2, 0.2)
    ]


def test_weighted_monthly_share_differs_from_mean_of_complete_days(sample):
    sample.authority()
    add_full_day(sample, date(2026, 3, 1), gas=50, solar=50)
    add_full_day(sample, date(2026, 3, 2), gas=270, solar=30)
    add_full_day(sample, date(2026, 3, 3), hours=23)
    ((*key, n_days, mean_share, total, weighted_share, _),) = rows(
        sample.query(reports.monthly_shares)
    )
    assert key == ["A", date(2026, 3, 1)] and (
        n_days,
        mean_share,
        total,
        weighted_share,
    ) == pytest.approx((2, 0.3, 9.6, 0.2))


def test_profile_window_is_full_month_only_when_all_days_are_present(sample):
    for code, first_day in {"whole": 1, "short": 2}.items():
        sample.authority(code)
        sample.healthy(
            hour_range(datetime(2026, 2, first_day), 24 * (29 - first_day) + 23), code
        )
    assert rows(sample.query(reports.profile_window)) == [
        ("short", date(2026, 2, 1), 27, date(2026, 2, 2), date(2026, 2, 28), False),
        ("whole", date(2026, 2, 1), 28, date(2026, 2, 1), date(2026, 2, 28), True),
    ]


def test_flags_negative_fuel_values_below_threshold_except_storage(sample):
    for hour, value in enumerate([5, None, -2, -10, -1000, -1001, -500_001]):
        sample.fuels(at(hour), {"COL": value, "BAT": value, "SUN": 0})
    assert rows(sample.query(reports.negative_fuel_evidence)) == [
        ("A", "BAT", 5, 4, 0, -1001, -2013, -505),
        ("A", "COL", 5, 4, 1, -1001, -2013, -505),
    ]


def test_flags_demand_residuals_between_warning_and_publication_thresholds(sample):
    sample.authority()
    cases = [
        (1000, 1500),
        (1000, 1501),
        (1000, 5000),
        (1000, 5001),
        (20_000, 5000),
        (20_000, -5001),
        (20_000, 10_001),
    ]
    for hour, (demand, residual) in enumerate(cases):
        sample.readings(at(hour), {"D": demand, "NG": demand, "TI": residual})
    breaches = collect_by_key(
        sample.query(quality.demand_identity_breaches), "period_utc", "residual_mwh"
    )
    assert breaches == {at(1): 1501, at(2): 5000, at(5): -5001}


def test_flags_fuel_residuals_above_tolerance_in_fully_reported_hours(sample):
    sample.authority()
    cases = [
        (2000, 3500, 0),
        (2000, 3501, 0),
        (20_000, 15_000, 0),
        (20_000, 14_999, 0),
        (20_000, 10, None),
    ]
    for hour, (generation, gas, solar) in enumerate(cases):
        sample.demand(at(hour), generation)
        sample.fuels(at(hour), {"NG": gas, "SUN": solar})
    breaches = collect_by_key(
        sample.query(quality.fuel_identity_breaches), "period_utc", "residual_mwh"
    )
    assert breaches == {at(1): 1501, at(3): -5001}


def test_unmapped_fuel_codes_are_case_and_whitespace_sensitive_and_use_latest_value(
    sample,
):
    sample.fuels(at(0), {"NG": 1, "ng": 2, "NG ": 4})
    sample.fuels(at(0), {"ng": None}, loaded=LOADED_AT + timedelta(hours=1))
    sample.fuels(at(1), {"peat": float("nan")})
    sample.fuels(at(2), {"NG": 1})
    assert rows(sample.query(quality.unmapped_fuel_hours)) == [
        ("A", at(0), 2, 4),
        ("A", at(1), 1, None),
    ]


def test_reports_one_hour_and_half_hour_dst_transitions(sample):
    local_midnights_utc = {
        "America/Chicago": datetime(2026, 3, 8, 6),
        "America/New_York": datetime(2025, 11, 2, 4),
        "America/Phoenix": datetime(2026, 3, 8, 7),
        "Australia/Lord_Howe": datetime(2026, 4, 4, 13),
    }
    for zone, midnight in local_midnights_utc.items():
        sample.authority(zone, zone)
        for period in hour_range(midnight - timedelta(hours=2), 30):
            sample.readings(period, {"D": None}, zone, copies=2)
    assert rows(sample.query(quality.clock_change_days).drop("time_zone")) == [
        ("America/Chicago", date(2026, 3, 8), 23, 23, 23),
        ("America/New_York", date(2025, 11, 2), 25, 25, 24),
        ("Australia/Lord_Howe", date(2026, 4, 5), 24, 25, 24),
    ]


def test_flags_short_history_starting_one_hour_past_tolerance(sample):
    for code, hour in {"in time": 0, "late": 1}.items():
        sample.authority(code)
        sample.readings(datetime(2025, 11, 15, hour), {"DF": None}, code)
    sample.authority("fuel only")
    sample.fuels(datetime(2025, 10, 1), {"NG": 1}, "fuel only")
    assert rows(sample.query(quality.short_history)) == [
        ("fuel only", None),
        ("late", datetime(2025, 11, 15, 1)),
    ]
