import math
import random
from datetime import date, timedelta
from itertools import pairwise

import pytest

from tests.brute_force import assert_within_rank_tolerance
from tests.helpers import collect_by_key, create_df, rows
from tests.sample import LOADED_AT, at, hour_range
from wattloom.reports import dashboard, evidence, queries
from wattloom.reports.jobs import record_alerts
from wattloom.session import session_setting


def test_duck_curve_ramp_starts_at_midday_minimum(spark):
    loads = dict.fromkeys(range(24), 5000.0) | {
        3: -9000.0,
        7: 9000.0,
        11: -1000.0,
        13: -1000.0,
        19: 8000.0,
        21: 8000.0,
    }
    schema = "ba_code string, local_month date, local_hour int, avg_net_load_mwh double"
    profile_df = create_df(
        spark,
        schema,
        *(("A", date(2026, 3, 1), hour, load) for hour, load in loads.items()),
    )
    assert rows(dashboard.duck_features(profile_df)) == [
        ("A", date(2026, 3, 1), 11, -1, 19, 8, 9, 8)
    ]


@pytest.mark.parametrize(
    ("last_source", "for_publication"), [("api", True), ("fixtures", False)]
)
def test_duck_curve_sets_publication_flag_in_column_metadata(
    sample, last_source, for_publication
):
    sample.authority()
    sample.healthy(hour_range(at(-48), 72))
    for source in ("fixtures", last_source):
        sample.readings(at(0), {"D": 1}, "stranger", source=source)
    curve_df = sample.query(queries.duck_curve)
    actual = rows(curve_df, "local_month", "n_days", "net_load_gw", "wind_solar_gw")
    assert actual == [(date(2026, 3, 1), 2, 0.08, 0.02)] * 24
    assert {field.metadata["for_publication"] for field in curve_df.schema} == {
        for_publication
    }


def test_regional_coincident_peak_is_below_sum_of_authority_peaks(sample):
    for code, demands in {"A": (30, 10, 20), "B": (10, 30)}.items():
        sample.authority(code)
        for hour, mwh in enumerate(demands):
            sample.demand(at(hour), mwh, code)
    peaks_df = sample.query(queries.regional_daily_peaks)
    assert rows(peaks_df) == [("unassigned", at(0).date(), 2, 40, at(0), 2, 60, 2 / 3)]


def test_repeated_keys_distinguishes_duplicates_from_restatements(sample):
    sample.readings(at(0), {"once": 1})
    sample.readings(at(0), {"copied": 1}, copies=3)
    sample.readings(
        at(0),
        {"restated": math.nan, "blank": None},
        loaded=LOADED_AT + timedelta(days=1),
    )
    sample.readings(at(0), {"restated": 5, "blank": math.nan})
    sample.readings(at(0), {"restated": 2})
    assert rows(
        sample.query(queries.repeated_keys).drop(
            "route_key", "respondent", "period_utc"
        )
    ) == [
        ("blank", 2, 2, 1, None, None, None),
        ("copied", 3, 1, 1, 1, 1, 0),
        ("restated", 3, 2, 3, 5, None, 3),
    ]


def test_restatement_lag_matches_brute_force_when_key_spans_partitions(spark, sample):
    rng = random.Random(3)
    versions = [
        (hour, rng.choice([1.0, 1.0, 2.0, None]))
        for hour in range(400)
        for _ in range(2)
    ]
    for hour, value in versions:
        sample.readings(
            at(0),
            {"D": value, "TI": 0},
            loaded=LOADED_AT + timedelta(hours=hour),
            copies=2,
        )
    sample.readings(at(0), {"D": 1}, "steady")
    lags = [
        hour
        for (_, prev_value), (hour, value) in pairwise(versions)
        if value != prev_value
    ]
    cumulative_counts = [sum(lag <= limit for lag in lags) for limit in (72, 96, 336)]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert rows(sample.query(queries.restatement_lag).drop("route_key")) == [
            ("A", 2, 1, len(lags), *cumulative_counts, max(lags)),
            ("steady", 1, 0, 0, 0, 0, 0, None),
        ]


def test_fuel_lags_are_floored_and_may_be_negative(sample):
    for hour, seconds in enumerate((-0.000001, 119.999999, 96 * 3600 + 60)):
        sample.demand(at(hour), 1)
        for delay in (seconds, seconds + 9999):
            sample.fuels(
                at(hour), {"NG": 1}, loaded=LOADED_AT + timedelta(seconds=delay)
            )
    sample.demand(at(9), 1)
    sample.fuels(at(0), {"NG": 1}, "B")
    assert rows(sample.query(queries.fuel_arrival_lag)) == [
        ("A", 3, 1, 0, 1, pytest.approx(1 + 0.9 * 5760), 5761, 1),
        ("B", 0, 0, 1, None, None, None, 0),
    ]


def test_fuel_group_lapses_when_missing_from_last_24_reported_hours(sample):
    sample.authority(solar=True)
    for hour in range(124):
        sample.fuels(
            at(hour),
            {"NG": 1}
            | ({"COL": 1} if hour < 100 else {})
            | ({"WND": None} if hour < 101 else {}),
        )
    assert rows(sample.query(queries.lapsed_fuel_groups)) == [
        ("A", "coal", at(99), 24, False),
        ("A", "solar", None, 124, True),
    ]


def test_authority_that_stops_reporting_keeps_failing_coverage(sample):
    for code, start_hour, n_hours in (("stops", 0, 24), ("starts late", 1, 24 * 5 - 1)):
        sample.authority(code)
        sample.healthy(hour_range(at(start_hour), n_hours), code)
    history = collect_by_key(
        sample.query(queries.coverage_history),
        "utc_date",
        "n_authorities",
        "failing_share",
    )
    assert list(history.values()) == [(0, None), (0, None), (1, 0), (2, 0.5), (2, 0.5)]


def test_record_alerts_requires_baseline_and_is_idempotent(spark, warehouse):
    errors = [0.1] * 6 + [0.9, 0.2, None, 0.21]
    records = (
        ("A", date(2026, 3, day), error) for day, error in enumerate(errors, start=1)
    )
    residuals_df = create_df(
        spark,
        "ba_code string, local_date date, demand_identity_p95_rel double",
        *records,
    )
    for _ in range(2):
        assert rows(record_alerts(warehouse, residuals_df)) == [
            ("A", date(2026, 3, 10), 0.21, 0.1, 8)
        ]


@pytest.fixture(scope="module")
def spread_values():
    rng = random.Random(4)
    return {
        "large": [rng.lognormvariate(0, 2) - 1 for _ in range(20_000)],
        "tied": [2.0] * 50,
        "single": [-3.0],
    }


def create_authority_df(spark, values_by_code, column):
    pairs = (
        (code, value) for code, values in values_by_code.items() for value in values
    )
    return create_df(spark, f"ba_code string, {column} double", *pairs).repartition(5)


def test_approx_residual_quantiles_are_within_rank_tolerance(spark, spread_values):
    groups = spread_values | {"*": sum(spread_values.values(), [])}
    actual = rows(
        evidence.residual_quantiles(
            create_authority_df(spark, spread_values, "residual")
        )
    )
    assert len(actual) == 3 * len(groups)
    for scope, code, percentile, n_hours, estimate in actual:
        assert (scope, n_hours) == (
            "fleet" if code == "*" else "authority",
            len(groups[code]),
        )
        assert_within_rank_tolerance(
            estimate, list(map(abs, groups[code])), percentile, 0.5
        )


def test_approx_duration_curve_is_within_rank_tolerance(spark, spread_values):
    actual = rows(
        evidence.net_load_duration(
            create_authority_df(
                spark, spread_values | {"withheld": [None]}, "net_load_mwh"
            )
        )
    )
    assert len(actual) == 9 * len(spread_values)
    for code, exceedance_pct, n_hours, estimate in actual:
        assert n_hours == len(spread_values[code])
        assert_within_rank_tolerance(
            estimate, spread_values[code], 100 - exceedance_pct, 1
        )


def test_approx_key_counts_are_within_tolerance_and_deduplicated_across_months(sample):
    for hour in range(10_000):
        sample.readings(at(-hour), {"D": 1, "d": None}, copies=2)
        sample.readings(at(-hour), {"D": 2}, loaded=LOADED_AT + timedelta(days=30))
    sample.fuels(at(0), {"NG": 1})
    assert rows(sample.query(queries.approx_redelivery_ratio).drop("rows_per_key")) == [
        ("fuel_mix", "2026-03", 1, 1),
        ("fuel_mix", "all", 1, 1),
        ("region_data", "2026-03", 40_000, pytest.approx(20_000, rel=0.05)),
        ("region_data", "2026-04", 10_000, pytest.approx(10_000, rel=0.05)),
        ("region_data", "all", 50_000, pytest.approx(20_000, rel=0.05)),
    ]
