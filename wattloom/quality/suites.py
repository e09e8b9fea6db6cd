"""Data quality test suites.

Grain violations, missing rows and unflagged anomalies are errors. Legitimate upstream behaviour,
such as adding a fuel code or reporting an hour that does not quite balance, only raises a warning.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from wattloom import schemas
from wattloom.models.flags import EXTREME_MWH, UNSIGNED_METRICS
from wattloom.quality import audits
from wattloom.quality.checks import (
    ADVISORY,
    AcceptedValues,
    Audit,
    Check,
    InRange,
    ForeignKey,
    NamedTables,
    NonNegative,
    NotNull,
    Freshness,
    Severity,
    Suite,
    Unique,
)
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.dataset import LOAD_LOGS
from wattloom.storage.warehouse import DIMENSION_TABLES, TABLE_SPECS
from wattloom.vocabulary import (
    DAY_KEY,
    FUEL_CATEGORIES,
    FUEL_GROUPS,
    HOUR_KEY,
    METRIC_NAMES,
    REAL_SOURCES,
)

FACT_RECENCY = timedelta(days=3)
FACT_FLAGS = (
    *schemas.REGION_HOUR_FLAGS,
    *schemas.FUEL_HOUR_FLAGS,
    *schemas.VALIDITY_FLAGS,
)
LOCAL_TIMES = ("period_local", "local_date", "local_hour")

# Independent operators are unlikely to stop reporting at once. A few gaps are an upstream issue and only warn;
# gaps that exceed both this count and this fraction of authorities indicate a fault in this pipeline.
TOLERATED_GAPS = 3
TOLERATED_GAP_DIVISOR = 3

# US DST transition dates and their length in hours, used to validate the calendar arithmetic.
KNOWN_CLOCK_CHANGES = {"2025-11-02": 25, "2026-03-08": 23}
US_SUMMER_TIME_ZONES = (
    "America/New_York",
    "America/Chicago",
    "America/Denver",
    "America/Los_Angeles",
)

# The only fuel rollup columns that the quality gate needs.
GATE_FUEL_COLUMNS = (
    *HOUR_KEY,
    "unmapped_fuel_reports",
    "has_fuel_group_absent",
    "has_vre_absent",
)

# The staging and mart tests that validate keys and required columns.
GRAIN_TESTS = ("keys_unique", "key_unique", "not_null")

UNFLAGGED = "has_negative_anomaly IS NOT TRUE"


def _unique_key_check(table: str) -> Check:
    return Unique(TABLE_SPECS[table].key, name="key_unique")


def _not_null_checks(*columns: str) -> list[Check]:
    return [NotNull(column) for column in columns]


def _authority_foreign_key_check(**options: object) -> Check:
    return ForeignKey("ba_code", "authorities", "ba_code", **options)


def _share_range_checks(*signed_columns: str) -> list[Check]:
    """Build checks that shares are in [0, 1], skipping rows where negative values (charging) shrink the denominator."""
    all_non_negative = " AND ".join(
        f"coalesce({column}, 0) >= 0" for column in signed_columns
    )
    return [
        InRange(share, 0, 1, where=all_non_negative, severity=ADVISORY)
        for share in schemas.SHARES
    ]


def load_log_suite() -> Suite:
    """Return tests for the raw load logs, including superseded rows. Up to three failures only warn."""
    severity = Severity(error_above=3)
    checks = [
        Unique("reading_id", name="id_unique", severity=severity),
        Unique(
            ["respondent", "period_utc", "series_code"],
            name="key_unique",
            severity=severity,
        ),
        NotNull("value", severity=severity),
        AcceptedValues(
            "load_source", REAL_SOURCES, name="source_accepted", severity=severity
        ),
        ForeignKey(
            "respondent",
            "authorities",
            "ba_code",
            name="authority_listed",
            severity=severity,
        ),
        InRange("value", -EXTREME_MWH, EXTREME_MWH, severity=severity),
        NonNegative(
            "value",
            name="non_negative",
            where=f"series_code IN {UNSIGNED_METRICS}",
            severity=severity,
        ),
    ]
    return {table: checks for table, _ in LOAD_LOGS.values()}


def dimension_suite() -> Suite:
    """Return tests for the manually maintained dimension tables."""
    return {
        "authorities": [
            _unique_key_check("authorities"),
            *_not_null_checks(
                "ba_code",
                "ba_name",
                "time_zone",
                "is_iso_rto",
                "expects_solar",
                "expects_wind",
            ),
        ],
        "fuel_types": [
            _unique_key_check("fuel_types"),
            *_not_null_checks(
                "fuel_code",
                "fuel_category",
                "fuel_group",
                "is_renewable",
                "is_carbon_free",
            ),
            AcceptedValues("fuel_group", FUEL_GROUPS),
            AcceptedValues("fuel_category", FUEL_CATEGORIES),
        ],
        "fuel_retirements": [
            _unique_key_check("fuel_retirements"),
            *_not_null_checks("ba_code", "fuel_group", "retired_month"),
            AcceptedValues("fuel_group", FUEL_GROUPS),
            _authority_foreign_key_check(),
        ],
    }


def _find_duplicate_flag_keys(
    region_flags: DataFrame, tables: NamedTables
) -> DataFrame:
    region_duplicates = _unique_key_check("region_flags").failures(region_flags, tables)
    fuel_duplicates = _unique_key_check("fuel_flags").failures(
        tables["fuel_flags"], tables
    )
    return region_duplicates.unionByName(fuel_duplicates, allowMissingColumns=True)


def staging_suite() -> Suite:
    """Return tests for the flagged readings and their hourly rollups."""
    return {
        "region_flags": [
            Audit("keys_unique", _find_duplicate_flag_keys),
            AcceptedValues("metric_code", tuple(METRIC_NAMES)),
            _authority_foreign_key_check(
                name="region_authority_listed", severity=ADVISORY
            ),
        ],
        "fuel_flags": [
            _authority_foreign_key_check(
                name="fuel_authority_listed", severity=ADVISORY
            ),
            ForeignKey("fuel_code", "fuel_types", "fuel_code", severity=ADVISORY),
            Audit(
                "total_fuel_non_negative",
                lambda flags, _: audits.negative_totals(flags),
                severity=ADVISORY,
            ),
        ],
        "region_hourly": [
            NonNegative("demand_mwh", name="demand_non_negative", where=UNFLAGGED)
        ],
    }


def _fact_checks(run_time: datetime) -> list[Check]:
    return [
        _unique_key_check("hourly_fact"),
        InRange("local_hour", 0, 23),
        *_share_range_checks("storage_mwh", "solar_mwh", "wind_mwh", "other_mwh"),
        Freshness(
            "period_utc", run_time - FACT_RECENCY, name="recency", severity=ADVISORY
        ),
    ]


def _daily_checks() -> list[Check]:
    return [
        _unique_key_check("daily_mart"),
        InRange("hours_present", 1, 26),
        AcceptedValues("hours_expected", (23, 24, 25)),
        InRange("load_factor", 0, 1),
        *_share_range_checks("storage_gwh", "solar_gwh", "wind_gwh"),
    ]


def mart_suite(run_time: datetime) -> Suite:
    """Return grain, range and freshness tests for the fact table and marts."""
    return {
        "hourly_fact": [
            *_fact_checks(run_time),
            NotNull([*HOUR_KEY, *LOCAL_TIMES, *FACT_FLAGS], name="not_null"),
            NonNegative(
                ["demand_mwh", "net_generation_mwh"],
                name="non_negative",
                where=UNFLAGGED,
            ),
        ],
        "daily_mart": [
            *_daily_checks(),
            NonNegative("demand_gwh", name="non_negative"),
        ],
        "hourly_profile": [_unique_key_check("hourly_profile")],
        "identity_residuals": [_unique_key_check("identity_residuals")],
    }


def grain_suite(*models: str) -> Suite:
    """Return tests that the keys of the dimensions and the given models are unique and non-null.

    One duplicate row in a manually maintained file doubles downstream metrics, so an error here blocks publishing.
    """
    tables = (*DIMENSION_TABLES, *models)
    return {
        table: [
            _unique_key_check(table),
            NotNull(TABLE_SPECS[table].key, name="key_not_null"),
        ]
        for table in tables
    }


def gate_suite(
    run_time: datetime, n_authorities: int, settings: Settings = DEFAULTS
) -> Suite:
    """Return source reconciliation and energy balance tests for the fact table. An error here blocks publishing."""
    coverage_severity = Severity(
        error_above=max(TOLERATED_GAPS, n_authorities / TOLERATED_GAP_DIVISOR)
    )
    advisory_audits = {
        "demand_identity_breaches": lambda fact, _: audits.demand_breaches(
            fact, settings
        ),
        "fuel_identity_breaches": lambda fact, _: audits.fuel_breaches(fact, settings),
        "unmapped_fuel_hours": lambda _, tables: tables["fuel_hourly"].filter(
            "unmapped_fuel_reports > 0"
        ),
        "fact_fuel_staleness": lambda fact, tables: audits.stale_fuel_hours(
            fact, tables["fuel_hourly"]
        ),
    }
    blocking_audits = {
        "fact_reconciliation": lambda fact, tables: audits.unreconciled_hours(
            fact, tables["region_hourly"], tables["authorities"]
        ),
        "future_hours": lambda fact, _: fact.filter(
            audits.is_in_future(run_time)
        ).select(HOUR_KEY),
        "net_load_needs_identity": lambda fact, _: audits.unbalanced_net_loads(fact),
    }
    return {
        "hourly_fact": [
            *(
                Audit(name, find_failures, severity=ADVISORY)
                for name, find_failures in advisory_audits.items()
            ),
            *(
                Audit(name, find_failures)
                for name, find_failures in blocking_audits.items()
            ),
            Audit(
                "coverage_gaps",
                lambda fact, tables: audits.coverage_gaps(
                    fact, tables["authorities"], run_time
                ),
                severity=coverage_severity,
            ),
        ]
    }


def miscounted_clock_changes(daily: DataFrame, tables: NamedTables) -> DataFrame:
    """Return daily mart rows with an incorrect `hours_expected` on known DST transition dates."""
    dst_authorities = tables["authorities"].filter(
        f"time_zone IN {US_SUMMER_TIME_ZONES}"
    )
    is_mismatch = " OR ".join(
        f"(local_date = DATE '{day}' AND hours_expected != {n_hours})"
        for day, n_hours in KNOWN_CLOCK_CHANGES.items()
    )
    return (
        daily.filter(is_mismatch)
        .join(dst_authorities, "ba_code", "left_semi")
        .select(*DAY_KEY, "hours_expected")
    )


def declared_suite(
    run_time: datetime, n_authorities: int, settings: Settings = DEFAULTS
) -> Suite:
    """Return the tests for all tables, declared per column, for a build that stops on errors."""
    raw_checks = _not_null_checks("period_utc", "respondent", "series_code")
    history_checks = [
        Audit(
            "full_history",
            lambda fact, tables: audits.short_histories(
                fact, tables["authorities"], settings
            ),
        )
    ]
    return {
        **dimension_suite(),
        "region_raw": raw_checks,
        "fuel_raw": raw_checks,
        "region_flags": [
            _unique_key_check("region_flags"),
            *_not_null_checks(*HOUR_KEY, "metric_code"),
            AcceptedValues("metric_code", tuple(METRIC_NAMES)),
            AcceptedValues("metric_name", tuple(METRIC_NAMES.values())),
            _authority_foreign_key_check(severity=ADVISORY),
        ],
        "fuel_flags": [
            _unique_key_check("fuel_flags"),
            *_not_null_checks(*HOUR_KEY, "fuel_code"),
            _authority_foreign_key_check(severity=ADVISORY),
            ForeignKey("fuel_code", "fuel_types", "fuel_code", severity=ADVISORY),
        ],
        "region_hourly": [
            _unique_key_check("region_hourly"),
            *_not_null_checks(*HOUR_KEY),
            NonNegative("demand_mwh", where=UNFLAGGED),
        ],
        "fuel_hourly": [
            _unique_key_check("fuel_hourly"),
            *_not_null_checks(
                *HOUR_KEY, *schemas.FUEL_COUNTS, *schemas.FUEL_HOUR_FLAGS
            ),
            NonNegative("total_fuel_mwh", severity=ADVISORY),
        ],
        "hourly_fact": [
            *_fact_checks(run_time),
            *_not_null_checks(*HOUR_KEY, *LOCAL_TIMES, *FACT_FLAGS),
            _authority_foreign_key_check(),
            NonNegative("demand_mwh", where=UNFLAGGED),
            NonNegative("net_generation_mwh", where=UNFLAGGED),
            *gate_suite(run_time, n_authorities, settings)["hourly_fact"],
            *(history_checks if settings.expect_full_history else []),
        ],
        "daily_mart": [
            *_daily_checks(),
            *_not_null_checks(
                *DAY_KEY, *schemas.DAY_COUNTS, *schemas.DAY_GATES, "demand_gwh"
            ),
            NonNegative("demand_gwh"),
            Audit("clock_changes_exact", miscounted_clock_changes),
        ],
        "hourly_profile": [
            _unique_key_check("hourly_profile"),
            *_not_null_checks(
                *TABLE_SPECS["hourly_profile"].key, "n_hours", "avg_demand_mwh"
            ),
            InRange("local_hour", 0, 23),
            NonNegative("n_hours"),
        ],
        "identity_residuals": [
            _unique_key_check("identity_residuals"),
            *_not_null_checks(*DAY_KEY, "n_hours"),
        ],
    }
