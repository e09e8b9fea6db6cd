"""Explicit schemas for the input tables and models. Schemas are never inferred from files.

Timestamps are timezone-naive and in UTC, except `period_local`. Amounts are in MWh unless named otherwise.
"""

from wattloom.vocabulary import FUEL_GROUPS


def _columns_ddl(sql_type: str, *names: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name in names)


def _load_log_schema(code_column: str) -> str:
    return (
        f"reading_id bigint, period_utc timestamp_ntz, respondent string, {code_column} string, "
        "value double, value_units string, ingested_at timestamp_ntz, load_source string"
    )


# Inputs.

REGION_READINGS = _load_log_schema("metric_code")
FUEL_READINGS = _load_log_schema("fuel_code")
API_REQUESTS = (
    "request_id bigint, run_mode string, attempt int, route_key string, respondent string, "
    "window_start timestamp_ntz, window_end timestamp_ntz, fetched_at timestamp_ntz"
)
API_PAGES = "page_id bigint, request_id bigint, body string"
BULK_FILES = "file_id bigint, file_name string, file_year int, file_half int, written_at timestamp_ntz"
BULK_LINES = "file_id bigint, line_no bigint, line_text string"
BULK_FUEL_LABELS = "fuel_label string, fuel_code string"
WATERMARKS = "route_key string, respondent string, max_period timestamp_ntz, updated_at timestamp_ntz"
AUTHORITIES = (
    "ba_code string, ba_name string, ba_region string, time_zone string, "
    "is_iso_rto boolean, expects_solar boolean, expects_wind boolean"
)
FUEL_TYPES = (
    "fuel_code string, fuel_name string, fuel_category string, fuel_group string, "
    "is_renewable boolean, is_carbon_free boolean"
)
FUEL_RETIREMENTS = "ba_code string, fuel_group string, retired_month date"
DECLARED_TESTS = (
    "table_name string, test_name string, test_kind string, severity string, column_names array<string>, "
    "accepted_values array<string>, min_value double, max_value double, parent_table string, "
    "exempt_if_true array<string>, exempt_if_negative array<string>"
)
MODEL_INPUTS = "table_name string, input_name string"

# Raw table schema, shared by both routes.

RAW = (
    "route_key string, respondent string, period_utc timestamp_ntz, series_code string, "
    "value double, value_units string, ingested_at timestamp_ntz, load_source string"
)

# Column groups shared by several models.

READING_FLAGS = ("is_negative_anomaly", "is_extreme_outlier", "is_missing_value")
REGION_AMOUNTS = ("demand_mwh", "net_generation_mwh", "total_interchange_mwh")
REGION_HOUR_FLAGS = ("has_negative_anomaly", "has_extreme_outlier", "has_missing_value")
FUEL_COUNTS = ("n_fuel_reports", "unmapped_fuel_reports")
FUEL_GROUP_AMOUNTS = tuple(f"{group}_mwh" for group in FUEL_GROUPS)
FUEL_TOTALS = ("renewable_mwh", "carbon_free_mwh", "total_fuel_mwh")
FUEL_HOUR_FLAGS = (
    "has_fuel_negative_anomaly",
    "has_fuel_missing_value",
    "has_fuel_extreme_outlier",
    "has_vre_negative_anomaly",
    "has_vre_missing_value",
    "has_vre_absent",
    "has_fuel_group_absent",
)
VALIDITY_FLAGS = (
    "is_region_complete",
    "is_grid_identity_valid",
    "has_grid_implausible_value",
    "is_fuel_reported",
    "has_fuel_implausible_value",
    "is_net_load_valid",
    "is_fuel_mix_valid",
)
SHARES = ("renewable_share", "carbon_free_share")
DAY_COUNTS = (
    "hours_present",
    "hours_expected",
    "hours_valid",
    "n_anomalous_hours",
    "hours_net_load_valid",
    "hours_fuel_mix_valid",
    "n_fuel_anomalous_hours",
)
DAY_GATES = ("is_complete_day", "is_net_load_complete_day", "is_fuel_mix_complete_day")
PROFILE_AMOUNTS = (
    "demand_mwh",
    "net_load_mwh",
    "solar_mwh",
    "wind_mwh",
    "natural_gas_mwh",
)

# Models.

_HOUR_KEY_DDL = "ba_code string, period_utc timestamp_ntz"
_DAY_KEY_DDL = "ba_code string, local_date date"
_FLAGS_DDL = f"{_columns_ddl('boolean', *READING_FLAGS)}, ingested_at timestamp_ntz"
_REGION_DDL = f"{_columns_ddl('double', *REGION_AMOUNTS)}, {_columns_ddl('boolean', *REGION_HOUR_FLAGS)}"
_FUEL_DDL = (
    f"{_columns_ddl('bigint', *FUEL_COUNTS)}, {_columns_ddl('double', *FUEL_GROUP_AMOUNTS, *FUEL_TOTALS)}, "
    f"{_columns_ddl('boolean', *FUEL_HOUR_FLAGS)}"
)

REGION_FLAGS = f"{_HOUR_KEY_DDL}, metric_code string, metric_name string, value_mwh double, {_FLAGS_DDL}"
FUEL_FLAGS = f"{_HOUR_KEY_DDL}, fuel_code string, generation_mwh double, {_FLAGS_DDL}"
REGION_HOURLY = f"{_HOUR_KEY_DDL}, {_REGION_DDL}"
FUEL_HOURLY = f"{_HOUR_KEY_DDL}, {_FUEL_DDL}"
HOURLY_FACT = (
    f"{_HOUR_KEY_DDL}, period_local timestamp_ntz, local_date date, local_hour int, {_REGION_DDL}, {_FUEL_DDL}, "
    f"{_columns_ddl('boolean', *VALIDITY_FLAGS)}, net_load_mwh double, {_columns_ddl('double', *SHARES)}"
)
DAILY_DEMAND = (
    f"{_DAY_KEY_DDL}, hours_valid bigint, hours_expected bigint, is_complete_day boolean, "
    "demand_gwh double, peak_demand_mwh double, peak_demand_hour int"
)
DAILY_MART = (
    f"{_DAY_KEY_DDL}, {_columns_ddl('bigint', *DAY_COUNTS)}, {_columns_ddl('boolean', *DAY_GATES)}, "
    "demand_gwh double, peak_demand_mwh double, peak_demand_hour int, load_factor double, "
    f"min_net_load_mwh double, min_net_load_hour int, {_columns_ddl('double', *SHARES)}, "
    "solar_gwh double, wind_gwh double, storage_gwh double"
)
HOURLY_PROFILE = (
    "ba_code string, local_month date, local_hour int, n_hours bigint, n_days bigint, n_valid_net_load_hours bigint, "
    + _columns_ddl("double", *(f"avg_{amount}" for amount in PROFILE_AMOUNTS))
)
IDENTITY_RESIDUALS = (
    f"{_DAY_KEY_DDL}, n_hours bigint, demand_identity_median_rel double, demand_identity_p95_rel double, "
    "fuel_identity_median_rel double, n_fuel_hours bigint"
)
