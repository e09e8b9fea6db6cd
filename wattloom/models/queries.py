"""Named queries that each compute one model directly from the load logs in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom import schemas
from wattloom.models import expectations
from wattloom.sandbox import load_models
from wattloom.vocabulary import DAY_KEY, HOUR_KEY


def region_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current demand, generation and interchange readings with metric names and quality flags."""
    return load_models(spark, data_dir)["region_flags"]


def fuel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current generation readings by fuel with quality flags. Storage charging is not an anomaly."""
    return load_models(spark, data_dir)["fuel_flags"]


def region_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, generation and interchange pivoted to one row per respondent and hour."""
    return load_models(spark, data_dir)["region_hourly"]


def fuel_group_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported hour counts per respondent, fuel group and month, with the group's first material month."""
    return expectations.group_presence(load_models(spark, data_dir)["monthly_hours"])


def expected_fuel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected fuel groups per respondent and month, and whether each is learned or declared."""
    return expectations.explode_expected_groups(
        load_models(spark, data_dir)["expected_sets"]
    )


def absent_fuel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected fuel groups that are missing from each hour's fuel report."""
    tables = load_models(spark, data_dir)
    return expectations.absent_groups(
        tables["reported_groups"], expectations.due_sets(tables["expected_sets"])
    )


def fuel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation by fuel group for each respondent and hour, with totals and quality flags."""
    return load_models(spark, data_dir)["fuel_hourly"]


def hourly_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly validity flags for the demand balance, net load and fuel shares."""
    return hourly_fact(spark, data_dir).select(*HOUR_KEY, *schemas.VALIDITY_FLAGS)


def hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide fact table, with one row per known authority and hour."""
    return load_models(spark, data_dir)["hourly_fact"]


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of present and valid hours, plus completeness flags, for each local day (23, 24 or 25 hours)."""
    return load_models(spark, data_dir)["daily_totals"].select(
        *DAY_KEY, *schemas.DAY_COUNTS, *schemas.DAY_GATES
    )


def daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy, peak demand, load factor, minimum net load and fuel shares over each local day's clean hours."""
    return load_models(spark, data_dir)["daily_mart"]


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average hourly profile per authority and month, using complete days without a DST transition."""
    return load_models(spark, data_dir)["hourly_profile"]


def identity_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily relative errors in the demand balance (median and p95) and the fuel total (median)."""
    return load_models(spark, data_dir)["identity_residuals"]
