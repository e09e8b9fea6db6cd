"""Named queries that each compute one report directly from the load logs in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.ingest.provenance import classify_provenance
from wattloom.models.marts import demand_residuals
from wattloom.reports import dashboard, evidence, feeds
from wattloom.sandbox import create_empty_warehouse, load_models
from wattloom.session import run_concurrently
from wattloom.sources.dataset import Dataset
from wattloom.storage.scratch import materialize


def profile_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date window of each authority's latest hourly profile and whether it covers a full month."""
    return dashboard.profile_windows(load_models(spark, data_dir)["daily_mart"])


def duck_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authority's latest hourly profile of average demand and net load.

    Column metadata records whether the result may be published.
    """
    tables = load_models(spark, data_dir)
    curves, provenance = run_concurrently(
        spark,
        lambda: dashboard.duck_curves(tables["hourly_profile"], tables["authorities"]),
        lambda: classify_provenance(Dataset(spark, data_dir).origins()),
    )
    return dashboard.with_provenance(curves, provenance)


def duck_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midday net load minimum and the evening ramp per authority and month."""
    return dashboard.duck_features(load_models(spark, data_dir)["hourly_profile"])


def share_series_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily renewable and carbon-free shares for the complete days in each authority's last 90 days."""
    return dashboard.recent_shares(load_models(spark, data_dir)["daily_mart"])


def monthly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authority's monthly renewable and carbon-free shares."""
    return dashboard.monthly_shares(load_models(spark, data_dir)["daily_totals"])


def regional_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily peak demand and how closely its authorities' peaks coincide."""
    return dashboard.regional_peaks(load_models(spark, data_dir)["demand_hours"])


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations that were delivered more than once and how much their values changed."""
    return feeds.repeated_keys(Dataset(spark, data_dir).history())


def restatement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the restatements per route and respondent that arrived within the late-data windows."""
    return feeds.restatement_lags(Dataset(spark, data_dir).history())


def fuel_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how far each respondent's fuel reports lag behind its demand reports."""
    return feeds.fuel_arrival_lags(Dataset(spark, data_dir).history())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of hours missing from each feed, which a replay might fill."""
    return feeds.reporting_gaps(Dataset(spark, data_dir).history())


def lapsed_fuel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected fuel groups that have stopped arriving. Investigate the feed or declare a retirement."""
    tables = load_models(spark, data_dir)
    return feeds.lapsed_groups(
        materialize(tables["reported_groups"]), tables["expected_sets"]
    )


def approx_redelivery_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct observations in each feed's loads, per month and overall."""
    return feeds.redelivery_ratios(Dataset(spark, data_dir).history())


def rolling_median_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand to each respondent's trailing one-week median to detect outliers that fixed limits miss."""
    return evidence.demand_outliers(load_models(spark, data_dir)["region_flags"])


def residual_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return alerts for the days on which an authority's balance error spiked."""
    alerts = create_empty_warehouse(spark)["residual_alerts"]
    alerts.upsert(
        evidence.residual_alerts(
            demand_residuals(load_models(spark, data_dir)["demand_hours"])
        )
    )
    return alerts.read()


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authorities that had too few usable hours at the same time, for each historical day."""
    return evidence.coverage_history(load_models(spark, data_dir)["hourly_fact"])


def negative_fuel_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize negative generation per respondent and fuel, and how much of it the anomaly threshold flags."""
    return evidence.negative_fuels(load_models(spark, data_dir)["fuel_flags"])


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance error percentiles over the full history, per authority and fleet-wide."""
    return evidence.residual_quantiles(
        evidence.balance_errors(load_models(spark, data_dir)["demand_hours"])
    )


def approx_net_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each authority's net-load duration curve."""
    return evidence.net_load_duration(load_models(spark, data_dir)["hourly_fact"])
