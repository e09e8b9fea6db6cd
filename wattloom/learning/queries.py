"""Named queries that fit models on the load logs in a dataset directory and write to a scratch warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.learning.bands import tolerance_bands
from wattloom.learning.jobs import (
    run_day_shape_clustering,
    run_demand_imputation,
    run_demand_forecast,
)
from wattloom.reports.evidence import balance_errors
from wattloom.sandbox import create_empty_warehouse, load_models
from wattloom.storage.scratch import materialize
from wattloom.timetable import FORECAST_TEST_START


def tuned_identity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tolerance band for each authority's balance error after sigma clipping outlier hours."""
    return tolerance_bands(
        materialize(balance_errors(load_models(spark, data_dir)["demand_hours"]))
    )


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete day to one of four demand shape clusters, with its distance to the centroid."""
    return run_day_shape_clustering(
        create_empty_warehouse(spark), load_models(spark, data_dir)["demand_hours"]
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, test_start: datetime = FORECAST_TEST_START
) -> DataFrame:
    """Return day-ahead forecasts from `test_start` onward, with actual demand and a previous-day baseline."""
    return run_demand_forecast(
        create_empty_warehouse(spark),
        load_models(spark, data_dir)["demand_hours"],
        test_start,
    )


def impute_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute demand for hours with missing or invalid values, and for a small holdout set of valid hours."""
    return run_demand_imputation(
        create_empty_warehouse(spark), load_models(spark, data_dir)["demand_hours"]
    )
