"""Warehouse machine learning jobs: train on `demand_hours`, store the results and record error metrics."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattloom.functions.clock import moment
from wattloom.learning import bands, forecast, imputation, shapes
from wattloom.models.lineage import TableRegistry
from wattloom.reports.evidence import balance_errors
from wattloom.storage.scratch import materialize
from wattloom.storage.table import TableSpec, Table
from wattloom.storage.warehouse import Warehouse, create_literal_df

log = logging.getLogger(__name__)

FORECAST_TEST_SPAN = timedelta(days=7)


def get_errors_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the latest relative errors of the trained models."""
    return warehouse.table(
        "learned/errors", TableSpec("name string, relative_error double", ["name"])
    )


def _upsert_model_errors(warehouse: Warehouse, **errors: float | None) -> None:
    log.info("relative errors: %s", errors)
    table = get_errors_table(warehouse)
    table.upsert(create_literal_df(warehouse.spark, table.schema, errors.items()))


def run_day_shape_clustering(warehouse: Warehouse, demand_df: DataFrame) -> DataFrame:
    """Cluster the day shapes, store the centroids and return each day's cluster assignment."""
    return shapes.cluster_days(
        shapes.day_shapes(demand_df),
        warehouse.table("learned/day_shapes", shapes.MEAN_SHAPES_LAYOUT),
    )


def run_demand_forecast(
    warehouse: Warehouse, demand_df: DataFrame, test_start: datetime
) -> DataFrame:
    """Train a model on the hours before `test_start`, save it, and return its forecasts for the remaining hours.

    Earlier models are retained. The warehouse's `forecast_model` metadata entry points to the latest one.
    """
    features_df = materialize(forecast.build_forecast_features(demand_df))
    is_test = col("period_utc") >= moment(test_start)
    model_path = (
        f"{warehouse.root}/learned/demand_forecast/{test_start:%Y%m%d%H}-{uuid4().hex}"
    )
    forecast.train(features_df.filter(~is_test), model_path)
    warehouse.note(forecast_model=model_path)
    forecasts_df = forecast.forecast(features_df.filter(is_test), model_path)
    errors = forecast.compute_mean_errors(forecasts_df)
    _upsert_model_errors(
        warehouse, forecast_mean=errors.forecast, forecast_baseline_mean=errors.baseline
    )
    return forecasts_df


def run_demand_imputation(warehouse: Warehouse, demand_df: DataFrame) -> DataFrame:
    """Impute demand for invalid and holdout hours, write the estimates to a separate table, and return them."""
    estimates_table = warehouse.table(
        "learned/demand_estimates", imputation.ESTIMATES_LAYOUT
    )
    estimates_table.replace(imputation.estimate_demand(demand_df))
    _upsert_model_errors(
        warehouse,
        imputation_median=imputation.compute_holdout_error(estimates_table.read()),
    )
    return estimates_table.read()


def run_learning_jobs(warehouse: Warehouse, run_time: datetime) -> None:
    """Run every machine learning job on the warehouse's raw tables, storing the results under `learned`."""
    demand_df = materialize(TableRegistry(warehouse)["demand_hours"])
    warehouse.table("learned/tolerance_bands", bands.BANDS_LAYOUT).replace(
        bands.tolerance_bands(balance_errors(demand_df))
    )
    warehouse.table("learned/day_clusters", shapes.DAY_CLUSTERS_LAYOUT).replace(
        run_day_shape_clustering(warehouse, demand_df)
    )
    run_demand_forecast(warehouse, demand_df, run_time - FORECAST_TEST_SPAN)
    run_demand_imputation(warehouse, demand_df)
