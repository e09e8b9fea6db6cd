"""Named queries that test or audit a dataset. Each takes a SparkSession and the dataset directory.

The test suites store their failing rows in a temporary warehouse and return one row per test.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.jobs.build import (
    FACT,
    FLAG_MODELS,
    MARTS,
    ROLLUP_MODELS,
    build_and_test_models,
    refresh_fact,
    run_gate,
    materialize_models,
)
from wattloom.models.lineage import TableRegistry
from wattloom.quality import audits, suites
from wattloom.quality.checks import has_error, results_table, run_suite
from wattloom.sandbox import build_warehouse, create_empty_warehouse, load_models
from wattloom.sources.dataset import LOAD_LOGS, Dataset
from wattloom.storage.scratch import materialize
from wattloom.timetable import LATEST_LOAD_START, RUN_TIME
from wattloom.vocabulary import FUEL_ROUTE, READING_KEY, REGION_ROUTE


def load_log_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test both raw load logs for duplicates, nulls, invalid sources, unknown authorities and out-of-range values."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    logs = {table: dataset.history(route) for route, (table, _) in LOAD_LOGS.items()}
    run_suite(
        warehouse,
        "load_logs",
        suites.load_log_suite(),
        logs | {"authorities": dataset["authorities"]},
    )
    return results_table(warehouse, "load_logs").read()


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the flagged readings for duplicate keys, unknown codes and unflagged negative values."""
    warehouse = create_empty_warehouse(spark)
    tables = materialize_models(warehouse, load_models(spark, data_dir), FLAG_MODELS)
    run_suite(warehouse, "staging", suites.staging_suite(), tables)
    return results_table(warehouse, "staging").read().drop("table_name")


def mart_tests(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Test the grain, value ranges and freshness of the fact table and marts."""
    warehouse = create_empty_warehouse(spark)
    tables = materialize_models(warehouse, load_models(spark, data_dir), [FACT], MARTS)
    run_suite(warehouse, "marts", suites.mart_suite(run_time), tables)
    return results_table(warehouse, "marts").read()


def quality_gate(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the cross-table tests on a newly built fact table and report whether it can be published."""
    warehouse = create_empty_warehouse(spark)
    results = run_gate(
        warehouse,
        materialize_models(
            warehouse, load_models(spark, data_dir), ROLLUP_MODELS, [FACT]
        ),
        run_time,
    )
    results_df = results_table(warehouse, "gate").read().drop("table_name")
    return results_df.withColumn("may_publish", lit(not has_error(results)))


def coverage_gaps(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return known authorities that are missing, stale or low on usable recent hours, with their first issue."""
    tables = load_models(spark, data_dir)
    return audits.coverage_gaps(tables["hourly_fact"], tables["authorities"], run_time)


def source_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the age and freshness status of each feed's latest hour."""
    return audits.feed_freshness(Dataset(spark, data_dir).history(), run_time)


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported authority, fuel and metric codes missing from the dimensions, with their data volume."""
    dataset = Dataset(spark, data_dir)
    return audits.orphan_codes(
        dataset.history().select(READING_KEY).distinct(),
        dataset["authorities"],
        dataset["fuel_types"],
    )


def demand_identity_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publishable hours where demand still differs from generation minus interchange beyond tolerance."""
    return audits.demand_breaches(load_models(spark, data_dir)["demand_hours"])


def fuel_identity_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fully reported hours where the fuel total differs from net generation beyond tolerance."""
    return audits.fuel_breaches(load_models(spark, data_dir)["hourly_fact"])


def unmapped_fuel_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours where generation was counted as "other" because its fuel code is unknown."""
    dataset = Dataset(spark, data_dir)
    return audits.unmapped_hours(dataset.history(FUEL_ROUTE), dataset["fuel_types"])


def _build_incremental_and_full(
    spark: SparkSession, data_dir: str, built_at: datetime
) -> tuple[DataFrame, TableRegistry]:
    """Return the stored fact table after one incremental refresh, and the models over the full history."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_warehouse(dataset.before(built_at), [FACT])
    tables = TableRegistry(dataset.by_hour())
    refresh_fact(warehouse, tables)
    return warehouse[FACT].read(), tables


def fact_reconciliation(
    spark: SparkSession, data_dir: str, built_at: datetime = LATEST_LOAD_START
) -> DataFrame:
    """Return hours missing from the incremental fact table, or present in it without a source row."""
    incremental_fact, tables = _build_incremental_and_full(spark, data_dir, built_at)
    return audits.unreconciled_hours(
        incremental_fact, _region_hours(Dataset(spark, data_dir)), tables["authorities"]
    )


def fact_fuel_staleness(
    spark: SparkSession, data_dir: str, built_at: datetime = LATEST_LOAD_START
) -> DataFrame:
    """Return incremental fact hours older than the refresh window whose fuel report or expectations changed."""
    incremental_fact, tables = _build_incremental_and_full(spark, data_dir, built_at)
    return materialize(audits.stale_fuel_hours(incremental_fact, tables["fuel_hourly"]))


def incremental_drift(
    spark: SparkSession, data_dir: str, built_at: datetime = LATEST_LOAD_START
) -> DataFrame:
    """Return values that differ between the incremental fact table and a full rebuild."""
    incremental_fact, tables = _build_incremental_and_full(spark, data_dir, built_at)
    return materialize(audits.drifted_values(incremental_fact, tables["hourly_fact"]))


def _region_hours(dataset: Dataset) -> DataFrame:
    return dataset.history(REGION_ROUTE).selectExpr(
        "respondent AS ba_code", "period_utc"
    )


def clock_change_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authority's local days that are not 24 hours long, with the number of hours reported."""
    dataset = Dataset(spark, data_dir)
    return audits.clock_change_days(_region_hours(dataset), dataset["authorities"])


def short_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authorities whose readings do not go back to the expected history start."""
    dataset = Dataset(spark, data_dir)
    return audits.short_histories(_region_hours(dataset), dataset["authorities"])


def future_periods(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return reported hours that are ahead of the run time by more than the allowed clock skew."""
    dataset = Dataset(spark, data_dir)
    return audits.future_hours(dataset.history(), dataset["authorities"], run_time)
