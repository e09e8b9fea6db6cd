"""Named queries that preview upcoming runs. Each takes a SparkSession and a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.clock import moment
from wattloom.plans import reprocessing
from wattloom.sources.dataset import Dataset, first_arrivals
from wattloom.storage.scratch import materialize
from wattloom.timetable import LATEST_LOAD_START, PLANNED_REPLAY_SINCE, PLANNED_RUN_TIME


def reprocess_windows(
    spark: SparkSession, data_dir: str, built_at: datetime = LATEST_LOAD_START
) -> DataFrame:
    """Return the cutoffs and rebuild counts for the next refresh of a fact table last built at `built_at`."""
    dataset = Dataset(spark, data_dir)
    arrivals_df = first_arrivals(dataset.history()).filter("region_arrival IS NOT NULL")
    all_hours_df = materialize(arrivals_df.withColumnRenamed("respondent", "ba_code"))
    existing_hours_df = all_hours_df.filter(
        col("region_arrival") < moment(built_at)
    ).withColumn("is_fuel_reported", col("fuel_arrival") < moment(built_at))
    cutoffs_df = reprocessing.reprocess_cutoffs(
        reprocessing.monthly_edges(existing_hours_df), dataset["authorities"]
    )
    return reprocessing.with_rebuild_counts(cutoffs_df, all_hours_df)
