"""Named queries that run an ingestion load and return its results.

Each takes a Spark session and a dataset directory. Queries that write use their own scratch warehouse,
restored from the dataset's load logs.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.clock import moment
from wattloom.ingest import fixtures, provenance, raw, worklist
from wattloom.outcome import Outcome
from wattloom.sandbox import create_empty_warehouse, restore_warehouse
from wattloom.session import run_concurrently
from wattloom.sources.dataset import Dataset, get_latest_readings
from wattloom.storage.scratch import materialize
from wattloom.timetable import LATEST_LOAD_START, REPLAY_SINCE, RUN_TIME
from wattloom.vocabulary import BULK, INCREMENTAL, READING_LABEL_COLUMNS, WINDOW_KEY

log = logging.getLogger(__name__)


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the raw tables from the load logs and return the latest delivered reading for each key."""
    warehouse, _ = restore_warehouse(spark, data_dir)
    return warehouse.current()


def upsert_latest_load(
    spark: SparkSession, data_dir: str, load_start: datetime = LATEST_LOAD_START
) -> DataFrame:
    """Upsert readings ingested at or after `load_start` into the earlier ones and return each row's merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = raw.restore(
        create_empty_warehouse(spark), dataset.before(load_start), along_with=()
    )
    batch_df = materialize(
        get_latest_readings(
            dataset.history().filter(col("ingested_at") >= moment(load_start))
        )
    )
    merged_df = raw.upsert_readings(warehouse["raw"], batch_df)
    return merged_df.select(
        *READING_LABEL_COLUMNS,
        "value",
        "load_source",
        "old_value",
        "old_source",
        "action",
    )


def reload_from_pages(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a development warehouse from all landed pages and summarize it by route and respondent."""
    warehouse = create_empty_warehouse(spark)
    fixtures.load_fixtures(warehouse, Dataset(spark, data_dir), run_time)
    return fixtures.summarize_raw_tables(warehouse)


def provenance_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify whether the data is real, overall and per respondent, which determines how it may be used."""
    dataset = Dataset(spark, data_dir)
    return provenance.classify_provenance_by_scope(
        dataset.history(), dataset["authorities"]
    )
