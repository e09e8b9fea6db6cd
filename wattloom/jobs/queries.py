"""Named queries that run a build or a publication and return its results.

Each takes a Spark session and a dataset directory, and uses its own scratch directories.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom.functions.clock import is_on_dates
from wattloom.ingest.raw import RESTORABLE_TABLES
from wattloom.jobs.build import (
    FACT,
    MARTS,
    run_full_build,
    refresh_fact,
    materialize_models,
)
from wattloom.jobs.development import rehearse
from wattloom.models.lineage import TableRegistry
from wattloom.operators.lookup import shuffle_unless_tiny
from wattloom.sandbox import (
    build_warehouse,
    create_empty_serving,
    create_empty_warehouse,
    restore_warehouse,
)
from wattloom.session import run_concurrently
from wattloom.sources.dataset import Dataset
from wattloom.storage.scratch import materialize
from wattloom.storage.warehouse import DIMENSION_TABLES, create_literal_df
from wattloom.timetable import LATEST_LOAD_START, REPLAY_SINCE, RUN_TIME
from wattloom.vocabulary import DAY_KEY, HOUR_KEY


def hourly_fact_incremental(
    spark: SparkSession, data_dir: str, built_at: datetime = LATEST_LOAD_START
) -> DataFrame:
    """Incrementally refresh a fact table last built at `built_at` and return all rows, flagging the rebuilt ones."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_warehouse(dataset.before(built_at), [FACT])
    rebuilt_df = refresh_fact(warehouse, TableRegistry(dataset)).selectExpr(
        *HOUR_KEY, "true AS is_rebuilt"
    )
    return (
        warehouse[FACT]
        .read()
        .join(shuffle_unless_tiny(rebuilt_df), HOUR_KEY, "left")
        .fillna(False, "is_rebuilt")
    )
