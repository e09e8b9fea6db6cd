"""Shared ingestion steps: upserting readings, advancing watermarks, and restoring both from the load logs."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from wattloom.functions.logic import first_matching_label
from wattloom.operators.lookup import shuffle_unless_tiny
from wattloom.outcome import WarehouseStateError
from wattloom.session import run_concurrently
from wattloom.sources.dataset import DELIVERY_ORDER, Dataset, compact_hot_keys
from wattloom.storage.files import Folder, ProgressMarker
from wattloom.storage.scratch import materialize
from wattloom.storage.shards import estimate_shard_count
from wattloom.storage.table import Table
from wattloom.storage.warehouse import DIMENSION_TABLES, Warehouse
from wattloom.vocabulary import ROUTE_RESPONDENT_KEY, READING_KEY

RESTORABLE_TABLES = ("watermarks", *DIMENSION_TABLES)
UNCHANGED = "unchanged"


def restore(
    warehouse: Warehouse,
    dataset: Dataset,
    along_with: Collection[str] = RESTORABLE_TABLES,
) -> Warehouse:
    """Populate a new warehouse with a dataset's latest readings, watermarks and dimensions.

    Raises `WarehouseStateError` if the warehouse already contains readings, since loads may have added data
    that is missing from the logs. Only an interrupted restore can be rerun.
    """
    progress = ProgressMarker(Folder(warehouse.spark, warehouse.root), "_restore.txt")
    if not (progress.is_unfinished() or warehouse["raw"].is_empty()):
        raise WarehouseStateError(f"{warehouse.root} already holds readings")
    tasks = [
        partial(warehouse[name].replace, dataset[name])
        for name in DIMENSION_TABLES
        if name in along_with
    ]
    history_df = dataset.history()
    # A sharded table compacts hot keys itself.
    tasks.append(
        partial(
            warehouse["raw"].replace_latest,
            (
                history_df
                if estimate_shard_count(history_df)
                else compact_hot_keys(history_df)
            ),
            DELIVERY_ORDER,
        )
    )
    with progress.tracking():
        run_concurrently(warehouse.spark, *tasks)
        if "watermarks" in along_with:
            warehouse["watermarks"].replace(dataset["ingest_watermarks"])
    return warehouse


def with_existing_values(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add `old_value` and `old_source` from the existing row with the same key; `old_source` is null for new keys."""
    old_values_df = existing_df.selectExpr(
        *READING_KEY, "value AS old_value", "load_source AS old_source"
    )
    return df.join(shuffle_unless_tiny(old_values_df), READING_KEY, "left")


def filter_new_or_changed(raw_table: Table, batch_df: DataFrame) -> DataFrame:
    """Return the readings that have no identical row in the raw tables."""
    batch_df = batch_df.select(raw_table.schema.names)
    return batch_df.subtract(shuffle_unless_tiny(raw_table.read_around(batch_df)))


def upsert_readings(raw_table: Table, batch_df: DataFrame) -> DataFrame:
    """Upsert readings with unique keys and return them with their previous values and merge `action`."""
    action = first_matching_label(
        {
            "inserted": col("old_source").isNull(),
            UNCHANGED: col("value").eqNullSafe(col("old_value")),
        },
        "changed",
    )
    footprint = raw_table.footprint(batch_df)
    changes_df = materialize(
        with_existing_values(
            batch_df, raw_table.read_around(batch_df, footprint)
        ).withColumn("action", action)
    )
    raw_table.upsert(changes_df, footprint)
    return changes_df


def advance_watermarks(watermarks_table: Table, loaded_df: DataFrame) -> None:
    """Advance each route/respondent pair's watermark to its latest loaded hour. Watermarks never decrease.

    Call this only after the readings are written: a watermark guarantees that the hours it covers are stored.
    """
    latest_df = loaded_df.groupBy(*ROUTE_RESPONDENT_KEY).agg(
        F.max("period_utc").alias("newest"), F.max("ingested_at").alias("loaded_at")
    )
    watermarks_table.upsert(
        latest_df.join(
            watermarks_table.read(), ROUTE_RESPONDENT_KEY, "left"
        ).withColumns(
            {
                "max_period": greatest("newest", "max_period"),
                "updated_at": greatest("loaded_at", "updated_at"),
            }
        )
    )


def compare_watermarks(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each route/respondent pair's watermark before and after a load."""
    return after_df.join(
        before_df.selectExpr(*ROUTE_RESPONDENT_KEY, "max_period AS old_max_period"),
        ROUTE_RESPONDENT_KEY,
        "left",
    ).selectExpr(
        *ROUTE_RESPONDENT_KEY,
        "old_max_period",
        "max_period",
        "max_period IS DISTINCT FROM old_max_period AS has_moved",
    )
