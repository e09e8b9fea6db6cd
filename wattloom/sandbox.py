"""Helpers that set up the initial state for named queries from a dataset directory.

Queries that write data use their own scratch directories, which last until the Spark application exits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from wattloom.ingest.raw import restore
from wattloom.jobs.build import materialize_models
from wattloom.jobs.publish import Serving
from wattloom.models.lineage import TableRegistry
from wattloom.sources.dataset import Dataset
from wattloom.storage.scratch import scratch_path
from wattloom.storage.shards import estimate_shard_count
from wattloom.storage.warehouse import DIMENSION_TABLES, Warehouse


def load_models(spark: SparkSession, data_dir: str) -> TableRegistry:
    """Return a registry of all models, computed directly from the load logs."""
    return TableRegistry(Dataset(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_empty_serving(spark: SparkSession) -> Serving:
    """Create an empty serving layer in a scratch directory."""
    return Serving(spark, scratch_path(spark, "serving"))


def restore_warehouse(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> tuple[Warehouse, Dataset]:
    """Restore the current readings and `extra_tables` into a new warehouse and return it with the dataset."""
    dataset = Dataset(spark, data_dir)
    return restore(create_empty_warehouse(spark), dataset, extra_tables), dataset


def build_warehouse(dataset: Dataset, *layers: Sequence[str]) -> Warehouse:
    """Build a warehouse containing only the given model layers from the load logs.

    Large logs are first deduplicated into sharded raw tables, so that no model needs a shuffle.
    """
    warehouse = create_empty_warehouse(dataset.spark)
    source = (
        restore(create_empty_warehouse(dataset.spark), dataset, DIMENSION_TABLES)
        if estimate_shard_count(dataset.history())
        else dataset.by_hour()
    )
    materialize_models(warehouse, TableRegistry(source), *layers)
    return warehouse
