"""Limit task sizes for jobs that write tables.

Spark sizes tasks by compressed bytes, but readings expand about 40x when decoded. With the default settings,
a task would sort tens of millions of rows and spill to disk before and after every shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SPLIT_BYTES = 8 << 20
INPUT_BYTES_PER_PARTITION = 3 << 20
MAX_PARTITIONS = 4096

INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
BYTE_CONF_LIMITS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
# Keep each input shard in one task, even when the join keys include columns besides the respondent.
COLOCATION_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}
# Parquet files can only be split at row group boundaries.
PARQUET_OPTIONS = {"parquet.block.size": str(SPLIT_BYTES), "compression": "zstd"}

# Concurrent writes share a session. The last one to finish restores the original settings.
_LOCK = Lock()
_ACTIVE_COUNTS: Counter[SparkSession] = Counter()
_ORIGINAL_SETTINGS: dict[SparkSession, dict[str, str | None]] = {}


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source tables, ignoring those of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (leaf.stats().sizeInBytes() for leaf in _iter_plan_leaves(rows))
    return sum(size for size in sizes if size < default_size)


def get_max_input_shards(rows: DataFrame) -> int:
    """Return the largest shard count among the DataFrame's source tables, or 0 if none is sharded."""
    relations = (
        leaf for leaf in _iter_plan_leaves(rows) if leaf.nodeName() == "LogicalRelation"
    )
    bucket_specs = (
        table.get().bucketSpec()
        for leaf in relations
        if (table := leaf.catalogTable()).isDefined()
    )
    return max(
        (spec.get().numBuckets() for spec in bucket_specs if spec.isDefined()),
        default=0,
    )


def _iter_plan_leaves(rows: DataFrame) -> Iterator:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return map(leaves.apply, range(leaves.size()))


@contextmanager
def bounded_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer with capped task sizes, so the task count scales with the input. Stricter settings are kept."""
    spark = rows.sparkSession
    num_partitions = min(
        estimate_input_bytes(rows) // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS
    )
    colocation_conf = COLOCATION_CONF if get_max_input_shards(rows) else {}
    with _LOCK:
        original_settings = _ORIGINAL_SETTINGS.setdefault(spark, {})
        for name, value in (
            _get_sizing_overrides(spark, num_partitions) | colocation_conf
        ).items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)
        _ACTIVE_COUNTS[spark] += 1
    try:
        yield rows.write.options(**PARQUET_OPTIONS)
    finally:
        with _LOCK:
            _ACTIVE_COUNTS[spark] -= 1
            if not _ACTIVE_COUNTS[spark]:
                del _ACTIVE_COUNTS[spark]
                _restore_settings(spark, _ORIGINAL_SETTINGS.pop(spark))


def _get_sizing_overrides(spark: SparkSession, num_partitions: int) -> dict[str, int]:
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        name: limit
        for name, limit in BYTE_CONF_LIMITS.items()
        if parse_bytes(spark.conf.get(name)) > limit
    }
    if num_partitions > int(
        spark.conf.get(INITIAL_PARTITION_NUM_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[INITIAL_PARTITION_NUM_KEY] = num_partitions
    return overrides


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
