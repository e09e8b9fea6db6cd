"""Helpers for handling data skew, where one key, source or duplicate group may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wattloom.session import session_setting
from wattloom.storage.scratch import short_lived

Materializer = Callable[[DataFrame], DataFrame]

NUM_SALTS = 64
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared checkpoint directory until the context exits.

    Materialized data survives executor loss, so Spark can clean up its shuffle files immediately. Tasks already
    process small chunks, so the Arrow batch size is also reduced to save memory in both the JVM and Python.
    """
    with (
        session_setting(spark, SHUFFLE_CLEANUP_CONF, "true"),
        session_setting(spark, ARROW_BATCH_BYTES_CONF, "8m"),
        short_lived(spark, bounded=False) as materialize,
    ):
        yield materialize


def with_salt(df: DataFrame, *id_cols: str) -> DataFrame:
    """Add a `salt` column that spreads each key's rows across `NUM_SALTS` join partitions.

    To join group aggregates back to their rows, include `salt_bitmask_agg` in the aggregation, apply `explode_salts`
    and join on key and salt. A group is replicated only for the salts it contains, so small groups add no overhead.
    """
    return df.withColumn("salt", pmod(xxhash64(*id_cols), lit(NUM_SALTS)).cast("int"))


def salt_bitmask_agg() -> Column:
    """Return the `salts` aggregate, a bitmask of the salts present in the group."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each group once per `salt` set in its `salts` bitmask."""
    exploded = groups.withColumn("salt", explode(sequence(lit(0), lit(NUM_SALTS - 1))))
    return exploded.filter(bit_get("salts", "salt") == 1).drop("salts")


def running_total(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    block_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `value` per group, ordered by `block_col` and `order_cols`.

    To avoid sending a whole group to one task, each block is summed separately and offset by the total of the
    preceding blocks. The group and block columns must not be null. The input is scanned twice.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*group_cols, block_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_totals = df.groupBy(*group_cols, block_col).agg(F.sum(value).alias("total"))
    block_offsets = block_totals.select(
        *group_cols,
        block_col,
        coalesce(F.sum("total").over(preceding_window), lit(0)).alias("running_total"),
    )
    joined = df.join(block_offsets, [*group_cols, block_col])
    return joined.withColumn(
        "running_total", col("running_total") + F.sum(value).over(block_window)
    )


def row_key(*content_cols: str) -> Column:
    """Build a null-safe join key, `row_key`, from `doc_id` and a content hash that distinguishes rows sharing an id."""
    # Spark's hash functions skip nulls, so null flags are needed to distinguish which columns hold a value.
    digest = xxhash64(*content_cols, *map(isnull, content_cols))
    return struct("doc_id", digest.alias("content")).alias("row_key")


def deduplicate_by_row_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one document per `row_key`, with its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(key, struct("*").alias("row")).dropDuplicates(["row_key"])
