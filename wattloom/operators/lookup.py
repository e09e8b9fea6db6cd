"""Skew-aware joins of a large table to a lookup table, where one join key value may cover a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from wattloom.storage.sizing import get_max_input_shards

MAX_LOOKUP_BYTES = 1 << 20
NUM_SALTS = 32
# Names of the shard key column in raw tables and models.
SHARD_COLUMNS = frozenset({"respondent", "ba_code"})
# A reading takes about 4 bytes on disk but over 100 when broadcast. Spark may broadcast readings up to the first
# limit. Up to the second, all tasks can build hash tables for their partitions concurrently.
MAX_BROADCAST_READINGS_BYTES = 128 << 10
MAX_HASH_JOIN_BYTES = 16 << 20
MAX_HASH_JOIN_BYTES_PER_SHARD = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a much larger value after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_tiny(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within `MAX_LOOKUP_BYTES`; otherwise let Spark plan the join.

    Shuffling on a low-cardinality key would leave most tasks idle, so such a table should be broadcast even
    when automatic broadcast joins are disabled in the session.
    """
    return (
        broadcast(lookup_df)
        if estimated_bytes(lookup_df) <= MAX_LOOKUP_BYTES
        else lookup_df
    )


def shuffle_unless_tiny(df: DataFrame, n_shards: int = 0) -> DataFrame:
    """Add a shuffle join hint to avoid broadcasting data whose size is underestimated due to compression.

    If the other side has `n_shards` shards, each task hashes only one shard's rows, which can allow a larger hash join.
    """
    size_bytes = estimated_bytes(df)
    if size_bytes <= MAX_BROADCAST_READINGS_BYTES:
        return df
    can_hash_join = size_bytes <= max(
        MAX_HASH_JOIN_BYTES, n_shards * MAX_HASH_JOIN_BYTES_PER_SHARD
    )
    return df.hint("shuffle_hash" if can_hash_join else "merge")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("period_utc",),
) -> DataFrame:
    """Join `df` to a lookup table without shuffling all rows of a hot key into one task.

    The lookup is broadcast if it is within `MAX_LOOKUP_BYTES` or the session's broadcast threshold. A larger one
    uses a shuffle hash join if `df` is sharded and `key` includes the shard key, since shards are already balanced.
    Otherwise the join is salted: the lookup is replicated `NUM_SALTS` times and `df` is salted by hashing `spread_by`.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimated_bytes(lookup_df) <= max(MAX_LOOKUP_BYTES, threshold):
        return df.join(broadcast(lookup_df), list(key), how)
    if SHARD_COLUMNS.intersection(key) and get_max_input_shards(df):
        return df.join(lookup_df.hint("shuffle_hash"), list(key), how)
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(NUM_SALTS)))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted_df.join(salted_lookup_df, [*key, "_salt"], how).drop("_salt")
