"""Prefilter a large table, without shuffling it, to the rows that may overlap a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from wattloom.functions.clock import day_of
from wattloom.storage.sizing import estimate_input_bytes

# The batch's days are stored as bitmaps, with each (key, day range) hashed to one of a fixed number of slots. This
# bounds the broadcast size, and hash collisions only cause false positives.
NUM_SLOTS = 1 << 20
DAYS_PER_SLOT = 64
# Below this size, shuffling a table is faster than prefiltering it.
MIN_PREFILTER_BYTES = 1 << 20


def should_prefilter(df: DataFrame) -> bool:
    """Return whether the input tables are large enough to benefit from `split_overlap_candidates`."""
    return estimate_input_bytes(df) >= MIN_PREFILTER_BYTES


def split_overlap_candidates(
    df: DataFrame, batch_df: DataFrame, key_col: str, time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match the batch on key and day, and rows that definitely do not."""
    epoch_day = unix_date(day_of(time_col))
    slot = pmod(xxhash64(key_col, floor(epoch_day / DAYS_PER_SLOT)), lit(NUM_SLOTS))
    day_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(epoch_day, lit(DAYS_PER_SLOT))
    )
    bitmaps_df = batch_df.groupBy(slot.alias("_slot")).agg(
        bit_or(day_mask).alias("_days")
    )
    joined_df = df.withColumn("_slot", slot).join(
        broadcast(bitmaps_df), "_slot", "left"
    )
    has_no_overlap = coalesce("_days", lit(0)).bitwiseAND(day_mask).eqNullSafe(0)
    return joined_df.filter(~has_no_overlap).select(df.columns), joined_df.filter(
        has_no_overlap
    ).select(df.columns)


def filter_overlap_candidates(
    df: DataFrame, batch_df: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Return all rows that match the batch on key and day. The result may include false positives."""
    if key_col not in batch_df.columns or not should_prefilter(df):
        return df
    return split_overlap_candidates(df, batch_df, key_col, time_col)[0]
