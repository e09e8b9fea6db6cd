"""Operators for time series indexed by integer ticks, such as hours or days since the Unix epoch.

Each series is partitioned into blocks of ticks, so a long series is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    inline,
    lag,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
)

# Ratio of block length to its overlap with neighboring blocks, which bounds the fraction of replicated rows.
BLOCK_PER_MARGIN = 4
GAP_BLOCK_TICKS = 1024


def with_bounded_window(
    df: DataFrame,
    key: Sequence[str],
    tick_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most `before` ticks back and `after` ticks ahead.

    `build_columns` receives a window ordered by tick. Each window partition covers one block of a series,
    plus overlapping rows replicated from neighboring blocks; the replicated rows are dropped afterwards.
    """
    block_length = BLOCK_PER_MARGIN * (before + after)

    def get_block_id(offset: int) -> Column:
        return floor((col(tick_col) + offset) / block_length)

    window = Window.partitionBy(*key, "_block").orderBy(tick_col)
    return (
        df.withColumn(
            "_block", explode(sequence(get_block_id(-after), get_block_id(before)))
        )
        .withColumns(dict(build_columns(window)))
        .filter(col("_block") == get_block_id(0))
        .drop("_block")
    )


def trailing_median(
    df: DataFrame,
    key: Sequence[str],
    tick_col: str,
    value_col: str,
    oldest: int,
    newest: int = 0,
) -> DataFrame:
    """Add the exact `window_median` and the `window_size` over the range from `oldest` to `newest` ticks back.

    Values must be non-null and ticks must be unique per key. Each block's values are collected once and
    each row sorts its own slice, which is far cheaper than recomputing the aggregate for every frame.
    """

    def build_frame_columns(window: WindowSpec) -> dict[str, Column]:
        block_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "_values": collect_list(value_col).over(block_window),
            "_start": count(value_col)
            .over(window.rangeBetween(Window.unboundedPreceding, -oldest - 1))
            .cast("int"),
            "_end": count(value_col)
            .over(window.rangeBetween(Window.unboundedPreceding, -newest))
            .cast("int"),
        }

    window_size = col("window_size")
    lower, upper = (
        get("_sorted", shiftright(position, 1))
        for position in (window_size - 1, window_size)
    )
    return (
        with_bounded_window(df, key, tick_col, build_frame_columns, before=oldest)
        .withColumn("window_size", col("_end") - col("_start"))
        .withColumn(
            "_sorted", sort_array(F.slice("_values", col("_start") + 1, window_size))
        )
        .withColumns(
            {
                "window_median": (lower + upper) / 2,
                "window_size": window_size.cast("bigint"),
            }
        )
        .drop("_values", "_start", "_end", "_sorted")
    )


def find_gaps(df: DataFrame, key: Sequence[str], tick_col: str) -> DataFrame:
    """Return the `first_missing` and `last_missing` tick of every gap between two ticks of a series.

    Duplicate ticks are allowed. Gaps within a block are detected locally; gaps between blocks need only
    each block's first and last tick.
    """
    blocks_df = df.groupBy(*key, floor(col(tick_col) / GAP_BLOCK_TICKS)).agg(
        sort_array(collect_set(tick_col)).alias("ticks")
    )
    tick_pairs = transform(
        "ticks",
        lambda x, i: struct(get("ticks", i - 1).alias("earlier"), x.alias("later")),
    )
    intra_block_df = blocks_df.select(*key, inline(tick_pairs))
    inter_block_df = blocks_df.select(
        *key, array_min("ticks").alias("later"), array_max("ticks").alias("last")
    ).select(
        *key,
        lag("last").over(Window.partitionBy(*key).orderBy("later")).alias("earlier"),
        "later",
    )
    return (
        intra_block_df.unionByName(inter_block_df)
        .filter("later - earlier > 1")
        .selectExpr(*key, "earlier + 1 AS first_missing", "later - 1 AS last_missing")
    )
