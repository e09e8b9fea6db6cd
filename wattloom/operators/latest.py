"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_cols`. The entire row is kept, including nulls.

    Spark plans the `_rank = 1` filter as a partial `WindowGroupLimit` before the shuffle, so each task emits
    at most one row per key regardless of the number of duplicates. Unlike aggregating over a struct, this
    also lets Spark prune unused columns.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(desc, order_cols))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )
