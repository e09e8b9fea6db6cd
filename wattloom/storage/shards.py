"""Shard large tables by respondent so that models and tests read co-located rows without a shuffle.

A shard is a Spark bucket: the files are plain Parquet, with the bucket ID encoded in each file name. Spark only
supports bucketing for catalog tables, so a directory is temporarily registered as an external table while it is
opened or written. A respondent's current row count is bounded by the time range covered, which limits shard skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from wattloom.operators.packed import should_pack, pack, unpack, unpack_latest
from wattloom.session import session_setting
from wattloom.storage.sizing import (
    MAX_PARTITIONS,
    PARQUET_OPTIONS,
    bounded_writer,
    estimate_input_bytes,
    get_max_input_shards,
)

# Below this size, shuffling is cheaper than writing the extra files.
MIN_SHARDED_BYTES = 16 << 20
INPUT_BYTES_PER_SHARD = 12 << 20

_ENTER_LOCK = Lock()


def estimate_shard_count(df: DataFrame) -> int:
    """Estimate the shard count from the input size. Return 0 if the input is too small to shard."""
    input_bytes = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if input_bytes < MIN_SHARDED_BYTES:
        return 0
    return min(
        ceil(input_bytes / INPUT_BYTES_PER_SHARD / cores) * cores, MAX_PARTITIONS
    )


@dataclass(frozen=True)
class ShardSpec:
    """Hash partitioning on `column` into `count` shards."""

    column: str
    count: int

    def number(self) -> Column:
        """Return an expression for each row's shard ID."""
        return pmod(F.hash(self.column), lit(self.count))

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per shard. Spark skips the shuffle if the partitioning already matches."""
        if get_max_input_shards(df) == self.count or not should_pack(df):
            return df.repartition(self.count, self.column)
        tagged_df = df.withColumn("_shard", self.number())
        return unpack(
            pack(tagged_df, ["_shard"]).repartitionById(self.count, "_shard"),
            tagged_df.schema,
        ).drop("_shard")

    def gather_latest(
        self,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        group_by: Sequence[str] = (),
    ) -> DataFrame:
        """Repartition by shard and keep the latest row per key, ranked by `order_by`.

        `group_by` is a subset of the key columns. Each task holds only one such group at a time.
        """
        tagged_df = df.withColumn("_shard", self.number())
        packed_df = pack(tagged_df, ["_shard", *group_by]).repartitionById(
            self.count, "_shard"
        )
        return unpack_latest(packed_df, tagged_df.schema, key, order_by).drop("_shard")

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read a directory that was written with this shard spec."""
        with self._entered(spark, path, schema, partition_by, {}) as table_name:
            return spark.table(table_name).select(schema.names)

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        mode: str = "static",
    ) -> None:
        """Overwrite a directory, or in "dynamic" mode only the partitions present in `df`."""
        spark = df.sparkSession
        options = PARQUET_OPTIONS | {"partitionOverwriteMode": mode}
        data_columns = [column for column in df.columns if column not in partition_by]
        with (
            self._entered(spark, path, df.schema, partition_by, options) as table_name,
            bounded_writer(df.select(*data_columns, *partition_by)) as writer,
        ):
            writer.insertInto(table_name, overwrite=True)

    @contextmanager
    def _entered(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        options: dict[str, str],
    ) -> Iterator[str]:
        table_name = f"wattloom_{uuid4().hex}"
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        options_sql = ", ".join(
            f"'{key}' {_quote_sql_string(value)}"
            for key, value in (options | {"path": path}).items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        # Discover partitions from the directory layout instead of tracking them in the catalog.
        with (
            _ENTER_LOCK,
            session_setting(
                spark, "spark.sql.hive.manageFilesourcePartitions", "false"
            ),
        ):
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet OPTIONS ({options_sql}) {partition_clause} "
                f"CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS"
            )
        try:
            yield table_name
        finally:
            # Dropping an external table leaves its data files in place.
            spark.sql(f"DROP TABLE {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
