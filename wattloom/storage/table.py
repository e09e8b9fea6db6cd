"""A keyed table stored as a plain, partitioned Parquet directory.

Parquet has no row-level merge, so a merge rewrites only the affected partitions. The new data is clustered,
sorted and written to a staging directory, which is marked ready and then copied into the table by a dynamic
partition overwrite, without a shuffle. If a job fails before writing the marker, the table is unchanged;
if it fails afterwards, the next job to open the table completes the copy. Only one job may use a table at a time.
In a large table, only rows that may overlap the change are shuffled; the rest are staged unchanged.
A table that is large at the time of a full write is sharded, and later merges preserve that sharding.

The staging directory is created with the table and doubles as an ownership marker: an existing directory
without one is never written to.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from wattloom.functions.clock import day_of, is_on_dates, month_of
from wattloom.operators.deliveries import split_skewed_owners
from wattloom.operators.latest import latest_per_key
from wattloom.operators.lookup import shuffle_unless_tiny
from wattloom.operators.nearby import (
    should_prefilter,
    filter_overlap_candidates,
    split_overlap_candidates,
)
from wattloom.operators.packed import should_pack, pack, unpack
from wattloom.outcome import WarehouseStateError
from wattloom.storage.files import Folder, OwnedFolder, ProgressMarker
from wattloom.storage.shards import ShardSpec, estimate_shard_count
from wattloom.storage.sizing import (
    SPLIT_BYTES,
    bounded_writer,
    estimate_input_bytes,
    get_max_input_shards,
)

log = logging.getLogger(__name__)

# File and directory names used in the staging area.
STAGED_ROWS_DIR = "rows"
EMPTIED_PARTITIONS_FILE = "emptied.txt"
READY = "READY"
APPLIED = "APPLIED"
FULL_WRITE_FILE = "whole_write.txt"
SHARD_COUNT_FILE = "shards.txt"

# Matches partition paths whose values need no escaping.
PARTITION_PATH_PATTERN = re.compile(r"\w+=[\w-]+(/\w+=[\w-]+)*")

# Hashing a few table partitions into few shuffle partitions causes collisions and leaves cores idle.
# AQE coalesces the small shuffle partitions afterwards.
MIN_WRITE_PARTITIONS = 64
# Each merge that passes rows through unshuffled adds files. Above these thresholds, its partitions are compacted.
SPARE_FILES_PER_PARTITION = 8
TABLE_BYTES_PER_FILE = 256 << 10

# Steps within a job may open a table concurrently, but only one may commit a staged change.
_COPY_LOCKS: dict[str, Lock] = {}


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a table.

    Attributes:
        schema: column definitions as a DDL string.
        key: primary key columns, also used for clustering.
        partition_by: low-cardinality partition columns.
        time_column: date or timestamp column used to subpartition by month or day.
        owner_column: respondent column whose hash bucket forms the next partition level, so late-arriving
            data rewrites its period for only a fraction of the respondents.
        optional: columns that writers may omit, which default to null.
        is_served: whether external consumers read the directory. If so, existing data stays available until
            its replacement is written.
        shard_column: respondent column to shard by when the table is large.
    """

    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    time_column: str | None = None
    owner_column: str | None = None
    optional: Sequence[str] = ()
    is_served: bool = False
    shard_column: str | None = None


class PartitionScope(NamedTuple):
    """The partition `columns` that a DataFrame determines, and the `partitions` and `days` it covers."""

    columns: Sequence[str]
    partitions: set[str]
    days: set[date]


def collect_distinct_dates(df: DataFrame, column: str = "period_utc") -> list[date]:
    """Collect the sorted distinct dates for partition pruning. The result is small: at most one entry per day."""
    return sorted(row[0] for row in df.select(day_of(column)).distinct().collect())


def add_adjacent_days(days: Iterable[date]) -> set[date]:
    """Pad each date by one day on either side, which covers any overlap between local and UTC days."""
    return {day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)}


class Table:
    """Read, overwrite and merge operations on a single Parquet directory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        span: str = "month",
        buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.span = span
        self.buckets = buckets
        self.schema = StructType.fromDDL(layout.schema)
        self._derived = self._derived_partitions()
        self._partition_by = [
            *layout.partition_by,
            *(field.name for field in self._derived),
        ]
        # Merges sort by the key, which is fastest with a high-cardinality column first.
        self._merge_key = sorted(
            layout.key, key=lambda name: name != layout.time_column
        )
        self._copying = _COPY_LOCKS.setdefault(self.path, Lock())
        self._folder = Folder(spark, self.path)
        parent, _, name = self.path.rpartition("/")
        self._staging = Folder(spark, f"{parent}/_staging/{name}")
        self._whole_write = ProgressMarker(self._staging, FULL_WRITE_FILE)

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        self._finish_stopped_change()
        return self._folder.exists()

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self.exists() or self.read().isEmpty()

    def is_complete(self) -> bool:
        """Return whether the table has had a full write and the most recent one completed."""
        return self.exists() and self._whole_write.is_complete()

    def bucket_of(self, owner_column: str) -> Column:
        """Return the hash bucket expression for the given respondent column."""
        return pmod(xxhash64(owner_column), lit(self.buckets)).cast("int")

    def files(self) -> dict[str, list[str]]:
        """List data file names by partition. Every write produces new file names."""
        files_by_partition = defaultdict(list)
        # Join the paths in the JVM to avoid one Py4J call per file.
        paths = self.spark._jvm.scala.Predef.genericWrapArray(
            self._scan()._jdf.inputFiles()
        ).mkString("\n")
        for path in sorted(paths.splitlines()):
            *partition_dirs, name = path.split("/")[-len(self._partition_by) - 1 :]
            files_by_partition["/".join(partition_dirs)].append(name)
        return files_by_partition

    def footprint(self, df: DataFrame) -> PartitionScope:
        """Compute the partition scope of `df` in one pass. Requires the table's time and owner columns, if any."""
        df = self._with_partitions(df)
        columns = [name for name in self._partition_by if name in df.columns]
        day = day_of(self.layout.time_column) if self.layout.time_column else lit(None)
        distinct_df = df.select(*columns, day.alias("_day")).distinct()
        partition_days = distinct_df.selectExpr(
            _build_partition_path_expr(columns), "_day"
        ).collect()
        if invalid_paths := sorted(
            {
                name
                for name, _ in partition_days
                if not PARTITION_PATH_PATTERN.fullmatch(name)
            }
        ):
            raise ValueError(
                f"partition values must be dates or plain words: {invalid_paths}"
            )
        return PartitionScope(
            columns,
            {name for name, _ in partition_days},
            {day for _, day in partition_days if day},
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to `days` with partition pruning.

        A missing table reads as empty. The result is only valid until the table is modified.
        """
        if days is None:
            return self._read_where(lit(True))
        partition_starts = set(map(self._partition_start, days))
        return self._read_where(
            is_on_dates(self.span, partition_starts)
            & is_on_dates(self.layout.time_column, days)
        )

    def read_since(self, day: date) -> DataFrame:
        """Read the partitions that may contain rows on or after `day`."""
        return self._read_where(col(self.span) >= self._partition_start(day))

    def read_newest(self, lookback_days: int) -> DataFrame:
        """Read the partitions that may contain rows within `lookback_days` of the latest row."""
        partition_starts = {
            date.fromisoformat(re.search(rf"{self.span}=([\d-]+)", name)[1])
            for name in self.files()
        }
        non_empty_starts = (
            start
            for start in sorted(partition_starts, reverse=True)
            if not self.read_since(start).isEmpty()
        )
        latest_start = next(non_empty_starts, None)
        return (
            self.read_since(latest_start - timedelta(days=lookback_days))
            if latest_start
            else self._no_rows()
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, identified by the paths that `files` uses as keys."""
        return self._read_where(_build_partition_filter(self._partition_by, partitions))

    def read_around(
        self, df: DataFrame, scope: PartitionScope | None = None
    ) -> DataFrame:
        """Read existing rows that may share a respondent and day with `df`, pruning all other partitions."""
        columns, partitions, days = scope or self.footprint(df)
        owner_column = self.layout.owner_column
        time_column = self.layout.time_column
        existing_df = self._read_where(
            _build_partition_filter(columns, partitions)
            & is_on_dates(time_column, days)
        )
        return (
            filter_overlap_candidates(existing_df, df, owner_column, time_column)
            if owner_column
            else existing_df
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. `df` must be recomputable in case the write is interrupted."""
        existing_partitions = (
            set(self.files()) if self.exists() and self.layout.is_served else set()
        )
        shards = self._shards_for(df)
        self._claim()
        with self._whole_write.tracking():
            self._write(
                self._clustered(df, shards),
                "dynamic" if self.layout.is_served else "static",
                shards,
            )
            if existing_partitions:
                self._empty(existing_partitions - self.footprint(df).partitions)

    def replace_latest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Like `replace`, but keep the latest row per key, ranked by `order_by`. All rows for a key go to one task."""
        if self.layout.is_served:
            self.replace(latest_per_key(df, self._merge_key, order_by))
            return
        self._finish_stopped_change()
        shards = self._shards_for(df)
        self._claim()
        with self._whole_write.tracking():
            self._write(self._clustered_latest(df, order_by, shards), "static", shards)

    def clear(self) -> None:
        """Truncate the table."""
        if self.exists():
            self.replace(self._no_rows())

    def replace_partitions(self, df: DataFrame) -> None:
        """Like `replace`, but overwrite only the partitions present in `df`."""
        self._finish_stopped_change()
        shards = self._shards()
        self._write(self._clustered(df, shards), "dynamic", shards)

    def upsert(self, df: DataFrame, scope: PartitionScope | None = None) -> None:
        """Insert or update rows by key. Keys in `df` must be unique. Pass `scope` if it is already computed.

        All merge methods evaluate their input more than once, so materialize it first if it is expensive.
        """
        self._change(df, lambda existing_df: self._replaced(existing_df, df, df), scope)

    def upsert_latest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Merge `df` with the existing rows and keep the latest row per key, ranked by `order_by`."""
        incoming_df = self._conform(df)
        self._change(
            df,
            lambda existing_df: self._clustered_latest(
                existing_df.unionByName(incoming_df), order_by, self._shards()
            ),
        )

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching `keys_df` and insert `df`, whose keys must be a subset of `keys_df`."""
        self._change(
            keys_df,
            lambda existing_df: self._replaced(existing_df, keys_df, df),
            may_empty=True,
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows matching `keys_df` as an all-or-nothing operation."""
        self._change(
            keys_df,
            lambda existing_df: self._clustered(
                self._without(existing_df, keys_df), self._shards()
            ),
            may_empty=True,
        )

    def _derived_partitions(self) -> dict[StructField, Column]:
        """Build the derived partition columns. Their names encode the settings, so a mismatch is rejected."""
        layout, derived_columns = self.layout, {}
        if layout.time_column:
            truncate_date = month_of if self.span == "month" else day_of
            derived_columns[StructField(self.span, DateType())] = truncate_date(
                layout.time_column
            )
        if layout.owner_column:
            derived_columns[StructField(f"bucket_of_{self.buckets}", IntegerType())] = (
                self.bucket_of(layout.owner_column)
            )
        if layout.is_served and not (derived_columns or layout.partition_by):
            # Add a constant partition, since Spark only stages and swaps in output for partition overwrites.
            derived_columns[StructField("release", StringType())] = lit("current")
        return derived_columns

    def _shards(self) -> ShardSpec | None:
        """Return the shard spec shared by all of the table's files, or None if there is none."""
        column = self.layout.shard_column
        count = (
            self._staging.read_text(SHARD_COUNT_FILE)
            if column and self._staging.holds(SHARD_COUNT_FILE)
            else ""
        )
        return ShardSpec(column, int(count)) if count else None

    def _shards_for(self, df: DataFrame) -> ShardSpec | None:
        """Choose a shard spec, reusing the input's. Unsharded input is sharded only if it needs a shuffle anyway."""
        if self.layout.is_served or not self.layout.shard_column:
            return None
        count = get_max_input_shards(df) or (
            estimate_shard_count(df) if self._partition_by else 0
        )
        return ShardSpec(self.layout.shard_column, count) if count else None

    def _without(self, existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        shards = self._shards()
        return existing_df.join(
            shuffle_unless_tiny(keys_df, shards.count if shards else 0),
            self._merge_key,
            "left_anti",
        )

    def _replaced(
        self, existing_df: DataFrame, keys_df: DataFrame, df: DataFrame
    ) -> DataFrame:
        retained_df = self._without(existing_df, keys_df)
        incoming_df = self._conform(df)
        if shards := self._shards():
            return self._with_partitions(
                self._conform(retained_df).unionByName(shards.gather(incoming_df))
            )
        return self._clustered(retained_df.unionByName(incoming_df))

    def _conform(self, df: DataFrame, *extra_fields: StructField) -> DataFrame:
        schema = StructType([*self.schema, *extra_fields])
        omitted_columns = (
            set(self.layout.optional).difference(df.columns)
            if self.layout.optional
            else ()
        )
        return df.selectExpr(
            *(name for name in schema.names if name not in omitted_columns)
        ).to(schema)

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).limit(0).select().to(self.schema)

    def _partition_start(self, day: date) -> date:
        return day.replace(day=1) if self.span == "month" else day

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {field.name: value for field, value in self._derived.items()}
        )

    def _scan(self) -> DataFrame:
        if not self.exists():
            return self._with_partitions(self._no_rows())
        stored_df = self._parquet(self.path, self._partition_by)
        if self._shards():
            actual_partition_by = _infer_partition_columns(self._folder)
        else:
            actual_partition_by = list(
                stored_df._jdf.queryExecution()
                .analyzed()
                .relation()
                .partitionSchema()
                .fieldNames()
            )
        if actual_partition_by and actual_partition_by != self._partition_by:
            raise ValueError(f"{self.path} is not partitioned by {self._partition_by}")
        return stored_df

    def _parquet(self, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
        schema = StructType([*self.schema, *self._derived])
        if shards := self._shards():
            return shards.read(self.spark, path, schema, partition_by)
        return self.spark.read.schema(schema).parquet(path)

    def _read_where(self, condition: Column) -> DataFrame:
        return self._scan().filter(condition).selectExpr(*self.schema.names)

    def _claim(self) -> None:
        if self._staging.exists():
            return
        if self._folder.exists():
            raise WarehouseStateError(
                f"{self.path} was not made as a table, so it is left alone"
            )
        self._staging.create()

    def _clustered(self, df: DataFrame, shards: ShardSpec | None = None) -> DataFrame:
        """Cluster rows by shard, or otherwise by table partition, letting Spark split oversized partitions."""
        df = self._with_partitions(self._conform(df))
        if shards:
            return self._sorted(shards.gather(df), shards)
        if not (self.layout.partition_by or self.layout.time_column):
            return df
        num_partitions = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            MIN_WRITE_PARTITIONS,
        )
        if not should_pack(df):
            return self._sorted(
                df.hint("rebalance", num_partitions, *self._partition_by)
            )
        packed_df = pack(df, self._partition_by).hint(
            "rebalance", num_partitions, *self._partition_by
        )
        return self._sorted(unpack(packed_df, df.schema))

    def _clustered_latest(
        self, df: DataFrame, order_by: Sequence[str], shards: ShardSpec | None
    ) -> DataFrame:
        """Keep the latest row per key. One shuffle, by shard or salted partition, both deduplicates and clusters."""
        owner_column = self.layout.owner_column
        time_column = self.layout.time_column
        order_only_fields = [
            df.schema[name] for name in order_by if name not in self.schema.names
        ]
        if shards:
            latest_df = self._latest_by_shard(
                self._conform(df, *order_only_fields), order_by, shards
            )
            return self._sorted(self._with_partitions(self._conform(latest_df)), shards)
        if not (owner_column and time_column):
            return self._clustered(latest_per_key(df, self._merge_key, order_by))
        num_salts = estimate_input_bytes(df) // (self.buckets * SPLIT_BYTES) + 1
        salted_df = (
            self._with_partitions(self._conform(df, *order_only_fields))
            .withColumn(
                "_slice",
                pmod(xxhash64(owner_column, day_of(time_column)), lit(num_salts)),
            )
            .repartition(*self._partition_by, "_slice")
        )
        key = list(dict.fromkeys([*self._partition_by, *self.layout.key, "_slice"]))
        return self._sorted(
            latest_per_key(salted_df, key, order_by).drop(
                "_slice", *(field.name for field in order_only_fields)
            )
        )

    def _latest_by_shard(
        self, df: DataFrame, order_by: Sequence[str], shards: ShardSpec
    ) -> DataFrame:
        non_skewed_df, skewed_df = split_skewed_owners(df, shards.column)
        if skewed_df is not None:
            df = non_skewed_df.unionByName(
                latest_per_key(skewed_df, self._merge_key, order_by)
            )
        group_by = [
            name for name in self.layout.partition_by if name in self.layout.key
        ]
        return shards.gather_latest(df, self.layout.key, order_by, group_by)

    def _sorted(self, df: DataFrame, shards: ShardSpec | None = None) -> DataFrame:
        if not self._partition_by:
            return df
        key = [name for name in self.layout.key if name not in self._partition_by]
        return df.sortWithinPartitions(
            *self._partition_by, *([shards.number()] if shards else []), *key
        )

    def _write(
        self, df: DataFrame, overwrite_mode: str, shards: ShardSpec | None
    ) -> None:
        self._claim()
        # Clear the shard count while resharding, so an interrupted write is never read with the wrong shard spec.
        is_resharding = shards != self._shards()
        if is_resharding:
            self._staging.write_text(SHARD_COUNT_FILE, overwrite=True)
        if shards:
            shards.write(df, self.path, self._partition_by, overwrite_mode)
            if is_resharding:
                self._staging.write_text(
                    SHARD_COUNT_FILE, str(shards.count), overwrite=True
                )
            return
        codec = "snappy" if self.layout.is_served else None
        with bounded_writer(df) as writer:
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                self.path,
                mode="overwrite",
                partitionBy=self._partition_by,
                compression=codec,
            )

    def _empty(self, partitions: Iterable[str]) -> None:
        # Dynamic overwrite skips partitions with no incoming rows, so truncate them explicitly.
        for partition in filter(PARTITION_PATH_PATTERN.fullmatch, partitions):
            self._write_folder(
                self._no_rows().drop(*self._partition_by), f"{self.path}/{partition}"
            )

    def _write_folder(self, df: DataFrame, path: str) -> None:
        if shards := self._shards():
            shards.write(df, path)
            return
        with bounded_writer(df) as writer:
            writer.parquet(path, mode="overwrite")

    def _change(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        scope: PartitionScope | None = None,
        may_empty: bool = False,
    ) -> None:
        """Rewrite the partitions affected by `changes_df` using `merge_fn`, which must return clustered rows."""
        if not self.exists():
            self._write(merge_fn(self._no_rows()), "dynamic", self._shards())
            return
        self._claim()
        partitions = set()
        if self._partition_by:
            columns, partitions, _ = scope or self.footprint(changes_df)
            if columns != self._partition_by:
                raise ValueError(
                    f"a change to {self.path} must settle all of {self._partition_by}"
                )
            if not partitions:
                return

        staging_dir = OwnedFolder(self.spark, self._staging.path, "change")
        existing_df = self.read_partitions(partitions) if partitions else self.read()
        owner_column = self.layout.owner_column
        time_column = self.layout.time_column
        if (
            owner_column
            and time_column
            and not self._shards()
            and should_prefilter(existing_df)
            and not self._is_scattered(partitions)
        ):
            candidates_df, unaffected_df = split_overlap_candidates(
                existing_df, changes_df, owner_column, time_column
            )
            merged_df = merge_fn(candidates_df).unionByName(
                self._with_partitions(unaffected_df)
            )
        else:
            merged_df = merge_fn(existing_df)
        self._write_folder(merged_df, f"{staging_dir.path}/{STAGED_ROWS_DIR}")
        if may_empty and partitions:
            emptied_partitions = (
                partitions - self.footprint(self._staged_rows(staging_dir)).partitions
            )
            staging_dir.write_text(
                EMPTIED_PARTITIONS_FILE, "\n".join(emptied_partitions)
            )
        with self._copying:
            staging_dir.write_text(READY)
            self._apply(staging_dir)
            # Remove the marker first so a partially deleted staging directory is never treated as ready.
            staging_dir.remove(READY)
            staging_dir.remove()

    def _is_scattered(self, partitions: Collection[str]) -> bool:
        num_files = sum(
            len(names)
            for partition, names in self.files().items()
            if partition in partitions
        )
        max_extra_files = SPARE_FILES_PER_PARTITION * len(partitions)
        return (
            num_files
            > max_extra_files
            + estimate_input_bytes(self._scan()) // TABLE_BYTES_PER_FILE
        )

    def _staged_rows(self, staging_dir: Folder) -> DataFrame:
        return self._parquet(f"{staging_dir.path}/{STAGED_ROWS_DIR}")

    def _apply(self, staging_dir: Folder) -> None:
        shards = self._shards()
        self._write(
            self._sorted(self._staged_rows(staging_dir), shards), "dynamic", shards
        )
        if staging_dir.holds(EMPTIED_PARTITIONS_FILE):
            self._empty(staging_dir.read_text(EMPTIED_PARTITIONS_FILE).splitlines())

    def _finish_stopped_change(self) -> None:
        with self._copying:
            for staging_dir in self._staging.subfolders():
                if staging_dir.holds(READY) and not staging_dir.holds(APPLIED):
                    log.warning(
                        "finishing the interrupted change staged in %s",
                        staging_dir.path,
                    )
                    self._apply(staging_dir)
                    staging_dir.write_text(APPLIED)


def _infer_partition_columns(folder: Folder) -> list[str]:
    """Infer a directory's partition columns from its first partition path."""
    for subfolder in folder.subfolders():
        if match := re.search(r"/(\w+)=[^/]*$", subfolder.path):
            return [match[1], *_infer_partition_columns(subfolder)]
    return []


def _build_partition_path_expr(columns: Sequence[str]) -> str:
    return (
        "concat_ws('/', "
        + ", ".join(f"'{name}=' || string({name})" for name in columns)
        + ")"
    )


def _build_partition_filter(
    columns: Sequence[str], partitions: Collection[str]
) -> Column:
    in_list = ", ".join(f"'{name}'" for name in sorted(partitions))
    return (
        expr(f"{_build_partition_path_expr(columns)} IN ({in_list})")
        if in_list
        else lit(False)
    )
