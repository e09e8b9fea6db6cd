"""Read raw API pages and bulk file downloads from a landing directory:

    pages/request_id=17/page_id=204.json
    bulk/file_id=3/balance_2026_Jan_Jun.csv
    bulk/file_id=4/part=0/balance_2026_Jan_Jun.csv

Files may be compressed, and a large bulk file may be split into numbered parts, with a header only in the first.
Zero-byte downloads are treated like any other file. If either directory is missing, the dataset's corresponding
Parquet tables are read instead.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    timestamp_seconds,
    unix_seconds,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wattloom.functions.clock import instant_to_ntz
from wattloom.session import session_setting
from wattloom.sources.dataset import INPUT_SCHEMAS, Dataset
from wattloom.storage.files import Folder
from wattloom.storage.scratch import materialize
from wattloom.storage.sizing import estimate_input_bytes
from wattloom.storage.warehouse import create_literal_df

# Captures the year and half-year from a bulk file name.
HALF_YEAR_PATTERN = r"(\d{4})_(Jan_Jun|Jul_Dec)"
FIRST_HALF = "Jan_Jun"

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}

# By default, Spark launches one listing task per request directory and one read task for every few pages.
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 2
PAGE_BYTES_PER_TASK = 64 << 20
_LISTING_LOCK = Lock()


def _extract_from_path(pattern: str, group: int = 1) -> Column:
    path = col("path")
    mismatch_error = raise_error(concat(path, lit(f" does not match {pattern}")))
    return when(path.rlike(pattern), regexp_extract(path, pattern, group)).otherwise(
        mismatch_error
    )


def _id_from_path(name: str) -> Column:
    return _extract_from_path(rf"/{name}=(\d+)").cast("bigint").alias(name)


def _with_path(df: DataFrame) -> DataFrame:
    return df.withColumn("path", col("_metadata.file_path"))


def _as_pages(whole_files: DataFrame) -> DataFrame:
    return whole_files.select(
        _id_from_path("page_id"),
        _id_from_path("request_id"),
        col("value").alias("body"),
    )


def _estimate_task_count(files: DataFrame) -> int:
    return max(
        estimate_input_bytes(files) // PAGE_BYTES_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )


def _find_empty_files(files: DataFrame, id_column: str) -> DataFrame:
    """Return the `path` of each zero-byte download. Spark lists these files but produces no rows for them."""
    spark = files.sparkSession
    # Convert the listing to a DataFrame inside the JVM, since Python would fetch the paths one at a time.
    listing = spark._jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toList()
    paths = spark._jsparkSession.createDataset(
        listing, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listed_files = (
        DataFrame(paths.toDF(), spark)
        .toDF("path")
        .select("path", _id_from_path(id_column))
    )
    non_empty_ids = (
        _with_path(files)
        .select(_id_from_path(id_column))
        .coalesce(_estimate_task_count(files))
    )
    return listed_files.join(non_empty_ids, id_column, "left_anti").select("path")


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file, even when a file is read in parallel across parts and input splits."""
    # Generated IDs are consecutive within a split. Materialize them so that both sides of the join see the same IDs.
    indexed_lines = materialize(
        lines.select(
            _id_from_path("file_id"),
            zeroifnull(
                regexp_extract("path", r"/file_id=.*/part=(\d+)", 1).try_cast("bigint")
            ).alias("part"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line_text"),
        )
    )
    split_key = ["file_id", "part", "split"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("part", "split")
    )
    offsets = (
        indexed_lines.groupBy(*split_key)
        .agg(F.max("id").alias("last_id"), count("*").alias("n_lines"))
        .select(*split_key, (cumulative_lines - col("last_id")).alias("shift"))
    )
    return indexed_lines.join(materialize(offsets), split_key).selectExpr(
        "file_id", "id + shift AS line_no", "line_text"
    )


class LandingDataset(Dataset):
    """A dataset that reads pages and bulk files from raw download directories when they exist."""

    def __getitem__(self, name: str) -> DataFrame:
        if name == "api_pages" and self._has("pages"):
            return self._pages()
        if name == "bulk_files" and self._has("bulk"):
            return self._bulk_files()
        if name == "bulk_lines" and self._has("bulk"):
            return self.bulk_lines_from(0)
        return super().__getitem__(name)

    def bulk_lines_from(self, first_file_id: int) -> DataFrame:
        if not self._has("bulk"):
            return super().bulk_lines_from(first_file_id)
        lines = _with_path(
            self.spark.read.text(f"{self.root}/bulk", **_RECURSIVE_READ_OPTIONS)
        )
        return _with_line_numbers(
            lines.filter(_id_from_path("file_id") >= first_file_id)
        )

    def empty_pages(self) -> DataFrame | None:
        if not self._has("pages"):
            return None
        return _as_pages(
            _find_empty_files(self._files("pages"), "page_id").withColumn(
                "value", lit("")
            )
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the pages or a load log as a file stream. See also `empty_pages`."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if name == "api_pages" and self._has("pages"):
            return _as_pages(
                _with_path(
                    reader.text(
                        f"{self.root}/pages", wholetext=True, **_RECURSIVE_READ_OPTIONS
                    )
                )
            )
        # A file stream treats a plain path as a directory. A glob pattern can also match a single file.
        return reader.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.root}/{name}[.]parquet"
        )

    def _has(self, subdir: str) -> bool:
        return Folder(self.spark, self.root).holds(subdir)

    def _files(
        self, subdir: str, file_format: str = "binaryFile", **options: bool
    ) -> DataFrame:
        num_tasks = LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        with _LISTING_LOCK, session_setting(
            self.spark, LISTING_PARALLELISM_CONF, str(num_tasks)
        ):
            return self.spark.read.load(
                f"{self.root}/{subdir}",
                file_format,
                **options,
                **_RECURSIVE_READ_OPTIONS,
            )

    def _pages(self) -> DataFrame:
        """Read pages into partitions of bounded size, keyed by request, so that each body is shuffled only once."""
        files = self._files("pages", "text", wholetext=True)
        num_partitions = _estimate_task_count(files)
        pages = (
            _as_pages(_with_path(files))
            .coalesce(num_partitions)
            .unionByName(self.empty_pages())
        )
        return pages.repartition(num_partitions, "request_id")

    def _bulk_files(self) -> DataFrame:
        files = self._files("bulk")
        folder = Folder(self.spark, self.root)
        empty_files = (
            (path, folder.modified_at(path))
            for (path,) in _find_empty_files(files, "file_id").collect()
        )
        parts = _with_path(files).select(
            "path", unix_seconds("modificationTime").alias("second")
        )
        parts = parts.union(
            create_literal_df(
                self.spark,
                StructType.fromDDL("path string, second bigint"),
                empty_files,
            )
        )
        return parts.groupBy(_id_from_path("file_id")).agg(
            F.min(
                url_decode(
                    replace(_extract_from_path("([^/]+)$"), lit("+"), lit("%2B"))
                )
            ).alias("file_name"),
            F.min(_extract_from_path(HALF_YEAR_PATTERN).cast("int")).alias("file_year"),
            F.min(
                when(
                    _extract_from_path(HALF_YEAR_PATTERN, 2) == FIRST_HALF, 1
                ).otherwise(2)
            ).alias("file_half"),
            instant_to_ntz(timestamp_seconds(F.max("second"))).alias("written_at"),
        )
