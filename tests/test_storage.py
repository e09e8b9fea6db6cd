from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from tests.helpers import (
    SimulatedJobFailure,
    list_parquet_files,
    failing_writes,
    create_df,
    rows,
    without_success_markers,
)
from wattloom.outcome import WarehouseStateError
from wattloom.session import run_concurrently
from wattloom.storage.scratch import materialize, get_checkpoint_dir, short_lived
from wattloom.storage.summary import refresh_summary
from wattloom.storage.table import TableSpec, Table

LAYOUT = TableSpec(
    "name string, due date, value int", ["name", "due"], time_column="due"
)
JANUARY = date(2026, 1, 5)
FEBRUARY = date(2026, 2, 5)
MARCH = date(2026, 3, 5)
EXISTING_ROWS = [("a", JANUARY, 1), ("a", FEBRUARY, 2), ("b", FEBRUARY, 3)]


@pytest.fixture
def batch(spark):
    return lambda *records: create_df(spark, LAYOUT.schema, *records)


@pytest.fixture(params=["month", "day"])
def table(spark, tmp_path, batch, request):
    seeded_table = Table(spark, str(tmp_path / "things"), LAYOUT, request.param)
    seeded_table.replace(batch(*EXISTING_ROWS))
    return seeded_table


@pytest.fixture
def bucketed(spark, tmp_path, batch):
    seeded_table = Table(
        spark, str(tmp_path / "things"), replace(LAYOUT, owner_column="name"), buckets=4
    )
    seeded_table.replace(
        batch(
            *((name, due, 1) for name in "abcdefghijkl" for due in (JANUARY, FEBRUARY))
        )
    )
    return seeded_table


def inject_write_failure(df):
    return df.repartition(1).selectExpr(
        "name", "due", "int(raise_error('lost')) AS value"
    )


def wipe_february(table):
    """Simulate an overwrite interrupted after dropping a partition but before moving in its replacement."""
    (partition,) = Path(table.path).glob("*=2026-02-*")
    create_df(table.spark, LAYOUT.schema).write.parquet(
        str(partition), mode="overwrite"
    )


def test_upsert_is_idempotent_and_rewrites_only_touched_partitions(table, batch):
    untouched_files = {
        file for file in list_parquet_files(table.path) if "2026-01" in file.parent.name
    }
    for _ in range(2):
        table.upsert(batch(("a", FEBRUARY, None), ("c", MARCH, 4)))
        assert rows(table.read()) == [
            ("a", JANUARY, 1),
            ("a", FEBRUARY, None),
            ("b", FEBRUARY, 3),
            ("c", MARCH, 4),
        ]
    assert untouched_files and untouched_files <= list_parquet_files(table.path)
    assert table.is_complete()
    assert rows(table.read([MARCH]), "name") == ["c"]
    assert rows(table.read([])) == []


def test_late_arriving_row_rewrites_only_its_bucket(bucketed, batch):
    files_before = bucketed.files()
    bucketed.upsert(batch(("a", JANUARY, 2)))
    assert (
        len(files_before) == 8
        and sum(files != files_before[name] for name, files in bucketed.files().items())
        == 1
    )
    assert rows(bucketed.read(), "value") == [1] * 23 + [2]
    bucket_rows = rows(bucketed.read_around(batch(("a", JANUARY, None))), "name", "due")
    assert ("a", JANUARY) in bucket_rows and len(bucket_rows) < 6
    with pytest.raises(ValueError, match="not partitioned by"):
        Table(bucketed.spark, bucketed.path, bucketed.layout, buckets=5).read()


def test_summary_refresh_scans_only_changed_partitions(
    spark, tmp_path, bucketed, batch
):
    spec = TableSpec("ba_code string, utc_month date, total bigint, edition string")
    summary_table = Table(spark, str(tmp_path / "summary"), spec)
    scanned_row_counts = []

    def aggregate_by_month(df):
        by_month = df.groupBy(
            col("name").alias("ba_code"), trunc("due", "month").alias("utc_month")
        )
        return by_month.agg(F.sum("value").alias("total"))

    def refresh_and_verify():
        actual_df = refresh_summary(
            summary_table,
            bucketed,
            lambda df: scanned_row_counts.append(df.count()) or aggregate_by_month(df),
        )
        assert rows(actual_df) == rows(aggregate_by_month(bucketed.read()))

    refresh_and_verify()
    refresh_and_verify()
    bucketed.upsert(batch(("a", MARCH, 7)))
    with failing_writes("summary"), pytest.raises(SimulatedJobFailure):
        refresh_and_verify()
    refresh_and_verify()
    bucketed.delete(batch(("a", MARCH, None)))
    refresh_and_verify()
    assert scanned_row_counts == [24, 1, 25, 0]


def test_is_complete_does_not_depend_on_success_marker(spark, table, batch):
    with failing_writes("things"), pytest.raises(SimulatedJobFailure):
        table.replace(batch(*EXISTING_ROWS))
    assert not table.is_complete()
    with without_success_markers(spark):
        table.replace(batch(*EXISTING_ROWS))
    assert table.is_complete() and not (Path(table.path) / "_SUCCESS").exists()


@pytest.mark.parametrize("partition_by", [[], ["due"]])
def test_serving_table_keeps_existing_data_until_replace_succeeds(
    spark, tmp_path, batch, partition_by
):
    serving_table = Table(
        spark,
        str(tmp_path / "things"),
        TableSpec(LAYOUT.schema, LAYOUT.key, partition_by, is_served=True),
    )
    serving_table.replace(batch(*EXISTING_ROWS))
    with pytest.raises(PySparkException):
        serving_table.replace(inject_write_failure(batch(("c", FEBRUARY, 4))))
    assert (
        rows(spark.read.parquet(serving_table.path), "name", "due", "value")
        == EXISTING_ROWS
    )
    serving_table.replace(batch(("c", FEBRUARY, 4)))
    assert rows(spark.read.parquet(serving_table.path), "name", "due", "value") == [
        ("c", FEBRUARY, 4)
    ]


def test_staging_failure_leaves_table_unchanged(table, batch):
    with pytest.raises(PySparkException):
        table.upsert(inject_write_failure(batch(("a", FEBRUARY, 0))))
    assert rows(table.read()) == EXISTING_ROWS


def test_interrupted_overwrite_is_recovered_exactly_once_on_next_read(table, batch):
    with failing_writes("things", wipe_february), pytest.raises(SimulatedJobFailure):
        table.upsert(batch(("a", FEBRUARY, 20)))

    def reopen_and_read():
        return rows(Table(table.spark, table.path, LAYOUT, table.span).read(), "value")

    assert run_concurrently(table.spark, *[reopen_and_read] * 3) == [[1, 3, 20]] * 3
    table.upsert(batch(("a", FEBRUARY, 21)))
    assert reopen_and_read() == [1, 3, 21]


def test_deleting_all_rows_of_a_partition_empties_it(table, batch):
    table.delete(
        batch(("a", JANUARY, None), ("b", FEBRUARY, None), ("nobody", MARCH, None))
    )
    assert rows(table.read()) == [("a", FEBRUARY, 2)]


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "missing"), LAYOUT)
    assert missing_table.read([MARCH]).schema == missing_table.schema
    assert missing_table.is_empty() and not missing_table.is_complete()


def test_rejects_writes_to_non_table_directory(spark, tmp_path, batch):
    unrelated_file = tmp_path / "things" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    invalid_table = Table(spark, str(unrelated_file.parent), LAYOUT)
    for write in (invalid_table.replace, invalid_table.upsert, invalid_table.delete):
        with pytest.raises(WarehouseStateError):
            write(batch(*EXISTING_ROWS))
    assert unrelated_file.exists()


def test_rejects_path_traversal_in_partition_values(spark, tmp_path, batch):
    partitioned_table = Table(
        spark,
        str(tmp_path / "things"),
        TableSpec(LAYOUT.schema, LAYOUT.key, partition_by=["name"]),
    )
    partitioned_table.replace(batch(*EXISTING_ROWS))
    with pytest.raises(ValueError, match="plain words"):
        partitioned_table.delete(batch(("a/../../elsewhere", MARCH, None)))


def test_rejects_upsert_when_target_partitions_cannot_be_determined(
    spark, tmp_path, batch
):
    partitioned_table = Table(
        spark, str(tmp_path / "things"), replace(LAYOUT, partition_by=["name"])
    )
    updates_df = batch(EXISTING_ROWS[0])
    partitioned_table.replace(batch(*EXISTING_ROWS))
    with pytest.raises(ValueError, match="must settle"):
        partitioned_table.upsert(
            updates_df, partitioned_table.footprint(updates_df.drop("name"))
        )


def test_rejects_mismatched_partitioning(table):
    other_span = "day" if table.span == "month" else "month"
    for spec, span in [
        (LAYOUT, other_span),
        (replace(LAYOUT, owner_column="name"), table.span),
    ]:
        with pytest.raises(ValueError, match="not partitioned by"):
            Table(table.spark, table.path, spec, span).read()


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert urlparse(file).path.startswith(urlparse(get_checkpoint_dir(spark)).path)
    with short_lived(spark) as materialize_temp:
        (file,) = materialize_temp(spark.range(3).coalesce(1)).inputFiles()
    assert not Path(urlparse(file).path).exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
