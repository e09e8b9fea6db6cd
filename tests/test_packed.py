"""Round-trip tests for packing rows into blocks and unpacking them. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tests.helpers import get_physical_plan
from tests.volume import generate_readings
from wattloom.operators import packed
from wattloom.operators.latest import latest_per_key


@pytest.fixture
def awkward(spark, monkeypatch):
    """Edge-case rows with nulls, NaN and nested values that span multiple buffers and batches per task."""
    monkeypatch.setattr(packed, "MIN_PACKED_BYTES", 0)
    monkeypatch.setattr(packed, "BUFFER_BYTES", 1)
    monkeypatch.setattr(packed, "BATCH_ROWS", 100)
    return spark.range(0, 25_000, 1, 2).selectExpr(
        "id",
        "elt(int(id % 4) + 1, 'é', '', NULL, 'R') AS owner",
        "nullif(id % 3001, 7) AS hour",
        "CASE id % 7 WHEN 0 THEN double('NaN') WHEN 1 THEN NULL ELSE double(id % 5) END AS value",
        "timestamp_seconds(id * 3600) AS instant",
        "if(id % 9 = 0, NULL, array(struct(string(id) AS cell))) AS cells",
    )


def assert_same_rows(actual_df, expected_df):
    assert sorted(actual_df.toJSON().collect()) == sorted(
        expected_df.toJSON().collect()
    )


def test_pack_unpack_round_trip_preserves_rows(awkward):
    for df in (awkward, awkward.filter("id < 0")):
        assert_same_rows(packed.unpack(packed.pack(df, ["owner"]), df.schema), df)


def test_packed_deduplication_matches_native_spark(awkward):
    latest_df = packed.packed_latest_per_key(
        awkward, ["owner", "hour"], ["value", "id"], [col("owner")]
    )
    assert "MapInArrow" in get_physical_plan(latest_df)
    assert_same_rows(
        latest_df, latest_per_key(awkward, ["owner", "hour"], ["value", "id"])
    )


def test_high_cardinality_composite_keys_do_not_collide(awkward):
    wide_key_df = awkward.selectExpr(
        "id", *(f"xxhash64(id DIV 2, {i}) AS k{i}" for i in range(7))
    )
    latest_df = packed.packed_latest_per_key(
        wide_key_df, wide_key_df.columns[1:], ["id"], [col("k0")]
    )
    assert_same_rows(latest_df, wide_key_df.filter("id % 2 = 1"))


def test_packed_readings_have_low_per_row_overhead(spark):
    blocks_df = packed.pack(generate_readings(spark, 100_000), ["route_key"])
    assert blocks_df.agg(F.sum(length(packed.BLOCK_COLUMN))).first()[0] < 100_000 * 12


def test_monotonic_ids_and_timestamps_compress_well(spark):
    blocks_df = packed.pack(
        generate_readings(spark, 400_000).select(
            "route_key", "period_utc", "reading_id"
        ),
        ["route_key"],
    )
    assert blocks_df.agg(F.sum(length(packed.BLOCK_COLUMN))).first()[0] < 400_000 / 4


def test_extreme_values_round_trip_exactly(spark):
    extremes_df = spark.range(0, 60, 1, 1).selectExpr(
        "int(id % 2) AS owner",
        "array(-9223372036854775808L, 9223372036854775807L, NULL, 0L, -1L)[id % 5] AS whole",
        "double(array('-0.0', 'NaN', '-Infinity', '4.9E-324', NULL, '0.1', '1.7976931348623157E308')[id % 7]) AS value",
        "array(TIMESTAMP_NTZ '0001-01-01', NULL, TIMESTAMP_NTZ '9999-12-31 23:59:59.999999')[id % 3] AS hour",
        "bigint(NULL) AS nothing",
    )
    assert_same_rows(
        packed.unpack(packed.pack(extremes_df, ["owner"]), extremes_df.schema),
        extremes_df,
    )
