"""Tests for the physical plan properties required for performance at scale."""

import re

from tests.helpers import create_df, get_physical_plan, rows
from tests.sample import at
from wattloom.ingest.raw import restore
from wattloom.jobs.build import FACT
from wattloom.models.lineage import TableRegistry
from wattloom.operators.lookup import broadcast_if_tiny, join_lookup
from wattloom.session import session_setting

NO_AUTOMATIC_BROADCAST = ("spark.sql.autoBroadcastJoinThreshold", "-1")


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))


def test_deduplicates_before_shuffle_and_prunes_unused_columns(sample):
    plan = get_physical_plan(TableRegistry(sample.land())["fuel_flags"])
    pre_shuffle_plan = plan.split("Exchange")[1]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert "value_units" not in plan and "load_source" not in plan


def test_fact_shuffles_each_raw_table_once_and_reuses_partitioning_for_join(
    spark, sample, warehouse
):
    sample.authority()
    for hour in range(5000):
        sample.fuels(at(hour / 10), {"NG": hour / 7, "SUN": hour / 3})
    sample.demand(at(0), 1)
    fact_df = TableRegistry(restore(warehouse, sample.land()))["hourly_fact"]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20k"):
        assert "SortMergeJoin" in get_physical_plan(fact_df)
        assert get_shuffle_keys(fact_df) == ["ba_code, period_utc"] * 2


def test_filtering_by_route_and_day_prunes_partitions(sample, warehouse):
    sample.healthy([at(0)])
    plan = get_physical_plan(
        restore(warehouse, sample.land()).current("fuel_mix", days=[at(0).date()])
    )
    (partition_filters,) = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert (
        "month = 2026-03-01" in partition_filters
        and "route_key = fuel_mix" in partition_filters
    )


def test_readings_are_not_shuffled_by_low_cardinality_fuel_code(spark, sample):
    with session_setting(spark, *NO_AUTOMATIC_BROADCAST):
        tables = TableRegistry(sample.land())
        assert not {"fuel_code", "series_code"} & {
            *get_shuffle_keys(tables["reported_groups"]),
            *get_shuffle_keys(tables["fuel_hourly"]),
        }


def test_large_lookup_is_not_broadcast(spark):
    keys_df = create_df(spark, "id bigint", (1,))
    with session_setting(spark, *NO_AUTOMATIC_BROADCAST):
        assert "Broadcast" in get_physical_plan(
            keys_df.join(broadcast_if_tiny(spark.range(10)), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            keys_df.join(broadcast_if_tiny(spark.range(10**9)), "id")
        )


def test_large_lookup_join_salts_keys_without_changing_result(spark):
    skewed_df = spark.range(500).selectExpr(
        "least(id, 1) - 1 AS key", "id AS period_utc"
    )
    with session_setting(spark, *NO_AUTOMATIC_BROADCAST):
        joined_df = join_lookup(
            skewed_df,
            spark.range(200_000).selectExpr("id AS key", "id + 7 AS found"),
            ["key"],
            "left",
        )
        assert get_shuffle_keys(joined_df) == ["key, _salt"] * 2
        assert rows(joined_df, "found") == [None] + [7] * 499


def get_scanned_months(df, table):
    """Return the months referenced by the partition filters of each scan of the given table."""
    scan_filters = re.findall(
        rf"/{table}\], PartitionFilters: \[(.*?)\], Pushed", get_physical_plan(df)
    )
    return [
        sorted(set(re.findall(r"\d{4}-\d\d", partition_filters)))
        for partition_filters in scan_filters
    ]
