"""Tests for building a release from large tables. All readings are synthetic."""

import pytest

from tests.helpers import create_df, rows
from tests.sample import at
from tests.volume import as_if_large, find_time_keyed_shuffles, written_plans
from wattloom.ingest.raw import restore
from wattloom.jobs.build import FACT, MARTS, materialize_models
from wattloom.models.lineage import TableRegistry
from wattloom.operators.lookup import MAX_LOOKUP_BYTES, estimated_bytes
from wattloom.quality.audits import unreconciled_hours
from wattloom.storage.scratch import materialize


@pytest.fixture
def fleet(sample):
    for code in "ABC":
        sample.authority(code)
    for code in "ABCD":
        sample.healthy([at(0), at(1)], code)
    return sample.land()


def test_large_authorities_join_avoids_time_keyed_shuffles_and_salting(
    spark, fleet, warehouse
):
    expected = rows(TableRegistry(fleet)[FACT])
    authorities_df = fleet["authorities"]
    padding_df = (
        spark.range(100_000)
        .selectExpr("sha2(string(id), 256)")
        .crossJoin(authorities_df.limit(1).drop("ba_code"))
    )
    with as_if_large(spark):
        tables = TableRegistry(restore(warehouse, fleet))
        warehouse["authorities"].replace(authorities_df.union(padding_df))
        assert (
            estimated_bytes(tables["authorities"].select("ba_code", "time_zone"))
            > MAX_LOOKUP_BYTES
        )
        with written_plans() as plans:
            materialize_models(warehouse, tables, [FACT], MARTS)
    assert not find_time_keyed_shuffles(plans) and not any(
        "_salt" in plan for _, plan in plans
    )
    assert len(expected) == 6 and rows(warehouse[FACT].read()) == expected


def test_hour_reconciliation_avoids_hash_shuffle(spark, fleet, warehouse):
    with as_if_large(spark):
        tables = materialize_models(
            warehouse,
            TableRegistry(restore(warehouse, fleet)),
            ["region_hourly"],
            [FACT],
        )
        fact_df = tables[FACT].filter("ba_code != 'A'")
        source_df = tables["region_hourly"].filter("ba_code != 'B'")
        with written_plans() as plans:
            result_df = materialize(
                unreconciled_hours(fact_df, source_df, tables["authorities"])
            )
    assert not any("Exchange hashpartitioning" in plan for _, plan in plans)
    issues = {"A": "missing_from_fct", "B": "not_in_source"}
    assert rows(result_df) == [
        (code, at(hour), issue) for code, issue in issues.items() for hour in (0, 1)
    ]


def test_hour_reconciliation_handles_null_and_duplicate_keys(spark):
    schema = "ba_code string, period_utc timestamp_ntz"
    fact_df = create_df(spark, schema, *[("A", None), ("A", at(0)), (None, at(0))] * 2)
    source_df = create_df(spark, schema, *[("A", None), ("B", None), (None, at(0))] * 2)
    authorities_df = create_df(spark, "ba_code string", ("A",), ("B",), ("B",), (None,))
    assert rows(unreconciled_hours(fact_df, source_df, authorities_df)) == [
        (None, at(0), "not_in_source"),
        ("A", at(0), "not_in_source"),
        ("B", None, "missing_from_fct"),
    ]
