"""Tests that each load log is shuffled once and that results are unchanged when a respondent has hot keys."""

import random
import re
from datetime import timedelta

import pytest

from tests.helpers import get_physical_plan, rows
from tests.sample import LOADED_AT, at
from tests.volume import written_plans
from wattloom.ingest.raw import restore
from wattloom.models.lineage import TableRegistry
from wattloom.operators import deliveries
from wattloom.reports import feeds
from wattloom.sandbox import build_warehouse
from wattloom.session import session_setting
from wattloom.sources.dataset import compact_hot_keys


@pytest.fixture
def data(sample):
    rng = random.Random(5)
    for respondent, n_loads in {"A": 60, "B": 3, "C": 1}.items():
        sample.authority(respondent)
        for _ in range(n_loads):
            loaded_at = LOADED_AT + timedelta(hours=rng.randrange(20) * 24)
            value = rng.choice([0.0, -0.0, 2.0, None])
            sample.readings(
                at(0),
                {"D": value, "TI": 1},
                respondent,
                loaded=loaded_at,
                copies=rng.choice([1, 2]),
            )
            sample.fuels(at(0), {"NG": value, "SUN": 1}, respondent, loaded=loaded_at)
    return sample.land()


def test_restore_shuffles_load_log_once(data, warehouse):
    with written_plans() as plans:
        restore(warehouse, data, along_with=())
    assert [
        plan.count("Exchange") for path, plan in plans if path.endswith("/raw")
    ] == [1]
    assert rows(warehouse.current(), *data.current().columns) == rows(data.current())


def test_hot_keys_are_compacted_before_grouping(data, warehouse, monkeypatch):
    monkeypatch.setattr(deliveries, "MAX_DELIVERIES_PER_DAY", 50)
    assert compact_hot_keys(data.history()).filter("respondent = 'A'").count() == 4
    assert rows(
        restore(warehouse, data, along_with=()).current(), *data.current().columns
    ) == rows(data.current())


def assert_single_shuffle_and_same_rows_at_high_volume(report_fn, dataset, monkeypatch):
    with written_plans() as plans:
        baseline_df = report_fn(dataset.history())
    combined_plans = get_physical_plan(baseline_df) + "".join(plan for _, plan in plans)
    assert len(re.findall(r"Exchange \w+\([^)]*period_utc", combined_plans)) == 1
    monkeypatch.setattr(deliveries, "MAX_DELIVERIES_PER_DAY", 50)
    assert rows(report_fn(dataset.history())) == rows(baseline_df) != []


def test_repeated_keys_report_uses_one_shuffle(data, monkeypatch):
    assert_single_shuffle_and_same_rows_at_high_volume(
        feeds.repeated_keys, data, monkeypatch
    )


def test_restatement_lags_report_uses_one_shuffle(spark, data, monkeypatch):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert_single_shuffle_and_same_rows_at_high_volume(
            feeds.restatement_lags, data, monkeypatch
        )


def test_fact_build_shuffles_each_load_log_once(data):
    with written_plans() as plans:
        fact_df = build_warehouse(data, ["hourly_fact"])["hourly_fact"].read()
    (plan,) = (plan for path, plan in plans if path.endswith("/hourly_fact"))
    assert len(re.findall(r"Exchange \w+partitioning\([^)]*period_utc", plan)) == 2
    assert rows(fact_df) == rows(TableRegistry(data)["hourly_fact"], *fact_df.columns)
