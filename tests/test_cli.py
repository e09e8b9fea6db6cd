from pathlib import Path

import pytest

from tests.helpers import rows
from tests.sample import at, page, record
from wattloom.cli import main
from wattloom.ingest.raw import restore
from wattloom.outcome import Outcome


@pytest.fixture
def run(sample, warehouse):
    def run_command(command, *options, with_landing=False):
        landing_args = ["--landing", sample.land().root] if with_landing else []
        return main(
            [
                command,
                *options,
                "--warehouse",
                warehouse.root,
                "--run-time",
                at(24).isoformat(),
                *landing_args,
            ]
        )

    return run_command


@pytest.mark.parametrize(
    ("source", "bodies", "outcome"),
    [
        ("api", [page(record(at(1), 1))], Outcome.DONE),
        ("unknown", [page(record(at(1), 1))], Outcome.STORE_REFUSED),
        ("api", [page(total=1)], Outcome.BAD_RESPONSE),
        ("api", [], Outcome.NO_ANSWER),
    ],
)
def test_load_exit_code_matches_outcome(
    sample, warehouse, run, source, bodies, outcome
):
    sample.readings(at(0), {"D": 1}, source=source)
    sample.request(at(0), at(9), *bodies)
    restore(warehouse, sample.land())
    assert run("load", with_landing=True) == outcome


def test_named_query_writes_full_result(spark, sample, tmp_path):
    sample.demand(at(0), 1)
    output_path = str(tmp_path / "out")
    options = [
        "--data",
        sample.land().root,
        "--run-time",
        "2026-03-02T06:00+01:00",
        "--out",
        output_path,
    ]
    assert main(["query", "source_freshness", *options]) == Outcome.DONE
    assert rows(spark.read.parquet(output_path), "route_key", "age_hours") == [
        ("fuel_mix", None),
        ("region_data", 5),
    ]


def test_plan_requires_output_path_and_writes_full_worklist(
    spark, sample, warehouse, run, tmp_path, capsys
):
    for index in range(30):
        sample.authority(str(index))
    restore(warehouse, sample.land())
    with pytest.raises(SystemExit):
        run("plan")
    assert run("plan", "--out", str(tmp_path / "work")) == Outcome.DONE
    assert "60 remain" in capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path / "work"))
        .select("route_key", "respondent")
        .distinct()
        .count()
        == 60
    )


def test_preview_prints_total_row_count(sample, run, capsys):
    for _ in range(25):
        sample.bulk_file()
    assert run("catalog", with_landing=True) == Outcome.DONE
    assert "25 rows in all" in capsys.readouterr().out
