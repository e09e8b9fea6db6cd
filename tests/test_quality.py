import json

import pytest

from tests.helpers import collect_by_key, create_df, rows
from tests.sample import at, hour_range
from wattloom.quality import audits, checks, suites
from wattloom.quality.checks import (
    ADVISORY,
    AcceptedValues,
    InRange,
    ForeignKey,
    NonNegative,
    NotNull,
    Freshness,
    Severity,
    Unique,
)
from wattloom.quality.queries import (
    coverage_gaps,
    future_periods,
    orphan_codes,
    source_freshness,
)


def test_each_check_type_counts_and_stores_failures(spark, warehouse):
    records = [
        (1, "a", 0.0, at(0)),
        (1, "A", -1.0, at(1)),
        (1, None, None, at(2)),
        (2, "b", 10.0, None),
    ]
    tables = {
        "things": create_df(
            spark, "id int, kind string, size double, seen timestamp_ntz", *records
        ),
        "kinds": create_df(spark, "name string", ("a",), ("a",), ("b",), (None,)),
    }
    suite = {
        "things": [
            Unique("id"),
            Unique(["id", "kind"]),
            NotNull(
                ["kind", "size", "seen"],
                name="filled",
                severity=Severity(warn_above=1, error_above=2),
            ),
            NonNegative("size", severity=ADVISORY),
            NonNegative("size", name="scoped", where="kind != 'A'"),
            InRange("size", 0, 10),
            AcceptedValues("kind", ("a", "b")),
            ForeignKey("kind", "kinds", "name"),
            Freshness("seen", at(2)),
            Freshness("seen", at(0), name="none_in_scope", where="id > 2"),
        ]
    }
    results = checks.run_suite(warehouse, "trial", suite, tables)
    assert {result.test_name: result[2:] for result in results} == {
        "id_unique": (1, "error"),
        "id_kind_unique": (0, "pass"),
        "filled": (2, "warn"),
        "size_non_negative": (1, "warn"),
        "scoped": (0, "pass"),
        "size_range": (1, "error"),
        "kind_accepted": (1, "error"),
        "kind_listed": (1, "error"),
        "seen_recency": (0, "pass"),
        "none_in_scope": (1, "error"),
    }
    assert rows(checks.results_table(warehouse, "trial").read()) == sorted(results)
    (row_json,) = rows(
        checks.failures_table(warehouse, "trial")
        .read()
        .filter("test_name = 'kind_listed'"),
        "failing_row",
    )
    assert json.loads(row_json) == {
        "id": 1,
        "kind": "A",
        "size": -1.0,
        "seen": "2026-03-02T01:00:00.000",
    }


def test_rejects_duplicate_check_names_within_table():
    with pytest.raises(ValueError, match="same name"):
        checks.find_failing_rows(
            {"things": [NotNull("id"), NotNull("id", where="id > 0")]}, {}
        )


@pytest.mark.parametrize(
    ("n_authorities", "n_gaps", "status"),
    [
        (5, 0, "pass"),
        (5, 3, "warn"),
        (5, 4, "error"),
        (30, 10, "warn"),
        (30, 11, "error"),
    ],
)
def test_coverage_check_errors_only_when_gap_count_exceeds_threshold(
    n_authorities, n_gaps, status
):
    checks_by_label = {
        check.label: check
        for check in suites.gate_suite(at(0), n_authorities)["hourly_fact"]
    }
    assert checks_by_label["coverage_gaps"].severity.grade(n_gaps) == status


def test_reports_first_coverage_issue_per_authority(sample):
    for code in ("covered", "absent", "stale", "thin", "unbalanced", "unmapped"):
        sample.authority(code)
    sample.healthy([at(-121)], "stale")
    sample.healthy(hour_range(at(-73), 20), "thin")
    for code in ("covered", "unbalanced", "unmapped"):
        sample.healthy(hour_range(at(-72), 20), code)
    sample.readings(at(-72), {"TI": None}, "unbalanced")
    sample.fuels(at(-72), {"peat": 1}, "unmapped")
    assert collect_by_key(
        sample.query(coverage_gaps, run_time=at(0)), "ba_code", "issue"
    ) == {
        "absent": "ba_entirely_absent",
        "stale": "metrics_stale",
        "thin": "fuel_quantity_low",
        "unbalanced": "net_load_unusable",
        "unmapped": "fuel_mix_unusable",
    }


@pytest.mark.parametrize(
    ("age", "status"),
    [(-5, "pass"), (36, "pass"), (37, "warn"), (96, "warn"), (97, "error")],
)
def test_source_freshness_uses_latest_period(sample, age, status):
    sample.readings(at(-age), {"D": None})
    actual = collect_by_key(
        sample.query(source_freshness, run_time=at(0)),
        "route_key",
        "age_hours",
        "status",
    )
    assert actual == {"region_data": (age, status), "fuel_mix": (None, "error")}


def test_future_periods_allows_two_hour_tolerance(sample):
    sample.healthy([at(2), at(3)], "stranger", copies=2)
    actual = rows(
        sample.query(future_periods, run_time=at(0)),
        "route_key",
        "hours_ahead",
        "is_listed",
    )
    assert actual == [("fuel_mix", 3, False), ("region_data", 3, False)]


def test_orphan_codes_uses_exact_match_within_code_kind(sample):
    sample.authority()
    sample.readings(at(0), {"D": 1, "SUN": None}, copies=2)
    sample.fuels(at(0), {"NG": 1, "NG ": 1, "D": 1}, "a")
    assert rows(sample.query(orphan_codes), "code_kind", "code", "n_rows") == [
        ("authority", "a", 3),
        ("fuel", "D", 1),
        ("fuel", "NG ", 1),
        ("metric", "SUN", 1),
    ]


def test_reconciliation_reports_unmatched_hours_on_both_sides(spark):
    schema = "ba_code string, period_utc timestamp_ntz"
    fact_df = create_df(spark, schema, ("A", at(0)), ("A", at(1)), ("delisted", at(0)))
    source_df = create_df(
        spark,
        schema,
        ("A", at(0)),
        ("A", at(2)),
        ("A", at(2)),
        ("delisted", at(0)),
        ("stranger", at(0)),
    )
    assert rows(
        audits.unreconciled_hours(
            fact_df, source_df, create_df(spark, "ba_code string", ("A",))
        )
    ) == [
        ("A", at(1), "not_in_source"),
        ("A", at(2), "missing_from_fct"),
        ("delisted", at(0), "not_in_source"),
    ]


def test_detects_net_load_without_valid_grid_identity(spark):
    schema = "ba_code string, net_load_mwh double, is_net_load_valid boolean, is_grid_identity_valid boolean"
    records = [("fine", 1.0, True, True), ("withheld", None, False, False)]
    records += [("value", 1.0, False, False), ("flag", None, True, False)]
    fact_df = create_df(spark, schema, *records).selectExpr("*", "NULL AS period_utc")
    assert rows(audits.unbalanced_net_loads(fact_df), "ba_code") == ["flag", "value"]
