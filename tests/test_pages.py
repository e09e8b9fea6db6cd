"""Tests for parsing API pages. The malformed response bodies and records are synthetic."""

from tests.helpers import collect_by_key, rows
from tests.sample import at, page, record
from wattloom.sources.queries import page_records, response_verdicts

VALID_RECORD = record(at(1), 5)


def test_parses_field_types_without_dropping_records(sample):
    records = [
        record(at(0), 21.5),
        record(at(0), " -3e2 "),
        record(at(1), "12,5", **{"value-units": None}),
        record(at(1), {"nested": 1}, type=None),
        record(at(1), True) | {"period": "2026-02-30T01"},
    ]
    request_id = sample.request(at(0), at(5))
    for _ in range(2):
        sample.add("api_pages", 100, request_id, page(*records).replace(", ", ",\n"))
    sample.add("api_pages", 101, 999, page(VALID_RECORD))
    columns = (
        "page_id",
        "record_no",
        "period_utc",
        "series_code",
        "value",
        "value_units",
        "is_malformed",
    )
    assert rows(sample.query(page_records), *columns) == [
        (100, 1, at(0), "D", 21.5, "megawatthours", False),
        (100, 2, at(0), "D", -300.0, "megawatthours", False),
        (100, 3, at(1), "D", None, "", False),
        (100, 4, at(1), None, None, "megawatthours", True),
        (100, 5, None, "D", None, "megawatthours", True),
    ]


def test_non_object_element_does_not_invalidate_other_records(sample):
    sample.request(
        at(0),
        at(5),
        page(7, None, record(at(1), 2.25, type="x", fueltype="SUN")),
        route="fuel_mix",
    )
    actual = rows(
        sample.query(page_records), "record_no", "series_code", "value", "is_malformed"
    )
    assert actual == [
        (1, None, None, True),
        (2, None, None, True),
        (3, "SUN", 2.25, False),
    ]


def test_response_verdict_reports_first_validation_failure(sample):
    cases = [
        (
            "ok",
            [
                page(VALID_RECORD, total=2),
                page(record(at(5), None, **{"value-units": ""}), total="2"),
            ],
        ),
        ("ok", [page()]),
        ("ok", [page(VALID_RECORD, total="many")]),
        ("ok", ['{"response": {}}']),
        ("no_answer", []),
        ("bad_payload", [page(VALID_RECORD), None]),
        ("bad_payload", [page(VALID_RECORD)[:-1]]),
        ("bad_payload", [page(VALID_RECORD)[:-30]]),
        ("bad_payload", [page(VALID_RECORD) + "<html>"]),
        ("bad_payload", [page(VALID_RECORD) + ',"x":1']),
        ("bad_payload", [page(VALID_RECORD) + ',"request":{"a":1}']),
        ("bad_payload", [page(VALID_RECORD) + ',"is_whole":true}<html>']),
        ("bad_payload", [page(VALID_RECORD) + ',{"seal":"guessed"}]}']),
        ("bad_payload", [page(VALID_RECORD) + '],"other":[{}']),
        ("bad_payload", ['{}],"items":[' + page(VALID_RECORD)]),
        ("bad_payload", [f"{page(VALID_RECORD)},{page(VALID_RECORD)}"]),
        ("bad_payload", [page(VALID_RECORD).replace('"', "'")]),
        ("bad_payload", [f"[{page(VALID_RECORD)}]"]),
        ("bad_payload", ['{"error": "refused"}']),
        ("bad_payload", ['{"response": "none"}']),
        ("bad_payload", [""]),
        ("truncated", [page(record(at(1), 5, "B"), total=2)]),
        ("malformed", [page(record(at(9), 5, "B"), record(at(1), 5, None))]),
        ("wrong_respondent", [page(VALID_RECORD, record(at(9), 5, "a"))]),
        (
            "outside_window",
            [page(record(at(6), 5, **{"value-units": "kilowatthours"}))],
        ),
        (
            "bad_units",
            [page(VALID_RECORD, record(at(0), 5, **{"value-units": "Megawatthours"}))],
        ),
    ]
    expected = {
        sample.request(at(0), at(5), *bodies): verdict for verdict, bodies in cases
    }
    assert (
        collect_by_key(sample.query(response_verdicts), "request_id", "verdict")
        == expected
    )


def test_duplicate_page_does_not_mask_truncated_response(sample):
    request_id = sample.request(at(0), at(5))
    for _ in range(2):
        sample.add("api_pages", 100, request_id, page(VALID_RECORD, total=2))
    assert rows(sample.query(response_verdicts)) == [(request_id, 1, 1, 2, "truncated")]
