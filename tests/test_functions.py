from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, transform, unix_seconds

from tests.helpers import collect_by_key, create_df, rows
from wattloom.functions import clock, text
from wattloom.functions.logic import differs_beyond_tolerance
from wattloom.settings import Settings


def apply_parser(spark, parser, texts):
    input_df = create_df(spark, "text string", *((value,) for value in texts))
    return collect_by_key(
        input_df.withColumn("read", parser(col("text"))), "text", "read"
    )


def test_decimal_number_parses_only_valid_decimals(spark):
    valid_cases = {
        "12": 12.0,
        " -3.5 ": -3.5,
        "+1e3": 1000.0,
        ".5": 0.5,
        "7.": 7.0,
        "2E-1": 0.2,
    }
    invalid_cases = dict.fromkeys(
        [
            "",
            " ",
            "NaN",
            "Infinity",
            "12,5",
            "1_0",
            "1d",
            "0x10",
            "1e",
            "5\n",
            "n/a",
            None,
        ]
    )
    assert (
        apply_parser(spark, text.decimal_number, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_api_hour_requires_exact_format_and_valid_timestamp(spark):
    dst_gap_case = {"2026-03-08T02": datetime(2026, 3, 8, 2)}
    invalid_cases = dict.fromkeys(
        [
            "2026-02-30T01",
            "2026-03-08T24",
            "2026-03-08T02:00",
            "2026-03-08",
            "2026-3-8T2",
            None,
        ]
    )
    expected = dst_gap_case | invalid_cases
    assert apply_parser(spark, text.api_hour, expected) == expected


def test_bulk_hour_parses_twelve_hour_format(spark):
    expected = {
        "03/08/2026 12:00:00 AM": datetime(2026, 3, 8, 0),
        "03/08/2026 12:00:00 PM": datetime(2026, 3, 8, 12),
        "3/8/2026 2:45:7 AM": datetime(2026, 3, 8, 2),
        "12/31/2025 11:00:00 PM": datetime(2025, 12, 31, 23),
        **dict.fromkeys(
            ["13/01/2026 1:00:00 AM", "02/30/2026 1:00:00 AM", "03/08/2026 0:00:00 AM"]
        ),
        **dict.fromkeys(["03/08/2026 13:00:00 PM", "03/08/2026 14:00", ""]),
    }
    assert apply_parser(spark, text.bulk_hour, expected) == expected


def test_csv_parsing_preserves_empty_and_quoted_fields(spark):
    expected = {
        "a,b": ["a", "b"],
        ",,x,": ["", "", "x", ""],
        '"1,204","say ""hi""",""': ["1,204", 'say "hi"', ""],
        'a"b, "c"': ['a"b', ' "c"'],
        '"never closed,x': ["never closed,x"],
        "": [""],
    }
    assert (
        apply_parser(
            spark,
            lambda line: transform(text.split_csv_fields(line), text.unquote),
            expected,
        )
        == expected
    )


def test_hours_in_day_accounts_for_dst_in_each_time_zone(spark):
    cases = [
        ("America/New_York", date(2026, 3, 8), 23),
        ("America/New_York", date(2025, 11, 2), 25),
        ("America/Phoenix", date(2026, 3, 8), 24),
        ("America/Havana", date(2026, 3, 8), 23),
        ("America/Havana", date(2025, 11, 2), 25),
        ("Europe/Berlin", date(2026, 3, 29), 23),
    ]
    input_df = create_df(spark, "zone string, day date, length int", *cases)
    assert rows(
        input_df.withColumn("length", clock.hours_in_day("day", "zone"))
    ) == sorted(cases)


def test_time_arithmetic_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2026, 3, 8, 2)
    epoch_seconds = int(dst_gap_time.replace(tzinfo=UTC).timestamp())
    period = clock.moment(dst_gap_time)
    result_df = spark.range(1).select(
        clock.to_epoch_hour(period),
        clock.from_epoch_hour(clock.to_epoch_hour(period)),
        unix_seconds(clock.ntz_to_instant(period)),
        clock.instant_to_ntz(clock.ntz_to_instant(period)),
    )
    assert rows(result_df) == [
        (epoch_seconds // 3600, dst_gap_time, epoch_seconds, dst_gap_time)
    ]
    with pytest.raises(ValueError, match="zone"):
        clock.moment(dst_gap_time.replace(tzinfo=UTC))


def test_values_differ_when_beyond_tolerance_or_only_one_is_null(spark):
    cases = [
        (None, None, False),
        (None, 1.0, True),
        (1.0, 1.0 + 1e-9, False),
        (1.0, 1.1, True),
    ]
    input_df = create_df(spark, "a double, b double, differ boolean", *cases)
    assert (
        rows(
            input_df.withColumn("differ", differs_beyond_tolerance(col("a"), col("b")))
        )
        == cases
    )


def test_settings_load_from_toml(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        'history_start = 2024-01-01T00:00:00\npartition_span = "day"\n'
    )
    assert Settings.from_toml(config_path) == Settings(
        history_start=datetime(2024, 1, 1), partition_span="day"
    )


@pytest.mark.parametrize(
    "bad",
    [{"lookback_hours": 97}, {"partition_span": "year"}, {"history_start": date.min}],
)
def test_settings_reject_invalid_values(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Settings(**bad)
