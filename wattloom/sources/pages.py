"""Parse landed JSON pages from the publisher's API into typed records, and validate pages and full responses."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    get,
    lit,
    posexplode_outer,
    try_parse_json,
    try_variant_get,
    when,
)

from wattloom.functions.logic import first_matching_label
from wattloom.functions.text import api_hour, decimal_number
from wattloom.vocabulary import OK, REGION_ROUTE, UNITS

# Scalars are declared as strings because the API sends both quoted and unquoted numbers.
RESPONSE_SCHEMA = (
    "struct<total: string, data: array<struct<"
    "period: string, respondent: string, type: string, fueltype: string, value: string, `value-units`: string>>>"
)
# Randomized per process so that it cannot collide with a field in a page body.
SENTINEL_FIELD = f"seal_{uuid4().hex}"
ENVELOPE_SCHEMA = f"{SENTINEL_FIELD} array<struct<response: {RESPONSE_SCHEMA}, {SENTINEL_FIELD}: boolean>>, _corrupt_record string"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

RECORD_COLUMNS = [
    "page_id",
    "record_no",
    "route_key",
    "respondent",
    "period_utc",
    "series_code",
    "value",
    "value_units",
    "is_malformed",
]

# Record-level validation faults, most severe first. `parse_pages` adds an `is_<fault>` column for each.
RECORD_FAULTS = ("malformed", "wrong_respondent", "outside_window", "bad_units")
NO_ANSWER = "no_answer"
BAD_PAYLOAD = "bad_payload"


def _with_response(pages: DataFrame) -> DataFrame:
    """Replace `body` with its parsed `response` object, or null if the JSON is invalid or has no such object.

    Spark's parser stops after the first value, so the body is wrapped in an array and followed by a sentinel.
    The sentinel is the second element only if the body is exactly one value. Bodies that don't match the schema
    fall back to slower variant parsing, where a mismatched element doesn't affect the others.
    """
    envelope = concat(
        lit(f'{{"{SENTINEL_FIELD}":['), "body", lit(f',{{"{SENTINEL_FIELD}":true}}]}}')
    )
    response = when(
        get(f"parsed.{SENTINEL_FIELD}", 1)[SENTINEL_FIELD],
        get(f"parsed.{SENTINEL_FIELD}", 0)["response"],
    )
    variant_fallback = try_variant_get(
        try_parse_json(envelope), "$", f"struct<{ENVELOPE_SCHEMA}>"
    )
    matches_schema = col("parsed._corrupt_record").isNull()
    return (
        pages.withColumn("parsed", from_json(envelope, ENVELOPE_SCHEMA, STRICT_JSON))
        .withColumn(
            "parsed", when(matches_schema, col("parsed")).otherwise(variant_fallback)
        )
        .withColumn("response", response)
        .drop("body", "parsed")
    )


def parse_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Parse the pages for the given requests into one typed row per record, with fault flags.

    A page without records yields one row with a null `record_no`. Pages are deduplicated first.
    That shuffle is cheap compared to parsing, and it spreads the parsing evenly regardless of the input layout.
    """
    request_params = requests.selectExpr(
        "request_id",
        "route_key",
        "respondent AS asked_respondent",
        "window_start",
        "window_end",
        "fetched_at",
    )
    page_columns = [*request_params.columns, "page_id"]
    # Spark pushes the semi join below the shuffle only if it can broadcast it, so duplicates never skew a join.
    requested_pages = pages.dropDuplicates(["page_id", "request_id"]).join(
        request_params, "request_id", "left_semi"
    )
    records = (
        _with_response(requested_pages.join(request_params, "request_id"))
        .select(
            *page_columns,
            col("response").isNotNull().alias("is_readable"),
            coalesce(
                decimal_number(col("response.total")).try_cast("bigint"), lit(0)
            ).alias("declared_total"),
            "response.data",
        )
        .select(
            *page_columns,
            "is_readable",
            "declared_total",
            posexplode_outer("data").alias("position", "record"),
        )
    )
    is_region_route = col("route_key") == REGION_ROUTE
    typed_records = records.withColumns(
        {
            "record_no": col("position") + 1,
            "respondent": col("record.respondent"),
            "period_utc": api_hour(col("record.period")),
            "series_code": when(is_region_route, col("record.type")).otherwise(
                col("record.fueltype")
            ),
            "value": decimal_number(col("record.value")),
            "value_units": coalesce("record.`value-units`", lit("")),
        }
    )
    fault_conditions = {
        "is_malformed": "period_utc IS NULL OR respondent IS NULL OR series_code IS NULL",
        "is_wrong_respondent": "respondent != asked_respondent",
        "is_outside_window": "period_utc NOT BETWEEN window_start AND window_end",
        "is_bad_units": f"value IS NOT NULL AND value_units != '{UNITS}'",
    }
    return typed_records.withColumns(
        {
            name: expr(f"record_no IS NOT NULL AND ({condition}) IS TRUE")
            for name, condition in fault_conditions.items()
        }
    ).drop("position", "record", "asked_respondent")


def select_records(parsed: DataFrame) -> DataFrame:
    """Drop the placeholder rows that `parse_pages` emits for pages without records."""
    return parsed.filter("record_no IS NOT NULL")


def _any_fault_aggs() -> list[Column]:
    return [bool_or(f"is_{fault}").alias(f"is_{fault}") for fault in RECORD_FAULTS]


def _fault_cases() -> dict[str, Column]:
    return {fault: col(f"is_{fault}") for fault in RECORD_FAULTS}


def _summarize_pages(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("request_id", "page_id").agg(
        bool_and("is_readable").alias("is_readable"),
        F.max("declared_total").alias("declared_total"),
        count("record_no").alias("n_records"),
        *_any_fault_aggs(),
    )


def validate_pages(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return a validation `verdict` for each individual page, for loads that can't wait for the full response."""
    verdict = first_matching_label(
        {
            "no_request": col("is_readable").isNull(),
            BAD_PAYLOAD: ~col("is_readable"),
            **_fault_cases(),
        },
        OK,
    )
    page_keys = pages.select("request_id", "page_id").distinct()
    return page_keys.join(
        _summarize_pages(parsed), ["request_id", "page_id"], "left"
    ).select("page_id", "request_id", verdict.alias("verdict"))


def validate_responses(requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each request with its response's page and record counts and a validation `verdict`.

    One invalid record rejects the whole response: a response that doesn't match its request indicates an API
    fault, and a partial load could advance a watermark past hours that never arrived.
    """
    responses = (
        _summarize_pages(parsed)
        .groupBy("request_id")
        .agg(
            count("*").alias("n_pages"),
            F.sum("n_records").alias("n_records"),
            F.max(when(col("is_readable"), col("declared_total"))).alias(
                "declared_total"
            ),
            bool_and("is_readable").alias("is_readable"),
            *_any_fault_aggs(),
        )
    )
    count_columns = ["n_pages", "n_records", "declared_total"]
    verdict = first_matching_label(
        {
            NO_ANSWER: col("n_pages") == 0,
            BAD_PAYLOAD: ~col("is_readable"),
            "truncated": col("n_records") < col("declared_total"),
            **_fault_cases(),
        },
        OK,
    )
    request_stats = requests.join(responses, "request_id", "left").fillna(
        0, count_columns
    )
    return request_stats.select(
        *requests.columns, *count_columns, verdict.alias("verdict")
    )
