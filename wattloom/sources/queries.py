"""Named queries over landed source data. Each takes a Spark session and a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources import pages
from wattloom.sources.dataset import Dataset
from wattloom.storage.scratch import materialize


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records from all readable API pages. Unparseable values are null; malformed keys are flagged."""
    dataset = Dataset(spark, data_dir)
    parsed = pages.parse_pages(dataset["api_pages"], dataset["api_requests"])
    return pages.select_records(parsed).select(pages.RECORD_COLUMNS)


def response_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each API response is complete and matches its request, reporting the reason for any failure."""
    dataset = Dataset(spark, data_dir)
    requests = dataset["api_requests"]
    validated = pages.validate_responses(
        requests, pages.parse_pages(dataset["api_pages"], requests)
    )
    return validated.select(
        "request_id", "n_pages", "n_records", "declared_total", "verdict"
    )
