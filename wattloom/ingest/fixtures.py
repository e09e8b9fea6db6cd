"""Rebuild a development warehouse from sample pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from wattloom.functions.clock import moment
from wattloom.ingest.provenance import require_allowed_provenance
from wattloom.ingest.raw import advance_watermarks
from wattloom.operators.latest import latest_per_key
from wattloom.session import run_concurrently
from wattloom.sources.dataset import Dataset
from wattloom.sources.pages import RECORD_COLUMNS, parse_pages, select_records
from wattloom.storage.scratch import materialize
from wattloom.storage.warehouse import Warehouse
from wattloom.vocabulary import FIXTURES, ROUTE_RESPONDENT_KEY, READING_KEY


def load_fixtures(warehouse: Warehouse, landing: Dataset, run_time: datetime) -> None:
    """Overwrite the raw tables, watermarks and load notes from sample pages, tagging the rows as fixture data.

    Sample pages use the production parser but skip response validation. A warehouse containing any
    non-fixture rows is rejected, so fixtures can neither overwrite nor mix with real data.
    """
    raw_table = warehouse["raw"]
    watermarks_table = warehouse["watermarks"]
    require_allowed_provenance(warehouse.origins(), "load_fixtures")
    records_df = materialize(
        select_records(
            parse_pages(landing["api_pages"], landing["api_requests"])
        ).select(RECORD_COLUMNS)
    )
    readings_df = latest_per_key(
        records_df.filter("NOT is_malformed"), READING_KEY, ["page_id", "record_no"]
    )
    run_concurrently(
        warehouse.spark,
        lambda: raw_table.replace(
            readings_df.withColumns(
                {"ingested_at": moment(run_time), "load_source": lit(FIXTURES)}
            )
        ),
        lambda: warehouse["malformed_records"].replace(
            records_df.filter("is_malformed")
        ),
        watermarks_table.clear,
        warehouse["load_notes"].clear,
    )
    run_concurrently(
        warehouse.spark,
        lambda: advance_watermarks(watermarks_table, raw_table.read()),
        lambda: warehouse.note(source=FIXTURES),
    )


def summarize_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Return row counts, null counts and value sums per route, respondent and source, joined to the watermarks."""
    raw_df = warehouse["raw"].read()
    return (
        raw_df.groupBy(*ROUTE_RESPONDENT_KEY, "load_source")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("value").isNull()).alias("n_null_values"),
            F.sum("value").alias("value_sum"),
        )
        .join(warehouse["watermarks"].read(), ROUTE_RESPONDENT_KEY, "left")
        .select(
            *ROUTE_RESPONDENT_KEY,
            "n_rows",
            "n_null_values",
            "value_sum",
            "max_period",
            "load_source",
        )
    )
