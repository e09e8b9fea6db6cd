"""Streaming ingestion of API pages into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattloom.ingest.provenance import require_allowed_provenance
from wattloom.ingest.raw import advance_watermarks
from wattloom.ingest.responses import RECORD_ORDER, as_readings
from wattloom.session import run_concurrently
from wattloom.sources.dataset import Dataset
from wattloom.sources.pages import validate_pages, parse_pages, select_records
from wattloom.storage.table import TableSpec, Table
from wattloom.storage.warehouse import Warehouse
from wattloom.streaming.runner import Keep, start_stream
from wattloom.vocabulary import OK

NAME = "pages"


def refused_pages(warehouse: Warehouse) -> Table:
    """Return the table of rejected pages and their rejection reasons."""
    return warehouse.table(
        "refused_pages",
        TableSpec("page_id bigint, request_id bigint, verdict string", ["page_id"]),
    )


def load_pages(
    warehouse: Warehouse,
    pages_df: DataFrame,
    landing: Dataset,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate each streamed page independently and upsert readings from valid pages, regardless of arrival order.

    Requests are re-read for each micro-batch, so a request must land before its pages. A zero-byte
    file triggers a micro-batch but produces no rows, so empty pages are also looked up per batch.
    """
    raw_table = warehouse["raw"]
    require_allowed_provenance(warehouse.origins(), "load_real")

    def upsert_readings(readings_df: DataFrame) -> None:
        raw_table.upsert_latest(readings_df, RECORD_ORDER)
        advance_watermarks(warehouse["watermarks"], readings_df)

    def process_batch(batch_df: DataFrame, persist: Keep) -> None:
        if empty_pages_df := landing.empty_pages():
            batch_df = batch_df.unionByName(
                persist(
                    empty_pages_df.join(
                        refused_pages(warehouse).read(), "page_id", "left_anti"
                    )
                )
            )
        parsed_df = persist(parse_pages(batch_df, landing["api_requests"]))
        verdicts_df = persist(validate_pages(batch_df, parsed_df))
        is_valid = col("verdict") == OK
        run_concurrently(
            warehouse.spark,
            lambda: upsert_readings(
                as_readings(
                    select_records(parsed_df).join(
                        verdicts_df.filter(is_valid), "page_id", "left_semi"
                    )
                )
            ),
            lambda: refused_pages(warehouse).upsert(verdicts_df.filter(~is_valid)),
        )

    return start_stream(warehouse, NAME, pages_df, process_batch, interval)
