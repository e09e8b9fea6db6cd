"""Track high-water marks per route and respondent from a stream of load log rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from wattloom.quality.audits import freshness_status
from wattloom.storage.table import TableSpec, Table
from wattloom.storage.warehouse import Warehouse
from wattloom.streaming.runner import start_stream
from wattloom.vocabulary import API, ROUTE_RESPONDENT_KEY

NAME = "feed_freshness"
WATERMARKS_SPEC = TableSpec(
    "route_key string, respondent string, newest_period timestamp_ntz, api_watermark timestamp_ntz, "
    "last_ingested_at timestamp_ntz",
    ROUTE_RESPONDENT_KEY,
)


def _get_watermarks_table(warehouse: Warehouse) -> Table:
    return warehouse.table(f"streams/{NAME}/result", WATERMARKS_SPEC)


def track_watermarks(
    warehouse: Warehouse, load_log_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest hour, API hour and ingestion time per route and respondent.

    Spark's built-in stateful aggregation works here because the maxima are monotonic and need one state row per key.
    """
    watermarks_df = load_log_df.groupBy(*ROUTE_RESPONDENT_KEY).agg(
        F.max("period_utc").alias("newest_period"),
        F.max(when(col("load_source") == API, col("period_utc"))).alias(
            "api_watermark"
        ),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return start_stream(
        warehouse,
        NAME,
        watermarks_df,
        lambda batch_df, _: _get_watermarks_table(warehouse).upsert(batch_df),
        trigger_interval,
    )


def get_freshness_status(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return the stored watermarks with a `status` column, computed on read because a stalled feed emits no updates."""
    return (
        _get_watermarks_table(warehouse)
        .read()
        .withColumn("status", freshness_status(run_time))
    )
