"""Start streaming jobs by name, using a landing directory as the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattloom.sources.dataset import LOAD_LOGS, union_load_logs
from wattloom.sources.landing import LandingDataset
from wattloom.storage.warehouse import Warehouse
from wattloom.streaming import freshness, pages
from wattloom.streaming.models import LiveDailyDemand, LiveFact, LiveRegionHours
from wattloom.vocabulary import ROUTES

LIVE_MODELS = {
    model.name: model for model in (LiveRegionHours, LiveDailyDemand, LiveFact)
}
STREAM_NAMES = (pages.NAME, freshness.NAME, *LIVE_MODELS)


def start_landing_stream(
    warehouse: Warehouse,
    landing: LandingDataset,
    name: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume a stream from `STREAM_NAMES` to process new files in a landing directory."""

    def stream_load_logs(*routes: str) -> DataFrame:
        return union_load_logs(
            {
                route: landing.stream(LOAD_LOGS[route].table, files_per_batch)
                for route in routes
            }
        )

    if name == pages.NAME:
        return pages.load_pages(
            warehouse, landing.stream("api_pages", files_per_batch), landing, interval
        )
    if name == freshness.NAME:
        return freshness.track_watermarks(
            warehouse, stream_load_logs(*ROUTES), interval
        )
    model = LIVE_MODELS[name](warehouse)
    return model.start(stream_load_logs(*model.routes), interval)
