"""Helpers for building small test datasets row by row. All authorities, readings, pages and files are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.sources.dataset import INPUT_SCHEMAS, LOAD_LOGS
from wattloom.sources.landing import LandingDataset
from wattloom.vocabulary import FUEL_ROUTE, REGION_ROUTE, UNITS

START = datetime(2026, 3, 2)
LOADED_AT = datetime(2026, 3, 10, 8)

FUEL_TYPES = [
    ("NG", "Gas", "fossil", "natural_gas", False, False),
    ("COL", "Coal", "fossil", "coal", False, False),
    ("NUC", "Reactors", "nuclear", "nuclear", False, True),
    ("SUN", "Solar", "renewable", "solar", True, True),
    ("SNB", "Solar with batteries", "renewable", "solar", True, True),
    ("WND", "Wind", "renewable", "wind", True, True),
    ("BAT", "Batteries", "storage", "storage", False, False),
]
FUEL_LABELS = [("natural gas", "NG"), ("solar", "SUN"), ("solr", "SUN")]
BULK_HEADER = (
    "Balancing Authority,UTC Time at End of Hour,Demand (MW) (Adjusted),Net Generation (MW) (Adjusted),"
    "Total Interchange (MW) (Adjusted),Net Generation (MW) from Natural Gas (Adjusted)"
)


def at(offset_hours: float) -> datetime:
    """Return the timestamp `offset_hours` hours after `START`."""
    return START + timedelta(hours=offset_hours)


def hour_range(start: datetime, n_hours: int) -> Iterator[datetime]:
    """Generate `n_hours` consecutive hourly timestamps beginning at `start`."""
    return (start + timedelta(hours=offset) for offset in range(n_hours))


def record(
    period: datetime,
    value: object,
    respondent: str = "A",
    code: str = "D",
    **overrides: object,
) -> dict:
    """Build an API record that works for both the region and fuel routes."""
    hour = period.strftime("%Y-%m-%dT%H")
    base_fields = {
        "period": hour,
        "respondent": respondent,
        "type": code,
        "fueltype": code,
        "value-units": UNITS,
    }
    return {**base_fields, "value": value, **overrides}


def page(*records: object, total: object = None) -> str:
    """Build the JSON body of an API response page."""
    return json.dumps(
        {
            "response": {
                "total": str(len(records)) if total is None else total,
                "data": records,
            }
        }
    )


def make_bulk_line(respondent: str, period: datetime, *fields: object) -> str:
    """Build a bulk CSV line whose leading columns match `BULK_HEADER`."""
    return ",".join(
        [respondent, period.strftime("%m/%d/%Y %I:%M:%S %p"), *map(str, fields)]
    )


class DatasetBuilder:
    """Buffers test rows and writes them to Parquet on demand."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self._ids = count(1)
        self._pending: dict[str, list[tuple]] = {name: [] for name in INPUT_SCHEMAS}
        self._pending["fuel_types"] += FUEL_TYPES
        self._pending["bulk_fuel_labels"] += FUEL_LABELS

    def add(self, table: str, *row: object) -> None:
        """Buffer a row for the given table."""
        self._pending[table].append(row)

    def authority(
        self,
        code: str = "A",
        zone: str = "UTC",
        region: str | None = None,
        solar: bool = False,
    ) -> None:
        """Add a balancing authority."""
        self.add(
            "authorities", code, f"Authority {code}", region, zone, False, solar, False
        )

    def retirement(self, code: str, fuel_group: str, month: date) -> None:
        """Add a retirement record for a fuel group."""
        self.add("fuel_retirements", code, fuel_group, month)

    def watermark(
        self, period: datetime | None, respondent: str = "A", route: str = REGION_ROUTE
    ) -> None:
        """Add an ingestion watermark for a route and respondent."""
        self.add("ingest_watermarks", route, respondent, period, LOADED_AT)

    def readings(
        self,
        period: datetime,
        values: Mapping[str, float | None],
        respondent: str = "A",
        route: str = REGION_ROUTE,
        loaded: datetime = LOADED_AT,
        source: str = "api",
        copies: int = 1,
    ) -> None:
        """Add one hourly reading per series to the route's load log, repeated `copies` times."""
        for code, value in values.items():
            row = (
                next(self._ids),
                period,
                respondent,
                code,
                value,
                UNITS,
                loaded,
                source,
            )
            self._pending[LOAD_LOGS[route].table] += [row] * copies

    def fuels(
        self,
        period: datetime,
        values: Mapping[str, float | None],
        respondent: str = "A",
        **kwargs: object,
    ) -> None:
        """Add fuel mix readings for one hour."""
        self.readings(period, values, respondent, FUEL_ROUTE, **kwargs)

    def demand(
        self, period: datetime, mwh: float, respondent: str = "A", **kwargs: object
    ) -> None:
        """Add readings for one hour with demand equal to net generation and zero interchange."""
        self.readings(period, {"D": mwh, "NG": mwh, "TI": 0}, respondent, **kwargs)

    def healthy(
        self, periods: Iterable[datetime], respondent: str = "A", **kwargs: object
    ) -> None:
        """Add valid demand and fuel readings of 100 MWh (80% gas, 20% solar) for each period."""
        for period in periods:
            self.demand(period, 100, respondent, **kwargs)
            self.fuels(period, {"NG": 80, "SUN": 20}, respondent, **kwargs)

    def request(
        self,
        window_start: datetime,
        window_end: datetime,
        *bodies: str | None,
        respondent: str = "A",
        route: str = REGION_ROUTE,
        mode: str = "incremental",
        attempt: int = 1,
        fetched: datetime = LOADED_AT + timedelta(days=1),
    ) -> int:
        """Add an API request and its response pages, and return the request ID."""
        request_id = next(self._ids)
        fetched += timedelta(minutes=attempt)
        self.add(
            "api_requests",
            request_id,
            mode,
            attempt,
            route,
            respondent,
            window_start,
            window_end,
            fetched,
        )
        for body in bodies:
            self.add("api_pages", next(self._ids), request_id, body)
        return request_id

    def bulk_file(
        self,
        *lines: str,
        year: int = 2026,
        half: int = 1,
        written: datetime | None = None,
    ) -> int:
        """Add a bulk file and its lines (header first), and return the file ID."""
        file_id = next(self._ids)
        self.add("bulk_files", file_id, "balance.csv", year, half, written)
        for line_no, line in enumerate(lines, start=1):
            self.add("bulk_lines", file_id, line_no, line)
        return file_id

    def land(self) -> LandingDataset:
        """Flush buffered rows to new Parquet files in each table and return the landing dataset."""
        for name, rows in self._pending.items():
            table_path = self.folder / f"{name}.parquet"
            if rows or not table_path.exists():
                schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
                table_path.mkdir(parents=True, exist_ok=True)
                arrow_table = pa.Table.from_pylist(
                    [dict(zip(schema.names, row, strict=True)) for row in rows], schema
                )
                pq.write_table(
                    arrow_table, table_path / f"part-{next(self._ids)}.parquet"
                )
                rows.clear()
        return LandingDataset(self.spark, str(self.folder))

    def query(self, query_fn, **kwargs: object):
        """Flush buffered rows and run a named query against the dataset."""
        return query_fn(self.spark, self.land().root, **kwargs)
