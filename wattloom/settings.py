"""Settings that an operator can tune without changing table semantics."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

PARTITION_SPANS = ("month", "day")


@dataclass(frozen=True)
class Settings:
    """Operational settings. Timestamps are timezone-naive and in UTC.

    Attributes:
        history_start: first hour requested by a backfill.
        lookback_hours: hours to refetch before each route/respondent watermark, to pick up restatements.
        reprocess_hours: hours of an authority's hourly fact to rebuild nightly, back from its high-water mark.
        fuel_lag_cap_days: maximum number of days that late fuel reports can hold back that high-water mark.
        balance_warn_share: hourly balance error, relative to the hour's magnitude, above which a test warns.
        balance_warn_floor_mwh: minimum tolerance for those tests, to avoid noisy warnings for small authorities.
        publish_recent_days: trailing local days that an incremental publish always rewrites.
        publish_touched_hours: older days are also rewritten if a load touched them within this many hours.
        publish_max_touched_days: number of touched days above which the fact table is republished in full.
        expect_full_history: whether a build fails on authorities whose history starts late.
        partition_span: time covered by one table partition, which is the smallest unit that a merge
            rewrites. Fixed for the lifetime of a warehouse; choose "day" for a large fleet.
        partition_buckets: number of respondent buckets per period, each in its own directory. Also fixed;
            aim for roughly a hundred megabytes per directory.
    """

    history_start: datetime = datetime(2025, 10, 1)
    lookback_hours: int = 72
    reprocess_hours: int = 96
    fuel_lag_cap_days: int = 14
    balance_warn_share: float = 0.25
    balance_warn_floor_mwh: float = 1500.0
    publish_recent_days: int = 5
    publish_touched_hours: int = 48
    publish_max_touched_days: int = 31
    expect_full_history: bool = False
    partition_span: str = "month"
    partition_buckets: int = 4

    def __post_init__(self) -> None:
        if not isinstance(self.history_start, datetime) or self.history_start.tzinfo:
            raise ValueError(
                "history_start must be a date and time without a zone, like 2025-10-01T00:00:00"
            )
        if self.lookback_hours > self.reprocess_hours:
            raise ValueError(
                "lookback_hours exceeds reprocess_hours: restated hours would never reach the fact"
            )
        if self.partition_span not in PARTITION_SPANS:
            raise ValueError(f"partition_span must be one of {PARTITION_SPANS}")
        if self.partition_buckets < 1:
            raise ValueError("partition_buckets must be at least 1")

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Read settings from a TOML file whose keys are the attribute names."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


DEFAULTS = Settings()
