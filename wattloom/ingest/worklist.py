"""Build the fetcher's work list from the stored ingestion state. Planning does not modify that state."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from wattloom.ingest.api import finished_pairs
from wattloom.plans.fetching import fetch_windows, listed_pairs
from wattloom.storage.warehouse import Warehouse
from wattloom.vocabulary import INCREMENTAL, ROUTE_RESPONDENT_KEY


@dataclass(frozen=True)
class WorkList:
    """Pending fetch windows, with counts of finished and remaining route/respondent pairs for the nightly load."""

    windows: DataFrame
    n_finished_pairs: int
    n_remaining_pairs: int

    def __str__(self) -> str:
        return f"{self.n_finished_pairs} pairs have finished the night and {self.n_remaining_pairs} remain"


def plan_run(
    warehouse: Warehouse, run_time: datetime, replay_since: datetime | None = None
) -> WorkList:
    """Plan fetch windows for all run modes, excluding incremental windows for pairs already finished in this run."""
    state_dfs = warehouse["authorities"].read(), warehouse["watermarks"].read()
    finished_df = finished_pairs(warehouse, run_time).withColumn(
        "run_mode", lit(INCREMENTAL)
    )
    windows_df = fetch_windows(*state_dfs, run_time, replay_since, warehouse.settings)
    pairs_df = listed_pairs(*state_dfs).join(finished_df, ROUTE_RESPONDENT_KEY, "left")
    n_finished, n_pairs = pairs_df.agg(count("run_mode"), count("*")).first()
    return WorkList(
        windows_df.join(finished_df, ["run_mode", *ROUTE_RESPONDENT_KEY], "left_anti"),
        n_finished,
        n_pairs - n_finished,
    )
