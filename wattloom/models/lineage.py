"""The dependency graph of models and their input tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from wattloom.models import expectations, flags, hourly, marts
from wattloom.plans.reprocessing import monthly_spans
from wattloom.storage.scratch import materialize
from wattloom.storage.sizing import get_max_input_shards
from wattloom.storage.warehouse import DIMENSION_TABLES
from wattloom.vocabulary import FUEL_ROUTE, REGION_ROUTE

RAW_TABLES = {"region_raw": REGION_ROUTE, "fuel_raw": FUEL_ROUTE}


class Source(Protocol):
    """A data source for models: a `Warehouse` backed by raw tables, or a `Dataset` backed by load logs."""

    def dimension(self, name: str) -> DataFrame:
        """Return one of the three dimension tables by name."""

    def current(self, *routes: str, days: Collection[date] | None = None) -> DataFrame:
        """Return current readings for the given routes (default: both), optionally filtered to the UTC dates `days`."""

    def current_around(self, df: DataFrame) -> DataFrame:
        """Return at least the current readings that match a row of `df` on `respondent` and `period_utc` date."""

    def history(self, *routes: str) -> DataFrame:
        """Return current readings and possibly superseded ones. Cheaper than `current` when only keys are needed."""

    def origins(self) -> DataFrame:
        """Return rows whose `load_source` indicates whether the current readings are real, test data or neither."""


class Model(NamedTuple):
    """A model definition: its build function, input table names and materialization settings.

    A result marked `is_read_twice` relies on shuffle reuse. Sharded inputs need no shuffle, so it is then materialized.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    is_materialized: bool = False
    is_read_twice: bool = False


MODELS = {
    "region_flags": Model(flags.region_flags, ("region_raw",)),
    "fuel_flags": Model(flags.fuel_flags, ("fuel_raw",)),
    "region_spans": Model(monthly_spans, ("region_history",)),
    "reported_groups": Model(
        expectations.reported_groups, ("fuel_history", "fuel_types")
    ),
    "monthly_hours": Model(
        expectations.monthly_hours, ("fuel_history", "fuel_types"), is_read_twice=True
    ),
    "expected_sets": Model(
        expectations.expected_sets, ("monthly_hours", "authorities", "fuel_retirements")
    ),
    # Materialized so that Spark knows its size and can broadcast it instead of shuffling the hourly fuel rows.
    "due_sets": Model(expectations.due_sets, ("expected_sets",), is_materialized=True),
    "region_hourly": Model(hourly.region_hourly, ("region_flags",)),
    "fuel_hourly": Model(hourly.fuel_hourly, ("fuel_flags", "fuel_types", "due_sets")),
    "demand_hours": Model(hourly.demand_hours, ("region_hourly", "authorities")),
    "hourly_fact": Model(hourly.hourly_fact, ("demand_hours", "fuel_hourly")),
    "daily_demand": Model(marts.daily_demand, ("demand_hours", "authorities")),
    "daily_totals": Model(marts.daily_totals, ("hourly_fact", "authorities")),
    "daily_mart": Model(marts.daily_mart, ("daily_totals",)),
    "hourly_profile": Model(marts.hourly_profile, ("hourly_fact", "authorities")),
    "identity_residuals": Model(marts.identity_residuals, ("hourly_fact",)),
}


def upstream(name: str) -> set[str]:
    """Return the names of a model's direct and transitive dependencies."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return set(inputs).union(*map(upstream, inputs))


class TableRegistry(dict[str, DataFrame]):
    """A source's input tables and models, keyed by name and created lazily on first access.

    The inputs are the dimensions, the current readings `region_raw` and `fuel_raw`, and each route's history.
    Assigning a table, such as the stored copy of a model, overrides it for any models created afterwards.
    """

    def __init__(self, source: Source) -> None:
        super().__init__()
        self.source = source
        self._inputs = {
            **{name: partial(source.dimension, name) for name in DIMENSION_TABLES},
            **{
                name: partial(source.current, route)
                for name, route in RAW_TABLES.items()
            },
            "region_history": partial(source.history, REGION_ROUTE),
            "fuel_history": partial(source.history, FUEL_ROUTE),
        }

    def __missing__(self, name: str) -> DataFrame:
        if name in self._inputs:
            self[name] = self._inputs[name]()
        else:
            model = MODELS[name]
            df = model.build(*(self[table] for table in model.inputs))
            should_materialize = model.is_materialized or (
                model.is_read_twice and get_max_input_shards(df)
            )
            self[name] = materialize(df) if should_materialize else df
        return self[name]
