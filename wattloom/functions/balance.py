"""Hourly energy balance residuals and validity rules.

Demand should equal net generation minus interchange, and generation by fuel should sum to net generation.
The expressions reference columns of the hourly fact table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, try_divide

from wattloom.functions.logic import none_of


def demand_residual() -> Column:
    """Return reported demand minus the demand implied by generation and interchange, in MWh."""
    return expr("demand_mwh - (net_generation_mwh - total_interchange_mwh)")


def relative_demand_residual() -> Column:
    """Return the demand residual as a signed fraction of demand, or null if demand is zero."""
    return try_divide(demand_residual(), F.abs("demand_mwh"))


def fuel_residual() -> Column:
    """Return total generation across fuels minus net generation, in MWh."""
    return expr("total_fuel_mwh - net_generation_mwh")


def exceeds_tolerance(
    residual: Column,
    reference_column: str,
    rel_tolerance: float,
    abs_tolerance_mwh: float,
) -> Column:
    """Check whether a residual exceeds both the tolerance relative to `reference_column` and the absolute tolerance."""
    return F.abs(residual) > greatest(
        F.abs(reference_column) * rel_tolerance, lit(abs_tolerance_mwh)
    )


def is_clean() -> Column:
    """Flag hours with publishable demand: the energy balance holds, with no negative anomalies or extreme outliers."""
    return col("is_grid_identity_valid") & none_of(
        "has_negative_anomaly", "has_extreme_outlier"
    )


def is_demand_residual_valid() -> Column:
    """Flag hours whose demand residual has complete, valid inputs, regardless of its magnitude."""
    return col("is_region_complete") & none_of(
        "has_negative_anomaly", "has_extreme_outlier", "has_missing_value"
    )


def is_fuel_total_valid() -> Column:
    """Flag hours whose fuel data is complete and plausible enough to reconcile with net generation."""
    return col("is_fuel_reported") & none_of(
        "has_fuel_missing_value",
        "has_fuel_extreme_outlier",
        "has_fuel_group_absent",
        "has_fuel_implausible_value",
    )
