"""Column helpers for boolean flags, conditional labels and comparisons."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit, when

# Differences below this threshold are floating-point error caused by summation order.
FLOAT_TOLERANCE = 1e-6


def any_of(*flags: str) -> Column:
    """Check whether any of the given boolean columns is true."""
    return expr(" OR ".join(flags))


def none_of(*flags: str) -> Column:
    """Check whether all of the given boolean columns are false."""
    return ~any_of(*flags)


def first_matching_label(
    cases: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def explode_literals(values: Iterable[object]) -> Column:
    """Explode a small list of literals into one row per value."""
    return explode(lit(list(values)))


def differs_beyond_tolerance(left: Column, right: Column) -> Column:
    """Check whether exactly one value is null or the two differ by more than `FLOAT_TOLERANCE`."""
    return ~left.eqNullSafe(right) & coalesce(
        F.abs(left - right) > FLOAT_TOLERANCE, lit(True)
    )
