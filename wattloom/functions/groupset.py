"""Sets of fuel groups encoded as integer bitmasks.

Set union is `bit_or`, which runs in Spark's fast hash aggregate. Finding an hour's missing groups is a
row-level bitwise operation rather than an anti-join against all expected groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, expr

from wattloom.vocabulary import FUEL_GROUPS, VRE_GROUPS

GROUP_BITS = {group: 1 << position for position, group in enumerate(FUEL_GROUPS)}
VRE_BITS = sum(GROUP_BITS[group] for group in VRE_GROUPS)

_BIT_BY_GROUP = "map({})".format(
    ", ".join(f"'{group}', {bit}" for group, bit in GROUP_BITS.items())
)


def group_bitmask(group_column: str) -> Column:
    """Return the bitmask for the fuel group in `group_column`, or 0 if it is null or unknown."""
    return expr(f"coalesce(try_element_at({_BIT_BY_GROUP}, {group_column}), 0)")


def overlaps(mask_column: str, other_mask: Column | int) -> Column:
    """Check whether two bitmasks have a fuel group in common."""
    return col(mask_column).bitwiseAND(other_mask) != 0


def without(mask_column: str, exclude_column: str) -> Column:
    """Return the set difference of two bitmask columns, treating null as the empty set."""
    return expr(f"coalesce({mask_column}, 0) & ~coalesce({exclude_column}, 0)")


def explode_fuel_groups() -> Column:
    """Explode each row into one row per `fuel_group`, with that group's bitmask in `group_bit`."""
    return explode(expr(_BIT_BY_GROUP)).alias("fuel_group", "group_bit")
