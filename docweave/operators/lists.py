"""Lists of sub-records searched under flattened semantics.

A list of objects is indexed as one multi-valued field per leaf, with no link
between the leaves of one element. A condition on each of two leaves is
therefore met when some element satisfies the first and some element,
possibly another, satisfies the second. `same_element` tells the stricter
case apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leaf_values(items: Column, leaf: str, element_type: str = "string") -> Column:
    """Every non-null value of `leaf` across the list, in element order; [] for null."""
    return F.coalesce(
        F.array_compact(F.transform(items, lambda x: x.getField(leaf))),
        F.array().cast(f"array<{element_type}>"),
    )


def flat_match(items: Column, conditions: dict[str, object]) -> Column:
    """True when, for every leaf, some element has the wanted value (flattened)."""
    def has(leaf: str, value: object):
        return lambda x: x.getField(leaf) == F.lit(value)

    result = F.lit(True)
    for leaf, value in conditions.items():
        result = result & F.coalesce(F.exists(items, has(leaf, value)), F.lit(False))
    return result


def same_element(items: Column, conditions: dict[str, object]) -> Column:
    """True when one single element has all the wanted values."""

    def all_hold(x: Column) -> Column:
        ok = F.lit(True)
        for leaf, value in conditions.items():
            ok = ok & (x.getField(leaf) == F.lit(value))
        return ok

    return F.coalesce(F.exists(items, all_hold), F.lit(False))
