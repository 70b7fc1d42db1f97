"""Values below a dotted path, at any depth of lists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def gathered(path: str, depth: int) -> Column:
    """All non-null values under `path` as one array; `depth` lists lie around each value."""
    values = F.col(path) if depth else F.array(F.col(path))
    for _ in range(depth - 1):
        values = F.flatten(F.array_compact(values))
    return F.array_compact(values)


def evaluated_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, also where `body` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), 0)
