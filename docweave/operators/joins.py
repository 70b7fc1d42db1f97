"""Join helpers with an explicit size check before broadcasting.

A side is marked for broadcasting only when a known upper bound on its rows
(for example the row count of the table it is derived from, read from
Parquet metadata) is within `BROADCAST_MAX_ROWS`. Beyond the bound it is left
unmarked, so Spark plans a shuffle join and adaptive execution can still
switch to a broadcast at run time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped to every executor.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, upper_bound_rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` with a broadcast hint when a known upper bound on its rows is small enough."""
    return F.broadcast(df) if upper_bound_rows <= max_rows else df
