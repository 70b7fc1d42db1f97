"""Fetching the source records of requested ids.

A request names an id; the source may hold zero, one or several records with
exactly that key. Fetching is an equi-join on the key text, so case, blanks
and Unicode form all count. Requests for the same id each get their own
rows. Ids with no record are reported by an anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fetch_by_id(requests: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Every (request, source record) pair whose key matches exactly."""
    return requests.filter(F.col(key).isNotNull()).join(source, key, "inner")


def fetch_misses(requests: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Requests whose key matches no source record."""
    known = source.select(key).filter(F.col(key).isNotNull())
    return requests.filter(F.col(key).isNotNull()).join(known, key, "left_anti")
