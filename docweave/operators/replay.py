"""All writes to a collection in one order: its dump, the change feed and the id calls.

Versioned writes compete by external versioning. A delete call has no version: it removes the
document whatever is there, and all that was written to it before is forgotten, tombstones
included. So per document only the writes after its last delete call compete. Both steps are
aggregations with partial results per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.keys import doc_key
from docweave.operators.requests import DELETE_ACTIONS, accepted_bodies

SNAPSHOT, CHANGE, REQUEST = range(3)


def _place(at: Column, origin: Column, number: Column) -> Column:
    """When a write came: the dump (null) first, and at equal times changes before calls."""
    return F.struct(at.alias("at"), origin.alias("origin"), number.alias("number"))


def replayed(dumped: DataFrame, changes: DataFrame, requests: DataFrame, source: DataFrame) -> DataFrame:
    """`_id`, `_version`, `_source` and `_origin` of every document live after all writes.

    `dumped` and `changes` are writes as `docweave.operators.versioning` makes them; an index call writes the
    accepted source row of its id, with the time of the call as version, and without such a row nothing.
    """
    named = requests.filter(F.col("rec_id").isNotNull())
    key, called = doc_key(F.col("rec_id")).alias("_id"), F.col("requested_at")
    call = _place(called, F.lit(REQUEST), F.col("request_id")).alias("_place")
    asked = named.filter(F.col("action") == "index")
    indexed = asked.join(accepted_bodies(source, asked), "rec_id").select(
        key, F.unix_millis(called).alias("_version"), F.lit(False).alias("_deleted"), "_source", call
    )
    sent = lambda rows, origin: rows.select(
        "_id", "_version", "_deleted", "_source", _place(F.col("_arrived_at"), F.lit(origin), F.col("_change_id")).alias("_place")
    )
    writes = sent(dumped, SNAPSHOT).unionByName(sent(changes, CHANGE)).unionByName(indexed)
    removed = named.filter(F.col("action").isin(*DELETE_ACTIONS)).groupBy(key).agg(F.max(call).alias("_removed"))
    left = writes.join(removed, "_id", "left").filter(F.col("_removed").isNull() | (F.col("_place") > F.col("_removed")))
    order = F.struct(F.negative("_version"), ~F.col("_deleted"), F.col("_place"))
    best = left.groupBy("_id").agg(F.min_by(F.struct("_version", "_deleted", "_source", "_place"), order).alias("_w"))
    return best.filter("NOT _w._deleted").select("_id", "_w._version", "_w._source", F.col("_w._place.origin").alias("_origin"))
