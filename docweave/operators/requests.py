"""Index and delete calls as writes to a collection.

A re-index call re-reads a key's accepted source rows and replaces the
document whole by the row with the highest source position; a delete call
removes the document whatever its version; a call that finds nothing
changes nothing. Calls apply in call order (time, then request id), so per
key the latest effective call decides. That is an aggregation over a call
order struct, independent of how calls are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.catalogue import CATALOGUE
from docweave.functions.keys import doc_key
from docweave.operators.conform import reasons_column, source_json
from docweave.operators.versioning import call_order_resolve
from docweave.sources.fetch import fetch_misses

DELETE_ACTIONS = ("delete", "batch_delete")


def accepted_bodies(src: DataFrame, asked: DataFrame) -> DataFrame:
    """Per asked key, the body of the accepted source row with the highest position.

    The source is cut to the asked keys first, so no other row is checked or serialized.
    """
    src = src.join(asked.select("rec_id"), "rec_id", "left_semi")
    ok = src.filter(F.size(reasons_column(src, CATALOGUE)) == 0)
    return ok.groupBy("rec_id").agg(
        F.max_by(F.struct(F.col("src_seq"), source_json(CATALOGUE).alias("_source")), F.col("src_seq")).alias("_w")
    ).select("rec_id", F.col("_w._source").alias("_source"))


def call_writes(reqs: DataFrame, src: DataFrame, run_ms: int) -> DataFrame:
    """Effective calls as writes: _id, _version, _deleted, _source, _call (order)."""
    call = F.struct(F.lit(1).alias("o"), F.col("requested_at"), F.col("request_id"))
    named = reqs.filter(F.col("rec_id").isNotNull())
    deletes = named.filter(F.col("action").isin(*DELETE_ACTIONS)).select(
        doc_key(F.col("rec_id")).alias("_id"),
        F.lit(None).cast("long").alias("_version"),
        F.lit(True).alias("_deleted"),
        F.lit(None).cast("string").alias("_source"),
        call.alias("_call"),
    )
    asked = named.filter(F.col("action") == "index")
    indexes = asked.join(accepted_bodies(src, asked), "rec_id").select(
        doc_key(F.col("rec_id")).alias("_id"),
        F.lit(run_ms).cast("long").alias("_version"),
        F.lit(False).alias("_deleted"),
        "_source",
        call.alias("_call"),
    )
    return deletes.unionByName(indexes)


def replay_calls(live: DataFrame, writes: DataFrame) -> DataFrame:
    """Live documents after the calls, applied in call order."""
    final = call_order_resolve(initial_call_state(live).unionByName(writes), F.col("_call"))
    return final.filter(~F.col("_deleted")).select("_id", "_version", "_source")


def index_misses(reqs: DataFrame, src: DataFrame) -> DataFrame:
    """Index calls whose id has no accepted source row."""
    calls = reqs.filter((F.col("action") == "index") & F.col("rec_id").isNotNull())
    src = src.join(calls.select("rec_id"), "rec_id", "left_semi")
    ok = src.filter(F.size(reasons_column(src, CATALOGUE)) == 0).select("rec_id")
    return fetch_misses(calls, ok, "rec_id").select("request_id", "rec_id", "requested_at")


def initial_call_state(live: DataFrame) -> DataFrame:
    """Live documents as the state before any call."""
    return live.select(
        "_id",
        "_version",
        F.lit(False).alias("_deleted"),
        "_source",
        F.struct(
            F.lit(0).alias("o"), F.lit(None).cast("timestamp").alias("requested_at"),
            F.lit(None).cast("long").alias("request_id"),
        ).alias("_call"),
    )
