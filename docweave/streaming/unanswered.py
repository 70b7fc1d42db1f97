"""Re-index calls that no change of the same document followed in time.

The calls and the change feed are two streams. Each appends what matters of its rows to a
folder by Spark's own file sink, which with the checkpoints writes each row once across
stops and restarts, so files may come in any order. Reading the result puts calls and
changes in one order of time and looks up the next change of each call's document. That
takes one pass however many calls and changes one document has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docweave.functions.keys import doc_key
from docweave.operators.prefix import DEFAULT_BLOCK_ROWS, prior_max_by_key
from docweave.operators.versioning import valid_changes


def index_calls(requests: DataFrame) -> DataFrame:
    """`request_id`, `_id` and `requested_at` of the calls that ask for a document again."""
    calls = requests.filter((F.col("action") == "index") & F.col("rec_id").isNotNull())
    return calls.select("request_id", doc_key(F.col("rec_id")).alias("_id"), "requested_at")


def watch_calls(requests: DataFrame, changes: DataFrame, work_dir: str) -> list[StreamingQuery]:
    """Starts both streams; they end when all that is there has been read."""

    def append(rows: DataFrame, name: str) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{work_dir}/checkpoints/{name}")
        return writer.trigger(availableNow=True).start(f"{work_dir}/{name}")

    return [append(index_calls(requests), "calls"), append(valid_changes(changes, dedupe=False).select("_id", "arrived_at"), "changes")]


def without_change(calls: DataFrame, changes: DataFrame, span: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The `calls` whose document has no row in `changes` from `requested_at` to `span` later."""
    asked = calls.select("_id", F.col("requested_at").alias("_when"), F.lit(1).alias("_ask"), "request_id")
    sent = changes.select("_id", F.col("arrived_at").alias("_when"), F.lit(0).alias("_ask"))
    # Backwards in time the earliest of the later changes is the next one; one at the time of the call counts.
    order = [F.col("_when").desc(), F.col("_ask").asc(), F.col("request_id").asc(), F.col("_id").asc()]
    arrived = F.when(F.col("_ask") == 0, F.negative(F.unix_micros("_when")))
    both = sent.unionByName(asked, allowMissingColumns=True)
    found = prior_max_by_key(both, "_id", order, {"_next": arrived}, block_rows).filter("_ask = 1")
    following = F.timestamp_micros(F.negative(F.col("_next")))
    late = F.coalesce(following > F.expr(f"_when + INTERVAL {span}"), F.lit(True))
    return found.filter(late).select("request_id", "_id", F.col("_when").alias("requested_at"))


def unanswered_calls(spark: SparkSession, work_dir: str, span: str, latest: DataFrame) -> DataFrame:
    """Calls without a change in time; those whose time isn't over at the `arrived_at` in `latest` are still open."""
    calls = spark.read.schema("request_id long, _id string, requested_at timestamp").parquet(f"{work_dir}/calls")
    changes = spark.read.schema("_id string, arrived_at timestamp").parquet(f"{work_dir}/changes")
    closed = calls.join(F.broadcast(latest.agg(F.max("arrived_at").alias("_latest"))), F.expr(f"requested_at + INTERVAL {span} < _latest"))
    return without_change(closed, changes, span)
