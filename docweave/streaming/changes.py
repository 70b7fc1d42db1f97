"""Streaming application of change feeds and id requests.

`apply_changes` keeps a collection current from a stream of versioned
upserts and deletes. Each micro-batch validates its rows (invalid ones go to
quarantine with their reasons), turns valid ones into writes and appends the
winning one of each key; readers resolve them by external versioning. Tombstones
stay in the table, so a late upsert older than a delete stays refused, and no
watermark is needed: the resolution does not depend on arrival order, so
the result is the same for any split into batches and across restarts.

`apply_requests` does the same for index and delete calls, which apply in
call order: of the calls for a key the last one decides.

`quarantine` is a stateless-plus-dedup stream: invalid rows, each change id
once, appended exactly once to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docweave.operators.requests import call_writes, index_misses, initial_call_state
from docweave.operators.versioning import OWN_ORDER, as_writes, change_reasons, live_as_writes, valid_changes
from docweave.streaming.state import StateSink


def _start(stream: DataFrame, sink, checkpoint: str, refresh_interval_s: float | None, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif refresh_interval_s:
        writer = writer.trigger(processingTime=f"{refresh_interval_s} seconds")
    return writer.start()


def quarantined(batch: DataFrame) -> DataFrame:
    """Invalid change rows of a batch, each change id once, with their reasons."""
    checked = batch.withColumn("reasons", change_reasons(batch)).filter(F.size("reasons") > 0)
    return checked.select("change_id", "rec_id", "op", "version_ms", "reasons").dropDuplicates(["change_id"])


def apply_changes(
    spark: SparkSession,
    changes: DataFrame,
    initial_docs: DataFrame,
    name: str,
    work_dir: str,
    refresh_interval_s: float | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StateSink]:
    """Starts the stream; the collection `name` is republished as batches apply."""

    sink = StateSink(
        spark,
        work_dir,
        name,
        initial=lambda: live_as_writes(initial_docs),
        writes=lambda batch: as_writes(valid_changes(batch, dedupe=False)),
        winner=f"min_by({{}}, {OWN_ORDER})",
        side_outputs=lambda batch: {"quarantine": quarantined(batch)},
        refresh_interval_s=refresh_interval_s,
    )
    query = _start(changes, sink, f"{work_dir}/checkpoint", refresh_interval_s, available_now)
    return query, sink


def apply_requests(
    spark: SparkSession,
    requests: DataFrame,
    initial_docs: DataFrame,
    source: DataFrame,
    name: str,
    work_dir: str,
    run_ms: int,
    available_now: bool = True,
) -> tuple[StreamingQuery, StateSink]:
    """Starts the stream of index and delete calls against `source`."""

    sink = StateSink(
        spark,
        work_dir,
        name,
        initial=lambda: initial_call_state(initial_docs),
        writes=lambda batch: call_writes(batch, source, run_ms),
        winner="max_by({}, _call)",
        side_outputs=lambda batch: {"misses": index_misses(batch, source)},
    )
    query = _start(requests, sink, f"{work_dir}/checkpoint", None, available_now)
    return query, sink


def quarantine(changes: DataFrame, table: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Streams invalid change rows, each change id once, into `table`, whose files lie in `out_dir`."""
    checked = changes.withColumn("reasons", change_reasons(changes)).filter(F.size("reasons") > 0)
    deduped = checked.dropDuplicates(["change_id"]).select("change_id", "rec_id", "op", "version_ms", "reasons")
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(table)
