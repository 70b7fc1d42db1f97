"""Streaming jobs: the change feed and id requests applied as they arrive.

Each job reads its table as a file stream, drains it (`availableNow`), and
returns the published result. A work folder holds the stream checkpoint,
the per-batch states and the side outputs; pass the same folder to resume
after a stop, or leave it out to start a fresh run under the session's
checkpoint directory.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from docweave.catalogue import COLLECTION
from docweave.operators.ordering import ensure_checkpoint_dir
from docweave.plans.common import DEFAULT_LOAD_MS, snapshot_docs, source
from docweave.sources.tables import read_stream, read_table
from docweave.streaming.changes import apply_changes, apply_requests, quarantine
from docweave.streaming.unanswered import unanswered_calls, watch_calls


def _work_dir(spark: SparkSession, job: str, work_dir: str | None) -> str:
    if work_dir:
        return work_dir
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/docweave/{job}-{uuid.uuid4().hex[:12]}"


def stream_apply_changes(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    refresh_interval_s: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change feed streamed into the collection from the snapshot; final live rows."""
    work = _work_dir(spark, "apply-changes", work_dir)
    stream = read_stream(spark, base_dir, "record_changes", max_files_per_trigger)
    query, sink = apply_changes(
        spark, stream, snapshot_docs(spark, base_dir), COLLECTION, work, refresh_interval_s
    )
    query.awaitTermination()
    sink.publish()
    return spark.table(COLLECTION)


def stream_visibility(spark: SparkSession, base_dir: str, refresh_interval_s: float = 1.0) -> DataFrame:
    """The change feed applied with the view refreshed at a fixed interval, not per batch."""
    return stream_apply_changes(spark, base_dir, refresh_interval_s=refresh_interval_s)


def stream_quarantine_changes(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Invalid change rows set aside by a stream, each once, with their reasons."""
    work = _work_dir(spark, "quarantine", work_dir)
    table = f"{COLLECTION}__quarantine_{hashlib.sha1(work.encode()).hexdigest()[:10]}"
    query = quarantine(read_stream(spark, base_dir, "record_changes"), table, work)
    query.awaitTermination()
    return spark.table(table)


def stream_reindex_requests(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, run_ms: int = DEFAULT_LOAD_MS
) -> DataFrame:
    """Index and delete calls streamed against the collection; final live rows."""
    work = _work_dir(spark, "reindex", work_dir)
    stream = read_stream(spark, base_dir, "reindex_requests")
    query, sink = apply_requests(
        spark, stream, snapshot_docs(spark, base_dir), source(spark, base_dir), COLLECTION, work, run_ms
    )
    query.awaitTermination()
    sink.publish()
    return spark.table(COLLECTION)


def stream_requests_without_change(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    span: str = "24 HOURS",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Index calls that no valid change of the same document followed within `span`."""
    work = _work_dir(spark, "unanswered", work_dir)
    requests = read_stream(spark, base_dir, "reindex_requests", max_files_per_trigger)
    changes = read_stream(spark, base_dir, "record_changes", max_files_per_trigger)
    for query in watch_calls(requests, changes, work):
        query.awaitTermination()
    return unanswered_calls(spark, work, span, read_table(spark, base_dir, "record_changes"))
