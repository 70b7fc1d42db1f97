"""Jobs that apply id requests and source comparisons to the live collection.

The live collection starts as the snapshot of what was indexed before this
run. Re-index calls re-read a key's accepted source rows (the highest source
position wins) and replace the document whole; delete calls remove the
document whatever its version. Calls apply in call order, so per key the
latest effective call decides; a call that finds no source rows changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.catalogue import CATALOGUE, COLLECTION
from docweave.functions.keys import doc_key
from docweave.operators.conform import reasons_column, source_json
from docweave.operators.requests import (
    DELETE_ACTIONS,
    accepted_bodies,
    call_writes,
    index_misses,
    replay_calls,
)
from docweave.plans.catalog_jobs import COLLECTION_SQL, SOURCE_REASONS_SQL
from docweave.plans.common import DEFAULT_LOAD_MS, collection, new_suffix, snapshot_docs, source
from docweave.sinks.generations import publish, write_generation
from docweave.sources.tables import read_table

# Default start of the re-index window: 2026-03-01 00:00:00 UTC.
DEFAULT_SINCE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


# DuckDB statements of what some jobs return, over views named as the tables.
DELETE_BY_IDS_SQL = """
SELECT doc_id AS _id, doc_version AS _version, source_json AS _source
FROM index_snapshot
WHERE doc_id NOT IN (
  SELECT CASE WHEN strlen(rec_id) <= 512 THEN rec_id ELSE sha256(rec_id) END
  FROM reindex_requests
  WHERE action IN ('delete', 'batch_delete') AND rec_id IS NOT NULL)
"""

# Per exact key, the body of the accepted source row with the highest position.
_BEST_BODIES_SQL = SOURCE_REASONS_SQL + """
, best AS (
  SELECT rec_id, arg_max(_body, src_seq) AS _body
  FROM reasons WHERE len(reasons) = 0 GROUP BY rec_id
)
"""

# The id-request jobs run with the default run time, 2026-03-01 00:00:00 UTC
# in epoch ms.
UPSERT_BY_ID_SQL = _BEST_BODIES_SQL + """
, found AS (
  SELECT CASE WHEN strlen(b.rec_id) <= 512 THEN b.rec_id ELSE sha256(b.rec_id) END AS _id,
         1772323200000 AS _version, b._body AS _source
  FROM best b
  WHERE b.rec_id IN (SELECT rec_id FROM reindex_requests WHERE action = 'index' AND rec_id IS NOT NULL)
)
SELECT doc_id AS _id, doc_version AS _version, source_json AS _source
FROM index_snapshot WHERE doc_id NOT IN (SELECT _id FROM found)
UNION ALL
SELECT * FROM found
"""

REINDEX_MODIFIED_SINCE_SQL = SOURCE_REASONS_SQL + """
, found AS (
  SELECT _id, 1772323200000 AS _version, arg_max(_body, src_seq) AS _source
  FROM reasons
  WHERE len(reasons) = 0 AND modified_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  GROUP BY _id
)
SELECT doc_id AS _id, doc_version AS _version, source_json AS _source
FROM index_snapshot WHERE doc_id NOT IN (SELECT _id FROM found)
UNION ALL
SELECT * FROM found
"""

# Calls in call order: the latest effective call per key decides; an index
# call with no accepted source row changes nothing.
APPLY_REINDEX_REQUESTS_SQL = _BEST_BODIES_SQL + """
, writes AS (
  SELECT doc_id AS _id, doc_version AS v, false AS del, source_json AS src,
         0 AS o, CAST(NULL AS TIMESTAMPTZ) AS t, CAST(NULL AS BIGINT) AS rid
  FROM index_snapshot
  UNION ALL
  SELECT CASE WHEN strlen(q.rec_id) <= 512 THEN q.rec_id ELSE sha256(q.rec_id) END,
         NULL, true, NULL, 1, q.requested_at, q.request_id
  FROM reindex_requests q
  WHERE q.action IN ('delete', 'batch_delete') AND q.rec_id IS NOT NULL
  UNION ALL
  SELECT CASE WHEN strlen(q.rec_id) <= 512 THEN q.rec_id ELSE sha256(q.rec_id) END,
         1772323200000, false, b._body, 1, q.requested_at, q.request_id
  FROM reindex_requests q JOIN best b ON b.rec_id = q.rec_id
  WHERE q.action = 'index'
), latest AS (
  SELECT _id, arg_max(v, (o, t, rid)) AS v, arg_max(del, (o, t, rid)) AS del, arg_max(src, (o, t, rid)) AS src
  FROM writes GROUP BY _id
)
SELECT _id, v AS _version, src AS _source FROM latest WHERE NOT del
"""

# Bodies compared as their top-level entries sorted by key (values as
# minified JSON), so key order and blanks do not count.
SNAPSHOT_SOURCE_DIFF_SQL = COLLECTION_SQL + """
SELECT coalesce(s.doc_id, d._id) AS _id,
       CASE WHEN d._id IS NULL THEN 'only_live'
            WHEN s.doc_id IS NULL THEN 'only_source'
            WHEN list_sort(map_entries(CAST(json(s.source_json) AS MAP(VARCHAR, JSON))))
               = list_sort(map_entries(CAST(json(d._body) AS MAP(VARCHAR, JSON)))) THEN 'same'
            ELSE 'changed' END AS status,
       s.doc_version AS live_version
FROM index_snapshot s FULL OUTER JOIN docs d ON d._id = s.doc_id
"""

DELETE_STALE_DOCUMENTS_SQL = SOURCE_REASONS_SQL + """
SELECT doc_id AS _id, doc_version AS _version, source_json AS _source
FROM index_snapshot
WHERE doc_id IN (SELECT _id FROM reasons WHERE len(reasons) = 0)
"""

REBUILD_DROP_REPORT_SQL = SOURCE_REASONS_SQL + """
, per_key AS (
  SELECT _id, count(*) AS n, bool_or(len(reasons) = 0) AS any_ok
  FROM reasons WHERE rec_id IS NOT NULL GROUP BY _id
)
SELECT s.doc_id AS _id,
       CASE WHEN coalesce(k.n, 0) > 0 THEN 'rejected' ELSE 'missing' END AS cause,
       coalesce(k.n, 0) AS n_source_rows
FROM index_snapshot s LEFT JOIN per_key k ON k._id = s.doc_id
WHERE NOT coalesce(k.any_ok, false)
"""


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reindex_requests")


def _replace(live: DataFrame, replacements: DataFrame) -> DataFrame:
    """`live` with every document of `replacements` replaced whole."""
    kept = live.join(replacements.select("_id"), "_id", "left_anti")
    return kept.unionByName(replacements.select("_id", "_version", "_source"))


def upsert_by_id(spark: SparkSession, base_dir: str, run_ms: int = DEFAULT_LOAD_MS) -> DataFrame:
    """Every id asked for re-indexing re-read from the source and replaced whole."""
    asked = (
        _requests(spark, base_dir)
        .filter((F.col("action") == "index") & F.col("rec_id").isNotNull())
        .select("rec_id")
        .distinct()
    )
    found = accepted_bodies(source(spark, base_dir), asked).select(
        doc_key(F.col("rec_id")).alias("_id"), F.lit(run_ms).cast("long").alias("_version"), "_source"
    )
    return _replace(snapshot_docs(spark, base_dir), found)


def delete_by_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents named by delete and batch_delete calls removed, whatever their version."""
    gone = (
        _requests(spark, base_dir)
        .filter(F.col("action").isin(*DELETE_ACTIONS) & F.col("rec_id").isNotNull())
        .select(doc_key(F.col("rec_id")).alias("_id"))
    )
    return snapshot_docs(spark, base_dir).join(gone, "_id", "left_anti")


def apply_reindex_requests(
    spark: SparkSession, base_dir: str, run_ms: int = DEFAULT_LOAD_MS, suffix: str | None = None
) -> DataFrame:
    """Index, delete and batch_delete calls replayed in call order; written as the next generation."""
    reqs, src = _requests(spark, base_dir), source(spark, base_dir)
    result = replay_calls(snapshot_docs(spark, base_dir), call_writes(reqs, src, run_ms))
    generation = f"{COLLECTION}{suffix or new_suffix(run_ms)}"
    n = write_generation(result, generation, COLLECTION)
    index_misses(reqs, src).write.mode("errorifexists").format("parquet").saveAsTable(f"{generation}__misses")
    return publish(spark, COLLECTION, generation, n)


def reindex_modified_since(
    spark: SparkSession, base_dir: str, since: dt.datetime = DEFAULT_SINCE, run_ms: int = DEFAULT_LOAD_MS
) -> DataFrame:
    """Every accepted source record changed since a time re-indexed into the collection."""
    src = source(spark, base_dir)
    changed = src.filter(F.col("modified_at") >= F.lit(since))
    ok = changed.filter(F.size(reasons_column(changed, CATALOGUE)) == 0)
    best = ok.groupBy(doc_key(F.col("rec_id")).alias("_id")).agg(
        F.max_by(source_json(CATALOGUE), F.col("src_seq")).alias("_source")
    )
    found = best.select("_id", F.lit(run_ms).cast("long").alias("_version"), "_source")
    return _replace(snapshot_docs(spark, base_dir), found)


def _accepted_ids(src: DataFrame) -> DataFrame:
    ok = src.filter(F.size(reasons_column(src, CATALOGUE)) == 0)
    return ok.select(doc_key(F.col("rec_id")).alias("_id")).distinct()


def delete_stale_documents(spark: SparkSession, base_dir: str, suffix: str | None = None) -> DataFrame:
    """Documents whose key no accepted source row holds removed; next generation written."""
    kept = snapshot_docs(spark, base_dir).join(_accepted_ids(source(spark, base_dir)), "_id", "left_semi")
    generation = f"{COLLECTION}{suffix or new_suffix(DEFAULT_LOAD_MS)}"
    n = write_generation(kept, generation, COLLECTION)
    return publish(spark, COLLECTION, generation, n)


def _canonical(body) -> F.Column:
    """A digest of the JSON text in canonical form (keys sorted, no blanks); null if invalid.

    Only the 32-byte digest travels through the comparison join, not the body.
    """
    return F.sha2(F.to_json(F.try_parse_json(body)), 256)


def snapshot_source_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids only live, only in the source, or in both with equal or differing bodies."""
    src = collection(spark, base_dir).select("_id", _canonical(F.col("_source")).alias("_src"))
    snap = read_table(spark, base_dir, "index_snapshot").select(
        F.col("doc_id").alias("_id"), "doc_version", _canonical(F.col("source_json")).alias("_live")
    )
    both = snap.join(src, "_id", "full_outer")
    status = (
        F.when(F.col("_src").isNull(), F.lit("only_live"))
        .when(F.col("_live").isNull() & F.col("doc_version").isNull(), F.lit("only_source"))
        .when(F.col("_live").eqNullSafe(F.col("_src")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("_id", status.alias("status"), F.col("doc_version").alias("live_version"))


def rebuild_drop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live documents a rebuild would drop: their key is rejected or missing in the source."""
    src = source(spark, base_dir).filter(F.col("rec_id").isNotNull())
    per_key = src.groupBy(doc_key(F.col("rec_id")).alias("_id")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.size(reasons_column(src, CATALOGUE)) == 0).alias("_any_ok")
    )
    snap = read_table(spark, base_dir, "index_snapshot").select(F.col("doc_id").alias("_id"))
    joined = snap.join(per_key, "_id", "left").filter(~F.coalesce(F.col("_any_ok"), F.lit(False)))
    return joined.select(
        "_id",
        F.when(F.col("_n") > 0, F.lit("rejected")).otherwise(F.lit("missing")).alias("cause"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_source_rows"),
    )
