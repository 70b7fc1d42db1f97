"""Restoring the collection: from its own dump alone, or with every write since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.catalogue import CATALOGUE, COLLECTION
from docweave.functions.keys import doc_key
from docweave.operators.conform import conform, reasons_column
from docweave.operators.replay import replayed
from docweave.operators.versioning import as_writes, is_json_object, live_as_writes, valid_changes
from docweave.plans.change_jobs import BODY_CONFORM_CTES, CONFORMED_BODY_COLUMNS_SQL, parsed_body
from docweave.plans.common import DEFAULT_LOAD_MS, new_suffix, readings, snapshot_docs, source
from docweave.sinks.generations import publish, write_generation
from docweave.sources.tables import read_table

BAD_BODY = "bad_body"

# DuckDB statement of what the job returns, over views named as the tables.
RESTORE_COLLECTION_SQL = """
WITH objects AS (
  SELECT doc_id, source_json->>'$.rec_id' AS rec_id, source_json AS payload FROM index_snapshot
  WHERE CASE WHEN json_valid(source_json) THEN json_type(source_json) = 'OBJECT' ELSE false END
), bodies AS (
  SELECT doc_id AS _key, CASE WHEN strlen(rec_id) <= 512 THEN rec_id ELSE sha256(rec_id) END AS _id, payload
  FROM objects WHERE rec_id IS NOT NULL
)
""" + BODY_CONFORM_CTES + """
SELECT c._id, s.doc_version AS _version, s.source_json AS _source,""" + CONFORMED_BODY_COLUMNS_SQL + """
FROM conformed c JOIN index_snapshot s ON s.doc_id = c._key WHERE len(c.failed) = 0
QUALIFY row_number() OVER (PARTITION BY c._id ORDER BY s.doc_version DESC, s.doc_id) = 1
"""


def restore_collection(spark: SparkSession, base_dir: str, suffix: str | None = None) -> DataFrame:
    """Every stored body decoded, keyed, typed and analyzed anew, then published as the collection.

    Bodies that cannot be restored are written with their reasons to
    `<generation>__rejects`. Of several bodies with one key the highest version
    stays, then the smallest stored id; they are compared without their bodies.
    """
    dump = read_table(spark, base_dir, "index_snapshot").select(
        "doc_id", F.col("doc_version").alias("_version"), F.col("source_json").alias("_source")
    )
    bodies = parsed_body(dump, "_source")
    reasons = F.when(is_json_object(F.col("_source")), reasons_column(bodies, CATALOGUE)).otherwise(F.array(F.lit(BAD_BODY)))
    checked = bodies.select("doc_id", "_version", doc_key(F.col(CATALOGUE.key)).alias("_id"), reasons.alias("reasons"))
    newest = F.min_by("doc_id", F.struct(F.negative("_version"), F.col("doc_id")))
    best = checked.filter("size(reasons) = 0").groupBy("_id").agg(newest.alias("doc_id"))
    docs = conform(
        bodies.join(best.select("doc_id"), "doc_id", "left_semi"),
        CATALOGUE,
        readings(spark, base_dir),
        extra=(F.col("_version"), F.col("_source")),
    )
    generation = f"{COLLECTION}{suffix or new_suffix(DEFAULT_LOAD_MS)}"
    n = write_generation(docs, generation, COLLECTION)
    rejected = checked.filter("size(reasons) > 0").select("doc_id", "_version", "reasons")
    rejected.write.mode("errorifexists").format("parquet").saveAsTable(f"{generation}__rejects")
    return publish(spark, COLLECTION, generation, n)


def replay_all_writes(spark: SparkSession, base_dir: str, suffix: str | None = None) -> DataFrame:
    """The live collection recovered after a loss: every write since the dump replayed in order, then published."""
    changes = as_writes(valid_changes(read_table(spark, base_dir, "record_changes"), dedupe=False))
    docs = replayed(
        live_as_writes(snapshot_docs(spark, base_dir)), changes, read_table(spark, base_dir, "reindex_requests"), source(spark, base_dir)
    )
    origin = F.element_at(F.array(*map(F.lit, ("snapshot", "change", "request"))), F.col("_origin") + 1)
    generation = f"{COLLECTION}{suffix or new_suffix(DEFAULT_LOAD_MS)}"
    n = write_generation(docs.select("_id", "_version", "_source", origin.alias("origin")), generation, COLLECTION)
    return publish(spark, COLLECTION, generation, n)
