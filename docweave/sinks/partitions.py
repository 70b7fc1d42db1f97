"""A live collection stored in partitions, of which a batch rewrites only those it changes.

The partition of a document follows from its key, so a batch of changes names the
partitions it may touch. Its winning writes are compared with the versions held there;
only partitions in which a document is added, replaced or removed are written
again, by dynamic partition overwrite, and the files of all others stay.

Deleted keys must go on refusing older upserts, also where nothing else changes.
They lie in a second table that is only appended to. A batch that stops half-way can
be applied again: it finds what is still missing, and what is done changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.ordering import written_once
from docweave.operators.versioning import own_order, resolve
from docweave.sinks.generations import GenerationExists, qualified_name

# Two hexadecimal digits.
MAX_PARTS = 256
_HELD = ["_id", "_version", "_deleted", "_origin", "_arrived_at", "_change_id"]


def part_of(key: Column) -> Column:
    """The partition of a document key: the first two hexadecimal digits of its SHA-256."""
    return F.substring(F.sha2(key, 256), 1, 2)


def _tombstones(table: str) -> str:
    return f"{table}__tombstones"


def create_partitioned(state: DataFrame, table: str) -> None:
    """Writes a resolved state (tombstones included) as a partitioned collection named `table`."""
    spark = state.sparkSession
    if spark.catalog.tableExists(table):
        raise GenerationExists(table)
    state = written_once(state.select(*_HELD, "_source", part_of(F.col("_id")).alias("part")))
    gone = state.filter("_deleted").drop("_source")
    gone.write.mode("errorifexists").format("parquet").saveAsTable(_tombstones(table))
    # A partition larger than the others is split over several tasks and files.
    docs = state.filter("NOT _deleted").hint("rebalance", "part")
    docs.write.mode("errorifexists").format("parquet").partitionBy("part").saveAsTable(table)


def _overwrite_parts(rows: DataFrame, table: str) -> None:
    """Replaces the partitions that `rows` lie in. Inserts into a table take this mode from the session only."""
    conf, name = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(name)
    conf.set(name, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        conf.set(name, before)


def apply_to_partitions(spark: SparkSession, table: str, writes: DataFrame) -> list[str]:
    """Applies writes to a partitioned collection and returns the partitions written again."""
    fresh = written_once(resolve(writes.select(*_HELD, "_source")).withColumn("part", part_of(F.col("_id"))))
    # At most MAX_PARTS values, as few as the batch touches.
    asked = [r["part"] for r in fresh.select("part").distinct().collect()]
    docs = spark.table(table).filter(F.col("part").isin(asked))
    gone = spark.table(_tombstones(table)).filter(F.col("part").isin(asked))

    def narrow(rows: DataFrame, place: str) -> DataFrame:
        return rows.select(*_HELD, "part", F.lit(place).alias("_place"))

    keys = fresh.select("_id")
    held = narrow(docs, "docs").unionByName(narrow(gone, "gone")).join(keys, "_id", "left_semi")
    decided = written_once(
        held.unionByName(narrow(fresh, "fresh")).groupBy("_id", "part").agg(
            # What is held stays before an equal write of the batch.
            F.min_by(F.struct("_version", "_deleted", "_place"), F.struct(own_order(), F.col("_place") == "fresh")).alias("_now"),
            F.max(F.when(F.col("_place") == "docs", F.col("_version"))).alias("_before"),
        )
    )
    buried = decided.filter("_now._deleted AND _now._place = 'fresh'").select("_id")
    fresh.join(buried, "_id", "left_semi").select(*spark.table(_tombstones(table)).columns).write.insertInto(_tombstones(table))

    after = F.when(~F.col("_now._deleted"), F.col("_now._version"))
    come = (F.col("_now._place") == "fresh") & ~F.col("_now._deleted")
    changed = decided.filter(come | ~after.eqNullSafe(F.col("_before")))
    touched = sorted(r["part"] for r in changed.select("part").distinct().collect())
    if touched:
        stay = docs.filter(F.col("part").isin(touched)).join(changed.select("_id"), "_id", "left_anti")
        come = fresh.join(changed.filter("NOT _now._deleted").select("_id"), "_id", "left_semi")
        rows = written_once(stay.unionByName(come.select(*stay.columns)).select(*spark.table(table).columns))
        _overwrite_parts(rows.hint("rebalance", "part"), table)
        for part in set(touched) - {r["part"] for r in rows.select("part").distinct().collect()}:
            # Its last document was removed, so there was nothing to write over it.
            spark.sql(f"ALTER TABLE {qualified_name(spark, table)} DROP IF EXISTS PARTITION (part = '{part}')")
        spark.catalog.refreshTable(table)
    return touched
