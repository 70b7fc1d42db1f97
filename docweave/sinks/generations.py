"""Generations and publishing.

A rebuild writes a new physical table, a *generation*, named collection name
plus suffix. Readers use the stable collection name, a catalog view over the
live generation. Publishing switches that view to a new generation only
after the generation's row count has been checked, then drops what it
replaced. Three prior states of the name are handled:

1. unused: the view is created;
2. a plain table: where it is laid out like the generation, the two exchange
   their files in one statement each, the name first, and the generation's name,
   which then holds the old rows, is dropped. Otherwise a session view over the
   new generation shadows the name while the table is renamed away, the catalog
   view is created, and the old table is dropped; other sessions can miss the
   name for that moment;
3. a view over an earlier generation: the view is replaced in one statement
   and the earlier generation is dropped.

Any failure before the switch leaves the name and its rows unchanged. The
view records its generation in a table property, so the next publish knows
what to drop. A generation records its collection, its rows and when its
writing finished, so all generations of a collection can be listed.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

GENERATION_PROPERTY = "docweave.generation"
COLLECTION_PROPERTY = "docweave.collection"
ROWS_PROPERTY = "docweave.rows"
WRITTEN_PROPERTY = "docweave.written_at"


class PublishError(RuntimeError):
    """The new generation cannot be published; the live name is unchanged."""


class GenerationExists(RuntimeError):
    """A generation of that name already exists; it was left untouched."""


def qualified_name(spark: SparkSession, name: str) -> str:
    db = spark.catalog.currentDatabase()
    return f"spark_catalog.`{db}`.`{name}`"


def write_generation(
    df: DataFrame, table: str, collection: str | None = None, buckets: int | None = None, bucket_col: str = "_id"
) -> int:
    """Writes `df` as a new table; fails if the table exists. Returns the rows counted while writing.

    With `collection`, the finished table is marked as a generation of it.
    With `buckets`, rows are hash-bucketed and sorted by `bucket_col`, so a
    later join or aggregation on that column reads the table without
    shuffling it.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        raise GenerationExists(table)
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").format("parquet")
    if buckets:
        writer = writer.bucketBy(buckets, bucket_col).sortBy(bucket_col)
    writer.saveAsTable(table)
    n = int(written.get["n"])
    if collection:
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        spark.sql(
            f"ALTER TABLE {qualified_name(spark, table)} SET TBLPROPERTIES ("
            f"'{COLLECTION_PROPERTY}' = '{collection}', '{ROWS_PROPERTY}' = '{n}', '{WRITTEN_PROPERTY}' = '{now}')"
        )
    return n


def _kind(spark: SparkSession, name: str) -> str | None:
    db = spark.catalog.currentDatabase()
    for t in spark.catalog.listTables(db):
        if t.name == name and not t.isTemporary:
            return "view" if t.tableType == "VIEW" else "table"
    return None


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified_name(spark, name)}").collect()}


def published_generation(spark: SparkSession, name: str) -> str | None:
    """The generation the view `name` currently reads, if recorded."""
    return _properties(spark, name).get(GENERATION_PROPERTY) if _kind(spark, name) == "view" else None


def generation_history(spark: SparkSession, name: str) -> DataFrame:
    """Every existing generation of the collection `name`, oldest first, with its rows, write time and whether it is live.

    Only what the catalog records about the tables is read, none of their rows.
    """
    live = published_generation(spark, name)
    found = []
    for t in spark.catalog.listTables(spark.catalog.currentDatabase(), f"{name}*"):
        marks = _properties(spark, t.name) if t.tableType in ("MANAGED", "EXTERNAL") else {}
        if marks.get(COLLECTION_PROPERTY) == name:
            written = dt.datetime.fromisoformat(marks[WRITTEN_PROPERTY])
            found.append((written, t.name, int(marks[ROWS_PROPERTY])))
    rows = [(i, table, n, written, table == live) for i, (written, table, n) in enumerate(sorted(found), 1)]
    return spark.createDataFrame(
        rows, "generation_no int, generation string, n_rows bigint, written_at timestamp, is_live boolean"
    )


def _create_view(spark: SparkSession, name: str, generation: str, replace: bool, rows: str) -> None:
    verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW"
    spark.sql(
        f"{verb} {qualified_name(spark, name)} "
        f"TBLPROPERTIES ('{GENERATION_PROPERTY}' = '{generation}') "
        f"AS {rows.format(qualified_name(spark, generation))}"
    )


WHOLE = "SELECT * FROM {}"


def _layout(spark: SparkSession, table: str) -> tuple[str, tuple]:
    """Where a table's files lie, and what must be equal for another table to read them."""
    facts = json.loads(spark.sql(f"DESCRIBE EXTENDED {qualified_name(spark, table)} AS JSON").first()[0])
    columns = tuple((f.name, f.dataType.simpleString()) for f in spark.table(qualified_name(spark, table)).schema)
    parts = [facts.get(k) for k in ("type", "provider", "partition_columns", "bucket_columns", "num_buckets")]
    return facts["location"], (columns, json.dumps(parts))


def _exchange_files(spark: SparkSession, name: str, generation: str) -> bool:
    """Gives the table `name` the generation's files and the generation those of `name`; False if they are laid out differently."""
    (old, held), (new, wanted) = _layout(spark, name), _layout(spark, generation)
    if held != wanted:
        return False
    move = lambda table, place: spark.sql(f"ALTER TABLE {qualified_name(spark, table)} SET LOCATION '{place}'")
    move(name, new)
    try:
        move(generation, old)
    except Exception:
        move(name, old)
        raise
    return True


def publish(
    spark: SparkSession,
    name: str,
    generation: str,
    expected_rows: int | None,
    drop_replaced: bool = True,
    rows: str = WHOLE,
    keep: Collection[str] = (),
) -> DataFrame:
    """Points `name` at `generation` and returns what `name` reads afterwards.

    `expected_rows` is what was counted while writing (None: not checked).
    `rows` selects what readers see of the generation, and tables in `keep`
    are never dropped.
    """
    if not spark.catalog.tableExists(generation):
        raise PublishError(f"generation {generation} does not exist")
    if expected_rows is not None:
        actual = spark.table(generation).count()
        if actual != expected_rows:
            raise PublishError(f"generation {generation} has {actual} rows, expected {expected_rows}")
    kind = _kind(spark, name)
    replaced: str | None = None
    if kind is None:
        _create_view(spark, name, generation, replace=False, rows=rows)
    elif kind == "view":
        replaced = published_generation(spark, name)
        _create_view(spark, name, generation, replace=True, rows=rows)
    elif rows == WHOLE and drop_replaced and generation not in keep and _exchange_files(spark, name, generation):
        spark.sql(f"DROP TABLE {qualified_name(spark, generation)}")
    else:
        aside = f"{name}__replaced_{int(time.time() * 1000)}"
        spark.sql(rows.format(qualified_name(spark, generation))).createOrReplaceTempView(name)
        renamed = False
        try:
            spark.sql(f"ALTER TABLE {qualified_name(spark, name)} RENAME TO `{aside}`")
            renamed = True
            _create_view(spark, name, generation, replace=False, rows=rows)
        except Exception:
            if renamed:
                spark.sql(f"ALTER TABLE {qualified_name(spark, aside)} RENAME TO `{name}`")
            raise
        finally:
            spark.catalog.dropTempView(name)
        replaced = aside
    if drop_replaced and replaced and replaced != generation and replaced not in keep:
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name(spark, replaced)}")
    return spark.table(name)
