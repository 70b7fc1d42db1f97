"""Batches applied to a partitioned collection: same rows as a full resolution, other files untouched."""

import datetime as dt
import pathlib
import uuid

from pyspark.sql import functions as F

from docweave.operators.versioning import as_writes, live, live_as_writes, resolve, valid_changes
from docweave.plans.common import snapshot_docs
from docweave.sinks.partitions import apply_to_partitions, create_partitioned, part_of

FEED = "change_id long, rec_id string, op string, version_ms long, arrived_at timestamp, payload string"


def feed(spark, rows):
    time = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, k, op, v, time + dt.timedelta(seconds=i), "{}") for i, k, op, v in rows]
    return as_writes(valid_changes(spark.createDataFrame(rows, FEED)))


def files(spark, table):
    names = spark.table(table).select(F.input_file_name().alias("f")).distinct().collect()
    return {r.f: pathlib.Path(r.f.removeprefix("file://")).stat().st_mtime_ns for r in names}


def rows(df):
    return sorted(tuple(r) for r in df.select("_id", "_version").collect())


def test_only_changed_parts_are_written(spark):
    table = f"parts_{uuid.uuid4().hex[:8]}"
    first = feed(spark, [(i, f"k{i}", "upsert", 10) for i in range(60)] + [(60, "k1", "delete", 20)])
    create_partitioned(resolve(first), table)
    before = files(spark, table)
    # Two lose, one is a delete of an unknown key, one changes k5, one removes k7.
    batch = feed(spark, [(70, "k2", "upsert", 9), (71, "k1", "upsert", 20), (72, "new", "delete", 5), (73, "k5", "upsert", 11), (74, "k7", "delete", 10)])
    parts = {r.k: r.p for r in spark.createDataFrame([("k5",), ("k7",)], "k string").select("k", part_of(F.col("k")).alias("p")).collect()}
    assert apply_to_partitions(spark, table, batch) == sorted(set(parts.values()))
    after = files(spark, table)
    kept = {f: t for f, t in before.items() if not any(f"part={p}/" in f for p in parts.values())}
    assert kept.items() <= after.items()
    assert rows(spark.table(table)) == rows(live(resolve(first.unionByName(batch))))
    assert apply_to_partitions(spark, table, batch) == []
    # The delete of the unknown key still refuses an older upsert, and a newer one comes in.
    assert apply_to_partitions(spark, table, feed(spark, [(80, "new", "upsert", 4)])) == []
    assert len(apply_to_partitions(spark, table, feed(spark, [(81, "new", "upsert", 6)]))) == 1
    assert ("new", 6) in rows(spark.table(table))


def test_batches_equal_one_resolution(spark, data_root):
    base = f"{data_root}/odd"
    changes = as_writes(valid_changes(spark.read.parquet(f"{base}/record_changes.parquet"), dedupe=False))
    dumped = live_as_writes(snapshot_docs(spark, base))
    table = f"parts_{uuid.uuid4().hex[:8]}"
    create_partitioned(resolve(dumped), table)
    for k in range(3):
        apply_to_partitions(spark, table, changes.filter(F.col("_change_id") % 3 == k))
    want = live(resolve(dumped.unionByName(changes)))
    got = spark.table(table).select("_id", "_version", "_source")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
