"""Streams equal the batch result for any split into micro-batches and across restarts."""

import json
import os
import shutil

from pyspark.sql import functions as F

from docweave.plans import change_jobs, request_jobs, stream_jobs
from docweave.sources.tables import read_stream, read_table
from docweave.streaming.changes import apply_changes


def _split_copy(spark, src_base, dst_base, table, parts, order):
    """Copies the small tables and writes `table` as several files (one per part)."""
    for name in ("index_snapshot", "catalog_source", "pinyin_dict"):
        shutil.copy(f"{src_base}/{name}.parquet", f"{dst_base}/{name}.parquet")
    df = read_table(spark, src_base, table).withColumn("_part", F.abs(F.xxhash64(*order)) % parts)
    for p in range(parts):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(
            f"{dst_base}/{table}.parquet"
        )


def _docs(df):
    return {r._id: (r._version, json.loads(r._source)) for r in df.collect()}


def test_change_stream_equals_batch_and_survives_restart(spark, data_root, scratch):
    src = f"{data_root}/odd"
    _split_copy(spark, src, scratch, "record_changes", 3, ["change_id"])
    want = _docs(change_jobs.resolved_state(spark, src).filter("NOT _deleted").select("_id", "_version", "_source"))

    one_by_one = stream_jobs.stream_apply_changes(spark, scratch, work_dir=f"{scratch}/w1", max_files_per_trigger=1)
    assert _docs(one_by_one) == want

    # A stopped stream resumes where it left off when files arrive later.
    part = f"{scratch}/later"
    import os

    os.makedirs(part)
    files = sorted(f for f in os.listdir(f"{scratch}/record_changes.parquet") if f.endswith(".parquet"))
    held = files[-1]
    shutil.move(f"{scratch}/record_changes.parquet/{held}", f"{part}/{held}")
    first = stream_jobs.stream_apply_changes(spark, scratch, work_dir=f"{scratch}/w2")
    # A new session knows none of the state tables: forget them (their files stay).
    forgotten = [t.name for t in spark.catalog.listTables() if t.name.startswith("goods__stream_")]
    for name in forgotten:
        spark.sql(f"DROP TABLE `{name}`")
    assert forgotten
    shutil.move(f"{part}/{held}", f"{scratch}/record_changes.parquet/{held}")
    resumed = stream_jobs.stream_apply_changes(spark, scratch, work_dir=f"{scratch}/w2")
    assert _docs(resumed) == want
    assert first is not None


def test_restart_with_other_shuffle_partitions_and_a_late_refresh(spark, data_root, scratch):
    src = f"{data_root}/odd"
    _split_copy(spark, src, scratch, "record_changes", 4, ["change_id"])
    want = _docs(change_jobs.resolved_state(spark, src).filter("NOT _deleted").select("_id", "_version", "_source"))
    folder, before = f"{scratch}/record_changes.parquet", spark.conf.get("spark.sql.shuffle.partitions")
    held = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))[1:]
    os.makedirs(f"{scratch}/later")
    for name in held:
        shutil.move(f"{folder}/{name}", f"{scratch}/later/{name}")
    try:
        for partitions, name in zip(("8", "5", "16", "3"), [None, *held]):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            if name:
                shutil.move(f"{scratch}/later/{name}", f"{folder}/{name}")
            got = stream_jobs.stream_apply_changes(spark, scratch, work_dir=f"{scratch}/w")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert _docs(got) == want


def test_request_stream_equals_batch(spark, data_root, scratch):
    src = f"{data_root}/odd"
    _split_copy(spark, src, scratch, "reindex_requests", 3, ["request_id"])
    reqs, source = request_jobs._requests(spark, src), request_jobs.source(spark, src)
    from docweave.operators.requests import call_writes, replay_calls
    from docweave.plans.common import snapshot_docs

    want = _docs(replay_calls(snapshot_docs(spark, src), call_writes(reqs, source, 7)))
    got = stream_jobs.stream_reindex_requests(spark, scratch, work_dir=f"{scratch}/w", run_ms=7)
    assert _docs(got) == want


def test_quarantine_stream_lists_each_invalid_row_once(spark, data_root, scratch):
    src = f"{data_root}/odd"
    _split_copy(spark, src, scratch, "record_changes", 2, ["change_id"])
    got = stream_jobs.stream_quarantine_changes(spark, scratch, work_dir=f"{scratch}/q").collect()
    ids = [r.change_id for r in got]
    assert len(ids) == len(set(ids)) > 0
    assert all(r.reasons for r in got)
    valid = {r.change_id for r in change_jobs._valid(spark, src).collect()}
    assert not valid & set(ids)


def test_consecutive_batch_runs_equal_one_run(spark, data_root, scratch):
    import os

    from docweave.sinks.generations import GENERATION_PROPERTY

    src = f"{data_root}/odd"
    want = _docs(change_jobs.resolved_state(spark, src).filter("NOT _deleted").select("_id", "_version", "_source"))
    changes = read_table(spark, src, "record_changes")
    half = F.abs(F.xxhash64("change_id")) % 2
    for name, part in (("first", 0), ("second", 1)):
        os.makedirs(f"{scratch}/{name}")
        shutil.copy(f"{src}/index_snapshot.parquet", f"{scratch}/{name}/index_snapshot.parquet")
        changes.filter(half == part).write.parquet(f"{scratch}/{name}/record_changes.parquet")
    change_jobs.apply_change_batch(spark, f"{scratch}/first", suffix="_run1")
    got = change_jobs.apply_change_batch(spark, f"{scratch}/second", suffix="_run2", previous_state="goods_run1__state")
    assert _docs(got) == want
    assert GENERATION_PROPERTY


def test_restart_with_nothing_new_publishes_last_state(spark, data_root, scratch):
    src = f"{data_root}/odd"
    _split_copy(spark, src, scratch, "record_changes", 2, ["change_id"])
    first = _docs(stream_jobs.stream_apply_changes(spark, scratch, work_dir=f"{scratch}/w"))
    spark.sql("DROP VIEW IF EXISTS goods")
    again = _docs(stream_jobs.stream_apply_changes(spark, scratch, work_dir=f"{scratch}/w"))
    assert again == first


def test_quarantine_reasons_match_rules(spark, data_root, scratch):
    from test_changes import _is_object

    src = f"{data_root}/odd"
    _split_copy(spark, src, scratch, "record_changes", 2, ["change_id"])
    want = {}
    for r in read_table(spark, src, "record_changes").collect():
        op = None if r.op is None else r.op.strip().lower()
        reasons = []
        if r.version_ms is None:
            reasons.append("null_version")
        if op not in ("upsert", "delete"):
            reasons.append("bad_op")
        if r.rec_id is None:
            reasons.append("bad_key")
        if op == "upsert" and not _is_object(r.payload):
            reasons.append("bad_payload")
        if reasons:
            want[r.change_id] = (r.rec_id, r.op, r.version_ms, reasons)
    got = stream_jobs.stream_quarantine_changes(spark, scratch, work_dir=f"{scratch}/q").collect()
    assert {r.change_id: (r.rec_id, r.op, r.version_ms, r.reasons) for r in got} == want
    assert len(got) == len(want)


def test_small_batches_write_only_what_they_change(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    _split_copy(spark, src, scratch, "record_changes", 1, ["change_id"])
    folder = f"{scratch}/record_changes.parquet"
    # Further files with few changes each; the second one delivers the rows of the first again.
    few = read_table(spark, src, "record_changes").filter("change_id % 50 = 0").withColumn(
        "version_ms", F.col("version_ms") + 10**9
    )
    keys = change_jobs.valid_changes(few).select("_id").distinct().count()
    work = f"{scratch}/w"
    stream_jobs.stream_apply_changes(spark, scratch, work_dir=work)
    for _ in range(3):
        few.coalesce(1).write.mode("append").parquet(folder)
        got = stream_jobs.stream_apply_changes(spark, scratch, work_dir=work)
    want = change_jobs.resolved_state(spark, scratch).filter("NOT _deleted").select("_id", "_version", "_source")
    assert _docs(got) == _docs(want)
    sizes = {r.batch_no: r["count"] for r in spark.read.parquet(f"{work}/writes").groupBy("batch_no").count().collect()}
    assert sizes[0] > keys > 0 and [sizes[i] for i in (1, 2, 3)] == [keys] * 3


def test_a_retried_batch_changes_nothing(spark, data_root, scratch):
    src = f"{data_root}/odd"
    _split_copy(spark, src, scratch, "record_changes", 2, ["change_id"])
    docs = stream_jobs.snapshot_docs(spark, src)
    query, sink = apply_changes(spark, read_stream(spark, scratch, "record_changes", 1), docs, "retried", f"{scratch}/w")
    query.awaitTermination()
    want, aside = _docs(spark.table("retried")), sink.side_output("quarantine").count()
    for batch in (1, 0):
        sink(read_table(spark, src, "record_changes").filter("change_id % 3 = 0"), batch)
    assert _docs(spark.table("retried")) == want and sink.side_output("quarantine").count() == aside


def test_quarantined_once_over_redeliveries_in_other_batches(spark, data_root, scratch):
    src = f"{data_root}/odd"
    _split_copy(spark, src, scratch, "record_changes", 2, ["change_id"])
    folder, docs = f"{scratch}/record_changes.parquet", stream_jobs.snapshot_docs(spark, src)
    for _ in range(2):
        query, sink = apply_changes(spark, read_stream(spark, scratch, "record_changes"), docs, "redelivered", f"{scratch}/w")
        query.awaitTermination()
        read_table(spark, src, "record_changes").write.mode("append").parquet(folder)
    ids = [r.change_id for r in sink.side_output("quarantine").collect()]
    assert len(os.listdir(f"{scratch}/w/quarantine")) == 2
    assert len(ids) == len(set(ids)) > 0
