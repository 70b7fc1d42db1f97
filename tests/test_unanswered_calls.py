"""Re-index calls without a change in time, in one run and over restarts with more files."""

import datetime as dt

import brute
import pytest
from pyspark.sql import functions as F

from docweave.operators.versioning import valid_changes
from docweave.plans.stream_jobs import stream_requests_without_change


def expected(spark, base, span=dt.timedelta(hours=24)):
    changes = spark.read.parquet(f"{base}/record_changes.parquet")
    latest = changes.agg(F.max("arrived_at")).first()[0]
    arrivals = {}
    for c in valid_changes(changes).select("_id", "arrived_at").collect():
        arrivals.setdefault(c._id, []).append(c.arrived_at)
    calls = spark.read.parquet(f"{base}/reindex_requests.parquet").collect()
    return {
        (c.request_id, brute.key(c.rec_id), c.requested_at) for c in calls
        if c.action == "index" and c.rec_id is not None and c.requested_at + span < latest
        and not any(c.requested_at <= t <= c.requested_at + span for t in arrivals.get(brute.key(c.rec_id), []))
    }


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_one_run(spark, data_root, name):
    base = f"{data_root}/{name}"
    got = [tuple(r) for r in stream_requests_without_change(spark, base).collect()]
    want = expected(spark, base)
    assert len(got) == len(want) and set(got) == want and want


def test_restarts_with_more_files(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    tables = {t: spark.read.parquet(f"{base}/{t}.parquet") for t in ("reindex_requests", "record_changes")}
    for k in range(3):
        for name, rows in tables.items():
            part = rows.filter(F.pmod(F.hash("rec_id", rows.columns[0]), F.lit(3)) == k).coalesce(1)
            part.write.mode("append").parquet(f"{scratch}/tables/{name}.parquet")
        got = stream_requests_without_change(spark, f"{scratch}/tables", f"{scratch}/work").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(spark, base)


def test_a_change_delivered_late_answers_an_old_call(spark, scratch):
    def add(name, rows, schema):
        df = spark.createDataFrame(rows, schema)
        df.withColumn(df.columns[-1], F.col(df.columns[-1]).cast("timestamp")).coalesce(1).write.mode("append").parquet(f"{scratch}/tables/{name}.parquet")

    calls = "request_id long, rec_id string, action string, requested_at string"
    changes = "change_id long, rec_id string, op string, version_ms long, payload string, arrived_at string"
    got = []
    # Made-up calls and changes: the second delivery is half a year older than the first.
    for k, day in enumerate(("2026-07-01", "2026-01-01")):
        add("reindex_requests", [(2 * k, "a", "index", f"{day} 10:00:00"), (2 * k + 1, "b", "index", f"{day} 10:00:00")], calls)
        add("record_changes", [(2 * k, "a", "delete", 1, None, f"{day} 10:00:00"), (2 * k + 1, "c", "delete", 1, None, "2026-07-05 00:00:00")], changes)
        got.append({r.request_id for r in stream_requests_without_change(spark, f"{scratch}/tables", f"{scratch}/work").collect()})
    assert got == [{1}, {1, 3}]
