"""Every write since the dump, replayed one after another in plain Python."""

import brute
import pytest
from pyspark.sql import functions as F

from docweave.operators.requests import accepted_bodies
from docweave.operators.versioning import valid_changes
from docweave.plans import restore_jobs
from docweave.plans.common import snapshot_docs


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_replay_all_writes(spark, data_root, name):
    base = f"{data_root}/{name}"
    table = lambda t: spark.read.parquet(f"{base}/{t}.parquet")
    calls = table("reindex_requests")
    bodies = dict(map(tuple, accepted_bodies(table("catalog_source"), calls.filter("rec_id IS NOT NULL")).collect()))
    events = [(c.arrived_at, 0, c.change_id, c) for c in valid_changes(table("record_changes")).collect()]
    events += [(c.requested_at, 1, c.request_id, c) for c in calls.withColumn("ms", F.unix_millis("requested_at")).collect()]
    held = {d._id: (d._version, False, d._source, "snapshot") for d in snapshot_docs(spark, base).collect()}
    for _, is_call, _, e in sorted(events, key=lambda e: e[:3]):
        if not is_call:
            key, write = e._id, (e.version_ms, e.op == "delete", e.payload, "change")
        elif e.rec_id is None:
            continue
        elif e.action != "index":
            held.pop(brute.key(e.rec_id), None)
            continue
        elif e.rec_id not in bodies:
            continue
        else:
            key, write = brute.key(e.rec_id), (e.ms, False, bodies[e.rec_id], "request")
        if key not in held or write[:2] > held[key][:2]:
            held[key] = write
    want = {(k, v, body, origin) for k, (v, gone, body, origin) in held.items() if not gone}
    got = [tuple(r) for r in restore_jobs.replay_all_writes(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {w[3] for w in want} == {"snapshot", "change", "request"}
