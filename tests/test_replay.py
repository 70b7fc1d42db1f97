"""Rebuild with replay against a sequential plain-Python replay."""

import datetime as dt
import json

import brute
from docweave.plans import change_jobs, common

LOAD_MS = 1772323200000 + 86_400_000


def _values_ok(body):
    checks = (("price", brute.number), ("stock", brute.integer), ("on_sale", brute.boolean),
              ("rating", brute.float32), ("listed_at", brute.date))
    for name, fn in checks:
        v = body.get(name)
        if v is None:
            continue
        text = v if isinstance(v, str) else json.dumps(v)
        if isinstance(v, bool):
            text = "true" if v else "false"
        if fn(text) is None:
            return False
    return True


def test_rebuild_with_replay_matches_sequential(spark, data_root):
    base = f"{data_root}/odd"
    rebuilt = {r._id: (r._version, False, json.loads(r._source))
               for r in common.collection(spark, base, LOAD_MS).select("_id", "_version", "_source").collect()}
    since = dt.datetime.fromtimestamp(LOAD_MS / 1000, dt.timezone.utc).replace(tzinfo=None)
    rows = spark.read.parquet(f"{base}/record_changes.parquet").collect()
    seen, state = set(), dict(rebuilt)
    for r in sorted(rows, key=lambda r: (r.arrived_at, r.change_id)):
        if r.change_id in seen or r.arrived_at < since:
            continue
        seen.add(r.change_id)
        op = None if r.op is None else r.op.strip().lower()
        if r.version_ms is None or op not in ("upsert", "delete") or r.rec_id is None:
            continue
        body = None
        if op == "upsert":
            try:
                body = json.loads(r.payload)
            except (TypeError, ValueError):
                continue
            if not isinstance(body, dict) or not _values_ok(body):
                continue
        k, cur = brute.key(r.rec_id), state.get(brute.key(r.rec_id))
        is_del = op == "delete"
        if cur is None or r.version_ms > cur[0] or (r.version_ms == cur[0] and is_del and not cur[1]):
            state[k] = (r.version_ms, is_del, body)
    want = {k: (v, b) for k, (v, d, b) in state.items() if not d}
    out = change_jobs.rebuild_with_replay(spark, base, load_ms=LOAD_MS).collect()
    got = {r._id: (r._version, json.loads(r._source)) for r in out}
    assert got == want
    for r in out:
        body = want[r._id][1]
        assert r.title is None if body.get("title") is None else r.title.raw == body["title"]
