"""Change-feed resolution against a sequential plain-Python replay."""

import json

import pytest

import brute
from docweave.plans import change_jobs

DIRS = ["odd", "sf0.01"]


def _is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def valid_changes(spark, base):
    rows = spark.read.parquet(f"{base}/record_changes.parquet").collect()
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: (r.arrived_at, r.change_id)):
        if r.change_id in seen:
            continue
        seen.add(r.change_id)
        op = None if r.op is None else r.op.strip().lower()
        if r.version_ms is None or op not in ("upsert", "delete") or r.rec_id is None:
            continue
        if op == "upsert" and not _is_object(r.payload):
            continue
        out.append(dict(change_id=r.change_id, id=brute.key(r.rec_id), op=op, v=r.version_ms,
                        at=r.arrived_at, payload=r.payload))
    return out


def replay(spark, base, with_snapshot=True):
    """Sequential replay in arrival order: the state after every change."""
    state = {}
    if with_snapshot:
        for r in spark.read.parquet(f"{base}/index_snapshot.parquet").collect():
            state[r.doc_id] = dict(v=r.doc_version, deleted=False, body=r.source_json, change_id=None)
    for c in valid_changes(spark, base):
        cur = state.get(c["id"])
        is_del = c["op"] == "delete"
        wins = cur is None or c["v"] > cur["v"] or (c["v"] == cur["v"] and is_del and not cur["deleted"])
        if wins:
            state[c["id"]] = dict(v=c["v"], deleted=is_del, body=None if is_del else c["payload"],
                                  change_id=c["change_id"])
    return state


@pytest.mark.parametrize("name", DIRS)
def test_latest_wins_matches_replay(spark, data_root, name):
    base = f"{data_root}/{name}"
    want = replay(spark, base, with_snapshot=False)
    counts = {}
    for c in valid_changes(spark, base):
        counts[c["id"]] = counts.get(c["id"], 0) + 1
    got = {r._id: r for r in change_jobs.version_latest_wins(spark, base).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k].change_id == w["change_id"]
        assert got[k].version_ms == w["v"]
        assert got[k].op == ("delete" if w["deleted"] else "upsert")
        assert got[k].n_changes == counts[k]


@pytest.mark.parametrize("name", DIRS)
def test_batch_apply_matches_replay(spark, data_root, name):
    base = f"{data_root}/{name}"
    want = {k: s for k, s in replay(spark, base).items() if not s["deleted"]}
    got = {r._id: r for r in change_jobs.resolved_state(spark, base).filter("NOT _deleted").collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k]._version == w["v"]
        assert json.loads(got[k]._source) == json.loads(w["body"])


@pytest.mark.parametrize("name", DIRS)
def test_tombstones_match_replay(spark, data_root, name):
    base = f"{data_root}/{name}"
    state = replay(spark, base)
    changes = valid_changes(spark, base)
    order = {c["change_id"]: (c["at"], c["change_id"]) for c in changes}
    want = {}
    for k, s in state.items():
        if s["deleted"]:
            after = [c for c in changes if c["id"] == k and c["op"] == "upsert" and order[c["change_id"]] > order[s["change_id"]]]
            want[k] = (s["v"], len(after))
    got = {r._id: (r.version_ms, r.refused) for r in change_jobs.tombstones(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("name", DIRS)
def test_late_changes_match_scan(spark, data_root, name):
    base = f"{data_root}/{name}"
    earlier: dict[str, list] = {}
    want = {}
    for c in valid_changes(spark, base):
        prior = earlier.setdefault(c["id"], [])
        refused = any(
            e["v"] > c["v"] or (e["v"] == c["v"] and (e["op"] == "delete" or c["op"] == "upsert")) for e in prior
        )
        if refused:
            want[c["change_id"]] = (c["id"], c["v"], max(e["v"] for e in prior))
        prior.append(c)
    got = {r.change_id: (r._id, r.version_ms, r.best_before) for r in change_jobs.late_change_report(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("name", DIRS)
def test_version_ties(spark, data_root, name):
    base = f"{data_root}/{name}"
    groups: dict[tuple, list] = {}
    for c in valid_changes(spark, base):
        groups.setdefault((c["id"], c["v"]), []).append(c)
    want = {}
    for k, cs in groups.items():
        if len(cs) >= 2:
            dels = [c for c in cs if c["op"] == "delete"]
            winner = (dels or cs)[0]["change_id"]
            want[k] = (len(cs), bool(dels), winner)
    got = {(r._id, r.version_ms): (r.n_changes, r.has_delete, r.winner_change_id)
           for r in change_jobs.version_tie_report(spark, base).collect()}
    assert got == want


def test_late_changes_do_not_depend_on_block_size(spark, data_root):
    base = f"{data_root}/odd"
    whole = {tuple(r) for r in change_jobs.late_change_report(spark, base).collect()}
    blocked = {tuple(r) for r in change_jobs.late_change_report(spark, base, block_rows=37).collect()}
    assert blocked == whole and whole
