"""Reports, searches, id requests and hits against plain-Python versions on the odd tables."""

import json
from collections import Counter, defaultdict

import pytest

import brute
from docweave.plans import catalog_jobs, common, request_jobs, search_jobs

BASE = "odd"


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/{BASE}"


@pytest.fixture(scope="module")
def rows(spark, base):
    return {t: spark.read.parquet(f"{base}/{t}.parquet").collect() for t in (
        "catalog_source", "reindex_requests", "index_snapshot", "search_queries", "search_hits", "pinyin_dict",
        "record_changes")}


def _accepted(spark, base, rows):
    bad = {r.src_seq for r in catalog_jobs.bulk_rejects(spark, base).collect()}
    return [r for r in rows["catalog_source"] if r.src_seq not in bad]


def _best_readings(rows):
    best = {}
    for r in rows["pinyin_dict"]:
        cur = best.get(r.ch)
        if cur is None or (-r.freq, r.syllable) < (-cur[1], cur[0]):
            best[r.ch] = (r.syllable, r.freq)
    return {k: v[0] for k, v in best.items()}


def test_reject_summary(spark, base, rows):
    bad = catalog_jobs.bulk_rejects(spark, base).collect()
    want = defaultdict(lambda: [0, set()])
    for r in bad:
        for reason in r.reasons:
            want[reason][0] += 1
            if r.rec_id is not None:
                want[reason][1].add(r.rec_id)
    total = len(rows["catalog_source"])
    got = {r.reason: (r.n_rows, r.n_keys, r.share) for r in catalog_jobs.reject_summary(spark, base).collect()}
    assert got == {k: (v[0], len(v[1]), v[0] / total) for k, v in want.items()}


def test_doc_id_long(spark, base, rows):
    where = defaultdict(set)
    for t, flag in (("catalog_source", "s"), ("record_changes", "c"), ("reindex_requests", "r")):
        for r in rows[t]:
            if r.rec_id is not None and len(r.rec_id.encode()) > 512:
                where[r.rec_id].add(flag)
    got = {r.rec_id: (r.n_bytes, r._id, r.in_source, r.in_changes, r.in_requests)
           for r in catalog_jobs.doc_id_long(spark, base).collect()}
    assert got == {k: (len(k.encode()), brute.key(k), "s" in v, "c" in v, "r" in v) for k, v in where.items()}


def test_brand_variants(spark, base, rows):
    groups = defaultdict(list)
    for r in rows["catalog_source"]:
        if r.brand is not None:
            groups[r.brand.lower()].append(r.brand)
    want = {k: (sorted(set(v)), len(v)) for k, v in groups.items() if len(set(v)) >= 2}
    got = {r.brand_lower: (r.spellings, r.n_rows) for r in catalog_jobs.brand_variant_report(spark, base).collect()}
    assert got == want


def test_pinyin_gaps_and_polyphones(spark, base, rows):
    known = {r.ch for r in rows["pinyin_dict"]}
    readings = defaultdict(set)
    for r in rows["pinyin_dict"]:
        readings[r.ch].add(r.syllable)
    best = _best_readings(rows)
    occ, titles = Counter(), defaultdict(set)
    for r in rows["catalog_source"]:
        for t in brute.tokens(r.title) or []:
            if brute.is_han(t):
                occ[t] += 1
                titles[t].add(r.src_seq)
    gaps = {c: (len(titles[c]), n) for c, n in occ.items() if c not in known}
    got = {r.ch: (r.n_titles, r.n_occurrences) for r in catalog_jobs.pinyin_dict_gaps(spark, base).collect()}
    assert got == gaps
    poly = {c: (best[c], sorted(readings[c] - {best[c]}), len(titles[c])) for c in occ if len(readings.get(c, ())) >= 2}
    got = {r.ch: (r.chosen, r.others, r.n_titles) for r in catalog_jobs.polyphone_titles(spark, base).collect()}
    assert got == poly


def test_fetch_by_id_and_misses(spark, base, rows):
    by_key = defaultdict(list)
    for r in rows["catalog_source"]:
        by_key[r.rec_id].append(r.src_seq)
    calls = [r for r in rows["reindex_requests"] if r.action == "index" and r.rec_id is not None]
    want = {(c.request_id, s) for c in calls for s in by_key.get(c.rec_id, [])}
    got = {(r.request_id, r.src_seq) for r in catalog_jobs.source_fetch_by_id(spark, base).collect()}
    assert got == want
    misses = defaultdict(list)
    for c in calls:
        if c.rec_id not in by_key:
            misses[c.rec_id].append(c.requested_at)
    got = {r.rec_id: (r.n_requests, r.first_at) for r in catalog_jobs.source_fetch_misses(spark, base).collect()}
    assert got == {k: (len(v), min(v)) for k, v in misses.items()}


def test_duplicate_keys(spark, base, rows):
    ordered = sorted(rows["catalog_source"], key=lambda r: r.src_seq)
    page = {r.src_seq: i // 500 for i, r in enumerate(ordered)}
    body = {r.src_seq: json.loads(b.s) for r, b in zip(
        ordered, sorted(catalog_jobs.doc_serialize(spark, base).selectExpr("src_seq", "_source as s").collect()))}
    groups = defaultdict(list)
    for r in _accepted(spark, base, rows):
        groups[brute.key(r.rec_id)].append(r.src_seq)
    want = {}
    for k, seqs in groups.items():
        if len(seqs) >= 2:
            top = max(page[s] for s in seqs)
            winner = min(s for s in seqs if page[s] == top)
            same = all(body[s] == body[seqs[0]] for s in seqs)
            want[k] = (len(seqs), len({page[s] for s in seqs}), winner, same)
    got = {r._id: (r.n_rows, r.n_pages, r.winner_src_seq, r.same_body)
           for r in catalog_jobs.duplicate_key_report(spark, base).collect()}
    assert got == want


def test_reindex_requests_replay(spark, base, rows):
    best = {}
    for r in _accepted(spark, base, rows):
        if r.rec_id not in best or r.src_seq > best[r.rec_id]:
            best[r.rec_id] = r.src_seq
    bodies = {r.src_seq: r._source for r in catalog_jobs.doc_serialize(spark, base).collect()}
    state = {r.doc_id: (r.doc_version, json.loads(r.source_json)) for r in rows["index_snapshot"]}
    for c in sorted(rows["reindex_requests"], key=lambda r: (r.requested_at, r.request_id)):
        if c.rec_id is None:
            continue
        k = brute.key(c.rec_id)
        if c.action in ("delete", "batch_delete"):
            state.pop(k, None)
        elif c.action == "index" and c.rec_id in best:
            state[k] = (5, json.loads(bodies[best[c.rec_id]]))
    from docweave.operators.requests import call_writes, replay_calls

    got = replay_calls(common.snapshot_docs(spark, base), call_writes(
        request_jobs._requests(spark, base), common.source(spark, base), 5)).collect()
    assert {r._id: (r._version, json.loads(r._source)) for r in got} == state


def test_snapshot_diff(spark, base, rows):
    src = {r._id: json.loads(r._source) for r in common.collection(spark, base).select("_id", "_source").collect()}
    live = {r.doc_id: (r.doc_version, json.loads(r.source_json)) for r in rows["index_snapshot"]}
    want = {}
    for k in set(src) | set(live):
        if k not in src:
            want[k] = ("only_live", live[k][0])
        elif k not in live:
            want[k] = ("only_source", None)
        else:
            want[k] = ("same" if src[k] == live[k][1] else "changed", live[k][0])
    got = {r._id: (r.status, r.live_version) for r in request_jobs.snapshot_source_diff(spark, base).collect()}
    assert got == want


def test_term_search_pairs(spark, base, rows):
    readings = _best_readings(rows)
    docs = {r._id: r for r in common.collection(spark, base).collect()}

    def analyzed(field, term):
        toks = brute.tokens(term)
        py = [readings.get(t, t) for t in toks]
        return {"title.pinyin": py, "title.raw_lower": [term.lower()], "tags": [term], "all_text": toks}[field]

    def values(d, field):
        if field == "title.pinyin":
            return [] if d.title is None else d.title.pinyin
        if field == "title.raw_lower":
            return [] if d.title is None else [d.title.raw_lower]
        if field == "tags":
            return d.tags or []
        return d.all_text or []

    for field, job in (("title.pinyin", search_jobs.pinyin_search), ("title.raw_lower", search_jobs.raw_lower_match),
                       ("tags", search_jobs.tag_filter), ("all_text", search_jobs.copy_to_search)):
        want = set()
        for q in rows["search_queries"]:
            if q.field == field and q.term is not None:
                terms = set(analyzed(field, q.term))
                want |= {(q.query_id, k) for k, d in docs.items() if terms & set(values(d, field))}
        got = {(r.query_id, r._id) for r in job(spark, base).collect()}
        assert got == want, field


def test_query_term_analysis(spark, base, rows):
    readings = _best_readings(rows)
    token_fields = {"title", "body", "all_text", "brand", "shop.shop_name"}
    exact = {"title.raw", "brand.raw", "tags", "category", "variants.color"}
    want = {}
    for q in rows["search_queries"]:
        t = q.term
        if q.field in token_fields:
            terms, mode = (None if t is None else brute.tokens(t)), "any"
        elif q.field == "title.pinyin":
            terms, mode = (None if t is None else [readings.get(x, x) for x in brute.tokens(t)]), "any"
        elif q.field == "title.pinyin_raw":
            terms, mode = (None if t is None else ["".join(readings.get(x, x) for x in brute.tokens(t))]), "whole"
        elif q.field == "title.raw_lower":
            terms, mode = (None if t is None else [t.lower()]), "whole"
        elif q.field in exact:
            terms, mode = (None if t is None else [t]), "whole"
        else:
            terms, mode = None, None
        want[q.query_id] = (q.field, terms, mode)
    got = {r.query_id: (r.field, r.terms, r.mode) for r in search_jobs.query_term_analysis(spark, base).collect()}
    assert got == want


def test_change_lag_histogram(spark, base, rows):
    from test_changes import valid_changes

    from docweave.plans import change_jobs

    valid = valid_changes(spark, base)
    hours = Counter()
    epoch = __import__("datetime").datetime(1970, 1, 1)
    for c in valid:
        ms = int((c["at"] - epoch).total_seconds() * 1000 // 1)
        hours[(ms - c["v"]) // 3_600_000] += 1
    got = {r.lag_hour: (r.n_changes, r.share) for r in change_jobs.change_lag_histogram(spark, base).collect()}
    assert got == {h: (n, n / len(valid)) for h, n in hours.items()}


def test_shop_skew(spark, base, rows):
    docs = common.collection(spark, base).select("shop").collect()
    shops = Counter(d.shop.shop_id for d in docs if d.shop is not None and d.shop.shop_id is not None)
    top = sorted(shops.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.rank, r.shop_id, r.n_docs) for r in search_jobs.shop_skew_report(spark, base).collect()]
    assert sorted(got) == [(i + 1, s, n) for i, (s, n) in enumerate(top)]


def _snapshot(rows):
    return {r.doc_id: (r.doc_version, json.loads(r.source_json)) for r in rows["index_snapshot"]}


def _docs(df):
    return {r._id: (r._version, json.loads(r._source)) for r in df.collect()}


def test_upsert_and_delete_by_ids(spark, base, rows):
    best = {}
    for r in _accepted(spark, base, rows):
        if r.rec_id not in best or r.src_seq > best[r.rec_id]:
            best[r.rec_id] = r.src_seq
    bodies = {r.src_seq: json.loads(r._source) for r in catalog_jobs.doc_serialize(spark, base).collect()}
    want = _snapshot(rows)
    for c in rows["reindex_requests"]:
        if c.action == "index" and c.rec_id in best:
            want[brute.key(c.rec_id)] = (9, bodies[best[c.rec_id]])
    assert _docs(request_jobs.upsert_by_id(spark, base, run_ms=9)) == want
    gone = {brute.key(c.rec_id) for c in rows["reindex_requests"]
            if c.action in ("delete", "batch_delete") and c.rec_id is not None}
    want = {k: v for k, v in _snapshot(rows).items() if k not in gone}
    assert _docs(request_jobs.delete_by_ids(spark, base)) == want


def test_modified_since_and_stale(spark, base, rows):
    import datetime as dt

    since = dt.datetime(2026, 2, 1)
    bodies = {r.src_seq: json.loads(r._source) for r in catalog_jobs.doc_serialize(spark, base).collect()}
    accepted = _accepted(spark, base, rows)
    best = {}
    for r in accepted:
        if r.modified_at >= since:
            k = brute.key(r.rec_id)
            if k not in best or r.src_seq > best[k]:
                best[k] = r.src_seq
    want = _snapshot(rows)
    want.update({k: (3, bodies[s]) for k, s in best.items()})
    got = request_jobs.reindex_modified_since(spark, base, since=since.replace(tzinfo=dt.timezone.utc), run_ms=3)
    assert _docs(got) == want
    keys = {brute.key(r.rec_id) for r in accepted}
    want = {k: v for k, v in _snapshot(rows).items() if k in keys}
    from docweave.plans.common import snapshot_docs

    kept = snapshot_docs(spark, base).join(request_jobs._accepted_ids(common.source(spark, base)), "_id", "left_semi")
    assert _docs(kept) == want


def test_rebuild_drop_report(spark, base, rows):
    accepted = {brute.key(r.rec_id) for r in _accepted(spark, base, rows)}
    per_key = Counter(brute.key(r.rec_id) for r in rows["catalog_source"] if r.rec_id is not None)
    want = {}
    for r in rows["index_snapshot"]:
        if r.doc_id not in accepted:
            n = per_key.get(r.doc_id, 0)
            want[r.doc_id] = ("rejected" if n else "missing", n)
    got = {r._id: (r.cause, r.n_source_rows) for r in request_jobs.rebuild_drop_report(spark, base).collect()}
    assert got == want


def test_redelivery_report(spark, base, rows):
    from docweave.plans import change_jobs

    groups = defaultdict(list)
    for r in rows["record_changes"]:
        groups[r.change_id].append(tuple(r))
    want = {k: (len(v), len(set(v)) == 1) for k, v in groups.items() if len(v) >= 2}
    got = {r.change_id: (r.n_copies, r.all_equal) for r in change_jobs.redelivery_report(spark, base).collect()}
    assert got == want


def test_hot_keys(spark, base, rows):
    from test_changes import valid_changes

    from docweave.plans import change_jobs

    valid = valid_changes(spark, base)
    counts = Counter(c["id"] for c in valid)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.rank, r._id, r.n_changes, r.share) for r in change_jobs.hot_key_report(spark, base).collect()]
    assert sorted(got) == [(i + 1, k, n, n / len(valid)) for i, (k, n) in enumerate(top)]
