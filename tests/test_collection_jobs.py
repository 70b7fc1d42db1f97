"""Collection-based jobs and per-row projections against plain Python on the odd tables."""

import json
from collections import Counter

import pytest
import regex

import brute
from docweave.plans import catalog_jobs, change_jobs, common, search_jobs

PRE, POST = "\u200b", "\u200c"


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, base):
    return {r._id: r for r in common.collection(spark, base).collect()}


@pytest.fixture(scope="module")
def source_rows(spark, base):
    return spark.read.parquet(f"{base}/catalog_source.parquet").collect()


@pytest.fixture(scope="module")
def readings(spark, base):
    best = {}
    for r in spark.read.parquet(f"{base}/pinyin_dict.parquet").collect():
        cur = best.get(r.ch)
        if cur is None or (-r.freq, r.syllable) < (-cur[1], cur[0]):
            best[r.ch] = (r.syllable, r.freq)
    return {k: v[0] for k, v in best.items()}


def _pinyin(text, readings):
    toks = brute.tokens(text)
    return None if toks is None else [readings.get(t, t) if brute.is_han(t) else t for t in toks]


def test_text_pinyin(spark, base, source_rows, readings):
    got = {r.src_seq: r.pinyin for r in catalog_jobs.text_pinyin(spark, base).collect()}
    assert got == {r.src_seq: _pinyin(r.title, readings) for r in source_rows}
    raw = {r.src_seq: r.pinyin_raw for r in catalog_jobs.text_pinyin_raw(spark, base).collect()}
    assert raw == {k: None if v is None else "".join(v) for k, v in got.items()}


def _highlight(raw, term):
    toks = brute.tokens(term)
    parts = [regex.escape(t) if brute.is_han(t) else r"(?<![\p{L}\p{N}])" + regex.escape(t) + r"(?![\p{L}\p{N}])"
             for t in toks]
    return regex.sub("|".join(parts), lambda m: PRE + m.group(0) + POST, raw, flags=regex.IGNORECASE)


def test_highlight_and_longest(spark, base, docs):
    want = {}
    for k, d in docs.items():
        if d.body is not None and set(d.body.tokens) & {"the"}:
            want[k] = _highlight(d.body.raw, "the")
    got = {r._id: r.fragment for r in search_jobs.highlight_tags(spark, base).collect()}
    assert got == want
    ranked = sorted(want, key=lambda k: (-len(docs[k].body.raw), k))[:10]
    rows = search_jobs.longest_docs_with_term(spark, base).collect()
    assert [(r.rank, r._id, r.n_chars, r.body) for r in sorted(rows, key=lambda r: r.rank)] == [
        (i + 1, k, len(docs[k].body.raw), want[k]) for i, k in enumerate(ranked)
    ]


def _top(docs, key, k=10):
    return [i for i in sorted(docs, key=key)][:k]


def test_top_k_jobs(spark, base, docs):
    def newest(k):
        ts = docs[k].listed_at
        return (ts is None, -(ts.timestamp() if ts else 0), k)

    got = [r._id for r in sorted(search_jobs.sort_default_topk(spark, base).collect(), key=lambda r: r.rank)]
    assert got == _top(docs, newest)

    def reading(k):
        p = docs[k].title.pinyin_raw if docs[k].title is not None else None
        return (p is None, p or "", k)

    got = [r._id for r in sorted(search_jobs.pinyin_sort_topk(spark, base).collect(), key=lambda r: r.rank)]
    assert got == _top(docs, reading)

    shops = Counter(d.shop.shop_id for d in docs.values() if d.shop is not None and d.shop.shop_id is not None)
    busiest = sorted(shops.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    of_shop = [k for k, d in docs.items() if d.shop is not None and d.shop.shop_id == busiest]
    got = [r._id for r in sorted(search_jobs.shop_topk(spark, base).collect(), key=lambda r: r.rank)]
    assert got == _top(of_shop, newest)


def test_batch_term_search(spark, base, docs):
    pairs = {(r.query_id, r._id) for r in search_jobs.batch_term_search(spark, base).collect()}
    queries = spark.read.parquet(f"{base}/search_queries.parquet").collect()
    matched = {}
    for f in ("tags", "all_text", "title.pinyin", "title.raw_lower"):
        job = {"tags": search_jobs.tag_filter, "all_text": search_jobs.copy_to_search,
               "title.pinyin": search_jobs.pinyin_search, "title.raw_lower": search_jobs.raw_lower_match}[f]
        for r in job(spark, base).collect():
            matched.setdefault(r.query_id, set()).add(r._id)
    for q in queries:
        if q.field not in ("tags", "all_text", "title.pinyin", "title.raw_lower"):
            continue
        ids = matched.get(q.query_id, set())

        def newest(k):
            ts = docs[k].listed_at
            return (ts is None, -(ts.timestamp() if ts else 0), k)

        want = set(sorted(ids, key=newest)[: (10 if q.k is None else q.k)])
        assert {k for (qid, k) in pairs if qid == q.query_id} == want


def test_hits_without_document(spark, base, docs):
    hits = spark.read.parquet(f"{base}/search_hits.parquet").collect()
    want = {(h.query_id, h.hit_rank, h.hit_id) for h in hits if h.hit_id not in docs}
    got = {tuple(r) for r in search_jobs.hits_without_document(spark, base).collect()}
    assert got == want


def test_serialized_body_gives_back_every_value(spark, base, source_rows):
    bodies = {r.src_seq: json.loads(r._source) for r in catalog_jobs.doc_serialize(spark, base).collect()}
    for r in source_rows:
        b = bodies[r.src_seq]
        for c in ("rec_id", "title", "body", "price", "listed_at", "memo", "category", "tags"):
            v = getattr(r, c)
            assert (c not in b) if v is None else b[c] == v
        if r.shop is None:
            assert "shop" not in b
        else:
            assert b["shop"] == {k: v for k, v in r.shop.asDict().items() if v is not None}


def test_list_fields(spark, base, source_rows):
    tags = {r.src_seq: r for r in catalog_jobs.field_string_list(spark, base).collect()}
    variants = {r.src_seq: r for r in catalog_jobs.field_object_list(spark, base).collect()}
    for r in source_rows:
        kept = None if r.tags is None else [t for t in r.tags if t is not None]
        assert tags[r.src_seq].tags == kept
        assert tags[r.src_seq].n_tags == (0 if kept is None else len(kept))
        items = [v for v in (r.variants or []) if v is not None]
        assert variants[r.src_seq].colors == [v.color for v in items if v.color is not None]
        assert variants[r.src_seq].qtys == [v.qty for v in items if v.qty is not None]


def test_payload_conform_failures(spark, base):
    from test_changes import valid_changes

    want = {}
    for c in valid_changes(spark, base):
        if c["op"] != "upsert":
            continue
        body = json.loads(c["payload"])
        failed = []
        for name, fn in (("price", brute.number), ("stock", brute.integer), ("on_sale", brute.boolean),
                         ("rating", brute.float32), ("listed_at", brute.date)):
            v = body.get(name)
            if v is None:
                continue
            text = ("true" if v else "false") if isinstance(v, bool) else (v if isinstance(v, str) else json.dumps(v))
            if fn(text) is None:
                failed.append(name)
        want[c["change_id"]] = (c["id"], failed, body.get("title"))
    got = {r.change_id: (r._id, r.failed, None if r.title is None else r.title.raw)
           for r in change_jobs.payload_conform(spark, base).collect()}
    assert got == want


def test_field_coverage(spark, base, docs):
    got = {r.field: (r.n_docs, r.share) for r in search_jobs.field_coverage_report(spark, base).collect()}
    names = ["title", "subtitle", "body", "brand", "category", "tags", "price", "stock", "on_sale", "rating",
             "listed_at", "shop", "variants", "all_text"]
    want = {}
    for n in names:
        k = sum(1 for d in docs.values() if getattr(d, n) is not None)
        want[n] = (k, k / len(docs))
    assert got == want
