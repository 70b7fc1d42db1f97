"""Phrases, snippets, misspelt words and result pages, compared with plain Python over whole collections."""

import random
import uuid
from collections import Counter, defaultdict

import brute
import pytest
import regex
from pyspark.sql import functions as F

from docweave.functions.passages import best_passage
from docweave.operators.phrases import corrections
from docweave.plans import search_jobs, text_jobs
from docweave.plans.common import collection, readings
from docweave.operators.search import analyze_terms, search_paths
from docweave.catalogue import CATALOGUE
from docweave.sinks.browsing import read_page, write_pages


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, base):
    return collection(spark, base).checkpoint()


def runs_of(doc):
    """The token runs of a document by field."""
    of = lambda part, name="tokens": [part[name]] if part else []
    shop = of(doc.shop.shop_name) if doc.shop else []
    title, subtitle, body = of(doc.title), of(doc.subtitle), of(doc.body)
    return {
        "title": title, "title.text": title, "title.pinyin": of(doc.title, "pinyin"), "subtitle": subtitle, "body": body,
        "all_text": subtitle + body, "brand": of(doc.brand), "shop.shop_name": shop, "shop.shop_name.text": shop,
    }


def test_phrase_search(spark, base, docs):
    queries = spark.read.parquet(f"{base}/search_queries.parquet")
    asked = analyze_terms(queries, readings(spark, base), search_paths(CATALOGUE)).collect()
    texts = {d._id: runs_of(d) for d in docs.collect()}
    want = Counter()
    for q in asked:
        terms = q.terms or []
        if len(terms) < 2 or q.field not in text_jobs.token_fields():
            continue
        for key, runs in texts.items():
            n = sum(run[i : i + len(terms)] == terms for run in runs[q.field] for i in range(len(run) - len(terms) + 1))
            if n:
                want[q.query_id, key, n] += 1
    assert Counter(map(tuple, text_jobs.phrase_search(spark, base, docs).collect())) == want
    assert want


def values_of(doc):
    """The searched values of a document by field: tokens, or whole values."""
    found = {field: {t for run in runs for t in run} for field, runs in runs_of(doc).items()}
    for field, part in (("title", doc.title), ("subtitle", doc.subtitle), ("body", doc.body), ("brand", doc.brand)):
        found |= {f"{field}.{name}": {value} for name, value in (part.asDict() if part else {}).items() if isinstance(value, str)}
    colors = {v.color for v in doc.variants or [] if v}
    return found | {"tags": set(doc.tags or []), "category": {doc.category}, "variants.color": colors}


def test_facets_and_parity(spark, base, docs):
    queries = spark.read.parquet(f"{base}/search_queries.parquet")
    hits = defaultdict(set)
    for h in spark.read.parquet(f"{base}/search_hits.parquet").collect():
        hits[h.query_id].add(h.hit_id)
    texts = {d._id: (d.category, values_of(d)) for d in docs.collect()}
    facets, parity = {}, set()
    for q in analyze_terms(queries, readings(spark, base), search_paths(CATALOGUE)).collect():
        terms = {t for t in q.terms or [] if t is not None}
        matching = {k for k, (_, values) in texts.items() if terms & values.get(q.field, set())}
        for key in matching:
            if texts[key][0] is not None:
                facets[q.query_id, texts[key][0]] = facets.get((q.query_id, texts[key][0]), 0) + 1
        found = hits[q.query_id]
        common = len(found & matching)
        parity.add((q.query_id, len(found), len(matching), common, len(found - texts.keys()), common / len(found) if found else None))
    got = search_jobs.query_facets(spark, base, docs).collect()
    assert len(got) == len(facets) and {(r.query_id, r.category): r.n_docs for r in got} == facets
    got = [tuple(r) for r in search_jobs.search_parity_report(spark, base, docs).collect()]
    assert len(got) == len(parity) and set(got) == parity


def test_result_snippets(spark, base, docs):
    n = 20
    terms = {r.query_id: (r.field, set(brute.tokens(r.term) or [])) for r in spark.read.parquet(f"{base}/search_queries.parquet").collect()}
    bodies = {r._id: r.raw for r in docs.select("_id", "body.raw").collect()}
    want = set()
    for r in search_jobs.batch_term_search(spark, base, docs).collect():
        field, searched = terms[r.query_id]
        if field not in ("body", "all_text"):
            continue
        raw = bodies[r._id] or ""
        found = list(regex.finditer(brute._TOKEN, raw))
        hits = [m[0].lower() in searched for m in found]
        best = max(range(max(1, len(found) - n + 1)), key=lambda i: (sum(hits[i : i + n]), -i))
        count = sum(hits[best : best + n])
        fragment, end = None, None
        if count:
            fragment = ""
            for m, hit in zip(found[best : best + n], hits[best : best + n]):
                fragment += raw[end : m.start()] if end is not None else ""
                fragment += f"​{m[0]}‌" if hit else m[0]
                end = m.end()
        want.add((r.query_id, r.rank, r._id, fragment, count))
    assert {tuple(r) for r in text_jobs.result_snippets(spark, base, n, docs).collect()} == want
    assert any(w[4] for w in want)


def test_browse_pages(spark, base, docs):
    table = f"pages_{uuid.uuid4().hex[:8]}"
    got = [tuple(r) for r in text_jobs.browse_pages(spark, base, 7, docs, table).orderBy("rank").collect()]
    rows = sorted(docs.select("_id", "listed_at").collect(), key=lambda r: (r.listed_at is None, -(r.listed_at.timestamp() if r.listed_at else 0), r._id.encode()))
    assert got == [(i + 1, i // 7 + 1, r._id, r.listed_at) for i, r in enumerate(rows)]
    assert [r.rank for r in read_page(spark, table, 3).collect()] == list(range(15, 22))
    assert read_page(spark, table, len(rows)).collect() == []


def test_build_completions(spark, base, docs):
    hits = Counter(h.hit_id for h in spark.read.parquet(f"{base}/search_hits.parquet").dropDuplicates(["query_id", "hit_rank"]).collect())
    shown, begun = Counter(), defaultdict(set)
    for d in docs.collect():
        if d.title and d.title.tokens:
            shown[d.title.raw] += hits[d._id]
            for form in ("".join(d.title.tokens), d.title.pinyin_raw):
                for n in range(1, min(10, len(form)) + 1):
                    begun[form[:n]].add(d.title.raw)
    order = lambda t: (-shown[t], t.encode())
    want = {(p, i, t, shown[t]) for p, titles in begun.items() for i, t in enumerate(sorted(titles, key=order)[:10], 1)}
    got = [tuple(r) for r in text_jobs.build_completions(spark, base, docs=docs).collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_page_reads_one_block(spark):
    table = f"pages_{uuid.uuid4().hex[:8]}"
    write_pages(spark.range(1000).select(F.col("id").cast("string").alias("_id")), [F.col("_id")], 10, table, pages_per_block=5)
    page = read_page(spark, table, 42, pages_per_block=5)
    assert [r._id for r in page.collect()] == sorted(map(str, range(1000)))[410:420]
    assert regex.search(r"PartitionFilters: \[[^]]*block#\d+L? = 8", page._jdf.queryExecution().toString())


def one_edit(a):
    letters = "abcé"
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    return {x + y[1:] for x, y in cuts if y} | {x + c + y for x, y in cuts for c in letters} | {
        x + c + y[1:] for x, y in cuts if y for c in letters} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}


def test_corrections(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcé") for _ in range(pick.randint(1, 6)))
    known = sorted({word() for _ in range(300)})
    typed = sorted({word() for _ in range(300)})
    words = spark.createDataFrame([("t", w, i) for i, w in enumerate(known)] + [("u", "abc", 1)], "_path string, token string, n_docs long")
    asked = spark.createDataFrame([("t", w) for w in typed] + [("t", None), ("t", ""), ("v", "abc")], "_path string, typed string")
    want = {("t", t, w, i) for t in typed if t not in known for i, w in enumerate(known) if w in one_edit(t)}
    got = [tuple(r) for r in corrections(words, asked).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_suggest_words(spark, base, docs):
    counts = defaultdict(Counter)
    for d in docs.collect():
        for field, runs in runs_of(d).items():
            counts[field].update({t for run in runs for t in run})
    typed = [(f, w[0] + w[2] + w[1] + w[3:]) for f in ("title", "all_text") for w in sorted(counts[f]) if len(w) > 3][:200]
    got = text_jobs.suggest_words(spark, base, spark.createDataFrame(typed, "field string, typed string"), docs).collect()
    for field, word in typed:
        back = word[0] + word[2] + word[1] + word[3:]
        if word not in counts[field]:
            assert (field, word, back, counts[field][back]) in {tuple(r) for r in got if r.typed == word}


def test_passages_of_made_up_texts(spark):
    rows = [(None, ["a"]), ("", ["a"]), ("x y z", ["a"]), ("-- A, a! b c a", ["a"]), ("b b a 中a文 a.", ["a", "中"]), ("a b", None)]
    df = spark.createDataFrame(rows, "raw string, terms array<string>")
    got = [tuple(r.p) for r in df.select(best_passage(F.col("raw"), F.col("terms"), 3).alias("p")).collect()]
    tag = lambda t: f"​{t}‌"
    assert got == [
        (None, 0), (None, 0), (None, 0), (f"{tag('A')}, {tag('a')}! b", 2), (f"{tag('a')} {tag('中')}{tag('a')}", 3), (None, 0),
    ]
