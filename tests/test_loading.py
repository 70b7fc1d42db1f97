"""Pages, first-in-page deduplication and rebuild winners against plain Python."""

import json

import pytest
from pyspark.sql import functions as F

import brute
from docweave.operators.ordering import with_positions
from docweave.plans import catalog_jobs, common

DIRS = ["odd", "sf0.01"]


def _accepted(spark, base):
    bad = {r.src_seq for r in catalog_jobs.bulk_rejects(spark, base).collect()}
    rows = sorted(spark.read.parquet(f"{base}/catalog_source.parquet").collect(), key=lambda r: r.src_seq)
    return [(i // 500, r) for i, r in enumerate(rows)], bad


def test_positions_any_partitioning(spark):
    df = spark.createDataFrame([(x * 7 % 1000, x) for x in range(1000)], "k long, v long").repartition(13)
    got = {r.k: r._pos for r in with_positions(df, [F.col("k")], partitions=5).collect()}
    assert got == {k: i for i, k in enumerate(sorted(got))}


@pytest.mark.parametrize("name", DIRS)
def test_source_pages(spark, data_root, name):
    base = f"{data_root}/{name}"
    paged, _ = _accepted(spark, base)
    want = {r.src_seq: (p, i % 500) for i, (p, r) in enumerate(paged)}
    got = {r.src_seq: (r.page_no, r.row_in_page) for r in catalog_jobs.source_pages(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("name", DIRS)
def test_first_in_page(spark, data_root, name):
    base = f"{data_root}/{name}"
    paged, bad = _accepted(spark, base)
    want = {}
    for p, r in paged:
        if r.src_seq in bad:
            continue
        k = (p, brute.key(r.rec_id))
        first, n = want.get(k, (r.src_seq, -1))
        want[k] = (min(first, r.src_seq), n + 1)
    got = {(r.page_no, r._id): (r.src_seq, r.n_dropped) for r in catalog_jobs.dedup_first_in_page(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("name", DIRS)
def test_rebuild_winners_and_bodies(spark, data_root, name):
    base = f"{data_root}/{name}"
    paged, bad = _accepted(spark, base)
    want = {}
    for p, r in paged:
        if r.src_seq in bad:
            continue
        k = brute.key(r.rec_id)
        if k not in want or p > want[k][0]:
            want[k] = (p, r)
    docs = {r._id: r for r in common.collection(spark, base, load_ms=1000).collect()}
    assert set(docs) == set(want)
    for k, (p, r) in want.items():
        d = docs[k]
        assert d._version == 1000 + p
        body = json.loads(d._source)
        assert body.get("rec_id") == r.rec_id and body.get("title") == r.title
        assert body.get("price") == r.price and body.get("memo") == r.memo
        assert d.title is None if r.title is None else d.title.tokens == brute.tokens(r.title)
        assert d.stock == brute.integer(r.stock)


def test_source_json_keeps_null_list_elements(spark):
    from docweave.catalogue import CATALOGUE
    from docweave.operators.conform import source_json

    row = spark.createDataFrame(
        [("k", ["a", None], None)], "rec_id string, tags array<string>, memo string"
    )
    cols = {c: F.lit(None).cast("string") for c in CATALOGUE.stored if c not in row.columns}
    body = row.select("*", *[v.alias(c) for c, v in cols.items()]).select(source_json(CATALOGUE).alias("j")).first().j
    assert json.loads(body) == {"rec_id": "k", "tags": ["a", None]}


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_pages_do_not_depend_on_partitions(spark, data_root, parts):
    from docweave.operators.loading import source_pages

    src = spark.read.parquet(f"{data_root}/sf0.01/catalog_source.parquet")
    base = {tuple(r) for r in source_pages(src, "src_seq").collect()}
    got = {tuple(r) for r in source_pages(src.repartition(5), "src_seq", partitions=parts).collect()}
    assert got == base


def test_winners_with_a_hot_key(spark):
    from docweave.operators.loading import source_pages, winners

    # Made-up keys: one key holds a third of the rows, the rest are spread out.
    rows = [(seq, "hot" if seq % 3 == 0 else f"k{seq % 97}", seq % 11 != 0) for seq in range(3000)]
    df = spark.createDataFrame(rows, "src_seq long, _id string, _accepted boolean")
    paged = source_pages(df, "src_seq", keep=("_id", "_accepted"), partitions=4)
    got = {r._id: (r.src_seq, r.page_no) for r in winners(paged, "src_seq").collect()}
    want = {}
    for rank, (seq, key, ok) in enumerate(sorted(rows)):
        if not ok:
            continue
        page = rank // 500
        if key not in want or page > want[key][1]:
            want[key] = (seq, page)
    assert got == want


def test_numbering_spreads_a_large_table_over_tasks(spark):
    from docweave.operators.ordering import _target_partitions

    assert _target_partitions(spark.range(1_000_001)) == 3
