"""Spark coercions, keys and tokens against the plain-Python rules, row by row."""

import datetime as dt

import pytest

import brute
from docweave.plans import catalog_jobs

DIRS = ["odd", "sf0.01"]


def _source(spark, root, name):
    return spark.read.parquet(f"{root}/{name}/catalog_source.parquet")


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name", DIRS)
def test_keys_match_rule(spark, data_root, name):
    got = {r.src_seq: r._id for r in catalog_jobs.doc_id(spark, f"{data_root}/{name}").collect()}
    for r in _source(spark, data_root, name).select("src_seq", "rec_id").collect():
        assert got[r.src_seq] == brute.key(r.rec_id)


@pytest.mark.parametrize("name", DIRS)
def test_scalars_match_rule(spark, data_root, name):
    got = {r.src_seq: r for r in catalog_jobs.field_scalars(spark, f"{data_root}/{name}").collect()}
    for r in _source(spark, data_root, name).collect():
        g = got[r.src_seq]
        assert g.price == brute.number(r.price), r.price
        assert g.stock == brute.integer(r.stock), r.stock
        assert g.on_sale == brute.boolean(r.on_sale), r.on_sale
        assert g.rating == brute.float32(r.rating), r.rating
        expected = [
            n for n, raw, v in (
                ("price", r.price, brute.number(r.price)),
                ("stock", r.stock, brute.integer(r.stock)),
                ("on_sale", r.on_sale, brute.boolean(r.on_sale)),
                ("rating", r.rating, brute.float32(r.rating)),
            ) if raw is not None and v is None
        ]
        assert g.failed == expected


@pytest.mark.parametrize("name", DIRS)
def test_dates_match_rule(spark, data_root, name):
    got = {r.src_seq: r for r in catalog_jobs.field_date(spark, f"{data_root}/{name}").collect()}
    for r in _source(spark, data_root, name).select("src_seq", "listed_at").collect():
        want = brute.date(r.listed_at)
        assert _utc(got[r.src_seq].listed_at) == want, r.listed_at
        assert got[r.src_seq].ok == (r.listed_at is None or want is not None)


@pytest.mark.parametrize("name", DIRS)
def test_tokens_match_rule(spark, data_root, name):
    got = {r.src_seq: r for r in catalog_jobs.text_standard(spark, f"{data_root}/{name}").collect()}
    for r in _source(spark, data_root, name).select("src_seq", "title", "shop").collect():
        assert got[r.src_seq].title_tokens == brute.tokens(r.title), r.title
        name_ = None if r.shop is None else r.shop.shop_name
        assert got[r.src_seq].shop_name_tokens == brute.tokens(name_)


@pytest.mark.parametrize("name", DIRS)
def test_rejects_are_the_failing_rows(spark, data_root, name):
    bad = {r.src_seq: r.reasons for r in catalog_jobs.bulk_rejects(spark, f"{data_root}/{name}").collect()}
    for r in _source(spark, data_root, name).collect():
        reasons = []
        if r.rec_id is None:
            reasons.append("rec_id")
        for n, raw, fn in (
            ("price", r.price, brute.number),
            ("stock", r.stock, brute.integer),
            ("on_sale", r.on_sale, brute.boolean),
            ("rating", r.rating, brute.float32),
            ("listed_at", r.listed_at, brute.date),
        ):
            if raw is not None and fn(raw) is None:
                reasons.append(n)
        assert bad.get(r.src_seq, []) == reasons
