"""A changed field spec applied to the stored bodies, against plain Python."""

import json

import brute
import pytest
from pyspark.sql import functions as F
from test_changes import _is_object

from docweave.catalogue import CATALOGUE
from docweave.operators.versioning import live
from docweave.plans import catalog_jobs, schema_jobs
from docweave.plans.change_jobs import resolved_state
from docweave.spec import FieldSpec


def _text(value):
    return str(value).lower() if isinstance(value, bool) else value


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_migrated_documents(spark, data_root, name):
    base = f"{data_root}/{name}"
    want, rejected = {}, {}
    rules = {"price": brute.number, "stock": brute.number, "on_sale": brute.boolean, "rating": brute.float32, "listed_at": brute.date}
    for d in live(resolved_state(spark, base)).collect():
        if not _is_object(d._source):
            rejected[d._id] = ["bad_body"]
            continue
        body = json.loads(d._source, parse_int=str, parse_float=str)
        raw = {f: _text(body.get(f)) for f in rules}
        failed = [f for f, rule in rules.items() if raw[f] is not None and rule(raw[f]) is None]
        if failed:
            rejected[d._id] = failed
            continue
        memo = body.get("memo")
        texts = [t for f in ("subtitle", "body", "memo") for t in brute.tokens(body.get(f)) or []]
        want[d._id] = (d._version, d._source, brute.number(raw["stock"]), body.get("brand"), memo, brute.tokens(memo), texts)
    got = schema_jobs.migrate_field_spec(spark, base, suffix=f"_migrated_{name.replace('.', '_')}")
    assert got.columns[:9] == ["_id", "_version", "_source", "title", "subtitle", "body", "memo", "all_text", "brand"]
    rows = {
        r._id: (r._version, r._source, r.stock, r.brand, r.memo and r.memo.raw, r.memo and r.memo.tokens, r.all_text or [])
        for r in got.collect()
    }
    assert rows == want and got.count() == len(want)
    aside = spark.table(f"goods_migrated_{name.replace('.', '_')}__rejects").collect()
    assert {r._id: r.reasons for r in aside} == rejected and len(aside) == len(rejected) > 0


def test_unchanged_spec_gives_the_fields_of_a_load(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    loaded = catalog_jobs.collection(spark, base)
    dump = loaded.select(F.col("_id").alias("doc_id"), F.col("_version").alias("doc_version"), F.col("_source").alias("source_json"))
    dump.write.parquet(f"{scratch}/index_snapshot.parquet")
    spark.read.parquet(f"{base}/record_changes.parquet").limit(0).write.parquet(f"{scratch}/record_changes.parquet")
    spark.read.parquet(f"{base}/pinyin_dict.parquet").write.parquet(f"{scratch}/pinyin_dict.parquet")
    got = schema_jobs.migrate_field_spec(spark, scratch, CATALOGUE)
    by_id = lambda df: {r._id: r for r in df.select(*loaded.columns).collect()}
    assert by_id(got) == by_id(loaded) and got.count() > 30


def test_new_fields_follow_the_named_one():
    spec = schema_jobs.changed_spec(CATALOGUE, FieldSpec("memo"), FieldSpec("brand"), after="title")
    assert [f.name for f in spec.fields][:3] == ["title", "memo", "subtitle"] and spec.field("brand") == FieldSpec("brand")
    assert schema_jobs.changed_spec(CATALOGUE, FieldSpec("memo")).fields[-1].name == "memo"
