"""Specs beyond the catalogue: a two-field record, missing keys, bad declarations."""

import json

import pytest

from docweave.operators.loading import documents
from docweave.spec import Analyzer, DocSpec, FieldSpec, FieldType, SpecError

FIELDS = (FieldSpec("name"), FieldSpec("age"))


def test_spec_without_key_is_refused():
    with pytest.raises(SpecError):
        DocSpec(name="test", key="", fields=FIELDS)


def test_keyword_of_a_number_is_its_text(spark):
    spec = DocSpec(name="test", key="name", fields=FIELDS, stored=("name", "age"))
    rows = spark.createDataFrame([(1, "123", 0), (2, "234", 0)], "seq long, name string, age int")
    docs = documents(rows, spec, None, load_ms=100, order_col="seq").collect()
    got = {d._id: (d._version, d.age, json.loads(d._source)) for d in docs}
    assert got == {"123": (100, "0", {"name": "123", "age": 0}), "234": (100, "0", {"name": "234", "age": 0})}


@pytest.mark.parametrize(
    "bad",
    [
        lambda: FieldSpec("n", FieldType.INTEGER, Analyzer.STANDARD),
        lambda: FieldSpec("n", FieldType.TEXT, Analyzer.PINYIN, copy_to="all"),
        lambda: FieldSpec("n", FieldType.OBJECT),
        lambda: FieldSpec("n", FieldType.LIST),
        lambda: DocSpec(name="t", key="k", fields=(FieldSpec("a", sort_default=True), FieldSpec("b", sort_default=True))),
    ],
)
def test_bad_declarations_raise(bad):
    with pytest.raises(SpecError):
        bad()


def test_nested_specs_compose(spark):
    inner = (FieldSpec("code"), FieldSpec("score", FieldType.INTEGER))
    spec = DocSpec(
        name="t",
        key="k",
        fields=(
            FieldSpec("owner", FieldType.OBJECT, fields=(FieldSpec("name", FieldType.TEXT, Analyzer.STANDARD),)),
            FieldSpec("items", FieldType.LIST, fields=inner),
            FieldSpec("tags", FieldType.LIST, element=FieldType.KEYWORD),
        ),
        stored=("k", "owner", "items", "tags"),
    )
    rows = spark.createDataFrame(
        [(1, "x", ("Ann B",), [("a", "1"), ("b", "9x")], ["t", None]), (2, "y", None, None, None)],
        "seq long, k string, owner struct<name:string>, items array<struct<code:string,score:string>>, tags array<string>",
    )
    from docweave.operators.conform import reasons_column

    reasons = {r.seq: r.r for r in rows.select("seq", reasons_column(rows, spec).alias("r")).collect()}
    assert reasons == {1: ["items.score"], 2: []}
    docs = {d._id: d for d in documents(rows, spec, None, load_ms=0, order_col="seq").collect()}
    assert set(docs) == {"y"}
    assert docs["y"].owner is None and docs["y"].items is None and docs["y"].tags is None


def test_command_line_runs_a_job(spark, data_root, scratch):
    from docweave.__main__ import jobs, main

    assert {"rebuild_collection", "batch_term_search", "stream_apply_changes"} <= set(jobs())
    out = f"{scratch}/pages"
    assert main(["source_pages", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_root}/sf0.001/catalog_source.parquet").count()
