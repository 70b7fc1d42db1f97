"""Publishing a generation over the three prior states of the name, and failure."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from docweave.sinks.generations import GenerationExists, PublishError, publish, write_generation


def _gen(spark, name, rows):
    df = spark.createDataFrame(rows, "name string, age string")
    return write_generation(df, name)


def test_publish_unused_view_and_table(spark):
    n1 = _gen(spark, "test_a1", [("123", "0"), ("234", "0")])
    got = publish(spark, "test_a", "test_a1", n1)
    assert sorted(r.name for r in got.collect()) == ["123", "234"]
    n2 = _gen(spark, "test_a2", [("345", "0")])
    got = publish(spark, "test_a", "test_a2", n2)
    assert [r.name for r in got.collect()] == ["345"]
    assert not spark.catalog.tableExists("test_a1")

    spark.createDataFrame([("old", "1")], "name string, age string").write.saveAsTable("test_b")
    n3 = _gen(spark, "test_b1", [("new", "2")])
    got = publish(spark, "test_b", "test_b1", n3)
    assert [r.name for r in got.collect()] == ["new"]
    tables = {t.name for t in spark.catalog.listTables()}
    assert not any(t.startswith("test_b__replaced") for t in tables)


def test_other_sessions_read_a_plain_table_throughout(spark):
    rows = lambda word, n: spark.createDataFrame([(word, str(i)) for i in range(n)], "name string, age string")
    rows("first", 5).write.saveAsTable("test_p")
    stop, seen = threading.Event(), []

    def read():
        while not stop.is_set():
            # A new session has read nothing of the table yet.
            seen.append(spark.newSession().catalog.tableExists("test_p"))

    with ThreadPoolExecutor(1) as pool:
        reader = pool.submit(read)
        try:
            for i in (1, 2, 3):
                _gen(spark, f"test_p{i}", [(f"new{i}", str(k)) for k in range(i)])
                got = publish(spark, "test_p", f"test_p{i}", i)
                assert [r.name for r in got.collect()] == [f"new{i}"] * i
                assert spark.newSession().table("test_p").count() == i
        finally:
            stop.set()
        reader.result()
    assert len(seen) > 3 and all(seen)
    assert {t.name for t in spark.catalog.listTables() if t.name.startswith("test_p")} == {"test_p"}


def test_a_plain_table_with_other_columns_is_replaced(spark):
    spark.range(3).write.saveAsTable("test_q")
    n = _gen(spark, "test_q1", [("new", "2")])
    assert [r.name for r in publish(spark, "test_q", "test_q1", n).collect()] == ["new"]
    assert {t.name for t in spark.catalog.listTables() if t.name.startswith("test_q")} == {"test_q", "test_q1"}


def test_failed_publish_keeps_old_rows(spark):
    n1 = _gen(spark, "test_c1", [("123", "0")])
    publish(spark, "test_c", "test_c1", n1)
    _gen(spark, "test_c2", [("x", "0"), ("y", "0")])
    with pytest.raises(PublishError):
        publish(spark, "test_c", "test_c2", 5)
    with pytest.raises(PublishError):
        publish(spark, "test_c", "test_c_missing", 1)
    assert [r.name for r in spark.table("test_c").collect()] == ["123"]


def test_generation_must_be_new(spark):
    _gen(spark, "test_d1", [("1", "1")])
    with pytest.raises(GenerationExists):
        _gen(spark, "test_d1", [("2", "2")])
    assert [r.name for r in spark.table("test_d1").collect()] == ["1"]


def test_search_on_published_collection(spark, data_root):
    from docweave.plans import catalog_jobs, search_jobs

    base = f"{data_root}/sf0.001"
    published = catalog_jobs.rebuild_collection(spark, base)
    lazy = search_jobs.batch_term_search(spark, base).collect()
    stored = search_jobs.batch_term_search(spark, base, docs=published).collect()
    assert sorted(map(tuple, lazy)) == sorted(map(tuple, stored))
    assert search_jobs.longest_docs_with_term(spark, base, docs=spark.table("goods")).collect() == \
        search_jobs.longest_docs_with_term(spark, base).collect()


def test_readers_see_whole_generations_while_publishing(spark, data_root):
    from docweave.plans import catalog_jobs

    reads = catalog_jobs.concurrent_publish_reads(spark, f"{data_root}/sf0.001", readers=3, reads=4).collect()
    assert len(reads) == 12
    assert all(r.whole for r in reads)
    assert len({r.generation for r in reads}) <= 2
