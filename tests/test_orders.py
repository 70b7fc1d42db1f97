"""The order collection, compared with DuckDB statements and small made-up rows."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from docweave.plans import order_jobs
from docweave.spec import SpecError


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    return tuple(_plain(x) for x in v) if isinstance(v, list) else v


def _statement(base, sql):
    con = duckdb.connect()
    for t in ("orders", "customer", "nation", "lineitem", "part"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return sorted((tuple(_plain(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return order_jobs.rebuild_orders(spark, f"{data_root}/odd")


def test_search_returns_whole_records(spark, data_root, docs):
    base = f"{data_root}/odd"
    got = order_jobs.order_search(spark, base, docs=docs).collect()
    assert got and sorted((_plain(r) for r in got), key=repr) == _statement(base, order_jobs.ORDER_SEARCH_SQL)


def test_every_order_is_stored_and_decodes(spark, data_root, docs):
    base = f"{data_root}/odd"
    want = _statement(base, order_jobs.ORDER_RECORDS_SQL + "SELECT _id, len(lines), customer.nation FROM records")
    got = docs.select("_id", F.size("lines"), "customer.nation").collect()
    assert sorted((tuple(r) for r in got), key=repr) == want


def test_search_on_numbers_lists_and_unknown_fields(spark, data_root, docs):
    base = f"{data_root}/odd"
    some = docs.filter("total is not null and size(lines) > 0").first()

    def ids(field, term):
        return {r._id for r in order_jobs.order_search(spark, base, field, term, docs).collect()}

    assert some._id in ids("total", f" {some.total!r} ")
    assert ids("lines.line", "2.9") == {r._id for r in docs.filter("exists(lines, x -> x.line = 2)").collect()}
    assert ids("total", "many") == set() == ids("status", None)
    with pytest.raises(SpecError):
        ids("memo", "x")


def _write_tables(spark, folder):
    """Made-up order rows with a Han part name."""
    tables = {
        "orders": ("select 1L o_orderkey, 9L o_custkey, 'O' o_orderstatus, 1D o_totalprice, "
                   "timestamp_ntz'2000-01-01 00:00:00' o_orderdate, 'x' o_orderpriority"),
        "lineitem": "select 1L l_orderkey, 5L l_partkey, 1 l_linenumber, 2D l_quantity",
        "part": "select 5L p_partkey, '红茶 Tea' p_name",
        "customer": "select 8L c_custkey, 'c' c_name, 1 c_nationkey",
        "nation": "select 1 n_nationkey, 'n' n_name",
        "pinyin_dict": "select '红' ch, 'hong' syllable, 1 freq union all select '茶', 'cha', 1",
    }
    for name, sql in tables.items():
        spark.sql(sql).write.parquet(f"{folder}/{name}.parquet")


def test_list_texts_are_romanized(spark, tmp_path):
    _write_tables(spark, tmp_path)
    row = order_jobs.order_documents(spark, str(tmp_path), 1).first()
    assert row.lines[0].part_name.pinyin == ["hong", "cha", "tea"] and row.customer is None


def test_documents_are_joined_by_id_where_they_lie(spark, tmp_path):
    _write_tables(spark, tmp_path)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = order_jobs.order_documents(spark, str(tmp_path), 1).join(spark.createDataFrame([("2",)], "_id string"), "_id", "left_anti")
        assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(_id#") == 1
        assert [r._id for r in kept.collect()] == ["1"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
