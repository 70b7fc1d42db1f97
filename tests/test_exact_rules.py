"""Rules that accept a text only as a whole."""

import datetime

from pyspark.sql import functions as F

from docweave.functions.scalars import date_or_null
from docweave.operators.versioning import is_json_object
from docweave.plans import change_jobs, search_jobs


def test_only_one_whole_json_object_counts(spark):
    texts = {
        '{"a":1}': True, ' {"a":{"b":[1]}}\n': True, "{}": True, '{"a":1} x}': False, '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False, "[1]": False, "{bad": False, "": False, None: False, '{"a":1': False,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object(F.col("t")).alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_dates_end_where_their_format_ends(spark):
    texts = ["2024-01-02", "2024-01-02\n", "2024-01-02 03:04:05\n", "1704164645000\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(date_or_null(F.col("t")).alias("d")).collect()
    assert [r.d for r in rows] == [datetime.datetime(2024, 1, 2), None, None, None]


def test_copies_that_differ_in_microseconds_are_not_equal(spark, scratch):
    at = datetime.datetime(2026, 3, 1, 0, 0, 0, 1)
    rows = [(1, "a", at), (1, "a", at.replace(microsecond=2)), (2, "b", at), (2, "b", at)]
    spark.createDataFrame(rows, "change_id long, rec_id string, arrived_at timestamp").write.parquet(
        f"{scratch}/record_changes.parquet"
    )
    assert {r.change_id: r.all_equal for r in change_jobs.redelivery_report(spark, scratch).collect()} == {1: False, 2: True}


def test_brand_counts_add_up(spark, data_root):
    rows = search_jobs.brand_skew_report(spark, f"{data_root}/odd").collect()
    by_lower = {}
    for r in rows:
        by_lower.setdefault(r.brand_lower, []).append(r)
    assert len({r.brand for r in rows}) == len(rows) > 0
    for same in by_lower.values():
        assert all((r.n_docs_lower, r.n_spellings) == (sum(x.n_docs for x in same), len(same)) for r in same)
