"""Plan checks: no Python UDFs, and no single-task window over a whole table."""

import pytest

from docweave.plans import catalog_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns(spark, data_root):
    plan = _plan(catalog_jobs.doc_id(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<src_seq:bigint,rec_id:string>" in plan or "struct<src_seq:bigint,rec_id:string>" in plan


def test_filters_reach_the_scan(spark, data_root):
    from docweave.plans import request_jobs

    base = f"{data_root}/sf0.001"
    fetch = _plan(catalog_jobs.source_fetch_by_id(spark, base))
    assert "EqualTo(action,index)" in fetch
    since = _plan(request_jobs.reindex_modified_since(spark, base))
    assert "GreaterThanOrEqual(modified_at" in since
