"""The log of past searches, compared with the tables read in plain Python."""

import json

import pyarrow.parquet as pq

from docweave.plans.query_log_jobs import rebuild_query_log


def _title(body):
    try:
        record = json.loads(body)
    except ValueError:
        return None
    return record.get("title") if isinstance(record, dict) else None


def test_log_holds_every_query_with_its_hits(spark, data_root):
    base = f"{data_root}/odd"
    hits = {}
    for h in pq.read_table(f"{base}/search_hits.parquet").to_pylist():
        hits.setdefault(h["query_id"], {})[h["hit_rank"]] = (h["hit_rank"], h["hit_id"], h["score"], _title(h["source_json"]))
    want = {
        str(q["query_id"]): (q["field"], q["term"], q["k"], [v for _, v in sorted(hits.get(q["query_id"], {}).items())])
        for q in pq.read_table(f"{base}/search_queries.parquet").to_pylist()
    }
    rows = rebuild_query_log(spark, base).collect()
    got = {
        r._id: (r.field, r.term and r.term.raw, r.k, [(h.hit_rank, h.hit_id, h.score, h.title and h.title.raw) for h in r.hits])
        for r in rows
    }
    assert len(rows) == len(want) and got == want
    assert all(len(h.title.pinyin) == len(h.title.tokens) for r in rows for h in r.hits if h.title)
