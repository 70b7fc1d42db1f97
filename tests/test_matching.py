"""Matching many queries: each pair once, without gathering the pairs."""

import re

from docweave.operators.search import TOKENS, SearchPath, match_counts, match_pairs

PATHS = {"tags": SearchPath(TOKENS, "tags", 1)}


def _tables(spark):
    docs = spark.createDataFrame(
        [("1", ["a", "b", "a"], "x"), ("2", ["b", "c"], "x"), ("3", ["d"], "y"), ("4", None, "y")],
        "_id string, tags array<string>, kind string",
    )
    queries = spark.createDataFrame(
        [(1, "tags", ["a", "b", "b"]), (2, "tags", ["b", "a"]), (3, "tags", ["b"]), (4, "tags", ["z", "d"]), (5, "other", ["a"]), (6, "tags", None)],
        "query_id long, field string, terms array<string>",
    )
    return docs, queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_come_once_and_stay_where_they_arise(spark):
    found = match_pairs(*_tables(spark), PATHS)
    assert sorted(map(tuple, found.collect())) == [(1, "1"), (1, "2"), (2, "1"), (2, "2"), (3, "1"), (3, "2"), (4, "3")]
    assert not re.search(r"hashpartitioning\(query_id#\w+, _id#", _plan(found))


def test_counts_hold_only_values_that_are_asked_for(spark):
    counts = match_counts(*_tables(spark), PATHS, ("kind",))
    assert sorted(map(tuple, counts.collect())) == [(1, "x", 2), (2, "x", 2), (3, "x", 2), (4, "y", 1)]
    assert "LeftSemi" in _plan(counts)
