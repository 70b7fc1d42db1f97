"""A source known only by its page call: every row once, whatever its size and the ranges."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from docweave.sources.paged import count_full_pages, load_paged

SCHEMA = (
    T.StructType()
    .add("name", T.StringType())
    .add("tags", T.ArrayType(T.StringType()))
    .add("shop", T.StructType().add("city", T.StringType()))
)


def source(n, broken=()):
    def page(offset, size):
        if offset in broken:
            raise OSError("no answer")
        return [
            {"name": None if i % 5 == 0 else f"n{i}", "tags": ["x"] * (i % 3), "shop": {"city": str(i)}}
            for i in range(offset, min(offset + size, n))
        ]

    return page


@pytest.mark.parametrize("n", [0, 1, 49, 50, 51, 100, 1234])
def test_every_row_once(spark, n):
    rows = load_paged(spark, source(n), SCHEMA, size=50, per_partition=3)
    assert rows.rdd.getNumPartitions() == n // 50 // 3 + 1
    got = sorted(rows.collect())
    assert [r.position for r in got] == list(range(n))
    assert all(r.shop.city == str(r.position) and len(r.tags) == r.position % 3 for r in got)


def test_few_calls_find_the_end():
    for n in [*range(0, 40), 999, 1000, 1001]:
        calls = []
        page = source(n)
        assert count_full_pages(lambda o, s: calls.append(o) or page(o, s), 10) == n // 10
        assert len(calls) < 20


def test_a_failing_page_fails_the_load(spark):
    with pytest.raises(PySparkException, match="no answer"):
        load_paged(spark, source(1000, broken={150}), SCHEMA, size=50, per_partition=2).collect()


def test_a_short_page_before_the_end_fails_the_load(spark):
    whole = source(1000)
    short = lambda offset, size: whole(offset, size - (offset == 250))
    with pytest.raises(PySparkException, match="though more follow"):
        load_paged(spark, short, SCHEMA, size=50, per_partition=2).collect()
