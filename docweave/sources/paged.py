"""Loading a source that answers only one kind of question: the rows of a page.

Web services and many databases hand records over by offset and page size and do
not tell how many there are. Here such a source is given as a function
`page(offset, size)` that returns the records as dictionaries, none past the end.

The end is found by asking pages at doubling distances and then halving the gap. The
pages up to there are dealt out in ranges, one Spark partition each, so many pages are
in flight at once and a lost executor costs one range. The last range reads on until
a page comes back short, so rows added meanwhile come along. A page that fails, or
comes short where more must follow, fails the load: rows are never left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

PageCall = Callable[[int, int], Sequence[Mapping]]

PAGE_SIZE = 500
PAGES_PER_PARTITION = 20


class ShortPage(RuntimeError):
    """A page before the last one came back with fewer rows than asked for."""


class PageRange(InputPartition):
    """Pages from `first` to before `last`; without `last`, on to the end."""

    def __init__(self, first: int, last: int | None) -> None:
        super().__init__((first, last))
        self.first, self.last = first, last


def count_full_pages(page: PageCall, size: int) -> int:
    """How many pages come back full, found with about two calls per doubling."""

    def full(number: int) -> bool:
        return len(page(number * size, size)) == size

    if not full(0):
        return 0
    known, beyond = 0, 1
    while full(beyond):
        known, beyond = beyond, 2 * beyond
    while beyond - known > 1:
        middle = (known + beyond) // 2
        known, beyond = (middle, beyond) if full(middle) else (known, middle)
    return beyond


class PagedReader(DataSourceReader):
    def __init__(self, page: PageCall, schema: T.StructType, size: int, per_partition: int) -> None:
        self.page, self.size, self.per_partition = page, size, per_partition
        self.arrow = to_arrow_schema(schema)

    def partitions(self) -> list[InputPartition]:
        starts = range(0, count_full_pages(self.page, self.size) + 1, self.per_partition)
        return [PageRange(a, b) for a, b in zip(starts, [*starts[1:], None])]

    def read(self, partition: PageRange) -> Iterator[pa.RecordBatch]:
        number = partition.first
        while partition.last is None or number < partition.last:
            offset = number * self.size
            rows = self.page(offset, self.size)
            if rows:
                numbered = [{**row, "position": offset + i} for i, row in enumerate(rows)]
                yield from pa.Table.from_pylist(numbered, self.arrow).to_batches()
            if len(rows) < self.size:
                if partition.last is not None:
                    raise ShortPage(f"{len(rows)} of {self.size} rows at offset {offset}, though more follow")
                return
            number += 1


def load_paged(
    spark: SparkSession,
    page: PageCall,
    schema: T.StructType,
    size: int = PAGE_SIZE,
    per_partition: int = PAGES_PER_PARTITION,
) -> DataFrame:
    """`position` (place in the source from 0) and the columns of `schema` for every row of the source.

    `page` runs in Python workers, so it must not use the Spark session.
    """
    whole = T.StructType([T.StructField("position", T.LongType()), *schema.fields])

    class PagedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "docweave_pages"

        def schema(self) -> T.StructType:
            return whole

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return PagedReader(page, schema, size, per_partition)

    spark.dataSource.register(PagedSource)
    return spark.read.format(PagedSource.name()).load()
