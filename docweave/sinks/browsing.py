"""A collection laid out in result pages, so that any page is read directly.

Documents get their rank in a total order from range partitions (see
`docweave.operators.ordering`): Spark samples the order keys for the bounds of the
ranges, each range is sorted by itself, and the counts of the ranges before it give
the first rank. Only ids and order keys are moved. The ranks are stored in blocks of
pages, one table partition each, so a page costs one block however deep it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.ordering import with_positions

PAGES_PER_BLOCK = 10_000


def write_pages(docs: DataFrame, order: list[Column], page_size: int, table: str, pages_per_block: int = PAGES_PER_BLOCK) -> DataFrame:
    """Writes `rank`, `page_no` (both from 1) and the columns of `docs` as a table. `order` must be total."""
    if page_size < 1:
        raise ValueError("a page holds at least one document")
    ranked = with_positions(docs, order, "_at")
    pages = ranked.select(
        (F.col("_at") + 1).alias("rank"), F.expr(f"_at div {page_size} + 1").alias("page_no"), *docs.columns,
        F.expr(f"_at div {page_size * pages_per_block}").alias("block"),
    )
    pages.write.mode("errorifexists").format("parquet").partitionBy("block").saveAsTable(table)
    return docs.sparkSession.table(table).drop("block")


def read_page(spark: SparkSession, table: str, page_no: int, pages_per_block: int = PAGES_PER_BLOCK) -> DataFrame:
    """The documents of one page, in order; none beyond the last page."""
    rows = spark.table(table).filter((F.col("block") == (page_no - 1) // pages_per_block) & (F.col("page_no") == page_no))
    return rows.drop("block").orderBy("rank")
