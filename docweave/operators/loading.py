"""Full loads: pages, rejects, first-in-page and cross-page deduplication.

A full load reads the whole source in pages of `PAGE_SIZE` rows in source
order. Rows that fail the spec are set aside with their reasons. Within a
page the first row of a key wins; across pages the later page overwrites the
earlier one, so the surviving row of a key is the lowest source position in
the highest page holding that key. Its version is the load time plus its
page number.

Winners are chosen on a narrow projection (position, key, accept flag) with
a partially aggregated `groupBy`, so a key held by a large share of the rows
costs no more than any other key. Only then is the wide source joined to the
winners and conformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.keys import doc_key
from docweave.operators.conform import conform, reasons_column, source_json
from docweave.operators.ordering import with_positions
from docweave.operators.pinyin import Readings
from docweave.spec import DocSpec

PAGE_SIZE = 500


def source_pages(
    source: DataFrame, order_col: str, keep: tuple[str, ...] = (), partitions: int | None = None
) -> DataFrame:
    """`order_col`, `keep`, `page_no` and `row_in_page` for every source row.

    `partitions` sets how many range partitions number the rows (by default
    one per few million rows); the numbering does not depend on it.
    """
    narrow = source.select(order_col, *keep)
    ranked = with_positions(narrow, [F.col(order_col)], "_rank", partitions=partitions)
    return ranked.select(
        order_col,
        *keep,
        F.expr(f"_rank div {PAGE_SIZE}").alias("page_no"),
        (F.col("_rank") % PAGE_SIZE).cast("int").alias("row_in_page"),
    )


def rejects(source: DataFrame, spec: DocSpec, order_col: str) -> DataFrame:
    """Rows that cannot be loaded: `order_col`, the key and the reasons."""
    return source.select(
        order_col, spec.key, reasons_column(source, spec).alias("reasons")
    ).filter(F.size("reasons") > 0)


def accepted_keys(source: DataFrame, spec: DocSpec, order_col: str, *extra: Column) -> DataFrame:
    """`order_col`, `_id`, `_accepted` and `extra` for every source row (narrow)."""
    return source.select(
        order_col,
        doc_key(F.col(spec.key)).alias("_id"),
        (F.size(reasons_column(source, spec)) == 0).alias("_accepted"),
        *extra,
    )


def paged_keys(source: DataFrame, spec: DocSpec, order_col: str) -> DataFrame:
    """Accepted-key projection with page numbers: one narrow row per source row."""
    keyed = accepted_keys(source, spec, order_col)
    return source_pages(keyed, order_col, keep=("_id", "_accepted"))


def first_in_page(paged: DataFrame, order_col: str) -> DataFrame:
    """Per (page, key) of accepted rows: the first row and how many others share it."""
    return (
        paged.filter("_accepted")
        .groupBy("page_no", "_id")
        .agg(F.min(order_col).alias(order_col), (F.count(F.lit(1)) - 1).cast("int").alias("n_dropped"))
    )


def winner_weight(page_no: Column, row_in_page: Column) -> Column:
    """A long that is largest for the surviving row of a key.

    Higher pages weigh more; within a page an earlier row weighs more. Both
    parts fit one long, so the choice is a `max_by` over fixed-width values
    that Spark aggregates in a hash table.
    """
    return page_no * F.lit(PAGE_SIZE) + (F.lit(PAGE_SIZE - 1) - row_in_page)


def winners(paged: DataFrame, order_col: str) -> DataFrame:
    """Per key of accepted rows: the surviving row's position and page."""
    weight = winner_weight(F.col("page_no"), F.col("row_in_page"))
    return (
        paged.filter("_accepted")
        .groupBy("_id")
        .agg(F.max_by(F.col(order_col), weight).alias(order_col), F.max(weight).alias("_w"))
        .select("_id", order_col, F.expr(f"_w div {PAGE_SIZE}").alias("page_no"))
    )


def documents(
    source: DataFrame,
    spec: DocSpec,
    readings: Readings | None,
    load_ms: int,
    order_col: str = "src_seq",
) -> DataFrame:
    """The documents a full load writes: one per surviving key.

    Columns: `_id`, `_version` (load time plus page number), `_source` (the
    stored JSON body) and the conformed fields.
    """
    paged = paged_keys(source, spec, order_col)
    chosen = winners(paged, order_col).select(order_col, "page_no")
    rows = source.join(chosen, order_col, "inner")
    return conform(
        rows,
        spec,
        readings,
        extra=(
            (F.lit(load_ms).cast("long") + F.col("page_no")).alias("_version"),
            source_json(spec).alias("_source"),
        ),
    )
