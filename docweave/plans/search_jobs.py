"""Jobs that search the published collection and rank what they find.

The collection is what a full rebuild publishes from the catalogue source;
each job builds it lazily so that Catalyst prunes it to the columns the job
reads. Pass `docs` (for example `spark.table("goods")`) to search an
already published collection instead of rebuilding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.catalogue import CATALOGUE
from docweave.functions import analysis
from docweave.operators.ordering import written_once
from docweave.operators.search import (
    EXACT,
    SearchPath,
    analyze_terms,
    best_matches,
    confirmed_hits,
    match_counts,
    match_pairs,
    matching,
    ranked_top,
    search_paths,
)
from docweave.plans.catalog_jobs import COLLECTION_SQL
from docweave.plans.common import collection, readings
from docweave.sources.tables import read_table
from docweave.spec import SpecError

DEFAULT_K = 10

# What a term can be searched on: every declared field, and the key as it was before long keys are replaced.
PATHS = search_paths(CATALOGUE) | {CATALOGUE.key: SearchPath(EXACT, "_key", 0)}

# DuckDB statements of what the jobs return, over views named as the tables.

# Highlighting the registered default term `the` in bodies: the text is cut
# into runs of letters and digits and runs of anything else; a run of letters
# and digits equal to the term, ignoring case, is an occurrence not touched by
# another letter or digit, and is wrapped in U+200B and U+200C.
BODY_HITS_SQL = COLLECTION_SQL + r"""
, hits AS (
  SELECT _id, body,
         array_to_string(list_transform(
           regexp_extract_all(body, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda r: CASE WHEN lower(r) = 'the' THEN chr(8203) || r || chr(8204) ELSE r END), '') AS tagged
  FROM docs
  WHERE list_has_any(regexp_extract_all(lower(body), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), ['the'])
)
"""

HIGHLIGHT_TAGS_SQL = BODY_HITS_SQL + """
SELECT _id, tagged AS fragment FROM hits
"""

LONGEST_DOCS_WITH_TERM_SQL = BODY_HITS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY length(body) DESC, _id) AS INTEGER) AS rank, _id,
       CAST(length(body) AS INTEGER) AS n_chars, tagged AS body
FROM hits ORDER BY rank LIMIT 10
"""

SORT_DEFAULT_TOPK_SQL = COLLECTION_SQL + """
SELECT CAST(row_number() OVER (ORDER BY _listed DESC NULLS LAST, _id) AS INTEGER) AS rank,
       _id, _listed AS listed_at
FROM docs ORDER BY rank LIMIT 10
"""

PINYIN_SORT_TOPK_SQL = COLLECTION_SQL + """
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN title IS NULL THEN NULL ELSE pinyin_raw END NULLS LAST, _id)
            AS INTEGER) AS rank,
       _id, CASE WHEN title IS NULL THEN NULL ELSE pinyin_raw END AS pinyin_raw
FROM docs ORDER BY rank LIMIT 10
"""

SHOP_TOPK_SQL = COLLECTION_SQL + """
, busiest AS (
  SELECT CAST(shop.shop_id AS VARCHAR) AS shop_id FROM docs
  WHERE shop.shop_id IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY _listed DESC NULLS LAST, _id) AS INTEGER) AS rank,
       _id, _listed AS listed_at
FROM docs WHERE CAST(shop.shop_id AS VARCHAR) = (SELECT shop_id FROM busiest)
ORDER BY rank LIMIT 10
"""

SHOP_SKEW_REPORT_SQL = COLLECTION_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(shop.shop_id AS VARCHAR)) AS INTEGER) AS rank,
       CAST(shop.shop_id AS VARCHAR) AS shop_id, count(*) AS n_docs,
       count(*) / (SELECT count(*) FROM docs) AS share
FROM docs WHERE shop.shop_id IS NOT NULL
GROUP BY CAST(shop.shop_id AS VARCHAR) ORDER BY rank LIMIT 20
"""

HITS_WITHOUT_DOCUMENT_SQL = COLLECTION_SQL + """
SELECT DISTINCT query_id, hit_rank, hit_id FROM search_hits
WHERE hit_id NOT IN (SELECT _id FROM docs)
"""

# Logged query terms analyzed as their target field was, the searchable
# values of every document, and every (query, document) pair that matches.
SEARCH_SQL = COLLECTION_SQL + r"""
, qtoks AS (
  SELECT query_id,
         unnest(regexp_extract_all(lower(term), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+')) AS tok,
         generate_subscripts(regexp_extract_all(lower(term), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), 1) AS pos
  FROM search_queries WHERE term IS NOT NULL
), qpy AS (
  SELECT q.query_id, list(coalesce(b.syl, q.tok) ORDER BY q.pos) AS pinyin
  FROM qtoks q LEFT JOIN best b ON b.ch = q.tok GROUP BY q.query_id
), analyzed AS (
  SELECT s.query_id, s.field, s.k,
    CASE WHEN s.term IS NULL THEN NULL
         WHEN s.field IN ('title', 'body', 'all_text', 'brand', 'shop.shop_name')
           THEN regexp_extract_all(lower(s.term), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+')
         WHEN s.field = 'title.pinyin' THEN coalesce(p.pinyin, [])
         WHEN s.field = 'title.pinyin_raw' THEN [array_to_string(coalesce(p.pinyin, []), '')]
         WHEN s.field = 'title.raw_lower' THEN [lower(s.term)]
         WHEN s.field IN ('title.raw', 'brand.raw', 'tags', 'category', 'variants.color') THEN [s.term]
    END AS terms,
    CASE WHEN s.field IN ('title', 'body', 'all_text', 'brand', 'shop.shop_name', 'title.pinyin') THEN 'any'
         WHEN s.field IN ('title.pinyin_raw', 'title.raw_lower', 'title.raw', 'brand.raw', 'tags', 'category',
                          'variants.color') THEN 'whole'
    END AS mode
  FROM search_queries s LEFT JOIN qpy p USING (query_id)
), docvals AS (
  SELECT _id, _listed,
    regexp_extract_all(lower(title), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+') AS v_title,
    CASE WHEN title IS NOT NULL THEN pinyin END AS v_pinyin,
    [title] AS v_raw, [lower(title)] AS v_raw_lower,
    CASE WHEN title IS NOT NULL THEN [pinyin_raw] END AS v_pinyin_raw,
    regexp_extract_all(lower(body), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+') AS v_body,
    list_concat(
      coalesce(regexp_extract_all(lower(subtitle), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), []),
      coalesce(regexp_extract_all(lower(body), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), [])) AS v_all,
    regexp_extract_all(lower(brand), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+') AS v_brand,
    [brand] AS v_brand_raw, [category] AS v_category, tags AS v_tags,
    regexp_extract_all(lower(shop.shop_name), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+') AS v_shop_name,
    list_transform(variants, lambda v: v.color) AS v_color
  FROM docs
), matches AS (
  SELECT a.query_id, a.field, a.k, d._id, d._listed
  FROM analyzed a JOIN docvals d ON coalesce(list_has_any(
    CASE a.field
      WHEN 'title' THEN d.v_title WHEN 'title.pinyin' THEN d.v_pinyin WHEN 'title.raw' THEN d.v_raw
      WHEN 'title.raw_lower' THEN d.v_raw_lower WHEN 'title.pinyin_raw' THEN d.v_pinyin_raw
      WHEN 'body' THEN d.v_body WHEN 'all_text' THEN d.v_all WHEN 'brand' THEN d.v_brand
      WHEN 'brand.raw' THEN d.v_brand_raw WHEN 'category' THEN d.v_category WHEN 'tags' THEN d.v_tags
      WHEN 'shop.shop_name' THEN d.v_shop_name WHEN 'variants.color' THEN d.v_color END,
    a.terms), false)
)
"""

QUERY_TERM_ANALYSIS_SQL = SEARCH_SQL + """
SELECT query_id, field, terms, mode FROM analyzed
"""

PINYIN_SEARCH_SQL = SEARCH_SQL + """
SELECT query_id, _id FROM matches WHERE field = 'title.pinyin'
"""

RAW_LOWER_MATCH_SQL = SEARCH_SQL + """
SELECT query_id, _id FROM matches WHERE field = 'title.raw_lower'
"""

COPY_TO_SEARCH_SQL = SEARCH_SQL + """
SELECT query_id, _id FROM matches WHERE field = 'all_text'
"""

TAG_FILTER_SQL = SEARCH_SQL + """
SELECT query_id, _id FROM matches WHERE field = 'tags'
"""

BATCH_TERM_SEARCH_SQL = SEARCH_SQL + """
SELECT query_id, rank, _id, listed_at FROM (
  SELECT query_id, k, _id, _listed AS listed_at,
         CAST(row_number() OVER (PARTITION BY query_id ORDER BY _listed DESC NULLS LAST, _id) AS INTEGER) AS rank
  FROM matches
) WHERE rank <= coalesce(k, 10)
"""

# The registered field_match job searches `title` for `mini`.
FIELD_MATCH_SQL = SEARCH_SQL + r"""
SELECT _id FROM docvals
WHERE list_has_any(v_title, regexp_extract_all(lower('mini'), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'))
"""

QUERY_FACETS_SQL = SEARCH_SQL + """
SELECT m.query_id, d.category, count(*) AS n_docs
FROM matches m JOIN docs d USING (_id) WHERE d.category IS NOT NULL GROUP BY ALL
"""

SEARCH_PARITY_REPORT_SQL = SEARCH_SQL + """
, hits AS (SELECT DISTINCT query_id, hit_id FROM search_hits)
SELECT *, CASE WHEN n_hits > 0 THEN n_common / n_hits END AS confirmed FROM (
  SELECT query_id,
    (SELECT count(*) FROM hits h WHERE h.query_id = q.query_id) AS n_hits,
    (SELECT count(*) FROM matches m WHERE m.query_id = q.query_id) AS n_matches,
    (SELECT count(*) FROM hits h JOIN matches m ON m.query_id = h.query_id AND m._id = h.hit_id
     WHERE h.query_id = q.query_id) AS n_common,
    (SELECT count(*) FROM hits h WHERE h.query_id = q.query_id AND h.hit_id NOT IN (SELECT _id FROM docs)) AS n_gone
  FROM search_queries q
)
"""

FIELD_COVERAGE_REPORT_SQL = COLLECTION_SQL + """
SELECT field, n_docs, n_docs / (SELECT count(*) FROM docs) AS share
FROM (
  SELECT 'title' AS field, count(title) AS n_docs FROM docs
  UNION ALL SELECT 'subtitle', count(subtitle) FROM docs
  UNION ALL SELECT 'body', count(body) FROM docs
  UNION ALL SELECT 'brand', count(brand) FROM docs
  UNION ALL SELECT 'category', count(category) FROM docs
  UNION ALL SELECT 'tags', count(tags) FROM docs
  UNION ALL SELECT 'price', count(price) FROM docs
  UNION ALL SELECT 'stock', count(stock) FROM docs
  UNION ALL SELECT 'on_sale', count(on_sale) FROM docs
  UNION ALL SELECT 'rating', count(rating) FROM docs
  UNION ALL SELECT 'listed_at', count(listed_at) FROM docs
  UNION ALL SELECT 'shop', count(shop) FROM docs
  UNION ALL SELECT 'variants', count(variants) FROM docs
  UNION ALL SELECT 'all_text', count(*) FROM docs
)
"""


def _default_sort():
    f = CATALOGUE.sort_field
    c = F.col(f.name)
    return [c.desc_nulls_last() if f.descending else c.asc_nulls_last(), F.col("_id").asc()]


def _queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_queries")


def _analyzed(spark: SparkSession, base_dir: str, field: str | None = None) -> DataFrame:
    q = _queries(spark, base_dir)
    if field is not None:
        q = q.filter(F.col("field") == field)
    return analyze_terms(q, readings(spark, base_dir), PATHS)


def _requested_paths(queries: DataFrame) -> dict[str, SearchPath]:
    """Searchable paths named by the queries (at most the known paths)."""
    rows = queries.filter(F.col("field").isin(list(PATHS))).select("field").distinct().collect()
    return {name: PATHS[name] for name in sorted(r["field"] for r in rows)}


def _searchable(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_key", F.get_json_object("_source", f"$.{CATALOGUE.key}"))


def query_term_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each logged term analyzed the way its target field was analyzed."""
    return _analyzed(spark, base_dir).select("query_id", "field", "terms", "mode")


def _docs(spark: SparkSession, base_dir: str, docs: DataFrame | None) -> DataFrame:
    return collection(spark, base_dir) if docs is None else docs


def _pairs_for(spark: SparkSession, base_dir: str, field: str, docs: DataFrame | None) -> DataFrame:
    analyzed = _analyzed(spark, base_dir, field)
    return match_pairs(_docs(spark, base_dir, docs), analyzed, {field: PATHS[field]})


def pinyin_search(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Latin-letter queries answered through the title's pinyin sub-field."""
    return _pairs_for(spark, base_dir, "title.pinyin", docs)


def raw_lower_match(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Case-insensitive whole-title lookups."""
    return _pairs_for(spark, base_dir, "title.raw_lower", docs)


def copy_to_search(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Queries over subtitle and body together through all_text."""
    return _pairs_for(spark, base_dir, "all_text", docs)


def tag_filter(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Exact keyword filter on the multi-valued tags field."""
    return _pairs_for(spark, base_dir, "tags", docs)


def field_match(
    spark: SparkSession, base_dir: str, field: str = "title", term: str = "mini", docs: DataFrame | None = None
) -> DataFrame:
    """Documents matching one term on one declared field or sub-field; any other field is an error."""
    found = matching(_searchable(_docs(spark, base_dir, docs)), *term_on(spark, base_dir, PATHS, field, term))
    return found.select("_id")


def term_on(
    spark: SparkSession, base_dir: str, paths: dict[str, SearchPath], field: str, term: str | None
) -> tuple[SearchPath, list[str]]:
    """The path that `field` names and the term as it is compared there."""
    if field not in paths:
        raise SpecError(f"{field} is not a declared field")
    one = spark.range(1).select(F.col("id").alias("query_id"), F.lit(field).alias("field"), F.lit(term).cast("string").alias("term"))
    return paths[field], analyze_terms(one, readings(spark, base_dir), paths).first()["terms"] or []


def batch_term_search(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Every logged query's best k hits by the default sort."""
    queries = _queries(spark, base_dir)
    queries = queries.withColumn("k", F.coalesce(F.col("k"), F.lit(DEFAULT_K)))
    analyzed = analyze_terms(queries, readings(spark, base_dir), PATHS)
    docs = _searchable(_docs(spark, base_dir, docs))
    sort_name = CATALOGUE.sort_field.name
    k_max = int(queries.agg(F.max("k")).first()[0] or DEFAULT_K)
    top = best_matches(docs, analyzed, _requested_paths(queries), _default_sort(), (sort_name,), k_max)
    return top.select("query_id", F.col("rank").cast("int").alias("rank"), "_id", sort_name)


def query_facets(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Per logged query, how many of all its matching documents each category holds."""
    queries = _queries(spark, base_dir)
    analyzed = analyze_terms(queries, readings(spark, base_dir), PATHS)
    docs = _searchable(_docs(spark, base_dir, docs)).filter("category is not null")
    # The category is also a searched field, so it is carried under another name.
    counts = match_counts(docs.withColumn("_facet", F.col("category")), analyzed, _requested_paths(queries), ("_facet",))
    return counts.select("query_id", F.col("_facet").alias("category"), "n_docs")


def search_parity_report(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Per logged query, how far the hits of an outside search agree with the documents that match here.

    Counts the outside hits, the matches, the hits that match and the hits
    whose document the collection does not hold.
    """
    queries = _queries(spark, base_dir)
    analyzed = analyze_terms(queries, readings(spark, base_dir), PATHS)
    paths = _requested_paths(queries)
    docs = _searchable(_docs(spark, base_dir, docs))
    hits = read_table(spark, base_dir, "search_hits").select("query_id", F.col("hit_id").alias("_id")).distinct()
    count = lambda rows, name: rows.groupBy("query_id").agg(F.count(F.lit(1)).alias(name))
    parts = [
        count(hits, "n_hits"),
        match_counts(docs, analyzed, paths).withColumnRenamed("n_docs", "n_matches"),
        count(confirmed_hits(hits, docs, analyzed, paths), "n_common"),
        count(hits.join(docs.select("_id"), "_id", "left_anti"), "n_gone"),
    ]
    found = queries.select("query_id")
    for part in parts:
        found = found.join(part, "query_id", "left")
    names = ("n_hits", "n_matches", "n_common", "n_gone")
    return found.select("query_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in names]).withColumn(
        "confirmed", F.try_divide("n_common", "n_hits")
    )


def sort_default_topk(
    spark: SparkSession, base_dir: str, k: int = DEFAULT_K, docs: DataFrame | None = None
) -> DataFrame:
    """The first k documents by the default sort: newest listing first."""
    docs = _docs(spark, base_dir, docs).select("_id", "listed_at")
    top = ranked_top(docs, _default_sort(), k)
    return top.select(F.col("rank").cast("int").alias("rank"), "_id", "listed_at")


def pinyin_sort_topk(
    spark: SparkSession, base_dir: str, k: int = DEFAULT_K, docs: DataFrame | None = None
) -> DataFrame:
    """The first k documents by romanized title, so Han names sort by reading."""
    docs = _docs(spark, base_dir, docs).select("_id", F.col("title.pinyin_raw").alias("pinyin_raw"))
    top = ranked_top(docs, [F.col("pinyin_raw").asc_nulls_last(), F.col("_id").asc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "_id", "pinyin_raw")


def shop_topk(
    spark: SparkSession,
    base_dir: str,
    shop_id: str | None = None,
    k: int = DEFAULT_K,
    docs: DataFrame | None = None,
) -> DataFrame:
    """Newest k documents of one shop (by default the shop with most documents)."""
    docs = _docs(spark, base_dir, docs).select("_id", "listed_at", F.col("shop.shop_id").alias("_shop"))
    if shop_id is None:
        docs = written_once(docs)
        busiest = (
            docs.filter(F.col("_shop").isNotNull())
            .groupBy("_shop")
            .count()
            .orderBy(F.col("count").desc(), F.col("_shop").asc())
            .first()
        )
        if busiest is None:
            return docs.limit(0).select(F.lit(1).alias("rank"), "_id", "listed_at")
        shop_id = busiest["_shop"]
    top = ranked_top(docs.filter(F.col("_shop") == F.lit(shop_id)), _default_sort(), k)
    return top.select(F.col("rank").cast("int").alias("rank"), "_id", "listed_at")


def highlight_tags(
    spark: SparkSession, base_dir: str, term: str = "the", field: str = "body", docs: DataFrame | None = None
) -> DataFrame:
    """Documents whose field holds a term token, with every occurrence tagged."""
    docs = _docs(spark, base_dir, docs).select("_id", F.col(field).alias("_f"))
    term_tokens = analysis.tokens(F.lit(term))
    hits = docs.filter(analysis.shares_token(F.col("_f.tokens"), term_tokens))
    return hits.select("_id", analysis.highlight(F.col("_f.raw"), term_tokens).alias("fragment"))


def longest_docs_with_term(
    spark: SparkSession, base_dir: str, term: str = "the", docs: DataFrame | None = None
) -> DataFrame:
    """The ten longest bodies holding a term, with the term highlighted."""
    docs = _docs(spark, base_dir, docs).select("_id", "body")
    term_tokens = analysis.tokens(F.lit(term))
    hits = docs.filter(analysis.shares_token(F.col("body.tokens"), term_tokens)).select(
        "_id", F.col("body.raw").alias("_raw"), F.char_length("body.raw").cast("int").alias("n_chars")
    )
    top = ranked_top(hits, [F.col("n_chars").desc(), F.col("_id").asc()], 10)
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        "_id",
        "n_chars",
        analysis.highlight(F.col("_raw"), term_tokens).alias("body"),
    )


def hits_without_document(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Search hits pointing at ids the published collection does not hold."""
    hits = read_table(spark, base_dir, "search_hits").select("query_id", "hit_rank", "hit_id").distinct()
    ids = _docs(spark, base_dir, docs).select(F.col("_id").alias("hit_id"))
    return hits.join(ids, "hit_id", "left_anti").select("query_id", "hit_rank", "hit_id")


def shop_skew_report(spark: SparkSession, base_dir: str, k: int = 20, docs: DataFrame | None = None) -> DataFrame:
    """The k shops holding the most documents and their share of the collection.

    Shows how large the biggest key groups are (one shop may hold a large
    share of all documents), to size per-shop queries and skew handling.
    """
    d = _docs(spark, base_dir, docs).select(F.col("shop.shop_id").alias("shop_id"))
    counts = written_once(d.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n_docs")))
    total = counts.agg(F.sum("n_docs")).first()[0] or 0
    top = ranked_top(counts.filter("shop_id is not null"), [F.col("n_docs").desc(), F.col("shop_id").asc()], k)
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        "shop_id",
        "n_docs",
        (F.col("n_docs") / F.lit(float(max(total, 1)))).alias("share"),
    )


def brand_skew_report(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Documents per raw brand and per lower-cased brand, with their shares.

    Shows how large a filter on one brand gets, and which spellings belong together.
    """
    d = _docs(spark, base_dir, docs).select(F.col("brand.raw").alias("brand"))
    counts = written_once(d.groupBy("brand").agg(F.count(F.lit(1)).alias("n_docs")))
    total = F.lit(float(max(counts.agg(F.sum("n_docs")).first()[0] or 0, 1)))
    spellings = counts.where("brand is not null").withColumn("brand_lower", F.lower("brand"))
    folded = Window.partitionBy("brand_lower")
    return spellings.withColumn("n_docs_lower", F.sum("n_docs").over(folded)).select(
        "brand", "brand_lower", "n_docs", (F.col("n_docs") / total).alias("share"), "n_docs_lower",
        (F.col("n_docs_lower") / total).alias("share_lower"), F.count(F.lit(1)).over(folded).alias("n_spellings"),
    )


def field_coverage_report(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Per declared field of the collection: documents holding a value, and their share.

    A field that loses coverage after a load points at a source or parsing
    problem before users notice missing results.
    """
    d = _docs(spark, base_dir, docs)
    fields = [f.name for f in CATALOGUE.fields]
    copy_targets = sorted({f.copy_to for f in CATALOGUE.fields if f.copy_to})
    names = fields + copy_targets
    present = [F.count(F.col(n)).alias(n) for n in names]
    totals = d.agg(F.count(F.lit(1)).alias("_n"), *present)
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    long = totals.selectExpr("_n", f"stack({len(names)}, {pairs}) as (field, n_docs)")
    return long.select(
        "field",
        F.col("n_docs").cast("long").alias("n_docs"),
        (F.col("n_docs") / F.greatest(F.col("_n"), F.lit(1))).alias("share"),
    )
