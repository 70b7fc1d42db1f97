"""Jobs over the catalogue source: keys, typed fields, text analysis, loads.

Every job takes the Spark session and the folder holding the input tables
and returns a lazy DataFrame over the whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.catalogue import CATALOGUE, COLLECTION
from docweave.functions import analysis
from docweave.functions.keys import MAX_KEY_BYTES, doc_key
from docweave.operators.conform import (
    conform,
    field_failure_flags,
    field_value,
    failures_column,
    reasons_column,
    source_json,
)
from docweave.operators.joins import broadcast_if_bounded
from docweave.operators.lists import flat_match, leaf_values, same_element
from docweave.operators.loading import (
    accepted_keys,
    first_in_page,
    paged_keys,
    rejects,
    source_pages as pages_of,
    winner_weight,
)
from docweave.operators.pinyin import best_readings
from docweave.plans.common import DEFAULT_LOAD_MS, collection, new_suffix, readings, source
from docweave.sinks.generations import publish, write_generation
from docweave.sources.fetch import fetch_by_id, fetch_misses
from docweave.sources.tables import read_table

SEQ = "src_seq"

# DuckDB statements of what some jobs return, over views named as the tables.
SOURCE_PAGES_SQL = """
SELECT src_seq,
       (row_number() OVER (ORDER BY src_seq) - 1) // 500 AS page_no,
       CAST((row_number() OVER (ORDER BY src_seq) - 1) % 500 AS INTEGER) AS row_in_page
FROM catalog_source
"""

DOC_ID_SQL = """
SELECT src_seq, rec_id,
       CASE WHEN rec_id IS NULL THEN NULL
            WHEN strlen(rec_id) <= 512 THEN rec_id
            ELSE sha256(rec_id) END AS _id
FROM catalog_source
"""

FIELD_KEYWORD_SQL = """
SELECT src_seq, rec_id, category, CAST(shop.shop_id AS VARCHAR) AS shop_id, shop.city AS city
FROM catalog_source
"""

TEXT_RAW_LOWER_SQL = """
SELECT src_seq, lower(brand) AS brand_lower, lower(title) AS title_lower
FROM catalog_source
"""

BRAND_VARIANT_REPORT_SQL = """
SELECT lower(brand) AS brand_lower, list_sort(list_distinct(list(brand))) AS spellings, count(*) AS n_rows
FROM catalog_source
WHERE brand IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT brand) >= 2
"""

SOURCE_FETCH_BY_ID_SQL = """
SELECT q.request_id, s.src_seq, s.rec_id
FROM reindex_requests q JOIN catalog_source s ON s.rec_id = q.rec_id
WHERE q.action = 'index' AND q.rec_id IS NOT NULL
"""

DOC_ID_LONG_SQL = """
SELECT rec_id, CAST(strlen(rec_id) AS INTEGER) AS n_bytes, sha256(rec_id) AS _id,
       bool_or(t = 's') AS in_source, bool_or(t = 'c') AS in_changes, bool_or(t = 'r') AS in_requests
FROM (
  SELECT rec_id, 's' AS t FROM catalog_source
  UNION ALL SELECT rec_id, 'c' FROM record_changes
  UNION ALL SELECT rec_id, 'r' FROM reindex_requests
)
WHERE strlen(rec_id) > 512
GROUP BY rec_id
"""

OBJECT_LIST_MATCH_SQL = """
SELECT src_seq, bool_or(v.color = 'red' AND v.size = 'M') AS same_element
FROM (SELECT src_seq, unnest(variants) AS v FROM catalog_source)
GROUP BY src_seq
HAVING bool_or(v.color = 'red') AND bool_or(v.size = 'M')
"""

# Han characters of titles: each one is a token of its own.
PINYIN_DICT_GAPS_SQL = r"""
SELECT ch, count(DISTINCT src_seq) AS n_titles, count(*) AS n_occurrences
FROM (SELECT src_seq, unnest(regexp_extract_all(title, '\p{Han}')) AS ch FROM catalog_source)
WHERE ch NOT IN (SELECT ch FROM pinyin_dict)
GROUP BY ch
"""

POLYPHONE_TITLES_SQL = r"""
WITH used AS (
  SELECT ch, count(DISTINCT src_seq) AS n_titles
  FROM (SELECT src_seq, unnest(regexp_extract_all(title, '\p{Han}')) AS ch FROM catalog_source)
  GROUP BY ch
), best AS (
  SELECT ch, arg_min(syllable, (-freq, syllable)) AS chosen
  FROM pinyin_dict GROUP BY ch HAVING count(DISTINCT syllable) >= 2
)
SELECT u.ch, b.chosen,
       (SELECT list_sort(list_distinct(list(p.syllable))) FROM pinyin_dict p
        WHERE p.ch = b.ch AND p.syllable <> b.chosen) AS others,
       u.n_titles
FROM used u JOIN best b ON b.ch = u.ch
"""

FIELD_STRING_LIST_SQL = """
SELECT src_seq,
       list_filter(tags, lambda x: x IS NOT NULL) AS tags,
       CAST(coalesce(len(list_filter(tags, lambda x: x IS NOT NULL)), 0) AS INTEGER) AS n_tags,
       list_sort(list_distinct(tags)) AS distinct_tags
FROM catalog_source
"""

FIELD_OBJECT_LIST_SQL = """
SELECT src_seq, variants,
       coalesce(list_filter(list_transform(variants, lambda v: v.sku), lambda x: x IS NOT NULL), []) AS skus,
       coalesce(list_filter(list_transform(variants, lambda v: v.color), lambda x: x IS NOT NULL), []) AS colors,
       coalesce(list_filter(list_transform(variants, lambda v: v.size), lambda x: x IS NOT NULL), []) AS sizes,
       coalesce(list_filter(list_transform(variants, lambda v: v.qty), lambda x: x IS NOT NULL), []) AS qtys
FROM catalog_source
"""

# Tokens: after lower-casing, each Han character alone and each run of
# characters that are letters or digits but not Han (the complement of Han,
# punctuation, symbols, separators, controls and marks).
TEXT_STANDARD_SQL = r"""
SELECT src_seq,
       regexp_extract_all(lower(title), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+') AS title_tokens,
       regexp_extract_all(lower(shop.shop_name), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+') AS shop_name_tokens
FROM catalog_source
"""

TEXT_DEFAULT_SQL = r"""
SELECT src_seq,
       CASE WHEN subtitle IS NOT NULL THEN struct_pack(
         tokens := regexp_extract_all(lower(subtitle), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
         raw := subtitle) END AS subtitle,
       CASE WHEN body IS NOT NULL THEN struct_pack(
         tokens := regexp_extract_all(lower(body), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
         raw := body) END AS body
FROM catalog_source
"""

TEXT_COPY_TO_SQL = r"""
SELECT src_seq,
       list_concat(
         coalesce(regexp_extract_all(lower(subtitle), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), []),
         coalesce(regexp_extract_all(lower(body), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), [])) AS all_text
FROM catalog_source
"""

FIELD_OBJECT_SQL = r"""
SELECT src_seq,
       CASE WHEN shop IS NOT NULL THEN struct_pack(
         shop_id := CAST(shop.shop_id AS VARCHAR),
         shop_name := CASE WHEN shop.shop_name IS NOT NULL THEN struct_pack(
           tokens := regexp_extract_all(lower(shop.shop_name), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
           raw := shop.shop_name) END,
         city := shop.city,
         level := shop.level) END AS shop
FROM catalog_source
"""

# Title tokens with each Han token replaced by its most frequent reading
# (ties to the smaller syllable); one row per source row.
TITLE_PINYIN_CTES = r"""
best AS (
  SELECT ch, arg_min(syllable, (-freq, syllable)) AS syl FROM pinyin_dict GROUP BY ch
), toks AS (
  SELECT src_seq,
         unnest(regexp_extract_all(lower(title), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+')) AS tok,
         generate_subscripts(regexp_extract_all(lower(title), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), 1) AS pos
  FROM catalog_source
), py AS (
  SELECT t.src_seq, list(coalesce(b.syl, t.tok) ORDER BY t.pos) AS pinyin
  FROM toks t LEFT JOIN best b ON b.ch = t.tok
  GROUP BY t.src_seq
), titles AS (
  SELECT s.src_seq, s.title, CASE WHEN s.title IS NOT NULL THEN coalesce(py.pinyin, []) END AS pinyin
  FROM catalog_source s LEFT JOIN py USING (src_seq)
)
"""

TITLE_PINYIN_SQL = "WITH " + TITLE_PINYIN_CTES

TEXT_PINYIN_SQL = TITLE_PINYIN_SQL + """
SELECT src_seq, pinyin FROM titles
"""

TEXT_PINYIN_RAW_SQL = TITLE_PINYIN_SQL + """
SELECT src_seq, array_to_string(pinyin, '') AS pinyin_raw FROM titles
"""

TEXT_MULTI_FIELD_SQL = TITLE_PINYIN_SQL + r"""
SELECT src_seq,
       CASE WHEN title IS NOT NULL THEN struct_pack(
         tokens := regexp_extract_all(lower(title), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
         pinyin := pinyin,
         raw := title,
         pinyin_raw := array_to_string(pinyin, ''),
         raw_lower := lower(title)) END AS title
FROM titles
"""

# Every source row with why it cannot be loaded (an empty list when it can):
# numbers trimmed and in plain notation, INTEGER within 32 bits after
# truncation, FLOAT within 32-bit range, BOOLEAN exactly true or false, dates
# in the three formats with real calendar days in years 1 to 9999.
SOURCE_REASONS_SQL = r"""
WITH num AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(price, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(price, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS _p,
    CASE WHEN regexp_full_match(trim(stock, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(stock, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS _s,
    CASE WHEN regexp_full_match(trim(rating, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(rating, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS _r
  FROM catalog_source
), flags AS (
  SELECT *,
    rec_id IS NULL AS _bad_key,
    price IS NOT NULL AND (_p IS NULL OR NOT isfinite(_p)) AS _bad_price,
    stock IS NOT NULL AND (_s IS NULL OR NOT isfinite(_s) OR trunc(_s) < -2147483648 OR trunc(_s) > 2147483647) AS _bad_stock,
    on_sale IS NOT NULL AND on_sale NOT IN ('true', 'false') AS _bad_on_sale,
    rating IS NOT NULL AND (_r IS NULL OR NOT isfinite(_r) OR abs(_r) > 3.4028234663852886e38) AS _bad_rating,
    listed_at IS NOT NULL AND NOT coalesce(
      (regexp_full_match(listed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND substr(listed_at, 1, 4) <> '0000'
        AND try_strptime(listed_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
      OR (regexp_full_match(listed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND substr(listed_at, 1, 4) <> '0000'
        AND try_strptime(listed_at, '%Y-%m-%d') IS NOT NULL)
      OR (regexp_full_match(listed_at, '[0-9]+')
        AND length(ltrim(listed_at, '0')) <= 15
        AND TRY_CAST(listed_at AS DECIMAL(38, 0)) <= 253402300799999), false) AS _bad_date
  FROM num
), reasons AS (
  SELECT *,
    list_concat(
      CASE WHEN _bad_key THEN ['rec_id'] ELSE [] END,
      CASE WHEN _bad_price THEN ['price'] ELSE [] END,
      CASE WHEN _bad_stock THEN ['stock'] ELSE [] END,
      CASE WHEN _bad_on_sale THEN ['on_sale'] ELSE [] END,
      CASE WHEN _bad_rating THEN ['rating'] ELSE [] END,
      CASE WHEN _bad_date THEN ['listed_at'] ELSE [] END) AS reasons,
    CASE WHEN rec_id IS NULL THEN NULL WHEN strlen(rec_id) <= 512 THEN rec_id ELSE sha256(rec_id) END AS _id,
    (row_number() OVER (ORDER BY src_seq) - 1) // 500 AS page_no,
    CAST(json_merge_patch('{}', to_json(struct_pack(
      rec_id, title, subtitle, body, brand, category, tags, price, stock, on_sale, rating, listed_at, shop,
      variants := list_transform(variants, lambda v: CASE WHEN v IS NOT NULL THEN json_merge_patch('{}', to_json(v)) END),
      memo))) AS VARCHAR) AS _body
  FROM flags
)
"""

FIELD_SCALARS_SQL = SOURCE_REASONS_SQL + """
SELECT src_seq,
       CASE WHEN NOT _bad_price THEN _p END AS price,
       CASE WHEN NOT _bad_stock THEN CAST(trunc(_s) AS INTEGER) END AS stock,
       CASE on_sale WHEN 'true' THEN true WHEN 'false' THEN false END AS on_sale,
       CASE WHEN NOT _bad_rating THEN CAST(_r AS FLOAT) END AS rating,
       list_concat(
         CASE WHEN _bad_price THEN ['price'] ELSE [] END,
         CASE WHEN _bad_stock THEN ['stock'] ELSE [] END,
         CASE WHEN _bad_on_sale THEN ['on_sale'] ELSE [] END,
         CASE WHEN _bad_rating THEN ['rating'] ELSE [] END) AS failed
FROM reasons
"""

FIELD_DATE_SQL = SOURCE_REASONS_SQL + """
SELECT src_seq,
       CASE WHEN _bad_date OR listed_at IS NULL THEN NULL
            WHEN regexp_full_match(listed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(listed_at, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(listed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(listed_at, '%Y-%m-%d')
            ELSE make_timestamp(CAST(listed_at AS BIGINT) * 1000) END AS listed_at,
       NOT _bad_date AS ok
FROM reasons
"""

BULK_REJECTS_SQL = SOURCE_REASONS_SQL + """
SELECT src_seq, rec_id, reasons FROM reasons WHERE len(reasons) > 0
"""

REJECT_SUMMARY_SQL = SOURCE_REASONS_SQL + """
SELECT reason, count(*) AS n_rows, count(DISTINCT rec_id) AS n_keys,
       count(*) / (SELECT count(*) FROM catalog_source) AS share
FROM (SELECT rec_id, unnest(reasons) AS reason FROM reasons)
GROUP BY reason
"""

DEDUP_FIRST_IN_PAGE_SQL = SOURCE_REASONS_SQL + """
SELECT page_no, _id, min(src_seq) AS src_seq, CAST(count(*) - 1 AS INTEGER) AS n_dropped
FROM reasons WHERE len(reasons) = 0
GROUP BY page_no, _id
"""

# The documents a full rebuild publishes: per key of accepted rows, the row
# of the highest page, the lowest position within it; with the parsed listing
# date and the romanized title.
COLLECTION_SQL = SOURCE_REASONS_SQL + r"""
, winners AS (
  SELECT _id, arg_max(src_seq, (page_no, -src_seq)) AS src_seq
  FROM reasons WHERE len(reasons) = 0 GROUP BY _id
), dated AS (
  SELECT r.*, CASE
      WHEN regexp_full_match(listed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(listed_at, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(listed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(listed_at, '%Y-%m-%d')
      WHEN listed_at IS NOT NULL THEN make_timestamp(CAST(listed_at AS BIGINT) * 1000) END AS _listed
  FROM reasons r JOIN winners w ON w.src_seq = r.src_seq
), """ + TITLE_PINYIN_CTES + """
, docs AS (
  SELECT d.*, t.pinyin, array_to_string(t.pinyin, '') AS pinyin_raw
  FROM dated d JOIN titles t USING (src_seq)
)
"""

# The declared fields of a source row `r`, typed and analyzed, with its
# romanized title tokens from `t`.
CONFORMED_COLUMNS_SQL = r"""
  CASE WHEN r.title IS NOT NULL THEN struct_pack(
    tokens := regexp_extract_all(lower(r.title), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
    pinyin := t.pinyin, raw := r.title, pinyin_raw := array_to_string(t.pinyin, ''),
    raw_lower := lower(r.title)) END AS title,
  CASE WHEN r.subtitle IS NOT NULL THEN struct_pack(
    tokens := regexp_extract_all(lower(r.subtitle), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
    raw := r.subtitle) END AS subtitle,
  CASE WHEN r.body IS NOT NULL THEN struct_pack(
    tokens := regexp_extract_all(lower(r.body), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
    raw := r.body) END AS body,
  list_concat(
    coalesce(regexp_extract_all(lower(r.subtitle), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), []),
    coalesce(regexp_extract_all(lower(r.body), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), [])) AS all_text,
  CASE WHEN r.brand IS NOT NULL THEN struct_pack(
    tokens := regexp_extract_all(lower(r.brand), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
    text := lower(r.brand), raw := r.brand) END AS brand,
  r.category,
  list_filter(r.tags, lambda x: x IS NOT NULL) AS tags,
  r._p AS price,
  CAST(trunc(r._s) AS INTEGER) AS stock,
  CASE r.on_sale WHEN 'true' THEN true WHEN 'false' THEN false END AS on_sale,
  CAST(r._r AS FLOAT) AS rating,
  CASE WHEN regexp_full_match(r.listed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(r.listed_at, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(r.listed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(r.listed_at, '%Y-%m-%d')
       WHEN r.listed_at IS NOT NULL THEN make_timestamp(CAST(r.listed_at AS BIGINT) * 1000) END AS listed_at,
  CASE WHEN r.shop IS NOT NULL THEN struct_pack(
    shop_id := CAST(r.shop.shop_id AS VARCHAR),
    shop_name := CASE WHEN r.shop.shop_name IS NOT NULL THEN struct_pack(
      tokens := regexp_extract_all(lower(r.shop.shop_name), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
      raw := r.shop.shop_name) END,
    city := r.shop.city, level := r.shop.level) END AS shop,
  r.variants
"""

CONFORM_FIELDS_SQL = SOURCE_REASONS_SQL + ", " + TITLE_PINYIN_CTES + """
SELECT r.src_seq, r._id,""" + CONFORMED_COLUMNS_SQL + """FROM reasons r JOIN titles t USING (src_seq)
WHERE len(r.reasons) = 0
"""

# The documents a full rebuild writes with the default load time
# (2026-03-01 00:00:00 UTC in epoch ms): version = load time + page.
REBUILD_COLLECTION_SQL = COLLECTION_SQL + """
SELECT r._id, 1772323200000 + r.page_no AS _version, r._body AS _source,""" + CONFORMED_COLUMNS_SQL + """FROM docs r JOIN titles t USING (src_seq)
"""

DOC_SERIALIZE_SQL = SOURCE_REASONS_SQL + """
SELECT src_seq, _body AS _source FROM reasons
"""


DUPLICATE_KEY_REPORT_SQL = SOURCE_REASONS_SQL + """
, accepted AS (
  SELECT *, to_json(struct_pack(rec_id, title, subtitle, body, brand, category, tags, price, stock, on_sale,
                                rating, listed_at, shop, variants, memo)) AS body_json
  FROM reasons WHERE len(reasons) = 0
)
SELECT _id, count(*) AS n_rows, count(DISTINCT page_no) AS n_pages,
       arg_max(src_seq, (page_no, -src_seq)) AS winner_src_seq,
       count(DISTINCT body_json) = 1 AS same_body
FROM accepted GROUP BY _id HAVING count(*) >= 2
"""

SOURCE_FETCH_MISSES_SQL = """
SELECT rec_id, count(*) AS n_requests, min(requested_at) AS first_at
FROM reindex_requests q
WHERE action = 'index' AND rec_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_source s WHERE s.rec_id = q.rec_id)
GROUP BY rec_id
"""


def _value(df: DataFrame, name: str):
    """The conformed value of a top-level catalogue field (no pinyin)."""
    return field_value(CATALOGUE.field(name), F.col(name), df.schema[name].dataType, name)


# Keys and bodies -----------------------------------------------------------


def source_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source row with its page (500 rows in source order) and place in it."""
    return pages_of(source(spark, base_dir), SEQ)


def doc_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document key of every source row."""
    src = source(spark, base_dir)
    return src.select(SEQ, "rec_id", doc_key(F.col("rec_id")).alias("_id"))


def doc_id_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys over 512 bytes with their hash and the tables they occur in."""
    def long_keys(name: str, flag: str) -> DataFrame:
        t = read_table(spark, base_dir, name).select("rec_id")
        t = t.filter(F.octet_length("rec_id") > MAX_KEY_BYTES)
        return t.select("rec_id", *[F.lit(f == flag).alias(f) for f in ("in_source", "in_changes", "in_requests")])

    found = (
        long_keys("catalog_source", "in_source")
        .unionByName(long_keys("record_changes", "in_changes"))
        .unionByName(long_keys("reindex_requests", "in_requests"))
    )
    return found.groupBy("rec_id").agg(
        *[F.max(f).alias(f) for f in ("in_source", "in_changes", "in_requests")]
    ).select(
        "rec_id",
        F.octet_length("rec_id").cast("int").alias("n_bytes"),
        doc_key(F.col("rec_id")).alias("_id"),
        "in_source",
        "in_changes",
        "in_requests",
    )


def doc_serialize(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON body stored with each source record, undeclared fields included."""
    src = source(spark, base_dir)
    return src.select(SEQ, source_json(CATALOGUE).alias("_source"))


# Typed fields --------------------------------------------------------------


def field_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword fields as exact text; numeric keywords as decimal text."""
    src = source(spark, base_dir)
    return src.select(
        SEQ,
        "rec_id",
        "category",
        F.col("shop.shop_id").cast("string").alias("shop_id"),
        F.col("shop.city").alias("city"),
    )


def field_scalars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers and flags coerced strictly, with the names of values that fail."""
    src = source(spark, base_dir)
    names = ("price", "stock", "on_sale", "rating")
    return src.select(
        SEQ,
        *[_value(src, n).alias(n) for n in names],
        failures_column(src, CATALOGUE, only=names).alias("failed"),
    )


def field_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing date in the three accepted formats as a UTC instant."""
    src = source(spark, base_dir)
    f = CATALOGUE.field("listed_at")
    failed = field_failure_flags(f, F.col("listed_at"), src.schema["listed_at"].dataType, "listed_at")[0][1]
    return src.select(SEQ, _value(src, "listed_at").alias("listed_at"), (~failed).alias("ok"))


def field_object(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shop object with its sub-record spec applied; a null shop stays null."""
    src = source(spark, base_dir)
    return src.select(SEQ, _value(src, "shop").alias("shop"))


def field_string_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags as a multi-valued keyword: null elements dropped, order and repeats kept."""
    src = source(spark, base_dir)
    tags = _value(src, "tags")
    return src.select(SEQ, tags.alias("tags")).select(
        SEQ,
        "tags",
        F.coalesce(F.size("tags"), F.lit(0)).cast("int").alias("n_tags"),
        F.array_sort(F.array_distinct("tags")).alias("distinct_tags"),
    )


def field_object_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variants flattened: each leaf becomes its own multi-valued field."""
    src = source(spark, base_dir)
    v = _value(src, "variants")
    items = F.col("variants")
    return src.select(SEQ, v.alias("variants")).select(
        SEQ,
        "variants",
        leaf_values(items, "sku").alias("skus"),
        leaf_values(items, "color").alias("colors"),
        leaf_values(items, "size").alias("sizes"),
        leaf_values(items, "qty", "int").alias("qtys"),
    )


def object_list_match(spark: SparkSession, base_dir: str, color: str = "red", size: str = "M") -> DataFrame:
    """Rows matching a colour and a size under flattened list semantics."""
    src = source(spark, base_dir)
    wanted = {"color": color, "size": size}
    return src.filter(flat_match(F.col("variants"), wanted)).select(
        SEQ, same_element(F.col("variants"), wanted).alias("same_element")
    )


# Text analysis -------------------------------------------------------------


def text_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subtitle and body as tokens plus the untouched raw value."""
    src = source(spark, base_dir)
    return src.select(SEQ, _value(src, "subtitle").alias("subtitle"), _value(src, "body").alias("body"))


def text_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard tokens of the title and of the shop name."""
    src = source(spark, base_dir)
    return src.select(
        SEQ,
        analysis.tokens(F.col("title")).alias("title_tokens"),
        analysis.tokens(F.col("shop.shop_name")).alias("shop_name_tokens"),
    )


def text_raw_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand and title lower-cased whole, for case-insensitive exact matching."""
    src = source(spark, base_dir)
    return src.select(
        SEQ,
        analysis.lower_text(F.col("brand")).alias("brand_lower"),
        analysis.lower_text(F.col("title")).alias("title_lower"),
    )


def _title_pinyin(spark: SparkSession, base_dir: str) -> DataFrame:
    pinyin = readings(spark, base_dir).romanized(analysis.tokens(F.col("title")))
    return source(spark, base_dir).select(SEQ, pinyin.alias("pinyin"))


def text_pinyin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title tokens with every Han character replaced by its reading."""
    return _title_pinyin(spark, base_dir).select(SEQ, "pinyin")


def text_pinyin_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole title as one romanized token."""
    return _title_pinyin(spark, base_dir).select(SEQ, F.array_join("pinyin", "").alias("pinyin_raw"))


def text_multi_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five sub-fields of the pinyin-analyzed title."""
    src = source(spark, base_dir).select(SEQ, "title")
    f = CATALOGUE.field("title")
    title = field_value(f, F.col("title"), src.schema["title"].dataType, "title", readings(spark, base_dir))
    return src.select(SEQ, title.alias("title"))


def text_copy_to(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subtitle and body tokens gathered into all_text."""
    src = source(spark, base_dir)
    return src.select(
        SEQ, analysis.concat_tokens(analysis.tokens(F.col("subtitle")), analysis.tokens(F.col("body"))).alias("all_text")
    )


# Loads ---------------------------------------------------------------------


def _accepted(src: DataFrame) -> DataFrame:
    return src.filter(F.size(reasons_column(src, CATALOGUE)) == 0)


def conform_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted source row projected onto its typed, analyzed fields."""
    src = _accepted(source(spark, base_dir))
    return conform(src, CATALOGUE, readings(spark, base_dir), keep=(SEQ,))


def bulk_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source rows that cannot be loaded, with every reason."""
    return rejects(source(spark, base_dir), CATALOGUE, SEQ)


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per reason, distinct keys among them and their share."""
    src = source(spark, base_dir)
    total = src.count()
    bad = rejects(src, CATALOGUE, SEQ)
    return (
        bad.select("rec_id", F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("rec_id").alias("n_keys"))
        .withColumn("share", F.col("n_rows") / F.lit(float(total)))
    )


def dedup_first_in_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first accepted row of each key within each page."""
    paged = paged_keys(source(spark, base_dir), CATALOGUE, SEQ)
    return first_in_page(paged, SEQ).select("page_no", "_id", SEQ, "n_dropped")


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys shared by several accepted rows, the row kept and whether bodies agree."""
    src = source(spark, base_dir)
    keyed = accepted_keys(src, CATALOGUE, SEQ, F.sha2(source_json(CATALOGUE), 256).alias("_body"))
    paged = pages_of(keyed, SEQ, keep=("_id", "_accepted", "_body")).filter("_accepted")
    return (
        paged.groupBy("_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("page_no").alias("n_pages"),
            F.max_by(F.col(SEQ), winner_weight(F.col("page_no"), F.col("row_in_page"))).alias("winner_src_seq"),
            (F.min("_body") == F.max("_body")).alias("same_body"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def brand_variant_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brands spelled several ways that fold together when lower-cased."""
    src = source(spark, base_dir).filter(F.col("brand").isNotNull())
    return (
        src.groupBy(analysis.lower_text(F.col("brand")).alias("brand_lower"))
        .agg(F.array_sort(F.collect_set("brand")).alias("spellings"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.size("spellings") >= 2)
    )


def _title_han(spark: SparkSession, base_dir: str) -> DataFrame:
    src = source(spark, base_dir)
    toks = src.select(SEQ, F.explode(analysis.tokens(F.col("title"))).alias("ch"))
    return toks.filter(analysis.is_han_token(F.col("ch")))


def pinyin_dict_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Han characters used in titles that have no reading in the dictionary."""
    dictionary = read_table(spark, base_dir, "pinyin_dict")
    known = broadcast_if_bounded(dictionary.select("ch").distinct(), dictionary.count())
    return (
        _title_han(spark, base_dir)
        .join(known, "ch", "left_anti")
        .groupBy("ch")
        .agg(F.count_distinct(SEQ).alias("n_titles"), F.count(F.lit(1)).alias("n_occurrences"))
    )


def polyphone_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title characters with several readings and the reading analysis picks."""
    dictionary = read_table(spark, base_dir, "pinyin_dict")
    best = best_readings(read_table(spark, base_dir, "pinyin_dict")).withColumnRenamed("syllable", "chosen")
    several = (
        dictionary.groupBy("ch")
        .agg(F.array_sort(F.collect_set("syllable")).alias("_all"))
        .filter(F.size("_all") >= 2)
        .join(best, "ch")
        .select("ch", "chosen", F.array_remove("_all", F.col("chosen")).alias("others"))
    )
    used = _title_han(spark, base_dir).groupBy("ch").agg(F.count_distinct(SEQ).alias("n_titles"))
    return used.join(broadcast_if_bounded(several, dictionary.count()), "ch").select(
        "ch", "chosen", "others", "n_titles"
    )


# Fetch by id ---------------------------------------------------------------


def _index_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    req = read_table(spark, base_dir, "reindex_requests")
    return req.filter((F.col("action") == "index") & F.col("rec_id").isNotNull())


def source_fetch_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each index request, the source records carrying exactly its id."""
    req = _index_requests(spark, base_dir).select("request_id", "rec_id")
    src = source(spark, base_dir).select(SEQ, "rec_id")
    return fetch_by_id(req, src, "rec_id").select("request_id", SEQ, "rec_id")


def source_fetch_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested ids with no source record: re-index calls that change nothing."""
    req = _index_requests(spark, base_dir)
    asked = req.groupBy("rec_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("requested_at").alias("first_at")
    )
    return fetch_misses(asked, source(spark, base_dir), "rec_id")


# Rebuild and publish -------------------------------------------------------


def _write_load(spark: SparkSession, base_dir: str, load_ms: int, suffix: str) -> tuple[str, int]:
    generation = f"{COLLECTION}{suffix}"
    docs = collection(spark, base_dir, load_ms)
    n = write_generation(docs, generation, COLLECTION)
    bad = rejects(source(spark, base_dir), CATALOGUE, SEQ)
    bad.withColumn("_generation", F.lit(generation)).write.mode("errorifexists").format("parquet").saveAsTable(
        f"{generation}__rejects"
    )
    return generation, n


def bulk_load(spark: SparkSession, base_dir: str, load_ms: int = DEFAULT_LOAD_MS, suffix: str | None = None) -> DataFrame:
    """Writes the loaded documents as a new generation without publishing it."""
    generation, _ = _write_load(spark, base_dir, load_ms, suffix or new_suffix(load_ms))
    return spark.table(generation)


def rebuild_collection(
    spark: SparkSession, base_dir: str, load_ms: int = DEFAULT_LOAD_MS, suffix: str | None = None
) -> DataFrame:
    """Full rebuild: load a new generation, then publish it as the collection."""
    generation, n = _write_load(spark, base_dir, load_ms, suffix or new_suffix(load_ms))
    return publish(spark, COLLECTION, generation, n)


def publish_generation(
    spark: SparkSession, base_dir: str, load_ms: int = DEFAULT_LOAD_MS, suffix: str | None = None
) -> DataFrame:
    """Publishes a freshly loaded generation as the collection, whatever the name held."""
    generation, n = _write_load(spark, base_dir, load_ms, suffix or new_suffix(load_ms))
    return publish(spark, COLLECTION, generation, n)


def concurrent_publish_reads(spark: SparkSession, base_dir: str, readers: int = 3, reads: int = 4) -> DataFrame:
    """Readers query the collection while a new generation is published.

    Two generations are loaded (versions based on `load_ms` and `load_ms + 1`
    hours apart). The first is published, then readers run counts in parallel
    threads while the second is published; the replaced generation is dropped
    only after the readers finish. One row per read: which generation it saw
    and whether it saw all of that generation's rows.
    """
    import threading
    import time
    from concurrent.futures import ThreadPoolExecutor

    first_ms, second_ms = DEFAULT_LOAD_MS, DEFAULT_LOAD_MS + 3_600_000
    g1, n1 = _write_load(spark, base_dir, first_ms, new_suffix(first_ms))
    publish(spark, COLLECTION, g1, n1)
    g2, n2 = _write_load(spark, base_dir, second_ms, new_suffix(second_ms))
    seen: list[tuple] = []
    lock = threading.Lock()

    def read(reader: int) -> None:
        for i in range(reads):
            r = spark.table(COLLECTION).agg(
                F.count(F.lit(1)).alias("n"), F.min("_version").alias("lo"), F.max("_version").alias("hi")
            ).first()
            gen = g1 if r["hi"] is not None and r["hi"] < second_ms else g2
            whole = r["n"] == (n1 if gen == g1 else n2) and (r["lo"] >= second_ms) == (gen == g2)
            with lock:
                seen.append((reader, i, gen, int(r["n"]), bool(whole)))
            time.sleep(0.25)

    with ThreadPoolExecutor(readers) as pool:
        running = [pool.submit(read, k) for k in range(readers)]
        publish(spark, COLLECTION, g2, n2, drop_replaced=False)
        # A read that failed fails the job.
        for reader in running:
            reader.result()
    spark.sql(f"DROP TABLE IF EXISTS `{g1}`")
    return spark.createDataFrame(
        seen, "reader int, read_no int, generation string, n_rows long, whole boolean"
    )
