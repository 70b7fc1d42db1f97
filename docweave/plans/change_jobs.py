"""Jobs over the change feed: validation, resolution, reports and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.catalogue import CATALOGUE, COLLECTION, RECORD_SCHEMA
from docweave.plans.catalog_jobs import COLLECTION_SQL
from docweave.functions.keys import doc_key
from docweave.operators.conform import conform, failures_column, source_json
from docweave.operators.loading import paged_keys, winners
from docweave.operators.prefix import DEFAULT_BLOCK_ROWS, prior_max_by_key
from docweave.operators.search import ranked_top
from docweave.operators.versioning import (
    DELETE,
    UPSERT,
    as_writes,
    is_json_object,
    live,
    live_as_writes,
    merge_into_state,
    resolve,
    valid_changes,
    version_order,
)
from docweave.plans.common import DEFAULT_LOAD_MS, new_suffix, readings, snapshot_docs, source
from docweave.sinks.generations import publish, write_generation
from docweave.sources.tables import read_table


# DuckDB statements of what some jobs return, over views named as the tables.
# Valid changes, each change id once, keyed by the document key rule.
VALID_CHANGES_SQL = """
WITH once AS (
  SELECT DISTINCT ON (change_id) * FROM record_changes ORDER BY change_id
), valid AS (
  SELECT change_id,
         CASE WHEN strlen(rec_id) <= 512 THEN rec_id ELSE sha256(rec_id) END AS _id,
         lower(trim(op)) AS op, version_ms, arrived_at, payload
  FROM once
  WHERE version_ms IS NOT NULL AND rec_id IS NOT NULL
    AND lower(trim(op)) IN ('upsert', 'delete')
    AND (lower(trim(op)) = 'delete'
         OR CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
)
"""

VERSION_LATEST_WINS_SQL = VALID_CHANGES_SQL + """
SELECT _id,
       arg_min(change_id, (-version_ms, CASE WHEN op = 'delete' THEN 0 ELSE 1 END, arrived_at, change_id)) AS change_id,
       arg_min(op, (-version_ms, CASE WHEN op = 'delete' THEN 0 ELSE 1 END, arrived_at, change_id)) AS op,
       max(version_ms) AS version_ms,
       count(*) AS n_changes
FROM valid GROUP BY _id
"""

VERSION_TIE_REPORT_SQL = VALID_CHANGES_SQL + """
SELECT _id, version_ms, count(*) AS n_changes, bool_or(op = 'delete') AS has_delete,
       arg_min(change_id, (CASE WHEN op = 'delete' THEN 0 ELSE 1 END, arrived_at, change_id)) AS winner_change_id
FROM valid GROUP BY _id, version_ms HAVING count(*) >= 2
"""

HOT_KEY_REPORT_SQL = VALID_CHANGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, _id) AS INTEGER) AS rank, _id,
       count(*) AS n_changes, count(*) / sum(count(*)) OVER () AS share
FROM valid GROUP BY _id ORDER BY rank LIMIT 20
"""

LATE_CHANGE_REPORT_SQL = VALID_CHANGES_SQL + """
SELECT change_id, _id, version_ms, best_before, epoch_us(arrived_at) // 1000 - version_ms AS lag_ms
FROM (
  SELECT *,
         max(version_ms) OVER w AS best_before,
         max(CASE WHEN op = 'delete' THEN version_ms END) OVER w AS best_delete
  FROM valid
  WINDOW w AS (PARTITION BY _id ORDER BY arrived_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE best_before > version_ms OR best_delete >= version_ms OR (op = 'upsert' AND best_before >= version_ms)
"""

# The snapshot as writes that arrived first, then every valid change; the
# winner per key orders by version (high first), delete before upsert, origin,
# arrival time and change id.
RESOLVED_STATE_SQL = VALID_CHANGES_SQL + """
, writes AS (
  SELECT doc_id AS _id, doc_version AS v, false AS del, 0 AS origin,
         CAST(NULL AS TIMESTAMPTZ) AS arr, CAST(NULL AS BIGINT) AS cid, source_json AS src
  FROM index_snapshot
  UNION ALL
  SELECT _id, version_ms, op = 'delete', 1, arrived_at, change_id, payload FROM valid
), state AS (
  SELECT _id,
         arg_min(v, (-v, CASE WHEN del THEN 0 ELSE 1 END, origin, arr, cid)) AS v,
         arg_min(del, (-v, CASE WHEN del THEN 0 ELSE 1 END, origin, arr, cid)) AS del,
         arg_min(arr, (-v, CASE WHEN del THEN 0 ELSE 1 END, origin, arr, cid)) AS arr,
         arg_min(cid, (-v, CASE WHEN del THEN 0 ELSE 1 END, origin, arr, cid)) AS cid,
         arg_min(src, (-v, CASE WHEN del THEN 0 ELSE 1 END, origin, arr, cid)) AS src
  FROM writes GROUP BY _id
)
"""

APPLY_CHANGE_BATCH_SQL = RESOLVED_STATE_SQL + """
SELECT _id, v AS _version, src AS _source FROM state WHERE NOT del
"""

TOMBSTONES_SQL = RESOLVED_STATE_SQL + """
SELECT s._id, s.v AS version_ms,
       count(u.change_id) AS refused
FROM state s
LEFT JOIN valid u
  ON u._id = s._id AND u.op = 'upsert' AND (u.arrived_at, u.change_id) > (s.arr, s.cid)
WHERE s.del
GROUP BY s._id, s.v
"""

STREAM_QUARANTINE_CHANGES_SQL = """
SELECT change_id, rec_id, op, version_ms, reasons FROM (
  SELECT *, list_concat(
      CASE WHEN version_ms IS NULL THEN ['null_version'] ELSE [] END,
      CASE WHEN coalesce(lower(trim(op)) IN ('upsert', 'delete'), false) THEN [] ELSE ['bad_op'] END,
      CASE WHEN rec_id IS NULL THEN ['bad_key'] ELSE [] END,
      CASE WHEN coalesce(lower(trim(op)) = 'upsert', false)
                AND NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
           THEN ['bad_payload'] ELSE [] END) AS reasons
  FROM (SELECT DISTINCT ON (change_id) * FROM record_changes ORDER BY change_id)
) WHERE len(reasons) > 0
"""

CHANGE_LAG_HISTOGRAM_SQL = VALID_CHANGES_SQL + """
SELECT lag_hour, n_changes, n_changes / total AS share,
       sum(n_changes) OVER (ORDER BY lag_hour) / total AS cumulative_share
FROM (
  SELECT CAST(floor((epoch_us(arrived_at) // 1000 - version_ms) / 3600000) AS BIGINT) AS lag_hour,
         count(*) AS n_changes, (SELECT count(*) FROM valid) AS total
  FROM valid GROUP BY 1
)
"""

# JSON bodies (relation `bodies`: _key, _id, payload) typed and analyzed as a
# source row is; `conformed` holds one row per body with its failing values.
BODY_CONFORM_CTES = r"""
, bups AS (
  SELECT _key, _id,
    payload->>'$.title' AS title, payload->>'$.subtitle' AS subtitle, payload->>'$.body' AS body,
    payload->>'$.brand' AS brand, payload->>'$.category' AS category,
    CAST(json_extract(payload, '$.tags') AS VARCHAR[]) AS tags,
    payload->>'$.price' AS _price, payload->>'$.stock' AS _stock, payload->>'$.on_sale' AS _on_sale,
    payload->>'$.rating' AS _rating, payload->>'$.listed_at' AS _listed,
    json_transform(json_extract(payload, '$.shop'),
      '{"shop_id": "BIGINT", "shop_name": "VARCHAR", "city": "VARCHAR", "level": "INTEGER"}') AS shop,
    json_transform(json_extract(payload, '$.variants'),
      '[{"sku": "VARCHAR", "color": "VARCHAR", "size": "VARCHAR", "qty": "INTEGER"}]') AS variants
  FROM bodies
), bnum AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(_price) AS DOUBLE) END AS _p,
    CASE WHEN regexp_full_match(trim(_stock), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(_stock) AS DOUBLE) END AS _s,
    CASE WHEN regexp_full_match(trim(_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(_rating) AS DOUBLE) END AS _r,
    CASE WHEN regexp_full_match(_listed, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              AND substr(_listed, 1, 4) <> '0000' THEN try_strptime(_listed, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(_listed, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND substr(_listed, 1, 4) <> '0000' THEN try_strptime(_listed, '%Y-%m-%d')
         WHEN regexp_full_match(_listed, '[0-9]+') AND length(ltrim(_listed, '0')) <= 15
              AND TRY_CAST(_listed AS DECIMAL(38, 0)) <= 253402300799999
           THEN make_timestamp(CAST(_listed AS BIGINT) * 1000) END AS listed_at
  FROM bups
), btyped AS (
  SELECT *,
    CASE WHEN _p IS NOT NULL AND isfinite(_p) THEN _p END AS price,
    CASE WHEN _s IS NOT NULL AND isfinite(_s) AND trunc(_s) BETWEEN -2147483648 AND 2147483647
         THEN CAST(trunc(_s) AS INTEGER) END AS stock,
    CASE _on_sale WHEN 'true' THEN true WHEN 'false' THEN false END AS on_sale,
    CASE WHEN _r IS NOT NULL AND isfinite(_r) AND abs(_r) <= 3.4028234663852886e38 THEN CAST(_r AS FLOAT) END AS rating
  FROM bnum
), breadings AS (
  SELECT ch, arg_min(syllable, (-freq, syllable)) AS syl FROM pinyin_dict GROUP BY ch
), btoks AS (
  SELECT _key,
         unnest(regexp_extract_all(lower(title), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+')) AS tok,
         generate_subscripts(regexp_extract_all(lower(title), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), 1) AS pos
  FROM bups
), bpy AS (
  SELECT t._key, list(coalesce(b.syl, t.tok) ORDER BY t.pos) AS pinyin
  FROM btoks t LEFT JOIN breadings b ON b.ch = t.tok GROUP BY t._key
), conformed AS (
  SELECT u._key, u._id,
    CASE WHEN u.title IS NOT NULL THEN struct_pack(
      tokens := regexp_extract_all(lower(u.title), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
      pinyin := coalesce(p.pinyin, []), raw := u.title,
      pinyin_raw := array_to_string(coalesce(p.pinyin, []), ''), raw_lower := lower(u.title)) END AS title,
    CASE WHEN u.subtitle IS NOT NULL THEN struct_pack(
      tokens := regexp_extract_all(lower(u.subtitle), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
      raw := u.subtitle) END AS subtitle,
    CASE WHEN u.body IS NOT NULL THEN struct_pack(
      tokens := regexp_extract_all(lower(u.body), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
      raw := u.body) END AS body,
    list_concat(
      coalesce(regexp_extract_all(lower(u.subtitle), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), []),
      coalesce(regexp_extract_all(lower(u.body), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), [])) AS all_text,
    CASE WHEN u.brand IS NOT NULL THEN struct_pack(
      tokens := regexp_extract_all(lower(u.brand), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
      text := lower(u.brand), raw := u.brand) END AS brand,
    u.category,
    list_filter(u.tags, lambda x: x IS NOT NULL) AS tags,
    u.price, u.stock, u.on_sale, u.rating, u.listed_at,
    CASE WHEN u.shop IS NOT NULL THEN struct_pack(
      shop_id := CAST(u.shop.shop_id AS VARCHAR),
      shop_name := CASE WHEN u.shop.shop_name IS NOT NULL THEN struct_pack(
        tokens := regexp_extract_all(lower(u.shop.shop_name), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'),
        raw := u.shop.shop_name) END,
      city := u.shop.city, level := u.shop.level) END AS shop,
    u.variants,
    list_concat(
      CASE WHEN u._price IS NOT NULL AND u.price IS NULL THEN ['price'] ELSE [] END,
      CASE WHEN u._stock IS NOT NULL AND u.stock IS NULL THEN ['stock'] ELSE [] END,
      CASE WHEN u._on_sale IS NOT NULL AND u.on_sale IS NULL THEN ['on_sale'] ELSE [] END,
      CASE WHEN u._rating IS NOT NULL AND u.rating IS NULL THEN ['rating'] ELSE [] END,
      CASE WHEN u._listed IS NOT NULL AND u.listed_at IS NULL THEN ['listed_at'] ELSE [] END) AS failed
  FROM btyped u LEFT JOIN bpy p USING (_key)
)
"""

# The conformed columns of a `conformed` row `c`, in collection order.
CONFORMED_BODY_COLUMNS_SQL = """
  c.title, c.subtitle, c.body, c.all_text, c.brand, c.category, c.tags, c.price, c.stock, c.on_sale,
  c.rating, c.listed_at, c.shop, c.variants
"""

# Valid upserts with their payload typed and analyzed as a source row is.
PAYLOAD_CONFORM_SQL = VALID_CHANGES_SQL + """
, bodies AS (SELECT change_id AS _key, _id, payload FROM valid WHERE op = 'upsert')
""" + BODY_CONFORM_CTES + """
SELECT c._key AS change_id, c._id,""" + CONFORMED_BODY_COLUMNS_SQL + """, c.failed
FROM conformed c
"""

# The rebuild with the default load time (2026-03-01 00:00:00 UTC in epoch
# ms), then the changes that arrived since, valid only when an upsert's
# declared values pass their coercions; rebuilt documents count as upserts
# that arrived first.
REBUILD_WITH_REPLAY_SQL = COLLECTION_SQL + r"""
, late AS (
  SELECT DISTINCT ON (change_id) *,
         lower(trim(op)) AS _op,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS _obj
  FROM record_changes
  WHERE arrived_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
  ORDER BY change_id
), lraw AS (
  SELECT *,
    CASE WHEN _obj THEN payload->>'$.price' END AS _price,
    CASE WHEN _obj THEN payload->>'$.stock' END AS _stock,
    CASE WHEN _obj THEN payload->>'$.on_sale' END AS _on_sale,
    CASE WHEN _obj THEN payload->>'$.rating' END AS _rating,
    CASE WHEN _obj THEN payload->>'$.listed_at' END AS _listed
  FROM late
), lnum AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(_price) AS DOUBLE) END AS _p,
    CASE WHEN regexp_full_match(trim(_stock), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(_stock) AS DOUBLE) END AS _s,
    CASE WHEN regexp_full_match(trim(_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(_rating) AS DOUBLE) END AS _r
  FROM lraw
), lvalid AS (
  SELECT change_id,
         CASE WHEN strlen(rec_id) <= 512 THEN rec_id ELSE sha256(rec_id) END AS _id,
         _op AS op, version_ms, arrived_at, payload
  FROM lnum
  WHERE version_ms IS NOT NULL AND rec_id IS NOT NULL AND _op IN ('upsert', 'delete')
    AND (_op = 'delete' OR (_obj
      AND (_price IS NULL OR coalesce(isfinite(_p), false))
      AND (_stock IS NULL OR coalesce(isfinite(_s) AND trunc(_s) BETWEEN -2147483648 AND 2147483647, false))
      AND (_on_sale IS NULL OR _on_sale IN ('true', 'false'))
      AND (_rating IS NULL OR coalesce(isfinite(_r) AND abs(_r) <= 3.4028234663852886e38, false))
      AND (_listed IS NULL OR coalesce(
        (regexp_full_match(_listed, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND substr(_listed, 1, 4) <> '0000' AND try_strptime(_listed, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
        OR (regexp_full_match(_listed, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND substr(_listed, 1, 4) <> '0000' AND try_strptime(_listed, '%Y-%m-%d') IS NOT NULL)
        OR (regexp_full_match(_listed, '[0-9]+') AND length(ltrim(_listed, '0')) <= 15
          AND TRY_CAST(_listed AS DECIMAL(38, 0)) <= 253402300799999), false))))
), rwrites AS (
  SELECT _id, 1772323200000 + page_no AS v, false AS del, 0 AS origin,
         CAST(NULL AS TIMESTAMPTZ) AS arr, CAST(NULL AS BIGINT) AS cid, _body AS src
  FROM docs
  UNION ALL
  SELECT _id, version_ms, op = 'delete', 1, arrived_at, change_id, payload FROM lvalid
), rstate AS (
  SELECT _id,
         arg_min(v, (-v, CASE WHEN del THEN 0 ELSE 1 END, origin, arr, cid)) AS v,
         arg_min(del, (-v, CASE WHEN del THEN 0 ELSE 1 END, origin, arr, cid)) AS del,
         arg_min(src, (-v, CASE WHEN del THEN 0 ELSE 1 END, origin, arr, cid)) AS src
  FROM rwrites GROUP BY _id
), bodies AS (SELECT _id AS _key, _id, src AS payload FROM rstate WHERE NOT del)
""" + BODY_CONFORM_CTES + """
SELECT c._id, s.v AS _version, s.src AS _source,""" + CONFORMED_BODY_COLUMNS_SQL + """
FROM conformed c JOIN rstate s ON s._id = c._key
"""

REDELIVERY_REPORT_SQL = """
SELECT change_id, count(*) AS n_copies,
       count(DISTINCT (rec_id, op, version_ms, arrived_at, payload)) = 1 AS all_equal
FROM record_changes GROUP BY change_id HAVING count(*) >= 2
"""


# Parts in which the refused upserts of one deleted key are counted.
COUNT_PARTS = 16


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "record_changes")


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_changes(_changes(spark, base_dir))


def version_latest_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winning change of every key, deletes kept as tombstones."""
    v = _valid(spark, base_dir)
    order = version_order(
        F.col("version_ms"), F.col("op") == DELETE, F.lit(1), F.col("arrived_at"), F.col("change_id")
    )
    return v.groupBy("_id").agg(
        F.min_by(F.struct("change_id", "op", "version_ms"), order).alias("_w"),
        F.count(F.lit(1)).alias("n_changes"),
    ).select("_id", "_w.change_id", "_w.op", "_w.version_ms", "n_changes")


def late_change_report(spark: SparkSession, base_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Changes refused because an equal or higher version of the key arrived first.

    The running maximum per key is computed in blocks of `block_rows`
    consecutive arrivals, so a key with very many changes is spread over
    many tasks.
    """
    v = _valid(spark, base_dir).select("change_id", "_id", "op", "version_ms", "arrived_at")
    scanned = prior_max_by_key(
        v,
        "_id",
        [F.col("arrived_at"), F.col("change_id")],
        {
            "best_before": F.col("version_ms"),
            "_best_delete": F.when(F.col("op") == DELETE, F.col("version_ms")),
        },
        block_rows=block_rows,
    )
    refused = (
        (F.col("best_before") > F.col("version_ms"))
        | (F.col("_best_delete") >= F.col("version_ms"))
        | ((F.col("op") == UPSERT) & (F.col("best_before") >= F.col("version_ms")))
    )
    return scanned.filter(F.coalesce(refused, F.lit(False))).select(
        "change_id",
        "_id",
        "version_ms",
        "best_before",
        (F.unix_millis(F.col("arrived_at")) - F.col("version_ms")).alias("lag_ms"),
    )


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change ids delivered more than once and whether the copies agree."""
    c = _changes(spark, base_dir)
    # JSON text has no microseconds, so times are compared as numbers.
    exact = [F.unix_micros(x).alias(x) if kind == "timestamp" else F.col(x) for x, kind in c.dtypes]
    body = F.sha2(F.to_json(F.struct(*exact)), 256)
    return (
        c.groupBy("change_id")
        .agg(F.count(F.lit(1)).alias("n_copies"), (F.min(body) == F.max(body)).alias("all_equal"))
        .filter(F.col("n_copies") >= 2)
    )


def hot_key_report(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k keys with the most valid changes and their share of the feed."""
    counts = _valid(spark, base_dir).groupBy("_id").agg(F.count(F.lit(1)).alias("n_changes"))
    total = counts.agg(F.sum("n_changes")).first()[0] or 1
    top = ranked_top(counts, [F.col("n_changes").desc(), F.col("_id").asc()], k)
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        "_id",
        "n_changes",
        (F.col("n_changes") / F.lit(float(total))).alias("share"),
    )


def change_lag_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid changes per hour of lag (arrival minus version time), with cumulative share.

    Shows how late changes arrive, to choose how far back a replay or a
    rebuild must look so that late writes are not lost.
    """
    v = _valid(spark, base_dir)
    lag_hour = F.floor((F.unix_millis(F.col("arrived_at")) - F.col("version_ms")) / F.lit(3_600_000))
    per_hour = v.groupBy(lag_hour.cast("long").alias("lag_hour")).agg(F.count(F.lit(1)).alias("n_changes"))
    # One row per hour of lag: both sums run over this small table only.
    by_lag = Window.orderBy("lag_hour")
    running = F.sum("n_changes").over(by_lag.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    denominator = F.sum("n_changes").over(by_lag.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return per_hour.select(
        "lag_hour",
        "n_changes",
        (F.col("n_changes") / denominator).alias("share"),
        (running / denominator).alias("cumulative_share"),
    )


def version_tie_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose valid changes share a version, and the change the tie rules keep."""
    v = _valid(spark, base_dir)
    is_del = F.col("op") == DELETE
    tie_order = F.struct(F.when(is_del, F.lit(0)).otherwise(F.lit(1)), F.col("arrived_at"), F.col("change_id"))
    return (
        v.groupBy("_id", "version_ms")
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.max(is_del).alias("has_delete"),
            F.min_by("change_id", tie_order).alias("winner_change_id"),
        )
        .filter(F.col("n_changes") >= 2)
    )


def resolved_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot plus every valid change, resolved per key (tombstones kept)."""
    valid = valid_changes(_changes(spark, base_dir), dedupe=False)
    writes = live_as_writes(snapshot_docs(spark, base_dir)).unionByName(as_writes(valid))
    return resolve(writes)


def tombstones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deleted keys the state must remember, and how many later upserts they refused.

    No body is read into the state. The upserts of a key are counted in
    `COUNT_PARTS` parts, so a deleted key with very many upserts is spread over tasks.
    """
    valid = as_writes(valid_changes(_changes(spark, base_dir), dedupe=False))
    writes = live_as_writes(snapshot_docs(spark, base_dir)).unionByName(valid).drop("_source")
    dead = resolve(writes).filter("_deleted").select(
        "_id", F.col("_version").alias("version_ms"), F.col("_arrived_at").alias("_del_at"),
        F.col("_change_id").alias("_del_id"),
    )
    ups = _valid(spark, base_dir).filter(F.col("op") == UPSERT).select("_id", "arrived_at", "change_id")
    later = F.struct(F.col("arrived_at"), F.col("change_id")) > F.struct(F.col("_del_at"), F.col("_del_id"))
    parted = dead.select("_id", "_del_at", "_del_id", F.explode(F.sequence(F.lit(0), F.lit(COUNT_PARTS - 1))).alias("_part"))
    refused = (
        ups.withColumn("_part", F.pmod(F.hash("change_id"), F.lit(COUNT_PARTS)))
        .join(parted, ["_id", "_part"])
        .filter(later)
        .groupBy("_id")
        .agg(F.count(F.lit(1)).alias("refused"))
    )
    return dead.join(refused, "_id", "left").select(
        "_id", "version_ms", F.coalesce(F.col("refused"), F.lit(0)).cast("long").alias("refused")
    )


def parsed_body(df: DataFrame, body_col: str) -> DataFrame:
    """`df` plus the stored record's fields parsed from JSON by the record schema."""
    parsed = df.withColumn("_rec", F.from_json(F.col(body_col), RECORD_SCHEMA))
    return parsed.select(*df.columns, *[F.col(f"_rec.{f.name}").alias(f.name) for f in RECORD_SCHEMA.fields])


def payload_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid upsert's record typed and analyzed, with its failing values."""
    ups = _valid(spark, base_dir).filter(F.col("op") == UPSERT).select(
        "change_id", F.col("_id").alias("_key"), "payload"
    )
    body = parsed_body(ups, "payload")
    out = conform(
        body,
        CATALOGUE,
        readings(spark, base_dir),
        keep=("change_id",),
        extra=(failures_column(body, CATALOGUE).alias("failed"),),
        id_col=F.col("_key"),
    )
    fields = [c for c in out.columns if c not in ("change_id", "_id", "failed")]
    return out.select("change_id", "_id", *fields, "failed")


def _write_state(spark: SparkSession, state: DataFrame, suffix: str) -> DataFrame:
    """Writes a resolved state (tombstones included) and publishes its live rows.

    The state table is bucketed by `_id`, so the next batch applied to it
    joins without shuffling the state.
    """
    generation = f"{COLLECTION}{suffix}"
    state_table = f"{generation}__state"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_generation(state, state_table, buckets=buckets)
    n = write_generation(live(spark.table(state_table)), generation, COLLECTION)
    return publish(spark, COLLECTION, generation, n)


def apply_change_batch(
    spark: SparkSession, base_dir: str, suffix: str | None = None, previous_state: str | None = None
) -> DataFrame:
    """The whole change feed applied at once; next generation written and published.

    The run starts from the snapshot, or from the state table a previous run
    wrote (`previous_state`, tombstones included), so feeds can be applied
    in consecutive runs.
    """
    if previous_state is None:
        state = resolved_state(spark, base_dir)
    else:
        valid = valid_changes(_changes(spark, base_dir), dedupe=False)
        state = merge_into_state(spark.table(previous_state), as_writes(valid))
    return _write_state(spark, state, suffix or new_suffix(DEFAULT_LOAD_MS))


def rebuild_with_replay(
    spark: SparkSession, base_dir: str, load_ms: int = DEFAULT_LOAD_MS, suffix: str | None = None
) -> DataFrame:
    """A rebuild with the changes that arrived during it replayed before publishing."""
    src = source(spark, base_dir)
    paged = paged_keys(src, CATALOGUE, "src_seq")
    chosen = winners(paged, "src_seq").select("src_seq", "page_no")
    rebuilt = src.join(chosen, "src_seq").select(
        F.col("rec_id"),
        (F.lit(load_ms).cast("long") + F.col("page_no")).alias("_version"),
        source_json(CATALOGUE).alias("_source"),
    )
    rebuilt = rebuilt.select(doc_key(F.col("rec_id")).alias("_id"), "_version", "_source")
    late = _changes(spark, base_dir).filter(F.col("arrived_at") >= F.timestamp_millis(F.lit(load_ms)))
    # The payload's declared values sit beside the change columns (its rec_id is
    # not needed: the change row's key decides), so they are checked in place.
    declared = [f.name for f in RECORD_SCHEMA.fields if f.name != "rec_id"]
    staged = late.withColumn("_rec", F.from_json(F.col("payload"), RECORD_SCHEMA)).select(
        *late.columns, *[F.col(f"_rec.{n}").alias(n) for n in declared]
    )
    payload_ok = is_json_object(F.col("payload")) & (F.size(failures_column(staged, CATALOGUE)) == 0)
    replay = valid_changes(staged, payload_ok=payload_ok, dedupe=False)
    state = resolve(live_as_writes(rebuilt).unionByName(as_writes(replay)))
    docs = parsed_body(live(state), "_source")
    conformed = conform(
        docs, CATALOGUE, readings(spark, base_dir), keep=(), extra=(F.col("_version"), F.col("_source")),
        id_col=F.col("_id"),
    )
    generation = f"{COLLECTION}{suffix or new_suffix(load_ms)}"
    n = write_generation(conformed, generation, COLLECTION)
    return publish(spark, COLLECTION, generation, n)
