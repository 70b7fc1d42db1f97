"""Jobs over the order collection: rebuild, search, and re-reading the orders of customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.operators.conform import conform, source_json
from docweave.operators.hits import decode
from docweave.operators.search import matching, search_paths
from docweave.orders import ORDER_COLLECTION, ORDER_RECORD, ORDERS
from docweave.plans.common import DEFAULT_LOAD_MS, new_suffix, readings
from docweave.plans.search_jobs import term_on
from docweave.sinks.generations import publish, write_generation
from docweave.sources.tables import read_table

ORDER_PATHS = search_paths(ORDERS)

# DuckDB statements of what the jobs return, over views named as the tables.
ORDER_RECORDS_SQL = """
WITH line_rows AS (
  SELECT l.l_orderkey, l.l_linenumber AS line, l.l_partkey, p.p_name, l.l_quantity AS qty
  FROM lineitem l LEFT JOIN part p ON p.p_partkey = l.l_partkey
), line_lists AS (
  SELECT l_orderkey,
         list({'line': line, 'partkey': CAST(l_partkey AS VARCHAR), 'part_name': p_name, 'qty': qty}
              ORDER BY line NULLS FIRST, l_partkey NULLS FIRST, qty NULLS FIRST) AS lines
  FROM line_rows GROUP BY l_orderkey
), records AS (
  SELECT CAST(o.o_orderkey AS VARCHAR) AS _id, o.o_custkey, o.o_orderstatus AS status, o.o_orderpriority AS priority,
         o.o_totalprice AS total, o.o_orderdate AS ordered_at,
         CASE WHEN c.c_custkey IS NOT NULL
              THEN {'custkey': CAST(c.c_custkey AS VARCHAR), 'name': c.c_name, 'nation': n.n_name} END AS customer,
         coalesce(l.lines, []) AS lines
  FROM orders o LEFT JOIN customer c ON c.c_custkey = o.o_custkey
  LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
  LEFT JOIN line_lists l ON l.l_orderkey = o.o_orderkey
)
"""

# The registered search looks for `blue` in the names of the parts ordered.
ORDER_SEARCH_SQL = ORDER_RECORDS_SQL + r"""
SELECT _id, status, priority, total, ordered_at, customer, lines FROM records
WHERE len(list_filter(lines, lambda x: coalesce(list_contains(
  regexp_extract_all(lower(x.part_name), '\p{Han}|[^\p{Han}\p{P}\p{S}\p{Z}\p{C}\p{M}]+'), 'blue'), false))) > 0
"""


def _as_utc(time: Column) -> Column:
    """A time without zone read as UTC, whatever the session's time zone."""
    return F.concat(time.cast("string"), F.lit("Z")).cast("timestamp")


def order_records(spark: SparkSession, base_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """Each order with its customer and lines, before analysis: `order_key`, `cust_key` and the record.

    Pass some rows of the orders table as `orders` to read only theirs.
    Unknown keys give nulls and drop nothing; an order without lines has an empty list.
    Lines and orders meet by the order key as text, the id of the documents, so that the
    finished documents can be joined by `_id` where they lie.
    """
    some = orders is not None
    orders = orders if some else read_table(spark, base_dir, "orders")
    lines = read_table(spark, base_dir, "lineitem").withColumn("_order", F.col("l_orderkey").cast("string"))
    if some:
        lines = lines.join(orders.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_semi")
    nation = read_table(spark, base_dir, "nation").select("n_nationkey", "n_name")
    customer = read_table(spark, base_dir, "customer")
    customer = customer.join(nation, customer["c_nationkey"] == nation["n_nationkey"], "left").select(
        "c_custkey",
        F.struct(F.col("c_custkey").cast("string").alias("custkey"), F.col("c_name").alias("name"), F.col("n_name").alias("nation"))
        .alias("customer"),
    )
    part = read_table(spark, base_dir, "part").select("p_partkey", "p_name")
    # Sorting the structs orders lines by number, numeric part key and quantity, nulls first.
    line = F.struct("l_linenumber", "l_partkey", "l_quantity", "p_name")
    per_order = (
        lines.join(part, lines["l_partkey"] == part["p_partkey"], "left")
        .groupBy("_order")
        .agg(F.sort_array(F.collect_list(line)).alias("_lines"))
    )
    typed = F.transform(
        "_lines",
        lambda x: F.struct(
            x["l_linenumber"].alias("line"),
            x["l_partkey"].cast("string").alias("partkey"),
            x["p_name"].alias("part_name"),
            x["l_quantity"].alias("qty"),
        ),
    )
    return (
        orders.join(customer, orders["o_custkey"] == customer["c_custkey"], "left")
        .join(per_order, orders["o_orderkey"].cast("string") == per_order["_order"], "left")
        .select(
            F.col("o_orderkey").alias("order_key"),
            F.col("o_custkey").alias("cust_key"),
            F.col("o_orderstatus").alias("status"),
            F.col("o_orderpriority").alias("priority"),
            F.col("o_totalprice").alias("total"),
            _as_utc(F.col("o_orderdate")).alias("ordered_at"),
            "customer",
            F.coalesce(typed, F.array()).alias("lines"),
        )
    )


def order_documents(spark: SparkSession, base_dir: str, version: int, orders: DataFrame | None = None) -> DataFrame:
    """Typed and analyzed order documents with their version and stored body."""
    return conform(
        order_records(spark, base_dir, orders),
        ORDERS,
        readings(spark, base_dir),
        extra=(F.lit(version).cast("long").alias("_version"), source_json(ORDERS).alias("_source")),
        id_col=F.col("order_key").cast("string"),
    )


def rebuild_orders(
    spark: SparkSession, base_dir: str, load_ms: int = DEFAULT_LOAD_MS, suffix: str | None = None
) -> DataFrame:
    """Every order as one document, written as a new generation and published."""
    generation = f"{ORDER_COLLECTION}{suffix or new_suffix(load_ms)}"
    n = write_generation(order_documents(spark, base_dir, load_ms), generation, ORDER_COLLECTION)
    return publish(spark, ORDER_COLLECTION, generation, n)


def order_search(
    spark: SparkSession,
    base_dir: str,
    field: str = "lines.part_name",
    term: str = "blue",
    docs: DataFrame | None = None,
) -> DataFrame:
    """The orders that match one term on one declared field, decoded from their stored bodies."""
    docs = order_documents(spark, base_dir, DEFAULT_LOAD_MS) if docs is None else docs
    found = matching(docs, *term_on(spark, base_dir, ORDER_PATHS, field, term)).select("_id", "_source")
    record = T.StructType.fromDDL(ORDER_RECORD)
    return decode(found, "_source", record, ORDERS).select("_id", *record.fieldNames())


def reindex_customers(
    spark: SparkSession, base_dir: str, live: DataFrame, asked: DataFrame, run_ms: int, suffix: str | None = None
) -> DataFrame:
    """The live order documents with all orders of the asked customers (`cust_key`) read again.

    One asked customer may have many orders: each is replaced whole or added,
    at version `run_ms`. The result is published as the next generation;
    asked customers without any order are written beside it, in `<generation>__misses`.
    """
    orders = read_table(spark, base_dir, "orders")
    asked = asked.filter("cust_key is not null").select(F.col("cust_key").alias("o_custkey")).distinct()
    again = order_documents(spark, base_dir, run_ms, orders.join(asked, "o_custkey", "left_semi"))
    kept = live.join(again.select("_id"), "_id", "left_anti")
    generation = f"{ORDER_COLLECTION}{suffix or new_suffix(run_ms)}"
    n = write_generation(kept.unionByName(again), generation, ORDER_COLLECTION)
    misses = asked.join(orders.select("o_custkey"), "o_custkey", "left_anti").withColumnRenamed("o_custkey", "cust_key")
    misses.write.mode("errorifexists").format("parquet").saveAsTable(f"{generation}__misses")
    return publish(spark, ORDER_COLLECTION, generation, n)
