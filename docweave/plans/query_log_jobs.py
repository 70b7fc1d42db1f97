"""A searchable log of past searches, each with the hits it showed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.conform import conform
from docweave.operators.versioning import is_json_object
from docweave.plans.common import DEFAULT_LOAD_MS, new_suffix, readings
from docweave.sinks.generations import publish, write_generation
from docweave.sources.tables import read_table
from docweave.spec import Analyzer, DocSpec, FieldSpec, FieldType

QUERY_LOG = DocSpec(
    name="query_log",
    key="query_id",
    fields=(
        FieldSpec("field", FieldType.KEYWORD),
        FieldSpec("term", FieldType.TEXT, Analyzer.PINYIN),
        FieldSpec("k", FieldType.INTEGER),
        FieldSpec("issued_at", FieldType.DATE),
        FieldSpec(
            "hits",
            FieldType.LIST,
            fields=(
                FieldSpec("hit_rank", FieldType.INTEGER),
                FieldSpec("hit_id", FieldType.KEYWORD),
                FieldSpec("score", FieldType.DOUBLE),
                FieldSpec("title", FieldType.TEXT, Analyzer.PINYIN),
            ),
        ),
    ),
)


def rebuild_query_log(
    spark: SparkSession, base_dir: str, load_ms: int = DEFAULT_LOAD_MS, suffix: str | None = None
) -> DataFrame:
    """Every logged query with its hits in rank order, written as a new generation and published.

    Of a hit's body only the title is read, so a body with other bad values
    keeps its title; one that is not a JSON object has none.
    """
    title = F.when(is_json_object(F.col("source_json")), F.get_json_object("source_json", "$.title"))
    hits = read_table(spark, base_dir, "search_hits").select("query_id", "hit_rank", "hit_id", "score", title.alias("title"))
    shown = hits.dropDuplicates(["query_id", "hit_rank"]).groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("hit_rank", "hit_id", "score", "title"))).alias("hits")
    )
    queries = read_table(spark, base_dir, "search_queries").join(shown, "query_id", "left")
    docs = conform(
        queries.withColumn("hits", F.coalesce("hits", F.array())),
        QUERY_LOG,
        readings(spark, base_dir),
        extra=(F.lit(load_ms).cast("long").alias("_version"),),
        id_col=F.col("query_id").cast("string"),
    )
    generation = f"{QUERY_LOG.name}{suffix or new_suffix(load_ms)}"
    n = write_generation(docs, generation, QUERY_LOG.name)
    return publish(spark, QUERY_LOG.name, generation, n)
