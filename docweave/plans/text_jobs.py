"""Full-text jobs: phrases, snippets, misspelt words and result pages of the whole collection."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.catalogue import CATALOGUE, COLLECTION
from docweave.functions.analysis import tokens
from docweave.functions.passages import best_passage
from docweave.operators.phrases import corrections, phrase_matches, token_runs, vocabulary
from docweave.operators.search import analyze_terms, ranked_top_per_group, search_paths
from docweave.plans.common import collection, readings
from docweave.plans.search_jobs import DEFAULT_K, batch_term_search
from docweave.sinks.browsing import write_pages
from docweave.sinks.generations import write_generation
from docweave.sources.tables import read_table

def token_fields() -> dict[str, Column]:
    """The fields searched by token, with their token runs."""
    return token_runs(CATALOGUE)


def phrase_search(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Every logged query of several words with all documents that hold these words side by side in order."""
    docs = collection(spark, base_dir) if docs is None else docs
    queries = read_table(spark, base_dir, "search_queries").select("query_id", "field", "term")
    analyzed = analyze_terms(queries, readings(spark, base_dir), search_paths(CATALOGUE))
    return phrase_matches(docs, analyzed, token_fields())


def result_snippets(spark: SparkSession, base_dir: str, n: int = 20, docs: DataFrame | None = None) -> DataFrame:
    """Each result of a query on the body or all text with the `n` tokens of the body that hold most searched words."""
    docs = collection(spark, base_dir) if docs is None else docs
    queries = read_table(spark, base_dir, "search_queries").filter(F.col("field").isin("body", "all_text"))
    top = batch_term_search(spark, base_dir, docs).select("query_id", "rank", "_id")
    asked = top.join(queries.select("query_id", tokens(F.col("term")).alias("terms")), "query_id")
    shown = asked.join(docs.select("_id", F.col("body.raw").alias("raw")), "_id")
    return shown.select("query_id", "rank", "_id", F.inline(F.array(best_passage(F.col("raw"), F.col("terms"), n))))


def suggest_words(spark: SparkSession, base_dir: str, typed: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    """field, typed, suggestion and n_docs: for words (field, typed) that no document has, all known ones one edit away."""
    docs = collection(spark, base_dir) if docs is None else docs
    found = corrections(vocabulary(docs, token_fields()), typed.select(F.col("field").alias("_path"), "typed"))
    return found.withColumnRenamed("_path", "field")


def browse_pages(
    spark: SparkSession, base_dir: str, page_size: int = DEFAULT_K, docs: DataFrame | None = None, table: str | None = None
) -> DataFrame:
    """The whole collection in result pages by the default sort, kept as a table that is read page by page."""
    docs = collection(spark, base_dir) if docs is None else docs
    order = [F.col("listed_at").desc_nulls_last(), F.col("_id").asc()]
    name = table or f"{COLLECTION}_pages_{uuid.uuid4().hex[:8]}"
    return write_pages(docs.select("_id", "listed_at"), order, page_size, name)


def build_completions(
    spark: SparkSession, base_dir: str, longest: int = 10, k: int = 10, docs: DataFrame | None = None, table: str | None = None
) -> DataFrame:
    """For every beginning of a title, typed in its own script or in pinyin, the `k` titles shown most often; written as a table.

    Case, blanks and punctuation are not typed. A title counts as shown once per search hit on one of its documents.
    """
    docs = collection(spark, base_dir) if docs is None else docs
    titles = docs.filter("size(title.tokens) > 0").select("_id", "title")
    hits = read_table(spark, base_dir, "search_hits").dropDuplicates(["query_id", "hit_rank"])
    shown = hits.groupBy(F.col("hit_id").alias("_id")).agg(F.count(F.lit(1)).alias("n"))
    forms = F.array(F.array_join("title.tokens", ""), F.col("title.pinyin_raw"))
    counted = titles.join(shown, "_id", "left").groupBy(F.col("title.raw").alias("title")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_shown"), F.first(forms).alias("forms")
    )
    lengths = lambda form: F.sequence(F.lit(1), F.least(F.char_length(form), F.lit(longest)))
    begun = F.flatten(F.transform("forms", lambda f: F.transform(lengths(f), lambda n: F.substring(f, F.lit(1), n))))
    prefixes = counted.select(F.explode(F.array_distinct(begun)).alias("prefix"), "title", "n_shown")
    # The bound on the rank lets Spark cut every prefix before the shuffle.
    best = ranked_top_per_group(prefixes, "prefix", [F.col("n_shown").desc(), F.col("title").asc()], F.lit(k), k)
    name = table or f"{COLLECTION}_completions_{uuid.uuid4().hex[:8]}"
    write_generation(best.select("prefix", "rank", "title", "n_shown"), name)
    return spark.table(name)
