"""Ready-made corpus jobs over a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import backoff, exact_dedup, mixing, packing, ranking, secret_scan, simhash, site_style, suffix_dedup, surrogates, target_ratio
from docweave.sources.tables import read_table

# Documents whose id falls in this remainder are held out of training.
FOLDS = 5


def training_marks(spark: SparkSession, folder: str) -> DataFrame:
    """id and good of the labelled documents that models may learn from."""
    labels = read_table(spark, folder, "labels")
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % FOLDS != 0).select(
        F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good")
    )


def surrogate_documents(spark: SparkSession, folder: str, key: str = "docweave") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), key)


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likeness to the documents labelled good, and verdict of every document."""
    trusted = read_table(spark, folder, "labels").where("quality = 1").select(F.col("doc_id").alias("id"))
    return target_ratio.judge(read_table(spark, folder, "documents"), trusted)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix(read_table(spark, folder, "documents"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in windows of 2048 tokens, sources in proportion."""
    return packing.pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document by n-gram counts of all others."""
    return backoff.backoff_scores(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copies of every document's text and the one that stays."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def quality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from pairs of labelled ones."""
    ranked = ranking.rank(read_table(spark, folder, "documents"), training_marks(spark, folder))
    return ranked.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0).alias("held_out"), "score",
        (F.col("score") >= ranking.CUT).cast("int").alias("predicted"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    n = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", n(0).alias("n_assign"), n(1).alias("n_access"), n(2).alias("n_hex"),
        F.sha2(secret_scan.listed(F.col("known")), 256).alias("base_sha256"),
        secret_scan.listed(F.array_sort(F.concat("known", "added"))).alias("spans"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the component of near copies it belongs to."""
    return simhash.near_copies(read_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return site_style.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to 400-byte strings that also start elsewhere, and a digest of the rest."""
    left = suffix_dedup.drop_repeats(read_table(spark, folder, "documents"))
    return left.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")
