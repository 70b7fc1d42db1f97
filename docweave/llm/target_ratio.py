"""Quality rules: simple counts, and likeness to a trusted part of the corpus.

The words and word pairs of every document fall into hashed buckets. The
trusted documents and the whole corpus each give a multinomial over these
buckets, and a document's score is the mean of log(trusted / corpus) over its
words and pairs: 0 for text as common in one as in the other, below 0 for text
that trusted documents avoid. A document is kept when its counts pass and its
score reaches the threshold, which is the same for all.

Words are separated by white space. A null text has no words; a document of
fewer than `LEAST_WORDS` words, or with too many repeated words, fails on counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import let, words

# A power of two.
BUCKETS = 1 << 14
THRESHOLD = -0.05
LEAST_WORDS = 10
REPEATED_PERCENT = 20
SPAN = 5


def _places(count: Column) -> Column:
    """0 to count - 1; empty for 0 and below."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a run of `SPAN` words which the text has twice or more, by the words' hashes."""

    def covered(starts: Column) -> Column:
        return F.aggregate(
            _places(F.size(starts)), F.lit(0),
            lambda n, i: n + F.least(F.lit(SPAN), F.coalesce(F.get(starts, i + 1) - F.get(starts, i), F.lit(SPAN))),
        )

    def starts(runs: Column) -> Column:
        """Sorted starts of the runs that are not alone."""
        again = lambda x, i: (F.get(runs, i - 1)["run"] == x["run"]) | (F.get(runs, i + 1)["run"] == x["run"])
        return F.sort_array(F.filter(runs, lambda x, i: F.coalesce(F.when(i > 0, again(x, i)).otherwise(
            F.get(runs, i + 1)["run"] == x["run"]), F.lit(False)))["at"])

    def count(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            let(F.sort_array(placed), lambda s: let(starts(s), covered))
        )

    runs = F.transform(
        _places(F.size(hashes) - (SPAN - 1)), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(SPAN)))
    )
    return let(runs, count)


def _hashes(w: Column) -> Column:
    return F.transform(w, lambda word: F.xxhash64(word))


def buckets(hashes: Column) -> Column:
    """Buckets of all words and of all pairs of neighbours."""
    bucket = lambda hashed: hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    pairs = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.concat(F.transform(hashes, bucket), F.zip_with(
        F.slice(hashes, F.lit(1), pairs), F.slice(hashes, F.lit(2), pairs),
        lambda a, b: bucket(F.shiftright(a, 17).bitwiseXOR(b)),
    ))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """log(trusted share / corpus share) of every bucket, each count raised by one.

    `trusted(id)` names the trusted documents. Every document is counted; the
    result has `BUCKETS` numbers.
    """
    marked = trusted.select(F.col("id").alias("trusted_id")).distinct().hint("shuffle_hash")
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    rows = (
        texts.join(marked, F.col("doc_id") == F.col("trusted_id"), "left")
        .select(F.col("trusted_id").isNotNull().cast("long").alias("is_trusted"), F.explode(let(_hashes(words(F.col("text"))), buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("corpus"), F.sum("is_trusted").alias("trusted")).collect()
    )
    corpus, inside = [1] * BUCKETS, [1] * BUCKETS
    for row in rows:
        corpus[row["bucket"]] += row["corpus"]
        inside[row["bucket"]] += row["trusted"]
    shift = math.log(sum(corpus) / sum(inside))
    return [math.log(a / b) + shift for a, b in zip(inside, corpus)]


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, the counts, base_failed, score and kept."""
    numbers = log_ratios(docs, trusted, id_col, text_col)
    ratios = F.split(F.lit(",".join(f"{x:.6f}" for x in numbers)), ",").cast("array<double>")
    text = F.coalesce(docs[text_col], F.lit(""))

    def measured(w: Column) -> Column:
        def scored(hashes: Column) -> Column:
            total = F.aggregate(buckets(hashes), F.lit(0.0), lambda total, bucket: total + F.get(ratios, bucket))
            return F.struct(
                repeated_words(hashes).cast("long").alias("n_repeat_words"),
                (total / F.greatest(F.lit(1), 2 * F.size(hashes) - 1)).alias("score"),
            )

        return F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(_hashes(w), scored).alias("by_hash"),
        )

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        docs[id_col].alias("doc_id"), let(words(text), measured).alias("m"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.by_hash.n_repeat_words", "m.by_hash.score")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))
