"""Phrases and misspelt words over the tokens of a collection.

A phrase matches where its tokens stand side by side in order. Every pair of
neighbouring tokens of the documents meets the pairs of the phrases in one join; a phrase
begins where all its pairs are found at their distances. Each distinct phrase is
looked for once, however many queries ask for it.

A misspelt word is compared with no word of the collection one by one. Two words are one edit
apart exactly if they become equal by leaving out at most one character of each, at
the same place, or the same character at neighbouring places. So both sides are listed
with every such remainder and joined on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.operators.joins import broadcast_if_bounded
from docweave.operators.ordering import written_once
from docweave.operators.search import PINYIN, TOKENS, search_paths
from docweave.spec import DocSpec


def token_runs(spec: DocSpec) -> dict[str, Column]:
    """For every path searched by tokens, the token arrays of a document within which words are neighbours.

    The parts of a copy target are the fields copied into it, those of a list its elements.
    """
    sources: dict[str, list[str]] = {}
    for f in spec.fields:
        if f.copy_to:
            sources.setdefault(f.copy_to, []).append(f"{f.name}.tokens")
    runs = {}
    for name, path in search_paths(spec).items():
        if path.kind in (TOKENS, PINYIN):
            runs[name] = F.array(*map(F.col, sources.get(name, [path.column]))) if path.depth == 1 else reduce(
                lambda c, _: F.flatten(F.array_compact(c)), range(path.depth - 2), F.col(path.column)
            )
    return runs


def _by_path(docs: DataFrame, runs: dict[str, Column]) -> DataFrame:
    """`_id`, `_path` and `_runs` of every document and path."""
    entries = F.array(*[F.struct(F.lit(p).alias("_path"), F.array_compact(r).alias("_runs")) for p, r in runs.items()])
    return docs.select("_id", F.inline(entries))


def _pairs(tokens: Column) -> Column:
    """Every token with its place and the token after it."""
    ahead = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens) - 1, F.lit(0)))
    both = F.arrays_zip(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))).alias("a"), ahead.alias("b"))
    return F.transform(both, lambda p, i: F.struct(i.alias("at"), p["a"].alias("a"), p["b"].alias("b")))


def phrase_matches(docs: DataFrame, analyzed: DataFrame, runs: dict[str, Column], key: str = "query_id", field: str = "field") -> DataFrame:
    """`key`, `_id` and `n_times` of every query and document that holds its phrase.

    `analyzed` has the analyzed `terms` of each query; those of fewer than two tokens are no phrase. Of `runs`,
    only the paths that queries name are read.
    """
    asked = analyzed.filter(F.col(field).isin(list(runs)) & (F.size("terms") > 1))
    asked = written_once(asked.select(key, F.col(field).alias("_path"), F.col("terms").alias("_phrase")))
    used = {r["_path"] for r in asked.select("_path").distinct().collect()}
    if not used:
        return docs.select(F.lit(None).cast(dict(analyzed.dtypes)[key]).alias(key), "_id", F.lit(0).alias("n_times")).limit(0)
    phrases = written_once(
        asked.select("_path", "_phrase").distinct().select("_path", "_phrase", F.inline(_pairs(F.col("_phrase"))))
        .withColumnRenamed("at", "_step")
    )
    texts = _by_path(docs, {p: r for p, r in runs.items() if p in used})
    places = texts.select("_id", "_path", F.posexplode("_runs").alias("_run", "_tokens")).select(
        "_id", "_path", "_run", F.inline(_pairs(F.col("_tokens")))
    )
    met = places.join(broadcast_if_bounded(phrases, phrases.count()), ["_path", "a", "b"])
    starts = met.groupBy("_path", "_phrase", "_id", "_run", (F.col("at") - F.col("_step")).alias("_start")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    found = starts.filter(F.col("_n") == F.size("_phrase") - 1).groupBy("_path", "_phrase", "_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_times")
    )
    return found.join(asked, ["_path", "_phrase"]).select(key, "_id", "n_times")


def vocabulary(docs: DataFrame, runs: dict[str, Column]) -> DataFrame:
    """`_path`, `token` and `n_docs` of every distinct token."""
    words = _by_path(docs, runs).select("_path", F.explode(F.array_distinct(F.flatten("_runs"))).alias("token"))
    return words.groupBy("_path", "token").agg(F.count(F.lit(1)).alias("n_docs"))


def _remainders(word: Column) -> Column:
    """The word itself and all it becomes by leaving out one character, with the place and the character."""
    without = F.transform(F.sequence(F.lit(1), F.char_length(word)), lambda i: F.struct(
        F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))).alias("rest"),
        i.alias("at"), F.substring(word, i, F.lit(1)).alias("out"),
    ))
    return F.concat(F.array(F.struct(word.alias("rest"), F.lit(0).alias("at"), F.lit("").alias("out"))), without)


def corrections(words: DataFrame, typed: DataFrame) -> DataFrame:
    """`_path`, `typed`, `suggestion` and `n_docs`: the known words one edit away from unknown ones.

    `words` is a vocabulary, `typed` has `_path` and `typed`. An edit adds, leaves out or replaces a character,
    or swaps two neighbours. Known and null words get no rows.
    """
    known = words.select("_path", F.col("token").alias("typed"))
    unknown = typed.filter(F.char_length("typed") > 0).distinct().join(known, ["_path", "typed"], "left_anti")
    unknown = written_once(unknown.select("_path", "typed", F.inline(_remainders(F.col("typed")))))
    other = words.select("_path", "token", "n_docs", F.inline(_remainders(F.col("token")))).withColumnsRenamed({"at": "at2", "out": "out2"})
    met = other.join(broadcast_if_bounded(unknown, unknown.count()), ["_path", "rest"])
    whole, whole2 = F.col("at") == 0, F.col("at2") == 0
    swapped = ~whole & ~whole2 & (F.abs(F.col("at") - F.col("at2")) == 1) & (F.col("out") == F.col("out2"))
    near = (whole != whole2) | (F.col("at") == F.col("at2")) | swapped
    return met.filter(near).select("_path", "typed", F.col("token").alias("suggestion"), "n_docs").distinct()
