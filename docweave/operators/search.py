"""Term search over a document table: analysis of terms, matching, top-k.

The spec of a collection says which paths can be searched. A term is read the
way its target field was read, then compared with the stored values: token
paths match when a token is shared, other paths when some value equals the
term. Matching is unscored.

One term is a plain filter. Many logged queries are answered in one pass: the
requested paths of every document are exploded into (path, value, _id) rows,
the analyzed query terms into (path, value, query_id) rows, and the two meet
in one equi-join on (path, value). Adaptive execution splits a skewed value (a
very common token) across tasks; every match is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions import analysis
from docweave.functions.nested import gathered
from docweave.functions.scalars import COERCIONS
from docweave.operators.pinyin import Readings
from docweave.spec import Analyzer, DocSpec, FieldSpec, FieldType

# Most asked terms, in rows of about 100 bytes, that are sent to all documents.
ASKED_MAX_ROWS = 1_000_000

TOKENS, PINYIN, PINYIN_RAW, LOWER, EXACT = "tokens", "pinyin", "pinyin_raw", "lower", "exact"

# Per text analysis: the searchable sub-fields, how a term on each is read, and the stored part it is compared with.
_TEXT_PATHS = {
    Analyzer.DEFAULT: {"": (TOKENS, "tokens"), ".raw": (EXACT, "raw")},
    Analyzer.STANDARD: {"": (TOKENS, "tokens"), ".text": (TOKENS, "tokens"), ".raw": (EXACT, "raw")},
    Analyzer.RAW_LOWER: {"": (TOKENS, "tokens"), ".text": (LOWER, "text"), ".raw": (EXACT, "raw")},
    Analyzer.PINYIN: {
        "": (TOKENS, "tokens"), ".text": (TOKENS, "tokens"), ".pinyin": (PINYIN, "pinyin"), ".raw": (EXACT, "raw"),
        ".raw_lower": (LOWER, "raw_lower"), ".pinyin_raw": (PINYIN_RAW, "pinyin_raw"),
    },
    Analyzer.PINYIN_RAW: {"": (TOKENS, "tokens"), ".text": (PINYIN_RAW, "text"), ".raw": (EXACT, "raw")},
}


@dataclass(frozen=True)
class SearchPath:
    """Where the values of a searchable path lie in a document, and how a term on it is read.

    `kind` is an analysis or the name of a scalar type; `depth` counts the
    lists around one value.
    """

    kind: str
    column: str
    depth: int

    @property
    def mode(self) -> str:
        return "any" if self.kind in (TOKENS, PINYIN) else "whole"

    def values(self) -> Column:
        """The values of a document as an array of texts."""
        return F.transform(gathered(self.column, self.depth), lambda v: _comparable(self.kind, v))


def _comparable(kind: str, value: Column) -> Column:
    """A typed value as text that is equal for equal values (0.0 and -0.0 are)."""
    if kind == FieldType.DATE.value:
        return F.unix_micros(value).cast("string")
    if kind in (FieldType.DOUBLE.value, FieldType.FLOAT.value):
        return (value.cast("double") + F.lit(0.0)).cast("string")
    return value.cast("string")


def search_paths(spec: DocSpec) -> dict[str, SearchPath]:
    """Every path of a collection that a term can be searched on."""
    out: dict[str, SearchPath] = {}

    def kind(t: FieldType) -> str:
        return EXACT if t == FieldType.KEYWORD else t.value

    def walk(fields: tuple[FieldSpec, ...], prefix: str, depth: int) -> None:
        for f in fields:
            p = prefix + f.name
            if f.type == FieldType.TEXT:
                for sub, (read, part) in _TEXT_PATHS[f.text_analyzer].items():
                    out[p + sub] = SearchPath(read, f"{p}.{part}", depth + (read in (TOKENS, PINYIN)))
                if f.copy_to:
                    out[f.copy_to] = SearchPath(TOKENS, f.copy_to, 1)
            elif f.fields:
                walk(f.fields, p + ".", depth + (f.type == FieldType.LIST))
            elif f.type == FieldType.LIST:
                out[p] = SearchPath(kind(f.element), p, depth + 1)
            else:
                out[p] = SearchPath(kind(f.type), p, depth)

    walk(spec.fields, "", 0)
    return out


def analyze_terms(
    queries: DataFrame,
    readings: Readings,
    paths: dict[str, SearchPath],
    key: str = "query_id",
    field: str = "field",
    term: str = "term",
) -> DataFrame:
    """`queries` plus `terms` (the analyzed term) and `mode` (any or whole).

    `mode` follows the field: `any` for token paths, `whole` for the others.
    A null term gives null terms, a term that its type cannot read gives none;
    a path that is not searchable gives null terms and mode.
    """

    def of_path(value) -> Column:
        entries = [F.lit(x) for p, s in paths.items() for x in (p, value(s))]
        return F.try_element_at(F.create_map(*entries), F.col(field))

    staged = queries.withColumn("_kind", of_path(lambda s: s.kind)).withColumn("mode", of_path(lambda s: s.mode))
    staged = staged.withColumn("_tok", F.when(F.col("_kind").isin(PINYIN, PINYIN_RAW), analysis.tokens(F.col(term))))
    staged = staged.withColumn("_py", readings.romanized(F.col("_tok")))
    t = F.col(term)
    terms = (
        F.when(F.col("_kind") == TOKENS, analysis.tokens(t))
        .when(F.col("_kind") == PINYIN, F.col("_py"))
        .when(F.col("_kind") == PINYIN_RAW, F.array(F.array_join(F.col("_py"), "")))
        .when(F.col("_kind") == LOWER, F.array(analysis.lower_text(t)))
        .when(F.col("_kind") == EXACT, F.array(t))
    )
    for scalar in {s.kind for s in paths.values()} & {t.value for t in COERCIONS}:
        read = _comparable(scalar, COERCIONS[FieldType(scalar)](t))
        terms = terms.when(F.col("_kind") == scalar, F.array_compact(F.array(read)))
    usable = t.isNotNull() & F.col("_kind").isNotNull()
    return staged.withColumn("terms", F.when(usable, terms)).drop("_kind", "_tok", "_py")


def matching(docs: DataFrame, path: SearchPath, terms: list[str]) -> DataFrame:
    """The documents with one of the analyzed `terms` on `path`."""
    if not terms:
        return docs.limit(0)
    wanted = F.array(*[F.lit(t) for t in terms])
    return docs.filter(F.coalesce(F.arrays_overlap(path.values(), wanted), F.lit(False)))


def value_index(docs: DataFrame, paths: dict[str, SearchPath], carry: tuple[str, ...] = (), whole: bool = False) -> DataFrame:
    """One row per document and distinct value of each path: `_path`, `_v`, `_id` and `carry`.

    With `whole` each row also has all values of the path, `_vals`.
    """
    entries = F.array(*[F.struct(F.lit(p).alias("_path"), s.values().alias("_vals")) for p, s in paths.items()])
    names = ["_id", *carry, F.col("_e._path").alias("_path"), *([F.col("_e._vals").alias("_vals")] if whole else [])]
    return docs.select("_id", *carry, F.explode(entries).alias("_e")).select(
        *names, F.explode(F.array_distinct("_e._vals")).alias("_v")
    )


def _wanted(analyzed: DataFrame, paths: dict[str, SearchPath], *keep: str, field: str = "field") -> DataFrame:
    """One row per query and distinct analyzed term: `keep`, `_path` and `_v`."""
    return analyzed.filter(F.col(field).isin(list(paths))).select(
        *keep, F.col(field).alias("_path"), F.explode(F.array_distinct("terms")).alias("_v")
    )


def _asked_only(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of a value index that some query asks for, unless too many values are asked for to send them around."""
    values = wanted.select("_path", "_v").distinct()
    return index.join(F.broadcast(values), ["_path", "_v"], "left_semi") if values.count() <= ASKED_MAX_ROWS else index


def match_pairs(
    docs: DataFrame,
    analyzed: DataFrame,
    paths: dict[str, SearchPath],
    key: str = "query_id",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row (`key`, `_id`, `carry`...) for every query and document that match.

    Queries on paths other than `paths` match nothing. `carry` names document
    columns to bring along, so the documents are read once. `_id` and `key`
    name one document and one query.

    There may be far more pairs than documents and queries, so pairs are never
    gathered: the asked terms go to the documents, and a document that holds
    several terms of a query counts at the first of them.
    """
    if not paths:
        return docs.select(F.lit(None).cast("long").alias(key), "_id", *carry).limit(0)
    terms = F.array_distinct(F.flatten(F.collect_list("terms")))
    asked = analyzed.filter(F.col("field").isin(list(paths))).groupBy(key, F.col("field").alias("_path")).agg(terms.alias("_terms"))
    wanted = asked.select(key, "_path", "_terms", F.posexplode("_terms").alias("_n", "_v")).select(
        key, "_path", "_v", F.slice("_terms", F.lit(1), F.col("_n")).alias("_before")
    )
    if wanted.count() > ASKED_MAX_ROWS:
        return wanted.join(value_index(docs, paths, carry), ["_path", "_v"]).select(key, "_id", *carry).distinct()
    index = value_index(docs, paths, carry, whole=True)
    first = (F.size("_before") == 0) | ~F.arrays_overlap("_before", "_vals")
    return index.join(F.broadcast(wanted), ["_path", "_v"]).filter(first).select(key, "_id", *carry)


def match_counts(
    docs: DataFrame,
    analyzed: DataFrame,
    paths: dict[str, SearchPath],
    by: tuple[str, ...] = (),
    key: str = "query_id",
) -> DataFrame:
    """`n_docs` matching documents per `key` and document columns `by`; queries without a match have no row.

    Documents are counted per asked value before they meet the queries. Only a query of
    several tokens, which may all be in one document, needs the documents themselves;
    queries for the same tokens are counted once.
    """
    if not paths:
        return match_pairs(docs, analyzed, paths, key, by).groupBy(key, *by).agg(F.count(F.lit(1)).alias("n_docs"))
    n = F.size(F.array_distinct("terms"))
    wanted = _wanted(analyzed.filter(n == 1), paths, key)
    per_value = _asked_only(value_index(docs, paths, by), wanted).groupBy("_path", "_v", *by).agg(F.count(F.lit(1)).alias("n_docs"))
    single = wanted.join(per_value, ["_path", "_v"]).select(key, *by, "n_docs")
    searches = analyzed.filter(n > 1).select(key, "field", F.array_sort(F.array_distinct("terms")).alias("terms"))
    distinct = searches.groupBy("field", "terms").agg(F.min(key).alias("_first"))
    pairs = match_pairs(docs, distinct, paths, "_first", by)
    counts = pairs.groupBy("_first", *by).agg(F.count(F.lit(1)).alias("n_docs"))
    several = searches.join(distinct, ["field", "terms"]).join(counts, "_first").select(key, *by, "n_docs")
    return single.unionByName(several)


def confirmed_hits(
    hits: DataFrame, docs: DataFrame, analyzed: DataFrame, paths: dict[str, SearchPath], key: str = "query_id"
) -> DataFrame:
    """The distinct (`key`, `_id`) of `hits` whose document matches the query."""
    asked = hits.select(key, "_id").join(_wanted(analyzed, paths, key), key)
    return asked.join(value_index(docs, paths), ["_id", "_path", "_v"], "left_semi").select(key, "_id").distinct()


def best_matches(
    docs: DataFrame,
    analyzed: DataFrame,
    paths: dict[str, SearchPath],
    order: list[Column],
    carry: tuple[str, ...],
    k_max: int,
    key: str = "query_id",
    k: str = "k",
) -> DataFrame:
    """Per query its first `k` matching documents in `order`, numbered in `rank`.

    A query's best documents are among the best of each of its terms, so every
    (path, value) is cut to `k_max` documents, on each task and then in all,
    before it meets the queries. `order` reads only `_id` and `carry`.
    """
    if not paths:
        return docs.select(F.lit(None).cast("long").alias(key), "_id", *carry, F.lit(1).alias("rank")).limit(0)
    wanted = _wanted(analyzed, paths, key, k)
    index = _asked_only(value_index(docs, paths, carry), wanted)
    per_value = Window.partitionBy("_path", "_v").orderBy(*order)
    best = index.withColumn("_n", F.row_number().over(per_value)).filter(F.col("_n") <= F.lit(k_max)).drop("_n")
    hits = best.join(wanted, ["_path", "_v"]).select(key, k, "_id", *carry).distinct()
    return ranked_top_per_group(hits, key, order, F.col(k), k_max)


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of `df` in `order`, numbered from 1.

    Planned as a per-partition top-k followed by a merge of k rows per
    partition; the numbering window then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def ranked_top_per_group(
    df: DataFrame, group: str, order: list[Column], k_col: Column, k_max: int, rank_col: str = "rank"
) -> DataFrame:
    """Per group, the first k rows in `order` (k per row from `k_col`), numbered from 1.

    The constant bound `k_max` lets Spark cut each group to k_max rows before
    the shuffle, so a group with very many rows does not travel whole.
    """
    w = Window.partitionBy(group).orderBy(*order)
    numbered = df.withColumn(rank_col, F.row_number().over(w))
    return numbered.filter(F.col(rank_col) <= F.lit(k_max)).filter(F.col(rank_col) <= k_col)
