"""Fields and types read from stored JSON bodies, declared or not.

Bodies are parsed into VARIANT values and taken apart level by level: members of objects
add a name to the path, elements of lists don't. Every level is a projection, so
a body of any shape needs no schema. What is left are the scalar values with their
paths; the type of a path is the narrowest that holds all its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions import analysis, scalars
from docweave.operators.versioning import is_json_object
from docweave.spec import DocSpec, FieldSpec

BOOLEAN, LONG, DOUBLE, TEXT = "boolean", "long", "double", "text"


def declared_paths(spec: DocSpec) -> set[str]:
    """The key and every declared field, those inside objects and lists by dotted path."""

    def walk(fields: tuple[FieldSpec, ...], prefix: str) -> set[str]:
        return {p for f in fields for p in (walk(f.fields, f"{prefix}{f.name}.") if f.fields else {prefix + f.name})}

    return {spec.key} | walk(spec.fields, "")


def leaf_values(docs: DataFrame, body: str = "_source") -> DataFrame:
    """`_id`, path, in_list, kind and value of every boolean, number and string in the bodies.

    A body that is no JSON object gives none.
    """
    spark = docs.sparkSession
    whole = docs.filter(is_json_object(F.col(body)))
    level = whole.select("_id", F.lit(None).cast("string").alias("path"), F.lit(False).alias("in_list"), F.try_parse_json(body).alias("value"))
    found = None
    while True:
        parts = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).alias("part"))
        shape = F.split(F.schema_of_variant(F.col("part.value")), "[<(]")[0]
        level = parts.select(
            "_id", F.concat_ws(".", "path", "part.key").alias("path"),
            (F.col("in_list") | F.col("part.key").isNull()).alias("in_list"), shape.alias("kind"), F.col("part.value").alias("value"),
        )
        scalar = level.filter(~F.col("kind").isin("OBJECT", "ARRAY", "VOID"))
        found = scalar if found is None else found.unionByName(scalar)
        level = level.filter(F.col("kind").isin("OBJECT", "ARRAY"))
        if level.isEmpty():
            return found


def _narrowest(kind: Column) -> Column:
    """The type of all values of a group; integers beyond 64 bits count as double."""
    is_long, is_boolean = kind == "BIGINT", kind == "BOOLEAN"
    is_number = is_long | kind.isin("DECIMAL", "DOUBLE", "FLOAT")
    return F.when(F.min(is_boolean), BOOLEAN).when(F.min(is_long), LONG).when(F.min(is_number), DOUBLE).otherwise(TEXT)


def inferred_fields(docs: DataFrame, spec: DocSpec) -> DataFrame:
    """path, type, n_docs, is_list and declared of every path that holds a value in some body."""
    # Values of one document first, so that a long list is one row in the counts.
    kind = F.col("kind")
    per_doc = leaf_values(docs).groupBy("path", "_id").agg(
        F.max("in_list").alias("in_list"),
        F.when(F.count_distinct(kind) == 1, F.min(kind)).otherwise(
            F.when(_narrowest(kind) == DOUBLE, F.lit("DOUBLE")).otherwise(F.lit("STRING"))
        ).alias("kind"),
    )
    return per_doc.groupBy("path").agg(
        _narrowest(kind).alias("type"), F.count(F.lit(1)).alias("n_docs"), F.max("in_list").alias("is_list")
    ).select("path", "type", "n_docs", "is_list", F.col("path").isin(sorted(declared_paths(spec))).alias("declared"))


def with_value(docs: DataFrame, path: str, term: str | None) -> DataFrame:
    """`_id` of the documents with a value at `path` that matches `term`, read by the inferred type of the path.

    Text matches by a shared token, a boolean by its name, and a number by its value (`5.0` finds 5).
    """
    values = leaf_values(docs).filter(F.col("path") == path)
    kind = values.agg(_narrowest(F.col("kind")).alias("type"), F.count(F.lit(1)).alias("n")).first()
    text = F.lit(term).cast("string")
    value = F.col("value")
    if kind["n"] == 0 or term is None:
        same = F.lit(False)
    elif kind["type"] == TEXT:
        same = analysis.shares_token(analysis.tokens(value.cast("string")), analysis.tokens(text))
    elif kind["type"] == BOOLEAN:
        same = value.cast("string") == text
    else:
        number = scalars.double_or_null(text)
        exact = scalars.trim_blanks(text).try_cast("decimal(38,10)")
        held = F.try_variant_get(value, "$", "decimal(38,10)")
        same = F.when(number.isNotNull(), F.coalesce(held == exact, F.try_variant_get(value, "$", "double") == number))
    return values.filter(same).select("_id").distinct()
