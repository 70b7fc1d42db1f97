"""Jobs over fields that the catalogue spec doesn't declare, or declares anew."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.catalogue import CATALOGUE, COLLECTION
from docweave.operators.conform import conform, failures_column
from docweave.operators.inference import inferred_fields, with_value
from docweave.operators.ordering import written_once
from docweave.operators.versioning import is_json_object, live
from docweave.plans.change_jobs import parsed_body, resolved_state
from docweave.plans.common import DEFAULT_LOAD_MS, new_suffix, readings
from docweave.plans.restore_jobs import BAD_BODY
from docweave.sinks.generations import publish, write_generation
from docweave.spec import DocSpec, FieldSpec, FieldType


def changed_spec(spec: DocSpec, *fields: FieldSpec, after: str | None = None) -> DocSpec:
    """`spec` with `fields` in place of those of the same name; new ones follow the field `after`, or the last one."""
    changes = {f.name: f for f in fields}
    names = [f.name for f in spec.fields]
    new = tuple(f for f in fields if f.name not in names)
    place = names.index(after) + 1 if after else len(names)
    kept = tuple(changes.get(f.name, f) for f in spec.fields)
    return replace(spec, fields=kept[:place] + new + kept[place:])


# The catalogue with searchable memos, exact brands and stocks that may be large or fractional.
MEMO_CATALOGUE = changed_spec(
    CATALOGUE,
    FieldSpec("memo", FieldType.TEXT, copy_to="all_text"),
    FieldSpec("brand", FieldType.KEYWORD),
    FieldSpec("stock", FieldType.DOUBLE),
    after="body",
)


def infer_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field the live bodies hold, with its inferred type, how many documents have it and whether it is declared."""
    return inferred_fields(live(resolved_state(spark, base_dir)), CATALOGUE)


def undeclared_field_search(spark: SparkSession, base_dir: str, path: str = "memo", term: str | None = "the") -> DataFrame:
    """Live documents with `term` in a field that the spec doesn't declare."""
    return with_value(live(resolved_state(spark, base_dir)), path, term)


def migrate_field_spec(
    spark: SparkSession, base_dir: str, spec: DocSpec = MEMO_CATALOGUE, suffix: str | None = None
) -> DataFrame:
    """The live collection typed and analyzed anew from its stored bodies under `spec`, then published.

    Keys, versions and bodies stay. Documents whose body is no JSON object or has
    values that the spec can't read are written with their reasons to
    `<generation>__rejects`. The collection's name changes only once both are written.
    """
    bodies = parsed_body(written_once(live(resolved_state(spark, base_dir))).withColumnRenamed("_id", "_key"), "_source")
    reasons = F.when(is_json_object(F.col("_source")), failures_column(bodies, spec)).otherwise(F.array(F.lit(BAD_BODY)))
    checked = bodies.withColumn("reasons", reasons)
    docs = conform(
        checked.filter("size(reasons) = 0"), spec, readings(spark, base_dir),
        extra=(F.col("_version"), F.col("_source")), id_col=F.col("_key"),
    )
    generation = f"{COLLECTION}{suffix or new_suffix(DEFAULT_LOAD_MS)}"
    n = write_generation(docs, generation, COLLECTION)
    rejected = checked.filter("size(reasons) > 0").select(F.col("_key").alias("_id"), "_version", "reasons")
    rejected.write.mode("errorifexists").format("parquet").saveAsTable(f"{generation}__rejects")
    return publish(spark, COLLECTION, generation, n)
