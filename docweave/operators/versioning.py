"""Change feeds under external versioning.

A change names a key, an operation (upsert or delete), an external version
and, for upserts, the whole record as JSON. Of all writes to one document
the highest version wins; on equal versions a delete beats an upsert, and
otherwise the earlier arrival wins. A delete removes the document but its
version still refuses older writes, so deleted keys are kept as tombstones.

Resolution is an aggregation: `min_by` over a single ordering struct. The
order does not depend on the sequence in which changes are processed, so
any split into batches, replays and redeliveries give the same result, and
Spark's partial aggregation keeps a hot key from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.keys import doc_key
from docweave.functions.scalars import trim_blanks

UPSERT = "upsert"
DELETE = "delete"

# Reasons a change row is invalid, in reporting order.
NULL_VERSION = "null_version"
BAD_OP = "bad_op"
BAD_KEY = "bad_key"
BAD_PAYLOAD = "bad_payload"

# Origin of a write: documents already live (or rebuilt) arrive before any change.
ORIGIN_LIVE = 0
ORIGIN_CHANGE = 1


def normalized_op(op: Column) -> Column:
    return F.lower(trim_blanks(op))


def is_json_object(text: Column) -> Column:
    """True when the text is one whole JSON object.

    Read as the only element of an array, so that anything after the object is an error.
    """
    whole = text.rlike(r"(?s)^\s*\{.*\}\s*\z")
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    second = F.try_variant_get(alone, "$[1]", "variant")
    return F.coalesce(whole & alone.isNotNull() & second.isNull(), F.lit(False))


def change_reasons(df: DataFrame, key: str = "rec_id", payload_ok: Column | None = None) -> Column:
    """Why a change row is invalid (empty when valid)."""
    op = normalized_op(F.col("op"))
    payload_ok = is_json_object(F.col("payload")) if payload_ok is None else payload_ok
    flags = [
        (NULL_VERSION, F.col("version_ms").isNull()),
        (BAD_OP, ~F.coalesce(op.isin(UPSERT, DELETE), F.lit(False))),
        (BAD_KEY, doc_key(F.col(key)).isNull()),
        (BAD_PAYLOAD, F.coalesce(op == UPSERT, F.lit(False)) & ~payload_ok),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in flags]))


def valid_changes(changes: DataFrame, payload_ok: Column | None = None, dedupe: bool = True) -> DataFrame:
    """Valid changes: change_id, _id, op, version_ms, arrived_at, payload.

    With `dedupe` each change id appears once, which counts need. Resolution
    does not: an exact copy of a change never changes the winner, so
    `resolve` can take the rows as delivered and skip that shuffle. Repeats
    go after the check, so a caller that needs no payload shuffles none.
    """
    checked = changes.withColumn("_reasons", change_reasons(changes, payload_ok=payload_ok))
    valid = checked.filter(F.size("_reasons") == 0).select(
        "change_id",
        doc_key(F.col("rec_id")).alias("_id"),
        normalized_op(F.col("op")).alias("op"),
        "version_ms",
        "arrived_at",
        "payload",
    )
    return valid.dropDuplicates(["change_id"]) if dedupe else valid


def as_writes(changes: DataFrame) -> DataFrame:
    """Valid changes as writes: _id, _version, _deleted, _origin, arrival and body."""
    return changes.select(
        "_id",
        F.col("version_ms").alias("_version"),
        (F.col("op") == DELETE).alias("_deleted"),
        F.lit(ORIGIN_CHANGE).alias("_origin"),
        F.col("arrived_at").alias("_arrived_at"),
        F.col("change_id").alias("_change_id"),
        F.when(F.col("op") == UPSERT, F.col("payload")).alias("_source"),
    )


def live_as_writes(docs: DataFrame) -> DataFrame:
    """Live documents (_id, _version, _source) as upserts that arrived first."""
    return docs.select(
        "_id",
        F.col("_version").cast("long").alias("_version"),
        F.lit(False).alias("_deleted"),
        F.lit(ORIGIN_LIVE).alias("_origin"),
        F.lit(None).cast("timestamp").alias("_arrived_at"),
        F.lit(None).cast("long").alias("_change_id"),
        F.col("_source"),
    )


def version_order(version: Column, deleted: Column, origin: Column, arrived: Column, change_id: Column) -> Column:
    """Ascending order whose minimum is the winning write of a key."""
    return F.struct(
        F.negative(version),
        F.when(deleted, F.lit(0)).otherwise(F.lit(1)),
        origin,
        arrived,
        change_id,
    )


# `version_order` over the columns of a table of writes, in SQL.
OWN_ORDER = "struct(-_version, if(_deleted, 0, 1), _origin, _arrived_at, _change_id)"


def own_order() -> Column:
    """`version_order` over the columns of a table of writes."""
    return F.expr(OWN_ORDER)


def resolve(writes: DataFrame) -> DataFrame:
    """The winning write of every key, tombstones included (same columns)."""
    order = own_order()
    cols = [c for c in writes.columns if c != "_id"]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), order)
    return writes.groupBy("_id").agg(best.alias("_w")).select("_id", *[F.col(f"_w.{c}").alias(c) for c in cols])


def live(state: DataFrame) -> DataFrame:
    """Documents of a resolved state: winners that are not deletes."""
    return state.filter(~F.col("_deleted")).select("_id", "_version", "_source")


def call_order_resolve(writes: DataFrame, order: Column) -> DataFrame:
    """Latest write per key by a call order (no version comparison)."""
    cols = [c for c in writes.columns if c != "_id"]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order)
    return writes.groupBy("_id").agg(best.alias("_w")).select("_id", *[F.col(f"_w.{c}").alias(c) for c in cols])


def merge_into_state(state: DataFrame, writes: DataFrame) -> DataFrame:
    """A resolved state with new writes applied (same columns as `state`).

    The new writes are resolved among themselves first (a shuffle of the
    writes only), then joined to the state on `_id`. When the state is a
    table bucketed by `_id`, the join reads it in place: only the writes
    move. Per key the write that wins by external versioning is kept.
    """
    cols = [c for c in state.columns if c != "_id"]
    fresh = resolve(writes.select("_id", *cols))
    s = state.select("_id", F.struct(*[F.col(c) for c in cols]).alias("_s"))
    n = fresh.select("_id", F.struct(*[F.col(c) for c in cols]).alias("_n"))

    def order(x: str) -> Column:
        return version_order(
            F.col(f"{x}._version"), F.col(f"{x}._deleted"), F.col(f"{x}._origin"),
            F.col(f"{x}._arrived_at"), F.col(f"{x}._change_id"),
        )

    joined = s.join(n, "_id", "full_outer")
    pick = F.when(F.col("_n").isNull(), F.col("_s")).when(F.col("_s").isNull(), F.col("_n")).when(
        order("_n") < order("_s"), F.col("_n")
    ).otherwise(F.col("_s"))
    return joined.select("_id", pick.alias("_w")).select("_id", *[F.col(f"_w.{c}").alias(c) for c in cols])
