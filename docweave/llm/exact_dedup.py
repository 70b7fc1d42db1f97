"""Exact duplicates by two-pass Bloom filtering.

The first pass marks, in a filter of fixed size, every slot that the hashes of
two or more rows fall into. The second pass looks each row up: a row alone in
its slot has no copy and passes straight through; only the others are grouped
by their full hash. A full filter lets more rows into the grouping and never
changes the result.

Texts are equal when they agree after every run of white space (0x20, 0x09 to
0x0D) is replaced by one space. A null text counts as empty. Of equal texts the
row with the smallest id stays; rows that agree in id and text count as
copies of each other, and a null id comes after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import SPACE_RUN, materialized

# Slots per row, and the most slots: 2^30 bits are 128 MB on every executor.
SLOTS_PER_ROW = 16
MAX_SLOTS = 1 << 30
_CHUNK = 1 << 16


def text_hash(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, runs of white space made one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " "), 256)


def _slot(digest: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(slots))


def shared_slots(digests: DataFrame, slots: int) -> np.ndarray:
    """Bitmap of the slots that more than one row of `digests(digest)` falls into.

    Every task packs its slots into two bytes each, by chunk of the filter; the
    tasks' parts of a chunk then meet and keep what occurs twice. What reaches
    the driver is the filter itself, `slots` / 8 bytes.
    """

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            slot = np.sort(part["slot"].to_numpy(np.int64))
            if not len(slot):
                continue
            # Two entries of a slot say all that more would.
            slot = slot[np.r_[True, True, slot[2:] != slot[:-2]]] if len(slot) > 2 else slot
            chunk = slot // _CHUNK
            starts = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]])
            inside = np.split((slot % _CHUNK).astype(np.uint16), starts[1:])
            yield pd.DataFrame({"chunk": chunk[starts], "inside": [x.tobytes() for x in inside]})

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        inside = np.frombuffer(b"".join(part["inside"]), np.uint16)
        bits = np.bincount(inside, minlength=_CHUNK) > 1
        return pd.DataFrame({"chunk": part["chunk"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    merged = (
        digests.select(_slot(F.col("digest"), slots).alias("slot"))
        .mapInPandas(pack, "chunk long, inside binary")
        .groupBy("chunk")
        .applyInPandas(merge, "chunk long, bits binary")
    )
    found = np.zeros((-(-slots // _CHUNK), _CHUNK // 8), np.uint8)
    for row in merged.toLocalIterator():
        found[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def possibly_repeated(digests: DataFrame, rows: int) -> Column:
    """Condition on a column `digest`: false only where no other row has that digest."""
    slots = min(MAX_SLOTS, max(_CHUNK, SLOTS_PER_ROW * rows))
    bits = digests.sparkSession.sparkContext.broadcast(shared_slots(digests, slots))

    @F.pandas_udf("boolean")
    def repeated(slot: pd.Series) -> pd.Series:
        at = slot.to_numpy(np.int64)
        return pd.Series((bits.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0)

    return repeated(_slot(F.col("digest"), slots))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256."""
    hashed = materialized(docs.select(docs[id_col].alias("doc_id"), text_hash(docs[text_col]).alias("digest")))
    flagged = hashed.withColumn("repeated", possibly_repeated(hashed.select("digest"), hashed.count()))
    flagged = materialized(flagged)
    maybe = flagged.where("repeated").select("doc_id", "digest")
    # Written first, so that Spark can split the join below where one text has many copies.
    groups = materialized(maybe.groupBy(F.col("digest").alias("group")).agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ))
    grouped = maybe.join(groups, F.col("digest") == F.col("group")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
    single = flagged.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest",
    )
    return single.unionByName(grouped).withColumnRenamed("digest", "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs`, whole, that stay: exactly one of equal texts."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    rows = rows.withColumn("digest", text_hash(F.col("row")[text_col]))
    digests = materialized(rows.select("digest"))
    flagged = rows.withColumn("repeated", possibly_repeated(digests, digests.count()))
    first = F.struct(F.col("row")[id_col].isNull(), F.col("row")[id_col])
    kept = flagged.where("repeated").groupBy("digest").agg(F.min_by("row", first).alias("row"))
    return flagged.where("not repeated").select("row").unionByName(kept.select("row")).select("row.*")
