"""Packing documents into fixed windows with a controlled mixture of sources.

Documents are tokenized where they are read, then spread over partitions, and
ordered there, by a hash of their place, so every partition meets the sources
in mixed order however the input was ordered. In each partition every source has
a queue, and windows are filled by deficit round robin: a window credits each
source with its share of the window, and the sources are served in order of
credit, each up to its credit. What a source could not deliver, or delivered too
much, stays in its credit for the next window. A partition begins with the
credits that the partitions before it end with; they follow from the token
counts, so partitions are packed in parallel.

What a partition holds of each source differs a little from its share, so its
last windows take what is left. Documents are cut freely, every token lies in
exactly one window, and only the last window of a partition can be short. An
empty or null text has the end token alone. A null source is a source like any
other.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import materialized
from docweave.llm.tokens import document_ids

WINDOW = 2048
END_ID = 1
# Tokens that a partition gets, as long as there are no more partitions than the session shuffles into.
PARTITION_TOKENS = 4_000_000
# Tokens that a task holds before it packs.
BUFFERED = 4_000_000
# Documents, and ids in pieces of windows, that leave a task at once.
ENCODED_ROWS = 1000
SENT_IDS = 2_000_000
# A window has room for so many least pieces; smaller credits are served in advance and owed.
PIECES = 64


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id",
              text_col: str = "text", source_col: str = "source") -> DataFrame:
    """doc_id, source, ids (little-endian unsigned 32-bit, or 16-bit where all ids fit) and n_ids."""

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p.iloc[i : i + ENCODED_ROWS] for p in parts for i in range(0, len(p), ENCODED_ROWS)):
            ids = [document_ids(tokenizer, text, end_id) for text in part["text"]]
            yield pd.DataFrame({
                "doc_id": part["doc_id"], "source": part["source"],
                "ids": [(x.astype("<u2") if x.max() < 1 << 16 else x).tobytes() for x in ids],
                "n_ids": [len(x) for x in ids],
            })

    rows = docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"), docs[text_col].alias("text"))
    kinds = dict(rows.dtypes)
    return rows.mapInPandas(encode, f"doc_id {kinds['doc_id']}, source {kinds['source']}, ids binary, n_ids long")


def opening_credits(counts: DataFrame) -> DataFrame:
    """`counts(part, source, tokens)` plus each source's share of all tokens and its credit when the partition begins.

    The credit is the source's share of all tokens in earlier partitions, less its own tokens there.
    """
    earlier = (Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("tokens").alias("part_tokens")).select(
        "part",
        F.coalesce(F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("all_before"),
        F.sum("part_tokens").over(Window.partitionBy()).alias("all_tokens"),
    )
    own = Window.partitionBy("source")
    own_before = F.coalesce(F.sum("tokens").over(own.orderBy("part").rowsBetween(*earlier)), F.lit(0))
    return (
        counts.withColumn("own_before", own_before).withColumn("own_tokens", F.sum("tokens").over(own))
        .join(parts, "part")
        .withColumn("share", F.col("own_tokens") / F.col("all_tokens"))
        .select("part", "source", "tokens", "share", (F.col("share") * F.col("all_before") - F.col("own_before")).alias("credit"))
    )


class Packer:
    """Fills windows from source queues by deficit round robin."""

    def __init__(self, part: int, window: int):
        self.queues, self.shares, self.credits = {}, {}, {}
        self.window, self.least, self.held, self.sequence = window, max(1, window // PIECES), 0, part << 33

    def open(self, queue, share: float, credit: float) -> None:
        self.queues[queue], self.shares[queue], self.credits[queue] = deque(), share, credit

    def add(self, queue, doc, ids: np.ndarray) -> None:
        self.queues[queue].append([doc, ids, 0])
        self.held += len(ids)

    def fill(self) -> Iterator[tuple]:
        """The pieces of the next window: (doc, start, ids, document's ids, sequence, offset)."""
        for queue, share in self.shares.items():
            self.credits[queue] += share * self.window
        order = sorted((q for q in self.queues if self.queues[q]), key=self.credits.get, reverse=True)
        offset = 0
        # The second turn fills what the queues with credit leave open.
        for up_to_credit in (True, False):
            for queue in order:
                room = self.window - offset
                if up_to_credit:
                    credit = self.credits[queue]
                    room = min(room, max(self.least, int(np.ceil(credit)))) if credit > 0 else 0
                waiting = self.queues[queue]
                while room > 0 and waiting:
                    doc, ids, start = waiting[0]
                    piece = ids[start : start + room]
                    yield doc, start, piece, len(ids), self.sequence, offset
                    room -= len(piece)
                    offset += len(piece)
                    self.credits[queue] -= len(piece)
                    self.held -= len(piece)
                    if start + len(piece) == len(ids):
                        waiting.popleft()
                    else:
                        waiting[0][2] += len(piece)
        self.sequence += 1


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID, **columns) -> DataFrame:
    """One row per piece of a document in a window.

    doc_id, source, start (the document's ids before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.
    `tokenizer` is the path of a tokenizer file; by default byte_bpe_50k.json in
    the folder that TOKENIZER_DIR names. `columns`: id_col, text_col, source_col.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    place = F.xxhash64(F.monotonically_increasing_id())
    tokens = materialized(tokenized(docs, path, end_id, **columns).withColumn("place", place))
    total = tokens.agg(F.sum("n_ids")).first()[0] or 0
    parts = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PARTITION_TOKENS)) or 1
    spread = tokens.withColumn("part", F.pmod("place", F.lit(parts)).cast("int"))
    credits = opening_credits(materialized(spread.groupBy("part", "source").agg(F.sum("n_ids").alias("tokens"))))
    kinds = dict(tokens.dtypes)
    # A partition's credits have no place, so they come before its documents.
    rows = spread.withColumns({"share": F.lit(0.0), "credit": F.lit(0.0)}).unionByName(
        credits.drop("tokens").withColumns({
            "doc_id": F.lit(None).cast(kinds["doc_id"]), "ids": F.lit(None).cast("binary"),
            "n_ids": F.lit(0).cast("long"), "place": F.lit(None).cast("long"),
        })
    )
    buffered = max(BUFFERED, 4 * window)

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = None

        def windows(least: int) -> Iterator[pd.DataFrame]:
            while packer.held > least:
                pieces, stop = [], max(least, packer.held - SENT_IDS)
                while packer.held > stop:
                    pieces.extend(packer.fill())
                yield pd.DataFrame({
                    "doc_id": pd.Series([p[0][0] for p in pieces], dtype=object),
                    "source": pd.Series([p[0][1] for p in pieces], dtype=object),
                    "start": [p[1] for p in pieces], "length": [len(p[2]) for p in pieces],
                    "ids": [p[2].astype("<u4").tobytes() for p in pieces], "doc_tokens": [p[3] for p in pieces],
                    "sequence_id": [p[4] for p in pieces], "offset": [p[5] for p in pieces],
                })

        for frame in frames:
            packer = packer or Packer(int(frame["part"].iloc[0]), window)
            columns = (frame[c] for c in ("doc_id", "source", "ids", "n_ids", "share", "credit"))
            for doc_id, source, ids, n, share, credit in zip(*columns):
                source = None if pd.isna(source) else source
                if ids is None:
                    packer.open(source, share, credit)
                else:
                    packer.add(source, (None if pd.isna(doc_id) else doc_id, source),
                               np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4"))
            yield from windows(buffered)
        if packer:
            yield from windows(0)

    return rows.repartitionById(parts, F.col("part")).sortWithinPartitions(F.col("place").asc_nulls_first()).mapInPandas(
        fill,
        f"doc_id {kinds['doc_id']}, source {kinds['source']}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long",
    )
