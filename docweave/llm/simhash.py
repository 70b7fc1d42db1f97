"""Near duplicates by SimHash, linked with a binary trie self-join.

A text is lower-cased in A to Z, cut into words at white space and into
shingles of consecutive words, repeats included; a text with fewer words is one
shingle, and one without words has the fingerprint zero. A bit of the
fingerprint is set when it is set in more than half of the shingles' XXH64.

Fingerprints link when they differ in at most `max_bits` bits. Distinct
fingerprints are dealt out by pairs of blocks of their bits: two linked ones
agree in at least two of `max_bits` + 2 blocks, so they meet under at least one
pair. Where fingerprints meet, a binary trie over them is joined with itself:
node pairs go down together, collect the bits in which they differ and are
dropped beyond the budget. A pair of nodes that are already connected as a
whole needs no visit, so a large group of near copies costs few pairs. Links
leave as one edge per fingerprint, and components follow from these.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import materialized
from docweave.llm.components import components

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
# Node pairs that are expanded at once.
BLOCK = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.r_[0, ends[:-1] + 1]
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last)
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and fingerprint (a signed long with the 64 bits) of every row."""
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))

    def signed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            bits = np.array([fingerprint(t, shingle_words) for t in part["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": part["doc_id"], "fingerprint": bits.view(np.int64)})

    return texts.mapInPandas(signed, f"doc_id {dict(texts.dtypes)['doc_id']}, fingerprint long")


def _blocks(n: int) -> list[int]:
    """Bit masks that split 64 bits into `n` blocks."""
    cuts = [round(i * 64 / n) for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _root(label: np.ndarray) -> np.ndarray:
    """Every entry points to the smallest one of its set."""
    while True:
        further = label[label]
        if np.array_equal(further, label):
            return label
        label = further


def _united(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of a[i] and b[i] for every i."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        high, low = np.maximum(x, y)[apart], np.minimum(x, y)[apart]
        label = label.copy()
        np.minimum.at(label, high, low)
        label = _root(label)


def trie_links(group: np.ndarray, bits: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint the position of the first one it is connected with.

    `group` and `bits` (unsigned) are sorted by both; only fingerprints of a
    group are compared. A trie node is a range of positions that share the bits
    above `level`.
    """
    label = np.arange(len(bits))
    if not len(bits):
        return label
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], len(bits)]
    large = ends - starts > 1
    starts, ends = starts[large], ends[large]
    stack = [(64, *(x[i : i + BLOCK] for x in (starts, ends, starts, ends)), np.zeros(len(starts[i : i + BLOCK]), np.int64))
             for i in range(0, len(starts), BLOCK)]
    same_until = None
    while stack:
        level, a, a_end, b, b_end, differ = stack.pop()
        if same_until is None:
            # Where the run of positions with one label that begins here ends.
            change = np.flatnonzero(np.r_[label[1:] != label[:-1], True]) + 1
            same_until = change[np.searchsorted(change, np.arange(len(label)), side="right")]
        connected = (label[a] == label[b]) & (same_until[a] >= a_end) & (same_until[b] >= b_end)
        # Under `level` bits, no pair of leaves can exceed the budget.
        sure = ~connected & (differ + level <= max_bits)
        if sure.any():
            for x, x_end in ((a, a_end), (b, b_end)):
                size = (x_end - x)[sure]
                inner = np.repeat(x[sure], size)
                label = _united(label, inner, inner + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size))
            label, same_until = _united(label, a[sure], b[sure]), None
        go = ~connected & ~sure
        if not go.any():
            continue
        a, a_end, b, b_end, differ = (x[go] for x in (a, a_end, b, b_end, differ))
        level -= 1
        a_mid, b_mid = _split(bits, a, a_end, level), _split(bits, b, b_end, level)
        own = a == b
        children = [
            (a, a_mid, b, b_mid, differ, None), (a_mid, a_end, b_mid, b_end, differ, None),
            (a, a_mid, b_mid, b_end, differ + 1, None), (a_mid, a_end, b, b_mid, differ + 1, ~own),
        ]
        parts = []
        for x, x_end, y, y_end, d, only in children:
            keep = (x < x_end) & (y < y_end) & (d <= max_bits) & ~((x == y) & (x_end - x == 1))
            keep = keep if only is None else keep & only
            parts.append([z[keep] for z in (x, x_end, y, y_end, d)])
        # Pairs inside one node are joined first: what they connect spares the pairs across.
        parts = [np.concatenate(x) for x in zip(*reversed(parts))]
        for i in range(0, len(parts[0]), BLOCK):
            stack.append((level, *(x[i : i + BLOCK] for x in parts)))
    return label


def _split(bits: np.ndarray, start: np.ndarray, end: np.ndarray, level: int) -> np.ndarray:
    """First position in each range whose bit `level` is set; all bits above agree within a range."""
    one = np.uint64(1 << level)
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        is_set = (bits[np.minimum(middle, len(bits) - 1)] & one) != 0
        high = np.where(open_ & is_set, middle, high)
        low = np.where(open_ & ~is_set, middle + 1, low)
    return low


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) between fingerprints of `distinct(fingerprint)` that connect all linked ones."""
    masks = [x | y for x, y in combinations(_blocks(max_bits + 2), 2)]
    as_long = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*(
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(as_long(m))).alias("shared"))
        for i, m in enumerate(masks)
    ))
    met = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.pair", "key.shared")

    def join(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [(p["pair"].to_numpy(np.int64), p["shared"].to_numpy(np.int64), p["fingerprint"].to_numpy(np.int64)) for p in parts]
        if not columns:
            return
        pair, shared, prints = (np.concatenate(x) for x in zip(*columns))
        bits = prints.view(np.uint64)
        order = np.lexsort((bits, shared, pair))
        pair, shared, bits = pair[order], shared[order], bits[order]
        group = np.cumsum(np.r_[0, (pair[1:] != pair[:-1]) | (shared[1:] != shared[:-1])])
        first = trie_links(group, bits, max_bits)
        linked = first != np.arange(len(first))
        yield pd.DataFrame({"a": bits[linked].view(np.int64), "b": bits[first[linked]].view(np.int64)})

    return met.repartition("pair", "shared").select("pair", "shared", "fingerprint").mapInPandas(join, "a long, b long")


def _classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """print, component_id and members (rows of the component) by distinct fingerprint; `prints` has doc_id and fingerprint."""
    smallest = materialized(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("rows")))
    roots = components(links(smallest.select("fingerprint"), max_bits).distinct())
    members = smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", "rows", F.coalesce("root", "fingerprint").alias("root")
    )
    named = members.groupBy("root").agg(F.min("smallest").alias("component_id"), F.sum("rows").alias("members"))
    return members.join(named, "root").select(F.col("fingerprint").alias("print"), "root", "component_id", "members")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest id that links reach from the row, its own
    included; rows without an id take part and are null where no id is reached.
    """
    prints = materialized(fingerprints(docs, shingle_words, id_col, text_col))
    # Written first, so that Spark can split the join below where many texts share a fingerprint.
    classes = materialized(_classes(prints, max_bits))
    return prints.join(classes, prints["fingerprint"] == classes["print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs`, whole, that stay: of each component the one with the smallest id.

    A null id comes after all others; of rows with the same id any one stays.
    """

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    prints = materialized(fingerprints(docs, shingle_words, id_col, text_col))
    grouped = materialized(_classes(prints, max_bits).where("members > 1").select("print", "root"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    # Spark copies a deterministic function into the join's null check and would compute fingerprints twice there.
    rows = rows.withColumn("fingerprint", printed.asNondeterministic()(F.col("row")[text_col]))
    rows = rows.join(grouped, rows["fingerprint"] == grouped["print"], "left")
    first = F.struct(F.col("row")[id_col].isNull(), F.col("row")[id_col])
    kept = rows.where("root is not null").groupBy("root").agg(F.min_by("row", first).alias("row"))
    return rows.where("root is null").select("row").unionByName(kept.select("row")).select("row.*")
