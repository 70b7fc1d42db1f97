"""Removal of byte strings that repeat anywhere in a corpus, by bucket-pointer refinement.

Every byte position of a text starts a suffix. Suffixes lie in buckets by their
first bytes: at first by 8-grams, and a bucket is refined by the buckets that its
suffixes point to at a later offset, which doubles the depth and reuses the buckets
just refined, up to `length` bytes. A suffix that ends alone in its bucket repeats
nowhere. Buckets are named by 64 bits computed from the two names they are refined
from, so every task names the same string alike and only counting needs a shuffle.

Few suffixes are counted. Of all suffixes that start within a stretch of
`length` - `depth` + 1 bytes, the one with the lowest 8-gram stands for the
others: two equal strings of `length` bytes have it at the same place. Its bucket at
a quarter of the depth is counted first. Where it isn't alone, the start positions
it stands for are refined together, then in cells of a few positions, and at last
singly, each time only where a bucket is neither alone nor settled as a whole.

Texts count as UTF-8 bytes, and no string crosses from one text into another.
Null counts as empty and loses nothing. Equal texts, and repeated rows, are copies:
with `length` bytes or more all of them are removed. Rows are kept as they are, null
ids included, and extra columns are not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import materialized
from docweave.operators.ordering import ensure_checkpoint_dir

LENGTH = 400
# Start positions that are refined together before each is refined alone.
CELL = 8
# Start positions whose buckets are computed at once.
BLOCK = 1 << 17

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(32)
TEXT_ID = ["text_a", "text_b"]


def refined(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Names of the buckets that hold what is in `bucket` and points to `later`."""
    name = bucket * _A
    name ^= later
    name ^= name >> _SHIFT
    name *= _B
    return name


class Buckets:
    """Bucket names of the suffixes of `data`, by powers of two of the depth."""

    def __init__(self, data: bytes, length: int) -> None:
        grams = np.frombuffer(data, np.uint8)
        for size, wider in ((1, np.uint16), (2, np.uint32), (4, np.uint64)):
            grams = grams.astype(wider)
            grams = grams[:-size] | grams[size:] << wider(8 * size)
        self.grams = grams
        self.names, depth = {8: self.grams}, 8
        while depth * 2 <= length:
            name = self.names[depth]
            self.names[depth * 2] = refined(name[:-depth], name[depth:])
            depth *= 2

    def at(self, start: np.ndarray | slice, depth: int) -> np.ndarray:
        """Names at any depth: the largest power of two at the start, the middle and the end."""
        part = max(d for d in self.names if d <= depth)
        name = self.names[part]
        if isinstance(start, slice):
            n = len(self.grams) + 8 - depth
            pick = lambda offset: name[offset : offset + n]
        else:
            pick = lambda offset: name[start + offset]
        found = refined(pick(0), pick(depth - part))
        return found if depth <= 2 * part else refined(found, pick((depth - part) // 2))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def sampled(data: bytes, length: int = LENGTH, only_near: bool = False) -> dict[str, np.ndarray]:
    """The suffixes of a text that stand for others; with `only_near` just their buckets.

    `at` is where one starts, `first` and `last` the start positions of `length`
    bytes it stands for, `near` its bucket and `whole` the bucket of everything
    that these positions reach.
    """
    depth = max(8, length // 4)
    found: dict[str, list[np.ndarray]] = {k: [] for k in ("at", "first", "last", "near", "whole")}
    for begin in range(0, len(data) - length + 1, BLOCK):
        buckets = Buckets(data[begin : begin + BLOCK + length - 1], depth if only_near else length)
        n = len(buckets.grams) + 8 - length
        # The lowest gram, and the first of equal ones: its place is in the low bits.
        low = np.uint64((1 << 20) - 1)
        order = (buckets.grams * _A) ^ (buckets.grams >> _SHIFT)
        order = ((order * _B) & ~low) | np.arange(len(order), dtype=np.uint64)
        at = (_lowest(order, length - depth + 1)[:n] & low).astype(np.int64)
        cuts = np.flatnonzero(at[1:] != at[:-1]) + 1
        first = np.concatenate(([0], cuts))
        at = at[first]
        found["near"].append(buckets.at(at, depth))
        if only_near:
            continue
        last = np.concatenate((cuts - 1, [n - 1]))
        found["whole"].append(_together(buckets, at, first, last, length))
        for name, value in (("at", at), ("first", first), ("last", last)):
            found[name].append(value + begin)
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in found.items()}


def _together(buckets: Buckets, at: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Names for all strings of `length` bytes that start from `first` to `last`, seen from `at`."""
    ends = refined(buckets.at(first, length), buckets.at(last, length))
    return refined(ends, ((at - first) << 32 | (last - first)).astype(np.uint64))


def _joined(texts: pd.Series) -> tuple[bytes, np.ndarray]:
    """All texts as one, and where each begins."""
    return b"".join(texts), np.cumsum([0, *map(len, texts)])[:-1]


def _expanded(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry its number in `count` repeats, and the place among these."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """The sampled suffixes of all texts."""
    names = ("at", "first", "last", "near", "whole")

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            held, size = [], 0
            for a, b, data in zip(part["text_a"], part["text_b"], part["data"]):
                found = sampled(data, length)
                held.append(pd.DataFrame({"text_a": a, "text_b": b} | {k: found[k].view(np.int64) for k in names}))
                size += len(found["at"])
                if size > BLOCK:
                    yield pd.concat(held)
                    held, size = [], 0
            if held:
                yield pd.concat(held)

    return texts.mapInPandas(run, "text_a long, text_b long, " + ", ".join(f"{k} long" for k in names))


def _near(texts: DataFrame, length: int) -> DataFrame:
    """The buckets of the sampled suffixes of all texts, and how many of a batch of texts each holds."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                near, n = np.unique(np.concatenate([sampled(d, length, True)["near"] for d in part["data"]]), return_counts=True)
                yield pd.DataFrame({"near": near.view(np.int64), "n": n})

    return texts.select("data").mapInPandas(run, "near long, n long")


def _cells(pieces: DataFrame, length: int) -> DataFrame:
    """Buckets of cells of start positions: `inner` is what all strings of a whole cell share, `outer` all they reach."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p.iloc[i : i + 256] for p in parts for i in range(0, len(p), 256)):
            data, base = _joined(part["data"])
            at, first, last = (part[c].to_numpy() for c in ("at", "first", "last"))
            lowest = (at - last) // CELL
            owner, step = _expanded((at - first) // CELL - lowest + 1)
            number = lowest[owner] + step
            end = at[owner] - number * CELL
            low, high = np.maximum(end - CELL + 1, first[owner]), np.minimum(end, last[owner])
            move = base[owner] - first[owner]
            buckets = Buckets(data, length)
            inner = refined(buckets.at(end + move, length - CELL + 1), number.astype(np.uint64))
            outer = _together(buckets, end + move, low + move, high + move, length)
            yield pd.DataFrame({
                "text_a": part["text_a"].to_numpy()[owner], "text_b": part["text_b"].to_numpy()[owner],
                "at": at[owner], "n": part["n"].to_numpy()[owner],
                "inner": inner.view(np.int64), "outer": outer.view(np.int64), "low": low, "high": high,
            })

    schema = "text_a long, text_b long, at long, n long, inner long, outer long, low long, high long"
    return pieces.select(*TEXT_ID, "at", "first", "last", "n", "data").mapInPandas(run, schema)


def _singles(pieces: DataFrame, length: int) -> DataFrame:
    """The bucket of every start position in the open cells of the pieces."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p.iloc[i : i + 256] for p in parts for i in range(0, len(p), 256)):
            data, base = _joined(part["data"])
            piece, _ = _expanded(part["lows"].map(len).to_numpy())
            low, high = np.concatenate(part["lows"].to_numpy()), np.concatenate(part["highs"].to_numpy())
            cell, step = _expanded(high - low + 1)
            owner, start = piece[cell], low[cell] + step
            name = Buckets(data, length).at(start + base[owner] - part["first"].to_numpy()[owner], length)
            yield pd.DataFrame({
                "text_a": part["text_a"].to_numpy()[owner], "text_b": part["text_b"].to_numpy()[owner],
                "n": part["n"].to_numpy()[owner], "bucket": name.view(np.int64), "low": start,
            })

    schema = "text_a long, text_b long, n long, bucket long, low long"
    return pieces.select(*TEXT_ID, "first", "n", "lows", "highs", "data").mapInPandas(run, schema)


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The buckets that hold more than one suffix, written first so that Spark can split joins at a large one."""
    return materialized(rows.groupBy(*keys).agg(F.sum("n").alias("n")).where("n > 1").select(*keys))


def _written(rows: DataFrame) -> DataFrame:
    """`rows` written to a new folder under the checkpoint folder, packed, and read from there."""
    spark = rows.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/repeats-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """text_a, text_b, low and high: start positions of strings that also start elsewhere.

    `texts` has the columns text_a, text_b (together the identity of a text) and data, its bytes.
    """
    texts = texts.where(F.octet_length("data") >= length)
    near = _shared(_near(texts, length), "near")
    suffixes = _written(_suffixes(texts, length).join(near, "near", "left_semi"))

    # Suffixes with equal surroundings are settled. One of each kind is refined further, against the other kinds.
    place = F.struct(*TEXT_ID, "at", "first", "last")
    kinds = _written(suffixes.groupBy("near", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")))
    settled = suffixes.join(kinds.where("n > 1"), ["near", "whole"], "left_semi")
    unsettled = kinds.groupBy("near").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("kinds"))
    unsettled = materialized(unsettled.where("least = 1 and kinds > 1").select("near"))
    wanted = kinds.join(unsettled, "near", "left_semi").select("one.*", "n").groupBy(*TEXT_ID).agg(
        F.collect_list(F.struct("at", "first", "last", "n")).alias("wanted")
    )
    # A text with copies gives its pieces several times, which changes nothing: all it holds is repeated.
    reach = F.substring("data", F.col("first").cast("int") + 1, (F.col("last") - F.col("first")).cast("int") + length)
    pieces = texts.join(wanted, TEXT_ID).select(*TEXT_ID, "data", F.inline("wanted"))
    pieces = _written(pieces.select(*TEXT_ID, "at", "first", "last", "n", reach.alias("data")))

    cells = _cells(pieces, length)
    whole_cells = _shared(cells, "inner", "outer")
    open_cells = cells.join(_shared(cells, "inner"), "inner", "left_semi").join(whole_cells, ["inner", "outer"], "left_anti")
    # A kind is alone in an open cell, but the kinds that its cell is compared with may be settled ones.
    open_cells = cells.join(materialized(open_cells.select("inner").distinct()), "inner", "left_semi")
    open_cells = open_cells.groupBy(*TEXT_ID, "at").agg(F.collect_set(F.struct("low", "high")).alias("cells"))
    opened = pieces.join(open_cells, [*TEXT_ID, "at"]).withColumns({"lows": F.col("cells.low"), "highs": F.col("cells.high")})
    singles = _singles(_written(opened.drop("cells")), length)
    found = singles.join(_shared(singles, "bucket"), "bucket", "left_semi")
    return (
        settled.select(*TEXT_ID, F.col("first").alias("low"), F.col("last").alias("high"))
        .unionByName(cells.join(whole_cells, ["inner", "outer"], "left_semi").select(*TEXT_ID, "low", "high"))
        .unionByName(found.select(*TEXT_ID, "low", F.col("low").alias("high")))
    )


def without(data: bytes, starts: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """What is left of a text without the strings that start in `starts`, and the number of gaps."""
    kept, end, gaps = [], 0, 0
    for low, high in sorted(starts):
        if low > end or not gaps:
            kept.append(data[end:low])
            gaps += 1
        end = max(end, high + length)
    return b"".join([*kept, data[end:]]), gaps


def drop_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the bytes that stay.

    `length` is at least 24.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    texts = docs.select(
        docs[id_col].alias("doc_id"), F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"),
        text.cast("binary").alias("data"),
    )
    starts = repeated_starts(texts.drop("doc_id"), length).groupBy(*TEXT_ID).agg(
        F.collect_set(F.struct("low", "high")).alias("starts")
    )

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            left = [
                (data, 0) if lows is None else without(data, list(zip(lows.tolist(), highs.tolist())), length)
                for data, lows, highs in zip(part["data"], part["lows"], part["highs"])
            ]
            size = part["data"].map(len)
            kept = [k for k, _ in left]
            yield pd.DataFrame({
                "doc_id": part["doc_id"], "n_bytes": size, "n_removed": size - list(map(len, kept)),
                "n_spans": [gaps for _, gaps in left], "kept": kept,
            })

    marked = texts.join(starts, TEXT_ID, "left").select(
        "doc_id", "data", F.col("starts.low").alias("lows"), F.col("starts.high").alias("highs")
    )
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary"
    return marked.mapInPandas(run, schema)
