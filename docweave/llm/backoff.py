"""Language-model scores by stupid backoff over the corpus itself.

A word after its context scores count(context, word) / count(context). Where no
other document has the n-gram, the context is shortened by a word at a factor
of 0.4, down to the word's share of all words; a word found nowhere else counts
as half a word. Counts come from all other documents, so a text can't vouch for
itself. A document's score is the mean decimal logarithm over its words.

Documents lie in batches by a hash. Each batch asks for every distinct n-gram it
has once; the n-gram tables are partitioned by hash, each partition adds up the
counts of all batches and answers each in the order it asked. The answers join
the batch's n-grams, and sums per document follow. A frequent n-gram costs one
row entry per batch, however many documents hold it.

The longest n-grams are by far the most, and few have company. No other document has
one unless it has both n-grams a word shorter in it, so these are asked for first.

Words are separated by white space and lower-cased in A to Z. A text without
words, or null, has 0 words and a null score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import count_words

BACKOFF = 0.4
ORDER = 3
# Characters of a batch of documents.
BATCH_CHARS = 8_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _squeezed(texts: pd.Series) -> pd.Series:
    return pd.Series([pa.compress(t, codec="zstd", asbytes=True) for t in texts], dtype=object)


def _ngrams(part: pd.DataFrame, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Document of each word; by length n, the hash of the n-gram that ends at each word, and where one does."""
    digest = xxhash.xxh64_intdigest
    texts = (pa.decompress(t, size, codec="zstd", asbytes=True) for t, size in zip(part["text"], part["size"].tolist()))
    words = [t.lower().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    doc = np.repeat(np.arange(len(words)), sizes)
    one = np.fromiter((digest(w) for text in words for w in text), np.uint64, int(sizes.sum()))
    place = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes, ends = [one], [np.ones(len(doc), bool)]
    for n in range(1, order):
        longer = one.copy()
        longer[1:] += hashes[-1][:-1] * _MIX
        hashes.append((longer ^ (longer >> np.uint64(29))) * _MIX)
        ends.append(place >= n)
    return doc, hashes, ends


def _packed(numbers: np.ndarray) -> bytes:
    """Bytes in order of significance: the zeros of small numbers lie together, so they compress when exchanged."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _cuts(sorted_hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of `parts` equal ranges of the hash space begins and the last ends."""
    edges = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    return np.r_[np.searchsorted(sorted_hashes, edges), len(sorted_hashes)]


def _questions(batch: int, n: int, hashes: np.ndarray, parts: int) -> list[tuple]:
    """Rows that ask each part of the hash space for the n-grams of a batch; the first part is always asked."""
    grams, counts = np.unique(hashes, return_counts=True)
    cuts = _cuts(grams, parts)
    return [
        (i, batch, n, _packed(np.diff(grams[a:b], prepend=np.uint64(0))), _packed(counts[a:b].astype(np.uint32)))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b or i == 0
    ]


def _elsewhere(hashes: np.ndarray, doc: np.ndarray, where: np.ndarray, answered: pd.DataFrame) -> np.ndarray:
    """How often other documents have the n-gram that ends at each word; 0 outside `where`, the n-grams asked for."""
    others = np.zeros(len(doc), np.int64)
    place = np.flatnonzero(where)
    if len(place):
        sums = np.concatenate([_unpacked(x, np.uint64) for x in answered.sort_values("part")["sums"]]).astype(np.int64)
        # Stable, so the places of a document stay together within an n-gram.
        place = place[np.argsort(hashes[place], kind="stable")]
        gram, owner = hashes[place], doc[place]
        new = np.r_[True, gram[1:] != gram[:-1]]
        own = np.diff(np.r_[np.flatnonzero(new | np.r_[True, owner[1:] != owner[:-1]]), len(place)])
        others[place] = sums[np.cumsum(new) - 1] - np.repeat(own, own)
    return others


def _both_shared(shorter: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where an n-gram ends whose first and last words but one occur elsewhere, by the counts of n-grams a word shorter."""
    return ends & (shorter > 0) & (np.r_[0, shorter][: len(shorter)] > 0)


def backoff_scores(docs: DataFrame, order: int = ORDER, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, score."""
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    total, corpus_words = (x or 0 for x in texts.agg(F.sum(F.length("text")), F.sum(count_words(F.col("text")))).first())
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BATCH_CHARS))
    data = F.coalesce("text", F.lit("")).cast("binary")
    batches = texts.select(
        "doc_id", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("batch"),
        F.octet_length(data).alias("size"), F.pandas_udf(_squeezed, "binary")(data).alias("text"),
    )
    longest = order - 1

    def ask(part: pd.DataFrame) -> pd.DataFrame:
        _, hashes, ends = _ngrams(part, max(1, longest))
        batch = part["batch"].iloc[0]
        rows = [row for n, (h, e) in enumerate(zip(hashes, ends)) for row in _questions(batch, n, h[e], parts)]
        return pd.DataFrame(rows, columns=["part", "batch", "n", "grams", "counts"])

    def ask_longest(part: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        doc, hashes, ends = _ngrams(part, order)
        shorter = _elsewhere(hashes[-2], doc, ends[-2], answered[answered["n"] == longest - 1])
        rows = _questions(part["batch"].iloc[0], longest, hashes[-1][_both_shared(shorter, ends[-1])], parts)
        return pd.DataFrame(rows, columns=["part", "batch", "n", "grams", "counts"])

    def answer(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, asked in part.groupby("n"):
            sizes = asked["grams"].map(len).to_numpy() // 8
            # Sorted hashes travel as the gaps between them.
            grams = np.concatenate([np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in asked["grams"]])
            counts = np.concatenate([_unpacked(x, np.uint32) for x in asked["counts"]])
            _, which = np.unique(grams, return_inverse=True)
            sums = np.bincount(which, weights=counts).astype(np.uint64)[which] if len(which) else np.zeros(0, np.uint64)
            out.append(asked[["batch", "n", "part"]].assign(
                sums=[_packed(x) for x in np.split(sums, np.cumsum(sizes)[:-1])]
            ))
        return pd.concat(out)

    def answers(asked: DataFrame) -> DataFrame:
        answered = asked.groupBy("part").applyInPandas(answer, "batch int, n int, part int, sums binary")
        return answered.repartition("batch")

    question = "part int, batch int, n int, grams binary, counts binary"
    answered = answers(batches.groupBy("batch").applyInPandas(ask, question))
    if longest:
        asked = batches.groupBy("batch").cogroup(answered.groupBy("batch")).applyInPandas(ask_longest, question)
        answered = answered.unionByName(answers(asked))

    def score(part: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        doc, hashes, ends = _ngrams(part, order)
        n_words = np.bincount(doc, minlength=len(part))
        context = sum((e.astype(np.int64) for e in ends[1:]), np.zeros(len(doc), np.int64))
        for n in range(order):
            where = _both_shared(shorter, ends[n]) if n and n == longest else ends[n]
            others = _elsewhere(hashes[n], doc, where, answered[answered["n"] == n])
            factor = BACKOFF ** (context - n).clip(0).astype(float)
            if n == 0:
                value = factor * np.maximum(others, 0.5) / np.maximum(corpus_words - n_words[doc], 1)
            else:
                value = np.where(others > 0, factor * others / np.maximum(np.r_[0, shorter[:-1]], 1), value)
            shorter = others
        return pd.DataFrame({
            "doc_id": part["doc_id"], "n_words": n_words,
            "score": np.bincount(doc, weights=np.log10(value), minlength=len(part)) / np.maximum(n_words, 1),
        })

    kind = dict(texts.dtypes)["doc_id"]
    scored = batches.groupBy("batch").cogroup(answered.groupBy("batch")).applyInPandas(
        score, f"doc_id {kind}, n_words long, score double"
    )
    return scored.withColumn("score", F.when(F.col("n_words") > 0, F.col("score")))
