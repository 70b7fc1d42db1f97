"""Document quality by Bradley-Terry pairwise ranking.

A preference pair is a document marked good and one marked bad. The model gives
each text a score, a weighted sum of its features, and learns the weights by
logistic loss on the difference of a pair's features, over all pairs of marked
documents. The threshold is the quantile of all their scores that separates the
marks with the fewest errors.

The loss of a pair depends on its scores alone. Documents are therefore summed up
in `BINS` narrow ranges of scores, and ranges meet instead of documents, each at the
mean of its scores.

Published scores lie between 0 and 1 and cross `CUT` at that quantile. Without
marks of both kinds there is nothing to learn, and every text scores 0.5. A null
text counts as empty. Features come from the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import materialized
from docweave.operators.joins import BROADCAST_MAX_ROWS

CUT = 0.3
# Ranges of scores that marked documents are summed up in.
BINS = 1024
FEATURES = ("capitals", "symbols", "bars", "exclamations", "repeated", "doubled", "digits", "short")


def features(text: str | None) -> list[float]:
    """Shares between 0 and 1: capitals among letters; words per symbol, bar, exclamation mark
    and digit group, capped; repeated word triples; words equal to the one before; brevity."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, small = count[65:91].sum(), count[97:123].sum()
    triples = max(0, n - 2)
    per_word = lambda chars: min(1.0, count[list(chars)].sum() / max(n, 1))
    return [
        capitals / max(capitals + small, 10), per_word(b"#*$%&<>"), per_word(b"|"), per_word(b"!"),
        1 - len(set(zip(words, words[1:], words[2:]))) / triples if triples > 10 else 0.0,
        sum(map(bytes.__eq__, words, words[1:])) / max(n, 4), per_word(b"0123456789") / 4, 1 / (1 + n),
    ]


def _bin(scores, weights: np.ndarray):
    """Place of scores among `BINS` equal ranges; features between 0 and 1 bound the scores."""
    low, high = np.minimum(weights, 0).sum(), np.maximum(weights, 0).sum()
    return (scores - float(low)) * (BINS / float(high - low or 1))


def _sums(marked: DataFrame, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For good, then bad documents: per range of scores their number, their summed features and the summed products of two."""
    size = len(weights)
    names = [f"s{i}" for i in range(1 + size + size * size)]

    def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            x = np.array(part["x"].tolist(), float).reshape(-1, size)
            place = np.floor(_bin(x @ weights, weights)) * 2 + part["good"].to_numpy(int)
            found, at = np.unique(place, return_inverse=True)
            total = np.zeros((len(found), len(names)))
            np.add.at(total, at, np.c_[np.ones(len(x)), x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)])
            yield pd.DataFrame(total, columns=names).assign(good=found % 2 == 1, bin=found // 2)

    parts = marked.mapInPandas(add_up, ", ".join(f"{n} double" for n in names) + ", good boolean, bin double")
    # At most two rows per range.
    table = parts.groupBy("good", "bin").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    kinds = (table[table["good"] == kind].sort_values("bin")[names].to_numpy() for kind in (True, False))
    return [(t[:, 0], t[:, 1 : 1 + size], t[:, 1 + size :].reshape(-1, size, size)) for t in kinds]


def fit(marked: DataFrame) -> np.ndarray:
    """Feature weights from all pairs of a good and a bad row of `marked(good, x)`, by Newton steps."""
    weights = np.zeros(len(FEATURES))
    for _ in range(30):
        (n_good, good, good_squares), (n_bad, bad, bad_squares) = _sums(marked, weights)
        pairs = n_good.sum() * n_bad.sum()
        if not pairs:
            return weights
        gap = (good @ weights / n_good)[:, None] - bad @ weights / n_bad
        miss = 1 / (1 + np.exp(np.clip(gap, -50, 50)))
        slope = (bad.T @ (n_good @ miss) - good.T @ (miss @ n_bad)) / pairs + 1e-4 * weights
        curve = miss * (1 - miss)
        mixed = good.T @ curve @ bad
        squares = np.tensordot(curve @ n_bad, good_squares, 1) + np.tensordot(n_good @ curve, bad_squares, 1)
        step = np.linalg.solve((squares - mixed - mixed.T) / pairs + 1e-4 * np.eye(len(weights)), slope)
        # Rounded, so that the order in which tasks end doesn't show.
        weights = np.round(weights - step, 6)
        if np.abs(step).max() < 1e-5:
            break
    return weights


def _weighted(weights: np.ndarray) -> Column:
    return sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def threshold(marked: DataFrame, weights: np.ndarray) -> float:
    """Score that separates the good from the bad rows of `marked(good, x)` with the fewest errors."""
    gain = F.sum(F.when(F.col("good"), -1).otherwise(1))
    scores = marked.groupBy(_weighted(weights).alias("score")).agg(gain.alias("gain"))
    scores = scores.withColumn("bin", F.floor(_bin(F.col("score"), weights)))
    # One row per range of scores.
    before = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = scores.groupBy("bin").agg(F.sum("gain").alias("gain")).select("bin", F.coalesce(F.sum("gain").over(before), F.lit(0)).alias("carried"))
    running = F.col("carried") + F.sum("gain").over(Window.partitionBy("bin").orderBy("score"))
    best = scores.join(F.broadcast(carried), "bin").select("score", running.alias("gain")).orderBy(F.desc("gain"), "score").first()
    if best["gain"] <= 0:
        return scores.agg(F.min("score")).first()[0] - 0.5
    # Cut only between different scores.
    after = scores.where(F.col("score") > best["score"]).agg(F.min("score")).first()[0]
    return best["score"] + 0.5 if after is None else (best["score"] + after) / 2


def learn(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, float]:
    """Weights and threshold from all of `marks(id, good)`; null marks are left out."""
    marks = marks.where("id is not null and good is not null").select("id", "good")
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    if marks.count() <= BROADCAST_MAX_ROWS:
        texts = texts.join(F.broadcast(marks), texts["doc_id"] == marks["id"], "left_semi")

    @F.pandas_udf("array<double>")
    def measured(part: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in part], dtype=object)

    # Features are far smaller than texts, so they are what moves.
    rows = texts.select("doc_id", measured("text").alias("x"))
    marked = materialized(rows.join(marks, rows["doc_id"] == marks["id"]).select("good", "x"))
    weights = fit(marked)
    return weights, threshold(marked, weights) if weights.any() else 0.0


def score(docs: DataFrame, weights: np.ndarray, cut: float, text_col: str = "text"):
    """Column with the published score of each text."""
    shift = np.log(CUT / (1 - CUT)) if weights.any() else 0.0

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        raw = np.array([features(t) for t in texts]).reshape(-1, len(weights)) @ weights - cut + shift
        return pd.Series(1 / (1 + np.exp(-np.clip(raw, -500, 500))))

    return scored(docs[text_col])


def rank(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id and score."""
    return docs.select(docs[id_col].alias("doc_id"), score(docs, *learn(docs, marks, id_col, text_col), text_col).alias("score"))


def good_rows(docs: DataFrame, marks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs`, whole, that score at least `CUT`."""
    return docs.where(score(docs, *learn(docs, marks, id_col, text_col), text_col) >= CUT)
