"""Periodic runs of words, by internal pattern matching.

A run is a stretch of words in which words one period apart are equal, as long as
it can be: at least `MIN_WORDS` words and two periods. Text that loops, such as a
list repeated by a faulty crawler or a model stuck in a phrase, consists of runs.

A run of period p holds a block of 2^k words, at a multiple of 2^k, that occurs
again p words later; k follows from p. So each such block asks for its occurrences in
the window where those periods lie. All suffixes that start with the block are one
range of the suffix array, and a wavelet tree over the array gives the occurrences
next to a position (range successor). Within a window as wide as the block they form
an arithmetic progression, and each of its terms is a candidate period, extended to
both sides by the ranks of the suffixes at every power of two.

Texts are split at white space only (space and 0x09 to 0x0D), so case and
punctuation count. Null and empty texts have no words and no runs. Every row is
judged on its own: copies give equal results, rows with a null id stay, and extra
columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# Words whose suffixes are sorted together; a longer text is sorted alone.
BATCH_WORDS = 1 << 16


class SuffixRanks:
    """Suffix array of a sequence, by doubling; `levels[k]` ranks suffixes by their first 2^k entries."""

    def __init__(self, names: np.ndarray) -> None:
        n = len(names)
        slots = np.arange(n)
        self.order = np.argsort(names, kind="stable")
        sorted_names = names[self.order]
        new = np.r_[True, sorted_names[1:] != sorted_names[:-1]]
        rank = np.empty(n, np.int64)
        rank[self.order] = np.maximum.accumulate(np.where(new, slots, 0))
        self.levels = [rank]
        depth = 1
        while True:
            # Suffixes that are alone in their bucket keep their rank.
            shared = np.flatnonzero(~(new & np.r_[new[1:], True]))
            if not len(shared):
                return
            place = self.order[shared]
            later = np.where(place + depth < n, rank[np.minimum(place + depth, n - 1)], -1)
            own = rank[place]
            by = np.lexsort((later, own))
            place, own, later = place[by], own[by], later[by]
            self.order[shared] = place
            begins = np.r_[True, (own[1:] != own[:-1]) | (later[1:] != later[:-1])]
            new[shared] = begins
            rank = rank.copy()
            rank[place] = np.maximum.accumulate(np.where(begins, shared, 0))
            self.levels.append(rank)
            depth *= 2

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many entries from a and from b on are equal."""
        return self._equal(a, b, 1)

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many entries before a and before b are equal."""
        return self._equal(a, b, -1)

    def _equal(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        far = np.zeros(len(a), np.int64)
        n = len(self.order)
        for k in reversed(range(len(self.levels))):
            size, rank = 1 << k, self.levels[k]
            x, y = (a + far, b + far) if way > 0 else (a - far - size, b - far - size)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
            same = inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)])
            far += same * size
        return far


class WaveletTree:
    """Counts and order statistics of the values in any range of a sequence."""

    def __init__(self, values: np.ndarray, most: int) -> None:
        self.zeros: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(most.bit_length())):
            zero = (values >> bit) & 1 == 0
            self.zeros.append((bit, np.r_[0, np.cumsum(zero)]))
            values = np.r_[values[zero], values[~zero]]

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries from `low` to before `high` are less than `value`."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            one = (value >> bit) & 1 == 1
            count += np.where(one, b - a, 0)
            low = np.where(one, zeros[-1] + low - a, a)
            high = np.where(one, zeros[-1] + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The entry from `low` to before `high` that `k` others precede in order."""
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            k = np.where(one, k - (b - a), k)
            value |= one.astype(np.int64) << bit
            low = np.where(one, zeros[-1] + low - a, a)
            high = np.where(one, zeros[-1] + high - b, b)
        return value


def _windows(longest: int) -> Iterator[tuple[int, int, int]]:
    """k, and the first and last period that blocks of 2^k words look for together."""

    def power(period: int) -> int:
        # Moved by one period, a run overlaps itself in max(period, MIN_WORDS - period) words or more.
        # That many hold an aligned block of 2^k words if they are at least 2^(k+1) - 1.
        return (max(period, MIN_WORDS - period) + 1).bit_length() - 2

    first = 1
    while first <= longest:
        k, last = power(first), first
        while last < min(longest, first + (1 << k) - 1) and power(last + 1) == k:
            last += 1
        yield k, first, last
        first = last + 1


def runs_of(names: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period.

    `longest` bounds the periods: half the longest text. Texts in `names` are
    kept apart by a name that occurs once.
    """
    none = np.zeros(0, np.int64)
    if longest < 1:
        return none, none, none
    suffixes = SuffixRanks(names)
    n = len(names)
    # Only suffixes whose first two entries recur can start a block that recurs.
    pairs = suffixes.levels[min(1, len(suffixes.levels) - 1)]
    recurs = np.bincount(pairs, minlength=n)[pairs[suffixes.order]] > 1
    tree = WaveletTree(suffixes.order[recurs], n)
    packed = np.r_[0, np.cumsum(recurs)]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    blocks: dict[int, tuple[np.ndarray, ...]] = {}
    for k, first, last in _windows(longest):
        if k >= len(suffixes.levels):
            break
        if k not in blocks:
            rank = suffixes.levels[k]
            size = np.bincount(rank, minlength=n)
            at = np.arange(0, n, 1 << k)
            at = at[size[rank[at]] > 1]
            blocks[k] = at, packed[rank[at]], packed[rank[at] + size[rank[at]]]
        at, low, high = blocks[k]
        before = tree.below(low, high, np.minimum(at + first, n))
        count = tree.below(low, high, np.minimum(at + last + 1, n)) - before
        some = count > 0
        at, low, high, before, count = at[some], low[some], high[some], before[some], count[some]
        nearest = tree.smallest(low, high, before)
        step = tree.smallest(low, high, np.minimum(before + 1, high - low - 1)) - nearest
        # The terms of each progression.
        owner = np.repeat(np.arange(len(at)), count)
        term = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        found.append((at[owner], nearest[owner] + term * step[owner] - at[owner]))
    if not found:
        return none, none, none
    at, period = (np.concatenate(x) for x in zip(*found))
    start = at - suffixes.equal_before(at, at + period)
    end = at + period + suffixes.equal_after(at, at + period)
    length = end - start
    good = length >= np.maximum(MIN_WORDS, 2 * period)
    start, length, period = start[good], length[good], period[good]
    # One stretch found with several periods has the smallest of them.
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    first = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, period = start[first], length[first], period[first]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _judged(texts: list[list[bytes]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Runs of every text, given as words, and what is left of it without their repetitions."""
    names, offset, begins = [], 0, []
    for words in texts:
        known = dict.fromkeys(words)
        known = dict(zip(known, range(offset, offset + len(known))))
        begins.append(offset if not names else begins[-1] + len(names[-1]))
        # One more name keeps this text apart from the next.
        names.append(np.fromiter((*map(known.__getitem__, words), offset + len(known)), np.int64, len(words) + 1))
        offset += len(known) + 1
    longest = max(map(len, texts)) // 2
    start, length, period = runs_of(np.concatenate(names), longest)
    cuts = np.searchsorted(start, [*begins, begins[-1] + len(names[-1])])
    out = []
    for words, begin, a, b in zip(texts, begins, cuts, cuts[1:]):
        own = start[a:b] - begin
        if b > a:
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own + period[a:b], 1)
            np.add.at(change, own + length[a:b], -1)
            words = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
        out.append((own, length[a:b], period[a:b], b" ".join(words)))
    return out


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's doc_id, its runs by start and period, and collapsed: its words without repeated periods.

    A run has start (word number from 0), length and period. Of each run the first
    period stays in `collapsed`, unless another run drops it.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("data"))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            ids, texts, size = [], [], 0
            for i, (doc_id, data) in enumerate(zip(part["doc_id"], part["data"]), 1):
                ids.append(doc_id)
                texts.append(data.split())
                size += len(texts[-1])
                if size >= BATCH_WORDS or i == len(part):
                    rows = _judged(texts)
                    yield pd.DataFrame(
                        [(d, *r) for d, r in zip(ids, rows)], columns=["doc_id", "start", "length", "period", "collapsed"]
                    )
                    ids, texts, size = [], [], 0

    arrays = "start array<long>, length array<long>, period array<long>"
    found = texts.mapInPandas(run, f"doc_id {dict(texts.dtypes)['doc_id']}, {arrays}, collapsed binary")
    return found.select(
        "doc_id", F.arrays_zip("start", "length", "period").alias("runs"), F.col("collapsed").cast("string").alias("collapsed")
    )
