"""Scan of texts for secrets: known forms, and strings of high entropy.

Known forms are assignments to a name such as password or token, access keys
and long hexadecimal strings. Besides them, every candidate string of letters,
digits and the signs of base 64 is read through a sliding window. Each of its
character classes has its own alphabet and threshold; the window's character
counts go up by the character that enters and down by the one that leaves, and
its Shannon entropy follows from the change of these two counts. A candidate
whose highest entropy reaches the threshold is a secret, unless it matches the
allow-list or overlaps a known form.

Spans count code points, their end is exclusive, and they are whole matches. A
null text counts as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import let

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{32,}+"
LEAST_VALUE = 8
# Elements whose sums are built together.
BLOCK = 128

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
# Character classes in order of size: pattern of the whole string, least entropy in bits.
CLASSES = (
    (r"^[0-9a-fA-F]+$", 3.0),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", 3.5),
    (r".", 3.7),
)
# Strings that look random and are not secret: UUIDs, dates with times, numbered names.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^\d{4}-\d{2}-\d{2}[T_-]",
    r"(?i)(example|sample|dummy|placeholder)",
    r"^[A-Za-z]+([_/-][A-Za-z]+)*[_/-]?\d{1,4}$",
)
KINDS = ("assign", "access", "hex", "entropy")


def _gain(count: Column) -> Column:
    """What one more of `count` equal characters adds to the sum of count * log2(count)."""
    terms = [c * math.log2(c) if c else 0.0 for c in range(WINDOW + 2)]
    return F.element_at(F.lit([b - a for a, b in zip(terms, terms[1:])]), count + 1)


def window_entropy(text: Column) -> Column:
    """Highest Shannon entropy, in bits, of `WINDOW` characters in a row; of a shorter text, 0."""

    def slide(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            entering, leaving = F.get(chars, i), F.when(i >= WINDOW, F.get(chars, i - WINDOW))
            count = lambda c: F.coalesce(F.try_element_at(state["counts"], c), F.lit(0))
            full = i >= WINDOW
            after_leave = state["sum"] - F.when(full, _gain(count(leaving) - 1)).otherwise(0.0)
            held = count(entering) - F.when(full & (leaving == entering), 1).otherwise(0)
            total = after_leave + _gain(held)
            changed = F.map_filter(state["counts"], lambda k, v: (k != entering) & (~full | (k != leaving)))
            left = F.when(full & (leaving != entering), F.create_map(leaving, count(leaving) - 1)).otherwise(
                F.create_map().cast("map<string,int>"))
            counts = F.map_concat(changed, F.create_map(entering, held + 1), left)
            entropy = F.when(i >= WINDOW - 1, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
            return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(state["most"], entropy).alias("most"))

        start = F.struct(F.create_map().cast("map<string,int>").alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("most"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, lambda s: s["most"])

    return let(F.split(text, ""), slide)


def is_random(text: Column) -> Column:
    """Whether a candidate's entropy reaches the threshold of its class and no allowed form matches."""
    least = F.lit(None)
    for pattern, bits in reversed(CLASSES):
        least = F.when(text.rlike(pattern), bits).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(text) >= least)


def running_sums(values: Column) -> Column:
    """Array of the sums of the first 1, 2, ... elements, built in blocks so that long arrays aren't copied for every element."""
    summed = lambda parts, of: F.aggregate(
        parts, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + of(x)))
    )
    starts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
    blocks = F.transform(starts, lambda i: summed(F.slice(values, i, BLOCK), lambda x: x))
    placed = lambda blocks: let(summed(blocks, lambda block: F.element_at(block, -1)), lambda before: F.flatten(
        F.transform(blocks, lambda block, i: F.transform(F.slice(block, 2, BLOCK), lambda x: x + F.get(before, i)))))
    return F.when(F.size(values) > 0, let(blocks, placed)).otherwise(F.array().cast("array<int>"))


def _spans(text: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """Array of (start, kind, end, value) for every match, by the lengths of what lies between matches."""

    def placed(between: Column, found: Column, values: Column) -> Column:
        lengths = F.transform(found, lambda match, i: F.length(F.get(between, i)) + F.length(match))
        return let(running_sums(lengths), lambda ends: F.transform(found, lambda match, i: F.struct(
            (F.get(ends, i) - F.length(match)).alias("start"), F.lit(kind).alias("kind"), F.get(ends, i).alias("end"),
            F.get(values, i).alias("value"))))

    every = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), let(F.split(text, pattern, -1), lambda between: let(every(0), lambda found: let(
        every(value_group), lambda values: placed(between, found, values))))).otherwise(none)


def overlaps(span: Column, others: Column) -> Column:
    """Whether a span shares a character with one of `others`, which are in order and disjoint.

    Only the last one that starts before the span's end can; halving steps find it.
    """
    halvings = F.transform(F.sequence(F.ceil(F.log2(F.size(others) + 1)).cast("int"), F.lit(0)), lambda b: F.pow(F.lit(2), b).cast("int"))
    starts_before = lambda i: F.coalesce(F.get(others, i)["start"] < span["end"], F.lit(False))
    last = F.aggregate(halvings, F.lit(0), lambda n, step: F.when(starts_before(n + step - 1), n + step).otherwise(n))
    return F.when(F.size(others) > 0, F.coalesce(F.get(others, last - 1)["end"] > span["start"], F.lit(False))).otherwise(False)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, known and added, arrays of (start, kind, end, value).

    `kind` is the place in `KINDS`; spans are sorted by start, then kind.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    scanned = docs.select(
        docs[id_col].alias("doc_id"),
        F.filter(_spans(text, ASSIGNMENT, 0, 1), lambda s: F.length(s["value"]) >= LEAST_VALUE).alias("assignments"),
        _spans(text, ACCESS_KEY, 1).alias("access_keys"), _spans(text, HEXADECIMAL, 2).alias("hexadecimals"),
        _spans(text, CANDIDATE, 3).alias("candidates"),
    )
    known = ("assignments", "access_keys", "hexadecimals")
    taken = lambda s: overlaps(s, F.col(known[0])) | overlaps(s, F.col(known[1])) | overlaps(s, F.col(known[2]))
    return scanned.select(
        "doc_id", F.array_sort(F.concat(*known)).alias("known"),
        F.filter("candidates", lambda s: F.when(taken(s), False).otherwise(is_random(s["value"]))).alias("added"),
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
