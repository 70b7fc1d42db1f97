"""Repeated byte strings, periodic runs and conversation repair against plain Python, on small made-up rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docweave.llm import periodic_runs, suffix_dedup, turn_repair


def plain_drop(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [24, 400])
def test_drop_repeats(spark, length):
    pick = random.Random(length)
    letters = "abcdé ."
    shared = ["".join(pick.choice(letters) for _ in range(pick.randint(length // 2, 5 * length))) for _ in range(10)]
    texts = [None, None, "", "a" * 3 * length, "ab" * length, "x" * length, "x" * (length - 1)]
    for _ in range(40):
        parts = []
        for _ in range(pick.randint(1, 4)):
            text = pick.choice(shared)
            at = pick.randrange(len(text))
            parts.append(text[at : at + pick.randint(1, 4 * length)] + pick.choice(["", *letters]))
        texts.append("".join(parts))
    texts += texts[9:10] * 3
    rows = [(i if i % 9 else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, data long").repartition(3)
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.drop_repeats(docs, length).collect())
    assert got == Counter((d, *w) for (d, _, _), w in zip(rows, plain_drop(texts, length)))


def test_drop_repeats_of_a_text_in_blocks(monkeypatch):
    pick = random.Random(5)
    data = bytes(pick.choice(b"ab") for _ in range(900))
    whole = suffix_dedup.sampled(data, 32)
    monkeypatch.setattr(suffix_dedup, "BLOCK", 100)
    cut = suffix_dedup.sampled(data, 32)
    starts = lambda s: [i for a, b in zip(s["first"], s["last"]) for i in range(a, b + 1)]
    assert starts(whole) == starts(cut) == list(range(900 - 31))
    assert set(zip(whole["at"], whole["near"])) == set(zip(cut["at"], cut["near"]))


def test_drop_repeats_of_no_rows(spark):
    assert suffix_dedup.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(12, 2 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_find_runs(spark):
    pick = random.Random(3)
    texts = [None, "", " \t\n", "a " * 11, "a " * 12, "A a " * 6, "one word " * 20]
    for _ in range(400):
        words = [pick.choice("abcdefghij"[: pick.choice([1, 2, 3, 10])]) for _ in range(pick.randint(1, 90))]
        start = pick.randrange(len(words))
        period = pick.randint(1, max(1, (len(words) - start) // 2))
        if pick.random() < 0.6:
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(pick.choice([" ", "\n\n"]).join(words))
    docs = spark.createDataFrame([(None if i == 5 else i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        gone = {i for start, n, period in runs for i in range(start + period, start + n)}
        row = got[None if i == 5 else i]
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def plain_edits(turns):
    """Cost and least letters by dynamic programming over whole prefixes."""
    arcs = lambda node: turn_repair._arcs(turns, node, True)
    best, todo = {(0, 0): (0, "")}, [(0, 0)]
    while todo:
        node = todo.pop()
        cost, letters = best[node]
        for letter, more, to in arcs(node):
            new = cost + more, letters + letter
            if new < best.get(to, (1 << 30, "")):
                best[to] = new
                todo.append(to)
    return min(best[end] for end in ((len(turns), 0), (len(turns), 3)) if end in best)


def test_cheapest_edits():
    pick = random.Random(4)
    assert turn_repair.cheapest_edits("") == (0, "")
    assert turn_repair.cheapest_edits("suaua") == (0, "KKKKK")
    assert turn_repair.cheapest_edits("u") == (3, "KI")
    for _ in range(400):
        turns = "".join(pick.choice("suauauaUA-o") for _ in range(pick.choice([1, 2, 4, 9, 17, 30])))
        assert turn_repair.cheapest_edits(turns) == plain_edits(turns)


def test_repair(spark):
    # Made-up chats.
    turns = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "And then"),
        (2, None, "system", "Be brief."), (2, 0, "assistant", None), (2, 1, "user", "Why?"), (2, 2, "assistant", "So."),
        (3, 5, None, "What is this?"),
        (None, 1, "user", "Hello."), (None, 2, "user", " Hello. "),
    ]
    chats = spark.createDataFrame([(*t, 7) for t in turns], "conv_id long, turn long, role string, text string, n int").repartition(4)
    judged = turn_repair.judge(chats)
    got = {r.conv_id: tuple(r)[1:] for r in judged.collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 8, "KKDD"),
        2: (0, 1, 0, 0, 1, 4, "KDKK"),
        3: (0, 0, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 1, 3, "KR"),
    }
    texts = {}
    for r in sorted(turn_repair.repair(chats, judged).collect(), key=lambda r: (str(r.conv_id), r.place)):
        texts.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert texts == {
        1: [(0, "user", "Hello."), (1, "assistant", "Hi!")],
        2: [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So.")],
        None: [(0, "user", "Hello."), (1, "assistant", " Hello. ")],
    }


def test_a_long_conversation(spark):
    chats = spark.range(20001).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"),
    )
    judged = turn_repair.judge(chats)
    row = judged.first()
    assert (row.cost, row.edits) == (3, "K" * 20001 + "I")
    last = turn_repair.repair(chats, judged).orderBy(F.desc("place")).first()
    assert (last.place, last.role, last.text) == (20001, "assistant", "")


def test_no_rows(spark):
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    judged = turn_repair.judge(chats)
    assert judged.collect() == turn_repair.repair(chats, judged).collect() == []
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
