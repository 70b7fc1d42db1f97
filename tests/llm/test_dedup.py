"""Exact and near copies against plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from docweave.llm import exact_dedup, simhash
from docweave.llm.components import components

SCHEMA = "doc_id long, text string, source string, digest string, row int, repeated int"


def rows_of(texts):
    """Documents with further columns whose names the operators use themselves."""
    return [(i, t, "s", "x", 1, 2) for i, t in texts]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 4, 40, 200]))) for _ in range(60)]
    near = []
    for text in base[:25]:
        for _ in range(4):
            words = text.split() or ["x"]
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            near.append(" ".join(words))
    odd = [None, "", " ", "\n\t", "a  b", "a b", "a b", "É É É É É", "A b C d", "a B c D", "x" * 100_000]
    every = base + near + odd + base[:30]
    rng.shuffle(every)
    return list(enumerate(every))


def expected_groups(texts):
    groups = {}
    for i, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return groups


def test_marked_copies(spark, texts):
    got = {r["doc_id"]: r for r in exact_dedup.mark_copies(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert len(got) == len(texts)
    for text, ids in expected_groups(texts).items():
        for i in ids:
            row = got[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (min(ids), len(ids), i == min(ids))
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_a_full_filter_changes_nothing(spark, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_SLOTS", 1)
    monkeypatch.setattr(exact_dedup, "_CHUNK", 8)
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    assert sorted(r["doc_id"] for r in exact_dedup.drop_copies(docs).collect()) == sorted(map(min, expected_groups(texts).values()))


def test_dropped_copies_keep_columns_and_one_of_repeated_rows(spark, texts):
    docs = spark.createDataFrame(rows_of(texts + texts[:20]) + [(None, "alone", *"sx", 1, 2), (None, "alone", *"sx", 1, 2)], SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(map(min, expected_groups(texts).values()))
    assert ids.count(None) == 1


def plain_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=4):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in prints}


def test_near_copies(spark, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts}
    expected = plain_components(prints)
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = simhash.near_copies(docs).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert len(set(expected.values())) < len(expected_groups(texts))
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_near_copies_are_dropped_with_one_fingerprint_per_text_and_branch(spark, texts):
    kept = simhash.drop_near_copies(spark.createDataFrame(rows_of(texts), SCHEMA))
    # One branch keeps the rows without near copies, the other one row of each component.
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 2


@pytest.mark.parametrize("block", [1 << 18, 7])
def test_trie_join_finds_all_links(monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(block)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(30)}
    prints |= {i for i in range(40)} | {(1 << 64) - 1 - i for i in range(9)}
    rows = sorted((rng.randrange(2), p) for p in prints)
    group, bits = np.array([g for g, _ in rows]), np.array([p for _, p in rows], np.uint64)
    label = simhash.trie_links(group, bits)
    for g in (0, 1):
        inside = {i: p for i, (h, p) in enumerate(rows) if h == g}
        assert {i: int(label[i]) for i in inside} == plain_components(inside)


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for result in (exact_dedup.mark_copies(docs), exact_dedup.drop_copies(docs), simhash.near_copies(docs), simhash.drop_near_copies(docs)):
        assert result.count() == 0
