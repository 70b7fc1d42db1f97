"""Mixing, packing, scores, secrets, surrogates and page text against plain Python."""

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docweave.llm import backoff, mixing, packing, ranking, secret_scan, site_style, surrogates, target_ratio
from docweave.llm.tokens import document_ids

SCHEMA = "doc_id long, text string, source string, words int, found int, step int, size int"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(90)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 9, 10, 60, 300]))) for _ in range(150)]
    texts += [None, "", "  \n", "a  b\n\nc\n", "x " * 5000, texts[0], texts[0]]
    every = [(i, t, rng.choice(["s0", "s0", "s0", "s1", "s2", None])) for i, t in enumerate(texts)]
    return [*every, every[3]]


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_mixing_reaches_capped_targets(spark, rows):
    docs = table(spark, rows)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    source_of, sizes = {i: s for i, _, s in rows}, Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    names = sorted((s for s in sizes if s), key=str) + [None]
    weights, targets, open_ = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, set(names)
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            break
        targets |= {s: 3 * sizes[s] for s in over}
        open_ -= over
    targets |= share
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(targets[source_of[r.doc_id]]) and r.source_size == sizes[source_of[r.doc_id]]
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[source_of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.05 * sum(sizes.values()) for s in names)
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_packed_pieces_rebuild_every_document(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack(table(spark, rows), path, window=64).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids.tolist(), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[i])
        if i != 3:
            assert [x for _, part, _ in own for x in part] == ids
        assert sum(len(part) for _, part, _ in own) == len(ids) * (2 if i == 3 else 1) and {n for *_, n in own} == {len(ids)}
    lengths = []
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) == 64 and sum(n < 64 for n in lengths) <= 8


@pytest.mark.parametrize("splits", [1, 8])
def test_windows_hold_every_source_in_proportion_when_the_input_is_ordered_by_source(spark, monkeypatch, splits):
    monkeypatch.setattr(packing, "PARTITION_TOKENS", 500_000)
    monkeypatch.setattr(packing, "BUFFERED", 30_000)
    texts = [(i, "a b c d " * (5 + i % 30), ("s", "t", None)[i // 3000]) for i in range(9000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string").coalesce(1)
    docs = docs if splits == 1 else docs.repartitionByRange(splits, "doc_id")
    windows = defaultdict(Counter)
    for r in packing.pack(docs, window=512).collect():
        windows[r.sequence_id][r.source] += r.length
    total = sum(windows.values(), Counter())
    whole = [w for w in windows.values() if sum(w.values()) == 512]
    near = [all(abs(w[s] / 512 - total[s] / total.total()) < 0.1 for s in total) for w in whole]
    assert len(whole) > 1000 and sum(near) >= 0.95 * len(near)


def test_opening_credits_follow_from_earlier_partitions(spark):
    rng = random.Random(3)
    tokens = {(p, s): rng.randint(1, 99) for p in range(6) for s in [None, *(f"s{i}" for i in range(1500))] if rng.random() < 0.7}
    counts = spark.createDataFrame([(p, s, n) for (p, s), n in tokens.items()], "part int, source string, tokens long")
    by_part, by_source = Counter(), Counter()
    for (p, s), n in tokens.items():
        by_part[p] += n
        by_source[s] += n
    got = packing.opening_credits(counts).collect()
    assert len(got) == len(tokens)
    for r in got:
        share = by_source[r.source] / by_source.total()
        own = sum(tokens.get((p, r.source), 0) for p in range(r.part))
        assert r.share == pytest.approx(share)
        assert r.credit == pytest.approx(share * sum(by_part[p] for p in range(r.part)) - own, abs=1e-6)


def test_token_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for text in ["", " ", "a  b\n\n c", "it's É ½ 中文 \t x y", "don't  stop\n", "1234 5,6!!", "a <|endoftext|> b<|endoftext|>"]:
        assert document_ids(path, text, 1).tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores(spark, rows, order):
    words = [(t or "").lower().split() for _, t, _ in rows]
    grams = [Counter(tuple(w[i : i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total, corpus = sum(grams, Counter()), sum(map(len, words))

    def score(w, own):
        def value(context, word):
            n = total[(*context, word)] - own[(*context, word)]
            if not context:
                return max(n, 0.5) / max(corpus - len(w), 1)
            return n / (total[context] - own[context]) if n else 0.4 * value(context[1:], word)
        return sum(math.log10(value(tuple(w[max(0, i - order + 1) : i]), x)) for i, x in enumerate(w)) / len(w) if w else None

    expected = sorted((i, len(w), score(w, g)) for (i, *_), w, g in zip(rows, words, grams))
    got = sorted(tuple(r) for r in backoff.backoff_scores(table(spark, rows), order).collect())
    for a, b in zip(got, expected, strict=True):
        assert a[:2] == b[:2] and (a[2] is None) == (b[2] is None) and (a[2] is None or a[2] == pytest.approx(b[2]))


def test_backoff_tells_chained_word_pairs_from_text(spark):
    # Every pair of words in the last text is common, no three in a row are.
    texts = ["a b c d", "x b y d", "a b c d", "x b y d", "a b y d"]
    got = {r.doc_id: r.score for r in backoff.backoff_scores(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert got[4] < min(got[0], got[1]) - 0.05


def test_backoff_asks_for_long_ngrams_only_where_both_shorter_ones_are_shared():
    doc, hashes = np.array([0, 0, 0, 0, 1, 1, 1]), np.array([5, 9, 5, 7, 9, 5, 5], np.uint64)
    # Of all documents together, with another batch: 9 four times, 5 five times, 7 once.
    answered = pd.DataFrame({"part": [1, 0], "sums": [backoff._packed(np.array(x, np.uint64)) for x in ([4], [5, 1])]})
    others = backoff._elsewhere(hashes, doc, np.ones(7, bool), answered)
    assert others.tolist() == [3, 3, 3, 0, 3, 3, 3]
    ends = np.array([False, True, True, True, False, True, True])
    assert backoff._both_shared(others, ends).tolist() == [False, True, True, False, False, True, True]


def test_ranking_separates_held_out_marks(spark, rows):
    docs = [(i, t if i % 2 else (t or "x").upper().replace(" ", "!! "), s) for i, t, s in rows if size(t) > 5]
    marks = spark.createDataFrame([(i, bool(i % 2)) for i, *_ in docs if i % 5] + [(None, True), (1, None)], "id long, good boolean")
    scores = {r.doc_id: r.score for r in ranking.rank(table(spark, docs + [(999, None, None)]), marks).collect()}
    assert all((s >= ranking.CUT) == bool(i % 2) for i, s in scores.items() if i != 999) and 0 <= scores[999] <= 1
    untaught = ranking.rank(table(spark, docs), marks.where("good")).collect()
    assert {r.score for r in untaught} == {0.5}


def test_ranking_learns_from_every_marked_pair(spark):
    rng = random.Random(8)
    good = np.array([i % 3 > 0 for i in range(300)])
    shout = [0.3 if g else 0.5 for g in good]
    texts = [" ".join(rng.choice(["W!", "7", "| X"]) if rng.random() < p else rng.choice("abcdef") for _ in range(rng.randint(5, 60))) for p in shout]
    marks = spark.createDataFrame([(i, bool(g)) for i, g in enumerate(good)], "id long, good boolean")
    weights, cut = ranking.learn(table(spark, [(i, t, "s") for i, t in enumerate(texts)]), marks)
    x = np.array([ranking.features(t) for t in texts])
    gaps = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    slope = 1e-4 * weights - gaps.T @ (1 / (1 + np.exp(gaps @ weights))) / len(gaps)
    assert np.abs(slope).max() < 2e-5
    errors = lambda at: ((x @ weights > at) != good).sum()
    assert errors(cut) == min(errors(s + 1e-9) for s in [-99, *(x @ weights)])


def test_counts_of_quality_rules(spark):
    base = " ".join(f"v{i}" for i in range(40))
    texts = [None, "", "a b c", base, base + " " + base, base + "\nv1 v2\n\nv1 v2\n v9 #$ |", "a " * 30, " ".join("abcde" * 2) + " x y z a b c d e"]
    got = target_ratio.judge(table(spark, [(i, t, "s") for i, t in enumerate(texts)]), spark.createDataFrame([(3,), (4,)], "id long"))
    for r in got.collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        many = Counter(runs)
        repeated = len({i + k for i, run in enumerate(runs) if many[run] > 1 for k in range(5)})
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), repeated)
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 10 or 100 * repeated > 20 * len(w)) and not (r.base_failed and r.kept)


def test_secrets(spark):
    # Credentials made up for the test.
    random_value = "Zk3vQ9xLr7TfB2mWc8YpHs5N"
    texts = [
        f'é token = "{"0a1b2c3d" * 5}" and PassWord:short1', "AKIA" + "Q7" * 8 + " api-key apikey='abcdefgh.1'", f"see {random_value} here",
        "word " * 50 + "123e4567-e89b-12d3-a456-426614174000", None, "", "thonerstandingwithoutanydigits " * 3,
    ]
    got = {r.doc_id: r for r in secret_scan.find_secrets(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    found = lambda i, part: [(secret_scan.KINDS[s.kind], texts[i][s.start : s.end]) for s in got[i][part]]
    assert found(0, "known") == [("assign", f'token = "{"0a1b2c3d" * 5}'), ("hex", "0a1b2c3d" * 5)]
    assert found(1, "known") == [("access", "AKIA" + "Q7" * 8), ("assign", "apikey='abcdefgh.1")]
    assert found(2, "added") == [("entropy", random_value)]
    assert not any(got[i].known or got[i].added for i in (3, 4, 5, 6))


def test_base_secrets_equal_plain_search(spark):
    # Credentials made up for the test.
    rng = random.Random(11)
    pieces = ["token=", "Secret : '", "api_key\": \"", "AKIA", "AKIAQ7Q7Q7Q7Q7Q7", "0a1b2c3d" * 4, "0a1b2c3d" * 5, "é", " ", " ", "\n", "abcd1234", "x", "Zk3vQ9xLr7TfB2mWc8YpHs5N"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([3, 40, 900]))) for _ in range(60)]
    forms = [(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, 1, 8),
             (r"AKIA[A-Z0-9]+", 0, 0, 16), (r"[0-9a-f]+", 0, 0, 32)]
    got = {r.doc_id: r for r in secret_scan.find_secrets(table(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        known = sorted((m.start(), kind, m.end()) for kind, (form, flags, group, least) in enumerate(forms)
                       for m in re.finditer(form, text, flags) if len(m[group]) >= least)
        assert [(s.start, s.kind, s.end) for s in got[i].known] == known
        assert all(text[s.start : s.end] == s.value and not any(a < s.end and s.start < b for a, _, b in known) for s in got[i].added)
        candidates = re.finditer(secret_scan.CANDIDATE, text)
        free = [m.start() for m in candidates if not any(a < m.end() and m.start() < b for a, _, b in known)]
        assert {s.start for s in got[i].added} <= set(free)


def test_secrets_take_time_in_proportion(spark):
    def seconds(n):
        # Credentials made up for the test.
        text = " ".join(f"{i:08x}" * 5 + " " + f"Zk3vQ9xLr7TfB2mW{i:08d}" for i in range(n))
        start = time.perf_counter()
        row = secret_scan.find_secrets(table(spark, [(0, text, "s")])).first()
        assert len(row.known) == n
        return time.perf_counter() - start

    seconds(10)
    assert seconds(20000) < 8 * max(1, seconds(5000))


def test_window_entropy(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc1", k=30)), "a" * 25, "abcdefghijklmnopqrst", "ab" * 20, "short"]

    def entropy(text):
        windows = [Counter(text[i : i + 20]) for i in range(len(text) - 19)]
        return max((-sum(c / 20 * math.log2(c / 20) for c in w.values()) for w in windows), default=0.0)

    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secret_scan.window_entropy(F.col("t")).alias("h"))
    assert {r.t: pytest.approx(r.h, abs=1e-9) for r in frame.collect()} == {t: entropy(t) for t in texts}


def test_surrogates(spark, monkeypatch):
    # Personal data made up for the test.
    texts = [
        "write to ann.lee.07@mail1.example.com or ANN.LEE.07@MAIL1.EXAMPLE.COM!", "+1 (524) 555-7373 and 4532 0151 1283 0366, 10.0.200.7",
        "Frau Anna Schmidt met Mr. Brown and господин Иванов", None, "", "nothing here", "call +1 (524) 555-7373", "ann.lee.08@mail1.example.com",
    ]
    docs = table(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(3, None, "s")])
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [got[i].n_replaced for i in range(8)] == [2, 3, 3, 0, 0, 0, 1, 1] and [got[i].text for i in (3, 4, 5)] == [None, "", "nothing here"]
    first, second = re.findall(r"\S+@[\w.]+", got[0].text)
    assert first.upper() == second and first != "ann.lee.07@mail1.example.com" and re.fullmatch(r"\w{3}\.\w{3}\.\d\d@\w{4}\d\.\w{7}\.com", first)
    assert got[7].text != first and got[1].text[:17] == got[6].text[5:]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} and \d{4} \d{4} \d{4} \d{4}, \d+\.\d+\.\d+\.\d+", got[1].text)
    assert re.fullmatch(r"Frau \w+ \w+ met Mr\. \w+ and господин [А-Яа-я]+", got[2].text)
    assert got[2].text.split()[1] in surrogates.FIRST_NAMES["female", "latin"]
    numbers = spark.createDataFrame([("phone", f"{i:02d}") for i in range(60)], "kind string, form string")
    drawn = [r.surrogate for r in surrogates.surrogate_table(numbers, "key").collect()]
    assert len(set(drawn)) == 60 and not set(drawn) & {f"{i:02d}" for i in range(60)}


def test_surrogates_of_names_belong_together(spark):
    # Personal data made up for the test.
    texts = ["Mr John Michael Smith left. John Smith's car, SMITH and Smithson; Smith", "Mr Smith and Mr J. Smith", "Smith alone",
             "Ms Jane O'Brien The Second met Herr van Dyck", "Miss You"]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, [(i, t, "s") for i, t in enumerate(texts)]), "key").collect()}
    match = re.fullmatch(r"Mr (\w+) (\w+) (\w+) left\. (\w+) (\w+)'s car, (\w+) and Smithson; (\w+)", got[0].text)
    john, michael, smith, *later = match.groups()
    assert later == [john, smith, smith.upper(), smith] and len({john, michael, smith, "John", "Michael", "Smith"}) == 6
    assert re.fullmatch(rf"Mr {smith} and Mr [A-IK-Z]\. {smith}", got[1].text)
    assert re.fullmatch(r"Ms (?!Jane)\w+ (?!O'Brien)\w'\w+ The Second met Herr van (?!Dyck)\w{4}", got[3].text)
    assert (got[2].text, got[4].text) == ("Smith alone", "Miss You") and [got[i].n_replaced for i in range(5)] == [4, 2, 0, 2, 0]


@pytest.mark.parametrize("entity", [
    # Numbers made up for the test.
    "555 123 4567", "020 7946 0958", "1-800-555-1234", "06 12 34 56 78", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32",
    "1234 5678 9012 3456", "123 456 7890 1234",
])
def test_surrogates_of_numbers(spark, entity):
    got = surrogates.replace_personal_data(table(spark, [(1, f"call {entity}, on 01.02.2023 0.123456789", "s")]), "key").first()
    new = re.fullmatch(r"call (.*), on 01\.02\.2023 0\.123456789", got.text)[1]
    shape = lambda x: re.sub("[A-Z]", "A", re.sub(r"\d", "0", x))
    assert new != entity and shape(new) == shape(entity) and got.n_replaced == 1


def test_page_text(spark):
    def page(i, article, extra=""):
        return f"""<!DOCTYPE html><html><head><title>t</title><style>p{{x}}</style></head><body><header>Site</header><nav><a href="/a">n{i}</a></nav>
        <div class="ad">buy {i}</div>{extra}<article><h1>T{i}</h1><p><b>{article}<br><p>a &lt; b &amp;  c<script>var t="</p>";</script></p>
        <section class="comments"><p>nice {i}</p></section></article><div class="x9">Follow us</div><footer>&copy; {i}</footer>"""

    pages = [(i, f"http://Site.example/{i}", page(i, f"text {i}")) for i in range(6)]
    pages += [(6, "http://site.example/6", page(0, "text 0")), (7, "http://one.example/", "<div>only <i>t</i>ext</div><p>more"),
              (8, None, None), (9, "", ""), (10, "http://one.example/b", "<p title='unclosed>x 1 < 2</p>")]
    docs = spark.createDataFrame([(*p, 1, "c") for p in pages], "page_id long, url string, html string, host int, cut string")
    got = {r.page_id: r.text for r in site_style.main_text(docs).collect()}
    assert all(got[i] == f"T{i} text {i} a < b & c" for i in range(6)) and got[6] == got[0]
    assert (got[7], got[8], got[9], len(got)) == ("only text more", "", "", 11)


@pytest.mark.parametrize("source, text", [
    ('<p>one <svg class="i"/> two</p><p>three</p>', "one two three"),
    ("<p>one <svg title='a>b' /> two</p><svg><text>x</text></svg><p>three</p>", "one two three"),
    ("<title-bar>one</title-bar><svg-icon></svg-icon><p>two</p><title>x</title>", "one two"),
])
def test_page_text_after_empty_drawings_and_custom_elements(source, text):
    assert site_style.Page(source).text(frozenset()) == text


@pytest.mark.parametrize("source", [
    '<html><body class="has-sidebar"><p>one</p></body></html>', '<html class="notice-off"><body><p>one</p></body></html>',
    '<div class="elementor-widget-container"><p>one</p></div>', '<div class="header"><main><p>one</p></main></div>',
    '<div class="site-header">menu</div><div id="comments"><article class="comment">x</article></div><p>one</p>',
])
def test_names_of_ordinary_pages_keep_their_text(source):
    assert site_style.Page(source).text(None) == "one"


@pytest.mark.parametrize("piece", ['<a name="x">word ', "x <a ", "x <svg ", "<!x "])
def test_malformed_pages_take_time_in_proportion(piece):
    start = time.process_time()
    page = site_style.Page(piece * 40000)
    page.text(None)
    list(page.style_nodes())
    assert time.process_time() - start < 5


def test_surrogates_of_long_names_and_other_scripts(spark):
    # Made-up people.
    texts = ["Mr " + "Smith " * 20000, "Mr " + "Green House " * 10000, "Ms Παπαδοπούλου called. Mr Γιάννης Παππάς too."]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, [(i, t, "s") for i, t in enumerate(texts)]), "key").collect()}
    assert "Smith" not in found[0].text and len(found[0].text.split()) == 20001
    assert "Green" not in found[1].text and "House" not in found[1].text
    names = re.findall(r"M[rs] (\w+)(?: (\w+))?", found[2].text)
    assert len(names) == 2 and not set("Παπαδοπούλου Γιάννης Παππάς".split()) & set(found[2].text.split())
    assert all("\u0370" <= c <= "\u03ff" for pair in names for word in pair if word != "called" for c in word)


def test_empty_tables(spark):
    docs, ids = table(spark, []), spark.createDataFrame([], "id long, good boolean")
    results = [mixing.mix(docs), mixing.mixed_rows(docs), packing.pack(docs), backoff.backoff_scores(docs), ranking.rank(docs, ids),
               target_ratio.judge(docs, ids), secret_scan.find_secrets(docs), surrogates.replace_personal_data(docs, "key"),
               site_style.main_text(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)
