"""Reverse search, toxicity and spelling variants on small made-up rows, with NULLs, ties, repeated rows and clashing columns."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.llm import search, spellings, toxicity
from storelens.llm.text import highest, plain_terms
from tests.llm.test_corpus_operators import table, texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def test_plain_terms_of_a_part_of_a_batch():
    rows = pa.array(["skipped", "A-b É1", None, "", "x_Y\n日"])
    assert plain_terms(rows.slice(1)).to_pylist() == ["a b É1", "", "", "x y 日"]


def scores_by_hand(rows, asked):
    """All (key, score) above 0, best first."""
    docs = [(k, Counter(terms(t))) for k, t in rows]
    n, total = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    found = []
    for k, c in docs:
        long, score = 25 + 75 * sum(c.values()) * n // max(total, 1), 0
        for w in asked:
            if c[w]:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in d for _, d in docs) + 1)))
                score += weight * (10**9 * c[w] // (1000 * c[w] + 8 * long))
        found += [(k, score)] if score else []
    return sorted(found, key=lambda x: (-x[1], math.inf if x[0] is None else x[0]))


@pytest.mark.parametrize("block", [32 << 20, 8000])
def test_best_documents_equal_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(search, "INDEX_BYTES", block)
    monkeypatch.setattr(search, "_UPDATES", 50)
    rows = list(enumerate(texts(9)))
    rows += [(None, rows[1][1]), (5, rows[5][1]), (900, "Rare WORD"), (901, "rare word"), (902, "rare " * 5000)]
    items = [(1, rows[0][1]), (1, rows[0][1]), (2, "RARE the the"), (2, "word"), (3, None), (4, "nowhere"), (None, "rare-word"), (6, rows[3][1] * 20)]
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, rank int, score string").repartition(5)
    asked = spark.createDataFrame([(*i, 7) for i in items], "item_id int, text string, doc_id int")
    got = {}
    for r in search.best_documents(docs, asked, most=4).collect():
        got.setdefault(r.item_id, {})[r["rank"]] = (r.doc_id, r.score)
    for name in {i for i, _ in items}:
        best = scores_by_hand(rows, [w for i, t in set(items) if i == name for w in terms(t)])[:4]
        assert got.get(name, {}) == {k + 1: x for k, x in enumerate(best)}


def test_highest_rows_stay_below_the_limit(spark):
    df = spark.createDataFrame([(k, v) for k, v in enumerate([1] * 50 + [7] * 3 + [1000, 900])], "k int, v long")
    assert [sorted(r.v for r in highest(df, "v", most).collect()) for most in (1, 2, 4, 5, 54)] == [[1000], [900, 1000], [900, 1000], [7, 7, 7, 900, 1000], [7, 7, 7, 900, 1000]]
    assert highest(df, "v", 55).count() == 55 and highest(df.limit(0), "v", 5).count() == 0


def made_up_texts(n=900, seed=4):
    """Made-up words in sentences; every fifth text has one sentence with some form of the insult ``grobl``."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(3, 8))) for _ in range(300)]
    rows = []
    for k in range(n):
        lines = [" ".join(rng.choices(words, k=8)) for _ in range(rng.randint(1, 12))]
        if k % 5 == 0:
            at = rng.randrange(len(lines))
            lines[at] += f" Grobl{rng.choice(['en', 'ig', 'o', 'ische'])}{rng.choice('xyz')} " + rng.choice(words)
        rows.append((k, ". ".join(lines) + "!"))
    return rows


def test_toxic_sentences_are_found_from_document_labels(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows] + [(9001, None, "x", 0), (9002, "", "x", 0), (9003, "... !", None, 0)], "doc_id long, text string, toxic string, label int")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k, _ in rows[:600]] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxic_documents(docs, labels, F.col("doc_id") < 500).collect()}
    assert len(got) == len(rows) + 3
    for k, text in rows[500:]:
        assert (got[k].toxicity >= 0.7) == (k % 5 == 0)
        bad = [s.strip(" !") for s in text.split(".") if "Grobl" in s]
        assert [s.text.strip() for s in got[k].sentences] == bad
    blank = [got[k].toxicity for k in (9001, 9002, 9003)]
    assert blank == [blank[0]] * 3 and 0 <= blank[0] < 0.2


def test_noisy_or_by_hand():
    model = toxicity.Model(pa.array(["bad", "bad-"]), np.array([3.0, 2.0]), -2.0, 0.1)
    odds, total = toxicity.clean_logs(model, toxicity.read_sentences(pa.array(["A bad day. Badly! fine", None])))
    assert odds.tolist() == [1.0, 0.0, -2.0]
    clean = np.prod([1 / (1 + math.exp(z)) for z in odds]) * math.exp(-0.1)
    assert np.exp(-total).tolist() == pytest.approx([clean, math.exp(-0.1)])


def test_nothing_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.toxicity < 0.5 and r.sentences == [] for r in toxicity.toxic_documents(docs, labels, F.lit(True)).collect())
    assert toxicity.toxic_documents(docs.limit(0), labels, F.lit(True)).count() == 0


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


@pytest.mark.parametrize("longest", [40, 6, 1])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, longest):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(250)} | {"aaaa", "aaaaa", "x" * 3000, "x" * 2999 + "y"}
    uses = {w: rng.choice([2, 3, 30, 31, 400, 5000, 70_000]) for w in words}
    got = {r.word: tuple(r) for r in spellings.spelling_variants(spark.createDataFrame(list(uses.items()), "word string, n long"), longest=longest).collect()}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-uses[v], v)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if uses[f] >= 10 * uses[w]}
    assert len(got) == len(words)
    for w in words:
        root = w
        while root in form:
            root = form[root]
        assert got[w] == (w, form.get(w), root, uses[w], len(near[w]), uses.get(form.get(w)))


def test_words_and_their_typos_are_counted(spark):
    rows = texts(8) + ["Straßen-Straßen ÉTÉmatin×x naïvely日naïvely", "Abcdefg " * 40] * 20
    want, plain = Counter(), Counter()
    for k, t in enumerate(rows):
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            w = run.translate(LOWER)
            plain[w] += 1
            h = crc32(f"{k}:{w}".encode())
            want[w[: h % len(w)] + w[h % len(w) + 1 :] if h % 5 == 0 else w] += 1
    for typo_every, uses in ((5, want), (0, plain)):
        got = {r.word: r.n for r in spellings.count_words(table(spark, rows), 6, typo_every).collect()}
        assert got == {w: n for w, n in uses.items() if len(w) >= 6}


def test_no_words_give_no_variants(spark):
    assert spellings.spelling_variants(spellings.count_words(table(spark, [None, "", "a b"]))).count() == 0
    assert search.best_documents(table(spark, ["x"]).limit(0), spark.createDataFrame([(1, "x")], "item_id int, text string")).count() == 0
    assert search.best_documents(table(spark, ["x"]), spark.createDataFrame([], "item_id int, text string")).count() == 0
