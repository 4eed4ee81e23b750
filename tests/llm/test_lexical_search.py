"""Ranked search against scoring every document by the plain formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from chartwise.llm import lexical_search

DOCS = "doc_id long, text string, terms string, length int, score int"
ITEMS = "item_id long, text string, item int"


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, k=10):
    held = [(i, Counter(terms(t))) for i, t, *_ in docs if terms(t)]
    total, df = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * len(held) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in terms(text) if t in c), -2**63 if i is None else i, i))
        rows |= {(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1) if s < 0}
    return rows


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: odd ones, many copies, and prose of few words so that scores tie."""
    rng = random.Random(5)
    odd = [None, "", " !? ", "ÉCOLE école Straße", "İI ı\x00K", "42 4 2", "alpha " * 3000, "漢字,漢 字"]
    texts = odd + ["alpha beta gamma"] * 40 + [" ".join(rng.choices("alpha beta gamma delta eps zeta eta".split(), k=rng.randint(1, 30)))
                                               for _ in range(300)]
    rng.shuffle(texts)
    return [(i * 3 % 1001, t, "x", 1, 2) for i, t in enumerate(texts)] + [(None, "delta delta", "x", 1, 2), (7, "eta", "x", 1, 2), (7, "eta", "x", 1, 2)]


QUERIES = [(1, "Alpha beta"), (2, None), (3, ""), (4, "eta eta eta zeta"), (5, "école İI 42 漢"), (6, "unknown words"), (8, "delta"), (9, "gamma, GAMMA beta eps")]


@pytest.mark.parametrize("items_per_pass", [2000, 3])
def test_ranks_equal_scoring_everything(spark, corpus, monkeypatch, items_per_pass):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", items_per_pass)
    docs = spark.createDataFrame(corpus, DOCS).repartition(2)
    asked = spark.createDataFrame([(*q, 0) for q in QUERIES] + [(8, "delta", 0)], ITEMS)
    found = lexical_search.rank_documents(docs, asked).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(corpus, QUERIES), key=str)


def test_small_indexes_give_the_same_best(corpus):
    """One heap carried over blocks of documents finds what a single index finds."""
    rng = np.random.default_rng(2)
    docs, words = np.repeat(np.arange(400), 5), np.tile(np.arange(5), 400)
    impacts = rng.integers(0, 6, 2000) * 10
    query, times = np.array([0, 2, 3, 9]), np.array([1, 2, 1, 4])
    score = Counter()
    for d, w, s in zip(docs, words, impacts):
        score[int(d)] += int(s) * {0: 1, 2: 2, 3: 1}.get(int(w), 0)
    want = sorted(((s, -d) for d, s in score.items()), reverse=True)[:7]
    for size in (400, 57):
        found = []
        for start in range(0, 400, size):
            part = (docs >= start) & (docs < start + size)
            ids = np.arange(start, min(start + size, 400))
            lexical_search.RangeIndex(ids, docs[part] - start, words[part], impacts[part]).search(query, times, 7, found)
        assert sorted(found, reverse=True) == want


def test_empty_tables(spark, corpus):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert lexical_search.rank_documents(no_docs, spark.createDataFrame([(1, "a", 0)], ITEMS)).count() == 0
    assert lexical_search.rank_documents(spark.createDataFrame(corpus[:5], DOCS), no_items).count() == 0
