"""The filter audit against a plain count that applies the filters one by one."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np

from chartwise.llm import filter_audit

PLAIN = " ".join(f"w{i}" for i in range(60))
# Made-up documents: NULL and empty texts and sources, copies across sources, a repeated row, a NULL id.
ROWS = [(5, PLAIN, "a"), (3, PLAIN, "b"), (9, PLAIN, "a"), (9, PLAIN, "a"), (1, None, None), (2, "", ""), (4, "SHOUT $$ now", "a"),
        (6, "word " * 80, "b"), (7, "word " * 80, "b"), (8, PLAIN + " #1", "b"), (10, PLAIN.upper(), None), (11, "é\x0b \x1c漢", "a"),
        (None, "no id", "a"), (12, "no id", "b"), (13, PLAIN * 300, "b")]
LABELS = [(3, 1, 0), (5, 1, 1), (9, 0, 1), (7, 1, 0), (7, 1, 0), (4, 0, 1), (99, 1, 1), (2, None, None)]


def expected():
    words = re.compile(r"[^\x20\x09-\x0D]+")
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    rank = {i: -1 if i is None else i for i, _, _ in ROWS}

    def fails(i, text):
        w = words.findall(text)
        return {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any((t or "") == text and rank[j] < rank[i] for j, t, _ in ROWS)}

    docs = [(i, s or "", fails(i, t or "")) for i, t, s in ROWS]
    rows, shapley = {}, {}
    for part in {s for _, s, _ in docs}:
        here = [(i, f) for i, s, f in docs if s == part]
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                failing = [f for _, f in here if f[name]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_every_step_equals_filtering_in_turn(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "doc_id long, text string, source string, failed int, digest string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected()
    assert len(found) == 3 * 120 * 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
    one = spark.createDataFrame([(1, PLAIN, "a")], "doc_id long, text string, source string")
    assert {r.kept for r in filter_audit.audit_filters(one, labels).collect()} == {1}


def test_walk_equals_counting_each_subset():
    rng = np.random.default_rng(4)
    failed, counts = rng.permutation(64)[:40], rng.integers(0, 90, (40, 2))
    states = filter_audit.survivors(failed, counts, 6)
    for subset in range(64):
        assert states[subset].tolist() == counts[(failed & subset) == 0].sum(axis=0).tolist()
