"""The quality rules: statistics against a plain count, distances against numpy, and which texts go."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwise.llm import quality_rules as rules

SCHEMA = "doc_id long, text string, lang string, source string, words int, hashes string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up odd texts: NULL, empty, white space, repeats that overlap, touch and stand apart, repeated lines.
ODD = [None, "", " \n\t\x0b ", "a b c d e", "a b c d e f", "a " * 6, "a " * 50, "a b c d e a b c d e", "a b c d e x a b c d e y",
       "1 2 3 4 5 6 7 8 1 2 3 4 5 6 9 3 4 5 6 7", "x\n\n \ny\nx\nx \n", "é漢😀 <b> & $1 | #\x1c|", "LOUD words\n" * 3,
       " ".join(str(i % 9973) for i in range(30000))]


def statistics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {at + i for found in windows.values() if len(found) > 1 for at in found for i in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def prose(rng, n=120):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_statistics_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in enumerate(ODD)], SCHEMA)
    found = {r.doc_id: r for r in rules.judge_texts(docs).collect()}
    for i, text in enumerate(ODD):
        want = statistics(text)
        assert tuple(found[i][1:6]) == want, text and text[:40]
        assert found[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (found[i].base_failed and found[i].kept)


def test_outliers_go_and_normal_texts_stay(spark):
    rng, rows = random.Random(3), []
    for i in range(400):
        text, bad = prose(rng), i % 5 == 0  # A fifth of each group is bad, in one direction.
        text = " ".join(w + "$$$" for w in text.split()) if bad else text
        rows.append((i, text, None if i % 2 else "en", ["big", "big", "big", "small", None][i % 7 % 5], 1, "x"))
    rows += rows[:3]  # repeated rows
    found = rules.judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id % 5 > 0) for r in found)


@pytest.mark.parametrize("rows", [[], [(1, "one text of its own that has more than ten words in a row", None, None, 1, "x")]])
def test_empty_table_and_single_text(spark, rows):
    assert [r.kept for r in rules.judge_texts(spark.createDataFrame(rows, SCHEMA)).collect()] == [True] * len(rows)


def test_concentration_approaches_the_core(spark):
    rng = np.random.default_rng(1)
    good = rng.multivariate_normal([1, 2, 3, 4, 5], np.diag([1, 2, 3, 4, 5]) + 0.5, 4000)
    bad = rng.normal([30, 0, 0, 0, 0], 0.1, (800, 5))
    rows = spark.createDataFrame([(i, "g", *map(float, x)) for i, x in enumerate(np.vstack([good, bad]))],
                                 ["doc_id", "group", *rules.VECTOR])
    fitted = rules.normal_texts(rows)
    assert np.allclose(fitted.first()["shape"][:5], good.mean(axis=0), atol=0.3)
    distance = [r[0] for r in rows.join(fitted, "group").orderBy("doc_id").select(rules.squared_distance() / F.col("scale")).collect()]
    plain = np.einsum("ij,jk,ik->i", good - good.mean(axis=0), np.linalg.inv(np.cov(good.T)), good - good.mean(axis=0))
    assert np.corrcoef(distance[:4000], plain)[0, 1] > 0.98
    assert 0.7 < np.median(distance[:4000]) / np.median(plain) < 1.2 and min(distance[4000:]) > rules.CHI2_LIMIT
