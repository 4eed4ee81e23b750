"""Corpus operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartwise.llm import (
    byte_bpe, components, exact_dedup, language_model, mixing, near_dedup, nearest, quality, sharding, token_counts,
    token_files, word_tokens,
)

WORDS = [f"word{i}" for i in range(400)]
# Made-up texts: empty, NULL, odd characters, special strings, repeats, and a very long one.
ODD = [None, "", " ", "Don't STOP, now!!", "é é  \n\n x", "a<|endoftext|>b <|endoftext|>", "漢字 😀\tı", "same text", "same text",
       "x" * 5000, " ".join(WORDS * 40), "1 23 ½ \x00 \x1c."]
SCHEMA = "doc_id long, text string, source string, digest string, rank int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 4 == 0 else f"s{i % 4}", "d", i) for i, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row[0]: row for row in df.collect()}


def test_token_counts_equal_the_library(docs, empty):
    spec = word_tokens.read_tokenizer("word_bpe_49k.json")
    library, found = word_tokens.load(spec), by_id(token_counts.token_counts(docs, spec, limit=3))
    for i, text in enumerate(ODD):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(found[i]) == (i, len((text or "").encode()), n, n > 3)
    assert token_counts.token_counts(empty, spec).count() == 0


def test_token_files_round_trip(docs, scratch_dir):
    spec = word_tokens.read_tokenizer("word_bpe_49k.json")
    library = word_tokens.load(spec)
    manifest = token_files.write_token_files(docs, spec, f"{scratch_dir}/tokens", end_id=2)
    rows = sorted(token_files.read_token_files(manifest, f"{scratch_dir}/tokens").collect())
    want = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in ODD]
    assert [(r.doc_id, r.n_tokens) for r in rows] == [(i, len(ids)) for i, ids in enumerate(want)]
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]
    for name in os.listdir(f"{scratch_dir}/tokens"):
        if name.endswith(".zst"):
            with open(f"{scratch_dir}/tokens/{name}", "rb") as file:
                for key, ids in token_files.TokenFile(file).documents(wanted=[3, 10]):
                    assert ids.tolist() == want[key]


def test_damaged_frame_is_noticed(tmp_path):
    path = tmp_path / "one.zst"
    with open(path, "wb") as sink:
        writer = token_files.TokenFileWriter(sink, 2)
        writer.add(1, np.arange(50))
        writer.finish()
    data = bytearray(path.read_bytes())
    data[20] ^= 1
    path.write_bytes(data)
    with open(path, "rb") as source, pytest.raises(Exception):
        list(token_files.TokenFile(source).documents())


def test_byte_bpe_equals_the_library(docs):
    spec = word_tokens.read_tokenizer("byte_bpe_50k.json")
    library, found = word_tokens.load(spec), by_id(byte_bpe.encode_and_decode(docs, spec))
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].ids == ids and found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_shards_are_even_and_gapless(spark, empty):
    rows = sharding.shard_documents(spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("t").alias("text")), 7).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 1003 and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    assert len({(r.shard, r.slot) for r in rows}) == 1003 and all(0 <= r.slot < sizes[r.shard] for r in rows)
    assert sharding.shard_documents(empty, 7).count() == 0


def test_overflow_walks_clockwise():
    # Cell 0 is too full for shard 0: the next shards clockwise take the rest.
    assert sharding.settle([5, 1, 0], [0, 1, 2], [2, 2, 2]) == [
        (0, 0, 2, 0, 0), (1, 0, 1, 1, 0), (0, 2, 3, 1, 1), (0, 3, 5, 2, 0)]


def test_quality_learns_and_scores_odd_texts(spark, docs, empty):
    good = [" ".join(np.random.default_rng(i).choice(WORDS, 60)) for i in range(150)]
    texts = good + ["buy now " * 30 + str(i) for i in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    scored = quality.quality_scores(table, labels).collect()
    assert all(r.predicted == (r.doc_id < 150) for r in scored if r.held_out) and any(r.held_out for r in scored)
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(docs, labels).collect())
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.keep_good(empty, labels).columns == empty.columns


def test_language_model_counts(docs):
    rows = by_id(language_model.language_scores(docs))
    split = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [None] for t in ODD]
    counts = Counter(w for i, ws in enumerate(split) if not rows[i].held_out for w in ws)
    total = sum(counts.values())
    for i, words in enumerate(split):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(words)
        assert rows[i].train_tokens == total and math.isfinite(rows[i].score)


def test_language_scores_equal_a_plain_backoff_model(spark):
    """Every pair of words counts, whether its arc is broadcast or looked up."""
    rng = np.random.default_rng(5)
    names = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(names, 12, p=np.arange(60, 0, -1) / 1830)) + f" once{i}" * (i % 3) for i in range(80)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn(
        "learn", ~language_model.held_out())
    learnt = {r.doc_id for r in table.where("learn").collect()}
    words = [t.split() + ["</s>"] for t in texts]
    single = Counter(w for i in learnt for w in words[i])
    total, once = sum(single.values()), sum(n == 1 for n in single.values())
    kind = {w: w if n > 1 else "<rare>" for w, n in single.items()}  # words seen once continue as one class
    after = Counter((a, kind[b]) for i in learnt for a, b in zip(["</s>"] + words[i], words[i]))
    classes = Counter()
    for w, n in single.items():
        classes[kind[w]] += n
    unseen = (once + 1) / (max(once, 1) + once + 2)

    def chance(a, b):
        b_kind = kind.get(b, "<rare>")
        short = (classes[b_kind] + (b_kind in ("<rare>", "</s>"))) / (total + 2)
        share = 0.8 * single[a] ** -0.2 if single[a] else 1
        out = share * short + (1 - share) * after[a, b_kind] / max(single[a], 1)
        return out if b_kind != "<rare>" else out * ((1 - unseen) / max(once, 1) if b in single else unseen)

    for hot in (language_model.HOT_PAIR, 0.01, 1.0):
        rows = by_id(language_model.score_texts(table, hot_pair=hot))
        for i, text in enumerate(words):
            assert rows[i].score == pytest.approx(
                sum(math.log10(chance(a, b)) for a, b in zip(["</s>"] + text, text))), (hot, i)


def test_language_model_reads_long_texts_in_lanes():
    vocabulary = language_model.Vocabulary(np.array([5, 9], np.uint64), np.array([6, 3]), np.array([2, 3]), 4, 12, 3, 3, 0)
    model = language_model.build_automaton(np.array([1 * 4 + 2, 2 * 4 + 3, 2 * 4 + 1]), np.array([3, 2, 2]), vocabulary)
    token = np.random.default_rng(0).integers(0, 4, 1000)
    weights, failed = model.step(np.append(language_model.END, token[:-1]), token)
    found = model.score(token, np.array([0, 1000]))
    assert found[0][0] == pytest.approx(weights.sum()) and (found[1] == failed).all()


def test_language_scores_without_training_texts(spark):
    held = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 7 == 2)
    row = language_model.language_scores(spark.createDataFrame([(held, "two words")], "doc_id long, text string")).first()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (True, 3, 0, 0)
    assert row.base_score == 0 and math.isfinite(row.score)
    assert language_model.language_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("clash", [False, True])
def test_exact_copies(docs, empty, clash):
    digest = F.lit("all texts share it") if clash else None
    rows = by_id(exact_dedup.find_copies(docs, digest=digest))
    assert {i for i, r in rows.items() if not r.kept} == {0, 7} and rows[0].keep_id == 1 and rows[7].keep_id == 8
    assert rows[8].group_size == 2 and rows[9].group_size == 1
    assert rows[3].text_sha256 == hashlib.sha256(ODD[3].encode()).hexdigest()
    assert exact_dedup.find_copies(empty).count() == 0


def test_repeated_rows_leave_one(docs):
    left = exact_dedup.drop_copies(docs.unionByName(docs))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 11]


@pytest.mark.parametrize("sizes", [
    {"a": 500, None: 200}, {None: 100, "a": 500}, {"a": 1, "b": 900, "c": 50, None: 300}, {"a": 0, "b": 10}, {"a": 7}])
def test_targets_equal_sharing_in_turns(spark, sizes):
    """Share by weight; whoever has more than twice its size stops there; repeat with the rest."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1, 5]))
    left, rest, want = dict(weights), 1.5 * sum(sizes.values()), {}
    while left:
        level = rest / sum(left.values())
        over = [s for s in left if level * left[s] > 2 * sizes[s]]
        for s in over or list(left):
            want[s] = 2 * sizes[s] if over else level * left[s]
            rest -= want[s]
            del left[s]
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1), 1.5, 2.0).collect()}
    assert found == pytest.approx(want)


@pytest.mark.parametrize("at_once", [1, 2000])
def test_rows_are_selected_by_their_place(spark, scratch_dir, monkeypatch, at_once):
    monkeypatch.setattr(exact_dedup, "BITMAPS_AT_ONCE", at_once)
    spark.range(70000).selectExpr("id AS doc_id", "string(id % 40000) AS text", "1 AS _metadata").repartition(2).write.parquet(f"{scratch_dir}/x")
    docs = spark.read.parquet(f"{scratch_dir}/x")
    places = docs.where("doc_id % 3 = 0").select(exact_dedup.place(docs).alias("place"))
    assert exact_dedup.select_places(docs, places, listed=True).where("doc_id % 3 = 0").count() == 23334
    left = exact_dedup.select_places(docs, places, listed=False)
    assert left.count() == 46666 and left.where("doc_id % 3 = 0").count() == 0 and left.columns == docs.columns
    assert exact_dedup.drop_copies(docs).agg(F.count("*"), F.min("doc_id")).first() == (40000, 30000)


def test_near_copies_are_grouped(spark, docs, empty):
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(WORDS, 200)) for _ in range(20)]
    changed = texts[0].split()
    changed[50] = "new"
    texts += [" ".join(changed), texts[1], " ".join(texts[2].split()[:100] + texts[3].split()[:100])]
    rows = by_id(near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    groups = {i: r.group_id for i, r in rows.items()}
    assert groups[20] == 0 and groups[21] == 1 and len(set(groups.values())) == 21
    assert rows[0].n_links == 1 and sum(r.kept for r in rows.values()) == 21
    assert len(by_id(near_dedup.near_copies(docs))) == len(ODD) and near_dedup.near_copies(empty).count() == 0


def test_every_edited_copy_joins_its_original(spark):
    random = np.random.default_rng(3)
    original = [f"word{i}" for i in range(200)]  # made up for the test, as are its copies
    texts = [" ".join(original)]
    for copy in range(300):
        words = list(original)
        for at in random.choice(200, 3, replace=False):
            words[at] = f"edit{copy}-{at}"
        texts.append(" ".join(words))
    idf = near_dedup.Idf(np.empty(0, np.uint64), np.empty(0), 1)
    keys = near_dedup.band_keys(near_dedup.weighted_shingles(pa.array(texts), idf))
    meet = np.flatnonzero((keys[0] == keys[1:]).any(axis=1)) + 1
    rows = by_id(near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert len(meet) > 250 and all(rows[i]["group_id"] == 0 for i in [0, *meet.tolist()])


def test_parts_of_a_bucket_compare_every_pair(spark, monkeypatch):
    random = np.random.default_rng(4)
    texts = [" ".join(f"w{i}" if random.random() > 0.03 else f"x{copy}" for i in range(60)) + f" end{copy}" for copy in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = near_dedup.common_words(table)
    shingles = near_dedup.weighted_shingles(pa.array(texts), idf)
    keys = near_dedup.band_keys(shingles)
    meet = (keys[:, None] == keys).any(axis=2) & ~np.eye(150, dtype=bool)
    one, two = np.nonzero(meet)
    pairs = near_dedup.weighted_jaccard(*(near_dedup.weighted_shingles(pa.array([texts[i] for i in x]), idf) for x in (one, two)))
    links = np.bincount(one[pairs >= 0.6], minlength=150)
    for small, part in ((1000, 1024), (2, 1024), (2, 20)):
        monkeypatch.setattr(near_dedup, "SMALL", small)
        monkeypatch.setattr(near_dedup, "PART", part)
        rows = by_id(near_dedup.near_copies(table, threshold=0.6))
        assert [rows[i]["n_links"] for i in range(150)] == links.tolist()


def test_weighted_jaccard_equals_brute_force():
    idf = near_dedup.Idf(np.empty(0, np.uint64), np.empty(0), 1)
    a, b = "a b c d e f a b c d e", "a b c d e f g"

    def shingles(text):
        words = text.split()
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    x, y = shingles(a), shingles(b)
    found = near_dedup.weighted_jaccard(*(near_dedup.weighted_shingles(pa.array([t]), idf) for t in (a, b)))
    assert found[0] == pytest.approx(sum((x & y).values()) / sum((x | y).values()))


def test_components_of_a_chain(spark):
    links = spark.range(30).where("id != 12").select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = by_id(components.connected_components(links))
    assert {r.component for i, r in found.items() if i <= 12} == {0} and {r.component for i, r in found.items() if i > 12} == {13}


def test_a_block_holds_few_similarities_at_once():
    random = np.random.default_rng(6)
    own, asking = random.normal(size=(2000, 8)), random.normal(size=(20_000, 8))
    vectors = pa.table({"leaf": np.arange(2000) % 16, "key": [f"v{i}" for i in range(2000)], "vector": list(own)})
    queries = pa.table({"leaves": [list(range(16))] * 20_000, "query": [f"q{i}" for i in range(20_000)], "vector": list(asking)})
    tracemalloc.start()
    found = nearest.best_of_block(vectors, queries, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 6 * 20_000 and peak < 20_000 * 2000 * 8 / 2


@pytest.mark.parametrize("group", [nearest.GROUP, 40])
def test_nearest_equals_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(nearest, "GROUP", group)
    random = np.random.default_rng(1)
    rows = [(i, random.normal(size=8).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]  # copies of one vector
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table.where("vec_id % 50 = 0"), share=1.0).collect()
    x = nearest.unit(np.array([v for _, v in rows[:320]]))
    for query in range(0, 320, 50):
        near = np.round(x @ x[query], 12)
        near[query] = -2
        assert [r.vec_id for r in sorted(found) if r.query_id == query] == np.lexsort((np.arange(320), -near))[:5].tolist()
    assert nearest.nearest(table.limit(0), table.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', int(1 + id % 9))").alias("text"),
                                     F.expr("case when id % 3 = 0 then null when id % 30 = 1 then 'a' else 'b' end").alias("source"))
    rows = mixing.mix_sources(table).collect()
    total = sum(r["size"] for r in rows)
    targets = {r.target: r.source_size for r in rows}
    assert sum(targets) == pytest.approx(1.5 * total) and all(t <= 2 * s + 1e-6 for t, s in targets.items())
    for target in targets:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 9
    assert all(r.taken <= 2 * r["size"] for r in rows) and sorted(rows) == sorted(mixing.mix_sources(table).collect())
    assert mixing.mix_sources(docs).count() == len(ODD) and mixing.mix_sources(empty).count() == 0
    assert mixing.take_mix(docs).columns == docs.columns
