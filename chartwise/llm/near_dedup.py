"""Group near copies by consistent weighted sampling of TF-IDF word shingles.

A text is a weighted set of five-word shingles. Improved consistent weighted
sampling (Ioffe 2010) draws samples that two texts share with a probability
equal to their weighted Jaccard similarity. Three samples make a band; all
pairs of texts that agree in a band are compared in full, and groups are the connected
components of the pairs whose similarity reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm import pieces as P
from chartwise.llm.components import connected_components
from chartwise.llm.staging import staged

SHINGLE, BANDS, ROWS = 5, 10, 3
RARE = 1e-2  # words in a smaller share of the texts all weigh the same
SLICE = 8 << 20
SMALL = 64  # buckets of up to so many texts are compared pair by pair
PART = 1024  # texts in a part of a larger bucket
CELLS = 4 << 20  # numbers held at once when parts are compared


def document_frequencies(docs: DataFrame) -> tuple[int, DataFrame]:
    """The number of texts, and in how many of them each word occurs (``word`` is its hash)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in P.text_slices(batches, max_bytes=SLICE):
            words = P.lower_words(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
            pairs = np.unique(words.codes * np.int64(len(texts)) + owner)
            times = np.bincount(pairs // len(texts), minlength=len(words.hashes))
            some = times > 0
            yield pa.RecordBatch.from_arrays([pa.array(words.hashes[some].view(np.int64)), pa.array(times[some])],
                                             ["word", "texts"])

    return docs.count(), docs.select("text").mapInArrow(count, "word long, texts long").groupBy("word").agg(
        F.sum("texts").alias("texts"))


class Idf:
    """Inverse document frequencies of the common words; all others share the largest."""

    def __init__(self, words: np.ndarray, texts: np.ndarray, total: int):
        order = np.argsort(words)
        self.words = np.append(words[order], np.uint64(2**64 - 1))
        self.most = 1 - np.log(RARE)
        self.values = np.append(1 + np.log(max(total, 1) / texts[order]), self.most)

    def of(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.values[at], self.most)


def common_words(docs: DataFrame) -> Idf:
    """Frequencies of words that at least ``RARE`` of all texts hold.

    There are at most (different words of an average text) / RARE of them,
    whatever the size of the corpus.
    """
    total, counted = document_frequencies(docs)
    rows = counted.where(F.col("texts") >= RARE * total).toArrow()
    return Idf(rows.column("word").to_numpy().view(np.uint64), rows.column("texts").to_numpy(), total)


class Shingles(NamedTuple):
    """Distinct shingles of each text with their weights; ``first`` the start of each text."""

    hashes: np.ndarray
    weights: np.ndarray
    first: np.ndarray


def weighted_shingles(text: pa.StringArray, idf: Idf) -> Shingles:
    """Each shingle weighs its count in the text times the mean idf of its words.

    A text of fewer than five words is one shingle; an empty one has none.
    """
    words = P.lower_words(text)
    counts = np.diff(words.first)
    number = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    at = P.ragged(words.first[:-1], number)
    stop = np.repeat(words.first[1:], number)
    owner = np.repeat(np.arange(len(text)), number)
    word_hash, word_idf = words.hashes[words.codes], idf.of(words.hashes)[words.codes]
    hashes, weight, held = np.zeros(len(at), np.uint64), np.zeros(len(at)), np.zeros(len(at))
    for k in range(SHINGLE):
        inside = at + k < stop
        i = np.minimum(at + k, len(word_hash) - 1)
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, word_hash[i], np.uint64(0))
        hashes ^= hashes >> np.uint64(29)
        weight += np.where(inside, word_idf[i], 0)
        held += inside
    # Equal shingles of a text meet when sorted by text, then hash.
    order = np.lexsort((hashes, owner))
    hashes, owner, weight = hashes[order], owner[order], (weight / held)[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    times = np.diff(np.append(starts, len(hashes)))
    return Shingles(hashes[starts], weight[starts] * times, np.searchsorted(owner[starts], np.arange(len(text) + 1)))


def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the sampling variables r and c (Gamma(2,1)) and b (uniform)."""
    random = np.random.default_rng(7)
    size = 1 << 16
    return (random.gamma(2, 1, size).astype(np.float32), np.log(random.gamma(2, 1, size)).astype(np.float32),
            random.random(size).astype(np.float32))


def band_keys(shingles: Shingles) -> np.ndarray:
    """One 64-bit key per text and band; texts without shingles get zeros.

    A shingle's hash, mixed anew for each sample, picks its random variables
    from the tables. The sample is the shingle with the smallest ``a`` and its
    quantised weight ``t``.
    """
    r_of, c_of, b_of = _draws()
    texts = len(shingles.first) - 1
    keys = np.zeros((texts, BANDS), np.uint64)
    full = np.flatnonzero(np.diff(shingles.first))
    if not len(full):
        return keys
    starts, lengths = shingles.first[:-1][full], np.diff(shingles.first)[full]
    log_weight = np.log(shingles.weights).astype(np.float32)
    owner = np.repeat(np.arange(len(full)), lengths)
    odd = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    for sample, factor in enumerate(odd):
        pick = ((shingles.hashes * factor) >> np.uint64(48)).astype(np.int64)
        r, b = r_of[pick], b_of[pick]
        t = np.floor(log_weight / r + b)
        a = c_of[pick] - r * (t - b + 1)
        least = np.flatnonzero(a == np.minimum.reduceat(a, starts)[owner])
        chosen = shingles.hashes[least] * np.uint64(0xD6E8FEB86659FD93) + t[least].astype(np.int64).view(np.uint64)
        first = np.searchsorted(owner[least], np.arange(len(full)))
        drawn = np.minimum.reduceat(chosen, first)  # of equal ones, the same in every text
        band = keys[full, sample // ROWS] * np.uint64(0x9E3779B97F4A7C15) + drawn
        keys[full, sample // ROWS] = band ^ (band >> np.uint64(31))
    return keys


def weighted_jaccard(a: Shingles, b: Shingles) -> np.ndarray:
    """Similarity of text ``i`` of ``a`` and text ``i`` of ``b``: sum of minima over sum of maxima."""
    pairs = len(a.first) - 1
    hashes = np.concatenate([a.hashes, b.hashes])
    owner = np.concatenate([np.repeat(np.arange(pairs), np.diff(s.first)) for s in (a, b)])
    order = np.lexsort((hashes, owner))
    weights = np.concatenate([a.weights, b.weights])[order]
    hashes, owner = hashes[order], owner[order]
    both = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    shared = np.bincount(owner[both], np.minimum(weights[both], weights[both + 1]), pairs)
    total = np.bincount(owner, weights, pairs) - shared
    return np.divide(shared, total, out=np.zeros(pairs), where=total > 0)


def shared_weights(a: Shingles, b: Shingles) -> np.ndarray:
    """Sum of minima of each text of ``a`` (rows) with each text of ``b`` (columns).

    A shingle becomes one feature per different weight that it has, worth the
    step up from the weight below. The smaller of two weights is then the worth
    of the features that both texts hold. Features of many texts are summed as
    a matrix product, the others pair by pair.
    """
    rows, columns = len(a.first) - 1, len(b.first) - 1
    shared = np.zeros((rows, columns))
    if not len(a.hashes) or not len(b.hashes):
        return shared
    hashes, weights = np.concatenate([a.hashes, b.hashes]), np.concatenate([a.weights, b.weights])
    owner = np.concatenate([np.repeat(np.arange(len(s.first) - 1), np.diff(s.first)) for s in (a, b)])
    order = np.lexsort((weights, hashes))
    hashes, weights = hashes[order], weights[order]
    other = np.append(True, hashes[1:] != hashes[:-1])
    step = other | np.append(True, weights[1:] != weights[:-1])
    worth = weights[step] - np.where(other[step], 0, np.append(0, weights[step][:-1]))
    top = np.cumsum(step) - 1
    lowest = np.maximum.accumulate(np.where(other, top, 0))
    feature, entry = P.ragged(lowest, top - lowest + 1), np.repeat(order, top - lowest + 1)
    left = entry < len(a.hashes)
    feature_a, text_a = feature[left], owner[entry[left]]
    by_feature = np.argsort(feature[~left], kind="stable")
    feature_b, text_b = feature[~left][by_feature], owner[entry[~left]][by_feature]
    held_a, held_b = np.bincount(feature_a, minlength=len(worth)), np.bincount(feature_b, minlength=len(worth))

    common = held_a * held_b * 64 >= rows * columns
    place = np.cumsum(common) - 1
    dense_a, dense_b = common[feature_a], common[feature_b]
    at_a, worth_a, at_b = place[feature_a[dense_a]], worth[feature_a[dense_a]], place[feature_b[dense_b]]
    width = max(CELLS // (rows + columns), 1)
    for first in range(0, int(common.sum()), width):
        one, two = (at_a >= first) & (at_a < first + width), (at_b >= first) & (at_b < first + width)
        x, y = np.zeros((rows, width)), np.zeros((columns, width))
        x[text_a[dense_a][one], at_a[one] - first] = worth_a[one]
        y[text_b[dense_b][two], at_b[two] - first] = 1
        shared += x @ y.T

    few = ~dense_a & (held_b[feature_a] > 0)
    feature_a, text_a = feature_a[few], text_a[few]
    begin, times = np.searchsorted(feature_b, feature_a), held_b[feature_a]
    upto = np.append(0, np.cumsum(times))
    first = 0
    while first < len(times):
        last = max(int(np.searchsorted(upto, upto[first] + CELLS, "right")) - 1, first + 1)
        n = times[first:last]
        cell = np.repeat(text_a[first:last] * columns, n) + text_b[P.ragged(begin[first:last], n)]
        shared += np.bincount(cell, np.repeat(worth[feature_a[first:last]], n), rows * columns).reshape(rows, columns)
        first = last
    return shared


def similar_texts(a: Shingles, b: Shingles, threshold: float) -> np.ndarray:
    """Which texts of ``a`` (rows) are similar to which of ``b`` (columns)."""
    shared = shared_weights(a, b)
    sums = [np.bincount(np.repeat(np.arange(len(s.first) - 1), np.diff(s.first)), s.weights, len(s.first) - 1) for s in (a, b)]
    total = sums[0][:, None] + sums[1] - shared
    return np.divide(shared, total, out=np.zeros_like(shared), where=total > 0) >= threshold


def roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component in a symmetric table of links."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        reached = np.array([start] if root[start] < 0 else [], np.int64)
        while len(reached):
            root[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def bucket_members(distinct: DataFrame) -> DataFrame:
    """Texts that share a band key with another one: ``band, key, id, keys, parts``.

    ``parts`` is 0 in small buckets; larger ones are compared in so many parts.
    """
    bands = distinct.select("id", "size", F.posexplode("keys").alias("band", "key")).where("key != 0")
    parts = F.ceil(F.greatest(F.col("n") / PART, F.col("size") / (SLICE // 2))).cast("int")
    buckets = (bands.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).where("n > 1")
               .select("band", "key", F.when(F.col("n") > SMALL, parts).otherwise(0).alias("parts")))
    return bands.drop("size").join(buckets, ["band", "key"]).join(distinct.select("id", "keys"), "id")


def pairs_of_small_buckets(members: DataFrame) -> DataFrame:
    """All pairs ``a < b`` whose first common band key has a small bucket."""
    small = members.where("parts = 0")
    a = small.select("band", "key", F.col("id").alias("a"), F.col("keys").alias("keys_a"))
    b = small.select("band", "key", F.col("id").alias("b"), F.col("keys").alias("keys_b"))
    first = F.array_position(F.zip_with("keys_a", "keys_b", lambda x, y: x == y), True) - 1
    return a.join(b, ["band", "key"]).where(F.col("a") < F.col("b")).where(first == F.col("band")).select("a", "b")


def links_of_large_buckets(members: DataFrame, texts: DataFrame, idf: Idf, threshold: float) -> DataFrame:
    """Compare all pairs whose first common band key has a large bucket.

    Each two parts of a bucket meet in a group of their own. A group returns one
    row per text with similar ones: ``id``, the ``root`` of its component there
    and ``n_links``, as the links themselves grow with the square of the bucket.
    """

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        part, ids = group.column("part").to_numpy(), group.column("id").to_numpy()
        keys = group.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), BANDS)
        band = group.column("band")[0].as_py()
        text = group.column("text").combine_chunks().cast(pa.string())
        a = np.flatnonzero(part == part.min())
        b = np.flatnonzero(part == part.max())
        new = np.ones((len(a), len(b)), bool)
        for earlier in range(band):
            new &= keys[a, earlier][:, None] != keys[b, earlier]
        if group.column("low")[0] == group.column("high")[0]:
            new &= a[:, None] < b
        elif part.min() == part.max():  # the other part is empty
            new[:] = False
        a, b, new = a[new.any(axis=1)], b[new.any(axis=0)], new[new.any(axis=1)][:, new.any(axis=0)]
        linked = np.zeros((len(ids), len(ids)), bool)
        if len(a):
            one, two = (weighted_shingles(text.take(pa.array(x)), idf) for x in (a, b))
            linked[np.ix_(a, b)] = similar_texts(one, two, threshold) & new
        linked |= linked.T
        links = linked.sum(axis=1)
        some = links > 0
        return pa.table({"id": ids[some], "root": ids[roots(linked)][some], "n_links": links[some]})

    part = F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).cast("int")
    dealt = (members.where("parts > 0").withColumn("part", part).join(texts.withColumnRenamed("doc_id", "id"), "id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("band", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "part", "id", "keys", "text"))
    return dealt.groupBy("band", "key", "low", "high").applyInArrow(compare, "id long, root long, n_links long")


def near_copies(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts that are equal or similar, directly or through others.

    Returns one row per input row: ``doc_id, group_id`` (the group's smallest
    id), ``group_size`` in rows, ``n_links`` (similar other texts found for its
    text) and ``kept`` (true for one id of each group). A text without
    near copies is a group of its own. NULL and empty texts are equal to each
    other and similar to no other. Rows without an id are left out. Other
    columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    idf = common_words(texts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in P.text_slices(batches, max_bytes=SLICE):
            keys = band_keys(weighted_shingles(part, idf)).view(np.int64)
            digests = [xxhash.xxh3_128_digest(t.as_buffer() or b"") for t in part]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel())),
                 pc.binary_length(part).cast(pa.int64())],
                ["doc_id", "digest", "keys", "size"])

    signed = staged(texts.mapInArrow(sign, "doc_id long, digest binary, keys array<long>, size long"), "signatures")
    # Equal texts stand together as one; "id" is the smallest of them.
    distinct = staged(signed.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("size").alias("size")), "distinct-texts")
    members = staged(bucket_members(distinct), "bucket-members")
    pairs = staged(pairs_of_small_buckets(members), "candidate-pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in P.text_slices(batches, "text_a", max_bytes=SLICE // 2):
            right = batch.column("text_b").cast(pa.string())
            similar = weighted_jaccard(weighted_shingles(left, idf), weighted_shingles(right, idf))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar)],
                                             ["a", "b", "similarity"])

    involved = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
                      .unionByName(members.where("parts > 0").select(F.col("id").alias("doc_id"))).distinct(), "compared-texts")
    found = staged(texts.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts-to-compare")
    links = staged(pairs.join(found.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                   .join(found.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                   .mapInArrow(compare, "a long, b long, similarity double")
                   .where(F.col("similarity") >= threshold), "near-links")
    crowded = staged(links_of_large_buckets(members, found, idf, threshold), "links-of-large-buckets")
    groups = connected_components(links.select("a", "b").unionByName(crowded.where("id != root").select(
        F.least("id", "root").alias("a"), F.greatest("id", "root").alias("b"))))
    degree = (links.select(F.explode(F.array("a", "b")).alias("id"), F.lit(1).cast("long").alias("n_links"))
              .unionByName(crowded.select("id", "n_links")).groupBy("id").agg(F.sum("n_links").alias("n_links")))
    classes = (distinct.select("digest", "id").join(groups, "id", "left").join(degree, "id", "left")
               .select("digest", F.coalesce("component", "id").alias("group_id"),
                       F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
    members = signed.select("doc_id", "digest").join(classes, "digest")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select(
        "doc_id", "group_id", "group_size", "n_links", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs``, with all its columns, with one document of each group of near copies."""
    dropped = staged(near_copies(docs).where("NOT kept").select("doc_id").distinct(), "dropped-near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def run_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
