"""Score text quality with histogram gradient-boosted trees on document statistics.

Statistics are computed where the texts are. Training bins them and grows
complete trees from histograms of gradients. The trees are flattened into
arrays, so scoring a batch is a few numpy lookups per level for all trees and
documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm import pieces as P

STATISTICS = (
    "log_bytes", "upper", "digit", "punctuation", "symbols", "white_space", "beyond_ascii", "lines_per_word",
    "log_words", "bytes_per_word", "different_words", "same_as_last_word", "same_as_second_last", "shouting_words",
    "lone_marks", "marked_words", "most_frequent_word",
)

SLICE_BYTES = 2 << 20  # Text that a task works on at once; its arrays take many times as much memory.

SYMBOL = P.BYTE_CLASS >= P.PUNCT
SYMBOL[list(b".,;:!?-\"()'")] = False


def statistics(text: pa.StringArray) -> np.ndarray:
    """One row of ``STATISTICS`` per text: shares of bytes and words; zeros for an empty text."""
    data, offsets = P.raw_bytes(text)
    size = np.diff(offsets)
    some = np.flatnonzero(size)
    out = np.zeros((len(text), len(STATISTICS)), np.float32)
    if not len(some):
        return out

    def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums, full = np.zeros(len(text)), np.flatnonzero(np.diff(first))
        if len(full):
            sums[full] = np.add.reduceat(flags, first[:-1][full], dtype=np.int64)
        return sums

    kind = P.BYTE_CLASS[data]
    space = kind == P.SPACE
    upper = (data >= 65) & (data <= 90)
    symbol = SYMBOL[data]
    begins = space != np.concatenate([[True], space[:-1]])
    found = P.cut(np.where(space, np.uint8(32), data), offsets, begins)
    names = found.distinct.to_pylist()
    blank = np.fromiter((w[0] == " " for w in names), bool, len(names))
    is_word = ~blank[found.codes]
    upto = np.concatenate([[0], np.cumsum(is_word, dtype=np.int32)])
    words, first = found.codes[is_word].astype(np.int64), upto[found.first]
    count = np.maximum(np.diff(first), 1)
    shouting = np.fromiter((len(w) > 1 and w.isupper() for w in names), bool, len(names))
    lone = np.fromiter((not any(map(str.isalnum, w)) for w in names), bool, len(names))
    marked = np.fromiter((len(w) > 2 and not w[-1].isalnum() and not w[-2].isalnum() for w in names), bool, len(names))

    def same(back: int) -> np.ndarray:
        flags = np.zeros(len(words), bool)
        flags[back:] = words[back:] == words[:-back]
        return flags

    # Equal words of a text meet when sorted by text and word.
    keys = np.sort(np.repeat(np.arange(len(text)), np.diff(first)) * len(names) + words)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    own = keys[starts] // len(names)
    different, most = np.bincount(own, minlength=len(text)), np.zeros(len(text))
    np.maximum.at(most, own, np.diff(np.append(starts, len(keys))))
    lines = per_text(data == 10, offsets)
    bytes_ = np.maximum(size, 1)
    columns = (
        np.log1p(size), per_text(upper, offsets) / bytes_, per_text(kind == P.DIGIT, offsets) / bytes_,
        per_text(kind >= P.PUNCT, offsets) / bytes_, per_text(symbol, offsets) / bytes_,
        per_text(space, offsets) / bytes_, per_text(data > 127, offsets) / bytes_, lines / count,
        np.log1p(np.diff(first)), size / count, different / np.sqrt(count), per_text(same(1), first) / count,
        per_text(same(2), first) / count, per_text(shouting[words], first) / count,
        per_text(lone[words], first) / count, per_text(marked[words], first) / count, most / count,
    )
    out[some] = np.stack(columns, axis=1)[some]
    return out


class Forest(NamedTuple):
    """Complete trees of equal depth: per tree the inner nodes level by level, then the leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 per row."""
        trees, inner = self.feature.shape
        at = np.zeros((len(rows), trees), np.int64)
        every, tree = np.arange(len(rows))[:, None], np.arange(trees)
        while inner and at[0, 0] < inner if len(rows) else False:
            at = 2 * at + 1 + (rows[every, self.feature[tree, at]] > self.threshold[tree, at])
        return 1 / (1 + np.exp(-(self.start + self.leaf[tree, at - inner].sum(axis=1))))


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
               bins: int = 64, least: float = 1.0) -> Forest:
    """Boost complete trees on the logistic loss.

    Features are cut at quantiles into ``bins``. Per level, one histogram of
    gradients and curvatures for all nodes, features and bins gives every
    split; a node that gains nothing sends all its rows to the left.
    """
    features = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    binned = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    base = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start, inner = float(np.log(base / (1 - base))), 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, margin = np.zeros((trees, inner + 1)), np.full(len(rows), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = p - labels, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            nodes = 2**level
            cell = ((node[:, None] * features + np.arange(features)) * bins + binned).ravel()
            g, h = (np.cumsum(np.bincount(cell, np.repeat(v, features), nodes * features * bins)
                              .reshape(nodes, features, bins), axis=2) for v in (gradient, curvature))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + least) + (all_g - g)**2 / (all_h - h + least) - all_g**2 / (all_h + least)
            gain[(h < least) | (all_h - h < least)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            won = gain.reshape(nodes, -1).max(axis=1) > 1e-6
            by, upto = best // bins, best % bins
            for i in np.flatnonzero(won):
                feature[tree, nodes - 1 + i] = by[i]
                threshold[tree, nodes - 1 + i] = cuts[by[i]][min(upto[i], len(cuts[by[i]]) - 1)]
            node = 2 * node + (won[node] & (binned[np.arange(len(rows)), by[node]] > upto[node]))
        g, h = np.bincount(node, gradient, inner + 1), np.bincount(node, curvature, inner + 1)
        leaf[tree] = -rate * g / (h + least)
        margin += leaf[tree, node]
    return Forest(feature, threshold, leaf, start)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of ``docs`` (``doc_id, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in P.text_slices(batches, max_bytes=SLICE_BYTES):
            found = statistics(texts)
            at = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(at, pa.array(found.ravel()))],
                                             ["doc_id", "statistics"])

    return docs.mapInArrow(run, "doc_id long, statistics array<float>")


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> Forest:
    """Fit on the labelled documents.

    At most ``max_rows`` of them are used, chosen by a hash of their id. Rows
    without a label are left out. Without any label, every text scores 0.5.
    """
    chosen = (labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    ids = F.broadcast(chosen)  # max_rows bounds its size
    table = with_statistics(docs.join(ids.select("doc_id"), "doc_id", "left_semi")).join(ids, "doc_id").toArrow()
    if not len(table):
        return Forest(np.zeros((1, 0), np.int64), np.zeros((1, 0)), np.zeros((1, 1)), 0.0)
    rows = table.column("statistics").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    order = np.argsort(table.column("doc_id").to_numpy(), kind="stable")
    return fit_forest(rows[order], table.column("label").to_numpy()[order])


def score(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in P.text_slices(batches, max_bytes=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(forest.score(statistics(texts)))], ["doc_id", "score"])

    return docs.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of ids that no model learns from; NULL ids are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from labels that aren't held out and score all documents.

    Returns one row per input row: ``doc_id, held_out, score`` (0 to 1, higher
    for better text), ``predicted`` (1 from a score of 0.5). NULL texts count
    as empty, and empty texts get a score too. Columns other than id and text
    are neither inputs nor outputs.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    forest = train(texts, labels.where(~held_out()))
    return score(texts, forest).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores 0.5 or more."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    forest = train(texts, labels.where(~held_out()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in P.text_slices(batches, text, max_bytes=SLICE_BYTES):
            yield batch.filter(pa.array(forest.score(statistics(part)) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
