"""Find the documents that match a passage best, by weighted shared terms.

Terms are runs of letters and digits. Rare terms weigh more, and repeats in one
document count less and less. Documents are indexed in blocks: every posting
list has a sparse table that gives the highest impact in any range of
documents. A search splits the most promising range at its best document and
stops once no range can beat what was found.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.staging import staged

# Matches lower-cased UTF-8: all bytes outside ASCII belong to a term.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
TERM_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"
FOUND_SCHEMA = "item int, doc_id long, score long"
NO_ID = -2**63

# Bounds on what is held at once: items per pass over the documents, postings per index.
ITEMS_PER_PASS = 2000
POSTINGS_PER_INDEX = 1_500_000


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, with only A-Z lower-cased; none for NULL."""
    return TERM.findall((text or b"").lower())


class RangeIndex:
    """Posting lists over a block of documents, with the position of the highest impact in any range.

    All lists lie end to end, ordered by term and document. ``best[j, i]`` is
    the position of the highest impact among ``2 ** j`` postings from ``i`` on.
    """

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids, key = ids, terms.astype(np.int64) * len(ids) + docs
        order = np.argsort(key, kind="stable")
        # One posting more, without impact, so that an empty list at the end has a place.
        self.key = np.append(key[order], np.iinfo(np.int64).max)
        self.impact = np.append(impacts[order], 0)
        positions = np.arange(len(self.key), dtype=np.int32)
        best = [positions]
        for level in range(int(np.bincount(terms, minlength=1).max()).bit_length() - 1):
            left, right = best[-1], best[-1][np.minimum(positions + (1 << level), len(order))]
            best.append(np.where(self.impact[right] > self.impact[left], right, left))
        self.best = np.stack(best)
        self.level = np.frexp(np.maximum(np.arange(len(ids) + 1), 1))[1] - 1

    def bounds(self, terms: np.ndarray, times: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[list, list]:
        """For each row of posting ranges: the sum of the highest impacts, and the document that adds most to it."""
        size = end - begin
        level = self.level[size]
        left, right = self.best[level, begin], self.best[level, end - (1 << level)]
        ahead = self.impact[right] > self.impact[left]
        top = np.where(ahead, right, left)
        value = self.impact[top] * times * (size > 0)
        most = value.argmax(axis=1)
        return value.sum(axis=1).tolist(), (self.key[top[range(len(top)), most]] - terms[most] * len(self.ids)).tolist()

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, found: list[tuple[int, int]]) -> None:
        """Merge the best documents for a query into ``found``, a heap of up to ``k`` ``(score, -doc_id)``."""
        base = terms.astype(np.int64) * len(self.ids)
        begin, end = np.searchsorted(self.key, base), np.searchsorted(self.key, base + len(self.ids))
        (bound,), (doc,) = self.bounds(terms, times, begin[None], end[None])
        # Ranges by bound, then first document; ids rise with documents, so ties are met in order.
        ranges = [(-bound, 0, doc, begin, end)]
        while ranges:
            bound, first, doc, begin, end = heapq.heappop(ranges)
            if not bound or len(found) == k and (-bound, -int(self.ids[first])) <= found[0]:
                return
            cut = np.searchsorted(self.key, base + doc)
            hit = self.key[cut] == base + doc
            scored = (int((self.impact[cut] * times * hit).sum()), -int(self.ids[doc]))
            if len(found) < k:
                heapq.heappush(found, scored)
            elif scored > found[0]:
                heapq.heapreplace(found, scored)
            sums, splits = self.bounds(terms, times, np.stack([begin, cut + hit]), np.stack([cut, end]))
            for start, total, split, *span in zip((first, doc + 1), sums, splits, (begin, cut + hit), (cut, end)):
                if total and (len(found) < k or total >= found[0][0]):
                    heapq.heappush(ranges, (-total, start, split, *span))


def document_terms(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str, text: str) -> DataFrame:
    """Length of every document in terms, and how often it holds each term of the vocabulary.

    Documents without any term are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, terms, counts, ends = [], [], [], [], [0]
            for key, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = terms_of(value.as_py())
                if words:
                    known = sorted((vocabulary[word], n) for word, n in Counter(words).items() if word in vocabulary)
                    terms += [term for term, _ in known]
                    counts += [n for _, n in known]
                    ids.append(key)
                    lengths.append(len(words))
                    ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), *lists],
                                             names=["doc_id", "length", "terms", "counts"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).cast("string").cast("binary").alias("text")).mapInArrow(count, TERM_SCHEMA)


def best_documents(counted: DataFrame, queries: Sequence[dict[int, int]], weights: np.ndarray, documents: int,
                   total: int, k: int) -> DataFrame:
    """The ``k`` best documents of every task for each query: its position, ``doc_id`` and ``score``."""
    asked = [(np.array(list(q), dtype=np.int64), np.array(list(q.values()), dtype=np.int64)) for q in queries]

    def index(table: pa.Table) -> RangeIndex | None:
        ids = table["doc_id"].fill_null(NO_ID).to_numpy()
        columns = [table[name].combine_chunks() for name in ("terms", "counts")]
        ends = columns[0].offsets.to_numpy()
        terms, counts = (column.values.to_numpy() for column in columns)
        lengths, order, seen = table["length"].to_numpy(), np.argsort(ids, kind="stable"), Counter()
        # Documents with the same counts score alike: no more than k of them can be among the best.
        kept = []
        for i in order.tolist():
            key = (lengths[i], terms[ends[i]:ends[i + 1]].tobytes(), counts[ends[i]:ends[i + 1]].tobytes())
            seen[key] += 1
            if seen[key] <= k and ends[i] < ends[i + 1]:
                kept.append(i)
        if not kept:
            return None
        at = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in kept])
        docs = np.repeat(np.arange(len(kept)), [ends[i + 1] - ends[i] for i in kept])
        damping = 25 + (75 * lengths[kept] * documents) // total
        often = counts[at].astype(np.int64)
        impacts = weights[terms[at]] * ((10**9 * often) // (1000 * often + 8 * damping[docs]))
        return RangeIndex(ids[kept], docs, terms[at], impacts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held, postings = [[] for _ in asked], [], 0

        def search_held() -> None:
            block = index(pa.Table.from_batches(held))
            for (terms, times), best in zip(asked, found):
                if block and len(terms):
                    block.search(terms, times, k, best)

        for batch in batches:
            held.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= POSTINGS_PER_INDEX:
                search_held()
                held, postings = [], 0
        if held:
            search_held()
        rows = [(item, None if -key == NO_ID else -key, score) for item, best in enumerate(found) for score, key in best]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))],
                                         names=["item", "doc_id", "score"])

    return counted.mapInArrow(search, FOUND_SCHEMA)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: ``item_id, rank, doc_id, score``.

    Equal scores are ranked by ``doc_id``, NULL first. The different texts of
    one ``item_id`` are searched as one. NULL and empty texts have no terms:
    such documents are never found, such items find nothing. Rows that repeat
    an id are documents of their own. An empty table on either side gives an
    empty result, and other columns are ignored.

    Items are read in passes of bounded size; each pass reads all documents.
    """
    items = staged(items.groupBy(F.col(item_id).alias("item_id")).agg(
        F.concat_ws("\n", F.sort_array(F.collect_set(F.col(item_text).cast("string")))).alias("text")), "search-items")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = [search_pass(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k, doc_id, text) for i in range(passes)]
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    return everything


def search_pass(docs: DataFrame, items: DataFrame, k: int, doc_id: str, text: str) -> DataFrame:
    """``rank_documents`` for items that fit the driver."""
    spark, vocabulary, queries = docs.sparkSession, {}, []
    rows = items.collect()
    for row in rows:
        queries.append({vocabulary.setdefault(term, len(vocabulary)): n for term, n in Counter(terms_of(row.text.encode())).items()})
    counted = staged(document_terms(docs, vocabulary, doc_id, text), "document-terms")
    documents, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in holding:
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    best = best_documents(counted, queries, weights, documents, total, k)
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (best.where("score > 0").withColumn("rank", rank).where(F.col("rank") <= k)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


def run_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
