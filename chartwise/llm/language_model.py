"""Score texts with a backoff language model run as a weighted automaton.

Word and word-pair counts come from the whole training part of the corpus. The
smoothed model is an automaton: a state per context (the word before), an arc
per known continuation, and a failure arc to the empty context. A text is
scored in one pass from left to right that carries the state along.

Only frequent words and the arcs of very frequent pairs are broadcast, so their
number is bounded at every corpus size. Where a text takes a failure arc, its
pair of words is looked up among the counts of all pairs: pairs are dealt to
groups that count them and correct the score. Counts of rarer words are joined
to the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm import pieces as P
from chartwise.llm.staging import staged

KNOWN_COUNT = 2e-7  # words with that share of the corpus are broadcast
HOT_PAIR = 1e-5  # pairs with that share are arcs of the broadcast automaton
GROUP = 4_000_000  # running pairs that are counted in one group
RARE, END = 0, 1  # the first two tokens
TOKEN_BITS = 23  # enough for the words that can have the share KNOWN_COUNT
RARE_CONTEXT = 1 << 39  # contexts from here on are hashes of rare words
SLICE = 4 << 20  # bytes of text that are scored at a time
LANE = 128  # long texts are scored in stretches of so many tokens


class Vocabulary(NamedTuple):
    """Counts of the frequent words by hash, and the corpus totals."""

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    tokens: np.ndarray  # RARE for words without a token of their own
    size: int  # number of tokens, RARE and END included
    total: int  # running words and ends in the training texts
    types: int  # different ones
    texts: int
    once: int  # words that occur once

    def by_token(self) -> np.ndarray:
        """How often each token occurs in the training texts."""
        single = np.bincount(self.tokens, self.counts, self.size)
        single[END], single[RARE] = self.texts, 0
        single[RARE] = max(self.total - single.sum(), 0)
        return single

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per hash its token and its count, -1 where the count isn't here."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = self.words[at] == hashes
        return np.where(hit, self.tokens[at], RARE), np.where(hit, self.counts[at], -1)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word (by its hash) occurs in ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in P.text_slices(batches):
            words = P.lower_words(part)
            times = np.bincount(words.codes, minlength=len(words.hashes))
            some = times > 0
            yield pa.RecordBatch.from_arrays([pa.array(words.hashes[some].view(np.int64)), pa.array(times[some])],
                                             ["word", "times"])

    return texts.select("text").mapInArrow(run, "word long, times long").groupBy("word").agg(
        F.sum("times").alias("times"))


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    total, types, once = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1)),
                                    F.count_if(F.col("times") == 1)).first()
    total += texts
    often = counts.where(F.col("times") >= KNOWN_COUNT * total).toArrow()
    words, times = often.column("word").to_numpy().view(np.uint64), often.column("times").to_numpy()
    order = np.argsort(words)
    words, times = words[order], times[order]
    own = times >= 2
    tokens = np.where(own, END + np.cumsum(own), RARE)
    return Vocabulary(words, times, tokens, 2 + int(own.sum()), total, types + min(texts, 1), texts, once)


def tokens_of(words: P.Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts in a row, an END after each, and the offset of each text."""
    token = vocabulary.look_up(words.hashes)[0][words.codes]
    return np.insert(token, words.first[1:], END), words.first + np.arange(len(words.first))


def count_hot_pairs(texts: DataFrame, vocabulary: Vocabulary, least: float) -> DataFrame:
    """Pairs of tokens that occur ``least`` times or more; a text's first word follows an END.

    Only words that are as frequent themselves can form such pairs. RARE stands
    for many words, so it is no context here.
    """
    hot = vocabulary.by_token() >= least
    hot[RARE] = False
    sent = texts.sparkSession.sparkContext.broadcast((vocabulary, hot))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, hot = sent.value
        for _, part in P.text_slices(batches):
            token, _ = tokens_of(P.lower_words(part), vocabulary)
            context = np.append(END, token[:-1])
            some = hot[context] & hot[token]
            pair, times = np.unique(context[some] * vocabulary.size + token[some], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(times)], ["pair", "times"])

    return texts.select("text").mapInArrow(run, "pair long, times long").groupBy("pair").agg(
        F.sum("times").alias("times")).where(F.col("times") >= least)


def shorter_share(count: np.ndarray) -> np.ndarray:
    """Weight of the empty context beside one seen ``count`` times: all of it for an unseen one.

    It falls slowly, as the share of new continuations of a word does.
    """
    return np.where(count > 0, 0.8 * np.maximum(count, 1) ** -0.2, 1.0)


class Automaton(NamedTuple):
    """States are the tokens read last; the empty context has an arc for every token.

    An arc ``state * size + token`` has its log10 probability. Where a state
    lacks an arc, its failure arc leads to the empty context at the cost of
    ``backoff``, and the arc of that context is taken.
    """

    arcs: np.ndarray  # sorted
    weights: np.ndarray
    seen: np.ndarray  # how often each state occurs
    chance: np.ndarray  # probability of each token in the empty context
    backoff: np.ndarray

    def score(self, token: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each text's tokens, and whether each token was read after a failure arc.

        Texts are cut into lanes that advance together, a token at a time. A
        lane inside a text begins in the state of the token before it.
        """
        sizes = np.diff(first)
        lanes = -(-sizes // LANE)
        owner = np.repeat(np.arange(len(sizes)), lanes)
        at = first[:-1][owner] + LANE * P.ragged(np.zeros(len(sizes), np.int64), lanes)
        stop = np.minimum(at + LANE, first[1:][owner])
        state = np.where(at > first[:-1][owner], token[at - 1], END)
        sums, failed = np.zeros(len(at)), np.zeros(len(token), bool)
        order = np.argsort(at - stop, kind="stable")  # longest lanes first
        at, stop, state, owner = at[order], stop[order], state[order], owner[order]
        for _ in range(LANE):
            live = int(np.searchsorted(at - stop >= 0, True)) if len(at) else 0
            if not live:
                break
            read = token[at[:live]]
            weight, failed[at[:live]] = self.step(state[:live], read)
            sums[:live] += weight
            state[:live] = read
            at[:live] += 1
        return np.bincount(owner, sums, len(sizes)), failed

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = self.backoff[state] + np.log10(self.chance[token])
        if not len(self.arcs):
            return weight, np.ones(len(state), bool)
        arc = state * len(self.seen) + token
        found = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
        hit = self.arcs[found] == arc
        return np.where(hit, self.weights[found], weight), ~hit

    def corrections(self, pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What a failure arc's log10 probability lacks, for different ``pairs`` seen ``times`` times.

        The pairs of a rare context have to be here together, as its count is their sum.
        """
        context, token = pairs >> TOKEN_BITS, pairs & ((1 << TOKEN_BITS) - 1)
        rare = context >= RARE_CONTEXT
        _, own = np.unique(context, return_inverse=True)
        seen = np.where(rare, np.bincount(own, times)[own], self.seen[np.where(rare, 0, context)])
        share = shorter_share(seen)
        gain = (1 - share) * times / (np.maximum(seen, 1) * self.chance[token])
        return np.log10(share + gain) - np.where(rare, 0.0, np.log10(share))


def build_automaton(pairs: np.ndarray, times: np.ndarray, vocabulary: Vocabulary) -> Automaton:
    """Mix each context's shares with those of single tokens."""
    seen = vocabulary.by_token()
    chance = (seen + (np.arange(len(seen)) < 2)) / (seen.sum() + 2)  # RARE and END are never impossible
    share = shorter_share(seen)
    share[RARE] = 1  # each rare word is a context of its own, see ``corrections``
    order = np.argsort(pairs)
    context, token, times = pairs[order] // len(seen), pairs[order] % len(seen), times[order]
    weights = np.log10((1 - share[context]) * times / np.maximum(seen[context], 1) + share[context] * chance[token])
    return Automaton(pairs[order], weights, seen, chance, np.log10(share))


def pairs_to_count(words: P.Words, token: np.ndarray, at: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that end at the positions ``at``, and the group that counts each.

    All pairs of a rare context have one group; those of a frequent one are spread.
    """
    hashes = np.insert(words.hashes[words.codes], words.first[1:], 0)
    context = np.append(END, token[:-1])[at]
    rare = context == RARE
    context = np.where(rare, RARE_CONTEXT + (hashes[at - 1] % np.uint64(RARE_CONTEXT)).astype(np.int64), context)
    pairs = (context << TOKEN_BITS) + token[at]
    mixed = np.where(rare, context, pairs).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return pairs, ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)


#: Columns of scored texts, and of the pairs of words that are yet to be counted.
SCORED = {
    "row": ("long", pa.int64()), "doc_id": ("long", pa.int64()), "n_tokens": ("long", pa.int64()),
    "known": ("long", pa.int64()), "base": ("double", pa.float64()), "score": ("double", pa.float64()),
    "words": ("array<long>", pa.list_(pa.int64())), "times": ("array<int>", pa.list_(pa.int32())),
    "part": ("long", pa.int64()), "learn": ("boolean", pa.bool_()), "slice": ("long", pa.int64()),
    "pairs": ("array<long>", pa.list_(pa.int64())), "texts": ("array<int>", pa.list_(pa.int32())),
}


def filled(arrays: list[pa.Array], names: list[str]) -> pa.RecordBatch:
    """A batch with all columns of ``SCORED``; those not given are NULL."""
    given = dict(zip(names, arrays))
    return pa.RecordBatch.from_arrays(
        [given[name] if name in given else pa.nulls(len(arrays[0]), kind) for name, (_, kind) in SCORED.items()],
        list(SCORED))


def score_texts(texts: DataFrame, hot_pair: float = HOT_PAIR) -> DataFrame:
    """Score ``texts`` (``doc_id, text, learn``) with a model of those marked ``learn``.

    Returns one row per text: ``doc_id, n_tokens`` (words and the end),
    ``n_known, train_tokens, base_score`` (add-one single-word model) and
    ``score``, both log10. An empty text is one end. ``hot_pair`` decides how
    many arcs are broadcast, not the scores.
    """
    training = texts.where("learn")
    counts = staged(count_words(training), "word-counts")
    vocabulary = build_vocabulary(counts, training.count())
    hot = count_hot_pairs(training, vocabulary, max(1.0, hot_pair * vocabulary.total)).toArrow()
    automaton = build_automaton(hot.column("pair").to_numpy(), hot.column("times").to_numpy(), vocabulary)
    model = texts.sparkSession.sparkContext.broadcast((vocabulary, automaton))
    groups = 1 + vocabulary.total // GROUP

    total = float(vocabulary.total + vocabulary.types + 1)
    own = vocabulary.tokens != RARE
    rare = max(vocabulary.total - vocabulary.texts - int(vocabulary.counts[own].sum()), 1)
    unseen = (vocabulary.once + 1) / (rare + vocabulary.once + 2)  # share of new words among rare ones

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, automaton = model.value
        for batch, part in P.text_slices(batches, max_bytes=SLICE):
            words = P.lower_words(part)
            n = len(part)
            owner = np.repeat(np.arange(n), np.diff(words.first))
            token, count = vocabulary.look_up(words.hashes)
            base = np.where(count >= 0, np.log10((np.maximum(count, 0) + 1) / total), 0.0)
            inner = np.where((count > 0) & (token == RARE), np.log10((1 - unseen) * np.maximum(count, 1) / rare), 0.0)
            token, first = tokens_of(words, vocabulary)
            score, failed = automaton.score(token, first)
            score += np.bincount(owner, inner[words.codes], n)
            # Words whose counts aren't here, once per text with their number.
            away = np.flatnonzero(count[words.codes] < 0)
            key, times = np.unique(owner[away] * np.int64(len(words.hashes)) + words.codes[away], return_counts=True)
            offsets = np.searchsorted(key, np.arange(n + 1) * np.int64(len(words.hashes))).astype(np.int32)
            away_words = words.hashes[key % max(len(words.hashes), 1)].view(np.int64)
            yield filled(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(words.first) + 1),
                 pa.array(np.bincount(owner, count[words.codes] > 0, n).astype(np.int64) + (vocabulary.texts > 0)),
                 pa.array(np.bincount(owner, base[words.codes], n) + np.log10((vocabulary.texts + 1) / total)),
                 pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), pa.array(away_words)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(times.astype(np.int32)))],
                ["row", "doc_id", "n_tokens", "known", "base", "score", "words", "times"])
            # Pairs after a failure arc, a row per group that counts them.
            at = np.flatnonzero(failed)
            text = np.repeat(np.arange(n), np.diff(first))[at]
            pairs, group = pairs_to_count(words, token, at, groups)
            learnt = batch.column("learn").to_numpy(zero_copy_only=False)[text]
            part = 2 * group + learnt
            order = np.argsort(part, kind="stable")
            parts, begins = np.unique(part[order], return_index=True)
            offsets = np.append(begins, len(order)).astype(np.int32)
            row = batch.column("row").to_numpy()
            yield filled(
                [pa.array(parts // 2), pa.array(parts % 2 == 1), pa.array(np.full(len(parts), row[0])),
                 pa.ListArray.from_arrays(offsets, pa.array(pairs[order])),
                 pa.ListArray.from_arrays(offsets, pa.array((row - row[0]).astype(np.int32)[text[order]]))],
                ["part", "learn", "slice", "pairs", "texts"])

    written = staged(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", "learn").mapInArrow(
        run, ", ".join(f"{name} {kind}" for name, (kind, _) in SCORED.items())), "scored-texts", "zstd")
    first = written.where("part IS NULL").select("row", "doc_id", "n_tokens", "known", "base", "score", "words", "times")

    def correct(table: pa.Table) -> pa.Table:
        """Count a group's pairs; a row per slice holds what its texts' scores lack."""
        _, automaton = model.value
        pairs, texts = table.column("pairs").combine_chunks(), table.column("texts").combine_chunks()
        sizes = pairs.value_lengths().to_numpy()
        learnt = np.repeat(table.column("learn").to_numpy(), sizes)
        pairs, own = np.unique(pairs.flatten().to_numpy(), return_inverse=True)
        more = automaton.corrections(pairs, np.bincount(own, learnt))
        # Texts are numbered through the table, so that a slice's texts stay together.
        slices, where = np.unique(table.column("slice").to_numpy(), return_inverse=True)
        texts, own_text = np.unique((np.repeat(where, sizes) << 32) + texts.flatten().to_numpy(), return_inverse=True)
        offsets = np.searchsorted(texts >> 32, np.arange(len(slices) + 1)).astype(np.int32)
        return pa.table({
            "slice": slices, "texts": pa.ListArray.from_arrays(offsets, pa.array((texts & 0xFFFFFFFF).astype(np.int32))),
            "more": pa.ListArray.from_arrays(offsets, pa.array(np.bincount(own_text, more[own])))})

    def add_up(table: pa.Table) -> pa.Table:
        texts, own = np.unique(table.column("texts").combine_chunks().flatten().to_numpy(), return_inverse=True)
        more = table.column("more").combine_chunks().flatten().to_numpy()
        return pa.table({"row": table.column("slice")[0].as_py() + texts.astype(np.int64),
                         "more_pairs": np.bincount(own, more)})

    corrected = (written.where("part IS NOT NULL").select("part", "learn", "slice", "pairs", "texts")
                 .groupBy("part").applyInArrow(correct, "slice long, texts array<int>, more array<double>")
                 .groupBy("slice").applyInArrow(add_up, "row long, more_pairs double"))
    count, n = F.coalesce(F.col("count"), F.lit(0)), F.col("n")
    rest = (first.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
            .select("row", F.col("w.words").alias("word"), F.col("w.times").alias("n"))
            .join(counts.select("word", F.col("times").alias("count")), "word", "left").groupBy("row").agg(
        F.sum(F.when(count > 0, n).otherwise(0)).alias("more_known"),
        F.sum(n * F.log10((count + 1) / F.lit(total))).alias("more_base"),
        F.sum(n * F.when(count > 0, F.log10(count * F.lit((1 - unseen) / rare)))
              .otherwise(F.lit(float(np.log10(unseen))))).alias("more_score")))
    zero = F.lit(0)
    return first.drop("words", "times").join(rest, "row", "left").join(corrected, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", zero)).cast("long").alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero) + F.coalesce("more_pairs", zero)).alias("score"))


def held_out() -> Column:
    """True for the seventh of ids whose texts the model doesn't learn from; false for NULL ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def language_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all documents from a model of those that aren't held out.

    One row per input row, repeated ones too; NULL texts count as empty and
    other columns are ignored. See ``score_texts`` for the columns.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    scored = score_texts(texts.withColumn("learn", ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])


def run_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return language_scores(spark.read.parquet(f"{folder}/documents.parquet"))
