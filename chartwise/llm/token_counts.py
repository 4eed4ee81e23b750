"""Count the tokens of every document without shuffling its words.

Two lookups give the length of a piece of text. A table of the corpus's
frequent pieces is counted once and broadcast; what it lacks is encoded and
kept in a cache of the Python worker. Only counts of locally frequent pieces
are shuffled, never the pieces of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm import word_tokens
from chartwise.llm.pieces import text_slices


def frequent_pieces(docs: DataFrame, text: str = "text", support: float = 2e-6,
                    size: int = 262_144) -> pa.StringArray:
    """The ``size`` most frequent pieces of the corpus, counted over all texts.

    Tasks report the pieces that make up at least ``support`` of their slice of
    text, so every piece with that share of the corpus is reported somewhere.
    The result only saves work: a piece that it lacks is encoded later.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            found = word_tokens.cut_words(texts)
            times = np.bincount(found.codes, minlength=len(found.distinct))
            often = times >= max(2, support * len(found.codes))
            yield pa.RecordBatch.from_arrays(
                [found.distinct.filter(pa.array(often)), pa.array(times[often])], ["piece", "times"])

    counted = (docs.select(F.col(text).alias("text")).mapInArrow(count, "piece string, times long")
               .groupBy("piece").agg(F.sum("times").alias("times"))
               .orderBy(F.desc("times"), "piece").limit(size))
    return counted.select("piece").toArrow().column("piece").combine_chunks().cast(pa.string())


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 2048,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    Args:
        docs: documents; columns other than ``doc_id`` and ``text`` are ignored.
        tokenizer_json: a word-level BPE tokenizer (see ``word_tokens``).

    Returns one row per input row, repeated ones too: ``doc_id, n_bytes,
    n_tokens, over_limit``. NULL and empty texts have 0 bytes and tokens.
    Nothing is truncated, and special strings in a text count as the library
    counts them.
    """
    pieces = frequent_pieces(docs, text)
    encoder = word_tokens.WordEncoder(tokenizer_json)
    lengths = encoder.encode_pieces(pieces.to_pylist())[1]
    table = docs.sparkSession.sparkContext.broadcast(
        pa.table({"piece": pieces, "length": lengths.astype(np.int32)}))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokens.worker_encoder(tokenizer_json)
        known = table.value.column("piece").combine_chunks()
        known_length = table.value.column("length").to_numpy()
        for batch, texts in text_slices(batches):
            found = word_tokens.cut_words(texts)
            at = pc.index_in(found.distinct, value_set=known)
            length = np.zeros(len(found.distinct), np.int64)
            hit = at.is_valid().to_numpy(zero_copy_only=False)
            length[hit] = known_length[at.drop_null().to_numpy()]
            slots = own.cache.slots(found.distinct.filter(at.is_null()))
            length[~hit] = own.cache.lengths[slots]
            upto = np.concatenate([[0], np.cumsum(length[found.codes])])
            tokens = upto[found.first[1:]] - upto[found.first[:-1]]
            special = own.has_special(texts)
            if len(special):
                tokens[special] = list(map(len, own.whole(texts.take(pa.array(special)).to_pylist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens),
                 pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the 49k word tokenizer."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"),
                        word_tokens.read_tokenizer("word_bpe_49k.json"))
