"""Mix sources to target weights by weighted sampling without replacement.

A source's target is a number of words. Whole epochs of the source come
first; for the rest its documents are drawn by Efraimidis-Spirakis sampling:
each gets an exponential key divided by its quality weight, and documents are
taken in key order until their words fill the budget. Keys fall into buckets,
so running totals need one small row per source and bucket, and only the
bucket where a source's budget ends is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.staging import staged

BUCKETS = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: str) -> Column:
    """The words of a text as an array; none for NULL."""
    return F.coalesce(F.array_remove(F.split(F.col(text), WHITE_SPACE), ""), F.array().cast("array<string>"))


def keyed(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text",
          source: str = "source", keep: Sequence[Column] = ()) -> DataFrame:
    """``doc_id, source, size`` in words, sampling key and its bucket, and the columns to ``keep``.

    The quality weight is the share of different words among the words, with
    200 different words enough for full weight, and at least 0.05.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + 0.5) / F.lit(float(1 << 53))
    different = F.size(F.array_distinct("words")) / F.greatest(F.least("size", F.lit(200)), F.lit(1))
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                        words_of(text).alias("words"), *keep)
            .withColumn("size", F.size("words").cast("long"))
            .withColumn("key", (-F.log(uniform) / F.greatest(F.least(different, F.lit(1.0)), F.lit(0.05))))
            .withColumn("bucket", F.least(F.floor(BUCKETS * (1 - F.exp(-F.col("key")))), F.lit(BUCKETS - 1)).cast("int"))
            .drop("words"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Word targets of the sources in ``sizes`` (``source, source_size``).

    Sources take the ``weights`` in turn, by code point, NULL last, and share
    ``share`` times all words by weight. A source stops at ``most`` times its
    size and the excess goes to the others by weight. Sources that stop are
    those with the least room per weight, so one pass in that order finds them.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    order = Window.orderBy("room_per_weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
            .withColumn("room_per_weight", most * F.col("source_size") / F.col("weight"))
            .withColumn("total", share * F.sum("source_size").over(everything))
            .withColumn("level", (F.col("total") - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                        / F.sum("weight").over(after))
            .withColumn("rank", F.row_number().over(order))
            # The level at the first source that doesn't stop holds for all after it.
            .withColumn("level", F.min(F.when(F.col("level") < F.col("room_per_weight"), F.struct("rank", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least(most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), most * F.col("source_size")))
                    .cast("double").alias("target")))


def mixing_plan(keys: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """One row per source: target, whole epochs, and where the drawn rest ends.

    A document is drawn when its bucket is before ``last_bucket``, or in it
    with (key, doc_id) up to ``last``. The budget ends at the document whose
    middle word passes it, so a source misses its target by half a document at
    most.
    """
    buckets = keys.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    whole = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0))
    targets = (targets.withColumn("epochs", whole.cast("long"))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "of"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (buckets.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .join(targets, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select("of", "source_size", "target", "epochs", "rest", "before", F.col("bucket").alias("last_bucket")))
    running = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = (keys.join(ends.select("of", "last_bucket", "before", "rest"),
                      F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("last_bucket")))
            .withColumn("upto", F.col("before") + F.coalesce(F.sum("size").over(running), F.lit(0)) + F.col("size") / 2)
            .where(F.col("upto") <= F.col("rest"))
            .groupBy(F.col("source").alias("s")).agg(F.max(F.struct("key", "doc_id")).alias("last")))
    plan = targets.join(ends.select(F.col("of").alias("e"), "last_bucket"), F.col("of").eqNullSafe(F.col("e")), "left")
    return plan.join(last, F.col("of").eqNullSafe(F.col("s")), "left").select(
        "of", "source_size", "target", "epochs", "last_bucket", "last")


def with_copies(keys: DataFrame, plan: DataFrame) -> DataFrame:
    """``keys`` with its source's plan and ``copies``, how often the mix takes each document."""
    drawn = (F.col("bucket") < F.col("last_bucket")) | (
        (F.col("bucket") == F.col("last_bucket")) & (F.struct("key", "doc_id") <= F.col("last")))
    return (keys.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.col("epochs") + F.coalesce(drawn, F.lit(False)).cast("long")))


def mix_sources(docs: DataFrame, **columns: str) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: ``doc_id, size, source_size, target`` (the
    source's), ``taken`` (size times copies). NULL texts have size 0; NULL is
    a source of its own. Rows that repeat an id and size are drawn together.
    The same input gives the same mix. Other columns are ignored, and an empty
    table gives an empty result.
    """
    keys = staged(keyed(docs, **columns), "mixing-keys")
    return with_copies(keys, staged(mixing_plan(keys), "mixing-plan")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, with all their columns, as often as the mix takes them.

    Documents without words aren't taken.
    """
    plan = staged(mixing_plan(staged(keyed(docs), "mixing-keys")), "mixing-plan")
    documents = keyed(docs, keep=[F.struct("*").alias("document")])
    return (with_copies(documents, plan).where("copies > 0 AND size > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*"))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
