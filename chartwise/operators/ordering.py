"""Global positions and running totals without a single-task window.

A window without ``partitionBy`` sorts the whole input in one task. These
operators split the order into buckets instead: rows are ranked inside
their bucket in parallel, and a tiny table of per-bucket counts (one row per
bucket) supplies each bucket's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

# Upper bound on buckets; an offset table keyed by bucket alone has at most
# this many rows, which is what makes broadcasting it safe.
MAX_BUCKETS = 4096


def hashed_positions(df: DataFrame, groups: Sequence[str], seed: int, identity: Sequence[str],
                     name: str = "position") -> DataFrame:
    """0-based position of each row within ``groups`` in a seeded shuffled order.

    The order is that of ``xxhash64(seed, *identity)``: the same seed always
    gives the same order. Rows are ranked per group and hash range (the top 12
    bits), so a group holding most rows is still ranked by up to 4096 tasks.
    """
    groups = list(groups)
    hashed = (df.withColumn("_hash", F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]))
                .withColumn("_bucket", F.shiftright("_hash", 52)))
    counts = hashed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w = Window.partitionBy(*groups, "_bucket").orderBy("_hash", *identity)
    ranked = hashed.withColumn("_r", F.row_number().over(w) - 1)
    # The offset table has one row per (group, bucket), so it grows with the
    # number of groups: no broadcast hint. ``ranked`` is already partitioned on
    # the join keys by its window, and adaptive execution broadcasts the
    # offsets at run time when their measured size is small.
    return (ranked.join(offsets, groups + ["_bucket"], "inner")
            .withColumn(name, F.col("_offset") + F.col("_r"))
            .drop("_hash", "_bucket", "_offset", "_r"))


def range_buckets(df: DataFrame, col: str, n_buckets: int | None = None,
                  name: str = "_bucket") -> DataFrame:
    """Assign ordered buckets by approximate quantiles of ``col``.

    By default there are as many buckets as shuffle partitions.

    Bucket ``i`` holds values below those of bucket ``i + 1``. Only the
    ``n_buckets - 1`` boundaries reach the driver. NULL values get NULL.
    """
    n_buckets = n_buckets or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    n_buckets = max(1, min(int(n_buckets), MAX_BUCKETS))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cut = df.select(F.col(col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    bounds = sorted(set(cut.approxQuantile("_v", probs, 1.0 / (4 * n_buckets)))) if probs else []
    splits = [float("-inf")] + bounds + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(name, F.when(F.col(col).isNotNull(), F.lit(0)))
    tmp = df.withColumn("_bucket_in", F.col(col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_bucket_in", outputCol="_bucket_out",
                     handleInvalid="keep").transform(tmp)
    return (out.withColumn(name, F.when(F.col(col).isNotNull(),
                                        F.col("_bucket_out").cast("int")))
            .drop("_bucket_in", "_bucket_out"))


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str],
                   descending: bool = False, n_buckets: int | None = None,
                   suffix: str = "_cum") -> DataFrame:
    """Running sums of ``value_cols`` in global ``order_col`` order.

    Each total includes every row whose order value is at or before the
    row's own (ties share one total). Rows are placed in ordered range
    buckets, summed inside the bucket in parallel, and shifted by the sum of
    all earlier buckets.
    """
    bucketed = range_buckets(df, order_col, n_buckets, "_bucket")
    if descending:
        bucketed = bucketed.withColumn("_bucket", -F.col("_bucket"))
    sums = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_s_{c}") for c in value_cols])
    w_off = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_bucket", *[F.coalesce(F.sum(f"_s_{c}").over(w_off), F.lit(0))
                                       .alias(f"_o_{c}") for c in value_cols])
    order: Column = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy("_bucket").orderBy(order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = bucketed.join(F.broadcast(offsets), "_bucket", "left")
    for c in value_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.sum(c).over(w))
    return out.drop("_bucket", *[f"_o_{c}" for c in value_cols])


def bucketed_positions(df: DataFrame, keys: Sequence[str], order_col: str, bucket: Column,
                       name: str = "position") -> DataFrame:
    """0-based position of each row within ``keys`` in ``order_col`` order.

    ``bucket`` must be non-decreasing in ``order_col`` (for dates, the day
    number divided by a bucket width). Rows are ranked inside each
    (keys, bucket) in parallel and shifted by the row count of the earlier
    buckets of the same key, taken from a table with one row per
    (keys, bucket). A long series is therefore ranked by many tasks.
    """
    keys = list(keys)
    b = df.withColumn("_pb", bucket)
    counts = b.groupBy(*keys, "_pb").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*keys).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_pb",
                            F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*keys, "_pb").orderBy(order_col)
    ranked = b.withColumn("_r", F.row_number().over(w) - 1)
    return (ranked.join(offsets, keys + ["_pb"], "inner")
            .withColumn(name, (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_pb", "_off", "_r"))
