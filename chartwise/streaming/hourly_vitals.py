"""Hourly vital statistics kept current while chart readings stream in.

Readings arrive in storage order, so a reading may land days after its
chart hour; none is dropped for lateness. Instead of holding every
(stay, hour) group in the stream's state store, each micro-batch is reduced
to mergeable partial aggregates (count, sum, minimum, maximum per vital) and
merged into a table keyed by stay and hour. The table remembers the last batch
it took, so a batch that is repeated after a failure is neither lost nor
counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config as cfg
from chartwise.functions.time import hour_bucket
from chartwise.sources.keyed_table import KeyedTable
from chartwise.sources.tables import SCHEMAS

VITALS = ["hr", "rr", "spo2", "map"]
RESULT_COLS = ["stay_id", "hour_bucket", "n_readings"] + [
    f"{s}_{v}" for v in VITALS for s in ("avg", "min", "max")]


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Mergeable per-(stay, hour) aggregates of the four vitals.

    Works on batch and streaming DataFrames alike. Readings without a value
    or outside the vital codes are ignored.
    """
    every = sorted({c for codes in cfg.VITAL_CODES.values() for c in codes})
    v = F.col("valuenum")
    rows = readings.where(F.col("itemid").isin(every) & v.isNotNull() & ~F.isnan(v))
    routed = {k: F.when(F.col("itemid").isin(list(codes)), v)
              for k, codes in cfg.VITAL_CODES.items()}
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    for k in VITALS:
        aggs += [F.sum(routed[k]).alias(f"sum_{k}"), F.count(routed[k]).alias(f"cnt_{k}"),
                 F.min(routed[k]).alias(f"min_{k}"), F.max(routed[k]).alias(f"max_{k}")]
    return (rows.withColumn("hour_bucket", hour_bucket("charttime"))
            .groupBy("stay_id", "hour_bucket").agg(*aggs))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial aggregates of the same (stay, hour)."""
    aggs = [F.sum("n_readings").alias("n_readings")]
    for k in VITALS:
        aggs += [F.sum(f"sum_{k}").alias(f"sum_{k}"), F.sum(f"cnt_{k}").alias(f"cnt_{k}"),
                 F.min(f"min_{k}").alias(f"min_{k}"), F.max(f"max_{k}").alias(f"max_{k}")]
    return partials.groupBy("stay_id", "hour_bucket").agg(*aggs)


def finalize(partials: DataFrame) -> DataFrame:
    """Averages, minima and maxima per (stay, hour) from merged partials."""
    cols = [F.col("stay_id"), F.col("hour_bucket"), F.col("n_readings").cast("bigint")]
    for k in VITALS:
        cols += [F.try_divide(F.col(f"sum_{k}"), F.col(f"cnt_{k}")).alias(f"avg_{k}"),
                 F.col(f"min_{k}"), F.col(f"max_{k}")]
    return partials.select(*cols)


def vitals_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, ["stay_id", "hour_bucket"],
                      int(spark.conf.get("spark.sql.shuffle.partitions")))


def start_hourly_vitals_stream(spark: SparkSession, source_dir: str, table_path: str,
                               checkpoint_dir: str, files_per_batch: int = 1,
                               available_now: bool = True):
    """Stream the Parquet chart readings under ``source_dir`` into the table at ``table_path``.

    ``checkpoint_dir`` holds the stream's progress; restarting with the same
    folder resumes after the last committed batch. With ``available_now``
    the query processes what is there and stops.
    """
    stream = (spark.readStream.schema(SCHEMAS["chartevents"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    table = vitals_table(spark, table_path)
    writer = (stream.writeStream.foreachBatch(
        lambda df, batch_id: table.merge(hourly_partials(df), merge_partials, checkpoint_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_hourly_vitals(spark: SparkSession, table_path: str) -> DataFrame:
    """The current hourly statistics over all batches merged so far."""
    return finalize(vitals_table(spark, table_path).read())


def run_hourly_vitals_stream(spark: SparkSession, source_dir: str, out_dir: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Process every reading under ``source_dir`` and return the statistics.

    The table and the stream checkpoint live under ``out_dir``; running
    again with new files resumes where the last run stopped.
    """
    table = os.path.join(out_dir, "hourly_vitals")
    query = start_hourly_vitals_stream(spark, source_dir, table, os.path.join(out_dir, "_stream"),
                                       files_per_batch)
    query.awaitTermination()
    return read_hourly_vitals(spark, table)


def batch_hourly_vitals(chartevents: DataFrame) -> DataFrame:
    """The same statistics computed over the whole table in one batch."""
    return finalize(hourly_partials(chartevents))
