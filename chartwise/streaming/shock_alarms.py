"""Septic shock alarms while records arrive.

Septic episodes, drugs and readings are read as streams, in any order and
however late. Each micro-batch is reduced to the earliest time of every
criterion per stay and merged into a table keyed by stay. A stay is reported
once it has all three times, and a late record that moves one of them earlier
corrects the report. The earliest time doesn't change when rows are repeated,
and the table knows which batches it took, so restarts change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartwise import config as cfg
from chartwise.plans._io import output_path
from chartwise.sources.keyed_table import KeyedTable
from chartwise.sources.tables import SCHEMAS

CRITERIA = ["sepsis_time", "vasopressor_time", "evidence_time"]


def criteria_met(sepsis3: DataFrame, inputevents: DataFrame, chartevents: DataFrame) -> DataFrame:
    """One row per record that meets a criterion of septic shock, with its time in that criterion's column."""
    value = F.col("valuenum")
    low = F.col("itemid").isin(*cfg.HYPOTENSION_CODES) & (value < cfg.HYPOTENSION_BELOW)
    high = F.col("itemid").isin(*cfg.LACTATE_CODES) & (value > cfg.LACTATE_ABOVE)
    found = [sepsis3.where("sepsis3").select("stay_id", F.col("sofa_time").alias("sepsis_time")),
             inputevents.where(F.col("itemid").isin(*cfg.VASOPRESSOR_CODES)).select("stay_id", F.col("starttime").alias("vasopressor_time")),
             chartevents.where((low | high) & ~F.isnan(value)).select("stay_id", F.col("charttime").alias("evidence_time"))]
    every = [rows.select("stay_id", *[F.col(c) if c in rows.columns else F.lit(None).cast("timestamp_ntz").alias(c) for c in CRITERIA])
             for rows in found]
    return every[0].unionByName(every[1]).unionByName(every[2])


def earliest(rows: DataFrame) -> DataFrame:
    """The earliest time of every criterion per stay."""
    return rows.groupBy("stay_id").agg(*[F.min(c).alias(c) for c in CRITERIA])


def alarm_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["stay_id"], int(spark.conf.get("spark.sql.shuffle.partitions")))


def start_shock_alarms(spark: SparkSession, folder: str, table_path: str, checkpoint_dir: str,
                       files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Stream the three tables under ``folder`` into the table at ``table_path``.

    With ``available_now`` the query takes in what is there and stops; started
    again with the same ``checkpoint_dir``, it goes on with new files.
    """
    def stream(name: str) -> DataFrame:
        # A pattern, so that a table may be one file or a folder of files.
        return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
                .parquet(f"{folder}/{name}.parque[t]"))

    table = alarm_table(spark, table_path)
    writer = (criteria_met(stream("sepsis3"), stream("inputevents"), stream("chartevents")).writeStream
              .foreachBatch(lambda rows, batch: table.merge(earliest(rows), earliest, checkpoint_dir, batch))
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_shock_alarms(spark: SparkSession, table_path: str) -> DataFrame:
    """Stays that have met all criteria so far; ``shock_time`` is when the last one was met."""
    found = alarm_table(spark, table_path).read().select("stay_id", *CRITERIA).dropna(subset=CRITERIA)
    return found.withColumn("shock_time", F.greatest(*CRITERIA))


def run_streaming_shock_onset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Take in all records under ``root`` and return the alarms.

    With ``out_dir``, a later run goes on where the last one stopped; without
    it, each run starts anew in a folder of its own.
    """
    out = out_dir or output_path(spark, f"shock_alarms/{uuid.uuid4().hex}")
    start_shock_alarms(spark, root, f"{out}/shock_alarms", f"{out}/_stream").awaitTermination()
    return read_shock_alarms(spark, f"{out}/shock_alarms")


# --- reference SQL (DuckDB): the final result over whole tables -----------------

STREAMING_SHOCK_ONSET_SQL = """
WITH t AS (
  SELECT stay_id, sofa_time AS sepsis_time, NULL::TIMESTAMP AS vasopressor_time, NULL::TIMESTAMP AS evidence_time FROM sepsis3 WHERE sepsis3
  UNION ALL SELECT stay_id, NULL, starttime, NULL FROM inputevents WHERE itemid IN (221906, 221289)
  UNION ALL SELECT stay_id, NULL, NULL, charttime FROM chartevents WHERE NOT isnan(valuenum)
    AND (itemid IN (220052, 220181) AND valuenum < 65 OR itemid = 223835 AND valuenum > 2)),
s AS (SELECT stay_id, min(sepsis_time) AS sepsis_time, min(vasopressor_time) AS vasopressor_time, min(evidence_time) AS evidence_time FROM t GROUP BY 1)
SELECT *, greatest(sepsis_time, vasopressor_time, evidence_time) AS shock_time FROM s
WHERE sepsis_time IS NOT NULL AND vasopressor_time IS NOT NULL AND evidence_time IS NOT NULL
"""
