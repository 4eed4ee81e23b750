"""Readings in the light of what was given and known at the time.

* :func:`infusion_response` – vital signs before and during each infusion
* :func:`readings_with_sofa` – the organ-failure score known at each reading
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config as cfg
from chartwise.functions.time import elapsed_hours, shift_hours
from chartwise.operators.joins import interval_matches, latest_before
from chartwise.plans._io import tables

INFUSION_COLS = ["stay_id", "orderid", "itemid", "starttime", "endtime"]


def plausible_vitals(chartevents: DataFrame) -> DataFrame:
    """Number and sum of the plausible readings per stay, vital and time."""
    code, value = F.col("itemid"), F.col("valuenum")
    vital = F.coalesce(*[F.when(code.isin(*codes) & value.between(*cfg.VITAL_BOUNDS[name]), name) for name, codes in cfg.VITAL_CODES.items()])
    every = sorted(c for codes in cfg.VITAL_CODES.values() for c in codes)
    return (chartevents.where(code.isin(every)).withColumn("vital", vital).where("vital IS NOT NULL")
            .groupBy("stay_id", "vital", "charttime").agg(F.count(F.lit(1)).alias("n"), F.sum("valuenum").alias("total")))


def infusion_response(inputevents: DataFrame, chartevents: DataFrame, before_hours: float = 1.0) -> DataFrame:
    """Number and mean of each vital's plausible readings in the hour before an infusion, and while it runs.

    One row per distinct infusion and vital, also without any reading. Readings
    count for every infusion whose time they fall in.
    """
    infusions = inputevents.select(*INFUSION_COLS).distinct()
    spans = infusions.select(*INFUSION_COLS, shift_hours("starttime", -before_hours).alias("_from"),
                             F.greatest("starttime", "endtime").alias("_to"))
    found = interval_matches(plausible_vitals(chartevents), spans, ["stay_id"], "charttime", "_from", "_to")
    before = F.col("charttime") < F.col("starttime")
    sums = []
    for name in cfg.VITAL_CODES:
        for part, when in (("before", before), ("during", ~before)):
            here = (F.col("vital") == name) & when
            sums += [F.sum(F.when(here, F.col("n"))).alias(f"n_{part}_{name}"), F.sum(F.when(here, F.col("total"))).alias(f"sum_{part}_{name}")]
    # Infusions join in as rows of their own, so that those without readings stay.
    everything = found.select(*INFUSION_COLS, "vital", "charttime", "n", "total").unionByName(infusions, allowMissingColumns=True)
    per_vital = [F.struct(F.lit(name).alias("vital"), *[column for part in ("before", "during") for column in (
        F.coalesce(f"n_{part}_{name}", F.lit(0)).alias(f"n_{part}"),
        (F.col(f"sum_{part}_{name}") / F.col(f"n_{part}_{name}")).alias(f"mean_{part}"))]) for name in cfg.VITAL_CODES]
    return everything.groupBy(*INFUSION_COLS).agg(*sums).select(*INFUSION_COLS, F.inline(F.array(*per_vital)))


def readings_with_sofa(chartevents: DataFrame, sofa: DataFrame) -> DataFrame:
    """Every reading with the latest organ-failure score that had begun by then, and the score's age.

    Of several scores with one start the smallest counts; missing scores don't.
    """
    scores = sofa.where("sofa_24hours IS NOT NULL").groupBy("stay_id", "starttime").agg(F.min("sofa_24hours").alias("score"))
    readings = chartevents.select("stay_id", "charttime", "itemid", "valuenum")
    return latest_before(readings, scores, ["stay_id"], "charttime", "starttime").select(
        *readings.columns, F.col("latest.score").alias("sofa_24hours"), F.col("latest.starttime").alias("sofa_starttime"),
        elapsed_hours("latest.starttime", "charttime").alias("sofa_age_hours"))


# --- entry points -------------------------------------------------------------

def run_infusion_response(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return infusion_response(t.inputevents, t.chartevents)


def run_readings_with_sofa(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return readings_with_sofa(t.chartevents, t.sofa)


# --- reference SQL (DuckDB): plain range joins ---------------------------------

_VITAL = "CASE " + " ".join(
    f"WHEN itemid IN {codes} AND valuenum BETWEEN {cfg.VITAL_BOUNDS[name][0]} AND {cfg.VITAL_BOUNDS[name][1]} THEN '{name}'"
    for name, codes in cfg.VITAL_CODES.items()) + " END"

INFUSION_RESPONSE_SQL = f"""
WITH i AS (SELECT DISTINCT stay_id, orderid, itemid, starttime, endtime FROM inputevents),
r AS (SELECT stay_id, charttime, valuenum, {_VITAL} AS vital FROM chartevents)
SELECT i.stay_id, i.orderid, i.itemid, i.starttime, i.endtime, v.vital,
  count(*) FILTER (r.charttime < i.starttime) AS n_before, avg(r.valuenum) FILTER (r.charttime < i.starttime) AS mean_before,
  count(*) FILTER (r.charttime >= i.starttime) AS n_during, avg(r.valuenum) FILTER (r.charttime >= i.starttime) AS mean_during
FROM i CROSS JOIN (SELECT unnest(['hr', 'rr', 'spo2', 'map']) AS vital) v
LEFT JOIN r ON r.stay_id = i.stay_id AND r.vital = v.vital AND r.charttime >= i.starttime - INTERVAL 1 HOUR
  AND (r.charttime < i.starttime OR r.charttime < i.endtime)
GROUP BY ALL
"""

READINGS_WITH_SOFA_SQL = """
WITH s AS (SELECT stay_id, starttime, min(sofa_24hours) AS score FROM sofa WHERE sofa_24hours IS NOT NULL GROUP BY ALL)
SELECT c.stay_id, c.charttime, c.itemid, c.valuenum, s.score AS sofa_24hours, s.starttime AS sofa_starttime,
  date_diff('microsecond', s.starttime, c.charttime) / 3.6e9 AS sofa_age_hours
FROM chartevents c ASOF LEFT JOIN s ON c.stay_id = s.stay_id AND c.charttime >= s.starttime
"""
