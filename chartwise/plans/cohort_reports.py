"""Reports on the labelled cohort: what each step keeps, and how stays end.

* :func:`cohort_attrition` – patients, stays and hours left after each step
  from all ICU stays to the training set
* :func:`scenario_outcomes` – mortality and length of stay per sepsis scenario
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config as cfg
from chartwise.operators.quantiles import grouped_medians
from chartwise.operators.relational import compact
from chartwise.plans import panel as panels
from chartwise.plans._io import tables
from chartwise.plans.cohort import ADULT_PATIENTS_SQL, LABELLED_COHORT_SQL, adult_patients, cohort_from
from chartwise.plans.exploration import ICU_OUTCOMES_SQL, icu_outcomes

STAGES = ["icu", "adult", "cohort", "panel", "incident", "plausible", "training"]
SCENARIO = ["is_sepsis", "is_new_sepsis", "is_septic_shock"]


def cohort_attrition(icustays: DataFrame, adults: DataFrame, cohort: DataFrame, panel1: DataFrame) -> DataFrame:
    """Distinct patients, stays and stay-hours after each of seven steps.

    ``panel1`` is the panel with one row per stay and hour; it is read by four
    steps. ``hours`` is NULL for the steps before the panel, and a step without
    rows counts 0.
    """
    incident = panels.incident_only(panel1)
    kept = [icustays, icustays.join(adults, "subject_id", "left_semi"), cohort, panel1, incident,
            incident.where(panels._means_ok(cfg.VITAL_BOUNDS)), panels.training_set_24h(panel1)]
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(step).alias("step"), "subject_id", "stay_id") for step, df in enumerate(kept, 1)])
    counted = (rows.groupBy("step", "subject_id", "stay_id").agg(F.count(F.lit(1)).alias("hours"))
               .groupBy("step").agg(F.count_distinct("subject_id").alias("patients"),
                                    F.count_distinct("stay_id").alias("stays"), F.sum("hours").alias("hours")))
    steps = icustays.sparkSession.createDataFrame(list(enumerate(STAGES, 1)), "step int, stage string")
    return steps.join(counted, "step", "left").select(
        "step", "stage", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("patients", "stays")],
        F.when(F.col("step") > 3, F.coalesce("hours", F.lit(0))).alias("hours"))


def scenario_outcomes(cohort: DataFrame, icustays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Deaths, mortality and median length of stay per combination of sepsis labels.

    A stay whose admission is unknown counts in ``patients`` only, and one
    without a known end not in the ICU mortality. The joined stays are written
    once, as counts and medians both read them.
    """
    outcomes = icu_outcomes(icustays, admissions).select("stay_id", "outcome", "los_hours").dropDuplicates(["stay_id"])
    stays = icustays.select("stay_id", "hadm_id").dropDuplicates(["stay_id"])
    ends = admissions.groupBy("hadm_id").agg(F.max("hospital_expire_flag").alias("expired"),
                                             F.lit(True).alias("admitted"))
    icu_deaths = F.count_if(F.col("outcome") == "died_in_icu")
    hospital_deaths = F.count_if(F.col("expired") == 1)
    ended = compact(cohort.select(*SCENARIO, "stay_id").join(stays, "stay_id", "left")
                    .join(outcomes, "stay_id", "left").join(ends, "hadm_id", "left"))
    medians = grouped_medians(ended, SCENARIO, "los_hours", "median_los_hours")
    counts = (ended.groupBy(*SCENARIO).agg(
                F.count(F.lit(1)).alias("patients"), icu_deaths.alias("icu_deaths"),
                hospital_deaths.alias("hospital_deaths"),
                F.try_divide(icu_deaths, F.count_if(F.col("outcome") != "unknown")).alias("icu_mortality"),
                F.try_divide(hospital_deaths, F.count("admitted")).alias("hospital_mortality")))
    same = reduce(lambda a, b: a & b, [counts[c].eqNullSafe(medians[c]) for c in SCENARIO])
    return counts.join(medians, same, "left").select(*[counts[c] for c in counts.columns], "median_los_hours")


# --- entry points -------------------------------------------------------------

def run_cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return cohort_attrition(t.icustays, adult_patients(t.patients, t.admissions), cohort_from(spark, root),
                            compact(panels.panel1_from(spark, root)))


def run_scenario_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return scenario_outcomes(cohort_from(spark, root), t.icustays, t.admissions)


# --- reference SQL (DuckDB) -----------------------------------------------------

_PLAUSIBLE = " AND ".join(f"avg_{k} BETWEEN {lo} AND {hi}" for k, (lo, hi) in cfg.VITAL_BOUNDS.items())

COHORT_ATTRITION_SQL = f"""
WITH p AS ({panels.HOURLY_VITALS_PANEL_SQL}),
r AS (
  SELECT 1 AS step, subject_id, stay_id, NULL AS hour_bucket FROM icustays
  UNION ALL SELECT 2, subject_id, stay_id, NULL FROM icustays WHERE subject_id IN ({ADULT_PATIENTS_SQL})
  UNION ALL SELECT 3, subject_id, stay_id, NULL FROM ({LABELLED_COHORT_SQL})
  UNION ALL SELECT 4, subject_id, stay_id, hour_bucket FROM p
  UNION ALL SELECT 5, subject_id, stay_id, hour_bucket FROM p WHERE is_new_sepsis <> 0
  UNION ALL SELECT 6, subject_id, stay_id, hour_bucket FROM p WHERE is_new_sepsis <> 0 AND {_PLAUSIBLE}
  UNION ALL SELECT 7, subject_id, stay_id, hour_bucket FROM ({panels.TRAINING_SET_24H_SQL}))
SELECT s.step, s.stage, count(DISTINCT subject_id) AS patients, count(DISTINCT stay_id) AS stays,
       CASE WHEN s.step > 3 THEN count(DISTINCT CASE WHEN stay_id IS NOT NULL THEN (stay_id, hour_bucket) END) END AS hours
FROM (VALUES (1, 'icu'), (2, 'adult'), (3, 'cohort'), (4, 'panel'), (5, 'incident'), (6, 'plausible'),
             (7, 'training')) s(step, stage)
LEFT JOIN r ON r.step = s.step GROUP BY s.step, s.stage
"""

SCENARIO_OUTCOMES_SQL = f"""
SELECT is_sepsis, is_new_sepsis, is_septic_shock, count(*) AS patients,
  count(*) FILTER (outcome = 'died_in_icu') AS icu_deaths,
  count(*) FILTER (expired = 1) AS hospital_deaths,
  count(*) FILTER (outcome = 'died_in_icu') / nullif(count(*) FILTER (outcome <> 'unknown'), 0) AS icu_mortality,
  count(*) FILTER (expired = 1) / nullif(count(a.hadm_id), 0) AS hospital_mortality,
  median(o.los_hours) AS median_los_hours
FROM ({LABELLED_COHORT_SQL}) c
LEFT JOIN (SELECT DISTINCT stay_id, hadm_id FROM icustays) i ON i.stay_id = c.stay_id
LEFT JOIN (SELECT DISTINCT stay_id, outcome, los_hours FROM ({ICU_OUTCOMES_SQL})) o ON o.stay_id = c.stay_id
LEFT JOIN (SELECT hadm_id, max(hospital_expire_flag) AS expired FROM admissions GROUP BY hadm_id) a
  ON a.hadm_id = i.hadm_id
GROUP BY 1, 2, 3
"""
