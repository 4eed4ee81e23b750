"""Keys-only cohort variant: adult first stays of 24 h or more, sepsis
criteria, and shock found through the item dictionary's label text.

The few matching codes are read from the item dictionary first, so that the
scans of the fact tables can filter on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config as cfg
from chartwise.functions.scalar import label_matches
from chartwise.functions.time import elapsed_hours
from chartwise.operators.relational import flag_exists, membership_audit
from chartwise.plans._io import tables
from chartwise.plans.cohort import adult_patients, first_stays


def adult_long_first_stays(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                            min_hours: float) -> DataFrame:
    adults = adult_patients(patients, admissions)
    first = first_stays(icustays.join(adults, "subject_id", "left_semi"))
    return first.where(elapsed_hours("intime", "outtime") >= min_hours)


def adult_stays_24h(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                    min_hours: float = cfg.LONG_STAY_HOURS) -> DataFrame:
    """Adults' first ICU stays lasting at least ``min_hours``, keys only.

    The first stay is chosen before the length test; a short first stay is
    not replaced by a later one.
    """
    return adult_long_first_stays(patients, admissions, icustays, min_hours).select(
        "subject_id", "stay_id")


def sepsis_stays(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                 sepsis3: DataFrame, grace_hours: float = cfg.NEW_ONSET_GRACE_HOURS) -> DataFrame:
    """Adult 24-hour stays with a septic episode, and whether some septic
    episode began more than ``grace_hours`` after admission (``new_onset``)."""
    stays = adult_long_first_stays(patients, admissions, icustays, cfg.LONG_STAY_HOURS)
    septic = sepsis3.where(F.col("sepsis3")).select("stay_id", "sofa_time")
    late = F.coalesce(elapsed_hours("intime", "sofa_time") > grace_hours, F.lit(False))
    return (stays.select("subject_id", "stay_id", "intime").join(septic, "stay_id", "inner")
            .groupBy("subject_id", "stay_id").agg(F.max(late).alias("new_onset")))


def dictionary_shock(new_onset: DataFrame, inputevents: DataFrame, chartevents: DataFrame,
                     d_items: DataFrame, vasopressor_text: str = cfg.VASOPRESSOR_LABEL_TEXT,
                     lactate_text: str = cfg.LACTATE_LABEL_TEXT,
                     lactate_above: float = cfg.LACTATE_ABOVE) -> DataFrame:
    """Shock flag of new-onset septic stays, with drug and lab items chosen
    by a lower-cased substring of their dictionary label (no pressure test)."""

    def codes(text: str) -> list[int]:
        # The dictionary has one row per item code, however many events there are.
        found = d_items.where(label_matches("label", text) & F.col("itemid").isNotNull())
        return sorted({r["itemid"] for r in found.select("itemid").collect()})

    base = new_onset.select("subject_id", "stay_id")
    v = F.col("valuenum")
    vaso = inputevents.where(F.col("itemid").isin(codes(vasopressor_text))).join(base, "stay_id", "left_semi")
    lact = (chartevents.where(F.col("itemid").isin(codes(lactate_text)) & ~F.isnan(v) & (v > lactate_above))
            .join(base, "stay_id", "left_semi"))
    flagged = flag_exists(flag_exists(base, vaso, ["stay_id"], "_vaso"), lact, ["stay_id"], "_lact")
    return flagged.select("subject_id", "stay_id",
                          (F.col("_vaso") & F.col("_lact")).alias("has_shock"))


# --- entry points -------------------------------------------------------------

def run_adult_stays_24h(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return adult_stays_24h(t.patients, t.admissions, t.icustays)


def run_sepsis_stays(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return sepsis_stays(t.patients, t.admissions, t.icustays, t.sepsis3)


def run_dictionary_shock(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    new_onset = sepsis_stays(t.patients, t.admissions, t.icustays, t.sepsis3).where(
        F.col("new_onset"))
    return dictionary_shock(new_onset, t.inputevents, t.chartevents, t.d_items)


def run_membership_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each adult 24-hour stay tagged ``in_both`` or ``left_only`` against the
    septic stays, matched on subject and stay."""
    t = tables(spark, root)
    left = adult_stays_24h(t.patients, t.admissions, t.icustays)
    right = sepsis_stays(t.patients, t.admissions, t.icustays, t.sepsis3)
    return membership_audit(left, right, ["subject_id", "stay_id"]).select(
        "subject_id", "stay_id", "status")


# --- reference SQL (DuckDB) ------------------------------------------------------

def _adults() -> str:
    from chartwise.plans.cohort import ADULT_PATIENTS_SQL
    return ADULT_PATIENTS_SQL


ADULT_STAYS_24H_SQL = f"""
WITH r AS (
  SELECT i.*, row_number() OVER (PARTITION BY i.subject_id ORDER BY i.intime, i.stay_id) AS rn
  FROM icustays i WHERE i.subject_id IN (SELECT subject_id FROM ({_adults()})))
SELECT subject_id, stay_id FROM r
WHERE rn = 1 AND (epoch_us(outtime) - epoch_us(intime)) / 3600000000.0 >= 24
"""

SEPSIS_STAYS_SQL = f"""
SELECT a.subject_id, a.stay_id,
  bool_or(coalesce((epoch_us(s.sofa_time) - epoch_us(i.intime)) / 3600000000.0 > 6, false))
    AS new_onset
FROM ({ADULT_STAYS_24H_SQL}) a JOIN icustays i ON a.stay_id = i.stay_id
JOIN sepsis3 s ON s.stay_id = a.stay_id AND s.sepsis3
GROUP BY a.subject_id, a.stay_id
"""

DICTIONARY_SHOCK_SQL = f"""
SELECT s.subject_id, s.stay_id,
  s.stay_id IN (SELECT stay_id FROM inputevents WHERE itemid IN
                (SELECT itemid FROM d_items WHERE lower(label) LIKE '%vasopressor%'))
  AND s.stay_id IN (SELECT stay_id FROM chartevents WHERE valuenum > 2 AND itemid IN
                (SELECT itemid FROM d_items WHERE lower(label) LIKE '%lactate%')) AS has_shock
FROM ({SEPSIS_STAYS_SQL}) s WHERE s.new_onset
"""

MEMBERSHIP_AUDIT_SQL = f"""
SELECT a.subject_id, a.stay_id,
  CASE WHEN EXISTS (SELECT 1 FROM ({SEPSIS_STAYS_SQL}) s
                    WHERE s.subject_id = a.subject_id AND s.stay_id = a.stay_id)
       THEN 'in_both' ELSE 'left_only' END AS status
FROM ({ADULT_STAYS_24H_SQL}) a
"""
