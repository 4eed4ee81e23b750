"""Time-band cohort variant: sepsis and shock defined by events close in time.

* :func:`adult_first_stays`, :func:`eligible_stays` – adult first stays by
  anchor age, and those with a stored length of at least 12 (in the
  column's own unit, days)
* :func:`sepsis_evidence` – organ-failure hours, septic suspected
  infections and positive cultures as one timed event table
* :func:`culture_confirmed_sepsis` – infections with an organ-failure hour
  within a day and a positive culture within three days
* :func:`exclude_on_admission` – keep infections suspected more than 6 h
  after ICU admission
* :func:`shock_evidence`, :func:`temporal_shock` – vasopressor and high
  lactate both within a day of a low mean pressure
* :func:`eligible_sepsis` – eligible stays flagged with confirmed sepsis

Band conditions are equi-joins on (key, time bin) plus the exact range (see
:func:`chartwise.operators.joins.band_join`). Evidence is restricted to
eligible stays before any band join. :func:`temporal_shock_stays` answers
"does the stay qualify" in one sweep and never builds the combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config as cfg
from chartwise.functions.time import shift_hours
from chartwise.operators.joins import band_join, centres_near_all
from chartwise.operators.relational import compact, first_per_key, flag_exists
from chartwise.plans._io import tables

STAY_COLS = ["subject_id", "hadm_id", "stay_id", "intime", "outtime", "los", "gender",
             "anchor_age"]
COMBO_COLS = ["subject_id", "stay_id", "suspected_infection_time", "sofa_time",
              "positive_culture_time"]


def adult_first_stays(patients: DataFrame, icustays: DataFrame,
                      min_age: int = cfg.ADULT_AGE) -> DataFrame:
    """First stay (earliest ``intime``, then smaller ``stay_id``) of each
    patient whose anchor age is at least ``min_age``, with demographics."""
    adults = patients.where(F.col("anchor_age") >= min_age).select(
        "subject_id", "gender", "anchor_age")
    stays = icustays.select("subject_id", "hadm_id", "stay_id", "intime", "outtime", "los")
    first = first_per_key(stays.join(adults.select("subject_id"), "subject_id", "left_semi"),
                          ["subject_id"], ["intime", "stay_id"])
    return first.join(adults, "subject_id", "inner").select(*STAY_COLS)


def eligible_stays(first_stays: DataFrame, min_los: float = cfg.MIN_STAY_HOURS) -> DataFrame:
    """Adult first stays with stored ``los >= min_los``, compared as stored."""
    return first_stays.where(F.col("los") >= min_los).select(*STAY_COLS)


def sepsis_evidence(sofa: DataFrame, sepsis3: DataFrame, microbiologyevents: DataFrame,
                    min_sofa: int = 2) -> DataFrame:
    """Distinct timed evidence rows ``(kind, subject_id, stay_id, event_time)``.

    * ``sofa`` – hours with ``sofa_24hours >= min_sofa`` (stay only)
    * ``infection`` – suspected infections of septic episodes
    * ``culture`` – timed cultures that grew an organism (subject only)
    """
    null_id = F.lit(None).cast("bigint")
    sofa_ev = sofa.where(F.col("sofa_24hours") >= min_sofa).select(
        F.lit("sofa").alias("kind"), null_id.alias("subject_id"), "stay_id",
        F.col("starttime").alias("event_time"))
    infection = sepsis3.where(F.col("sepsis3")).select(
        F.lit("infection").alias("kind"), "subject_id", "stay_id",
        F.col("suspected_infection_time").alias("event_time"))
    culture = microbiologyevents.where(
        F.col("org_name").isNotNull() & F.col("charttime").isNotNull()).select(
        F.lit("culture").alias("kind"), "subject_id", null_id.alias("stay_id"),
        F.col("charttime").alias("event_time"))
    return sofa_ev.unionByName(infection).unionByName(culture).distinct()


def culture_confirmed_sepsis(eligible: DataFrame, evidence: DataFrame,
                             sofa_band_hours: float = 24.0,
                             culture_band_hours: float = 72.0) -> DataFrame:
    """Every distinct (infection, SOFA hour, culture) combination of eligible
    stays: a SOFA hour of the same stay within ±24 h of the infection and a
    culture of the same subject within ±72 h of it (inclusive bounds)."""
    stays = eligible.select("stay_id")
    infections = (evidence.where(F.col("kind") == "infection")
                  .join(stays, "stay_id", "left_semi")
                  .select("subject_id", "stay_id",
                          F.col("event_time").alias("suspected_infection_time")))
    sofa_ev = (evidence.where(F.col("kind") == "sofa").join(stays, "stay_id", "left_semi")
               .select("stay_id", F.col("event_time").alias("sofa_time")))
    cultures = (evidence.where(F.col("kind") == "culture")
                .join(eligible.select("subject_id"), "subject_id", "left_semi")
                .select("subject_id", F.col("event_time").alias("positive_culture_time")))
    with_culture = band_join(infections, cultures, ["subject_id"], "suspected_infection_time",
                             "positive_culture_time", culture_band_hours, culture_band_hours)
    combos = band_join(with_culture, sofa_ev, ["stay_id"], "suspected_infection_time",
                       "sofa_time", sofa_band_hours, sofa_band_hours)
    return combos.select(*COMBO_COLS).distinct()


def exclude_on_admission(confirmed: DataFrame, icustays: DataFrame,
                         grace_hours: float = cfg.NEW_ONSET_GRACE_HOURS) -> DataFrame:
    """Combinations whose infection was suspected strictly more than
    ``grace_hours`` after the stay's ICU admission."""
    intimes = icustays.select("stay_id", "intime")
    return (confirmed.join(intimes, "stay_id", "inner")
            .where(F.col("suspected_infection_time") > shift_hours("intime", grace_hours))
            .select(*COMBO_COLS))


def shock_evidence(inputevents: DataFrame, chartevents: DataFrame) -> DataFrame:
    """Distinct timed shock events ``(kind, stay_id, event_time)``:
    vasopressor starts, low mean pressures and high lactate-coded readings.

    The chart table is scanned once for both reading kinds.
    """
    vaso = inputevents.where(F.col("itemid").isin(list(cfg.BAND_VASOPRESSOR_CODES))).select(
        F.lit("vasopressor").alias("kind"), "stay_id", F.col("starttime").alias("event_time"))
    v = F.col("valuenum")
    hypo = F.col("itemid").isin(list(cfg.HYPOTENSION_CODES)) & (v < cfg.HYPOTENSION_BELOW)
    lact = F.col("itemid").isin(list(cfg.BAND_LACTATE_CODES)) & (v > cfg.LACTATE_ABOVE)
    codes = sorted(set(cfg.HYPOTENSION_CODES) | set(cfg.BAND_LACTATE_CODES))
    readings = (chartevents.where(F.col("itemid").isin(codes) & v.isNotNull() & ~F.isnan(v)
                                  & (hypo | lact))
                .select(F.when(hypo, F.lit("hypotension")).otherwise(F.lit("lactate"))
                        .alias("kind"), "stay_id", F.col("charttime").alias("event_time")))
    return vaso.unionByName(readings).distinct()


def _kind(evidence: DataFrame, kind: str, name: str) -> DataFrame:
    return evidence.where(F.col("kind") == kind).select("stay_id", F.col("event_time").alias(name))


def temporal_shock(excluded: DataFrame, shock_ev: DataFrame, band_hours: float = 24.0) -> DataFrame:
    """Every distinct combination of a post-admission confirmed-sepsis row and
    a (vasopressor, hypotension, lactate) triple of the same stay with the
    vasopressor and lactate times each within ±``band_hours`` of the
    hypotension time (so they may be twice the band apart).

    Both inputs hold distinct rows, so the combinations are distinct too."""
    stays = excluded.select("stay_id").distinct()
    ev = shock_ev.join(stays, "stay_id", "left_semi")
    hypo = _kind(ev, "hypotension", "hypotension_time")
    vaso = _kind(ev, "vasopressor", "vasopressor_starttime")
    lact = _kind(ev, "lactate", "high_lactate_time")
    triples = band_join(band_join(hypo, vaso, ["stay_id"], "hypotension_time",
                                  "vasopressor_starttime", band_hours, band_hours),
                        lact, ["stay_id"], "hypotension_time", "high_lactate_time",
                        band_hours, band_hours)
    return (excluded.join(triples, "stay_id", "inner")
            .select(*COMBO_COLS, "vasopressor_starttime", "hypotension_time", "high_lactate_time"))


def temporal_shock_stays(excluded: DataFrame, shock_ev: DataFrame,
                         band_hours: float = 24.0) -> DataFrame:
    """Distinct (subject, stay) pairs meeting :func:`temporal_shock`'s test,
    found in one sweep over each stay's events instead of the combinations."""
    ev = shock_ev.join(excluded.select("stay_id").distinct(), "stay_id", "left_semi")
    shocked = centres_near_all(ev, ["stay_id"], "event_time", "kind", "hypotension", ["vasopressor", "lactate"], band_hours)
    return (excluded.select("subject_id", "stay_id").distinct()
            .join(shocked.select("stay_id").distinct(), "stay_id", "left_semi")
            .select("subject_id", "stay_id"))


def eligible_sepsis(eligible: DataFrame, excluded: DataFrame) -> DataFrame:
    """Eligible stays with ``has_sepsis``: a post-admission confirmed sepsis row exists."""
    base = eligible.select("subject_id", "stay_id", "intime", "outtime", "los")
    return flag_exists(base, excluded, ["stay_id"], "has_sepsis").select(
        "subject_id", "stay_id", "intime", "outtime", "los", "has_sepsis")


# --- entry points -------------------------------------------------------------

def _eligible(t) -> DataFrame:
    return eligible_stays(adult_first_stays(t.patients, t.icustays))


def _excluded(t) -> DataFrame:
    """Post-admission confirmed sepsis."""
    confirmed = culture_confirmed_sepsis(
        _eligible(t), sepsis_evidence(t.sofa, t.sepsis3, t.microbiologyevents))
    return exclude_on_admission(confirmed, t.icustays)


def run_adult_first_stays(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return adult_first_stays(t.patients, t.icustays)


def run_eligible_stays(spark: SparkSession, root: str) -> DataFrame:
    return _eligible(tables(spark, root))


def run_sepsis_evidence(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return sepsis_evidence(t.sofa, t.sepsis3, t.microbiologyevents)


def run_culture_confirmed_sepsis(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return culture_confirmed_sepsis(_eligible(t),
                                    sepsis_evidence(t.sofa, t.sepsis3, t.microbiologyevents))


def run_exclude_on_admission(spark: SparkSession, root: str) -> DataFrame:
    return _excluded(tables(spark, root))


def run_shock_evidence(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return shock_evidence(t.inputevents, t.chartevents)


def run_temporal_shock(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return temporal_shock(compact(_excluded(t)), shock_evidence(t.inputevents, t.chartevents))


def run_temporal_shock_stays(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return temporal_shock_stays(compact(_excluded(t)), shock_evidence(t.inputevents, t.chartevents))


def run_eligible_sepsis(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return eligible_sepsis(_eligible(t), _excluded(t))


# --- reference SQL (DuckDB): plain range joins ---------------------------------

ADULT_FIRST_STAYS_SQL = """
SELECT subject_id, hadm_id, stay_id, intime, outtime, los, gender, anchor_age FROM (
  SELECT i.subject_id, i.hadm_id, i.stay_id, i.intime, i.outtime, i.los, p.gender, p.anchor_age,
         row_number() OVER (PARTITION BY i.subject_id ORDER BY i.intime, i.stay_id) AS rn
  FROM icustays i JOIN patients p ON i.subject_id = p.subject_id
  WHERE p.anchor_age >= 18) WHERE rn = 1
"""

ELIGIBLE_STAYS_SQL = f"SELECT * FROM ({ADULT_FIRST_STAYS_SQL}) WHERE los >= 12"

SEPSIS_EVIDENCE_SQL = """
SELECT DISTINCT 'sofa' AS kind, CAST(NULL AS BIGINT) AS subject_id, stay_id,
       starttime AS event_time FROM sofa WHERE sofa_24hours >= 2
UNION
SELECT DISTINCT 'infection', subject_id, stay_id, suspected_infection_time
FROM sepsis3 WHERE sepsis3
UNION
SELECT DISTINCT 'culture', subject_id, CAST(NULL AS BIGINT), charttime
FROM microbiologyevents WHERE org_name IS NOT NULL AND charttime IS NOT NULL
"""

CULTURE_CONFIRMED_SEPSIS_SQL = f"""
WITH ev AS ({SEPSIS_EVIDENCE_SQL}), el AS ({ELIGIBLE_STAYS_SQL})
SELECT DISTINCT i.subject_id, i.stay_id, i.event_time AS suspected_infection_time,
       s.event_time AS sofa_time, c.event_time AS positive_culture_time
FROM ev i
JOIN ev s ON s.kind = 'sofa' AND s.stay_id = i.stay_id
  AND s.event_time BETWEEN i.event_time - INTERVAL 24 HOUR AND i.event_time + INTERVAL 24 HOUR
JOIN ev c ON c.kind = 'culture' AND c.subject_id = i.subject_id
  AND c.event_time BETWEEN i.event_time - INTERVAL 72 HOUR AND i.event_time + INTERVAL 72 HOUR
WHERE i.kind = 'infection' AND i.stay_id IN (SELECT stay_id FROM el)
"""

EXCLUDE_ON_ADMISSION_SQL = f"""
SELECT c.* FROM ({CULTURE_CONFIRMED_SEPSIS_SQL}) c JOIN icustays i ON c.stay_id = i.stay_id
WHERE c.suspected_infection_time > i.intime + INTERVAL 6 HOUR
"""

SHOCK_EVIDENCE_SQL = """
SELECT DISTINCT 'vasopressor' AS kind, stay_id, starttime AS event_time FROM inputevents
WHERE itemid IN (221906, 221289, 221662, 221653)
UNION
SELECT DISTINCT 'hypotension', stay_id, charttime FROM chartevents
WHERE itemid IN (220052, 220181) AND valuenum < 65
UNION
SELECT DISTINCT 'lactate', stay_id, charttime FROM chartevents
WHERE itemid IN (223835, 225668) AND valuenum > 2
"""

TEMPORAL_SHOCK_SQL = f"""
WITH x AS ({EXCLUDE_ON_ADMISSION_SQL}), ev AS ({SHOCK_EVIDENCE_SQL})
SELECT DISTINCT x.*, v.event_time AS vasopressor_starttime, h.event_time AS hypotension_time,
       l.event_time AS high_lactate_time
FROM x
JOIN ev h ON h.kind = 'hypotension' AND h.stay_id = x.stay_id
JOIN ev v ON v.kind = 'vasopressor' AND v.stay_id = x.stay_id
  AND v.event_time BETWEEN h.event_time - INTERVAL 24 HOUR AND h.event_time + INTERVAL 24 HOUR
JOIN ev l ON l.kind = 'lactate' AND l.stay_id = x.stay_id
  AND l.event_time BETWEEN h.event_time - INTERVAL 24 HOUR AND h.event_time + INTERVAL 24 HOUR
"""

TEMPORAL_SHOCK_STAYS_SQL = f"SELECT DISTINCT subject_id, stay_id FROM ({TEMPORAL_SHOCK_SQL})"

ELIGIBLE_SEPSIS_SQL = f"""
SELECT e.subject_id, e.stay_id, e.intime, e.outtime, e.los,
       e.stay_id IN (SELECT stay_id FROM ({EXCLUDE_ON_ADMISSION_SQL})) AS has_sepsis
FROM ({ELIGIBLE_STAYS_SQL}) e
"""
