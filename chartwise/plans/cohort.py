"""Main cohort: adult first ICU stays with sepsis, new-onset and shock labels.

Pipeline (each step is a DataFrame function):

* :func:`adult_patients` – patients aged 18+ at any admission
* :func:`first_stays` / :func:`first_stay_duration` – earliest stay per patient
* :func:`new_onset_label` – sepsis episodes with onset more than 6 h after ICU admission
* :func:`septic_shock_label` – sepsis with vasopressors and low pressure or high lactate
* :func:`labelled_cohort` – one labelled first stay per adult
* :func:`cohort_summary` – counts per sepsis category and shock status

Per-patient choices are aggregates (map-side combined), the shock evidence
is found in one filtered scan of the chart table, and evidence is reduced
to distinct stays before any join, so repeated readings never multiply
cohort rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config as cfg
from chartwise.functions.scalar import categorize
from chartwise.functions.time import age_at, elapsed_hours
from chartwise.operators.relational import first_per_key
from chartwise.plans._io import output_path, tables
from chartwise.sources.sinks import replace_table


def adult_patients(patients: DataFrame, admissions: DataFrame,
                   min_age: int = cfg.ADULT_AGE) -> DataFrame:
    """Patients with at least one admission at age ``min_age`` or more.

    Age at an admission is ``year(admittime) - anchor_year + anchor_age``.
    A semi-join keeps each patient once however many admissions qualify.
    """
    p = patients.select("subject_id", "anchor_year", "anchor_age").alias("p")
    a = admissions.select("subject_id", "admittime").alias("a")
    cond = (F.col("p.subject_id") == F.col("a.subject_id")) & (
        age_at(F.col("a.admittime"), F.col("p.anchor_year"), F.col("p.anchor_age")) >= min_age)
    return p.join(a, cond, "left_semi").select("subject_id").distinct()


def first_stays(icustays: DataFrame) -> DataFrame:
    """Each patient's earliest ICU stay (ties: smaller ``stay_id``)."""
    stays = icustays.select("subject_id", "stay_id", "hadm_id", "intime", "outtime", "los")
    return first_per_key(stays, ["subject_id"], ["intime", "stay_id"])


def _duration_category(los_hours):
    return F.when(los_hours >= cfg.LONG_STAY_HOURS, F.lit("GTE_24H")).otherwise(F.lit("GTE_12H"))


def first_stay_duration(icustays: DataFrame, min_hours: float = cfg.MIN_STAY_HOURS) -> DataFrame:
    """First stays lasting at least ``min_hours``, with length and class.

    The first stay is chosen before the length filter, so a short first stay
    is not replaced by a later one. A NULL ``outtime`` gives no row.
    """
    first = first_stays(icustays).withColumn("los_hours", elapsed_hours("intime", "outtime"))
    return (first.where(F.col("los_hours") >= min_hours)
            .select("subject_id", "stay_id", "los_hours",
                    _duration_category(F.col("los_hours")).alias("duration_category")))


def new_onset_label(sepsis3: DataFrame, icustays: DataFrame,
                    grace_hours: float = cfg.NEW_ONSET_GRACE_HOURS) -> DataFrame:
    """Distinct (subject, stay, is_sepsis, is_new_sepsis) per sepsis episode.

    ``is_new_sepsis`` is 1 for a septic episode whose ``sofa_time`` is more
    than ``grace_hours`` after ICU admission, 0 when ``sepsis3`` is false and
    NULL for early or pre-existing sepsis.
    """
    s = sepsis3.select("subject_id", "stay_id", "sofa_time", "sepsis3")
    i = icustays.select("stay_id", "intime")
    hours = elapsed_hours("intime", "sofa_time")
    label = (F.when(F.col("sepsis3") & (hours > grace_hours), F.lit(1))
             .when(~F.col("sepsis3"), F.lit(0)))
    return (s.join(i, "stay_id", "inner")
            .select("subject_id", "stay_id", F.col("sepsis3").alias("is_sepsis"),
                    label.cast("int").alias("is_new_sepsis"))
            .distinct())


def vasopressor_stays(inputevents: DataFrame,
                      codes: Sequence[int] = cfg.VASOPRESSOR_CODES) -> DataFrame:
    """Distinct stays with an administration of one of the vasopressor codes."""
    return inputevents.where(F.col("itemid").isin(list(codes))).select("stay_id").distinct()


def hypotension_or_lactate_stays(chartevents: DataFrame,
                                 hypotension_codes: Sequence[int] = cfg.HYPOTENSION_CODES,
                                 below: float = cfg.HYPOTENSION_BELOW,
                                 lactate_codes: Sequence[int] = cfg.LACTATE_CODES,
                                 above: float = cfg.LACTATE_ABOVE) -> DataFrame:
    """Distinct stays with a low mean pressure or a high lactate-coded reading.

    One scan of the chart table answers both tests; the code lists reach the
    Parquet scan as a pushed filter. Boundary values and NULLs never count.
    """
    codes = sorted(set(hypotension_codes) | set(lactate_codes))
    v = F.col("valuenum")
    hit = ((F.col("itemid").isin(list(hypotension_codes)) & (v < below))
           | (F.col("itemid").isin(list(lactate_codes)) & (v > above)))
    return (chartevents.where(F.col("itemid").isin(codes) & v.isNotNull() & ~F.isnan(v) & hit)
            .select("stay_id").distinct())


def septic_shock_label(sepsis3: DataFrame, icustays: DataFrame, inputevents: DataFrame,
                       chartevents: DataFrame) -> DataFrame:
    """Rows of :func:`new_onset_label` with ``is_septic_shock``.

    Shock is 1 when the row is septic, the stay received a vasopressor and
    the stay had a low mean pressure or a high lactate-coded reading, at any
    time in the stay; otherwise 0.
    """
    labels = new_onset_label(sepsis3, icustays)
    vaso = vasopressor_stays(inputevents).withColumn("_vaso", F.lit(True))
    hemo = hypotension_or_lactate_stays(chartevents).withColumn("_hemo", F.lit(True))
    shock = F.when(F.col("is_sepsis") & F.col("_vaso").isNotNull() & F.col("_hemo").isNotNull(),
                   F.lit(1)).otherwise(F.lit(0))
    return (labels.join(vaso, "stay_id", "left").join(hemo, "stay_id", "left")
            .select("subject_id", "stay_id", "is_sepsis", "is_new_sepsis",
                    shock.cast("int").alias("is_septic_shock")))


def labelled_cohort(patients: DataFrame, admissions: DataFrame, icustays: DataFrame,
                    sepsis3: DataFrame, inputevents: DataFrame,
                    chartevents: DataFrame) -> DataFrame:
    """One labelled first ICU stay per adult patient.

    * ``is_sepsis`` – any sepsis episode of the stay is septic (false if none)
    * ``is_new_sepsis`` – -1 without sepsis rows, else the largest new-onset
      label with NULL read as 0
    * ``is_septic_shock`` – the largest shock label, 0 when absent
    * ``los_hours``, ``duration_category`` – as :func:`first_stay_duration`,
      NULL for first stays under 12 h or without ``outtime``
    """
    adults = adult_patients(patients, admissions)
    stays = icustays.join(adults, "subject_id", "left_semi")
    first = first_stays(stays)
    per_stay = (septic_shock_label(sepsis3, icustays, inputevents, chartevents)
                .groupBy("stay_id").agg(
                    F.max("is_sepsis").alias("_any_sepsis"),
                    F.max(F.coalesce(F.col("is_new_sepsis"), F.lit(0))).alias("_new"),
                    F.max("is_septic_shock").alias("_shock")))
    los = elapsed_hours("intime", "outtime")
    has_rows = F.col("_any_sepsis").isNotNull()
    return (first.join(per_stay, "stay_id", "left")
            .withColumn("los_hours", F.when(los >= cfg.MIN_STAY_HOURS, los))
            .select("subject_id", "stay_id",
                    F.coalesce(F.col("_any_sepsis"), F.lit(False)).alias("is_sepsis"),
                    F.when(has_rows, F.col("_new")).otherwise(F.lit(-1)).cast("int")
                    .alias("is_new_sepsis"),
                    F.coalesce(F.col("_shock"), F.lit(0)).cast("int").alias("is_septic_shock"),
                    "los_hours",
                    F.when(F.col("los_hours").isNotNull(),
                           _duration_category(F.col("los_hours"))).alias("duration_category")))


def cohort_summary(cohort: DataFrame) -> DataFrame:
    """Cohort rows counted by sepsis category and septic-shock status."""
    category = categorize([
        (~F.col("is_sepsis"), cfg.SEPSIS_CATEGORY_NONE),
        (F.col("is_new_sepsis") == 1, cfg.SEPSIS_CATEGORY_NEW),
        (F.col("is_new_sepsis") == 0, cfg.SEPSIS_CATEGORY_EARLY),
    ], cfg.SEPSIS_CATEGORY_ERROR)
    shock = F.when(F.col("is_septic_shock") == 1, F.lit(cfg.SHOCK_STATUS_YES)).otherwise(
        F.lit(cfg.SHOCK_STATUS_NO))
    return (cohort.select(category.alias("sepsis_category"), shock.alias("shock_status"))
            .groupBy("sepsis_category", "shock_status")
            .agg(F.count(F.lit(1)).alias("count")))


# --- entry points reading a folder of input tables ---------------------------

def run_adult_patients(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return adult_patients(t.patients, t.admissions)


def run_first_stay_duration(spark: SparkSession, root: str) -> DataFrame:
    return first_stay_duration(tables(spark, root).icustays)


def run_new_onset_label(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return new_onset_label(t.sepsis3, t.icustays)


def run_septic_shock_label(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return septic_shock_label(t.sepsis3, t.icustays, t.inputevents, t.chartevents)


def cohort_from(spark: SparkSession, root: str) -> DataFrame:
    """The labelled cohort computed from the tables under ``root`` (not written)."""
    t = tables(spark, root)
    return labelled_cohort(t.patients, t.admissions, t.icustays, t.sepsis3, t.inputevents,
                           t.chartevents)


def run_labelled_cohort(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the cohort and write it as table ``labelled_cohort``, replacing earlier output."""
    return replace_table(cohort_from(spark, root),
                         output_path(spark, "labelled_cohort", out_dir), "labelled_cohort")


def run_cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    return cohort_summary(cohort_from(spark, root))


# --- reference SQL (DuckDB) over the input tables, used by the tests ----------

ADULT_PATIENTS_SQL = """
SELECT DISTINCT p.subject_id
FROM patients p JOIN admissions a ON p.subject_id = a.subject_id
WHERE year(a.admittime) - p.anchor_year + p.anchor_age >= 18
"""

FIRST_STAY_DURATION_SQL = """
WITH ranked AS (
  SELECT subject_id, stay_id, intime, outtime,
         row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS rn
  FROM icustays),
d AS (
  SELECT subject_id, stay_id,
         (epoch_us(outtime) - epoch_us(intime)) / 3600000000.0 AS los_hours
  FROM ranked WHERE rn = 1)
SELECT subject_id, stay_id, los_hours,
       CASE WHEN los_hours >= 24 THEN 'GTE_24H' ELSE 'GTE_12H' END AS duration_category
FROM d WHERE los_hours >= 12
"""

NEW_ONSET_LABEL_SQL = """
SELECT DISTINCT s.subject_id, s.stay_id, s.sepsis3 AS is_sepsis,
  CAST(CASE WHEN s.sepsis3 AND (epoch_us(s.sofa_time) - epoch_us(i.intime)) / 3600000000.0 > 6
            THEN 1 WHEN NOT s.sepsis3 THEN 0 END AS INTEGER) AS is_new_sepsis
FROM sepsis3 s JOIN icustays i ON s.stay_id = i.stay_id
"""

SEPTIC_SHOCK_LABEL_SQL = f"""
WITH labels AS ({NEW_ONSET_LABEL_SQL}),
vaso AS (SELECT DISTINCT stay_id FROM inputevents WHERE itemid IN (221906, 221289)),
hemo AS (SELECT DISTINCT stay_id FROM chartevents
         WHERE (itemid IN (220052, 220181) AND valuenum < 65)
            OR (itemid = 223835 AND valuenum > 2))
SELECT l.subject_id, l.stay_id, l.is_sepsis, l.is_new_sepsis,
  CAST(CASE WHEN l.is_sepsis AND l.stay_id IN (SELECT stay_id FROM vaso)
                 AND l.stay_id IN (SELECT stay_id FROM hemo) THEN 1 ELSE 0 END AS INTEGER)
    AS is_septic_shock
FROM labels l
"""

LABELLED_COHORT_SQL = f"""
WITH adults AS ({ADULT_PATIENTS_SQL}),
ranked AS (
  SELECT i.*, row_number() OVER (PARTITION BY i.subject_id ORDER BY i.intime, i.stay_id) AS rn
  FROM icustays i WHERE i.subject_id IN (SELECT subject_id FROM adults)),
shock AS ({SEPTIC_SHOCK_LABEL_SQL}),
per_stay AS (
  SELECT stay_id, bool_or(is_sepsis) AS any_sepsis,
         max(coalesce(is_new_sepsis, 0)) AS new_label, max(is_septic_shock) AS shock
  FROM shock GROUP BY stay_id),
dur AS ({FIRST_STAY_DURATION_SQL})
SELECT r.subject_id, r.stay_id, coalesce(p.any_sepsis, false) AS is_sepsis,
       CAST(CASE WHEN p.stay_id IS NULL THEN -1 ELSE p.new_label END AS INTEGER) AS is_new_sepsis,
       CAST(coalesce(p.shock, 0) AS INTEGER) AS is_septic_shock,
       d.los_hours, d.duration_category
FROM ranked r
LEFT JOIN per_stay p ON r.stay_id = p.stay_id
LEFT JOIN dur d ON r.stay_id = d.stay_id
WHERE r.rn = 1
"""

COHORT_SUMMARY_SQL = f"""
WITH c AS ({LABELLED_COHORT_SQL})
SELECT CASE WHEN NOT is_sepsis THEN 'Sem sepse'
            WHEN is_new_sepsis = 1 THEN 'Sepse nova (> 6 horas)'
            WHEN is_new_sepsis = 0 THEN 'Sepse precoce ou pré-existente (≤ 6 horas)'
            ELSE 'Erro de classificação' END AS sepsis_category,
       CASE WHEN is_septic_shock = 1 THEN 'Com choque séptico'
            ELSE 'Sem choque séptico' END AS shock_status,
       count(*) AS count
FROM c GROUP BY 1, 2
"""
