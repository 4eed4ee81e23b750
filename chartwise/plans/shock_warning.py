"""Early warning of septic shock: when it began, and samples to predict it.

* :func:`shock_onset` – the time at which a shock stay first met every criterion
* :func:`shock_warning_samples` – six hours of vital signs per patient hour,
  labelled by whether shock begins within the next six hours
* :func:`shock_probabilities` – for every sample, the probability from a model
  that has not seen the patient
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config as cfg
from chartwise.functions.time import elapsed_hours, shift_hours
from chartwise.operators import stats
from chartwise.operators.ordering import hashed_positions
from chartwise.operators.relational import compact
from chartwise.plans._io import output_path, tables
from chartwise.plans.cohort import LABELLED_COHORT_SQL, cohort_from
from chartwise.plans.panel import WINDOW_FEATURES_6H_SQL, panel1_from, window_features_6h
from chartwise.sources.sinks import replace_table

CRITERIA = ["sepsis_time", "vasopressor_time", "evidence_time"]
FEATURES = ["avg_hr_6h", "avg_rr_6h", "avg_spo2_6h", "avg_map_6h", "max_sofa_6h"]
LABEL = "shock_within_6h"
FOLDS = 3


def shock_onset(cohort: DataFrame, icustays: DataFrame, sepsis3: DataFrame, inputevents: DataFrame,
                chartevents: DataFrame) -> DataFrame:
    """Per cohort stay with septic shock, the first time of each criterion and
    ``shock_time``, the latest of the three.

    ``hours_from_admission`` is negative when all criteria were met before the
    ICU admission. Events outside the stay count too.
    """
    v = F.col("valuenum")
    evidence = ((F.col("itemid").isin(list(cfg.HYPOTENSION_CODES)) & (v < cfg.HYPOTENSION_BELOW))
                | (F.col("itemid").isin(list(cfg.LACTATE_CODES)) & (v > cfg.LACTATE_ABOVE)))

    def events(rows: DataFrame, when: Column | str, name: str) -> DataFrame:
        return rows.select("stay_id", F.lit(name).alias("criterion"), F.col(when).alias("event_time"))

    shocked = cohort.where(F.col("is_septic_shock") == 1).select("subject_id", "stay_id")
    met = (events(sepsis3.where("sepsis3"), "sofa_time", "sepsis_time")
           .unionByName(events(inputevents.where(F.col("itemid").isin(list(cfg.VASOPRESSOR_CODES))),
                               "starttime", "vasopressor_time"))
           .unionByName(events(chartevents.where(evidence & ~F.isnan(v)), "charttime", "evidence_time")))
    firsts = met.groupBy("stay_id").agg(*[
        F.min(F.when(F.col("criterion") == c, F.col("event_time"))).alias(c) for c in CRITERIA])
    admitted = icustays.groupBy("stay_id").agg(F.min("intime").alias("intime"))
    return (shocked.join(firsts, "stay_id").join(admitted, "stay_id")
            .withColumn("shock_time", F.greatest(*CRITERIA))
            .select("subject_id", "stay_id", *CRITERIA, "shock_time",
                    elapsed_hours("intime", "shock_time").alias("hours_from_admission")))


def shock_warning_samples(features: DataFrame, onset: DataFrame, ahead_hours: int = 6) -> DataFrame:
    """Rows of ``window_features_6h`` labelled for prediction.

    The readings of hour ``t`` end at ``t + 1 h``, the moment of prediction.
    Hours at whose end shock has begun are dropped. Columns that reveal the
    label are left out.
    """
    now = shift_hours("prediction_time", 1)
    soon = F.col("shock_time") <= shift_hours("prediction_time", 1 + ahead_hours)
    return (features.join(onset.select("stay_id", "shock_time"), "stay_id", "left")
            .where(F.col("shock_time").isNull() | (F.col("shock_time") > now))
            .withColumn("now", now)
            .select("subject_id", "stay_id", "prediction_time", *FEATURES,
                    elapsed_hours("now", "shock_time").alias("hours_to_shock"),
                    F.coalesce(soon, F.lit(False)).cast("int").alias(f"shock_within_{ahead_hours}h")))


def patient_folds(samples: DataFrame, seed: int = 0) -> DataFrame:
    """``subject_id, fold``: patients with and without a positive sample are
    each dealt evenly to the folds."""
    patients = samples.groupBy("subject_id").agg(F.max(LABEL).alias("shocked"))
    dealt = hashed_positions(patients, ["shocked"], seed, ["subject_id"])
    return dealt.select("subject_id", (F.col("position") % FOLDS).cast("int").alias("fold"))


def fit_shock_model(table: DataFrame) -> GBTClassificationModel | None:
    """Boosted trees on ``features``; ``None`` when ``table`` lacks one of the labels."""
    if table.select(LABEL).distinct().count() < 2:
        return None
    return GBTClassifier(labelCol=LABEL, maxDepth=5, maxIter=20, seed=0, checkpointInterval=10).fit(table)


def shock_probabilities(samples: DataFrame) -> tuple[DataFrame, GBTClassificationModel | None]:
    """``samples`` with ``fold`` and ``probability``, and a model fitted on all of them.

    A row's probability comes from a model fitted on the other folds, which
    hold none of the patient's rows. It is 0 where those lack one of the
    labels. A missing feature enters as -1, below any real value, so that trees
    can tell it apart.
    """
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"_{c}") for c in FEATURES]
    rows = samples.join(patient_folds(samples), "subject_id").select("*", *filled)
    table = compact(VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="features").transform(rows))
    with ThreadPoolExecutor(FOLDS + 1) as pool:
        *models, whole = pool.map(fit_shock_model, [
            *(table.where(F.col("fold") != fold) for fold in range(FOLDS)), table])

    def scored(fold: int) -> DataFrame:
        held_out, model = table.where(F.col("fold") == fold), models[fold]
        probability = F.lit(0.0) if model is None else vector_to_array("probability")[1]
        return (model.transform(held_out) if model else held_out).select(
            *samples.columns, "fold", probability.alias("probability"))

    out = scored(0)
    for fold in range(1, FOLDS):
        out = out.unionByName(scored(fold))
    return out, whole


def auc_by_lead_time(scored: DataFrame, ahead_hours: int = 6) -> DataFrame:
    """ROC area over all rows (``lead_hours`` NULL), and with only those
    positive rows whose shock begins in the given hour from now."""
    lead = F.ceil("hours_to_shock")
    out = stats.roc_auc(scored, LABEL, "probability").select(F.lit(None).cast("int").alias("lead_hours"), "auc")
    for hours in range(1, ahead_hours + 1):
        some = scored.where((F.col(LABEL) == 0) | (lead == hours))
        out = out.unionByName(stats.roc_auc(some, LABEL, "probability").select(F.lit(hours).alias("lead_hours"), "auc"))
    return out


# --- entry points -------------------------------------------------------------

def run_shock_onset(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return shock_onset(cohort_from(spark, root), t.icustays, t.sepsis3, t.inputevents, t.chartevents)


def run_shock_warning_samples(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Samples written as a table; a rerun replaces it."""
    samples = shock_warning_samples(window_features_6h(panel1_from(spark, root)), run_shock_onset(spark, root))
    return replace_table(samples, output_path(spark, "shock_warning_samples", out_dir))


def run_shock_warning_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Probability of septic shock within six hours, for every patient hour.

    Writes the scored rows and their ROC areas by lead time as tables and
    saves the model fitted on all rows.
    """
    scored, model = shock_probabilities(run_shock_warning_samples(spark, root, out_dir))
    table = replace_table(scored, output_path(spark, "shock_warning_scores", out_dir))
    replace_table(auc_by_lead_time(table), output_path(spark, "shock_warning_auc", out_dir))
    if model:
        model.write().overwrite().save(output_path(spark, "shock_warning_model", out_dir))
    return table.select("subject_id", "stay_id", "prediction_time", LABEL, "fold", "probability")


# --- reference SQL (DuckDB) -----------------------------------------------------

SHOCK_ONSET_SQL = f"""
SELECT *, (epoch_us(shock_time) - (SELECT min(epoch_us(intime)) FROM icustays i WHERE i.stay_id = t.stay_id))
          / 3600000000.0 AS hours_from_admission
FROM (
  SELECT *, greatest(sepsis_time, vasopressor_time, evidence_time) AS shock_time
  FROM (
    SELECT subject_id, stay_id,
      (SELECT min(sofa_time) FROM sepsis3 s WHERE s.stay_id = c.stay_id AND s.sepsis3) AS sepsis_time,
      (SELECT min(starttime) FROM inputevents e
       WHERE e.stay_id = c.stay_id AND itemid IN (221906, 221289)) AS vasopressor_time,
      (SELECT min(charttime) FROM chartevents e
       WHERE e.stay_id = c.stay_id AND (itemid IN (220052, 220181) AND valuenum < 65
                                        OR itemid = 223835 AND valuenum > 2)) AS evidence_time
    FROM ({LABELLED_COHORT_SQL}) c WHERE is_septic_shock = 1)) t
"""

SHOCK_WARNING_SAMPLES_SQL = f"""
SELECT w.subject_id, w.stay_id, prediction_time, avg_hr_6h, avg_rr_6h, avg_spo2_6h, avg_map_6h, max_sofa_6h,
  (epoch_us(shock_time) - epoch_us(prediction_time)) / 3600000000.0 - 1 AS hours_to_shock,
  CASE WHEN shock_time <= prediction_time + INTERVAL 7 HOUR THEN 1 ELSE 0 END AS shock_within_6h
FROM ({WINDOW_FEATURES_6H_SQL}) w LEFT JOIN ({SHOCK_ONSET_SQL}) o ON w.stay_id = o.stay_id
WHERE shock_time IS NULL OR shock_time > prediction_time + INTERVAL 1 HOUR
"""
