"""Risk of death in hospital, judged after the first 24 hours in the ICU.

* :func:`first_day_features` – a day of vital signs, age and sex per long first stay
* :func:`mortality_probabilities` – for every stay, the probability from a model
  that has not seen it
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config as cfg
from chartwise.functions.time import age_at, shift_hours
from chartwise.operators import stats
from chartwise.operators.ordering import hashed_positions
from chartwise.operators.relational import compact, first_per_key
from chartwise.plans._io import output_path, tables
from chartwise.plans.keys_only import adult_long_first_stays
from chartwise.sources.sinks import replace_table

FOLDS = 3
PENALTY = 0.1  # deaths are rare: without it the weights follow single patients
FEATURES = ["age", "male", *(f"{s}_{v}" for v in cfg.VITAL_CODES for s in ("avg", "min", "max", "sd"))]


def first_day_features(patients: DataFrame, admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                       hours: int = 24) -> DataFrame:
    """One row per adult first stay of a day or more whose admission is known.

    ``died`` tells whether the patient left that admission dead. Readings count
    up to ``hours`` after ICU admission. Features of stays without readings are
    NULL. Of repeated admission rows, one that records a death decides.
    """
    admitted = admissions.where(F.col("hadm_id").isNotNull()).groupBy("hadm_id").agg(
        F.min("admittime").alias("admittime"), F.max((F.col("hospital_expire_flag") == 1).cast("int")).alias("died"))
    people = first_per_key(patients.select("subject_id", "gender", "anchor_year", "anchor_age"), ["subject_id"],
                           ["anchor_year", "anchor_age", "gender"])
    stays = (adult_long_first_stays(patients, admissions, icustays, cfg.LONG_STAY_HOURS)
             .join(admitted, "hadm_id").join(people, "subject_id")
             .select("subject_id", "stay_id", "intime", F.coalesce("died", F.lit(0)).alias("died"),
                     age_at(F.col("admittime"), F.col("anchor_year"), F.col("anchor_age")).cast("double").alias("age"),
                     (F.col("gender") == "M").cast("double").alias("male")))
    value = F.col("valuenum")
    codes = sorted({code for some in cfg.VITAL_CODES.values() for code in some})
    readings = (chartevents.where(F.col("itemid").isin(codes) & value.isNotNull() & ~F.isnan(value))
                .select("stay_id", "charttime", "itemid", "valuenum")
                .join(stays.select("stay_id", "intime"), "stay_id")
                .where(F.col("charttime") < shift_hours("intime", hours)))
    summaries = []
    for vital, some in cfg.VITAL_CODES.items():
        own = F.when(F.col("itemid").isin(list(some)), value)
        summaries += [F.avg(own).alias(f"avg_{vital}"), F.min(own).alias(f"min_{vital}"),
                      F.max(own).alias(f"max_{vital}"), F.stddev_pop(own).alias(f"sd_{vital}")]
    return stays.drop("intime").join(readings.groupBy("stay_id").agg(*summaries), "stay_id", "left").select(
        "subject_id", "stay_id", "died", *FEATURES)


def fit_mortality_model(table: DataFrame) -> PipelineModel | None:
    """Logistic regression on scaled features; ``None`` when ``table`` lacks one of the outcomes.

    Means and deviations come from ``table`` alone. A missing feature enters as the mean.
    """
    found = table.agg(F.count_distinct("died").alias("outcomes"), *[F.avg(c).alias(f"avg_{c}") for c in FEATURES],
                      *[F.stddev_pop(c).alias(f"sd_{c}") for c in FEATURES]).first()
    if found["outcomes"] < 2:
        return None
    scaled = [f"coalesce(({c} - {found[f'avg_{c}']!r}D) / {found[f'sd_{c}']!r}D, 0D) AS scaled_{c}"
              if found[f"sd_{c}"] else f"0D AS scaled_{c}" for c in FEATURES]
    steps = [SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__"),
             VectorAssembler(inputCols=[f"scaled_{c}" for c in FEATURES], outputCol="features")]
    ready = PipelineModel(steps).transform(table)
    learner = LogisticRegression(labelCol="died", probabilityCol="chances", regParam=PENALTY, standardization=False)
    return PipelineModel([*steps, learner.fit(ready)])


def mortality_probabilities(stays: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """``subject_id, stay_id, died, fold, probability``, and a model fitted on all stays.

    Stays of either outcome are dealt evenly to the folds. A stay's probability
    comes from the other folds; where those lack one of the outcomes, it is
    their share of deaths.
    """
    dealt = hashed_positions(stays, ["died"], 0, ["stay_id"])
    table = compact(dealt.select(*stays.columns, (F.col("position") % FOLDS).cast("int").alias("fold")))

    def scored(fold: int) -> DataFrame:
        others, held_out = table.where(F.col("fold") != fold), table.where(F.col("fold") == fold)
        model = fit_mortality_model(others)
        if model:
            held_out, probability = model.transform(held_out), vector_to_array("chances")[1]
        else:
            probability = F.lit(float(others.agg(F.avg("died")).first()[0] or 0))
        return held_out.select("subject_id", "stay_id", "died", "fold", probability.alias("probability"))

    with ThreadPoolExecutor(FOLDS + 1) as pool:
        whole = pool.submit(fit_mortality_model, table)
        first, *rest = pool.map(scored, range(FOLDS))
    for part in rest:
        first = first.unionByName(part)
    return first, whole.result()


def run_mortality_risk_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Probability of death in hospital for every adult first stay of a day or more.

    Writes the scored stays and their ROC area as tables and saves the model
    fitted on all stays.
    """
    t = tables(spark, root)
    scored, model = mortality_probabilities(first_day_features(t.patients, t.admissions, t.icustays, t.chartevents))
    table = replace_table(scored, output_path(spark, "mortality_risk_scores", out_dir))
    replace_table(stats.roc_auc(table, "died", "probability"), output_path(spark, "mortality_risk_auc", out_dir))
    if model:
        model.write().overwrite().save(output_path(spark, "mortality_risk_model", out_dir))
    return table
