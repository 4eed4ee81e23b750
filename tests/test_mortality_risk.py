"""Risk of death in hospital: features of the first day, folds, and what the job writes."""

from __future__ import annotations

import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from chartwise.plans import keys_only, mortality_risk
from chartwise.plans._io import tables


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_job_scores_every_long_first_stay(spark, data_dir, folder):
    root, out = f"{data_dir}/{folder}", tempfile.mkdtemp(prefix="chartwise-run-")
    rows = mortality_risk.run_mortality_risk_job(spark, root, out).collect()
    t = tables(spark, root)
    known = t.icustays.join(t.admissions, "hadm_id", "left_semi").select("stay_id")
    expected = keys_only.run_adult_stays_24h(spark, root).join(known, "stay_id", "left_semi").collect()
    assert sorted(r.stay_id for r in rows) == sorted(r.stay_id for r in expected)
    assert all(0 <= r.probability <= 1 for r in rows)
    sizes = Counter((r.died, r.fold) for r in rows)
    for died in {r.died for r in rows}:
        assert max(sizes[died, f] for f in range(3)) - min(sizes[died, f] for f in range(3)) <= 1
    died, chance = np.array([r.died for r in rows]), np.array([r.probability for r in rows])
    if died.sum() >= 20:
        assert ((chance - died) ** 2).mean() <= 1.05 * died.mean() * (1 - died.mean())
    assert spark.read.parquet(f"{out}/mortality_risk_auc").count() == 1
    if 0 < died.sum() < len(died):
        PipelineModel.load(f"{out}/mortality_risk_model")


def test_only_readings_of_the_first_day_count(spark, data_dir):
    t = tables(spark, f"{data_dir}/sf0.01")
    before = mortality_risk.first_day_features(t.patients, t.admissions, t.icustays, t.chartevents)
    day = t.icustays.select("stay_id", F.expr("intime + INTERVAL 24 HOURS").alias("_end")).distinct()
    late = t.chartevents.join(day, "stay_id").withColumn("valuenum", F.when(
        F.col("charttime") >= F.col("_end"), F.lit(1e6)).otherwise(F.col("valuenum"))).drop("_end")
    after = mortality_risk.first_day_features(t.patients, t.admissions, t.icustays, late)
    shown = [F.round(c, 6).alias(c) for c in mortality_risk.FEATURES]
    assert before.select("stay_id", *shown).exceptAll(after.select("stay_id", *shown)).count() == 0
    assert before.where("avg_hr IS NOT NULL").count() > 0


def test_a_model_finds_what_kills(spark):
    """Made-up stays whose outcome depends on the heart rate; some have no readings."""
    rng = np.random.default_rng(1)
    rate = rng.normal(90, 15, 300)
    rows = [(i, i, int(x + rng.normal(0, 5) > 105), None if i % 20 == 0 else float(x)) for i, x in enumerate(rate)]
    stays = spark.createDataFrame(rows, "subject_id long, stay_id long, died int, avg_hr double")
    others = [F.lit(None).cast("double").alias(c) for c in mortality_risk.FEATURES if c != "avg_hr"]
    scored, _ = mortality_risk.mortality_probabilities(stays.select("*", *others))
    means = {r.died: r.p for r in scored.groupBy("died").agg(F.avg("probability").alias("p")).collect()}
    assert means[1] > 2 * means[0] and scored.where("probability IS NULL").count() == 0
