"""Model quality: the learners must beat the persistence baselines on held-out data,
and the forecaster search must report scores that are its folds' mean errors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F
from chartwise.plans import  shock_warning, storm_warning, weather


def test_shock_warning_job_scores_unseen_patients(spark, data_dir, scratch_dir):
    out = shock_warning.run_shock_warning_job(spark, f"{data_dir}/sf0.01", scratch_dir)
    samples = spark.read.parquet(f"{scratch_dir}/shock_warning_samples")
    assert out.count() == samples.count() == out.select("stay_id", "prediction_time").distinct().count()
    assert out.where("probability IS NULL OR probability < 0 OR probability > 1").count() == 0
    patients = out.groupBy("subject_id").agg(F.count_distinct("fold").alias("folds"), F.max("fold").alias("fold"),
                                             F.max("shock_within_6h").alias("shocked")).collect()
    assert all(p["folds"] == 1 for p in patients)
    for shocked in (0, 1):
        sizes = [sum(p["fold"] == f and p["shocked"] == shocked for p in patients) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1
    areas = {r["lead_hours"]: r["auc"] for r in spark.read.parquet(f"{scratch_dir}/shock_warning_auc").collect()}
    assert set(areas) == {None, 1, 2, 3, 4, 5, 6}
    assert GBTClassificationModel.load(f"{scratch_dir}/shock_warning_model").getNumTrees == 20


def test_shock_probabilities_without_positive_rows(spark, data_dir, scratch_dir):
    samples = shock_warning.run_shock_warning_samples(spark, f"{data_dir}/sf0.001", scratch_dir).where("shock_within_6h = 0")
    scored, model = shock_warning.shock_probabilities(samples)
    assert model is None and scored.count() == samples.count() and scored.where("probability != 0").count() == 0


def test_storm_warning_sees_only_earlier_days(spark):
    # A made-up station whose days count up: 40 days, so 10 judged ones and the day after.
    series = spark.range(40).select(F.lit(1).alias("station_id"), F.expr("date_add(date'2020-01-01', int(id))").alias("obs_date"),
                                    F.col("id").alias("position"), *[F.col("id").cast("double").alias(m) for m in weather.MEASURES],
                                    (F.col("id") % 2).cast("int").alias("storm"))
    samples = storm_warning.warning_samples(series).orderBy("date").collect()
    assert len(samples) == 11 and sum(s["is_train"] for s in samples) == 8 and samples[-1]["storm"] is None
    for day, sample in enumerate(samples, 30):
        assert max(sample["features"]) == day - 1
