"""A query that runs again in the same session must see changed inputs."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from chartwise.plans import panel, weather

CONSTANT = [0.1, 50.3]


@pytest.mark.parametrize("run, table, key", [
    (panel.run_cohort_vitals, "patients", "subject_id"),
    (weather.run_chronological_split, "station_weather", "obs_date")])
def test_changed_input_changes_the_answer(spark, data_dir, scratch_dir, run, table, key):
    folder = f"{scratch_dir}/tables"
    os.mkdir(folder)
    for name in os.listdir(f"{data_dir}/sf0.01"):
        shutil.copyfile(f"{data_dir}/sf0.01/{name}", f"{folder}/{name}")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    before = run(spark, folder).count()
    rows = spark.read.parquet(f"{data_dir}/sf0.01/{table}.parquet")
    rows.where(F.crc32(F.col(key).cast("string")) % 2 == 0).write.parquet(f"{scratch_dir}/half")
    spark.read.parquet(f"{scratch_dir}/half").toPandas().to_parquet(f"{folder}/{table}.parquet", coerce_timestamps="us")
    spark.catalog.refreshByPath(folder)
    assert run(spark, folder).count() < before
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_constant_measures_have_no_z_score(spark):
    rows = spark.range(50).select(F.lit(1).alias("station_id"), F.expr("date'2020-01-01' + int(id)").alias("obs_date"),
                                  *[F.lit(CONSTANT[i % 2]).alias(m) for i, m in enumerate(weather.MEASURES)])
    scaled = weather._scale(rows, weather._moments(rows)).first()
    assert all(scaled[m] is None for m in weather.MEASURES)
