"""Weather jobs without reference SQL, checked by properties and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from chartwise.plans import weather


def test_stratified_folds_are_balanced_and_repeatable(spark, data_dir):
    root = f"{data_dir}/odd"
    folds = weather.run_stratified_folds(spark, root)
    series = weather.series_from(spark, root)
    train = weather.chronological_split(series).where(F.col("split") == "train")
    labelled = folds.join(series.select("station_id", "obs_date", "storm"),
                          ["station_id", "obs_date"])
    assert folds.count() == train.count()
    assert folds.join(train, ["station_id", "obs_date"], "left_anti").count() == 0
    sizes = {}
    for r in labelled.groupBy("storm", "fold").count().collect():
        sizes.setdefault(r["storm"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 3 for v in sizes.values())
    again = weather.run_stratified_folds(spark, root)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, again.collect()))
