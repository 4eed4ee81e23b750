"""Clinical and weather jobs on small hand-made tables with boundary rows.

All patients, stays and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartwise.plans import cohort, keys_only, panel, timeband, weather
from chartwise.sources.tables import SCHEMAS

H = dt.timedelta(hours=1)
T0 = dt.datetime(2150, 1, 1, 8, 0)


def table(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    full = [tuple(r.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


@pytest.fixture()
def clinic(spark):
    patients = table(spark, "patients", [
        {"subject_id": 1, "gender": "F", "anchor_age": 17, "anchor_year": 2150},
        {"subject_id": 2, "gender": "M", "anchor_age": 40, "anchor_year": 2150},
        {"subject_id": 3, "gender": "M", "anchor_age": 50, "anchor_year": 2150,
         "dod": dt.date(2150, 1, 1)},
        {"subject_id": 4, "gender": "F", "anchor_age": 60, "anchor_year": 2150},
        {"subject_id": 5, "gender": "F", "anchor_age": 16, "anchor_year": 2150}])
    admissions = table(spark, "admissions", [
        {"hadm_id": 10, "subject_id": 1, "admittime": T0, "dischtime": T0 + 48 * H},
        {"hadm_id": 11, "subject_id": 1, "admittime": T0 + 400 * 24 * H,
         "dischtime": T0 + 410 * 24 * H},
        {"hadm_id": 20, "subject_id": 2, "admittime": T0, "dischtime": T0 + 100 * H},
        {"hadm_id": 30, "subject_id": 3, "admittime": T0, "dischtime": T0 + 50 * H},
        {"hadm_id": 40, "subject_id": 4, "admittime": T0, "dischtime": T0 + 80 * H},
        {"hadm_id": 50, "subject_id": 5, "admittime": T0, "dischtime": T0 + 80 * H}])
    icustays = table(spark, "icustays", [
        {"stay_id": 100, "subject_id": 1, "hadm_id": 11, "intime": T0 + 400 * 24 * H,
         "outtime": T0 + 400 * 24 * H + 12 * H, "los": 0.5},
        {"stay_id": 200, "subject_id": 2, "hadm_id": 20, "intime": T0, "outtime": T0 + 11 * H,
         "los": 11 / 24},
        {"stay_id": 201, "subject_id": 2, "hadm_id": 20, "intime": T0 + 20 * H,
         "outtime": T0 + 50 * H, "los": 1.25},
        {"stay_id": 300, "subject_id": 3, "hadm_id": 30, "intime": T0, "outtime": T0 + 24 * H,
         "los": 1.0},
        {"stay_id": 400, "subject_id": 4, "hadm_id": 40, "intime": T0, "outtime": T0 + 30 * H,
         "los": 1.25}])
    sepsis3 = table(spark, "sepsis3", [
        {"subject_id": 3, "stay_id": 300, "sofa_time": T0 + 6 * H, "sepsis3": True,
         "suspected_infection_time": T0},
        {"subject_id": 4, "stay_id": 400, "sofa_time": T0 + 6 * H + dt.timedelta(seconds=1),
         "sepsis3": True, "suspected_infection_time": T0},
        {"subject_id": 2, "stay_id": 200, "sofa_time": T0 + 7 * H, "sepsis3": False,
         "suspected_infection_time": T0}])
    inputevents = table(spark, "inputevents", [
        {"subject_id": 3, "stay_id": 300, "starttime": T0, "itemid": 221906},
        {"subject_id": 4, "stay_id": 400, "starttime": T0, "itemid": 221289}])
    readings = [(300, 220052, 65.0), (300, 223835, 2.0), (400, 220181, 64.9)]
    chartevents = table(spark, "chartevents", [
        {"subject_id": 0, "hadm_id": 0, "stay_id": s, "charttime": T0 + H, "itemid": i,
         "valuenum": v} for s, i, v in readings])
    return dict(patients=patients, admissions=admissions, icustays=icustays, sepsis3=sepsis3,
                inputevents=inputevents, chartevents=chartevents)


def test_adults_first_stays_and_labels(clinic):
    adults = {r[0] for r in cohort.adult_patients(clinic["patients"], clinic["admissions"]).collect()}
    assert adults == {1, 2, 3, 4}
    durations = {r["stay_id"]: r["duration_category"] for r in
                 cohort.first_stay_duration(clinic["icustays"]).collect()}
    assert durations == {100: "GTE_12H", 300: "GTE_24H", 400: "GTE_24H"}
    coh = {r["subject_id"]: r for r in cohort.labelled_cohort(**{
        k: clinic[k] for k in ("patients", "admissions", "icustays", "sepsis3", "inputevents",
                               "chartevents")}).collect()}
    assert coh[2]["stay_id"] == 200 and coh[2]["los_hours"] is None
    assert coh[2]["is_new_sepsis"] == 0 and coh[2]["is_sepsis"] is False
    assert coh[3]["is_new_sepsis"] == 0 and coh[4]["is_new_sepsis"] == 1
    assert coh[1]["is_new_sepsis"] == -1 and coh[1]["is_sepsis"] is False
    # MAP 65 and lactate 2 do not count; cuff MAP 64.9 does
    assert coh[3]["is_septic_shock"] == 0 and coh[4]["is_septic_shock"] == 1


def test_keys_only_and_time_band_variants(clinic):
    stays = {r["stay_id"] for r in keys_only.adult_stays_24h(
        clinic["patients"], clinic["admissions"], clinic["icustays"]).collect()}
    assert stays == {300, 400}
    first = timeband.adult_first_stays(clinic["patients"], clinic["icustays"])
    assert {r["stay_id"] for r in first.collect()} == {200, 300, 400}
    assert timeband.eligible_stays(first, 1.0).count() == 2


def _panel_rows(spark, hours_values):
    rows = []
    for stay, hour, hr, rr, spo2, mp in hours_values:
        base = {"subject_id": stay, "stay_id": stay, "is_sepsis": False, "is_new_sepsis": -1,
                "is_septic_shock": 0, "hour_bucket": T0 + hour * H, "sofa_24hours": 1,
                "sepsis_flag": -1, "hours_to_sepsis": -1.0}
        for k, v in (("hr", hr), ("rr", rr), ("spo2", spo2), ("map", mp)):
            lo, hi = v if isinstance(v, tuple) else (v, v)
            base.update({f"avg_{k}": None if lo is None else (lo + hi) / 2, f"median_{k}": lo,
                         f"min_{k}": lo, f"max_{k}": hi})
        rows.append(base)
    cols = panel.PANEL_COLS
    schema = ("subject_id long, stay_id long, is_sepsis boolean, is_new_sepsis int, "
              "is_septic_shock int, hour_bucket timestamp_ntz, "
              + ", ".join(f"{s}_{v} double" for v in panel.VITALS for s in panel.STATS)
              + ", sofa_24hours int, sepsis_flag int, hours_to_sepsis double")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_range_filters_mean_versus_envelope(spark):
    df = _panel_rows(spark, [(1, 0, (20.0, 100.0), 15.0, 95.0, 80.0),
                             (1, 1, 80.0, 15.0, 95.0, None)])
    assert panel.first_24_clean(df).count() == 1
    assert panel.trend_features(df).count() == 0


def test_range_filters_keep_missing_vitals_on_request(spark):
    # hour 0: no pressure reading; hour 1: an implausible heart rate; hour 2: clean
    df = _panel_rows(spark, [(1, 0, 80.0, 15.0, 95.0, None),
                             (1, 1, (20.0, 100.0), 15.0, 95.0, 80.0),
                             (1, 2, 80.0, 15.0, 95.0, 80.0)])

    def hours(out):
        return sorted(r["hour_bucket"] for r in out.collect())

    assert hours(panel.first_24_clean(df)) == [T0 + H, T0 + 2 * H]
    assert hours(panel.first_24_clean(df, keep_nulls=True)) == [T0, T0 + H, T0 + 2 * H]
    assert hours(panel.trend_features(df)) == [T0 + 2 * H]
    assert hours(panel.trend_features(df, keep_nulls=True)) == [T0, T0 + 2 * H]
    both = panel.training_set_24h(df.withColumn("is_new_sepsis", F.lit(1)), min_rows=1,
                                  enough_rows=1, keep_nulls=True)
    assert hours(both) == [T0, T0 + H, T0 + 2 * H]


def test_onset_relative_labels(spark):
    # stay 1: two septic episodes, the earlier at 02:30 sets the onset hour 02:00;
    # stay 2: only a non-septic episode; stay 3: no episode at all
    df = _panel_rows(spark, [(s, h, 80.0, 15.0, 95.0, 80.0) for s in (1, 2, 3) for h in range(4)])
    sepsis3 = table(spark, "sepsis3", [
        {"subject_id": 1, "stay_id": 1, "sofa_time": T0 + 2.5 * H, "sepsis3": True},
        {"subject_id": 1, "stay_id": 1, "sofa_time": T0 + 3 * H, "sepsis3": True},
        {"subject_id": 1, "stay_id": 1, "sofa_time": T0, "sepsis3": False},
        {"subject_id": 2, "stay_id": 2, "sofa_time": T0, "sepsis3": False}])
    out = {(r["stay_id"], r["hour_bucket"]): r
           for r in panel.onset_relative_panel(df, sepsis3).collect()}
    assert len(out) == 12
    assert [out[(1, T0 + h * H)]["sepsis_flag"] for h in range(4)] == [0, 0, 1, 1]
    assert [out[(1, T0 + h * H)]["hours_to_sepsis"] for h in range(4)] == [-2.0, -1.0, 0.0, 1.0]
    assert out[(1, T0)]["onset_time"] == T0 + 2.5 * H
    for stay in (2, 3):
        row = out[(stay, T0 + H)]
        assert (row["onset_time"], row["sepsis_flag"], row["hours_to_sepsis"]) == (None, None, None)


def test_training_set_coverage_rule(spark):
    def stay(stay_id, hours):
        return [(stay_id, h, 80.0, 15.0, 95.0, 80.0) for h in hours]
    rows = (stay(1, range(24)) + stay(2, [0, 4, 8, 12, 16, 24]) + stay(3, [0, 10, 20, 30, 40])
            + stay(4, range(23)))
    out = panel.training_set_24h(_panel_rows(spark, rows))
    counts = {r["stay_id"]: r["n"] for r in out.groupBy("stay_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 24, 2: 6}
    assert out.where("stay_id = 2").first()["unique_key"] == "2_2"


def test_trend_slope(spark):
    df = _panel_rows(spark, [(1, 0, 80.0, 15.0, 95.0, 80.0), (1, 3, 86.0, 15.0, 95.0, 80.0)])
    trends = [r["hr_trend"] for r in panel.trend_features(df).orderBy("hour_bucket").collect()]
    assert trends == [None, 2.0]


def test_weather_sequences_splits_and_folds(spark):
    rows = [{"station_id": 7, "lat": 0.0, "lon": 0.0, "obs_date": dt.date(2020, 1, 1) +
             dt.timedelta(days=i), "temperature": float(i), "humidity": 50.0, "wind_speed": 5.0,
             "pressure": 1000.0, "wave_height": None, "wave_period": float("nan"), "storm": 0}
            for i in range(40)]
    rows.append(dict(rows[5]))
    series = weather.weather_daily_series(table(spark, "station_weather", rows))
    assert series.count() == 40 and series.where("wave_period IS NOT NULL").count() == 0
    split = weather.chronological_split(series)
    assert split.where("split = 'train'").count() == 32
    seq = weather.standardize_sequences(weather.impute_median(series))
    assert seq.count() == 10 and seq.where("split = 'train'").count() == 8
    first = weather.make_sequences(weather.impute_median(series)).orderBy("target_date").first()
    assert [c[0] for c in first["x"]] == [float(i) for i in range(30)] and first["y"][0] == 30.0
    ten = spark.createDataFrame([(7, dt.date(2020, 1, 1) + dt.timedelta(days=i), "train")
                                 for i in range(10)], "station_id long, target_date date, split string")
    folds = weather.time_series_folds(ten).where("role = 'validation'").collect()
    by_fold = {}
    for r in folds:
        by_fold.setdefault(r["fold"], []).append((r["target_date"] - dt.date(2020, 1, 1)).days)
    assert {f: sorted(v) for f, v in by_fold.items()} == {0: [4, 5], 1: [6, 7], 2: [8, 9]}


def test_sequence_blocks_with_halo_equal_whole_series(spark):
    rows = [{"station_id": s, "lat": 0.0, "lon": 0.0,
             "obs_date": dt.date(2020, 1, 1) + dt.timedelta(days=i),
             "temperature": float(i * s), "humidity": float(i % 7), "wind_speed": 1.0,
             "pressure": 1000.0 + i, "wave_height": None, "wave_period": None, "storm": i % 2}
            for s in (1, 2) for i in range(75)]
    imputed = weather.impute_median(weather.weather_daily_series(table(spark, "station_weather",
                                                                        rows)))
    whole = {(r["station_id"], r["target_date"]): (r["x"], r["y"])
             for r in weather._sequences(imputed, 30).collect()}
    small = {(r["station_id"], r["target_date"]): (r["x"], r["y"])
             for r in weather._sequences(imputed, 30, block=32).collect()}
    assert len(whole) == 90 and whole == small
    prev = weather.persistence_storm(weather.weather_daily_series(
        table(spark, "station_weather", rows)))
    assert prev.count() == 148 and prev.where("storm = prediction").count() == 0
