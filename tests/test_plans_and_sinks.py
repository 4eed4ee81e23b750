"""Physical-plan properties and sink behaviour."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from chartwise.plans import panel, timeband
from chartwise.sources.sinks import export_csv, replace_table, write_typed_table
from chartwise.sources.tables import scan_table
from chartwise.plans.panel import MEDIAN_PANEL_SCHEMA


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("build", [panel.run_cohort_vitals, panel.panel_from,
                                   ])
def test_item_codes_reach_the_scan(spark, data_dir, build):
    plan = _plan(build(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [" in plan and "In(itemid" in plan


@pytest.mark.parametrize("build", [panel.panel_from, panel.run_window_features_6h,
                                   timeband.run_temporal_shock])
def test_no_cartesian_products_or_row_udfs(spark, data_dir, build):
    plan = _plan(build(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_chart_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(panel.run_cohort_vitals(spark, f"{data_dir}/sf0.001"))
    chart_scan = [line for line in plan.splitlines() if "chartevents" in line and "ReadSchema" in line]
    assert chart_scan and all("valueuom" not in line and "storetime" not in line
                              for line in chart_scan)


def test_replace_table_replaces(spark, data_dir, scratch_dir):
    df = scan_table(spark, f"{data_dir}/sf0.001", "patients")
    path = f"{scratch_dir}/patients"
    replace_table(df, path)
    assert replace_table(df, path, "patients_copy").count() == df.count()
    assert spark.table("patients_copy").count() == df.count()


def test_typed_table_checks_keys(spark, scratch_dir):
    bad = spark.createDataFrame([(1, 1, None)] * 2, "subject_id long, stay_id long, hour_bucket timestamp_ntz")
    for c in MEDIAN_PANEL_SCHEMA.fieldNames():
        if c not in bad.columns:
            bad = bad.withColumn(c, bad["subject_id"] * 0)
    with pytest.raises(ValueError):
        write_typed_table(bad, f"{scratch_dir}/typed", MEDIAN_PANEL_SCHEMA,
                          keys=["subject_id", "stay_id", "hour_bucket"])


def test_csv_export_has_header(spark, data_dir, scratch_dir):
    df = scan_table(spark, f"{data_dir}/sf0.001", "patients")
    out = export_csv(df, f"{scratch_dir}/csv")
    part = next(f for f in os.listdir(out) if f.startswith("part-") and f.endswith(".csv"))
    with open(os.path.join(out, part), encoding="utf-8") as fh:
        assert fh.readline().strip().split(",") == df.columns


def test_weather_export_round_trip(spark, scratch_dir):
    from chartwise.plans import weather
    from chartwise.sources.weather_csv import read_weather_csv

    # made-up station rows in the export's layout, Latin-1 encoded
    text = ("numer_sta,lat,lon,storm name,date,Temperature,Humidity,Wind speed,Pressure,"
            "Wave height,Wave period,Storm\n"
            "7,46.1,-1.2,,2020-01-01,10.5,80,5.5,1013.2,1.2,6,0\n"
            "7,46.1,-1.2,Tempête,2020-01-02,9.0,,25.0,990.0,4.0,9,1\n"
            "7,46.1,-1.2,,2020-01-03,n/a,85,7.0,1005.0,,,0\n")
    path = os.path.join(scratch_dir, "weather.csv")
    with open(path, "w", encoding="latin-1") as fh:
        fh.write(text)
    df = read_weather_csv(spark, path)
    rows = df.orderBy("obs_date").collect()
    assert [r["storm_name"] for r in rows] == [None, "Tempête", None]
    assert rows[1]["humidity"] is None and rows[2]["temperature"] is None
    assert rows[1]["storm"] == 1 and rows[0]["station_id"] == 7
    assert weather.weather_daily_series(df).count() == 3


def test_two_stage_pivot_equals_single_pass(spark, data_dir):
    from chartwise import config as cfg
    from chartwise.operators.timeseries import pivot_mean, pivot_two_stage

    ce = scan_table(spark, f"{data_dir}/odd", "chartevents")
    one = pivot_mean(ce, ["stay_id"], "charttime", "itemid", "valuenum", cfg.TEN_VITAL_CODES)
    two = pivot_two_stage(ce, ["stay_id"], "charttime", "itemid", "valuenum", cfg.TEN_VITAL_CODES)

    def rows(df):
        return sorted(tuple(None if v is None else round(v, 6) if isinstance(v, float) else v
                            for v in r) for r in df.collect())
    assert one.columns == two.columns and rows(one) == rows(two)
