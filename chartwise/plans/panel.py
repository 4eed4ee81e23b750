"""Hourly vital-sign panel of the labelled cohort, and the feature tables
derived from it.

Plan shape, chosen for very large chart tables:

1. The chart table is filtered to the eight vital codes in the Parquet scan
   and restricted to cohort stays by a join with the (small) cohort.
2. Readings are aggregated per (stay, hour); the shuffle key is the pair,
   so one very long stay is spread over many tasks.
3. SOFA scores are joined on the same (stay, hour) key, which reuses the
   aggregate's partitioning.
4. The onset hour of each stay is a minimum over a window on the stay's
   hourly rows (one row per hour and SOFA score, so a task holds at most
   one stay's hours, never its raw readings).

Derived tables need one row per stay and hour; they take the smallest SOFA
score of the hour directly from a per-hour minimum instead of deduplicating
panel rows. Their per-stay windows (first rows, trailing six hours, slopes,
grids) all partition by ``stay_id``, so one exchange serves all of them. A
stay contributes at most one row per hour to these windows, so a task never
holds more than one stay's hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise import config as cfg
from chartwise.functions.scalar import composite_key
from chartwise.functions.time import elapsed_hours, hour_bucket
from chartwise.operators.joins import band_join
from chartwise.operators.relational import key_violations, top_n_per_key
from chartwise.operators.timeseries import (
    densify_fill_one_step, rate_of_change, rolling_stats, series_coverage, time_since_previous,
)
from chartwise.plans._io import output_path, tables
from chartwise.plans.cohort import cohort_from
from chartwise.sources.sinks import export_csv, replace_table, write_typed_table

COHORT_COLS = ["subject_id", "stay_id", "is_sepsis", "is_new_sepsis", "is_septic_shock"]
VITALS = ["hr", "rr", "spo2", "map"]
_READING_NAMES = {"hr": "heart_rate", "rr": "respiratory_rate", "spo2": "spo2", "map": "map"}
STATS = ["avg", "median", "min", "max"]
PANEL_COLS = (COHORT_COLS + ["hour_bucket"]
              + [f"{s}_{v}" for v in VITALS for s in STATS]
              + ["sofa_24hours", "sepsis_flag", "hours_to_sepsis"])
MEAN_COLS = COHORT_COLS + ["hour_bucket", "avg_hr", "avg_rr", "avg_spo2", "avg_map",
                           "sofa_24hours", "sepsis_flag", "hours_to_sepsis"]


def cohort_vitals(cohort: DataFrame, chartevents: DataFrame,
                  codes: dict[str, tuple[int, ...]] | None = None) -> DataFrame:
    """Cohort readings of the four vitals, one column each, with their hour.

    Every non-NULL reading of a vital code on a cohort stay is kept, repeats
    and readings outside the stay included.
    """
    codes = codes or cfg.VITAL_CODES
    every = sorted({c for cs in codes.values() for c in cs})
    v = F.col("valuenum")
    readings = (chartevents.where(F.col("itemid").isin(every) & v.isNotNull() & ~F.isnan(v))
                .select("stay_id", "charttime", "itemid", "valuenum"))
    routed = [F.when(F.col("itemid").isin(list(codes[k])), v).alias(_READING_NAMES[k])
              for k in VITALS]
    stays = cohort.select(*COHORT_COLS)
    return (readings.join(stays, "stay_id", "inner")
            .select(*COHORT_COLS, "charttime", hour_bucket("charttime").alias("hour_bucket"),
                    *routed))


def hourly_sofa(sofa: DataFrame) -> DataFrame:
    """Distinct (stay, hour of ``starttime``, score); a NULL score is a value."""
    return (sofa.select("stay_id", hour_bucket("starttime").alias("hour_bucket"),
                        "sofa_24hours").distinct())


def sofa_min_per_hour(sofa: DataFrame) -> DataFrame:
    """The smallest SOFA score of each (stay, hour); NULL only if all are NULL."""
    return (sofa.select("stay_id", hour_bucket("starttime").alias("hour_bucket"),
                        "sofa_24hours")
            .groupBy("stay_id", "hour_bucket").agg(F.min("sofa_24hours").alias("sofa_24hours")))


def sofa_key_violations(sofa: DataFrame) -> DataFrame:
    """Stay-hours holding more than one SOFA row (a primary-key check).

    ``n_rows`` counts rows, exact repeats included; ``n_scores`` counts the
    distinct non-NULL scores.
    """
    return (sofa.select("stay_id", hour_bucket("starttime").alias("hour_bucket"),
                        "sofa_24hours")
            .groupBy("stay_id", "hour_bucket")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("sofa_24hours").alias("n_scores"))
            .where(F.col("n_rows") > 1))


def _hourly_stats(vitals: DataFrame) -> DataFrame:
    aggs = []
    for k in VITALS:
        c = F.col(_READING_NAMES[k])
        aggs += [F.avg(c).alias(f"avg_{k}"), F.median(c).alias(f"median_{k}"),
                 F.min(c).alias(f"min_{k}"), F.max(c).alias(f"max_{k}")]
    # The cohort columns are constant per stay; max() carries them through.
    carried = [F.max(c).alias(c) for c in COHORT_COLS if c != "stay_id"]
    # The aggregate shuffles on (stay, hour), never on the stay alone, so a
    # stay with a large share of the readings is spread over its hours;
    # averages, extremes and the median's value counts are combined on the
    # map side before the exchange.
    return vitals.groupBy("stay_id", "hour_bucket").agg(*carried, *aggs)


def _with_onset(panel: DataFrame) -> DataFrame:
    """Add ``sepsis_flag`` and ``hours_to_sepsis`` relative to the onset hour.

    Onset is the stay's first hour with ``is_sepsis``; as the flag is constant
    per stay, septic stays start at their first charted hour. The minimum is
    a window over the stay's hourly rows (at most one row per hour and SOFA
    score), and the stay partitioning it creates is reused by every
    per-stay window downstream.
    """
    onset = F.min(F.when(F.col("is_sepsis"), F.col("hour_bucket"))).over(
        Window.partitionBy("stay_id"))
    with_onset = panel.withColumn("_onset", onset)
    flag = (F.when(F.col("_onset").isNull(), F.lit(-1))
            .when(F.col("hour_bucket") < F.col("_onset"), F.lit(0)).otherwise(F.lit(1)))
    hours = F.when(F.col("_onset").isNull(), F.lit(-1.0)).otherwise(
        elapsed_hours("_onset", "hour_bucket"))
    return (with_onset.withColumn("sepsis_flag", flag.cast("int"))
            .withColumn("hours_to_sepsis", hours.cast("double"))
            .select(*PANEL_COLS))


def hourly_vitals_panel(vitals: DataFrame, sofa: DataFrame) -> DataFrame:
    """Per cohort stay and hour: mean, exact median, minimum and maximum of
    the four vitals, the hour's SOFA score and onset-relative labels.

    An hour with several distinct SOFA scores gives one row per score; an
    hour without a score has NULL.
    """
    stats = _hourly_stats(vitals)
    return _with_onset(stats.join(hourly_sofa(sofa), ["stay_id", "hour_bucket"], "left"))


def panel_one_per_hour(vitals: DataFrame, sofa: DataFrame) -> DataFrame:
    """The panel with exactly one row per stay and hour: where an hour holds
    several SOFA scores only the smallest is kept (NULL last)."""
    stats = _hourly_stats(vitals)
    return _with_onset(stats.join(sofa_min_per_hour(sofa), ["stay_id", "hour_bucket"], "left"))


def incident_only(panel: DataFrame) -> DataFrame:
    """New-onset cases (1) and never-septic controls (-1); early sepsis (0) dropped."""
    return panel.where(F.col("is_new_sepsis") != 0)


def _by_stay() -> Window:
    return Window.partitionBy("stay_id")


def median_panel_48(panel1: DataFrame, min_rows: int = 24, keep_rows: int = 48) -> DataFrame:
    """Medians-only incident series with at least ``min_rows`` hourly rows,
    cut to their first ``keep_rows`` rows (rows, not clock hours)."""
    incident = incident_only(panel1).withColumn("_n", F.count(F.lit(1)).over(_by_stay()))
    kept = top_n_per_key(incident.where(F.col("_n") >= min_rows), ["stay_id"],
                         [F.col("hour_bucket")], keep_rows)
    return kept.select(*COHORT_COLS, "hour_bucket", "median_hr", "median_rr", "median_spo2",
                       "median_map", "sofa_24hours", "sepsis_flag", "hours_to_sepsis")


def mean_panel(panel: DataFrame) -> DataFrame:
    """The 13-column means-only projection of the incident panel."""
    return incident_only(panel).select(*MEAN_COLS)


FILLED_COLS = ["is_sepsis", "is_new_sepsis", "is_septic_shock", "avg_hr", "avg_rr", "avg_spo2",
               "avg_map", "sofa_24hours", "sepsis_flag", "hours_to_sepsis"]


def filled_panel(panel1: DataFrame) -> DataFrame:
    """Dense hourly grid of each incident stay, values carried one step.

    ``is_sepsis`` becomes 0/1; ``hours_to_sepsis`` is copied, not advanced.
    """
    means = incident_only(panel1).select(*MEAN_COLS).withColumn(
        "is_sepsis", F.col("is_sepsis").cast("int"))
    return densify_fill_one_step(means, ["subject_id", "stay_id"], "hour_bucket", FILLED_COLS) \
        .select("subject_id", "stay_id", "hour_bucket", *FILLED_COLS)


def window_features_6h(panel1: DataFrame, span_hours: int = 6) -> DataFrame:
    """Aggregates of the trailing ``span_hours`` hours ``(t - span, t]`` of
    every observed stay-hour, over all label classes; partial windows kept."""
    def any_of(cond: Column) -> Column:
        return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))

    aggs = {
        "avg_hr_6h": F.avg("avg_hr"), "avg_rr_6h": F.avg("avg_rr"),
        "avg_spo2_6h": F.avg("avg_spo2"), "avg_map_6h": F.avg("avg_map"),
        "max_sofa_6h": F.max("sofa_24hours"),
        "had_sepsis_6h": any_of(F.col("is_sepsis")),
        "had_new_sepsis_6h": any_of(F.col("is_new_sepsis") == 1),
        "had_septic_shock_6h": any_of(F.col("is_septic_shock") == 1),
        "had_sepsis_flag_6h": any_of(F.col("sepsis_flag") == 1),
        "min_hours_to_sepsis_6h": F.min("hours_to_sepsis"),
    }
    rolled = rolling_stats(panel1, ["stay_id"], "hour_bucket", span_hours, aggs)
    return rolled.select("subject_id", "stay_id", F.col("hour_bucket").alias("prediction_time"),
                         *aggs.keys())


def lookback_readings(panel1: DataFrame, span_hours: int = 6) -> DataFrame:
    """Each observed stay-hour ``t`` (``prediction_time``) with every hourly
    row of the same stay in ``(t - span, t]``, ranked 1 = newest.

    The raw-sequence form of :func:`window_features_6h`, for models that
    take the recent hours themselves rather than aggregates. Built as a
    binned band join on the stay, so a long stay is split over time bins;
    each prediction hour has at most ``span_hours`` partners.
    """
    times = panel1.select("stay_id", F.col("hour_bucket").alias("prediction_time"))
    rows = panel1.select("stay_id", "subject_id", "hour_bucket", "avg_hr", "avg_rr", "avg_spo2",
                         "avg_map", "sofa_24hours")
    pairs = band_join(times, rows, ["stay_id"], "prediction_time", "hour_bucket",
                      span_hours - 1, 0)
    rank = F.row_number().over(Window.partitionBy("stay_id", "prediction_time")
                               .orderBy(F.col("hour_bucket").desc()))
    return pairs.select("subject_id", "stay_id", "prediction_time", rank.alias("recency_rank"),
                        "hour_bucket", "avg_hr", "avg_rr", "avg_spo2", "avg_map", "sofa_24hours")


ONSET_PANEL_COLS = ([c for c in PANEL_COLS if c not in ("sepsis_flag", "hours_to_sepsis")]
                    + ["onset_time", "sepsis_flag", "hours_to_sepsis"])


def sepsis_onset_times(sepsis3: DataFrame) -> DataFrame:
    """The earliest ``sofa_time`` of a septic episode per stay (``onset_time``)."""
    return (sepsis3.where(F.col("sepsis3")).groupBy("stay_id")
            .agg(F.min("sofa_time").alias("onset_time")))


def onset_relative_panel(panel1: DataFrame, sepsis3: DataFrame) -> DataFrame:
    """The one-row-per-hour panel labelled against the real sepsis onset.

    The default panel counts from a septic stay's first charted hour, so its
    labels only restate ``is_sepsis``. Here onset is the earliest
    ``sofa_time`` of the stay's septic episodes: ``sepsis_flag`` is 0 for
    hours before the onset hour and 1 from it on, and ``hours_to_sepsis`` is
    the signed number of hours from the onset hour (negative before onset).
    A stay without a septic episode has NULL ``onset_time``, flag and hours,
    because -1 is a valid offset.

    The panel holds at most one row per stay and hour, so the join by stay
    brings no raw readings together in one task.
    """
    onset = sepsis_onset_times(sepsis3)
    onset_hour = hour_bucket("onset_time")
    flag = F.when(F.col("onset_time").isNotNull(),
                  F.when(F.col("hour_bucket") < onset_hour, F.lit(0)).otherwise(F.lit(1)))
    hours = F.when(F.col("onset_time").isNotNull(), elapsed_hours(onset_hour, "hour_bucket"))
    base = panel1.drop("sepsis_flag", "hours_to_sepsis")
    return (base.join(onset, "stay_id", "left")
            .withColumn("sepsis_flag", flag.cast("int"))
            .withColumn("hours_to_sepsis", hours.cast("double"))
            .select(*ONSET_PANEL_COLS))


def _envelope_ok(bounds: dict[str, tuple[float, float]], keep_nulls: bool = False) -> Column:
    """Every vital's hourly minimum and maximum inside its bounds.

    A vital without readings fails the test unless ``keep_nulls``, in which
    case only readings that are present are judged.
    """
    ok = F.lit(True)
    for k, (lo, hi) in bounds.items():
        inside = (F.col(f"min_{k}") >= lo) & (F.col(f"max_{k}") <= hi)
        ok = ok & ((F.col(f"avg_{k}").isNull() | inside) if keep_nulls else inside)
    return F.coalesce(ok, F.lit(False))


def _means_ok(bounds: dict[str, tuple[float, float]], keep_nulls: bool = False) -> Column:
    """Every vital's hourly mean inside its bounds (see :func:`_envelope_ok`)."""
    ok = F.lit(True)
    for k, (lo, hi) in bounds.items():
        inside = F.col(f"avg_{k}").between(lo, hi)
        ok = ok & ((F.col(f"avg_{k}").isNull() | inside) if keep_nulls else inside)
    return F.coalesce(ok, F.lit(False))


def trend_features(panel1: DataFrame,
                   bounds: dict[str, tuple[float, float]] | None = None,
                   keep_nulls: bool = False) -> DataFrame:
    """Hours whose every reading lies in the plausible ranges, with the gap
    since the previous kept hour and per-hour slopes of four vitals and SOFA.

    The range test uses each hour's minimum and maximum, so one implausible
    reading drops the hour; so does a missing vital unless ``keep_nulls``
    (for example an hour whose pressure was only taken by cuff).
    """
    kept = panel1.where(_envelope_ok(bounds or cfg.VITAL_BOUNDS, keep_nulls)).withColumn(
        "ss_sofa_24hours", F.col("sofa_24hours"))
    slopes = {"hr_trend": "avg_hr", "rr_trend": "avg_rr", "spo2_trend": "avg_spo2",
              "map_trend": "avg_map", "sofa_trend": "ss_sofa_24hours"}
    out = rate_of_change(time_since_previous(kept, ["stay_id"], "hour_bucket"), ["stay_id"],
                         "hour_bucket", slopes)
    return out.select(*PANEL_COLS, "ss_sofa_24hours", "hours_since_last_record", *slopes)


def first_24_clean(panel1: DataFrame, n: int = 24,
                   bounds: dict[str, tuple[float, float]] | None = None,
                   keep_nulls: bool = False) -> DataFrame:
    """The first ``n`` hours per stay whose hourly means are all plausible
    (a missing mean fails unless ``keep_nulls``)."""
    clean = panel1.where(_means_ok(bounds or cfg.VITAL_BOUNDS, keep_nulls))
    return top_n_per_key(clean, ["stay_id"], [F.col("hour_bucket")], n).select(*MEAN_COLS)


def training_set_24h(panel1: DataFrame, n: int = 24, min_rows: int = 6,
                     enough_rows: int = 24, enough_span_hours: float = 24.0,
                     bounds: dict[str, tuple[float, float]] | None = None,
                     keep_nulls: bool = False) -> DataFrame:
    """Final training set: the first ``n`` plausible hours of incident series
    with enough coverage, plus a text key per series.

    Coverage is measured on all surviving rows of a stay: keep when
    ``(rows >= 24 or span >= 24 h) and rows >= 6``. A missing mean fails
    the range test unless ``keep_nulls``.
    """
    clean = incident_only(panel1).where(_means_ok(bounds or cfg.VITAL_BOUNDS, keep_nulls))
    covered = series_coverage(clean, ["stay_id"], "hour_bucket").where(
        ((F.col("series_rows") >= enough_rows) | (F.col("series_span_hours") >= enough_span_hours))
        & (F.col("series_rows") >= min_rows))
    firsts = top_n_per_key(covered, ["stay_id"], [F.col("hour_bucket")], n)
    return firsts.select(*MEAN_COLS,
                         composite_key("subject_id", "stay_id").alias("unique_key"))


# --- entry points -------------------------------------------------------------

def vitals_from(spark: SparkSession, root: str) -> DataFrame:
    return cohort_vitals(cohort_from(spark, root), tables(spark, root).chartevents)


def panel_from(spark: SparkSession, root: str) -> DataFrame:
    return hourly_vitals_panel(vitals_from(spark, root), tables(spark, root).sofa)


def panel1_from(spark: SparkSession, root: str) -> DataFrame:
    return panel_one_per_hour(vitals_from(spark, root), tables(spark, root).sofa)


def run_cohort_vitals(spark: SparkSession, root: str) -> DataFrame:
    return vitals_from(spark, root)


def run_hourly_sofa(spark: SparkSession, root: str) -> DataFrame:
    return hourly_sofa(tables(spark, root).sofa)


def run_sofa_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return sofa_key_violations(tables(spark, root).sofa)


def run_hourly_vitals_panel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the panel, write it as a table, write the list of (stay, hour)
    keys held by more than one row, and export the panel as CSV."""
    table = replace_table(panel_from(spark, root),
                          output_path(spark, "hourly_vitals_panel", out_dir),
                          "hourly_vitals_panel", sort_within=["stay_id", "hour_bucket"])
    replace_table(key_violations(table, ["stay_id", "hour_bucket"]),
                  output_path(spark, "hourly_vitals_panel_key_violations", out_dir))
    export_csv(table, output_path(spark, "hourly_vitals_panel_csv", out_dir))
    return table


def run_incident_panel(spark: SparkSession, root: str) -> DataFrame:
    return incident_only(panel_from(spark, root))


MEDIAN_PANEL_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()), T.StructField("stay_id", T.LongType()),
    T.StructField("is_sepsis", T.BooleanType()), T.StructField("is_new_sepsis", T.IntegerType()),
    T.StructField("is_septic_shock", T.IntegerType()),
    T.StructField("hour_bucket", T.TimestampNTZType()),
    T.StructField("median_hr", T.DoubleType()), T.StructField("median_rr", T.DoubleType()),
    T.StructField("median_spo2", T.DoubleType()), T.StructField("median_map", T.DoubleType()),
    T.StructField("sofa_24hours", T.IntegerType()), T.StructField("sepsis_flag", T.IntegerType()),
    T.StructField("hours_to_sepsis", T.DoubleType()),
])

FILLED_PANEL_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()), T.StructField("stay_id", T.LongType()),
    T.StructField("hour_bucket", T.TimestampNTZType()),
    T.StructField("is_sepsis", T.IntegerType()), T.StructField("is_new_sepsis", T.IntegerType()),
    T.StructField("is_septic_shock", T.IntegerType()),
    T.StructField("avg_hr", T.DoubleType()), T.StructField("avg_rr", T.DoubleType()),
    T.StructField("avg_spo2", T.DoubleType()), T.StructField("avg_map", T.DoubleType()),
    T.StructField("sofa_24hours", T.IntegerType()), T.StructField("sepsis_flag", T.IntegerType()),
    T.StructField("hours_to_sepsis", T.DoubleType()),
])


def run_median_panel_48(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Medians panel written as a typed table keyed by subject, stay and hour."""
    return write_typed_table(median_panel_48(panel1_from(spark, root)),
                             output_path(spark, "median_panel_48", out_dir), MEDIAN_PANEL_SCHEMA,
                             keys=["subject_id", "stay_id", "hour_bucket"])


def run_mean_panel(spark: SparkSession, root: str) -> DataFrame:
    return mean_panel(panel_from(spark, root))


def run_filled_panel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Filled grid written as a typed table keyed by subject, stay and hour."""
    return write_typed_table(filled_panel(panel1_from(spark, root)),
                             output_path(spark, "filled_panel", out_dir), FILLED_PANEL_SCHEMA,
                             keys=["subject_id", "stay_id", "hour_bucket"])


def run_window_features_6h(spark: SparkSession, root: str) -> DataFrame:
    return window_features_6h(panel1_from(spark, root))


def run_lookback_readings(spark: SparkSession, root: str) -> DataFrame:
    return lookback_readings(panel1_from(spark, root))


def run_onset_relative_panel(spark: SparkSession, root: str) -> DataFrame:
    return onset_relative_panel(panel1_from(spark, root), tables(spark, root).sepsis3)


def run_trend_features(spark: SparkSession, root: str) -> DataFrame:
    return trend_features(panel1_from(spark, root))


def run_first_24_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """First 24 clean hours, exported as CSV with a header row."""
    df = first_24_clean(panel1_from(spark, root))
    table = replace_table(df, output_path(spark, "first_24_clean", out_dir))
    export_csv(table, output_path(spark, "first_24_clean_csv", out_dir))
    return table


def run_training_set_24h(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Training set written as a table and exported as CSV; reruns replace both."""
    table = replace_table(training_set_24h(panel1_from(spark, root)),
                          output_path(spark, "training_set_24h", out_dir), "training_set_24h",
                          sort_within=["stay_id", "hour_bucket"])
    export_csv(table, output_path(spark, "training_set_24h_csv", out_dir))
    return table


# --- reference SQL (DuckDB), in the plain shape the rewrites must match --------

def _hours(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a})) / 3600000000.0)"


def _cohort_sql() -> str:
    from chartwise.plans.cohort import LABELLED_COHORT_SQL
    return LABELLED_COHORT_SQL


COHORT_VITALS_SQL = f"""
WITH c AS ({_cohort_sql()})
SELECT c.subject_id, c.stay_id, c.is_sepsis, c.is_new_sepsis, c.is_septic_shock, e.charttime,
       date_trunc('hour', e.charttime) AS hour_bucket,
       CASE WHEN e.itemid IN (220045, 211) THEN e.valuenum END AS heart_rate,
       CASE WHEN e.itemid IN (220210, 618) THEN e.valuenum END AS respiratory_rate,
       CASE WHEN e.itemid IN (220277, 646) THEN e.valuenum END AS spo2,
       CASE WHEN e.itemid IN (220052, 456) THEN e.valuenum END AS map
FROM chartevents e JOIN c ON e.stay_id = c.stay_id
WHERE e.itemid IN (220045, 211, 220210, 618, 220277, 646, 220052, 456)
  AND e.valuenum IS NOT NULL
"""

HOURLY_SOFA_SQL = """
SELECT DISTINCT stay_id, date_trunc('hour', starttime) AS hour_bucket, sofa_24hours FROM sofa
"""

SOFA_KEY_VIOLATIONS_SQL = """
SELECT stay_id, date_trunc('hour', starttime) AS hour_bucket, count(*) AS n_rows,
       count(DISTINCT sofa_24hours) AS n_scores
FROM sofa GROUP BY 1, 2 HAVING count(*) > 1
"""

HOURLY_VITALS_PANEL_SQL = f"""
WITH v AS ({COHORT_VITALS_SQL}),
agg AS (
  SELECT subject_id, stay_id, is_sepsis, is_new_sepsis, is_septic_shock, hour_bucket,
    avg(heart_rate) AS avg_hr, quantile_cont(heart_rate, 0.5) AS median_hr,
    min(heart_rate) AS min_hr, max(heart_rate) AS max_hr,
    avg(respiratory_rate) AS avg_rr, quantile_cont(respiratory_rate, 0.5) AS median_rr,
    min(respiratory_rate) AS min_rr, max(respiratory_rate) AS max_rr,
    avg(spo2) AS avg_spo2, quantile_cont(spo2, 0.5) AS median_spo2,
    min(spo2) AS min_spo2, max(spo2) AS max_spo2,
    avg(map) AS avg_map, quantile_cont(map, 0.5) AS median_map,
    min(map) AS min_map, max(map) AS max_map
  FROM v GROUP BY 1, 2, 3, 4, 5, 6),
s AS ({HOURLY_SOFA_SQL}),
o AS (SELECT stay_id, min(hour_bucket) FILTER (WHERE is_sepsis) AS onset FROM agg GROUP BY stay_id)
SELECT agg.*, s.sofa_24hours,
  CAST(CASE WHEN o.onset IS NULL THEN -1 WHEN agg.hour_bucket < o.onset THEN 0 ELSE 1 END
       AS INTEGER) AS sepsis_flag,
  CASE WHEN o.onset IS NULL THEN -1.0 ELSE {_hours('o.onset', 'agg.hour_bucket')} END
    AS hours_to_sepsis
FROM agg
LEFT JOIN s ON agg.stay_id = s.stay_id AND agg.hour_bucket = s.hour_bucket
JOIN o ON agg.stay_id = o.stay_id
"""

PANEL_ONE_PER_HOUR_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY stay_id, hour_bucket
                               ORDER BY sofa_24hours ASC NULLS LAST) AS rn
  FROM ({HOURLY_VITALS_PANEL_SQL})) WHERE rn = 1
"""

_ONSET_BASE = ", ".join(f"p.{c}" for c in ONSET_PANEL_COLS[:-3])

ONSET_RELATIVE_PANEL_SQL = f"""
WITH p AS ({PANEL_ONE_PER_HOUR_SQL}),
o AS (SELECT stay_id, min(sofa_time) AS onset_time FROM sepsis3 WHERE sepsis3 GROUP BY stay_id)
SELECT {_ONSET_BASE}, o.onset_time,
  CAST(CASE WHEN o.onset_time IS NULL THEN NULL
            WHEN p.hour_bucket < date_trunc('hour', o.onset_time) THEN 0 ELSE 1 END
       AS INTEGER) AS sepsis_flag,
  CASE WHEN o.onset_time IS NOT NULL
       THEN {_hours("date_trunc('hour', o.onset_time)", 'p.hour_bucket')} END AS hours_to_sepsis
FROM p LEFT JOIN o ON p.stay_id = o.stay_id
"""

INCIDENT_PANEL_SQL = f"SELECT * FROM ({HOURLY_VITALS_PANEL_SQL}) WHERE is_new_sepsis <> 0"

_MEAN_LIST = ("subject_id, stay_id, is_sepsis, is_new_sepsis, is_septic_shock, hour_bucket, "
              "avg_hr, avg_rr, avg_spo2, avg_map, sofa_24hours, sepsis_flag, hours_to_sepsis")

MEAN_PANEL_SQL = f"SELECT {_MEAN_LIST} FROM ({INCIDENT_PANEL_SQL})"

MEDIAN_PANEL_48_SQL = f"""
WITH i AS (SELECT * FROM ({PANEL_ONE_PER_HOUR_SQL}) WHERE is_new_sepsis <> 0),
c AS (SELECT *, count(*) OVER (PARTITION BY stay_id) AS n,
             row_number() OVER (PARTITION BY stay_id ORDER BY hour_bucket) AS rn FROM i)
SELECT subject_id, stay_id, is_sepsis, is_new_sepsis, is_septic_shock, hour_bucket,
       median_hr, median_rr, median_spo2, median_map, sofa_24hours, sepsis_flag, hours_to_sepsis
FROM c WHERE n >= 24 AND rn <= 48
"""

_FILL = ["is_sepsis", "is_new_sepsis", "is_septic_shock", "avg_hr", "avg_rr", "avg_spo2",
         "avg_map", "sofa_24hours", "sepsis_flag", "hours_to_sepsis"]

FILLED_PANEL_SQL = f"""
WITH m AS (
  SELECT subject_id, stay_id, hour_bucket, CAST(is_sepsis AS INTEGER) AS is_sepsis,
         is_new_sepsis, is_septic_shock, avg_hr, avg_rr, avg_spo2, avg_map, sofa_24hours,
         sepsis_flag, hours_to_sepsis
  FROM ({PANEL_ONE_PER_HOUR_SQL}) WHERE is_new_sepsis <> 0),
b AS (SELECT subject_id, stay_id, min(hour_bucket) AS lo, max(hour_bucket) AS hi
      FROM m GROUP BY 1, 2),
g AS (SELECT subject_id, stay_id,
             unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_bucket FROM b),
j AS (SELECT g.subject_id, g.stay_id, g.hour_bucket, {", ".join("m." + c for c in _FILL)}
      FROM g LEFT JOIN m ON g.stay_id = m.stay_id AND g.subject_id = m.subject_id
                        AND g.hour_bucket = m.hour_bucket)
SELECT subject_id, stay_id, hour_bucket,
  {", ".join(f"coalesce({c}, lag({c}) OVER w) AS {c}" for c in _FILL)}
FROM j WINDOW w AS (PARTITION BY subject_id, stay_id ORDER BY hour_bucket)
"""

WINDOW_FEATURES_6H_SQL = f"""
WITH p AS ({PANEL_ONE_PER_HOUR_SQL})
SELECT a.subject_id, a.stay_id, a.hour_bucket AS prediction_time,
  avg(b.avg_hr) AS avg_hr_6h, avg(b.avg_rr) AS avg_rr_6h, avg(b.avg_spo2) AS avg_spo2_6h,
  avg(b.avg_map) AS avg_map_6h, max(b.sofa_24hours) AS max_sofa_6h,
  CAST(max(CASE WHEN b.is_sepsis THEN 1 ELSE 0 END) AS INTEGER) AS had_sepsis_6h,
  CAST(max(CASE WHEN b.is_new_sepsis = 1 THEN 1 ELSE 0 END) AS INTEGER) AS had_new_sepsis_6h,
  CAST(max(CASE WHEN b.is_septic_shock = 1 THEN 1 ELSE 0 END) AS INTEGER) AS had_septic_shock_6h,
  CAST(max(CASE WHEN b.sepsis_flag = 1 THEN 1 ELSE 0 END) AS INTEGER) AS had_sepsis_flag_6h,
  min(b.hours_to_sepsis) AS min_hours_to_sepsis_6h
FROM p a JOIN p b ON a.stay_id = b.stay_id
  AND b.hour_bucket > a.hour_bucket - INTERVAL 6 HOUR AND b.hour_bucket <= a.hour_bucket
GROUP BY a.subject_id, a.stay_id, a.hour_bucket
"""

LOOKBACK_READINGS_SQL = f"""
WITH p AS ({PANEL_ONE_PER_HOUR_SQL})
SELECT b.subject_id, a.stay_id, a.hour_bucket AS prediction_time,
  CAST(row_number() OVER (PARTITION BY a.stay_id, a.hour_bucket ORDER BY b.hour_bucket DESC)
       AS INTEGER) AS recency_rank,
  b.hour_bucket, b.avg_hr, b.avg_rr, b.avg_spo2, b.avg_map, b.sofa_24hours
FROM p a JOIN p b ON a.stay_id = b.stay_id
  AND b.hour_bucket > a.hour_bucket - INTERVAL 6 HOUR AND b.hour_bucket <= a.hour_bucket
"""

_ENVELOPE = ("min_hr >= 30 AND max_hr <= 260 AND min_rr >= 5 AND max_rr <= 70 AND "
             "min_spo2 >= 0 AND max_spo2 <= 100 AND min_map >= 10 AND max_map <= 200")
_MEANS = ("avg_hr BETWEEN 30 AND 260 AND avg_rr BETWEEN 5 AND 70 AND "
          "avg_spo2 BETWEEN 0 AND 100 AND avg_map BETWEEN 10 AND 200")

TREND_FEATURES_SQL = f"""
WITH k AS (SELECT *, sofa_24hours AS ss_sofa_24hours FROM ({PANEL_ONE_PER_HOUR_SQL})
           WHERE {_ENVELOPE}),
l AS (SELECT *, {_hours('lag(hour_bucket) OVER w', 'hour_bucket')} AS hours_since_last_record,
        lag(avg_hr) OVER w AS p_hr, lag(avg_rr) OVER w AS p_rr, lag(avg_spo2) OVER w AS p_spo2,
        lag(avg_map) OVER w AS p_map, lag(ss_sofa_24hours) OVER w AS p_sofa
      FROM k WINDOW w AS (PARTITION BY stay_id ORDER BY hour_bucket))
SELECT * EXCLUDE (p_hr, p_rr, p_spo2, p_map, p_sofa),
  (avg_hr - p_hr) / NULLIF(hours_since_last_record, 0) AS hr_trend,
  (avg_rr - p_rr) / NULLIF(hours_since_last_record, 0) AS rr_trend,
  (avg_spo2 - p_spo2) / NULLIF(hours_since_last_record, 0) AS spo2_trend,
  (avg_map - p_map) / NULLIF(hours_since_last_record, 0) AS map_trend,
  (ss_sofa_24hours - p_sofa) / NULLIF(hours_since_last_record, 0) AS sofa_trend
FROM l
"""

FIRST_24_CLEAN_SQL = f"""
SELECT {_MEAN_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY hour_bucket) AS rn
  FROM ({PANEL_ONE_PER_HOUR_SQL}) WHERE {_MEANS}) WHERE rn <= 24
"""

TRAINING_SET_24H_SQL = f"""
WITH c AS (SELECT * FROM ({PANEL_ONE_PER_HOUR_SQL}) WHERE is_new_sepsis <> 0 AND {_MEANS}),
s AS (SELECT stay_id, count(*) AS n, {_hours('min(hour_bucket)', 'max(hour_bucket)')} AS span
      FROM c GROUP BY stay_id),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.stay_id ORDER BY c.hour_bucket) AS rn
      FROM c JOIN s ON c.stay_id = s.stay_id WHERE (s.n >= 24 OR s.span >= 24) AND s.n >= 6)
SELECT {_MEAN_LIST}, CAST(subject_id AS VARCHAR) || '_' || CAST(stay_id AS VARCHAR) AS unique_key
FROM r WHERE rn <= 24
"""
