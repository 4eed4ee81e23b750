"""Daily station weather: clean series, imputation, autocorrelation,
supervised windows, chronological splits, scaling, folds and the
persistence baselines every model is compared with.

No operator holds a whole station's series in one task. Day positions are
ranked inside date buckets and shifted by per-bucket offsets; previous-day
values come from an equi-join on (station, position - 1); sliding windows
run over position blocks that carry a halo of the previous block's last
rows; splits and folds are arithmetic on positions and per-station counts.
Per-station statistics (counts, moments) are one row per station and are
broadcast when their counted size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from chartwise import config as cfg
from chartwise.functions.scalar import nan_to_null
from chartwise.functions.time import day_index
from chartwise.operators.ordering import bucketed_positions, hashed_positions
from chartwise.operators.quantiles import exact_medians
from chartwise.operators.relational import null_profile
from chartwise.operators import stats
from chartwise.plans._io import output_path, tables
from chartwise.sources.sinks import replace_table

MEASURES = list(cfg.WEATHER_MEASURES)
SERIES_COLS = ["station_id", "obs_date", "position", *MEASURES, "storm"]
IMPUTED_COLS = ["station_id", "obs_date", *MEASURES, "storm"]


# Width of the date buckets used to rank days (days per bucket) and of the
# position blocks used for sliding windows (rows per block).
DATE_BUCKET_DAYS = 1024
POSITION_BLOCK_ROWS = 4096


def _station_counts(df: DataFrame, name: str = "_n") -> DataFrame:
    """Rows per station."""
    return df.groupBy("station_id").agg(F.count(F.lit(1)).alias(name))


def weather_daily_series(station_weather: DataFrame) -> DataFrame:
    """One ordered row per station and day, metadata dropped, NaN as NULL.

    Copies of a day are merged: exact repeats collapse, and where copies
    differ only because one lacks a measure, each measure keeps its non-NULL
    value (the largest if copies disagree). ``position`` is the 0-based rank
    of the day within its station.
    """
    clean = station_weather.select("station_id", "obs_date",
                                   *[nan_to_null(m).alias(m) for m in MEASURES],
                                   F.col("storm").cast("int").alias("storm"))
    days = clean.groupBy("station_id", "obs_date").agg(
        *[F.max(m).alias(m) for m in MEASURES], F.max("storm").alias("storm"))
    bucket = F.floor(day_index("obs_date") / DATE_BUCKET_DAYS)
    return bucketed_positions(days, ["station_id"], "obs_date", bucket).select(*SERIES_COLS)


def weather_null_profile(series: DataFrame) -> DataFrame:
    """Row count and missing count per column of the series."""
    return null_profile(series, SERIES_COLS)


def impute_median(series: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Replace missing measures with each measure's exact median.

    Medians are fitted on ``fit_on`` (default: the whole series, all
    stations) and found by distributed histogram refinement. A measure
    without any value stays NULL. Extra columns (such as ``position``) pass
    through.
    """
    medians = exact_medians(fit_on if fit_on is not None else series, MEASURES)
    filled = []
    for m in MEASURES:
        value = medians.get(m)
        filled.append((F.coalesce(F.col(m), F.lit(value)) if value is not None
                       else F.col(m)).alias(m))
    others = [c for c in series.columns if c not in MEASURES]
    return series.select(*others, *filled).select(*series.columns)


def long_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES,
                  name: str = "measure", value: str = "value") -> DataFrame:
    """Unpivot the measure columns into ``(keys..., measure, value)`` rows."""
    return df.unpivot(list(keys), list(measures), name, value)


def autocorrelation(imputed: DataFrame, max_lag: int = 100) -> DataFrame:
    """ACF of every measure of every station at row lags ``0..max_lag``
    with the 95% Bartlett band (see :func:`chartwise.operators.stats.autocorrelation`)."""
    long = long_measures(imputed, ["station_id", "position"]).where(F.col("value").isNotNull())
    return stats.autocorrelation(long, ["station_id", "measure"], "position", "value", max_lag)


def _sequences(rows: DataFrame, size: int, block: int = POSITION_BLOCK_ROWS) -> DataFrame:
    """Windows of the previous ``size`` rows, cut per position block.

    Each block of ``block`` positions also receives the last ``size`` rows of
    the block before it (the halo), so the windows of its first rows are
    complete while a task holds one block.
    """
    cells = F.array(*[F.col(m).cast("double") for m in MEASURES])
    base = rows.select("station_id", "obs_date", "position", cells.alias("_cells"))
    own_block = F.floor(F.col("position") / block)
    in_next = F.pmod(F.col("position"), F.lit(block)) >= block - size
    copies = F.explode(F.when(in_next, F.array(F.lit(False), F.lit(True)))
                       .otherwise(F.array(F.lit(False))))
    blocked = (base.withColumn("_halo", copies)
               .withColumn("_block", F.when(F.col("_halo"), own_block + 1).otherwise(own_block)))
    w = Window.partitionBy("station_id", "_block").orderBy("position")
    return (blocked.withColumn("x", F.collect_list("_cells").over(w.rowsBetween(-size, -1)))
            .where(~F.col("_halo") & (F.col("position") >= size))
            .select("station_id", F.col("obs_date").alias("target_date"), "position", "x",
                    F.col("_cells").alias("y")))


def make_sequences(imputed: DataFrame, size: int = cfg.SEQUENCE_LENGTH) -> DataFrame:
    """Per station, one sample per day with at least ``size`` earlier rows:
    ``x`` holds the previous ``size`` rows (oldest first) of the six
    measures and ``y`` the current row."""
    return _sequences(imputed, size).drop("position")


def chronological_split(series: DataFrame, fraction: float = cfg.TRAIN_FRACTION) -> DataFrame:
    """Per station, the first ``floor(fraction * n)`` days are ``train``, the rest ``test``.

    Uses the series' ``position`` and the per-station row count.
    """
    with_n = series.join(_station_counts(series), "station_id", "inner")
    return with_n.select("station_id", "obs_date", F.when(
        F.col("position") < F.floor(F.col("_n") * fraction), F.lit("train"))
        .otherwise(F.lit("test")).alias("split"))


def _moments(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Per-station mean and population deviation of each measure (optionally
    weighted), in two passes for numerical stability. The result has one
    row per station."""
    w = weight if weight is not None else F.lit(1.0)
    weighted = df.withColumn("_w", w)
    first = weighted.groupBy("station_id").agg(*[
        F.try_divide(F.sum(F.when(F.col(m).isNotNull(), F.col("_w") * F.col(m))),
                     F.sum(F.when(F.col(m).isNotNull(), F.col("_w")))).alias(f"mean_{m}")
        for m in MEASURES])
    centred = weighted.join(first, "station_id", "inner")
    second = centred.groupBy("station_id").agg(*[
        F.try_divide(F.sum(F.when(F.col(m).isNotNull(),
                                  F.col("_w") * (F.col(m) - F.col(f"mean_{m}")) ** 2)),
                     F.sum(F.when(F.col(m).isNotNull(), F.col("_w")))).alias(f"var_{m}")
        for m in MEASURES], *[
        # The mean of a constant may miss it by a rounding error; its deviation is still 0.
        (F.min(F.when(F.col("_w") > 0, F.col(m))) == F.max(F.when(F.col("_w") > 0, F.col(m)))).alias(f"constant_{m}")
        for m in MEASURES])
    return first.join(second, "station_id", "inner").select(
        "station_id", *[F.col(f"mean_{m}") for m in MEASURES],
        *[F.when(F.col(f"constant_{m}"), 0.0).otherwise(F.sqrt(F.col(f"var_{m}"))).alias(f"std_{m}")
          for m in MEASURES])


def _scale(df: DataFrame, moments: DataFrame) -> DataFrame:
    scaled = df.join(moments, "station_id", "inner")
    cols = [F.try_divide(F.col(m) - F.col(f"mean_{m}"), F.col(f"std_{m}")).alias(m)
            for m in MEASURES]
    others = [c for c in df.columns if c not in MEASURES]
    return scaled.select(*others, *cols).select(*df.columns)


def standardize_features(imputed: DataFrame, split: DataFrame) -> DataFrame:
    """Z-scores with each station's training mean and population deviation;
    NULL where the deviation is 0. Each measure is scaled once."""
    train = imputed.join(split.where(F.col("split") == "train"), ["station_id", "obs_date"],
                         "left_semi")
    return _scale(imputed, _moments(train)).select(*IMPUTED_COLS)


def sequence_moments(imputed: DataFrame, size: int = cfg.SEQUENCE_LENGTH,
                     fraction: float = cfg.TRAIN_FRACTION) -> DataFrame:
    """Per-station moments over every cell of the training windows.

    With ``m`` samples and ``t = floor(fraction * m)`` training samples, the
    day at position ``j`` appears in ``max(0, min(j, t - 1) - max(0, j - size
    + 1) + 1)`` training windows; the moments weight each day by that count
    instead of materialising the windows.
    """
    rows = imputed.join(_station_counts(imputed), "station_id", "inner").withColumn(
        "_j", F.col("position"))
    t = F.floor((F.col("_n") - size) * fraction)
    weight = F.greatest(F.lit(0), F.least(F.col("_j"), t - 1)
                        - F.greatest(F.lit(0), F.col("_j") - size + 1) + 1)
    return _moments(rows.withColumn("_weight", weight.cast("double")), F.col("_weight"))


def standardize_sequences(imputed: DataFrame, size: int = cfg.SEQUENCE_LENGTH,
                          fraction: float = cfg.TRAIN_FRACTION) -> DataFrame:
    """Samples of :func:`make_sequences` scaled with the training-window
    moments, with ``split``: the first ``floor(fraction * m)`` samples of a
    station are ``train``.

    Scaling is per cell, so the days are scaled once and the windows are
    cut from the scaled days.
    """
    moments = sequence_moments(imputed, size, fraction)
    samples = _sequences(_scale(imputed, moments), size).join(
        _station_counts(imputed), "station_id", "inner")
    sample_index = F.col("position") - size
    train = sample_index < F.floor((F.col("_n") - size) * fraction)
    return samples.select("station_id", "target_date", F.when(train, F.lit("train"))
                          .otherwise(F.lit("test")).alias("split"), "x", "y")


def time_series_folds(sequences: DataFrame, k: int = 3) -> DataFrame:
    """Expanding-window folds over each station's training samples.

    With ``n`` samples and ``t = n div (k + 1)``, fold ``f`` validates the
    ``t`` samples from position ``n - (k - f) t`` and trains on all earlier
    ones; later samples are unused in that fold.
    """
    train = sequences.where(F.col("split") == "train").select("station_id", "target_date")
    bucket = F.floor(day_index("target_date") / DATE_BUCKET_DAYS)
    ranked = (bucketed_positions(train, ["station_id"], "target_date", bucket, "_p")
              .join(_station_counts(train), "station_id", "inner")
              .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))))
    t = F.floor(F.col("_n") / (k + 1))
    start = F.col("_n") - (k - F.col("fold")) * t
    role = (F.when(F.col("_p") < start, F.lit("train"))
            .when(F.col("_p") < start + t, F.lit("validation")))
    return (ranked.withColumn("role", role).where(F.col("role").isNotNull())
            .select("station_id", F.col("fold").cast("int").alias("fold"), "target_date", "role"))


def stratified_folds(features: DataFrame, split: DataFrame, k: int = 3, seed: int = 0) -> DataFrame:
    """Shuffled folds of the training rows that keep the storm balance.

    Within each class, rows are ranked in a seeded hash order (in parallel
    buckets, see :func:`hashed_positions`) and dealt round-robin, so fold
    sizes of a class differ by at most one and a seed always gives the same
    folds.
    """
    train = features.join(split.where(F.col("split") == "train"), ["station_id", "obs_date"],
                          "left_semi").select("station_id", "obs_date", "storm")
    ranked = hashed_positions(train, ["storm"], seed, ["station_id", "obs_date"])
    return ranked.select("station_id", "obs_date",
                         F.pmod(F.col("position"), F.lit(k)).cast("int").alias("fold"))


# --- persistence baselines ----------------------------------------------------

def _previous_day(series: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each row with the previous row's ``cols`` as ``p_<col>``, by an
    equi-join on (station, position - 1); each station's first row has no
    previous row and is dropped."""
    prev = series.select("station_id", (F.col("position") + 1).alias("position"),
                         *[F.col(c).alias(f"p_{c}") for c in cols])
    return series.join(prev, ["station_id", "position"], "inner")


def persistence_pairs(series: DataFrame) -> DataFrame:
    """``(station_id, obs_date, measure, actual, predicted)`` where the
    prediction is the station's previous day's value; each station's first
    day and pairs with a NULL side are skipped."""
    lagged = _previous_day(series, MEASURES)
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                         F.col(m).alias("actual"),
                                         F.col(f"p_{m}").alias("predicted"))
                                for m in MEASURES]))
    return (lagged.select("station_id", "obs_date", pairs.alias("_p"))
            .select("station_id", "obs_date", "_p.*")
            .where(F.col("actual").isNotNull() & F.col("predicted").isNotNull()))


def persistence_storm(series: DataFrame) -> DataFrame:
    """Storm label with the previous day's storm as the prediction; each
    station's first day is skipped."""
    return _previous_day(series, ["storm"]).select(
        "station_id", "obs_date", "storm", F.col("p_storm").alias("prediction"))


def align_forecast_dates(series: DataFrame) -> DataFrame:
    """Full outer alignment of actual temperature with a forecast placed on
    the next calendar day, per station and date."""
    actual = series.select("station_id", F.col("obs_date").alias("date"),
                           F.col("temperature").alias("actual"))
    forecast = series.select("station_id", F.date_add("obs_date", 1).alias("date"),
                             F.col("temperature").alias("predicted"))
    return actual.join(forecast, ["station_id", "date"], "full").select(
        "station_id", "date", "actual", "predicted")


# --- entry points -------------------------------------------------------------

def series_from(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily series of the weather table under ``root`` (schema-checked)."""
    return weather_daily_series(tables(spark, root).station_weather)


def imputed_from(spark: SparkSession, root: str) -> DataFrame:
    return impute_median(series_from(spark, root))


def run_weather_daily_series(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the input schema, build the series and write it as a table."""
    return replace_table(series_from(spark, root),
                         output_path(spark, "weather_daily_series", out_dir),
                         "weather_daily_series", sort_within=["station_id", "obs_date"])


def run_weather_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return weather_null_profile(series_from(spark, root))


def run_impute_median(spark: SparkSession, root: str) -> DataFrame:
    return imputed_from(spark, root).select(*IMPUTED_COLS)


def run_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    return autocorrelation(imputed_from(spark, root))


def run_make_sequences(spark: SparkSession, root: str) -> DataFrame:
    return make_sequences(imputed_from(spark, root))


def run_chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return chronological_split(series_from(spark, root))


def run_standardize_features(spark: SparkSession, root: str) -> DataFrame:
    series = series_from(spark, root)
    return standardize_features(impute_median(series), chronological_split(series))


def run_standardize_sequences(spark: SparkSession, root: str) -> DataFrame:
    return standardize_sequences(imputed_from(spark, root))


def run_time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    return time_series_folds(standardize_sequences(imputed_from(spark, root)))


def run_stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    series = series_from(spark, root)
    split = chronological_split(series)
    return stratified_folds(standardize_features(impute_median(series), split), split)


def run_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return stats.regression_metrics(persistence_pairs(series_from(spark, root)), ["measure"],
                                    "actual", "predicted")


def run_pearson_test(spark: SparkSession, root: str) -> DataFrame:
    return stats.pearson_test(persistence_pairs(series_from(spark, root)), ["measure"],
                              "actual", "predicted")


def run_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.confusion_counts(persistence_storm(series_from(spark, root)), "storm",
                                  "prediction")


def run_class_report(spark: SparkSession, root: str) -> DataFrame:
    return stats.class_report(persistence_storm(series_from(spark, root)), "storm", "prediction")


def run_binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return stats.binary_metrics(run_confusion_matrix(spark, root))


def run_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return stats.roc_curve(series_from(spark, root), "storm", "wind_speed")


def run_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return stats.roc_auc(series_from(spark, root), "storm", "wind_speed")


def run_align_forecast_dates(spark: SparkSession, root: str) -> DataFrame:
    return align_forecast_dates(series_from(spark, root))


# --- reference SQL (DuckDB) ------------------------------------------------------

_M = MEASURES

WEATHER_DAILY_SERIES_SQL = f"""
WITH d AS (
  SELECT station_id, obs_date,
    {", ".join(f"max(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) AS {m}" for m in _M)},
    max(storm) AS storm
  FROM station_weather GROUP BY station_id, obs_date)
SELECT station_id, obs_date,
  CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS BIGINT) AS position,
  {", ".join(_M)}, CAST(storm AS INTEGER) AS storm
FROM d
"""

WEATHER_NULL_PROFILE_SQL = f"""
WITH s AS ({WEATHER_DAILY_SERIES_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS missing, "
    f"count(*) - count({c}) > 0 AS any_missing FROM s"
    for c in ["station_id", "obs_date", "position", *_M, "storm"])}
"""

IMPUTE_MEDIAN_SQL = f"""
WITH s AS ({WEATHER_DAILY_SERIES_SQL}),
med AS (SELECT {", ".join(f"quantile_cont({m}, 0.5) AS q_{m}" for m in _M)} FROM s)
SELECT station_id, obs_date, {", ".join(f"coalesce({m}, q_{m}) AS {m}" for m in _M)}, storm
FROM s, med
"""

_IMPUTED_WITH_POSITION = f"""
WITH s AS ({WEATHER_DAILY_SERIES_SQL}),
med AS (SELECT {", ".join(f"quantile_cont({m}, 0.5) AS q_{m}" for m in _M)} FROM s)
SELECT station_id, obs_date, position,
       {", ".join(f"coalesce({m}, q_{m}) AS {m}" for m in _M)}, storm
FROM s, med
"""

AUTOCORRELATION_SQL = f"""
WITH i AS ({_IMPUTED_WITH_POSITION}),
l AS (UNPIVOT i ON {", ".join(_M)} INTO NAME measure VALUE value),
c AS (SELECT station_id, measure, position, value,
             value - avg(value) OVER (PARTITION BY station_id, measure) AS d,
             count(*) OVER (PARTITION BY station_id, measure) AS n,
             max(value) OVER (PARTITION BY station_id, measure)
               = min(value) OVER (PARTITION BY station_id, measure) AS const
      FROM l WHERE value IS NOT NULL),
lags AS (SELECT * FROM range(0, 101) t(lag)),
r AS (SELECT a.station_id, a.measure, g.lag, any_value(a.n) AS n, bool_or(a.const) AS const,
             sum(a.d * b.d) AS s
      FROM c a CROSS JOIN lags g
      JOIN c b ON b.station_id = a.station_id AND b.measure = a.measure
              AND b.position = a.position + g.lag
      GROUP BY 1, 2, 3),
z AS (SELECT station_id, measure, sum(d * d) AS s0 FROM c GROUP BY 1, 2),
acf AS (SELECT r.station_id, r.measure, CAST(r.lag AS INTEGER) AS lag, r.n,
               CASE WHEN NOT r.const AND z.s0 > 0 THEN r.s / z.s0 END AS acf
        FROM r JOIN z USING (station_id, measure) WHERE r.lag < r.n)
SELECT station_id, measure, lag, acf,
  CASE WHEN lag = 0 THEN 0.0
       ELSE 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END)
            OVER (PARTITION BY station_id, measure ORDER BY lag
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM acf
"""

MAKE_SEQUENCES_SQL = f"""
WITH i AS ({_IMPUTED_WITH_POSITION}),
w AS (SELECT station_id, obs_date, position, [{", ".join(_M)}] AS y,
        list([{", ".join(_M)}]) OVER (PARTITION BY station_id ORDER BY obs_date
                                      ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x
      FROM i)
SELECT station_id, obs_date AS target_date, x, y FROM w WHERE position >= 30
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT station_id, obs_date,
  CASE WHEN position < floor(0.8 * count(*) OVER (PARTITION BY station_id)) THEN 'train'
       ELSE 'test' END AS split
FROM ({WEATHER_DAILY_SERIES_SQL})
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH i AS ({_IMPUTED_WITH_POSITION}),
sp AS ({CHRONOLOGICAL_SPLIT_SQL}),
m AS (SELECT i.station_id,
        {", ".join(f"avg({m}) AS mu_{m}, stddev_pop({m}) AS sd_{m}" for m in _M)}
      FROM i JOIN sp USING (station_id, obs_date) WHERE sp.split = 'train'
      GROUP BY i.station_id)
SELECT i.station_id, i.obs_date,
  {", ".join(f"CASE WHEN sd_{m} <> 0 THEN ({m} - mu_{m}) / sd_{m} END AS {m}" for m in _M)},
  i.storm
FROM i JOIN m USING (station_id)
"""

STANDARDIZE_SEQUENCES_SQL = f"""
WITH s AS ({MAKE_SEQUENCES_SQL}),
r AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY station_id ORDER BY target_date) - 1
                          < floor(0.8 * count(*) OVER (PARTITION BY station_id))
                     THEN 'train' ELSE 'test' END AS split FROM s),
cells AS (SELECT station_id, unnest(x) AS row FROM r WHERE split = 'train'),
vals AS (SELECT station_id, unnest(range(1, 7)) AS k, unnest(row) AS v FROM cells),
mo AS (SELECT station_id, k, avg(v) AS mu, stddev_pop(v) AS sd FROM vals GROUP BY 1, 2),
ml AS (SELECT station_id, list(mu ORDER BY k) AS mu, list(sd ORDER BY k) AS sd
       FROM mo GROUP BY 1)
SELECT r.station_id, r.target_date, r.split,
  list_transform(r.x, lambda row: list_transform(row, lambda v, k:
      CASE WHEN ml.sd[k] <> 0 THEN (v - ml.mu[k]) / ml.sd[k] END)) AS x,
  list_transform(r.y, lambda v, k: CASE WHEN ml.sd[k] <> 0 THEN (v - ml.mu[k]) / ml.sd[k] END)
    AS y
FROM r JOIN ml USING (station_id)
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH t AS (SELECT station_id, target_date,
             row_number() OVER (PARTITION BY station_id ORDER BY target_date) - 1 AS p,
             count(*) OVER (PARTITION BY station_id) AS n
           FROM ({STANDARDIZE_SEQUENCES_SQL}) WHERE split = 'train'),
f AS (SELECT t.*, CAST(fold AS INTEGER) AS fold, n // 4 AS sz, n - (3 - fold) * (n // 4) AS st
      FROM t, range(0, 3) r(fold))
SELECT station_id, fold, target_date,
  CASE WHEN p < st THEN 'train' ELSE 'validation' END AS role
FROM f WHERE p < st + sz
"""

_PAIRS = f"""
WITH s AS ({WEATHER_DAILY_SERIES_SQL}),
l AS (UNPIVOT (SELECT station_id, obs_date, {", ".join(_M)} FROM s)
      ON {", ".join(_M)} INTO NAME measure VALUE actual),
p AS (SELECT station_id, obs_date, measure, actual,
             lag(actual) OVER (PARTITION BY station_id, measure ORDER BY obs_date) AS predicted,
             row_number() OVER (PARTITION BY station_id, measure ORDER BY obs_date) AS rn
      FROM (SELECT s.station_id, s.obs_date, m.measure,
                   CASE m.measure {" ".join(f"WHEN '{x}' THEN s.{x}" for x in _M)} END AS actual
            FROM s, (SELECT unnest([{", ".join(f"'{x}'" for x in _M)}]) AS measure) m))
SELECT * FROM p WHERE rn > 1 AND actual IS NOT NULL AND predicted IS NOT NULL
"""

REGRESSION_METRICS_SQL = f"""
SELECT measure, count(*) AS n, avg(abs(actual - predicted)) AS mae,
  avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
  CASE WHEN count(*) FILTER (WHERE actual = 0) = 0
       THEN 100 * avg(abs((actual - predicted) / actual)) END AS mape,
  CASE WHEN var_pop(actual) > 0
       THEN 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM ({_PAIRS}) GROUP BY measure
"""

_STORM = f"""
SELECT storm, lag(storm) OVER (PARTITION BY station_id ORDER BY obs_date) AS prediction
FROM ({WEATHER_DAILY_SERIES_SQL}) QUALIFY prediction IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
SELECT count(*) FILTER (WHERE storm = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE storm = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE storm = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE storm = 1 AND prediction = 0) AS fn
FROM ({_STORM})
"""

CLASS_REPORT_SQL = f"""
WITH p AS ({_STORM}), c AS (SELECT unnest([0, 1]) AS class),
x AS (SELECT c.class,
        count(*) FILTER (WHERE p.storm = c.class AND p.prediction = c.class) AS hit,
        count(*) FILTER (WHERE p.prediction = c.class) AS npred,
        count(*) FILTER (WHERE p.storm = c.class) AS support
      FROM c, p GROUP BY c.class),
y AS (SELECT class, CASE WHEN npred > 0 THEN hit / npred END AS precision,
             CASE WHEN support > 0 THEN hit / support END AS recall, support FROM x)
SELECT CAST(class AS INTEGER) AS class, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
  support
FROM y
"""

BINARY_METRICS_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL}),
r AS (SELECT (tp + tn) / (tp + tn + fp + fn) AS accuracy,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision FROM c)
SELECT accuracy, 1 - accuracy AS misclassification, sensitivity, specificity, precision,
  CASE WHEN precision + sensitivity > 0
       THEN 2 * precision * sensitivity / (precision + sensitivity) END AS f1
FROM r
"""

ROC_CURVE_SQL = f"""
WITH s AS (SELECT wind_speed AS score, storm FROM ({WEATHER_DAILY_SERIES_SQL})
           WHERE wind_speed IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE storm = 1) AS P, count(*) FILTER (WHERE storm <> 1) AS N
      FROM s),
d AS (SELECT DISTINCT score FROM s)
SELECT CAST(NULL AS DOUBLE) AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr,
       CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT d.score,
  (SELECT count(*) FROM s WHERE s.storm <> 1 AND s.score >= d.score) / t.N,
  (SELECT count(*) FROM s WHERE s.storm = 1 AND s.score >= d.score) / t.P
FROM d, t
"""

ROC_AUC_SQL = f"""
WITH p AS (SELECT * FROM ({ROC_CURVE_SQL}) WHERE fpr IS NOT NULL),
o AS (SELECT fpr, tpr, lag(fpr) OVER (ORDER BY fpr, tpr) AS pf,
             lag(tpr) OVER (ORDER BY fpr, tpr) AS pt FROM p)
SELECT sum((fpr - pf) * (tpr + pt) / 2) AS auc FROM o
"""

ALIGN_FORECAST_DATES_SQL = f"""
WITH s AS ({WEATHER_DAILY_SERIES_SQL})
SELECT coalesce(a.station_id, f.station_id) AS station_id, coalesce(a.date, f.date) AS date,
       a.actual, f.predicted
FROM (SELECT station_id, obs_date AS date, temperature AS actual FROM s) a
FULL OUTER JOIN (SELECT station_id, obs_date + 1 AS date, temperature AS predicted FROM s) f
  ON a.station_id = f.station_id AND a.date = f.date
"""
