"""Time-series operators: resampling, gap filling, trends, rolling windows.

Series are identified by ``keys`` and ordered by a whole-hour index (see
:func:`chartwise.functions.time.hour_index`). Every window here is
partitioned by the series keys, so the rows of one series meet in one task;
a series is bounded by its length in hours (an ICU stay of 90 days is about
2,200 hourly rows), never by the size of the table. Raw readings are first
reduced to one row per series and hour by an aggregate keyed on
(series, hour), which spreads a busy series over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from chartwise.functions.time import elapsed_hours, hour_bucket, hour_from_index, hour_index

_STATS = {
    "avg": F.avg,
    "median": F.median,
    "min": F.min,
    "max": F.max,
}


def resample_stats(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                   stats: Sequence[str] = ("avg", "median", "min", "max"),
                   bucket_col: str = "hour_bucket", carry: Sequence[str] = ()) -> DataFrame:
    """Per series and hour: the chosen statistics of each column.

    NULLs are skipped; an hour with no reading of a column gives NULL for it,
    and an hour without rows gives no row. ``median`` is exact and
    interpolated between the two middle values. Output columns are named
    ``{stat}_{col}``. ``carry`` columns are constant within a series and are
    passed through.
    """
    group = list(keys) + [bucket_col]
    aggs = [_STATS[s](F.col(c)).alias(f"{s}_{c}") for c in cols for s in stats]
    aggs += [F.first(c).alias(c) for c in carry]
    return df.withColumn(bucket_col, hour_bucket(ts)).groupBy(*group).agg(*aggs)


def pivot_mean(df: DataFrame, keys: Sequence[str], ts: str, code_col: str, value_col: str,
               mapping: Mapping[str, int | Sequence[int]],
               bucket_col: str = "hour_bucket") -> DataFrame:
    """Hourly mean per output column, each fed by one or more codes.

    Rows whose code is in no list are filtered out before the aggregate, and
    the filter reaches the Parquet scan.
    """
    lists = {name: ([codes] if isinstance(codes, int) else list(codes))
             for name, codes in mapping.items()}
    every = sorted({c for codes in lists.values() for c in codes})
    filtered = df.where(F.col(code_col).isin(every) & F.col(value_col).isNotNull())
    aggs = [F.avg(F.when(F.col(code_col).isin(codes), F.col(value_col))).alias(name)
            for name, codes in lists.items()]
    return (filtered.withColumn(bucket_col, hour_bucket(ts))
            .groupBy(*keys, bucket_col).agg(*aggs))


def pivot_two_stage(df: DataFrame, keys: Sequence[str], ts: str, code_col: str, value_col: str,
                    mapping: Mapping[str, int], bucket_col: str = "hour_bucket") -> DataFrame:
    """Hourly mean per code first, then one column per code.

    The first aggregate is keyed on (series, hour, code); Spark's ``pivot``
    with the code list given up front then lays the codes out as columns
    without a pass to discover them. Equals :func:`pivot_mean` when every
    column is fed by one code.
    """
    codes = list(mapping.values())
    names = {code: name for name, code in mapping.items()}
    per_code = (df.where(F.col(code_col).isin(codes) & F.col(value_col).isNotNull())
                .withColumn(bucket_col, hour_bucket(ts))
                .groupBy(*keys, bucket_col, code_col).agg(F.avg(value_col).alias("_mean")))
    wide = per_code.groupBy(*keys, bucket_col).pivot(code_col, codes).agg(F.max("_mean"))
    return wide.select(*keys, bucket_col,
                       *[F.col(str(code)).alias(names[code]) for code in codes])


def fill_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                  limit: int | None = 1) -> DataFrame:
    """Replace NULLs with the last non-NULL value of the series.

    ``limit=1`` looks back one row only (``coalesce(x, lag(x))``); ``None``
    carries the last value forward without limit.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    start = Window.unboundedPreceding if limit is None else -limit
    out = df
    for c in cols:
        if limit == 1:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lag(c).over(w)))
        else:
            out = out.withColumn(c, F.last(c, ignorenulls=True).over(w.rowsBetween(start, 0)))
    return out


def densify_fill_one_step(df: DataFrame, keys: Sequence[str], hour_col: str,
                          cols: Sequence[str]) -> DataFrame:
    """Dense hourly grid per series, each value filled from the hour before.

    For every series, one row per whole hour from its first to its last
    ``hour_col``. A column's value is the hour's own value or, when that is
    NULL or the hour is absent, the source value of the hour just before
    (one step only: 80 at hour 0 and 90 at hour 3 give 80, 80, NULL, 90).

    One window pass: each source row looks at its neighbours, emits itself
    (filled from the previous row when that row is exactly one hour
    earlier), the next hour filled with its own values when a gap follows,
    and empty hours for the rest of the gap. No grid-then-join is needed.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("_h")
    base = df.select(*keys, hour_index(hour_col).alias("_h"), *cols)
    base = (base.withColumn("_prev_h", F.lag("_h").over(w))
                .withColumn("_next_h", F.lead("_h").over(w)))
    for c in cols:
        base = base.withColumn(f"_prev_{c}", F.lag(c).over(w))
    after_prev = F.col("_prev_h") == F.col("_h") - 1
    h, x = F.col("_h"), F.col("_x")
    last = F.greatest(F.coalesce(F.col("_next_h") - 1, h), h)

    def value(c: str) -> Column:
        filled = F.coalesce(F.col(c), F.when(after_prev, F.col(f"_prev_{c}")))
        return F.when(x == h, filled).when(x == h + 1, F.col(c)).cast(df.schema[c].dataType).alias(c)

    # Only hour numbers are exploded, so a gap of many years stays a small array.
    return (base.withColumn("_x", F.explode(F.sequence(h, last)))
            .select(*keys, hour_from_index(x).alias(hour_col), *[value(c) for c in cols]))


def time_since_previous(df: DataFrame, keys: Sequence[str], ts: str,
                        name: str = "hours_since_last_record") -> DataFrame:
    """Hours since the previous row of the series; NULL on the first row."""
    w = Window.partitionBy(*keys).orderBy(ts)
    return df.withColumn(name, elapsed_hours(F.lag(ts).over(w), F.col(ts)))


def rate_of_change(df: DataFrame, keys: Sequence[str], ts: str,
                   cols: Mapping[str, str], gap_col: str = "hours_since_last_record") -> DataFrame:
    """Per-hour slope ``(x - previous x) / gap`` for each ``{output: column}``.

    The gap column must already exist (see :func:`time_since_previous`); a
    zero gap or a NULL operand gives NULL.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    out = df
    for name, c in cols.items():
        out = out.withColumn(name, F.try_divide(F.col(c) - F.lag(c).over(w), F.col(gap_col)))
    return out


def rolling_stats(df: DataFrame, keys: Sequence[str], hour_col: str, span_hours: int,
                  aggs: Mapping[str, Column]) -> DataFrame:
    """Trailing-window aggregates over ``(t - span, t]`` of whole-hour rows.

    The frame is a range frame on the hour index, so gaps shrink the window
    instead of stretching it, and partial windows at the start are kept.
    """
    w = (Window.partitionBy(*keys).orderBy(hour_index(hour_col))
         .rangeBetween(-(span_hours - 1), 0))
    return df.select(*df.columns, *[agg.over(w).alias(name) for name, agg in aggs.items()])


def series_coverage(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Adds ``series_rows`` and ``series_span_hours`` (first to last) per series."""
    w = Window.partitionBy(*keys)
    return (df.withColumn("series_rows", F.count(F.lit(1)).over(w))
              .withColumn("series_span_hours",
                          elapsed_hours(F.min(ts).over(w), F.max(ts).over(w))))
