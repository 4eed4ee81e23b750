"""Time-aware joins: band joins on binned time, interval expansion.

A band join ("right time within [t - before, t + after] of the left time,
same key") is planned by Spark as an equi-join on the key with the range as
a residual filter, so every row of a busy key meets every other. Here the
right side is placed in fixed-width time bins and each left row is copied
to the few bins its band touches; the join key becomes (key, bin), which
spreads a long series over many tasks and compares only nearby rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.functions.time import hour_bucket, micros_since_epoch

_US_PER_HOUR = 3_600_000_000


def _bin(ts_col: str, width_us: int):
    us = micros_since_epoch(ts_col)
    return ((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("bigint")


def band_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
              right_ts: str, before_hours: float, after_hours: float,
              how: str = "inner", bin_hours: float | None = None) -> DataFrame:
    """Pairs with equal ``keys`` and ``right_ts`` in the inclusive band
    ``[left_ts - before_hours, left_ts + after_hours]``.

    ``how`` is ``inner`` (all pairs; the columns of both sides) or
    ``left_semi`` (the distinct left rows that have a partner). Column names
    other than ``keys`` must not clash between the sides. The bin width
    defaults to the band width, so each left row visits two or three bins.
    """
    keys = list(keys)
    before_us = int(round(before_hours * _US_PER_HOUR))
    after_us = int(round(after_hours * _US_PER_HOUR))
    width = int(round((bin_hours or max(before_hours + after_hours, 1.0)) * _US_PER_HOUR))
    lt = micros_since_epoch(left_ts)
    lo = lt - F.lit(before_us)
    hi = lt + F.lit(after_us)
    lo_bin = ((lo - F.pmod(lo, F.lit(width))) / F.lit(width)).cast("bigint")
    hi_bin = ((hi - F.pmod(hi, F.lit(width))) / F.lit(width)).cast("bigint")
    l = left.where(F.col(left_ts).isNotNull()).withColumn(
        "_bin", F.explode(F.sequence(lo_bin, hi_bin)))
    r = right.where(F.col(right_ts).isNotNull()).withColumn("_bin", _bin(right_ts, width))
    rt = micros_since_epoch(F.col(f"_r.{right_ts}"))
    ltr = micros_since_epoch(F.col(f"_l.{left_ts}"))
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys + ["_bin"]]
    cond.append(rt.between(ltr - F.lit(before_us), ltr + F.lit(after_us)))
    joined = l.alias("_l").join(r.alias("_r"), cond, "left_semi" if how == "left_semi" else "inner")
    if how == "left_semi":
        return joined.drop("_bin").distinct()
    left_cols = [F.col(f"_l.{c}") for c in left.columns]
    right_cols = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return joined.select(*left_cols, *right_cols)


def expand_hours(start: str, end: str, name: str = "hour"):
    """Column expression: every whole hour from the hour of ``start`` to the
    hour of ``end``, inclusive, as an array to explode.

    NULL ``end`` or an end hour before the start hour gives no hours.
    """
    s = hour_bucket(start)
    e = hour_bucket(end)
    return F.when(e >= s, F.sequence(s, e, F.expr("INTERVAL 1 HOUR")))


def hours_touched(start: str, end: str):
    """Hour buckets that overlap the half-open span ``[start, end)``, as an array."""
    first = hour_bucket(start)
    last = hour_bucket(F.timestamp_add("MICROSECOND", F.lit(-1), F.col(end).cast("timestamp_ntz")))
    return F.when(F.col(end) > F.col(start), F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))


BLOCKS_PER_SPAN = 16


def _block(ts: str | Column, level: int | Column) -> Column:
    """Number of the block that holds a time. A block of level 0 is an hour; each level's are 16 times as long."""
    hours = F.floor(micros_since_epoch(ts) / F.lit(_US_PER_HOUR))
    return F.floor(hours / F.pow(F.lit(float(BLOCKS_PER_SPAN)), F.lit(level) if isinstance(level, int) else level)).cast("bigint")


def interval_matches(points: DataFrame, spans: DataFrame, keys: Sequence[str], point_ts: str,
                     start: str, end: str) -> DataFrame:
    """Pairs of points and half-open spans ``[start, end)`` that contain them, with equal ``keys``.

    Each span is laid over at most 17 blocks of a length that suits it, so a
    span of years costs no more rows than one of hours. A point is looked up
    once per block length that any span uses, which is once where all spans
    are below 16 hours. Other column names must not clash between the sides.
    """
    keys = list(keys)
    spans = spans.where(F.col(end) > F.col(start))
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col(end).cast("timestamp_ntz"))
    touched = _block(last, 0) - _block(start, 0)
    level = F.greatest(F.lit(0), F.ceil(F.log(float(BLOCKS_PER_SPAN), touched / BLOCKS_PER_SPAN))).cast("int")
    s = (spans.withColumn("_level", F.when(touched > 0, level).otherwise(0))
         .withColumn("_block", F.explode(F.sequence(_block(start, F.col("_level")), _block(last, F.col("_level"))))))
    levels = sorted(r[0] for r in s.select("_level").distinct().collect())
    p = points.where(F.col(point_ts).isNotNull()).withColumn("_at", F.explode(F.array(*[
        F.struct(F.lit(n).alias("_level"), _block(point_ts, n).alias("_block")) for n in levels or [0]])))
    cond = [F.col(f"_p.{k}") == F.col(f"_s.{k}") for k in keys]
    cond += [F.col(f"_p._at.{c}") == F.col(f"_s.{c}") for c in ("_level", "_block")]
    cond += [F.col(f"_p.{point_ts}") >= F.col(f"_s.{start}"), F.col(f"_p.{point_ts}") < F.col(f"_s.{end}")]
    return p.alias("_p").join(s.alias("_s"), cond).select(
        *[F.col(f"_p.{c}") for c in points.columns], *[F.col(f"_s.{c}") for c in spans.columns if c not in keys])


def interval_lookup(points: DataFrame, spans: DataFrame, keys: Sequence[str], point_ts: str,
                    start: str, end: str) -> DataFrame:
    """Left join of points to the half-open spans ``[start, end)`` containing them.

    Points without a span are kept with NULL span columns; a point inside
    several spans fans out. See :func:`interval_matches`.
    """
    found = interval_matches(points, spans, keys, point_ts, start, end)
    at = [*keys, point_ts]
    return found.unionByName(points.join(found.select(*at).distinct(), at, "left_anti").select(points.columns), allowMissingColumns=True)


def centres_near_all(events: DataFrame, keys: Sequence[str], ts: str, kind: str, centre: str,
                     others: Sequence[str], hours: float, block_hours: float = 240.0) -> DataFrame:
    """Events of kind ``centre`` that have one of every other kind within ``hours`` of them, inclusive.

    One sweep in each direction of time carries the nearest event of every
    kind. Series are cut into blocks, and other events are copied into the
    next block where they are near its edge, so a task holds one block.
    """
    band, width = int(round(hours * _US_PER_HOUR)), int(round(block_hours * _US_PER_HOUR))
    us = micros_since_epoch(ts)
    is_centre = F.col(kind) == centre
    reach = F.when(is_centre, 0).otherwise(band)
    blocks = F.sequence(F.floor((us - reach) / width), F.floor((us + reach) / width))
    swept = events.where(F.col(kind).isin(centre, *others)).withColumn("_us", us).withColumn("_block", F.explode(blocks))
    block = Window.partitionBy(*keys, "_block")
    near = F.lit(True)
    for other in others:
        at = F.when(F.col(kind) == other, F.col("_us"))
        before = F.max(at).over(block.orderBy("_us").rangeBetween(Window.unboundedPreceding, Window.currentRow))
        after = F.min(at).over(block.orderBy(F.desc("_us")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
        near = near & F.coalesce((F.col("_us") - before <= band) | (after - F.col("_us") <= band), F.lit(False))
    return swept.withColumn("_near", near).where(is_centre & F.col("_near")).select(*events.columns)


def latest_before(points: DataFrame, values: DataFrame, keys: Sequence[str], point_ts: str, value_ts: str,
                  name: str = "latest", block_hours: float = 240.0) -> DataFrame:
    """Every point with the latest row of ``values`` at or before it, however old, as struct ``name``.

    ``values`` has one row per key and time. The struct is NULL where there is
    none. Series are cut into blocks that are swept on their own; each block's
    last value is handed on to later blocks through a table with a row per
    block, so a task holds one block and not a series.
    """
    keys, width = list(keys), int(round(block_hours * _US_PER_HOUR))

    def blocked(rows: DataFrame, ts: str) -> DataFrame:
        return rows.withColumn("_us", micros_since_epoch(ts)).withColumn("_block", F.floor(F.col("_us") / width))

    v = blocked(values.where(F.col(value_ts).isNotNull()), value_ts).select(
        *keys, "_us", "_block", F.struct(value_ts, *[c for c in values.columns if c not in (*keys, value_ts)]).alias(name))
    p = blocked(points, point_ts).withColumn("_point", F.struct(*points.columns)).select(*keys, "_us", "_block", "_point")
    block = Window.partitionBy(*keys, "_block")
    both = p.unionByName(v, allowMissingColumns=True)
    # A value at the time of a point comes before it.
    swept = both.withColumn(name, F.last(name, ignorenulls=True).over(
        block.orderBy("_us", F.col("_point").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ends = v.groupBy(*keys, "_block").agg(F.max_by(name, "_us").alias("_last"))
    ends = p.select(*keys, "_block").distinct().join(ends, [*keys, "_block"], "full")
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return (swept.where(F.col("_point").isNotNull()).join(carried, [*keys, "_block"], "left")
            .select("_point.*", F.coalesce(name, "_carried").alias(name)))
