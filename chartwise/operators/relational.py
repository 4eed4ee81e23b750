"""Relational operators: per-key selection, presence flags, audits, checks.

Per-key selection uses an aggregate over a struct whose leading fields are
the order keys. Unlike ``row_number`` over a window, the aggregate combines
partial results on the map side, so a key that holds a large share of the
rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from chartwise.session import checkpoint_root


def compact(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the cluster's ``spark.checkpoint.dir``.

    Iterative learners run one Spark job per tree level, often several fits
    at a time. The checkpoint cuts the lineage, so every job plans over a
    plain scan instead of the whole preparation, and nothing stays cached that
    a later run over changed inputs could be answered from.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def tasks_for(df: DataFrame, rows: int) -> int:
    """How many tasks give each about ``rows`` rows of ``df``.

    Spark sizes tasks by bytes. A learner spends far more time on a row than
    its bytes suggest, so its table is dealt by rows.
    """
    return max(1, -(-df.count() // rows))


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  last: bool) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in payload if c not in order]
    packed = F.struct(*[F.col(c) for c in ordered])
    chosen = (F.max if last else F.min)(packed).alias("_pick")
    return (df.groupBy(*keys).agg(chosen)
            .select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload]))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is smallest by ``order`` (ascending).

    Ties on the first order column are broken by the next ones; list a unique
    column last for a deterministic pick. All columns of ``df`` are kept.
    """
    return _pick_per_key(df, keys, order, last=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is largest by ``order`` (descending ties)."""
    return _pick_per_key(df, keys, order, last=True)


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each key by ``order`` (row counts, not values).

    Catalyst turns the ``row_number <= n`` filter into a per-partition group
    limit before the window, so only ``n`` rows per key are sorted in full.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def distinct_on(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key, the first by an arbitrary mixed-direction ``order``."""
    return top_n_per_key(df, keys, order, 1)


def flag_exists(left: DataFrame, right: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add boolean ``name``: whether ``right`` has a row with the same keys.

    ``right`` is reduced to its distinct keys first, so repeated matches never
    multiply left rows.
    """
    present = right.select(*keys).where(
        F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1
        else F.col(keys[0]).isNotNull()).distinct().withColumn(name, F.lit(True))
    return (left.join(present, list(keys), "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def membership_audit(left: DataFrame, right: DataFrame, keys: Sequence[str],
                     both: str = "in_both", left_only: str = "left_only",
                     name: str = "status") -> DataFrame:
    """Tag each left row as present in ``right`` on all ``keys`` or not."""
    flagged = flag_exists(left, right, keys, "_present")
    return (flagged.withColumn(name, F.when(F.col("_present"), both).otherwise(left_only))
            .drop("_present"))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that break a primary-key rule: held by several rows or partly NULL.

    Returns the offending key values with ``n_rows``.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where((F.col("n_rows") > 1) | any_null))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Row count per group; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Row count and missing count per column, in one pass over ``df``.

    One row per column: ``column_name``, ``rows``, ``missing`` and
    ``any_missing``. A floating NaN counts as missing.
    """
    cols = list(cols or df.columns)
    numeric = {f.name for f in df.schema.fields
               if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        missing = F.col(c).isNull()
        if c in numeric:
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _m{i}" for i, c in enumerate(cols))
    return (wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, missing)", "_rows")
            .select("column_name", F.col("_rows").alias("rows"),
                    F.col("missing").cast("bigint").alias("missing"),
                    (F.col("missing") > 0).alias("any_missing")))
