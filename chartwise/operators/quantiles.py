"""Exact medians without gathering a column, or a group, in one task.

``median()`` in a global aggregate keeps every distinct value of the column
in one buffer. Here the median is found by histogram refinement: each pass
counts values in equal-width bins of the current candidate range (a few
thousand numbers per column reach the driver), keeps the bins that hold
the two middle ranks, and stops when the candidates are few enough to count
value by value. Values are never approximated; the answer is the interpolated
median of all non-NULL values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 1024
FINAL_CANDIDATES = 100_000


def _long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("m"), F.col(c).cast("double").alias("v"))
                      for c in cols])
    return (df.select(F.explode(pairs).alias("_p")).select("_p.m", "_p.v")
            .where(F.col("v").isNotNull() & ~F.isnan("v")))


def _value_at(pairs: list[tuple[float, int]], rank: int) -> float:
    """The value at 0-based ``rank`` of sorted ``(value, count)`` pairs."""
    seen = 0
    for v, n in pairs:
        seen += n
        if rank < seen:
            return v
    raise IndexError(rank)


def exact_medians(df: DataFrame, cols: Sequence[str], bins: int = BINS,
                  final_candidates: int = FINAL_CANDIDATES) -> dict[str, float | None]:
    """Exact, interpolated median of each column (NULL and NaN skipped).

    Returns ``{column: median}``; a column without values maps to ``None``.
    """
    cols = list(cols)
    values = _long(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = {r["m"]: r for r in values.groupBy("m").agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
        state = {}
        result: dict[str, float | None] = {c: None for c in cols}
        for c in cols:
            r = stats.get(c)
            if r is None or r["n"] == 0:
                continue
            n = r["n"]
            state[c] = {"lo": r["lo"], "hi": r["hi"], "below": 0, "inside": n,
                        "k1": (n - 1) // 2, "k2": n // 2}
        while state:
            # Finish when few candidates are left, or when the range is too
            # narrow to split into bins (then it holds only a few distinct values).
            finish = [c for c, s in state.items()
                      if s["inside"] <= final_candidates or s["lo"] == s["hi"]
                      or (s["hi"] - s["lo"]) / bins == 0.0]
            refine = [c for c in state if c not in finish]
            if finish:
                cond = F.lit(False)
                for c in finish:
                    s = state[c]
                    cond = cond | ((F.col("m") == c) & F.col("v").between(s["lo"], s["hi"]))
                picked: dict[str, list] = {}
                if any(state[c]["lo"] != state[c]["hi"] for c in finish):
                    # (value, count) pairs: at most the candidates, fewer with repeats
                    rows = (values.where(cond).groupBy("m", "v")
                            .agg(F.count(F.lit(1)).alias("n")).collect())
                    for r in rows:
                        picked.setdefault(r["m"], []).append((r["v"], r["n"]))
                for c in finish:
                    s = state.pop(c)
                    if s["lo"] == s["hi"]:
                        result[c] = float(s["lo"])
                        continue
                    pairs = sorted(picked[c])
                    a = _value_at(pairs, s["k1"] - s["below"])
                    b = _value_at(pairs, s["k2"] - s["below"])
                    result[c] = (a + b) / 2.0
            if not refine:
                break
            cond = F.lit(False)
            bin_expr = F.lit(None).cast("int")
            for c in refine:
                s = state[c]
                inside = (F.col("m") == c) & F.col("v").between(s["lo"], s["hi"])
                cond = cond | inside
                width = (s["hi"] - s["lo"]) / bins
                b = F.least(F.floor((F.col("v") - F.lit(s["lo"])) / F.lit(width)),
                            F.lit(bins - 1)).cast("int")
                bin_expr = F.when(inside, b).otherwise(bin_expr) if refine.index(c) else \
                    F.when(inside, b)
            hist = (values.where(cond).withColumn("b", bin_expr)
                    .groupBy("m", "b").agg(F.count(F.lit(1)).alias("n"),
                                           F.min("v").alias("lo"), F.max("v").alias("hi"))
                    .collect())
            by_measure: dict[str, list] = {}
            for r in hist:
                by_measure.setdefault(r["m"], []).append(r)
            for c in refine:
                s = state[c]
                rows = sorted(by_measure.get(c, []), key=lambda r: r["b"])
                seen = s["below"]
                first = last = None
                below_first = seen
                for r in rows:
                    if first is None and s["k1"] < seen + r["n"]:
                        first, below_first = r, seen
                    if s["k2"] < seen + r["n"]:
                        last = r
                        break
                    seen += r["n"]
                if first["b"] != last["b"]:
                    # Only with an even count (k2 = k1 + 1): k1 is the largest value of
                    # its bin and k2 the smallest of the next non-empty bin.
                    state.pop(c)
                    result[c] = (first["hi"] + last["lo"]) / 2.0
                    continue
                s.update(lo=first["lo"], hi=first["hi"], below=below_first, inside=first["n"])
        return result
    finally:
        values.unpersist()


def grouped_medians(df: DataFrame, keys: Sequence[str], col: str, name: str = "median", parts: int = 64) -> DataFrame:
    """Exact, interpolated median of ``col`` per group (NULL and NaN skipped).

    Returns ``keys`` and ``name`` for every group that has a value; NULL is a
    key like any other. Equal values are counted first. Each group's values are
    then dealt into ``parts`` ranges at approximate quantiles, and only the
    ranges that hold the middle ranks are sorted. All groups are handled at once,
    and nothing reaches the driver.
    """
    key = [f"_k{i}" for i in range(len(keys))]
    values = df.select(*[F.col(k).alias(n) for k, n in zip(keys, key)], F.col(col).cast("double").alias("v"))
    counts = values.where(F.col("v").isNotNull() & ~F.isnan("v")).groupBy(*key, "v").agg(F.count(F.lit(1)).alias("n"))

    def same_group(table: DataFrame, *more: str) -> Column:
        return reduce(Column.__and__, [F.col(c).eqNullSafe(table[f"{c}_of"]) for c in (*key, *more)])

    cuts = counts.groupBy(*[F.col(k).alias(f"{k}_of") for k in key]).agg(
        F.percentile_approx("v", [i / parts for i in range(1, parts)], 10 * parts).alias("cuts"))
    dealt = counts.join(cuts, same_group(cuts)).select(
        *key, "v", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("v"))).alias("part"))
    group = Window.partitionBy(*key)
    sizes = (dealt.groupBy(*key, "part").agg(F.sum("n").alias("size"))
             .withColumn("upto", F.sum("size").over(group.orderBy("part"))).withColumn("total", F.sum("size").over(group))
             .withColumn("low", F.expr("(total - 1) div 2")).withColumn("high", F.expr("total div 2"))
             .where("low < upto AND high >= upto - size")
             .select(*[F.col(c).alias(f"{c}_of") for c in (*key, "part")], (F.col("upto") - F.col("size")).alias("below"), "low", "high"))
    last = F.col("below") + F.sum("n").over(Window.partitionBy(*key, "part").orderBy("v"))
    middle = (dealt.join(sizes, same_group(sizes, "part")).withColumn("last", last)
              .select(*key, "v", *[((F.col(r) < F.col("last")) & (F.col(r) >= F.col("last") - F.col("n"))).cast("int").alias(r) for r in ("low", "high")]))
    return middle.where("low + high > 0").groupBy(*key).agg((F.sum(F.col("v") * (F.col("low") + F.col("high"))) / 2).alias(name)).select(
        *[F.col(n).alias(k) for k, n in zip(keys, key)], name)
