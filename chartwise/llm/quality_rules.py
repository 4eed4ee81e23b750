"""Reject texts whose statistics are unlike those of their language and source.

Fixed rules reject very short and very repetitive texts. The others are judged
by five transformed statistics. For every language and source, the ellipsoid
that holds most of the texts within the smallest covariance determinant is
found in concentration steps, so that bad texts don't distort what counts as
normal. Texts too far from its centre, by Mahalanobis distance, are rejected.

All steps are built-in expressions. Each reads the table of statistics, some
tens of bytes a text, and sums up moments per group and distance bin.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.filter_audit import without
from chartwise.llm.mixing import words_of
from chartwise.llm.staging import staged

WINDOW = 5
SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Deviation of each vector component that is never held against a text, also
# where a group's texts don't differ at all.
RESOLUTION = {"word_length": 0.1, "symbols": 0.15, "dup_lines": 0.05, "repeats": 0.1, "capitals": 0.1}
VECTOR = list(RESOLUTION)
PAIRS = list(combinations_with_replacement(range(len(VECTOR)), 2))
# Chi-squared with five degrees of freedom: its median, and the value that 1 in 1,000 exceeds.
CHI2_MEDIAN, CHI2_LIMIT = 4.351, 20.515

CORE = 0.75  # Share of a group's texts that the ellipsoid is fitted to.
STARTS = 5
SMALL_GROUP = 50  # Sources with fewer texts are judged together, per language.


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text holds more than once.

    ``hashes``, a plain column, holds the 64-bit hash of every word. Windows are
    compared by the hash of these. Only texts with equal ones are sorted, which
    brings the copies of a window together.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                          lambda at: F.xxhash64(*[F.get(hashes, at + i) for i in range(WINDOW)]))

    def repeats(ordered: Column) -> Column:
        return F.sort_array(F.filter(F.transform(ordered, lambda this, i: F.when(
            (this["window"] == F.get(ordered, i - 1)["window"]) | (this["window"] == F.get(ordered, i + 1)["window"]),
            this["at"])), lambda at: at.isNotNull()))

    def covered(found: Column) -> Column:
        lengths = F.transform(found, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(found, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), bound(ordered, lambda o: bound(repeats(o), covered)))

    return F.coalesce(F.when(F.size(hashes) > WINDOW, bound(windows, count)), F.lit(0))


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    source: str = "source") -> DataFrame:
    """``doc_id, lang, source``, the ``STATISTICS`` and the ``VECTOR`` of every text; NULL counts as empty."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(lang).cast("string").alias("lang"),
                       F.col(source).cast("string").alias("source"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = (rows.withColumn("words", words_of("text"))
            .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
            .withColumn("marks", F.regexp_replace("text", f"[^A-Z{SYMBOLS}]+", ""))
            .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))))
    n_lines, n_capitals = F.size("lines"), F.length(without(F.col("marks"), SYMBOLS))
    rows = rows.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("marks") - n_capitals).cast("long").alias("n_symbols"),
        (n_lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes")).cast("long").alias("n_repeat_words"),
        n_lines.alias("n_lines"), n_capitals.alias("n_capitals"))
    n = F.greatest("n_words", F.lit(1))
    vector = {
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / n), "symbols": F.sqrt(F.col("n_symbols") / n),
        "dup_lines": F.col("n_dup_lines") / (F.col("n_lines") + 4), "repeats": F.col("n_repeat_words") / n,
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    }
    return rows.select("doc_id", "lang", "source", *STATISTICS, *[value.alias(name) for name, value in vector.items()])


def with_group(rows: DataFrame) -> DataFrame:
    """``rows`` with ``group``: the language and source, or the language alone for sources with few texts."""
    sizes = staged(rows.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).count(), "rule-groups")
    small = F.col("count") < SMALL_GROUP
    group = F.to_json(F.struct("lang", F.when(~small, F.col("source")).alias("source"), small.alias("small")))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return rows.join(sizes, same).withColumn("group", group).drop("of_lang", "of_source", "count")


def whitened(moments: DataFrame, *keys: str) -> DataFrame:
    """Ellipsoids from means ``m<i>`` and covariances ``c<i><j>``: ``keys``, ``log_det`` and ``shape``.

    ``shape`` holds the means, then the rows of the inverted Cholesky factor of
    the covariance, whose product with a centred vector has the Mahalanobis
    distance as its length. Each column builds on those before it.
    """
    steps, d = [], range(len(VECTOR))
    for j in d:
        known = "".join(f" - l{j}{k} * l{j}{k}" for k in range(j))
        steps.append(f"sqrt(greatest(c{j}{j}, 0D) + {RESOLUTION[VECTOR[j]] ** 2}D{known}) AS l{j}{j}")
        for i in d[j + 1:]:
            known = "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))
            steps.append(f"(c{j}{i}{known}) / l{j}{j} AS l{i}{j}")
    for i in d:
        steps += [f"-({' + '.join(f'l{i}{k} * w{k}{j}' for k in range(j, i))}) / l{i}{i} AS w{i}{j}" for j in range(i)]
        steps.append(f"1 / l{i}{i} AS w{i}{i}")
    steps.append(f"2 * ({' + '.join(f'ln(l{i}{i})' for i in d)}) AS log_det")
    steps.append(f"array({', '.join([f'm{i}' for i in d] + [f'w{i}{j}' for i in d for j in range(i + 1)])}) AS shape")
    return moments.selectExpr(*keys, *steps).select(*keys, "log_det", "shape")


def squared_distance() -> Column:
    """Squared Mahalanobis distance of a row's ``VECTOR`` from the ellipsoid in its ``shape``."""
    parts, at = [], len(VECTOR)
    for i in range(len(VECTOR)):
        parts.append(" + ".join(f"shape[{at + j}] * ({VECTOR[j]} - shape[{j}])" for j in range(i + 1)))
        at += i + 1
    return F.expr(" + ".join(f"power({part}, 2)" for part in parts))


def first_ellipsoids(rows: DataFrame) -> DataFrame:
    """``STARTS`` ellipsoids per group: around its medians, and around documents picked by hash."""
    d = range(len(VECTOR))
    quartiles = [f"percentile_approx({name}, array(0.25, 0.5, 0.75), 1000) AS q{i}" for i, name in enumerate(VECTOR)]
    vector = ", ".join(f"{name} AS m{i}" for i, name in enumerate(VECTOR))
    picks = [f"min(struct(xxhash64({s}, doc_id, {', '.join(VECTOR)}) AS drawn, {vector})) AS p{s}" for s in range(1, STARTS)]
    centres = [f"struct(0 AS start, {', '.join(f'q{i}[1] AS m{i}' for i in d)})"]
    centres += [f"struct({s} AS start, {', '.join(f'p{s}.m{i} AS m{i}' for i in d)})" for s in range(1, STARTS)]
    spread = [f"power((q{i}[2] - q{i}[0]) / 1.349, 2) AS c{i}{i}" if i == j else f"0D AS c{i}{j}" for i, j in PAIRS]
    found = rows.groupBy("group").agg(*map(F.expr, quartiles + picks))
    return whitened(found.selectExpr("group", *spread, f"inline(array({', '.join(centres)}))"), "group", "start")


def concentrated(rows: DataFrame, ellipsoids: DataFrame) -> DataFrame:
    """Refit each ellipsoid to the ``CORE`` share of its group that is nearest to it.

    Moments are summed per distance bin, an eighth of a doubling wide. The bin
    in which the core ends counts in part.
    """
    moments = {f"m{i}": name for i, name in enumerate(VECTOR)} | {f"c{i}{j}": f"{VECTOR[i]} * {VECTOR[j]}" for i, j in PAIRS}
    near = rows.join(ellipsoids, "group").withColumn("bin", F.floor(8 * F.log2(squared_distance() + 1e-6)))
    sums = near.groupBy("group", "start", "bin").agg(F.expr("count(1) AS n"), *[F.expr(f"sum({v}) AS {c}") for c, v in moments.items()])
    group = Window.partitionBy("group", "start")
    before = F.sum("n").over(group.orderBy("bin")) - F.col("n")
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (CORE * F.sum("n").over(group) - before) / F.col("n")))
    core = sums.withColumn("share", share).groupBy("group", "start").agg(
        *[F.expr(f"sum(share * {c}) / sum(share * n) AS {c}") for c in moments])
    return whitened(core.selectExpr("group", "start", *[c for c in moments if c[0] == "m"],
                                    *[f"c{i}{j} - m{i} * m{j} AS c{i}{j}" for i, j in PAIRS]), "group", "start")


def normal_texts(rows: DataFrame, steps: int = 3) -> DataFrame:
    """One ellipsoid per group of ``rows``: ``group, shape, scale``.

    Of several starts, the one with the smallest determinant after ``steps``
    steps is kept and refined by as many more. ``scale`` widens the ellipsoid
    so that the median distance is that of normally distributed vectors; it
    never narrows it.
    """
    ellipsoids = staged(first_ellipsoids(rows), "rule-starts")
    for _ in range(steps):
        ellipsoids = staged(concentrated(rows, ellipsoids), "rule-steps")
    best = staged(ellipsoids.groupBy("group").agg(F.min(F.struct("log_det", "start", "shape")).alias("best"))
                  .select("group", "best.*"), "rule-steps")
    for _ in range(steps):
        best = staged(concentrated(rows, best), "rule-steps")
    middle = rows.join(best, "group").groupBy("group").agg(
        F.percentile_approx(squared_distance(), 0.5, 1000).alias("middle"))
    return staged(best.join(middle, "group").select(
        "group", "shape", F.greatest(F.lit(1.0), F.col("middle") / CHI2_MEDIAN).alias("scale")), "rule-ellipsoids")


def judge_texts(docs: DataFrame, limit: float = CHI2_LIMIT, **columns: str) -> DataFrame:
    """Statistics of every text, and whether it is kept.

    Returns one row per input row: ``doc_id``, the ``STATISTICS``,
    ``base_failed`` (fewer than 10 words, or over 20% of them in repeated
    windows), ``kept`` and ``distance``, the squared distance that ``limit``
    bounds (NULL if the base rules failed). NULL texts count as empty; NULL is
    a language and a source of its own. Repeated rows are judged alike. An
    empty table gives an empty result, and other columns are ignored.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = staged(text_statistics(docs, **columns).withColumn("base_failed", base_failed), "text-statistics")
    judged = staged(with_group(rows.where("NOT base_failed")), "rule-vectors")
    distance = (squared_distance() / F.col("scale")).alias("distance")
    names = ["doc_id", *STATISTICS, "base_failed"]
    far = judged.join(normal_texts(judged), "group").select(*names, distance)
    return far.unionByName(rows.where("base_failed").select(*names, F.lit(None).cast("double").alias("distance"))).select(
        *names, F.coalesce(F.col("distance") <= limit, F.lit(False)).alias("kept"), "distance")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of all documents, and which the rules keep."""
    return judge_texts(spark.read.parquet(f"{folder}/documents.parquet"))
