"""Show how text filters overlap: what each removes in every order of application.

Documents are counted by the set of filters that they fail. A walk through all
subsets of filters in Gray-code order toggles one filter at a time and keeps
the number of survivors, so that any step of any order is a difference between
two stored states.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.mixing import words_of

COUNTS = ["documents", "good", "toxic"]
STEP_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")


def without(text: Column, characters: str) -> Column:
    """``text`` without any of the ``characters``."""
    return F.translate(text, characters, "")


def text_rules(text: Column, words: Column) -> dict[str, Column]:
    """The conditions under which a text fails: too short (A), monotonous (B), shouting (C), symbols (D)."""
    capitals = F.length(text) - F.length(without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals.cast("long") > 5 * F.length(text),
        "D": F.length(without(text, "#$%&*|")) < F.length(text),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   part: str = "source") -> DataFrame:
    """Documents per part and set of failed filters: ``part, failed``, and the ``COUNTS``.

    Bit ``i`` of ``failed`` stands for the filter with the ``i``-th letter. E,
    the last one, is failed by a text that a row with a smaller id also has,
    in any part. Equal texts fail the same other filters, so they are counted
    per part first and only the row with the smallest id is set apart.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rules = text_rules(F.col("text"), F.col("words"))
    facts = (docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                         F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), content.alias("text"))
             .withColumn("words", words_of("text"))
             .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                     sum((rule.cast("int") * (1 << i) for i, rule in enumerate(rules.values())), F.lit(0)).alias("failed")))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    total = [F.sum(c).alias(c) for c in COUNTS]
    same_id = (facts.join(marks, "doc_id", "left").withColumn("documents", F.lit(1).cast("long"))
               .fillna(0, ["good", "toxic"]).groupBy("digest", "failed", "part", "doc_id").agg(*total))
    same_text = same_id.groupBy("digest", "failed", "part").agg(*total, F.min(F.struct("doc_id", *COUNTS)).alias("first"))
    # A struct, as a NULL id is the smallest.
    least = F.min(F.struct("first.doc_id")).over(Window.partitionBy("digest"))["doc_id"]
    is_first = F.col("first.doc_id").eqNullSafe(F.col("least")).cast("long")
    firsts = F.struct("failed", *[(is_first * F.col(f"first.{c}")).alias(c) for c in COUNTS])
    copies = F.struct((F.col("failed") + (1 << len(rules))).alias("failed"),
                      *[(F.col(c) - is_first * F.col(f"first.{c}")).alias(c) for c in COUNTS])
    return (same_text.withColumn("least", least).select("part", F.inline(F.array(firsts, copies)))
            .where("documents > 0").groupBy("part", "failed").agg(*total))


def survivors(failed: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Sums of ``counts`` over the rows that pass, for each of the ``2 ** filters`` subsets of active filters.

    Row ``i`` of ``counts`` belongs to the set of filters ``failed[i]``. Each
    step of the walk changes one filter, and with it the number of active
    filters that every set fails; a set survives while that number is 0.
    """
    states = np.empty((1 << filters, counts.shape[1]), dtype=np.int64)
    active_failures = np.zeros(len(failed), dtype=np.int64)
    running, subset = counts.sum(axis=0), 0
    states[subset] = running
    for step in range(1, 1 << filters):
        toggled = step & -step
        subset ^= toggled
        touched = (failed & toggled) > 0
        if subset & toggled:
            running = running - counts[touched & (active_failures == 0)].sum(axis=0)
            active_failures[touched] += 1
        else:
            active_failures[touched] -= 1
            running = running + counts[touched & (active_failures == 0)].sum(axis=0)
        states[subset] = running
    return states


def order_steps(states: np.ndarray, names: Sequence[str]) -> Iterator[tuple]:
    """Every step of every order of the filters, as columns of ``STEP_SCHEMA`` from ``filter_order`` on.

    ``redundant`` documents fail the step's filter but went earlier, and
    ``unique_fails`` fail no other. ``shapley`` adds up what the filter removes
    over all orders.
    """
    bits, everything = {name: 1 << i for i, name in enumerate(names)}, len(states) - 1
    steps = []
    for order in permutations(names):
        before = 0
        for at, name in enumerate(order, 1):
            steps.append(("".join(order), at, name, before, before | bits[name]))
            before |= bits[name]
    shapley = dict.fromkeys(names, 0)
    for _, _, name, before, after in steps:
        shapley[name] += int(states[before, 0] - states[after, 0])
    for order, at, name, before, after in steps:
        removed, good, toxic = states[before] - states[after]
        failing = states[0, 0] - states[bits[name], 0]
        alone = states[everything ^ bits[name], 0] - states[everything, 0]
        yield order, at, states[after, 0], removed, failing - removed, alone, good, toxic, shapley[name]


def audit_filters(docs: DataFrame, labels: DataFrame, names: str = "ABCDE", **columns: str) -> DataFrame:
    """What every filter removes at every step of every order, per part of the documents.

    Returns one row per part, order and step, zeros included (see
    ``order_steps``). Good and toxic documents are those that ``labels`` marks
    so; a document that it marks twice counts once. NULL texts count as empty,
    NULL parts as the part '', and a NULL id is smaller than any other. Rows
    that repeat an id and text aren't copies of each other. An empty table
    gives an empty result, and other columns are ignored.
    """
    def steps(part: pd.DataFrame) -> pd.DataFrame:
        # One row per set of failed filters: at most 2 ** len(names).
        states = survivors(part["failed"].to_numpy(), part[COUNTS].to_numpy(), len(names))
        rows = [(part["part"].iloc[0], *step) for step in order_steps(states, names)]
        return pd.DataFrame(rows, columns=[field.split()[0] for field in STEP_SCHEMA.split(", ")])

    return failure_counts(docs, labels, **columns).groupBy("part").applyInPandas(steps, STEP_SCHEMA)


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the filters interact over all documents, per source."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
