"""The keyed table: merges replace rows by key, touch few buckets, and survive a stop midway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartwise.sources.keyed_table import KeyedTable


def rows(spark, ids, value):
    return spark.createDataFrame([(i, f"k{i}", value) for i in ids], "id long, name string, value int")


def found(table):
    return sorted(map(tuple, table.read().select("id", "value").collect()))


def test_merge_replaces_and_adds_by_key(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir, ["id", "name"], buckets=8)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(rows(spark, range(50), 1))
    before = table.read()
    table.merge(rows(spark, [3, 60], 2))
    assert found(table) == [(i, 2 if i == 3 else 1) for i in range(50)] + [(60, 2)]
    _, version = table._version()
    assert len({folder.split("/")[1] for folder in version["folders"].values()}) == 2  # most buckets weren't rewritten
    assert before.count() == 50  # a reader of the earlier version isn't disturbed
    table.merge(rows(spark, [], 9))
    assert len(found(table)) == 51


def test_a_merge_that_stops_midway_changes_nothing(spark, scratch_dir, monkeypatch):
    table = KeyedTable(spark, scratch_dir, ["id"], buckets=4)
    table.merge(rows(spark, range(20), 1), source="feed", batch=0)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge(rows(spark, range(10, 30), 2), source="feed", batch=1)
    restarted = KeyedTable(spark, scratch_dir, ["id"])
    assert found(restarted) == [(i, 1) for i in range(20)]
    for _ in range(2):  # the batch is sent again, and once too often
        restarted.merge(rows(spark, range(10, 30), 2), source="feed", batch=1)
    assert found(restarted) == [(i, 1 if i < 10 else 2) for i in range(30)]


def test_repeated_keys_are_refused_or_combined(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir, ["id"], buckets=4)
    with pytest.raises(ValueError):
        table.merge(rows(spark, [1, 1], 1))
    with pytest.raises(ValueError):
        table.merge(rows(spark, [None], 1))

    def total(both):
        return both.groupBy("id").agg(F.max("name").alias("name"), F.sum("value").cast("int").alias("value"))

    table.merge(rows(spark, [1, 1, 2], 1), total)
    table.merge(rows(spark, [1, 5], 10), total)
    assert found(table) == [(1, 12), (2, 1), (5, 10)]
