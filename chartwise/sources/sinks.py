"""Sinks: replaceable tables, typed tables and CSV exports.

Tables are Parquet datasets at a path on shared storage. Every writer
replaces its target (``mode('overwrite')``), so a rerun never appends a
second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_table(df: DataFrame, path: str, name: str | None = None,
                  partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing earlier output.

    Returns the table read back, registered as temporary view ``name`` when
    given. ``sort_within`` orders rows inside each file so that Parquet
    min/max statistics can skip row groups on later key lookups.
    """
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    table = df.sparkSession.read.parquet(path)
    if name:
        table.createOrReplaceTempView(name)
    return table


def write_typed_table(df: DataFrame, path: str, schema: T.StructType,
                      keys: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Cast ``df`` to ``schema`` and replace the table at ``path``.

    Columns are selected in schema order with explicit casts. When ``keys``
    are given, the key rule is checked first: rows with a NULL key part or a
    repeated key raise ``ValueError`` instead of being written.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if not keys:
        return replace_table(typed, path, name)
    from chartwise.operators.relational import key_violations

    # The check and the write read the same rows: keep them (spilling to
    # disk) so the upstream plan runs once. Blocks lost with an executor are
    # recomputed from the lineage.
    kept = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = key_violations(kept, list(keys)).limit(1).collect()
        if bad:
            raise ValueError(f"key {list(keys)} violated, for example by {bad[0].asDict()}")
        return replace_table(kept, path, name, sort_within=list(keys))
    finally:
        kept.unpersist()


def export_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Export ``df`` as CSV with a header row into folder ``path``.

    Spark writes one part file per partition; consumers read the folder.
    Earlier output in the folder is replaced.
    """
    df.write.mode("overwrite").option("header", header).csv(path)
    return path
