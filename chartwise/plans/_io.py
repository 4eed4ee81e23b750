"""Shared helpers for the ``run_*`` entry points of the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chartwise.session import output_root
from chartwise.sources.tables import Tables


def tables(spark: SparkSession, root: str) -> Tables:
    """Schema-checked, lazily read input tables under ``root``."""
    return Tables(spark, root)


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job writes output ``name``: ``out_dir`` or the session's output root."""
    return f"{(out_dir or output_root(spark)).rstrip('/')}/{name}"
