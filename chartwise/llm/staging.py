"""Keep an intermediate result in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from chartwise.session import checkpoint_root


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back.

    Later steps read the files instead of repeating the work behind ``df``,
    also after executors were lost. Each call has a folder of its own.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
