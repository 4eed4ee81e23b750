"""A table with one row per key that can be changed in place.

Rows lie in hash buckets. A merge rewrites only the buckets that its rows fall
into, as new files, and then publishes a new version: a small list of the
folders that make up the table. Readers see the last published version, so a
merge that stops midway changes nothing and can simply be run again. Files of
earlier versions stay, for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartwise.operators.relational import key_violations


def _files(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and its path type."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    return hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop.Path


class KeyedTable:
    """The table under ``path`` with key columns ``keys``.

    Choose ``buckets`` so that one bucket suits a task; it is fixed by the
    first merge. One writer may merge at a time.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path.rstrip("/"), list(keys), buckets

    def _version(self) -> tuple[int, dict]:
        """The last published version: its number, folder per bucket, and last batch per source."""
        files, path = _files(self.spark, self.path)
        found = files.globStatus(path(f"{self.path}/versions/*.json")) or []
        if not len(found):
            return 0, {"folders": {}, "batches": {}, "buckets": self.buckets}
        number = max(int(f.getPath().getName().removesuffix(".json")) for f in found)
        text = self.spark.read.text(f"{self.path}/versions/{number:08d}.json", wholetext=True).first()[0]
        return number, json.loads(text)

    def _publish(self, number: int, version: dict) -> None:
        """Make a version visible in one step."""
        files, path = _files(self.spark, self.path)
        target, draft = path(f"{self.path}/versions/{number:08d}.json"), path(f"{self.path}/drafts/{uuid.uuid4().hex}.json")
        files.mkdirs(target.getParent())
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(version).encode()))
        stream.close()
        if files.exists(target) or not files.rename(draft, target):
            raise RuntimeError(f"{self.path}: another writer published version {number}")

    def read(self) -> DataFrame:
        """All rows of the last published version."""
        number, version = self._version()
        if not number:
            raise FileNotFoundError(f"nothing was merged into {self.path} yet")
        schema, folders = StructType.fromJson(version["schema"]), version["folders"].values()
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for f in folders]) if folders else self.spark.createDataFrame([], schema)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame] | None = None,
              source: str = "", batch: int | None = None) -> None:
        """Bring ``rows`` into the table.

        By default they replace the rows with the same keys, and repeated or
        NULL keys among them raise ``ValueError``. ``combine`` instead turns old
        and new rows together into one row per key. A ``batch`` that ``source``
        has already brought in is left out, so it may be sent again.
        """
        number, version = self._version()
        if batch is not None and batch <= version["batches"].get(source, -1):
            return
        buckets = version["buckets"]
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        folder = f"data/{uuid.uuid4().hex}"
        staged = f"{self.path}/drafts/{uuid.uuid4().hex}"
        rows.withColumn("_bucket", bucket).write.parquet(staged)
        new = self.spark.read.schema(rows.withColumn("_bucket", bucket).schema).parquet(staged)
        touched = [str(r[0]) for r in new.select("_bucket").distinct().collect()]
        new = new.drop("_bucket")
        if combine is None and (bad := key_violations(new, self.keys).first()):
            raise ValueError(f"key {self.keys} violated, for example by {bad.asDict()}")
        old_folders = [f"{self.path}/{version['folders'][b]}" for b in touched if b in version["folders"]]
        if old_folders:
            old = self.spark.read.schema(new.schema).parquet(*old_folders)
            new = (old if combine else old.join(new.select(*self.keys), self.keys, "left_anti")).unionByName(new)
        if combine:
            new = combine(new)
        if touched:
            (new.withColumn("_bucket", bucket).repartition(buckets, "_bucket").write.partitionBy("_bucket")
             .parquet(f"{self.path}/{folder}"))
        self._publish(number + 1, {
            "buckets": buckets, "schema": new.schema.jsonValue(), "folders": version["folders"] | {b: f"{folder}/_bucket={b}" for b in touched},
            "batches": version["batches"] | ({source: batch} if batch is not None else {})})
