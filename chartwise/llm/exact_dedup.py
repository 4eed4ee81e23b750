"""Find exact copies with a stateful stream that remembers every text's digest.

The keyed state lives on the executors' disks (RocksDB) and never expires. It
holds, per digest, the row to keep and where that row's content lies: its file
and its position there. When a digest is seen again, the texts behind it are
read from these places and compared in full. No other text is shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.staging import staged
from chartwise.session import checkpoint_root

# State is kept on disk. Without preallocation, which takes some 4 MB per
# partition however little it holds, disk use follows the number of digests.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Rows are marked in bitmaps, one for every 32,768 rows of a file. This many
# (8 MB) are sent to all executors at once.
BITMAPS_AT_ONCE = 2000


def content(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def seen_digests(keys: DataFrame, batches: int = 2) -> DataFrame:
    """Stream ``keys`` (a table of files) into keyed state: one row per digest.

    Returns ``digest, keep`` (largest doc_id, its place) and
    ``group_size``. Every micro-batch writes the digests it changed to its own
    folder, so a batch that is repeated after a failure replaces its output.
    """
    spark = keys.sparkSession
    root = f"{checkpoint_root(spark)}/seen-digests-{uuid.uuid4().hex}"
    files = keys.inputFiles()
    stream = (spark.readStream.schema(keys.schema).option("maxFilesPerTrigger", max(1, -(-len(files) // batches)))
              .parquet(files[0].rpartition("/")[0] if files else root))
    state = stream.groupBy("digest").agg(F.max(F.struct("doc_id", "place")).alias("keep"),
                                         F.count(F.lit(1)).alias("group_size"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/changes/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (state.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    changes = spark.read.option("basePath", f"{root}/changes").parquet(f"{root}/changes/batch=*")
    last = F.max_by(F.struct("keep", "group_size"), "batch")
    return changes.groupBy("digest").agg(last.alias("last")).select("digest", "last.*")


def in_files(docs: DataFrame) -> DataFrame:
    """``docs`` as rows of files: itself if it only reads files, else a written copy."""
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return staged(docs, "texts")


def place(docs: DataFrame) -> Column:
    """Where a row of ``in_files`` lies: the hash of its file's path, and its position in the file."""
    source = docs.metadataColumn("_metadata")
    return F.struct(F.xxhash64(source["file_path"]).alias("file"), source["row_index"].alias("row"))


def select_places(docs: DataFrame, places: DataFrame, listed: bool) -> DataFrame:
    """The rows of ``docs`` (files) whose ``place`` is listed in ``places``, or those that aren't.

    The rows themselves aren't shuffled: every task looks its rows up in a
    bitmap. Tables with many files or rows are read in several parts, whose
    bitmaps are sent one part at a time.
    """
    number, position = F.bitmap_bucket_number, F.bitmap_bit_position
    marks = staged(places.groupBy(F.col("place.file").alias("marked_file"), number("place.row").alias("marked_rows"))
                   .agg(F.bitmap_construct_agg(position("place.row")).alias("marks")), "marked-rows")
    parts = max(1, -(-marks.count() // BITMAPS_AT_ONCE))
    at = place(docs)
    bit = position(at["row"])
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))

    def part(i: int) -> DataFrame:
        here = F.broadcast(marks.where(F.pmod("marked_file", F.lit(parts)) == i))
        rows = docs.where(F.pmod(at["file"], F.lit(parts)) == i) if parts > 1 else docs
        return (rows.join(here, (at["file"] == F.col("marked_file")) & (number(at["row"]) == F.col("marked_rows")), "left")
                .where(marked == listed).select(*[docs[f"`{name}`"] for name in docs.columns]))

    if parts == 1:
        return part(0)
    root = f"{checkpoint_root(docs.sparkSession)}/selected-rows-{uuid.uuid4().hex}"
    for i in range(parts):
        part(i).write.parquet(f"{root}/part={i}")
    return docs.sparkSession.read.parquet(*[f"{root}/part={i}" for i in range(parts)])


def decided(docs: DataFrame, digest: Column | None, doc_id: str, text: str) -> DataFrame:
    """``find_copies`` for rows of files, with the ``place`` of each."""
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), place(docs).alias("place"), content(text).alias("text"))
    sha = F.sha2("text", 256)
    key = sha if digest is None else digest
    keys = staged(texts.select("doc_id", "place", sha.alias("text_sha256"), key.alias("digest")), "text-digests")
    if keys.isEmpty():
        return keys.select("doc_id", "place", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
                           F.lit(True).alias("kept"), "text_sha256")
    groups = staged(seen_digests(keys), "text-groups")

    def texts_behind(digests: DataFrame) -> DataFrame:
        found = select_places(docs, keys.join(digests, "digest", "left_semi").select("place"), listed=True)
        return found.select(content(text).alias("text")).withColumn("digest", key)

    # Full comparison of all texts whose digest was seen more than once.
    seen_again = texts_behind(groups.where("group_size > 1")).groupBy("digest", "text").count()
    clashes = staged(seen_again.groupBy("digest").count().where("count > 1").select("digest"), "digest-clashes")

    def choose(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", "place", F.col("keep.doc_id").alias("keep_id"), "group_size",
                           (F.col("keep.place") == F.col("place")).alias("kept"), "text_sha256")

    if clashes.isEmpty():
        return choose(keys.join(groups, "digest"))
    # Different texts share a digest: tell these apart by the texts themselves.
    apart = texts.withColumn("digest", key).join(clashes, "digest", "left_semi").withColumn("text_sha256", sha)
    by_text = apart.groupBy("text").agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return choose(keys.join(clashes, "digest", "left_anti").join(groups, "digest")).unionByName(choose(apart.join(by_text, "text")))


def find_copies(docs: DataFrame, digest: Column | None = None, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """For each document, which of its equal texts stays: the one with the largest id.

    Texts are equal when all their bytes are; NULL counts as empty. ``digest``
    replaces SHA-256 as the state's key.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. Exactly one row of a group is kept, also when rows repeat
    an id. A NULL id is smaller than any other. An empty table gives an empty
    result; other columns are ignored.
    """
    return decided(in_files(docs), digest, doc_id, text).drop("place")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, with all its columns, without the rows that ``find_copies`` doesn't keep."""
    docs = in_files(docs)
    return select_places(docs, decided(docs, None, doc_id, text).where("NOT kept").select("place"), listed=False)


def run_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
