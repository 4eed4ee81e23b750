"""Write token ids as seekable zstandard files and read single documents back.

A file is a row of independent zstandard frames, one per document, then a
frame with the file's directory (bytes per id, document ids) and a seek table
in the public "zstd seekable" layout: a skippable frame with the compressed
size, the plain size and an XXH64 checksum of every frame. Any zstandard tool
can decompress the file; a reader that wants a few documents fetches the seek
table and then only their frames.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm import word_tokens
from chartwise.llm.pieces import text_slices
from chartwise.session import output_root

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
NO_ID = np.iinfo(np.int64).min  # stands for a NULL document id


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder on shared storage, and the path in it."""
    if urlparse(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(uri).path
    return fs.FileSystem.from_uri(uri)


class TokenFileWriter:
    """Appends documents to one open binary file."""

    def __init__(self, sink, width: int):
        self.sink, self.width = sink, width
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.doc_ids, self.table = [], []

    def _frame(self, plain: bytes) -> None:
        packed = self.compress(plain)
        self.sink.write(packed)
        self.table.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self._frame(ids.astype(f"<u{self.width}").tobytes())

    def finish(self) -> None:
        self._frame(np.array([self.width, *self.doc_ids], "<i8").tobytes())
        entries = np.array(self.table, "<u4").tobytes()
        footer = struct.pack("<IBI", len(self.table), WITH_CHECKSUMS, SEEKABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)


class TokenFile:
    """Reads documents of one file; the file must be seekable."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, 2) or source.tell()
        source.seek(size - 9)
        frames, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        source.seek(size - 9 - 12 * frames)
        self.table = np.frombuffer(source.read(12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.cumsum(self.table[:, 0]) - self.table[:, 0]
        directory = np.frombuffer(self._frame(frames - 1), "<i8")
        self.width, self.doc_ids = int(directory[0]), directory[1:]

    def _frame(self, i: int) -> bytes:
        packed, size, checksum = self.table[i]
        self.source.seek(int(self.starts[i]))
        plain = zstandard.ZstdDecompressor().decompress(self.source.read(int(packed)), max_output_size=int(size))
        if len(plain) != size or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return plain

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
        """Ids of all documents, or only of those ``wanted``, in file order."""
        chosen = np.arange(len(self.doc_ids)) if wanted is None else np.flatnonzero(
            np.isin(self.doc_ids, list(wanted)))
        for i in chosen:
            doc_id = int(self.doc_ids[i])
            yield None if doc_id == NO_ID else doc_id, np.frombuffer(self._frame(i), f"<u{self.width}")


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts and write them to ``folder`` in ascending ``doc_id`` order.

    Each task writes one file under a temporary name and renames it when it is
    complete, so a task that runs twice leaves one whole file. ``end_id`` is
    appended to every document. NULL texts count as empty, NULL ids come
    first, repeated rows are written each time. Other columns are ignored.

    Returns the manifest, one row per file in document order: ``file, n_docs,
    n_tokens, start`` (ids of all files before it). It is also kept as Parquet
    in ``folder``/manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens.worker_encoder(tokenizer_json)
        store, path = open_folder(folder)
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}.zst"
        part, writer, sink, tokens = f"{path}/.{name}-{task.taskAttemptId()}", None, None, 0
        for batch, texts in text_slices(batches):
            if writer is None:
                sink = store.open_output_stream(part)
                writer = TokenFileWriter(sink, 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4)
            ids, first = encoder.encode(texts)
            for key, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:]):
                own = ids[a:b] if end_id is None else np.append(ids[a:b], np.uint32(end_id))
                writer.add(key, own)
                tokens += len(own)
        if writer is not None:
            writer.finish()
            sink.close()
            store.move(part, f"{path}/{name}")
            yield pa.RecordBatch.from_pylist([{"file": name, "n_docs": len(writer.doc_ids), "n_tokens": tokens}])

    store, path = open_folder(folder)
    store.create_dir(path)
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "file string, n_docs long, n_tokens long")
     .write.parquet(f"{folder}/manifest"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return docs.sparkSession.read.parquet(f"{folder}/manifest").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document, as its file holds it: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as source:
                    found = [(key, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                             for key, ids in TokenFile(source).documents()]
                keys, counts, sums = map(list, zip(*found))
                starts = row["start"] + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(starts), pa.array(counts, pa.int64()),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = manifest.sparkSession.sparkContext.defaultParallelism * 4
    return manifest.repartition(tasks).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files under the output folder and read them back."""
    out = f"{output_root(spark)}/token-files-{uuid.uuid4().hex}"
    manifest = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"),
                                 word_tokens.read_tokenizer("word_bpe_49k.json"), out, end_id=2)
    return read_token_files(manifest, out)
