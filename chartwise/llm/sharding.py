"""Spread documents over shards by a consistent-hash ring with bounded loads.

Every shard owns many points on a ring. A document belongs to the next point
clockwise; when that point's shard is full, it goes on clockwise to the first
shard with room. The ring is divided into cells whose documents share one
route, so it is settled on one count per cell, and each document then finds
its place from its rank within the cell.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POINTS_PER_SHARD = 64


def cell_owners(spark: SparkSession, shards: int, cells: int) -> list[int]:
    """The shard that each cell of the ring belongs to. A new shard only adds points."""
    rows = (spark.range(shards * POINTS_PER_SHARD)
            .select((F.col("id") / POINTS_PER_SHARD).cast("int").alias("shard"), "id")
            .select(F.pmod(F.xxhash64(F.lit("point"), "id"), F.lit(cells)).alias("cell"), "shard"))
    at = dict(sorted(((row.cell, row.shard) for row in rows.collect()), reverse=True))
    owner, owners = at[min(at)], [0] * cells  # past the last point, the first one follows
    for cell in reversed(range(cells)):
        owner = owners[cell] = at.get(cell, owner)
    return owners


def settle(counts: list[int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Fill the shards: rows (cell, from rank, to rank, shard, first slot).

    Each cell first fills its own shard, in clockwise order. What doesn't fit
    walks on clockwise, first come first served, until a shard has room.
    ``room`` must hold all documents.
    """
    room, used, out = list(room), [0] * len(room), []

    def place(cell: int, start: int, stop: int, shard: int) -> int:
        taken = min(stop - start, room[shard])
        if taken:
            out.append((cell, start, start + taken, shard, used[shard]))
            used[shard] += taken
            room[shard] -= taken
        return start + taken

    left = [place(cell, 0, count, owners[cell]) for cell, count in enumerate(counts)]
    walking: deque[tuple[int, int, int]] = deque()
    for step in range(2 * len(counts)):  # the second time round only to place what still walks
        cell = step % len(counts)
        while walking and room[owners[cell]]:
            origin, start, stop = walking.popleft()
            start = place(origin, start, stop, owners[cell])
            if start < stop:
                walking.appendleft((origin, start, stop))
        if step < len(counts) and left[cell] < counts[cell]:
            walking.append((cell, left[cell], counts[cell]))
    return out


def shard_documents(docs: DataFrame, shards: int, slack: float = 0.0,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign each document to a shard; none exceeds an even share by more than ``slack``.

    With ``slack`` 0 the shards' row counts differ by at most one. More slack
    moves fewer documents when the number of shards changes.

    Returns one row per input row: ``doc_id, size`` (UTF-8 bytes of the text
    plus 16), ``text_crc32, law`` ('rows'), ``shard, slot, grown_shard``
    (always NULL: under this law a new shard may also move rows between old
    ones). A NULL text has no bytes and the checksum of the empty text. Rows
    that repeat an id, or have none, get places of their own. An empty table
    gives an empty result. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    cells = 1 << (4 * shards * POINTS_PER_SHARD - 1).bit_length()
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    place = F.xxhash64(F.lit("document"), F.col(doc_id))
    keyed = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 16).cast("long").alias("size"),
                        F.crc32(content).alias("text_crc32"), place.alias("place"),
                        F.pmod(place, F.lit(cells)).cast("int").alias("cell"))

    counts = [0] * cells
    for row in keyed.groupBy("cell").count().collect():  # at most one row per cell
        counts[row["cell"]] = row["count"]
    total = sum(counts)
    even = [total // shards + (shard < total % shards) for shard in range(shards)]
    room = [size + int(slack * size) for size in even]
    routes = json.dumps(settle(counts, cell_owners(spark, shards, cells), room))

    routes_df = (spark.range(1).select(F.explode(F.from_json(F.lit(routes), "array<array<bigint>>")).alias("r"))
                 .select(F.col("r")[0].cast("int").alias("cell"), F.col("r")[1].alias("start"),
                         F.col("r")[2].alias("stop"), F.col("r")[3].cast("int").alias("shard"),
                         F.col("r")[4].alias("first_slot")))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32")) - 1
    ranked = keyed.withColumn("rank", rank.cast("long"))
    return (ranked.join(routes_df, (ranked["cell"] == routes_df["cell"]) & (ranked["rank"] >= routes_df["start"])
                        & (ranked["rank"] < routes_df["stop"]))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("start")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), 40)
