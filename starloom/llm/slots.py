"""Shards made of fixed virtual slots.

A record's slot follows from its content for good.  Which shard holds a slot
is written in a small versioned map; balancing shards or adding one edits the
map and moves only the records of the slots it names.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """The shard of every slot, and the version of that choice."""

    shards: tuple[int, ...]
    version: int = 1

    def loads(self, sizes: list[int], count: int) -> list[int]:
        total = [0] * count
        for slot, size in enumerate(sizes):
            total[self.shards[slot]] += size
        return total

    def rebalanced(self, sizes: list[int], count: int) -> SlotMap:
        """The next version, for shards 0 to ``count`` - 1: slots move from the fullest to the emptiest shard while that helps."""
        shards, total = list(self.shards), self.loads(sizes, max(count, max(self.shards) + 1))
        while True:
            low, high = min(range(count), key=total.__getitem__), max(range(count), key=total.__getitem__)
            gap = total[high] - total[low]
            fitting = [(size, slot) for slot, size in enumerate(sizes) if shards[slot] == high and 0 < size < gap]
            if not fitting:
                return replace(self, shards=tuple(shards), version=self.version + 1)
            size, slot = min(fitting, key=lambda x: (abs(2 * x[0] - gap), x[1]))
            shards[slot] = low
            total[high] -= size
            total[low] += size

    def save(self, spark: SparkSession, path: str) -> None:
        """Write this version beside the others under ``path``."""
        rows = [(slot, shard) for slot, shard in enumerate(self.shards)]
        spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{path}/version={self.version}")

    @staticmethod
    def load(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
        """Read a version from ``path``, the newest by default."""
        table = spark.read.parquet(path)
        version = table.agg(F.max("version")).first()[0] if version is None else version
        rows = table.where(F.col("version") == version).orderBy("slot").collect()
        return SlotMap(tuple(r["shard"] for r in rows), version)


def even_map(sizes: list[int], count: int) -> SlotMap:
    """A first map that fills ``count`` shards evenly, the largest slots first."""
    heap, shards = [(0, shard) for shard in range(count)], [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        total, shards[slot] = heapq.heappop(heap)
        heapq.heappush(heap, (total + sizes[slot], shards[slot]))
    return SlotMap(tuple(shards))


def with_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 1), text_crc32 and virtual_slot of every document.

    A null text counts as empty.  The slot follows from doc_id and text, so
    that rows without a doc_id spread as well; fully equal rows share one.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_usage(records: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of every slot; the result has as many entries as there are slots."""
    sizes, rows = [0] * slots, [0] * slots
    for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        sizes[r["virtual_slot"]], rows[r["virtual_slot"]] = r["size"], r["n"]
    return sizes, rows


def assign(records: DataFrame, slot_map: SlotMap, rows: list[int]) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` there, numbered from 0 without gaps.

    Every virtual slot is numbered by itself and starts where the one before
    it in the shard ends, so that no task sees a whole shard.
    """
    filled, table = {}, []
    for slot, shard in enumerate(slot_map.shards):
        table.append((slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + rows[slot]
    places = records.sparkSession.createDataFrame(table, "virtual_slot int, shard int, start long")
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return records.withColumn("row", F.row_number().over(order)).join(F.broadcast(places), "virtual_slot").select(
        *records.columns, "shard", (F.col("start") + F.col("row") - 1).alias("slot"))
