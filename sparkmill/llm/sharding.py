"""Shards of equal size through a fixed number of virtual slots.

Every record hashes to one of ``SLOTS`` virtual slots, for good.  Only a small
table says which shard holds which slot.  Balancing or growing the shards
edits that table, as a new version, and moves whole slots; records are never
hashed anew.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.llm.shared import finished, written

SLOTS = 8192
ROW_BYTES = 8


@dataclass(frozen=True)
class SlotMap:
    """One version of the table that says which shard holds each virtual slot."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    @staticmethod
    def balanced(sizes: list[int], shards: int) -> SlotMap:
        """Version 1: slots from the largest down, each to the shard with the fewest bytes."""
        loads = [(0, s) for s in range(shards)]
        shard_of = [0] * len(sizes)
        for slot in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            load, shard = heapq.heappop(loads)
            shard_of[slot] = shard
            heapq.heappush(loads, (load + sizes[slot], shard))
        return SlotMap(1, shards, tuple(shard_of))

    def rebalanced(self, sizes: list[int], shards: int | None = None, tolerance: float = 0.01) -> SlotMap:
        """The next version: move as few slots as needed from the fullest to the emptiest shards.

        ``shards`` may name a larger number; the new shards start empty.
        Stops when the gap between the fullest and the emptiest shard is within
        ``tolerance`` of the mean, or when no move of one slot narrows it.
        """
        shards = shards or self.shards
        if shards < self.shards:
            raise ValueError("shards can only be added")
        shard_of = list(self.shard_of)
        held: list[list[int]] = [[] for _ in range(shards)]
        for slot, shard in enumerate(shard_of):
            held[shard].append(slot)
        loads = [sum(sizes[i] for i in slots) for slots in held]
        mean = sum(loads) / shards
        while True:
            full, empty = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
            gap = loads[full] - loads[empty]
            fitting = [i for i in held[full] if 0 < sizes[i] < gap]
            if gap <= tolerance * mean or not fitting:
                return SlotMap(self.version + 1, shards, tuple(shard_of))
            slot = min(fitting, key=lambda i: (abs(gap / 2 - sizes[i]), i))
            held[full].remove(slot)
            held[empty].append(slot)
            shard_of[slot] = empty
            loads[full] -= sizes[slot]
            loads[empty] += sizes[slot]


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Store one version; a version that exists is never replaced."""
    rows = [(slot_map.shards, slot, shard) for slot, shard in enumerate(slot_map.shard_of)]
    table = spark.createDataFrame(rows, "shards int, slot int, shard int").coalesce(1)
    table.write.mode("errorifexists").parquet(f"{folder}/version={slot_map.version}")


def load_map(spark: SparkSession, folder: str, version: int) -> SlotMap:
    """Read one stored version."""
    rows = spark.read.parquet(f"{folder}/version={version}").orderBy("slot").collect()
    return SlotMap(version, rows[0]["shards"], tuple(r["shard"] for r in rows))


def virtual_slot(*columns: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from its identifying columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of every virtual slot of a table with columns ``slot`` and ``size``."""
    sizes, rows = [0] * slots, [0] * slots
    for r in records.groupBy("slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect():
        sizes[r["slot"]], rows[r["slot"]] = r["size"], r["n"]
    return sizes, rows


@finished
def shard_documents(docs: DataFrame, shards: int, map_folder: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Deal documents to ``shards`` shards with near-equal bytes.

    A document counts the UTF-8 bytes of its text plus ``ROW_BYTES``; a null
    text has none.  Returns one row per input row: ``key``, ``size``,
    ``text_crc32``, ``virtual_slot``, ``shard`` and ``place``, the row's place
    in its shard, gapless from 0.  Rows without a key are spread by their
    text's checksum; repeated rows share a slot but have places of their own.
    The slot map is stored in ``map_folder`` as version 1.
    """
    body = F.coalesce(docs[text], F.lit(""))
    records = docs.select(docs[key].alias("id"), (F.octet_length(body) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(body).alias("crc"))
    records = written(records.withColumn("slot", virtual_slot(F.col("id"), F.col("crc"))), "sharding")
    sizes, rows = slot_sizes(records)
    slot_map = SlotMap.balanced(sizes, shards)
    save_map(docs.sparkSession, slot_map, map_folder)

    filled, table = [0] * shards, []
    for slot, shard in enumerate(slot_map.shard_of):
        table.append((slot, shard, filled[shard]))
        filled[shard] += rows[slot]
    # One row per virtual slot: its number is fixed, so it is safe to broadcast.
    homes = F.broadcast(docs.sparkSession.createDataFrame(table, "slot int, shard int, before long"))
    in_slot = Window.partitionBy("slot").orderBy("id", "crc", "size")
    return (
        records.withColumn("nth", F.row_number().over(in_slot))
        .join(homes, "slot")
        .select(
            F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"),
            F.col("slot").alias("virtual_slot"), "shard", (F.col("before") + F.col("nth") - 1).alias("place"),
        )
    )
