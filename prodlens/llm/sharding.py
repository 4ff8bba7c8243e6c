"""Placing documents in shards through fixed virtual slots.

Every document hashes into one of some thousands of virtual slots; that never
changes.  Bytes are added up per slot, and a slot map says which shard holds which
slot.  Rebalancing reads the stored map and edits it: slots move from the fullest shard to the emptiest
until no move brings shards closer, and the result is stored as the map's next
version, so a reader of an older version still finds its data.

Slot statistics and the map have one row per slot, a fixed number at any corpus size.

A null text has no bytes; every document also counts ``OVERHEAD`` bytes.  Repeated
rows hash alike and share a shard.  An empty table leaves all slots where they are.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlens.llm.tables import read_corpus
from prodlens.plans.versions import Versions
from prodlens.session import fresh_path

SLOTS = 8192
SHARDS = 24
OVERHEAD = 8


def virtual_slot(slots: int = SLOTS):
    return F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int")


def rebalance(slot_map: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """The map after moving slots until shard sizes are as near as single moves make them.

    New shards start empty and are filled by the same moves; slots of shards that no
    longer exist move first.
    """
    new = dict(slot_map)
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    total = [0] * shards
    homeless = []
    for slot, shard in sorted(new.items()):
        if shard < shards:
            held[shard].append((slot_bytes.get(slot, 0), slot))
            total[shard] += slot_bytes.get(slot, 0)
        else:
            homeless.append((slot_bytes.get(slot, 0), slot))
    for items in held:
        items.sort()

    def place(item: tuple[int, int], shard: int) -> None:
        insort(held[shard], item)
        total[shard] += item[0]
        new[item[1]] = shard

    for item in sorted(homeless, reverse=True):
        place(item, total.index(min(total)))
    while True:
        full, empty = total.index(max(total)), total.index(min(total))
        gap = total[full] - total[empty]
        at = bisect_left(held[full], (gap // 2 + 1, -1))
        near = [i for i in (at - 1, at) if 0 <= i < len(held[full]) and 0 < held[full][i][0] < gap]
        if not near:
            return new
        item = held[full].pop(min(near, key=lambda i: abs(gap - 2 * held[full][i][0])))
        total[full] -= item[0]
        place(item, empty)


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame | None:
    """A stored version of the slot map as ``in_slot, shard``, the last one by default; None if there is none."""
    path = Versions(spark, folder).folder(version)
    return spark.read.schema("in_slot int, shard int").parquet(f"{path}/slots") if path else None


def balanced_map(spark: SparkSession, sizes: DataFrame, folder: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Edit the slot map stored in ``folder`` for ``sizes`` (``virtual_slot, size``) and store the next version.

    The first version starts from slots dealt over the shards in turn.
    """
    per_slot = sizes.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    slot_bytes = {r.virtual_slot: r.bytes for r in per_slot.collect()}  # one row per slot at most
    before = read_map(spark, folder)
    start = {r.in_slot: r.shard for r in before.collect()} if before else {s: s % shards for s in range(slots)}
    new = sorted(rebalance(start, slot_bytes, shards).items())
    version = Versions(spark, folder).add(uuid.uuid4().hex, lambda path, _: spark.createDataFrame(new, "in_slot int, shard int")
                                          .coalesce(1).write.mode("overwrite").parquet(f"{path}/slots"))
    return read_map(spark, folder, version)


def placed(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot, shard, slot`` of each document.

    ``slot`` numbers a shard's documents from 0 without gaps.  It adds the number
    inside the virtual slot to the documents in the shard's earlier virtual slots.
    """
    docs = sized(docs, slots)
    earlier = Window.partitionBy("shard").orderBy("in_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = docs.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("documents"))
    starts = counts.join(slot_map, F.col("virtual_slot") == F.col("in_slot")).select(
        "in_slot", "shard", F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return docs.withColumn("place", place).join(starts, F.col("virtual_slot") == F.col("in_slot")).select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("place") - 1).cast("long").alias("slot"))


def sized(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Virtual slot, size and checksum of each document."""
    return docs.select(
        "doc_id", virtual_slot(slots).alias("virtual_slot"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = SHARDS, folder: str | None = None) -> DataFrame:
    """Shard and place in it for every document; shards hold nearly equal bytes.

    With the ``folder`` of an earlier run the documents keep their shards but for the slots that must move.
    """
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    slot_map = balanced_map(spark, sized(docs), folder or fresh_path(spark, "slot_map"), shards)
    return placed(docs, slot_map).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
