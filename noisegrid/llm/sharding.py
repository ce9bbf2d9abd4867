"""Placement of records in shards through fixed virtual slots.

A record belongs to one of thousands of virtual slots by its hash, for good. Which shard
holds a slot is written in a small versioned map. To balance shards, bytes are summed by slot
and the map is edited; records are never hashed anew, and only those of moved slots move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from noisegrid.storage import exists

MAP = "version int, virtual_slot int, shard int"


def balanced(sizes: dict[int, int], slots: int, shards: int, held: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of every virtual slot so that the shards' bytes are near equal.

    Without ``held``, slots are dealt from the largest down, each to the emptiest shard. With
    a map ``held``, slots stay where they are as long as their shard isn't over its share.
    """
    load = [0] * shards
    share = sum(sizes.values()) / shards
    out: dict[int, int] = {}
    order = sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s))
    for slot in order if held else []:
        shard = held.get(slot, shards)
        if shard < shards and load[shard] + sizes.get(slot, 0) <= share:
            out[slot] = shard
            load[shard] += sizes.get(slot, 0)
    empty = [(n, i) for i, n in enumerate(load)]
    heapq.heapify(empty)
    for slot in order:
        if slot not in out:
            n, shard = heapq.heappop(empty)
            out[slot] = shard
            heapq.heappush(empty, (n + sizes.get(slot, 0), shard))
    return out


def read_map(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The latest version of a stored map, and its number."""
    rows = spark.read.schema(MAP).parquet(path)
    latest = rows.agg(F.max("version")).first()[0]
    return latest, {r.virtual_slot: r.shard for r in rows.where(F.col("version") == latest).collect()}


def write_map(spark: SparkSession, path: str, version: int, shards: dict[int, int]) -> None:
    """Add a version to a stored map; earlier versions stay readable."""
    spark.createDataFrame([(version, s, shards[s]) for s in sorted(shards)], MAP).coalesce(1).write.mode("append").parquet(path)


def in_slots(docs: DataFrame, slots: int) -> DataFrame:
    """doc_id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32`` and ``virtual_slot``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def place(docs: DataFrame, map_path: str, shards: int = 8, slots: int = 4096) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of near equal bytes.

    Follows the map stored at ``map_path``, after adding a version that suits the bytes per
    slot found now; with no map there, the first version is made. Reads ``doc_id`` and
    ``text`` (null: no bytes; either may repeat). Returns ``doc_id``, ``size``,
    ``text_crc32``, ``virtual_slot``, ``shard`` and ``slot``, the row's place in its shard,
    counted from 0 without gaps.
    """
    spark = docs.sparkSession
    rows = in_slots(docs, slots)
    found = {r.virtual_slot: r for r in rows.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}  # at most one row a slot
    version, held = read_map(spark, map_path) if exists(spark, map_path) else (0, None)
    write_map(spark, map_path, version + 1, balanced({s: r.bytes for s, r in found.items()}, slots, shards, held))
    _, now = read_map(spark, map_path)
    first, filled = [], [0] * shards
    for slot in sorted(found):
        first.append((slot, now[slot], filled[now[slot]]))
        filled[now[slot]] += found[slot].n
    where = spark.createDataFrame(first, "virtual_slot int, shard int, first long")
    at = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("at", at).join(F.broadcast(where), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("at") - 1).alias("slot")))
