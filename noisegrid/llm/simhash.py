"""Near copies of documents by the distance of their SimHash fingerprints.

A fingerprint has 64 bits; documents whose fingerprints differ in at most ``distance`` bits
are linked, and linked documents form groups. All pairs within that distance are found by a
vantage-point tree over the cube of fingerprints:

* each inner node has a vantage point, and fingerprints nearer to it than half the cube go
  left, the others right;
* by the triangle inequality, two fingerprints within ``distance`` bits of each other can only
  be parted if the left one lies within ``distance`` of the boundary, so exactly those are
  sent to both sides;
* the leaves are shards that are searched on their own, in blocks where many similar
  fingerprints meet.

Vantage points are derived from the node's place in the tree. No index is fitted, sent to
the executors or limited in size, and the depth follows the number of fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from noisegrid.llm.common import connected_components, in_blocks, saved

SEED = 42
LEAF_ROWS = 2048
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words are parted by ASCII white space, and repeated shingles
    count each time. A text of fewer than ``words`` words is one shingle.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    total = max(1, len(parts) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        some = parts[at:min(at + SHINGLES_AT_ONCE, total) + words - 1]
        shingles = map(b" ".join, zip(*(some[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(some)]
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of whole numbers (the finalizer of SplitMix64)."""
    x = (x + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shards(prints: np.ndarray, depth: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of a tree of ``depth`` levels, and the fingerprint that goes to each.

    Any two fingerprints within ``distance`` bits share at least one leaf.
    """
    node = np.ones(len(prints), np.uint64)
    for _ in range(depth):
        away = np.bitwise_count(prints ^ _mixed(node)).astype(int)
        left = away < 32
        edge = left & (away >= 32 - distance)
        node = node * np.uint64(2)
        node, prints = (np.concatenate([np.where(left, node, node + np.uint64(1)), node[edge] + np.uint64(1)]),
                        np.concatenate([prints, prints[edge]]))
    return node, prints


def forest(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``distance`` of each other, without a cycle."""
    rest, a, b = prints.copy(), [], []
    while len(rest):
        queue, rest = [rest[:1]], rest[1:]
        while queue:
            for at in queue.pop():
                near = np.bitwise_count(rest ^ at) <= distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    a.append(np.full(len(found), at))
                    b.append(found)
                    queue.append(found)
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b): links between different fingerprints that join all pairs within ``distance``."""
    depth = max(0, math.ceil(math.log2(max(1, prints.count()) / LEAF_ROWS)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, own = shards(batch["fingerprint"].to_numpy().view(np.uint64), depth, distance)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(own.view(np.int64))], ["shard", "fingerprint"])

    def searched(rows: pa.Table) -> pa.Table:
        a, b = forest(np.unique(rows["fingerprint"].to_numpy()).view(np.uint64), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    placed_rows = saved(prints.select("fingerprint").mapInArrow(placed, "shard long, fingerprint long"))
    return (in_blocks(placed_rows, "shard", "fingerprint", 2 * LEAF_ROWS)
            .select("shard", "low", "high", "fingerprint")
            .groupBy("shard", "low", "high").applyInArrow(searched, "a long, b long"))


def near_copies(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """Groups of near copies among ``docs`` (doc_id, text; other columns are not read).

    Returns one row per document: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest doc_id that links lead to, itself included. Texts that are
    null, empty or blank have fingerprint 0, which is linked like any other. Repeated rows
    come back as often as they came; a null doc_id stays null but joins its group.
    """
    prints = saved(fingerprints(docs, words))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(classes, distance)).withColumnRenamed("node", "fingerprint")
    classes = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    classes = saved(classes)
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = classes.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def distinct_documents(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest doc_id stays.

    Rows that repeat a kept doc_id are copies too, and one of them stays. Rows whose doc_id
    is null can't be told apart from their group and stay as they are.
    """
    keep = (near_copies(docs, words, distance).where("doc_id = component_id")
            .select("doc_id").distinct())
    named = docs.where("doc_id is not null").join(keep, "doc_id", "left_semi").select(docs.columns)
    return named.dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))
